import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from tests import awkward_tables, examples
from tillstar.runtime.session import build_session, changed_settings

# Force small tables to use the query plans intended for large inputs.
LARGE_INPUT_CONF = {
    "spark.tillstar.broadcastBytes": "0",
    "spark.tillstar.singleTaskBytes": "0",
    "spark.tillstar.hotKeyRows": "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The tests run many tiny jobs, so the optimising JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.crossJoin.enabled": "false",
        # Use a large, fractional-hour UTC offset to expose any time zone dependence.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Map each dataset name to the directory containing its input tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    data_root = Path(os.environ["TEST_DATA_DIR"])
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    empty_dir = tmp_path_factory.mktemp("empty")
    awkward_tables.write(edge_case_dir)
    awkward_tables.write(empty_dir, n_rows=0)
    paths = {
        "small": data_root / "sf0.001",
        "medium": data_root / "sf0.01",
        "large": data_root / "sf0.1",
        "awkward": edge_case_dir,
        "empty": empty_dir,
    }
    return {name: str(path) for name, path in paths.items()}


@pytest.fixture
def with_settings(spark):
    """Yield a function that overrides session settings for the current test."""
    with ExitStack() as stack:
        yield lambda conf: stack.enter_context(changed_settings(spark, conf))


@pytest.fixture
def as_if_large(with_settings):
    with_settings(LARGE_INPUT_CONF)


@pytest.fixture(params=["small plan", "large plan"])
def either_plan(request, with_settings):
    """Run a test with both the small-input and the large-input query plans."""
    with_settings(LARGE_INPUT_CONF if request.param == "large plan" else {})


@pytest.fixture
def destination(tmp_path) -> str:
    return str(tmp_path / "published")


@pytest.fixture
def export(tmp_path) -> str:
    """Write the six sample transactions to a CSV file and return its path."""
    return examples.write_export(tmp_path / "six.csv", examples.SAMPLE_CSV_LINES)
