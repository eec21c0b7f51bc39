"""Test every document operator against a shared edge-case table and an empty table."""

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import lit

from tests.comparison import collect_row_counts
from tests.examples import create_df
from tests.llm.corpora import generate_text
from tillstar.llm import byte_bpe
from tillstar.llm.contamination import find_leaks
from tillstar.llm.exact_duplicates import exact_duplicates
from tillstar.llm.fuzzy_lines import repeated_lines
from tillstar.llm.importance import importance_resample
from tillstar.llm.licenses import scan_licenses
from tillstar.llm.near_duplicates import near_duplicates
from tillstar.llm.personal_data import find_personal_data
from tillstar.llm.repeated_spans import remove_repeated_spans
from tillstar.runtime.scratch import materialize

CONFLICTING_COLUMNS = "count row node root size digest kept wanted bucket edges email lines word a.b".split()
# The email address is synthetic.
SAMPLE_TEXT = "write to nobody@example.org about the MIT license of this small program"
LONG_TEXT = generate_text(random.Random(1), 200_000)
ROWS = [
    (1, None),
    (2, ""),
    (3, SAMPLE_TEXT),
    (3, SAMPLE_TEXT),
    (3, "draft"),
    (None, SAMPLE_TEXT),
]
ROWS += [(4, LONG_TEXT), (5, f"{LONG_TEXT} x")]


def leaks(docs):
    return find_leaks(
        docs,
        create_df(
            docs.sparkSession, [("q1", SAMPLE_TEXT)], "item_id string, text string"
        ),
    )


def resampled(docs):
    labels = create_df(docs.sparkSession, [(3, True)], "doc_id bigint, wanted boolean")
    return importance_resample(docs, labels)


def encoded(docs):
    return byte_bpe.encode(docs, byte_bpe.load_default_vocabulary())


def with_doc_ids(*values) -> list[tuple]:
    return list(enumerate(values, start=1))


# Maps each operator to a SQL expression over its output and the expected (doc_id, value) pairs.
CASES = {
    near_duplicates: ("component_id", with_doc_ids(1, 2, 3, 4, 4, 6)),
    repeated_lines: ("removed_lines[0]", [(5, 0)]),
    remove_repeated_spans: (
        "length(kept)",
        with_doc_ids(0, 0, 71, len(LONG_TEXT), 2, 4),
    ),
    find_personal_data: ("kind", [(3, "email")]),
    exact_duplicates: ("keep_id", with_doc_ids(1, 1, 3, 4, 5, 6)),
    scan_licenses: ("size(matches)", with_doc_ids(0, 0, 1, 0, 0, 0)),
    leaks: ("item_id", [(3, "q1")]),
    resampled: ("kept", with_doc_ids(False, False, True, True, True, True)),
    encoded: (
        "size(token_ids) > 0",
        [(doc_id, bool(text)) for doc_id, text in [*ROWS, (6, "a")]],
    ),
}


@pytest.fixture(scope="module")
def results(spark):
    """Run the operators concurrently on the edge-case and empty tables and yield their futures."""
    invalid_utf8 = spark.sql("select 6L, cast(x'61ff' as string)")
    docs = create_df(spark, ROWS, "doc_id bigint, text string").union(invalid_utf8)
    docs = materialize(
        docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("other"))), "odd"
    )
    with ThreadPoolExecutor(6) as pool:
        yield {
            operator: [pool.submit(operator, df) for df in (docs, docs.limit(0))]
            for operator in CASES
        }


@pytest.mark.parametrize("operator", CASES)
def test_operator_handles_edge_cases_and_empty_input(results, operator):
    expression, expected = CASES[operator]
    result, empty_result = (future.result() for future in results[operator])
    assert collect_row_counts(result.selectExpr("doc_id", expression)) == Counter(
        expected
    )
    assert empty_result.isEmpty() and empty_result.dtypes == result.dtypes
