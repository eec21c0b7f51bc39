"""Run the reporting pipeline end to end."""

from pyspark.sql import SparkSession

from tillstar.plans.records import PART_BITS, RECORDS, import_records
from tillstar.plans.staging import OnInvalid
from tillstar.reports.series import build_chart_points, to_lists
from tillstar.runtime.scratch import job_scratch
from tillstar.sources.destination import Destination

CHART_SERIES = "chart_series"


def refresh_dashboard(
    spark: SparkSession,
    source: str,
    destination: str,
    on_invalid: OnInvalid = "fail",
    multi_line: bool = False,
) -> None:
    """Ingest an export and publish its records with the six chart series derived from them."""
    target = Destination(spark, destination)
    tables = import_records(source, target, on_invalid, multi_line)
    with job_scratch(spark):
        series = to_lists(build_chart_points(target.read(tables[RECORDS])))
        tables[CHART_SERIES] = target.write(series, CHART_SERIES)
    target.publish(tables, record_part_bits=PART_BITS)
