"""Rebuild the marts from a raw export: extract, transform, load.

The three tasks share state only through files, so a scheduler can run each in a separate process.
Each run records its progress in a journal keyed by run id. Retrying a task with the same id skips
completed work, and a run can only publish tables recorded in its own journal.

The latest extract and each published table have a fixed folder, ``<destination>/current/<name>``.
"""

import logging
import re
from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import Any, Literal
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from tillstar.errors import ConflictError, MissingInputError
from tillstar.functions.dates import DATE
from tillstar.ingest.conform import REJECT_REASON, conform, build_mart_rule
from tillstar.operators.ordering import sort_for_write
from tillstar.plans.append import last_position
from tillstar.plans.staging import (
    OnInvalid,
    StagedTables,
    enforce_invalid_policy,
    stage,
)
from tillstar.runtime.concurrent import run_concurrently
from tillstar.runtime.scratch import job_scratch, materialize
from tillstar.schema import POSITION
from tillstar.sources.destination import Destination, Table, get_full_load_folder
from tillstar.sources.export import read_export, pin_file_splits
from tillstar.sources.tables import TRANSACTIONS_SCHEMA
from tillstar.warehouse.dimensions import (
    CALENDAR,
    CUSTOMER,
    LAST_POSITION,
    Dimension,
    build_dimension,
    materialize_dimensions,
)
from tillstar.warehouse.marts import MARTS, with_dimension_keys

log = logging.getLogger(__name__)

OnMissing = Literal["fail", "skip"]


@dataclass(frozen=True)
class RefreshOptions:
    """Configuration for a mart refresh.

    ``on_invalid``: fail on invalid records, or quarantine them and continue.
    ``date_layouts``: fallback date formats such as ``M/d/yyyy``, tried in order after year-month-day.
    ``multi_line``: allow line breaks in quoted fields. Each file is then read by a single task.
    ``ordered``: write facts in input order and dimensions in order of first appearance, at the
    cost of a sort.
    ``keep_positions``: keep ``row_ordinal`` in the fact tables. Required for later appends.
    ``fixed_folders``: move the tables to their fixed folders. Disable this if renaming a folder
    copies it, as on object stores, or if readers need their files to stay in place during a refresh.
    """

    marts: tuple[str, ...] = tuple(MARTS)
    file_format: str = "parquet"
    on_invalid: OnInvalid = "fail"
    date_layouts: tuple[str, ...] = ()
    multi_line: bool = False
    ordered: bool = False
    keep_positions: bool = False
    fixed_folders: bool = True

    @property
    def extract_name(self) -> str:
        """The extract name, unique per set of marts so different marts can refresh concurrently."""
        return "_".join(["extract", *sorted(self.marts)])

    def table_settings(self) -> list:
        """Return the options that affect table output, which must match across a run's tasks."""
        settings = [
            self.file_format,
            self.multi_line,
            self.ordered,
            self.keep_positions,
        ]
        return [sorted(self.marts), list(self.date_layouts), *settings]


class Refresh:
    """A single refresh run. Create a new instance with the same ``run_id`` to resume it."""

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        options: RefreshOptions = RefreshOptions(),
        run_id: str | None = None,
    ):
        self.spark = spark
        self.destination = destination
        self.options = options
        self.run_id = run_id or uuid4().hex
        if not re.fullmatch(r"\w[\w.-]*", self.run_id):
            raise ValueError(
                f"a run id must be usable as a folder name, not {run_id!r}"
            )
        self.journal = Destination(spark, destination, log=f"_runs/{self.run_id}")
        if self.journal.notes.get("settings") not in (None, options.table_settings()):
            raise ConflictError(f"run {self.run_id} was started with other options")

        self._marts = [MARTS[name] for name in options.marts]
        self._facts = {mart.fact_table: mart for mart in self._marts}
        self._dimensions = {
            name: d for mart in self._marts for name, d in mart.dimensions.items()
        }

    @property
    def tables(self) -> list[str]:
        """The table names for this run, with the largest (the fact tables) first."""
        return [*self._facts, *self._dimensions]

    def count_rejected(self) -> int:
        """Return the number of records rejected during the extract."""
        return self.journal.read("rejected").count()

    def extract(self, source: str) -> None:
        """Stage the export with row positions and typed columns, replacing the previous extract."""
        if self.journal.notes.get("source", source) != source:
            raise ConflictError(f"run {self.run_id} was started from another source")
        if all(map(self.journal.holds, StagedTables._fields)):
            return
        name = self.options.extract_name
        rule = build_mart_rule(self.options.date_layouts)
        with job_scratch(self.spark), pin_file_splits(self.spark):
            records = read_export(self.spark, source, self.options.multi_line)
            staged = stage(conform(records, rule), self.journal, name)
        self._put_in_place({name: staged.accepted.plus(staged.rejected)})
        self._record(staged._asdict(), source=source)
        log.info("run %s extracted %s", self.run_id, source)

    def transform(self, on_missing: OnMissing = "fail") -> bool:
        """Validate the staged extract and build the tables. Return False if skipped for missing input."""
        if not self._has(StagedTables._fields, "staged extract", on_missing):
            return False
        enforce_invalid_policy(
            self.options.on_invalid, self.journal, self.journal.table("rejected")
        )
        self.build(self.journal.read("accepted"), self.journal.read("rejected"))
        return True

    def build(self, transactions: DataFrame, rejected_df: DataFrame) -> None:
        """Build the tables from typed, dated transactions, which are scanned multiple times.

        ``rejected_df`` is only used to compute the starting position for later appends.
        """

        def build_table(name: str) -> None:
            df = self._rows_of(name, transactions, dimension_dfs)
            table = self.journal.write(df, name, self.options.file_format)
            self._record({f"built/{name}": table})

        if pending_tables := [
            name for name in self.tables if not self.journal.holds(f"built/{name}")
        ]:
            with job_scratch(self.spark):
                dimension_dfs = self._store_dimensions(transactions)
                if (
                    self.options.keep_positions
                    and "last_position" not in self.journal.notes
                ):
                    positions_df = rejected_df.select(POSITION).union(
                        dimension_dfs[CALENDAR].select(LAST_POSITION)
                    )
                    self._record({}, last_position=last_position(positions_df))
                run_concurrently(self.spark, build_table, pending_tables)

    def load(
        self, only: Collection[str] | None = None, on_missing: OnMissing = "fail"
    ) -> bool:
        """Load all built tables, or those in ``only``. Once all are loaded, publish them together.

        Tables are built in their final format, so no data is rewritten. Return whether the run
        has been published.
        """
        if self.journal.notes.get("published"):
            return True
        if not self._has(
            [f"built/{name}" for name in self.tables], "built tables", on_missing
        ):
            return False
        tables_to_load = self.tables if only is None else only
        self._record(
            {
                f"loaded/{name}": self.journal.table(f"built/{name}")
                for name in tables_to_load
            }
        )
        if any(f"loaded/{name}" not in self.journal.tables for name in self.tables):
            return False
        self._publish()
        return True

    def _store_dimensions(self, transactions: DataFrame) -> dict[Dimension, DataFrame]:
        """Materialize non-customer dimensions in one scan, and customers if multiple marts use them.

        Customers grow with sales volume and would spread the other dimensions over many small files.
        """
        usage_counts = Counter(self._dimensions.values())
        small_dimensions = [
            dimension for dimension in usage_counts if dimension != CUSTOMER
        ]
        dimension_dfs = materialize_dimensions(
            transactions, small_dimensions, keep_last=self.options.keep_positions
        )
        if usage_counts[CUSTOMER] > 1:
            customers = build_dimension(
                transactions, CUSTOMER, keep_position=self.options.ordered
            )
            dimension_dfs[CUSTOMER] = materialize(customers, "customers")
        return dimension_dfs

    def _rows_of(
        self,
        name: str,
        transactions: DataFrame,
        dimension_dfs: Mapping[Dimension, DataFrame],
    ) -> DataFrame:
        if mart := self._facts.get(name):
            df = with_dimension_keys(
                transactions, {d: dimension_dfs[d] for d in mart.keyed_dimensions}
            )
            position_columns = [POSITION] if self.options.keep_positions else []
            columns = [*position_columns, *mart.fact_columns]
        else:
            dimension = self._dimensions[name]
            df = dimension_dfs.get(dimension) or build_dimension(
                transactions, dimension, True
            )
            columns = dimension.columns
        return (sort_for_write(df, POSITION) if self.options.ordered else df).select(
            *columns
        )

    def _publish(self) -> None:
        tables = {name: self.journal.table(f"loaded/{name}") for name in self.tables}
        quarantine_tables = {}
        if rejected := self.journal.tables.get("rejected"):
            quarantine = rejected.select(
                POSITION, "file_name", REJECT_REASON, "line_text"
            )
            quarantine_tables = {
                f"quarantine_{mart.name}": quarantine for mart in self._marts
            }
        last_position = self.journal.notes.get("last_position", 0)
        offsets = {mart.offset_note: last_position for mart in self._marts}
        Destination(self.spark, self.destination).publish(
            tables | quarantine_tables, **offsets
        )
        if rejected:
            # The previous extract contains the previous quarantine, so it could not be removed earlier.
            tables[self.options.extract_name] = self.journal.table("accepted").plus(
                rejected
            )
        self._put_in_place(tables)
        self._record({}, published=True)
        log.info("run %s published %s", self.run_id, ", ".join(self.options.marts))

    def _put_in_place(self, tables: Mapping[str, Table]) -> None:
        if self.options.fixed_folders:
            move_table = Destination(self.spark, self.destination).put_in_place
            run_concurrently(
                self.spark, lambda name: move_table(name, tables[name]), tables
            )

    def _record(self, tables: Mapping[str, Table], **metadata: Any) -> None:
        self.journal.publish(tables, settings=self.options.table_settings(), **metadata)

    def _has(
        self, entries: Collection[str], description: str, on_missing: OnMissing
    ) -> bool:
        if all(map(self.journal.holds, entries)):
            return True
        if on_missing != "skip":
            raise MissingInputError(f"run {self.run_id} has no {description}")
        log.warning(
            "run %s has no %s, so the task is skipped", self.run_id, description
        )
        return False


def refresh_marts(
    spark: SparkSession,
    source: str,
    destination: str,
    options: RefreshOptions = RefreshOptions(),
    run_id: str | None = None,
) -> Refresh:
    """Rebuild and publish the marts from a raw export. This is the daily job's entry point."""
    run = Refresh(spark, destination, options, run_id)
    run.extract(source)
    run.transform()
    run.load()
    return run


def read_extract(
    spark: SparkSession, destination: str, options: RefreshOptions = RefreshOptions()
) -> DataFrame:
    """Read the latest extract from any run, including the ``reject_reason`` column."""
    reader = spark.read.schema(f"{TRANSACTIONS_SCHEMA.toDDL()}, {REJECT_REASON} string")
    return reader.parquet(get_full_load_folder(destination, options.extract_name)).drop(
        "part"
    )


def publish_marts(
    transactions: DataFrame,
    destination: str,
    options: RefreshOptions = RefreshOptions(),
) -> None:
    """Rebuild and publish the marts from typed transactions with row positions, skipping null dates."""
    run = Refresh(transactions.sparkSession, destination, options)
    run.build(transactions.filter(isnotnull(DATE)), transactions.filter(isnull(DATE)))
    run.load()
