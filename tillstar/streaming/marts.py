"""Incrementally load marts and dimensions from the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, min_by, struct
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions.dates import DATE
from tillstar.ingest.conform import REJECT_REASON
from tillstar.operators.lookup import anti_join, semi_join
from tillstar.plans.append import extend_mart, get_new_transactions
from tillstar.runtime.scratch import materialize
from tillstar.schema import TRANSACTION_COLUMNS
from tillstar.sources.destination import Destination, Table
from tillstar.streaming.batches import publish_batches, publish_deduplicated_batches
from tillstar.warehouse.dimensions import CUSTOMER
from tillstar.warehouse.marts import Mart

FIRST_PURCHASES = "first_purchases"


def start_mart(
    feed: DataFrame, destination: str, mart: Mart, every: str | None = None
) -> StreamingQuery:
    """Append the feed to a mart, which may start empty. Rows with a null date are quarantined.

    A new member's surrogate key is its first ``seq_no`` plus the maximum position in the mart's
    initial load. Keys never change, so the result matches a full rebuild as long as rows are first
    delivered in ``seq_no`` order. Rows already stored by an earlier append are skipped.
    """
    quarantine_table = f"quarantine_{mart.name}_feed"

    def append_batch(batch: DataFrame, published: Destination) -> dict[str, Table]:
        rejected = batch.filter(isnull(DATE)).withColumn(
            REJECT_REASON, lit(f"{DATE}:missing")
        )
        tables = extend_mart(
            get_new_transactions(batch, published, mart), published, mart
        )
        return tables | {
            quarantine_table: published.extended(quarantine_table, rejected)
        }

    transactions = feed.select("seq_no", "entered_at", *TRANSACTION_COLUMNS)
    return publish_deduplicated_batches(
        transactions, destination, f"{mart.name}_mart", append_batch, every
    )


def start_new_customers(
    feed: DataFrame, destination: str, every: str | None = None
) -> StreamingQuery:
    """Insert each new customer in the feed into the published customer dimension exactly once.

    Their first purchases are logged. If an earlier purchase arrives late, another entry is added.
    """
    join_keys = [CUSTOMER.member]

    def insert_new_customers(
        batch: DataFrame, published: Destination
    ) -> dict[str, Table]:
        first_purchases = materialize(_get_first_purchases(batch), "sightings")
        logged_purchases = semi_join(
            first_purchases,
            published.read_or_empty(FIRST_PURCHASES, first_purchases),
            join_keys,
        )
        min_seq_nos = logged_purchases.groupBy(*join_keys).agg(
            F.min("first_seq_no").alias("so_far")
        )
        earlier_purchases = (
            first_purchases.join(min_seq_nos, join_keys)
            .filter("first_seq_no < so_far")
            .drop("so_far")
        )
        new_customers = anti_join(
            first_purchases, published.read(CUSTOMER.table), join_keys
        )
        return {
            CUSTOMER.table: published.extended(
                CUSTOMER.table, new_customers.select(*join_keys)
            ),
            FIRST_PURCHASES: published.extended(
                FIRST_PURCHASES, new_customers.unionByName(earlier_purchases)
            ),
        }

    purchases = feed.dropna(subset=[*join_keys, DATE]).select(
        *join_keys, col("seq_no").alias("first_seq_no"), DATE, "city"
    )
    return publish_batches(
        purchases, destination, "new_customers", insert_new_customers, every
    )


def read_new_customers(published: Destination) -> DataFrame:
    """Return the first purchase of each customer added from the feed."""
    return _get_first_purchases(published.read(FIRST_PURCHASES))


def _get_first_purchases(purchases: DataFrame) -> DataFrame:
    first_purchase = min_by(struct("first_seq_no", DATE, "city"), "first_seq_no").alias(
        "first"
    )
    return (
        purchases.groupBy(CUSTOMER.member)
        .agg(first_purchase)
        .select(CUSTOMER.member, "first.*")
    )
