"""Bronze layer: deduplicate and load rows into the two raw tables, from feeds or other sources."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit, struct

from quoteloom.operators.latest import top_row_per_key
from quoteloom.schemas import MACRO_KEY, PRICE_KEY
from quoteloom.sources.macro_documents import OBSERVATION_ORDER
from quoteloom.sources.price_bars import BAR_ORDER
from quoteloom.storage.scratch import staged
from quoteloom.storage.tables import StoredTable


class DuplicateKeyError(ValueError):
    """Raised when a batch has duplicate keys and no ordering to resolve them."""


def deduplicate_prices(bars: DataFrame) -> DataFrame:
    """Return the latest raw row for each ticker and date, by fetch time and then landing ID."""
    return _get_latest_fetched_rows(bars, PRICE_KEY, BAR_ORDER)


def deduplicate_observations(observations: DataFrame) -> DataFrame:
    """Return the latest raw row for each series and date.

    A null is treated like any other value, so it overwrites the stored one.
    """
    return _get_latest_fetched_rows(observations, MACRO_KEY, OBSERVATION_ORDER)


def fetch_recency_order() -> list[Column | str]:
    """Return the sort columns that rank raw rows by fetch recency.

    Rows that did not come from a feed rank oldest, regardless of ``ingested_at``.
    """
    return [col("landing_id").isNotNull(), "ingested_at", "landing_id"]


def import_snapshot(table: StoredTable, rows: DataFrame) -> None:
    """Seed an empty table from an external snapshot. Do nothing if the table already has rows."""
    if table.is_empty():
        table.replace(rows.withColumn("landing_id", lit(None)))


def upsert_rows(table: StoredTable, rows: DataFrame, ingested_at: datetime) -> int:
    """Upsert typed rows, such as manual corrections, and return the number submitted.

    ``ingested_at`` is set on every row, even if its values did not change. A duplicate key or a
    null in a required column fails the whole batch.
    """
    audit_cols = {
        "ingested_at": lit(ingested_at),
        "landing_id": lit(None).cast("bigint"),
    }
    distinct_keys = count_distinct(struct(*table.layout.keys))
    with staged(rows.withColumns(audit_cols), "batch") as batch:
        row_count, key_count = batch.agg(count("*"), distinct_keys).first()
        if key_count < row_count:
            raise DuplicateKeyError(
                f"{row_count} rows for {table.path} have only {key_count} keys."
            )
        table.upsert_staged(batch)
    return row_count


def _get_latest_fetched_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    fetched_at_col, landing_id_col, *tie_breakers = order_by
    latest = top_row_per_key(df, keys, order_by).drop(*tie_breakers)
    return latest.withColumnsRenamed(
        {fetched_at_col: "ingested_at", landing_id_col: "landing_id"}
    )
