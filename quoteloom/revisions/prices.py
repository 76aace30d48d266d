"""Revisions of daily bars."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from quoteloom.operators.latest import top_row_per_key
from quoteloom.operators.skew import salted_join
from quoteloom.operators.versions import build_version_history
from quoteloom.schemas import MEASURES, PRICE_KEY
from quoteloom.sources.price_bars import BAR_ORDER


def compute_change_set(bars: DataFrame, prices: DataFrame) -> DataFrame:
    """Classify the latest bar per key as ``insert``, ``update`` or ``unchanged``."""
    new = struct(*MEASURES).alias("new")
    old = struct(*MEASURES).alias("old")
    latest_bars = top_row_per_key(bars, PRICE_KEY, BAR_ORDER).select(
        *PRICE_KEY, "run_id", new
    )
    change_type = (
        when(col("old").isNull(), "insert")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("update")
    )
    return latest_bars.join(
        prices.select(*PRICE_KEY, old), list(PRICE_KEY), "left"
    ).select(
        *PRICE_KEY,
        change_type.alias("change_type"),
        "run_id",
        col("old.close").alias("old_close"),
        col("new.close").alias("new_close"),
    )


def build_bar_versions(bars: DataFrame, prices: DataFrame) -> DataFrame:
    """Build the version history of each bar, starting from its stored version."""
    distinct_bars = bars.select(*PRICE_KEY, *MEASURES, *BAR_ORDER).distinct()
    versions = build_version_history(
        prices, distinct_bars, PRICE_KEY, MEASURES, BAR_ORDER, "ingested_at"
    )
    return versions.drop("delivered")


def find_close_mismatches(bars: DataFrame, prices: DataFrame) -> DataFrame:
    """Return distinct bars whose close differs from the stored close for the same ticker and date.

    Hot (ticker, date) join keys are salted to handle skew, which requires scanning ``bars`` twice.
    """
    stored = prices.select(*PRICE_KEY, col("close").alias("stored_close"))
    new_close = col("close").alias("new_close")
    return (
        salted_join(bars, stored, PRICE_KEY)
        .where(col("close") != col("stored_close"))
        .select("bar_id", *PRICE_KEY, "fetched_at", "stored_close", new_close)
        .dropDuplicates(["bar_id"])
    )
