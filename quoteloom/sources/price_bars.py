"""Read and validate raw daily price bars.

A bar with a missing measure is *incomplete*: this is normal in market data, so it is skipped. A
complete bar without a ticker, a valid date or a valid volume is *invalid*: this indicates an
upstream failure, so a batch load rejects the bar's entire run. Prices are not range-checked, since
zero and negative prices do occur.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, first, when

from quoteloom import schemas
from quoteloom.functions.dates import trading_date
from quoteloom.functions.numbers import is_missing, truncate_to_bigint
from quoteloom.schemas import MEASURES, PRICE_COLUMNS

INCOMPLETE = "incomplete"

# Deduplication order: for each ticker and date, the bar that sorts last is the latest.
BAR_ORDER = ("fetched_at", "bar_id")


def read_price_feed(
    spark: SparkSession,
    location: str | None,
    source_format: str = "parquet",
    **options: str
) -> DataFrame:
    """Read raw bars from landed Parquet files or any other Spark data source."""
    reader = (
        spark.read.format(source_format).schema(schemas.PRICE_FEED).options(**options)
    )
    return reader.load(location)


def rejection_reason() -> Column:
    """Return the first rejection reason for a raw bar, or null if it is valid."""
    is_incomplete = reduce(or_, [is_missing(col(measure)) for measure in MEASURES])
    return (
        when(is_incomplete, INCOMPLETE)
        .when(col("ticker").isNull(), "missing_ticker")
        .when(trading_date(col("ts")).isNull(), "bad_date")
        .when(truncate_to_bigint(col("volume")).isNull(), "bad_volume")
    )


def good_bars(feed: DataFrame) -> DataFrame:
    """Return the valid bars as typed records, without deduplicating them."""
    return feed.where(rejection_reason().isNull()).select(
        "bar_id",
        "run_id",
        "fetched_at",
        "ticker",
        trading_date(col("ts")).alias("fecha"),
        *PRICE_COLUMNS,
        truncate_to_bigint(col("volume")).alias("volume"),
    )


def rejected_bars(feed: DataFrame) -> DataFrame:
    """Return distinct rejected bars with their raw values, ``reason`` and ``fails_run`` flag."""
    return (
        feed.withColumn("reason", rejection_reason())
        .where(col("reason").isNotNull())
        .distinct()
        .withColumn("fails_run", col("reason") != INCOMPLETE)
    )


def find_empty_histories(runs: DataFrame, feed: DataFrame) -> DataFrame:
    """Return each run's requested tickers that have no bars, valid or rejected."""
    requested = runs.select(
        "run_id", explode("tickers").alias("ticker"), "period", "started_at"
    )
    distinct_requested = (
        requested.where(col("ticker").isNotNull())
        .groupBy("run_id", "ticker")
        .agg(first("period").alias("period"), first("started_at").alias("started_at"))
    )
    received = feed.select("run_id", "ticker").distinct()
    return distinct_requested.join(received, ["run_id", "ticker"], "left_anti")
