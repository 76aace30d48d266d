"""Streaming monitors for the price feed and the request log.

Counts are recomputed rather than incremented, so a replayed batch is not double-counted. Each batch
writes its own partitions to a narrow ledger table, one per day, and leaves the others untouched.
Only the affected hours are then re-aggregated, and Parquet statistics skip files for other hours.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    lit,
    min_by,
    timestamp_seconds,
    unix_date,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from quoteloom import schemas
from quoteloom.functions.dates import utc_date, utc_hour
from quoteloom.revisions.prices import find_close_mismatches
from quoteloom.serving.lookups import price_request_outcomes, build_trading_calendars
from quoteloom.sources.price_bars import INCOMPLETE, good_bars, rejection_reason
from quoteloom.storage.scratch import materialize, staged
from quoteloom.storage.tables import StoredTable
from quoteloom.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    read_landing_stream,
    start_job,
)
from quoteloom.warehouse import FETCH_WEEK_PARTITION_EXPR, Warehouse

_BATCH_BITS = 32
_DAY_BATCH_PARTITION_EXPR = f"shiftleft(floor(hour / 24), {_BATCH_BITS}) + batch_id"


def revision_alerts_table(warehouse: Warehouse) -> StoredTable:
    """Return the alerts table: one row per incoming bar whose close differs from the stored one."""
    columns = (
        "bar_id bigint, ticker string, fecha date, fetched_at timestamp, stored_close double, "
        "new_close double"
    )
    return warehouse.table(
        "live/revision_alerts", columns, ("bar_id",), FETCH_WEEK_PARTITION_EXPR
    )


def feed_health_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of hourly counts: distinct bars and tickers, duplicates and rejects."""
    columns = (
        "hour_start timestamp, bars bigint, redelivered bigint, tickers bigint, "
        "incomplete bigint, invalid bigint"
    )
    return warehouse.table("live/feed_health", columns, ("hour_start",))


def lookup_outcomes_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of distinct price request counts by date and status."""
    columns = "request_date date, status string, requests bigint"
    return warehouse.table("live/lookup_outcomes", columns, ("request_date", "status"))


def start_revision_alerts(
    warehouse: Warehouse, feed: str, prices: DataFrame, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a job that writes an alert to `revision_alerts_table` per bar with a revised close."""
    alerts_table = revision_alerts_table(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Distinct dates are few enough to collect, and filtering on them avoids a full scan.
        epoch_days = [
            day for (day,) in batch_df.select(unix_date("fecha")).distinct().collect()
        ]
        date_filter = col("fecha").isin(
            [date_from_unix_date(lit(day)) for day in epoch_days]
        )
        alerts_table.upsert(find_close_mismatches(batch_df, prices.where(date_filter)))

    valid_bars = good_bars(
        read_landing_stream(warehouse.spark, feed, schemas.PRICE_FEED, pace)
    )
    stream = valid_bars.select("bar_id", "fetched_at", *schemas.PRICE_KEY, "close")
    return start_job(warehouse, "revision_alerts", stream, process_batch, pace)


def start_feed_health(
    warehouse: Warehouse, feed: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a job that updates `feed_health_table` with exact metrics per UTC fetch hour."""
    metrics_table = feed_health_table(warehouse)
    ledger = warehouse.table(
        "live/feed_health_ledger",
        "hour bigint, bar_id bigint, ticker string, reason string, copies bigint, batch_id bigint",
        keys=("hour", "bar_id", "batch_id"),
        partition=_DAY_BATCH_PARTITION_EXPR,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        delivery_counts = batch_df.groupBy(*batch_df.columns).agg(
            count("*").alias("copies")
        )
        metrics_table.upsert(
            _aggregate_hourly_metrics(_update_ledger(ledger, delivery_counts, batch_id))
        )

    stream = read_landing_stream(
        warehouse.spark, feed, schemas.PRICE_FEED, pace
    ).select(
        _epoch_hour("fetched_at"),
        "bar_id",
        "ticker",
        rejection_reason().alias("reason"),
    )
    return start_job(warehouse, "feed_health", stream, process_batch, pace)


def start_lookup_outcomes(
    warehouse: Warehouse,
    request_log: str,
    prices: DataFrame,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a job that updates `lookup_outcomes_table`: distinct requests by UTC day and status."""
    daily_table = lookup_outcomes_table(warehouse)
    ledger = warehouse.table(
        "live/lookup_outcomes_ledger",
        "hour bigint, request_id bigint, status string, batch_id bigint",
        keys=("hour", "request_id", "batch_id"),
        partition=_DAY_BATCH_PARTITION_EXPR,
    )
    columns = "hour bigint, status string, requests bigint"
    hourly_table = warehouse.table(
        "live/lookup_outcomes_hourly", columns, ("hour", "status")
    )
    calendars = materialize(build_trading_calendars(prices), "calendars")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        outcomes = price_request_outcomes(batch_df, calendars)
        ledger_entries = outcomes.select(
            _epoch_hour("requested_at"), "request_id", "status"
        )
        # A duplicate request keeps its first status, even if the job now sees newer prices.
        first_status = min_by("status", "batch_id").alias("status")
        deduplicated = (
            _update_ledger(ledger, ledger_entries, batch_id)
            .groupBy("hour", "request_id")
            .agg(first_status)
        )
        hourly_table.upsert(
            deduplicated.groupBy("hour", "status").agg(count("*").alias("requests"))
        )
        daily_groups = hourly_table.read().groupBy(
            utc_date(_hour_start()).alias("request_date"), "status"
        )
        daily_table.replace(daily_groups.agg(F.sum("requests").alias("requests")))

    stream = read_landing_stream(
        warehouse.spark, request_log, schemas.PRICE_REQUESTS, pace
    )
    return start_job(warehouse, "lookup_outcomes", stream, process_batch, pace)


def _epoch_hour(timestamp_col: str) -> Column:
    """Convert a timestamp column to whole hours since the Unix epoch."""
    return (
        (unix_seconds(utc_hour(col(timestamp_col))) / 3600).cast("long").alias("hour")
    )


def _hour_start() -> Column:
    return timestamp_seconds(col("hour") * 3600)


def _update_ledger(ledger: StoredTable, entries: DataFrame, batch_id: int) -> DataFrame:
    """Write a batch's entries to the ledger and return all ledger rows for the affected hours."""
    with staged(entries.withColumn("batch_id", lit(batch_id)), "lines") as batch_df:
        hours = [hour for (hour,) in batch_df.select("hour").distinct().collect()]
        days = {hour // 24 for hour in hours}
        ledger.replace(batch_df, {(day << _BATCH_BITS) + batch_id for day in days})
    day_partitions = {
        partition
        for partition in ledger.partitions()
        if partition >> _BATCH_BITS in days
    }
    return ledger.read(day_partitions).where(col("hour").isin(hours))


def _aggregate_hourly_metrics(delivery_counts: DataFrame) -> DataFrame:
    distinct_bars = delivery_counts.groupBy("hour", "bar_id", "ticker", "reason").agg(
        F.sum("copies").alias("copies")
    )
    return distinct_bars.groupBy(_hour_start().alias("hour_start")).agg(
        count("*").alias("bars"),
        F.sum(col("copies") - 1).alias("redelivered"),
        count_distinct("ticker").alias("tickers"),
        count_if(col("reason") == INCOMPLETE).alias("incomplete"),
        count_if(col("reason") != INCOMPLETE).alias("invalid"),
    )
