"""Fetch the tracked keys from the providers and land the responses as feed files.

Each key gets its own run, so one failing ticker among millions does not block the rest. Ids
continue from the highest already landed. Loads are upserts, so it is safe to refetch a key after an
interruption.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    explode,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from quoteloom import schemas
from quoteloom.operators.ordered import prepare_ordered_rows, position
from quoteloom.sources.downloads import Provider, download
from quoteloom.sources.folder import read_table, table_path
from quoteloom.sources.providers import chart_resource, series_resource, with_bars
from quoteloom.storage import files
from quoteloom.storage.scratch import materialize

# Each response reserves enough bar ids for 270 years of daily bars. Longer responses fail.
_BAR_IDS_PER_RESPONSE = 100_000


class FetchError(RuntimeError):
    """Raised when any key fails to fetch in strict mode. Nothing is landed."""


def get_tracked_tickers(runs: DataFrame) -> DataFrame:
    """Return the ``ticker`` and ``period`` of every watchlist entry in previous runs."""
    return runs.select(explode("tickers").alias("ticker"), "period")


def fetch_prices(
    tickers: DataFrame,
    provider: Provider,
    landing: str,
    fetched_at: datetime,
    strict: bool = False,
) -> DataFrame:
    """Fetch each ``ticker`` and ``period`` into ``landing`` and return a per-request report."""
    spark = tickers.sparkSession
    max_run_id = _get_max_id(spark, landing, "run_id", "price_runs", "price_feed")
    max_bar_id = _get_max_id(spark, landing, "bar_id", "price_feed")
    requests = _assign_request_ids(tickers, "ticker", "period").withColumns(
        {
            "run_id": max_run_id + col("number"),
            "first_bar_id": max_bar_id
            + 1
            + (col("number") - 1) * _BAR_IDS_PER_RESPONSE,
            "fetched_at": lit(fetched_at),
            "resource": chart_resource(col("ticker"), col("period")),
        }
    )
    size_error = when(array_size("bars") > _BAR_IDS_PER_RESPONSE, "TooManyBars")
    parsed = with_bars(download(requests, provider))
    responses = materialize(
        parsed.withColumn("error", coalesce("error", size_error)), "responses"
    )
    successful = _filter_successful_responses(responses, strict)

    bars = successful.select("*", posexplode("bars").alias("position", "bar")).select(
        "*", "bar.*"
    )
    runs = successful.withColumns(
        {"started_at": col("fetched_at"), "tickers": array("ticker")}
    )
    bar_id = col("first_bar_id") + col("position")
    # Write the bars first, since a run without bars would look like an empty response.
    _append_to_landing(bars.withColumn("bar_id", bar_id), landing, "price_feed")
    _append_to_landing(runs, landing, "price_runs")
    return _build_fetch_report(responses, "price_feed", "ticker", array_size("bars"))


def fetch_macro(
    series: DataFrame,
    provider: Provider,
    landing: str,
    fetched_at: datetime,
    since: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Fetch each ``series_id``'s raw document into ``landing`` and return a per-request report."""
    ids = {
        name: _get_max_id(series.sparkSession, landing, name, "macro_feed")
        + col("number")
        for name in ("doc_id", "run_id")
    }
    resource = series_resource(col("series_id"), lit(since))
    requests = _assign_request_ids(series, "series_id").withColumns(
        {**ids, "resource": resource}
    )
    responses = materialize(download(requests, provider), "documents")
    doc_columns = {"fetched_at": lit(fetched_at), "payload": col("body")}
    _append_to_landing(
        _filter_successful_responses(responses, strict).withColumns(doc_columns),
        landing,
        "macro_feed",
    )
    return _build_fetch_report(
        responses, "macro_feed", "series_id", col("body").isNotNull().cast("int")
    )


def _assign_request_ids(df: DataFrame, *columns: str) -> DataFrame:
    """Number the distinct, non-null requests from 1 without shuffling to a single partition."""
    requests = df.select(*columns).dropna().distinct().withColumn("queue", lit(0))
    return (
        prepare_ordered_rows(requests, ["queue"], columns)
        .scan(number=position())
        .rows()
        .drop("queue")
    )


def _filter_successful_responses(responses: DataFrame, strict: bool) -> DataFrame:
    has_error = col("error").isNotNull()
    if strict and (
        failure := responses.where(has_error).select("resource", "error").first()
    ):
        raise FetchError(f"{failure.resource} failed with {failure.error}")
    return responses.where(~has_error)


def _get_max_id(spark: SparkSession, landing: str, column: str, *tables: str) -> int:
    existing = [
        name for name in tables if files.exists(spark, table_path(landing, name))
    ]
    max_ids = [
        read_table(spark, landing, name).agg(F.max(column)).first()[0]
        for name in existing
    ]
    return max(filter(None, max_ids), default=0)


def _append_to_landing(df: DataFrame, landing: str, table: str) -> None:
    projected = df.select(*schemas.SCHEMAS_BY_NAME[table].names)
    projected.write.mode("append").parquet(table_path(landing, table))


def _build_fetch_report(
    responses: DataFrame, feed: str, key: str, row_count: Column
) -> DataFrame:
    landed_count = zeroifnull(when(col("error").isNull(), row_count))
    status = when(col("error").isNotNull(), "failed").when(landed_count == 0, "empty")
    return responses.select(
        lit(feed).alias("feed"),
        "run_id",
        col(key).alias("key"),
        "resource",
        status.otherwise("landed").alias("status"),
        "attempts",
        landed_count.alias("records"),
        "error",
    )
