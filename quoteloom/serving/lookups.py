"""Batch lookups for tables of client requests.

Requests are deduplicated first. They are skewed toward a few hot keys, so every join here is
salted. The stored side needs no skew handling because each key has at most one row per day.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    try_element_at,
    unix_date,
    when,
)

from quoteloom.functions.arrays import count_at_or_below
from quoteloom.operators.skew import salted_join
from quoteloom.schemas import MEASURES, PRICE_KEY
from quoteloom.storage.scratch import materialize

OK = "ok"
EMPTY = "empty"
NOT_FOUND = "not_found"

_DAYS_IN_CALENDAR = date.max.toordinal()
_DAYS_PER_BIN = 32


def join_requests_to_prices(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the bars in each request's date range. Bounds are inclusive; null means unbounded.

    This is a binned range join: each request is clamped to its ticker's history and joined on the
    date bins it spans. It therefore matches at most two bins' worth of bars outside its range,
    regardless of the length of that history.
    """
    unique_requests = requests.select(
        "request_id", "ticker", "desde", "hasta"
    ).distinct()
    date_range_aggs = F.min("fecha").alias("first"), F.max("fecha").alias("last")
    date_ranges = prices.groupBy("ticker").agg(*date_range_aggs)
    bounds = {"desde": greatest("desde", "first"), "hasta": least("hasta", "last")}
    clamped = (
        salted_join(unique_requests, date_ranges, "ticker")
        .withColumns(bounds)
        .where("desde <= hasta")
    )
    bins = explode(sequence(_date_bin("desde"), _date_bin("hasta")))
    binned = materialize(clamped.drop("first", "last"), "requests").withColumn(
        "date_bin", bins
    )
    bars = prices.select(*PRICE_KEY, *MEASURES, _date_bin("fecha").alias("date_bin"))
    joined = salted_join(binned, bars, ["ticker", "date_bin"], fans_out=True)
    in_range = col("fecha").between(col("desde"), col("hasta"))
    return joined.where(in_range).select("request_id", *PRICE_KEY, *MEASURES)


def check_ticker_existence(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """Flag whether each request's ticker has prices. A catalog entry alone does not count."""
    tickers = prices.select("ticker").distinct().withColumn("known", lit(True))
    unique_requests = requests.select("request_id", "ticker").distinct()
    joined = salted_join(unique_requests, tickers, "ticker", "left")
    return joined.select(
        "request_id", "ticker", col("known").isNotNull().alias("known")
    )


def build_trading_calendars(prices: DataFrame) -> DataFrame:
    """Collect each ticker's bar dates into a sorted ``days`` array."""
    return prices.groupBy("ticker").agg(sort_array(collect_list("fecha")).alias("days"))


def price_request_outcomes(requests: DataFrame, calendars: DataFrame) -> DataFrame:
    """Return each request with its ``status`` and the row count and date range of its result.

    The result is never materialized: two binary searches in the output of `build_trading_calendars`
    find its bounds, so the cost does not grow with the length of the requested ranges.
    """
    days = col("days")
    end_date = coalesce("hasta", try_element_at(days, lit(-1)))
    with_offsets = salted_join(
        requests.distinct(), calendars, "ticker", "left"
    ).withColumns(
        {
            "days_before": count_at_or_below(
                days, date_sub("desde", 1), _DAYS_IN_CALENDAR
            ),
            "days_through": count_at_or_below(days, end_date, _DAYS_IN_CALENDAR),
        }
    )
    row_count = greatest(col("days_through") - col("days_before"), lit(0))
    has_rows = row_count > 0
    status = (
        when(has_rows, OK).when(col("days").isNotNull(), EMPTY).otherwise(NOT_FOUND)
    )
    return with_offsets.select(
        *requests.columns,
        status.alias("status"),
        row_count.cast("bigint").alias("row_count"),
        when(has_rows, get("days", "days_before")).alias("first_fecha"),
        when(has_rows, get("days", col("days_through") - 1)).alias("last_fecha"),
    )


def macro_request_outcomes(requests: DataFrame, observations: DataFrame) -> DataFrame:
    """Return each request with its ``status`` and result row count, including null values."""
    row_counts = observations.groupBy("series_id").agg(count("*").alias("row_count"))
    unique_requests = requests.select("request_id", "series_id").distinct()
    return salted_join(unique_requests, row_counts, "series_id", "left").select(
        "request_id",
        "series_id",
        when(col("row_count").isNull(), NOT_FOUND).otherwise(OK).alias("status"),
        coalesce("row_count", lit(0)).alias("row_count"),
    )


def _date_bin(column: str) -> Column:
    return floor(unix_date(column) / _DAYS_PER_BIN)
