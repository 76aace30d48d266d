"""Completeness audits: stale metrics, time series gaps and feed coverage."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    last,
    lead,
    lit,
    median,
    struct,
    substring,
    trunc,
    xxhash64,
)

from quoteloom.functions.dates import utc_date, weekdays_between
from quoteloom.models.overview import FX, MACRO, METRIC_KEY, PRICE, to_metric_schema
from quoteloom.models.venues import filter_valid_quotes
from quoteloom.operators.stack import union_by_name
from quoteloom.storage.scratch import materialize

# 2**14 registers give a standard error of 0.8% in at most 16 KB per sketch.
_SKETCH_BITS = 14


def compute_staleness(
    prices: DataFrame,
    observations: DataFrame,
    rates: DataFrame,
    grace_days: int = 7,
    max_missed_releases: int = 3,
) -> DataFrame:
    """Compute each metric's lag behind the freshest metric of its type and flag stale ones.

    A metric is stale once its age exceeds both ``grace_days`` and ``max_missed_releases`` times
    its median reporting interval, so a yearly series gets a higher threshold than a daily one.
    """
    metric_dates = union_by_name(
        to_metric_schema(df, metric_type).select(*METRIC_KEY, "fecha")
        for metric_type, df in {
            PRICE: prices,
            MACRO: observations.where(col("valor").isNotNull()),
            FX: filter_valid_quotes(rates).dropDuplicates(["casa", "fecha"]),
        }.items()
    )
    previous_date = lag("fecha").over(Window.partitionBy(*METRIC_KEY).orderBy("fecha"))
    metric_stats = materialize(
        metric_dates.withColumn("gap", datediff("fecha", previous_date))
        .groupBy(*METRIC_KEY)
        .agg(F.max("fecha").alias("last_fecha"), median("gap").alias("usual_gap_days")),
        "rhythms",
    )
    latest_by_type = metric_stats.groupBy("metric_type").agg(
        F.max("last_fecha").alias("freshest")
    )
    age = datediff("freshest", "last_fecha")
    max_age = greatest(lit(grace_days), max_missed_releases * col("usual_gap_days"))
    return metric_stats.join(broadcast(latest_by_type), "metric_type").select(
        *METRIC_KEY,
        "last_fecha",
        age.alias("age_days"),
        "usual_gap_days",
        (age > max_age).alias("stale"),
    )


def find_calendar_gaps(
    prices: DataFrame, max_gap_days: int = 4, until: date | None = None
) -> DataFrame:
    """Return gaps between consecutive bars exceeding ``max_gap_days`` (by default a long weekend).

    If ``until`` is set, a bar is expected on that date, so trailing gaps are also reported.
    A trailing gap includes ``until``, and its ``next_fecha`` is the following day.
    """
    start_date = col("after_fecha")
    end_date = col("next_fecha")
    next_bar_date = lead("fecha").over(Window.partitionBy("ticker").orderBy("fecha"))
    intervals = prices.select(
        "ticker",
        col("fecha").alias("after_fecha"),
        coalesce(next_bar_date, date_add(lit(until), 1)).alias("next_fecha"),
        datediff(coalesce(next_bar_date, lit(until)), "fecha").alias("silence"),
    )
    return (
        intervals.where(col("silence") > max_gap_days)
        .drop("silence")
        .withColumns(
            {
                "missing_days": datediff(end_date, start_date) - 1,
                "missing_weekdays": weekdays_between(start_date, end_date),
            }
        )
    )


def find_consecutive_nulls(observations: DataFrame) -> DataFrame:
    """Return each run of consecutive nulls, the preceding value, and whether it ends the series."""
    series_window = Window.partitionBy("series_id").orderBy("fecha")
    cumulative_window = series_window.rowsBetween(Window.unboundedPreceding, 0)
    annotated = observations.withColumns(
        {
            "values_seen": count("valor").over(cumulative_window),
            "valor_before": last("valor", ignorenulls=True).over(cumulative_window),
            "ends_series": lead("fecha").over(series_window).isNull(),
        }
    )
    return (
        annotated.where(col("valor").isNull())
        .groupBy("series_id", "values_seen")
        .agg(
            F.min("fecha").alias("first_fecha"),
            F.max("fecha").alias("last_fecha"),
            count("*").alias("n_missing"),
            any_value("valor_before").alias("valor_before"),
            bool_or("ends_series").alias("still_open"),
        )
        .drop("values_seen")
    )


def estimate_feed_coverage(feed: DataFrame) -> DataFrame:
    """Estimate the distinct tickers and ticker-days fetched per UTC day, per week and overall.

    Daily HyperLogLog sketches are merged for the weekly and overall estimates, so only a few
    kilobytes per task and day are shuffled.
    """
    ticker_day_hash = xxhash64("ticker", substring("ts", 1, 10))
    daily_sketches = (
        feed.where(col("ticker").isNotNull() & col("ts").isNotNull())
        .groupBy(utc_date(col("fetched_at")).alias("day"))
        .agg(
            count("*").alias("feed_rows"),
            hll_sketch_agg(xxhash64("ticker"), _SKETCH_BITS).alias("tickers"),
            hll_sketch_agg(ticker_day_hash, _SKETCH_BITS).alias("ticker_days"),
        )
    )
    grains = {
        "day": col("day"),
        "week": trunc("day", "week"),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period"))
        for grain, start in grains.items()
    ]
    return (
        daily_sketches.select("*", inline(array(*periods)))
        .groupBy("grain", "period")
        .agg(
            coalesce("period", F.min("day")).alias("period_start"),
            F.sum("feed_rows").alias("feed_rows"),
            hll_sketch_estimate(hll_union_agg("tickers")).alias("tickers"),
            hll_sketch_estimate(hll_union_agg("ticker_days")).alias("ticker_days"),
        )
        .drop("period")
    )
