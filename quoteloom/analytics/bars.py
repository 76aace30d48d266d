"""Resampled OHLCV bars and rolling statistics for charts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    max_by,
    min_by,
    row_number,
    stddev_samp,
    struct,
    trunc,
    unix_date,
    when,
)

from quoteloom.analytics.returns import closes_with_returns
from quoteloom.schemas import PRICE_KEY
from quoteloom.session import shuffle_width

GRAINS = ("week", "month", "quarter", "year")

_DAYS_IN_52_WEEKS = 364


def resample_bars(
    prices: DataFrame, grains: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Resample daily bars to each of the given `GRAINS` in a single scan.

    Weeks start on Monday. Total volume is null if it overflows a bigint.
    """
    if not grains or not set(grains) <= set(GRAINS):
        raise ValueError(f"Choose grains from {GRAINS}, not {grains}.")
    periods = [
        struct(lit(grain).alias("grain"), trunc("fecha", grain).alias("period_start"))
        for grain in grains
    ]
    return (
        prices.select("*", inline(array(*periods)))
        .groupBy("grain", "ticker", "period_start")
        .agg(
            min_by("open", "fecha").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", "fecha").alias("close"),
            F.sum(col("volume").cast("decimal(20,0)"))
            .try_cast("bigint")
            .alias("volume"),
            count("*").alias("n_bars"),
        )
    )


def compute_rolling_stats(prices: DataFrame) -> DataFrame:
    """Compute 20- and 50-bar moving averages, 20-bar volatility and the 52-week closing range.

    Statistics over a fixed number of bars are null until the window is full.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("day")
    window_52w = ticker_window.rangeBetween(1 - _DAYS_IN_52_WEEKS, 0)
    close_count = row_number().over(ticker_window)

    def rolling_agg(statistic: Column, window_size: int, value_count: Column) -> Column:
        return when(
            value_count >= window_size,
            statistic.over(ticker_window.rowsBetween(1 - window_size, 0)),
        )

    # Repartition explicitly: sliding windows cost far more per byte than AQE assumes when it
    # coalesces partitions.
    repartitioned = prices.repartition(shuffle_width(prices.sparkSession), "ticker")
    closes = closes_with_returns(repartitioned).withColumn("day", unix_date("fecha"))
    return closes.select(
        *PRICE_KEY,
        rolling_agg(avg("close"), 20, close_count).alias("sma_20"),
        rolling_agg(avg("close"), 50, close_count).alias("sma_50"),
        rolling_agg(stddev_samp("log_return"), 20, close_count - 1).alias(
            "volatility_20"
        ),
        F.max("close").over(window_52w).alias("high_52w"),
        F.min("close").over(window_52w).alias("low_52w"),
    )
