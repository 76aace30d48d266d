"""Risk metrics per asset: drawdown, volatility and market beta."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    regr_intercept,
    regr_r2,
    regr_slope,
    sqrt,
    struct,
    when,
)

from quoteloom.analytics.returns import along_history, returns
from quoteloom.functions.numbers import is_positive
from quoteloom.operators.smoothing import with_exponential_mean
from quoteloom.schemas import PRICE_KEY


def compute_max_drawdowns(prices: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown with its peak, trough and first recovery dates.

    Ties resolve to the earliest trough and peak. The dates are null for tickers with no drawdown.
    """
    cumulative_window = along_history().rowsBetween(Window.unboundedPreceding, 0)
    full_window = along_history().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    close = col("close")
    fecha = col("fecha")
    trough = col("worst")
    drawdown = struct((close / col("peak") - 1).alias("drawdown"), "fecha", "peak")
    has_drawdown = trough["drawdown"] < 0
    at_or_above_peak = has_drawdown & (close >= trough["peak"])
    return (
        prices.where(is_positive(close))
        .withColumn("peak", F.max("close").over(cumulative_window))
        .withColumn("worst", F.min(drawdown).over(full_window))
        .groupBy("ticker")
        .agg(
            F.min(trough["drawdown"]).alias("max_drawdown"),
            F.min(when(at_or_above_peak, fecha)).alias("peak_fecha"),
            F.min(when(has_drawdown, trough["fecha"])).alias("trough_fecha"),
            F.min(when(at_or_above_peak & (fecha > trough["fecha"]), fecha)).alias(
                "recovery_fecha"
            ),
        )
    )


def compute_ewma_volatility(prices: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute volatility as the square root of the EWMA of squared log returns, not annualized."""
    squared_return = col("log_return") * col("log_return")
    log_returns = returns(prices).select(*PRICE_KEY, "log_return")
    smoothed = with_exponential_mean(
        log_returns, "ticker", "fecha", squared_return, decay, "variance"
    )
    return smoothed.select(*log_returns.columns, sqrt("variance").alias("volatility"))


def compute_market_betas(
    prices: DataFrame, benchmark: str, min_days: int = 30
) -> DataFrame:
    """Fit an OLS regression of each non-benchmark ticker's log returns on the benchmark's.

    The benchmark has one return per day regardless of data volume, so it is broadcast. This lets
    the regression reuse the shuffle that computed the returns.
    """
    daily_returns = returns(prices)
    market_returns = daily_returns.where(col("ticker") == benchmark).select(
        "fecha", col("log_return").alias("market_return")
    )
    regression_cols = ("log_return", "market_return")
    asset_varies, market_varies = (
        F.min(name) < F.max(name) for name in regression_cols
    )
    return (
        daily_returns.where(col("ticker") != benchmark)
        .join(broadcast(market_returns), "fecha")
        .groupBy("ticker")
        .agg(
            count("*").alias("n_days"),
            regr_intercept(*regression_cols).alias("alpha"),
            regr_slope(*regression_cols).alias("beta"),
            when(asset_varies, regr_r2(*regression_cols)).alias("r_squared"),
            market_varies.alias("market_varies"),
        )
        .where((col("n_days") >= min_days) & col("market_varies"))
        .drop("market_varies")
    )
