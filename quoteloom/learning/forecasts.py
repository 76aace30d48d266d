"""Forecast backtests. Features use only past data, and holdout rows are excluded from training."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    exp,
    floor,
    lag,
    log,
    percentile,
    row_number,
    stddev_samp,
    try_divide,
    var_pop,
)

from quoteloom.analytics.macro import filter_finite_observations
from quoteloom.analytics.returns import along_history, returns
from quoteloom.functions.numbers import clip, finite_or_null
from quoteloom.learning.linear import fit_ridge_regression
from quoteloom.schemas import MACRO_KEY
from quoteloom.storage.scratch import materialize

_STEP_FEATURES = ("drift", "steady_drift", "reversion", "last_surprise")
_HALF_WEIGHT_STEPS = 12
_STEP_LIMIT = 5.0

_VOLATILITY_FEATURES = ("last_block", "block_before")
_VOLATILITY_FLOOR = 1e-6
_LOG_RATIO_LIMIT = 1.0


def backtest_next_value(
    observations: DataFrame, holdout_size: int = 6, min_values: int = 30
) -> DataFrame:
    """Return a one-step-ahead ``forecast`` for the last ``holdout_size`` values of each series.

    Series shorter than ``min_values`` are skipped. Steps (first differences) are scaled by the
    series' expanding mean absolute step, so one pooled regression fits series of any magnitude.
    The features are drift, mean reversion and the previous step's deviation from the drift. Each
    series has roughly equal total weight regardless of length. Early steps are downweighted
    because their scale and features are estimated from few values.
    """
    features_df = materialize(
        _build_step_features(observations, min_values), "macro-features"
    )
    is_holdout = col("number") > col("n_values") - holdout_size
    previous = col("previous_valor")
    train_df = features_df.where(~is_holdout & previous.isNotNull())
    warmup_weight = 1 / (1 + (_HALF_WEIGHT_STEPS / col("number")) ** 4)
    predicted_step = fit_ridge_regression(
        train_df, _STEP_FEATURES, "next_step", weight=warmup_weight / col("n_values")
    )
    forecast = coalesce(
        finite_or_null(previous + col("unit") * predicted_step), previous
    )
    backtest_df = features_df.where(is_holdout).withColumn("forecast", forecast)
    return backtest_df.select(*MACRO_KEY, "valor", "previous_valor", "forecast")


def backtest_volatility(
    prices: DataFrame, horizon: int = 20, min_returns: int = 120
) -> DataFrame:
    """Return ``realized`` and ``forecast`` volatility for each ticker's last ``horizon`` returns.

    Each history is split into blocks of that length, counting back from the end. The baseline is
    the median volatility of all earlier blocks, which is robust to bad ticks. A regression on those
    blocks estimates the persistence of recent deviations from the baseline.
    """
    blocks_df = materialize(
        _build_volatility_features(prices, horizon, min_returns), "volatility-features"
    )
    train_df = blocks_df.where((col("age") > 0) & col("usual").isNotNull())
    predicted_deviation = fit_ridge_regression(
        train_df, _VOLATILITY_FEATURES, "departure"
    )
    return blocks_df.where(col("age") == 0).select(
        "ticker",
        col("start").alias("holdout_start"),
        "realized",
        exp(col("usual") + predicted_deviation).alias("forecast"),
    )


def _build_step_features(observations: DataFrame, min_values: int) -> DataFrame:
    series_window = Window.partitionBy("series_id").orderBy("fecha")
    preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered_df = filter_finite_observations(observations).withColumns(
        {
            "previous_valor": lag("valor").over(series_window),
            "number": row_number().over(series_window),
            "n_values": count("*").over(full_window),
        }
    )
    mean_step = avg("step").over(preceding_window)
    # AR(1) mean reversion rate: the fraction of the distance to the mean closed in each step.
    reversion_rate = try_divide(
        var_pop("step").over(preceding_window),
        2 * var_pop("valor").over(preceding_window),
    )
    signals = {
        "next_step": col("step"),
        "drift": mean_step,
        "reversion": reversion_rate
        * (avg("valor").over(preceding_window) - col("previous_valor")),
        "last_surprise": lag("step").over(series_window) - mean_step,
    }
    return (
        numbered_df.where(col("n_values") >= min_values)
        .withColumn("step", col("valor") - col("previous_valor"))
        .withColumns({"unit": avg(F.abs("step")).over(preceding_window), **signals})
        .withColumns(
            {name: clip(try_divide(name, "unit"), _STEP_LIMIT) for name in signals}
        )
        .withColumn("steady_drift", col("drift") * F.abs("drift"))
    )


def _build_volatility_features(
    prices: DataFrame, horizon: int, min_returns: int
) -> DataFrame:
    full_window = along_history().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position_cols = {
        "number": row_number().over(along_history()),
        "total": count("*").over(full_window),
    }
    blocks_df = (
        returns(prices)
        .withColumns(position_cols)
        .where(col("total") >= min_returns)
        .groupBy("ticker", floor((col("total") - col("number")) / horizon).alias("age"))
        .agg(F.min("fecha").alias("start"), stddev_samp("log_return").alias("realized"))
        .withColumn("level", log(col("realized") + _VOLATILITY_FLOOR))
    )
    ticker_window = Window.partitionBy("ticker").orderBy(desc("age"))
    preceding_window = ticker_window.rowsBetween(Window.unboundedPreceding, -1)
    log_vol_cols = {
        "departure": col("level"),
        "last_block": lag("level", 1).over(ticker_window),
        "block_before": lag("level", 2).over(ticker_window),
    }
    return blocks_df.withColumns(
        {"usual": percentile("level", 0.5).over(preceding_window), **log_vol_cols}
    ).withColumns(
        {
            name: clip(col(name) - col("usual"), _LOG_RATIO_LIMIT)
            for name in log_vol_cols
        }
    )
