"""Asset type classification and risk segmentation based on trading behaviour."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    get,
    greatest,
    lit,
    log,
    log1p,
    md5,
    median,
    stddev_pop,
    substring,
    weekday,
    when,
)

from quoteloom.analytics.returns import closes_with_returns
from quoteloom.functions.numbers import finite_or_null, is_positive
from quoteloom.learning.kmeans import fit_centroids, nearest_centroid
from quoteloom.models.dimensions import ASSET_TYPES, with_asset_metadata
from quoteloom.session import shuffle_width
from quoteloom.storage.scratch import materialize

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

# Hold out a quarter of the labelled tickers for testing, by the first hex digit of their MD5 hash.
_TEST_SPLIT_DIGITS = ("0", "1", "2", "3")
_SATURDAY = 5

_RISK_FEATURES = ("typical_move", "liquidity")


def predict_asset_types(
    prices: DataFrame, catalog: DataFrame, min_bars: int = 20
) -> DataFrame:
    """Return a ``predicted_type`` for each ticker with enough bars, using only trading features.

    Fits a logistic regression on the tickers whose ``role`` is ``train``. Those marked ``test``
    have a catalog type but are held out, so accuracy can be computed from the result.
    """
    catalog_type = when(col("asset_type").isin(*ASSET_TYPES), col("asset_type"))
    role = (
        when(catalog_type.isNull(), UNLABELLED)
        .when(substring(md5("ticker"), 1, 1).isin(*_TEST_SPLIT_DIGITS), TEST)
        .otherwise(TRAIN)
    )
    features_df = with_asset_metadata(
        _build_trading_features(prices, min_bars), catalog
    ).select("ticker", catalog_type.alias("catalog_type"), role.alias("role"), "traits")
    assets_df = materialize(features_df, "asset-traits")
    return _with_predicted_type(assets_df).select(
        "ticker", "catalog_type", "role", "predicted_type"
    )


def assign_risk_segments(
    prices: DataFrame, num_segments: int = 4, min_returns: int = 60
) -> DataFrame:
    """Assign each ticker a k-means ``segment`` based on its median absolute return and liquidity.

    Segments are numbered in ascending order of volatility.
    """
    repartitioned_df = _build_risk_features(prices, min_returns).repartition(
        shuffle_width(prices.sparkSession)
    )
    features_df = materialize(repartitioned_df, "risk-traits")
    row_count, scaled_features = _standardise_columns(features_df, _RISK_FEATURES)
    if not row_count:
        return features_df.withColumn("segment", lit(0))
    centroids = fit_centroids(features_df, "ticker", scaled_features, num_segments)
    return features_df.withColumn(
        "segment", nearest_centroid(scaled_features, centroids)
    )


def _build_trading_features(prices: DataFrame, min_bars: int) -> DataFrame:
    """Compute each ticker's weekend bar fraction and mean log price, volume, range and move."""
    close = when(is_positive(col("close")), col("close"))

    def mean_log(value: Column, epsilon: float) -> Column:
        """Average the log magnitudes, which is robust to bad ticks and aggregates map-side."""
        return coalesce(avg(log(finite_or_null(F.abs(value)) + epsilon)), lit(0.0))

    features = array(
        avg((weekday("fecha") >= _SATURDAY).cast("double")),
        mean_log(close, 1e-6),
        mean_log(col("volume").cast("double"), 1.0),
        mean_log((col("high") - col("low")) / close, 1e-4),
        mean_log(col("open") / close - 1, 1e-4),
    )
    features_df = prices.groupBy("ticker").agg(
        count("*").alias("bars"), features.alias("traits")
    )
    return features_df.where(col("bars") >= min_bars)


def _with_predicted_type(assets_df: DataFrame) -> DataFrame:
    examples_df = assets_df.withColumn("features", array_to_vector(col("traits")))
    train_df = examples_df.where(col("role") == TRAIN)
    classes = sorted(
        row.catalog_type for row in train_df.select("catalog_type").distinct().collect()
    )
    if len(classes) < 2:
        return assets_df.withColumn(
            "predicted_type", lit(min(classes, default=None)).cast("string")
        )
    label = array_position(lit(classes), col("catalog_type")) - 1
    estimator = LogisticRegression(family="multinomial", regParam=0.01, tol=1e-4)
    model = estimator.fit(train_df.withColumn("label", label))
    predicted_type = get(lit(classes), col("prediction").cast("int"))
    return model.transform(examples_df).withColumn("predicted_type", predicted_type)


def _build_risk_features(prices: DataFrame, min_returns: int) -> DataFrame:
    return (
        closes_with_returns(prices)
        .groupBy("ticker")
        .agg(
            count("log_return").alias("n_returns"),
            median(F.abs("log_return")).alias("typical_move"),
            log1p(avg(greatest("volume", lit(0)))).alias("liquidity"),
        )
        .where(col("n_returns") >= min_returns)
        .drop("n_returns")
    )


def _standardise_columns(
    df: DataFrame, columns: Sequence[str]
) -> tuple[int, list[Column]]:
    """Return the row count and a z-score expression per column (0 for a constant column)."""
    # Partial sums merge in nondeterministic order. Single precision keeps reruns reproducible.
    moments = [
        array(avg(name), stddev_pop(name)).cast("array<float>") for name in columns
    ]
    row_count, *column_stats = df.agg(count("*"), *moments).first()
    return row_count, [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(columns, column_stats, strict=True)
    ]
