"""Queries that train and apply models on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from quoteloom.learning import assets, forecasts
from quoteloom.models.queries import stg_macro, stg_prices
from quoteloom.sources.folder import read_table


def forecast_macro_next_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-step-ahead forecasts for the latest six values of each macro series."""
    return forecasts.backtest_next_value(stg_macro(spark, data_dir))


def forecast_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and realized volatility for each asset's latest twenty returns."""
    return forecasts.backtest_volatility(stg_prices(spark, data_dir))


def classify_uncatalogued_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each ticker's asset type with a classifier trained on catalogued tickers."""
    catalog = read_table(spark, data_dir, "asset_catalog")
    return assets.predict_asset_types(stg_prices(spark, data_dir), catalog)


def segment_assets_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster assets into four segments by median absolute return and liquidity."""
    return assets.assign_risk_segments(stg_prices(spark, data_dir))
