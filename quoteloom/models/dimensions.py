"""Dimension tables for the keys found in the data. Keys not in the catalog get default labels."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from quoteloom.operators.lookup import enrich_from_catalog

UNKNOWN = "unknown"
ASSET_TYPES = ("equity_index", "crypto", "commodity")


def with_asset_metadata(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``asset_type`` and ``display_name`` from the catalog, joining on ``ticker``."""
    defaults = {"asset_type": lit(UNKNOWN), "display_name": col("ticker")}
    return enrich_from_catalog(df, catalog, "ticker", defaults)


def with_indicator_metadata(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``display_name`` and ``unit`` from the catalog, joining on ``series_id``."""
    defaults = {"display_name": col("series_id"), "unit": lit(UNKNOWN)}
    return enrich_from_catalog(df, catalog, "series_id", defaults)


def asset_dimension(prices: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row of metadata per ticker with at least one price bar."""
    return with_asset_metadata(prices.select("ticker").distinct(), catalog)


def indicator_dimension(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row of metadata per stored series, including all-null series."""
    return with_indicator_metadata(observations.select("series_id").distinct(), catalog)
