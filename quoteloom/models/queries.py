"""Star schema queries computed directly from a data directory, without persisting results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quoteloom.models import dimensions, facts, overview, staging, venues
from quoteloom.schemas import MACRO_KEY, MEASURES, PRICE_KEY
from quoteloom.sources.exchange_rates import read_exchange_rates
from quoteloom.sources.folder import read_table, table_path


def stg_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored price bars, cast to staging types and without audit columns."""
    return staging.stage_prices(read_table(spark, data_dir, "prices"))


def stg_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored macro observations, cast to staging types and without audit columns."""
    return staging.stage_macro(read_table(spark, data_dir, "macro_observations"))


def stg_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all quotes from the external exchange-rate table, cast to staging types."""
    rates = read_exchange_rates(spark, table_path(data_dir, "exchange_rates"))
    return staging.stage_fx_rates(rates)


def dim_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the asset type and display name of each ticker that has prices."""
    catalog = read_table(spark, data_dir, "asset_catalog")
    return dimensions.asset_dimension(stg_prices(spark, data_dir), catalog)


def dim_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display name and unit of each stored series."""
    catalog = read_table(spark, data_dir, "indicator_catalog")
    return dimensions.indicator_dimension(stg_macro(spark, data_dir), catalog)


def fct_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily price fact table."""
    return facts.price_fact(stg_prices(spark, data_dir))


def fct_macro_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the macro indicator fact table."""
    return facts.macro_fact(stg_macro(spark, data_dir))


def prices_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all price bars enriched with asset type and display name."""
    catalog = read_table(spark, data_dir, "asset_catalog")
    enriched = dimensions.with_asset_metadata(stg_prices(spark, data_dir), catalog)
    return enriched.select(*PRICE_KEY, "asset_type", "display_name", *MEASURES)


def macro_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all macro observations enriched with series display name and unit."""
    catalog = read_table(spark, data_dir, "indicator_catalog")
    enriched = dimensions.with_indicator_metadata(stg_macro(spark, data_dir), catalog)
    return enriched.select(*MACRO_KEY, "display_name", "unit", "valor")


def latest_fx_per_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid quote and display label for each venue."""
    return venues.get_latest_quotes(stg_fx_rates(spark, data_dir))


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value for each asset, indicator and exchange venue."""
    return overview.overview_mart(
        stg_prices(spark, data_dir),
        read_table(spark, data_dir, "asset_catalog"),
        stg_macro(spark, data_dir),
        read_table(spark, data_dir, "indicator_catalog"),
        stg_fx_rates(spark, data_dir),
    )


def overview_month_end_history(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2023, 4, 30),
    last: date = date(2024, 4, 30),
) -> DataFrame:
    """Return a market overview snapshot for each month end from ``first`` to ``last``."""
    return overview.build_month_end_snapshots(
        stg_prices(spark, data_dir),
        stg_macro(spark, data_dir),
        stg_fx_rates(spark, data_dir),
        first,
        last,
    )
