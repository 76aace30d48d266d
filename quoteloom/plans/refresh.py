"""Scheduled pipeline: ingest new runs from both feeds, then rebuild and publish the models."""

from pyspark.sql import DataFrame

from quoteloom.plans.build import rebuild
from quoteloom.plans.new_runs import load_new_runs
from quoteloom.quality.checks import Relations
from quoteloom.serving.published import PublishedMarket
from quoteloom.warehouse import Warehouse


def read_stored_sources(warehouse: Warehouse, exchange_rates: DataFrame) -> Relations:
    """Return the build inputs: raw tables, catalogs and the external exchange rates."""
    return {
        "prices": warehouse.prices.read(),
        "macro_observations": warehouse.macro_observations.read(),
        "exchange_rates": exchange_rates,
        "asset_catalog": warehouse.asset_catalog.read(),
        "indicator_catalog": warehouse.indicator_catalog.read(),
    }


def refresh(
    warehouse: Warehouse, price_feed: str, macro_feed: str, exchange_rates: DataFrame
) -> DataFrame:
    """Refresh the warehouse and return the published market overview.

    Each step is idempotent and commits independently, so an interrupted run is safe to retry.
    """
    load_new_runs(warehouse, price_feed, macro_feed)
    rebuild(warehouse, read_stored_sources(warehouse, exchange_rates))
    return PublishedMarket(warehouse).table("market_overview")
