"""Client queries run directly on a data folder. Exports are written to new scratch folders."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quoteloom import defaults
from quoteloom.models import overview
from quoteloom.models.queries import (
    market_overview,
    stg_fx_rates,
    stg_macro,
    stg_prices,
)
from quoteloom.models.venues import OFFICIAL_VENUE, PARALLEL_VENUE
from quoteloom.serving import exports, history, lookups, snapshot
from quoteloom.sources.folder import read_table
from quoteloom.storage.scratch import materialize, scratch_folder


def prices_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest close for each asset, with its name."""
    catalog = read_table(spark, data_dir, "asset_catalog")
    return snapshot.latest_prices(
        overview.build_price_overview(stg_prices(spark, data_dir), catalog)
    )


def macro_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published value for each indicator, with its name and unit."""
    catalog = read_table(spark, data_dir, "indicator_catalog")
    return snapshot.latest_indicators(
        overview.build_macro_overview(stg_macro(spark, data_dir), catalog)
    )


def fx_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest official and parallel dollar rates as one flattened row."""
    venue_columns = [
        col(venue)[field].alias(f"{venue}_{field}")
        for venue in (OFFICIAL_VENUE, PARALLEL_VENUE)
        for field in ("fecha", "value")
    ]
    quotes = overview.build_fx_overview(stg_fx_rates(spark, data_dir))
    return snapshot.latest_fx(quotes).select(*venue_columns, "brecha_pct")


def price_series(
    spark: SparkSession,
    data_dir: str,
    ticker: str = defaults.BENCHMARK_TICKER,
    desde: date | None = date(2023, 7, 3),
    hasta: date | None = date(2024, 3, 28),
) -> DataFrame:
    """Return a ticker's bars between two dates, oldest first. Pass None to leave a bound open."""
    return history.price_history(stg_prices(spark, data_dir), ticker, desde, hasta)


def macro_series(
    spark: SparkSession, data_dir: str, series_id: str = defaults.POLICY_RATE_SERIES
) -> DataFrame:
    """Return a series' full history, oldest first."""
    return history.macro_history(stg_macro(spark, data_dir), series_id)


def price_lookback(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[str] = ("5d", "3mo", "1y"),
    as_of: date = date(2024, 4, 19),
) -> DataFrame:
    """Return trailing windows of each ticker's history."""
    return history.get_lookback_windows(stg_prices(spark, data_dir), periods, as_of)


def dashboard_close_series(
    spark: SparkSession, data_dir: str, charts: int = 2
) -> DataFrame:
    """Return the closing price histories for the dashboard charts."""
    catalog = read_table(spark, data_dir, "asset_catalog")
    return history.chart_series(stg_prices(spark, data_dir), catalog, charts)


def serve_price_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars matching each logged price request."""
    requests = read_table(spark, data_dir, "price_requests")
    return lookups.join_requests_to_prices(requests, stg_prices(spark, data_dir))


def ticker_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each logged price request refers to a known ticker."""
    requests = read_table(spark, data_dir, "price_requests")
    return lookups.check_ticker_existence(requests, stg_prices(spark, data_dir))


def price_lookup_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged price request's status: bars found, empty range or unknown ticker."""
    requests = read_table(spark, data_dir, "price_requests").drop("requested_at")
    calendars = lookups.build_trading_calendars(stg_prices(spark, data_dir))
    return lookups.price_request_outcomes(requests, calendars).drop("desde", "hasta")


def macro_lookup_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged macro request's status: series found or not found."""
    requests = read_table(spark, data_dir, "macro_requests")
    return lookups.macro_request_outcomes(requests, stg_macro(spark, data_dir))


def export_overview_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dashboard snapshot as JSON, and return the same version as a nested row."""
    document = materialize(
        snapshot.overview_document(market_overview(spark, data_dir)), "document"
    )
    exports.export_document(document, scratch_folder(spark, "overview-export"))
    return document


def export_overview_pages(
    spark: SparkSession, data_dir: str, page_size: int = 50
) -> DataFrame:
    """Export the overview as numbered JSON pages, and return the exported rows."""
    return _export_and_read_back(
        exports.overview_pages(market_overview(spark, data_dir), page_size)
    )


def export_history_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each ticker's and series' history as JSON, and return the exported rows."""
    prices = stg_prices(spark, data_dir)
    observations = stg_macro(spark, data_dir)
    return _export_and_read_back(exports.build_history_responses(prices, observations))


def _export_and_read_back(responses: DataFrame) -> DataFrame:
    folder = scratch_folder(responses.sparkSession, "export")
    exports.export_responses(responses, folder)
    return exports.read_responses(responses.sparkSession, folder, responses.schema)
