"""Extraction and data quality queries over the raw feeds in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from quoteloom.schemas import MACRO_KEY
from quoteloom.sources import macro_documents, price_bars, runs
from quoteloom.sources.folder import read_table, table_path
from quoteloom.warehouse import Warehouse


def extract_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct valid bars as typed daily price records."""
    return (
        price_bars.good_bars(_read_price_feed(spark, data_dir))
        .drop("fetched_at")
        .distinct()
    )


def extract_macro_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed observation per entry of each distinct valid document."""
    observations = macro_documents.good_observations(_read_documents(spark, data_dir))
    return observations.select("doc_id", "entry_no", "run_id", *MACRO_KEY, "valor")


def rejected_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected bars and return them with their rejection reasons."""
    quarantine = Warehouse.in_scratch(spark).rejected_bars
    quarantine.replace(price_bars.rejected_bars(_read_price_feed(spark, data_dir)))
    return quarantine.read().select(
        "bar_id", "run_id", "ticker", "ts", "reason", "fails_run"
    )


def rejected_macro_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid documents and entries and return them with their rejection reasons."""
    quarantine = Warehouse.in_scratch(spark).rejected_macro_records
    quarantine.replace(
        macro_documents.rejected_records(_read_documents(spark, data_dir))
    )
    return quarantine.read().select(
        "doc_id", "entry_no", "run_id", "series_id", "reason"
    )


def empty_price_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's requested tickers that have no bars."""
    price_runs = read_table(spark, data_dir, "price_runs")
    return price_bars.find_empty_histories(
        price_runs, _read_price_feed(spark, data_dir)
    )


def price_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record counts and load status for each price run."""
    feed = _read_price_feed(spark, data_dir)
    price_runs = read_table(spark, data_dir, "price_runs")
    return runs.price_run_report(feed, price_bars.rejected_bars(feed), price_runs)


def macro_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record counts and load status for each macro run."""
    return runs.macro_run_report(_read_documents(spark, data_dir))


def _read_price_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_bars.read_price_feed(spark, table_path(data_dir, "price_feed"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = macro_documents.read_macro_feed(spark, table_path(data_dir, "macro_feed"))
    return macro_documents.parse_documents(feed)
