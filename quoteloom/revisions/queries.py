"""Queries for the revisions that a data folder's feeds make to its stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quoteloom.models.overview import MACRO, PRICE
from quoteloom.operators.stack import union_by_name
from quoteloom.revisions import macro, prices
from quoteloom.revisions.held_back import find_unapplied_values
from quoteloom.schemas import MEASURES
from quoteloom.sources.folder import read_table
from quoteloom.sources.macro_documents import (
    OBSERVATION_ORDER,
    good_observations,
    parse_documents,
)
from quoteloom.sources.price_bars import BAR_ORDER, good_bars
from quoteloom.sources.runs import accepted_bars, accepted_observations
from quoteloom.storage.scratch import materialize


def price_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the price upsert: the rows it would insert, update or only re-timestamp."""
    bars = accepted_bars(read_table(spark, data_dir, "price_feed"))
    return prices.compute_change_set(bars, read_table(spark, data_dir, "prices"))


def price_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each bar with its validity interval."""
    bars = good_bars(read_table(spark, data_dir, "price_feed"))
    return prices.build_bar_versions(bars, read_table(spark, data_dir, "prices"))


def macro_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each observation with its validity interval."""
    return _build_macro_versions(spark, data_dir).drop("delivered")


def macro_revision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revision count and the first and last values of each revised observation."""
    return macro.summarize_revisions(_build_macro_versions(spark, data_dir))


def macro_point_in_time_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value available at the time of each logged macro request."""
    requests = read_table(spark, data_dir, "macro_requests")
    return macro.get_point_in_time_values(
        requests, _build_macro_versions(spark, data_dir)
    )


def macro_withdrawn_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored observations that the provider no longer lists."""
    return macro.find_withdrawn_observations(
        *_read_documents_and_observations(spark, data_dir)
    )


def reconcile_failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid values from failed runs that no later run loaded or superseded."""
    feed = read_table(spark, data_dir, "price_feed")
    documents, observations = _read_documents_and_observations(spark, data_dir)
    documents = materialize(documents, "documents")
    price_inputs = (
        good_bars(feed),
        accepted_bars(feed),
        read_table(spark, data_dir, "prices"),
    )
    macro_inputs = (
        good_observations(documents),
        accepted_observations(documents),
        observations,
    )
    unapplied_by_feed = {
        PRICE: find_unapplied_values(
            *price_inputs, "ticker", BAR_ORDER, MEASURES, shown="close"
        ),
        MACRO: find_unapplied_values(
            *macro_inputs, "series_id", OBSERVATION_ORDER, ["valor"], shown="valor"
        ),
    }
    return union_by_name(
        df.select(lit(name).alias("feed"), "*")
        for name, df in unapplied_by_feed.items()
    )


def _build_macro_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return macro.build_observation_versions(
        *_read_documents_and_observations(spark, data_dir)
    )


def _read_documents_and_observations(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    documents = parse_documents(read_table(spark, data_dir, "macro_feed"))
    return documents, read_table(spark, data_dir, "macro_observations")
