"""Data quality checks and audits for the relations in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quoteloom.models.queries import stg_fx_rates, stg_macro, stg_prices
from quoteloom.quality import audits, completeness, rules
from quoteloom.quality.checks import Relations, Rule, count_nulls, find_violating_values
from quoteloom.sources.folder import read_table
from quoteloom.sources.price_bars import good_bars


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each required input column. Use a rule's ``violations`` to get the rows."""
    relations = _read_required_relations(rules.INCOMING_NOT_NULL_RULES, spark, data_dir)
    counts = count_nulls(rules.INCOMING_NOT_NULL_RULES, relations)
    return counts.select("relation", "column_name", "row_count", "failures")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate catalog keys and feed record IDs."""
    relations = _read_required_relations(rules.INCOMING_UNIQUE_RULES, spark, data_dir)
    return find_violating_values(
        rules.INCOMING_UNIQUE_RULES, relations, "repeated_value", "n_records"
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exchange venues and asset types that are not among the accepted values."""
    relations = _read_required_relations(
        rules.INCOMING_ACCEPTED_VALUES_RULES, spark, data_dir
    )
    return find_violating_values(
        rules.INCOMING_ACCEPTED_VALUES_RULES, relations, "bad_value", "n_records"
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows whose key is missing from the catalog. These rows get default labels."""
    relations = _read_required_relations(
        rules.CATALOG_RELATIONSHIP_RULES, spark, data_dir
    )
    return find_violating_values(
        rules.CATALOG_RELATIONSHIP_RULES, relations, "orphan_key", "fecha"
    ).drop("column_name")


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (venue, date) pairs with more than one quote."""
    return rules.UNIQUE_DAILY_QUOTE_RULE.violations(
        _read_required_relations([rules.UNIQUE_DAILY_QUOTE_RULE], spark, data_dir)
    )


def check_batch_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (ticker, date) keys duplicated within a single price run."""
    return audits.find_duplicate_batch_keys(
        good_bars(read_table(spark, data_dir, "price_feed"))
    )


def audit_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored bars that fail OHLCV consistency checks."""
    return audits.find_bar_inconsistencies(stg_prices(spark, data_dir))


def detect_price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closes whose return is an outlier for the asset."""
    return audits.price_spikes(stg_prices(spark, data_dir))


def stale_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age of each overview metric and whether it is stale."""
    return completeness.compute_staleness(
        stg_prices(spark, data_dir),
        stg_macro(spark, data_dir),
        stg_fx_rates(spark, data_dir),
    )


def price_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the price histories that are candidates for a backfill."""
    return completeness.find_calendar_gaps(stg_prices(spark, data_dir))


def macro_null_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive nulls in the macro series."""
    return completeness.find_consecutive_nulls(stg_macro(spark, data_dir))


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct tickers and ticker-days covered by the overlapping price fetches."""
    return completeness.estimate_feed_coverage(
        read_table(spark, data_dir, "price_feed")
    )


def _read_required_relations(
    rule_set: Sequence[Rule], spark: SparkSession, data_dir: str
) -> Relations:
    names = set().union(*(rule.needs for rule in rule_set))
    return {name: read_table(spark, data_dir, name) for name in names}
