"""Data quality rule definitions for validating builds and incoming data."""

from collections.abc import Sequence
from dataclasses import replace

from quoteloom.models.dimensions import ASSET_TYPES
from quoteloom.models.overview import METRIC_KEY
from quoteloom.models.venues import VENUE_LABELS
from quoteloom.quality.checks import (
    WARN,
    AcceptedValues,
    NotNull,
    Relationship,
    Rule,
    Unique,
    UniqueCombination,
)
from quoteloom.schemas import MEASURES

_KNOWN_VENUES = tuple(VENUE_LABELS)


def with_severity(severity: str, rules: Sequence[Rule]) -> tuple[Rule, ...]:
    """Return copies of ``rules`` with the given severity."""
    return tuple(replace(rule, severity=severity) for rule in rules)


def _not_null_rules(relation: str, *columns: str) -> list[NotNull]:
    return [NotNull(relation, column) for column in columns]


def _primary_key_rules(relation: str, column: str) -> list[Rule]:
    return [NotNull(relation, column), Unique(relation, column)]


# Warn only: catalogs and rates are maintained externally, and the models tolerate their errors.
_INPUT_WARNINGS = with_severity(
    WARN,
    [
        *_primary_key_rules("asset_catalog", "ticker"),
        *_primary_key_rules("indicator_catalog", "series_id"),
        *_not_null_rules("stg_fx_rates", "fecha", "casa"),
        AcceptedValues("stg_fx_rates", "casa", _KNOWN_VENUES),
    ],
)

BUILD_RULES = (
    *_INPUT_WARNINGS,
    *_not_null_rules("stg_prices", "ticker", "fecha", "close"),
    *_not_null_rules("stg_macro", "series_id", "fecha"),
    *_primary_key_rules("dim_asset", "ticker"),
    *_primary_key_rules("dim_indicator", "series_id"),
    *_primary_key_rules("fct_daily_prices", "price_key"),
    *_not_null_rules("fct_daily_prices", "ticker", "fecha"),
    Relationship("fct_daily_prices", "ticker", parent="dim_asset"),
    *_primary_key_rules("fct_macro_indicators", "indicator_key"),
    *_not_null_rules("fct_macro_indicators", "series_id", "fecha"),
    Relationship("fct_macro_indicators", "series_id", parent="dim_indicator"),
    *_not_null_rules("market_overview", *METRIC_KEY, "fecha", "value"),
    UniqueCombination("market_overview", METRIC_KEY),
)

INCOMING_NOT_NULL_RULES = (
    *_not_null_rules("price_feed", "ticker", "ts", *MEASURES),
    *_not_null_rules("macro_feed", "series_id", "payload"),
    *_not_null_rules("exchange_rates", "fecha", "casa"),
    *_not_null_rules("asset_catalog", "ticker"),
    *_not_null_rules("indicator_catalog", "series_id"),
)

INCOMING_UNIQUE_RULES = (
    Unique("asset_catalog", "ticker"),
    Unique("indicator_catalog", "series_id"),
    Unique("price_feed", "bar_id"),
    Unique("macro_feed", "doc_id"),
)

INCOMING_ACCEPTED_VALUES_RULES = (
    AcceptedValues("exchange_rates", "casa", _KNOWN_VENUES),
    AcceptedValues("asset_catalog", "asset_type", ASSET_TYPES),
)

CATALOG_RELATIONSHIP_RULES = (
    Relationship("prices", "ticker", parent="asset_catalog"),
    Relationship("macro_observations", "series_id", parent="indicator_catalog"),
)

UNIQUE_DAILY_QUOTE_RULE = UniqueCombination("exchange_rates", ("casa", "fecha"))
