"""Tests for rebuilding the warehouse and reading its published tables, using a small dataset."""

import json
from decimal import Decimal
from pathlib import Path

import pytest

from quoteloom.models.staging import stage_prices
from quoteloom.plans.build import REPORT_FILE, BuildFailedError, rebuild
from quoteloom.quality.checks import ERROR
from quoteloom.quality.rules import BUILD_RULES, with_severity
from quoteloom.serving.history import UnknownKeyError
from quoteloom.serving.published import PublishedMarket
from quoteloom.storage.versions import VersionedFolder
from quoteloom.warehouse import Warehouse
from tests.builders import day, frame, observation, price, quote
from tests.comparison import collect_rows, collect_sorted_rows

MARKET_TABLES = {
    "prices": [price("AAA", 3, 11.0), price("AAA", 2, 10.0), price("NEW", 2, 5.0)],
    "asset_catalog": [("AAA", "crypto", "Alpha"), ("IDLE", "commodity", "Idle")],
    "macro_observations": [
        observation("RATE", 3, None),
        observation("RATE", 2, 3.5),
        observation("GAP", 2, None),
        observation("RAW", 1, 7.0),
    ],
    "indicator_catalog": [("RATE", "Policy rate", "%")],
    "exchange_rates": [
        quote("oficial", 2, 10.1),
        quote("oficial", 3, None),
        quote("binance", 2, 10.4, 2.97),
        quote("binance", 3, 10.5),
        quote("p2p_market", 3, 10.6, 4.95),
    ],
}
EXPECTED_OVERVIEW = [
    ("fx", "binance", "Dólar paralelo / Binance (Bolivia)", day(3), 10.5, None, "BOB"),
    ("fx", "oficial", "Dólar oficial (Bolivia)", day(2), 10.1, None, "BOB"),
    ("fx", "p2p_market", "P2p_Market (Bolivia)", day(3), 10.6, 4.95, "BOB"),
    ("macro", "RATE", "Policy rate", day(2), 3.5, None, "%"),
    ("macro", "RAW", "RAW", day(1), 7.0, None, "unknown"),
    ("price", "AAA", "Alpha", day(3), 11.0, None, "USD"),
    ("price", "NEW", "NEW", day(2), 5.0, None, "USD"),
]


def sources(spark, **overrides):
    return {
        name: frame(spark, name, rows)
        for name, rows in (MARKET_TABLES | overrides).items()
    }


def read_published_rows(warehouse, table_name, *columns):
    return collect_sorted_rows(PublishedMarket(warehouse).table(table_name), *columns)


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("built"))
    return warehouse, rebuild(warehouse, sources(spark))


@pytest.fixture(scope="module")
def market(built):
    return PublishedMarket(built[0])


def test_build_publishes_star_schema(built):
    warehouse, _ = built
    assert read_published_rows(warehouse, "market_overview") == EXPECTED_OVERVIEW
    expected_assets = [("AAA", "crypto", "Alpha"), ("NEW", "unknown", "NEW")]
    assert read_published_rows(warehouse, "dim_asset") == expected_assets
    assert read_published_rows(warehouse, "dim_indicator", "series_id") == [
        ("GAP",),
        ("RATE",),
        ("RAW",),
    ]


def test_build_writes_quality_report_for_all_rules(built):
    rules = json.loads(Path(built[1].folder, REPORT_FILE).read_text())["rules"]
    failed_rules = [
        (rule["check_name"], rule["severity"]) for rule in rules if not rule["passed"]
    ]
    assert len(rules) == 31
    assert failed_rules == [("accepted_values", "warn")]


def test_reads_latest_prices_indicators_and_fx(market):
    assert collect_rows(market.latest_prices()) == [
        ("AAA", "Alpha", day(3), 11.0, "USD"),
        ("NEW", "NEW", day(2), 5.0, "USD"),
    ]
    assert collect_rows(market.latest_indicators()) == [
        ("RATE", "Policy rate", day(2), 3.5, "%"),
        ("RAW", "RAW", day(1), 7.0, "unknown"),
    ]
    expected_rates = {"fecha": day(2), "value": 10.1}, {"fecha": day(3), "value": 10.5}
    assert collect_rows(market.latest_fx()) == collect_rows(
        market.overview_document(), "fx.*"
    )
    assert collect_rows(market.latest_fx()) == [(*expected_rates, None)]


def test_history_distinguishes_empty_range_from_unknown_key(market):
    assert collect_rows(market.price_history("AAA"), "close") == [(10.0,), (11.0,)]
    assert collect_rows(market.price_history("AAA", desde=day(3)), "close") == [(11.0,)]
    assert collect_rows(market.price_history("AAA", hasta=day(2)), "close") == [(10.0,)]
    assert collect_rows(market.price_history("AAA", desde=day(9999))) == []
    assert collect_rows(market.macro_history("RATE"), "valor") == [(3.5,), (None,)]
    assert collect_rows(market.macro_history("GAP")) == [("GAP", day(2), None)]
    for read_history, key in [
        (market.price_history, "IDLE"),
        (market.macro_history, "rate"),
    ]:
        with pytest.raises(UnknownKeyError):
            read_history(key)


def test_published_build_is_queryable_with_sql(spark, warehouse):
    rebuild(warehouse, sources(spark))
    PublishedMarket(warehouse).create_views()
    joined_df = spark.sql(
        "SELECT display_name, close FROM stg_prices JOIN dim_asset USING (ticker)"
    )
    assert collect_sorted_rows(joined_df) == [
        ("Alpha", 10.0),
        ("Alpha", 11.0),
        ("NEW", 5.0),
    ]


def test_new_session_registers_all_views_pinned_to_one_build(spark, warehouse):
    rebuild(warehouse, sources(spark))
    session = spark.newSession()
    view_names = PublishedMarket(Warehouse(session, warehouse.root)).create_views()
    rows_by_view = {
        name: collect_sorted_rows(session.table(name)) for name in view_names
    }
    assert len(rows_by_view) == 10 and all(rows_by_view.values())
    rebuild(warehouse, sources(spark, prices=[price("ZZZ", 9, 1.0)], exchange_rates=[]))
    assert {
        name: collect_sorted_rows(session.table(name)) for name in view_names
    } == rows_by_view


def test_publish_is_atomic_and_readers_keep_their_snapshot(
    spark, warehouse, monkeypatch
):
    rebuild(warehouse, sources(spark))
    reader = PublishedMarket(warehouse)
    new_prices = [price("ZZZ", 9, 1.0)]

    with pytest.raises(BuildFailedError, match="fct_daily_prices"):
        rebuild(warehouse, sources(spark, prices=new_prices * 2))
    assert read_published_rows(warehouse, "market_overview") == EXPECTED_OVERVIEW

    def raise_interrupt(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(VersionedFolder, "publish", raise_interrupt)
        rebuild(warehouse, sources(spark, prices=new_prices))
    assert read_published_rows(warehouse, "dim_asset", "ticker") == [("AAA",), ("NEW",)]

    rebuild(warehouse, sources(spark, prices=new_prices))
    assert read_published_rows(warehouse, "dim_asset", "ticker") == [("ZZZ",)]
    assert collect_rows(reader.latest_prices(), "ticker") == [("AAA",), ("NEW",)]
    assert len(warehouse.gold.obsolete_folders()) == 3


def test_partial_build_publishes_passing_tables_and_keeps_others_unchanged(
    spark, warehouse
):
    rebuild(warehouse, sources(spark))
    new_sources = sources(
        spark, prices=[price("ZZZ", 9, 1.0)], asset_catalog=[(None, None, None)]
    )
    build = rebuild(
        warehouse,
        new_sources,
        with_severity(ERROR, BUILD_RULES),
        publish_what_passes=True,
    )

    assert build.with_status("failed") == {"asset_catalog", "stg_fx_rates"}
    assert build.with_status("skipped") == {"dim_asset", "market_overview"}
    assert read_published_rows(warehouse, "fct_daily_prices", "ticker") == [("ZZZ",)]
    assert (
        read_published_rows(warehouse, "asset_catalog")
        == MARKET_TABLES["asset_catalog"]
    )
    assert read_published_rows(warehouse, "market_overview") == EXPECTED_OVERVIEW


def test_read_before_first_build_raises(warehouse):
    with pytest.raises(LookupError, match="has not been published"):
        PublishedMarket(warehouse).latest_prices()


def test_staging_supports_decimal_type(spark):
    staged_df = stage_prices(
        frame(spark, "prices", [price("A", 1, 0.1)]), "decimal(38,18)"
    )
    assert collect_rows(staged_df, "close") == [(Decimal("0.1"),)]
