"""Tests for batch ingestion. The malformed bars, payloads and CSV lines are synthetic."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from quoteloom.plans.bronze import import_snapshot
from quoteloom.plans.ingest import (
    FailedRunsError,
    LoadSummary,
    load_macro,
    load_prices,
    load_seeds,
)
from quoteloom.sources.price_bars import read_price_feed
from quoteloom.storage.tables import StoredTable
from tests.builders import (
    NAN,
    bar,
    day,
    document,
    frame,
    hour,
    write_landing_file,
    observation,
    price,
)
from tests.comparison import collect_sorted_rows

PRICE_FEED_ROWS = [
    bar(1, "A", 2, 10.0, run=1, fetched=5, volume=7.9),
    bar(2, "A", 3, NAN, run=1, fetched=5),
    bar(3, "A", 2, 11.0, run=2, fetched=4),
    bar(4, "B", 2, 20.0, run=3, fetched=6),
    bar(5, "B", "2024-02-30 00:00:00+00:00", 21.0, run=3, fetched=6),
]
EXISTING_PRICES = [price("A", 1, 9.0), price("A", 2, 9.5, stamped=99)]
EXPECTED_PRICES = [price("A", 1, 9.0), price("A", 2, 10.0, volume=7, stamped=5)]


def read_stored_rows(table):
    return collect_sorted_rows(table.read().drop("landing_id"))


@pytest.fixture
def feed(spark, warehouse, tmp_path):
    import_snapshot(warehouse.prices, frame(spark, "prices", EXISTING_PRICES))
    return write_landing_file(tmp_path, "price_feed", PRICE_FEED_ROWS + PRICE_FEED_ROWS)


def test_price_load_upserts_valid_runs_and_quarantines_rejected_bars(warehouse, feed):
    for _ in range(2):
        summary = load_prices(warehouse, feed)
        assert summary == LoadSummary(
            runs=3, failed_runs=1, rows_submitted=2, skipped=1
        )
        assert read_stored_rows(warehouse.prices) == EXPECTED_PRICES
        quarantined = collect_sorted_rows(
            warehouse.rejected_bars.read(), "bar_id", "reason", "ts"
        )
        assert quarantined == [
            (2, "incomplete", PRICE_FEED_ROWS[1][4]),
            (5, "bad_date", PRICE_FEED_ROWS[4][4]),
        ]
        statuses = collect_sorted_rows(
            warehouse.price_run_reports.read(), "run_id", "status"
        )
        assert statuses == [(1, "loaded"), (2, "loaded"), (3, "failed")]


def test_strict_load_aborts_if_any_run_fails(warehouse, feed):
    with pytest.raises(
        FailedRunsError, match="failed_runs=1.*reports/price_runs/v00000001$"
    ):
        load_prices(warehouse, feed, strict=True)
    assert read_stored_rows(warehouse.prices) == EXISTING_PRICES


def test_interrupted_load_completes_on_retry(warehouse, feed, monkeypatch):
    original_write = StoredTable._write

    def fail_on_prices_write(table, *args, **kwargs):
        if table.path == warehouse.prices.path:
            raise ConnectionError
        return original_write(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(StoredTable, "_write", fail_on_prices_write)
        load_prices(warehouse, feed)
    assert read_stored_rows(warehouse.prices) == EXISTING_PRICES
    load_prices(warehouse, feed)
    assert read_stored_rows(warehouse.prices) == EXPECTED_PRICES


def test_empty_feed_only_creates_table(warehouse, tmp_path):
    assert load_prices(
        warehouse, write_landing_file(tmp_path, "price_feed", [])
    ) == LoadSummary(0, 0, 0)
    assert len(warehouse.prices.versions.paths()) == 1


def test_price_load_supports_json_feed(spark, warehouse, feed, tmp_path):
    json_dir = str(tmp_path / "as_json")
    read_price_feed(spark, feed).write.json(json_dir)
    load_prices(warehouse, read_price_feed(spark, json_dir, "json"))
    assert read_stored_rows(warehouse.prices) == EXPECTED_PRICES


def test_macro_load_keeps_null_values_and_applies_start_date(warehouse, tmp_path):
    documents = [
        document(1, "RATE", [(1, "1.0"), (5, "."), (6, "2.0"), (6, "3.95")], run=1),
        document(2, "SOUND", [(6, "5")], run=2),
        document(3, "EARLY_FAULT", [(1, "1d"), (6, "5")], run=2),
    ]
    summary = load_macro(
        warehouse, write_landing_file(tmp_path, "macro_feed", documents), since=day(5)
    )
    assert summary == LoadSummary(runs=2, failed_runs=1, rows_submitted=3)
    expected = [observation("RATE", 5, None, 1), observation("RATE", 6, 3.95, 1)]
    assert read_stored_rows(warehouse.macro_observations) == expected
    assert collect_sorted_rows(warehouse.rejected_macro_records.read()) == [
        (
            3,
            1,
            2,
            hour(1),
            "EARLY_FAULT",
            "bad_value",
            '{"date":"2024-01-01","value":"1d"}',
        )
    ]


def write_catalogs(
    folder, assets_csv, indicators_csv="series_id,display_name,unit\nCPI,Índice,%\n"
):
    paths = [folder / "assets.csv", folder / "indicators.csv"]
    for path, content in zip(paths, (assets_csv, indicators_csv), strict=True):
        path.write_bytes(content.encode())
    return map(str, paths)


def test_seed_load_preserves_text_and_overwrites_previous_catalog(warehouse, tmp_path):
    load_seeds(
        warehouse, *write_catalogs(tmp_path, "ticker,asset_type,display_name\nOLD,,\n")
    )
    spreadsheet_csv = (
        "\ufeffticker,asset_type,display_name\r\n"
        "^IDX,equity_index,S&P 5\r\n"
        'TWO,,"first\r\nsecond"\r\n'
        'CL=F,," Petróleo, ""WTI""\\\nbarril "\r\n'
    )
    load_seeds(warehouse, *write_catalogs(tmp_path, spreadsheet_csv))
    assert collect_sorted_rows(warehouse.asset_catalog.read()) == [
        ("CL=F", None, ' Petróleo, "WTI"\\\nbarril '),
        ("TWO", None, "first\r\nsecond"),
        ("^IDX", "equity_index", "S&P 5"),
    ]
    assert collect_sorted_rows(warehouse.indicator_catalog.read()) == [
        ("CPI", "Índice", "%")
    ]


@pytest.mark.parametrize(
    "assets",
    [
        "ticker,display_name,asset_type\nA,Alpha,crypto\n",
        "ticker,asset_type,display_name\nA,crypto,Alpha, Inc.\n",
    ],
    ids=["swapped header", "unquoted comma"],
)
def test_malformed_seed_file_is_rejected(warehouse, tmp_path, assets):
    with pytest.raises((PySparkException, Py4JJavaError), match="assets.csv"):
        load_seeds(warehouse, *write_catalogs(tmp_path, assets))
    assert not warehouse.asset_catalog.exists()
