"""Test incremental loads and scheduled fetches. Malformed response bodies are synthetic."""

import json
import re
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from quoteloom.plans.bronze import import_snapshot
from quoteloom.plans.due_runs import fetch_and_load, land_responses
from quoteloom.plans.new_runs import load_new_runs
from quoteloom.sources.providers import recorded_providers
from quoteloom.storage.tables import StoredTable
from tests.builders import (
    NAN,
    bar,
    day,
    document,
    frame,
    hour,
    write_landing_file,
    price,
)
from tests.comparison import collect_sorted_rows

EXPECTED_FIRST_LOAD = [
    ("macro", 1, 1, "loaded", 2, 1, 0),
    ("price", 1, 1, "loaded", 2, 1, 1),
    ("price", 2, 1, "failed", 0, 0, 0),
    ("price", 3, 1, "empty", 0, 0, 0),
]


@pytest.fixture
def feeds(spark, warehouse, tmp_path):
    import_snapshot(
        warehouse.prices, frame(spark, "prices", [price("A", 1, 1.0, stamped=99)])
    )
    valid_bars = [bar(1, "A", 1, 2.0, fetched=5), bar(2, "A", 2, 3.0, fetched=5)]
    other_bars = [
        bar(3, "B", 1, 1.0, run=2),
        bar(4, None, 1, 1.0, run=2),
        bar(5, "C", 1, NAN, run=3),
    ]
    documents = [document(1, "X", [(1, "1"), (1, "2")])]
    return write_landing_file(
        tmp_path, "price_feed", valid_bars * 2 + other_bars
    ), write_landing_file(tmp_path, "macro_feed", documents)


@contextmanager
def stop_before_writing(monkeypatch, name):
    original_write = StoredTable._write

    def write_or_fail(table, *args, **kwargs):
        if table.path.endswith(name):
            raise ConnectionError
        return original_write(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(StoredTable, "_write", write_or_fail)
        yield


def test_load_is_idempotent_and_late_runs_do_not_overwrite_newer_rows(
    warehouse, feeds, tmp_path
):
    assert collect_sorted_rows(load_new_runs(warehouse, *feeds)) == EXPECTED_FIRST_LOAD
    written_paths = set(Path(warehouse.root).rglob("*"))
    assert collect_sorted_rows(load_new_runs(warehouse, *feeds)) == EXPECTED_FIRST_LOAD
    assert set(Path(warehouse.root).rglob("*")) == written_paths

    write_landing_file(
        tmp_path, "price_feed", [bar(6, "A", 2, 8.0, run=0), bar(7, "A", 3, 9.0, run=0)]
    )
    load_log_df = load_new_runs(warehouse, *feeds)
    assert collect_sorted_rows(load_log_df.where("load_no = 2")) == [
        ("price", 0, 2, "loaded", 2, 1, 0)
    ]
    assert collect_sorted_rows(warehouse.prices.read(), "close") == [
        (2.0,),
        (3.0,),
        (9.0,),
    ]


@pytest.mark.parametrize("table", ["load_in_progress", "bronze/prices", "loaded_runs"])
def test_interrupted_load_recovers_without_loss_or_duplicates(
    warehouse, feeds, tmp_path, monkeypatch, table
):
    with stop_before_writing(monkeypatch, table):
        load_new_runs(warehouse, *feeds)
    write_landing_file(tmp_path, "price_feed", [bar(6, "D", 1, 4.0, run=4)])
    *initial_runs, new_run = collect_sorted_rows(load_new_runs(warehouse, *feeds))
    assert initial_runs == EXPECTED_FIRST_LOAD and new_run[3:] == ("loaded", 1, 1, 0)
    assert collect_sorted_rows(warehouse.prices.read(), "close") == [
        (2.0,),
        (3.0,),
        (4.0,),
    ]
    assert collect_sorted_rows(warehouse.macro_observations.read(), "valor") == [(2.0,)]


def test_load_shuffles_and_sorts_stored_rows_once(
    warehouse, feeds, monkeypatch, capsys
):
    stored_files = set(warehouse.prices.read().inputFiles())
    original_write = DataFrameWriter.parquet
    captured_dfs = []

    def capture_and_write(writer, path):
        if stored_files & set(writer._df.inputFiles()):
            captured_dfs.append(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    assert collect_sorted_rows(load_new_runs(warehouse, *feeds)) == EXPECTED_FIRST_LOAD
    for df in captured_dfs:
        df.explain("formatted")
    plan_nodes = re.findall(
        r"^\(\d+\) (Exchange|Sort)\b", capsys.readouterr().out, re.MULTILINE
    )
    assert plan_nodes == ["Exchange", "Sort"]


def test_load_reads_all_files_of_new_runs_and_skips_processed_runs(
    warehouse, feeds, tmp_path
):
    load_new_runs(warehouse, *feeds)
    write_landing_file(
        tmp_path, "price_feed", [bar(6, "D", 1, 4.0, run=4), bar(7, "E", 1, 9.0, run=1)]
    )
    write_landing_file(tmp_path, "price_feed", [bar(8, "A", 2, 5.0, run=4, fetched=6)])
    write_landing_file(tmp_path, "price_feed", [bar(9, "F", 1, 6.0, run=0)])
    assert collect_sorted_rows(
        load_new_runs(warehouse, *feeds).where("load_no = 2")
    ) == [
        ("price", 0, 2, "loaded", 1, 1, 0),
        ("price", 4, 2, "loaded", 2, 1, 1),
    ]
    assert collect_sorted_rows(warehouse.prices.read(), "close") == [
        (2.0,),
        (4.0,),
        (5.0,),
        (6.0,),
    ]


def listed(*closes, ts=f"{day(1)} 00:00:00+09:00"):
    ohlcv_fields = ("open", "high", "low", "close", "volume")
    return json.dumps(
        {"bars": [{"ts": ts, **dict.fromkeys(ohlcv_fields, close)} for close in closes]}
    )


def create_fetch_runs_df(spark, *watchlists):
    runs = [
        (run_id, "price", hour(1), "5d", None, keys)
        for run_id, keys in enumerate(watchlists, 1)
    ]
    return frame(spark, "fetch_runs", runs)


def create_recorded_providers(spark, *rows):
    return recorded_providers(frame(spark, "provider_responses", rows))


def test_fetch_stops_after_first_complete_response_or_three_attempts(spark, warehouse):
    providers = create_recorded_providers(
        spark,
        (1, "GARBLED", 1, 200, "<html>"),
        (1, "GARBLED", 2, 200, "[]"),
        (1, "GARBLED", 3, 200, "{}"),
        (1, "SILENT", 3, 200, "null"),
        (1, "DOWN", 1, None, None),
        (1, "DOWN", 2, 204, ""),
        (1, "DOWN", 3, 503, "{}"),
        (1, "DOWN", 4, 200, "{}"),
    )
    runs_df = create_fetch_runs_df(
        spark, ["GARBLED", "SILENT", "DOWN", "DOWN", None, "down"], []
    )
    responses_df = land_responses(warehouse, runs_df, providers)
    assert collect_sorted_rows(responses_df, "key", "attempts", "body", "error") == [
        ("DOWN", 3, None, "HTTPError 503"),
        ("GARBLED", 2, "[]", None),
        ("SILENT", 3, "null", None),
        ("down", 3, None, "TimeoutError"),
    ]


def test_single_key_failure_fails_its_run_even_after_restart(
    spark, warehouse, monkeypatch
):
    runs_df = create_fetch_runs_df(
        spark, ["A"], ["A"], ["A", "DEAD"], ["A", "B"], ["A", "B"], []
    )
    providers = create_recorded_providers(
        spark,
        (1, "A", 1, 200, listed(1)),
        (2, "A", 1, 200, listed(2, 3, "4", None)),
        *[(run_id, "A", 1, 200, listed(9)) for run_id in (3, 4, 5)],
        (4, "B", 1, 200, '{"bars": "none"}'),
        (5, "B", 1, 200, listed(9, ts="2024-02-30")),
    )
    with stop_before_writing(monkeypatch, "fetched_runs"):
        fetch_and_load(warehouse, runs_df, providers)
    outcomes_df = fetch_and_load(warehouse, runs_df, providers).drop(
        "feed", "started_at"
    )
    assert collect_sorted_rows(outcomes_df) == [
        (1, "loaded", 1, None, None),
        (2, "loaded", 2, None, None),
        (3, "failed", 0, "DEAD", "TimeoutError"),
        (4, "failed", 0, "B", "NoBars"),
        (5, "failed", 0, "B", "bad_date"),
        (6, "empty", 0, None, None),
    ]
    assert collect_sorted_rows(warehouse.prices.read(), "ticker", "close") == [
        ("A", 3.0)
    ]
