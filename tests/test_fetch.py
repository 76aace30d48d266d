"""Tests for fetching provider data, using in-memory transports and dummy URLs and keys."""

import io
import json
import urllib.request
from datetime import UTC, datetime
from unittest.mock import Mock

import pytest

from quoteloom.plans import fetch
from quoteloom.plans.fetch import (
    FetchError,
    fetch_macro,
    fetch_prices,
    get_tracked_tickers,
)
from quoteloom.plans.ingest import load_macro, load_prices
from quoteloom.sources import downloads
from quoteloom.sources.downloads import HttpTransport, Provider
from quoteloom.sources.folder import read_table, table_path
from quoteloom.sources.queries import empty_price_histories
from tests.builders import day, frame, hour
from tests.comparison import collect_sorted_rows


def chart(timezone, utc_times, closes, adj_closes=None):
    quote = dict.fromkeys(["open", "high", "low", "close"], closes) | {
        "volume": [5] * len(closes)
    }
    indicators = {"quote": [quote]} | (
        {"adjclose": [{"adjclose": adj_closes}]} if adj_closes else {}
    )
    result = {
        "meta": {"exchangeTimezoneName": timezone},
        "timestamp": [
            int(datetime(*parts, tzinfo=UTC).timestamp()) for parts in utc_times
        ],
        "indicators": indicators,
    }
    return json.dumps({"chart": {"result": [result]}})


MOCK_RESPONSES = {
    "/%5EN%202?interval=1d&range=5d": chart(
        "Asia/Tokyo", [(2024, 1, 1, 23), (2024, 1, 2, 23)], [100.0, None]
    ),
    "/CL%3DF?interval=1d&range=5d": chart(
        "America/St_Johns", [(2024, 1, 3, 1)], [80.0], [40.0]
    ),
    "/QUIET?interval=1d&range=5d": '{"chart": {"result": [{"indicators": {"quote": [{}]}}]}}',
    "/GARBLED?interval=1d&range=5d": "<html>",
    "/NOWHERE?interval=1d&range=5d": chart("Mars/Olympus", [(2024, 1, 3, 1)], [1.0]),
    "/OTHER?interval=1d&range=5d": '{"message": "no such symbol"}',
    "?series_id=A%26B&file_type=json&observation_start=2024-01-01": (
        '{"observations": [{"date": "2024-01-01", "value": "."},'
        ' {"date": "2024-01-02", "value": "4"}]}'
    ),
}
MOCK_PROVIDER = Provider(
    MOCK_RESPONSES.__getitem__, connections=2, first_pause_seconds=0
)


def create_watchlist_df(spark, *tickers):
    return get_tracked_tickers(
        frame(spark, "price_runs", [(1, hour(0), "5d", list(tickers))])
    )


def test_fetched_prices_use_exchange_local_dates_and_can_be_loaded(
    spark, warehouse, tmp_path
):
    watchlist_df = create_watchlist_df(
        spark, "^N 2", "CL=F", "CL=F", None, "QUIET", "GARBLED", "DEAD"
    )
    report_df = fetch_prices(watchlist_df, MOCK_PROVIDER, str(tmp_path), hour(1))
    assert collect_sorted_rows(
        report_df, "key", "status", "attempts", "records", "error"
    ) == [
        ("CL=F", "landed", 1, 1, None),
        ("DEAD", "failed", 3, 0, "KeyError"),
        ("GARBLED", "failed", 3, 0, "JSONDecodeError"),
        ("QUIET", "empty", 1, 0, None),
        ("^N 2", "landed", 1, 2, None),
    ]
    assert collect_sorted_rows(
        read_table(spark, tmp_path, "price_feed"), "ticker", "ts", "close"
    ) == [
        ("CL=F", "2024-01-02 00:00:00-03:30", 40.0),
        ("^N 2", "2024-01-02 00:00:00+09:00", 100.0),
        ("^N 2", "2024-01-03 00:00:00+09:00", None),
    ]
    assert collect_sorted_rows(empty_price_histories(spark, tmp_path), "ticker") == [
        ("QUIET",)
    ]
    summary = load_prices(warehouse, table_path(tmp_path, "price_feed"))
    assert (summary.rows_submitted, summary.skipped) == (2, 1)


def test_invalid_response_fails_only_affected_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(fetch, "_BAR_IDS_PER_RESPONSE", 1)
    watchlist_df = create_watchlist_df(spark, "^N 2", "CL=F", "NOWHERE", "OTHER")
    assert collect_sorted_rows(
        fetch_prices(watchlist_df, MOCK_PROVIDER, str(tmp_path), hour(1)),
        "key",
        "error",
    ) == [
        ("CL=F", None),
        ("NOWHERE", "UnknownTimeZone"),
        ("OTHER", "NoBars"),
        ("^N 2", "TooManyBars"),
    ]
    assert collect_sorted_rows(read_table(spark, tmp_path, "price_feed"), "ticker") == [
        ("CL=F",)
    ]
    assert collect_sorted_rows(empty_price_histories(spark, tmp_path)) == []


def test_subsequent_fetch_continues_id_sequences(spark, tmp_path):
    for fetched_at in (hour(1), hour(2)):
        fetch_prices(
            create_watchlist_df(spark, "^N 2", "CL=F"),
            MOCK_PROVIDER,
            str(tmp_path),
            fetched_at,
        )
    bars = collect_sorted_rows(
        read_table(spark, tmp_path, "price_feed"), "bar_id", "run_id"
    )
    assert len({bar_id for bar_id, _ in bars}) == 6
    assert [run_id for _, run_id in bars] == [1, 2, 2, 3, 4, 4]


def test_strict_fetch_writes_nothing_if_any_key_fails(spark, tmp_path):
    watchlist_df = create_watchlist_df(spark, "CL=F", "DEAD")
    with pytest.raises(FetchError, match="DEAD"):
        fetch_prices(watchlist_df, MOCK_PROVIDER, str(tmp_path), hour(1), strict=True)
    assert not list(tmp_path.iterdir())


def test_fetched_macro_documents_can_be_loaded(spark, warehouse, tmp_path):
    series_df = frame(spark, "series_id string", [("A&B",), ("DEAD",), (None,)])
    report_df = fetch_macro(
        series_df, MOCK_PROVIDER, str(tmp_path), hour(1), since=day(1)
    )
    assert collect_sorted_rows(report_df, "key", "status") == [
        ("A&B", "landed"),
        ("DEAD", "failed"),
    ]
    load_macro(warehouse, table_path(tmp_path, "macro_feed"))
    loaded_rows = collect_sorted_rows(
        warehouse.macro_observations.read(), "fecha", "valor"
    )
    assert loaded_rows == [(day(1), None), (day(2), 4.0)]


@pytest.mark.parametrize(
    ("answers", "outcome", "pauses"),
    [
        (["{}"], ("{}", 1, None), []),
        ([OSError(), "{}"], ("{}", 2, None), [1.0]),
        (["<html>", "{}"], ("{}", 2, None), [1.0]),
        (["[NaN]", "{}"], ("{}", 2, None), [1.0]),
        (["<html>", '{"cut": [', ""], (None, 3, "JSONDecodeError"), [1.0, 2.0]),
        (
            [OSError(), OSError(), TimeoutError("api_key=x")],
            (None, 3, "TimeoutError"),
            [1.0, 2.0],
        ),
    ],
)
def test_provider_makes_up_to_three_attempts_with_exponential_backoff(
    monkeypatch, answers, outcome, pauses
):
    sleep_calls = []
    monkeypatch.setattr(downloads, "time", Mock(sleep=sleep_calls.append))
    assert Provider(Mock(side_effect=answers)).get("/A") == outcome
    assert sleep_calls == pauses


def test_http_transport_adds_secrets_to_url_but_omits_them_from_repr(monkeypatch):
    mock_urlopen = Mock(return_value=io.BytesIO("año".encode()))
    monkeypatch.setattr(urllib.request, "urlopen", mock_urlopen)
    transport = HttpTransport("https://provider.invalid/series", {"api_key": "made up"})
    assert transport("?id=A") == "año"
    url = mock_urlopen.call_args.args[0].full_url
    assert url == "https://provider.invalid/series?id=A&api_key=made+up"
    assert "made up" not in repr(transport)
