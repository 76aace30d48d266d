"""Test query boundary conditions against hand-calculated expected rows.

Day 1 is Monday, 2024-01-01, and day 60 is February 29.
"""

import math
from datetime import date
from itertools import accumulate

import pytest

from quoteloom.analytics import queries as analytics
from quoteloom.defaults import BENCHMARK_TICKER
from quoteloom.models import queries as models
from quoteloom.plans import queries as plans
from quoteloom.quality import queries as quality
from quoteloom.revisions import queries as revisions
from quoteloom.serving import queries as serving
from tests.builders import (
    INF,
    NAN,
    bar,
    day,
    document,
    hour,
    observation,
    price,
    quote,
    write_data_folder,
)
from tests.comparison import assert_same_rows, collect_rows


@pytest.fixture
def given(spark, tmp_path):
    """Provide a factory that writes input tables and returns a helper to check query results."""

    def write_tables(**tables):
        data_dir = write_data_folder(tmp_path, **tables)

        def check(query, expected, *columns, where="true"):
            assert_same_rows(
                collect_rows(query(spark, data_dir).where(where), *columns), expected
            )

        return check

    return write_tables


def build_bars_from_returns(ticker, log_returns):
    """Build daily bars from log returns, starting with a close of 1 on day 1."""
    log_prices = accumulate(log_returns, initial=0.0)
    return [
        price(ticker, day_num, math.exp(log_price))
        for day_num, log_price in enumerate(log_prices, 1)
    ]


def test_price_requests(given):
    requests = {
        1: ("A", day(5), day(100)),
        2: ("A", None, day(5)),
        3: ("A", day(100), day(5)),
        4: ("A", day(6), day(99)),
        5: ("A", day(101), None),
        6: ("a", None, None),
        7: ("LISTED", None, None),
    }
    check = given(
        prices=[price("A", 1, 1.0), price("A", 5, 2.0), price("A", 100, 3.0)],
        asset_catalog=[("LISTED", "crypto", "No prices yet")],
        price_requests=[
            (request_id, hour(0), *request) for request_id, request in requests.items()
        ]
        * 2,
    )
    expected = [(1, 2.0), (1, 3.0), (2, 1.0), (2, 2.0)]
    check(serving.serve_price_histories, expected, "request_id", "close")
    check(
        serving.ticker_exists,
        [
            (request_id, requests[request_id][0], request_id <= 5)
            for request_id in requests
        ],
    )
    check(
        serving.price_lookup_status,
        [
            (1, "A", "ok", 2, day(5), day(100)),
            (2, "A", "ok", 2, day(1), day(5)),
            *[(request_id, "A", "empty", 0, None, None) for request_id in (3, 4, 5)],
            (6, "a", "not_found", 0, None, None),
            (7, "LISTED", "not_found", 0, None, None),
        ],
    )


def test_macro_lookup_finds_all_null_series(given):
    check = given(
        macro_observations=[observation("X", 1, None), observation("X", 2, None)],
        macro_requests=[(1, hour(0), "X"), (1, hour(0), "X"), (2, hour(0), "X ")],
    )
    check(serving.macro_lookup_status, [(1, "X", "ok", 2), (2, "X ", "not_found", 0)])


def test_price_revisions(given):
    check = given(
        prices=[price("A", 1, 1.0), price("A", 2, 2.0)],
        price_feed=[
            bar(1, "A", 1, 1.5, run=1, fetched=1),
            bar(2, "A", 1, 1.0, run=1, fetched=1, volume=1.9),
            bar(3, "A", 2, 2.0, run=2, fetched=2, volume=7.0),
            bar(4, "A", 3, 3.0, run=2, fetched=2),
            bar(5, "A", 3, 9.0, run=3, fetched=3),
            bar(6, "A", 4, 4.0, run=3, fetched=3),
            bar(7, "A", 1, 1.0, run=3, fetched=3),
            bar(8, None, 4, 4.0, run=3, fetched=3),
        ],
    )
    check(
        revisions.price_change_set,
        [
            ("A", day(1), "unchanged", 1, 1.0, 1.0),
            ("A", day(2), "update", 2, 2.0, 2.0),
            ("A", day(3), "insert", 2, None, 3.0),
        ],
    )
    versions = [
        (1, 1.0, hour(0), hour(1)),
        (2, 1.5, hour(1), hour(1)),
        (3, 1.0, hour(1), None),
    ]
    columns = "version_no", "close", "valid_from", "valid_to"
    check(revisions.price_revision_history, versions, *columns, where="day(fecha) = 1")
    check(
        revisions.reconcile_failed_runs,
        [
            ("price", "A", day(3), "outdated", 3, 9.0, 3.0),
            ("price", "A", day(4), "missing", 3, 4.0, None),
        ],
    )


def test_macro_revisions(given):
    check = given(
        macro_observations=[
            observation("X", 1, 1.0, stamped=-9),
            observation("X", 2, 2.0),
        ],
        macro_feed=[
            document(1, "X", [(1, "1.0"), (2, ".")], fetched=2),
            document(2, "X", [(2, "2")], run=2, fetched=4),
            document(3, "X", [(2, "8"), (3, "1d")], run=3, fetched=5),
        ],
        macro_requests=[
            (1, hour(1.9), "X"),
            (2, hour(2), "X"),
            (3, hour(6), "X"),
            (4, hour(6), ""),
        ],
    )
    check(revisions.macro_revision_summary, [("X", day(2), 2, 2.0, 2.0, hour(4))])
    versions = [
        (1.0, hour(-9), None),
        (2.0, hour(0), hour(2)),
        (None, hour(2), hour(4)),
    ]
    columns = "valor", "valid_from", "valid_to"
    check(revisions.macro_revision_history, [*versions, (2.0, hour(4), None)], *columns)
    check(
        revisions.macro_point_in_time_lookup,
        [
            (1, "X", day(2), 2.0),
            (2, "X", day(1), 1.0),
            (3, "X", day(2), 2.0),
            (4, "", None, None),
        ],
    )


def test_failed_run_reconciliation_treats_null_as_a_value(given):
    check = given(
        macro_observations=[observation("X", 1, 1.0), observation("X", 2, None)],
        macro_feed=[
            document(1, "X", [(1, "."), (2, "."), (3, "."), (4, "4")]),
            document(2, None, []),
            document(3, "X", [(4, "5")], run=2, fetched=2),
        ],
    )
    expected = [(day(1), "outdated", None, 1.0), (day(3), "missing", None, None)]
    check(
        revisions.reconcile_failed_runs,
        expected,
        "fecha",
        "problem",
        "held_value",
        "loaded_value",
    )


def test_withdrawals_are_limited_to_date_range_of_latest_nonempty_document(given):
    check = given(
        macro_observations=[
            observation("X", day_num, float(day_num)) for day_num in range(1, 7)
        ],
        macro_feed=[
            document(1, "X", [(1, "1"), (6, "6")], fetched=1),
            document(2, "X", [(5, "5"), (2, "2"), (4, ".")], fetched=2),
            document(3, "X", [], fetched=3),
        ],
    )
    check(revisions.macro_withdrawn_observations, [("X", day(3), 3.0, 2)])


def test_month_end_snapshots(given):
    check = given(
        prices=[price("A", 60, 1.0), price("A", 61, 2.0), price("A", 122, 3.0)],
        macro_observations=[observation("X", 100, 5.0), observation("X", 121, None)],
        exchange_rates=[
            quote("v", 121, 7.0, 1.0),
            quote("v", 121, 7.0),
            quote("v", 121, 6.0, 9.0),
        ],
    )
    check(
        models.overview_month_end_history,
        [
            (date(2024, 2, 29), "price", "A", day(60), 1.0, None),
            (date(2024, 3, 31), "price", "A", day(61), 2.0, None),
            (date(2024, 4, 30), "price", "A", day(61), 2.0, None),
            (date(2024, 4, 30), "macro", "X", day(100), 5.0, None),
            (date(2024, 4, 30), "fx", "v", day(121), 7.0, 1.0),
        ],
    )


def test_bar_audit(given):
    bars = {
        "on the edges": (1.0, 2.0, 1.0, 2.0, 0),
        "open above": (3.0, 2.0, 1.0, 2.0, -1),
        "low of zero": (1.0, 2.0, 0.0, 1.0, 1),
        "upside down": (1.5, 1.0, 2.0, 1.5, 1),
        "infinite": (-1.0, INF, 1.0, 1.0, -1),
    }
    check = given(
        prices=[(ticker, day(1), *ohlcv, hour(0)) for ticker, ohlcv in bars.items()]
    )
    violations = [
        ("open above", "open_outside_range"),
        ("open above", "negative_volume"),
        ("low of zero", "non_positive_price"),
        ("upside down", "high_below_low"),
        ("upside down", "open_outside_range"),
        ("upside down", "close_outside_range"),
        ("infinite", "non_finite_price"),
    ]
    check(quality.audit_price_bars, violations, "ticker", "problem")


def test_spike_detection_requires_twenty_returns_and_nonzero_dispersion(given):
    baseline = [-0.01, 0.01] * 9
    prices = build_bars_from_returns(
        "A", [*baseline, -0.01, 0.5]
    ) + build_bars_from_returns("SHORT", [*baseline, 0.5])
    check = given(prices=prices + build_bars_from_returns("FLAT", [*[0.0] * 19, 0.5]))
    check(
        quality.detect_price_spikes,
        [("A", day(21), math.exp(0.49), 0.5, 0.5 / 0.014826)],
    )


def test_metric_is_stale_after_one_week_and_three_typical_intervals(given):
    price_days = {"FRESH": [50], "7": [43], "8": [42], "30": [10, 20], "31": [9, 19]}
    check = given(
        prices=[
            price(ticker, day_num, 1.0)
            for ticker in price_days
            for day_num in price_days[ticker]
        ]
    )
    expected = [(0, None, False), (7, None, False), (8, None, True), (30, 10.0, False)]
    columns = "age_days", "usual_gap_days", "stale"
    check(quality.stale_metrics, [*expected, (31, 10.0, True)], *columns)


def test_calendar_gap_requires_bars_at_least_five_days_apart(given):
    check = given(prices=[price("A", day_num, 1.0) for day_num in (1, 5, 10)])
    check(quality.price_calendar_gaps, [("A", day(5), day(10), 4, 2)])


def test_backfill_uses_shortest_period_covering_gap(given):
    thursday, wednesday, friday = 116, 115, 117
    check = given(
        prices=[
            price(str(day_num), day_num, 1.0)
            for day_num in (thursday, wednesday, friday)
        ]
    )
    check(
        plans.price_backfill_plan,
        [("116", day(117), 3, "5d"), ("115", day(116), 4, "1mo")],
    )


def test_groups_consecutive_null_observations(given):
    values = {1: None, 2: 5.0, 3: None, 300: None, 301: 6.0, 302: None}
    check = given(
        macro_observations=[
            observation("X", day_num, value) for day_num, value in values.items()
        ]
    )
    check(
        quality.macro_null_stretches,
        [
            ("X", day(1), day(1), 1, None, False),
            ("X", day(3), day(300), 2, 5.0, False),
            ("X", day(302), day(302), 1, 6.0, True),
        ],
    )


def test_detects_duplicate_keys_within_run(given):
    matching = [bar(1, "A", 1, 1.0, volume=2.1), bar(2, "A", 1, 1.0, volume=2.9)]
    conflicting = [bar(3, "A", 2, 1.0), bar(4, "A", 2, 2.0)]
    unflagged = [bar(5, "A", 3, 1.0), bar(6, "A", 3, NAN), bar(7, "A", 3, 2.0, run=2)]
    check = given(price_feed=(matching + conflicting + unflagged) * 2)
    check(
        quality.check_batch_keys,
        [(1, "A", day(1), 2, False), (1, "A", day(2), 2, True)],
    )


def test_rolling_windows_are_row_based_and_yearly_range_is_date_based(given):
    alternating_prices = [
        price("A", day_num, 1.0 + day_num % 2) for day_num in range(1, 51)
    ]
    check = given(
        prices=[
            *alternating_prices,
            price("B", 1, 9.0),
            price("B", 364, 2.0),
            price("B", 365, 3.0),
        ]
    )
    volatility = math.log(2) * math.sqrt(20 / 19)
    check(
        analytics.rolling_price_stats,
        [
            ("A", day(19), None, None, None, 2.0, 1.0),
            ("A", day(20), 1.5, None, None, 2.0, 1.0),
            ("A", day(21), 1.5, None, volatility, 2.0, 1.0),
            ("A", day(50), 1.5, 1.5, volatility, 2.0, 1.0),
            ("B", day(364), None, None, None, 9.0, 2.0),
            ("B", day(365), None, None, None, 3.0, 2.0),
        ],
        where="dayofyear(fecha) IN (19, 20, 21, 50, 364, 365)",
    )


def test_market_beta_requires_thirty_paired_returns(given):
    market_returns = [0.01, -0.02, 0.03] * 10
    leveraged_bars = build_bars_from_returns(
        "A", [0.001 + 2 * log_return for log_return in market_returns]
    )
    other_bars = build_bars_from_returns(
        "SHORT", market_returns[:29]
    ) + build_bars_from_returns("FLAT", [0.0] * 30)
    check = given(
        prices=build_bars_from_returns(BENCHMARK_TICKER, market_returns)
        + leveraged_bars
        + other_bars
    )
    check(
        analytics.fit_market_beta,
        [("A", 30, 0.001, 2.0, 1.0), ("FLAT", 30, 0.0, 0.0, None)],
    )


def test_top_movers_and_market_breadth(given):
    closes = {
        "a": 2.0,
        "B": 2.0,
        "C": 2.0,
        "D": 2.0,
        "E": 2.0,
        "Z": 3.0,
        "FLAT": 1.0,
        "LOSS": 0.5,
    }
    prices = [
        price(ticker, day_num, closes[ticker] if day_num else 1.0)
        for ticker in closes
        for day_num in (0, 1)
    ]
    check = given(
        prices=[*prices, price("Z", 2, 0.0), price("Z", 9, 1.5)],
        asset_catalog=[
            ("Z", "crypto", None),
            ("Z", "equity", None),
            ("FLAT", "crypto", None),
        ],
    )
    gainers = [(day(1), "up", rank, ticker) for rank, ticker in enumerate("ZBCDE", 1)]
    losers = [(day(1), "down", 1, "LOSS"), (day(9), "down", 1, "Z")]
    check(
        analytics.daily_top_movers,
        gainers + losers,
        "fecha",
        "direction",
        "place",
        "ticker",
    )
    check(
        analytics.market_breadth_by_type,
        [
            ("crypto", day(1), 1, 0, 1, 1.0, 1),
            ("crypto", day(9), 0, 1, 0, -0.5, 0),
            ("unknown", day(1), 5, 1, 0, 1.0, 4),
        ],
    )


def test_fx_conversion_and_premiums_use_latest_valid_quote_as_of_date(given):
    official_quotes = [
        quote("oficial", 2, 7.0),
        quote("oficial", 2, 8.0),
        quote("oficial", 3, 0.0),
    ]
    check = given(
        prices=[price("A", 1, 10.0), price("A", 2, 10.0), price("A", 4, 10.0)],
        exchange_rates=[
            *official_quotes,
            quote("binance", 1, 9.0),
            quote("binance", 4, 10.0, 3.0),
        ],
    )
    check(
        analytics.prices_in_local_currency,
        [
            ("A", day(1), 10.0, None, None, day(1), 90.0),
            ("A", day(2), 10.0, day(2), 80.0, day(1), 90.0),
            ("A", day(4), 10.0, day(2), 80.0, day(4), 100.0),
        ],
    )
    check(
        analytics.fx_premium_history,
        [
            ("binance", day(1), 9.0, None, None, None, None),
            ("binance", day(4), 10.0, 3.0, day(2), 8.0, 25.0),
        ],
    )


def test_monthly_panel_forward_fills_months_without_values(given):
    values = {1: 1.0, 31: 3.0, 60: INF, 61: 5.0, 100: None}
    check = given(
        macro_observations=[
            observation("X", day_num, value) for day_num, value in values.items()
        ]
    )
    check(
        analytics.macro_monthly_panel,
        [
            ("X", date(2024, 1, 1), 2, 2.0, day(31), 3.0),
            ("X", date(2024, 2, 1), 0, None, day(31), 3.0),
            ("X", date(2024, 3, 1), 1, 5.0, day(61), 5.0),
        ],
    )


def test_year_over_year_on_leap_day(given):
    baselines = {
        "ON": (2, 28, -4.0),
        "WEEK": (2, 21, 0.0),
        "OLDER": (2, 20, 1.0),
        "LATER": (3, 1, 1.0),
    }
    prior_year_rows = [
        (series_id, date(2023, m, d), value, hour(0))
        for series_id, (m, d, value) in baselines.items()
    ]
    check = given(
        macro_observations=prior_year_rows
        + [observation(series_id, 60, 2.0) for series_id in baselines]
    )
    check(
        analytics.macro_year_over_year,
        [
            ("ON", day(60), 2.0, date(2023, 2, 28), -4.0, 6.0, 150.0),
            ("WEEK", day(60), 2.0, date(2023, 2, 21), 0.0, 2.0, None),
            ("OLDER", day(60), 2.0, None, None, None, None),
            ("LATER", day(60), 2.0, None, None, None, None),
        ],
        where="year(fecha) = 2024",
    )
