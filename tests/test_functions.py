import math
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit

from quoteloom.functions import arrays, dates, numbers, text
from tests.builders import INF, NAN, frame
from tests.comparison import collect_rows


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    """Assert that a one-column expression maps each input to its expected value."""

    def assert_expression(expression, data_type, cases):
        input_df = frame(spark, f"value {data_type}", [(value,) for value, _ in cases])
        results = collect_rows(input_df.select(expression(col("value"))))
        assert results == [(expected,) for _, expected in cases]

    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield assert_expression
    spark.conf.unset("spark.sql.ansi.enabled")


def test_parse_decimal_accepts_only_plain_decimal_numbers(check):
    valid_cases = [
        ("3.95", 3.95),
        ("-1e3", -1000.0),
        ("+.5", 0.5),
        ("7.", 7.0),
        ("1E-2", 0.01),
    ]
    invalid_inputs = [
        "1d",
        "1f",
        "NaN",
        "Infinity",
        " 1",
        "1\n",
        "1,204.5",
        ".",
        "",
        "e5",
        "0x10",
        None,
    ]
    check(
        numbers.parse_decimal,
        "string",
        valid_cases + [(value, None) for value in invalid_inputs],
    )


def test_volume_is_truncated_toward_zero_within_bigint_range(check):
    valid_cases = [
        (7.9, 7),
        (-7.5, -7),
        (-(2.0**63), -(2**63)),
        (2.0**63 - 1024, 2**63 - 1024),
    ]
    invalid_inputs = [2.0**63, -(2.0**63) - 2048, INF, -INF, NAN, None]
    check(
        numbers.truncate_to_bigint,
        "double",
        valid_cases + [(value, None) for value in invalid_inputs],
    )


def test_clip_bounds_values_and_maps_null_and_nan_to_zero(check):
    cases = [(0.5, 0.5), (INF, 2.0), (-9.0, -2.0), (NAN, 0.0), (None, 0.0)]
    check(lambda value: numbers.clip(value, 2.0), "double", cases)


def test_log_ratio_handles_overflow(check):
    cases = [
        (1e300, pytest.approx(600 * math.log(10))),
        (2e-300, pytest.approx(math.log(2))),
    ]
    check(lambda value: numbers.log_ratio(value, lit(1e-300)), "double", cases)


def test_parse_iso_date_accepts_only_valid_dates(check):
    valid_cases = [("2024-02-29", date(2024, 2, 29)), ("1959-01-01", date(1959, 1, 1))]
    invalid_inputs = [
        "2023-02-29",
        "2024-05",
        "2024-5-7",
        "2024-05-07 ",
        "0000-01-01",
        "+024-05-07",
        None,
    ]
    check(
        dates.parse_iso_date,
        "string",
        valid_cases + [(value, None) for value in invalid_inputs],
    )


def test_trading_date_ignores_utc_offset(check):
    timestamps = [
        "2024-05-02 00:00:00+09:00",
        "2024-05-02 23:00:00-10:00",
        "2024-05-02",
    ]
    check(dates.trading_date, "string", [(ts, date(2024, 5, 2)) for ts in timestamps])


def test_utc_hour_and_date_ignore_session_timezone(check):
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC) for year in (1969, 2024)
    ]
    hour_cases = [
        (ts, ts.replace(minute=0, second=0, microsecond=0)) for ts in timestamps
    ]
    check(dates.utc_hour, "timestamp", hour_cases)
    check(dates.utc_date, "timestamp", [(ts, ts.date()) for ts in timestamps])


def test_weekdays_between_matches_brute_force_count(spark):
    start_dates = [date(1969, 12, 20) + timedelta(days=offset) for offset in range(21)]
    date_ranges = [
        (start, start + timedelta(days=length))
        for start in start_dates
        for length in range(1, 17)
    ]
    result_df = frame(spark, "earlier date, later date", date_ranges).withColumn(
        "weekdays", dates.weekdays_between(col("earlier"), col("later"))
    )
    for earlier, later, weekdays in collect_rows(result_df):
        dates_between = [
            earlier + timedelta(days=n) for n in range(1, (later - earlier).days)
        ]
        assert weekdays == sum(day.weekday() < 5 for day in dates_between)


def test_binary_search_counts_elements_at_or_below_target(spark):
    sorted_arrays = [None, [], [5], [1, 3, 3, 3, 8], list(range(8))]
    cases = [
        (items, target) for items in sorted_arrays for target in [None, *range(-1, 10)]
    ]
    result_df = frame(spark, "items array<int>, probe int", cases).withColumn(
        "found", arrays.count_at_or_below(col("items"), col("probe"), longest=8)
    )
    for items, target, count in collect_rows(result_df):
        assert count == (
            0 if target is None else sum(item <= target for item in items or [])
        )


def test_title_case_treats_punctuation_as_word_boundary(check):
    cases = [
        ("p2p_ÑANDÚ-24h", "P2p_Ñandú-24h"),
        ("d'él  s.r.l.", "D'Él  S.R.L."),
        ("", ""),
    ]
    check(text.title_case, "string", [*cases, (None, None)])


def test_surrogate_keys_are_stable_and_distinguish_null_from_empty(spark):
    rows = [
        ("^GSPC", date(2024, 1, 2)),
        ("DGS10", date(2024, 1, 1)),
        (None, None),
        ("", None),
    ]
    keys_df = frame(spark, "id string, fecha date", rows).select(
        text.surrogate_key("id", "fecha")
    )
    keys = [key for (key,) in collect_rows(keys_df)]
    assert keys[:2] == [
        "7acbe462930fb9d7bbb74572080e1339",
        "6abed6720f42370711baa55caabb1f22",
    ]
    assert keys[2] != keys[3]
