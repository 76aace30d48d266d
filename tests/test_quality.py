from collections import defaultdict
from datetime import UTC, timedelta

from quoteloom.quality import checks
from quoteloom.quality.queries import approx_feed_coverage
from quoteloom.sources.folder import read_table
from tests.builders import frame
from tests.comparison import collect_rows, collect_sorted_rows


def test_each_rule_type_detects_violations_and_handles_nulls(spark):
    rows = [
        ("a", 1),
        ("a", 1),
        ("b", 1),
        ("b", 2),
        ("b", 3),
        (None, 1),
        (None, 1),
        ("c", None),
    ]
    relations = {
        "child": frame(spark, "key string, n int", rows),
        "parent": frame(spark, "key string", [("a",), ("a",), (None,)]),
    }
    expected = {
        checks.NotNull("child", "key"): [(None, 1), (None, 1)],
        checks.NotNull("child", "n"): [("c", None)],
        checks.Unique("child", "key"): [("a", 2), ("b", 3)],
        checks.AcceptedValues("child", "key", ("a", "c")): [("b", 3)],
        checks.AcceptedValues("parent", "key", ("a",)): [],
        checks.Relationship("child", "key", "parent"): [
            ("b", 1),
            ("b", 2),
            ("b", 3),
            ("c", None),
        ],
        checks.UniqueCombination("child", ("key", "n")): [(None, 1, 2), ("a", 1, 2)],
    }
    for rule, violations in expected.items():
        assert collect_sorted_rows(rule.violations(relations)) == violations
    assert collect_sorted_rows(
        checks.evaluate(list(expected), relations).drop("severity")
    ) == sorted(
        (
            rule.relation,
            rule.check_name,
            rule.column_name,
            len(violations),
            not violations,
        )
        for rule, violations in expected.items()
    )


def test_coverage_estimates_are_within_five_percent(spark, data_dir):
    feed_df = read_table(spark, data_dir, "price_feed").dropna(subset=["ticker", "ts"])
    fetched_bars = [
        (fetched_at.astimezone(UTC).date(), ticker, ts[:10])
        for fetched_at, ticker, ts in collect_rows(
            feed_df, "fetched_at", "ticker", "ts"
        )
    ]
    keys_by_period = defaultdict(list)
    first_day = min(fetched_bars)[0]
    for fetch_date, *bar_key in fetched_bars:
        week_start = fetch_date - timedelta(days=fetch_date.weekday())
        for period in [("day", fetch_date), ("week", week_start), ("all", first_day)]:
            keys_by_period[period].append(tuple(bar_key))

    result = collect_rows(approx_feed_coverage(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(keys_by_period)
    for grain, period_start, row_count, *estimates in result:
        bar_keys = keys_by_period[grain, period_start]
        assert row_count == len(bar_keys)
        for estimate, exact in zip(
            estimates, [len(dict(bar_keys)), len(set(bar_keys))], strict=True
        ):
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_coverage_returns_no_rows_for_empty_feed(spark, empty_dir):
    assert collect_rows(approx_feed_coverage(spark, empty_dir)) == []
