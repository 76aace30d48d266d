"""Test generic operators against brute-force results, forcing skew handling for hot keys."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from quoteloom.operators import ordered
from quoteloom.operators.asof import as_of_join
from quoteloom.operators.components import connected_components
from quoteloom.operators.intervals import max_over_active_intervals
from quoteloom.operators.skew import salted_join
from quoteloom.operators.smoothing import with_exponential_mean
from tests.builders import day, frame, hour
from tests.comparison import assert_same_rows, collect_rows, collect_sorted_rows


def generate_skewed_rows(count):
    rng = random.Random(1)
    positions = rng.sample(range(10 * count), count)
    keys = [
        rng.choice(["hot", "hot", "warm", f"cold{rng.randrange(300)}"])
        for _ in positions
    ]
    values = [rng.choice([None, rng.randrange(9999)]) for _ in positions]
    return list(zip(keys, positions, values, strict=True))


def test_sliced_scans_match_sequential_scan(spark, small_slices):
    rows = generate_skewed_rows(3000)
    ordered_rows = ordered.prepare_ordered_rows(
        frame(spark, "key string, place int, n int", rows), ["key"], ["place"]
    )
    result = ordered_rows.where(col("place") % 1000 < 700).scan(
        before=ordered.lag_scan(col("place")),
        after=ordered.lead_scan(col("place")),
        best=ordered.running_max_scan(col("n")),
        number=ordered.position(),
        size=ordered.count_scan(),
    )

    rows_by_key = defaultdict(list)
    for key, position, n in sorted(rows, key=lambda row: row[1]):
        if position % 1000 < 700:
            rows_by_key[key].append((position, n))
    expected = []
    for key, group in rows_by_key.items():
        positions, running_max = [
            None,
            *(position for position, _ in group),
            None,
        ], None
        for row_number, (position, n) in enumerate(group, start=1):
            running_max = max(
                (value for value in (running_max, n) if value is not None), default=None
            )
            lag_and_lead = (positions[row_number - 1], positions[row_number + 1])
            expected.append(
                (key, position, n, *lag_and_lead, running_max, row_number, len(group))
            )
    assert ordered_rows.sliced
    assert_same_rows(collect_rows(result.rows()), expected)


def test_hot_key_is_split_into_small_slices(spark, small_slices):
    df = frame(spark, "key string, place int, n int", generate_skewed_rows(6000))
    sliced_df = ordered.prepare_ordered_rows(df, ["key"], ["place"]).frame
    assert max(Counter(collect_rows(sliced_df, "key", "_slice")).values()) < 6000 / 10


def test_keys_with_few_rows_are_not_sliced(spark):
    df = frame(spark, "key string, place int, n int", generate_skewed_rows(100))
    assert not ordered.prepare_ordered_rows(df, ["key"], ["place"]).sliced


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = frame(
        spark,
        "key string, place int, n int",
        [*generate_skewed_rows(900), (None, 0, 0)],
    )
    lookup_df = frame(
        spark, "key string, tag int", [("hot", 1), ("hot", 2), ("cold7", 3), (None, 4)]
    )
    salted_df = salted_join(skewed_df, lookup_df, "key", how, rows_per_salt=2)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )


def test_salted_join_rejects_join_types_that_would_duplicate_rows(spark):
    with pytest.raises(ValueError):
        salted_join(spark.range(1), spark.range(1), "id", "full")


def test_as_of_join_never_matches_future_rows(spark):
    df = frame(
        spark,
        "key string, on date",
        [("a", day(n)) for n in (1, 2, 4)] + [("b", day(9))],
    )
    history_df = frame(
        spark, "key string, since date, n int", [("a", day(2), 20), ("a", day(5), 50)]
    )
    joined_df = as_of_join(df, history_df, "key", "on", "since", "match")
    assert [n for *_, n in collect_sorted_rows(joined_df, "key", "on", "match.n")] == [
        None,
        20,
        20,
        None,
    ]


def test_max_over_active_intervals_matches_range_join(spark, small_slices):
    rng = random.Random(2)

    def random_timestamp():
        return hour(rng.choice([rng.randrange(48), rng.randrange(9) / 3.6e9, -500_000]))

    def random_bound():
        return None if rng.random() < 0.02 else random_timestamp()

    intervals = [
        (rng.choice("aab"), random_bound(), random_bound(), rng.randrange(999))
        for _ in range(150)
    ]
    points = [(n, rng.choice("aaabc"), random_timestamp()) for n in range(800)]
    result_df = max_over_active_intervals(
        frame(spark, "id int, key string, at timestamp", points + points[:50]),
        frame(spark, "key string, start timestamp, end timestamp, n int", intervals),
        *("key", "at", "start", "end", "n"),
    )

    def get_active_values(key, ts):
        return [
            n
            for interval_key, start, end, n in intervals
            if interval_key == key
            and (start is None or start <= ts)
            and (end is None or ts < end)
        ]

    expected = [
        (n, key, ts, max(get_active_values(key, ts), default=None))
        for n, key, ts in points
    ]
    assert collect_sorted_rows(result_df) == expected


@pytest.mark.parametrize("decay", [0.94, 0.01])
def test_exponential_mean_matches_recurrence_across_blocks(spark, decay):
    rng = random.Random(3)
    values = (
        [rng.random() for _ in range(3700)]
        + [0.0] * 60
        + [rng.random() for _ in range(8000)]
    )
    rows = [("a", step, value) for step, value in enumerate(values)]
    df = frame(spark, "key string, step int, x double", rows)
    smoothed_df = with_exponential_mean(df, "key", "step", col("x"), decay, "mean")
    expected = [values[0]]
    for value in values[1:]:
        expected.append(decay * expected[-1] + (1 - decay) * value)
    means = [mean for _, mean in collect_sorted_rows(smoothed_df, "step", "mean")]
    assert means == pytest.approx(expected, rel=1e-10, abs=0)


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    nodes = [f"n{i:04d}" for i in range(1500)]
    random.Random(4).shuffle(nodes)
    chain = nodes[:200]
    star = nodes[200:1497]
    triangle = nodes[1497:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], leaf) for leaf in star],
        *[(a, b) for a in triangle for b in triangle],
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, triangle)
        for node in sorted(component)[1:]
    ]
    components_df = connected_components(frame(spark, "a string, b string", edges))
    assert collect_sorted_rows(components_df) == sorted(expected)
