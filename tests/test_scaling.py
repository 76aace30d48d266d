"""Test the physical plan properties that the queries rely on at scale."""

import re

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from quoteloom.analytics import queries as analytics
from quoteloom.analytics import sql as analytics_sql
from quoteloom.models import queries as models
from quoteloom.operators import balance, ordered, skew
from quoteloom.operators.skew import salted_filter, salted_join
from quoteloom.plans import queries as plans
from quoteloom.revisions import queries as revisions
from quoteloom.revisions import sql as revisions_sql
from quoteloom.revisions.prices import find_close_mismatches
from quoteloom.serving import queries as serving
from quoteloom.sources import queries as sources
from quoteloom.sources.price_bars import rejected_bars
from quoteloom.sources.runs import price_run_report
from quoteloom.storage.scratch import materialize
from tests.builders import bar, day, frame, hour, price
from tests.comparison import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings[name] = spark.conf.get(name)
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


def count_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_overview_scans_each_table_once_and_prunes_columns(spark, sample_dir, plan_of):
    plan = plan_of(models.market_overview(spark, sample_dir))
    assert count_nodes(plan, "Scan parquet") == 5
    assert "ReadSchema: struct<ticker:string,fecha:date,close:double>" in plan
    assert "partial_max_by" in plan
    assert re.search(r"row_number\(\), 1, Partial", plan)


def test_price_series_pushes_down_filters(spark, sample_dir, plan_of):
    pushed_filters = re.search(
        "PushedFilters: .*", plan_of(serving.price_series(spark, sample_dir))
    )[0]
    for predicate in (
        "EqualTo(ticker",
        "GreaterThanOrEqual(fecha",
        "LessThanOrEqual(fecha",
    ):
        assert predicate in pushed_filters


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (models.fct_daily_prices, 0),
        (sources.extract_macro_observations, 1),
        (analytics.rolling_price_stats, 1),
        (analytics.max_drawdown, 1),
        (analytics.ewma_volatility, 1),
        (analytics.macro_year_over_year, 1),
    ],
)
def test_operations_on_same_key_share_a_shuffle(
    spark, sample_dir, plan_of, query, shuffles
):
    assert count_nodes(plan_of(query(spark, sample_dir)), "Exchange") == shuffles


@pytest.mark.parametrize(
    "query",
    [sources.extract_macro_observations, revisions.macro_withdrawn_observations],
)
def test_json_payload_is_parsed_once(spark, sample_dir, plan_of, query):
    assert plan_of(query(spark, sample_dir)).count("from_json(") == 1


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (revisions.price_revision_history, revisions_sql.BAR_VERSIONS_SQL),
        (revisions.macro_revision_summary, revisions_sql.REVISION_SUMMARY_SQL),
        (revisions.macro_point_in_time_lookup, revisions_sql.POINT_IN_TIME_VALUES_SQL),
        (analytics.market_breadth_by_type, analytics_sql.BREADTH_SQL),
    ],
    ids=["bar versions", "revision summary", "point in time", "breadth"],
)
def test_slicing_preserves_query_results(
    spark, awkward_dir, small_slices, configure, query, sql
):
    configure({"spark.sql.shuffle.partitions": "100"})
    assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)


def test_hot_key_scales_to_thousands_of_slices(
    spark, small_slices, monkeypatch, plan_of
):
    monkeypatch.setattr(ordered, "shuffle_width", lambda _: 10_000)
    df = spark.range(40_000).withColumn("key", lit("hot"))
    numbered_df = (
        ordered.prepare_ordered_rows(df, ["key"], ["id"])
        .scan(number=ordered.position())
        .rows()
    )
    assert len(plan_of(numbered_df)) < 100_000
    assert numbered_df.where(col("number") == col("id") + 1).count() == 40_000


def test_alert_join_spreads_hot_key_across_partitions(spark, monkeypatch):
    captured_joins = []

    def capture_shuffle_join(bars_df, stored_df, join_keys):
        captured_joins.append(salted_join(bars_df, stored_df, join_keys, fans_out=True))
        return salted_join(bars_df, stored_df, join_keys)

    monkeypatch.setattr("quoteloom.revisions.prices.salted_join", capture_shuffle_join)
    bar_values = {"ticker": "A", "fecha": day(1), "fetched_at": hour(1), "close": 2.0}
    bars_df = spark.range(20_000, numPartitions=8).toDF("bar_id")
    bars_df = bars_df.withColumns(
        {name: lit(value) for name, value in bar_values.items()}
    )
    prices_df = frame(spark, "prices", [price("A", 1, 1.0)])
    assert (
        find_close_mismatches(materialize(bars_df, "bars"), prices_df).count() == 20_000
    )
    partition_counts = captured_joins[0].groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 20_000 / 2


def test_repartition_balanced_splits_large_groups_evenly_and_colocates_keys(
    spark, monkeypatch
):
    monkeypatch.setattr(balance, "MIN_TASK_ROWS", 100)
    monkeypatch.setattr(balance, "MAX_TASK_ROWS", 1_000)
    df = spark.range(20_000).selectExpr(
        "id div 2 AS key", "least(id div 200, 9) AS part"
    )
    balanced_df = balance.repartition_balanced(df, "part", ["key"])
    balanced_df = balanced_df.withColumn("task", spark_partition_id()).toPandas()
    assert len(balanced_df) == 20_000 and balanced_df.task.value_counts().max() < 1_200
    assert balanced_df.groupby("key").task.nunique().max() == 1
    assert balanced_df[balanced_df.part < 9].groupby("part").task.nunique().max() <= 2


@pytest.fixture
def busy_run(spark):
    """Return 1,000 rows skewed towards run 9 and materialized run IDs that include 9 twice."""
    skewed_df = spark.range(1_000).selectExpr("id", "nullif(least(id, 9), 0) AS run_id")
    return skewed_df, materialize(
        frame(spark, "run_id bigint", [(3,), (9,), (9,), (None,)]), "runs"
    )


def test_salted_filter_broadcasts_small_key_list_without_salting(busy_run, plan_of):
    plan = plan_of(salted_filter(*busy_run, "run_id", "id"))
    assert (
        count_nodes(plan, "BroadcastExchange") == 1
        and count_nodes(plan, "Generate") == 0
    )


@pytest.mark.parametrize(
    ("how", "kept"),
    [("left_semi", [3, *range(9, 1_000)]), ("left_anti", [0, 1, 2, 4, 5, 6, 7, 8])],
)
@pytest.mark.parametrize(("limit", "broadcasts"), [(4, 1), (3, 0)])
def test_salted_filter_skips_broadcast_above_threshold_and_returns_same_rows(
    busy_run, plan_of, monkeypatch, how, kept, limit, broadcasts
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", limit)
    filtered_df = salted_filter(*busy_run, "run_id", "id", how)
    assert count_nodes(plan_of(filtered_df), "BroadcastExchange") == broadcasts
    assert collect_sorted_rows(filtered_df, "id") == [(row_id,) for row_id in kept]


def test_run_report_counts_distinct_bars_across_full_id_range(spark):
    bar_ids = [-(2**63), *range(-130, 130), 2**40, 2**63 - 1]
    feed_df = frame(
        spark, "price_feed", [bar(bar_id, "A", 1, 1.0) for bar_id in bar_ids * 2]
    )
    assert collect_sorted_rows(
        price_run_report(feed_df, rejected_bars(feed_df)), "bars"
    ) == [(len(bar_ids),)]


def test_quality_report_does_not_recompute_relations(spark, sample_dir, plan_of):
    plan = plan_of(plans.quality_report(spark, sample_dir))
    assert len(re.findall(r"Location: .*/prices\.parquet", plan)) == 4
    assert "max_by" not in plan


def test_price_request_join_keys_include_date_bin(spark, sample_dir, plan_of):
    plan = plan_of(serving.serve_price_histories(spark, sample_dir))
    assert re.search(r"Left keys \[3\]: \[ticker#\d+, date_bin#\d+L, _salt", plan)


def test_dashboard_series_pushes_down_ticker_filter(spark, sample_dir, plan_of):
    plan = plan_of(serving.dashboard_close_series(spark, sample_dir))
    assert re.search(r"prices\.parquet\]\nPushedFilters: .*In\(ticker", plan)


def test_overview_document_is_not_recomputed_after_export(spark, sample_dir, plan_of):
    assert "Aggregate" not in plan_of(
        serving.export_overview_document(spark, sample_dir)
    )
