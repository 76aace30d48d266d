"""Compare each SQL-expressible query with its reference SQL on sample, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from quoteloom.analytics import queries as analytics
from quoteloom.analytics import sql as analytics_sql
from quoteloom.models import queries as models
from quoteloom.models import sql as models_sql
from quoteloom.plans import queries as plans
from quoteloom.plans import sql as plans_sql
from quoteloom.quality import queries as quality
from quoteloom.quality import sql as quality_sql
from quoteloom.revisions import queries as revisions
from quoteloom.revisions import sql as revisions_sql
from quoteloom.serving import queries as serving
from quoteloom.serving import sql as serving_sql
from quoteloom.serving.history import UnknownKeyError
from quoteloom.sources import queries as sources
from quoteloom.sources import sql as sources_sql
from quoteloom.streaming import queries as streaming
from quoteloom.streaming import sql as streaming_sql
from tests.comparison import assert_matches_sql

REFERENCE_SQL_BY_QUERY = {
    plans.ingest_daily_prices: plans_sql.LOADED_PRICES_SQL,
    plans.ingest_weekly_macro: plans_sql.LOADED_OBSERVATIONS_SQL,
    plans.ingest_macro_since: plans_sql.OBSERVATIONS_SINCE_SQL,
    plans.build_gold: plans_sql.PUBLISHED_ROW_COUNTS_SQL,
    plans.checked_rebuild: plans_sql.BLOCKING_STATUSES_SQL,
    plans.quality_report: plans_sql.RULE_FAILURES_SQL,
    plans.refresh_market_data: plans_sql.REFRESHED_OVERVIEW_SQL,
    plans.overview_incremental_update: plans_sql.OVERVIEW_CHANGES_SQL,
    plans.price_backfill_plan: plans_sql.BACKFILL_REQUESTS_SQL,
    plans.fetch_and_load_feeds: plans_sql.FETCHED_TABLES_SQL,
    plans.read_published_build: plans_sql.COLUMN_PROFILES_SQL,
    sources.extract_price_bars: sources_sql.VALID_BARS_SQL,
    sources.extract_macro_observations: sources_sql.VALID_OBSERVATIONS_SQL,
    sources.rejected_price_bars: sources_sql.REJECTED_BARS_SQL,
    sources.rejected_macro_records: sources_sql.REJECTED_MACRO_RECORDS_SQL,
    sources.empty_price_histories: sources_sql.EMPTY_HISTORIES_SQL,
    sources.price_load_report: sources_sql.PRICE_RUN_REPORT_SQL,
    sources.macro_load_report: sources_sql.MACRO_RUN_REPORT_SQL,
    models.market_overview: models_sql.MARKET_OVERVIEW_SQL,
    models.stg_prices: models_sql.STAGED_PRICES_SQL,
    models.stg_macro: models_sql.STAGED_MACRO_SQL,
    models.stg_fx_rates: models_sql.STAGED_FX_RATES_SQL,
    models.dim_asset: models_sql.ASSET_DIMENSION_SQL,
    models.dim_indicator: models_sql.INDICATOR_DIMENSION_SQL,
    models.fct_daily_prices: models_sql.PRICE_FACT_SQL,
    models.fct_macro_indicators: models_sql.MACRO_FACT_SQL,
    models.prices_labelled: models_sql.LABELLED_PRICES_SQL,
    models.macro_labelled: models_sql.LABELLED_MACRO_SQL,
    models.latest_fx_per_venue: models_sql.LATEST_QUOTES_SQL,
    models.overview_month_end_history: models_sql.MONTH_END_SNAPSHOTS_SQL,
    serving.prices_latest: serving_sql.LATEST_PRICES_SQL,
    serving.macro_latest: serving_sql.LATEST_INDICATORS_SQL,
    serving.fx_latest: serving_sql.LATEST_FX_SQL,
    serving.price_series: serving_sql.PRICE_HISTORY_SQL,
    serving.macro_series: serving_sql.MACRO_HISTORY_SQL,
    serving.price_lookback: serving_sql.LOOKBACK_WINDOWS_SQL,
    serving.dashboard_close_series: serving_sql.CHART_SERIES_SQL,
    serving.serve_price_histories: serving_sql.REQUESTED_PRICES_SQL,
    serving.ticker_exists: serving_sql.TICKER_EXISTENCE_SQL,
    serving.price_lookup_status: serving_sql.PRICE_REQUEST_OUTCOMES_SQL,
    serving.macro_lookup_status: serving_sql.MACRO_REQUEST_OUTCOMES_SQL,
    serving.export_overview_document: serving_sql.OVERVIEW_DOCUMENT_SQL,
    quality.check_not_null: quality_sql.NULL_COUNTS_SQL,
    quality.check_unique: quality_sql.DUPLICATE_VALUES_SQL,
    quality.check_accepted_values: quality_sql.UNACCEPTED_VALUES_SQL,
    quality.check_relationships: quality_sql.ORPHAN_ROWS_SQL,
    quality.check_unique_combination: quality_sql.DUPLICATE_QUOTES_SQL,
    quality.check_batch_keys: quality_sql.DUPLICATE_BATCH_KEYS_SQL,
    quality.audit_price_bars: quality_sql.BAR_INCONSISTENCIES_SQL,
    quality.detect_price_spikes: quality_sql.PRICE_SPIKES_SQL,
    quality.stale_metrics: quality_sql.STALENESS_SQL,
    quality.price_calendar_gaps: quality_sql.CALENDAR_GAPS_SQL,
    quality.macro_null_stretches: quality_sql.CONSECUTIVE_NULLS_SQL,
    revisions.price_change_set: revisions_sql.CHANGE_SET_SQL,
    revisions.price_revision_history: revisions_sql.BAR_VERSIONS_SQL,
    revisions.macro_revision_history: revisions_sql.OBSERVATION_VERSIONS_SQL,
    revisions.macro_revision_summary: revisions_sql.REVISION_SUMMARY_SQL,
    revisions.macro_point_in_time_lookup: revisions_sql.POINT_IN_TIME_VALUES_SQL,
    revisions.macro_withdrawn_observations: revisions_sql.WITHDRAWN_OBSERVATIONS_SQL,
    revisions.reconcile_failed_runs: revisions_sql.UNAPPLIED_VALUES_SQL,
    analytics.resample_price_bars: analytics_sql.RESAMPLED_BARS_SQL,
    analytics.rolling_price_stats: analytics_sql.ROLLING_STATS_SQL,
    analytics.max_drawdown: analytics_sql.MAX_DRAWDOWNS_SQL,
    analytics.ewma_volatility: analytics_sql.EWMA_VOLATILITY_SQL,
    analytics.fit_market_beta: analytics_sql.MARKET_BETAS_SQL,
    analytics.daily_top_movers: analytics_sql.TOP_MOVERS_SQL,
    analytics.market_breadth_by_type: analytics_sql.BREADTH_SQL,
    analytics.prices_in_local_currency: analytics_sql.CLOSES_IN_BOLIVIANOS_SQL,
    analytics.fx_premium_history: analytics_sql.VENUE_PREMIUMS_SQL,
    analytics.prices_with_macro_asof: analytics_sql.CLOSES_WITH_INDICATOR_SQL,
    analytics.macro_monthly_panel: analytics_sql.MONTHLY_PANEL_SQL,
    analytics.macro_year_over_year: analytics_sql.YEAR_OVER_YEAR_SQL,
    streaming.stream_upsert_prices: streaming_sql.STREAMED_PRICES_SQL,
    streaming.stream_upsert_macro: streaming_sql.STREAMED_OBSERVATIONS_SQL,
    streaming.stream_market_overview: streaming_sql.LIVE_OVERVIEW_SQL,
    streaming.stream_price_revision_alerts: streaming_sql.REVISION_ALERTS_SQL,
    streaming.stream_feed_health: streaming_sql.FEED_HEALTH_SQL,
    streaming.stream_lookup_outcomes: streaming_sql.LOOKUP_OUTCOMES_SQL,
}
QUERIES_REQUIRING_EXISTING_KEY = (serving.price_series, serving.macro_series)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark):
    """Run the selected comparisons on one dataset concurrently, as each leaves most cores idle."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")

    def check_query(query):
        if request.param == "empty" and query in QUERIES_REQUIRING_EXISTING_KEY:
            with pytest.raises(UnknownKeyError):
                query(spark, data_dir)
        else:
            assert_matches_sql(
                query(spark, data_dir), REFERENCE_SQL_BY_QUERY[query], data_dir
            )

    tests = [item for item in request.session.items if item.module is request.module]
    selected_queries = dict.fromkeys(test.callspec.params["query"] for test in tests)
    pool = ThreadPoolExecutor(max_workers=4)
    yield {query: pool.submit(check_query, query) for query in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
