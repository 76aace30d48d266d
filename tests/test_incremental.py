from quoteloom.plans import incremental
from quoteloom.plans.queries import ingest_daily_prices, ingest_weekly_macro
from quoteloom.sources.folder import read_table
from quoteloom.sources.macro_documents import parse_documents
from quoteloom.sources.runs import accepted_bars, accepted_observations
from tests.comparison import assert_same_rows, collect_rows


def test_incremental_overview_update_matches_full_rebuild_and_is_idempotent(
    spark, warehouse, awkward_dir
):
    prices_df, existing_macro_df, bars_df, documents_df = (
        read_table(spark, awkward_dir, name)
        for name in ("prices", "macro_observations", "price_feed", "macro_feed")
    )
    table = incremental.overview_values_table(warehouse)
    table.replace(incremental.overview_values(prices_df, existing_macro_df))
    new_macro_df = accepted_observations(parse_documents(documents_df))
    changes_df = incremental.update_overview(
        table, accepted_bars(bars_df), new_macro_df, existing_macro_df
    )
    assert set(collect_rows(changes_df, "change_type")) == {
        ("added",),
        ("changed",),
        ("removed",),
    }

    post_load_dfs = ingest_daily_prices(spark, awkward_dir), ingest_weekly_macro(
        spark, awkward_dir
    )
    rebuilt_rows = collect_rows(incremental.overview_values(*post_load_dfs))
    assert_same_rows(collect_rows(table.read()), rebuilt_rows)
    incremental.apply_changes(table, changes_df)
    assert_same_rows(collect_rows(table.read()), rebuilt_rows)
