import numpy as np
import pytest

from quoteloom.analytics import bars, queries, risk, sql
from quoteloom.analytics.market import QUANTILE_LEVELS
from quoteloom.models.queries import overview_month_end_history
from quoteloom.models.sql import ASSET_DIMENSION_SQL
from tests.builders import day, frame, price
from tests.comparison import collect_rows, run_sql, collect_sorted_rows


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    grouped_returns_sql = f"""
        WITH {sql.RETURNS_CTE}
        SELECT asset_type, date_trunc('month', fecha)::DATE AS month, list(simple_return) AS moves
        FROM returns JOIN ({ASSET_DIMENSION_SQL}) USING (ticker) GROUP BY ALL ORDER BY 1, 2
    """
    groups = run_sql(grouped_returns_sql, data_dir).to_pylist()
    result = collect_sorted_rows(queries.approx_return_quantiles(spark, data_dir))
    for group, (asset_type, month, n, *estimates) in zip(groups, result, strict=True):
        returns = np.array(group["moves"])
        assert (asset_type, month, n) == (
            group["asset_type"],
            group["month"],
            len(returns),
        )
        for level, estimate in zip(QUANTILE_LEVELS.values(), estimates, strict=True):
            assert (returns < estimate).sum() <= (level + 0.002) * n + 1
            assert (returns <= estimate).sum() >= (level - 0.002) * n - 1


def test_drawdown_ties_resolve_to_earliest_peak_and_trough(spark):
    closes = [8.0, 10.0, 10.0, 0.0, 5.0, 9.0, 10.0, 20.0, 10.0]
    prices_df = frame(
        spark,
        "prices",
        [price("A", day_index, close) for day_index, close in enumerate(closes)],
    )
    assert collect_rows(risk.compute_max_drawdowns(prices_df)) == [
        ("A", -0.5, day(1), day(4), day(6))
    ]


def test_empty_input_produces_no_quantiles(spark, empty_dir):
    assert collect_rows(queries.approx_return_quantiles(spark, empty_dir)) == []


def test_volume_sum_handles_intermediate_overflow(spark):
    volumes = [2**63 - 1, 2**63 - 1, -(2**63)]
    prices_df = frame(
        spark,
        "prices",
        [
            price("A", day_index, 1.0, volume)
            for day_index, volume in enumerate(volumes, 1)
        ],
    )
    quarterly_df = bars.resample_bars(prices_df, ["quarter"])
    assert collect_rows(quarterly_df, "period_start", "volume") == [(day(1), 2**63 - 2)]


def test_rejects_invalid_periods(spark, empty_dir):
    with pytest.raises(ValueError, match="Choose grains"):
        bars.resample_bars(frame(spark, "prices", []), ["fortnight"])
    with pytest.raises(ValueError, match="reversed"):
        overview_month_end_history(spark, empty_dir, first=day(90), last=day(1))
