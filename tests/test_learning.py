"""Tests for holdout accuracy, data leakage and reproducibility of the ML models."""

import numpy as np
import pytest
from pyspark.sql.functions import col, dayofmonth, md5, when

from quoteloom.analytics.sql import DAILY_RETURNS_SQL
from quoteloom.learning import assets, forecasts, queries
from quoteloom.models.queries import stg_macro, stg_prices
from quoteloom.sources.folder import read_table
from tests.builders import frame, observation, price
from tests.comparison import (
    assert_matches_sql,
    collect_rows,
    run_sql,
    collect_sorted_rows,
)

FINITE_VALUES_SQL = """
    SELECT series_id, fecha, valor, lag(valor) OVER series AS previous_valor,
           count(*) OVER (PARTITION BY series_id) AS n, n - row_number() OVER series AS age
    FROM macro_observations WHERE isfinite(valor)
    WINDOW series AS (PARTITION BY series_id ORDER BY fecha) QUALIFY n >= 30
"""


def test_macro_backtest_covers_last_six_values(spark, data_dir):
    result_df = queries.forecast_macro_next_value(spark, data_dir)
    holdout_sql = f"SELECT * EXCLUDE (n, age) FROM ({FINITE_VALUES_SQL}) WHERE age < 6"
    assert_matches_sql(result_df.drop("forecast"), holdout_sql, data_dir)
    assert np.isfinite(collect_rows(result_df, "forecast")).all()


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_macro_forecasts_beat_naive_baseline(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scale_sql = f"""
        SELECT series_id, avg(abs(valor - previous_valor)) AS unit
        FROM ({FINITE_VALUES_SQL}) WHERE age >= 6 GROUP BY series_id HAVING unit > 0
    """
    scored_pdf = queries.forecast_macro_next_value(spark, data_dir).toPandas()
    scored_pdf = scored_pdf.merge(run_sql(scale_sql, data_dir).to_pandas())
    model_mase, baseline_mase = (
        ((scored_pdf[prediction_col] - scored_pdf.valor).abs() / scored_pdf.unit).mean()
        for prediction_col in ("forecast", "previous_valor")
    )
    assert model_mase <= 0.98 * baseline_mase


def test_holdout_value_affects_only_later_forecasts(spark, sample_dir):
    observations_df = stg_macro(spark, sample_dir)
    columns = ("series_id", "fecha", "forecast")
    before = collect_sorted_rows(
        forecasts.backtest_next_value(observations_df), *columns
    )
    series_id, fecha, _ = before[2]
    is_target_row = (col("series_id") == series_id) & (col("fecha") == fecha)
    perturbed_df = observations_df.withColumn(
        "valor", when(is_target_row, 1e9).otherwise(col("valor"))
    )
    after = collect_sorted_rows(
        forecasts.backtest_next_value(perturbed_df.repartition(5)), *columns
    )
    assert after[:3] + after[6:] == before[:3] + before[6:]
    assert after[3] != before[3]


def test_constant_series_has_constant_forecast(spark):
    constant_df = frame(
        spark, "macro_observations", [observation("X", day, 2.0) for day in range(40)]
    )
    assert (
        collect_rows(forecasts.backtest_next_value(constant_df), "forecast")
        == [(2.0,)] * 6
    )


def test_volatility_backtest_covers_last_twenty_returns(spark, data_dir):
    holdout_sql = f"""
        SELECT ticker, min(fecha) AS holdout_start, stddev_samp(log_return) AS realized
        FROM (FROM ({DAILY_RETURNS_SQL})
              QUALIFY count(log_return) OVER (PARTITION BY ticker) >= 120
                  AND row_number() OVER (PARTITION BY ticker ORDER BY fecha DESC) <= 20)
        GROUP BY ticker
    """
    result_df = queries.forecast_volatility(spark, data_dir)
    assert_matches_sql(result_df.drop("forecast"), holdout_sql, data_dir)
    assert all(
        0 < forecast < np.inf for (forecast,) in collect_rows(result_df, "forecast")
    )


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_volatility_forecasts_meet_error_threshold_and_beat_median_baseline(
    spark, request, folder
):
    result_pdf = queries.forecast_volatility(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    scored_pdf = result_pdf[result_pdf.realized > 0]
    model_error, baseline_error = (
        np.log(prediction / scored_pdf.realized).abs().median()
        for prediction in (scored_pdf.forecast, scored_pdf.forecast.median())
    )
    assert model_error <= 0.35
    assert model_error < baseline_error


def test_holdout_prices_do_not_leak_into_volatility_forecasts(spark, sample_dir):
    prices_df = stg_prices(spark, sample_dir)
    before_df = forecasts.backtest_volatility(prices_df)
    multiplier = when(
        col("fecha") >= col("holdout_start"), dayofmonth("fecha")
    ).otherwise(1)
    joined_df = prices_df.join(
        before_df.select("ticker", "holdout_start"), "ticker", "left"
    )
    after_df = forecasts.backtest_volatility(
        joined_df.withColumn("close", col("close") * multiplier)
    )
    assert collect_sorted_rows(after_df, "ticker", "forecast") == collect_sorted_rows(
        before_df, "ticker", "forecast"
    )
    assert collect_sorted_rows(after_df, "realized") != collect_sorted_rows(
        before_df, "realized"
    )


def test_tickers_are_assigned_catalog_type_and_dataset_split(spark, data_dir):
    expected_sql = """
        SELECT ticker,
               if(type IN ('equity_index', 'crypto', 'commodity'), type, NULL) AS catalog_type,
               CASE WHEN catalog_type IS NULL THEN 'unlabelled' WHEN md5(ticker) < '4' THEN 'test'
                    ELSE 'train' END AS role
        FROM (SELECT ticker FROM prices GROUP BY ticker HAVING count(*) >= 20)
        LEFT JOIN (SELECT ticker, min(asset_type) AS type FROM asset_catalog GROUP BY ticker)
        USING (ticker)
    """
    result_df = queries.classify_uncatalogued_assets(spark, data_dir)
    assert_matches_sql(result_df.drop("predicted_type"), expected_sql, data_dir)


@pytest.mark.parametrize(
    ("folder", "accuracy"), [("sample_dir", 0.75), ("large_sample_dir", 0.9)]
)
def test_asset_classifier_meets_holdout_accuracy_threshold(
    spark, request, folder, accuracy
):
    result_pdf = queries.classify_uncatalogued_assets(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    holdout_pdf = result_pdf[result_pdf.role == "test"]
    assert result_pdf.predicted_type.notna().all()
    assert (holdout_pdf.predicted_type == holdout_pdf.catalog_type).mean() >= accuracy


def test_holdout_labels_do_not_leak_into_predicted_types(spark, sample_dir):
    prices_df = stg_prices(spark, sample_dir)
    catalog_df = read_table(spark, sample_dir, "asset_catalog")
    perturbed_label = when(md5("ticker") < "4", "crypto").otherwise(col("asset_type"))
    before, after = (
        collect_sorted_rows(
            assets.predict_asset_types(prices_df, labels_df), "ticker", "predicted_type"
        )
        for labels_df in (
            catalog_df,
            catalog_df.withColumn("asset_type", perturbed_label),
        )
    )
    assert after == before


@pytest.mark.parametrize("label", [None, "crypto"])
def test_prediction_is_constant_with_fewer_than_two_classes(spark, label):
    prices_df = frame(
        spark,
        "prices",
        [price(ticker, day, 0.0) for ticker in "AB" for day in range(20)],
    )
    catalog_df = frame(spark, "asset_catalog", [("A", label, None)])
    assert (
        collect_rows(
            assets.predict_asset_types(prices_df, catalog_df), "predicted_type"
        )
        == [(label,)] * 2
    )


def test_risk_features_match_reference_sql(spark, data_dir):
    features_sql = f"""
        SELECT ticker, median(abs(log_return)) AS typical_move,
               ln(1 + avg(greatest(volume, 0))) AS liquidity
        FROM ({DAILY_RETURNS_SQL}) JOIN prices USING (ticker, fecha)
        GROUP BY ticker HAVING count(log_return) >= 60
    """
    result_df = queries.segment_assets_by_risk(spark, data_dir)
    assert_matches_sql(result_df.drop("segment"), features_sql, data_dir)


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_risk_clusters_are_compact_and_deterministic(spark, request, folder):
    prices_df = stg_prices(spark, request.getfixturevalue(folder))
    segments_df = assets.assign_risk_segments(prices_df)
    result_pdf = segments_df.toPandas()
    features = result_pdf[["typical_move", "liquidity"]]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(result_pdf.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == result_pdf.segment).mean() >= 0.98
    assert squared_distances[
        np.arange(len(result_pdf)), result_pdf.segment
    ].sum() <= 0.45 * 2 * len(result_pdf)
    rerun_df = assets.assign_risk_segments(prices_df.repartition(7))
    assert collect_sorted_rows(rerun_df, "ticker", "segment") == collect_sorted_rows(
        segments_df, "ticker", "segment"
    )


def test_identical_assets_share_one_segment(spark):
    prices_df = frame(
        spark,
        "prices",
        [price(ticker, day, 1.0) for ticker in "AB" for day in range(61)],
    )
    assert collect_rows(assets.assign_risk_segments(prices_df), "segment") == [
        (0,),
        (0,),
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.forecast_macro_next_value,
        queries.forecast_volatility,
        queries.classify_uncatalogued_assets,
        queries.segment_assets_by_risk,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert collect_rows(query(spark, empty_dir)) == []
