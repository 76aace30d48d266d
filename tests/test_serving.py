import json
import math
from pathlib import Path

import pytest

from quoteloom.models.queries import market_overview, stg_macro, stg_prices
from quoteloom.serving import exports, queries
from quoteloom.serving.history import look_back
from tests.builders import INF, day, frame, observation, price
from tests.comparison import collect_rows, collect_sorted_rows

OVERVIEW_SCHEMA = (
    "metric_type string, metric_key string, metric_label string, fecha date, value double, "
    "secondary_value double, unit string"
)


def parse_strict_json(text):
    return json.loads(text, parse_constant=pytest.fail)


def as_json_objects(df):
    def to_json_value(value):
        if isinstance(value, float):
            return value if math.isfinite(value) else None
        return value.isoformat() if hasattr(value, "isoformat") else value

    return [
        dict(zip(df.columns, map(to_json_value, row), strict=True))
        for row in collect_sorted_rows(df)
    ]


@pytest.mark.parametrize(
    ("query", "order"),
    [
        (queries.prices_latest, ["ticker"]),
        (queries.macro_latest, ["series_id"]),
        (queries.price_series, ["fecha"]),
        (queries.macro_series, ["fecha"]),
        (queries.dashboard_close_series, ["ticker", "fecha"]),
    ],
)
def test_queries_return_rows_in_code_point_order(spark, awkward_dir, query, order):
    keys = [
        tuple(row[name] for name in order)
        for row in query(spark, awkward_dir).collect()
    ]
    assert len(keys) > 1
    assert keys == sorted(keys)


@pytest.mark.parametrize(
    ("period", "days"),
    [("2d", [60, 91]), ("1mo", [91]), ("1y", [0, 1, 60, 91]), ("ytd", [1, 60, 91])]
    + [("max", [-900, 0, 1, 60, 91])],
)
def test_look_back_returns_rows_within_period(spark, period, days):
    prices_df = frame(
        spark,
        "prices",
        [price("A", day_num, 1.0) for day_num in (-900, 0, 1, 60, 91, 92)],
    )
    assert collect_sorted_rows(look_back(prices_df, period, day(91)), "fecha") == [
        (day(day_num),) for day_num in days
    ]


@pytest.mark.parametrize("period", ["", "0d", "5", "5w", "-1y"])
def test_look_back_rejects_unknown_period(spark, period):
    with pytest.raises(ValueError, match="Unknown period"):
        look_back(frame(spark, "prices", []), period, day(1))


def test_exported_history_json_matches_stored_rows(spark, data_dir):
    exported = {"price": [], "macro": []}
    for metric_type, key, row_count, body in collect_sorted_rows(
        queries.export_history_json(spark, data_dir)
    ):
        records = parse_strict_json(body)
        assert [item.get("ticker", item.get("series_id")) for item in records] == [
            key
        ] * row_count
        exported[metric_type] += records
    assert exported["price"] == as_json_objects(stg_prices(spark, data_dir))
    assert exported["macro"] == as_json_objects(stg_macro(spark, data_dir))


def test_overview_pages_contain_every_metric_once_in_key_order(
    spark, data_dir, small_slices
):
    pages = collect_sorted_rows(
        queries.export_overview_pages(spark, data_dir, page_size=5)
    )
    metrics = []
    for metric_type, page, row_count, body in pages:
        assert (
            sum(metric["metric_type"] == metric_type for metric in metrics)
            == (page - 1) * 5
        )
        assert len(parse_strict_json(body)) == row_count <= 5
        metrics += [
            {"metric_type": metric_type, **item} for item in parse_strict_json(body)
        ]
    assert metrics == as_json_objects(market_overview(spark, data_dir))


@pytest.mark.parametrize(
    "query", [queries.export_history_json, queries.export_overview_pages]
)
def test_empty_tables_export_no_responses(spark, empty_dir, query):
    assert collect_rows(query(spark, empty_dir)) == []


def test_new_export_replaces_previous_export(spark, tmp_path):
    empty_prices_df = frame(spark, "prices", [])
    for series_id in ("OLD", "NEW"):
        observations_df = frame(
            spark, "macro_observations", [observation(series_id, 1, None)]
        )
        exports.export_responses(
            exports.build_history_responses(empty_prices_df, observations_df),
            str(tmp_path),
        )
    assert collect_rows(
        exports.read_responses(spark, str(tmp_path), "metric_key string")
    ) == [("NEW",)]


def export_and_read_json(spark, output_dir, rows):
    version_path = exports.export_overview(
        frame(spark, OVERVIEW_SCHEMA, rows), str(output_dir)
    )
    (part_file,) = Path(version_path).glob("part-*")
    return parse_strict_json(part_file.read_text(encoding="utf-8"))


def test_overview_json_has_iso_dates_finite_numbers_and_explicit_nulls(spark, tmp_path):
    rows = [
        ("price", "A", "Petróleo", day(2), INF, None, "USD"),
        ("macro", "R", "Rate", day(1), 3.63, None, "%"),
        ("fx", "binance", "Parallel", day(3), 10.5, 3.96, "BOB"),
    ]
    document = export_and_read_json(spark, tmp_path, rows)
    assert [list(item.values()) for item in document["prices"] + document["macro"]] == [
        ["A", "Petróleo", "2024-01-02", None, "USD"],
        ["R", "Rate", "2024-01-01", 3.63, "%"],
    ]
    parallel_rate = {"fecha": "2024-01-03", "value": 10.5}
    assert document["fx"] == {
        "oficial": None,
        "binance": parallel_rate,
        "brecha_pct": 3.96,
    }


def test_empty_overview_exports_all_document_sections(spark, tmp_path):
    null_rates = {"oficial": None, "binance": None, "brecha_pct": None}
    assert export_and_read_json(spark, tmp_path, []) == {
        "prices": [],
        "macro": [],
        "fx": null_rates,
    }
