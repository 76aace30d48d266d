from pathlib import Path

import pytest

from quoteloom import run_query
from quoteloom.models.sql import ASSET_DIMENSION_SQL
from tests.builders import day, price, write_data_folder
from tests.comparison import assert_matches_sql, collect_sorted_rows


def test_runs_query_by_name_and_writes_result(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(run_query, "build_session", lambda: spark)
    output_dir = str(tmp_path / "result")
    run_query.main(["dim_asset", awkward_dir, "--to", output_dir])
    assert_matches_sql(spark.read.parquet(output_dir), ASSET_DIMENSION_SQL, awkward_dir)


def test_applies_query_options_and_rejects_unsupported_ones(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(run_query, "build_session", lambda: spark)
    data_dir = write_data_folder(
        tmp_path, prices=[price("B", day_num, 1.0) for day_num in (1, 2, 300)]
    )
    output_dir = str(tmp_path / "result")
    run_query.main(
        [
            "price_series",
            data_dir,
            "--ticker=B",
            "--desde=2024-01-02",
            "--to",
            output_dir,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(output_dir), "fecha") == [
        (day(2),),
        (day(300),),
    ]
    with pytest.raises(SystemExit):
        run_query.main(["dim_asset", data_dir, "--series-id", "X"])


def test_help_and_readme_document_every_query(capsys):
    with pytest.raises(SystemExit):
        run_query.main(["--help"])
    help_text = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for name, query in run_query.available_queries().items():
        assert query.__doc__ in help_text
        assert f"| `{name}` |" in readme
