import json
from pathlib import Path
from unittest.mock import Mock

import pytest

from quoteloom import cli
from quoteloom.plans.due_runs import fetched_runs_table
from quoteloom.serving.published import PublishedMarket
from quoteloom.sources.folder import read_table, table_path
from quoteloom.streaming.monitors import feed_health_table
from tests.builders import (
    bar,
    day,
    document,
    hour,
    write_landing_file,
    price,
    quote,
    write_data_folder,
)
from tests.comparison import collect_rows, collect_sorted_rows


@pytest.fixture
def run(spark, warehouse, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main(["--warehouse", warehouse.root, *map(str, args)])


@pytest.fixture
def landing(tmp_path):
    return write_data_folder(
        tmp_path / "landing",
        prices=[price("A", 1, 1.0)],
        price_feed=[bar(1, "A", 2, 2.0), bar(2, None, 2, 2.0, run=2)],
        macro_feed=[document(1, "X", [(1, "3")])],
        exchange_rates=[quote("oficial", 1, 6.96), quote("street", 1, 9.0)],
    )


def test_init_load_build_and_export_end_to_end(
    run, warehouse, landing, tmp_path, capsys
):
    assets_csv = tmp_path / "assets.csv"
    indicators_csv = tmp_path / "indicators.csv"
    assets_csv.write_text("ticker,asset_type,display_name\nA,crypto,Alpha\n")
    indicators_csv.write_text("series_id,display_name,unit\n")
    for command in [
        ("init", "--snapshot", landing),
        ("seeds", "--assets", assets_csv, "--indicators", indicators_csv),
        ("prices", "--feed", table_path(landing, "price_feed")),
        ("macro", "--feed", table_path(landing, "macro_feed"), "--since", "2024-01-01"),
        ("build", "--rates", table_path(landing, "exchange_rates")),
        ("export", "--to", tmp_path / "site"),
        ("export", "--to", tmp_path / "site", "--page-size", 0),
        ("obsolete",),
    ]:
        assert run(*command) == 0

    assert list(Path(tmp_path, "site", "overview_pages").glob("*/part-*"))
    (part_file,) = Path(tmp_path, "site", "overview").glob("*/part-*")
    overview = json.loads(part_file.read_text())
    (asset,) = overview["prices"]
    assert (asset["display_name"], asset["close"]) == ("Alpha", 2.0)
    assert [item["valor"] for item in overview["macro"]] == [3.0]
    assert f"{warehouse.prices.path}/v00000001" in capsys.readouterr().out.split()


def test_refresh_is_idempotent(run, warehouse, landing):
    rates_path = table_path(landing, "exchange_rates")
    for _ in range(2):
        assert run("refresh", "--landing", landing, "--rates", rates_path) == 0
        assert collect_rows(PublishedMarket(warehouse).price_history("A"), "close") == [
            (2.0,)
        ]
        assert len(warehouse.prices.versions.paths()) == 1
        assert len(warehouse.macro_observations.versions.paths()) == 1


def test_history_commands_print_published_rows(run, landing, capsys):
    assert run("price-history", "A") == 1
    assert run("init", "--snapshot", landing) == run("load", "--landing", landing) == 0
    assert run("build", "--rates", table_path(landing, "exchange_rates")) == 0
    first_row = "A,2024-01-01,1.0,1.0,1.0,1.0,1"
    second_row = "A,2024-01-02,2.0,2.0,2.0,2.0,1"
    for command, expected_lines in {
        "price-history A": [first_row, second_row],
        "price-history A --desde 2024-01-02 --hasta 2024-01-02": [second_row],
        "price-history A --hasta 2023-12-31": [],
        "macro-history X": ["X,2024-01-01,3.0"],
    }.items():
        assert run(*command.split()) == 0
        assert capsys.readouterr().out.splitlines()[1:] == expected_lines
    assert run("price-history", "a") == run("macro-history", "Y") == 1


def test_interrupted_view_registration_does_not_mix_builds(
    spark, run, landing, monkeypatch
):
    rates_path = table_path(landing, "exchange_rates")
    assert run("--database", "halted", "build", "--rates", rates_path) == 0
    assert (
        len(spark.sql("SHOW VIEWS IN halted").where("NOT isTemporary").collect()) == 12
    )
    original_sql = spark.sql

    def interrupt_on_fact_view(statement):
        if statement.startswith("CREATE OR REPLACE VIEW halted.fct_daily_prices"):
            raise KeyboardInterrupt
        return original_sql(statement)

    assert run("init", "--snapshot", landing) == 0
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(spark, "sql", interrupt_on_fact_view)
        run("--database", "halted", "build", "--rates", rates_path)
    assert collect_rows(spark.table("halted.dim_asset"), "ticker") == [("A",)]
    assert not spark.catalog.tableExists("halted.fct_daily_prices")


def test_database_views_reflect_warehouse_updates(spark, run, landing, caplog):
    assert run("--database", "market", "init") == 0
    assert collect_rows(spark.table("market.prices")) == []
    assert "end with this session" in caplog.text

    write_landing_file(landing, "price_feed", [bar(3, "A", 40, 3.0)])
    rates_path = table_path(landing, "exchange_rates")
    assert (
        run(
            "--database",
            "market",
            "refresh",
            "--landing",
            landing,
            "--rates",
            rates_path,
        )
        == 0
    )
    join_sql = "SELECT close, asset_type FROM market.stg_prices JOIN market.dim_asset USING (ticker)"
    assert collect_sorted_rows(spark.sql(join_sql)) == [
        (2.0, "unknown"),
        (3.0, "unknown"),
    ]


def test_strict_commands_exit_nonzero_on_invalid_data(run, landing):
    assert run("prices", "--feed", table_path(landing, "price_feed"), "--strict") == 1
    assert (
        run("build", "--rates", table_path(landing, "exchange_rates"), "--strict") == 1
    )


def test_streaming_job_processes_available_data_and_exits(run, warehouse, landing):
    assert run("stream", "--job", "health", "--landing", landing) == 0
    assert collect_rows(feed_health_table(warehouse).read(), "bars", "invalid") == [
        (2, 1)
    ]


@pytest.fixture
def where(tmp_path, monkeypatch):
    """Set a dummy API key, stub the HTTP transport and return fetch options with a dummy URL."""
    monkeypatch.setenv(cli.API_KEY_ENV_VAR, "made-up")
    monkeypatch.setattr(
        cli, "HttpTransport", lambda *_: lambda _: '{"chart": {"result": [{}]}}'
    )
    return ("--landing", tmp_path, "--url", "https://provider.invalid")


def test_missing_api_key_error_names_env_var(run, where, monkeypatch):
    monkeypatch.delenv(cli.API_KEY_ENV_VAR)
    with pytest.raises(SystemExit, match=cli.API_KEY_ENV_VAR):
        run("fetch-macro", *where)


def test_build_reads_exchange_rates_over_jdbc(
    spark, run, warehouse, landing, monkeypatch
):
    # The JDBC URL is a placeholder; no database is contacted.
    mock_jdbc_read = Mock(return_value=read_table(spark, landing, "exchange_rates"))
    monkeypatch.setattr(cli, "read_exchange_rates_over_jdbc", mock_jdbc_read)
    monkeypatch.setenv(cli.JDBC_URL_ENV_VAR, "jdbc:none")
    assert run("build", "--rates", "jdbc:fx.rates") == 0
    assert mock_jdbc_read.call_args.args[1:3] == ("jdbc:none", "fx.rates")
    assert collect_rows(PublishedMarket(warehouse).latest_fx(), "oficial.value") == [
        (6.96,)
    ]


def test_backfill_requests_ticker_with_stale_history(
    spark, run, landing, tmp_path, where
):
    assert run("init", "--snapshot", landing) == 0
    assert run("backfill", *where) == 0
    assert collect_rows(read_table(spark, tmp_path, "price_runs"), "tickers") == [
        (["A"],)
    ]


def test_fetch_commands_request_given_keys(spark, run, tmp_path, where):
    assert run("fetch-prices", *where, "--keys", "A", "--period", "1y") == 0
    assert run("fetch-macro", *where, "--keys", "X", "Y") == 0
    runs_df = read_table(spark, tmp_path, "price_runs")
    assert collect_rows(runs_df, "period", "tickers") == [("1y", ["A"])]
    assert collect_sorted_rows(
        read_table(spark, tmp_path, "macro_feed"), "series_id"
    ) == [("X",), ("Y",)]


def test_due_runs_are_fetched_from_both_providers(run, warehouse, tmp_path, where):
    due_runs = [
        (1, "price", hour(1), "5d", None, ["A"]),
        (2, "macro", hour(1), None, day(1), ["X"]),
    ]
    url_args = "--price-url", where[-1], "--macro-url", where[-1]
    assert (
        run(
            "fetch-and-load",
            "--runs",
            write_landing_file(tmp_path, "fetch_runs", due_runs),
            *url_args,
        )
        == 0
    )
    outcomes = collect_sorted_rows(
        fetched_runs_table(warehouse).read(), "status", "cause"
    )
    assert outcomes == [("empty", None), ("failed", "bad_payload")]
