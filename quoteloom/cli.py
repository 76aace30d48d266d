"""Run the warehouse's jobs from a shell or a scheduler."""

import argparse
import csv
import logging
import os
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quoteloom import schemas
from quoteloom.plans import build, fetch, ingest
from quoteloom.plans.backfill import build_backfill_requests
from quoteloom.plans.catalog import register_database
from quoteloom.plans.due_runs import fetch_and_load
from quoteloom.plans.new_runs import load_new_runs
from quoteloom.plans.refresh import refresh, read_stored_sources
from quoteloom.plans.trial import import_tables
from quoteloom.quality.checks import ERROR
from quoteloom.quality.rules import BUILD_RULES, with_severity
from quoteloom.serving.history import UnknownKeyError
from quoteloom.serving.published import PAGE_SIZE, NotPublishedError, PublishedMarket
from quoteloom.session import build_session
from quoteloom.sources.downloads import HttpTransport, Provider
from quoteloom.sources.exchange_rates import (
    read_exchange_rates,
    read_exchange_rates_over_jdbc,
)
from quoteloom.sources.folder import table_path
from quoteloom.sources.providers import live_providers
from quoteloom.streaming import monitors, overview, upserts
from quoteloom.streaming.runner import Pace
from quoteloom.warehouse import DEFAULT_BUCKETS, Warehouse

log = logging.getLogger(__name__)

# Secrets are read from the environment, since a command line is visible to other users.
API_KEY_ENV_VAR = "MACRO_API_KEY"
JDBC_URL_ENV_VAR = "RATES_JDBC_URL"

STREAMS = ("prices", "macro", "overview", "alerts", "health", "lookups")

_EXPECTED_ERRORS = (
    build.BuildFailedError,
    fetch.FetchError,
    ingest.FailedRunsError,
    NotPublishedError,
    UnknownKeyError,
)

_OPTIONS = {
    "--snapshot": {
        "help": "data folder whose prices and observations start the raw tables"
    },
    "--assets": {"required": True, "help": "CSV file of the asset catalog"},
    "--indicators": {"required": True, "help": "CSV file of the indicator catalog"},
    "--landing": {"required": True, "help": "data folder in which the feeds land"},
    "--url": {"required": True, "help": "the provider's address"},
    "--keys": {"nargs": "+", "help": "what to fetch; by default the whole catalog"},
    "--period": {
        "default": "5d",
        "help": "look-back to ask for, such as 5d, 3mo or 5y",
    },
    "--connections": {
        "type": int,
        "default": 8,
        "help": "most calls to the provider at once",
    },
    "--feed": {"required": True, "help": "Parquet file or folder of the landed feed"},
    "--since": {
        "type": date.fromisoformat,
        "help": "first date wanted; by default all history",
    },
    "--strict": {
        "action": "store_true",
        "help": "stop at any fault instead of working around it",
    },
    "--rates": {
        "required": True,
        "help": "exchange rates: a path, table:NAME or jdbc:NAME",
    },
    "--partial": {
        "action": "store_true",
        "help": "publish the tables that pass if others fail",
    },
    "--job": {"required": True, "choices": STREAMS, "help": "the streaming job to run"},
    "--every": {"help": "keep running at this interval, such as '5 minutes'"},
    "--files-per-batch": {"type": int, "help": "most files in one micro-batch"},
    "--to": {"required": True, "help": "folder for the JSON files"},
    "--page-size": {
        "type": int,
        "default": PAGE_SIZE,
        "help": "metrics per page; 0 for no pages",
    },
    "--runs": {
        "required": True,
        "help": "Parquet file or folder of the runs that are due",
    },
    "--price-url": {"required": True, "help": "the price provider's address"},
    "--macro-url": {"required": True, "help": "the macro provider's address"},
    "ticker": {"help": "the ticker, spelt exactly"},
    "series_id": {"help": "the series, spelt exactly"},
    "--desde": {"type": date.fromisoformat, "help": "first date wanted"},
    "--hasta": {"type": date.fromisoformat, "help": "last date wanted"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code: 0 on success, 1 on failure."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quoteloom").setLevel(logging.INFO)
    warehouse = Warehouse(build_session(), args.warehouse, args.buckets)
    try:
        args.run(warehouse, args)
    except _EXPECTED_ERRORS as error:
        log.error("%s", error)
        return 1
    if args.database:
        register_database(warehouse, args.database)
    return 0


def _init(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Create the warehouse; existing rows are kept."""
    if args.snapshot:
        import_tables(warehouse, args.snapshot, "prices", "macro_observations")
    warehouse.bootstrap()


def _load_seeds(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load the asset and indicator catalogs from CSV."""
    ingest.load_seeds(warehouse, args.assets, args.indicators)


def _fetch_prices(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Fetch price histories from the provider into the landing directory."""
    tickers = _get_requested_keys(args.keys, warehouse.asset_catalog.read(), "ticker")
    _fetch_histories(tickers.withColumn("period", lit(args.period)), args)


def _backfill(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Fetch missing price history into the landing directory."""
    prices = warehouse.prices.read()
    catalog = warehouse.asset_catalog.read()
    _fetch_histories(
        build_backfill_requests(prices, catalog, datetime.now(UTC).date()), args
    )


def _fetch_macro(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Fetch macro documents into the landing directory. Requires MACRO_API_KEY."""
    series_ids = _get_requested_keys(
        args.keys, warehouse.indicator_catalog.read(), "series_id"
    )
    transport = HttpTransport(args.url, {"api_key": _get_secret(API_KEY_ENV_VAR)})
    provider = Provider(transport, args.connections)
    now = datetime.now(UTC)
    _log_fetch(
        fetch.fetch_macro(
            series_ids, provider, args.landing, now, args.since, args.strict
        )
    )


def _fetch_and_load(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Fetch the due runs from both providers and load each run atomically."""
    secrets = {"api_key": _get_secret(API_KEY_ENV_VAR)}
    transports = HttpTransport(args.price_url), HttpTransport(args.macro_url, secrets)
    providers = live_providers(
        *[Provider(transport, args.connections) for transport in transports]
    )
    runs = warehouse.spark.read.schema(schemas.FETCH_RUNS).parquet(args.runs)
    fetch_and_load(warehouse, runs, providers)


def _load(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Incrementally load new runs from the price and macro feeds."""
    load_new_runs(warehouse, *_get_feed_paths(args.landing))


def _ingest_prices(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Validate landed price bars and upsert them."""
    ingest.load_prices(warehouse, args.feed, args.strict)


def _ingest_macro(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Validate landed macro documents and upsert their observations."""
    ingest.load_macro(warehouse, args.feed, args.since, args.strict)


def _build(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Rebuild, validate and publish the star schema."""
    rules = with_severity(ERROR, BUILD_RULES) if args.strict else BUILD_RULES
    sources = read_stored_sources(
        warehouse, _load_exchange_rates(warehouse.spark, args.rates)
    )
    result = build.rebuild(warehouse, sources, rules, args.partial)
    if result.with_status(build.FAILED):
        raise build.BuildFailedError(result)


def _refresh(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load the new runs of both feeds, then rebuild and publish."""
    refresh(
        warehouse,
        *_get_feed_paths(args.landing),
        _load_exchange_rates(warehouse.spark, args.rates),
    )


def _run_stream(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run a streaming job on the files that have landed since it last ran."""
    trigger_config = Pace(args.every, args.files_per_batch)
    prices = warehouse.prices.read()
    observations = warehouse.macro_observations.read()
    price_feed_path, macro_feed_path, rates_path, requests_path = (
        table_path(args.landing, name)
        for name in ("price_feed", "macro_feed", "exchange_rates", "price_requests")
    )
    start_query, *inputs = {
        "prices": (upserts.start_price_upserts, price_feed_path),
        "macro": (upserts.start_macro_upserts, macro_feed_path),
        "overview": (
            overview.start_live_overview,
            prices,
            observations,
            price_feed_path,
            macro_feed_path,
            rates_path,
        ),
        "alerts": (monitors.start_revision_alerts, price_feed_path, prices),
        "health": (monitors.start_feed_health, price_feed_path),
        "lookups": (monitors.start_lookup_outcomes, requests_path, prices),
    }[args.job]
    start_query(warehouse, *inputs, trigger_config).awaitTermination()


def _export(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Write the published build as JSON responses."""
    PublishedMarket(warehouse).export(args.to, args.page_size)


def _print_price_history(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Print a ticker's published bars as CSV, oldest first, within optional inclusive bounds."""
    _print_csv(
        PublishedMarket(warehouse).price_history(args.ticker, args.desde, args.hasta)
    )


def _print_macro_history(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Print a series' full published history as CSV, oldest first."""
    _print_csv(PublishedMarket(warehouse).macro_history(args.series_id))


def _print_obsolete_paths(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Print the paths of superseded data that can be expired."""
    for path in warehouse.obsolete_folders():
        print(path)


_COMMANDS: dict[
    str, tuple[Callable[[Warehouse, argparse.Namespace], None], list[str]]
] = {
    "init": (_init, ["--snapshot"]),
    "seeds": (_load_seeds, ["--assets", "--indicators"]),
    "fetch-prices": (
        _fetch_prices,
        ["--landing", "--url", "--keys", "--period", "--connections", "--strict"],
    ),
    "fetch-macro": (
        _fetch_macro,
        ["--landing", "--url", "--keys", "--since", "--connections", "--strict"],
    ),
    "backfill": (_backfill, ["--landing", "--url", "--connections", "--strict"]),
    "fetch-and-load": (
        _fetch_and_load,
        ["--runs", "--price-url", "--macro-url", "--connections"],
    ),
    "load": (_load, ["--landing"]),
    "prices": (_ingest_prices, ["--feed", "--strict"]),
    "macro": (_ingest_macro, ["--feed", "--since", "--strict"]),
    "build": (_build, ["--rates", "--strict", "--partial"]),
    "refresh": (_refresh, ["--landing", "--rates"]),
    "stream": (_run_stream, ["--job", "--landing", "--every", "--files-per-batch"]),
    "export": (_export, ["--to", "--page-size"]),
    "price-history": (_print_price_history, ["ticker", "--desde", "--hasta"]),
    "macro-history": (_print_macro_history, ["series_id"]),
    "obsolete": (_print_obsolete_paths, []),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quoteloom", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    parser.add_argument(
        "--database", help="catalog database whose views follow the warehouse"
    )
    parser.add_argument(
        "--buckets",
        type=int,
        default=DEFAULT_BUCKETS,
        help="buckets of keys in new tables",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _get_feed_paths(landing: str) -> list[str]:
    return [table_path(landing, name) for name in ("price_feed", "macro_feed")]


def _print_csv(history: DataFrame) -> None:
    """Print one key's history as CSV. It has at most one row per day, so it is safe to collect."""
    csv.writer(sys.stdout, lineterminator="\n").writerows(
        [history.columns, *history.collect()]
    )


def _get_secret(env_var: str) -> str:
    if env_var not in os.environ:
        raise SystemExit(f"This command needs the environment variable {env_var}.")
    return os.environ[env_var]


def _load_exchange_rates(spark: SparkSession, location: str) -> DataFrame:
    scheme, _, table = location.partition(":")
    if scheme != "jdbc":
        return read_exchange_rates(spark, location)
    today = datetime.now(UTC).date()
    date_bounds = (today - timedelta(days=5 * 365), today)
    return read_exchange_rates_over_jdbc(
        spark, _get_secret(JDBC_URL_ENV_VAR), table, date_bounds
    )


def _get_requested_keys(
    keys: list[str] | None, catalog: DataFrame, key_col: str
) -> DataFrame:
    if not keys:
        return catalog.select(key_col)
    return catalog.sparkSession.createDataFrame(
        [(key,) for key in keys], f"{key_col} string"
    )


def _fetch_histories(requests: DataFrame, args: argparse.Namespace) -> None:
    provider = Provider(HttpTransport(args.url), args.connections)
    _log_fetch(
        fetch.fetch_prices(
            requests, provider, args.landing, datetime.now(UTC), args.strict
        )
    )


def _log_fetch(report: DataFrame) -> None:
    for status, request_count in report.groupBy("status").count().collect():
        level = logging.INFO if status == "landed" else logging.WARNING
        log.log(level, "Requests %s: %d", status, request_count)
