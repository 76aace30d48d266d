"""Run one query on a data folder."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from quoteloom.session import build_session

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "sources",
    "plans",
    "streaming",
    "models",
    "serving",
    "quality",
    "revisions",
    "analytics",
    "learning",
)

_QUERY_OPTIONS = {
    "ticker": {"help": "the ticker, for a query that takes one"},
    "series_id": {"help": "the macro series, for a query that takes one"},
    "desde": {"type": date.fromisoformat, "help": "first date of a ticker's history"},
    "hasta": {"type": date.fromisoformat, "help": "last date of a ticker's history"},
}
_DATE_BOUND_OPTIONS = {"desde", "hasta"}


def available_queries(packages: Sequence[str] = _PACKAGES) -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [import_module(f"quoteloom.{package}.queries") for package in packages]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(
    argv: Sequence[str] | None = None,
    packages: Sequence[str] = _PACKAGES,
    module: str = "quoteloom.run_query",
) -> None:
    """Print the first rows of a query's result, or write the full result to Parquet."""
    queries = available_queries(packages)
    parser = argparse.ArgumentParser(
        prog=f"python -m {module}",
        description=__doc__,
        epilog="\n".join(
            f"{name:30}{query.__doc__}" for name, query in queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=queries, metavar="QUERY", help="one of those below"
    )
    parser.add_argument("data_dir", metavar="DATA_DIR", help="the data folder to read")
    parser.add_argument("--to", help="a new folder for the whole result, as Parquet")
    for name, settings in _QUERY_OPTIONS.items():
        parser.add_argument(
            f"--{name.replace('_', '-')}", default=argparse.SUPPRESS, **settings
        )
    args = parser.parse_args(argv)

    options = {
        name: value for name, value in vars(args).items() if name in _QUERY_OPTIONS
    }
    query_params = inspect.signature(queries[args.query]).parameters.keys()
    if unsupported := options.keys() - query_params:
        parser.error(f"{args.query} takes no {', '.join(sorted(unsupported))}")
    # If any query option is given, leave omitted date bounds open instead of using example dates.
    open_bounds = dict.fromkeys(_DATE_BOUND_OPTIONS & query_params) if options else {}
    result = queries[args.query](
        build_session(), args.data_dir, **open_bounds | options
    )
    if args.to:
        result.write.parquet(args.to)
    else:
        result.show()


if __name__ == "__main__":
    main()
