"""Register the warehouse as a database in the session catalog, for SQL users and BI tools.

The views point at the files that were current at registration, so register them again after each
job. Persisting them across sessions requires a metastore. Without one, a later session can register
a build's views with `PublishedMarket.create_views`.
"""

import logging
from collections.abc import Sequence

from quoteloom.serving.published import STAGING_VIEWS
from quoteloom.storage import files
from quoteloom.storage.tables import StoredTable
from quoteloom.warehouse import Warehouse

log = logging.getLogger(__name__)


def register_database(warehouse: Warehouse, database: str) -> None:
    """Create ``database`` if absent, with views of the raw tables and of the published build.

    All views of the old build are dropped before any new ones are created. An interruption may
    leave some views missing, but never mixes two builds.
    """
    if not database.isidentifier():
        raise ValueError(f"{database!r} is not a plain database name.")
    spark = warehouse.spark
    warehouse = Warehouse(spark, files.qualify_path(spark, warehouse.root))
    raw = {
        "prices": warehouse.prices,
        "macro_observations": warehouse.macro_observations,
    }
    raw_views = {
        name: _build_select_sql(table, table.layout.schema.names)
        for name, table in raw.items()
    }
    published = warehouse.gold.current().parts
    model_views = {
        name: f"SELECT * FROM {_parquet_table_ref(folder)}"
        for name, folder in published.items()
    }
    for name, (fact, staging_fn) in STAGING_VIEWS.items():
        if fact in published:
            columns = staging_fn(spark.read.parquet(published[fact])).columns
            model_views[name] = (
                f"SELECT {', '.join(columns)} FROM {_parquet_table_ref(published[fact])}"
            )

    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in model_views:
        spark.sql(f"DROP VIEW IF EXISTS {database}.{name}")
    for name, query in (raw_views | model_views).items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        log.warning(
            "There is no metastore, so the views of %s end with this session.", database
        )


def _build_select_sql(table: StoredTable, columns: Sequence[str]) -> str:
    part_paths = table.versions.current().parts.values()
    folders = [path.removeprefix(f"{table.path}/") for path in part_paths]
    if folders:
        path_glob = f"{table.path}/{{{','.join(folders)}}}"
        return f"SELECT {', '.join(columns)} FROM {_parquet_table_ref(path_glob)}"
    types = {
        name: table.layout.schema[name].dataType.simpleString() for name in columns
    }
    nulls = ", ".join(
        f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in types.items()
    )
    return f"SELECT {nulls} WHERE false"


def _parquet_table_ref(path: str) -> str:
    return f"parquet.`{path.replace('`', '``')}`"
