"""Seed warehouses from table snapshots for migrations and dry runs."""

from functools import partial

from pyspark.sql import SparkSession

from quoteloom.plans.bronze import import_snapshot
from quoteloom.session import run_concurrently
from quoteloom.sources.folder import read_table
from quoteloom.warehouse import Warehouse


def import_tables(warehouse: Warehouse, data_dir: str, *names: str) -> None:
    """Seed the named raw tables and catalogs from ``data_dir``, skipping any that have rows."""
    tables = {
        "prices": warehouse.prices,
        "macro_observations": warehouse.macro_observations,
        "asset_catalog": warehouse.asset_catalog,
        "indicator_catalog": warehouse.indicator_catalog,
    }
    spark = warehouse.spark
    import_tasks = [
        partial(import_snapshot, tables[name], read_table(spark, data_dir, name))
        for name in names
    ]
    run_concurrently(spark, *import_tasks)


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *names: str
) -> Warehouse:
    """Create a scratch warehouse seeded with the named tables from ``data_dir``."""
    warehouse = Warehouse.in_scratch(spark)
    import_tables(warehouse, data_dir, *names)
    return warehouse
