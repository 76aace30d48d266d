"""Schemas, keys and layouts for all tables stored under the warehouse root directory.

::

    bronze/       raw prices and observations, maintained by upserts
    seeds/        asset and indicator catalogs
    gold/         versioned builds of the star schema
    quarantine/   rejected records, with their raw values
    responses/    raw provider responses from scheduled runs
    reports/      the outcome of every fetch run
    live/         tables maintained by the incremental and streaming jobs
    checkpoints/  streaming job checkpoints
"""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from quoteloom import schemas
from quoteloom.storage import files
from quoteloom.storage.scratch import scratch_folder
from quoteloom.storage.tables import UNPARTITIONED, TableLayout, StoredTable
from quoteloom.storage.versions import VersionedFolder

# Price fetches cover recent dates, so a daily load rewrites one or two monthly partitions. The few
# bars dated outside this century are clamped to one partition at each end of the range.
MONTH_PARTITION_EXPR = (
    "greatest(199912, least(210001, year(fecha) * 100 + month(fecha)))"
)
FETCH_WEEK_PARTITION_EXPR = "unix_seconds(fetched_at) div (7 * 24 * 3600)"
DEFAULT_BUCKETS = 4
# Macro rows are not partitioned by date, since a document restates its whole series. They use more
# buckets instead.
_SERIES_BUCKETS_PER_BUCKET = 16


class Warehouse:
    """Provides access to the tables under ``root``. Creating an instance performs no I/O.

    ``buckets`` sets the bucket count for new tables. A load rewrites only the buckets that contain
    its keys, so aim for about 100 MB per bucket for one month of prices.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        if buckets < 1:
            raise ValueError(f"A table needs at least one bucket, not {buckets}.")
        self.spark = spark
        self.root = str(root)
        self.buckets = buckets

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch space, for trial runs."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    def bootstrap(self) -> None:
        """Create the layer directories and raw tables if missing, preserving existing data."""
        for namespace in ("bronze", "seeds", "gold"):
            files.make_folder(self.spark, self.path(namespace))
        self.prices.create_if_absent()
        self.macro_observations.create_if_absent()

    def obsolete_folders(self) -> list[str]:
        """List superseded directories eligible for retention cleanup, excluding run reports."""
        tables = [
            VersionedFolder(self.spark, self.path(namespace, name))
            for namespace in ("bronze", "seeds", "quarantine", "live")
            for name in files.list_names(
                self.spark, self.path(namespace), folders_only=True
            )
        ]
        return [
            folder
            for table in [*tables, self.gold]
            for folder in table.obsolete_folders()
        ]

    def path(self, *segments: str) -> str:
        """Build a path under the warehouse root."""
        return files.join(self.root, *segments)

    def table(
        self,
        name: str,
        columns: str,
        keys: tuple[str, ...] = (),
        partition: str = UNPARTITIONED,
        bucket_by: str | None = None,
        finer: int = 1,
    ) -> StoredTable:
        """Return the table in subdirectory ``name``, with ``columns`` as its DDL schema.

        If ``bucket_by`` is set, ``finer`` is a multiplier on the warehouse's bucket count.
        """
        schema = StructType.fromDDL(columns)
        layout = TableLayout(schema, keys, partition, bucket_by, finer * self.buckets)
        return StoredTable(self.spark, self.path(name), layout)

    @property
    def prices(self) -> StoredTable:
        """Daily price bars. ``landing_id`` is the source bar ID, or null if imported."""
        columns = f"{schemas.PRICES.toDDL()}, landing_id bigint"
        return self.table(
            "bronze/prices", columns, schemas.PRICE_KEY, MONTH_PARTITION_EXPR, "ticker"
        )

    @property
    def macro_observations(self) -> StoredTable:
        """Macro observations. ``landing_id`` is the source document ID, or null if imported."""
        columns = f"{schemas.MACRO_OBSERVATIONS.toDDL()}, landing_id bigint"
        bucketing_options = {
            "bucket_by": "series_id",
            "finer": _SERIES_BUCKETS_PER_BUCKET,
        }
        return self.table(
            "bronze/macro_observations", columns, schemas.MACRO_KEY, **bucketing_options
        )

    @property
    def asset_catalog(self) -> StoredTable:
        """The most recently loaded asset catalog."""
        return self.table("seeds/asset_catalog", schemas.ASSET_CATALOG.toDDL())

    @property
    def indicator_catalog(self) -> StoredTable:
        """The most recently loaded indicator catalog."""
        return self.table("seeds/indicator_catalog", schemas.INDICATOR_CATALOG.toDDL())

    @property
    def gold(self) -> VersionedFolder:
        """Versioned builds of the star schema, with one part per table."""
        return VersionedFolder(self.spark, self.path("gold"))

    @property
    def rejected_bars(self) -> StoredTable:
        """Quarantine table for bars that failed validation."""
        columns = f"{schemas.PRICE_FEED.toDDL()}, reason string, fails_run boolean"
        return self.table(
            "quarantine/price_bars", columns, ("bar_id",), FETCH_WEEK_PARTITION_EXPR
        )

    @property
    def rejected_macro_records(self) -> StoredTable:
        """Quarantine table for validation errors in macro documents."""
        columns = (
            "doc_id bigint, entry_no int, run_id bigint, fetched_at timestamp, series_id string, "
            "reason string, raw_text string"
        )
        keys = ("doc_id", "entry_no")
        return self.table(
            "quarantine/macro_records", columns, keys, FETCH_WEEK_PARTITION_EXPR
        )

    @property
    def price_run_reports(self) -> StoredTable:
        """The outcome of each price run. Every load writes a new version."""
        columns = (
            "run_id bigint, bars bigint, skipped bigint, invalid bigint, rows_submitted bigint, "
            "status string"
        )
        return self.table("reports/price_runs", columns, ("run_id",))

    @property
    def macro_run_reports(self) -> StoredTable:
        """The outcome of each macro run. Every load writes a new version."""
        columns = (
            "run_id bigint, documents bigint, bad_documents bigint, rows_submitted bigint, "
            "null_values bigint, status string"
        )
        return self.table("reports/macro_runs", columns, ("run_id",))
