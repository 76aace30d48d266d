"""Keyed Parquet tables with atomic upserts.

An upsert merges the batch into only the affected partitions and publishes them as a new table
version. A partition is a period, a hash bucket of keys, or one bucket within a period.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, raise_error, xxhash64
from pyspark.sql.types import StructField, StructType

from quoteloom.operators.balance import TASK_COLUMN, repartition_balanced
from quoteloom.operators.merge import MATCHED, merge_by_key, merge_stacked
from quoteloom.storage import files
from quoteloom.storage.scratch import staged
from quoteloom.storage.versions import DraftVersion, Version, VersionedFolder

UNPARTITIONED = "0"

_PARTITION_COLUMN = "part"
_BUCKETS_FILE = "_buckets"


@dataclass(frozen=True)
class TableLayout:
    """The schema, keys and partitioning of a stored table.

    ``partition`` is a low-cardinality integer SQL expression, such as a month. Rows with the same
    key must give the same value. If ``bucket_by`` names a key column, each partition is split into
    ``buckets`` by that column's hash. The bucket count is fixed when the table is created.
    """

    schema: StructType
    keys: tuple[str, ...] = ()
    partition: str = UNPARTITIONED
    bucket_by: str | None = None
    buckets: int = 1


@dataclass(frozen=True)
class PendingUpsert:
    """An upsert that has been written but is invisible to readers until it is published.

    ``winners`` reads the tags of the upserted rows, and whether each `MATCHED` an existing row.
    """

    winners: Callable[[], DataFrame]
    publish: Callable[[], set[int]]


class StoredTable:
    """A versioned Parquet table at ``path``. It reads as empty until the first write."""

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout):
        self.spark = spark
        self.path = path
        self.layout = layout
        self.versions = VersionedFolder(spark, path)

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self.versions.current().path is not None

    def is_empty(self) -> bool:
        """Return whether the table is absent or has no rows, using only metadata."""
        return not self.versions.current().parts

    def create_if_absent(self) -> None:
        """Create an empty table with the declared schema, unless the table already exists."""
        draft = self.versions.draft()
        if draft.base.path is None:
            self._buckets()
            self._empty().write.parquet(draft.path)
            self.versions.publish(draft)

    def partitions(self) -> set[int]:
        """Return the non-empty partitions, using only metadata."""
        return set(map(_parse_partition_value, self.versions.current().parts))

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the partitions that the rows of ``df`` belong to."""
        return {part for (part,) in df.select(self._partition()).distinct().collect()}

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes."""
        return self._read(self.versions.current(), partitions)

    def replace(self, df: DataFrame, partitions: Collection[int] | None = None) -> None:
        """Overwrite the table or the given partitions with ``df``. Keys must be unique."""
        draft = self.versions.draft()
        base_parts = [] if partitions is None else draft.base.parts
        self._store(
            draft,
            df,
            [
                name
                for name in base_parts
                if _parse_partition_value(name) not in partitions
            ],
        )

    def upsert(
        self, batch: DataFrame, newer_by: Sequence[Column | str] = ()
    ) -> set[int]:
        """Upsert a batch with unique keys as `merge_by_key` does; return the partitions written.

        The batch is computed once. An empty batch only creates the table if it does not exist.
        """
        draft = self.versions.draft()
        if draft.base.path is None:
            return self._store(draft, batch, kept=())
        with staged(batch.select(*self.layout.schema.names), "batch") as staged_batch:
            return self.upsert_staged(staged_batch, newer_by)

    def upsert_staged(
        self, batch: DataFrame, newer_by: Sequence[Column | str] = ()
    ) -> set[int]:
        """Like `upsert`, for a batch that is already materialized and can be read repeatedly."""
        if newer_by:
            return self.prepare_upsert(batch, newer_by).publish()
        affected_partitions = self.partitions_of(batch)
        if not affected_partitions:
            return affected_partitions
        draft = self.versions.draft()
        merged = merge_by_key(
            self._read(draft.base, affected_partitions), batch, self.layout.keys
        )
        return self._store(draft, merged, kept=draft.base.parts)

    def prepare_upsert(
        self,
        batch: DataFrame,
        newer_by: Sequence[Column | str],
        tags: Sequence[str] = (),
    ) -> PendingUpsert:
        """Like `upsert_staged`, using one shuffle and one sort, but without publishing.

        ``tags`` are extra non-null columns of the batch, such as a row's source. They are written
        with the upserted rows and read only by `PendingUpsert.winners`, so the outcome is known
        without an extra join. A tagged row takes precedence in a tie.
        """
        empty_result = batch.select(*tags, lit(False).alias(MATCHED)).limit(0)
        affected_partitions = self.partitions_of(batch)
        if not affected_partitions:
            return PendingUpsert(lambda: empty_result, set)
        draft = self.versions.draft()
        keys = self.layout.keys
        existing = self._located(self._read(draft.base, affected_partitions))
        incoming = self._located(batch, tags)
        combined = repartition_balanced(
            existing.unionByName(incoming, allowMissingColumns=True),
            _PARTITION_COLUMN,
            keys,
        )
        # Lead the merge key with the partition column so the output is already sorted for writing.
        merged = merge_stacked(
            combined, [_PARTITION_COLUMN, *keys, TASK_COLUMN], [*newer_by, *tags]
        ).drop(TASK_COLUMN)
        self._fill(draft, merged if tags else merged.drop(MATCHED))

        def read_upserted_tags() -> DataFrame:
            written = self.spark.read.schema(empty_result.schema).parquet(draft.path)
            return written.select(*empty_result.columns).dropna()

        return PendingUpsert(
            read_upserted_tags, partial(self._write, draft, draft.base.parts)
        )

    def _read(self, version: Version, partitions: Collection[int] | None) -> DataFrame:
        paths = [
            path
            for name, path in version.parts.items()
            if partitions is None or _parse_partition_value(name) in partitions
        ]
        if not paths:
            return self._empty()
        return self.spark.read.schema(self.layout.schema).parquet(*paths)

    def _store(
        self, draft: DraftVersion, df: DataFrame, kept: Collection[str]
    ) -> set[int]:
        df = self._located(df)
        if self.layout.partition != UNPARTITIONED or self.layout.bucket_by:
            # Rebalance to split large partitions across tasks and coalesce small ones.
            df = df.hint("rebalance", _PARTITION_COLUMN)
        self._fill(draft, df)
        return self._write(draft, kept)

    def _fill(self, draft: DraftVersion, df: DataFrame) -> None:
        value_fields = [
            field for field in self.layout.schema if field.name not in self.layout.keys
        ]
        df = df.withColumns(_null_checked_columns(value_fields))
        # Sort by key so lookups can use Parquet statistics to skip most pages.
        sorted_df = df.sortWithinPartitions(_PARTITION_COLUMN, *self.layout.keys)
        sorted_df.write.partitionBy(_PARTITION_COLUMN).parquet(draft.path)

    def _write(self, draft: DraftVersion, kept: Collection[str]) -> set[int]:
        """Publish a written draft. No changes are visible to readers before this commit."""
        written_parts = [
            name for name in files.list_names(self.spark, draft.path) if "=" in name
        ]
        self.versions.publish(draft, written_parts, kept)
        return set(map(_parse_partition_value, written_parts))

    def _located(self, df: DataFrame, tags: Sequence[str] = ()) -> DataFrame:
        """Cast ``df`` to the table schema and add the partition column.

        Keys are null-checked here because a later check would make Spark lose their sort order.
        """
        schema = self.layout.schema
        typed = df.select(
            *[col(f.name).cast(f.dataType).alias(f.name) for f in schema], *tags
        )
        checked = typed.withColumns(
            _null_checked_columns([schema[key] for key in self.layout.keys])
        )
        return checked.withColumn(_PARTITION_COLUMN, self._partition())

    def _partition(self) -> Column:
        period = expr(self.layout.partition).cast("long")
        if (num_buckets := self._buckets()) == 1:
            return period
        return period * num_buckets + pmod(
            xxhash64(self.layout.bucket_by), lit(num_buckets)
        )

    def _buckets(self) -> int:
        """Return the table's bucket count, persisting it to a metadata file on first use."""
        if not self.layout.bucket_by:
            return 1
        metadata_path = files.join(self.path, _BUCKETS_FILE)
        if not files.exists(self.spark, metadata_path):
            if not self.is_empty():
                raise FileNotFoundError(
                    f"{metadata_path} is missing, so stored keys cannot be located."
                )
            files.write_text_atomically(
                self.spark, metadata_path, str(self.layout.buckets)
            )
        return int(files.read_text(self.spark, metadata_path))

    def _empty(self) -> DataFrame:
        nulls = [
            lit(None).cast(field.dataType).alias(field.name)
            for field in self.layout.schema
        ]
        return self.spark.range(0).select(*nulls).where(lit(False))


def _null_checked_columns(fields: Sequence[StructField]) -> dict[str, Column]:
    """Map each non-nullable field's name to an expression that raises an error on null."""
    return {
        field.name: coalesce(field.name, raise_error(f"{field.name} must not be null"))
        for field in fields
        if not field.nullable
    }


def _parse_partition_value(folder_name: str) -> int:
    return int(folder_name.removeprefix(f"{_PARTITION_COLUMN}="))
