import shutil
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from quoteloom.plans.bronze import DuplicateKeyError, import_snapshot, upsert_rows
from quoteloom.storage import files
from quoteloom.storage.scratch import SHARED_FOLDER_SETTING, scratch_folder, staged
from quoteloom.storage.versions import ConcurrentWriteError
from quoteloom.warehouse import Warehouse
from tests.builders import day, frame, hour, observation, price
from tests.comparison import collect_sorted_rows

JANUARY, FEBRUARY, MARCH = 10, 40, 70


def bars(spark, *rows):
    return frame(spark, "prices", rows).drop("ingested_at")


def read_close_prices(table):
    return [
        close
        for *_, close in collect_sorted_rows(table.read(), "ticker", "fecha", "close")
    ]


@pytest.fixture
def prices(spark, warehouse):
    rows = [
        price("A", JANUARY, 1.0),
        price("A", FEBRUARY, 2.0),
        price("B", FEBRUARY, 3.0),
    ]
    import_snapshot(warehouse.prices, frame(spark, "prices", rows))
    return warehouse.prices


def test_upsert_overwrites_with_nulls_and_updates_ingested_at(spark, warehouse):
    table = warehouse.macro_observations
    existing_rows = [
        observation("X", 1, 1.0),
        observation("X", 2, 2.0),
        observation("X", 3, None),
    ]
    import_snapshot(table, frame(spark, "macro_observations", existing_rows))
    updates = [("X", day(2), None), ("X", day(3), 3.0), ("X", day(4), 4.0)]
    batch_df = frame(spark, "series_id string, fecha date, valor double", updates)

    for ingested_at in (hour(1), hour(2)):
        assert upsert_rows(table, batch_df, ingested_at) == 3
        expected = [existing_rows[0], *[(*row, ingested_at) for row in updates]]
        assert collect_sorted_rows(table.read().drop("landing_id")) == expected


def test_upsert_rewrites_only_affected_month_partitions(spark, prices):
    original_files = set(prices.read().inputFiles())
    upsert_rows(
        prices, bars(spark, price("A", FEBRUARY, 9.0), price("A", MARCH, 4.0)), hour(1)
    )
    unchanged_files = original_files & set(prices.read().inputFiles())
    unchanged_df = spark.read.parquet(*unchanged_files).where("ticker = 'A'")
    assert collect_sorted_rows(unchanged_df, "fecha") == [(day(JANUARY),)]
    assert read_close_prices(prices) == [1.0, 9.0, 4.0, 3.0]


def compute_rewritten_fraction(table):
    rewritten_df = table.spark.read.parquet(table.versions.current().path)
    return rewritten_df.count() / table.read().count()


def test_backfill_rewrites_only_affected_ticker_bucket(spark, warehouse):
    days = range(1, 365, 61)
    existing_rows = [
        price(f"T{i}", day_num, 1.0) for i in range(160) for day_num in days
    ]
    bucketed_warehouse = Warehouse(spark, warehouse.root, buckets=16)
    import_snapshot(bucketed_warehouse.prices, frame(spark, "prices", existing_rows))
    # `warehouse` uses the default bucket count, but the table keeps the count it was created with.
    upsert_rows(
        warehouse.prices,
        bars(spark, *[price("T7", day_num, 2.0) for day_num in days]),
        hour(1),
    )
    assert compute_rewritten_fraction(warehouse.prices) < 2 / 16
    assert sorted(read_close_prices(warehouse.prices)) == [1.0] * (159 * 6) + [2.0] * 6


def test_upsert_rewrites_only_affected_series_buckets(spark, warehouse):
    table = warehouse.macro_observations
    existing_df = frame(
        spark, "macro_observations", [observation(f"S{n}", 1, 1.0) for n in range(640)]
    )
    import_snapshot(table, existing_df)
    upsert_rows(table, existing_df.where("series_id IN ('S1', 'S2', 'S3')"), hour(1))
    assert compute_rewritten_fraction(table) < 0.1 and table.read().count() == 640


def test_upsert_of_empty_batch_is_noop(spark, prices):
    version_paths = prices.versions.paths()
    assert upsert_rows(prices, bars(spark), hour(1)) == 0
    assert prices.versions.paths() == version_paths


def test_upsert_rejects_duplicate_keys(spark, prices):
    with pytest.raises(DuplicateKeyError):
        upsert_rows(
            prices, bars(spark, price("C", MARCH, 1.0), price("C", MARCH, 2.0)), hour(1)
        )
    assert read_close_prices(prices) == [1.0, 2.0, 3.0]


def test_failed_write_leaves_table_unchanged_and_next_write_succeeds(spark, prices):
    valid_row = price("A", JANUARY, 7.0)
    with pytest.raises(PySparkException, match="must not be null"):
        upsert_rows(prices, bars(spark, valid_row, price("A", MARCH, None)), hour(1))
    assert read_close_prices(prices) == [1.0, 2.0, 3.0]
    upsert_rows(prices, bars(spark, valid_row), hour(1))
    assert read_close_prices(prices) == [7.0, 2.0, 3.0]


def test_read_ignores_uncommitted_files(prices):
    uncommitted_path = files.join(
        prices.versions.draft().path, f"part={min(prices.partitions())}"
    )
    prices.read().withColumn("close", lit(-1.0)).write.parquet(uncommitted_path)
    assert read_close_prices(prices) == [1.0, 2.0, 3.0]


def test_read_snapshot_is_isolated_from_later_writes(spark, prices):
    snapshot_df = prices.read()
    upsert_rows(prices, bars(spark, price("A", JANUARY, 7.0)), hour(1))
    assert collect_sorted_rows(snapshot_df, "close") == [(1.0,), (2.0,), (3.0,)]


def test_superseded_partitions_and_versions_are_listed(spark, warehouse, prices):
    for close in (7.0, 8.0):
        upsert_rows(prices, bars(spark, price("A", JANUARY, close)), hour(1))
    (january_partition,) = prices.partitions_of(bars(spark, price("A", JANUARY, 0.0)))
    superseded_paths = [
        f"{prices.path}/v00000002",
        f"{prices.path}/v00000001/part={january_partition}",
    ]
    assert warehouse.obsolete_folders() == superseded_paths
    assert read_close_prices(prices) == [8.0, 2.0, 3.0]


def test_publish_rejects_stale_draft_after_concurrent_write(spark, prices):
    stale_draft = prices.versions.draft()
    files.make_folder(spark, stale_draft.path)
    upsert_rows(prices, bars(spark, price("A", JANUARY, 7.0)), hour(1))
    with pytest.raises(ConcurrentWriteError):
        prices.versions.publish(stale_draft)
    assert read_close_prices(prices) == [7.0, 2.0, 3.0]


def test_copied_warehouse_reads_its_own_files(spark, warehouse, prices, tmp_path):
    copied_warehouse = Warehouse(
        spark, shutil.copytree(warehouse.root, tmp_path / "a copy")
    )
    assert all(
        "a%20copy" in file for file in copied_warehouse.prices.read().inputFiles()
    )
    assert read_close_prices(copied_warehouse.prices) == [1.0, 2.0, 3.0]


def test_replace_with_empty_dataframe_truncates_table(prices):
    prices.replace(prices.read().where("false"))
    assert read_close_prices(prices) == []


def test_bootstrap_creates_declared_tables_and_preserves_existing_rows(
    spark, warehouse, prices
):
    warehouse.bootstrap()
    warehouse.bootstrap()
    created_df = spark.read.parquet(
        warehouse.macro_observations.versions.current().path
    )
    assert created_df.columns == [
        "series_id",
        "fecha",
        "valor",
        "ingested_at",
        "landing_id",
    ]
    assert read_close_prices(prices) == [1.0, 2.0, 3.0]


def test_import_snapshot_populates_empty_table_but_never_overwrites(spark, warehouse):
    warehouse.bootstrap()
    for close in (1.0, 2.0):
        import_snapshot(
            warehouse.prices, frame(spark, "prices", [price("A", JANUARY, close)])
        )
    assert read_close_prices(warehouse.prices) == [1.0]


def test_staged_files_are_deleted_on_context_exit(spark):
    with staged(spark.range(3), "numbers") as staged_df:
        staged_files = staged_df.inputFiles()
        assert staged_df.count() == 3
    assert not any(files.exists(spark, file) for file in staged_files)


def mock_cluster_session(settings):
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_scratch_folder_uses_shared_folder_on_cluster():
    session = mock_cluster_session({SHARED_FOLDER_SETTING: "hdfs:///shared/"})
    assert scratch_folder(session, "work").startswith(
        "hdfs:///shared/quoteloom-app/work-"
    )


def test_scratch_folder_raises_on_cluster_without_shared_folder():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        scratch_folder(mock_cluster_session({}), "work")


def test_scratch_folder_falls_back_to_temp_dir_in_local_mode():
    context = Mock(master="local[2]", applicationId="app")
    context.getCheckpointDir.side_effect = [None, "file:/chosen"]
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert scratch_folder(session, "work").startswith(
        "file:/chosen/quoteloom-app/work-"
    )
    context.setCheckpointDir.assert_called_once()


def test_stored_files_are_sorted_by_key(spark, warehouse):
    rows = [
        price(ticker, day_num, 1.0) for day_num in (40, 3, 1, 2) for ticker in "CAB"
    ]
    import_snapshot(warehouse.prices, frame(spark, "prices", rows))
    for file in Path(warehouse.prices.path).glob("*/*/*.parquet"):
        keys = pq.ParquetFile(file).read(["ticker", "fecha"])
        assert keys == keys.sort_by([("ticker", "ascending"), ("fecha", "ascending")])
