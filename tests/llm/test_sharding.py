import math

import pyarrow.parquet as pq
import pytest

from quoteloom.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import EDGE_CASE_TEXTS, documents


def get_shard_assignments(spark, num_rows, num_shards, partitions=4, **options):
    ids_df = spark.range(num_rows, numPartitions=partitions).toDF("doc_id")
    return (
        assign_shards(ids_df, num_shards, **options)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )


def assert_contiguous_slots(assignments):
    for _, slots in assignments.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


@pytest.mark.parametrize("count, virtual_nodes", [(5, 128), (1000, 1), (200_003, 128)])
def test_shard_sizes_differ_by_at_most_one(spark, count, virtual_nodes):
    assignments = get_shard_assignments(spark, count, 24, virtual_nodes=virtual_nodes)
    shard_sizes = assignments.shard.value_counts().reindex(range(24), fill_value=0)
    assert shard_sizes.sum() == count and shard_sizes.max() - shard_sizes.min() <= 1
    assert_contiguous_slots(assignments)


def test_reassigns_only_rows_exceeding_shard_capacity(spark):
    unbounded = get_shard_assignments(spark, 20_000, 10, slack=10, virtual_nodes=8)
    bounded = get_shard_assignments(spark, 20_000, 10, slack=0.05, virtual_nodes=8)
    capacity = math.ceil(1.05 * 2000)
    overflow = (unbounded.shard.value_counts() - capacity).clip(lower=0).sum()
    assert bounded.shard.value_counts().max() == capacity
    assert (unbounded.shard != bounded.shard).sum() == overflow > 0


def test_adding_shard_reassigns_few_rows(spark):
    before, after = (
        get_shard_assignments(spark, 50_000, num_shards).shard
        for num_shards in (24, 25)
    )
    assert (before != after).mean() < 0.12
    before, after = (
        get_shard_assignments(spark, 50_000, num_shards, slack=30).shard
        for num_shards in (24, 25)
    )
    assert set(after[before != after]) == {24}


def test_assignments_are_independent_of_partitioning(spark):
    assert get_shard_assignments(spark, 3000, 7, partitions=1).equals(
        get_shard_assignments(spark, 3000, 7, partitions=13)
    )


def test_edge_case_rows_are_sharded_and_written_in_slot_order(spark, tmp_path):
    input_df = documents(
        spark, [*EDGE_CASE_TEXTS, "long " * 200_000, *[(None, "x"), (3, "y")] * 20]
    )
    sharded_df = assign_shards(input_df.withColumn("Shard", input_df.text), 4)
    assert sharded_df.columns == [*input_df.columns, "shard", "slot"]
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=5)
    written_pdf = (
        spark.read.parquet(str(tmp_path / "shards")).select("shard", "slot").toPandas()
    )
    assert written_pdf.shard.value_counts().tolist() == [12] * 4
    assert_contiguous_slots(written_pdf)
    for file in (tmp_path / "shards").rglob("*.parquet"):
        slots = pq.ParquetFile(file).read()["slot"].to_pylist()
        assert slots == sorted(slots) and len(slots) <= 5


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert get_shard_assignments(spark, 0, 3).empty
    with pytest.raises(ValueError):
        get_shard_assignments(spark, 1, 0)
