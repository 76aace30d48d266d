"""Streams give the batch answer whatever the arrival order, batch borders and restarts."""

import os
import random
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from quoteloom.plans.bronze import import_snapshot
from quoteloom.sources.folder import read_table, table_path
from quoteloom.storage.tables import StoredTable
from quoteloom.streaming import monitors, overview, sql, upserts
from quoteloom.streaming.runner import Pace
from tests import awkward_data
from tests.builders import (
    bar,
    day,
    document,
    frame,
    hour,
    write_landing_file,
    observation,
    price,
    write_data_folder,
)
from tests.comparison import assert_matches_sql, collect_sorted_rows

STREAMING_SOURCES = ("price_feed", "macro_feed", "exchange_rates", "price_requests")
ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def run_price_upserts(warehouse, landed, prices, observations):
    import_snapshot(warehouse.prices, prices)
    upserts.start_price_upserts(
        warehouse, landed["price_feed"], ONE_FILE_PER_BATCH
    ).awaitTermination()
    return warehouse.prices


def run_macro_upserts(warehouse, landed, prices, observations):
    import_snapshot(warehouse.macro_observations, observations)
    upserts.start_macro_upserts(
        warehouse, landed["macro_feed"], ONE_FILE_PER_BATCH
    ).awaitTermination()
    return warehouse.macro_observations


def run_live_overview(warehouse, landed, prices, observations):
    feeds = landed["price_feed"], landed["macro_feed"], landed["exchange_rates"]
    job = overview.start_live_overview(
        warehouse, prices, observations, *feeds, ONE_FILE_PER_BATCH
    )
    job.awaitTermination()
    return overview.live_overview_table(warehouse)


def run_revision_alerts(warehouse, landed, prices, observations):
    feed = landed["price_feed"]
    monitors.start_revision_alerts(
        warehouse, feed, prices, ONE_FILE_PER_BATCH
    ).awaitTermination()
    return monitors.revision_alerts_table(warehouse)


def run_feed_health(warehouse, landed, prices, observations):
    monitors.start_feed_health(
        warehouse, landed["price_feed"], ONE_FILE_PER_BATCH
    ).awaitTermination()
    return monitors.feed_health_table(warehouse)


def run_lookup_outcomes(warehouse, landed, prices, observations):
    request_log = landed["price_requests"]
    monitors.start_lookup_outcomes(
        warehouse, request_log, prices, ONE_FILE_PER_BATCH
    ).awaitTermination()
    return monitors.lookup_outcomes_table(warehouse)


REFERENCE_SQL_BY_JOB = {
    run_price_upserts: sql.STREAMED_PRICES_SQL,
    run_macro_upserts: sql.STREAMED_OBSERVATIONS_SQL,
    run_live_overview: sql.LIVE_OVERVIEW_SQL,
    run_revision_alerts: sql.REVISION_ALERTS_SQL,
    run_feed_health: sql.FEED_HEALTH_SQL,
    run_lookup_outcomes: sql.LOOKUP_OUTCOMES_SQL,
}


@pytest.fixture
def landed(tmp_path):
    folders = {name: table_path(tmp_path, name) for name in STREAMING_SOURCES}
    for folder in folders.values():
        Path(folder).mkdir()
    return folders


@pytest.mark.parametrize("run", REFERENCE_SQL_BY_JOB, ids=lambda run: run.__name__)
def test_shuffled_arrival_and_a_crash_change_nothing(
    spark, warehouse, awkward_dir, tmp_path, landed, monkeypatch, run
):
    tables = awkward_data.tables()
    for name in STREAMING_SOURCES:
        random.Random(5).shuffle(tables[name])
    stored = [
        read_table(spark, awkward_dir, name)
        for name in ("prices", "macro_observations")
    ]
    write = StoredTable._write

    def write_and_crash(*arguments, **options):
        write(*arguments, **options)
        raise ConnectionError(
            "stopped after a write, before the batch was acknowledged"
        )

    def land_and_run(third):
        for name in STREAMING_SOURCES:
            write_landing_file(tmp_path, name, tables[name][third::3])
        return run(warehouse, landed, *stored)

    land_and_run(0)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "_write", write_and_crash)
        land_and_run(1)
    assert_matches_sql(
        land_and_run(2).read().drop("landing_id"),
        REFERENCE_SQL_BY_JOB[run],
        awkward_dir,
    )


def get_active_partitions(warehouse):
    obsolete = set(map(Path, warehouse.obsolete_folders()))
    written = Path(warehouse.root).glob("*/*/*/part=*")
    return {part for part in written if obsolete.isdisjoint({part, part.parent})}


@pytest.mark.parametrize("run", REFERENCE_SQL_BY_JOB, ids=lambda run: run.__name__)
def test_a_small_file_dated_a_month_back_is_read_and_rewrites_little(
    spark, warehouse, tmp_path, landed, run
):
    tables = awkward_data.tables()
    write_data_folder(tmp_path, **tables)
    stored = [
        read_table(spark, tmp_path, name) for name in ("prices", "macro_observations")
    ]
    first_result = collect_sorted_rows(run(warehouse, landed, *stored).read())
    before = get_active_partitions(warehouse)

    ticker, fecha, *_ = tables["prices"][0]
    late = {
        "price_feed": bar(10**6, ticker, str(fecha), 123.0, fetched=999),
        "macro_feed": document(10**6, "LATE", [(1, "4")]),
        "price_requests": (10**6, hour(3), ticker, None, None),
    }
    for name, row in late.items():
        earlier = set(Path(landed[name]).iterdir())
        (file,) = (
            set(Path(write_landing_file(tmp_path, name, [row])).iterdir()) - earlier
        )
        os.utime(file, (time.time() - 30 * 24 * 3600,) * 2)
    result = run(warehouse, landed, *stored).read()

    assert repr(collect_sorted_rows(result)) != repr(first_result)
    assert_matches_sql(
        result.drop("landing_id"), REFERENCE_SQL_BY_JOB[run], str(tmp_path)
    )
    # At most the two keys' buckets, in the overview and in its readings.
    assert len(before - get_active_partitions(warehouse)) <= 4


def test_faulty_records_are_quarantined_singly(spark, warehouse, tmp_path, landed):
    write_landing_file(
        tmp_path, "price_feed", [bar(1, None, 1, 1.0), bar(2, "A", 1, 2.0)]
    )
    # The payload is cut off on purpose.
    write_landing_file(
        tmp_path,
        "macro_feed",
        [document(1, "X", '{"observ'), document(2, "Y", [(1, "3")])],
    )
    upserts.start_price_upserts(warehouse, landed["price_feed"]).awaitTermination()
    upserts.start_macro_upserts(warehouse, landed["macro_feed"]).awaitTermination()

    assert collect_sorted_rows(warehouse.prices.read(), "ticker") == [("A",)]
    assert collect_sorted_rows(warehouse.macro_observations.read(), "series_id") == [
        ("Y",)
    ]
    rejected = collect_sorted_rows(warehouse.rejected_bars.read(), "bar_id", "reason")
    assert rejected == [(1, "missing_ticker")]
    rejected = collect_sorted_rows(
        warehouse.rejected_macro_records.read(), "reason", "raw_text"
    )
    assert rejected == [("bad_payload", '{"observ')]


def test_withdrawn_values_move_the_live_overview_back(
    spark, warehouse, tmp_path, landed
):
    history = [observation("X", 1, 1.0), observation("X", 2, 2.0)]
    stored = frame(spark, "prices", []), frame(spark, "macro_observations", history)

    def live_values():
        return collect_sorted_rows(
            run_live_overview(warehouse, landed, *stored).read(), "fecha", "value"
        )

    assert live_values() == [(day(2), 2.0)]
    write_landing_file(
        tmp_path, "macro_feed", [document(1, "X", [(2, ".")], fetched=5)]
    )
    assert live_values() == [(day(1), 1.0)]
    write_landing_file(
        tmp_path, "macro_feed", [document(2, "X", [(1, "."), (2, "9")], fetched=4)]
    )
    assert live_values() == []


def test_a_request_logged_again_keeps_its_first_outcome(
    spark, warehouse, tmp_path, landed
):
    for prices in ([], [price("A", 1, 1.0)]):
        write_landing_file(tmp_path, "price_requests", [(1, hour(0), "A", None, None)])
        counts = run_lookup_outcomes(
            warehouse, landed, frame(spark, "prices", prices), None
        )
        assert collect_sorted_rows(counts.read(), "status", "requests") == [
            ("not_found", 1)
        ]


def test_a_job_can_keep_running(warehouse, tmp_path, landed):
    job = upserts.start_price_upserts(
        warehouse, landed["price_feed"], Pace(every="1 second")
    )
    try:
        (file,) = Path(
            write_landing_file(tmp_path / "upload", "price_feed", [bar(1, "A", 1, 2.0)])
        ).iterdir()
        Path(landed["price_feed"], file.name).hardlink_to(file)
        job.processAllAvailable()
        job.processAllAvailable()
        assert job.isActive
    finally:
        job.stop()
    assert collect_sorted_rows(warehouse.prices.read(), "close") == [(2.0,)]
