"""Tests that streaming jobs match batch results despite restarts, failed batches and late data."""

import os
import time
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from pagetide.functions.platforms import PUBLIC_PLATFORMS
from pagetide.plans.catalog import QUERIES
from pagetide.plans.definitions import build_sql_definition
from pagetide.sources.tables import read_rules, read_table, table_path
from pagetide.sources.versioned import KeyedTable
from pagetide.streaming import editing, traffic
from pagetide.streaming.base import StreamJob
from pagetide.streaming.feeds import TableReplay, read_landing_stream
from tests.comparison import assert_matches_sql
from tests.support import create_df, collect_sorted_rows, utc, written_plans

JOBS = {
    "stream_daily_referrals": (traffic.DailyReferrals, ["request_log"]),
    "stream_threshold_alerts": (traffic.ThresholdAlerts, ["request_log"]),
    "stream_platform_windows": (traffic.PlatformWindows, ["request_log"]),
    "stream_referral_bursts": (traffic.ReferralBursts, ["request_log"]),
    "stream_protection_state": (editing.ProtectionState, ["restriction_changes"]),
    "stream_revert_counts": (editing.RevertCounts, ["page_revisions"]),
    "stream_edits_before_protection": (
        editing.EditsBeforeProtection,
        ["restriction_changes", "page_revisions"],
    ),
}
NOON = utc("2020-03-01T12:00")


@pytest.fixture(scope="module")
def partitioned_dir(spark, awkward_dir, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("partitioned"))
    partition_columns = {
        "platform_rules": [],
        "page_revisions": [],
        "request_log": ["year", "month", "day"],
        "restriction_changes": ["year", "month"],
    }
    for table, partition_by in partition_columns.items():
        df = read_table(spark, awkward_dir, table).repartition(3)
        df.write.parquet(table_path(data_dir, table), partitionBy=partition_by)
    return data_dir


def run_available_now(job: StreamJob, *streams) -> None:
    """Run the job with the availableNow trigger and wait for its queries to terminate."""
    queries = job.start(*streams, availableNow=True)
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def land_and_process(job: StreamJob, table: str, rows: list[tuple]) -> None:
    landing_dir = f"{job.folder}/landing"
    create_df(job.spark, table, rows).write.parquet(landing_dir, mode="append")
    run_available_now(job, read_landing_stream(job.spark, landing_dir, table))


def make_request(event_offset_minutes: int | None, load_offset_hours: int = 9) -> tuple:
    ts = (
        None
        if event_offset_minutes is None
        else NOON + timedelta(minutes=event_offset_minutes)
    )
    common_fields = (
        "https://t.co/",
        "external",
        ("en", "encyclopedia"),
        0,
        "desktop",
        "user",
        True,
    )
    return (
        1,
        ts,
        *common_fields,
        NOON + timedelta(hours=load_offset_hours),
        2020,
        3,
        1,
    )


@pytest.mark.parametrize("name", JOBS)
def test_batch_retry_after_write_is_idempotent(spark, awkward_dir, tmp_path, name):
    job_class, tables = JOBS[name]
    rules = [read_rules(spark, awkward_dir)] if tables == ["request_log"] else []
    feeds = [TableReplay(spark, awkward_dir, table, deliveries=3) for table in tables]
    original_upsert = KeyedTable.upsert

    def upsert_and_fail(*args: object) -> None:
        original_upsert(*args)
        raise InterruptedError("failure made up for this test")

    def restart() -> StreamJob:
        job = job_class(spark, str(tmp_path), *rules)
        run_available_now(job, *(feed.stream for feed in feeds))
        return job

    feeds[0].deliver()
    restart()
    feeds[-1].deliver()
    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        StreamingQueryException
    ):
        monkeypatch.setattr(KeyedTable, "upsert", upsert_and_fail)
        restart()
    for feed in feeds:
        while feed.deliver():
            pass
    assert_matches_sql(restart().result(), build_sql_definition(name), awkward_dir)


@pytest.mark.parametrize("name", JOBS)
def test_handles_partitioned_tables_with_unordered_files(
    spark, partitioned_dir, awkward_dir, name
):
    assert_matches_sql(
        QUERIES[name](spark, partitioned_dir), build_sql_definition(name), awkward_dir
    )


def test_file_with_an_old_modification_time_is_counted(spark, tmp_path):
    job = traffic.DailyReferrals(spark, str(tmp_path), PUBLIC_PLATFORMS)
    landing_dir = tmp_path / "landing"
    for count, age_days in (150, 0), (50, 8), (7, 0):
        existing_files = set(landing_dir.glob("*"))
        create_df(spark, "request_log", [make_request(0)] * count).write.parquet(
            str(landing_dir), mode="append"
        )
        for file in set(landing_dir.glob("*")) - existing_files:
            os.utime(file, (time.time() - age_days * 86400,) * 2)
        run_available_now(
            job, read_landing_stream(spark, str(landing_dir), "request_log")
        )
    assert collect_sorted_rows(job.result(), "requests") == [(207,)]
    assert "RocksDB" in (tmp_path / "checkpoints/counts/offsets/0").read_text()


def test_small_batch_skips_unaffected_partitions(spark, tmp_path):
    job = traffic.ReferralBursts(spark, str(tmp_path), PUBLIC_PLATFORMS, threshold=0)
    batches = [
        [make_request(day * 1440 + n, day * 24) for day in (0, 3)] for n in range(20)
    ]
    for rows in batches:
        create_df(spark, "request_log", rows).coalesce(1).write.parquet(
            f"{tmp_path}/landing", "append"
        )
    run_available_now(
        job,
        read_landing_stream(
            spark, f"{tmp_path}/landing", "request_log", maxFilesPerTrigger=1
        ),
    )
    first_day_glob = f"bursts/*/*/_partition={int(NOON.timestamp()) // 86400}/part-*"
    original_files = {file: file.read_bytes() for file in tmp_path.glob(first_day_glob)}
    assert len(original_files) == 20
    # Corrupt the first day's files so that the batch fails if it reads any of them.
    for file in original_files:
        file.write_bytes(b"unreadable")
    land_and_process(job, "request_log", [make_request(3 * 1440 + 30, 3 * 24)])
    assert set(tmp_path.glob(first_day_glob)) == set(original_files)
    for file, content in original_files.items():
        file.write_bytes(content)
    assert collect_sorted_rows(job.result(), "requests") == [(20,), (21,)]


def test_replay_stages_only_required_columns_and_batches_by_size(
    spark, sample_dir, monkeypatch
):
    total_rows = read_table(spark, sample_dir, "request_log").count()
    monkeypatch.setattr("pagetide.streaming.feeds.BATCH_ROWS", -(-total_rows // 5))
    job = traffic.ThresholdAlerts(spark, "unused", read_rules(spark, sample_dir))
    plans = []
    with written_plans(plans.append):
        feed = TableReplay(spark, sample_dir, "request_log", job.narrow)
    assert len(plans) == 1
    assert sorted(feed.stream.columns) == [
        "dt",
        "lang",
        "loaded_at",
        "page_id",
        "source",
    ]
    assert sum(iter(feed.deliver, False)) == 5


def test_late_request_merges_two_bursts(spark, tmp_path):
    job = traffic.ReferralBursts(spark, str(tmp_path), PUBLIC_PLATFORMS, threshold=0)
    land_and_process(
        job, "request_log", [make_request(0), make_request(60), make_request(91)]
    )
    assert collect_sorted_rows(job.result(), "requests") == [(1,), (1,), (1,)]
    land_and_process(job, "request_log", [make_request(30), make_request(-30)])
    assert collect_sorted_rows(job.result(), "started_at", "ended_at", "requests") == [
        (utc("2020-03-01T11:30"), utc("2020-03-01T13:00"), 4),
        (utc("2020-03-01T13:31"), utc("2020-03-01T13:31"), 1),
    ]


def test_future_timestamp_keeps_windows_open_and_late_or_null_ones_are_rejected(
    spark, tmp_path
):
    job = traffic.PlatformWindows(spark, str(tmp_path), PUBLIC_PLATFORMS)
    for rows in (
        [make_request(10**6)],
        [make_request(None)],
        [make_request(0, 24), make_request(-1, 24)],
    ):
        land_and_process(job, "request_log", rows)
    assert collect_sorted_rows(job.result(), "requests") == [(1,)] * 8
    rejected = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/rejected"), "ts")
    assert rejected == [(None,), (utc("2020-03-01T11:59"),)]


def test_late_revision_adds_and_retracts_reverts(spark, tmp_path):
    job = editing.RevertCounts(spark, str(tmp_path))
    first_day = date(2020, 3, 1)
    second_day = date(2020, 3, 2)
    land_and_process(
        job,
        "page_revisions",
        [(1, 1, NOON, "a"), (4, 1, NOON + timedelta(days=1), "a")],
    )
    land_and_process(job, "page_revisions", [(2, 1, NOON, "b"), (1, 1, NOON, "a")])
    assert collect_sorted_rows(job.result()) == [
        (1, first_day, 2, 0),
        (1, second_day, 1, 1),
    ]
    land_and_process(job, "page_revisions", [(3, 1, NOON, "a")])
    assert collect_sorted_rows(job.result()) == [
        (1, first_day, 3, 1),
        (1, second_day, 1, 0),
    ]


def test_alerts_reject_threshold_below_minimum(spark, tmp_path):
    with pytest.raises(ValueError, match="below the floor"):
        traffic.ThresholdAlerts(spark, str(tmp_path), PUBLIC_PLATFORMS, threshold=499)
