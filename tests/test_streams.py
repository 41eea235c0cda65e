import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.streaming import StreamingQuery

from acquaint.sources import stored
from acquaint.sources.schemas import SCHEMAS
from acquaint.sources.workspace import new_scratch_path, stage_as_parquet
from acquaint.streaming import hourly_activity
from acquaint.streaming.hourly_activity import HourlyActivityJob, stream_hourly_activity
from acquaint.streaming.payment_totals import PaymentTotalsJob, stream_payment_totals
from tests.awkward_tables import write_edge_case_tables
from tests.support import (
    add_rows,
    assert_matches_sql,
    at,
    to_multiset,
    make_event,
    make_payment,
    collect_multiset,
    count_rows_read,
    settings,
    stopped_at_commit,
)


# Each micro-batch commits to two tables, so the job fails before the first commit or between them.
@pytest.mark.parametrize("commit", [2, 3, 4])
@pytest.mark.parametrize("job", [stream_hourly_activity, stream_payment_totals])
def test_interrupted_stream_resumes_without_loss_or_duplicates(
    spark, data_dir, output_dir, job, commit
):
    write_edge_case_tables(data_dir, seed=commit)
    with stopped_at_commit(commit):
        job(spark, data_dir, output_dir=output_dir, files_per_batch=1)
    result_df = job(spark, data_dir, output_dir=output_dir, files_per_batch=1)
    assert_matches_sql(result_df, job, data_dir)


def test_deduplicates_events_and_counts_arbitrarily_late_arrivals(
    spark, data_dir, output_dir
):
    def ingest_and_collect(*events):
        add_rows(data_dir, activity_log=list(events))
        return collect_multiset(
            stream_hourly_activity(spark, data_dir, output_dir=output_dir)
        )

    first_event = make_event(1, 7, "2024-01-01 10:15", received_at="2024-01-01 11:15")
    june_row = (at("2024-06-30 23:00"), None, 1, 0, 0)
    assert ingest_and_collect(
        first_event,
        make_event(2, None, "2024-06-30 23:59", None),
        make_event(3, 7, None),
    ) == to_multiset((at("2024-01-01 10:00"), "view", 1, 1, 0), june_row)
    assert ingest_and_collect(
        first_event, make_event(4, 7, "2024-01-01 10:45", received_at="2024-07-01")
    ) == to_multiset((at("2024-01-01 10:00"), "view", 2, 1, 1), june_row)
    seen_table = HourlyActivityJob(spark, output_dir).seen
    changed_partitions_df = seen_table.read(
        seen_table.commit().changed_since(seen_table.commit(1))
    )
    assert set(collect_multiset(changed_partitions_df, "hour_start")) == {
        (at("2024-01-01 10:00"),)
    }


def test_small_batch_scans_its_day_partition_once_and_skips_others(spark, output_dir):
    def make_events_df(start, stop):
        return spark.range(start, stop).selectExpr(
            "id AS event_id",
            "make_timestamp_ntz(2024, 1, 1 + id % 3, 10, 0, 0) AS hour_start",
            "'view' AS event_name",
            "id % 1000 AS account_id",
            "false AS is_late",
        )

    job = HourlyActivityJob(spark, output_dir)
    job.apply(make_events_df(0, 30_000))
    previous_commit = job.figures.commit()
    assert (
        10_000
        <= count_rows_read(spark, lambda: job.apply(make_events_df(30_000, 30_001)))
        < 10_100
    )
    assert len(job.figures.commit().changed_since(previous_commit)) == 1
    counts = collect_multiset(job.figures.read(), "event_count", "account_count")
    assert counts == to_multiset((10_001, 1000), (10_000, 1000), (10_000, 1000))


@pytest.mark.parametrize("job", [stream_hourly_activity, stream_payment_totals])
def test_aggregates_are_correct_after_compaction(spark, awkward_dir, monkeypatch, job):
    monkeypatch.setattr(stored, "MAX_APPENDS", 1)
    assert_matches_sql(job(spark, awkward_dir, files_per_batch=1), job, awkward_dir)


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_extreme_timestamps_are_counted_correctly(spark, data_dir, broadcast_limit):
    same_partition_times = [
        at("2024-01-01") + timedelta(n * hourly_activity.DAY_PARTITION_COUNT)
        for n in (0, 1)
    ]
    timestamps = [
        *same_partition_times,
        at("0001-01-01"),
        at("1582-10-10 05:05"),
        at("9999-12-31 23:59"),
    ]
    events = [
        make_event(n, 1, ts, received_at="2024-01-02")
        for n, ts in enumerate(timestamps)
    ]
    add_rows(data_dir, activity_log=events)
    add_rows(data_dir, activity_log=events[1:])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        result_df = stream_hourly_activity(spark, data_dir, files_per_batch=1)
    assert_matches_sql(result_df, stream_hourly_activity, data_dir)


def test_newer_revision_retracts_previous_revision_from_totals(
    spark, data_dir, output_dir
):
    def ingest_and_collect(*revisions):
        add_rows(data_dir, payments=list(revisions))
        return collect_multiset(
            stream_payment_totals(spark, data_dir, output_dir=output_dir)
        )

    assert ingest_and_collect(
        make_payment(1, amount="5", pay_status="pending")
    ) == to_multiset((date(2024, 1, 1), "pending", 1, 5))
    final_totals = to_multiset((date(2024, 1, 2), "paid", 1, 0))
    assert (
        ingest_and_collect(make_payment(1, 1, "2024-01-02", None, revision=3))
        == final_totals
    )
    assert (
        ingest_and_collect(make_payment(1, revision=2, pay_status="failed"))
        == final_totals
    )
    current_df = PaymentTotalsJob(spark, output_dir).payments.read()
    assert set(SCHEMAS["payments"]) <= set(current_df.columns)
    assert collect_multiset(current_df, "payment_id", "revision") == to_multiset((1, 3))


def test_restart_without_new_files_writes_nothing(spark, data_dir, output_dir):
    add_rows(data_dir, payments=[make_payment(1)])
    for _ in range(2):
        assert (
            stream_payment_totals(spark, data_dir, output_dir=output_dir).count() == 1
        )
    assert PaymentTotalsJob(spark, output_dir).payments.commit().version == 1


def test_stream_cleans_up_only_its_own_staged_tables(spark, data_dir, output_dir):
    stage_as_parquet(spark.range(1))
    workspace = Path(new_scratch_path(spark, "trial").removeprefix("file:")).parent
    initial_paths = set(workspace.iterdir())
    add_rows(data_dir, payments=[make_payment(1)])
    assert stream_payment_totals(spark, data_dir, output_dir=output_dir).count() == 1
    assert set(workspace.iterdir()) == initial_paths


def test_running_stream_picks_up_files_as_they_arrive(spark, tmp_path, output_dir):
    (tmp_path / "payments.parquet").mkdir()
    totals_table = PaymentTotalsJob(spark, output_dir).totals
    with ThreadPoolExecutor(1) as executor:
        future = executor.submit(
            stream_payment_totals,
            spark,
            str(tmp_path),
            output_dir=output_dir,
            poll_seconds=1,
        )
        try:
            for count in (1, 2):
                add_rows(tmp_path, payments=[make_payment(count)])
                deadline = time.monotonic() + 120
                while (
                    totals_table.commit().version < count
                    and time.monotonic() < deadline
                ):
                    time.sleep(0.2)
                assert collect_multiset(
                    totals_table.read(), "payment_count"
                ) == to_multiset((count,))
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_multiset(future.result(), "payment_count") == to_multiset((2,))


def test_keyboard_interrupt_stops_streaming_query(spark, data_dir, monkeypatch):
    add_rows(data_dir, payments=[])
    monkeypatch.setattr(
        StreamingQuery, "awaitTermination", Mock(side_effect=KeyboardInterrupt)
    )
    with pytest.raises(KeyboardInterrupt):
        stream_payment_totals(spark, data_dir, poll_seconds=1)
    assert spark.streams.active == []
