"""Backfill the daily report table, which has one row of business metrics per day."""

from collections.abc import Collection, Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, date_add, expr, when

from acquaint.functions.money import REVENUE_TYPE, sum_revenue
from acquaint.functions.times import truncate_to_day, timestamp_literal
from acquaint.operators.frames import union_by_name
from acquaint.sources.feeds import read_paid_payments
from acquaint.sources.stored import TransactionalTable
from acquaint.sources.tables import read_table
from acquaint.sources.workspace import checkpoint_dataframe, new_scratch_path

COLUMNS = {
    "report_day": "date",
    "event_count": "bigint",
    "active_accounts": "bigint",
    "signups": "bigint",
    "total_accounts": "bigint",
    "payer_count": "bigint",
    "revenue": REVENUE_TYPE,
}


def daily_report_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    first_day: str | date = date.min,
    last_day: str | date = date.max,
    resume: bool = False,
    days_per_step: int = 92,
) -> DataFrame:
    """Backfill daily activity, signup and revenue metrics, and return the full report table.

    Computes every day from ``first_day`` to ``last_day`` within the event log's date range,
    including days without events. The results are upserted by day; other days are unchanged.

    Commits after every ``days_per_step`` days with events and records the days still pending.
    With ``resume``, only pending days and days missing from the table are computed. The event log
    is scanned once, regardless of the number of steps.
    """
    if days_per_step < 1:
        raise ValueError("days_per_step is at least 1")
    table = get_daily_report_table(
        spark, output_dir or new_scratch_path(spark, "daily-report")
    )
    pending_days = _parse_pending_days(table.commit().progress)
    completed_days = (
        _collect_distinct_days(table.read().select("report_day")) - pending_days
        if resume
        else set()
    )
    first_day = date.fromisoformat(str(first_day))
    last_day = date.fromisoformat(str(last_day))
    day_filter = _build_date_range_filter(
        [(first_day, last_day)]
    ) & ~_build_date_range_filter(_group_into_date_ranges(completed_days))
    activity_df = checkpoint_dataframe(
        _aggregate_daily_activity(
            read_table(spark, data_dir, "activity_log"), day_filter
        )
    )
    event_days = _collect_distinct_days(activity_df.select("report_day"))

    candidate_days = _date_range(
        max(first_day, min(event_days, default=date.max)),
        min(last_day, max(event_days, default=date.min)),
    )
    days = [day for day in candidate_days if day not in completed_days]
    if not days:
        return table.read()

    pending_days.update(days)
    if table.paths():
        # Record pending days first, or an interrupted run would leave stale rows looking complete.
        table.note(_serialize_progress(pending_days))
    signups_revenue_df = checkpoint_dataframe(
        _aggregate_signups_and_revenue(spark, data_dir, days[0], days[-1])
    )
    for start, end in _group_into_date_ranges(days, event_days, days_per_step):
        step_filter = _build_date_range_filter([(start, end)])
        metrics_df = signups_revenue_df.filter(step_filter).join(
            activity_df, "report_day", "left"
        )
        pending_days.difference_update(_date_range(start, end))
        unchanged_df = table.read().filter(~step_filter)
        table.replace(
            union_by_name([unchanged_df, metrics_df.fillna(0)]),
            progress=_serialize_progress(pending_days),
        )
    return table.read()


def get_daily_report_table(spark: SparkSession, output_dir: str) -> TransactionalTable:
    """Return the daily report table. At one row per day, it is too small to partition."""
    return TransactionalTable(spark, output_dir, COLUMNS, cluster_by=["report_day"])


def _serialize_progress(pending_days: set[date]) -> dict:
    return {
        "owed": [
            [start.isoformat(), end.isoformat()]
            for start, end in _group_into_date_ranges(pending_days)
        ]
    }


def _parse_pending_days(progress: dict) -> set[date]:
    date_ranges = [
        map(date.fromisoformat, bounds) for bounds in progress.get("owed", [])
    ]
    return {day for start, end in date_ranges for day in _date_range(start, end)}


def _collect_distinct_days(days_df: DataFrame) -> set[date]:
    return {day for (day,) in days_df.distinct().collect()}


def _date_range(start: date, end: date) -> list[date]:
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def _group_into_date_ranges(
    days: Iterable[date], event_days: Collection[date] = (), max_event_days: int = 0
) -> list[list[date]]:
    """Group consecutive days into inclusive ranges of at most ``max_event_days`` event days."""
    date_ranges, event_day_count = [], 0
    for day in sorted(days):
        has_events = day in event_days
        if (
            date_ranges
            and (day - date_ranges[-1][1]).days == 1
            and event_day_count + has_events <= max_event_days
        ):
            date_ranges[-1][1] = day
            event_day_count += has_events
        else:
            date_ranges.append([day, day])
            event_day_count = int(has_events)
    return date_ranges


def _build_date_range_filter(date_ranges: Iterable[Sequence[date]]) -> Column:
    predicates = [
        f"report_day BETWEEN DATE '{start}' AND DATE '{end}'"
        for start, end in date_ranges
    ]
    return expr(" OR ".join(predicates) or "false")


def _aggregate_daily_activity(events_df: DataFrame, day_filter: Column) -> DataFrame:
    """Return one row per day in the event log, with counts for days matching ``day_filter``.

    IDs are set to null on all other days, so those deduplicate to one row each before the shuffle.
    """
    id_cols = [
        when(day_filter, col(name)).alias(name) for name in ("event_id", "account_id")
    ]
    return (
        events_df.withColumn("report_day", truncate_to_day("received_at"))
        .select("report_day", *id_cols)
        .distinct()
        .groupBy("report_day")
        .agg(
            count("event_id").alias("event_count"),
            count_distinct("account_id").alias("active_accounts"),
        )
    )


def _aggregate_signups_and_revenue(
    spark: SparkSession, data_dir: str, start: date, end: date
) -> DataFrame:
    """Aggregate daily signups, total accounts, payers and revenue.

    Called once per run because any date range needs full table scans: a payment's day and status
    depend on all of its revisions, and the account total is cumulative from the first signup.
    """
    signups_df = (
        read_table(spark, data_dir, "accounts")
        .filter("created_at IS NOT NULL")
        .groupBy(truncate_to_day("created_at").alias("report_day"))
        .agg(count("*").alias("signups"))
    )
    revenue_df = (
        read_paid_payments(spark, data_dir)
        .groupBy(truncate_to_day("created_at").alias("report_day"))
        .agg(
            count_distinct("account_id").alias("payer_count"),
            sum_revenue("amount").alias("revenue"),
        )
    )
    calendar_df = spark.range(0, (end - start).days + 1, numPartitions=1).select(
        date_add(timestamp_literal(start).cast("date"), col("id").cast("int")).alias(
            "report_day"
        )
    )
    # The unpartitioned window runs in a single task, but only over one row per day.
    return (
        union_by_name([calendar_df, signups_df, revenue_df])
        .groupBy("report_day")
        .agg(
            *[
                F.max(metric).alias(metric)
                for metric in ("signups", "payer_count", "revenue")
            ]
        )
        .withColumn(
            "total_accounts", F.sum("signups").over(Window.orderBy("report_day"))
        )
    )
