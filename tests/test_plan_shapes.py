"""Check physical plan properties that only matter at scale and are not visible in query results."""

import re

import pytest

from acquaint.catalog import REPORTS, REPORTS_BY_TOPIC
from acquaint.jobs.activity_clean_load import classify_events
from acquaint.sources.feeds import read_paid_payments
from acquaint.sources.tables import read_table
from tests.support import (
    add_rows,
    get_executed_plan,
    make_payment,
    count_rows_read,
    settings,
)

BUSINESS_REPORTS = [
    r
    for t in ("Orders", "Accounts", "Activity", "Revenue")
    for r in REPORTS_BY_TOPIC[t]
]


@pytest.fixture(autouse=True)
def planned_as_for_large_tables(spark):
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with settings(spark, large_table_conf):
        yield


@pytest.fixture
def all_plans(spark, sample_dir, monkeypatch):
    """Return a function that captures the plans of a report's checkpoints and writes, then its final plan."""
    plans = []

    def record_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: original_checkpoint(record_plan(df))
    )
    monkeypatch.setattr(
        df_class, "write", property(lambda df: original_write(record_plan(df)))
    )

    def capture_plans(report) -> str:
        record_plan(report(spark, sample_dir))
        return "\n".join(plans)

    return capture_plans


@pytest.mark.parametrize("report", [*BUSINESS_REPORTS, *REPORTS_BY_TOPIC["Models"]])
def test_report_uses_equi_joins_avoids_python_udfs_and_prunes_long_text_columns(
    all_plans, report
):
    plans = all_plans(report)
    assert "FileScan parquet" in plans
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plans)
    assert not re.search("ReadSchema: .*(payload|remark|about_text)", plans)


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("dormant_customers", "GreaterThanOrEqual(o_orderdate,2001-01-01T00:00)"),
        ("regional_orders_in_period", "LessThan(o_orderdate,1998-01-01T00:00)"),
        ("signup_funnel", "EqualTo(event_name,view)"),
        ("lapse_prediction", "LessThan(received_at,2024-06-01T00:00)"),
    ],
)
def test_predicate_is_pushed_down_to_scan(all_plans, name, condition):
    assert re.search(
        f"PushedFilters: .*{re.escape(condition)}", all_plans(REPORTS[name])
    )


@pytest.mark.parametrize(
    ("name", "options", "scans"),
    [
        ("activity_sessions", {}, 3),
        ("event_transitions", {}, 3),
        ("daily_report_backfill", {"days_per_step": 1}, 1),
        ("daily_report_backfill", {"last_day": "2024-01-01"}, 1),
    ],
)
def test_activity_log_scan_count(spark, data_dir, name, options, scans):
    add_rows(data_dir, activity_log=[], accounts=[], payments=[])
    timestamp_expr = "make_timestamp_ntz(2024, 1, 1 + id % 3, id % 24, 0, 0)"
    events_df = spark.range(300_000).selectExpr(
        "id AS event_id",
        "if(id < 10000, 0, id % 500 + 1) AS account_id",
        f"{timestamp_expr} AS occurred_at",
        f"{timestamp_expr} AS received_at",
    )
    activity_df = read_table(spark, data_dir, "activity_log").unionByName(
        events_df, allowMissingColumns=True
    )
    activity_df.write.parquet(f"{data_dir}/activity_log.parquet", mode="append")
    rows_read = count_rows_read(
        spark, lambda: REPORTS[name](spark, data_dir, **options).collect()
    )
    assert round(rows_read / 300_000) == scans


def test_clean_load_scans_payload_column_once(all_plans):
    assert (
        len(
            re.findall(
                "ReadSchema: .*payload", all_plans(REPORTS["activity_clean_load"])
            )
        )
        == 1
    )


def test_payloads_are_parsed_once(spark, sample_dir, all_plans):
    assert all_plans(REPORTS["payload_field_census"]).count("from_json") == 1
    classified_df = classify_events(read_table(spark, sample_dir, "activity_log"))
    assert get_executed_plan(classified_df).count("from_json") == 1


def test_revisions_are_deduplicated_with_partial_hash_aggregation(spark, sample_dir):
    plan = get_executed_plan(
        read_paid_payments(spark, sample_dir).select("account_id", "amount")
    )
    assert "partial_max_by" in plan and "Sort" not in plan and "Window" not in plan


def test_skew_join_splits_hot_product_when_products_are_too_large_to_broadcast(
    spark, data_dir
):
    for file_index in range(8):
        payment_ids = range(file_index, 40_000, 8)
        add_rows(
            data_dir,
            payments=[
                make_payment(n, n, product_id=n if n % 9 == 0 else 0)
                for n in payment_ids
            ],
        )
    add_rows(
        data_dir,
        products=[{"product_id": n} for n in range(50)],
        accounts=[],
        channels=[],
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in get_executed_plan(
            REPORTS["revenue_rollup"](spark, data_dir)
        )
