"""Test helpers for building small tables and comparing results."""

import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from acquaint.plain_sql import get_reference_sql
from acquaint.sources.files import HadoopFolder
from acquaint.sources.schemas import SCHEMAS
from acquaint.sources.stored import TransactionalTable
from acquaint.sources.workspace import new_scratch_path

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
}
SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_event(
    event_id, account_id=1, occurred_at="2024-01-01", event_name="view", **overrides
) -> dict:
    return {
        "event_id": event_id,
        "account_id": account_id,
        "occurred_at": occurred_at,
        "received_at": occurred_at or "2024-01-01",
        "event_name": event_name,
        **overrides,
    }


def make_payment(
    payment_id, account_id=1, created_at="2024-01-01", amount="1", **overrides
) -> dict:
    return {
        "payment_id": payment_id,
        "revision": 1,
        "account_id": account_id,
        "amount": amount,
        "pay_status": "paid",
        "created_at": created_at,
        "received_at": created_at,
        **overrides,
    }


def make_account(account_id, created_at="2024-01-01", **overrides) -> dict:
    return {"account_id": account_id, "created_at": created_at, **overrides}


def update(
    update_id, account_id=1, changed_at="2024-01-01", plan_code=None, **overrides
) -> dict:
    return {
        "update_id": update_id,
        "account_id": account_id,
        "change_kind": "upsert",
        "changed_at": changed_at,
        "received_at": changed_at,
        "plan_code": plan_code,
        **overrides,
    }


def add_rows(data_dir, **tables: list[dict]) -> None:
    """Append one file per table. Missing values are null; timestamps and decimals may be strings."""
    parsers = {"timestamp_ntz": at, "decimal(12,2)": Decimal}
    for name, rows in tables.items():
        assert all(row.keys() <= SCHEMAS[name].keys() for row in rows)
        columns = {}
        for column, dtype in SCHEMAS[name].items():
            values = [row.get(column) for row in rows]
            values = [
                parsers.get(dtype, str)(v) if isinstance(v, str) else v for v in values
            ]
            columns[column] = pa.array(values, ARROW_TYPES[dtype])
        add_file(data_dir, name, pa.table(columns))


def add_file(data_dir, name: str, table: pa.Table) -> None:
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(exist_ok=True)
    temp_path = table_dir / f".{uuid.uuid4().hex}"
    pq.write_table(table, temp_path)
    temp_path.rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def evaluate_expression(spark, expression, sql_type: str, values) -> list:
    """Evaluate the expression for each value, exposing the input as column ``x``."""
    df = spark.createDataFrame([(value,) for value in values], f"x {sql_type}")
    return [result for (result,) in df.select(expression).collect()]


def collect_multiset(df, *columns: str) -> Counter:
    """Collect the DataFrame's rows as a multiset of tuples, for comparison with ``to_multiset``."""
    return to_multiset(*(df.select(*columns) if columns else df).collect())


def to_multiset(*rows) -> Counter:
    """Return the rows as an unordered multiset, rounding floats to nine significant digits."""
    return Counter(
        tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_matches_sql(result_df, report, data_dir) -> None:
    """Assert that the result has the same schema and rows as the report's reference SQL."""
    connection = connect_duckdb(data_dir)
    expected = connection.sql(get_reference_sql(report))
    dtypes = [str(dtype).lower() for dtype in expected.types]
    assert result_df.dtypes == [
        (n, SPARK_TYPES.get(t, t)) for n, t in zip(expected.columns, dtypes)
    ]
    actual_rows = collect_multiset(result_df)
    expected_rows = to_multiset(*expected.fetchall())
    unexpected = list(actual_rows - expected_rows)[:5]
    missing = list(expected_rows - actual_rows)[:5]
    assert (unexpected, missing) == ([], [])


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_rows_read(spark, action) -> int:
    """Return the number of rows Spark tasks read from files while ``action`` runs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "counting rows")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    return sum(store.lastStageAttempt(stage).inputRecords() for stage in stages)


@contextmanager
def settings(spark, values: dict[str, str]):
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def stopped_at_commit(number: int):
    """Inject a failure between write ``number`` and its commit, and assert that the job raises it."""
    original_write = TransactionalTable._write
    write_counter = count(1)

    def write_then_fail(*args):
        written = original_write(*args)
        if next(write_counter) == number:
            raise RuntimeError("stopped by the test")
        return written

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(TransactionalTable, "_write", write_then_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def list_staged_tables(spark) -> list[str]:
    """List this Spark application's staged tables in the shared scratch directory."""
    scratch_dir = new_scratch_path(spark, "any").rpartition("/")[0]
    return [
        name
        for name in HadoopFolder(spark, scratch_dir).entries()
        if name.startswith("staged-")
    ]
