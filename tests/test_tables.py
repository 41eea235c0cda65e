from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from acquaint.plans.profiling.column_profile import column_profile
from acquaint.plans.profiling.key_audit import key_audit
from acquaint.plans.profiling.load_tables import load_tables
from acquaint.sources.tables import TableError, read_table, list_tables
from acquaint.sql.runner import run_query
from tests.support import (
    make_account,
    add_file,
    add_rows,
    at,
    to_multiset,
    collect_multiset,
    settings,
)

CHANNEL = {"channel_id": [1], "channel_name": ["mail"], "channel_kind": ["advert"]}


def test_error_names_missing_table(spark, data_dir):
    with pytest.raises(TableError, match="table payments is missing"):
        read_table(spark, data_dir, "payments")


def test_error_lists_all_missing_columns_and_type_mismatches(spark, data_dir):
    add_file(
        data_dir, "channels", pa.table({"channel_id": ["1"], "channel_name": ["mail"]})
    )
    with pytest.raises(TableError) as exc_info:
        read_table(spark, data_dir, "channels")
    assert str(exc_info.value) == (
        "table channels: column channel_id is string, not bigint; column channel_kind is missing"
    )


def test_timezone_aware_timestamp_is_a_type_mismatch(spark, data_dir):
    add_file(
        data_dir,
        "accounts",
        pa.table({"created_at": [datetime(2024, 1, 1, tzinfo=UTC)]}),
    )
    with pytest.raises(TableError, match="created_at is timestamp, not timestamp_ntz"):
        read_table(spark, data_dir, "accounts")


def test_load_detects_type_mismatch_in_any_file(spark, data_dir):
    for _ in range(3):
        add_file(data_dir, "channels", pa.table(CHANNEL))
    add_file(data_dir, "channels", pa.table({**CHANNEL, "channel_kind": [7]}))
    with pytest.raises(TableError, match="(?s)table channels.*channel_kind"):
        load_tables(spark, data_dir, tables=["channels"])


@pytest.mark.parametrize("faulty", [0, 1, 2], ids=["first", "middle", "last"])
def test_load_error_names_file_with_missing_column(spark, data_dir, faulty):
    (table_dir := Path(data_dir, "channels.parquet")).mkdir()
    for file_index in range(3):
        table = pa.table(CHANNEL).drop_columns(
            ["channel_name"] * (file_index == faulty)
        )
        pq.write_table(table, table_dir / f"part {file_index}.parquet")
    with pytest.raises(
        TableError, match=f"channels.*{faulty}.parquet: column channel_name is"
    ):
        load_tables(spark, data_dir, tables=["channels"])


def test_load_lists_columns_with_table_row_counts(spark, data_dir):
    for _ in range(2):
        add_rows(data_dir, channels=[{"channel_id": 1}], products=[])
    summary = collect_multiset(
        load_tables(spark.newSession(), data_dir, tables=["channels", "products"])
    )
    assert summary == to_multiset(
        ("channels", "channel_id", 1, "bigint", 2),
        ("channels", "channel_name", 2, "string", 2),
        ("channels", "channel_kind", 3, "string", 2),
        ("products", "product_id", 1, "bigint", 0),
        ("products", "product_name", 2, "string", 0),
        ("products", "category", 3, "string", 0),
        ("products", "list_price", 4, "decimal(12,2)", 0),
    )


def test_sql_and_profiling_merge_undeclared_column_from_single_file(spark, data_dir):
    add_file(data_dir, "channels", pa.table(CHANNEL))
    add_file(data_dir, "channels", pa.table({**CHANNEL, "budget": [5]}))
    channels_df = run_query(spark, data_dir, "SELECT * FROM channels")
    assert collect_multiset(channels_df, "budget") == to_multiset((5,), (None,))
    profile_df = column_profile(spark, data_dir, tables=["channels"])
    assert ("budget", 1, 5) in collect_multiset(
        profile_df, "column_name", "null_count", "max_number"
    )
    key = "channels(channel_id)"
    assert collect_multiset(
        key_audit(spark, data_dir, candidates=[key])
    ) == to_multiset((key, 0, 1, 1, 1, 2))


def test_sql_accepts_custom_schema_under_declared_table_name(spark, data_dir):
    add_file(data_dir, "orders", pa.table({"dish": ["soup"]}))
    assert collect_multiset(
        run_query(spark, data_dir, "SELECT * FROM orders")
    ) == to_multiset(("soup",))


def test_read_normalizes_column_order_and_case_to_declared_schema(spark, data_dir):
    source_columns = {
        "extra": [0],
        "CHANNEL_KIND": ["advert"],
        "channel_name": ["mail"],
        "channel_id": [1],
    }
    add_file(data_dir, "channels", pa.table(source_columns))
    df = read_table(spark, data_dir, "channels")
    assert df.columns == list(CHANNEL)
    assert collect_multiset(df) == to_multiset((1, "mail", "advert"))


def test_undeclared_table_keeps_its_stored_schema(spark, data_dir):
    add_file(data_dir, "notes", pa.table({"text": ["hello"]}))
    assert list_tables(spark, data_dir) == ["notes"]
    assert read_table(spark, data_dir, "notes").dtypes == [("text", "string")]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_loaded_timestamps_are_independent_of_session_time_zone(spark, data_dir, zone):
    add_rows(data_dir, accounts=[make_account(1, "2024-03-10 02:30:00.000001")])
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        load_tables(spark, data_dir, tables=["accounts"])
        actual = collect_multiset(spark.sql("SELECT created_at FROM accounts"))
    assert spark.catalog.dropTempView("accounts")
    assert actual == to_multiset((at("2024-03-10 02:30:00.000001"),))


def test_failed_load_registers_no_views(spark, data_dir):
    add_file(data_dir, "notes", pa.table({"text": ["hello"]}))
    with pytest.raises(TableError, match="products"):
        load_tables(spark, data_dir, tables=["notes", "products"])
    assert not spark.catalog.tableExists("notes")
