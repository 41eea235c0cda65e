"""Current-state accounts table, maintained incrementally from the change feed.

Each row records the update that produced it, and deleted accounts are kept as tombstones. A stale,
late-arriving update therefore can neither overwrite a newer one nor restore a deleted account.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from acquaint.jobs.update_feed import iter_pending_updates
from acquaint.sources.keyed import UpsertTable
from acquaint.sources.tables import read_table
from acquaint.sources.workspace import new_scratch_path

VISIBLE_COLUMNS = {
    "account_id": "bigint",
    "created_at": "timestamp_ntz",
    "channel_id": "bigint",
    "display_name": "string",
    "home_area": "string",
    "plan_code": "string",
    "last_update_id": "bigint",
}
COLUMNS = {**VISIBLE_COLUMNS, "changed_at": "timestamp_ntz", "is_deleted": "boolean"}


def accounts_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = 3
) -> DataFrame:
    """Merge the change feed into a stored table of current accounts, and return that table.

    The first run initializes the table from ``accounts``. Unprocessed updates are merged in at most
    ``batches`` batches of whole days, ordered by ``received_at``. Each batch is committed
    separately and writes only the accounts that it changes.
    """
    table = get_account_table(
        spark, output_dir or new_scratch_path(spark, "current-accounts")
    )
    pending_batches = iter_pending_updates(
        spark, data_dir, table.commit().progress, batches
    )
    if table.commit().version == 0:
        initial_values = {
            "last_update_id": None,
            "changed_at": None,
            "is_deleted": False,
        }
        accounts = read_table(spark, data_dir, "accounts")
        table.create(
            accounts.withColumns(
                {name: lit(value) for name, value in initial_values.items()}
            )
        )
    for updates, progress in pending_batches:
        merge_updates(table, updates, progress)
    return read_current_accounts(table)


def get_account_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    return UpsertTable(
        spark, output_dir, COLUMNS, "account_id", ["changed_at", "last_update_id"]
    )


def read_current_accounts(table: UpsertTable) -> DataFrame:
    """Read the non-deleted accounts as of the last committed merge."""
    return table.read().filter("NOT is_deleted").select(*VISIBLE_COLUMNS)


def merge_updates(
    table: UpsertTable, updates: DataFrame, progress: dict | None = None
) -> None:
    """Upsert a batch of updates. Idempotent and independent of batch order.

    The update with the latest ``changed_at`` wins, with ties broken by the highest update id. It
    overwrites the name, area and plan, even with nulls; signup time and channel never change.
    """
    changes = updates.select(
        "account_id",
        "display_name",
        "home_area",
        "plan_code",
        "changed_at",
        col("update_id").alias("last_update_id"),
        (col("change_kind") == "delete").alias("is_deleted"),
    )
    table.merge(changes, progress)
