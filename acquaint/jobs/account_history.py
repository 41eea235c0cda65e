"""Type 2 slowly changing dimension (SCD) of account profiles, for point-in-time queries.

The table retains every effective update, including no-op updates: a late-arriving earlier update
can turn a no-op into the start of a validity period. Only rows that start a period have
``period_number`` and ``valid_to`` populated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from acquaint.jobs.update_feed import iter_pending_updates
from acquaint.operators.frames import union_by_name
from acquaint.operators.periods import mark_periods
from acquaint.operators.versions import latest_per_key
from acquaint.sources.keyed import MergeOnReadTable
from acquaint.sources.schemas import PROFILE_COLUMNS
from acquaint.sources.tables import read_table
from acquaint.sources.workspace import new_scratch_path, stage_as_parquet

COLUMNS = {
    "account_id": "bigint",
    "valid_from": "timestamp_ntz",
    "update_id": "bigint",
    "profile": "struct<display_name: string, home_area: string, plan_code: string>",
    "period_number": "bigint",
    "valid_to": "timestamp_ntz",
}


def account_history(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = 2
) -> DataFrame:
    """Maintain an SCD Type 2 history of each account's name, area and plan, and return its periods.

    A period is a maximal interval with an unchanged profile, from ``valid_from`` (inclusive) to
    ``valid_to`` (exclusive); null means unbounded. The profile in ``accounts`` is valid until the
    first update, and a delete leaves a gap. Timestamp ties are broken by the highest update id.

    The first run initializes the history from ``accounts``. Unprocessed updates are applied in at
    most ``batches`` batches of whole days, ordered by ``received_at``.
    """
    table = get_history_table(
        spark, output_dir or new_scratch_path(spark, "account-history")
    )
    pending_batches = iter_pending_updates(
        spark, data_dir, table.commit().progress, batches
    )
    if table.commit().version == 0:
        initial_values = {
            "valid_from": None,
            "update_id": None,
            "period_number": 1,
            "valid_to": None,
        }
        accounts = read_table(spark, data_dir, "accounts").withColumn(
            "profile", struct(*PROFILE_COLUMNS)
        )
        table.create(
            accounts.withColumns(
                {name: lit(value) for name, value in initial_values.items()}
            )
        )
    for updates, progress in pending_batches:
        apply_updates(table, updates, progress)
    return read_history(table)


def get_history_table(spark: SparkSession, output_dir: str) -> MergeOnReadTable:
    return MergeOnReadTable(spark, output_dir, COLUMNS, "account_id", ["valid_from"])


def read_history(table: MergeOnReadTable) -> DataFrame:
    """Read the history as of the last committed batch."""
    period_starts = table.read().filter("period_number IS NOT NULL")
    return period_starts.select(
        "account_id", "period_number", "valid_from", "valid_to", "profile.*"
    )


def apply_updates(
    table: MergeOnReadTable, updates: DataFrame, progress: dict | None = None
) -> None:
    """Apply a batch of updates. Idempotent and independent of batch order.

    Only the accounts present in the batch are recomputed and rewritten.
    """
    incoming = updates.select(
        "account_id",
        col("changed_at").alias("valid_from"),
        "update_id",
        when(col("change_kind") != "delete", struct(*PROFILE_COLUMNS)).alias("profile"),
    )
    existing = table.lookup(incoming.select("account_id").distinct()).select(
        incoming.columns
    )
    key_cols = ["account_id", "valid_from"]
    version_cols = ["valid_from", "update_id"]
    deduplicated = latest_per_key(
        union_by_name([existing, incoming]), key_cols, version_cols
    )
    table.overlay(
        mark_periods(
            stage_as_parquet(deduplicated), "account_id", "valid_from", "profile"
        ),
        progress,
    )
