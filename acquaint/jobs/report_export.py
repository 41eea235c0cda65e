"""Export paid payments as CSV for consumers that don't use Spark."""

from pyspark.sql import DataFrame, SparkSession

from acquaint.functions.times import truncate_to_month
from acquaint.sources.feeds import read_paid_payments
from acquaint.sources.formats import LOSSLESS_CSV
from acquaint.sources.stored import TransactionalTable
from acquaint.sources.tables import read_table
from acquaint.sources.workspace import new_scratch_path

COLUMNS = {
    "payment_id": "bigint",
    "month_start": "date",
    "created_at": "timestamp_ntz",
    "account_id": "bigint",
    "product_name": "string",
    "amount": "decimal(12,2)",
    "remark": "string",
}


def report_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write all paid payments as CSV partitioned by month, and return the data as read back.

    Files are UTF-8 with a header row. Values round-trip losslessly, including newlines, quotes,
    leading and trailing spaces, microseconds, and the distinction between null and empty strings.

    Each run finishes by writing a manifest, ``export-<version>.txt`` in ``output_dir``, that lists
    one CSV file per line. The highest version is the current export, so a rerun replaces the
    previous export atomically without deleting files that consumers may still be reading.
    """
    products_df = read_table(spark, data_dir, "products").select(
        "product_id", "product_name"
    )
    payments_df = (
        read_paid_payments(spark, data_dir)
        .join(products_df, "product_id", "left")
        .withColumn("month_start", truncate_to_month("created_at"))
    )
    table = get_export_table(
        spark, output_dir or new_scratch_path(spark, "paid-payments")
    )
    table.replace(payments_df)
    _publish_manifest(table)
    return table.read()


def get_export_table(spark: SparkSession, output_dir: str) -> TransactionalTable:
    """Return the export table. Its ``paths()`` are the monthly partitions to give to consumers."""
    return TransactionalTable(
        spark,
        output_dir,
        COLUMNS,
        partition_by=["month_start"],
        cluster_by=["payment_id"],
        file_format=LOSSLESS_CSV,
    )


def _publish_manifest(table: TransactionalTable) -> None:
    commit = table.commit()
    files = [
        f"{month_dir}/{name}"
        for month_dir in commit.folders()
        for name in table.root.entries(month_dir)
    ]
    manifest = "".join(f"{file}\n" for file in files if file.endswith(".csv"))
    table.root.publish_text(f"export-{commit.version:08d}.txt", manifest)
