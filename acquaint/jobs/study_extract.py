"""Extract a sample of the business tables that preserves referential integrity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    count,
    lit,
    sha2,
    substring,
)

from acquaint.operators.ancestry import with_ancestors
from acquaint.operators.frames import union_by_name
from acquaint.sources.files import HadoopFolder
from acquaint.sources.schemas import SERVICE_TABLES
from acquaint.sources.tables import read_raw_table, table_path
from acquaint.sources.workspace import new_scratch_path


def study_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    seed: str = "study",
    percent: float = 10,
) -> DataFrame:
    """Write a deterministic sample of accounts with all their rows, and return row counts by ID.

    Accounts are sampled by the SHA-256 of the seed and account ID, so raising ``percent`` only adds
    rows. Events and payments without an account are sampled by their own ID. The extract also
    includes all revisions of sampled payments, every referenced account with its referrer chain,
    and all products and channels. ``output_dir`` must be empty and can then serve as a
    ``data_dir``.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent is from 0 to 100")
    output_dir = output_dir or new_scratch_path(spark, "study-extract")
    if HadoopFolder(spark, output_dir).entries():
        raise FileExistsError(f"{output_dir} is not empty")
    tables = {name: read_raw_table(spark, data_dir, name) for name in SERVICE_TABLES}

    def sample_by_hash(name: str, *id_cols: str) -> DataFrame:
        digest = sha2(concat(lit(f"{seed}:"), coalesce(*id_cols).cast("string")), 256)
        hash_value = conv(substring(digest, 1, 8), 16, 10).cast("bigint")
        return tables[name].filter(hash_value * 100 < percent * 2**32)

    def semi_join(name: str, join_key: str, keys_df: DataFrame) -> DataFrame:
        distinct_keys_df = keys_df.select(col(join_key).alias("_wanted")).distinct()
        return tables[name].join(
            distinct_keys_df, col(join_key) == distinct_keys_df["_wanted"], "left_semi"
        )

    def write_extract(name: str, df: DataFrame) -> None:
        df.hint("rebalance").write.parquet(path := table_path(output_dir, name))
        extracts[name] = spark.read.schema(df.schema).parquet(path)

    extracts: dict[str, DataFrame] = {}
    write_extract(
        "activity_log", sample_by_hash("activity_log", "account_id", "event_id")
    )
    write_extract("account_updates", sample_by_hash("account_updates", "account_id"))
    sampled_revisions_df = sample_by_hash("payments", "account_id", "payment_id")
    write_extract("payments", semi_join("payments", "payment_id", sampled_revisions_df))
    # Of the rows written so far, only other revisions of a payment can reference unsampled accounts.
    account_id_sources = [
        sample_by_hash("accounts", "account_id"),
        extracts["payments"],
    ]
    referenced_ids_df = union_by_name(
        df.select("account_id") for df in account_id_sources
    )
    required_ids_df = with_ancestors(
        referenced_ids_df, tables["accounts"], "account_id", "referrer_id"
    )
    write_extract("accounts", semi_join("accounts", "account_id", required_ids_df))
    write_extract("products", tables["products"])
    write_extract("channels", tables["channels"])
    return union_by_name(_count_rows_per_id(name, df) for name, df in extracts.items())


def _count_rows_per_id(table_name: str, df: DataFrame) -> DataFrame:
    id_col = col(next(iter(SERVICE_TABLES[table_name]))).alias("row_id")
    counts_df = df.groupBy(id_col).agg(count("*").alias("row_count"))
    return counts_df.select(lit(table_name).alias("table_name"), "*")
