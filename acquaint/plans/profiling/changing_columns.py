"""Identify which columns differ within duplicate keys, to explain key audit conflicts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, try_divide

from acquaint.functions.names import quoted
from acquaint.operators.frames import fan_out, union_by_name
from acquaint.plans.profiling.columns import fingerprint, parse_key
from acquaint.sources.tables import read_raw_table

KEYS = ("payments(payment_id)", "account_updates(account_id)")


def changing_columns(
    spark: SparkSession, data_dir: str, *, keys: Sequence[str] = KEYS
) -> DataFrame:
    """Report how often each non-key column varies across rows that share a key.

    Keys are specified as ``table(column,column)``. Returns one row per key and non-key column.
    ``changing_keys`` counts the duplicated key values with more than one distinct value in the
    column, treating null as a value. A column that never changes can be read from any row of a key.
    """
    return union_by_name(
        _count_column_changes(spark, data_dir, key) for key in keys
    ).withColumn("change_share", try_divide("changing_keys", "repeated_keys"))


def _count_column_changes(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    table_name, key_columns = parse_key(key)
    df = read_raw_table(spark, data_dir, table_name)
    value_columns = [column for column in df.columns if column not in key_columns]
    if not value_columns:
        raise ValueError(f"{key} leaves no other column to compare")
    hashes = [fingerprint([column]) for column in value_columns]
    change_flags = array(*[F.min(col_hash) != F.max(col_hash) for col_hash in hashes])
    change_counts = array(
        *[count_if(col("_differs")[i]) for i in range(len(value_columns))]
    )
    repeated_keys = col("repeated")
    changing_keys = col("changing")
    rows = [
        (key, column, repeated_keys, changing_keys[i])
        for i, column in enumerate(value_columns)
    ]
    return (
        df.dropna(subset=list(map(quoted, key_columns)))
        .groupBy(*map(quoted, key_columns))
        .agg(count("*").alias("_rows"), change_flags.alias("_differs"))
        .filter("_rows > 1")
        .agg(count("*").alias("repeated"), change_counts.alias("changing"))
        .select(
            fan_out(
                ["table_key", "column_name", "repeated_keys", "changing_keys"], rows
            )
        )
    )
