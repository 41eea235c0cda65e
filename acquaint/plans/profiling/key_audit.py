"""Uniqueness and null checks for candidate keys."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, grouping_id, lit, when

from acquaint.functions.names import quoted
from acquaint.operators.frames import create_literal_df, union_by_name
from acquaint.plans.profiling.columns import fingerprint, parse_key
from acquaint.sources.tables import read_raw_table

CANDIDATE_KEYS = (
    "accounts(display_name)",
    "account_updates(update_id)",
    "account_updates(account_id,changed_at)",
    "payments(payment_id)",
    "payments(payment_id,revision)",
    "activity_log(event_id)",
    "activity_log(account_id,occurred_at)",
)


def key_audit(
    spark: SparkSession, data_dir: str, *, candidates: Sequence[str] = CANDIDATE_KEYS
) -> DataFrame:
    """Check candidate keys for uniqueness, distinguishing exact duplicates from conflicting rows.

    Candidates are specified as ``table(column,column)``. A key value is *repeated* if it appears in
    multiple rows, and *conflicting* if those rows differ. Rows with a null in the key are only
    counted in ``null_key_rows``.

    A table's candidates are evaluated as grouping sets in a single aggregation, and rows are
    compared by hash. Each table is therefore scanned once, and little beyond the keys is shuffled.
    """
    keys_by_table = defaultdict(dict)
    for candidate in candidates:
        name, columns = parse_key(candidate)
        keys_by_table[name][candidate] = set(map(quoted, columns))

    labels, key_stats_dfs = [], []
    for name, keys in keys_by_table.items():
        group_cols = sorted(set.union(*keys.values()))
        grouping_sets = {
            _grouping_id(key, group_cols): sorted(key) for key in keys.values()
        }
        labels += [
            (candidate, name, _grouping_id(key, group_cols))
            for candidate, key in keys.items()
        ]
        key_stats = _group_by_keys(
            read_raw_table(spark, data_dir, name),
            list(grouping_sets.values()),
            group_cols,
        )
        key_stats_dfs.append(key_stats.withColumn("table_name", lit(name)))

    rows_per_key = when(col("complete"), col("rows"))
    metrics = (
        union_by_name(key_stats_dfs)
        .groupBy("table_name", "set_id")
        .agg(
            F.sum(when(~col("complete"), col("rows"))).alias("null_key_rows"),
            count(rows_per_key).alias("key_count"),
            count_if(rows_per_key > 1).alias("repeated_keys"),
            count_if(col("complete") & col("rows_differ")).alias("conflicting_keys"),
            F.max(rows_per_key).alias("max_rows_per_key"),
        )
    )
    return (
        create_literal_df(spark, ["candidate", "table_name", "set_id"], labels)
        .join(metrics, ["table_name", "set_id"], "left")
        .drop("table_name", "set_id")
        .fillna(0)
    )


def _grouping_id(key: set[str], group_cols: list[str]) -> int:
    """Compute Spark's ``grouping_id`` for a grouping set: a bitmask of the columns it omits."""
    return sum(
        1 << bit for bit, column in enumerate(reversed(group_cols)) if column not in key
    )


def _group_by_keys(
    df: DataFrame, grouping_sets: list[list[str]], group_cols: list[str]
) -> DataFrame:
    """Aggregate to one row per candidate key and key value."""
    not_null_sql = " AND ".join(
        f"(grouping({column}) = 1 OR {column} IS NOT NULL)" for column in group_cols
    )
    return (
        df.withColumn("_fingerprint", fingerprint(df.columns))
        .groupingSets(grouping_sets, *group_cols)
        .agg(
            grouping_id().alias("_set_id"),
            expr(not_null_sql).alias("_complete"),
            count("*").alias("_rows"),
            (F.min("_fingerprint") != F.max("_fingerprint")).alias("_rows_differ"),
        )
        .select("_set_id", "_complete", "_rows", "_rows_differ")
        .toDF("set_id", "complete", "rows", "rows_differ")
    )
