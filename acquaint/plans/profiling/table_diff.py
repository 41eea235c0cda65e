"""Compare two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, struct, to_json, when
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from acquaint.functions.names import quoted
from acquaint.operators.frames import fan_out, union_by_name
from acquaint.operators.versions import latest_per_key
from acquaint.sources.schemas import PROFILE_COLUMNS
from acquaint.sources.tables import TableError, read_table
from acquaint.sources.workspace import stage_as_parquet

_NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)


def table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the account names, areas and plans added, removed or changed by the change feed.

    The old version is ``accounts``; the new version has each account's latest update applied. To
    compare arbitrary tables, use the ``diff`` command or the ``diff_tables`` function.
    """
    accounts = read_table(spark, data_dir, "accounts")
    updates = read_table(spark, data_dir, "account_updates")
    # Snapshot rows have a null changed_at, so any update supersedes them.
    latest = latest_per_key(
        union_by_name([accounts, updates]), ["account_id"], ["changed_at", "update_id"]
    )
    current_accounts = latest.filter("change_kind IS DISTINCT FROM 'delete'")
    return diff_tables(accounts, current_accounts, ["account_id"], PROFILE_COLUMNS)


def diff_tables(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] = (),
) -> DataFrame:
    """Return one row per ``added``, ``removed`` or ``changed`` key and column, with both values.

    By default, all non-key columns of either version are compared. Values are returned as strings,
    and compared as strings if they are nested or their types differ. Comparisons are null-safe,
    including on keys. Raises ``TableError`` identifying any missing column or duplicate key.

    Both versions are unioned and shuffled once, and only the keys that differ are kept.
    """
    columns = columns or [
        n for n in dict.fromkeys(old_df.columns + new_df.columns) if n not in keys
    ]
    if not (keys and columns):
        raise TableError("a comparison needs a key column and another column")
    versions = {"old": old_df, "new": new_df}
    for side, df in versions.items():
        if missing := [name for name in (*keys, *columns) if name not in df.columns]:
            raise TableError(f"the {side} version has no column {', '.join(missing)}")

    def to_comparable(df: DataFrame, name: str) -> Column:
        value = df[quoted(name)]
        if isinstance(df.schema[name].dataType, _NESTED_TYPES):
            value = to_json(value)
        elif old_df.schema[name].dataType != new_df.schema[name].dataType:
            value = value.cast("string")
        return value.alias(name)

    key = struct(*map(quoted, keys)).alias("key")
    combined = union_by_name(
        df.select(
            key, struct([to_comparable(df, name) for name in columns]).alias(side)
        )
        for side, df in versions.items()
    )
    paired = combined.groupBy("key").agg(
        *[F.max(side).alias(side) for side in versions],
        coalesce(*[when(count(side) > 1, side) for side in versions]).alias("twice_in"),
    )
    diff_df = stage_as_parquet(paired.filter("twice_in IS NOT NULL OR NOT old <=> new"))
    if duplicate := diff_df.filter("twice_in IS NOT NULL").orderBy("key").first():
        raise TableError(
            f"the {duplicate.twice_in} version has the key {duplicate.key.asDict()} twice"
        )
    return _unpivot_differences(diff_df, columns)


def _unpivot_differences(diff_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    old, new = diff_df["old"], diff_df["new"]
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    comparisons = [
        (
            name,
            old[name].cast("string"),
            new[name].cast("string"),
            old[name].eqNullSafe(new[name]),
        )
        for name in columns
    ]
    unpivot_expr = fan_out(
        ["column_name", "old_value", "new_value", "is_equal"], comparisons
    )
    return (
        diff_df.select("key", change_type.alias("difference"), unpivot_expr)
        .filter("difference <> 'changed' OR NOT is_equal")
        .select("key.*", "column_name", "difference", "old_value", "new_value")
    )
