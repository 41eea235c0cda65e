"""Discover candidate foreign keys between undocumented tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode_outer, expr, lit
from pyspark.sql.types import IntegralType

from acquaint.functions.names import quoted
from acquaint.operators.frames import fan_out, union_by_name
from acquaint.sources.schemas import SERVICE_TABLES
from acquaint.sources.tables import read_raw_table

_WORD_BITS = 64


def link_discovery(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str] = tuple(SERVICE_TABLES),
    min_coverage: float = 0.9,
) -> DataFrame:
    """Infer likely foreign keys from column values alone, as candidates for ``link_audit``.

    A parent is an integer column whose non-null values are unique. Another integer column is its
    child if the parent contains at least ``min_coverage`` of the child's distinct values.

    No pairwise column joins are needed. Each value is reduced to a bitmask of the columns that
    contain it; there are few distinct masks, and counting them gives the overlap of every pair.
    """
    column_names, unpivoted = _unpivot_integer_columns(spark, data_dir, tables)
    non_null_counts = unpivoted.groupBy("column").count().toDF("parent", "parent_rows")
    # A column's largest overlap is with itself, which equals its distinct count.
    distinct_counts = {
        f"{side}_values": F.max("matched_values").over(Window.partitionBy(side))
        for side in ("child", "parent")
    }
    return (
        _count_shared_values(unpivoted, len(column_names))
        .withColumns(distinct_counts)
        .join(non_null_counts, "parent")
        .filter("child != parent AND parent_values = parent_rows")
        .select(
            lit(column_names)[col("child")].alias("child_column"),
            lit(column_names)[col("parent")].alias("parent_column"),
            "child_values",
            "matched_values",
            (col("matched_values") / col("child_values")).alias("coverage"),
        )
        .filter(col("coverage") >= min_coverage)
    )


def _unpivot_integer_columns(
    spark: SparkSession, data_dir: str, tables: Sequence[str]
) -> tuple[list[str], DataFrame]:
    """Return the integer column names and each non-null ``value`` with its ``column`` index."""
    column_names, dfs = [], []
    for name in tables:
        df = read_raw_table(spark, data_dir, name)
        int_columns = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, IntegralType)
        ]
        if int_columns:
            values = [col(quoted(column)).cast("bigint") for column in int_columns]
            dfs.append(
                df.select(
                    fan_out(["column", "value"], enumerate(values, len(column_names)))
                )
            )
            column_names += [f"{name}.{column}" for column in int_columns]
    if not column_names:
        raise ValueError("the tables have no integer column")
    return column_names, union_by_name(dfs).filter("value IS NOT NULL")


def _count_shared_values(unpivoted: DataFrame, column_count: int) -> DataFrame:
    """Count the distinct values shared by each pair of columns, omitting pairs with no overlap."""
    mask_words = [
        expr(
            f"bit_or(if(column div {_WORD_BITS} = {word}, 1L << (column % {_WORD_BITS}), 0L))"
        )
        for word in range(column_count // _WORD_BITS + 1)
    ]
    column_indices = expr(
        f"filter(sequence(0, {column_count - 1}),"
        f" n -> getbit(mask[int(n div {_WORD_BITS})], n % {_WORD_BITS}) = 1)"
    )
    return (
        unpivoted.groupBy("value")
        .agg(array(*mask_words).alias("mask"))
        .groupBy("mask")
        .count()
        .withColumn("child", explode_outer(column_indices))
        .withColumn("parent", explode_outer(column_indices))
        .groupBy("child", "parent")
        .agg(F.sum("count").alias("matched_values"))
    )
