"""Helpers for building and combining DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def fan_out(column_names: Sequence[str], rows: Iterable[Sequence]) -> Column:
    """Return an expression that explodes each input row into ``rows`` of columns or literals."""
    structs = [
        struct(
            *[
                lit(value).alias(name)
                for name, value in zip(column_names, row, strict=True)
            ]
        )
        for row in rows
    ]
    return inline(array(*structs))


def create_literal_df(
    spark: SparkSession, column_names: Sequence[str], rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame, such as a table's column names, from literals in the query plan."""
    return spark.range(0, 1, numPartitions=1).select(fan_out(column_names, rows))
