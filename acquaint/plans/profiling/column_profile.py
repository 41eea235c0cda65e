"""Column-level summary statistics."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, to_json
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from acquaint.functions.names import quoted
from acquaint.operators.frames import create_literal_df, union_by_name
from acquaint.sources.schemas import SERVICE_TABLES
from acquaint.sources.tables import read_raw_table

_NUMERIC_TYPES = (IntegralType, DecimalType)
_TIMESTAMP_TYPES = (TimestampNTZType, TimestampType)
_NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)

# Type-specific metrics, as (applicable column types, aggregate expression, result type).
_MIN_MAX_METRICS = {
    "min_number": (_NUMERIC_TYPES, "min(value)", "decimal(22,2)"),
    "max_number": (_NUMERIC_TYPES, "max(value)", "decimal(22,2)"),
    "min_time": (_TIMESTAMP_TYPES, "min(value)", "timestamp_ntz"),
    "max_time": (_TIMESTAMP_TYPES, "max(value)", "timestamp_ntz"),
    "max_length": (StringType, "max(length(value))", "int"),
}
_COUNT_COLUMNS = ["row_count", "null_count", "distinct_count"]


def column_profile(
    spark: SparkSession, data_dir: str, *, tables: Sequence[str] = tuple(SERVICE_TABLES)
) -> DataFrame:
    """Compute null counts, distinct counts, ranges and string lengths for every table column."""
    return profile_columns(
        spark, {name: read_raw_table(spark, data_dir, name) for name in tables}
    )


def profile_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column of the given DataFrames, with exact statistics over the raw rows.

    Integer and decimal ranges are reported in ``min_number`` and ``max_number``, and timestamp
    ranges in ``min_time`` and ``max_time``. Strings have a ``max_length`` in code points.

    Each column is scanned once, and columns of the same type share an aggregation. Values are
    partially aggregated within each task and then shuffled by column and value, so neither a hot
    value nor a high-cardinality column causes skew.
    """
    labels, dfs_by_type = [], defaultdict(list)
    for name, df in tables.items():
        columns_by_type = defaultdict(list)
        for field in df.schema:
            label = f"c{len(labels)}"
            labels.append((label, name, field.name))
            columns_by_type[field.dataType].append(f"{quoted(field.name)} AS {label}")
        for data_type, columns in columns_by_type.items():
            dfs_by_type[data_type].append(
                df.selectExpr(*columns).unpivot([], None, "label", "value")
            )

    stats = union_by_name(
        _compute_column_stats(union_by_name(dfs), data_type)
        for data_type, dfs in dfs_by_type.items()
    )
    return (
        create_literal_df(spark, ["label", "table_name", "column_name"], labels)
        .join(stats, "label", "left")
        .drop("label")
        .fillna(0, _COUNT_COLUMNS)
    )


def _compute_column_stats(unpivoted: DataFrame, data_type: DataType) -> DataFrame:
    if isinstance(data_type, _NESTED_TYPES):
        unpivoted = unpivoted.withColumn("value", to_json("value"))
    min_max_exprs = [
        expr(
            f"try_cast({sql if isinstance(data_type, input_types) else 'NULL'} AS {result_type}) AS {name}"
        )
        for name, (input_types, sql, result_type) in _MIN_MAX_METRICS.items()
    ]
    return (
        unpivoted.groupBy("label", "value")
        .count()
        .groupBy("label")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(count) FILTER (WHERE value IS NULL) AS null_count"),
            expr("count(value) AS distinct_count"),
            *min_max_exprs,
        )
    )
