"""Load and summarize tables, as the first step in exploring a new data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from acquaint.operators.frames import fan_out, union_by_name
from acquaint.sources.schemas import SERVICE_TABLES
from acquaint.sources.tables import read_table


def load_tables(
    spark: SparkSession, data_dir: str, *, tables: Sequence[str] = tuple(SERVICE_TABLES)
) -> DataFrame:
    """Validate table schemas, register the tables as temp views, and list their columns.

    Raises ``TableError`` for a missing table, a missing column or a type mismatch, before any view
    is created. Rows are neither dropped nor modified; ``row_count`` includes duplicates.
    """
    dfs_by_name = {
        name: read_table(spark, data_dir, name, check_all_files=True) for name in tables
    }
    for name, df in dfs_by_name.items():
        df.createOrReplaceTempView(name)
    return union_by_name(_list_columns(name, df) for name, df in dfs_by_name.items())


def _list_columns(table_name: str, df: DataFrame) -> DataFrame:
    column_metadata = fan_out(
        ["table_name", "column_name", "column_position", "column_type"],
        [
            (table_name, column, pos, dtype)
            for pos, (column, dtype) in enumerate(df.dtypes, 1)
        ],
    )
    return df.agg(count("*").alias("row_count")).select(column_metadata, "row_count")
