"""Build lookup tables for joins from small driver-side lists, such as a table's file listing."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# At a few hundred bytes per row, this limits a broadcast to tens of megabytes.
MAX_BROADCAST_ROWS = 200_000


def create_lookup_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from ``rows``, with a broadcast hint if it is small enough."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    lookup_df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
    return broadcast(lookup_df) if len(records) <= MAX_BROADCAST_ROWS else lookup_df
