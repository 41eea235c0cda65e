"""Date spines for filling gaps in time series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, datediff, explode, lit, sequence


def build_date_spine(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row per date from the earliest to the latest value of ``date_col``, inclusive."""
    bounds_df = df.agg(F.min(date_col).alias("first"), F.max(date_col).alias("last"))
    offsets = sequence(lit(0), datediff("last", "first"))
    return bounds_df.select("first", explode(offsets).alias("offset")).select(
        date_add("first", "offset").alias(date_col)
    )
