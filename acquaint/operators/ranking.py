"""Select the top N rows per group without sorting an entire group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def top_n_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    size: int,
    rank: str,
) -> DataFrame:
    """Return the top ``size`` rows of each group, numbered from 1 in the column ``rank``.

    Spark pushes a ``row_number`` filter below the shuffle as a per-task limit, so the final task
    for a group receives at most ``size`` rows per upstream task, however large the group is. This
    applies for sizes up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (default 1,000).
    """
    row_number = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return df.withColumn(rank, row_number).filter(col(rank) <= size)
