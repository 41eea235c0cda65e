"""Find inconsistently spelled codes that a plain GROUP BY would split into separate groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, first

from acquaint.functions.text import normalize_code
from acquaint.operators.frames import union_by_name
from acquaint.plans.profiling.columns import unpivot_columns, group_columns_by_table
from acquaint.sources.tables import read_raw_table

COLUMNS = (
    "activity_log.platform",
    "payments.pay_method",
    "accounts.home_area",
    "account_updates.home_area",
)


def spelling_variants(
    spark: SparkSession, data_dir: str, *, columns: Sequence[str] = COLUMNS
) -> DataFrame:
    """Map each variant spelling of a code to its canonical spelling, for use in data cleaning.

    Spellings belong to the same code if they differ only in leading or trailing spaces and ASCII
    case. The canonical spelling is the most frequent one, with ties broken by code point order.
    ``code_share`` is the fraction of the code's rows that use the variant.
    """
    unpivoted = union_by_name(
        read_raw_table(spark, data_dir, name).select(
            unpivot_columns(name, table_columns)
        )
        for name, table_columns in group_columns_by_table(columns).items()
    )
    code_window = Window.partitionBy("source_column", normalize_code("spelling"))
    frequency_window = code_window.orderBy(desc("row_count"), "spelling")
    return (
        unpivoted.filter("value_text IS NOT NULL")
        .groupBy("source_column", col("value_text").alias("spelling"))
        .agg(count("*").alias("row_count"))
        .select(
            "source_column",
            "spelling",
            first("spelling").over(frequency_window).alias("usual_spelling"),
            "row_count",
            (col("row_count") / F.sum("row_count").over(code_window)).alias(
                "code_share"
            ),
        )
        .filter("spelling != usual_spelling")
    )
