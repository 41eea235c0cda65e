"""Find the most frequent values per column, to reveal codes, spelling variants and hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc

from acquaint.operators.frames import fan_out, union_by_name
from acquaint.operators.ranking import top_n_per_group
from acquaint.plans.profiling.columns import unpivot_columns, group_columns_by_table
from acquaint.sources.tables import read_raw_table

COLUMNS = (
    "accounts.display_name",
    "accounts.home_area",
    "payments.pay_method",
    "payments.product_id",
    "activity_log.account_id",
    "activity_log.event_name",
    "activity_log.platform",
)


def frequent_values(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = COLUMNS,
    per_column: int = 10,
) -> DataFrame:
    """Return the most frequent values of the given columns, with exact counts and row shares.

    Values are not normalized. Nulls are not ranked but count towards the total. Ties are broken by
    the value's text in code point order.
    """
    value_dfs, row_count_dfs = [], []
    for name, table_columns in group_columns_by_table(columns).items():
        df = read_raw_table(spark, data_dir, name)
        value_dfs.append(df.select(unpivot_columns(name, table_columns)))
        labels = fan_out(
            ["source_column"], [[f"{name}.{column}"] for column in table_columns]
        )
        row_count_dfs.append(
            df.agg(count("*").alias("table_rows")).select(labels, "table_rows")
        )

    value_counts = (
        union_by_name(value_dfs)
        .filter("value_text IS NOT NULL")
        .groupBy("source_column", "value_text")
        .agg(count("*").alias("row_count"))
    )
    order_by = [desc("row_count"), "value_text"]
    return (
        top_n_per_group(
            value_counts, ["source_column"], order_by, per_column, "value_rank"
        )
        .join(union_by_name(row_count_dfs), "source_column")
        .withColumn("row_share", col("row_count") / col("table_rows"))
        .select("source_column", "value_rank", "value_text", "row_count", "row_share")
    )
