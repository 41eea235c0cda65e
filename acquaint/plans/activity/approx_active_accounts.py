"""Daily, weekly and monthly active accounts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    when,
)

from acquaint.functions.times import truncate_to_day
from acquaint.operators.calendar import build_date_spine
from acquaint.sources.tables import read_table
from acquaint.sources.workspace import checkpoint_dataframe

PERIOD_DAYS = (1, 7, 30)


def approx_active_accounts(
    spark: SparkSession, data_dir: str, *, sketch_bits: int = 14
) -> DataFrame:
    """Estimate active accounts over trailing 1-, 7- and 30-day windows for each day of the log.

    An account is active on the days its events were received. Days with no events also get a row.

    The log is scanned once to build one HyperLogLog sketch per day, and these are merged for longer
    windows. Each sketch has ``2 ** sketch_bits`` registers; the default standard error is 0.8%.
    """
    daily_sketches_df = checkpoint_dataframe(
        read_table(spark, data_dir, "activity_log")
        .groupBy(truncate_to_day("received_at").alias("day"))
        .agg(hll_sketch_agg("account_id", sketch_bits).alias("sketch"))
    )
    estimates_df = (
        daily_sketches_df.withColumn(
            "age", explode(sequence(lit(0), lit(max(PERIOD_DAYS) - 1)))
        )
        .groupBy(date_add("day", "age").alias("report_day"))
        .agg(*map(_estimate_active_accounts, PERIOD_DAYS))
    )
    date_spine_df = build_date_spine(daily_sketches_df, "day").toDF("report_day")
    return date_spine_df.join(estimates_df, "report_day", "left").fillna(0)


def _estimate_active_accounts(days: int) -> Column:
    merged_sketch = hll_union_agg(when(col("age") < days, col("sketch")))
    return hll_sketch_estimate(merged_sketch).alias(f"active_{days}d")
