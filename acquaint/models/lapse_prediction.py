"""Predict which accounts are about to become inactive."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    datediff,
    exp,
    expr,
    lit,
    log1p,
    when,
)

from acquaint.functions.times import truncate_to_day, timestamp_literal
from acquaint.sources.tables import read_table
from acquaint.sources.workspace import checkpoint_dataframe

PERIOD_DAYS = 28
# Account features as of a cutoff date. Each is a count of days, from 0 to PERIOD_DAYS.
FEATURE_COLUMNS = (
    "idle_days",
    "active_days",
    "active_days_last_week",
    "active_days_period_before",
)
REG_PARAM = 0.01


def lapse_prediction(
    spark: SparkSession, data_dir: str, *, cutoff: str | date = "2024-06-01"
) -> DataFrame:
    """Predict each recently active account's probability of being inactive for the next 28 days.

    Scores accounts with an event received in the 28 days before ``cutoff``. A logistic regression
    is trained on features from 28 days earlier, whose labels are known by the cutoff. Events
    received at or after ``cutoff`` are ignored. With no training data, every account scores 0.5.
    """
    events_df = read_table(spark, data_dir, "activity_log")
    bitmaps_df = checkpoint_dataframe(
        _build_activity_bitmaps(events_df, date.fromisoformat(str(cutoff)))
    )
    training_df = bitmaps_df.filter("period_1 != 0").select(
        *_build_features("period_1", "period_2"),
        (col("period_0") == 0).cast("double").alias("label"),
    )
    return (
        bitmaps_df.filter("period_0 != 0")
        .select("account_id", *_build_features("period_0", "period_1"))
        .select(
            "account_id",
            "active_days",
            "idle_days",
            _fit_model(training_df).alias("lapse_probability"),
        )
    )


def _build_activity_bitmaps(events_df: DataFrame, cutoff: date) -> DataFrame:
    """Encode each account's active days in the last three periods as bitmaps, one bit per day.

    ``period_0`` is the latest period, and bit 0 is a period's last day. Bitwise OR is idempotent,
    so a single aggregation handles both duplicate events and high-volume accounts.
    """
    periods = range(3)
    start_date = cutoff - timedelta(days=len(periods) * PERIOD_DAYS)
    received_at = col("received_at")
    day_bit = expr(f"shiftleft(1, age % {PERIOD_DAYS})")
    period = expr(f"age div {PERIOD_DAYS}")
    bitmaps = [
        bit_or(when(period == n, day_bit).otherwise(0)).alias(f"period_{n}")
        for n in periods
    ]
    return (
        events_df.filter("account_id IS NOT NULL")
        .filter(
            (received_at >= timestamp_literal(start_date))
            & (received_at < timestamp_literal(cutoff))
        )
        .withColumn(
            "age",
            datediff(
                timestamp_literal(cutoff).cast("date"), truncate_to_day("received_at")
            )
            - 1,
        )
        .groupBy("account_id")
        .agg(*bitmaps)
    )


def _build_features(period_col: str, previous_period_col: str) -> list[Column]:
    bitmap = col(period_col)
    counts = [
        # Days since the last event: count the bits up to and including the lowest set bit.
        bit_count(bitmap.bitwiseXOR(bitmap - 1)),
        bit_count(bitmap),
        bit_count(bitmap.bitwiseAND(0b1111111)),
        bit_count(previous_period_col),
    ]
    return [
        count.alias(name) for name, count in zip(FEATURE_COLUMNS, counts, strict=True)
    ]


def _fit_model(training_df: DataFrame) -> Column:
    """Fit the model and return its prediction as an expression over the feature columns.

    Accounts with identical features and label are collapsed into one weighted example. This gives
    the same fit on fewer than 400,000 rows regardless of the number of accounts. Sorting the
    examples makes the fit deterministic.
    """
    features = {f"log_{name}": log1p(name) for name in FEATURE_COLUMNS}
    features["idle_share"] = col("idle_days") / PERIOD_DAYS
    weighted_df = training_df.groupBy(*training_df.columns).count()
    weighted_df = checkpoint_dataframe(
        weighted_df.repartition(1).sortWithinPartitions(*training_df.columns)
    )
    label_counts = dict(weighted_df.groupBy("label").sum("count").collect())
    if len(label_counts) < 2:
        # With fewer than two classes, fall back to the Laplace-smoothed lapse rate.
        return lit((label_counts.get(1.0, 0) + 1) / (sum(label_counts.values()) + 2))

    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    regression = LogisticRegression(weightCol="count", regParam=REG_PARAM, tol=1e-4)
    model = regression.fit(assembler.transform(weighted_df.withColumns(features)))
    terms = zip(model.coefficients.toArray().tolist(), features.values(), strict=True)
    log_odds = sum(
        (weight * feature for weight, feature in terms), lit(model.intercept)
    )
    return 1 / (1 + exp(-log_odds))
