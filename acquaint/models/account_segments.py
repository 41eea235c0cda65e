"""Account segmentation using k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    lit,
    log1p,
    stddev_pop,
    unix_date,
    zeroifnull,
)

from acquaint.functions.times import truncate_to_day
from acquaint.sources.feeds import deduplicate_events, read_paid_payments
from acquaint.sources.tables import read_table
from acquaint.sources.workspace import checkpoint_dataframe

FEATURE_COLUMNS = ("event_count", "active_days", "idle_days", "paid_count")


def account_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster the accounts in the event log into segments with similar activity and purchases.

    The features are event count, active days, idle days at the end of the log and paid payment
    count, each log-transformed and standardised. Segments are k-means clusters, numbered from 0 in
    ascending order of event count.
    """
    if segments < 2:
        raise ValueError("segments is at least 2")
    accounts_df = _build_account_features(spark, data_dir)
    if accounts_df.isEmpty():
        return accounts_df.withColumn("segment_id", lit(0))
    features = _standardize_features(accounts_df)
    # Collapse accounts with identical features into one weighted point: same fit, far fewer rows.
    points_df = (
        accounts_df.groupBy(*FEATURE_COLUMNS)
        .count()
        .withColumn("position", array(*features))
    )
    centroids = _fit_centroids(checkpoint_dataframe(points_df), segments, seed)
    return accounts_df.withColumn(
        "segment_id", _nearest_centroid(features, sorted(centroids))
    )


def _build_account_features(spark: SparkSession, data_dir: str) -> DataFrame:
    events_df = read_table(spark, data_dir, "activity_log")
    activity_df = (
        deduplicate_events(
            events_df, "account_id", truncate_to_day("received_at").alias("day")
        )
        .groupBy("account_id")
        .agg(
            count("*").alias("event_count"),
            count_distinct("day").cast("int").alias("active_days"),
            F.max(unix_date("day")).alias("last_day"),
        )
    )
    purchases_df = read_paid_payments(spark, data_dir).groupBy("account_id").count()
    # Keep the null account_id row for now, since signed-out events may be the latest in the log.
    accounts_df = checkpoint_dataframe(
        activity_df.join(purchases_df, "account_id", "left")
    )
    (last_log_day,) = accounts_df.agg(F.max("last_day")).first()
    return accounts_df.filter("account_id IS NOT NULL").select(
        "account_id",
        "event_count",
        "active_days",
        (lit(last_log_day).cast("int") - col("last_day")).alias("idle_days"),
        zeroifnull("count").alias("paid_count"),
    )


def _standardize_features(accounts_df: DataFrame) -> list[Column]:
    """Log-transform each feature and scale it to mean 0 and variance 1, or 0 if it is constant."""
    log_features = [log1p(name) for name in FEATURE_COLUMNS]
    moments = accounts_df.agg(
        *[array(avg(feature), stddev_pop(feature)) for feature in log_features]
    ).first()
    return [
        (feature - mean) / stddev if stddev > 1e-12 else lit(0.0)
        for feature, (mean, stddev) in zip(log_features, moments, strict=True)
    ]


def _fit_centroids(points_df: DataFrame, segments: int, seed: int) -> list[list[float]]:
    first_points = points_df.take(segments + 1)
    if len(first_points) <= segments:
        return [point.position for point in first_points]
    training_df = points_df.withColumn("features", array_to_vector("position"))
    model = KMeans(k=segments, seed=seed, weightCol="count", tol=0.02).fit(training_df)
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _nearest_centroid(features: list[Column], centroids: list[list[float]]) -> Column:
    distances = array(
        *[
            sum((x - c) ** 2 for x, c in zip(features, centroid, strict=True))
            for centroid in centroids
        ]
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")
