"""Mix data sources to target weights using systematic sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from acquaint.llm.documents import WORD_PATTERN, text_or_empty
from acquaint.operators.ordered import with_running_totals
from acquaint.operators.salting import salted_join
from acquaint.sources.workspace import stage_as_parquet

MAX_EPOCHS = 3.0
# Expected copy counts are summed as fixed-point integers so sums do not depend on partitioning.
UNITS_PER_COPY = 10**12
# The plan has one small row per source. Broadcast up to this many; use a salted join above that.
MAX_BROADCAST_SOURCES = 100_000


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to sample so each source meets its word target.

    ``docs`` must also have a ``source`` column, and ``weights`` must have ``source`` and ``weight``.
    The word budget is ``share`` times the total word count, split across sources by weight. Each
    target is capped at ``max_epochs`` times the source's word count, and the excess is redistributed
    to the other sources.

    A document's expected copy count is its source's target divided by the source size. These counts
    are accumulated within each source from a single random offset, and a document is sampled once
    for each integer the running total crosses, which rounds its expected count up or down. Sorting
    by size keeps each source's deviation from its target within the size of its longest document.
    The sample is deterministic for a given ``seed``, regardless of row order or partitioning.

    The result has ``doc_id``, ``source``, ``size`` (in words), ``source_size``, ``target`` and
    ``copies``. A null text has size 0, and a null source is treated like any other. Sources with no
    positive weight or no words are never sampled. Rows with the same ``doc_id`` and ``source``,
    including nulls, are merged into one document and their sizes summed. Empty input produces an
    empty result, and other columns are ignored.
    """
    if share < 0 or max_epochs < 0:
        raise ValueError("share and max_epochs cannot be negative")
    word_count = regexp_count(text_or_empty(docs), lit(WORD_PATTERN))
    sizes_df = stage_as_parquet(
        docs.groupBy("doc_id", "source").agg(F.sum(word_count).alias("size"))
    )
    sources_df = stage_as_parquet(
        _plan_source_targets(sizes_df, weights, share, max_epochs)
    )
    # Wrap the join key in a struct so that null sources match.
    keyed_df = sizes_df.select("doc_id", "size", struct("source").alias("key"))
    expected_df = _join_sources(
        keyed_df, sources_df.select("key", "number", "expected"), "key"
    ).drop("key")
    sort_keys = ["number", "size", xxhash64("doc_id", lit(seed)), "doc_id"]
    cumulative_df = with_running_totals(expected_df, sort_keys, "expected").select(
        *expected_df.columns, "running_total"
    )
    offset = pmod(xxhash64("key", lit(seed)), lit(UNITS_PER_COPY))
    n_copies = expr(
        f"reach div {UNITS_PER_COPY} - (reach - expected) div {UNITS_PER_COPY}"
    )
    return (
        _join_sources(cumulative_df, sources_df.drop("expected"), "number")
        .withColumn("reach", col("running_total") - col("expected_before") + offset)
        .select(
            "doc_id",
            "key.source",
            "size",
            "source_size",
            "target",
            n_copies.alias("copies"),
        )
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by its ``copies`` in ``plan``, preserving all columns."""
    sampled_df = plan.filter("copies > 0").select("doc_id", "source", "copies")
    join_conditions = [
        col(f"row.{name}").eqNullSafe(col(name)) for name in ("doc_id", "source")
    ]
    joined_df = docs.select(struct("*").alias("row")).join(sampled_df, join_conditions)
    return joined_df.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to sources in code point order, nulls last."""
    sources_df = docs.select("source").distinct().withColumn("one", lit(1))
    cycle_index = (col("position") - 1) % len(cycle)
    weight = lit([float(value) for value in cycle])[cycle_index.cast("int")]
    numbered_df = with_running_totals(sources_df, [asc_nulls_last("source")], "one")
    return numbered_df.select("source", weight.alias("weight"))


def _plan_source_targets(
    sizes_df: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's word target and expected copies per document.

    ``expected_before`` is the total expected copies of all preceding sources.
    """
    key = struct("source").alias("key")
    weight = col("weight")
    totals_df = sizes_df.groupBy(key).agg(
        F.sum("size").alias("source_size"), count("*").alias("docs")
    )
    positive_weights_df = (
        weights.filter(weight > 0)
        .groupBy(key)
        .agg(F.sum(weight).cast("double").alias("weight"))
    )
    cap = when(weight > 0, col("source_size") * float(max_epochs)).otherwise(0.0)
    sources_df = stage_as_parquet(
        totals_df.join(positive_weights_df, "key", "left")
        .fillna(0.0)
        .withColumn("cap", cap)
    )
    sampling_rate = zeroifnull(try_divide("target", "source_size"))
    targets_df = (
        sources_df.withColumn(
            "target", least("cap", weight * _solve_words_per_weight(sources_df, share))
        )
        .withColumn("expected", (sampling_rate * UNITS_PER_COPY).cast("decimal(20,0)"))
        .withColumn("all_expected", col("expected") * col("docs"))
    )
    return with_running_totals(targets_df, ["key"], "all_expected").selectExpr(
        "key",
        "position AS number",
        "source_size",
        "target",
        "expected",
        "running_total - all_expected AS expected_before",
    )


def _solve_words_per_weight(sources_df: DataFrame, share: float) -> float:
    """Solve for the words allocated per unit of weight using water-filling.

    The budget left by capped sources is redistributed until no further source reaches its cap.
    """
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = col("cap") <= col("weight") * words_per_weight
        n_capped, remaining_budget, uncapped_weight = sources_df.agg(
            count_if(is_capped),
            F.sum("source_size") * float(share)
            - F.sum(when(is_capped, col("cap")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = max(words_per_weight, remaining_budget / uncapped_weight)
        prev_n_capped = n_capped


def _join_sources(df: DataFrame, sources_df: DataFrame, key: str) -> DataFrame:
    if sources_df.count() <= MAX_BROADCAST_SOURCES:
        return df.join(broadcast(sources_df), key)
    return salted_join(df, sources_df, [key])
