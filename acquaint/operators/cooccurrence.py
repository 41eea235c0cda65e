"""Exact co-occurrence counts: the number of baskets that contain each pair of items.

This is the sparse product of the basket-item matrix with its transpose. Three optimizations avoid
quadratic cost on very large baskets without changing any count:

* Items below the minimum support are pruned first.
* The largest ("giant") baskets are counted with a per-item bitmask, so they are only needed to
  generate candidate pairs that occur in no ordinary basket. The smallest giant basket containing
  such a pair can generate it, so each keeps only the items that also occur in enough larger ones.
* The remainder is multiplied in tiles of bounded size, which are distributed across all tasks and
  partially aggregated before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from acquaint.operators.salting import find_hot_keys, salted_join
from acquaint.sources.workspace import stage_as_parquet

ITEMS_PER_TILE = 256
# The number of bits available in a positive bigint.
MAX_GIANT_BASKETS = 63


def count_cooccurrences(
    basket_items_df: DataFrame, min_support: int, items_per_tile: int = ITEMS_PER_TILE
) -> DataFrame:
    """Count the item pairs that occur together in at least ``min_support`` baskets.

    Returns ``item_a < item_b``, their co-occurrence count ``shared``, and the per-item basket
    counts ``baskets_a`` and ``baskets_b``. The input ``(basket, item)`` rows must be distinct and
    non-null, and are scanned several times.
    """
    if min_support < 1:
        raise ValueError("min_shared is at least 1")
    flagged_df = basket_items_df.withColumn(
        "bit", _giant_basket_bit(basket_items_df, items_per_tile)
    )
    frequent_items_df = (
        flagged_df.groupBy("item")
        .agg(count("*").alias("baskets"), bit_or("bit").alias("giants"))
        .filter(col("baskets") >= min_support)
    )
    larger_giant_count = expr("bit_count(giants & (bit - 1))")
    pruned_df = stage_as_parquet(
        salted_join(flagged_df, frequent_items_df, ["item"])
        .withColumn("is_giant", col("bit") != 0)
        .filter(~col("is_giant") | (larger_giant_count >= min_support - 1))
        .select("basket", "is_giant", "item")
    )
    return (
        _count_pairs_in_tiles(pruned_df, items_per_tile)
        .join(frequent_items_df.toDF("item_a", "baskets_a", "giants_a"), "item_a")
        .join(frequent_items_df.toDF("item_b", "baskets_b", "giants_b"), "item_b")
        .withColumn("shared", expr("ordinary_baskets + bit_count(giants_a & giants_b)"))
        .filter(col("shared") >= min_support)
        .select("item_a", "item_b", "shared", "baskets_a", "baskets_b")
    )


def _giant_basket_bit(basket_items_df: DataFrame, items_per_tile: int) -> Column:
    """Return a unique bit for each giant basket (lowest for the largest), or 0 for the rest."""
    giant_baskets = find_hot_keys(basket_items_df, ["basket"], items_per_tile).take(
        MAX_GIANT_BASKETS
    )
    bit = when(lit(False), 0)
    for bit_index, row in enumerate(giant_baskets):
        bit = bit.when(col("basket") == row.basket, 1 << bit_index)
    return bit.otherwise(0).cast("bigint")


def _count_pairs_in_tiles(basket_items_df: DataFrame, items_per_tile: int) -> DataFrame:
    """Count item pairs, hashing large baskets into buckets with one tile per pair of buckets."""
    large_baskets_df = broadcast(
        find_hot_keys(basket_items_df, ["basket"], items_per_tile)
    )
    num_buckets = coalesce("_slices", lit(1))
    replicated_df = basket_items_df.join(large_baskets_df, "basket", "left").select(
        *basket_items_df.columns,
        pmod(xxhash64("item"), num_buckets).alias("own"),
        explode(sequence(lit(0), num_buckets - 1)).alias("other"),
    )
    item_bucket = col("own")
    other_bucket = col("other")
    tile_row = least(item_bucket, other_bucket).alias("row")
    tile_column = greatest(item_bucket, other_bucket).alias("column")
    tiles_df = replicated_df.groupBy("basket", "is_giant", tile_row, tile_column).agg(
        collect_list(when(item_bucket <= other_bucket, col("item"))).alias("row_items"),
        collect_list(when(item_bucket >= other_bucket, col("item"))).alias(
            "column_items"
        ),
    )
    return (
        tiles_df.withColumn("x", explode("row_items"))
        .withColumn("y", explode("column_items"))
        .filter((col("row") < col("column")) | (col("x") < col("y")))
        .groupBy(least("x", "y").alias("item_a"), greatest("x", "y").alias("item_b"))
        .agg(count_if(~col("is_giant")).alias("ordinary_baskets"))
    )
