"""Hamming-distance similarity join on 64-bit fingerprints, using the pigeonring principle.

Split the bits into m segments arranged in a ring. If two fingerprints differ in at most d bits,
some segment starts a *viable chain*: for every length l, the l consecutive segments from there
differ in at most l * d / m bits (Qin and Xiao, 2018). With m = d + 1 the first segment must match
exactly, so it serves as the shuffle key. Within a bucket, the chain is checked segment by segment,
and only pairs that stay within every threshold get the full Hamming distance check.

Oversized buckets are split rather than compared directly or truncated. Their members already match
on the bucket's bits, so the remaining bits form a new ring, giving buckets with longer keys.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, inline, lit, size

from acquaint.llm.batches import Batches, lengths_to_offsets, map_batches
from acquaint.llm.components import EDGE_SCHEMA, compute_star_edges
from acquaint.operators.frames import union_by_name
from acquaint.sources.workspace import stage_as_parquet

FINGERPRINT_BITS = 64
MAX_BUCKET_SIZE = 1024
# ``agreed`` is the mask of the bits shared by a bucket's members, and ``key`` holds their values.
# ``chain`` holds the masks of the segments that follow the bucket's own segment on the ring.
BUCKET_KEY_COLUMNS = ["agreed", "chain", "key"]
BUCKET_BATCH_BYTES = 1 << 20


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return ``(node, root)`` edges with the same connectivity as all pairs within ``max_distance`` bits.

    The ``fingerprint`` column must hold distinct values. Each bucket yields fewer edges than it has
    members. ``max_bucket`` limits the work per bucket and does not affect the connected components.
    """
    if not 0 <= max_distance < max_bucket.bit_length():
        raise ValueError("max_distance must be from 0 to log2(max_bucket)")
    members_df = fingerprints.select(
        "fingerprint", lit(0).cast("bigint").alias("agreed")
    )
    masks, bucket_dfs = [0], []
    while masks:
        members_df = _assign_buckets(members_df, masks, max_distance + 1)
        oversized_df = stage_as_parquet(
            members_df.groupBy(BUCKET_KEY_COLUMNS)
            .count()
            .filter(col("count") > max_bucket)
        )
        # Safe to collect: the masks depend only on max_distance and the depth, so there are few.
        masks = [mask for (mask,) in oversized_df.select("agreed").distinct().collect()]
        within_limit_df = members_df
        if masks:
            within_limit_df = members_df.join(
                oversized_df, BUCKET_KEY_COLUMNS, "left_anti"
            )
            members_df = members_df.join(oversized_df, BUCKET_KEY_COLUMNS, "left_semi")
            members_df = stage_as_parquet(
                members_df.select("fingerprint", "agreed").distinct()
            )
        bucket_dfs.append(
            within_limit_df.groupBy(BUCKET_KEY_COLUMNS).agg(
                collect_list("fingerprint").alias("members")
            )
        )
    candidates_df = (
        union_by_name(bucket_dfs).filter(size("members") > 1).select("chain", "members")
    )
    # A retried task may choose different edges for the same components. Materialize the result so
    # that downstream steps never see a mix of edges from different attempts.
    return stage_as_parquet(
        map_batches(
            candidates_df,
            partial(_build_bucket_edges, max_distance),
            EDGE_SCHEMA,
            BUCKET_BATCH_BYTES,
        )
    )


def build_segment_masks(shared_mask: int, num_segments: int) -> list[int]:
    """Return masks that split the bits outside ``shared_mask`` into segments of nearly equal width."""
    free_bits = np.array(
        [bit for bit in range(FINGERPRINT_BITS) if not shared_mask >> bit & 1], np.int64
    )
    return [
        int(np.bitwise_or.reduce(1 << bits))
        for bits in np.array_split(free_bits, num_segments)
    ]


def filter_viable_pairs(
    differences: np.ndarray, chains: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the indices of pairs within every chain threshold, assuming an equal first segment."""
    pair_indices = np.arange(len(differences))
    distances = 0
    for length, masks in enumerate(chains.T, start=2):
        distances = distances + _popcount(
            differences[pair_indices] & masks[pair_indices]
        )
        is_viable = distances <= length * max_distance // (max_distance + 1)
        pair_indices = pair_indices[is_viable]
        distances = distances[is_viable]
    return pair_indices


def _assign_buckets(
    members_df: DataFrame, masks: list[int], num_segments: int
) -> DataFrame:
    """Assign each fingerprint to one bucket per segment of its ring."""

    def build_structs_sql(shared_mask: int) -> str:
        doubled_ring = [
            f"{mask}L" for mask in build_segment_masks(shared_mask, num_segments)
        ] * 2
        # Omit the last segment: a chain over the whole ring would repeat the full Hamming check.
        chains = [
            ", ".join(doubled_ring[i + 1 : i + num_segments - 1])
            for i in range(num_segments)
        ]
        return ", ".join(
            f"struct({shared_mask}L | {segment_mask} AS agreed, array({chain})::array<bigint> AS chain)"
            for segment_mask, chain in zip(doubled_ring, chains)
        )

    map_entries_sql = ", ".join(
        f"{mask}L, array({build_structs_sql(mask)})" for mask in masks
    )
    bucketed_df = members_df.select(
        "fingerprint", inline(expr(f"map({map_entries_sql})[agreed]"))
    )
    return bucketed_df.withColumn("key", col("fingerprint").bitwiseAND(col("agreed")))


def _build_bucket_edges(max_distance: int, batches: Batches) -> Batches:
    for buckets in batches:
        yield compute_star_edges(*_find_close_pairs(buckets, max_distance))


def _find_close_pairs(buckets: pa.RecordBatch, max_distance: int) -> np.ndarray:
    """Compare each member with those 1, 2, ... positions after it, vectorized across all buckets."""
    members = buckets["members"].flatten().to_numpy()
    sizes = buckets["members"].value_lengths().to_numpy()
    chains = (
        buckets["chain"]
        .flatten()
        .to_numpy()
        .reshape(len(sizes), -1)
        .repeat(sizes, axis=0)
    )
    left = np.arange(len(members))
    num_following = lengths_to_offsets(sizes)[1:].repeat(sizes) - left - 1
    pairs = []
    for step in range(1, sizes.max()):
        left = left[num_following[left] >= step]
        differences = members[left] ^ members[left + step]
        candidates = filter_viable_pairs(differences, chains[left], max_distance)
        matches = left[candidates[_popcount(differences[candidates]) <= max_distance]]
        pairs.append(members[np.stack([matches, matches + step])])
    return np.hstack(pairs)


def _popcount(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))
