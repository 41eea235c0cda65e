"""Near-duplicate document detection using SimHash fingerprints of word shingles."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, count, min_by, struct
from xxhash import xxh64_intdigest

from acquaint.llm.batches import Batches, map_batches
from acquaint.llm.components import connected_components
from acquaint.llm.documents import select_id_and_text, text_or_empty, exclude_doc_ids
from acquaint.llm.pigeonring import (
    FINGERPRINT_BITS,
    MAX_BUCKET_SIZE,
    find_near_duplicate_edges,
)
from acquaint.operators.salting import salted_join
from acquaint.sources.workspace import stage_as_parquet

SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, its ``fingerprint`` and the ``component_id`` of its group.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and each group is a
    connected component identified by its smallest ``doc_id``. No edge is missed. Text is read once
    and never shuffled, and identical fingerprints are deduplicated before the search.

    Null or empty text has fingerprint 0 and is matched like any other. Text is never truncated.
    Duplicate rows are preserved. ``component_id`` is null only if every ``doc_id`` in the group is
    null. Empty input returns no rows, and other columns are ignored.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    hash_batches = partial(_fingerprint_batches, shingle_words)
    fingerprints_df = stage_as_parquet(
        map_batches(
            select_id_and_text(docs), hash_batches, "doc_id bigint, fingerprint bigint"
        )
    )
    distinct_df = stage_as_parquet(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots_df = connected_components(
        find_near_duplicate_edges(distinct_df, max_distance, max_bucket)
    )
    with_root_df = stage_as_parquet(
        distinct_df.join(roots_df, col("fingerprint") == col("node"), "left").select(
            "fingerprint", "first_id", coalesce("root", "fingerprint").alias("root")
        )
    )
    component_ids_df = with_root_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    labeled_df = salted_join(with_root_df, component_ids_df, ["root"]).select(
        "fingerprint", "component_id"
    )
    return salted_join(fingerprints_df, labeled_df, ["fingerprint"]).select(
        *fingerprints_df.columns, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the smallest ``doc_id`` of each group from ``find_near_duplicate_groups``.

    All columns are preserved. Rows with the same ``doc_id``, including null, are versions of one
    document. It is dropped if any version is a near-duplicate of an earlier document; otherwise
    the row whose text sorts first is kept.
    """
    groups_df = find_near_duplicate_groups(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    duplicate_ids_df = stage_as_parquet(
        groups_df.groupBy("doc_id")
        .agg(bool_and(is_canonical).alias("stays"), count("*").alias("versions"))
        .filter("NOT stays OR versions > 1")
    )
    unique_df = exclude_doc_ids(docs, duplicate_ids_df)
    multi_version_ids_df = duplicate_ids_df.filter("stays").select(
        col("doc_id").alias("id")
    )
    if multi_version_ids_df.isEmpty():
        return unique_df
    versions_df = docs.join(
        multi_version_ids_df,
        col("doc_id").eqNullSafe(multi_version_ids_df["id"]),
        "left_semi",
    )
    deduplicated_df = versions_df.groupBy("doc_id").agg(
        min_by(struct("*"), text_or_empty(docs)).alias("row")
    )
    return unique_df.union(deduplicated_df.select("row.*"))


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the bits set in more than half of the shingle hashes, as a signed 64-bit integer.

    Only ASCII letters are lowercased. Text with fewer than ``shingle_words`` words is one shingle.
    """
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _fingerprint_batches(shingle_words: int, batches: Batches) -> Batches:
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        fingerprints = pa.array(
            [compute_simhash(text, shingle_words) for text in texts], pa.int64()
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": fingerprints})
