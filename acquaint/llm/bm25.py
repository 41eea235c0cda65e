"""BM25 term weights for benchmark items."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    expr,
    log1p,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
)

from acquaint.llm.batches import Batches, lengths_to_offsets, map_batches, split_words
from acquaint.operators.salting import salted_join
from acquaint.sources.workspace import stage_as_parquet

# Standard BM25 parameters: term frequency saturation (K1) and length normalization (B).
K1 = 1.2
B = 0.75


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened lowercase alphanumeric terms and the term count per text."""
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN\s]+", " ")
    )


def compute_item_weights(items_df: DataFrame, max_segment_terms: int) -> DataFrame:
    """Compute BM25 postings for each distinct item that has at least one term.

    The result includes ``item_id``, ``question``, ``answer`` and ``postings``. The question and
    answer are tokenized into term arrays, and their concatenation is split into equal segments of
    at most ``max_segment_terms`` terms, which serve as the BM25 documents. Each posting holds a
    ``segment``, a ``term`` and its ``weight``, normalized by the segment's self-score so that an
    exact copy scores 1.
    """
    text_cols = [col(name).cast("string") for name in ("question", "answer")]
    id_type = items_df.schema["item_id"].dataType.simpleString()
    schema = f"item_id {id_type}, question array<string>, answer array<string>"
    terms = concat("question", "answer")
    tokenized_df = map_batches(
        items_df.select("item_id", *text_cols), _tokenize_items, schema
    )
    deduplicated_df = tokenized_df.filter(size(terms) > 0).distinct()
    indexed_df = stage_as_parquet(
        deduplicated_df.withColumn("item", monotonically_increasing_id())
    )
    segment = expr(f"at * ceil(size / {max_segment_terms}) div size").alias("segment")
    occurrences_df = indexed_df.select(
        "item", size(terms).alias("size"), posexplode(terms).alias("at", "term")
    )
    segment_window = Window.partitionBy("item", "segment")
    tf_df = stage_as_parquet(
        occurrences_df.repartition("item")
        .groupBy("item", segment, "term")
        .agg(count("*").alias("tf"))
        .withColumn("length", F.sum("tf").over(segment_window))
    )
    num_segments, total_length = tf_df.agg(
        count_distinct("item", "segment"), F.sum("tf")
    ).first()
    mean_length = total_length / num_segments if num_segments else 1.0

    term_freq, doc_freq = col("tf"), col("df")
    idf = log1p((num_segments - doc_freq + 0.5) / (doc_freq + 0.5))
    weight = (
        idf
        * term_freq
        * (K1 + 1)
        / (term_freq + K1 * (1 - B + B * col("length") / mean_length))
    )
    postings_df = (
        salted_join(tf_df, tf_df.groupBy("term").agg(count("*").alias("df")), ["term"])
        .repartition("item")
        .withColumn("weight", weight / F.sum(weight).over(segment_window))
        .groupBy("item")
        .agg(
            sort_array(collect_list(struct("segment", "term", "weight"))).alias(
                "postings"
            )
        )
    )
    return indexed_df.join(postings_df, "item")


def _tokenize_items(batches: Batches) -> Batches:
    def to_term_lists(texts: pa.Array) -> pa.Array:
        terms, counts = split_terms(texts)
        return pa.ListArray.from_arrays(lengths_to_offsets(counts), terms)

    for batch in batches:
        term_cols = {
            name: to_term_lists(batch[name]) for name in ("question", "answer")
        }
        yield pa.record_batch({"item_id": batch["item_id"], **term_cols})
