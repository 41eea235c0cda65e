"""Reports that run the corpus operators, each taking a Spark session and a data directory.

The directory contains ``documents`` (``doc_id``, ``text``, ``source``), ``benchmark`` (``item_id``,
``text``) and ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``). When an operator writes
files, its report reads them back so that their checksums can be validated against the source.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from acquaint.llm.chat import format_conversations
from acquaint.llm.decontamination import to_completion_items, find_leaks
from acquaint.llm.documents import text_or_empty
from acquaint.llm.licence_scan import find_licences
from acquaint.llm.lm_scoring import score_texts
from acquaint.llm.mixing import assign_cyclic_weights, plan_mix
from acquaint.llm.quality import assess_quality
from acquaint.llm.resharding import document_size, reshard
from acquaint.llm.secret_scan import PATTERN_KINDS, find_secrets
from acquaint.llm.shards import Shards
from acquaint.llm.simhash import find_near_duplicate_groups
from acquaint.llm.token_files import read_token_files, write_token_files
from acquaint.llm.tokenizing import resolve_tokenizer_path
from acquaint.sources.files import HadoopFolder
from acquaint.sources.tables import TABLE_SUFFIX, read_table
from acquaint.sources.workspace import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
# Chat formatting needs a tokenizer that preserves case and whitespace.
CHAT_TOKENIZER_FILE = "byte_bpe_50k.json"
SHARD_COUNT = 40
SOURCE_WEIGHTS = (1, 2, 3)
FOLDS, HELD_OUT_FOLD = 5, 1
# The smallest split size Spark uses when reading files.
MIN_SPLIT_BYTES = 4 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning if the table is too small to give each core a split."""
    docs = read_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    is_small = (
        HadoopFolder(spark, data_dir).size("documents" + TABLE_SUFFIX)
        < parallelism * MIN_SPLIT_BYTES
    )
    return docs.repartition(parallelism) if is_small else docs


def read_test_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_completion_items(read_table(spark, data_dir, "benchmark"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the first document in its group."""
    groups_df = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def token_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents to token files and return each one's offset, token count and checksum."""
    output_dir = output_dir or new_scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(
        docs,
        output_dir,
        resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
        EOS_TOKEN_ID,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id",
        "start",
        expr("octet_length(ids) div 4").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def equal_shards(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Reshard the documents into 40 shards of equal byte size and return each one's shard and slot."""
    return write_equal_shards(read_table(spark, data_dir, "documents"), output_dir)


def write_equal_shards(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Build the ``equal_shards`` report for any DataFrame of documents.

    ``law`` names the quantity being balanced. ``grown_shard`` is null because a document's shard
    after adding shards depends on the other documents rather than on its ID.
    """
    output_dir = output_dir or new_scratch_path(docs.sparkSession, "shards")
    sharded_df = reshard(Shards.of_files(docs), [1] * SHARD_COUNT, output_dir).read()
    return sharded_df.select(
        "doc_id",
        document_size(sharded_df["text"]).alias("size"),
        crc32(text_or_empty(sharded_df)).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that leak a benchmark item, with the matched item and the evidence."""
    return find_leaks(read_documents(spark, data_dir), read_test_items(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document, with source weights cycling through 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    plan_df = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the filters."""
    return assess_quality(read_documents(spark, data_dir))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the kind and position of the secrets in each document, without their values.

    ``spans`` lists every finding as ``kind:start:end``. ``base_sha256`` is the digest of that list
    restricted to known patterns, so it does not depend on the entropy scan settings.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return concat_ws(",", span_strings)

    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, their most restrictive category and the matching sentences."""
    licences_df = find_licences(read_documents(spark, data_dir))
    return licences_df.withColumns(
        {name: concat_ws(",", name) for name in ("licences", "sentence_ids")}
    )


def chat_examples(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each conversation as a single text, with its token IDs and an assistant-turn mask."""
    turns_df = read_table(spark, data_dir, "conversations")
    return format_conversations(
        turns_df, resolve_tokenizer_path(CHAT_TOKENIZER_FILE, tokenizer_dir)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log-probability under a trigram model trained on four of five folds."""
    fold = crc32(col("doc_id").cast("string")) % FOLDS
    return score_texts(read_documents(spark, data_dir), fold == HELD_OUT_FOLD)
