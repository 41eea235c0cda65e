"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a SparkSession, the previous stage's output and the input data directory. Its
result is materialized as Parquet and read back, so losing an executor recomputes at most part of
one stage, and the rows each stage removed can be inspected afterwards.

Every stage processes the full text of each document and returns no rows for empty input. All but
the last preserve their input columns, regardless of column names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from acquaint.llm.decontamination import drop_leaks
from acquaint.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from acquaint.llm.quality import drop_low_quality
from acquaint.llm.reports import (
    SOURCE_WEIGHTS,
    write_equal_shards,
    read_documents,
    read_test_items,
)
from acquaint.llm.simhash import drop_near_duplicates
from acquaint.session import build_session
from acquaint.sources.workspace import new_scratch_path, tidy_step


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass all quality rules. Null and empty texts are dropped; duplicates are kept."""
    return drop_low_quality(docs)


def keep_originals(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest ``doc_id`` per near-duplicate group.

    Null and empty texts count as duplicates of each other, as do identical rows. Ties between
    equal or null IDs are broken by keeping the text that sorts first.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a test item from the benchmark in ``sf_dir``.

    Null and empty texts are kept. Rows sharing an ID, including null, are kept or dropped together.
    """
    return drop_leaks(docs, read_test_items(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the source weights. Upsampled copies keep their ``doc_id``.

    A null text counts as zero words, and a null source sorts last. Duplicate rows are sampled the
    same number of times.
    """
    return apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)))


def write_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write documents to shards of equal byte size and return each document's shard and slot.

    Every row gets a unique slot, including duplicate rows and rows with nulls.
    """
    return write_equal_shards(docs, output_dir)


STAGES = [
    ("quality_rules", keep_prose),
    ("near_dedup", keep_originals),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("sharding", write_shards),
]


def run(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage writes to a new directory named after it under ``output_dir``, which defaults to a
    path in Spark's checkpoint directory. The ``shards/shards.json`` manifest lists each shard's
    files; files that needed no rewrite remain in ``mixing``. A stage's intermediate tables are
    deleted once its output is written.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_kwargs = (
            {"output_dir": f"{output_dir}/shards"} if stage is write_shards else {}
        )
        with tidy_step(spark):
            result_df = stage(spark, docs, sf_dir, **stage_kwargs)
            result_df.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{output_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder that all executors reach")
    args = parser.parse_args()
    assignments_df = run(build_session(), args.data_dir, output_dir=args.output_dir)
    print(
        f"{assignments_df.count()} documents are in the files of {args.output_dir}/shards/shards.json"
    )


if __name__ == "__main__":
    main()
