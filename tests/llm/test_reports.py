"""Tests for report-specific columns and the pipeline, on a synthetic corpus with injected defects."""

from hashlib import sha256
from zlib import crc32

import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_hexdigest

import corpus_pipeline
from acquaint.cli import main
from acquaint.llm import reports
from acquaint.llm.__main__ import REPORTS_BY_TOPIC
from acquaint.llm.shards import Shards
from acquaint.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import generate_prose
from tests.support import add_file, to_multiset, collect_multiset, list_staged_tables

# This is a fake password, used only for testing.
TEXT = "É Password: hunter22"


def add_documents(data_dir, rows) -> None:
    columns = dict(zip(["doc_id", "text", "source"], zip(*rows)))
    add_file(data_dir, "documents", pa.table(columns))


class TestReports:
    @pytest.fixture(autouse=True)
    def tables(self, data_dir):
        add_documents(data_dir, [(2, TEXT, "web"), (1, None, None)])

    def test_fingerprints_are_sixteen_hex_digits(self, spark, data_dir):
        text_hash = xxh64_hexdigest("É password: hunter22".encode(), 42)
        result_df = reports.near_duplicates(spark, data_dir)
        assert collect_multiset(result_df) == to_multiset(
            (1, "0" * 16, 1), (2, text_hash, 2)
        )

    def test_token_stream_checksums_match_written_ids(self, spark, data_dir):
        tokenizer = Tokenizer.from_file(resolve_tokenizer_path(reports.TOKENIZER_FILE))
        ids = [*tokenizer.encode(TEXT, add_special_tokens=False).ids, 1]
        packed = b"".join(value.to_bytes(4, "little") for value in ids)
        assert collect_multiset(reports.token_stream(spark, data_dir)) == to_multiset(
            (1, 0, 1, crc32(packed[-4:])), (2, 1, len(ids), crc32(packed))
        )

    def test_document_is_assigned_to_shard_containing_its_midpoint(
        self, spark, data_dir
    ):
        assert collect_multiset(reports.equal_shards(spark, data_dir)) == to_multiset(
            (2, 37, crc32(TEXT.encode()), "bytes", 14, 0, None),
            (1, 16, 0, "bytes", 34, 0, None),
        )

    def test_share_of_empty_source_is_redistributed(self, spark, data_dir):
        assert collect_multiset(reports.source_mix(spark, data_dir)) == to_multiset(
            (2, 3, 3, 3.0, 3, "web", 1), (1, 0, 0, 0.0, 0, None, 0)
        )

    def test_secrets_are_listed_by_position(self, spark, data_dir):
        assert collect_multiset(
            reports.secret_findings(spark, data_dir)
        ) == to_multiset(
            (2, 1, 0, 0, sha256(b"assign:2:20").hexdigest(), "assign:2:20"),
            (1, 0, 0, 0, sha256(b"").hexdigest(), ""),
        )

    def test_reports_run_as_cli_commands(self, spark, data_dir, capsys):
        assert main(["secret_findings", data_dir], spark, REPORTS_BY_TOPIC) == 0
        assert "|assign:2:20|" in capsys.readouterr().out

    def test_one_fifth_of_documents_are_held_out_by_id_checksum(self, spark, data_dir):
        add_documents(data_dir, [(doc_id, "word", "web") for doc_id in range(-20, 0)])
        actual = collect_multiset(
            reports.language_model_scores(spark, data_dir), "doc_id", "held_out"
        )
        assert actual == to_multiset(
            *[(n, crc32(b"%d" % n) % 5 == 1) for n in [*range(-20, 0), 1, 2]]
        )


def test_quality_rules_match_sample_labels(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    verdicts_df = reports.quality_verdicts(spark, sample_dir).filter("NOT base_failed")
    outcomes = collect_multiset(
        verdicts_df.join(labels_df, "doc_id"), "quality", "kept"
    )
    assert set(outcomes) == {(1, True), (0, False)}


def test_each_pipeline_stage_removes_its_target_defects(spark, data_dir, output_dir):
    benchmark_text = generate_prose("item", 30)
    clean = [
        (n, generate_prose(n, 100), "large" if n % 4 else "small") for n in range(200)
    ]
    low_quality = [(200, "### " * 50, "large"), (201, None, "large")]
    duplicates = [
        (202, clean[0][1], "large"),
        (203, clean[1][1].replace(" ", "  "), "small"),
    ]
    contaminated = [(204, f"{generate_prose('host', 100)} {benchmark_text}", "small")]
    add_documents(data_dir, clean + low_quality + duplicates + contaminated)
    add_file(
        data_dir, "benchmark", pa.table({"item_id": [1], "text": [benchmark_text]})
    )

    staged_before = list_staged_tables(spark)
    sharded_df = corpus_pipeline.run(spark, data_dir, output_dir=output_dir)
    assert list_staged_tables(spark) == staged_before
    stage_outputs = [
        spark.read.parquet(f"{output_dir}/{name}") for name, _ in corpus_pipeline.STAGES
    ]
    filtered_df, deduplicated_df, decontaminated_df, mixed_df, _ = stage_outputs
    assert collect_multiset(filtered_df) == to_multiset(
        *clean, *duplicates, *contaminated
    )
    assert collect_multiset(deduplicated_df) == to_multiset(*clean, *contaminated)
    assert collect_multiset(decontaminated_df) == to_multiset(*clean)
    assert set(collect_multiset(mixed_df)) < set(clean)
    source_counts = collect_multiset(mixed_df, "source")
    assert (source_counts["large",], source_counts["small",]) == pytest.approx(
        (200 / 3, 400 / 3), abs=1
    )
    assert collect_multiset(sharded_df, "doc_id") == collect_multiset(
        mixed_df, "doc_id"
    )
    assert len(collect_multiset(sharded_df, "shard")) == reports.SHARD_COUNT
    stored_df = Shards.load(spark, f"{output_dir}/shards").read()
    assert collect_multiset(stored_df, *mixed_df.columns) == collect_multiset(mixed_df)


def test_pipeline_handles_edge_case_rows_and_columns(
    spark, data_dir, output_dir, odd_docs
):
    odd_docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_items = {
        "item_id": [1, None],
        "text": [None, generate_prose("lowest", 20)],
    }
    add_file(data_dir, "benchmark", pa.table(benchmark_items))
    sharded_df = corpus_pipeline.run(spark, data_dir, output_dir=output_dir)
    decontaminated_df, mixed_df = (
        spark.read.parquet(f"{output_dir}/{n}") for n in ("decontamination", "mixing")
    )
    assert collect_multiset(decontaminated_df, "doc_id") == to_multiset(
        (6,), (7,), (8,), (None,), (2**63 - 1,)
    )
    assert mixed_df.columns == odd_docs.columns
    assert collect_multiset(sharded_df, "doc_id") == collect_multiset(
        mixed_df, "doc_id"
    )


def test_pipeline_handles_empty_table(spark, data_dir, no_docs):
    no_docs.write.parquet(f"{data_dir}/documents.parquet")
    add_file(data_dir, "benchmark", pa.table({"item_id": [1], "text": ["a test"]}))
    assert corpus_pipeline.run(spark, data_dir).collect() == []
