"""Write a corpus as a single stream of token ids, in files that a trainer reads directly::

    tokens.json      manifest: the files in stream order, each with its token count
    ids/*.planes     the token ids, in the format described in ``acquaint.llm.planes``
    documents/       Parquet index: each document's file, offset in that file and token count

Each task attempt writes a uniquely named file, and the manifest lists only files from attempts that
Spark committed. A lost executor may therefore leave an orphaned file, but never a corrupt stream.
"""

import json
import uuid
from functools import partial
from itertools import accumulate, chain, groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from acquaint.llm.batches import Batches, lengths_to_offsets, map_batches
from acquaint.llm.documents import select_id_and_text
from acquaint.llm.lookups import create_lookup_table
from acquaint.llm.planes import IDS_PER_BLOCK, PlaneFormat, PlaneReader, PlaneWriter
from acquaint.llm.tokenizing import load_tokenizer, shared_encoder
from acquaint.sources.files import HadoopFolder, resolve_executor_filesystem

MANIFEST_FILE = "tokens.json"
DOCUMENT_INDEX_SCHEMA = "doc_id bigint, file string, offset bigint, n_tokens bigint"
IDS_PER_READ = 1 << 20


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    *,
    block_ids: int = IDS_PER_BLOCK,
    plane_bits: int = 8,
) -> None:
    """Write each document's token ids followed by ``end_id``, in ``doc_id`` order.

    ``plane_bits`` is 8 for byte planes and 1 for bit planes. Documents are range-partitioned in a
    single shuffle, and each partition becomes a file. ``output_dir`` must be empty and accessible
    to executors through PyArrow.

    Null or empty text produces only ``end_id``, and text is never truncated. Duplicate rows are
    preserved; rows with the same ``doc_id`` are ordered by a hash of their text, and null ids sort
    first. Empty input produces no token files. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = HadoopFolder(spark, output_dir)
    if folder.entries():
        raise FileExistsError(f"{output_dir} is not empty")
    if not 0 <= end_id < 2**32:
        raise ValueError("end_id must be an unsigned 32-bit number")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    max_token_id = max(end_id, *load_tokenizer(definition).get_vocab().values())
    layout = PlaneFormat(block_ids, 2 if max_token_id < 2**16 else 4, plane_bits)

    sort_keys = ["doc_id", xxhash64("text")]
    sorted_df = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    broadcast_definition = spark.sparkContext.broadcast(definition)
    write_partition = partial(
        _write_file, folder.uri(), broadcast_definition, end_id, layout
    )
    map_batches(sorted_df, write_partition, DOCUMENT_INDEX_SCHEMA).write.parquet(
        f"{output_dir}/documents"
    )

    token_counts = (
        _read_document_index(spark, output_dir)
        .groupBy("file")
        .sum("n_tokens")
        .collect()
    )
    files = [{"name": name, "ids": n_tokens} for name, n_tokens in sorted(token_counts)]
    manifest = {
        "tokenizer": Path(tokenizer_path).name,
        "end_id": end_id,
        "files": files,
    }
    folder.publish_text(MANIFEST_FILE, json.dumps(manifest, indent=1))


def read_token_files(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each document's ``doc_id``, its ``start`` offset in the full stream, and its ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers, including the end id.
    Every block's checksum is verified.
    """
    folder = HadoopFolder(spark, output_dir)
    files = json.loads(folder.read_text(MANIFEST_FILE))["files"]
    file_offsets = accumulate((file["ids"] for file in files), initial=0)
    offsets_df = create_lookup_table(
        spark, zip((f["name"] for f in files), file_offsets), "file string, first long"
    )
    index_df = _read_document_index(spark, output_dir).join(offsets_df, "file")
    sorted_df = index_df.sortWithinPartitions("file", "offset")
    with_start_df = sorted_df.withColumn("start", col("first") + col("offset"))
    read_partition = partial(_read_documents, folder.uri())
    return map_batches(
        with_start_df, read_partition, "doc_id bigint, start bigint, ids binary"
    )


def _read_document_index(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENT_INDEX_SCHEMA).parquet(f"{output_dir}/documents")


def _write_file(
    uri: str, definition: Broadcast, end_id: int, layout: PlaneFormat, batches: Batches
) -> Batches:
    if (first_batch := next(batches, None)) is None:
        return
    encoder = shared_encoder(definition.value)
    file_system, root = resolve_executor_filesystem(uri)
    file_name = f"ids/{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.planes"
    file_system.create_dir(f"{root}/ids")
    with file_system.open_output_stream(f"{root}/{file_name}") as stream:
        writer = PlaneWriter(stream, layout)
        for batch in chain([first_batch], batches):
            ids, counts = encoder.encode(batch["text"])
            offsets = writer.count + lengths_to_offsets(counts + 1)[:-1]
            writer.write(np.insert(ids, np.cumsum(counts), end_id))
            location = {"file": pa.repeat(file_name, len(counts)), "offset": offsets}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **location, "n_tokens": counts + 1}
            )
        writer.finish()


def _read_documents(uri: str, batches: Batches) -> Batches:
    file_system, root = resolve_executor_filesystem(uri)
    runs = (run for batch in batches for run in _split_index_into_runs(batch))
    for file_name, file_runs in groupby(runs, lambda run: run["file"][0].as_py()):
        with file_system.open_input_file(f"{root}/{file_name}") as file:
            reader = PlaneReader(file)
            for run in file_runs:
                spans = zip(run["offset"].to_pylist(), run["n_tokens"].to_pylist())
                ids = [reader.read(*span).astype("<u4").tobytes() for span in spans]
                yield run.select(["doc_id", "start"]).append_column(
                    "ids", pa.array(ids)
                )


def _split_index_into_runs(index: pa.RecordBatch) -> Batches:
    """Split document index rows at file boundaries and about every ``IDS_PER_READ`` tokens."""
    file_ids = index["file"].dictionary_encode().indices.to_numpy()
    chunk_ids = np.cumsum(index["n_tokens"].to_numpy()) // IDS_PER_READ
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(file_ids) | np.diff(chunk_ids)) + 1),
        index.num_rows,
    ]
    return (index[start:end] for start, end in pairwise(boundaries))
