import json
import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from acquaint.llm.batches import resize_batches
from acquaint.llm.planes import PlaneFormat, PlaneReader, PlaneWriter, to_planes
from acquaint.llm.token_files import read_token_files, write_token_files
from acquaint.llm.tokenizing import (
    Encoder,
    resolve_tokenizer_path,
    supports_per_word_encoding,
)
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_prose
from tests.support import to_multiset

BY_WORD = "word_bpe_49k.json"
BY_BYTE = "byte_bpe_50k.json"


def write_to_bytes(plane_format: PlaneFormat, *chunks) -> bytes:
    stream = pa.BufferOutputStream()
    writer = PlaneWriter(stream, plane_format)
    for chunk in chunks:
        writer.write(np.array(chunk, np.uint32))
    writer.finish()
    return stream.getvalue().to_pybytes()


def reference_token_ids(name: str, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_to_planes_splits_ids_into_byte_or_bit_planes():
    ids = np.array([0x0101, 0x0202, 0x0303], "<u2")
    assert to_planes(ids) == [b"\x01\x02\x03"] * 2
    assert to_planes(ids, 1) == [b"\x05", b"\x06", *[b"\x00"] * 6] * 2


@settings(deadline=None)
@given(st.data(), st.integers(1, 20), st.sampled_from([2, 4]), st.sampled_from([1, 8]))
def test_any_id_range_round_trips(data, block_ids, id_bytes, plane_bits):
    chunks = data.draw(st.lists(st.lists(st.integers(0, 256**id_bytes - 1))))
    ids = [value for chunk in chunks for value in chunk]
    plane_format = PlaneFormat(block_ids, id_bytes, plane_bits)
    reader = PlaneReader(pa.BufferReader(write_to_bytes(plane_format, *chunks)))
    start, end = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert reader.read(start, end - start).tolist() == ids[start:end]
    assert reader.read(0, reader.count).tolist() == ids


def test_corruption_is_detected_and_other_blocks_remain_readable():
    ids = random.Random(1).choices(range(2**16), k=200)
    # Deliberately corrupt the file by flipping one bit in the first block.
    file_bytes = bytearray(write_to_bytes(PlaneFormat(block_ids=100), ids))
    file_bytes[50] ^= 1
    reader = PlaneReader(pa.BufferReader(file_bytes))
    assert reader.read(100, 100).tolist() == ids[100:]
    with pytest.raises(ValueError, match="block 0 is damaged"):
        reader.read(99, 1)
    with pytest.raises(ValueError, match="no complete file"):
        PlaneReader(pa.BufferReader(file_bytes[:-1]))


@pytest.mark.parametrize(("name", "by_word"), [(BY_WORD, True), (BY_BYTE, False)])
def test_encoder_matches_reference_tokenizer_across_cache_evictions(name, by_word):
    rng = random.Random(1)
    fragments = [*"  \n\t\x0b\x0c\r\x1c\x85\xa0\u2003aJΣİ1.'\u0301\u030c\u1100\u1161😀"]
    fragments += ["'s", "'ll", "<|endoftext|>", "<|", "word"]
    texts = ["".join(rng.choices(fragments, k=i % 12)) for i in range(3000)]
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    assert supports_per_word_encoding(tokenizer_json) == by_word
    encoder = Encoder(tokenizer_json, max_words=300)
    actual = []
    for start in range(0, len(texts), 100):
        ids, counts = encoder.encode(pa.array(texts[start : start + 100]))
        actual += [
            token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])
        ]
    assert actual == reference_token_ids(name, texts)


def test_resize_batches_respects_byte_limit_and_preserves_rows():
    texts = ["x" * size for size in [10] * 500 + [5000] + [10] * 500]
    batches = list(resize_batches(pa.table({"text": texts}).to_batches(300), 1000))
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert all(batch.nbytes <= 1000 or batch.num_rows == 1 for batch in batches)


@pytest.mark.parametrize(
    ("name", "end_id", "plane_bits"), [(BY_WORD, 1, 8), (BY_BYTE, 2**31, 1)]
)
def test_token_files_contain_all_rows_in_order(
    spark, many_partitions, tmp_path, name, end_id, plane_bits
):
    rows = make_edge_case_rows() + [(100 - i, generate_prose(i, i)) for i in range(40)]
    token_dir = tmp_path / "token ids"
    options = {"block_ids": 1000, "plane_bits": plane_bits}
    write_token_files(
        make_documents_df(spark, rows),
        str(token_dir),
        resolve_tokenizer_path(name),
        end_id,
        **options
    )
    (token_dir / "ids" / "00000000-lost-attempt.planes").write_bytes(b"unfinished")

    actual = read_token_files(spark, str(token_dir)).orderBy("start").collect()
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in actual]
    expected = reference_token_ids(name, [row[1] for row in rows])
    assert to_multiset(
        *[(row.doc_id, *token_ids) for row, token_ids in zip(actual, ids)]
    ) == to_multiset(
        *[(row[0], *token_ids, end_id) for row, token_ids in zip(rows, expected)]
    )
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(r[0] for r in rows if r[0] is not None),
    ]
    assert [row.start for row in actual] == list(
        accumulate(map(len, ids[:-1]), initial=0)
    )

    files = json.loads((token_dir / "tokens.json").read_text())["files"]
    readers = [
        PlaneReader(pa.BufferReader((token_dir / f["name"]).read_bytes()))
        for f in files
    ]
    assert len(readers) > 1
    stream = np.concatenate([reader.read(0, reader.count) for reader in readers])
    assert stream.tolist() == [value for token_ids in ids for value in token_ids]


def test_empty_table_writes_empty_stream_and_overwrite_is_rejected(
    spark, no_docs, output_dir
):
    write_token_files(no_docs, output_dir, resolve_tokenizer_path(BY_WORD), 1)
    assert read_token_files(spark, output_dir).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(no_docs, output_dir, resolve_tokenizer_path(BY_WORD), 1)
