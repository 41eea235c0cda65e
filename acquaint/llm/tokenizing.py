"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import os
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from acquaint.llm.batches import lengths_to_offsets, split_words

TOKEN_IDS_TYPE = pa.list_(pa.uint32())
# Each cached word takes about 40 bytes.
MAX_CACHED_WORDS = 2_000_000
# While encoding, the library uses about 100 times the input size in memory.
BYTES_PER_CALL = 1 << 16

# Pipeline steps of a tokenizer that discards whitespace and never merges across it.
PER_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
PER_WORD_PRE_TOKENIZERS = [
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"give the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(folder, name))


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled.

    Parallelism is off by default, since Spark gives each task one core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def supports_per_word_encoding(definition: str) -> bool:
    """Return whether encoding word by word is guaranteed to match encoding the full text."""
    config = json.loads(definition)

    def get_steps(section: str, steps_key: str) -> list[dict]:
        return (
            config[section].get(steps_key, [config[section]])
            if config.get(section)
            else []
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        all(
            step in PER_WORD_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and any(step in PER_WORD_PRE_TOKENIZERS for step in pre_tokenizers[:1])
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )


class Encoder:
    """Encodes full texts to the same token ids as the library, without adding special tokens.

    Words repeat heavily in a corpus. If the tokenizer supports per-word encoding, each word is
    encoded once and cached, which is about ten times faster.
    """

    def __init__(self, definition: str, max_words: int = MAX_CACHED_WORDS):
        self._tokenizer = load_tokenizer(definition)
        self._by_word = supports_per_word_encoding(definition)
        self._max_words = max_words
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, and the token count of each text."""
        if not self._by_word:
            ids = self._ask_library(texts)
            return ids.flatten().to_numpy(), ids.value_lengths().to_numpy().astype(
                np.int64
            )
        words, word_counts = split_words(texts)
        dict_encoded = words.dictionary_encode()
        ids = self._recall(dict_encoded.dictionary.cast(pa.string())).take(
            dict_encoded.indices
        )
        text_offsets = ids.offsets.to_numpy()[lengths_to_offsets(word_counts)].astype(
            np.int64
        )
        return ids.flatten().to_numpy(), np.diff(text_offsets)

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words in the cache, encoding and caching any misses."""
        if len(self._words) > self._max_words:
            # Frequent words tend to be cached early, so keep the older half and evict the rest.
            self._words = self._words[: self._max_words // 2]
            self._word_ids = self._word_ids[: self._max_words // 2]
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words, self._word_ids = (
            pa.concat_arrays([self._words, new_words]),
            pa.concat_arrays([self._word_ids, self._ask_library(new_words)]),
        )
        return self._word_ids.take(cache_indices)

    def _ask_library(self, texts: pa.Array) -> pa.Array:
        chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // BYTES_PER_CALL
        boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
        results = []
        for start, end in pairwise(boundaries):
            chunk = texts[start:end].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                chunk, add_special_tokens=False
            )
            results.append(
                pa.array([encoding.ids for encoding in encodings], TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(results)


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return one encoder per Python worker, so that its tasks share the word cache."""
    return Encoder(definition)
