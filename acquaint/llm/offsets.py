"""Tokenize text into token IDs with the character offsets of each token."""

import json
from typing import NamedTuple

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Regex that a byte-level tokenizer uses to split text before applying BPE merges.
PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Byte-level vocabularies map these bytes to code points from U+0100 and all others to Latin-1.
NON_PRINTABLE_BYTES = dict(
    enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD], start=0x100)
)
# Bytes that continue a multi-byte UTF-8 character rather than start one.
UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class EncodedText(NamedTuple):
    """Token IDs and offsets: ``ids[n]`` fully or partly covers ``text[starts[n]:ends[n]]``."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class OffsetEncoder:
    """Encoder and decoder that works with any tokenizer from the ``tokenizers`` library."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, text: str) -> EncodedText:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        offsets = np.array(encoding.offsets, np.int64).reshape(-1, 2)
        return EncodedText(np.array(encoding.ids, np.int32), *offsets.T)

    def decode(self, ids: np.ndarray) -> str:
        return self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)


class ByteLevelEncoder(OffsetEncoder):
    """Roughly 5x faster ``OffsetEncoder`` for tokenizers that satisfy ``is_plain_byte_level``.

    The tokens reproduce the text byte for byte, so ``tiktoken`` can apply the merges, and offsets
    are cumulative sums of the number of characters that start in each token.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        added_tokens = {
            token.content: token_id
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        vocabulary = tokenizer.get_vocab()
        ranks = {
            token.translate(NON_PRINTABLE_BYTES).encode("latin-1"): token_id
            for token, token_id in vocabulary.items()
            if token not in added_tokens
        }
        self._merger = tiktoken.Encoding(
            "byte-level",
            pat_str=PRETOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=added_tokens,
        )
        ids = list(vocabulary.values())
        tokens = self._merger.decode_tokens_bytes(ids)
        self._begins, self._continues = np.zeros((2, self._merger.n_vocab), np.int32)
        self._begins[ids] = [
            len(token.translate(None, UTF8_CONTINUATION_BYTES)) for token in tokens
        ]
        self._continues[ids] = [token[0] in UTF8_CONTINUATION_BYTES for token in tokens]

    def encode(self, text: str) -> EncodedText:
        try:
            ids = self._merger.encode_to_numpy(text, allowed_special="all").astype(
                np.int32
            )
        except ValueError:
            # tiktoken's regex engine fails on about a million consecutive whitespace characters.
            return super().encode(text)
        char_counts = self._begins[ids]
        ends = np.cumsum(char_counts)
        return EncodedText(ids, ends - char_counts - self._continues[ids], ends)

    def decode(self, ids: np.ndarray) -> str:
        return self._merger.decode(ids.tolist())


def create_offset_encoder(tokenizer: Tokenizer) -> OffsetEncoder:
    """Return the fastest encoder that produces the same IDs as ``tokenizer``."""
    return (ByteLevelEncoder if is_plain_byte_level(tokenizer) else OffsetEncoder)(
        tokenizer
    )


def is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Check that the tokenizer only splits on ``PRETOKENIZER_PATTERN`` and merges bytes in ID order."""
    config = json.loads(tokenizer.to_str())
    model, pre_tokenizer, decoder = (
        config[name] or {} for name in ("model", "pre_tokenizer", "decoder")
    )
    if [component.get("type") for component in (model, pre_tokenizer, decoder)] != [
        "BPE",
        *["ByteLevel"] * 2,
    ]:
        return False
    unsupported = [
        config["normalizer"],
        pre_tokenizer["add_prefix_space"],
        not pre_tokenizer["use_regex"],
    ]
    unsupported += [model["dropout"], model["ignore_merges"]]
    unsupported += [model["continuing_subword_prefix"], model["end_of_word_suffix"]]
    unsupported += [
        t[key]
        for t in config["added_tokens"]
        for key in ("single_word", "lstrip", "rstrip")
    ]
    if any(unsupported):
        return False
    merged_tokens = ["".join(pair) for pair in model["merges"]]
    ids = [model["vocab"][token] for token in merged_tokens]
    base_tokens = (
        model["vocab"].keys()
        - merged_tokens
        - {token["content"] for token in config["added_tokens"]}
    )
    return (
        {token.translate(NON_PRINTABLE_BYTES) for token in base_tokens}
        == set(map(chr, range(256)))
        and ids == sorted(set(ids))
        and all(len(tokenizer.model.tokenize(token)) == 1 for token in merged_tokens)
    )
