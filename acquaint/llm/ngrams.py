"""An n-gram trie for a batch of texts, with hash keys that are consistent across batches."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from acquaint.llm.batches import lengths_to_offsets, split_words

ROOT = 0
# The lowest bit of a key is 1 for unigrams and 0 for higher-order n-grams.
UNIGRAM_BIT = np.uint64(1)


class NGramTrie:
    """A trie of all n-grams of up to ``order`` tokens, with nodes numbered in level order.

    Each text is tokenised into ASCII-lower-cased words followed by the ``end`` token. ``tokens``
    concatenates all texts after one leading ``end`` token, so ``end`` also marks the start of each
    text. A token's ID is the ID of its unigram node.

    Each node represents its ``history`` node extended by its ``label`` token, and its ``suffix``
    node is the same n-gram without the first token. Nodes are sorted by (history, label).
    """

    def __init__(self, texts: pa.Array, count_mask: np.ndarray, order: int):
        """Build the trie. Only texts selected by ``count_mask`` contribute to ``counts``."""
        words, lengths = split_words(pc.ascii_lower(texts))
        encoded_words = words.dictionary_encode()
        vocabulary = [
            *encoded_words.dictionary.cast(pa.large_binary()).to_pylist(),
            b"",
        ]
        self.end = len(vocabulary)
        self.tokens = np.insert(
            encoded_words.indices.to_numpy() + 1, lengths_to_offsets(lengths), self.end
        )
        self.text_tokens = lengths + 1
        token_mask = np.concatenate([[False], np.repeat(count_mask, self.text_tokens)])

        n_labels = self.end + 1
        hashes = (
            np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64) | UNIGRAM_BIT
        )
        self.keys = np.concatenate([np.zeros(1, np.uint64), hashes])
        self.history = self.suffix = np.full(n_labels, ROOT, np.int32)
        self.label = np.arange(n_labels, dtype=np.int32)
        self.counts = np.bincount(self.tokens[token_mask], minlength=n_labels)
        self.levels = [slice(1, n_labels)]

        # Track where the next level's n-grams end, and the previous level's node at each position.
        end_positions = np.arange(1, len(self.tokens))
        node_ids = self.tokens.copy()
        for _ in range(1, order):
            ngram_codes = (
                node_ids[end_positions - 1].astype(np.int64) * n_labels
                + self.tokens[end_positions]
            )
            ngram_codes, ngram_indices = np.unique(ngram_codes, return_inverse=True)
            suffix = np.empty(len(ngram_codes), np.int32)
            suffix[ngram_indices] = node_ids[end_positions]
            node_ids[end_positions] = len(self.keys) + ngram_indices
            counts = np.bincount(
                ngram_indices[token_mask[end_positions]], minlength=len(ngram_codes)
            )
            self._add_level(*np.divmod(ngram_codes, n_labels), suffix, counts)
            end_positions = end_positions[self.tokens[end_positions] != self.end] + 1

    def _add_level(
        self,
        history: np.ndarray,
        label: np.ndarray,
        suffix: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        keys = (
            _splitmix64_mix(_splitmix64_mix(self.keys[history]) + self.keys[label])
            & ~UNIGRAM_BIT
        )
        self.levels.append(slice(len(self.keys), len(self.keys) + len(keys)))
        self.keys = np.concatenate([self.keys, keys])
        self.history = np.concatenate([self.history, history], dtype=np.int32)
        self.label = np.concatenate([self.label, label], dtype=np.int32)
        self.suffix = np.concatenate([self.suffix, suffix])
        self.counts = np.concatenate([self.counts, counts])


def _splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so that every output bit depends on every input bit."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
