"""Retrieve every entry of an inverted index whose score for a query reaches a threshold.

This is block-max WAND (Ding and Suel, 2011) with blocks defined as ranges of entry ids shared by
all terms. That allows a prefilter over many queries at once: summing the block maxima of a query's
terms identifies the *live* blocks, and cursors visit only those (Dimopoulos, Nepomnyachiy and Suel,
2013). Most passages in a corpus have no live blocks.

The prefilter fully scans only the short posting lists of rare terms. Common terms are looked up in
the few resulting candidate blocks, so a block that shares no rare term with a query costs nothing.
"""

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np

from acquaint.llm.batches import lengths_to_offsets, ranges

ENTRIES_PER_BLOCK = 4
# Candidate block selection assumes that every query contains an entry's lowest-weight terms, up to
# this fraction of the threshold. This avoids scanning the long posting lists of common words.
ASSUMED_SHARE = 0.5
# Number of (query, block) sums held in memory at a time.
SUMS_PER_STEP = 1 << 19
# Bounds and scores sum the same weights in different orders, so allow for floating-point error.
ROUNDING_TOLERANCE = 1e-9
EXHAUSTED = float("inf")


class PostingCursor:
    """A cursor over one term's posting list, which is sorted by entry."""

    def __init__(self, index: "InvertedIndex", term: int):
        self._index = index
        self._at = index.starts[term]
        self._end = index.starts[term + 1]
        self.bound = index.term_maxima[term]
        self.entry = -1

    def seek(self, target: int) -> None:
        """Move to the first posting at or after entry ``target``."""
        self._at = bisect_left(self._index.entries, target, self._at, self._end)
        self.entry = (
            self._index.entries[self._at] if self._at < self._end else EXHAUSTED
        )

    def weight(self) -> float:
        return self._index.weights[self._at]

    def block_bound(self, start: int, end: int) -> float:
        """Return the term's maximum weight in the block of entries ``[start, end)``."""
        pos = bisect_left(self._index.entries, start, self._at, self._end)
        in_block = pos < self._end and self._index.entries[pos] < end
        return self._index.block_maxima[pos] if in_block else 0.0


class InvertedIndex:
    """An index of ``(term, entry, weight)`` postings, scored by summing over distinct query terms.

    Term and entry ids are zero-based. The id ``n_terms`` represents any out-of-vocabulary word.
    """

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        weights: np.ndarray,
        threshold: float,
        block_entries: int = ENTRIES_PER_BLOCK,
    ):
        self.threshold = threshold
        self.block_entries = block_entries
        self.n_terms = int(terms.max()) + 1
        self.n_blocks = int(entries.max()) // block_entries + 1
        order = np.lexsort([entries, terms])
        terms = terms[order].astype(np.int64)
        entries = entries[order]
        weights = weights[order]
        blocks = entries // block_entries
        cells, cell_indices = np.unique(
            terms * self.n_blocks + blocks, return_inverse=True
        )
        self._cells = cells
        self._cell_maxima = _max_per_group(cell_indices, weights)

        # Cursors read scalars, which is faster from memoryviews than from NumPy arrays.
        self.starts = memoryview(lengths_to_offsets(np.bincount(terms)))
        self.entries = memoryview(entries)
        self.weights = memoryview(weights)
        self.term_maxima = memoryview(_max_per_group(terms, weights))
        self.block_maxima = memoryview(self._cell_maxima[cell_indices])

        is_assumed = _mask_lowest_weight_postings(
            entries, weights, ASSUMED_SHARE * threshold
        )
        assumed_scores = np.bincount(entries, weights * is_assumed)
        self._needed = (
            threshold
            - ROUNDING_TOLERANCE
            - _max_per_group(blocks, assumed_scores[entries])
        )
        essential_maxima = _max_per_group(cell_indices, weights * ~is_assumed)
        essential_terms, self._telling_blocks = np.divmod(
            cells[essential_maxima > 0], self.n_blocks
        )
        self._telling_maxima = essential_maxima[essential_maxima > 0]
        self._telling_counts = np.bincount(essential_terms, minlength=self.n_terms + 1)
        self._telling_starts = lengths_to_offsets(self._telling_counts)

    def search(self, queries: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Yield every ``(query, entry, score)`` that reaches the threshold.

        Each row of ``queries`` holds the term ids of one query.
        """
        batch_size = max(1, SUMS_PER_STEP // max(self.n_blocks, queries.shape[1]))
        sums = np.zeros(batch_size * self.n_blocks)
        for start in range(0, len(queries), batch_size):
            batch = np.sort(queries[start : start + batch_size], axis=1).astype(
                np.int64
            )
            batch[:, 1:][batch[:, 1:] == batch[:, :-1]] = self.n_terms
            live_pairs = self._live_blocks(batch, self._promising_blocks(batch, sums))
            for query, query_pairs in groupby(live_pairs, itemgetter(0)):
                terms = batch[query][batch[query] < self.n_terms].tolist()
                for entry, score in self._walk(
                    terms, [block for _, block in query_pairs]
                ):
                    yield start + query, entry, score

    def _promising_blocks(self, queries: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Return candidate blocks as flat indices, ``query * n_blocks + block``.

        A block is a candidate if it would be live when the query contained all assumed terms.
        ``sums`` is a scratch buffer that must be all zeros and is reset before returning.
        """
        rows, columns = np.nonzero(self._telling_counts[queries])
        terms = queries[rows, columns]
        counts = self._telling_counts[terms]
        cells = ranges(self._telling_starts[terms], counts)
        blocks = self._telling_blocks[cells]
        flat_indices = np.repeat(rows * self.n_blocks, counts) + blocks
        np.add.at(sums, flat_indices, self._telling_maxima[cells])
        candidates = flat_indices[sums[flat_indices] >= self._needed[blocks]]
        sums[flat_indices] = 0
        return np.unique(candidates)

    def _live_blocks(
        self, queries: np.ndarray, places: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield each candidate ``(query, block)`` whose summed block maxima reach the threshold."""
        batch_size = max(1, SUMS_PER_STEP // queries.shape[1])
        for start in range(0, len(places), batch_size):
            rows, blocks = np.divmod(places[start : start + batch_size], self.n_blocks)
            query_cells = queries[rows] * self.n_blocks + blocks[:, None]
            pos = np.minimum(
                self._cells.searchsorted(query_cells), len(self._cells) - 1
            )
            bounds = (self._cell_maxima[pos] * (self._cells[pos] == query_cells)).sum(
                axis=1
            )
            is_live = bounds >= self.threshold - ROUNDING_TOLERANCE
            yield from zip(rows[is_live].tolist(), blocks[is_live].tolist())

    def _walk(
        self, terms: list[int], live_blocks: list[int]
    ) -> Iterator[tuple[int, float]]:
        cursors = [PostingCursor(self, term) for term in terms]
        min_score, target = self.threshold - ROUNDING_TOLERANCE, 0
        while (pos := bisect_left(live_blocks, target // self.block_entries)) < len(
            live_blocks
        ):
            start = live_blocks[pos] * self.block_entries
            end, target = start + self.block_entries, max(target, start)
            for cursor in cursors:
                if cursor.entry < target:
                    cursor.seek(target)
            cursors = sorted(
                (c for c in cursors if c.entry != EXHAUSTED), key=lambda c: c.entry
            )
            # No entry before the pivot can reach the threshold, even with maximum term weights.
            pivot = bisect_left(
                list(accumulate(cursor.bound for cursor in cursors)), min_score
            )
            if pivot == len(cursors):
                return
            target = cursors[pivot].entry
            if target >= end:
                continue
            leading_cursors = [cursor for cursor in cursors if cursor.entry <= target]
            if (
                sum(cursor.block_bound(start, end) for cursor in leading_cursors)
                < min_score
            ):
                # No entry can qualify before the end of the block or the next cursor's entry.
                target = min(
                    [
                        end,
                        *(
                            cursor.entry
                            for cursor in cursors[len(leading_cursors) :][:1]
                        ),
                    ]
                )
            elif cursors[0].entry == target:
                if (
                    score := sum(cursor.weight() for cursor in leading_cursors)
                ) >= min_score:
                    yield target, score
                target += 1


def _max_per_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    maxima = np.zeros(groups.max() + 1)
    np.maximum.at(maxima, groups, values)
    return maxima


def _mask_lowest_weight_postings(
    entries: np.ndarray, weights: np.ndarray, max_total: float
) -> np.ndarray:
    """Return a mask of each entry's lowest-weight postings that sum to at most ``max_total``."""
    order = np.lexsort([weights, entries])
    entry_totals = np.bincount(entries, weights)
    mask = np.empty(len(entries), bool)
    mask[order] = (
        np.cumsum(weights[order])
        - (np.cumsum(entry_totals) - entry_totals)[entries[order]]
        <= max_total
    )
    return mask
