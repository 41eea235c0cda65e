"""A smoothed n-gram model represented as a weighted automaton with failure arcs.

Each state is a history seen in training, and each arc is a token observed after that history. Any
other token backs off along the state's failure arc to the next shorter history and is retried
(Allauzen, Mohri and Roark, 2003). The root has an arc for every token.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from acquaint.llm.ngrams import ROOT, NGramTrie

LANE_TOKENS = 256


@dataclass(frozen=True)
class Smoothing:
    """Parameters for Witten-Bell smoothing.

    P(w | h) = (c(h w) + m * P(w | shorter h)) / (c(h) + m), where m = scale * c(h) ** growth is the
    Heaps' law estimate of the number of distinct tokens after h.

    For unigrams, P(w) = (c(w) + added) / (N + added * (V + 1)), given N training tokens and
    vocabulary size V. The extra vocabulary entry covers all out-of-vocabulary words.
    """

    scale: float = 2.0
    growth: float = 0.85
    added: float = 0.5


class BackoffAutomaton:
    """The subset of the model's states and arcs that is reachable from the texts in one trie.

    ``counts`` holds the corpus-wide training count of each trie node, ``tokens`` is the number of
    training tokens, and ``kinds`` is the vocabulary size. Weights are log10.
    """

    def __init__(
        self,
        trie: NGramTrie,
        counts: np.ndarray,
        tokens: int,
        kinds: int,
        smoothing: Smoothing,
    ):
        history_counts = np.maximum(counts, 1)
        backoff_mass = smoothing.scale * history_counts**smoothing.growth
        probability = (counts + smoothing.added) / (
            tokens + smoothing.added * (kinds + 1)
        )
        for level in trie.levels[1:]:
            history = trie.history[level]
            backoff_counts = backoff_mass[history] * probability[trie.suffix[level]]
            probability[level] = (counts[level] + backoff_counts) / (
                history_counts[history] + backoff_mass[history]
            )
        self.failure = trie.suffix
        self.failure_weight = np.log10(backoff_mass / (history_counts + backoff_mass))
        self.root_weight = np.log10(probability[: trie.end + 1])

        # Highest-order n-grams transition to their suffixes, out-of-vocabulary words to the root,
        # and the end-of-text token to the start state of the next text.
        target = np.where(counts > 0, np.arange(len(counts), dtype=np.int32), ROOT)
        target[trie.levels[-1]] = trie.suffix[trie.levels[-1]]
        target[trie.label == trie.end] = target[trie.end]
        is_arc = (counts > 0) | (trie.history == ROOT)
        self._width = np.int64(trie.end + 1)
        self._arcs = trie.history[is_arc] * self._width + trie.label[is_arc]
        self._arc_target = target[is_arc]
        self._arc_weight = np.log10(probability[is_arc])
        self._end = trie.end
        self._memory = len(trie.levels) - 1

    def step(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one token per state, and return the next states and accumulated weights."""
        states, weights = states.copy(), np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arc_keys = states[pending] * self._width + tokens[pending]
            arcs = np.searchsorted(self._arcs, arc_keys, side="right") - 1
            found = self._arcs[arcs] == arc_keys
            matched = pending[found]
            arcs = arcs[found]
            pending = pending[~found]
            weights[matched] += self._arc_weight[arcs]
            states[matched] = self._arc_target[arcs]
            weights[pending] += self.failure_weight[states[pending]]
            states[pending] = self.failure[states[pending]]
        return states, weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's log-probability, traversing the texts from left to right.

        Tokens are split into vectorized lanes that advance in lockstep, so one long text is as fast
        as many short ones. A state depends only on the last few tokens, so each lane first consumes
        that much preceding context.
        """
        padding = (self._memory, -len(tokens) % LANE_TOKENS)
        padded = np.pad(tokens, padding, constant_values=self._end)
        lanes = sliding_window_view(padded, self._memory + LANE_TOKENS)[::LANE_TOKENS]
        states = np.full(len(lanes), ROOT)
        weights = np.empty(lanes.T.shape)
        for position, step_tokens in enumerate(lanes.T.copy()):
            states, weights[position] = self.step(states, step_tokens)
        return weights[self._memory :].T.ravel()[: len(tokens)]
