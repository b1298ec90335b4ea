"""A smoothed n-gram model as a weighted automaton with failure arcs, built for one token stream.

A stream starts with ``END_TOKEN``, followed by each document's words and another ``END_TOKEN``. One document's end
token is therefore the initial context of the next, and no n-gram extends back past it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

from emptychair.llm.arrays import window_hashes

END_TOKEN = 0
# The lowest bit of an n-gram key is reserved for the caller, and the next bit flags unigrams.
FREE_BIT, WORD_BIT = np.uint64(1), np.uint64(2)
_LANE_TOKENS = 128


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters for an n-gram model of the given ``order``, with add-one smoothing for unigrams.

    Higher orders use ``P(w | h) = (c(h w) + a P(w | shorter h)) / (c(h) + a)`` with ``a = strength * c(h) ** growth``.
    This is Witten-Bell smoothing with the number of distinct continuations of ``h`` estimated by Heaps' law, so only
    counts are needed and the continuations of a frequent word never have to be shuffled to a single partition.
    """

    order: int = 3
    strength: float = 10.0
    growth: float = 0.8

    def __post_init__(self) -> None:
        if self.order < 2 or self.strength <= 0:
            raise ValueError("order must be at least 2, and strength positive")


def extract_ngrams(
    tokens: np.ndarray, word_hashes: np.ndarray, order: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return n-gram end positions and keys for each length up to ``order``. Keys are stable across streams."""
    hashes = word_hashes[tokens]
    ends = np.arange(1, len(tokens))
    ngrams = []
    for length in range(1, order + 1):
        if length > 2:
            ends = ends[tokens[ends - length + 2] != END_TOKEN]
        keys = window_hashes(hashes, length)[ends - length + 1] & ~(FREE_BIT | WORD_BIT)
        ngrams.append((ends, keys | WORD_BIT if length == 1 else keys))
    return ngrams


class BackoffAutomaton:
    """The subset of the n-gram model reachable from one token stream.

    Each state is a context, and the root is the empty context. An n-gram seen in training is an arc from its context,
    weighted by its log10 probability. A state with no arc for the next word follows its failure arc, which drops the
    oldest word and applies the backoff weight. The root has an arc for every word.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        word_hashes: np.ndarray,
        counts: np.ndarray,
        add_one_total: int,
        smoothing: Smoothing,
    ) -> None:
        """Build the automaton. ``counts`` has the training count of each distinct n-gram in ``tokens``, in key order."""
        self._memory = smoothing.order - 1
        self._n_words = len(word_hashes)
        ngrams = extract_ngrams(tokens, word_hashes, smoothing.order)
        ngram_ids = np.unique(
            np.concatenate([keys for _, keys in ngrams]), return_inverse=True
        )[1].astype(np.int32)
        self._root = root = len(counts)
        if ngram_ids.max() + 1 != root:
            raise ValueError("There must be one count for each distinct n-gram")

        source, self._failure = np.full((2, root + 1), root, np.int32)
        word, self._target = np.zeros((2, root), np.int32)
        backoff_mass = smoothing.strength * np.maximum(counts, 1) ** smoothing.growth
        probability = (counts + 1) / add_one_total
        lower_order_ids = np.full(len(tokens), root, np.int32)
        for length, (ends, _) in enumerate(ngrams, 1):
            ngram = ngram_ids[: len(ends)]
            ngram_ids = ngram_ids[len(ends) :]
            context = lower_order_ids[ends - 1]
            suffix = lower_order_ids[ends]
            source[ngram], word[ngram], self._failure[ngram] = (
                context,
                tokens[ends],
                suffix,
            )
            self._target[ngram] = ngram if length < smoothing.order else suffix
            lower_order_ids[ends] = ngram
            if length == 1:
                self.word_arcs = np.zeros(self._n_words, np.int32)
                self.word_arcs[tokens[ends]] = ngram
                lower_order_ids[0] = self.word_arcs[END_TOKEN]
            else:
                mass = backoff_mass[context]
                probability[ngram] = (counts[ngram] + mass * probability[suffix]) / (
                    counts[context] + mass
                )

        self._target[word == END_TOKEN] = self.word_arcs[END_TOKEN]
        self.weight = np.log10(probability)
        self._failure_weight = np.log10(backoff_mass / (counts + backoff_mass))
        self._arcs = np.flatnonzero((counts > 0) | (source[:-1] == root))
        self._arc_index = pd.Index(
            source[self._arcs].astype(np.int64) * self._n_words + word[self._arcs]
        )

    def _step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance each state by its word in place, and return the summed weights of the arcs taken."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            positions = self._arc_index.get_indexer(
                states[pending] * self._n_words + words[pending]
            )
            matched = pending[positions >= 0]
            arcs = self._arcs[positions[positions >= 0]]
            pending = pending[positions < 0]
            weights[matched] += self.weight[arcs]
            states[matched] = self._target[arcs]
            weights[pending] += self._failure_weight[states[pending]]
            states[pending] = self._failure[states[pending]]
        return weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token after the first, in a single left-to-right pass.

        The stream is split into vectorised lanes that advance in lockstep. A state depends on at most ``order - 1``
        tokens, so a lane that starts that many tokens early reaches exactly the state in which the previous lane ends.
        """
        padded = np.pad(
            tokens, (self._memory - 1, _LANE_TOKENS), constant_values=END_TOKEN
        )
        lane_starts = np.arange(0, len(tokens) - 1, _LANE_TOKENS)
        states = np.full(len(lane_starts), self._root, np.int64)
        step_weights = [
            self._step(states, padded[lane_starts + step])
            for step in range(self._memory + _LANE_TOKENS)
        ]
        return np.stack(step_weights[self._memory :], axis=1).ravel()[: len(tokens) - 1]
