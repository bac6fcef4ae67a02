"""How the words before a word change its probability: bit predictors with word contexts.

Every word has a code of ten bits, hashed from its first three bytes, so new words
have one too. The code is predicted bit by bit from the codes of the word before
and of the word before that. Each of these contexts, and no context at all, gives log
odds from its counts; a gate picks the weights that combine them by how much is
known about both contexts. Compared with the code's share of all words, this
tells how much likelier the word is at its place than elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from carepulse.llm.words import mix

CODE_BITS = 10
CODES = 1 << CODE_BITS
CODE_BYTES = 3
DISTANCES = (1, 2)
"""Contexts: the word so many places before."""
INPUTS = len(DISTANCES) + 1
LEVELS = np.array([1, 4, 30, 300, 3000])
GATES = (len(LEVELS) + 1) ** len(DISTANCES)
TOKENS_AT_ONCE = 1 << 17
STEPS = 4
BINS, BIN_WIDTH = 32, 0.5
"""Steps in which log odds are told apart when weights are fitted."""
START_WEIGHTS = (0.2, 0.6, 0.3)
_PRIOR = np.float32(0.4)


def word_codes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The code of each word ``data[start:end]``; the empty word has one as well."""
    padded = np.append(data, np.zeros(CODE_BYTES, np.uint8))
    key = np.zeros(len(start), dtype=np.uint64)
    for place in range(CODE_BYTES):
        byte = np.where(start + place < end, padded[start + place].astype(np.uint64) + np.uint64(1), np.uint64(0))
        key = key * np.uint64(257) + byte
    return (mix(key + np.uint64(1)) >> np.uint64(64 - CODE_BITS)).astype(np.int32)


def contexts(codes: np.ndarray, first: np.ndarray, end_code: int) -> list[np.ndarray]:
    """Codes of the words before each word; before a text's first word there are only ends.

    ``first`` holds the index of each text's first word.
    """
    out = []
    for distance in DISTANCES:
        before = np.full(len(codes), end_code, dtype=np.int32)
        before[distance:] = codes[:-distance]
        for place in range(distance):
            at = first + place
            before[at[at < len(codes)]] = end_code
        out.append(before)
    return out


def count_codes(codes: np.ndarray, before: list[np.ndarray]) -> np.ndarray:
    """How often each code followed each context: (contexts, codes before, codes)."""
    pairs = [np.bincount(context * CODES + codes, minlength=CODES * CODES) for context in before]
    return np.array(pairs, dtype=np.int32).reshape(len(DISTANCES), CODES, CODES)


class ContextMixer:
    """Predicts codes from counts by context, and gated weights."""

    def __init__(self, counts: np.ndarray, weights: np.ndarray | None = None):
        everywhere = counts[0].sum(axis=0, dtype=np.int64)[None]
        self.shares = np.log10((everywhere[0] + 0.5) / (everywhere.sum() + 0.5 * CODES)).astype(np.float32)
        self.weights = np.tile(START_WEIGHTS, (GATES, 1)) if weights is None else weights
        self.odds, self.levels = [], []
        for table in (everywhere, *counts):
            tree = _beginnings(table)
            odds = np.log(tree + _PRIOR)
            odds[1::2] -= odds[::2]
            odds[::2] = -odds[1::2]
            self.odds.append(odds)
            known = _levels(tree).reshape(-1, 2 * CODES)
            self.levels.append(np.repeat(known[:, :CODES], 2, axis=1).ravel())

    def _bits(self, codes: np.ndarray, before: list[np.ndarray]) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
        """For each bit of the codes: the inputs' log odds of the true bit, and the gate."""
        for true, places in _paths(codes, before):
            levels = [table[place] for table, place in zip(self.levels[1:], places, strict=True)]
            odds = [table[place] for table, place in zip(self.odds[1:], places, strict=True)]
            yield [self.odds[0][true], *odds], _gate(levels)

    def _odds(self, inputs: list[np.ndarray], gate: np.ndarray) -> np.ndarray:
        weights = self.weights.astype(np.float32).T.copy()
        return sum(value * weight[gate] for value, weight in zip(inputs, weights, strict=True))

    def gains(self, codes: np.ndarray, before: list[np.ndarray]) -> np.ndarray:
        """Log10 of how much likelier each code is after its context than anywhere."""
        out = np.empty(len(codes), dtype=np.float32)
        for at in range(0, len(codes), TOKENS_AT_ONCE):
            part = slice(at, at + TOKENS_AT_ONCE)
            inverse = np.ones(len(codes[part]))
            for inputs, gate in self._bits(codes[part], [context[part] for context in before]):
                inverse *= 1 + np.exp(-self._odds(inputs, gate))
            out[part] = -np.log10(inverse) - self.shares[codes[part]]
        return out


def _paths(codes: np.ndarray, before: list[np.ndarray]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """For each bit: the beginning of the code that ends with it, and its place in each context's counts."""
    rows = [context * (2 * CODES) for context in before]
    for k in range(CODE_BITS - 1, -1, -1):
        true = (codes | CODES) >> k
        yield true, [row + true for row in rows]


def _beginnings(leaves: np.ndarray) -> np.ndarray:
    """Counts of all beginnings of codes, in heap order, for each row of ``leaves``."""
    tree = np.zeros((len(leaves), 2 * CODES), dtype=np.float32)
    tree[:, CODES:] = leaves
    for k in range(CODE_BITS - 1, -1, -1):
        low, high = 1 << k, 2 << k
        tree[:, low:high] = tree[:, 2 * low : 2 * high : 2] + tree[:, 2 * low + 1 : 2 * high : 2]
    return tree.ravel()


def _levels(known: np.ndarray) -> np.ndarray:
    """How much is known, from 0 to the number of ``LEVELS``."""
    return sum((known >= level).view(np.uint8) for level in LEVELS)


def _gate(levels: list[np.ndarray]) -> np.ndarray:
    gate = levels[0]
    for level in levels[1:]:
        gate = gate * np.uint8(len(LEVELS) + 1) + level
    return gate


class WeightFit:
    """Fits the weights to any number of words, each of which is predicted from all others.

    What an input says about a word follows from its place in the counts. So words
    need only be counted by gate and by what their inputs say, in ``BINS`` steps.
    Such counts of parts of the words add up, and the weights follow from them.
    """

    def __init__(self, counts: np.ndarray):
        self.start = np.tile(START_WEIGHTS, (GATES, 1))
        self.steps = []
        for place, table in enumerate((counts[0].sum(axis=0, dtype=np.int64)[None], *counts)):
            tree = _beginnings(table)
            same, other = np.maximum(tree - 1, 0), tree.reshape(-1, 2)[:, ::-1].ravel()
            odds = np.log((same + _PRIOR) / (other + _PRIOR))
            # zero is a step of its own, so that an input that knows nothing says nothing
            step = np.clip(np.rint(odds / BIN_WIDTH) + BINS // 2, 1, BINS - 1).astype(np.int32)
            step *= BINS ** (INPUTS - 1 - place)
            if place:
                level = _levels(same + other).astype(np.int32)
                step += level * ((len(LEVELS) + 1) ** (len(DISTANCES) - place) * BINS**INPUTS)
            self.steps.append(step)

    def count(self, codes: np.ndarray, before: list[np.ndarray]) -> np.ndarray:
        """How many bits of the words have each gate and each step of their inputs."""
        total = np.zeros(GATES * BINS**INPUTS)
        for at in range(0, len(codes), TOKENS_AT_ONCE):
            part = slice(at, at + TOKENS_AT_ONCE)
            cells = [
                sum(step[place] for step, place in zip(self.steps, [true, *places], strict=True))
                for true, places in _paths(codes[part], [context[part] for context in before])
            ]
            total += np.bincount(np.concatenate(cells), minlength=len(total))
        return total

    def weights(self, total: np.ndarray) -> np.ndarray:
        """Weights for the words counted in ``total``."""
        cell = np.flatnonzero(total)
        gate, times = cell // BINS**INPUTS, total[cell]
        inputs = np.array([cell // BINS ** (INPUTS - 1 - k) % BINS - BINS // 2 for k in range(INPUTS)]) * BIN_WIDTH
        weights = self.start
        for _ in range(STEPS):
            slope, curvature = np.zeros((GATES, INPUTS)), np.zeros((GATES, INPUTS, INPUTS))
            miss = 1 / (1 + np.exp((inputs * weights[gate].T).sum(axis=0)))
            for a in range(INPUTS):
                slope[:, a] = np.bincount(gate, times * miss * inputs[a], GATES)
                for b in range(INPUTS):
                    curvature[:, a, b] = np.bincount(gate, times * miss * (1 - miss) * inputs[a] * inputs[b], GATES)
            steps = np.linalg.solve(curvature + 10 * np.eye(INPUTS), slope[:, :, None])[:, :, 0]
            weights = weights + np.clip(steps, -0.5, 0.5)
        return weights


def fit_weights(counts: np.ndarray, codes: np.ndarray, before: list[np.ndarray]) -> np.ndarray:
    """Weights for words that are among those counted, all at once."""
    fit = WeightFit(counts)
    return fit.weights(fit.count(codes, before))
