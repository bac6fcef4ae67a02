"""Bitwise word model: hashed-context predictors combined by gated logistic mixing.

A token is its bytes and an end mark, predicted bit by bit. One predictor knows
how often each bit followed the whole beginning of the word. Two others look up
after how many different beginnings it followed the last two or four bytes, in
hashed tables; these tell more about new words than frequent words do. Each
gives log odds, and their weighted sum is the log odds of the bit. A gate picks
the weights by how much is known about the beginning.

Words come sorted, so those with the same beginning are neighbours, and every
beginning is predicted once for all of them.

Weights are learned online, batch after batch of words, from predictions that
leave the predicted token itself out, as it is with words never seen before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from carepulse.llm.words import text_bytes

CONTEXT_BYTES = (3, 2, 4)
TABLE_BITS = (19, 17, 20)
"""Size of each hashed table as a power of two. The first one counts tokens at the beginning of words."""
ROOT_BYTES = 4
"""Words that share this many first bytes are modelled together. Up to there, the first table has all beginnings."""
DEEPEST = 64
"""Bytes up to which the whole beginning of a word is a context."""
GATES = 12
INPUTS = len(TABLE_BITS)
WORDS_AT_ONCE = 50_000
_PRIOR = np.float32(0.3)
_OFFSETS = np.concatenate([[0], np.cumsum([2 << bits for bits in TABLE_BITS])])
_LEADING = np.array([8 - int(x).bit_length() for x in range(256)])


class TokenBytes:
    """Sorted distinct words as bytes from 1 up, each ended by 0."""

    def __init__(self, words: pa.Array | pa.ChunkedArray, counts: np.ndarray):
        data, at = text_bytes(words)
        self.flat = np.insert(data + np.uint8(1), at[1:], 0)
        self.start = at[:-1] + np.arange(len(at) - 1)
        self.size = np.diff(at) + 1
        self.counts = counts.astype(np.float64)

    def shared_bits(self) -> np.ndarray:
        """Number of first bits that each word has in common with the word before it."""
        shared = np.full(len(self.start), -1)
        todo = np.arange(1, len(self.start))
        for place in range(DEEPEST):
            differ = self.flat[self.start[todo] + place] ^ self.flat[self.start[todo - 1] + place]
            done = differ > 0
            shared[todo[done]] = 8 * place + _LEADING[differ[done]]
            todo = todo[~done]
            if not len(todo):
                break
        shared[todo] = 8 * DEEPEST
        return shared


def _slots(before: np.ndarray, place: np.ndarray | int) -> list[np.ndarray]:
    """Hashes of the last bytes for each table, which also know a word's first bytes as such."""
    out = []
    for size in CONTEXT_BYTES:
        context = before & np.uint32((1 << 8 * size) - 1)
        context = (context ^ context >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
        context += np.minimum(place, size).astype(np.uint32) * np.uint32(0x9E3779B9)
        out.append((context ^ context >> np.uint32(12)) * np.uint32(0x297A2D39))
    return out


def _cells(slots: list[np.ndarray], node: np.ndarray) -> list[np.ndarray]:
    """Even table places of a bit's counts; the bit itself is added to them."""
    cells = []
    for size, bits in enumerate(TABLE_BITS):
        mixed = (slots[size] + node * np.uint32(0x9E3779B1)) * np.uint32(0x85EBCA6B)
        cells.append((mixed >> np.uint32(32 - bits)).astype(np.int64) * 2 + _OFFSETS[size])
    return cells


def _bits(flat: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The eight bits of each byte, highest first, and which bits of the byte came before."""
    wide = flat.astype(np.uint32)
    for k in range(8):
        yield (wide >> np.uint32(7 - k) & np.uint32(1)).astype(np.int64), np.uint32(1 << k) | wide >> np.uint32(8 - k)


def context_counts(tokens: TokenBytes) -> np.ndarray:
    """Counts of each bit after each hashed context, all tables in a row."""
    flat, total = tokens.flat, np.zeros(_OFFSETS[-1])
    place = np.arange(len(flat)) - np.repeat(tokens.start, tokens.size)
    before = np.zeros(len(flat), dtype=np.uint32)
    for k in range(1, 5):
        near = flat[:-k].astype(np.uint32) << np.uint32(8 * (k - 1))
        near[place[k:] < k] = 0
        before[k:] |= near
    shared = np.repeat(tokens.shared_bits(), tokens.size) - 8 * place
    times = np.repeat(tokens.counts, tokens.size)
    use = (place < ROOT_BYTES) | (shared < 8)
    place, before, shared, times, flat = (x[use] for x in (place, before, shared, times, flat))
    root = place < ROOT_BYTES
    slots = _slots(before, place)
    for k, (bit, node) in enumerate(_bits(flat)):
        first, *others = (cell + bit for cell in _cells(slots, node))
        total += np.bincount(first[root], weights=times[root], minlength=len(total))
        new = (shared <= k) & (times > 0)  # a beginning counts once, with the first word that has it
        for cell in others:
            total += np.bincount(cell[new], minlength=len(total))
    return total


class BitMixer:
    """Predicts words from context counts and gated weights."""

    def __init__(self, counts: np.ndarray, weights: np.ndarray | None = None):
        self.root = counts[: _OFFSETS[1]]
        self.logs = np.log(counts + _PRIOR).astype(np.float32)
        self.weights = np.full((GATES, INPUTS), 0.3) if weights is None else weights

    def _predictions(self, tokens: TokenBytes, leave_out: bool) -> Iterator[tuple]:
        """For each next bit: words that have it, their groups by beginning, and for each group
        the inputs' log odds of the true bit, the gate and the number of tokens."""
        shared = tokens.shared_bits()
        row = np.arange(len(tokens.start))
        counts = tokens.counts
        total = np.zeros(len(row))
        before = np.zeros(len(row), dtype=np.uint32)
        for place in range(int(tokens.size.max(initial=0))):
            left = tokens.size[row] > place
            if not left.all():
                row, before, total = row[left], before[left], total[left]
            byte = tokens.flat[tokens.start[row] + place]
            near, times = shared[row], counts[row]
            if place == ROOT_BYTES:
                total = _sums(near < 8 * place, times)[1]
            slots = _slots(before, np.full(len(row), place))
            for k, (bit, node) in enumerate(_bits(byte)):
                group, same_all, begins = _sums(near <= 8 * place + k, times)
                same = same_all[begins]
                own = np.minimum(same, 1) if leave_out else 0.0
                first, *others = _cells([slot[begins] for slot in slots], node[begins])
                bit = bit[begins]
                inputs = np.zeros((INPUTS, len(begins)), dtype=np.float32)
                for number, cell in enumerate(others):
                    true = self.logs[cell + bit]
                    if leave_out:
                        alone = same <= 1
                        true[alone] = np.log(np.maximum(np.exp(true[alone]) - 1, _PRIOR))
                    inputs[number + 1] = true - self.logs[cell + 1 - bit]
                if place < ROOT_BYTES:
                    known_same, other = self.root[first + bit], self.root[first + 1 - bit]
                elif place < DEEPEST:
                    known_same, other = same, total[begins] - same
                    total = same_all
                else:
                    known_same, other = np.zeros(len(begins)), np.zeros(len(begins))
                known_same = np.maximum(known_same - own, 0)
                known = known_same + other
                inputs[0] = np.log((known_same + _PRIOR) / (other + _PRIOR))
                # the gate depends on the beginning alone: how often it occurred, and whether both bits followed
                gate = 0 + (known > 0) + (known > 1) + (known > 4) + (known > 30) + (known > 1000)
                gate += 6 * (np.minimum(known_same, other) <= 0)
                yield row, group, inputs, gate, same
            before = before << np.uint32(8) | byte

    def _odds(self, inputs: np.ndarray, gate: np.ndarray) -> np.ndarray:
        weights = self.weights.astype(np.float32)
        return sum(inputs[k] * weights[gate, k] for k in range(INPUTS))

    def log10(self, tokens: TokenBytes) -> np.ndarray:
        """Log10 probability of each word."""
        total = np.zeros(len(tokens.start))
        for row, group, inputs, gate, _ in self._predictions(tokens, leave_out=False):
            total[row] -= np.logaddexp(np.float32(0), -self._odds(inputs, gate))[group]
        return total / np.log(10)

    def learn(self, tokens: TokenBytes, curvature: np.ndarray) -> None:
        """One online Newton step of the weights; ``curvature`` adds up over the steps."""
        slope = np.zeros((GATES, INPUTS))
        for _, _, inputs, gate, times in self._predictions(tokens, leave_out=True):
            miss = 1 / (1 + np.exp(self._odds(inputs, gate)))
            for a in range(INPUTS):
                pull = times * miss * inputs[a]
                slope[:, a] += np.bincount(gate, weights=pull, minlength=GATES)
                for b in range(a + 1):
                    part = np.bincount(gate, weights=pull * (1 - miss) * inputs[b], minlength=GATES)
                    curvature[:, a, b] += part
                    if a != b:
                        curvature[:, b, a] += part
        steps = np.linalg.solve(curvature + 10 * np.eye(INPUTS), slope[:, :, None])[:, :, 0]
        self.weights = self.weights + np.clip(steps, -0.5, 0.5)


def _sums(begins: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Groups of neighbours: each one's group number and sum of counts, and where groups begin."""
    if not len(begins):
        return np.empty(0, np.int64), counts, np.empty(0, np.int64)
    begins[0] = True
    first = np.flatnonzero(begins)
    group = np.cumsum(begins) - 1
    return group, np.add.reduceat(counts, first)[group], first
