"""Words of Arrow text batches as numpy arrays.

Tasks that count, hash or tokenize words work on whole batches: one pass over
the UTF-8 bytes finds every word, and each word gets a 64-bit key, so the
later steps are array operations instead of a Python loop over words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BATCH_BYTES = 16 << 20
RECORDS_PER_BATCH = 2000
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
"""A word: a run of characters other than ASCII white space."""

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LONG_WORD = 256
_KEEP = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [(1 << 64) - 1], dtype=np.uint64)


def small_batches(spark: SparkSession) -> None:
    """Send texts to Python in short batches, so long documents don't fill a worker's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(RECORDS_PER_BATCH))


def mix(keys: np.ndarray) -> np.ndarray:
    """Scramble 64-bit keys so that every output bit depends on every input bit."""
    keys = keys ^ (keys >> np.uint64(33))
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        keys *= np.uint64(factor)
        keys ^= keys >> np.uint64(33)
    return keys


def lower_case(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z as a-z."""
    return _LOWER[data]


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each begins (one more entry than texts).

    Null texts are empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


@dataclass
class Words:
    """The words of a batch in text order. Word ``k`` is ``data[start[k]:end[k]]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    """Index of each text's first word, and the number of all words at the end."""

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def keys(self) -> np.ndarray:
        return span_keys(self.data, self.start, self.end)


def split_words(column: pa.Array | pa.ChunkedArray, lower: bool = True) -> Words:
    """Words between ASCII white space; ``lower`` turns A-Z into a-z."""
    data, at = text_bytes(column)
    if lower:
        data = _LOWER[data]
    inside = ~_SPACE[data]
    cut = np.ones(len(data) + 1, dtype=bool)
    cut[1:-1] = ~(inside[1:] & inside[:-1])
    cut[at] = True
    start = np.flatnonzero(inside & cut[:-1])
    end = np.flatnonzero(inside & cut[1:]) + 1
    return Words(data, start, end, np.searchsorted(start, at))


def span_keys(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit key of each byte span; equal spans have equal keys."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", padded, 0, (1,))
    size = end - start
    key = mix(size.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    long = np.flatnonzero(size > _LONG_WORD)
    todo = None if not len(long) else np.flatnonzero(size <= _LONG_WORD)
    step = 0
    while todo is None or len(todo):
        at, left = (start, size) if todo is None else (start[todo], size[todo])
        part = eight[at + step] & _KEEP[np.minimum(left - step, 8)]
        if todo is None:
            key = mix(key ^ part)
        else:
            key[todo] = mix(key[todo] ^ part)
        step += 8
        todo = np.flatnonzero(size > step) if todo is None else todo[left > step]
    for k in long:
        digest = hashlib.blake2b(data[start[k] : end[k]].tobytes(), digest_size=8).digest()
        key[k] = int.from_bytes(digest, "little")
    return key


def distinct_spans(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the place of one span with each, and for every span the number of its key."""
    coded = pa.array(keys).dictionary_encode()
    number = coded.indices.to_numpy()
    sample = np.empty(len(coded.dictionary), dtype=np.int64)
    sample[number[::-1]] = np.arange(len(number))[::-1]
    return coded.dictionary.to_numpy(), sample, number


def gather_lists(values: np.ndarray, first: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """Join the lists ``values[first[k]:first[k + 1]]`` for every ``k`` of ``picks``, in order."""
    size = (first[1:] - first[:-1])[picks]
    ends = np.cumsum(size)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(first[:-1][picks] - (ends - size), size) + np.arange(total)]


def larger_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = BATCH_BYTES, max_rows: int | None = None
) -> Iterator[pa.Table]:
    """Join small batches until their texts hold ``max_bytes``; a text is never cut.

    With ``max_rows``, no table has more rows than that, however short the texts are.
    """
    held: list[pa.RecordBatch] = []
    size = rows = 0
    for whole in batches:
        step = max_rows or max(1, whole.num_rows)
        for batch in (whole.slice(at, step) for at in range(0, max(1, whole.num_rows), step)):
            if max_rows and rows + batch.num_rows > max_rows:
                yield pa.Table.from_batches(held)
                held, size, rows = [], 0, 0
            held.append(batch)
            size += batch.column(column).nbytes
            rows += batch.num_rows
            if size >= max_bytes:
                yield pa.Table.from_batches(held)
                held, size, rows = [], 0, 0
    if held:
        yield pa.Table.from_batches(held)


class SpanMemory:
    """Number lists of text spans, made once per distinct span and kept for later batches.

    A word's token ids don't depend on its neighbours, so each distinct word
    is encoded once however often it occurs. ``make`` turns a list of texts
    into one list of numbers for each. The memory starts afresh once it holds
    ``limit`` spans; results don't depend on what it holds.
    """

    def __init__(self, make: Callable[[list[str]], list[Sequence[int]]], limit: int = 1_500_000):
        self.make, self.limit = make, limit
        self._forget()

    def _forget(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.place = np.empty(0, np.int64)
        self.first = np.zeros(1, np.int64)
        self.values = np.empty(0, np.int32)

    def numbers(self, words: Words) -> np.ndarray:
        """For each word, the number of its list in ``first`` and ``values``."""
        keys, sample, number = distinct_spans(words.keys())
        if len(self.keys) > self.limit:
            self._forget()
        at = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), dtype=bool)
        if len(self.keys):
            known = self.keys[np.minimum(at, len(self.keys) - 1)] == keys
        new = np.flatnonzero(~known)
        if len(new):
            self._learn(words, keys[new], sample[new])
            at = np.searchsorted(self.keys, keys)
        return self.place[at][number] if len(keys) else number

    def _learn(self, words: Words, keys: np.ndarray, sample: np.ndarray) -> None:
        data = words.data.tobytes()
        spans = zip(words.start[sample].tolist(), words.end[sample].tolist(), strict=True)
        lists = self.make([data[a:b].decode("utf-8") for a, b in spans])
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        flat = np.fromiter(chain.from_iterable(lists), np.int32, int(sizes.sum()))
        place = np.concatenate([self.place, len(self.first) - 1 + np.arange(len(keys))])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(sizes)])
        self.values = np.concatenate([self.values, flat])
        keys = np.concatenate([self.keys, keys])
        order = np.argsort(keys, kind="stable")
        self.keys, self.place = keys[order], place[order]

    def lists(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """All words' numbers in a row, and where each text's numbers begin."""
        numbers = self.numbers(words)
        sizes = np.diff(self.first)[numbers]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return gather_lists(self.values, self.first, numbers), ends[words.first]
