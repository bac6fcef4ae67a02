"""Context-triggered fingerprints of whole documents.

A rolling hash over a few bytes decides where a text is cut into chunks, so
the cuts depend on the local context alone and an edit changes only the chunks
it touches. Each chunk becomes two characters of a signature. A fingerprint
holds signatures for two block sizes, as ``block:signature:signature``, where
the second one has twice the block size; texts whose lengths differ by less
than a factor of two or so therefore share a block size and can be compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.llm.storage import open_table, stored
from carepulse.llm.words import mix, small_batches

WINDOW = 7
SMALLEST_BLOCK = 4
CHUNKS = 128
"""At most about this many chunks are expected at the smaller block size."""
LONGEST_CHUNK = 4
"""In block sizes. A repetitive text may have no cut of its own for long; it is then cut evenly."""

_LETTERS = np.frombuffer(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", dtype=np.uint8
)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = 1 << 16


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(count - 1, base, np.uint64)]))


_UP = _powers(_BASE, _STEP)
_DOWN = _powers(np.uint64(pow(int(_BASE), -1, 1 << 64)), _STEP)


def _signature(triggers: np.ndarray, sums: np.ndarray, block: int) -> bytes:
    """Two characters for each chunk. ``sums[k]`` is a hash of the first ``k`` bytes."""
    cuts = np.flatnonzero(triggers % np.uint64(block) == 0) + WINDOW
    if len(cuts) > 1:  # of cuts close together only the first counts
        cuts = cuts[np.concatenate([[True], np.diff(cuts) > block // 8])]
    cuts = np.concatenate([[0], cuts[cuts < len(sums) - 1], [len(sums) - 1]])
    pieces = (np.diff(cuts) - 1) // (LONGEST_CHUNK * block) + 1
    if len(pieces) < pieces.sum():
        first = np.cumsum(pieces) - pieces
        steps = np.arange(pieces.sum()) - np.repeat(first, pieces)
        cuts = np.append(np.repeat(cuts[:-1], pieces) + steps * LONGEST_CHUNK * block, cuts[-1])
    # the difference of two sums still holds the chunk's place, which the power of the start removes
    start = cuts[:-1]
    far, near = np.divmod(start, _STEP)
    chunk = (sums[cuts[1:]] - sums[start]) * _DOWN[near]
    if far.any():
        jump = pow(int(_BASE), -_STEP, 1 << 64)
        chunk *= np.array([pow(jump, int(k), 1 << 64) for k in far], dtype=np.uint64)
    code = mix(chunk) >> np.uint64(52)
    return np.column_stack([_LETTERS[code >> np.uint64(6)], _LETTERS[code & np.uint64(63)]]).tobytes()


def fingerprint(text: str | None) -> str:
    """Fingerprint of a whole text; null is the empty text."""
    data = np.frombuffer((text or "").encode("utf-8"), dtype=np.uint8)
    block = SMALLEST_BLOCK
    while block * CHUNKS < len(data):
        block *= 2
    if not len(data):
        return f"{block}::"
    values = data.astype(np.uint64) + np.uint64(1)
    powers = _UP[: len(data)]
    if len(data) > _STEP:
        jumps = _powers(np.uint64(pow(int(_BASE), _STEP, 1 << 64)), len(data) // _STEP + 1)
        powers = (jumps[:, None] * _UP).ravel()[: len(data)]
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values * powers)])
    rolling = np.zeros(max(0, len(data) - WINDOW + 1), dtype=np.uint64)
    for k in range(WINDOW):
        rolling = rolling * np.uint64(0x100000001B3) + values[k : k + len(rolling)]
    triggers = mix(rolling)
    parts = [_signature(triggers, sums, size).decode("ascii") for size in (block, 2 * block)]
    return f"{block}:{parts[0]}:{parts[1]}"


def _common(a: str, b: str) -> int:
    """Chunks in the longest common subsequence, with one bit for each chunk of ``a``."""
    places: dict[str, int] = {}
    for k in range(0, len(a), 2):
        places[a[k : k + 2]] = places.get(a[k : k + 2], 0) | 1 << (k >> 1)
    every = (1 << (len(a) >> 1)) - 1
    rows = every
    for k in range(0, len(b), 2):
        match = rows & places.get(b[k : k + 2], 0)
        rows = (rows + match | rows - match) & every
    return (len(a) >> 1) - rows.bit_count()


def likeness(first: str, second: str) -> float:
    """How alike two fingerprints are, from 0 to 1.

    One less the share of chunks that must be inserted or deleted, at the
    smallest block size that both have; 0 if they have none in common.
    """
    if first == second:
        return 1.0
    block_a, *a = first.split(":")
    block_b, *b = second.split(":")
    a = {int(block_a) << k: signature for k, signature in enumerate(a)}
    b = {int(block_b) << k: signature for k, signature in enumerate(b)}
    shared = min(a.keys() & b.keys(), default=None)
    if shared is None or not a[shared] or not b[shared]:
        return 0.0
    return 4.0 * _common(a[shared], b[shared]) / (len(a[shared]) + len(b[shared]))


def with_start_of(text: str, other: str) -> str:
    """``text`` with its last third replaced by as many characters from the start of ``other``."""
    third = len(text) // 3
    return text[: len(text) - third] + other[:third]


_COLUMNS = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
    "edited_fingerprint string, near_edited double, near_next double"
)
_EDGES = f"{_COLUMNS}, edge string, text string"


def _compare(key, text: str, own: str, other: str, others: str) -> tuple:
    edited = with_start_of(text, other)
    digest = hashlib.sha256(edited.encode("utf-8")).hexdigest()
    changed = fingerprint(edited)
    return key, len(text), digest, own, changed, likeness(own, changed), likeness(own, others)


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each document with the one after it; the first and last texts are also handed on."""
    names = [part.split()[0] for part in _EDGES.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64(), pa.string(), pa.string()]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    held = None
    for rows in batches:
        out = []
        for key, text in zip(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist(), strict=True):
            text = text or ""
            own = fingerprint(text)
            if held is None:
                out.append((key, None, None, own, None, None, None, "first", text))
            else:
                out.append((*_compare(*held, text, own), None, None))
            held = key, text, own
        yield batch(out)
    if held is not None:
        yield batch([(held[0], None, None, held[2], None, None, None, "last", held[1])])


def compare_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprint each document, its edited text and the next document, by descending doc_id.

    Each text's last third is replaced by the start of the next document, and
    after the last document comes the first. Null texts are empty; a document
    alone is its own next one; rows of equal id follow each other in text
    order, null ids come last.

    Documents are range-partitioned by id and walked in order. Only the two
    outer texts of every partition are matched up afterwards.
    """
    small_batches(docs.sparkSession)
    order = [F.desc_nulls_last("doc_id"), F.asc("text")]
    walked = stored(
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(order[0])  # by id alone: the driver gets samples of the keys
        .sortWithinPartitions(*order)
        .mapInArrow(_walk, _EDGES)
        .withColumn("part", F.spark_partition_id()),
        "fingerprints",
    )
    edges = walked.where(F.col("edge").isNotNull()).select("part", "edge", "doc_id", "text", "fingerprint")
    firsts = edges.where("edge = 'first'").select(
        F.row_number().over(Window.orderBy("part")).alias("turn"),
        F.col("text").alias("next_text"), F.col("fingerprint").alias("next_fingerprint"),
    )
    count = firsts.count()
    lasts = edges.where("edge = 'last'").withColumn(
        "turn", F.row_number().over(Window.orderBy("part")) % max(1, count) + 1
    )

    def join_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in _COLUMNS.split(", ")]
        for rows in batches:
            found = [_compare(*row.values()) for row in rows.to_pylist()]
            if found:
                yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in found])

    ends = lasts.join(firsts, "turn").select("doc_id", "text", "fingerprint", "next_text", "next_fingerprint")
    inner = walked.where(F.col("edge").isNull()).drop("edge", "text", "part")
    return inner.unionByName(ends.mapInArrow(join_edges, _COLUMNS))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return compare_neighbours(open_table(spark, tables_dir, "documents"))
