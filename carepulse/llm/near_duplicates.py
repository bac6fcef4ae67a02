"""Groups of near-duplicate documents by SuperMinHash, banding and union-find.

1. A document's set holds its distinct five-word shingles. Documents with the
   same set are one class and are compared once.
2. SuperMinHash gives each class a signature: every shingle walks through its
   own random permutation of the slots and offers ever larger values, so slots
   are correlated, estimates vary less than with independent hashes, and the
   walk stops as soon as no slot can improve.
3. Classes that agree on a band of slots are candidates. Within a bucket each
   is compared with the bucket's leader first, which joins most of a group of
   copies without making its pairs. Where members are still apart after that,
   signatures are compared block by block, and those that agree well enough are
   verified on the spot.
4. Candidates are verified on full shingle sets.
5. Verified links are merged by union-find: smaller ids become parents, and
   paths are halved until every document points to its group's smallest id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.storage import open_table, stored
from carepulse.llm.words import gather_lists, larger_batches, mix, small_batches, split_words

SHINGLE_WORDS = 5
MIN_SIMILARITY = 85
"""In percent of the union, where a caller names no other limit."""
SLOTS = 120
MISSED = 1e-4
"""Pairs at the limit that may share no band, as a part of all."""
STANDARD_ERRORS = 4.5
"""How far below the limit the share of equal slots may lie for a pair to be verified."""
BITMAP_BITS = 26
ROWS_PER_PART = 512
"""Larger buckets are cut into parts of about this many rows, which meet in pairs."""

_FACTORS = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)
_BITS = np.uint64(48)
_LOW = np.uint64((1 << 48) - 1)
_HALF = np.uint64(32)
_MOST_TEXTS = 1 << 15


def band_rows(min_similarity: int) -> int:
    """Slots in a band: as many as a limit in percent allows without missing more pairs than ``MISSED``."""
    share = min_similarity / 100
    fitting = (n for n in range(1, SLOTS + 1) if SLOTS % n == 0 and (1 - share**n) ** (SLOTS // n) < MISSED)
    return max(fitting, default=1)


def least_agreement(min_similarity: int) -> int:
    """Number of equal slots from which a pair is verified."""
    share = min_similarity / 100
    return math.ceil(SLOTS * share - STANDARD_ERRORS * math.sqrt(SLOTS * share * (1 - share)))


def shingle_sets(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts in a row, as 48-bit keys, and where each text's begin.

    A text of fewer than five words is one shingle; one without words has none.
    """
    if len(texts) > _MOST_TEXTS:
        raise ValueError(f"at most {_MOST_TEXTS} texts at once")
    words = split_words(texts)
    keys, counts = words.keys(), words.counts()
    text = words.text_of()
    place = np.arange(len(keys)) - words.first[:-1][text]
    joined = np.zeros(len(keys), dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        part = keys[k:] * _FACTORS[k]
        part[place[k:] < k] = 0  # the next text's words; only the starts of short texts meet them
        joined[: len(part)] += part
    full = place <= counts[text] - SHINGLE_WORDS
    short = (place == 0) & (counts[text] < SHINGLE_WORDS)
    joined[short] += counts[text[short]].astype(np.uint64)
    use = full | short
    row = np.sort(text[use].astype(np.uint64) << _BITS | mix(joined[use]) >> np.uint64(16))
    if len(row):
        row = row[np.concatenate([[True], row[1:] != row[:-1]])]
    return row & _LOW, np.searchsorted(row >> _BITS, np.arange(len(texts) + 1).astype(np.uint64))


def super_minhash(shingles: np.ndarray, first: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash signatures, one row for each set. Empty sets keep the largest value."""
    n = len(first) - 1
    signature = np.full((n, slots), np.iinfo(np.uint64).max, dtype=np.uint64)
    owner = np.repeat(np.arange(n), np.diff(first))
    picks: list[np.ndarray] = []
    for step in range(slots):
        if not len(shingles):
            break
        random = mix(shingles ^ mix(np.array([step + 1], dtype=np.uint64)))
        pick = step + ((random & np.uint64(0xFFFFFFFF)) * np.uint64(slots - step) >> _HALF).astype(np.int64)
        slot = pick.copy()
        for earlier in range(step - 1, -1, -1):  # undo the swaps of a permutation that is never stored
            slot[slot == picks[earlier]] = earlier
        picks.append(pick)
        np.minimum.at(signature.ravel(), owner * slots + slot, np.uint64(step) << _HALF | random >> _HALF)
        going = (signature.max(axis=1) >= np.uint64(step + 1) << _HALF)[owner]
        if not going.all():
            shingles, owner = shingles[going], owner[going]
            picks = [pick[going] for pick in picks]
    return signature


_SKETCH = (
    "doc_id long, n_shingles long, first_digest long, second_digest long, bands array<long>, slots binary"
)


def _sketch(rows: int):
    """Set size, a 128-bit digest of the set, keys of bands of ``rows`` slots, and one byte of each slot."""
    bands = SLOTS // rows

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in larger_batches(batches, "text", 8 << 20, _MOST_TEXTS):
            shingles, first = shingle_sets(table["text"])
            signature = super_minhash(shingles, first)
            band = np.zeros((len(signature), bands), dtype=np.uint64) + np.arange(bands, dtype=np.uint64)
            for k in range(rows):
                band = mix(band ^ signature[:, k::rows])
            sums = []
            for salt in (1, 2):
                total = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles + (np.uint64(salt) << _BITS)))])
                sums.append(pa.array((total[first[1:]] - total[first[:-1]]).view(np.int64)))
            places = np.arange(len(band) + 1)
            lists = pa.ListArray.from_arrays(pa.array(places * bands, pa.int32()), pa.array(band.ravel().view(np.int64)))
            slots = pa.Array.from_buffers(
                pa.binary(), len(band),
                [None, pa.py_buffer((places * SLOTS).astype(np.int32)), pa.py_buffer(signature.astype(np.uint8).tobytes())],
            )
            yield pa.RecordBatch.from_arrays(
                [table["doc_id"].combine_chunks(), pa.array(np.diff(first), pa.int64()), *sums, lists, slots],
                ["doc_id", "n_shingles", "first_digest", "second_digest", "bands", "slots"],
            )

    return sketch


def _sets_of(held):
    """Shingle sets of the documents whose bit is set in a bitmap of hashed ids."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("place").to_numpy()
            marked = held.value[place >> 6] >> (place & 63).astype(np.uint64) & np.uint64(1) > 0
            rows = batch.filter(pa.array(marked))
            shingles, first = shingle_sets(rows.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(shingles.view(np.int64)))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), lists], ["id", "shingles"])

    return sets


def shingle_sets_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Shingle sets (id, shingles) of at least the documents in ``ids`` (id).

    The ids travel as a bitmap of fixed size, so no text is shuffled to find
    them. Other documents that share a bit get a set too, which does no harm.
    """
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(1 << BITMAP_BITS))
    marks = (
        ids.select(place("id").alias("place"))
        .groupBy(F.expr("place div 64").alias("cell"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(1 << BITMAP_BITS - 6, dtype=np.uint64)
    bitmap[marks["cell"].to_numpy()] = marks["bits"].to_numpy().view(np.uint64)
    held = docs.sparkSession.sparkContext.broadcast(bitmap)
    placed = docs.where("doc_id is not null").select("doc_id", "text", place("doc_id").alias("place"))
    return placed.mapInArrow(_sets_of(held), "id long, shingles array<long>")


def _alike(min_similarity: int):
    """Verified pairs with different roots within each cell of a bucket, where signatures agree.

    Rows come sorted by bucket and cell; only one cell is held at a time.
    """
    agreement = least_agreement(min_similarity)

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(cell: pa.Table) -> pa.RecordBatch:
            ids, roots, sizes, part = (cell[c].to_numpy() for c in ("id", "root", "n_shingles", "part"))
            slots = np.frombuffer(b"".join(cell["slots"].to_pylist()), np.uint8).reshape(-1, SLOTS)
            lists = cell["shingles"].combine_chunks()
            first, shingles = lists.offsets.to_numpy(), lists.values.to_numpy()
            low, high = cell["low"][0].as_py(), cell["high"][0].as_py()
            left, right = np.flatnonzero(part == low), np.flatnonzero(part == high)
            found = []
            step = max(1, 200_000 // max(1, len(right)))
            for a in range(0, len(left), step):
                some = left[a : a + step]
                apart = roots[some][:, None] != roots[right]
                if low == high:
                    apart &= ids[some][:, None] < ids[right]
                one, two = np.nonzero(apart)
                one, two = some[one], right[two]
                near = 100 * np.minimum(sizes[one], sizes[two]) >= min_similarity * np.maximum(sizes[one], sizes[two])
                one, two = one[near], two[near]
                near = (slots[one] == slots[two]).sum(axis=1) >= agreement
                one, two = one[near], two[near]
                for own in np.unique(one):
                    others = two[one == own]
                    mine = shingles[first[own] : first[own + 1]]
                    theirs = gather_lists(shingles, first, others)
                    common = mine[np.minimum(np.searchsorted(mine, theirs), len(mine) - 1)] == theirs
                    both = np.add.reduceat(common.astype(np.int64), np.cumsum(sizes[others]) - sizes[others])
                    linked = others[100 * both >= min_similarity * (sizes[own] + sizes[others] - both)]
                    found.append(np.column_stack([np.full(len(linked), ids[own]), ids[linked]]))
            found = np.sort(np.concatenate(found or [np.empty((0, 2), np.int64)]), axis=1)
            return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

        held: list[pa.RecordBatch] = []
        cell = None
        for batch in batches:
            keys = np.column_stack([batch.column(c).to_numpy() for c in ("band", "low", "high")])
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), batch.num_rows]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if a == b:
                    continue
                if held and tuple(keys[a]) != cell:
                    yield pairs(pa.Table.from_batches(held))
                    held = []
                cell = tuple(keys[a])
                held.append(batch.slice(a, b - a))
        if held:
            yield pairs(pa.Table.from_batches(held))

    return alike


def verified(sets: DataFrame, pairs: DataFrame, min_similarity: int = MIN_SIMILARITY) -> DataFrame:
    """Those ``pairs`` (a, b) whose shingle sets (id, shingles) are similar enough."""
    one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a"))
    two = sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    either = F.size("set_a") + F.size("set_b") - both
    return pairs.join(one, "a").join(two, "b").where(100 * both >= min_similarity * either).select("a", "b")


def _links(docs: DataFrame, classes: DataFrame, min_similarity: int) -> DataFrame:
    """Verified links between classes (id, n_shingles, bands, slots) of different sets."""
    members = classes.select("id", F.explode("bands").alias("band"))
    # a leader of its own for each band joins more of a large group than one leader for all
    leader = F.min_by("id", F.xxhash64("id", "band"))
    buckets = members.groupBy("band").agg(leader.alias("leader"), F.count("*").alias("n")).where("n > 1")
    led = stored(members.join(buckets, "band"), "buckets")
    sets = stored(shingle_sets_of(docs, led), "shingle-sets")
    to_leader = led.where("id <> leader").select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct()
    links = stored(verified(sets, to_leader, min_similarity), "links")
    roots = smallest_members(links)
    rooted = led.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    apart = rooted.groupBy("band").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most")
    parts = F.ceil(F.col("n") / ROWS_PER_PART)
    cells = (
        rooted.join(apart.select("band"), "band")
        .withColumn("part", F.pmod(F.xxhash64("id"), parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        .select("band", "id", "root", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
        .join(classes.select("id", "n_shingles", "slots"), "id")
        .join(sets, "id")
        .repartition("band", "low", "high")
        .sortWithinPartitions("band", "low", "high")
    )
    return links.unionAll(cells.mapInArrow(_alike(min_similarity), "a long, b long"))


def smallest_members(links: DataFrame) -> DataFrame:
    """For each id in ``links`` (a, b), the smallest id that it is linked with directly or through others.

    Returns id and root, without ids that are their own root. Distributed
    union-find: every id points to its smallest known relative, other
    relatives are linked to that one, and pointers skip a step each round.
    """
    links = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root")).distinct(),
        "links",
    )
    while True:
        parent = links.groupBy("id").agg(F.min("root").alias("root"))
        up = parent.select(F.col("id").alias("root"), F.col("root").alias("above"))
        jumped = parent.join(up, "root", "left").select("id", F.coalesce("above", "root").alias("root"), F.col("above").isNotNull().alias("moved"))
        other = (
            links.join(parent.withColumnRenamed("root", "least"), "id")
            .where("root <> least").select(F.col("root").alias("id"), F.col("least").alias("root"), F.lit(True).alias("moved"))
        )
        links = stored(
            jumped.unionAll(other).groupBy("id", "root").agg(F.max("moved").alias("moved")), "links"
        )
        if links.where("moved").isEmpty():
            return links.select("id", "root")


def near_duplicate_groups(docs: DataFrame, min_similarity: int = MIN_SIMILARITY) -> DataFrame:
    """Group of each row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id and kept.

    Documents are linked if their shingle sets share at least ``min_similarity``
    percent of their union.
    ``component_id`` is the smallest doc_id that a document is linked with,
    directly or through others, and ``kept`` marks the document of that id.
    Documents without words are linked with nothing. Rows of equal doc_id
    should be equal; they get equal results. Rows without a doc_id are kept
    and never linked.
    """
    small_batches(docs.sparkSession)
    sketches = stored(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_sketch(band_rows(min_similarity)), _SKETCH), "sketches"
    )
    same = ["n_shingles", "first_digest", "second_digest"]
    firsts = sketches.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("id"))
    firsts = stored(firsts, "classes")
    details = sketches.select(F.col("doc_id").alias("id"), "bands", "slots").join(firsts.select("id", "n_shingles"), "id")
    classes = stored(details.dropDuplicates(["id"]), "class-sketches")
    roots = smallest_members(_links(docs.withColumn("doc_id", F.col("doc_id").cast("long")), classes, min_similarity))
    component = F.coalesce("root", "id", "doc_id")
    return (
        sketches.select("doc_id", *same)
        .join(firsts.join(roots, "id", "left"), same, "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(open_table(spark, tables_dir, "documents"))
