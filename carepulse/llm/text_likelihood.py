"""Log probability of every document under a model learned from the training documents.

Two things are learned from the corpus, and both grow with it: how often each
word occurs, and how often each passage does. Words are predicted bit by bit by
``word_mixing``, and ``word_contexts`` tells how much likelier the words before
make them. Passages end at words whose key has four zero bits, about
every sixteenth; a passage either repeats one of the other training documents or
is made of words, in the proportion in which training passages repeat.

Texts are tokenized once. Every batch of them is a block with a numbered list
of its distinct words and passages. These lists, not the texts, meet the lists
of other blocks, and each block then looks up its own numbers.

Blocks are larger than what is learned from them, so they take most of the disk:
once in a table, and once more when they meet their words. Hence a block's numbers
are compressed together, a word's code is kept once a block, and files and models
that a step leaves behind go before the next one begins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.llm.storage import open_table, shuffles_dropped, stored
from carepulse.llm.word_contexts import (
    CODES,
    DISTANCES,
    ContextMixer,
    WeightFit,
    contexts,
    count_codes,
    word_codes,
)
from carepulse.llm.word_mixing import (
    GATES,
    INPUTS,
    ROOT_BYTES,
    WORDS_AT_ONCE,
    BitMixer,
    TokenBytes,
    context_counts,
)
from carepulse.llm.words import distinct_spans, larger_batches, mix, small_batches, split_words, text_bytes

BLOCK_BYTES = 10 << 20
WORDS_PER_TASK = 500_000
PASSAGE_END = np.uint64(15)
CELLS_PER_ROW = 1 << 16
TOKENS_AT_ONCE = 1 << 19
_TEXTS = (
    "doc_ids array<long>, held_out array<boolean>, tokens binary, n_tokens binary, "
    "passages binary, n_passages binary, sizes binary, codes binary"
)
_BLOCK = f"block long, {_TEXTS}, word string, passage long, number int, seen int, times int, cells binary"
_SCORED_WORD = np.dtype([("number", "<u4"), ("seen", "<u8"), ("value", "<f4")])
END_CODE = word_codes(np.empty(0, np.uint8), np.zeros(1, np.int64), np.zeros(1, np.int64))[0]
_KINDS = {
    "long": pa.int64(), "binary": pa.binary(), "string": pa.string(), "int": pa.int32(),
    "array<long>": pa.list_(pa.int64()), "array<boolean>": pa.list_(pa.bool_()),
}


def _rows(n: int, schema: str, **columns) -> pa.RecordBatch:
    """A batch with the given columns; all others are null."""
    fields = [part.split() for part in schema.split(", ")]
    arrays = []
    for name, kind in fields:
        value = columns.get(name)
        arrays.append(pa.nulls(n, _KINDS[kind]) if value is None else pa.array(value, _KINDS[kind]))
    return pa.RecordBatch.from_arrays(arrays, [name for name, _ in fields])


def _pack(values: np.ndarray) -> bytes:
    """Numbers or records, compressed: all lowest bytes first, as the higher ones are mostly zeros."""
    raw = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def _unpack(packed: bytes, kind: str | np.dtype = "<u4") -> np.ndarray:
    raw = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)
    places = np.frombuffer(raw, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(places.T).view(kind).ravel()


def _tokens(texts: pa.ChunkedArray) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words and their codes, and all tokens' numbers and keys, and where each text's begin.

    Every text ends with the empty word, whose number comes after all others.
    """
    words = split_words(texts)
    keys, sample, number = distinct_spans(words.keys())
    data = words.data.tobytes()
    spans = zip(words.start[sample].tolist(), words.end[sample].tolist(), strict=True)
    names = [data[a:b].decode("utf-8") for a, b in spans]
    codes = np.append(word_codes(words.data, words.start[sample], words.end[sample]), END_CODE)
    first, ends = words.first + np.arange(len(words.first)), words.first[1:]
    del words, data
    tokens = np.insert(number, ends, len(names))
    return names, codes, tokens, np.append(keys, np.uint64(0))[tokens], first


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for all texts of a block, and one for each of its distinct words and passages.

    At the end come the counts of codes after their contexts, in parts.
    """
    followed = np.zeros((len(DISTANCES), CODES, CODES), dtype=np.int32)
    for turn, table in enumerate(larger_batches(batches, "text", BLOCK_BYTES)):
        if not table.num_rows:
            continue
        block = (TaskContext.get().partitionId() << 32) + turn
        held, ids = table["held_out"].to_numpy(), table["doc_id"].combine_chunks()
        names, codes, tokens, token_keys, first = _tokens(table["text"])
        del table
        learned = np.repeat(~held, np.diff(first))
        placed = codes[tokens]
        followed += count_codes(placed[learned], [c[learned] for c in contexts(placed, first[:-1], END_CODE)])
        del placed
        seen = np.bincount(tokens[learned], minlength=len(names) + 1)

        stop = np.flatnonzero(token_keys & PASSAGE_END == 0) + 1
        start = np.concatenate([[0], stop[:-1]]).astype(np.int64)
        token_keys += np.arange(len(tokens), dtype=np.uint64)
        token_keys -= np.repeat(start.astype(np.uint64), stop - start)
        joined = np.add.reduceat(mix(token_keys), start)
        del token_keys
        coded = pa.array(joined).dictionary_encode()
        passage = coded.indices.to_numpy()
        passage_first = np.searchsorted(start, first)
        passage_seen = np.bincount(passage[learned[start]], minlength=len(coded.dictionary))
        passage_times = np.bincount(passage, minlength=len(coded.dictionary))

        packed = {
            "tokens": tokens, "n_tokens": np.diff(first), "passages": passage, "n_passages": np.diff(passage_first),
            "sizes": stop - start,
        }
        yield _rows(
            1, _BLOCK, block=[block], doc_ids=[ids.to_pylist()], held_out=[held.tolist()], codes=[_pack(codes.astype("<u2"))],
            **{name: [_pack(values.astype("<u4"))] for name, values in packed.items()},
        )
        m = len(names) + 1
        yield _rows(m, _BLOCK, block=np.full(m, block), word=[*names, ""], number=np.arange(m), seen=seen)
        m = len(passage_seen)
        yield _rows(
            m, _BLOCK, block=np.full(m, block), passage=coded.dictionary.to_numpy().view(np.int64),
            number=np.arange(m), seen=passage_seen, times=passage_times,
        )
    if followed.any():
        parts = [_pack(part) for part in followed.reshape(-1, CELLS_PER_ROW)]
        yield _rows(len(parts), _BLOCK, number=np.arange(len(parts)), cells=parts)


def _add_followed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, cells in zip(batch.column("number").to_pylist(), batch.column("cells").to_pylist(), strict=True):
            sums[part] = sums.get(part, np.int64(0)) + _unpack(cells, "<i4")
    if sums:
        cells = [part.astype(np.float64).tobytes() for part in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array(cells)], ["number", "cells"])


def _each_row(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(batch.num_rows):
            yield batch.slice(at, 1).to_pylist()[0]


def train_contexts(blocks: DataFrame) -> ContextMixer:
    """Counts of all training words after their contexts, and weights fitted to all of them.

    The tables have a fixed size, whatever the number of words.
    """
    cells = (
        blocks.where("cells is not null").select("number", "cells").repartition("number")
        .mapInArrow(_add_followed, "number int, cells binary").toArrow().sort_by("number")
    )
    if not cells.num_rows:
        return ContextMixer(np.zeros((len(DISTANCES), CODES, CODES)))
    counts = np.frombuffer(b"".join(cells["cells"].to_pylist())).reshape(len(DISTANCES), CODES, CODES)
    fit = WeightFit(counts)
    held = blocks.sparkSession.sparkContext.broadcast(fit)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for texts in _each_row(batches):
            codes = _unpack(texts["codes"], "<u2").astype(np.int32)[_unpack(texts["tokens"])]
            sizes = _unpack(texts["n_tokens"]).astype(np.int64)
            learned = np.repeat(~np.array(texts["held_out"]), sizes)
            before = contexts(codes, np.cumsum(sizes) - sizes, END_CODE)
            counted = held.value.count(codes[learned], [context[learned] for context in before])
            total = counted if total is None else total + counted
        if total is not None:
            yield _in_parts(total)

    counted = (
        blocks.where("tokens is not null").select("held_out", "tokens", "n_tokens", "codes")
        .mapInArrow(count, "part int, cells binary")
        .repartition("part").mapInArrow(_add_cells, "part int, cells binary").toArrow().sort_by("part")
    )
    held.destroy()
    return ContextMixer(counts, fit.weights(np.frombuffer(b"".join(counted["cells"].to_pylist()))))


def _whole_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of sorted words that end between two words with different first bytes."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= WORDS_AT_ONCE:
            table = pa.Table.from_batches(held)
            last = pc.binary_slice(held[-1]["word"].cast(pa.binary()), 0, ROOT_BYTES).to_pylist()
            cut = next((k for k in range(len(last) - 1, 0, -1) if last[k] != last[k - 1]), 0)
            cut += (len(table) - len(last)) * (cut > 0)
            if cut:
                yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _in_parts(total: np.ndarray) -> pa.RecordBatch:
    parts = [part.tobytes() for part in total.reshape(-1, CELLS_PER_ROW)]
    return pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts)], ["part", "cells"])


def _count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for table in _whole_roots(batches):
        counts = context_counts(TokenBytes(table["word"], table["seen"].to_numpy()))
        total = counts if total is None else total + counts
    if total is not None:
        yield _in_parts(total)


def _add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, cells in zip(batch.column("part").to_pylist(), batch.column("cells").to_pylist(), strict=True):
            sums[part] = sums.get(part, 0) + np.frombuffer(cells)
    if sums:
        parts = [cells.tobytes() for cells in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array(parts)], ["part", "cells"])


def train_mixer(words: DataFrame) -> BitMixer:
    """Context counts and mixing weights from all ``words`` (word, seen), which are stored sorted.

    The tables and weights have a fixed size, whatever the number of words.
    """
    spark = words.sparkSession
    tasks = max(1, math.ceil(words.count() / WORDS_PER_TASK))
    sorted_words = words.coalesce(tasks)
    cells = (
        sorted_words.mapInArrow(_count_contexts, "part int, cells binary")
        .repartition("part").mapInArrow(_add_cells, "part int, cells binary").toArrow().sort_by("part")
    )
    if not cells.num_rows:
        return BitMixer(np.zeros(len(context_counts(TokenBytes(pa.array([""]), np.zeros(1))))))
    mixer = BitMixer(np.frombuffer(b"".join(cells["cells"].to_pylist())))
    held = spark.sparkContext.broadcast(mixer)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = BitMixer.__new__(BitMixer)
        own.__dict__.update(held.value.__dict__)
        curvature, tokens = np.zeros((GATES, INPUTS, INPUTS)), 0
        for table in _whole_roots(batches):
            seen = table["seen"].to_numpy()
            own.learn(TokenBytes(table["word"], seen), curvature)
            tokens += int(seen.sum())
        yield pa.RecordBatch.from_arrays(
            [pa.array([own.weights.ravel().tolist()]), pa.array([tokens], pa.int64())], ["weights", "tokens"]
        )

    learned = sorted_words.mapInArrow(learn, "weights array<double>, tokens long").where("tokens > 0").toArrow()
    held.destroy()
    if learned.num_rows:
        weights = np.array(learned["weights"].to_pylist())
        mixer.weights = np.average(weights, axis=0, weights=learned["tokens"].to_numpy()).reshape(GATES, INPUTS)
    return mixer


def code_shares(words: DataFrame, held, shares: np.ndarray) -> np.ndarray:
    """Log10 probability that a word has each code, by the word model and all ``words``.

    What the model keeps for new words is dealt by the codes' ``shares`` of the tokens.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CODES)
        for table in _whole_roots(batches):
            data, at = text_bytes(table["word"])
            logs = held.value.log10(TokenBytes(table["word"], table["seen"].to_numpy()))
            total += np.bincount(word_codes(data, at[:-1], at[1:]), 10**logs, CODES)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CODES), pa.int32()), pa.array(total)], ["code", "share"])

    tasks = max(1, math.ceil(words.count() / WORDS_PER_TASK))
    sums = words.coalesce(tasks).mapInArrow(add, "code int, share double").groupBy("code").agg(F.sum("share").alias("share"))
    known = sums.toArrow().sort_by("code")["share"].to_numpy()
    return np.log10(known + max(0.0, 1 - known.sum()) * 10**shares).astype(np.float32)


def _score_words(held):
    """The count and log probability of every block's words, each distinct word computed once.

    A block's words are packed together.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_roots(batches):
            coded = table["word"].combine_chunks().dictionary_encode()
            word = coded.indices.to_numpy()  # sorted rows give sorted numbers
            seen = np.bincount(word, weights=table["seen"].to_numpy(), minlength=len(coded.dictionary))
            logs = held.value.log10(TokenBytes(coded.dictionary, seen))
            block, number = table["block"].to_numpy(), table["number"].to_numpy()
            scored = np.empty(len(word), _SCORED_WORD)
            scored["number"], scored["seen"], scored["value"] = number, seen[word], logs[word]
            order = np.lexsort((number, block))
            block, scored = block[order], scored[order]
            cuts = np.flatnonzero(np.diff(block, prepend=-1))
            packed = [_pack(scored[a:b]) for a, b in zip(cuts, [*cuts[1:], len(block)], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(block[cuts]), pa.array(packed, pa.binary())], ["block", "words"])

    return score


_RESULT = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


def _score_documents(train_tokens: int, train_words: int, train_passages: int, repeated: float, held):
    """Look up each block's words and passages, then add up its documents."""
    unit = math.log10(train_tokens + 0.1 * (train_words + 1))
    rest, again = math.log10(1 - repeated), math.log10(repeated)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, words, heard = None, [], []
        for batch in batches:
            kinds = batch.column("kind").to_numpy()
            blocks = batch.column("block").to_numpy()
            cuts = np.flatnonzero((np.diff(kinds) != 0) | (np.diff(blocks) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(kinds)], strict=True):
                if a == b:
                    continue
                if blocks[a] != block:
                    block, words, heard = blocks[a], [], []
                rows = batch.slice(a, b - a)
                if kinds[a] == 0:
                    words += [_unpack(packed, _SCORED_WORD) for packed in rows.column("words").to_pylist()]
                elif kinds[a] == 1:
                    heard.append(np.array([rows.column(c).to_numpy() for c in ("number", "seen")]))
                else:
                    yield from texts(rows, np.concatenate(words), np.hstack([np.empty((2, 0), np.int64), *heard]))

    def texts(row: pa.RecordBatch, words: np.ndarray, heard: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Score the texts of a block, some at a time."""
        words = words[np.argsort(words["number"])]
        seen, logs = words["seen"].astype(np.int64), words["value"]
        codes = _unpack(row.column("codes")[0].as_py(), "<u2")
        tokens, n_tokens, passages, n_passages, sizes = (
            _unpack(row.column(c)[0].as_py()).astype(np.int64)
            for c in ("tokens", "n_tokens", "passages", "n_passages", "sizes")
        )
        times = np.zeros(max(passages.max(), heard[0].max(initial=0)) + 1, np.int64)
        times[heard[0]] = heard[1]
        ids, held_out = (row.column(c)[0].values for c in ("doc_ids", "held_out"))
        token_at, passage_at = (np.concatenate([[0], np.cumsum(n)]) for n in (n_tokens, n_passages))
        cuts = np.flatnonzero(np.diff(token_at[:-1] // TOKENS_AT_ONCE, prepend=-1))
        for a, b in zip(cuts, [*cuts[1:], len(ids)], strict=True):
            own, said = tokens[token_at[a] : token_at[b]], slice(passage_at[a], passage_at[b])
            columns = documents(
                seen[own], logs[own], codes[own].astype(np.int32), n_tokens[a:b],
                passages[said], times[passages[said]], n_passages[a:b], sizes[said],
                ~held_out[a:b].to_numpy(zero_copy_only=False),
            )
            yield pa.RecordBatch.from_arrays(
                [ids[a:b], held_out[a:b], *map(pa.array, columns)], [part.split()[0] for part in _RESULT.split(", ")]
            )

    def documents(seen, logs, codes, n_tokens, passages, times, n_passages, sizes, learned) -> list[np.ndarray]:
        first = np.cumsum(n_tokens) - n_tokens
        known = np.add.reduceat((seen > 0).astype(np.int64), first)
        base = np.add.reduceat(np.log10(seen + 0.1), first) - n_tokens * unit
        placed = np.minimum(logs + held.value.gains(codes, contexts(codes, first, END_CODE)), 0)
        spelled = np.add.reduceat(placed, np.cumsum(sizes) - sizes) + rest
        # a training document recalls the passages of others, not its own
        text = np.repeat(np.arange(len(n_passages)), n_passages)
        _, which, own = np.unique(text * (passages.max() + 1) + passages, return_inverse=True, return_counts=True)
        times = np.maximum(times - np.where(learned[text], own[which], 0), 0)
        with np.errstate(divide="ignore"):
            recalled = again + np.log10(times / max(1, train_passages))
        high = np.maximum(spelled, recalled)
        total = high + np.log10(10 ** (spelled - high) + 10 ** (recalled - high))
        score = np.add.reduceat(total, np.cumsum(n_passages) - n_passages)
        return [n_tokens, known, np.full(len(known), train_tokens), base, score]

    return score


def score_documents(docs: DataFrame, held_out: str = "crc32(cast(doc_id as string)) % 10 = 0") -> DataFrame:
    """Log10 probability of each text of ``docs`` (doc_id, text), and that of plain word counts.

    Documents for which ``held_out`` is true are never learned from, nor are
    those without an id. Null texts are empty; they still have their end as a
    token. Repeated rows count each time.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.expr(held_out), F.lit(True)).alias("held_out"), "text"
    )
    with shuffles_dropped(docs.sparkSession):
        blocks = stored(texts.mapInArrow(_blocks, _BLOCK), "text-blocks")
        scored, passages, learned = _learn(blocks)
    columns = ["block", "kind", *(part.split()[0] for part in _TEXTS.split(", "))]
    return (
        scored.withColumn("kind", F.lit(0))
        .unionByName(passages.select("block", F.lit(1).alias("kind"), "number", "seen"), allowMissingColumns=True)
        .unionByName(
            blocks.where("tokens is not null").withColumn("kind", F.lit(2)).select(columns), allowMissingColumns=True
        )
        .repartition("block").sortWithinPartitions("block", "kind")
        .mapInArrow(_score_documents(*learned), _RESULT)
    )


def _learn(blocks: DataFrame) -> tuple[DataFrame, DataFrame, tuple]:
    """Each block's words with their scores, its passages that others have too, and what else scores need."""
    spark = blocks.sparkSession
    root = F.substring(F.col("word").cast("binary"), 1, ROOT_BYTES)
    own_words = blocks.where("word is not null")
    # only training words, in a set number of parts, so that held-out texts change nothing that is learned
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    words = stored(
        own_words.where("seen > 0").select(root.alias("root"), "word", "seen").repartition(parts, "root")
        .groupBy("root", "word").agg(F.sum("seen").alias("seen")).sortWithinPartitions("word").drop("root"),
        "words",
    )
    same = Window.partitionBy("passage")
    passages = stored(
        blocks.where("passage is not null").select("passage", "block", "number", "seen", "times")
        .withColumns({"seen": F.sum("seen").over(same), "times": F.sum("times").over(same), "own": F.col("seen")})
        .where("times > 1").select("block", "number", "seen", "own"),
        "passages",
    )
    known = words.agg(F.sum("seen"), F.count("*")).first()
    # a passage that occurs once would be new without its own document
    heard = blocks.where("passage is not null").agg(F.sum("seen")).first()[0] or 0
    again = passages.where("seen > 1").agg(F.sum("own")).first()[0] or 0
    repeated = min(0.99, max(1e-4, again / max(1, heard)))
    mixer = spark.sparkContext.broadcast(train_mixer(words))
    by_context = train_contexts(blocks)
    if known[0]:
        by_context.shares = code_shares(words, mixer, by_context.shares)
    scored = stored(
        own_words.select("word", "block", "number", "seen").repartition(root).sortWithinPartitions("word")
        .mapInArrow(_score_words(mixer), "block long, words binary"),
        "word-scores",
    )
    mixer.destroy()
    return scored, passages, (known[0] or 0, known[1] or 0, heard, repeated, spark.sparkContext.broadcast(by_context))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document."""
    return score_documents(open_table(spark, tables_dir, "documents"))
