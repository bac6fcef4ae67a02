"""Exact top-k search by inner product with multi-resolution segment statistics.

Vectors are cut into segments. The mean and deviation of each segment bound
how large an inner product can be (and so how near a vector can lie): for a
segment of length n it is at most ``n * (mean * mean + deviation * deviation)``.
Coarse segments rule out most candidates cheaply, finer ones most of the
rest, and only the survivors are multiplied out.

Queries go out in blocks of bounded size, each against all candidates. Every
task keeps the best of its own rows, and these are ranked per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.llm.storage import open_table, stored

SCALE = 1024
TOP_K = 10
QUERIES_PER_BLOCK = 4096
ROWS_AT_ONCE = 2048
SEGMENTS = (4, 16)
_BEST = "query_id long, vec_id long, score long"


def usable(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    good = F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    )
    return vector.isNotNull() & (F.size(vector) > 0) & good


def whole_numbers(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Components as floor(1024 * x), one row per vector; short vectors end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    at = column.offsets.to_numpy().astype(np.int64)
    values = np.floor(SCALE * column.values.to_numpy().astype(np.float64))[at[0] : at[-1]]
    size = np.diff(at)
    out = np.zeros((len(column), width))
    row = np.repeat(np.arange(len(column)), size)
    place = np.arange(len(values)) - np.repeat(at[:-1] - at[0], size)
    fits = place < width
    out[row[fits], place[fits]] = values[fits]
    return out


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of segments, scaled so that their dot product bounds the vectors'."""
    width = math.ceil(vectors.shape[1] / segments)
    padded = np.zeros((len(vectors), segments * width))
    padded[:, : vectors.shape[1]] = vectors
    cut = padded.reshape(len(vectors), segments, width)
    return np.hstack([cut.mean(axis=2), cut.std(axis=2)]) * math.sqrt(width)


class BlockSearch:
    """The best candidates so far of one block of queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.stats = [segment_statistics(vectors, n) for n in SEGMENTS]
        self.norms = np.linalg.norm(vectors, axis=1)
        self.floor = np.full(len(ids), -np.inf)
        self.best = np.empty((0, 3), dtype=np.int64)
        """Rows of query number, score and candidate id."""

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        slack = 1 + 1e-9 * np.outer(self.norms, np.linalg.norm(vectors, axis=1))
        bound = self.stats[0] @ segment_statistics(vectors, SEGMENTS[0]).T + slack
        bound[self.ids[:, None] == ids[None, :]] = -np.inf
        first = min(self.k, len(ids))
        near = np.argpartition(-bound, first - 1, axis=1)[:, :first]
        query, row = np.repeat(np.arange(len(self.ids)), first), near.ravel()
        self._score(query, row, ids, vectors, bound)
        bound[query, row] = -np.inf
        query, row = np.nonzero((bound >= self.floor[:, None]) & (bound > -np.inf))
        for stats, segments in zip(self.stats[1:], SEGMENTS[1:], strict=True):
            finer = segment_statistics(vectors, segments)
            keep = np.concatenate([
                np.einsum("ij,ij->i", stats[query[a : a + 65536]], finer[row[a : a + 65536]])
                + slack[query[a : a + 65536], row[a : a + 65536]] >= self.floor[query[a : a + 65536]]
                for a in range(0, len(query), 65536)
            ] or [np.empty(0, bool)])
            query, row = query[keep], row[keep]
        self._score(query, row, ids, vectors, bound)

    def _score(self, query, row, ids, vectors, bound) -> None:
        """Multiply out pairs and keep the ``k`` best of each query, ties to smaller ids."""
        real = bound[query, row] > -np.inf
        query, row = query[real], row[real]
        found = [self.best]
        for a in range(0, len(query), 65536):
            q, r = query[a : a + 65536], row[a : a + 65536]
            score = np.einsum("ij,ij->i", self.vectors[q].astype(np.int64), vectors[r].astype(np.int64))
            good = score >= self.floor[q]
            found.append(np.column_stack([q[good], score[good], ids[r[good]]]))
        rows = np.concatenate(found)
        rows = rows[np.lexsort((rows[:, 2], -rows[:, 1], rows[:, 0]))]
        start = np.searchsorted(rows[:, 0], rows[:, 0])
        rank = np.arange(len(rows)) - start
        self.best = rows[rank < self.k]
        last = rows[rank == self.k - 1]
        self.floor[last[:, 0]] = last[:, 1]


def top_matches(
    vectors: DataFrame,
    queries: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    k: int = TOP_K,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Returns query_id, rank, vec_id and score. A query never matches rows of
    its own id. Equal scores go to the smaller id. Of queries with the same id,
    only the smallest vector is searched for. Vectors that are null,
    empty or hold null or non-finite components take no part, on either side;
    fewer than ``k`` other vectors give fewer rows.
    """
    pick = lambda df: df.where(F.col(key).isNotNull() & usable(F.col(vector))).select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("v")
    )
    rows, asked = pick(vectors), pick(queries).groupBy("id").agg(F.min("v").alias("v"))
    spark = vectors.sparkSession
    blocks = max(1, math.ceil(asked.count() / queries_per_block))
    block_of = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    asked = stored(asked.withColumn("block", block_of).repartition("block"), "queries", by="block")
    parts = []
    for block in range(blocks):
        own = asked.where(F.col("block") == block).select("id", "v").toArrow()
        if not own.num_rows:
            continue
        width = max(own["v"].combine_chunks().value_lengths().to_pylist())
        held = spark.sparkContext.broadcast((own["id"].to_numpy(), whole_numbers(own["v"], width)))
        parts.append(stored(rows.mapInArrow(_search(held, width, k), _BEST), "block-matches"))
        held.unpersist()
    if not parts:
        parts = [spark.createDataFrame([], _BEST)]
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        reduce(DataFrame.unionAll, parts)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _search(held, width: int, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = BlockSearch(*held.value, k)
        for batch in batches:
            for a in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(a, ROWS_AT_ONCE)
                block.add(rows.column("id").to_numpy(), whole_numbers(rows.column("v"), width))
        best = block.best
        yield pa.RecordBatch.from_arrays(
            [pa.array(block.ids[best[:, 0]]), pa.array(best[:, 2]), pa.array(best[:, 1])],
            ["query_id", "vec_id", "score"],
        )

    return search


def embedding_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten best matches of every hundredth embedding among all others."""
    vectors = open_table(spark, tables_dir, "embeddings")
    return top_matches(vectors, vectors.where(F.col("vec_id") % 100 == 0))
