"""Toxicity scores from confirmed toxic examples and unlabelled text.

Only some toxic documents are known; the rest of the corpus is unlabelled and
holds toxic documents too. A linear classifier is trained with the
non-negative risk estimator for positive and unlabelled data: the unlabelled
risk is corrected by the known share of toxic documents, and never pushed
below zero, which would be overfitting.

A document's features are the distinct words and word beginnings that occur
clearly more often in toxic documents than elsewhere. The training sample is
bounded by ``MAX_TOXIC`` and ``MAX_UNLABELLED`` documents; scoring reads every
whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.storage import open_table, stored
from carepulse.llm.word_tokens import split_tokens
from carepulse.llm.words import (
    Words,
    distinct_spans,
    larger_batches,
    lower_case,
    mix,
    small_batches,
    span_keys,
    text_bytes,
)

MAX_TOXIC = 4000
MAX_UNLABELLED = 12000
THRESHOLD = 0.3
BEGINNINGS = (4, 5, 6)
"""Lengths in bytes of the word beginnings used beside whole words."""
MIN_TOXIC_DOCS = 3
MIN_EVIDENCE = 4.5
"""How many standard errors more frequent a feature must be in toxic documents."""


@dataclass
class ToxicityModel:
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
        text, feature = known_features(texts, self.features)
        total = np.bincount(text, weights=self.weights[feature], minlength=len(texts))
        return 1 / (1 + np.exp(-(total + self.bias)))


def _words(texts: pa.Array | pa.ChunkedArray) -> Words:
    data, at = text_bytes(texts)
    return split_tokens(lower_case(data), at)


def _word_features(words: Words, sample: np.ndarray) -> np.ndarray:
    """Feature keys of some words: the word itself and its beginnings."""
    start, end = words.start[sample], words.end[sample]
    columns = [mix(span_keys(words.data, start, end))]
    for size in BEGINNINGS:
        part = span_keys(words.data, start, np.minimum(end, start + size))
        columns.append(mix(part ^ np.uint64(size)))
    return np.column_stack(columns)


def known_features(texts: pa.Array | pa.ChunkedArray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of text number and feature number, for features in the sorted ``known``."""
    none = np.empty(0, np.int64)
    words = _words(texts)
    if not len(words.start) or not len(known):
        return none, none
    _, sample, number = distinct_spans(words.keys())
    keys = _word_features(words, sample)
    place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    hit = known[place] == keys
    at = np.flatnonzero(hit.any(axis=1)[number])
    text = np.repeat(words.text_of()[at], keys.shape[1])
    feature, real = place[number[at]].ravel(), hit[number[at]].ravel()
    pairs = np.unique(text[real] * len(known) + feature[real])
    return pairs // len(known), pairs % len(known)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers of toxic and of unlabelled sample documents with each feature."""
    for table in larger_batches(batches, "text"):
        words = _words(table["text"])
        if not len(words.start):
            continue
        _, sample, number = distinct_spans(words.keys())
        pairs = np.unique(words.text_of() * len(sample) + number)
        text, word = pairs // len(sample), pairs % len(sample)
        keys, feature = np.unique(_word_features(words, sample), return_inverse=True)
        feature = feature.reshape(len(sample), -1)
        pairs = np.unique(
            np.repeat(text, feature.shape[1]) * len(keys) + feature[word].ravel()
        )
        text, feature = pairs // len(keys), pairs % len(keys)
        counts = [
            np.bincount(feature, weights=table[role].to_numpy()[text], minlength=len(keys))
            for role in ("toxic", "unlabelled")
        ]
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.view(np.int64)), *(pa.array(c.astype(np.int64)) for c in counts)],
            ["feature", "toxic", "unlabelled"],
        )


def fit_non_negative(
    rows: np.ndarray, features: np.ndarray, toxic: np.ndarray, unlabelled: np.ndarray,
    n_features: int, prior: float, steps: int = 600, rate: float = 0.05, decay: float = 1e-3,
) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative positive-unlabelled logistic risk.

    ``rows`` and ``features`` list which document has which feature; ``toxic``
    and ``unlabelled`` mark the documents of either sample. The bias is the
    log odds of being toxic for a document without any feature, by Bayes' rule.
    """
    n = len(toxic)
    share_p, share_u = toxic / max(1, toxic.sum()), unlabelled / max(1, unlabelled.sum())
    plain = np.bincount(rows, minlength=n) == 0
    missed = (plain @ toxic + 0.5) / (toxic.sum() + 1)
    usual = (plain @ unlabelled + 0.5) / (unlabelled.sum() + 1)
    base = min(0.5, prior * missed / usual)
    bias = np.log(base / (1 - base))
    weights = np.zeros(n_features)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        z = np.bincount(rows, weights=weights[features], minlength=n) + bias
        p = 1 / (1 + np.exp(-z))
        as_clean = np.logaddexp(0, z)
        rest = share_u @ as_clean - prior * (share_p @ as_clean)
        slope = -prior * share_p * (1 - p)
        if rest >= 0:
            slope += share_u * p - prior * share_p * p
        gradient = np.bincount(features, weights=slope[rows], minlength=n_features)
        gradient += decay * prior * weights
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.999 * spread + 0.001 * gradient**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return weights, float(bias)


def in_training(key: Column) -> Column:
    """Whether a document's label may be learned from; a quarter of them is held out."""
    return F.crc32(key.cast("string")) % 4 != 2


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_toxic: int = MAX_TOXIC, max_unlabelled: int = MAX_UNLABELLED
) -> ToxicityModel:
    """Train on ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Rows without a key or label are left out. Without a toxic example in
    ``docs``, every document later gets the same low score.
    """
    small_batches(docs.sparkSession)
    labels = labels.where(F.col("toxic").isNotNull() & in_training(F.col("doc_id")))
    by_hash = F.xxhash64(F.lit("sample"), "doc_id")
    known = labels.agg(F.avg((F.col("toxic") == 1).cast("double")), F.count("*")).first()
    prior = min(0.9, max(1e-4, known[0] or 0.0))
    positive = labels.where("toxic = 1").select("doc_id").orderBy(by_hash, "doc_id").limit(max_toxic)
    others = docs.where(in_training(F.col("doc_id"))).select("doc_id").orderBy(by_hash, "doc_id").limit(max_unlabelled)
    roles = (
        positive.select("doc_id", F.lit(1.0).alias("toxic"), F.lit(0.0).alias("unlabelled"))
        .unionAll(others.select("doc_id", F.lit(0.0), F.lit(1.0)))
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"), F.max("unlabelled").alias("unlabelled"))
    )
    sample = stored(
        docs.select("doc_id", "text").join(F.broadcast(roles), "doc_id").select("text", "toxic", "unlabelled"),
        "toxicity-sample",
    )
    sizes = sample.agg(F.sum("toxic"), F.sum("unlabelled")).first()
    n_toxic, n_unlabelled = sizes[0] or 0.0, sizes[1] or 0.0
    if not n_toxic or not n_unlabelled:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), float(np.log(prior / (1 - prior))))
    in_toxic, elsewhere = F.col("toxic") / n_toxic, F.col("unlabelled") / n_unlabelled
    overall = (F.col("toxic") + F.col("unlabelled")) / (n_toxic + n_unlabelled)
    error = F.sqrt(overall * (1 - overall) * (1 / n_toxic + 1 / n_unlabelled))
    telling = (
        sample.mapInArrow(_count_features, "feature long, toxic long, unlabelled long")
        .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("unlabelled").alias("unlabelled"))
        .where((F.col("toxic") >= MIN_TOXIC_DOCS) & (in_toxic - elsewhere > MIN_EVIDENCE * error))
        .select("feature").toArrow()
    )
    features = np.sort(telling["feature"].to_numpy().astype(np.int64).view(np.uint64))
    held = sample.sparkSession.sparkContext.broadcast(features)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, feature = known_features(batch.column("text"), held.value)
            at = np.searchsorted(text, np.arange(batch.num_rows + 1))
            lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(feature, pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [lists, batch.column("toxic"), batch.column("unlabelled")], ["features", "toxic", "unlabelled"]
            )

    picked = sample.mapInArrow(pick, "features array<int>, toxic double, unlabelled double").toArrow()
    lists = picked["features"].combine_chunks()
    weights, bias = fit_non_negative(
        np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()),
        lists.flatten().to_numpy(), picked["toxic"].to_numpy(), picked["unlabelled"].to_numpy(),
        len(features), prior,
    )
    return ToxicityModel(features, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """``docs`` with the score of each whole text (0 to 1). Null and empty texts get the base score.

    An existing column of that name is replaced.
    """
    small_batches(docs.sparkSession)
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(held.value.scores(texts))

    return docs.withColumn(column, score("text"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by a model of the training documents."""
    docs = open_table(spark, tables_dir, "documents")
    model = train_toxicity(docs, open_table(spark, tables_dir, "labels"))
    scored = score_toxicity(docs.select("doc_id", "text"), model, "score")
    return scored.select(
        "doc_id",
        (~in_training(F.col("doc_id"))).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
