"""Disk that scoring takes, and texts that are scored in several parts."""

import math
import re
import time
from collections import Counter

import numpy as np
import pytest

from carepulse.llm import text_likelihood as likelihood


def _shuffle_files(spark) -> set[str]:
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return set(re.findall(r"shuffle_\d+_\d+_\d+\.data", disk.getAllFiles().mkString("\n")))


def test_learning_leaves_no_shuffle_files(spark):
    draw = np.random.default_rng(5)
    texts = [" ".join(draw.choice(["tea", "milk", "salt", "rye", "oats"], 50)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    before = _shuffle_files(spark)
    scores = likelihood.score_documents(docs)
    for _ in range(50):  # files go in the background
        if not (left := _shuffle_files(spark) - before):
            break
        time.sleep(0.2)
    assert not left
    # the result itself can be read again and again
    assert scores.count() == len(scores.collect()) == len(scores.collect()) == 200


def test_texts_take_less_space_as_blocks(spark):
    draw = np.random.default_rng(6)
    words = np.array([f"w{k}" for k in range(2000)])
    texts = [" ".join(words[draw.zipf(1.3, 5000) % 2000]) for _ in range(40)]
    docs = spark.createDataFrame([(k, False, t) for k, t in enumerate(texts)], "doc_id long, held_out boolean, text string")
    rows = docs.coalesce(1).mapInArrow(likelihood._blocks, likelihood._BLOCK).where("tokens is not null").collect()
    size = sum(len(value) for row in rows for value in row if isinstance(value, (bytes, bytearray)))
    assert size < 0.5 * sum(map(len, texts))


def test_numbers_and_records_are_unpacked_as_they_were():
    records = np.zeros(5, likelihood._SCORED_WORD)
    records["number"], records["seen"], records["value"] = range(5), 1 << 40, -1.5
    for values in (np.array([0, 7, 1 << 31], "<u4"), np.empty(0, "<u4"), records):
        assert (likelihood._unpack(likelihood._pack(values), values.dtype) == values).all()


def test_long_blocks_are_scored_whole(spark):
    draw = np.random.default_rng(7)
    texts = [" ".join(draw.choice(list("abcdefgh"), 40_000)) for _ in range(15)]
    texts += texts[::-1]
    assert sum(map(len, texts)) / 2 > 2 * likelihood.TOKENS_AT_ONCE
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r for r in likelihood.score_documents(docs, "false").collect()}
    counts = Counter(word for text in texts for word in [*text.split(), ""])
    unit = math.log10(sum(counts.values()) + 0.1 * (len(counts) + 1))
    for k, text in enumerate(texts):
        base = sum(n * (math.log10(counts[w] + 0.1) - unit) for w, n in Counter([*text.split(), ""]).items())
        assert got[k].n_tokens == got[k].n_known == 40_001 and got[k].base_score == pytest.approx(base)
        assert got[k].score == pytest.approx(got[29 - k].score)
