"""Word contexts: probabilities that sum to one, plain counts, and word order that matters."""

from collections import Counter

import numpy as np
import pyarrow as pa

from carepulse.llm import text_likelihood as likelihood
from carepulse.llm import word_contexts as wc
from carepulse.llm.words import split_words

RNG = np.random.default_rng(3)


def test_codes_of_equal_beginnings_are_equal():
    words = split_words(pa.array(["über übel ab abc abcd a", None, ""]))
    codes = wc.word_codes(words.data, words.start, words.end)
    assert codes[0] == codes[1] and codes[3] == codes[4] and len({*codes.tolist()}) == 4
    assert codes.min() >= 0 and codes.max() < wc.CODES


def test_contexts_and_counts_equal_a_plain_walk():
    texts = [[5, 7, 9], [9], [9], [7, 5, 7, 9]]
    codes = np.array(sum(texts, []), np.int32)
    first = np.cumsum([0, *map(len, texts)])[:-1]
    before = wc.contexts(codes, first, 9)
    for distance, got in zip(wc.DISTANCES, before, strict=True):
        assert got.tolist() == [t[k - distance] if k >= distance else 9 for t in texts for k in range(len(t))]
    counts = wc.count_codes(codes, before)
    for table, context in zip(counts, before, strict=True):
        plain = Counter(zip(context.tolist(), codes.tolist(), strict=True))
        assert {(a, b): table[a, b] for a, b in np.argwhere(table).tolist()} == plain


def test_probabilities_of_all_codes_sum_to_one():
    codes = RNG.zipf(1.3, 50_000).astype(np.int64) % wc.CODES
    codes = codes.astype(np.int32)
    before = wc.contexts(codes, np.array([0]), 0)
    counts = wc.count_codes(codes, before)
    mixer = wc.ContextMixer(counts, wc.fit_weights(counts, codes, before))
    every = np.arange(wc.CODES, dtype=np.int32)
    for context in ([1, 1], [1, 900], [1023, 2]):
        gains = mixer.gains(every, [np.full(wc.CODES, c, np.int32) for c in context])
        assert abs((10.0 ** (gains + mixer.shares)).sum() - 1) < 1e-3


def test_word_order_matters(spark):
    # made-up texts in which every colour is followed by its own animal
    pairs = ["red fox", "blue jay", "green frog", "white owl", "black cat", "grey wolf"]
    text = lambda: " ".join(RNG.choice(pairs, 40))
    rows = [(k, text(), False) for k in range(300)]
    right = [text() for _ in range(20)]
    rows += [(1000 + k, t, True) for k, t in enumerate(right)]
    rows += [(2000 + k, " ".join(RNG.permutation(t.split())), True) for k, t in enumerate(right)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held boolean")
    got = {r.doc_id: r for r in likelihood.score_documents(docs, "doc_id >= 1000").collect()}
    for k in range(20):
        assert got[1000 + k].score > got[2000 + k].score + 10 and got[1000 + k].score > got[1000 + k].base_score
        assert abs(got[1000 + k].base_score - got[2000 + k].base_score) < 1e-6


def test_weights_learn_from_every_training_text(spark):
    # made-up texts: many short ones, and long ones with other words
    texts = [" ".join(RNG.choice(["aa", "bb", "cc", "dd"], 20)) for _ in range(50)]
    texts += [" ".join(f"{a} {a}x" for a in RNG.choice(["ee", "ff", "gg", "hh"], 3000)) for _ in range(4)]
    rows = [(k, k % 5 == 1, text) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, held_out boolean, text string").repartition(3)
    got = likelihood.train_contexts(docs.mapInArrow(likelihood._blocks, likelihood._BLOCK))
    _, codes, tokens, _, first = likelihood._tokens(pa.chunked_array([[text for _, out, text in rows if not out]]))
    before = wc.contexts(codes[tokens], first[:-1], likelihood.END_CODE)
    want = wc.fit_weights(wc.count_codes(codes[tokens], before), codes[tokens], before)
    assert np.allclose(got.weights, want)
