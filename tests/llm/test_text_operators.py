"""Operators on documents, against plain-Python versions on small made-up rows with odd cases."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from carepulse.llm import fingerprints, mixing, near_duplicates, pieces, text_likelihood, token_files, toxicity
from carepulse.llm.token_lengths import context_limits, length_histogram
from carepulse.llm.word_tokens import tokenizer_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, repeats string, id long"
BASE = " ".join(f"word{k}" for k in range(60))
TEXTS = {
    1: BASE, 2: BASE.upper(), 3: BASE.replace("word59", "other"), 4: None, 5: "", 6: " \t\n", 7: "Ünïcode ß 漢字 ▁ x\x00y",
    8: "three little words", 9: "three  little\nwords", 10: "it's <|endoftext|> 3.14, don't!", 11: "a" * 30000,
    12: " ".join(f"long{k % 997}" for k in range(30000)), 13: "aaa bbb " * 300, 14: "the end",
}


@pytest.fixture(scope="module")
def docs(spark):
    # columns after the first five clash with names that operators use themselves
    rows = [(k, t, "en", ["b", "a", None][k % 3], len(t or ""), 7, "x", -1) for k, t in TEXTS.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_fingerprints_walk_from_the_last_document_to_the_first(docs, nothing):
    got = {r.doc_id: r for r in fingerprints.compare_neighbours(docs).collect()}
    order = sorted(TEXTS, reverse=True)
    assert set(got) == set(order)
    for place, key in enumerate(order):
        text, after = TEXTS[key] or "", TEXTS[order[(place + 1) % len(order)]] or ""
        third = len(text) // 3
        edited = text[: len(text) - third] + after[:third]
        row = got[key]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.fingerprint == fingerprints.fingerprint(text) and row.n_chars == len(text)
        assert row.near_edited == fingerprints.likeness(row.fingerprint, fingerprints.fingerprint(edited))
    assert fingerprints.compare_neighbours(nothing).count() == 0
    assert fingerprints.likeness(got[1].fingerprint, got[3].fingerprint) > 0.7


def test_token_files_equal_the_library(spark, docs, nothing, scratch_dir):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path())
    token_files.write_token_files(docs, f"{scratch_dir}/tokens")
    rows = token_files.id_checksums(token_files.read_token_files(spark, f"{scratch_dir}/tokens")).collect()
    start = 0
    for row in sorted(rows):
        ids = [*tokenizer.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids, 1]
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    token_files.write_token_files(nothing, f"{scratch_dir}/none")
    assert token_files.read_token_files(spark, f"{scratch_dir}/none").count() == 0


def test_context_limits(docs, nothing):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path())
    sizes = np.array([len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in TEXTS.values()])
    for row in context_limits(length_histogram(docs)).collect():
        assert row.truncated_total == np.minimum(sizes, row.context_limit).sum()
        assert row.docs_within == (sizes <= row.context_limit).sum()
    assert context_limits(length_histogram(nothing)).count() == 0


def test_pieces_give_back_every_text(docs, nothing):
    encoded = pieces.decode_pieces(pieces.encode_pieces(docs), column="back")
    assert all(r.back == (TEXTS[r.doc_id] or "") for r in encoded.collect())
    assert pieces.encode_pieces(nothing).count() == 0


def test_pieces_are_the_most_likely_ones():
    coder = pieces.PieceCoder(pieces.piece_path())
    known = {coder.piece_bytes[k].decode(): s for k, s in enumerate(coder.scores) if s < 0}
    for word in (" understanding", " Zürich", "x9_q", "   deep"):
        best = [0.0] + [-math.inf] * len(word)
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - coder.longest), end):
                gain = known.get(word[start:end], coder.missing if end - start == 1 else -math.inf)
                best[end] = max(best[end], best[start] + gain)
        assert sum(coder.scores[k] for k in coder.segment([word])[0]) == pytest.approx(best[-1])


def test_near_duplicate_groups(docs, nothing):
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs.unionAll(docs.where("doc_id = 8"))).collect()}
    groups = {k: r.component_id for k, r in got.items()}
    assert groups == {**{k: k for k in TEXTS}, 2: 1, 3: 1, 9: 8}
    assert [got[k].n_shingles for k in (1, 4, 5, 6, 8)] == [56, 0, 0, 0, 1]
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


def test_corpus_keeps_one_of_two_documents_that_share_80_percent(spark):
    # made-up texts of 100 shingles; the first two have 90 in common (82 percent), the others 87 (77 percent)
    rows = []
    for key, common in ((1, 90), (3, 87)):
        words = [f"w{key}x{k}" for k in range(104)]
        edited = words[: common + 4] + [f"new{k}" for k in range(100 - common)]
        rows += [(key, " ".join(words)), (key + 1, " ".join(edited))]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, texts, "").collect()) == [1, 3, 4]
    assert near_duplicates.near_duplicate_groups(texts).where("kept").count() == 4


def test_many_short_texts_in_one_partition(spark):
    texts = spark.range(0, 40_000, 1, 1).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 4 > 0, F.concat(F.lit("title "), F.expr("id div 8"))).alias("text")
    )
    groups = near_duplicates.near_duplicate_groups(texts)
    assert groups.agg(F.count("*"), F.count_if("kept")).first() == (40_000, 10_000 + 5_000)


@pytest.mark.parametrize("limit", [80, 85, 90])
def test_pairs_at_the_limit_are_rarely_missed(limit):
    share, slots, rows = limit / 100, near_duplicates.SLOTS, near_duplicates.band_rows(limit)
    fewer = range(near_duplicates.least_agreement(limit))
    unlike = sum(math.comb(slots, k) * share**k * (1 - share) ** (slots - k) for k in fewer)
    assert unlike + (1 - share**rows) ** (slots // rows) < 1.2e-4


def test_super_minhash_estimates_similarity():
    draw = np.random.default_rng(5).integers(0, 1 << 48, 900, dtype=np.uint64)
    first, second = near_duplicates.super_minhash(np.concatenate([draw[:600], draw[300:]]), np.array([0, 600, 1200]))
    assert (first == second).mean() == pytest.approx(1 / 3, abs=0.15)


def test_chains_of_links_end_at_the_smallest_id(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(10, 40)] + [(50, 60), (60, 55), (7, 7)], "a long, b long")
    got = {r.id: r.root for r in near_duplicates.smallest_members(links).collect()}
    assert got == {**{k: 10 for k in range(11, 41)}, 55: 50, 60: 50}


def test_mix_meets_targets(spark, docs, nothing):
    rows = [(k, "w " * (1 + k % 9), "abcd"[min(3, k % 7)]) for k in range(3000)] + [(3000, None, None), (3001, "w w", None)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    total, taken = sum(r["size"] for r in got), Counter()
    for row in got:
        assert row.taken in (0, row["size"], 2 * row["size"], 3 * row["size"])
        taken[row.source] += row.taken
    targets = {r.source: r.target for r in got}
    assert sum(targets.values()) == pytest.approx(total)
    assert targets[None] == 6  # three times its two words
    assert all(abs(taken[s] - targets[s]) <= 20 for s in targets)
    assert mixing.mix_sources(docs).count() == len(TEXTS)
    assert mixing.mix_sources(nothing).count() == 0


def test_likelihood_counts_and_learns(spark, docs, nothing):
    counts, tokens = Counter(), {}
    for key, text in TEXTS.items():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        tokens[key] = [*WORD.findall(lower), ""]
        if zlib.crc32(str(key).encode()) % 10:
            counts.update(tokens[key])
    total, different = sum(counts.values()), len(counts)
    for row in text_likelihood.score_documents(docs).collect():
        own = tokens[row.doc_id]
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (different + 1))) for t in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert row.base_score == pytest.approx(base) and row.score < 0
    assert text_likelihood.score_documents(nothing).count() == 0


def test_held_out_texts_change_no_other_score(spark):
    draw = np.random.default_rng(8)
    word = lambda: "".join(draw.choice(list("abcdefgh"), size=draw.integers(1, 7)))
    vocabulary = [word() for _ in range(300)]
    texts = [" ".join(draw.choice(vocabulary, size=80)) for _ in range(60)]
    held = [k for k in range(400) if zlib.crc32(str(k).encode()) % 10 == 0]
    learned = [k for k in range(400) if k not in held][: len(texts)]
    rows = list(zip(learned, texts, strict=True))
    # copies of training texts, and words that only a held-out text has
    extra = [(held[0], texts[0]), (held[1], texts[1] + " zebra abcdefghij"), (held[2], texts[5].upper())]
    score = lambda rows: {r.doc_id: r.score for r in text_likelihood.score_documents(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    alone, together = score(rows), score(rows + extra)
    assert all(together[k] == pytest.approx(alone[k], rel=1e-5) for k in alone)
    # a held-out copy recalls the passages of its training text
    assert together[held[0]] > alone[learned[0]] / 2
    # a copy among the training texts is recalled as well
    copied = score([*rows, (learned[-1] + 1 if learned[-1] + 1 not in held else learned[-1] + 2, texts[0])])
    assert copied[learned[0]] > alone[learned[0]] / 2


def test_toxicity_of_held_out_documents(spark, docs, nothing):
    # made-up texts: every fifth one holds one of three marked words
    bad = ["grumbleworm", "snarkfish", "blightling"]
    rows = [(k, f"plain text with {bad[k % 3] if k % 5 == 0 else 'some more'} of it") for k in range(600)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(0, 600, 2)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(corpus, labels)
    for row in toxicity.score_toxicity(corpus, model).collect():
        assert (row.toxicity >= toxicity.THRESHOLD) == (row.doc_id % 5 == 0)
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, model).collect()}
    assert len(scores) == len(TEXTS) and 0 < scores[4] == scores[5] < toxicity.THRESHOLD
    unknown = toxicity.train_toxicity(nothing, labels.limit(0))
    assert toxicity.score_toxicity(docs, unknown).agg(F.max("toxicity")).first()[0] < toxicity.THRESHOLD


def test_scores_of_an_empty_batch():
    model = toxicity.ToxicityModel(np.empty(0, np.uint64), np.empty(0), -3.0)
    assert len(model.scores(pa.array([], pa.string()))) == 0
