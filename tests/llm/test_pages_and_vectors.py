"""Main text of pages and exact vector search, on made-up rows."""

import time

import numpy as np

from carepulse.llm.main_text import block_tree, extract_main_text, main_text
from carepulse.llm.vector_search import top_matches

PAGE = """<html><head><title>T</title><script>var t="</p>";</script></head><body class="with-sidebar">
<nav><a href="/x">Home</a></nav><div class="ad">Buy this now</div><article><h1>Head&shy;</h1>
<p>One &amp; t<b>w</b>o<br>three &lt;b&gt;</p><form>Mail <input></form><aside>Side</aside><p>Short.
<div id="comments"><p>A reader says something long enough to look like a part of the text.</p></div></article>
<footer>&copy; nobody"""


def test_article_text_only():
    assert main_text(PAGE) == "Head\xad One & two three <b> Short."


def test_names_and_titles_in_an_article_are_no_furniture():
    page = """<article><div class="article-header"><h1>Rents</h1></div><h2 id="share-of-renters">Who rents</h2>
    <p title="The hidden cost">Costs rise.</p><p title="id=comments">Why?</p><section id="related-work">Others agree.</section>
    <div class="share-buttons">Post this</div><div class="box related">More</div><p hidden>Draft</p>
    <p style="color:red; display: none">Gone</p></article>"""
    assert main_text(page) == "Rents Who rents Costs rise. Why? Others agree."


def test_pages_without_an_article_element():
    paragraph = "This is the text that the page was made for, and it runs on for quite a few words more than any link."
    page = f"""<body><div><a href="/a">Home</a></div><div><a href="/b">News</a></div><div>The small paper for a small town and its people</div>
    <div><a href="/c">Shop</a></div><div><p>{paragraph}</p><p>Why now?</p><p>{paragraph}</p></div>
    <div><a href="/d">Jobs</a></div><div><a href="/e">Help</a></div></body>"""
    assert main_text(page) == f"{paragraph} Why now? {paragraph}"


def test_the_tree_asks_for_neighbouring_blocks():
    def columns(tree):
        return set() if isinstance(tree, bool) else {tree[0]} | columns(tree[2]) | columns(tree[3])

    assert columns(block_tree()) & {2, 3} and columns(block_tree()) & {4, 5}


def test_broken_pages_take_linear_time():
    # made-up pages of about a megabyte: tags, quotes and comments that never end
    pages = ["<a " * 350_000, '<a "' * 250_000, "<!-- " * 200_000, "<b class=x>" * 60_000 + "</i>" * 60_000, '<a title="x>' * 80_000]
    began = time.process_time()
    for page in pages:
        main_text(page)
    assert time.process_time() - began < 10
    assert main_text('<article><p>One</p><a title="open>two</a><p>three</p></article>') == "One two three"


def test_odd_pages(spark):
    rows = [(1, "u", None, 5), (2, None, "", 5), (None, "u", "<p", 5), (4, "u", "<article>x" + "y " * 50000, 5), (4, "u", PAGE, 5)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int")).collect()
    assert len(got) == 5 and all(r.n_chars == len(r.text) for r in got)
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_search_equals_brute_force(spark):
    draw = np.random.default_rng(3).normal(size=(700, 24)).round(1)
    draw[5] = draw[6] = draw[7]  # ties
    rows = [(k, v.tolist()) for k, v in enumerate(draw)]
    odd = [(900, None), (1000, [1.0, None]), (1100, [float("nan")] * 24), (1200, [float("inf")] * 24), (1300, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    whole = np.floor(1024 * draw.astype(np.float32).astype(float)).astype(int)
    for per_block in (3, 4096):
        found = top_matches(vectors, vectors.where("vec_id % 100 = 0"), queries_per_block=per_block).collect()
        want = {
            (q, rank + 1, k, -score) for q in range(0, 700, 100)
            for rank, (score, k) in enumerate(sorted((-int(whole[q] @ whole[k]), k) for k in range(700) if k != q)[:10])
        }
        assert {tuple(r) for r in found} == want
    assert top_matches(vectors.limit(0), vectors.limit(0)).count() == 0


def test_a_repeated_query_is_searched_once(spark):
    vectors = spark.createDataFrame([(k, [float(k), 1.0]) for k in range(30)], "vec_id long, embedding array<float>")
    query = vectors.where("vec_id = 0")
    found = top_matches(vectors, query.unionAll(query)).orderBy("rank").collect()
    assert len({r.vec_id for r in found}) == len(found) == 10
