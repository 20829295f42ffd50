"""Page text and near-duplicate vectors over small made-up rows."""

from __future__ import annotations

import numpy as np

from wareshift.llm import html_text, projections


def test_marked_articles_keep_all_their_text(spark):
    page = ("<html><head><title>t</title><script>var a='</p>'</script></head><body><nav><a>Menu</a></nav>"
            "<div class='ad'>Buy</div><article><h1>A &amp;  B</h1><p><b>One<br>two<p>All rights reserved here for good"
            "<div class='comments'>Nice post</div></article><footer>&copy; me</footer>")
    rows = [(i, f"http://h.org/{i}", page) for i in range(4)] + [(4, None, None), (5, "http://h.org/5", "")]
    found = {r.page_id: r.text for r in html_text.main_text(
        spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert found == {i: "A & B\n\nOne two\n\nAll rights reserved here for good" if i < 4 else "" for i in range(6)}


def test_ids_made_from_headings_and_open_paragraphs_lose_no_text(spark):
    page = ("<main><h2 id='related-work'>Related work</h2><section id='search-trees'><p>Trees</section>"
            "<div id='share'>Share this</div><p class='notice'>Note<div>Main text</div>"
            "<p>One <b>bold<ul><li>Item</ul><p class='ad'>Buy <i>now<h3>Last</h3></main>")
    rows = spark.createDataFrame([(1, "http://h.org/1", page)], "page_id int, url string, html string")
    assert html_text.main_text(rows).first().text.split("\n\n") == [
        "Related work", "Trees", "Main text", "One bold", "Item", "Last"]


def test_unmarked_pages_lose_what_their_host_repeats(spark):
    frame = "<div>Welcome to the site with all the best things in town</div>"
    rows = [(i, f"http://h.org/{i}", f"<body>{frame}<p>{' '.join(f'word{i}x{k}' for k in range(12))}</p>")
            for i in range(4)]
    rows.append((9, "http://other.org/", f"<body>{frame}"))
    found = {r.page_id: r.text for r in html_text.main_text(
        spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert found[2] == " ".join(f"word2x{k}" for k in range(12))
    assert found[9].startswith("Welcome")


def test_what_two_main_parts_share_goes_and_unique_runs_stay(spark):
    notice = "We are closed for the holidays and will answer your letters in January"
    terms = " ".join(f"term{i}" for i in range(20))
    own = {i: " ".join(f"word{i}x{k}" for k in range(30)) for i in range(2)}
    quote = "an apple a day keeps the doctor away they say"
    rows = [(i, f"http://h.org/{i}", f"<main><div>{notice}</div><p>{own[i]} {quote} {own[i]}</p><p>Page {i}: {terms}</p></main>")
            for i in range(2)]
    rows += [(i, f"http://h.org/{i}", f"<article><p>{notice}</p></article>") for i in (2, 3)]
    found = {r.page_id: r.text for r in html_text.main_text(
        spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert found == {i: f"{own[i]} {quote} {own[i]}\n\nPage {i}:" if i < 2 else notice for i in range(4)}


def test_articles_lose_unnamed_notices_that_their_host_repeats(spark):
    notice = "We are closed for the holidays and will answer your letters in January"
    quote = "an apple a day keeps the doctor away so they say in every village"
    own = {i: " ".join(f"word{i}x{k}" for k in range(30)) for i in range(3)}
    rows = [(i, f"http://{'h' if i < 2 else 'other'}.org/{i}",
             f"<article><h1>Page {i}</h1><div>{notice}</div><p>{own[i]}</p><p>{quote}</p><div>{own[i]} end</div></article>")
            for i in range(3)]
    found = {r.page_id: r.text.split("\n\n") for r in html_text.main_text(
        spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert found == {i: [f"Page {i}", *[notice] * (i == 2), own[i], quote, f"{own[i]} end"] for i in range(3)}


def test_no_pages(spark):
    assert html_text.main_text(spark.createDataFrame([], "page_id int, url string, html string")).collect() == []


def test_pages_under_several_urls_keep_their_text(spark):
    story = " ".join(f"word{i}" for i in range(80))
    rows = [(i, f"http://a.example/story?from={i}", f"<p>{story}</p>") for i in range(3)]
    rows.append((3, "http://a.example/print", f"<p>{story} printed today</p>"))
    found = {r.page_id: r.text for r in html_text.main_text(
        spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert found == {0: story, 1: story, 2: story, 3: f"{story} printed today"}


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((60, 16))
    near = base[:20] + 0.03 * rng.standard_normal((20, 16))
    vectors = [v.tolist() for v in np.concatenate([base, near, base[:5], 2 * base[5:8]])]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    rows += [(100 + i, v, 1) for i, v in enumerate(odd)] + [(200, vectors[1], None)]
    found = {r.vec_id: r for r in projections.near_vectors(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()}
    assert len(found) == len(rows)
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.98
    for i in range(len(vectors)):
        mates = [j for j in range(len(vectors)) if j != i and linked[i, j] and i % 2 == j % 2]
        assert found[i].n_links == len(mates)
        assert found[i].component_id == min([i, *mates])
    for i in [*range(100, 106), 200]:
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True)


def test_no_vectors(spark):
    rows = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert projections.near_vectors(rows).count() == 0
