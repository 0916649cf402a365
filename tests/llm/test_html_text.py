"""Main text of unseen layouts, exact blocks of awkward markup, and the model's likelihood."""

import os

import numpy as np
import pytest

from wattlake.llm.html_text import Chain, Reader, fit_chain, labelled_pages, main_text, marked_text
from wattlake.llm.page_blocks import Block, page_blocks
from wattlake.llm.page_layouts import layouts


@pytest.mark.parametrize("html, blocks", [
    (None, []), ("", []), (" \n", []), ("plain &lt;text&gt; &amp more", ["plain <text> & more"]),
    ("<p>a <b>b</b>c<br>d\n&nbsp; e<p>f", ["a bc d e", "f"]),
    ("<head><title>t</title><style>p{}</style></head>x<script>if (a<b) '</p>'</script>y", ["xy"]),
    ("<p title=\"a>b\">c</p></p></div><!-- <p>d --> e < f <", ["c", "e < f <"]),
    ("<ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>d<td>e", ["a", "b", "c", "d", "e"]),
    ("<script>never closed", []), ("<!-- never closed", []), ("<div>" * 20_000 + "deep", ["deep"])])
def test_blocks(html, blocks):
    assert [b.text for b in page_blocks(html)] == blocks


def test_surroundings_and_links():
    blocks = page_blocks('<div id=mainMenu class="menu x"><a href="/">go</a> on</div><p>text')
    assert blocks == [Block("go on", "div", ("<div>", "main", "menu", "x"), 2), Block("text", "p", ("<p>",), 0)]


def test_viterbi_finds_the_best_labels_of_all():
    rng = np.random.default_rng(2)
    for _ in range(50):
        steps, start = rng.normal(size=(2, 2)), rng.normal(size=2)
        names = [f"t{k}" for k in range(6)]
        weights = dict(zip([f"is {n}" for n in names], rng.normal(size=6)))
        blocks = [Block("a", n, (), 0) for n in names]
        found = Reader(Chain(weights, steps.tolist(), start.tolist())).labels(blocks)

        def total(labels):
            return start[labels[0]] + sum(weights[f"is {n}"] * y for n, y in zip(names, labels)) + sum(
                steps[a][b] for a, b in zip(labels, labels[1:]))

        best = max((tuple(int(b) for b in f"{k:06b}") for k in range(64)), key=total)
        assert tuple(found) == best


def test_pages_of_the_table_and_unseen_layouts(spark, root):
    pages = spark.read.parquet(f"{root}/pages.parquet")
    labelled = labelled_pages(pages)
    got = main_text(pages, labelled).collect()
    html = {r.page_id: r.html for r in pages.collect()}
    assert len(got) == len(html) and all(r.text == marked_text(html[r.page_id]) and r.n_chars == len(r.text) for r in got)
    reader = Reader(fit_chain(labelled))
    texts = [t for _, main in labelled[:100] for t in main.split("\n\n")]
    unseen = list(layouts(texts, 500, seed=77))
    assert sum(reader.text(page) == text for page, text in unseen) > 0.95 * len(unseen)


def test_odd_and_empty_tables(spark, odd_root):
    pages = spark.read.parquet(os.path.join(odd_root, "pages.parquet"))
    got = main_text(pages).collect()
    assert len(got) == pages.count()
    assert {r.text for r in main_text(pages.where("html IS NULL")).collect()} <= {""}
    assert main_text(pages.limit(0)).collect() == []
