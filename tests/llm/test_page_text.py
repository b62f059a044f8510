"""Page text: exact potentials on a small tree, and held-out layouts.  All pages are made up."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from onramp.llm import page_text
from onramp.llm.page_tree import PageTree

SCHEMA = "page_id long, url string, html string, text int, place string, n int"


def story(rng: random.Random, sentences: int) -> str:
    return " ".join(" ".join(rng.choices(["river", "stone", "walks", "over", "green", "the"], k=9)).capitalize() + "."
                    for _ in range(sentences))


def page(rng: random.Random, article: str = "<article>") -> tuple[str, str]:
    """A page and its article's text."""
    blocks = [story(rng, 1)[:40].strip(), *[story(rng, rng.randint(1, 6)) for _ in range(rng.randint(2, 7))]]
    body = f"<h1>{blocks[0]}</h1>" + "".join(f"<p><b>{b[:9]}</b>{b[9:]}\n" for b in blocks[1:])
    html = (f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a='</p>';</script></head><body>"
            f"<nav><ul><li><a href=a>Home</a><li><a href=b>News</a></ul></nav><!-- note -->{article}{body}"
            f"</{article[1:].split()[0].rstrip('>')}><footer>&copy; someone</footer></body></html>")
    return html, "\n".join(blocks)


@pytest.fixture(scope="module")
def pages():
    rng = random.Random(5)
    return [page(rng) for _ in range(60)]


@pytest.fixture(scope="module")
def extracted(spark, pages):
    rows = [(i, "u", html, 1, "x", 2) for i, (html, _) in enumerate(pages)]
    rows += [(100, None, None, 1, "x", 2), (101, "u", "", 1, "x", 2), (None, "u", pages[0][0], 1, "x", 2), rows[1],
             (102, "u", "<div>" * 3000 + story(random.Random(1), 9000), 1, "x", 2),
             (103, "u", "<<p <!-- open", 1, "x", 2)]
    return page_text.extract_text(spark.createDataFrame(rows, SCHEMA).repartition(3))


def test_articles_are_extracted_whole(extracted, pages):
    rows = extracted.collect()
    assert len(rows) == len(pages) + 6 and set(extracted.columns) == {"page_id", "url", "html", "text", "place", "n", "n_chars"}
    got = {r["page_id"]: r for r in rows}
    assert [got[i]["text"] for i in range(len(pages))] == [text for _, text in pages]
    assert (got[100]["text"], got[101]["text"], got[100]["n_chars"]) == ("", "", 0)
    assert got[None]["text"] == pages[0][1] and sum(r["page_id"] == 1 for r in rows) == 2
    assert all(r["n_chars"] == len(r["text"]) for r in rows)


def test_an_empty_table_has_no_texts(spark):
    assert page_text.extract_text(spark.createDataFrame([], SCHEMA)).count() == 0


def test_layouts_that_name_no_article(spark, pages):
    model = page_text.learn_parts(spark.createDataFrame([(i, h) for i, (h, _) in enumerate(pages)], "page_id long, html string"),
                                  "page_id", "html")
    rng = random.Random(9)
    around = ["<div class='comments'>" + "".join(f"<p>{story(rng, 3)}</p>" for _ in range(20)) + "</div>",
              f"<div id=cookie-notice><p>{story(rng, 2)}</p></div>", f"<aside><p>{story(rng, 2)}</p></aside>",
              f"<form action=send><p>{story(rng, 1)}</p><textarea>typed</textarea><button>Go</button></form>",
              "<div class=sidebar><h3>More</h3><ul><li><a>One</a><li><a>Two</a></ul></div>"]
    expected, found = [], []
    for extra in around:
        html, text = page(rng, "<div class=story>")
        found.append(html.replace("<footer>", extra + "<footer>"))
        expected.append(text)
    assert model.main_texts([PageTree(h) for h in found]) == expected


def test_messages_give_the_marginals_of_all_labellings():
    rng = np.random.default_rng(3)
    counts = rng.integers(1, 50, page_text.SIZE).astype(float)
    model = page_text.PartModel(counts)
    parents, depths = np.array([-1, 0, 0, 1, 1, 3]), np.array([0, 1, 1, 2, 2, 3])
    owners, buckets = np.array([0, 1, 2, 2, 3, 4, 5]), np.array([5, 9, 1, 2, 3, 4, 8])
    siblings = np.array([1, 2, 2, 2, 2, 1])
    total = np.zeros(6)
    everything = 0.0
    for parts in itertools.product(range(3), repeat=6):
        log = model.roots[parts[0]] + sum(model.pairs[parts[p], parts[i]] for i, p in enumerate(parents) if p >= 0)
        log += sum(model.evidence[b, parts[o]] / siblings[o] for o, b in zip(owners, buckets))
        everything += np.exp(log)
        total += np.exp(log) * (np.array(parts) == page_text.CONTENT)
    assert model.content_marginals(parents, depths, owners, buckets) == pytest.approx(total / everything)


def test_broken_markup_is_read_as_browsers_do():
    tree = PageTree("<div>before<p>a &amp; b&nbsp;c<br>d<div>inner</div>after</span></div></div>tail"
                    "<ul><li>x<ul><li>y</ul><li>z</ul><p hidden>no</p><td>1<td>2")
    assert [t for t in tree.texts if t] == ["before", "a & b c d", "inner", "after", "tail", "x", "y", "z", "1", "2"]
    depth = {text: tree.nodes[node].depth for (node, _), text in zip(tree.runs, tree.texts)}
    assert depth["x"] == depth["z"] == depth["y"] - 2 and depth["1"] == depth["2"]
