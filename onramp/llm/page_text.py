"""Main text of web pages by a tree-structured graphical model.

Every block of a page is one of three parts: FRAME holds the article somewhere below it, CONTENT
belongs to the article, OTHER is everything around it.  A block's tag, names and text speak for
a part, and parts depend on the part of the parent: what lies inside a menu is hardly ever
article text.  Messages passed from the leaves to the root and back (sum-product) give every
block's exact probability of being CONTENT, given the whole page.

Both kinds of potential are counted on labelled pages.  Half of the weight comes from pages of
the corpus that name their article themselves (one ``article`` or ``main`` element), half from
example layouts, which show the parts that such pages lack: comments, notices, sidebars and
articles in plain ``div`` elements.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onramp.llm.page_tree import BUCKETS, PageTree, evidence

FRAME, CONTENT, OTHER = range(3)
# Pages of the corpus from which the model learns, at most about this many.
TRAINING_PAGES = 5_000
EXAMPLES = 1_000

# What the parts around an article are called, with the kind of text they hold.
OTHER_PARTS = [
    ("nav menu navbar navigation breadcrumb breadcrumbs pagination pager toc tabs", "links"),
    ("header masthead topbar logo site branding", "links"),
    ("footer copyright legal bottom colophon", "lines"),
    ("sidebar aside widget related recommended popular trending archive complementary", "links"),
    ("ad ads advert advertisement sponsored sponsor promo promotion teaser", "lines"),
    ("cookie cookies consent gdpr notice alert warning popup modal overlay banner", "lines"),
    ("newsletter subscribe subscription signup paywall login register search form contact", "lines"),
    ("comment comments reply replies respond discussion disqus reactions feedback", "prose"),
    ("share sharing social follow buttons toolbar", "links"),
]
OTHER_TAGS = {"nav": "links", "aside": "lines", "footer": "lines", "form": "lines", "header": "links"}
CONTENT_NAMES = "article content entry post story body text blog news prose markdown main page single".split()

# Layout of the counts: evidence per part, then parent and child parts, then roots, then blocks.
_PAIRS = 3 * BUCKETS
_ROOTS = _PAIRS + 9
_BLOCKS = _ROOTS + 3
SIZE = _BLOCKS + 3


def count_tree(parents: list[int], seen: list[list[int]], parts: list[int]) -> np.ndarray:
    """Places in the count vector that one labelled page adds one to."""
    places = [3 * bucket + part for buckets, part in zip(seen, parts) for bucket in buckets]
    places += [_PAIRS + 3 * parts[parent] + part if parent >= 0 else _ROOTS + part
               for parent, part in zip(parents, parts)]
    return np.array(places + [_BLOCKS + part for part in parts])


def example_layout(rng: random.Random) -> tuple[list[int], list[list[int]], list[int]]:
    """An invented page: an article among other parts, some of them inside the article."""
    parents, seen, parts = [-1], [evidence("page", (), "", 0)], [FRAME]

    def add(parent: int, part: int, tag: str, names: tuple[str, ...] = (), kind: str | None = None) -> int:
        size = {None: 0, "links": rng.randint(3, 30), "lines": rng.randint(10, 200),
                "heading": rng.randint(10, 90), "prose": int(rng.lognormvariate(5, 1)) + 10}[kind]
        stop = ". " if kind == "prose" or kind == "lines" and rng.random() < 0.5 else ", "
        text = f"word word{stop}" * (size // 11) + "w" * (size % 11)
        parents.append(parent)
        seen.append(evidence(tag, names, text, len(text) if kind == "links" and rng.random() < 0.9 else 0))
        parts.append(part)
        return len(parents) - 1

    def other(parent: int) -> None:
        names, kind = rng.choice(OTHER_PARTS)
        named = tuple(rng.sample(names.split(), rng.choice([1, 1, 2])))
        tag = "div" if rng.random() < 0.7 else "section"
        if rng.random() < 0.4:
            tag, kind = rng.choice(list(OTHER_TAGS.items()))
            named = named if tag == "aside" else ()
        region = add(parent, OTHER, tag, named, kind if rng.random() < 0.3 else None)
        within = add(region, OTHER, "ul") if kind == "links" else region
        for _ in range(rng.randint(1, 8)):
            add(within, OTHER, "li" if kind == "links" else rng.choice(["p", "p", "div", "h3"]), (), kind)

    at = add(add(0, FRAME, "html"), FRAME, "body")
    for _ in range(rng.randint(0, 2)):
        # Some sites wrap the whole page in a form or in a table's cell.
        at = add(at, FRAME, rng.choice(["div"] * 8 + ["form", "td"]),
                 (rng.choice(["wrapper", "container", "page", "main", "row", "site"]),) if rng.random() < 0.7 else ())
    for _ in range(rng.randint(1, 3)):
        other(at)
    named = tuple(rng.sample(CONTENT_NAMES, rng.choice([0, 1, 2])))
    article = add(at, CONTENT, rng.choice(["article", "main", "div", "div", "section"]), named)
    add(add(article, CONTENT, "header") if rng.random() < 0.3 else article, CONTENT, "h1", (), "heading")
    for _ in range(rng.randint(2, 15)):
        kind = rng.random()
        if kind < 0.75:
            add(article, CONTENT, "p", (), "prose" if rng.random() < 0.9 else "lines")
        elif kind < 0.85:
            add(article, CONTENT, rng.choice(["h2", "h3", "blockquote", "pre", "figcaption"]), (), "heading")
        else:
            items = add(article, CONTENT, rng.choice(["ul", "ol"]))
            for _ in range(rng.randint(2, 6)):
                add(items, CONTENT, "li", (), "lines")
    for _ in range(rng.choice([0, 0, 1, 2])):
        other(article)
    for _ in range(rng.randint(1, 3)):
        other(at)
    return parents, seen, parts


def declared_parts(tree: PageTree) -> list[int] | None:
    """Parts of a page that names its article; None if it names none or several."""
    named = [i for i, node in enumerate(tree.nodes) if node.tag == "article"]
    named = named or [i for i, node in enumerate(tree.nodes) if node.tag == "main"]
    if len(named) != 1:
        return None
    parts = []
    apart = {name for names, _ in OTHER_PARTS for name in names.split()}
    for i, node in enumerate(tree.nodes):
        above = parts[node.parent] if i else OTHER
        inside = above == CONTENT and node.tag not in OTHER_TAGS and not apart.intersection(node.names)
        parts.append(CONTENT if i == named[0] or inside else OTHER)
    at = tree.nodes[named[0]].parent
    while at >= 0:
        parts[at] = FRAME
        at = tree.nodes[at].parent
    return parts


def seen_of(tree: PageTree) -> list[list[int]]:
    return [evidence(node.tag, node.names, tree.own_text(node), node.linked) for node in tree.nodes]


class PartModel:
    """Log potentials of evidence and of parent and child parts, from counts."""

    def __init__(self, counts: np.ndarray) -> None:
        blocks = counts[_BLOCKS:] + 1.0
        per_part = counts[:_PAIRS].reshape(BUCKETS, 3)
        # Evidence that no labelled page shows says nothing for or against a part.
        share = (per_part.sum(axis=1, keepdims=True) + 1.0) / blocks.sum()
        self.evidence = np.log((per_part + share) / blocks)
        pairs = counts[_PAIRS:_ROOTS].reshape(3, 3) + 0.1
        self.pairs = np.log(pairs / pairs.sum(axis=1, keepdims=True))
        roots = counts[_ROOTS:_BLOCKS] + 0.1
        self.roots = np.log(roots / roots.sum())

    def content_marginals(self, parents: np.ndarray, depths: np.ndarray, owners: np.ndarray,
                          buckets: np.ndarray) -> np.ndarray:
        """Probability of each block to be CONTENT, by one pass up and one down the trees.

        ``owners`` and ``buckets`` list the evidence.  Siblings resemble each other, so the
        evidence of a block counts in inverse proportion to the number of its siblings.
        """
        count = len(parents)
        inner = parents >= 0
        siblings = np.ones(count)
        siblings[inner] = np.bincount(parents[inner], minlength=count)[parents[inner]]
        below = np.stack([np.bincount(owners, self.evidence[buckets, part], minlength=count)
                          for part in range(3)], axis=1) / siblings[:, None]
        order = np.argsort(depths, kind="stable")
        levels = np.split(order, np.searchsorted(depths[order], np.arange(1, depths.max() + 1)))
        upward = np.zeros((count, 3))
        for level in reversed(levels[1:]):
            upward[level] = np.logaddexp.reduce(below[level, None, :] + self.pairs, axis=2)
            np.add.at(below, parents[level], upward[level])
        belief = below.copy()
        belief[levels[0]] += self.roots
        for level in levels[1:]:
            above = belief[parents[level]] - upward[level]
            belief[level] += np.logaddexp.reduce(above[:, :, None] + self.pairs, axis=1)
        return np.exp(belief[:, CONTENT] - np.logaddexp.reduce(belief, axis=1))

    def main_texts(self, trees: list[PageTree]) -> list[str]:
        """Text of each page: its CONTENT blocks in page order, one per line."""
        parents, depths, owners, buckets, first = [], [], [], [], []
        for tree in trees:
            start = len(parents)
            first.append(start)
            parents += [node.parent + start if node.parent >= 0 else -1 for node in tree.nodes]
            depths += [node.depth for node in tree.nodes]
            for i, seen in enumerate(seen_of(tree), start):
                owners += [i] * len(seen)
                buckets += seen
        if not trees:
            return []
        likely = self.content_marginals(np.array(parents), np.array(depths), np.array(owners), np.array(buckets)) >= 0.5
        return ["\n".join(text for (node, _), text in zip(tree.runs, tree.texts) if text and likely[start + node])
                for start, tree in zip(first, trees)]


def learn_parts(pages: DataFrame, id_column: str, html: str, training_pages: int = TRAINING_PAGES) -> PartModel:
    """Count potentials on at most about ``training_pages`` pages, chosen by a hash of the id,
    that name their article, and on as much weight of example layouts."""
    share = min(1.0, training_pages / max(pages.count(), 1))
    chosen = pages.where(F.pmod(F.xxhash64(id_column), F.lit(1_000_000)) < int(share * 1_000_000))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SIZE + 1, np.int64)
        for batch in batches:
            for source in batch.column(0):
                tree = PageTree(source.as_py() or "")
                parts = declared_parts(tree)
                if parts is not None:
                    total += np.bincount(count_tree([n.parent for n in tree.nodes], seen_of(tree), parts),
                                         minlength=SIZE + 1)
                    total[SIZE] += 1
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place])], ["place", "n"])

    counts = np.zeros(SIZE + 1)
    counted = chosen.select(html).mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    for row in counted.collect():  # one row per place, however many pages there are
        counts[row["place"]] = row["n"]
    rng = random.Random(0)
    examples = np.zeros(SIZE)
    for _ in range(EXAMPLES):
        examples += np.bincount(count_tree(*example_layout(rng)), minlength=SIZE)
    return PartModel(examples + counts[:SIZE] * (EXAMPLES / max(counts[SIZE], 1.0)))


def extract_text(pages: DataFrame, id_column: str = "page_id", html: str = "html", text: str = "text",
                 length: str = "n_chars", training_pages: int = TRAINING_PAGES) -> DataFrame:
    """The rows of ``pages`` with the article's ``text`` and its ``length`` in code points.

    White space inside a block becomes one space and blocks are joined by line feeds.  Null and
    empty pages, and those without an article, have an empty text.  Repeated rows are kept, and
    columns of the input named like the results are replaced.
    """
    model = learn_parts(pages, id_column, html, training_pages)

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        out: list[str] = []
        for start in range(0, len(column), 256):
            out += model.main_texts([PageTree(source.as_py() or "") for source in column.slice(start, 256)])
        return pa.array(out, pa.string())

    return pages.withColumn(text, extract(F.col(html))).withColumn(length, F.char_length(text).cast("long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(spark.read.parquet(f"{root}/pages.parquet")).select("page_id", "url", "text", "n_chars")
