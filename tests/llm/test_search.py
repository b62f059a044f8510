"""Lexical search and hard negatives against brute force on small invented rows."""

from __future__ import annotations

import collections
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from onramp.llm import hard_negatives, lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(texts, items, k):
    """Every document scored for every item, term by term."""
    counts = [collections.Counter(terms(t)) for _, t in texts]
    lengths = [sum(c.values()) for c in counts]
    with_terms, total = sum(n > 0 for n in lengths), sum(lengths)
    out = []
    for item, text in items:
        scores = []
        for (doc, _), tf, n in zip(texts, counts, lengths):
            m = 50 + 50 * n * with_terms // total
            score = 0
            for term in set(terms(text)):
                df = sum(term in c for c in counts)
                weight = math.floor(1000 * math.log((2 * with_terms + 2) / (2 * df + 1)))
                score += weight * (10**9 * tf[term] // (1000 * tf[term] + 20 * m))
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [2, 256])
def test_search_equals_scoring_every_document(spark, documents, texts, block, monkeypatch):
    monkeypatch.setattr(lexical_search, "LEAF_DOCUMENTS", 3)
    items = [(1, texts[3][1]), (2, "Ünïcode one ONE two"), (3, "absent-words_only!"), (4, None), (5, " ."),
             (6, texts[9][1][:60] + " the of and")]
    got = lexical_search.search_documents(documents, spark.createDataFrame(items, "item_id long, text string"),
                                          k=7, block=block)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in got.collect()) == ranked(texts, items, 7)


def test_items_with_equal_ids_search_as_one_and_empty_tables_find_nothing(spark, documents, no_documents):
    schema = "item_id long, text string"
    both = lexical_search.search_documents(documents, spark.createDataFrame([(1, "one"), (1, "two")], schema))
    one = lexical_search.search_documents(documents, spark.createDataFrame([(1, "two one")], schema))
    assert both.count() > 0 and sorted(both.collect()) == sorted(one.collect())
    items = spark.createDataFrame([(1, "one")], schema)
    assert lexical_search.search_documents(no_documents, items).count() == 0
    assert lexical_search.search_documents(documents, items.limit(0)).count() == 0


def mined(rows, k, j, low=30, high=90, scale=256):
    rows = [(i, label, [math.floor(scale * x) for x in vector]) for i, label, vector in rows
            if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector)
            and len(vector) == 6]
    out = []
    for anchor, label, vector in rows:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, name)
                        for i, name, other in rows if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:k]:
            fits = [(-s, i) for s, i, name in scored if name != label and low * -p <= 100 * -s <= high * -p]
            out += [(anchor, positive, rank, i, -p, s) for rank, (s, i) in enumerate(fits[:j], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [3, 1000])
def test_hard_negatives_equal_all_pairs(spark, block, monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 4)
    monkeypatch.setattr(hard_negatives, "FANOUT", 2)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(4, 6))
    rows = [(i, int(rng.integers(0, 3)), [float(x) for x in np.round(centres[i % 4] + rng.normal(size=6) / 2, 1)])
            for i in range(160)]
    rows += [(200 + i, 1, list(rows[5][2])) for i in range(6)]          # ties
    rows += [(300, None, rows[0][2]), (310, 1, None), (None, 1, rows[0][2]), (320, 1, [1.0, None, 0.0, 0.0, 0.0, 0.0]),
             (330, 2, [float("nan")] + [0.0] * 5), (340, 2, [float("inf")] + [0.0] * 5), (351, 2, [1.0, 2.0]),
             (360, 2, [0.0] * 6), (370, 9, [-1.0] * 6)]
    data = spark.createDataFrame([(*r, 1, 2) for r in rows],
                                 "vec_id long, label int, embedding array<double>, id int, score int").repartition(3)
    got = hard_negatives.mine_hard_negatives(data, F.col("id") % 10 == 0, positives=3, negatives=4, block=block)
    assert sorted(tuple(r) for r in got.collect()) == mined(rows, 3, 4)
    none = hard_negatives.mine_hard_negatives(data.limit(0), F.col("id") % 10 == 0)
    assert none.count() == 0 and none.columns == got.columns


def test_large_components_multiply_exactly():
    big = np.array([[2**27 + 1, 3], [-(2**27), 5]])
    assert hard_negatives.products(big, big).tolist() == [
        [(2**27 + 1) ** 2 + 9, -(2**27 + 1) * 2**27 + 15], [-(2**27 + 1) * 2**27 + 15, 2**54 + 25]]
