"""The corpus pipeline from a small invented corpus to sequences, checked stage by stage."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from onramp.llm import packing

SCHEMA = "doc_id long, text string, maybe_copy string, n_chars long"


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdeilmnorstu", k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Clean documents, junk, copies, a repeated passage, a benchmark item and odd rows; all made up."""
    rng = random.Random(4)
    clean = [prose(rng, rng.randint(60, 200)) for _ in range(60)]
    item, passage = prose(rng, 30), prose(rng, 40)
    near = clean[5].split()
    near[10] = "changed"
    texts = dict(enumerate(clean))
    texts |= {100: clean[3], 101: " ".join(near), 102: f"{prose(rng, 50)} {item} {prose(rng, 50)}",
              103: f"{prose(rng, 80)} {passage}", 104: f"{passage} {prose(rng, 80)}", 105: None, 106: ""}
    texts |= {200 + i: "$$ ## @@ !! " * 60 + str(i) for i in range(12)}
    rows = [(i, t, "kept", len(t or "")) for i, t in texts.items()]
    rows += [rows[7], rows[7], (None, clean[8], "kept", 1), (None, prose(rng, 90), "kept", 1)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100), 0) for i in [*range(60), *range(200, 212)]],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, passage


def test_each_stage_keeps_what_it_should(spark, corpus):
    folder, texts, passage = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), "test-corpus")
        assert docs.columns == ["doc_id", "text", "maybe_copy", "n_chars"]
        kept[name] = docs.collect()
    ids = {name: sorted(r["doc_id"] if r["doc_id"] is not None else -1 for r in rows) for name, rows in kept.items()}
    good, distinct = ids["quality classifier"], ids["n-gram Jaccard join"]
    assert not set(good) & set(range(200, 212)) and set(range(60)) <= set(good)
    # Exact and near copies go, the row without an id whose text has one too; of a repeated row one stays.
    assert distinct == sorted([-1, *range(60), 102, 103, 104, *({105, 106} & set(good))])
    cut = {r["doc_id"]: r for r in kept["suffix-array dedup"]}
    assert cut[103]["text"] == texts[103] and passage not in cut[104]["text"] and cut[104]["text"] in texts[104]
    assert cut[104]["n_chars"] == len(cut[104]["text"]) and {r["maybe_copy"] for r in cut.values()} == {"kept"}
    assert ids["benchmark decontamination"] == [i for i in distinct if i != 102]
    packed = corpus_pipeline.run(spark, folder)
    want = packing.pack_documents(docs)
    digest = ["doc_id", "piece", "start", "length", "ids_crc32"]
    assert sorted(map(str, packed.select(digest).collect())) == sorted(map(str, want.select(digest).collect()))
