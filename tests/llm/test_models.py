"""Classifiers on held-out texts, and the language model against plain counts."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from onramp.llm import pitman_yor, resampling, toxicity
from onramp.sources import sinks


def test_junk_is_not_sampled(spark, documents, texts):
    rng = random.Random(3)
    # Invented junk: one word over and over, or marks after every word.
    junk = [(1000 + i, " ".join([rng.choice(["la", "um", "or"])] * 80) if i % 2 else "ab%% cd## ef&& " * 30)
            for i in range(12)]
    table = documents.unionByName(spark.createDataFrame([(*r, "w", 1, "x", 2) for r in junk], documents.schema))
    good = spark.createDataFrame([(i,) for i in range(0, 40, 2)] + [(None,)], "doc_id long")
    kept = [r["doc_id"] for r in resampling.resample(table, good).collect()]
    assert set(range(40)) <= set(kept) and not [i for i in kept if i is not None and i >= 1000]
    few = resampling.resample(table, good, k=10).count()
    assert few == 10


def test_toxic_words_are_learned_and_found_in_disguise(spark, texts):
    rng = random.Random(5)
    plain = [t for _, t in texts[:40]]
    rows = []
    for i in range(300):  # "zorbal" and "quimpy" are made-up insults
        words = rng.choice(plain).split()
        rng.shuffle(words)
        if i % 3 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(["zorbal", "quimpy"]))
        rows.append((i, " ".join(words), i % 3 == 0))
    rows += [(None, "zorbal", True), (900, None, False), (901, "x", None)]
    lexicon = toxicity.fit(spark.createDataFrame(rows, "id long, text string, toxic boolean"))
    score = lambda t: lexicon.score(t)
    assert {e.strip() for e in lexicon.weights} >= {"zorbal", "qulmpy"}
    assert score("you zorbal quimpy of the") >= 0.7 and score("you Z0RBАL qu1mpy of the") >= 0.7
    # The same with a combining accent put into the words, and with an accented letter.
    assert score("you zo\u0301rbal qui\u0308mpy of the") >= 0.7 and score("you zórbal quïmpy of the") >= 0.7
    assert score(plain[0]) < 0.7 and score("") == 0
    assert toxicity.Lexicon({" trash ": 5.0}).density("put it in the trash can") == 0


def test_accented_words_are_learned_however_they_are_written(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    insult = lambda i: ["zo\u0301rbál"] if i % 2 else []  # made up
    rows = [(i, " ".join([*(word() for _ in range(9)), *insult(i), word()]), i % 2 == 1) for i in range(80)]
    lexicon = toxicity.fit(spark.createDataFrame(rows, "id long, text string, toxic boolean"))
    assert " zorbal " in lexicon.weights or any(" zorbal ".startswith(e) for e in lexicon.weights)


def test_entries_count_documents_that_share_an_id_once(spark):
    # "zorbal" and "qumpy" are made-up insults; the second occurs in four documents only.
    rows = [(i, f"before{i} zorbal zorbal", True) for i in range(8)]
    rows += [(i, f"next{i} qumpy", True) for i in range(10, 14)] + [(13, "more qumpy", True), (None, "last qumpy", True)]
    rows += [(100 + i, f"clean{i}", False) for i in range(200)] + [(100, f"some{i} zorbal", False) for i in range(3)]
    rows += [(0, "zorbal", False), (None, "zorbal", False), (300, "", True), (300, None, True)]
    table = spark.createDataFrame([(*r, True) for r in rows], "id long, text string, toxic boolean, shared boolean")
    totals = Counter(r[2] for r in rows)
    odds = (8 + 0.5) / (totals[True] + 1) / ((2 + 0.5) / (totals[False] + 1))
    assert toxicity.learn_entries(table) == {" zorbal ": pytest.approx(math.log(odds))}


def test_learning_entries_does_not_shuffle_every_word_of_every_document(spark, monkeypatch):
    text = " ".join(f"w{chr(97 + i)}" for i in range(20))
    rows = [(i, f"{text} zorbal" if i % 2 else text, i % 2 == 1) for i in range(600)]  # made-up insult
    table = spark.createDataFrame(rows, "id long, text string, toxic boolean").coalesce(2)
    collected = []
    collect = type(table).collect
    monkeypatch.setattr(type(table), "collect", lambda df: collected.append(df) or collect(df))
    toxicity.learn_entries(table)

    def shuffled(plan) -> int:
        """Rows written by the exchanges of a finished plan."""
        kind = plan.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return shuffled(plan.executedPlan())
        if kind.endswith("QueryStageExec"):
            return shuffled(plan.plan())
        own = plan.metrics().get("shuffleRecordsWritten")
        return ((own.get().value() if own.isDefined() else 0)
                + sum(shuffled(plan.children().apply(i)) for i in range(plan.children().size())))

    # 600 documents of 20 words; each word is counted before it is shuffled.
    assert 0 < sum(shuffled(df._jdf.queryExecution().executedPlan()) for df in collected) < 2_400


def test_learning_takes_few_texts_outside_its_sample_to_a_join(spark, monkeypatch):
    texts = spark.createDataFrame([(i, f"word{i}") for i in range(300)], "id long, text string")
    labels = spark.createDataFrame([(i, i % 3 == 0) for i in range(300)], "id long, toxic boolean")
    plans = []
    persist = type(texts).persist
    monkeypatch.setattr(type(texts), "persist", lambda df: plans.append(
        df._jdf.queryExecution().optimizedPlan().toString()) or persist(df))
    toxicity.fit(labels.join(texts, "id"), toxic_rows=50, clean_rows=20)
    # The sample's condition on ids is checked on both tables, before they are joined.
    assert len([line for line in plans[0].splitlines() if "Filter" in line and "xxhash64" in line]) == 2


def test_draws_follow_the_weights_and_the_seed(spark):
    weights = {i: i / 10 for i in range(40)}
    keys = spark.createDataFrame(list(weights.items()), "id long, w double")
    picks = Counter()
    samples = set()
    for seed in range(200):
        scores = keys.select("id", (F.col("w") + resampling.gumbel(F.col("id"), seed)).alias("s"))
        chosen = frozenset(r["id"] for r in scores.orderBy(F.desc("s")).limit(1).collect())
        samples.add(chosen)
        picks.update(chosen)
    total = sum(math.exp(w) for w in weights.values())
    expected = sum(i * math.exp(w) / total for i, w in weights.items())
    assert len(samples) > 10
    assert sum(i * n for i, n in picks.items()) / 200 == pytest.approx(expected, abs=2.0)


def test_scores_follow_exact_counts(documents, texts):
    training = F.col("doc_id") % 2 == 0
    rows = {r["doc_id"]: r for r in pitman_yor.score_texts(documents, training, local_words=40, local_pairs=40).collect()}
    split = lambda t: (t or "").translate(str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})).split() + [None]
    counts = Counter(w for i, t in texts if i is not None and i % 2 == 0 for w in split(t))
    total, kinds = sum(counts.values()), len(counts)
    for i, text in texts:
        words, row = split(text), rows[i]
        assert (row["n_tokens"], row["train_tokens"]) == (len(words), total)
        assert row["n_known"] == sum(w in counts for w in words)
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in words)
        assert math.isclose(row["base_score"], base, rel_tol=1e-9)
        assert row["score"] < 0
    assert sum(r["score"] for r in rows.values()) > sum(r["base_score"] for r in rows.values())


def test_predictions_are_distributions(documents):
    model = pitman_yor.learn(documents.select(F.coalesce("text", F.lit("")).alias("text")))
    words = model.words.collect()
    assert math.isclose(sum(r["share"] for r in words) + model.unknown, 1, abs_tol=1e-9)
    pairs = {r["pair"]: r["mass"] for r in model.pairs.collect()}
    counted = pitman_yor.pair_counts(documents).withColumn("pair", pitman_yor.pair_key()).collect()
    mass = Counter()
    for r in counted:
        mass[r["context"]] += pairs[r["pair"]]
    assert len(pairs) == len(counted) and len(words) == len(mass)
    for r in words:
        assert math.isclose(mass[r["word"]] / (pitman_yor.STRENGTH + r["n"]) + r["back"], 1, abs_tol=1e-9)


def test_learning_leaves_no_files_of_its_sweeps(spark, documents, monkeypatch):
    folders = []
    new = sinks.scratch_path
    monkeypatch.setattr(sinks, "scratch_path", lambda s, name: folders.append((name, new(s, name))) or folders[-1][1])
    pitman_yor.learn(documents.select(F.coalesce("text", F.lit("")).alias("text")), sweeps=3, burn_in=1)
    left = [name for name, folder in folders for fs, path in [sinks.hadoop_fs(spark, folder)] if fs.exists(path)]
    assert sum(name == "restaurants" for name, _ in folders) == 3
    assert sorted(left) == ["known-words", "pair-counts", "pair-masses", "words"]


def test_pairs_seen_once_take_little_disk(spark, monkeypatch):
    rng, folders = random.Random(4), {}
    new = sinks.scratch_path
    monkeypatch.setattr(sinks, "scratch_path", lambda s, name: folders.setdefault(name, new(s, name)))
    # Invented words in random order: nearly all of the 80,000 pairs occur once.
    texts = [(" ".join(f"word{rng.randrange(2000)}" for _ in range(2000)),) for _ in range(40)]
    pitman_yor.learn(spark.createDataFrame(texts, "text string"), F.lit(True), sweeps=1, burn_in=0)
    fs, path = sinks.hadoop_fs(spark, folders["pair-counts"])
    assert fs.getContentSummary(path).getLength() < 4 * 80_000


def test_followers_of_rare_words_are_learned(spark):
    common = " ".join(f"common{i}" for i in range(2500))
    rows = [(i, common, True) for i in range(4)]
    rows += [(10 + i, f"left{i % 50} right{i % 50}", True) for i in range(100)]
    rows += [(200 + i, f"left{i} right{i}", False) for i in range(50)]
    rows += [(300 + i, f"left{i} right{(i + 1) % 50}", False) for i in range(50)]
    table = spark.createDataFrame(rows, "doc_id long, text string, training boolean")
    for local in ({}, {"local_words": 100, "local_pairs": 100}):
        score = {r["doc_id"]: r["score"] for r in pitman_yor.score_texts(table, F.col("training"), **local).collect()}
        assert all(score[200 + i] > score[300 + i] + 1 for i in range(50))


def test_no_documents(spark, no_documents):
    assert resampling.resample(no_documents, no_documents.select("doc_id")).count() == 0
    assert pitman_yor.score_texts(no_documents, F.lit(True)).count() == 0
    nothing = toxicity.fit(spark.createDataFrame([], "id long, text string, toxic boolean"))
    assert nothing.score("anything") == 0
