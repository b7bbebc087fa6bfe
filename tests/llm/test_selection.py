"""Neighbours against brute force, shares of a mix, and held-out accuracy of the classifiers."""

import random

import numpy as np
from pyspark.sql import functions as F

from hostlens.llm.mixing import mix_sources
from hostlens.llm.nearest import nearest_neighbours
from hostlens.llm.quality import judge_quality
from hostlens.llm.toxicity import score_toxicity


def test_neighbours(spark):
    rng = np.random.default_rng(1)
    points = np.round(rng.normal(size=(900, 6)), 1).tolist()
    points[5:300] = [points[5]] * 295  # many equal vectors
    rows = [(i, p, "x") for i, p in enumerate(points)]
    rows += [(1000, None, "x"), (1001, [0.0] * 6, "x"), (1002, [1.0, None] + [1.0] * 4, "x"), (1003, [float("nan")] * 6, "x"), (1100, [1.0, 2.0], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    found = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    points = np.array(points)
    for i in range(0, 900, 20):
        away = np.sqrt(((points - points[i]) ** 2).sum(axis=1))
        away[i] = np.inf
        nearest = np.lexsort((np.arange(900), away))[:10]
        assert found.pop(i) == [(j, away[j]) for j in nearest.tolist()]
    assert not found
    assert nearest_neighbours(table.where("false"), F.lit(True)).count() == 0


def test_repeated_vectors_count_once(spark):
    points = np.random.default_rng(2).normal(size=(40, 3))
    rows = [(i, p) for i, p in enumerate(points.tolist())]
    rows += rows + [(i, [9.0, 9.0, 9.0]) for i in range(5)]  # of different vectors the least one counts
    found = {}
    for r in nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") < 8).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    for i in range(8):
        away = np.sqrt(((points - points[i]) ** 2).sum(axis=1))
        away[i] = np.inf
        assert found.pop(i) == np.argsort(away)[:10].tolist()
    assert not found


def test_mix_reaches_weights_and_moves_shortages(documents):
    docs = documents(["word " * 50] * 400 + [None, ""]).withColumn(
        "lang", F.when(F.col("doc_id") < 20, "de").otherwise("en")).withColumn("source", F.when(F.col("doc_id") % 4 == 0, "a").otherwise("b"))
    weights = {"lang": {"de": 1.0, "en": 1.0}}
    rows = mix_sources(docs, budget_fraction=0.5, weights=weights, max_epochs=2).collect()
    assert len({(r.doc_id, r.epoch) for r in rows}) == len(rows)
    used = {}
    for r in rows:
        used[r.lang, r.source] = used.get((r.lang, r.source), 0) + r.n_tokens
    # German supplies 20 documents twice; English takes over the rest, in equal parts from both sources.
    assert used == {("de", "a"): 500, ("de", "b"): 1500, ("en", "a"): 4000, ("en", "b"): 4000}
    assert mix_sources(docs.where("false")).count() == 0


def test_a_weight_of_zero_leaves_a_branch_out(documents):
    docs = documents(["word " * 10] * 40)
    total = 40 * 10
    for weights in ({"source": {"s0": 0.0}}, {"source": {"s0": 0.0}, "lang": {"": 0.0}}):
        rows = mix_sources(docs, budget_fraction=0.4, weights=weights, max_epochs=1).collect()
        assert {r.source for r in rows} == {"s1"} and ("" in {r.lang for r in rows}) == ("lang" not in weights)
        # The others make up for it, as far as they can.
        supply = total / 2 if "lang" not in weights else total / 2 * 4 / 5
        assert min(0.4 * total, supply) <= sum(r.n_tokens for r in rows) <= min(0.4 * total + 20, supply)
    assert mix_sources(docs, weights={"domain": {"note": 0.0}}).count() == 0


def test_classifiers_on_unseen_documents(spark, documents):
    rng = random.Random(3)
    texts, labels = [None, ""], []
    for i in range(2, 900):
        words = ["w" + str(rng.randrange(300)) for _ in range(60)]
        toxic, good = i % 4 == 0, i % 3 != 0
        if toxic:
            for _ in range(4):  # made-up insults for the test
                words[rng.randrange(60)] = rng.choice(["grumblefink", "snorkwit", "blatherskite"])
        texts.append(" ".join(words if good else [w.upper() + "$$" for w in words]))
        labels.append((i, int(good), int(toxic), "x"))
    table = spark.createDataFrame(labels + [(5000, None, None, "x")], "doc_id long, quality int, toxic int, text string")
    docs = documents(texts)
    truth = {i: (good, toxic) for i, good, toxic, _ in labels}
    toxicity, quality = score_toxicity(docs, table).collect(), judge_quality(docs, table).collect()
    assert len(toxicity) == len(quality) == len(texts)
    unseen = [r for r in toxicity if r.held_out and r.doc_id in truth]
    assert np.mean([r.predicted == truth[r.doc_id][1] for r in unseen]) > 0.97
    assert np.mean([r.accepted == bool(truth[r.doc_id][0]) for r in quality if r.held_out and r.doc_id in truth]) > 0.97
    for r in toxicity:
        data = (texts[r.doc_id] or "").encode()
        assert all(data[s.start:s.end].isascii() for s in r.spans)
    assert score_toxicity(docs, table.where("false")).where("predicted = 1").count() == 0
    assert judge_quality(docs, table.where("false")).where("accepted").count() == len(texts)
    assert score_toxicity(docs.where("false"), table).count() == judge_quality(docs.where("false"), table).count() == 0
