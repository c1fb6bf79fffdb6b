"""Both classifiers on held-out rows, and the pipeline from end to end."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from dockyard.llm import quality, toxicity

#: Words made up for the test; the last ones stand for insults.
PLAIN, RUDE = ["river", "stone", "walking", "green", "morning", "the", "of", "letter", "window"], ["blorgish", "snurfling", "gronk"]


def made_up_documents(count: int) -> list[tuple]:
    """(doc_id, text, good, toxic): bad texts have symbols behind their words, toxic ones a rude word."""
    random.seed(7)
    rows = []
    for doc_id in range(count):
        good, toxic = int(random.random() < 0.7), int(random.random() < 0.3)
        words = [random.choice(PLAIN) + ("" if good else random.choice(["%%%", "###"])) for _ in range(random.randint(20, 400))]
        if toxic:
            words[random.randrange(len(words))] = random.choice(RUDE)
        rows.append((doc_id, " ".join(words), good, toxic))
    return rows


def accuracy(scored, truth) -> float:
    return sum((score >= 0.5) == bool(truth[doc_id]) for doc_id, score in scored) / len(scored)


def test_held_out_documents_are_told_apart(spark):
    rows = made_up_documents(700)
    docs = spark.createDataFrame(rows + [(None, "x", None, None), (9999, None, 1, 0), rows[0]], "doc_id long, text string, good int, toxic int")
    known = docs.filter("doc_id % 3 != 0")
    goodness = quality.fit_quality(docs, known.select("doc_id", F.col("good").alias("label")))
    harm = toxicity.fit_toxicity(docs, known.select("doc_id", F.col("toxic").alias("label")))
    scored = docs.select("doc_id", goodness.score(F.col("text")).alias("good"), harm.judge(F.col("text")).alias("judged")).collect()
    assert len(scored) == len(rows) + 3 and all(0 <= row.good <= 1 and 0 <= row.judged.score <= 1 for row in scored)
    held = [row for row in scored if row.doc_id is not None and row.doc_id < 700 and row.doc_id % 3 == 0]
    assert accuracy([(row.doc_id, row.good) for row in held], [row[2] for row in rows]) >= 0.95
    assert accuracy([(row.doc_id, row.judged.score) for row in held], [row[3] for row in rows]) >= 0.95
    assert all(row.judged.evidence for row in held if rows[row.doc_id][3])


def test_without_examples_scores_are_constant(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (None, 0), (2, None)], "doc_id long, label int")
    for some in (labels, labels.limit(0)):
        rows = docs.select(quality.fit_quality(docs, some).score(F.col("text")).alias("good"), toxicity.fit_toxicity(docs, some).judge(F.col("text")).alias("bad")).collect()
        assert len({row.good for row in rows}) == 1 and all(0 <= row.good <= 1 and 0 <= row.bad.score <= 1 for row in rows)


def test_index_finds_the_nearest_examples():
    random.seed(3)
    idf = {f"t{number}": 1 + number / 10 for number in range(30)}
    counts = [{random.choice(list(idf)): random.randint(1, 4) for _ in range(random.randint(0, 6))} for _ in range(500)]
    index = toxicity.ExampleIndex.build(idf, np.arange(500), np.zeros(500, dtype=int), counts)
    for terms in counts[:100]:
        places, weights = index.vector(terms)
        cosines = np.round(index.vectors[:, places] @ weights, 6)
        expected = [at for at in np.lexsort((np.arange(len(cosines)), -cosines))[:10] if cosines[at] > 0]
        assert index.nearest(places, weights, 10)[0].tolist() == expected


def test_pipeline_drops_what_it_should(spark, tmp_path):
    rows = made_up_documents(600)
    passage = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    extra = [(10_000, rows[1][1]), (10_001, "green river " + passage)]
    docs = [(row[0], row[1]) for row in rows] + extra
    table = spark.createDataFrame(docs, "doc_id long, text string").select("*", F.lit("en").alias("lang"), F.lit("s").alias("source"), F.length("text").cast("long").alias("n_chars"))
    table.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(row[0], row[2], row[3]) for row in rows], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = {row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()}
    clean = {row[0] for row in rows if row[2] and not row[3]}
    assert not left & {10_000, 10_001}
    assert len(left & clean) >= 0.95 * len(clean) and len(left - clean) <= 0.05 * len(left)
