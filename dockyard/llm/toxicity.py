"""Score toxicity by the nearest labelled examples.

Texts are sparse TF-IDF vectors over the terms that tell toxic examples from
others: words and the beginnings of words.  The examples with the largest
cosine vote, weighted by it, and the vote is calibrated.  An inverted index
keeps the largest weight of each term in each block of examples, so blocks that
cannot hold a nearer example are passed over and the search stays exact.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.llm.labelled import Calibration, calibrate, in_fold, labelled_sample
from dockyard.session import ship_package

WORDS = re.compile(r"\w+")
PREFIXES = (6, 8)
#: Labelled documents per label, terms and neighbours, at most.
EXAMPLES_PER_LABEL, TERMS, NEIGHBOURS = 4000, 1000, 25
BLOCK = 64


def term_counts(text: str | None) -> Counter:
    """The words of a whole text and the beginnings of its longer words, with their counts."""
    counts = Counter(WORDS.findall((text or "").lower()))
    for word, count in list(counts.items()):
        for size in PREFIXES:
            if len(word) > size:
                counts["^" + word[:size]] += count
    return counts


def telling_terms(terms: pd.DataFrame, totals: tuple[int, int], least: float = 4.0) -> dict[str, float]:
    """The terms far more frequent in toxic examples than chance allows, with their IDF.

    `terms` has term, clean and toxic: in how many examples of each kind a term
    occurs.
    """
    files = terms["clean"] + terms["toxic"]
    expected = files * totals[1] / sum(totals)
    surprise = (terms["toxic"] - expected) / np.sqrt(expected + 1)
    order = np.lexsort((terms["term"], -surprise))[:TERMS]
    kept = [at for at in order if surprise.iloc[at] >= least]
    return {terms["term"].iloc[at]: math.log((1 + sum(totals)) / (1 + files.iloc[at])) + 1 for at in kept}


@dataclass(frozen=True)
class ExampleIndex:
    """Examples as unit vectors, by blocks, with each term's largest weight in each block."""

    idf: dict[str, float]
    columns: dict[str, int]
    doc_ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    block_most: np.ndarray

    @staticmethod
    def build(idf: dict[str, float], doc_ids: np.ndarray, labels: np.ndarray, counts: list[dict[str, int]]) -> ExampleIndex:
        columns = {term: at for at, term in enumerate(idf)}
        vectors = np.zeros((-(-len(counts) // BLOCK) * BLOCK, len(idf)), dtype=np.float32)
        index = ExampleIndex(idf, columns, doc_ids, labels, vectors, vectors[::BLOCK])
        for at, terms in enumerate(counts):
            places, weights = index.vector(terms)
            vectors[at, places] = weights
        return ExampleIndex(idf, columns, doc_ids, labels, vectors, vectors.reshape(-1, BLOCK, len(idf)).max(axis=1))

    def vector(self, counts: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        """The places and weights of a text's known terms, of length 1."""
        known = sorted(self.columns.keys() & counts.keys())
        places = np.array([self.columns[term] for term in known], dtype=int)
        weights = np.array([(1 + math.log(counts[term])) * self.idf[term] for term in known])
        return places, weights / (np.sqrt((weights**2).sum()) or 1)

    def nearest(self, places: np.ndarray, weights: np.ndarray, how_many: int, without: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The positions and cosines of the nearest examples with a common term, nearest first, then in order."""
        bounds = self.block_most[:, places] @ weights
        found, near = np.empty(0, dtype=int), np.empty(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(near) == how_many and bounds[block] < near[-1] - 1e-6:
                break
            inside = np.arange(block * BLOCK, (block + 1) * BLOCK)
            cosines = np.round(self.vectors[block * BLOCK : (block + 1) * BLOCK][:, places] @ weights, 6)
            fits = (cosines > 0) & (inside != without)
            found, near = np.append(found, inside[fits]), np.append(near, cosines[fits])
            order = np.lexsort((found, -near))[:how_many]
            found, near = found[order], near[order]
        return found, near


def vote(labels: np.ndarray, shares: np.ndarray, found: np.ndarray, near: np.ndarray, terms: int) -> list[float]:
    """What the neighbours say: the weighted share of toxic ones, the best cosine, and on how many terms that rests."""
    if not len(found):
        return [0.0, 0.0, 0.0]
    weights = near * shares[found]
    return [float((weights * labels[found]).sum() / weights.sum()), float(near[0]), math.log1p(terms)]


@dataclass(frozen=True)
class ToxicityModel:
    """An index of examples with a calibration; without examples of both labels, a constant score."""

    index: ExampleIndex | None = None
    shares: np.ndarray | None = None
    calibration: Calibration | None = None
    constant: float = 0.0

    def judge(self, text: Column) -> Column:
        """A struct of score, the probability that a text is toxic, and evidence, the ids of the nearest examples.

        Null counts as empty.  A text without telling terms has no neighbours
        and gets the share of toxic ones among such examples.
        """
        if self.calibration is None:
            return F.struct(F.lit(self.constant).alias("score"), F.array().cast("array<bigint>").alias("evidence"))
        model = self

        def judged(texts):
            known: dict[tuple, tuple] = {}
            for batch in texts:
                rows = []
                for text in batch:
                    places, weights = model.index.vector(term_counts(text))
                    key = (places.tobytes(), weights.tobytes())
                    if key not in known:
                        found, near = model.index.nearest(places, weights, NEIGHBOURS)
                        score = model.calibration(np.array([vote(model.index.labels, model.shares, found, near, len(places))]))[0]
                        if len(known) >= 10_000:
                            known.clear()
                        known[key] = (float(score), model.index.doc_ids[found].tolist())
                    rows.append(known[key])
                yield pd.DataFrame(rows, columns=["score", "evidence"])

        return F.pandas_udf(judged, "score double, evidence array<bigint>", F.PandasUDFType.SCALAR_ITER)(text)


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_per_label: int = EXAMPLES_PER_LABEL) -> ToxicityModel:
    """Learn from documents (doc_id, text) and labels (doc_id, label; 1 is toxic)."""
    ship_package(docs.sparkSession)
    sample = labelled_sample(docs, labels, most_per_label)

    def count(batches):
        kinds = Counter(), Counter()
        for batch in batches:
            for label, text in zip(batch["label"], batch["text"]):
                kinds[label].update(term_counts(text).keys())
        terms = list(kinds[0].keys() | kinds[1].keys())
        yield pd.DataFrame({"term": pd.Series(terms, dtype=object), "clean": [kinds[0][term] for term in terms], "toxic": [kinds[1][term] for term in terms]})

    sizes = {row["label"]: row["count"] for row in sample.rows.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(constant=sample.totals[1] / sum(sample.totals) if sum(sample.totals) else 0.0)
    counted = sample.rows.select("label", "text").mapInPandas(count, "term string, clean long, toxic long")
    often = counted.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).filter("toxic >= 3")
    surprise = F.col("toxic") / (F.col("clean") + F.col("toxic") + 1) * F.sqrt("toxic")
    idf = telling_terms(often.orderBy(surprise.desc(), "term").limit(20 * TERMS).toPandas(), (sizes[0], sizes[1]))

    def tell(batches):
        for batch in batches:
            counts = [term_counts(text) for text in batch["text"]]
            known = [sorted(idf.keys() & terms.keys()) for terms in counts]
            held = [[terms[term] for term in kept] for terms, kept in zip(counts, known)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"], "terms": known, "counts": held})

    kept = sample.rows.mapInPandas(tell, "doc_id long, label int, terms array<string>, counts array<long>").orderBy("doc_id").collect()
    truth = np.array([row["label"] for row in kept])
    index = ExampleIndex.build(idf, np.array([row["doc_id"] for row in kept]), truth, [dict(zip(row["terms"], row["counts"])) for row in kept])
    shares = sample.weights(truth)
    votes = []
    for at, row in enumerate(kept):
        places, weights = index.vector(dict(zip(row["terms"], row["counts"])))
        found, near = index.nearest(places, weights, NEIGHBOURS, without=at)
        votes.append(vote(truth, shares, found, near, len(places)))
    return ToxicityModel(index, shares, calibrate(np.array(votes), truth, shares))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of each document, learnt from two thirds of the labels."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held_out = in_fold(F.col("doc_id"), 3, 1)
    model = fit_toxicity(docs, labels.filter(~held_out).select("doc_id", F.col("toxic").alias("label")))
    judged = docs.select("doc_id", held_out.alias("held_out"), model.judge(F.col("text")).alias("judged"))
    return judged.select("doc_id", "held_out", "judged.score", (F.col("judged.score") >= 0.7).cast("int").alias("predicted"), "judged.evidence")
