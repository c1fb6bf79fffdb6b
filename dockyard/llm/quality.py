"""Score text quality by how well dictionaries of good and bad text compress it.

Two Zstandard dictionaries are built from labelled text.  A text is compressed
in short blocks with each of them, and the normalised difference of the two
sizes, with the rate of compression itself, is calibrated on labelled documents
that the dictionaries have not seen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.llm.labelled import Calibration, calibrate, in_fold, labelled_sample
from dockyard.session import ship_package

BLOCK_BYTES = 1000
DICTIONARY_BYTES = 64_000
#: Blocks that a dictionary is built from, at most.
DICTIONARY_BLOCKS = 6000
#: Labelled documents per label, at most: half of them for the dictionaries, half for the calibration.
EXAMPLES_PER_LABEL = 4000


def blocks(text: str | None) -> list[bytes]:
    """The whole text in blocks of at most BLOCK_BYTES bytes."""
    data = (text or "").encode("utf-8", "replace")
    return [data[start : start + BLOCK_BYTES] for start in range(0, len(data), BLOCK_BYTES)]


def build_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary of typical pieces; where there is too little text to choose from, that text itself."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


class CompressedSizes:
    """Measures texts by their compressed sizes with two dictionaries."""

    def __init__(self, good: bytes, bad: bytes):
        plain = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
        self.compressors = []
        for data in (good, bad):
            dictionary = zstandard.ZstdCompressionDict(data) if data else None
            if dictionary:
                dictionary.precompute_compress(level=3)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=dictionary, **plain))

    def features(self, texts: pd.Series) -> np.ndarray:
        """For each text, the normalised size difference, the log rate of compression, their product and squares."""
        sizes = np.ones((len(texts), 3))
        good, bad = (compressor.compress for compressor in self.compressors)
        for at, text in enumerate(texts):
            for block in blocks(text):
                sizes[at] += (len(good(block)), len(bad(block)), len(block))
        difference = (sizes[:, 1] - sizes[:, 0]) / (sizes[:, 1] + sizes[:, 0])
        rate = np.log((sizes[:, 0] + sizes[:, 1]) / 2 / sizes[:, 2])
        return np.column_stack([difference, rate, difference * rate, difference**2, rate**2])


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and a calibration; without examples of both labels, a constant score."""

    good: bytes = b""
    bad: bytes = b""
    calibration: Calibration | None = None
    constant: float = 0.5

    def score(self, text: Column) -> Column:
        """The probability that a text is good; null counts as empty."""
        if self.calibration is None:
            return F.lit(self.constant)
        model = self

        def scored(texts):
            sizes = CompressedSizes(model.good, model.bad)
            for batch in texts:
                yield pd.Series(model.calibration(sizes.features(batch)))

        scored.__annotations__ = {"texts": "Iterator[pd.Series]", "return": "Iterator[pd.Series]"}
        return F.pandas_udf(scored, "double", F.PandasUDFType.SCALAR_ITER)(text)


def fit_quality(docs: DataFrame, labels: DataFrame, most_per_label: int = EXAMPLES_PER_LABEL) -> QualityModel:
    """Learn from documents (doc_id, text) and labels (doc_id, label; 1 is good)."""
    ship_package(docs.sparkSession)
    sample = labelled_sample(docs, labels, most_per_label)
    for_dictionary = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)) == 0

    def cut(batches):
        for batch in batches:
            rows = [(int(label), block) for label, text in zip(batch["label"], batch["text"]) for block in blocks(text)]
            yield pd.DataFrame(rows, columns=["label", "block"])

    pieces = sample.rows.filter(for_dictionary).select("label", "text").mapInPandas(cut, "label int, block binary")
    dictionaries = []
    for label in (1, 0):
        some = pieces.filter(F.col("label") == label).orderBy(F.xxhash64("block"), "block").limit(DICTIONARY_BLOCKS)
        dictionaries.append(build_dictionary([bytes(row["block"]) for row in some.collect()]))
    good, bad = dictionaries

    def measure(batches):
        sizes = CompressedSizes(good, bad)
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "features": list(sizes.features(batch["text"]))})

    measured = sample.rows.filter(~for_dictionary).select("label", "text").mapInPandas(measure, "label int, features array<double>").collect()
    held = np.array([row["label"] for row in measured], dtype=int)
    if not good or not bad or len(set(held)) < 2:
        return QualityModel(constant=sample.totals[1] / sum(sample.totals) if sum(sample.totals) else 0.5)
    features = np.array([row["features"] for row in measured])
    return QualityModel(good, bad, calibrate(features, held, sample.weights(held)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each document, learnt from four fifths of the labels."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held_out = in_fold(F.col("doc_id"), 5, 0)
    model = fit_quality(docs, labels.filter(~held_out).select("doc_id", F.col("quality").alias("label")))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
