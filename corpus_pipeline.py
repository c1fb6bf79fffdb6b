"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns the documents that it keeps,
the last one their packed pieces.  `folder` holds the tables that stages
consult: labels and benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.llm.packing import pack_documents
from dockyard.llm.phrases import find_phrases
from dockyard.llm.quality import fit_quality
from dockyard.llm.scratch import stored
from dockyard.llm.similar import group_similar
from dockyard.llm.toxicity import fit_toxicity

GOOD_FROM, TOXIC_FROM = 0.3, 0.7


def _labels(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col(kind).alias("label"))


def _without(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    return docs.join(stored(doc_ids.select("doc_id").distinct(), "dropped"), "doc_id", "left_anti").select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of low quality."""
    model = fit_quality(docs, _labels(spark, folder, "quality"))
    return docs.filter(model.score(F.col("text")) >= GOOD_FROM)


def keep_harmless(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents."""
    model = fit_toxicity(docs, _labels(spark, folder, "toxic"))
    return docs.filter(model.judge(F.col("text"))["score"] < TOXIC_FROM)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document, by id, of each group of near-duplicates; rows that share an id stay together."""
    return _without(docs, group_similar(docs).filter("component_id != doc_id"))


def keep_unseen(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    found = find_phrases(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _without(docs, found.filter(F.size("hits") > 0))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_harmless),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_unseen),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of `folder`; what each keeps is written before the next one starts."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
