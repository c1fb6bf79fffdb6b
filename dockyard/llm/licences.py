"""Find the licence of each file of a tree.

Passages of a file -- lines, sentences, paragraphs and the whole text -- are
compared with licence notices and texts by the cosine of sparse TF-IDF vectors.  A file
without a licence of its own takes that of the nearest directory above it that
holds a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.llm.notices import standard_notices
from dockyard.llm.scratch import stored

LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice|unlicense)(\.\w+)?$"
#: A text as similar to a notice as this is a licence file, whatever its name.
WHOLE_FROM = 0.95
WORD = r"[a-z0-9]+"
#: Every notice holds one of these, long ones at least every 450 characters.
MARK = r"licen[cs]|permission|redistribut|free software|public domain|released under|available under|distributed under|\b(?:apache|bsd|cc0?\b|[al]?gpl|mpl)"
#: A passage with fewer of them, one in so many characters, is no notice.
MARK_EVERY = 800
#: Words that any text may hold; they are not compared.
EVERYDAY = "a and any are as at be by for from if in is it not of on or that the this to use with you your".split()
#: A notice of at most this many words names a version, and a passage must name it too.
SHORT = 60
#: Licences given in full in the head of a file begin with such a paragraph; so many paragraphs from there are taken together.
GRANT = r"^[^a-z0-9]*(?:redistribution and use|permission )"
GRANT_PARAGRAPHS = range(2, 9)
EMPTY_LINES = r"\n(?:[^\p{L}\p{N}\n]*\n)+"
SENTENCE_END = r"[.!?]\s+(?=[^\p{L}\p{N}]*\p{L})"


def _vectors(notices: Sequence[tuple[str, str, bool]]) -> tuple[dict[str, float], float, list[tuple]]:
    """Each known term's rarity among the notices, that of any other term, and each notice's unit vector as rows.

    A row holds the notice's number, licence, whether it is shared, its length
    in words, the count of its version numbers, a term, whether the term is one
    of those, and its weight.
    """
    texts = [Counter(term for term in re.findall(WORD, text.lower()) if term not in EVERYDAY) for _, text, _ in notices]
    holders = Counter(term for terms in texts for term in terms)
    rarity = {term: math.log((1 + len(texts)) / (1 + count)) + 1 for term, count in holders.items()}
    rows = []
    for number, ((licence, _, shared), terms) in enumerate(zip(notices, texts)):
        length = sum(terms.values())
        norm = math.sqrt(sum((count * rarity[term]) ** 2 for term, count in terms.items()))
        versions = {term for term in terms if length <= SHORT and re.fullmatch("v?[1-9]", term)}
        rows += [
            (number, licence, shared, length, len(versions), term, int(term in versions), count * rarity[term] / norm)
            for term, count in terms.items()
        ]
    return rarity, math.log(1 + len(texts)) + 1, rows


def passages(text: Column) -> Column:
    """The parts of a lower-case text that can be a notice: lines, sentences, paragraphs, licences in full, and all of it."""
    paragraphs = F.split(text, EMPTY_LINES)
    sentences = F.flatten(F.transform(paragraphs, lambda x: F.split(x, SENTENCE_END)))
    grants = F.flatten(
        F.transform(
            paragraphs,
            lambda x, at: F.when(
                F.regexp_like(x, F.lit(GRANT)),
                F.array(*[F.array_join(F.slice(paragraphs, at + 1, F.lit(count)), "\n") for count in GRANT_PARAGRAPHS]),
            ).otherwise(F.array().cast("array<string>")),
        )
    )
    parts = F.array_distinct(F.concat(F.split(text, "\n"), sentences, paragraphs, grants))
    part = lambda whole: lambda x: F.struct(F.lit(whole).alias("whole"), x.alias("text"))
    return F.concat(F.transform(parts, part(False)), F.transform(F.array(text), part(True)))


def own_licences(files: DataFrame, least: float = 0.8, notices: Sequence[tuple[str, str, bool]] | None = None) -> DataFrame:
    """The best notice in each file of `files` (path, text) that holds one: path, licence, similarity, whole.

    A passage is compared with the notices of half to twice its length.
    `whole` tells that the text as a whole is the notice.  Equal similarities
    go to the first licence by name.  Rows with equal paths count as one file.
    `notices` are (licence, text, shared); shared ones count where no other is
    found.
    """
    rarity, other, rows = _vectors(notices or standard_notices())
    spark = files.sparkSession
    number, word, share = pa.int32(), pa.string(), pa.float64()
    weights = _table(
        spark, rows, notice=number, licence=word, shared=pa.bool_(), length=number, versions=number, term=word, version=number, weight=share
    )
    rarities = _table(spark, list(rarity.items()), term=word, rarity=share)
    lower = files.select("path", F.lower("text").alias("text")).filter(F.regexp_like("text", F.lit(MARK)))
    marks = F.regexp_count("passage.text", F.lit(MARK))
    marked = stored(
        lower.select("path", F.explode(passages(F.col("text"))).alias("passage")).filter(marks * MARK_EVERY >= F.greatest(F.length("passage.text"), F.lit(1))), "passages"
    )
    everyday = F.array(*map(F.lit, EVERYDAY))
    in_passage = F.filter(F.regexp_extract_all("passage.text", F.lit(f"({WORD})")), lambda term: ~F.array_contains(everyday, term))
    terms = (
        marked.select("path", F.xxhash64("passage").alias("passage"), "passage.whole", in_passage.alias("terms"))
        .repartition("path", "passage")  # counts, lengths and products of a passage all stay in its task
        .select("path", "passage", "whole", F.size("terms").alias("words"), F.explode("terms").alias("term"))
        .groupBy("path", "passage", "whole", "words", "term")
        .agg(F.count("*").alias("count"))
        .join(F.broadcast(rarities), "term", "left")
        .withColumn("amount", F.col("count") * F.coalesce("rarity", F.lit(other)))
    )
    norms = terms.groupBy("path", "passage").agg(F.sqrt(F.sum(F.col("amount") * F.col("amount"))).alias("norm"))
    near = (terms["term"] == weights["term"]) & (terms["words"] <= 2 * weights["length"]) & (weights["length"] <= 2 * terms["words"])
    similar = (
        terms.join(F.broadcast(weights), near)
        .groupBy("path", "passage", "whole", "licence", "shared", "notice", "versions")
        .agg(F.sum(F.col("amount") * F.col("weight")).alias("product"), F.sum("version").alias("named"))
        .filter("named = versions")
        .join(norms, ["path", "passage"])
        .select("path", "whole", "licence", "shared", F.round(F.col("product") / F.col("norm"), 9).alias("similarity"))
        .filter(F.col("similarity") >= least)
    )
    best = F.min(F.struct("shared", (-F.col("similarity")).alias("distance"), "licence"))
    found = similar.groupBy("path").agg(best.alias("best"), F.max(F.col("whole") & (F.col("similarity") >= WHOLE_FROM)).alias("whole"))
    return stored(found.select("path", "best.licence", (-F.col("best.distance")).alias("similarity"), "whole"), "own_licences")


def _table(spark: SparkSession, rows: Sequence[tuple], **columns: pa.DataType) -> DataFrame:
    """A small table of plain values, which needs no Python on executors."""
    return spark.createDataFrame(pa.table([pa.array(values, kind) for values, kind in zip(zip(*rows), columns.values())], names=list(columns)))


def parent(path: Column) -> Column:
    """The directory of a path; that of a top-level file is empty."""
    return F.regexp_replace(path, r"(^|/)[^/]*$", "")


def licences(files: DataFrame, least: float = 0.8) -> DataFrame:
    """The licence of each distinct path: path, licence, similarity, licensed_by.

    `licensed_by` is the file's own path, the directory it inherits from, or
    null where it has no licence.  Of several licence files in a directory the
    most similar counts, then the first by path.  Files with null paths are
    skipped; null and empty texts have no licence of their own.
    """
    files = files.select("path", "text").filter("path is not null")
    own = own_licences(files, least)
    paths = files.select("path").distinct().withColumn("directory", parent(F.col("path")))
    best = F.min(F.struct((-F.col("similarity")).alias("distance"), "path", "licence"))
    holders = (
        own.filter(F.col("whole") | F.regexp_like("path", F.lit(LICENCE_FILE)))
        .groupBy(parent(F.col("path")).alias("above"))
        .agg(best.alias("best"))
        .select("above", F.col("best.licence").alias("inherited"))
    )
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (
        paths.select("directory").distinct()
        .select("directory", F.explode(F.array_distinct(above)).alias("above"))
        .join(holders, "above")
        .groupBy("directory")
        .agg(F.max(F.struct(F.length("above").alias("depth"), "above", "inherited")).alias("nearest"))
    )
    return (
        paths.join(own, "path", "left")
        .join(nearest, "directory", "left")
        .select(
            "path",
            F.coalesce("licence", "nearest.inherited").alias("licence"),
            "similarity",
            F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("nearest.above")).alias("licensed_by"),
        )
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence of each document, filed as <source>/<language>/<doc_id>."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    path = F.concat_ws("/", F.coalesce("source", F.lit("unknown")), F.coalesce("lang", F.lit("unknown")), "doc_id")
    found = licences(documents.filter("doc_id is not null").select(path.alias("path"), "text"))
    return found.withColumn("doc_id", F.substring_index("path", "/", -1).cast("long"))
