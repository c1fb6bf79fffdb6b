"""Find test phrases in a training collection through a positional inverted index.

The index lists, for each term, the documents and positions that hold it.  A
phrase is looked up from its rarest terms: their lists are shifted by the
terms' places in the phrase and intersected, which leaves the few places where
the phrase can start.  Those are compared with the text, so matches are exact.

Words are runs of characters other than ASCII punctuation, spaces and controls,
with A-Z lower-cased.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.llm.scratch import stored

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    ascii_only = F.length(text) == F.octet_length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.filter(F.split(F.coalesce(lower, F.lit("")), BETWEEN_WORDS), lambda word: word != "")


def phrase_table(items: DataFrame, length: int) -> DataFrame:
    """The distinct windows of `length` words of test items: phrase, and the items that hold it.

    Takes item_id and text.  An item of fewer words is one window; one without
    words has none.
    """
    last = F.greatest(F.size("words") - length, F.lit(0)) + 1
    return (
        items.select("item_id", words(F.col("text")).alias("words"))
        .filter(F.size("words") > 0)
        .select("item_id", F.explode(F.transform(F.sequence(F.lit(1), last), lambda at: F.slice("words", at, length))).alias("phrase"))
        .groupBy("phrase")
        .agg(F.collect_set("item_id").alias("items"))
    )


def term_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """How often each of `terms` (term) occurs in all documents, where it does."""
    found = docs.select(F.explode(words(F.col("text"))).alias("term"))
    return found.join(terms, "term", "left_semi").groupBy("term").agg(F.count("*").alias("occurrences"))


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The lists of `terms`: a row (term, doc_id, position) per occurrence, positions from 0."""
    found = docs.select("doc_id", F.posexplode(words(F.col("text"))).alias("position", "term"))
    return found.join(terms, "term", "left_semi").select("term", "doc_id", "position")


def rarest_terms(phrases: DataFrame, counts: DataFrame, how_many: int = 3) -> DataFrame:
    """Phrases whose terms all occur, with `anchors`: their rarest terms and the places of those."""
    places = phrases.select("phrase", F.posexplode("phrase").alias("place", "term")).join(counts, "term")
    ranked = places.groupBy("phrase").agg(F.array_sort(F.collect_list(F.struct("occurrences", "term", "place"))).alias("known"))
    return (
        phrases.join(ranked, "phrase")
        .filter(F.size("known") == F.size("phrase"))
        .select("phrase", "items", F.slice("known", 1, how_many).alias("anchors"))
    )


def starts_of_phrases(index: DataFrame, anchored: DataFrame) -> DataFrame:
    """Where phrases can start: doc_id, start, phrase, items -- the shifted lists of their rarest terms, intersected."""
    first = anchored.select("phrase", "items", "anchors", F.expr("anchors[0].term").alias("term"), F.expr("anchors[0].place").alias("place"))
    starts = index.join(first, "term").select("doc_id", (F.col("position") - F.col("place")).alias("start"), "phrase", "items", "anchors")
    starts = starts.filter("start >= 0")
    for rank in (1, 2):
        anchor = F.get("anchors", F.lit(rank))
        wanted = starts.select("*", anchor["term"].alias("next"), (F.col("start") + anchor["place"]).alias("at"))
        alone = wanted.filter("next is null").drop("next", "at")
        lists = index.select(F.col("term").alias("next"), F.col("doc_id").alias("in"), F.col("position").alias("at_"))
        same = (wanted["next"] == lists["next"]) & wanted["doc_id"].eqNullSafe(lists["in"]) & (wanted["at"] == lists["at_"])
        starts = wanted.filter("next is not null").join(lists, same, "left_semi").drop("next", "at").unionAll(alone)
    return starts


def find_phrases(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """Which words of each document lie in a window of `length` words of a test item.

    Takes doc_id and text of `docs`, item_id and text of `items`, and ignores
    other columns.  Returns one row per row of `docs`: doc_id, n_words, `hits`
    (start, length) by position, and the items as sorted strings.  Null and
    empty texts have no words and no hits.  Rows may repeat and doc_id may be
    null: each row is compared with its own text.
    """
    phrases = stored(phrase_table(items, length), "phrases")
    terms = phrases.select(F.explode("phrase").alias("term")).distinct()
    anchored = stored(rarest_terms(phrases, stored(term_counts(docs, terms), "terms")), "anchored")
    wanted = anchored.select(F.explode("anchors.term").alias("term")).distinct()
    index = stored(build_index(docs, wanted), "index")
    starts = starts_of_phrases(index, anchored).select("doc_id", F.struct("start", "phrase", "items").alias("found"))
    found = stored(starts.groupBy("doc_id").agg(F.collect_set("found").alias("found")), "starts").withColumnRenamed("doc_id", "in")
    same = lambda hit: F.slice("words", hit["start"] + 1, F.size(hit["phrase"])) == hit["phrase"]
    texts = docs.select("doc_id", "text")
    return (
        texts.join(found, texts["doc_id"].eqNullSafe(found["in"]), "left")
        .select("doc_id", words(F.col("text")).alias("words"), F.coalesce("found", F.array().cast(found.schema["found"].dataType)).alias("found"))
        .select("doc_id", F.size("words").cast("long").alias("n_words"), F.filter("found", same).alias("exact"))
        .select(
            "doc_id",
            "n_words",
            F.array_sort(F.array_distinct(F.transform("exact", lambda hit: F.struct(hit["start"].alias("start"), F.size(hit["phrase"]).alias("length"))))).alias("hits"),
            F.array_sort(F.array_distinct(F.flatten("exact.items")).cast("array<string>")).alias("items"),
        )
    )


def contamination(found: DataFrame) -> DataFrame:
    """For each document of `find_phrases`: its words, those in test windows, and the items found, as counts and a digest."""
    covered = F.array_distinct(F.flatten(F.transform("hits", lambda hit: F.sequence(hit["start"], hit["start"] + hit["length"] - 1))))
    return found.select(
        "doc_id",
        "n_words",
        F.size(covered).cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats the benchmark."""
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return contamination(find_phrases(docs, items))
