"""Link documents whose sets of word shingles overlap, and group them.

Two documents link when their sets have a Jaccard similarity of at least a
given share.  The join is exact and forms no pairs of unlike documents by the
way of these filters:

1. Documents with equal sets become one class.
2. A shingle list tells which shingles several classes hold.  A partner shares
   at least that share of a set, so a class with fewer shared shingles has none.
3. Under any global order of shingles, the first few of two similar sets have
   one in common.  Candidates meet in the first shingles by rarity and must
   meet as well under two random orders before their whole sets are compared.
4. In each list, all classes are first compared with one only, the hub: the one
   with the fewest shingles of its own, so an original rather than its copies.
   Pairs within the groups that this gives could add nothing to them.
5. What two others have in common is at most the smaller of their overlaps with
   the hub, and the smaller of their shared shingles outside it.  Pairs from
   different groups are compared only where that is enough.

Shingles are told apart by 48 bits of their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.llm.components import connected_components
from dockyard.llm.scratch import stored
from dockyard.llm.shingles import mix, shingle_sets
from dockyard.session import ship_package

#: Shingles that a task collects before it sends them on.
BATCH_SHINGLES = 2_000_000
_PACKED = "part int, owners binary, sizes binary, counts binary, tokens binary, ranks binary"
_COMPARED = "a long, b long, common int, similar int"
#: Of so many first shingles each class is known to hold, so that most pairs come up in one list only.
KNOWN_FIRSTS = 32
_CLASSES = "id long, size int, firsts array<long>, tokens binary"


def _pack(tokens: np.ndarray) -> bytes:
    """48-bit integers in 6 bytes each."""
    return np.ascontiguousarray(tokens.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]).tobytes()


def _unpack(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 6, 8), dtype=np.uint8)
    wide[:, :6] = np.frombuffer(data, dtype=np.uint8).reshape(-1, 6)
    return wide.view("<u8").ravel()


def _pack_small(numbers: np.ndarray) -> bytes:
    """32-bit integers, all lowest bytes first: the zeros of small ones stand together and compress to nothing."""
    return np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _unpack_small(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(4, -1).T).view("<u4").ravel()


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit digest of a set, as a signed integer."""
    return int(mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _batches(schema: str, columns: dict[str, list]) -> pa.RecordBatch:
    types = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    kinds = dict(part.split() for part in schema.split(", "))
    return pa.RecordBatch.from_arrays([pa.array(columns[name], types[kind]) for name, kind in kinds.items()], names=list(kinds))


def _by_part(part: np.ndarray, owners: np.ndarray, sizes: np.ndarray, tokens: np.ndarray, ranks: np.ndarray) -> pa.RecordBatch:
    """Rows of equal `part` packed into one row; tokens of equal owner stand together."""
    order = np.argsort(part, kind="stable")
    part, owners, sizes, tokens, ranks = (column[order] for column in (part, owners, sizes, tokens, ranks))
    columns: dict[str, list] = {name.split()[0]: [] for name in _PACKED.split(", ")}
    cuts = np.flatnonzero(np.diff(part)) + 1
    for start, end in zip(np.append(0, cuts), np.append(cuts, len(part))):
        if start == end:
            continue
        runs = np.flatnonzero(np.append(True, owners[start + 1 : end] != owners[start : end - 1]))
        columns["part"].append(int(part[start]))
        columns["owners"].append(owners[start:end][runs].tobytes())
        columns["sizes"].append(_pack_small(sizes[start:end][runs]))
        columns["counts"].append(_pack_small(np.diff(np.append(runs, end - start))))
        columns["tokens"].append(_pack(tokens[start:end]))
        columns["ranks"].append(ranks[start:end].tobytes())
    return _batches(_PACKED, columns)


def _gather(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
    """All packed rows of a task as flat arrays: owner, size of its set, token, rank."""
    parts = [[], [], [], []]
    for batch in batches:
        for row in batch.to_pylist():
            counts = _unpack_small(row["counts"])
            parts[0].append(np.repeat(np.frombuffer(row["owners"], dtype=np.int64), counts))
            parts[1].append(np.repeat(_unpack_small(row["sizes"]).astype(np.int32), counts))
            parts[2].append(_unpack(row["tokens"]))
            parts[3].append(np.frombuffer(row["ranks"], dtype=np.uint8))
    kinds = (np.int64, np.int32, np.uint64, np.uint8)
    return tuple(np.concatenate(part) if part else np.empty(0, dtype=kind) for part, kind in zip(parts, kinds))


@dataclass(frozen=True)
class Overlap:
    """How alike two sets must be: `share` hundredths of their union are in both; shingles of `width` words."""

    share: int = 75
    width: int = 5

    def least_common(self, size: np.ndarray) -> np.ndarray:
        """How many of its shingles a set shares with any partner, at least."""
        return -(-self.share * size // 100)


def document_sets(docs: DataFrame, width: int) -> DataFrame:
    """For each row of `docs` (doc_id, text): doc_id, how many shingles it has, and the id of their set, null if empty."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(found), set_id(found) if len(found) else None) for found in shingle_sets(batch.column(1), width)]
            yield _batches("doc_id long, n_shingles long, id long", {"doc_id": batch.column(0), "n_shingles": [x[0] for x in sets], "id": [x[1] for x in sets]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, "doc_id long, n_shingles long, id long")


def shared_shingles(docs: DataFrame, overlap: Overlap, parts: int) -> DataFrame:
    """The classes that can have partners, with the shingles that they share with any other class."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, known, held = [], set(), 0

        def flush() -> pa.RecordBatch:
            lengths = [len(found) for _, found in waiting]
            tokens = np.concatenate([found for _, found in waiting]) & np.uint64((1 << 48) - 1)
            owners = np.repeat(np.array([owner for owner, _ in waiting], dtype=np.int64), lengths)
            sizes = np.repeat(np.array(lengths, dtype=np.int32), lengths)
            return _by_part((tokens % np.uint64(parts)).astype(np.int32), owners, sizes, tokens, np.empty((len(tokens), 0), dtype=np.uint8))

        for batch in batches:
            for found in shingle_sets(batch.column(0), overlap.width):
                owner = set_id(found)
                if len(found) and owner not in known:
                    known.add(owner)
                    waiting.append((owner, found))
                    held += len(found)
                if held >= BATCH_SHINGLES:
                    yield flush()
                    waiting, known, held = [], set(), 0
        if waiting:
            yield flush()

    def keep_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners, sizes, tokens, _ = _gather(batches)
        order = np.argsort(tokens, kind="stable")
        ordered = tokens[order]
        same = ordered[1:] == ordered[:-1]
        order = order[np.append(same, False) | np.append(False, same)] if len(order) else order
        order = order[np.lexsort((owners[order], tokens[order]))]
        owners, sizes, tokens = owners[order], sizes[order], tokens[order]
        first = np.append(True, (tokens[1:] != tokens[:-1]) | (owners[1:] != owners[:-1]))[: len(tokens)]
        owners, sizes, tokens = owners[first], sizes[first], tokens[first]
        _, place, holders = np.unique(tokens, return_inverse=True, return_counts=True)
        holders = holders[place] if len(tokens) else np.empty(0, dtype=int)
        several = holders > 1
        owners, sizes, tokens = owners[several], sizes[several], tokens[several]
        ranks = np.minimum(255, 8 * np.log2(holders[several])).astype(np.uint8)
        order = np.argsort(owners, kind="stable")
        owners = owners[order]
        part = (mix(owners.astype(np.uint64)) % np.uint64(parts)).astype(np.int32)
        yield _by_part(part, owners, sizes[order], tokens[order], ranks[order])

    def keep_similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners, sizes, tokens, ranks = _gather(batches)
        order = np.lexsort((tokens, ranks, owners))
        owners, sizes, tokens = owners[order], sizes[order], tokens[order]
        starts = np.flatnonzero(np.append(True, owners[1:] != owners[:-1]))[: len(owners)]
        shared = np.diff(np.append(starts, len(owners)))
        size = sizes[starts].astype(np.int64)
        least = overlap.least_common(size)
        columns: dict[str, list] = {name.split()[0]: [] for name in _CLASSES.split(", ")}
        for at in np.flatnonzero(shared >= least):
            held = tokens[starts[at] : starts[at] + shared[at]]
            columns["id"].append(int(owners[starts[at]]))
            columns["size"].append(int(size[at]))
            columns["firsts"].append(held[: shared[at] - least[at] + 1].astype(np.int64))
            columns["tokens"].append(_pack(held))
        yield _batches(_CLASSES, columns)

    lists = docs.select("text").mapInArrow(deal, _PACKED).repartitionById(parts, F.col("part"))
    return lists.mapInArrow(keep_shared, _PACKED).repartitionById(parts, F.col("part")).mapInArrow(keep_similar, _CLASSES)


def compared(pairs: DataFrame, classes: DataFrame, overlap: Overlap) -> DataFrame:
    """For each of `pairs` (a, b): how many shingles both have in common, and whether they are similar.

    Pairs that do not meet under the random orders are not similar; what they
    have in common is counted only where `pairs` says so in `count_all`.
    """

    def firsts(tokens: np.ndarray, size: int, order: int) -> np.ndarray:
        how_many = len(tokens) - int(overlap.least_common(size)) + 1
        return tokens[np.argsort(mix(tokens + np.uint64(order)))[:how_many]]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, list] = {"a": [], "b": [], "common": [], "similar": []}
            for row in batch.to_pylist():
                one, other = row["one"], row["other"]
                held, other_held = _unpack(one["tokens"]), _unpack(other["tokens"])
                meet = all(
                    len(np.intersect1d(firsts(held, one["size"], order), firsts(other_held, other["size"], order), assume_unique=True))
                    for order in (1, 2)
                )
                common = len(np.intersect1d(held, other_held, assume_unique=True)) if meet or row["count_all"] else 0
                found["a"].append(row["a"])
                found["b"].append(row["b"])
                found["common"].append(common)
                found["similar"].append(int(meet and 100 * common >= overlap.share * (one["size"] + other["size"] - common)))
            yield _batches(_COMPARED, found)

    side = lambda key, name: classes.select(F.col("id").alias(key), F.struct("size", "tokens").alias(name))
    both = pairs.select("a", "b", "count_all").join(side("a", "one"), "a").join(side("b", "other"), "b")
    return both.select("a", "b", "count_all", "one", "other").mapInArrow(compare, _COMPARED)


def similar_classes(docs: DataFrame, overlap: Overlap) -> DataFrame:
    """The groups of linked classes: node and component."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    classes = stored(shared_shingles(docs, overlap, parts), "classes")
    shared = (F.octet_length("tokens") / 6).cast("int").alias("shared")
    lists = classes.select("id", "size", shared, F.explode("firsts").alias("token"))

    typical = F.max(F.struct(F.col("shared") / F.col("size"), "size", "id")).alias("hub")
    hubs = lists.groupBy("token").agg(typical, F.count("*").alias("held")).filter("held > 1").select("token", "hub.id")
    led = lists.join(hubs.withColumnRenamed("id", "hub"), "token")
    to_hub = led.filter("id != hub").select(F.col("id").alias("a"), F.col("hub").alias("b"), F.lit(True).alias("count_all")).distinct()
    tried = stored(compared(to_hub, classes, overlap), "pairs")
    links = tried.filter("similar = 1").select("a", "b")
    groups = stored(connected_components(links), "groups")

    grouped = led.join(groups, led["id"] == groups["node"], "left").withColumn("component", F.coalesce("component", "id"))
    mixed = grouped.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high").select("token")
    with_hub = tried.select(F.col("a").alias("id"), F.col("b").alias("hub"), "common")
    some = classes.select("id", F.slice(F.array_sort("firsts"), 1, KNOWN_FIRSTS).alias("some"))
    open_lists = stored(
        grouped.join(mixed, "token", "left_semi")
        .join(with_hub, ["id", "hub"], "left")
        .join(some, "id")
        .select("token", "id", "size", "some", "component", F.coalesce("common", "shared").alias("inside"), (F.col("shared") - F.coalesce("common", "shared")).alias("outside")),
        "lists",
    )
    one, other = open_lists.alias("one"), open_lists.alias("other")
    most = F.least("one.inside", "other.inside") + F.least("one.outside", "other.outside")
    enough = most * (100 + overlap.share) >= (F.col("one.size") + F.col("other.size")) * overlap.share
    earlier = F.array_min(F.array_intersect("one.some", "other.some")) < F.col("one.token")
    apart = (F.col("one.token") == F.col("other.token")) & (F.col("one.component") < F.col("other.component"))
    rest = one.join(other, apart & enough & ~F.coalesce(earlier, F.lit(False)))
    rest = stored(rest.select(F.col("one.id").alias("a"), F.col("other.id").alias("b"), F.lit(False).alias("count_all")).distinct(), "rest")
    needed = rest.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    more = compared(rest, classes.join(needed, "id", "left_semi"), overlap).filter("similar = 1").select("a", "b")
    return connected_components(links.unionAll(more))


def group_similar(docs: DataFrame, overlap: Overlap = Overlap()) -> DataFrame:
    """For each row of `docs` (doc_id, text): doc_id, n_shingles and component_id.

    The component is the smallest doc_id that links lead to, the document's own
    included.  Null and empty texts have no shingles and no links.  Rows with
    equal texts share a component; rows with a null doc_id take part but never
    name one.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    sets = stored(document_sets(docs, overlap.width), "sets")
    components = similar_classes(docs, overlap)
    smallest = sets.filter("id is not null").groupBy("id").agg(F.min("doc_id").alias("smallest"))
    placed = smallest.join(components, smallest["id"] == components["node"], "left").select("id", "smallest", F.coalesce("component", "id").alias("component"))
    named = placed.groupBy("component").agg(F.min("smallest").alias("component_id"))
    names = stored(placed.join(named, "component").select("id", "component_id"), "names")
    return sets.join(names, "id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document is in."""
    return group_similar(spark.read.parquet(f"{folder}/documents.parquet"))
