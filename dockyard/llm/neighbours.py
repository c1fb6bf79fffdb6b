"""Find nearest vectors by multiprobe hashing with 2-stable projections.

Each table of the index cuts several random projections of the unit vectors
into slots; a vector's bucket is its slots.  A query visits, in each table, its
own bucket and those next to it in the order of their estimated chance to hold
near vectors: the nearer a projection lies to a slot's edge, the likelier a
neighbour is beyond it.  All vectors there are ranked by their exact cosine,
and the best of all buckets are merged.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockyard.llm.scratch import stored
from dockyard.session import ship_package

_FOUND = "query_id long, vec_id long, score double"
#: Vectors of a bucket that one task compares at a time, on average, at most.
VECTORS_PER_GROUP = 50_000


@dataclass(frozen=True)
class Hashing:
    """The tables of an index.

    More probes find more of the true neighbours and read more of the index.
    The defaults are for vectors without clusters, where neighbours are little
    nearer than other vectors and most buckets have to be visited.
    """

    tables: int = 6
    projections: int = 4
    slot: float = 1.2
    probes: int = 50
    seed: int = 5

    def slots(self, units: np.ndarray, table: int) -> np.ndarray:
        """Where unit vectors lie on the table's projections, in slots."""
        random = np.random.default_rng([self.seed, table, units.shape[1]])
        directions = random.normal(size=(units.shape[1], self.projections))
        return units @ directions / self.slot + random.uniform(size=self.projections)

    def buckets(self, slots: np.ndarray) -> np.ndarray:
        """One number for each row of whole slots."""
        return (slots.astype(np.int64) + (1 << 14)) @ (np.int64(1 << 15) ** np.arange(self.projections, dtype=np.int64))

    def probed(self, places: np.ndarray) -> np.ndarray:
        """The buckets that each query visits, likeliest first."""
        whole = np.floor(places)
        below = (places - whole) ** 2
        above = (1 - (places - whole)) ** 2
        moves = np.array(list(itertools.product((0, -1, 1), repeat=self.projections)))
        distance = below @ (moves == -1).T + above @ (moves == 1).T
        order = np.argsort(distance, axis=1, kind="stable")[:, : self.probes]
        return self.buckets(whole[:, None, :] + moves[order])


def usable(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """vec_id and vector of the rows that can take part: those with an id, finite and not zero; one for each id."""
    rows = vectors.select("vec_id", F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.filter(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).dropDuplicates(["vec_id"])


def _hashed(vectors: DataFrame, hashing: Hashing, probing: bool) -> DataFrame:
    """A row per vector, table and bucket: its own bucket, or all that a query visits."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby(batch["vector"].map(len)):
                matrix = np.stack(rows["vector"].to_numpy())
                units = matrix / np.abs(matrix).max(axis=1, keepdims=True)
                units /= np.sqrt((units**2).sum(axis=1, keepdims=True))
                for table in range(hashing.tables):
                    places = hashing.slots(units, table)
                    visited = hashing.probed(places) if probing else hashing.buckets(np.floor(places))[:, None]
                    keys = [np.unique(row) for row in visited]
                    yield pd.DataFrame({"vec_id": rows["vec_id"], "vector": rows["vector"], "size": size, "at": table, "buckets": keys})

    schema = "vec_id long, vector array<double>, size int, at int, buckets array<long>"
    return vectors.mapInPandas(place, schema).select("vec_id", "vector", "size", "at", F.explode("buckets").alias("bucket"))


def cosines(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The cosine of each pair of rows; equal rows give equal results wherever they stand."""
    return (one * other).sum(axis=1) / (np.sqrt((one * one).sum(axis=1)) * np.sqrt((other * other).sum(axis=1)))


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def _nearest(queries: pa.Table, rows: pa.Table, how_many: int) -> pa.Table:
    """The nearest rows of a bucket for each of its queries."""
    found: list[tuple[np.ndarray, ...]] = [(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0))]
    if len(queries) and len(rows):
        ids, matrix = rows["vec_id"].to_numpy(), _matrix(rows["vector"])
        units = matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))
        for query_id, query in zip(queries["vec_id"].to_numpy(), _matrix(queries["vector"])):
            rough = units @ (query / np.sqrt(query @ query))
            rough[ids == query_id] = -np.inf
            least = np.partition(rough, -how_many)[-how_many] if len(rough) > how_many else -np.inf
            close = np.flatnonzero((rough >= least - 1e-9) & (rough > -np.inf))
            scores = cosines(np.broadcast_to(query, (len(close), len(query))), matrix[close])
            best = np.lexsort((ids[close], -scores))[:how_many]
            found.append((np.full(len(best), query_id), ids[close][best], scores[best]))
    return pa.table([np.concatenate(column) for column in zip(*found)], names=["query_id", "vec_id", "score"])


def _search(queries: DataFrame, rows: DataFrame, how_many: int, groups: int) -> DataFrame:
    """Compare queries with the rows of the same size, table and bucket; buckets are dealt over `groups` tasks each."""
    keys = ["size", "at", "bucket", "part"]
    asked = queries.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    held = rows.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"))
    compare = lambda one, other: _nearest(one, other, how_many)
    return asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(compare, _FOUND)


def _best(found: DataFrame, how_many: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= how_many)


def nearest_vectors(vectors: DataFrame, queries: Column, how_many: int = 5, hashing: Hashing = Hashing()) -> DataFrame:
    """The nearest other rows by cosine for each row of `vectors` (vec_id, embedding) that fulfils `queries`.

    Returns query_id, rank from 1, vec_id and score; equal scores go by
    vec_id.  Rows whose vector is null, zero or not finite take no part, nor do
    null ids; rows that share an id count once; vectors of different length
    are never compared.  A query that finds too few rows in its buckets is
    compared with all rows.
    """
    ship_package(vectors.sparkSession)
    rows = stored(usable(vectors), "vectors")
    groups = max(1, -(-rows.count() // VECTORS_PER_GROUP))
    asked = rows.filter(queries)
    found = stored(_best(_search(_hashed(asked, hashing, True), _hashed(rows, hashing, False), how_many, groups), how_many), "nearest")
    full = found.groupBy("query_id").count().filter(F.col("count") >= how_many)
    short = stored(asked.join(full, asked["vec_id"] == full["query_id"], "left_anti"), "short")
    if not short.isEmpty():
        everywhere = lambda table: table.select("vec_id", "vector", F.size("vector").alias("size"), F.lit(0).alias("at"), F.lit(0).alias("bucket"))
        rest = _best(_search(everywhere(short), everywhere(rows), how_many, groups), how_many)
        found = found.join(full, "query_id", "left_semi").unionByName(rest)
    return found.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth."""
    return nearest_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
