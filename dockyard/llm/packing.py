"""Pack tokenised documents into training sequences with little padding.

A document is its token ids followed by an end id.  Whole windows are cut off
first; the rests are dealt into windows by multiway differencing (Karmarkar and
Karp): every rest starts as a partition of its own with one filled window, and
the two partitions with the largest imbalance are merged again and again, the
fullest windows of one with the emptiest of the other.  That leaves windows of
nearly equal length; when one is over capacity, the count of windows rises by
one and the rests are dealt again.

Rests are dealt in groups of a bounded number of tokens, inside the task that
tokenised them, so nothing is shuffled and memory does not grow with the input.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dockyard.session import ship_package

#: The split pattern of the byte-level vocabulary, as its authors publish it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id string, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"

#: Rests are cut into pieces of at most this part of a window; small items deal out evenly.
PIECES_PER_WINDOW = 4
#: Rests wait until they fill so many windows, then they are dealt together.
WINDOWS_PER_GROUP = 256


def deal(lengths: list[int], windows: int) -> list[list[int]]:
    """Deal items into at most `windows` lists of positions with nearly equal sums, by multiway differencing.

    A partition is the list of its filled windows, (sum, members), fullest
    first; members are nested pairs of positions.
    """
    fullness = itemgetter(0)
    heap = [(-length, at, [(length, at)]) for at, length in enumerate(lengths)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, order, one = heapq.heappop(heap)
        _, _, other = heapq.heappop(heap)
        alone, other_alone = windows - len(other), windows - len(one)
        merged = one[:alone] + other[:other_alone]
        merged += [(a[0] + b[0], (a[1], b[1])) for a, b in zip(one[alone:], reversed(other[other_alone:]))]
        merged.sort(key=fullness, reverse=True)
        emptiest = merged[-1][0] if len(merged) == windows else 0
        heapq.heappush(heap, (emptiest - merged[0][0], order, merged))
    return [positions(members) for _, members in heap[0][2]] if heap else []


def positions(members: int | tuple) -> list[int]:
    """The positions in nested pairs."""
    found, todo = [], [members]
    while todo:
        last = todo.pop()
        if isinstance(last, tuple):
            todo.extend(last)
        else:
            found.append(last)
    return found


def pack_lengths(lengths: list[int], capacity: int) -> list[list[int]]:
    """Deal items of at most `capacity` into as few nearly equal windows as hold them."""
    windows = max(1, -(-sum(lengths) // capacity))
    while True:
        dealt = deal(lengths, windows)
        if all(sum(lengths[i] for i in window) <= capacity for window in dealt):
            return dealt
        windows += 1


@dataclass
class Encoder:
    """A fast encoder, and the vocabulary's own for texts that the fast one refuses, such as very long white space."""

    fast: tiktoken.Encoding
    path: str
    _exact: Tokenizer | None = None

    def ids(self, text: str) -> np.ndarray:
        """The ids of a text; an added token that stands in it is one id."""
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            self._exact = self._exact or Tokenizer.from_file(self.path)
            return np.array(self._exact.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


def load_encoder(folder: str) -> Encoder:
    """The byte-level vocabulary of about 50,000 tokens: its file of ranks, and the added tokens of its JSON file."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)
    return Encoder(fast, os.path.join(folder, "byte_bpe_50k.json"))


class _Packer:
    """Collects the documents of one task and gives back their pieces, group by group."""

    def __init__(self, encoder: Encoder, capacity: int, end_id: int, first_sequence: int):
        self.encoder, self.capacity, self.end_id = encoder, capacity, end_id
        self.sequence = first_sequence
        self.rests: list[tuple] = []
        self.waiting = 0
        self.pieces: list[tuple] = []

    def add(self, doc_id, text: str | None) -> None:
        ids = np.append(self.encoder.ids(text or ""), self.end_id).astype("<u4")
        whole = len(ids) - len(ids) % self.capacity
        for start in range(0, whole, self.capacity):
            self._place([(doc_id, start, ids[start : start + self.capacity], len(ids))])
        size = max(1, self.capacity // PIECES_PER_WINDOW)
        for start in range(whole, len(ids), size):
            self.rests.append((doc_id, start, ids[start : start + size], len(ids)))
        self.waiting += len(ids) - whole
        if self.waiting >= WINDOWS_PER_GROUP * self.capacity:
            self.deal_rests()

    def deal_rests(self) -> None:
        if self.rests:
            for window in pack_lengths([len(rest[2]) for rest in self.rests], self.capacity):
                self._place([self.rests[at] for at in sorted(window)])
        self.rests, self.waiting = [], 0

    def _place(self, members: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in members:
            self.pieces.append((doc_id, start, len(ids), doc_tokens, self.sequence, offset, ids.tobytes()))
            offset += len(ids)
        self.sequence += 1

    def take(self) -> pd.DataFrame:
        taken = pd.DataFrame(self.pieces, columns=[column.split()[0] for column in PIECES.split(", ")])
        self.pieces = []
        return taken


def pack_documents(
    docs: DataFrame, capacity: int = 2048, end_id: int = 1, tokenizer_dir: str | None = None
) -> DataFrame:
    """The pieces of all documents in sequences of at most `capacity` tokens.

    Takes the columns doc_id and text and ignores others.  Returns one row per
    piece: the document, the piece's start in it, its length, the document's
    token count with the end id, the sequence, the offset there and the ids as
    little-endian unsigned 32-bit integers.  A null or empty text is the end id
    alone; repeated rows and null ids are packed like any other row.
    `tokenizer_dir` is a folder that every executor can read; by default the
    one that TOKENIZER_DIR names there.
    """
    ship_package(docs.sparkSession)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = load_encoder(tokenizer_dir or os.environ["TOKENIZER_DIR"])
        packer = _Packer(encoder, capacity, end_id, TaskContext.get().partitionId() << 32)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                packer.add(doc_id, text)
                if len(packer.pieces) >= 2000:
                    yield packer.take()
        packer.deal_rests()
        yield packer.take()

    # Ids pass as text: pandas turns numbers with a null among them into floating point, which rounds large ones.
    pieces = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(pack, PIECES)
    return pieces.withColumn("doc_id", F.col("doc_id").cast("bigint"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its token ids."""
    pieces = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
