"""Token ids of documents in compressed files that decode in parallel.

A token file set is a folder of two Parquet tables.  `frequencies` holds one
table of id frequencies for all files.  `blocks` holds the documents in
ascending order of id: each row is a run of whole documents with their ids and
lengths, its place in its file, the coded token ids (see `entropy`) and a
checksum.  A block needs only the frequency table to be decoded, so blocks
decode in parallel, and one document in it from the checkpoint before it.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from dockyard.llm.entropy import Coded, decode, encode, frequency_table, scaled
from dockyard.llm.scratch import stored
from dockyard.llm.streams import batches_of
from dockyard.session import new_work_folder, ship_package

#: A block closes once it holds so many ids.
IDS_PER_BLOCK = 1 << 18
#: A Python worker remembers so many words with their ids, up to this length, and then starts anew.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 1_000_000, 40
#: New words are encoded in texts of so many, with a mark between them that has a token of its own.
WORDS_PER_TEXT, MARK = 500, "\x00"
#: How a vocabulary may say that it cuts words into pieces, and the same cut for lower-case Latin-1 text.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LETTERS, _NUMBERS = "a-zªµºß-öø-ÿ", "0-9²³¹¼-¾"
LATIN_PIECES = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_NUMBERS}]|[^\t-\r \x85\xa0{_LETTERS}{_NUMBERS}]+")

BLOCKS = "file int, first bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, checksum bigint, content binary"
DOCUMENTS = "doc_id bigint, start bigint, ids binary"


class WordEncoder:
    """Encodes texts word by word with a tokenizer that drops white space and never joins words across it."""

    def __init__(self, path: str):
        # Spark gives each task its cores; the tokenizer must not take them all.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        #: Bytes of an id: the smallest unsigned type that holds the vocabulary.
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.known: dict[str, bytes] = {}
        mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        #: The mark's id; without a single one, each word is encoded alone.
        self.mark = mark[0] if len(mark) == 1 else None
        self.model = self.tokenizer.model
        #: Finds what keeps a word from being cut here: letters beyond Latin-1, the mark and the vocabulary's special tokens.
        self.whole = re.compile("|".join(["[^\x01-\xff]", *(re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values())]))
        self.cuts = self._cuts_latin_pieces(path)
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.byte_names = {code: as_bytes.pre_tokenize_str(chr(code))[0][0] for code in range(1, 256)}

    @staticmethod
    def _cuts_latin_pieces(path: str) -> bool:
        """Whether the vocabulary lower-cases words, cuts them as LATIN_PIECES does and encodes the pieces' bytes."""
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        steps = [(config.get(name) or {}).get(parts, []) for name, parts in (("normalizer", "normalizers"), ("pre_tokenizer", "pretokenizers"))]
        return [[step["type"] for step in part] for part in steps] == [["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]] and (
            steps[1][0]["pattern"].get("Regex") == PIECES)

    def piece(self, piece: str) -> bytes:
        """The ids of a piece, which are remembered like those of a word."""
        ids = self.known.get(piece)
        if ids is None:
            ids = b"".join([token.id.to_bytes(self.width, "little") for token in self.model.tokenize(piece.translate(self.byte_names))])
            if len(piece) <= REMEMBERED_LENGTH:
                self.known[piece] = ids
        return ids

    def learn(self, words: list[str]) -> None:
        """Remember the ids of new words.

        Latin words are put together from their pieces, which many words share.  Most others are encoded
        together, which saves much of the work for each text.
        """
        if self.cuts:
            rest = []
            for word in words:
                if self.whole.search(word):
                    rest.append(word)
                else:
                    self.known[word] = b"".join(map(self.piece, LATIN_PIECES.findall(word.lower())))
            words = rest
        together = [] if self.mark is None else [word for word in words if MARK not in word]
        alone = words if self.mark is None else [word for word in words if MARK in word]
        for word, coded in zip(alone, self.tokenizer.encode_batch_fast(alone, add_special_tokens=False)):
            self.known[word] = np.array(coded.ids, dtype=f"<u{self.width}").tobytes()
        parts = [together[start : start + WORDS_PER_TEXT] for start in range(0, len(together), WORDS_PER_TEXT)]
        texts = [f" {MARK} ".join([*part, ""]) for part in parts]
        for part, coded in zip(parts, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(coded.ids, dtype=f"<u{self.width}")
            ends = (np.flatnonzero(ids == self.mark) * self.width).tolist()
            content = ids.tobytes()
            starts = [0, *(end + self.width for end in ends)]
            self.known.update(zip(part, (content[start:end] for start, end in zip(starts, ends)), strict=True))

    def encode(self, texts: Iterable[str | None], end_id: int) -> list[bytes]:
        """The ids of each text and the end id, as little-endian unsigned integers of `width` bytes."""
        lines = pc.replace_substring(pa.array([text or "" for text in texts], pa.large_string()), "\n", " ")
        split = pc.split_pattern(lines, " ")
        words = split.flatten().dictionary_encode()
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [word for word in distinct if word not in self.known]
        self.learn(new)
        # The ids of all distinct words and the end id lie in one array, from which each text takes its words' pieces.
        pieces = [*map(self.known.__getitem__, distinct), end_id.to_bytes(self.width, "little")]
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces)) // self.width
        starts = np.cumsum(lengths) - lengths
        ends = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))
        order = np.insert(words.indices.to_numpy(), ends, len(distinct))
        size = lengths[order]
        behind = np.cumsum(size)
        places = np.repeat(starts[order] - behind + size, size) + np.arange(behind[-1] if len(behind) else 0)
        ids = np.frombuffer(b"".join(pieces), f"<u{self.width}")[places]
        for word in new:
            if len(word) > REMEMBERED_LENGTH:
                del self.known[word]
        stops = [0, *behind[ends + np.arange(len(ends))].tolist()]
        return [ids[start:stop].tobytes() for start, stop in zip(stops, stops[1:])]


@cache
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder; Spark reuses its Python workers, so later tasks find the words of earlier ones."""
    return WordEncoder(path)


def tokenize(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """Each document's token ids with the end id, as bytes of the smallest unsigned type that holds the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(os.path.join(os.environ["TOKENIZER_DIR"], vocabulary))
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                ids = encoder.encode(part["text"].to_pylist(), end_id)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(ids, pa.binary()), pa.array([encoder.width] * len(ids), pa.int32())], ["doc_id", "ids", "width"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, "doc_id bigint, ids binary, width int")


def count_ids(tokens: DataFrame) -> DataFrame:
    """How often each token id occurs in all documents; every task adds up its own first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for ids, width in zip(batch["ids"].to_pylist(), batch["width"].to_pylist()):
                found = np.bincount(np.frombuffer(ids, f"<u{width}"), minlength=len(counts))
                found[: len(counts)] += counts
                counts = found
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(counts[seen], pa.int64())], ["id", "count"])

    return tokens.select("ids", "width").mapInArrow(run, "id bigint, count bigint").groupBy("id").agg(F.sum("count").alias("count"))


def _table(frequencies: DataFrame):
    """The frequency table; it has at most a row for each id of the vocabulary."""
    rows = frequencies.collect()
    frequency = np.zeros(max((row["id"] for row in rows), default=-1) + 1, dtype=np.uint64)
    for row in rows:
        frequency[row["id"]] = row["frequency"]
    return frequency


def write_token_files(docs: DataFrame, folder: str, vocabulary: str = "word_bpe_49k.json", end_id: int = 2) -> None:
    """Encode whole documents and write them to token files in ascending order of doc_id.

    Takes the columns doc_id and text and ignores others.  A null or empty text
    is the end id alone.  Null ids come first; rows that share an id are kept,
    in the order of their token ids.  `vocabulary` is a file in the folder that
    TOKENIZER_DIR names on every machine.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tokens = stored(tokenize(docs, vocabulary, end_id), "token-ids")
    counts = count_ids(tokens).toPandas()
    share = scaled(counts["count"].to_numpy())
    rows = [(int(at), int(parts)) for at, parts in zip(counts["id"], share)]
    spark.createDataFrame(rows, "id bigint, frequency bigint").coalesce(1).write.parquet(f"{folder}/frequencies")
    frequency = _table(spark.read.parquet(f"{folder}/frequencies"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, file, first = frequency_table(frequency), TaskContext.get().partitionId(), 0
        doc_ids, parts, size = [], [], 0

        def block() -> pa.RecordBatch:
            ids = np.concatenate(parts)
            content = encode(ids, table).to_bytes()
            row = (file, first, len(ids), doc_ids, [len(part) for part in parts], zlib.crc32(content), content)
            return next(batches_of([row], BLOCKS))

        for batch in batches:
            for doc_id, ids, width in zip(*(batch[name].to_pylist() for name in ("doc_id", "ids", "width"))):
                doc_ids.append(doc_id)
                parts.append(np.frombuffer(ids, f"<u{width}"))
                size += len(parts[-1])
                if size >= IDS_PER_BLOCK:
                    yield block()
                    first, doc_ids, parts, size = first + size, [], [], 0
        if parts:
            yield block()

    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(run, BLOCKS).write.parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a token file set: doc_id, the count of ids before it, and its ids.

    Ids are little-endian unsigned 32-bit integers.  A damaged block raises an error.
    """
    ship_package(spark)
    frequency = _table(spark.read.schema("id bigint, frequency bigint").parquet(f"{folder}/frequencies"))
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")
    # One row per file: a running sum over them is small work.
    before = F.sum("size").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    files = blocks.groupBy("file").agg(F.sum("n_ids").alias("size")).select("file", F.coalesce(before, F.lit(0)).alias("before"))
    placed = blocks.join(F.broadcast(files), "file").select((F.col("before") + F.col("first")).alias("start"), "doc_ids", "lengths", "checksum", "content")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = frequency_table(frequency)
        for batch in batches:
            for block in batch.to_pylist():
                if zlib.crc32(block["content"]) != block["checksum"]:
                    raise ValueError(f"damaged block of token ids at {block['start']}")
                ids = decode(Coded.from_bytes(block["content"]), table).astype("<u4")
                ends = np.cumsum(block["lengths"])
                starts = ends - block["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block["doc_ids"], pa.int64()), pa.array(starts + block["start"], pa.int64()),
                     pa.array([ids[start:end].tobytes() for start, end in zip(starts, ends)], pa.binary())],
                    ["doc_id", "start", "ids"])

    return placed.mapInArrow(run, DOCUMENTS)


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files and tell, from the files read back, where each lies, with a checksum of its ids."""
    files = new_work_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), files)
    return read_token_files(spark, files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
