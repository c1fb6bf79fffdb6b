"""Phrase search, near-duplicates and packing against plain versions of themselves."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dockyard.llm import packing, phrases, similar

LOWER = str.maketrans(phrases.UPPER, phrases.LOWER)
DOCS = "doc_id long, text string, term string, score double, found string"


def made_up_texts(seed: int, count: int = 150) -> list[tuple]:
    """Random texts, near copies of them, and odd rows; the last columns only clash with names used inside."""
    random.seed(seed)
    vocabulary = ["the", "of", "Été", "ÉTÉ", "a1", "x", "Ban", "ban", "kilo", "日本", "zu", "ro"]
    texts = [" ".join(random.choice(vocabulary) for _ in range(random.choice([0, 1, 3, 9, 12, 60, 300]))) for _ in range(count)]
    for _ in range(count // 3):
        words = random.choice(texts).split(" ")
        words[random.randrange(len(words))] = "odd"
        texts.append(random.choice([" ", "\n", "\t "]).join(words))
    texts += ["", None, "   ", "...!", "the " * 3000]
    rows = [(at, text, "clash", 1.0, "clash") for at, text in enumerate(texts)]
    return rows + rows[3:6] + [(None, texts[20], None, None, None), (None, None, None, None, None)]


def words_of(text, pattern):
    return re.findall(pattern, (text or "").translate(LOWER))


def test_phrases_equal_plain_search(spark):
    word = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    rows = made_up_texts(1)
    long_ones = [row[1] for row in rows if row[1] and 12 < len(row[1].split()) < 400]
    items = [(at, " ".join(text.split()[2:16]), "clash") for at, text in enumerate(long_ones[:25])]
    items += [(100, "Ban odd"), (101, None), (102, ""), (103, "kilo"), (104, "never heard")]
    items = [(*item, None)[:3] for item in items]
    found = phrases.contamination(
        phrases.find_phrases(spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string, words string"))
    )
    windows = defaultdict(set)
    for item_id, text, _ in items:
        words = words_of(text, word)
        for at in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[at : at + 10])].add(str(item_id))
    expected = []
    for doc_id, text, *_ in rows:
        words, hit, names = words_of(text, word), set(), set()
        for size in {len(window) for window in windows}:
            for at in range(len(words) - size + 1):
                if window := windows.get(tuple(words[at : at + size])):
                    hit.update(range(at, at + size))
                    names |= window
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        expected.append((doc_id, len(words), len(hit), len(names), digest, bool(hit)))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
    assert any(row[2] for row in expected) and not all(row[2] for row in expected)


@pytest.mark.parametrize("seed", [2, 3])
def test_groups_equal_plain_join(spark, seed):
    rows = made_up_texts(seed)
    sets = []
    for _, text, *_ in rows:
        words = words_of(text, r"[^\x20\x09-\x0D]+")
        sets.append(frozenset(tuple(words[at : at + 5]) for at in range(max(1, len(words) - 4))) if words else frozenset())
    group = list(range(len(rows)))
    for one, these in enumerate(sets):
        for other in range(one):
            those = sets[other]
            if these and those and 100 * len(these & those) >= 75 * len(these | those) and group[one] != group[other]:
                old, new = group[one], group[other]
                group = [new if at == old else at for at in group]
    smallest = {}
    for at, (doc_id, *_) in zip(group, rows):
        if doc_id is not None:
            smallest[at] = min(doc_id, smallest.get(at, doc_id))
    expected = [(row[0], len(found), smallest.get(at) if found else row[0]) for at, row, found in zip(group, rows, sets)]
    got = similar.group_similar(spark.createDataFrame(rows, DOCS))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)
    assert len({row[2] for row in expected}) < len(rows) - 20


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert phrases.find_phrases(docs, items).count() == 0
    assert similar.group_similar(docs).count() == 0
    assert packing.pack_documents(docs).count() == 0
    some = spark.createDataFrame(made_up_texts(4, 30), DOCS)
    assert phrases.contamination(phrases.find_phrases(some, items.limit(0))).filter("contaminated").count() == 0


def reference_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


TOKENIZERS = {}


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text(st.characters(exclude_categories=["Cs"]) | st.sampled_from(list(" \n\t'sé日0a")), max_size=60), min_size=1, max_size=3
    ).map("<|endoftext|>".join)
)
def test_both_tokenizers_agree(text):
    if not TOKENIZERS:
        TOKENIZERS.update(fast=packing.load_encoder(os.environ["TOKENIZER_DIR"]), reference=reference_tokenizer())
    assert TOKENIZERS["fast"].ids(text).tolist() == TOKENIZERS["reference"].encode(text, add_special_tokens=False).ids


def test_pieces_hold_every_token_once(spark):
    rows = made_up_texts(5, 400)
    # Made up for the test: texts that quote the vocabulary's added token.
    rows += [(None, text, None, None, None) for text in ("one<|endoftext|>two <|endoftext|>", "<|endoftext|>" * 3000)]
    rows = [(at, *row[1:]) for at, row in enumerate(rows)]
    pieces = packing.pack_documents(spark.createDataFrame(rows, DOCS).coalesce(1)).withColumn("crc", F.crc32("ids")).collect()
    tokenizer, by_doc, by_sequence = reference_tokenizer(), defaultdict(list), defaultdict(list)
    for piece in pieces:
        by_doc[piece.doc_id].append(piece)
        by_sequence[piece.sequence_id].append(piece)
        assert len(piece.ids) == 4 * piece.length and zlib.crc32(piece.ids) == piece.crc
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        mine = sorted(by_doc.pop(doc_id), key=lambda piece: piece.start)
        assert b"".join(piece.ids for piece in mine) == b"".join(number.to_bytes(4, "little") for number in ids)
        assert [piece.start for piece in mine] == [sum(p.length for p in mine[:at]) for at in range(len(mine))]
        assert {piece.doc_tokens for piece in mine} == {len(ids)}
    assert not by_doc
    for members in by_sequence.values():
        members.sort(key=lambda piece: piece.offset)
        assert [piece.offset for piece in members] == [sum(p.length for p in members[:at]) for at in range(len(members))]
        assert sum(piece.length for piece in members) <= 2048
    tokens = sum(piece.length for piece in pieces)
    assert len(by_sequence) <= tokens / 2048 * 1.05 + 1


@given(st.lists(st.integers(1, 100), min_size=1, max_size=40))
def test_windows_hold_all_items(lengths):
    windows = packing.pack_lengths(lengths, 100)
    assert sorted(at for window in windows for at in window) == list(range(len(lengths)))
    assert all(sum(lengths[at] for at in window) <= 100 for window in windows)


def test_large_ids_beside_null_and_long_white_space(spark):
    """Made-up rows: an id that floating point would round, and a text that the fast encoder refuses."""
    texts = {None: "no id", 2**60 + 1: "a large id", 3: " " * 2_000_000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(1)
    tokens = {piece.doc_id: piece.doc_tokens for piece in packing.pack_documents(docs).drop("ids").collect()}
    assert tokens == {doc_id: len(reference_tokenizer().encode(text, add_special_tokens=False).ids) + 1 for doc_id, text in texts.items()}
