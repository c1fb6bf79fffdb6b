"""Token files: what is written can be read back, from any place."""

from __future__ import annotations

import os
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dockyard.llm.entropy import Coded, decode, encode, frequency_table, scaled
from dockyard.llm.token_files import WordEncoder, read_token_files, write_token_files
from dockyard.session import new_work_folder

VOCABULARY = "word_bpe_49k.json"


@pytest.mark.parametrize("count", [0, 1, 127, 129, 5_000, 400_000])
def test_coded_ids_decode_from_anywhere(count):
    rng = np.random.default_rng(count)
    ids = (rng.zipf(1.2, count) % 49_000).astype(np.uint32)
    table = frequency_table(scaled(np.bincount(ids, minlength=1)))
    coded = Coded.from_bytes(encode(ids, table).to_bytes())
    assert np.array_equal(decode(coded, table), ids)
    for first, stop in [(0, 1), (count // 2, count // 2 + 9), (count - 1, count), (count // 3, count), (count, count + 5)]:
        assert np.array_equal(decode(coded, table, max(first, 0), stop), ids[max(first, 0) : stop])


def test_coding_comes_close_to_the_entropy():
    ids = (np.random.default_rng(1).zipf(1.3, 1 << 18) % 49_000).astype(np.uint32)
    counts = np.bincount(ids)
    share = counts[counts > 0] / len(ids)
    least = -(share * np.log2(share)).sum() * len(ids) / 8
    assert len(encode(ids, frequency_table(scaled(counts))).to_bytes()) < 1.15 * least


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.one_of(st.characters(codec="utf-8"), st.sampled_from(" \n\t ́Σ'sdt.<|>09aA"))))
def test_words_encode_like_whole_texts(tokenizer, encoder, text):
    for given_text in (text, f"It's <|endoftext|> {text}<|startoftext|>"):
        expected = tokenizer.encode(given_text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode([given_text], 2)[0], "<u2").tolist() == [*expected, 2]


def test_documents_round_trip(spark, tokenizer):
    texts = [(5, "Two words"), (None, "no id"), (2**60 + 1, None), (-3, ""), (5, "Two words"), (7, "long " * 300_000), (8, " " * 2_000_000), (5, "Again")]
    docs = spark.createDataFrame([(*row, 1) for row in texts], "doc_id bigint, text string, file int")
    folder = new_work_folder(spark, "token-files-test")
    write_token_files(docs, folder)
    found = sorted((row["start"], row["doc_id"], np.frombuffer(row["ids"], "<u4").tolist()) for row in read_token_files(spark, folder).collect())
    assert [doc_id for _, doc_id, _ in found] == [None, -3, 5, 5, 5, 7, 8, 2**60 + 1]
    assert [start for start, _, _ in found] == [0, *np.cumsum([len(ids) for *_, ids in found])[:-1].tolist()]
    expected = [(doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]) for doc_id, text in texts]
    assert sorted(map(repr, expected)) == sorted(repr((doc_id, ids)) for _, doc_id, ids in found)


def test_no_documents(spark):
    folder = new_work_folder(spark, "token-files-test")
    write_token_files(spark.createDataFrame([], "doc_id bigint, text string"), folder)
    assert read_token_files(spark, folder).count() == 0


def test_new_words_are_encoded_together():
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    encoder, tokenizer, encoded = WordEncoder(path), Tokenizer.from_file(path), []

    def noted(texts, **options):
        encoded.extend(texts)
        return tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer = SimpleNamespace(encode_batch_fast=noted)
    # Made-up texts; the last holds the character that separates words when they are encoded together.
    texts = ["Some words, and some more words", "", None, "é ́e\tΣς 12 ½", "a\x00b \x00"]
    expected = [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for text in texts]
    assert [np.frombuffer(ids, f"<u{encoder.width}").tolist() for ids in encoder.encode(texts, 2)] == expected
    assert len(encoded) == 3  # one joint text, and two words with that character


def test_latin_words_share_their_pieces():
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    encoder, tokenizer, pieces = WordEncoder(path), Tokenizer.from_file(path), []
    model = encoder.model

    def noted(piece):
        pieces.append(piece)
        return model.tokenize(piece)

    encoder.model = SimpleNamespace(tokenize=noted)
    ids = np.frombuffer(encoder.encode(["Word word, (WORD) word's word."], 2)[0], f"<u{encoder.width}").tolist()
    assert ids == [*tokenizer.encode("Word word, (WORD) word's word.", add_special_tokens=False).ids, 2]
    assert sorted(pieces) == ["'s", "(", ")", ",", ".", "word"]
    # Every Latin-1 character, at either end of a word and beside a letter, a digit and an apostrophe.
    for code in range(256):
        text = " ".join(f"{chr(code)}{other} {other}{chr(code)}" for other in "aÉ7'½ß-")
        assert np.frombuffer(encoder.encode([text], 2)[0], f"<u{encoder.width}").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
