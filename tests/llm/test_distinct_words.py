"""Token ids through a table of distinct words equal the tokenizer's own; all texts are made up."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketframe.llm import bpe, distinct_words, jobs

ODD = [None, "", " \n\t", "Don't <|endoftext|>stop", "<|startoftext|>", "\u03a3\u0391\u03a3 \u0130x\x1cb\x85x\xa0y", "\x00 \x01a \u200b",
       "e\u0301 \ud55c\uad6d\uc5b4 \U0001f642\U0001f44d\U0001f3fd \u00bd", "x1,22 A'LL\t!!", "a" * 50_000, "the " * 30_000]


@lru_cache
def tokenizer():
    own = Tokenizer.from_file(bpe.vocabulary_file())
    own.no_truncation()
    own.no_padding()
    return own


def expected(text):
    own = tokenizer()
    ids = own.encode(text or "", add_special_tokens=False).ids
    return ids, own.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("chunk_chars", [40, 8_000_000])
def test_ids_and_texts_equal_the_tokenizers(spark, chunk_chars):
    pick = random.Random(2)
    alphabet = "abcXYZ019'\u00e9\u00df.,-_<|>  \n\u3000\u0301"
    texts = ODD + ["".join(pick.choices(alphabet, k=pick.randint(1, 80))) for _ in range(300)]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, words string")
    got = distinct_words.round_trip(df, bpe.vocabulary_file(), chunk_chars)
    assert got.columns == ["doc_id", "ids", "decoded"]
    found = {r.doc_id: (np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in got.collect()}
    assert len(found) == len(rows)
    for i, text, _ in rows:
        assert found[i] == expected(text), text


def test_repeated_and_missing_ids_each_give_a_row(spark):
    df = spark.createDataFrame([(1, "one two"), (1, "one two"), (1, "three"), (None, "two")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.decoded) for r in distinct_words.round_trip(df, bpe.vocabulary_file()).collect())
    assert got == sorted((i or 0, expected(t)[1]) for i, t in [(1, "one two"), (1, "one two"), (1, "three"), (None, "two")])
    assert distinct_words.round_trip(df.limit(0), bpe.vocabulary_file()).collect() == []


def test_words_travel_in_lists(spark):
    """A row for each word of a chunk would take several times the space of the words."""
    df = spark.createDataFrame([(i, f"rare{i} word{i * 7} the") for i in range(200)], "doc_id long, text string")
    got = distinct_words.round_trip(df, bpe.vocabulary_file(), chunk_chars=500, range_words=100)
    assert "Generate" not in got._jdf.queryExecution().executedPlan().toString()
    assert {r.doc_id: r.decoded for r in got.collect()} == {r.doc_id: expected(r.text)[1] for r in df.collect()}


def test_digests_of_a_whole_table(spark, small_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()}
    got = jobs.token_digests(spark, small_dir).collect()
    assert len(got) == len(texts)
    for r in got:
        ids, decoded = expected(texts[r.doc_id]) if r.doc_id % 10 == 0 else (None, None)
        if ids is not None:
            assert r.n_tokens == len(ids) and r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
            assert r.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
