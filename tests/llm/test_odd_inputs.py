"""Texts and tables that once broke a corpus operator; all texts and credentials are made up."""

from __future__ import annotations

import random
import re
import textwrap
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketframe.llm import credentials, decontamination, jobs, licences, toxicity

LABELS = "doc_id long, quality int, toxic int"
DOCS = "doc_id long, text string, n_tokens string, tokens string, decoded_text int"


def test_long_lines_of_separators_take_no_time():
    start = time.perf_counter()
    for mark in "_.-* ":
        for line in (mark * 50_000 + ")", f"name {mark * 50_000})", f"a{mark}" * 30_000 + ")"):
            toxicity.tokens(line)
    assert time.perf_counter() - start < 3
    assert "idiot" in toxicity.tokens("you i.d.i.o.t there") and "idiot" in toxicity.tokens("you i d i o t")


def test_tables_without_labels_or_rows(spark, tmp_path):
    rows = spark.createDataFrame([(1, "some text", "x", "y", 3), (2, None, "x", "y", 3)], DOCS)
    for name, docs in (("rows", rows), ("none", rows.limit(0))):
        folder = f"{tmp_path}/{name}"
        docs.write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([], LABELS).write.parquet(f"{folder}/labels.parquet")
        spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
        size = docs.count()
        assert [(r.score, r.predicted) for r in jobs.toxicity_scores(spark, folder).collect()] == [(0.0, 0)] * size
        assert [(r.score, r.predicted) for r in jobs.quality_scores(spark, folder).collect()] == [(1.0, 1)] * size
        out = corpus_pipeline.run(spark, folder)  # columns named as its own results are replaced, others stay
        assert out.columns == ["doc_id", "text", "tokens", "token_ids", "n_tokens", "decoded_text"]
        assert {(r.doc_id, r.tokens, r.n_tokens > 0) for r in out.collect()} == {(1, "y", True), (2, "y", False)} if size else out.count() == 0


@pytest.fixture(scope="module")
def known(spark):
    return licences.known_licences(spark)


def test_licences_at_every_line_width(spark, known):
    folder = licences.files("marketframe.llm") / "licences"
    rows = []
    for file in folder.iterdir():
        if file.name.endswith(".txt") and file.name != "notices.txt":
            parts = re.split(r"\n\s*\n", file.read_text("utf-8"))
            keep = lambda part: re.match(r"\W*copyright\W*(\(c\)|©) \d{4}", part, re.I)  # notices keep their line
            rows += [(width, file.name[:-4], "\n\n".join(p if keep(p) else textwrap.fill(" ".join(p.split()), width) for p in parts))
                     for width in range(60, 101, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, name string, text string")
    found = docs.withColumn("digest", licences.digest(F.col("text"))).join(known, "digest", "left")
    assert found.where("licence is null or licence <> name").select("doc_id", "name").collect() == []


def test_short_items_with_a_changed_letter():
    pick = random.Random(3)
    for length in range(20, 30):
        item = "".join(pick.choices("abcdefghijklmnop", k=length))
        items = decontamination.Items([(1, item), (2, "another text of some length")])
        for at in range(length):
            assert [f["item_id"] for f in items.find(f"before {item[:at]}_{item[at + 1:]} after")] == [1], (length, at)
        assert items.find("".join(pick.choices("abcdefghijklmnop", k=400))) == []


def test_a_token_inside_an_address_is_no_secret():
    assert credentials.find("see https://example.org/?client_id=webapp&page=a1b2c3d4e5f6g7 for more") == []


def plain_base_spans(text):
    """The three certain kinds, character by character where the patterns allow it."""
    out = []
    for kind, start, fits, least in (("access", "AKIA", str.isalnum, 20), ("hex", "", None, 24)):
        at = 0
        while at < len(text):
            end = at
            if kind == "hex":
                while end < len(text) and text[end] in "0123456789abcdef":
                    end += 1
            elif text.startswith(start, at):
                end = at + 4
                while end < len(text) and text[end] in "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789":
                    end += 1
            if end - at >= least:
                out.append((kind, at, end))
            at = max(end, at + 1)
    return out


def test_certain_credentials_against_a_plain_scan():
    pick = random.Random(9)
    for _ in range(300):
        text = "".join(pick.choice(["AKIA", "0a", "f" * 9, "é", "ABC123", " ", "Z9" * 5, "-"]) for _ in range(40))
        assert [s for s in credentials.base_spans(text) if s[0] != "assign"] == plain_base_spans(text)
