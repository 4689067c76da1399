"""Ranked search against a plain scorer; texts are made up."""

from __future__ import annotations

import random
import re
from math import floor, log

from marketframe.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_terms(text):
    return TERM.findall((text or "").translate(LOWER))


def plain_ranking(items, docs, top):
    found = [(i, plain_terms(t)) for i, t in docs if i is not None]
    n_docs, length = sum(bool(t) for _, t in found), sum(len(t) for _, t in found)
    wanted = {}
    for item, text in items:
        if item is not None:
            wanted.setdefault(item, set()).update(plain_terms(text))
    out = []
    for item, query in wanted.items():
        weights = {t: floor(1000 * log((2 * n_docs + 2) / (2 * sum(t in d for _, d in found) + 1))) for t in query}
        scored = []
        for doc_id, held in found:
            m = 50 + 50 * len(held) * n_docs // length
            score = sum(w * (10**9 * held.count(t) // (1000 * held.count(t) + 20 * m)) for t, w in weights.items())
            if score > 0:
                scored.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def rows_of(df):
    return sorted((r["item_id"], r["rank"], r["doc_id"], r["score"]) for r in df.collect())


def test_same_ranking_as_a_plain_scorer(spark):
    pick = random.Random(11)
    words = ["Straße", "été", "a1", "Ünit", "cat", "Dog", "x_y", "the", "of", "7", " ", "wörd"]
    docs = [(i, " ".join(pick.choices(words, k=pick.randint(0, 30)))) for i in range(120)]
    docs += [(200 + i, "cat, DOG; the cat") for i in range(70)]  # one class with more members than are returned
    docs += [(300, None), (301, ""), (302, "?!"), (None, "cat"), (303, "cat " * 50_000), (5, "cat")]
    items = [(1, "Cat dog"), (2, "the été straße"), (2, "wörd"), (3, None), (4, "absent"), (None, "cat"), (5, "x y 7 cat cat")]
    docs_df = spark.createDataFrame([(i, t, 1.0, 0) for i, t in docs], "doc_id long, text string, score double, n int").repartition(5)
    items_df = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, rank int")
    want = plain_ranking(items, docs, 9)
    assert rows_of(ranking.best_documents(items_df, docs_df, top=9)) == want
    assert rows_of(ranking.best_documents(items_df, docs_df, top=9, block_bytes=20)) == want  # several blocks of items


def test_nothing_to_rank(spark):
    docs = spark.createDataFrame([(1, "cat")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "cat")], "item_id long, text string")
    for i, d in ((items.limit(0), docs), (items, docs.limit(0)), (items, docs.selectExpr("doc_id", "'' text"))):
        assert ranking.best_documents(i, d).collect() == []
