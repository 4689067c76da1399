"""Language identification on held-out sentences; the sentences are made up from common words."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from marketframe.llm import jobs, language

WORDS = {
    "en": "the of and with this have from which would there their about people because".split(),
    "de": "der und nicht mit eine werden auch über müssen zwischen können haben diese für".split(),
    "fr": "le et les dans une pour être avec nous très français où leur cette".split(),
}
SCHEMA = "doc_id long, text string, lang string, score double, bucket int"


def sentences(seed, size):
    pick = random.Random(seed)
    langs = [pick.choice(sorted(WORDS)) for _ in range(size)]
    return [(i, " ".join(pick.choices(WORDS[lang], k=pick.randint(3, 25))), lang, 0.0, 1) for i, lang in enumerate(langs)]


def predicted(spark, rows, model):
    df = spark.createDataFrame(rows, SCHEMA)
    return df.select("doc_id", "lang", language.predict(F.col("text"), model).alias("p")).select("doc_id", "lang", "p.*").collect()


def test_held_out_sentences(spark):
    model = language.train(spark.createDataFrame([*sentences(1, 400), (900, None, "en", 0.0, 1), (901, "x", None, 0.0, 1)], SCHEMA))
    assert model.languages == ["de", "en", "fr"]
    assert (model.weights == 0).mean() > 0.5  # the penalty keeps the weights sparse
    found = predicted(spark, sentences(2, 300), model)
    right = [r.lang == r.lang_pred for r in found]
    assert sum(right) >= 0.98 * len(right)
    assert all(1 / 3 <= r.score <= 1 for r in found)
    assert abs(sum(r.score for r in found) / len(found) - sum(right) / len(right)) < 0.1  # calibrated


def test_texts_without_letters_and_very_long_ones(spark):
    model = language.train(spark.createDataFrame(sentences(1, 100), SCHEMA))
    rows = [(1, None, None, 0.0, 1), (2, "", None, 0.0, 1), (3, "12 !? \n_", None, 0.0, 1), (4, "nicht über " * 60_000, None, 0.0, 1)]
    got = {r.doc_id: (r.lang_pred, r.score) for r in predicted(spark, rows, model)}
    assert got[1] == got[2] == got[3] == ("und", 0.0)
    assert got[4][0] == "de"


def test_slices_count_every_n_gram_once(monkeypatch):
    text = "Grüße an alle, die das lesen!"
    whole = language.gram_counts(text)
    monkeypatch.setattr(language, "SLICE", 5)
    assert (language.gram_counts(text) == whole).all()


def test_without_labelled_rows_all_is_unknown(spark):
    assert language.train(spark.createDataFrame([(1, "the", None, 0.0, 1)], SCHEMA)) is None
    assert predicted(spark, [(1, "the", None, 0.0, 1)], None)[0].lang_pred == "und"


def test_held_out_rows_are_never_learnt(spark, tmp_path):
    rows = sentences(3, 300)
    base = spark.createDataFrame(rows, SCHEMA)
    unseen = jobs.held_out(F.col("doc_id"), folds=3, fold=1)
    answers = []
    for name, lang in (("as_is", F.col("lang")), ("changed", F.when(unseen, "xx").otherwise(F.col("lang")))):
        base.withColumn("lang", lang).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        answers.append(sorted(map(tuple, jobs.document_languages(spark, f"{tmp_path}/{name}").collect())))
    assert answers[0] == answers[1]
    assert {a[0] for a in answers[0] if a[1]} == {r.doc_id for r in base.where(unseen).collect()}
