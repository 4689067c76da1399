"""Jobs over a folder of corpus tables, one per operator: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm import (
    bpe, credentials, decontamination, distinct_words, embeddings, language, licences, minhash, passages, quality,
    ranking, repeats, toxicity,
)
from marketframe.llm.corpus import held_out, read_corpus

TOXIC_FROM = 0.3
GOOD_FROM = 0.7


def credential_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts per certain kind, and where all findings are."""
    docs = read_corpus(spark, tables_dir, "documents", "doc_id", "text")
    found = docs.select("doc_id", credentials.secret_spans(F.col("text")).alias("found"))

    def count(kind: str):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"].isin(*credentials.BASE_KINDS))
    return found.select("doc_id", *map(count, credentials.BASE_KINDS),
                        F.sha2(credentials.span_text(base), 256).alias("base_sha256"),
                        credentials.span_text(F.col("found")).alias("spans"))


def _classified(docs: DataFrame, score, threshold: float) -> DataFrame:
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is toxic."""
    docs = read_corpus(spark, tables_dir, "documents", "doc_id", "text")
    model = toxicity.train(docs, read_corpus(spark, tables_dir, "labels", "doc_id", "toxic"))
    return _classified(docs, toxicity.score(F.col("text"), model), TOXIC_FROM)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is of good quality."""
    docs = read_corpus(spark, tables_dir, "documents", "doc_id", "text")
    model = quality.train(docs, read_corpus(spark, tables_dir, "labels", "doc_id", "quality"))
    return _classified(docs, quality.score(F.col("text"), model), GOOD_FROM)


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence that each document's text is, and those that its lines name."""
    docs = read_corpus(spark, tables_dir, "documents", "doc_id", "text")
    return licences.scan_licences(docs, licences.known_licences(spark))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    docs = read_corpus(spark, tables_dir, "documents", "doc_id", "text")
    return distinct_words.round_trip(docs, bpe.vocabulary_file()).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their word shingles."""
    return minhash.near_duplicates(read_corpus(spark, tables_dir, "documents", "doc_id", "text"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equally labelled vectors with a cosine of at least 0.98."""
    return embeddings.near_duplicate_vectors(read_corpus(spark, tables_dir, "embeddings", "vec_id", "embedding", "label"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per benchmark item found in a document; clean documents have none."""
    docs = read_corpus(spark, tables_dir, "documents", "doc_id", "text")
    items = read_corpus(spark, tables_dir, "benchmark", "item_id", "text")
    return decontamination.leaks(docs, items)


def without_repeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document keeps once passages of 13 words that an earlier document has are gone."""
    kept = repeats.remove_repeated_words(read_corpus(spark, tables_dir, "documents", "doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document keeps once passages of 50 bytes that an earlier document has are gone."""
    kept = passages.remove_repeated_bytes(read_corpus(spark, tables_dir, "documents", "doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranking.best_documents(read_corpus(spark, tables_dir, "benchmark", "item_id", "text"),
                                  read_corpus(spark, tables_dir, "documents", "doc_id", "text"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learnt from two thirds of them."""
    docs = read_corpus(spark, tables_dir, "documents", "doc_id", "text", "lang")
    unseen = held_out(F.col("doc_id"), folds=3, fold=1)
    model = language.train(docs.where(F.col("doc_id").isNotNull() & ~unseen))
    return docs.select("doc_id", unseen.alias("held_out"), language.predict(F.col("text"), model).alias("p")).select("doc_id", "held_out", "p.*")
