"""Preparation of a text corpus for training, in stages.

Every stage reads what the stage before it kept.  All but the last return the columns of the
documents table; the last adds the token ids and the text they decode to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm import bpe, credentials, decontamination, minhash, quality
from marketframe.llm.corpus import read_corpus
from marketframe.llm.jobs import GOOD_FROM
from marketframe.session import stored


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.train(docs, read_corpus(spark, tables_dir, "labels", "doc_id", "quality"))
    return docs.where(quality.score(F.col("text"), model) >= GOOD_FROM)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies; documents without an id are kept.

    Of rows that repeat both id and text one stays.  Rows with one id and different texts stay or go
    together.
    """
    repeated = stored(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "corpus/repeated_ids")
    once = (docs.join(repeated, "doc_id", "left_anti").select(docs.columns)
            .unionAll(docs.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])))
    copies = minhash.near_duplicates(docs).where("not kept").select("doc_id")
    return once.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    items = read_corpus(spark, tables_dir, "benchmark", "item_id", "text")
    return decontamination.without_leaks(docs, items)


def remove_credentials(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with their credentials cut out and their length counted anew."""
    clean = docs.withColumn("text", credentials.redact(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with their token ids (little-endian unsigned 32-bit), the ids' number and the text they decode to.

    Columns of the documents with the names of these three are replaced.
    """
    kept = docs.drop("token_ids", "n_tokens", "decoded_text")
    return (kept.select(F.struct("*").alias("doc"), bpe.round_trip(F.col("text"), bpe.vocabulary_file()).alias("tokens"))
            .select("doc.*", F.col("tokens.ids").alias("token_ids"), (F.octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"),
                    F.col("tokens.decoded").alias("decoded_text")))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("credentials", remove_credentials),
    ("tokens", tokenise),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored for the next."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus/{name.replace(' ', '_')}")
    return docs
