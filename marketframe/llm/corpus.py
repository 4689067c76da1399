"""Reading corpus tables and drawing bounded training samples from labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HOLD_OUT_FOLDS, HOLD_OUT_FOLD = 4, 2


def read_corpus(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet").select(*columns)


def held_out(doc_id: Column, folds: int = HOLD_OUT_FOLDS, fold: int = HOLD_OUT_FOLD) -> Column:
    """True for the one of ``folds`` equal shares of documents whose labels no classifier may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold


def learnable_labels(labels: DataFrame, label: str) -> DataFrame:
    """One (doc_id, label) row per labelled document outside the held-out quarter.

    Rows without an id or label are left out; where labels disagree the larger one counts.
    """
    return (labels.select("doc_id", F.col(label).cast("int").alias("label"))
            .where(F.col("doc_id").isNotNull() & F.col("label").isNotNull() & ~held_out(F.col("doc_id")))
            .groupBy("doc_id").agg(F.max("label").alias("label")))


def draw(rows: DataFrame, size: int) -> DataFrame:
    """At most ``size`` rows, chosen by the hash of their doc_id: a repeatable random sample."""
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
