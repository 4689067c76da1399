"""Session construction and shared storage locations.

Jobs that write tables or cut lineage use the shared folder the cluster names
in ``spark.checkpoint.dir``; nothing is written to a machine-local folder
unless the caller configured one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session settings every job relies on: UTC calendar arithmetic, adaptive
# execution (coalescing small shuffles, splitting skewed join partitions) and
# Arrow batches for the few pandas-backed steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "marketframe",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings above; extra ``conf`` wins."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present: jobs that write are told where
    the shared storage is and never fall back to a machine-local folder.  A
    local-mode session with no setting (a developer machine) gets a fresh
    temporary folder, registered as the session's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir is not set; jobs that write tables need it")
        root = tempfile.mkdtemp(prefix="marketframe-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_location(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/marketframe/{job}/run-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Later steps then neither repeat its work nor depend on executors that may be lost.
    """
    spark = df.sparkSession
    path = run_location(spark, job)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, key: str, job: str) -> DataFrame:
    """Like :func:`stored`, in buckets of ``key``: grouping or joining by it later moves none of these rows."""
    spark = df.sparkSession
    name = f"{job}_{uuid.uuid4().hex}"
    (df.write.option("compression", "zstd").option("path", run_location(spark, job))
     .bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key).saveAsTable(name))
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only the name: the files stay, as the table has its own path
    return table
