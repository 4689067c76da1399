"""Streaming jobs over the view log.

Sources are folders (or globs) of parquet files read with the declared
schema; progress is kept in a checkpoint folder, so a stopped query restarts
where it left off.  Sinks write one folder per micro-batch id once: a
micro-batch replayed after a failure finds its finished folder and writes
nothing again, so no output is lost or repeated and nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketframe.operators.engagement import RECENT_VIEWS, record_views
from marketframe.sources.tables import TABLE_SCHEMAS, finished_writes, table_path, write_once


def read_stream(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Stream the files of table ``name`` under ``location`` with its declared schema.

    ``location`` is the folder the table's files land in; both a single
    ``<name>.parquet`` file and a ``<name>.parquet`` folder of part files work.
    """
    return (spark.readStream.schema(TABLE_SCHEMAS[name]).option("basePath", location)
            .parquet(table_path(location, name) + "*"))


def read_stream_folder(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream every parquet file arriving in ``folder`` with the schema of table ``name``."""
    return spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(folder)


def _upsert_lists(output: str, listings: DataFrame, n: int):
    """Sink that keeps the table of :func:`current_recent_views` up to date.

    New views merge into the stored lists of their users by taking the later time of each listing, so
    redelivered copies and late rows are harmless and at most ``n`` listings per user are kept.

    ``output/upto=N`` holds a whole table with everything up to micro-batch N, and the changed lists
    since, one folder per micro-batch.  When those outgrow the table, the next ``upto`` folder starts
    from both.  Reading the table thus costs at most about twice its size however long the stream has
    run, and a list is rewritten about once per doubling of changes, not with every micro-batch.
    Only the newest folder with a finished table is read; earlier ones may be removed.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, start = batch.sparkSession, newest_table(batch.sparkSession, output)
        if start >= batch_id:
            return  # replayed after its table was finished
        changes = f"{output}/upto={start}/changes"
        stored = None
        if start >= 0 or finished_writes(spark, f"{changes}/batch_id=*"):
            stored = current_recent_views(spark, output).join(batch.select("user_id").distinct(), "user_id", "left_semi")
        write_once(record_views(batch, listings, n, stored), f"{changes}/batch_id={batch_id}")
        sizes = spark.read.parquet(changes).agg(F.count("*"), F.count_if(F.col("batch_id") == batch_id)).first()
        if sizes[0] > max(sizes[1], _whole_table(spark, output, start).count() if start >= 0 else 0):
            write_once(current_recent_views(spark, output), f"{output}/upto={batch_id}/table")
    return write


def newest_table(spark: SparkSession, output: str) -> int:
    """The micro-batch up to which the newest finished table holds everything; -1 before the first."""
    return max((int(path.split("/upto=")[-1].split("/")[0]) for path in finished_writes(spark, f"{output}/upto=*/table")), default=-1)


def _whole_table(spark: SparkSession, output: str, upto: int) -> DataFrame:
    return spark.read.parquet(f"{output}/upto={upto}/table")


def current_recent_views(spark: SparkSession, output: str) -> DataFrame:
    """The upserted recent-views table: each user's list from their latest micro-batch."""
    start = newest_table(spark, output)
    columns = ["user_id", "script_id", "viewed_at", "position"]
    if start >= 0 and not finished_writes(spark, f"{output}/upto={start}/changes/batch_id=*"):
        return _whole_table(spark, output, start).select(columns)
    changes = spark.read.parquet(f"{output}/upto={start}/changes")
    latest = changes.groupBy("user_id").agg(F.max("batch_id").alias("batch_id"))
    changed = changes.join(latest, ["user_id", "batch_id"]).select(columns)
    if start < 0:
        return changed
    return _whole_table(spark, output, start).select(columns).join(latest, "user_id", "left_anti").unionByName(changed)


def record_views_stream(spark: SparkSession, views: DataFrame, listings: DataFrame,
                        checkpoint: str, output: str, n: int = RECENT_VIEWS,
                        trigger: dict | None = None):
    """Start the recent-views stream; returns the running query.

    ``trigger`` defaults to processing everything available and stopping.
    """
    writer = (views.select("user_id", "script_id", "ts").writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_upsert_lists(output, listings, n)))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def is_late(minutes: int) -> Column:
    """Whether a row arrived more than ``minutes`` after its event time."""
    return F.unix_micros("received_at") - F.unix_micros("ts") > minutes * 60_000_000


def watermark(minutes: int) -> str:
    """Watermark delay that no timely row falls behind when rows are read in order of arrival."""
    return f"{minutes * 60 + 1} seconds"


def hourly_views(views: DataFrame, late_after_minutes: int = 60) -> DataFrame:
    """Views and distinct viewers per listing and hour, without late rows; for streams and tables.

    Views are first counted per viewer, then per listing, so a stream keeps small states for each
    viewer instead of a set of viewers per listing.
    """
    kept = views.filter(~is_late(late_after_minutes)).withWatermark("ts", watermark(late_after_minutes))
    per_viewer = (kept.dropDuplicates(["request_id", "ts"]).groupBy(F.window("ts", "1 hour"), "script_id", "user_id")
                  .agg(F.count("*").alias("n")))
    return (per_viewer.groupBy(F.window("window", "1 hour").alias("hour"), "script_id")
            .agg(F.sum("n").alias("views"), F.count("user_id").alias("viewers"))
            .select("script_id", F.col("hour.start").alias("window_start"), "views", "viewers"))


def view_counts_windowed(views: DataFrame, checkpoint: str, output: str, late_after_minutes: int = 60,
                         trigger: dict | None = None) -> list[StreamingQuery]:
    """Start the hourly view-count stream; returns its two running queries.

    One writes each hour to ``output/windows`` once the watermark has closed it, the other the late
    rows to ``output/late``.
    """
    def start(df: DataFrame, name: str) -> StreamingQuery:
        return (df.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/{name}")
                .trigger(**(trigger or {"availableNow": True})).start(f"{output}/{name}"))

    return [start(hourly_views(views, late_after_minutes), "windows"), start(views.filter(is_late(late_after_minutes)), "late")]


def closed_windows(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema("script_id long, window_start timestamp, views long, viewers long").parquet(f"{output}/windows")


def open_windows(views: DataFrame, closed: DataFrame, late_after_minutes: int = 60) -> DataFrame:
    """Counts of the hours that the stream hasn't closed yet, from the rows stored so far."""
    return hourly_views(views, late_after_minutes).join(closed.select("window_start").distinct(), "window_start", "left_anti") \
        .select(closed.columns)


# Reference SQL (DuckDB): hourly counts over the rows that were not late.
VIEW_COUNTS_WINDOWED_SQL = """
WITH v AS (SELECT DISTINCT request_id, ts, received_at, user_id, script_id FROM view_events
           WHERE epoch_us(received_at) - epoch_us(ts) <= 3600000000)
SELECT script_id, date_trunc('hour', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start, COUNT(DISTINCT request_id) AS views,
       COUNT(DISTINCT user_id) AS viewers
FROM v GROUP BY 1, 2
"""
