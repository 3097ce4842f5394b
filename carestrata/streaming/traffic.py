"""Streaming traffic windows over the captured scoring log.

The log is read as a file stream, and every row counts in the window of its own time, however late
it arrives. Copies of an event share their time, so a repeated row can only match events of its own
hour: each micro-batch stores its new event ids by hour and reads back the hours that it touches. The
stream itself keeps no state. Counts of new events add up, so each micro-batch writes its own to
``batch=<id>`` and the windows are the sums over all batches. A batch that is repeated after a restart
replaces its folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestrata.sources import lake
from carestrata.sources.claims import TABLE_SCHEMAS


def table_stream(spark: SparkSession, path: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a table stored as a folder of files, or as one file in a folder.

    A file stream reads a folder; for a single-file table the stream reads its folder with a
    file-name filter, so files added later under that name pattern are picked up too.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if path.endswith(".parquet") and not lake.is_folder(spark, path):
        folder, _, base = path.rpartition("/")
        stem = base[: -len(".parquet")]
        return reader.option("pathGlobFilter", f"{stem}*.parquet").parquet(folder)
    return reader.parquet(path)


def log_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    return table_stream(spark, path, "inference_log", files_per_trigger)


def new_events(batch: DataFrame, batch_id: int, folder: str) -> DataFrame:
    """The events of a micro-batch that no earlier one had, each once; their ids are stored in ``folder``."""
    spark = batch.sparkSession
    once = batch.dropDuplicates(["event_id"]).withColumn("hour", F.date_trunc("hour", F.col("ts")).cast("long"))
    if batch_id and lake.exists(spark, folder):
        # The hours of one micro-batch are few, and their folders are all that is read.
        hours = [r["hour"] for r in once.select("hour").distinct().collect()]
        stored = spark.read.schema("event_id string, batch long, hour long").parquet(folder)
        known = stored.where(F.col("hour").isin(hours) & (F.col("batch") < batch_id)).select("event_id")
        once = once.join(known, "event_id", "left_anti")
    once.select("event_id", "hour").write.mode("overwrite").partitionBy("hour").parquet(f"{folder}/batch={batch_id}")
    return once.drop("hour")


def window_counts(events: DataFrame, period_seconds: int) -> DataFrame:
    return events.groupBy(F.window("ts", f"{period_seconds} seconds").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status_code") != 200).alias("errors"),
        F.sum("latency_us").alias("latency_sum"))


def run_windows(spark: SparkSession, log_path: str, output: str, checkpoint: str, period_seconds: int = 300,
                files_per_trigger: int | None = None) -> None:
    """Process every available log file, then stop (``availableNow``); safe to rerun."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = new_events(batch.select("event_id", "ts", "status_code", "latency_us"), batch_id, f"{output}/events")
        window_counts(fresh, period_seconds).write.mode("overwrite").parquet(f"{output}/counts/batch={batch_id}")

    q = (log_stream(spark, log_path, files_per_trigger).writeStream.foreachBatch(write_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def current_windows(spark: SparkSession, output: str) -> DataFrame:
    """The windows so far: the sums over all micro-batches of :func:`run_windows`."""
    schema = "window_start timestamp, requests long, errors long, latency_sum long"
    counts = f"{output}/counts"
    parts = spark.read.schema(schema).parquet(counts) if lake.exists(spark, counts) else spark.createDataFrame([], schema)
    return parts.groupBy("window_start").agg(
        F.sum("requests").alias("requests"), F.sum("errors").alias("errors"),
        (F.sum("latency_sum") / F.sum("requests")).alias("mean_latency_us"))


def send_alarms(alarms: DataFrame, sink: str) -> None:
    """Appends the alarms (window_start, alarm, value) that ``sink`` does not hold yet.

    An alarm is known by its window and name, so a restart repeats none, and one whose value changes
    as late rows arrive is sent with its first value.
    """
    spark = alarms.sparkSession
    if lake.exists(spark, f"{sink}/_SUCCESS"):
        sent = spark.read.schema(alarms.schema).parquet(sink).select("window_start", "alarm")
        alarms = alarms.join(sent, ["window_start", "alarm"], "left_anti")
    alarms.write.mode("append").parquet(sink)
