"""Captured predictions and their later labels, read as two streams.

A label can arrive, or be corrected, at any time after its capture. So neither side waits in a
join's state: each stream lands its rows in a table of its own, and the tables are joined when the
result is read. Nothing expires, memory holds one micro-batch, and a restart reads new files only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestrata.operators.monitoring import labelled_traffic
from carestrata.sources import lake
from carestrata.sources.claims import TABLE_SCHEMAS
from carestrata.streaming.traffic import table_stream


def land(spark: SparkSession, source: str, name: str, output: str, checkpoint: str) -> None:
    """Appends the new files of table ``name`` to ``output``; a repeated micro-batch replaces itself."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    query = (table_stream(spark, source, name).writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def landed(spark: SparkSession, name: str, output: str) -> DataFrame:
    """All rows landed so far; none before the first micro-batch."""
    schema = TABLE_SCHEMAS[name]
    if not lake.exists(spark, output):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(output).select(*schema.fieldNames())


def join_landed_labels(spark: SparkSession, log_path: str, labels_path: str, output: str, checkpoint: str) -> DataFrame:
    """Lands new captures and labels, then gives every capture with its latest label so far."""
    for name, source in (("inference_log", log_path), ("ground_truth", labels_path)):
        land(spark, source, name, f"{output}/{name}", f"{checkpoint}/{name}")
    return labelled_traffic(*[landed(spark, n, f"{output}/{n}") for n in ("inference_log", "ground_truth")])
