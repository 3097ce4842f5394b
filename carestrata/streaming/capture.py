"""Score captured requests arriving as a stream and log every input with its output.

Requests are the encoded feature row as comma-separated numbers in a fixed field order.  The
champion's inputs are picked from those fields by name, so the model's vocabulary may be a
subset of the request's fields; a request that is not exactly the expected number of numbers
is logged with null probabilities and status 'error'.  Repeated rows of an event are scored
once, and each micro-batch writes its rows to ``<output>/batch=<id>`` (overwritten on replay),
so a restart loses no event and logs none twice.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestrata.operators.encoding import Vocabulary, parse_request
from carestrata.operators.models import TierModel
from carestrata.sources import lake
from carestrata.streaming.traffic import log_stream, new_events

CAPTURE_SCHEMA = ("event_id string, ts timestamp, request string, proba_low double, proba_medium double, "
                  "proba_high double, predicted_risk string, status string")


def score_requests(batch: DataFrame, model: TierModel, vocab: Vocabulary, fields: list[str]) -> DataFrame:
    values = parse_request(F.col("request"), len(fields))
    index = {n: i for i, n in enumerate(fields)}
    picked = [values[index[n]] if n in index else F.lit(0.0) for n in vocab.feature_names]
    parsed = batch.withColumn("_ok", values.isNotNull())
    good = parsed.where(F.col("_ok")).withColumn("features", array_to_vector(F.array(*picked)))
    scored = model.probabilities(good.select("event_id", "ts", "request", "features")).select(
        "event_id", "ts", "request", "proba_low", "proba_medium", "proba_high",
        F.col("y_pred").alias("predicted_risk"), F.lit("ok").alias("status"))
    bad = parsed.where(~F.col("_ok")).select(
        "event_id", "ts", "request", *[F.lit(None).cast("double").alias(c) for c in
                                       ("proba_low", "proba_medium", "proba_high")],
        F.lit(None).cast("string").alias("predicted_risk"), F.lit("error").alias("status"))
    return scored.unionByName(bad)


def run_capture(spark: SparkSession, log_path: str, model: TierModel, vocab: Vocabulary, fields: list[str],
                output: str, checkpoint: str) -> None:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = new_events(batch, batch_id, f"{output}/events").select("event_id", "ts", "request")
        score_requests(fresh, model, vocab, fields).write.mode("overwrite").parquet(f"{output}/scores/batch={batch_id}")

    q = (log_stream(spark, log_path).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def capture_log(spark: SparkSession, output: str) -> DataFrame:
    """Everything scored so far; no rows before the first micro-batch."""
    scores = f"{output}/scores"
    if not lake.exists(spark, scores):
        return spark.createDataFrame([], CAPTURE_SCHEMA)
    return spark.read.schema(CAPTURE_SCHEMA).parquet(scores)
