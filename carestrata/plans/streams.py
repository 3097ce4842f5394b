"""Streaming jobs over the captured traffic: each runs its stream to the end of the available
files (restartable from its checkpoint) and returns the current result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestrata.operators import monitoring as mon
from carestrata.operators.models import TierModel
from carestrata.plans.claims import _study
from carestrata.plans.modeling import champion, model_path, vocabulary
from carestrata.sources.claims import request_field_names, table_path
from carestrata.streaming import capture, labels, traffic


def _paths(s, name: str) -> tuple[str, str]:
    base = s.stream_path(name)
    return f"{base}/output", f"{base}/checkpoint"


def traffic_windows_stream(spark: SparkSession, data_dir: str, period_seconds: int = 300) -> DataFrame:
    """Requests, errors and mean latency per tumbling window, computed as a stream."""
    s = _study(spark, data_dir)
    out, ckpt = _paths(s, f"traffic_by_hour_{period_seconds}s")
    traffic.run_windows(spark, table_path(s.data_dir, "inference_log"), out, ckpt, period_seconds)
    return traffic.current_windows(spark, out)


def threshold_alarms_stream(spark: SparkSession, data_dir: str, min_errors: int = 1,
                            latency_threshold_us: float = 30000.0) -> DataFrame:
    """Alarms on the streamed five-minute windows: one row per window and alarm that fires.

    New ones are also sent to the study's alarm table, each once however often the job runs.
    """
    s = _study(spark, data_dir)
    alarms = mon.threshold_alarms(traffic_windows_stream(spark, s, 300), min_errors, latency_threshold_us)
    traffic.send_alarms(alarms, s.stream_path(f"alarms_{min_errors}_{latency_threshold_us:g}"))
    return alarms


def labelled_traffic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every captured prediction with its latest label, both tables read as streams."""
    s = _study(spark, data_dir)
    return labels.join_landed_labels(spark, table_path(s.data_dir, "inference_log"),
                                     table_path(s.data_dir, "ground_truth"), *_paths(s, "labelled_traffic"))


def model_quality_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly volume, accuracy, macro F1 and High recall of labelled traffic read as streams."""
    s = _study(spark, data_dir)
    report = mon.quality_windows(labelled_traffic_stream(spark, s), 3600)
    path = s.output_path("model_quality_hourly")
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def score_and_capture_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Champion scores for every captured request, logged with the request itself."""
    s = _study(spark, data_dir)
    run = champion(s)["run"]
    model = TierModel.load(spark, model_path(s, run))
    fields = request_field_names(s.tables["request_fields"])
    out, ckpt = _paths(s, f"captured_by_hour_{run}")
    capture.run_capture(spark, table_path(s.data_dir, "inference_log"), model, vocabulary(s), fields, out, ckpt)
    return capture.capture_log(spark, out)
