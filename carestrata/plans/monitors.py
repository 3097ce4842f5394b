"""Batch monitors over the captured scoring traffic (``inference_log``) and its later labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestrata.operators import drift
from carestrata.operators import monitoring as mon
from carestrata.operators.features import demographics
from carestrata.plans.claims import _study
from carestrata.plans.modeling import TRAIN, feature_matrix_stage, suggested_constraints_stage, vocabulary
from carestrata.sources.claims import request_field_names


def ground_truth_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured predictions with their latest label, stored once for every monitor that reads it.

    Each metric job reads the labelled traffic several times (AUC reads it for the score counts,
    the bucket totals and the macro mean), so the de-duplication and join run once and the
    monitors scan the stored result.
    """
    s = _study(spark, data_dir)
    return s.stage("labelled_traffic",
                   lambda: mon.labelled_traffic(s.tables["inference_log"], s.tables["ground_truth"]), traffic=True)


def _labelled(spark, data_dir, group: str):
    d = ground_truth_join(spark, data_dir)
    return d.withColumn("group_value", F.col(group).cast("string"))


def confusion_matrix(spark: SparkSession, data_dir: str, group: str = "model_version") -> DataFrame:
    d = _labelled(spark, data_dir, group)
    return mon.confusion_long(mon.confusion_cells(d, ["group_value"]), ["group_value"])


def per_class_metrics(spark: SparkSession, data_dir: str, group: str = "model_version") -> DataFrame:
    d = _labelled(spark, data_dir, group)
    return mon.per_class_long(mon.confusion_cells(d, ["group_value"]), ["group_value"])


def summary_metrics(spark: SparkSession, data_dir: str, group: str = "model_version") -> DataFrame:
    d = _labelled(spark, data_dir, group)
    return mon.summary(mon.confusion_cells(d, ["group_value"]), ["group_value"])


def roc_auc_ovr(spark: SparkSession, data_dir: str, group: str = "model_version") -> DataFrame:
    return mon.roc_auc_ovr(_labelled(spark, data_dir, group), ["group_value"])


def log_loss(spark: SparkSession, data_dir: str, group: str = "model_version") -> DataFrame:
    return mon.log_loss(_labelled(spark, data_dir, group), ["group_value"])


def label_agreement(spark: SparkSession, data_dir: str, group: str = "model_version") -> DataFrame:
    return mon.label_agreement(ground_truth_join(spark, data_dir), group)


def fairness_slices(spark: SparkSession, data_dir: str, min_n: int = 30) -> DataFrame:
    """Recall per true class within gender, race and age-band groups of member traffic."""
    s = _study(spark, data_dir)
    demo = demographics(s.tables["person"], s.tables["locations"], s.windows.reference_year).select(
        "person_id", "gender", "race", "age_band")
    d = ground_truth_join(spark, data_dir).join(demo, "person_id", "inner")
    return mon.fairness_slices(d, ["gender", "race", "age_band"], min_n)


def traffic_windows(spark: SparkSession, data_dir: str, period_seconds: int = 300) -> DataFrame:
    return mon.traffic_windows(_study(spark, data_dir).tables["inference_log"], period_seconds)


def threshold_alarms(spark: SparkSession, data_dir: str, min_errors: int = 1,
                     latency_threshold_us: float = 30000.0) -> DataFrame:
    return mon.threshold_alarms(traffic_windows(spark, data_dir, 300), min_errors, latency_threshold_us)


def traffic_summary(spark: SparkSession, data_dir: str, hours: int = 3) -> DataFrame:
    return mon.traffic_summary(traffic_windows(spark, data_dir, 300), hours)


def model_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.quality_windows(ground_truth_join(spark, data_dir), 3600)


def bias_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.bias_windows(ground_truth_join(spark, data_dir), 3600)


def data_quality_violations(spark: SparkSession, data_dir: str, seconds: int = 3600) -> DataFrame:
    """Hourly check of the captured requests against the constraints suggested by the train split.

    One row per (window, input, check) with the failing requests, the observed and expected
    values, whether the check failed, and how many inputs failed any check in that window.
    """
    s = _study(spark, data_dir)
    out = mon.constraint_violations(s.tables["inference_log"], suggested_constraints_stage(s),
                                    request_field_names(s.tables["request_fields"]), seconds)
    path = s.output_path("data_quality_violations")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def feature_drift(spark: SparkSession, data_dir: str, threshold: float = 0.1) -> DataFrame:
    """Hourly gap between each model input's distribution in captured requests and in the train split.

    One row per hour with a well-formed request and input: requests, drift (0 for equal distributions,
    at most 1) and whether it exceeds ``threshold``. The report is written with the study's outputs.
    """
    s = _study(spark, data_dir)
    trained = feature_matrix_stage(s).where(F.col("split") == TRAIN)
    out = drift.feature_drift(trained, vocabulary(s).feature_names, s.tables["inference_log"],
                              request_field_names(s.tables["request_fields"]), 3600, threshold)
    path = s.output_path(f"feature_drift_{threshold:g}")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
