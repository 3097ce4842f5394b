"""The labelled training table: cohort, history-year features, outcome label, split, rule version.

Features come only from the history window and labels only from the outcome window, so changing
outcome-window events can never change a feature column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.config import LABEL_RULE_VERSION, SPLITS, TRAINING_COLUMNS, WINDOWS, SplitSpec, StudyWindows
from carestrata.operators import features as fx
from carestrata.operators.cohort import censored_cohort, eligible_members
from carestrata.operators.ranking import tie_aware_terciles
from carestrata.operators.splits import stratified_split


def cohort(t: dict[str, DataFrame], windows: StudyWindows = WINDOWS) -> tuple[DataFrame, DataFrame]:
    """(eligible members, censored cohort)."""
    eligible = eligible_members(t["person"], t["observation_period"], windows)
    return eligible, censored_cohort(eligible, t["death"], windows)


def risk_labels(scores: DataFrame) -> DataFrame:
    """person_id, score, risk_class by tie-aware rank terciles of the outcome score."""
    return tie_aware_terciles(scores.select("person_id", "score"), "score")


def labelled_cohort(t: dict[str, DataFrame], windows: StudyWindows = WINDOWS, spec: SplitSpec = SPLITS,
                    eras_require_visit: bool = False, cohort_df: DataFrame | None = None,
                    scores: DataFrame | None = None) -> DataFrame:
    """person_id, score, risk_class, split for every cohort member.

    The labels read the scores twice (tercile thresholds, then the classes) and the split reads
    them three more times, so callers pass ``scores`` already stored when the tables are large.
    """
    if scores is None:
        if cohort_df is None:
            _, cohort_df = cohort(t, windows)
        scores = fx.outcome_scores(cohort_df, t["visit_occurrence"], t["drug_era"], windows.outcome,
                                   eras_require_visit)
    return stratified_split(risk_labels(scores), spec=spec)


def history_features(t: dict[str, DataFrame], cohort_df: DataFrame, windows: StudyWindows = WINDOWS) -> DataFrame:
    """History-window features of the cohort in training-table order (without label columns)."""
    h = windows.history
    spine = fx.demographics(t["person"], t["locations"], windows.reference_year).join(
        cohort_df.select("person_id"), "person_id", "left_semi")
    parts = [
        fx.visit_counts(t["visit_occurrence"], h).drop("er_visits"),
        fx.history_months(cohort_df, t["observation_period"], h).withColumnRenamed("history_months",
                                                                                  "observation_months"),
        fx.condition_flags(t["condition_occurrence"], h),
        fx.exposure_counts(t["drug_exposure"], h),
        fx.era_counts(t["drug_era"], h),
        fx.procedure_counts(t["procedure_occurrence"], h),
    ]
    counts = [c for c in TRAINING_COLUMNS[6:-3]]
    out = spine.drop("ethnicity")
    for p in parts:
        out = out.join(p, "person_id", "left")
    return out.fillna(0, subset=counts).select(
        *[F.col(c) for c in TRAINING_COLUMNS[:6]], *[F.col(c).cast("long") for c in counts])


def training_table(t: dict[str, DataFrame], windows: StudyWindows = WINDOWS, spec: SplitSpec = SPLITS,
                   eras_require_visit: bool = False, labels: DataFrame | None = None) -> DataFrame:
    """The 25-column training table, one row per cohort member."""
    _, cohort_df = cohort(t, windows)
    if labels is None:
        labels = labelled_cohort(t, windows, spec, eras_require_visit, cohort_df)
    feats = history_features(t, cohort_df, windows)
    return (feats.join(labels.select("person_id", "risk_class", "split"), "person_id", "inner")
            .withColumn("label_rule_version", F.lit(LABEL_RULE_VERSION))
            .select(*TRAINING_COLUMNS))
