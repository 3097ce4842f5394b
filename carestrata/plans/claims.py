"""Jobs from raw claims tables to the member feature table and the labelled training table.

Every job takes ``(spark, data_dir)`` -- a folder holding one table per name -- and returns one
result DataFrame.  Upstream stages are taken from the study's stage store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestrata.config import FLAG_COLUMNS, TRAINING_COLUMNS, DateWindow
from carestrata.functions import in_window, parse_date_text
from carestrata.operators import features as fx
from carestrata.operators import training as tr
from carestrata.operators.cohort import cohort_counts
from carestrata.operators.ranking import value_terciles
from carestrata.operators.timeline import classified_events, dated_events, tables_of_window
from carestrata.operators.validation import feature_table_checks, training_table_checks
from carestrata.plans.study import Study
from carestrata.sources.claims import DATE_COLUMNS


def _study(spark: SparkSession, data_dir: str | Study) -> Study:
    return data_dir if isinstance(data_dir, Study) else Study(spark, data_dir)


# ----------------------------------------------------------------------------------------------
# Stages shared by many jobs

def member_features_stage(s: Study) -> DataFrame:
    return s.stage("member_features", lambda: fx.member_features(s.tables, s.windows.reference_year))


def cohort_stage(s: Study) -> DataFrame:
    return s.stage("cohort", lambda: tr.cohort(s.tables, s.windows)[1])


def events_stage(s: Study) -> DataFrame:
    """Every distinct claims event, stored by reason, type and year: usable ones have no reason."""
    parts = ["reason", "event_type", "event_year"]
    return s.stage("timeline", lambda: classified_events(s.tables).hint("rebalance", *parts), partition_by=parts, any_settings=True)


def events_of_window(s: Study, window: DateWindow) -> dict[str, DataFrame]:
    """The event tables of the window's years, from events that are stored once by type and year."""
    stored = s.stage("dated_events", lambda: dated_events(s.tables), partition_by=["event_type", "event_year"], any_settings=True)
    return tables_of_window(stored, window)


def outcome_scores_stage(s: Study) -> DataFrame:
    """Outcome-window utilisation and score of every cohort member (stored once, read five times)."""
    def build():
        events = events_of_window(s, s.windows.outcome)
        return fx.outcome_scores(cohort_stage(s), events["visit_occurrence"], events["drug_era"], s.windows.outcome)
    return s.stage("outcome_scores", build)


def history_features_of_cohort(s: Study) -> DataFrame:
    """The cohort's features, from the events of the history window's years alone."""
    plain = {n: s.tables[n] for n in ("person", "locations", "observation_period")}
    return tr.history_features(plain | events_of_window(s, s.windows.history), cohort_stage(s), s.windows)


def labels_stage(s: Study) -> DataFrame:
    """person_id, score, risk_class, split of the cohort."""
    return s.stage("labels", lambda: tr.labelled_cohort(s.tables, s.windows, s.split,
                                                        scores=outcome_scores_stage(s)))


def training_stage(s: Study) -> DataFrame:
    """The training table, stored partitioned by split and read back in column order."""
    def build():
        return history_features_of_cohort(s).join(
            labels_stage(s).select("person_id", "risk_class", "split"), "person_id", "inner"
        ).withColumn("label_rule_version", F.lit(tr.LABEL_RULE_VERSION)).select(*TRAINING_COLUMNS)
    return s.stage("training_table", build, partition_by=["split"]).select(*TRAINING_COLUMNS)


# ----------------------------------------------------------------------------------------------
# Date text and codes

def date_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date column: rows, null text, parsed, unparseable, and parsed dates in each window."""
    s = _study(spark, data_dir)
    w = s.windows
    out = None
    for table, cols in DATE_COLUMNS.items():
        df = s.tables[table]
        aggs = []
        for c in cols:
            d = parse_date_text(c)
            aggs += [
                F.count_if(F.col(c).isNull()).alias(f"{c}__null_text"),
                F.count_if(d.isNotNull()).alias(f"{c}__parsed"),
                F.count_if(F.col(c).isNotNull() & d.isNull()).alias(f"{c}__unparseable"),
                F.count_if(in_window(d, w.span)).alias(f"{c}__in_span"),
                F.count_if(in_window(d, w.history)).alias(f"{c}__history"),
                F.count_if(in_window(d, w.outcome)).alias(f"{c}__outcome"),
            ]
        one = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
        for c in cols:
            part = one.select(
                F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), "rows",
                *[F.col(f"{c}__{m}").alias(m) for m in
                  ("null_text", "parsed", "unparseable", "in_span", "history", "outcome")])
            out = part if out is None else out.unionByName(part)
    return out


def condition_code_families(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _study(spark, data_dir)
    return fx.code_families(s.tables["condition_occurrence"])


# ----------------------------------------------------------------------------------------------
# Per-member features

def demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _study(spark, data_dir)
    return fx.demographics(s.tables["person"], s.tables["locations"], s.windows.reference_year)


def _spine(s: Study) -> DataFrame:
    return fx.members(s.tables["person"])


def visit_features(spark: SparkSession, data_dir: str, window: DateWindow | None = None) -> DataFrame:
    s = _study(spark, data_dir)
    return fx.visit_features(_spine(s), s.tables["visit_occurrence"], window)


def observation_months(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _study(spark, data_dir)
    return fx.observation_months(_spine(s), s.tables["observation_period"])


def history_months(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _study(spark, data_dir)
    return fx.history_months(_spine(s), s.tables["observation_period"], s.windows.history)


def condition_features(spark: SparkSession, data_dir: str, window: DateWindow | None = None) -> DataFrame:
    s = _study(spark, data_dir)
    return fx.condition_features(_spine(s), s.tables["condition_occurrence"], window)


def pharmacy_features(spark: SparkSession, data_dir: str, window: DateWindow | None = None) -> DataFrame:
    s = _study(spark, data_dir)
    return fx.pharmacy_features(_spine(s), s.tables["drug_exposure"], s.tables["drug_era"], window)


def procedure_features(spark: SparkSession, data_dir: str, window: DateWindow | None = None) -> DataFrame:
    s = _study(spark, data_dir)
    return fx.procedure_features(_spine(s), s.tables["procedure_occurrence"], window)


def member_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-time member feature table, written to the stage store with its integrity report."""
    s = _study(spark, data_dir)
    mf = member_features_stage(s)
    report = s.output_path("member_features_checks")
    feature_table_checks(mf, s.tables["person"]).write.mode("overwrite").parquet(report)
    return mf


def members_with_any_condition(spark: SparkSession, data_dir: str, families=FLAG_COLUMNS) -> DataFrame:
    s = _study(spark, data_dir)
    flags = fx.condition_flags(s.tables["condition_occurrence"])
    n = fx.flag_count(families)
    return (flags.join(_spine(s), "person_id", "left_semi")
            .select("person_id", n.alias("n_families")).where(F.col("n_families") > 0))


def feature_table_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _study(spark, data_dir)
    return feature_table_checks(member_features_stage(s), s.tables["person"])


def visit_terciles(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _study(spark, data_dir)
    mf = member_features_stage(s).select("person_id", "total_visits")
    return value_terciles(mf, "total_visits").select("person_id", "total_visits", "tercile", "e1", "e2")


# ----------------------------------------------------------------------------------------------
# Cohort, outcome, labels and split

def eligible_members(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _study(spark, data_dir)
    return tr.cohort(s.tables, s.windows)[0]


def censored_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort; the step counts (members, eligible, after censoring) are written beside it."""
    s = _study(spark, data_dir)
    eligible, cohort = tr.cohort(s.tables, s.windows)
    stored = cohort_stage(s)
    cohort_counts(spark, s.tables["person"], eligible, stored).write.mode("overwrite").parquet(
        s.output_path("cohort_counts"))
    return stored


def outcome_scores(spark: SparkSession, data_dir: str, eras_require_visit: bool = False) -> DataFrame:
    s = _study(spark, data_dir)
    scores = (outcome_scores_stage(s) if not eras_require_visit else
              fx.outcome_scores(cohort_stage(s), s.tables["visit_occurrence"], s.tables["drug_era"],
                                s.windows.outcome, eras_require_visit))
    return scores.select("person_id", "total_visits", "inpatient_visits", "drug_eras", "score")


def risk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _study(spark, data_dir)
    return labels_stage(s).select("person_id", "score", "risk_class")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _study(spark, data_dir)
    return labels_stage(s).select("person_id", "risk_class", "split")


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table (stored partitioned by split), its checks and the cohort counts."""
    s = _study(spark, data_dir)
    table = training_stage(s)
    training_table_checks(table).write.mode("overwrite").parquet(s.output_path("training_table_checks"))
    eligible, _ = tr.cohort(s.tables, s.windows)
    cohort_counts(spark, s.tables["person"], eligible, cohort_stage(s)).write.mode("overwrite").parquet(
        s.output_path("cohort_counts"))
    return table


def training_table_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _study(spark, data_dir)
    return training_table_checks(training_stage(s))
