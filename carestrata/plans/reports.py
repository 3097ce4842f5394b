"""Profiling reports and SQL sanity queries over the raw tables and the built tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestrata.config import COUNT_COLUMNS, MEMBER_FEATURE_COLUMNS
from carestrata.operators import profiling as pf
from carestrata.operators.features import demographics as demographics_of
from carestrata.operators.validation import dataset_checks, gate
from carestrata.plans.claims import _study, member_features_stage, training_stage
from carestrata.plans.study import Study
from carestrata.sources.claims import ALL_TABLES

TEXT_COLUMNS = ("person_id", "age_band", "gender", "state")
NUMERIC_MEMBER_COLUMNS = [c for c in MEMBER_FEATURE_COLUMNS if c not in TEXT_COLUMNS]


def _all_tables(s: Study, names=ALL_TABLES) -> dict[str, DataFrame]:
    return {n: s.tables[n] for n in names}


def validate_dataset(spark: SparkSession, data_dir: str, bounds: dict[str, tuple[int, int]] | None = None,
                     fail_on_error: bool = False) -> DataFrame:
    """Write the check report of the raw tables, then (with ``fail_on_error``) gate on it."""
    s = _study(spark, data_dir)
    path = s.output_path("validation_report")
    dataset_checks(_all_tables(s), bounds).write.mode("overwrite").parquet(path)
    report = spark.read.parquet(path)
    if fail_on_error:
        gate(report)
    return report


def table_inventory(spark: SparkSession, data_dir: str, bounds: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    s = _study(spark, data_dir)
    return pf.table_inventory(_all_tables(s), s.tables["person"], bounds)


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _study(spark, data_dir)
    return pf.describe_columns(member_features_stage(s), NUMERIC_MEMBER_COLUMNS)


def frequency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _study(spark, data_dir)
    demo = demographics_of(s.tables["person"], s.tables["locations"], s.windows.reference_year)
    births = s.tables["person"].select("person_id", "year_of_birth").dropDuplicates(["person_id"])
    return pf.frequency_table(demo.join(births, "person_id", "left"),
                              ["gender", "race", "age_band", "state", "year_of_birth"])


def feature_histograms(spark: SparkSession, data_dir: str, bins: int = 20, closed: str = "right") -> DataFrame:
    s = _study(spark, data_dir)
    return pf.histograms(member_features_stage(s), list(COUNT_COLUMNS), bins, closed)


def density_curve(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    s = _study(spark, data_dir)
    demo = demographics_of(s.tables["person"], s.tables["locations"], s.windows.reference_year)
    deaths = pf.earliest_death(s.tables["person"], s.tables["death"])
    values = demo.select(F.lit("age").alias("variable"), F.col("age").cast("double").alias("value")).unionByName(
        deaths.select(F.lit("age_at_death").alias("variable"),
                      (F.year("death_date") - F.col("year_of_birth")).cast("double").alias("value")))
    return pf.density_curves(values, points)


def coverage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _study(spark, data_dir)
    return pf.coverage_profile(s.tables["person"], s.tables["observation_period"])


def event_density(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _study(spark, data_dir)
    return pf.event_density(s.tables, s.tables["person"])


def visit_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.visit_type_mix(_study(spark, data_dir).tables["visit_occurrence"])


def length_of_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.length_of_stay(_study(spark, data_dir).tables["visit_occurrence"])


def care_site_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.care_site_concentration(_study(spark, data_dir).tables["visit_occurrence"])


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _study(spark, data_dir)
    demo = demographics_of(s.tables["person"], s.tables["locations"], s.windows.reference_year)
    return pf.top_values([
        ("state", demo.select("state"), 15),
        ("care_site", s.tables["visit_occurrence"].select("care_site_id"), 15),
        ("condition_code", s.tables["condition_occurrence"].select("condition_source_value"), 12),
    ])


def chronic_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.chronic_prevalence(member_features_stage(_study(spark, data_dir)))


def comorbidity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.comorbidity_counts(member_features_stage(_study(spark, data_dir)))


def mortality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _study(spark, data_dir)
    return pf.mortality_profile(s.tables["person"], s.tables["death"])


def missingness_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.missingness_by_table(_all_tables(_study(spark, data_dir)))


def missingness_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.missingness_by_column(_all_tables(_study(spark, data_dir)))


def headline_metrics(spark: SparkSession, data_dir: str | Study) -> DataFrame:
    s = _study(spark, data_dir)
    return pf.headline_metrics(s.tables, member_features_stage(s))


def compare_datasets(spark: SparkSession, data_dir_a: str | Study, data_dir_b: str | Study) -> DataFrame:
    """Eleven headline metrics of two data sets of the claims tables, side by side."""
    return pf.compare_datasets(headline_metrics(spark, data_dir_a), headline_metrics(spark, data_dir_b))


def zero_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.zero_share(member_features_stage(_study(spark, data_dir)))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.correlation_matrix(member_features_stage(_study(spark, data_dir)), NUMERIC_MEMBER_COLUMNS)


def top_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.top_correlations(correlation_matrix(spark, data_dir))


def prevalence_by_tercile(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.prevalence_by_tercile(member_features_stage(_study(spark, data_dir)))


def utilization_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.utilization_by_band(member_features_stage(_study(spark, data_dir)))


def tier_separability(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.tier_separability(member_features_stage(_study(spark, data_dir)))


def class_zprofile(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.class_zprofile(training_stage(_study(spark, data_dir)))


def member_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.member_zscores(training_stage(_study(spark, data_dir)))


# ----------------------------------------------------------------------------------------------
# SQL sanity queries over the training table, registered as a view

SQL_MEMBER_COUNT = "SELECT COUNT(*) AS rows, COUNT(DISTINCT person_id) AS members FROM training_table"
SQL_CLASS_COUNTS = ("SELECT split, risk_class, COUNT(*) AS members FROM training_table "
                    "GROUP BY split, risk_class ORDER BY split, risk_class")
SQL_BAND_BY_CLASS = ("SELECT age_band, risk_class, COUNT(*) AS members FROM training_table "
                     "GROUP BY age_band, risk_class ORDER BY age_band, risk_class")
SQL_CHRONIC_BY_CLASS = """
SELECT c.risk_class, COUNT(t.person_id) AS members, AVG(t.chf) AS chf_rate, AVG(t.diabetes) AS diabetes_rate,
       AVG(t.total_visits) AS mean_visits
FROM (VALUES ('Low', 0), ('Medium', 1), ('High', 2)) AS c(risk_class, ord)
LEFT JOIN training_table t ON t.risk_class = c.risk_class
GROUP BY c.risk_class, c.ord
ORDER BY c.ord
"""


def _sql(spark: SparkSession, data_dir: str, text: str) -> DataFrame:
    s = _study(spark, data_dir)
    training_stage(s).createOrReplaceTempView("training_table")
    return spark.sql(text)


def sql_member_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sql(spark, data_dir, SQL_MEMBER_COUNT)


def sql_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sql(spark, data_dir, SQL_CLASS_COUNTS)


def sql_band_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sql(spark, data_dir, SQL_BAND_BY_CLASS)


def sql_chronic_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heart-failure rate, diabetes rate and mean history visits per future-risk class."""
    return _sql(spark, data_dir, SQL_CHRONIC_BY_CLASS)


def register_sql_tables(spark: SparkSession, data_dir: str, database: str = "carestrata_study") -> DataFrame:
    """Register the stored training table as an external table in its own database.

    The table points at the stage folder of the training table alone, so no other table's
    files are counted; ``IF NOT EXISTS`` makes a second run change nothing.
    """
    s = _study(spark, data_dir)
    training_stage(s)
    location = s.path("training_table")
    database = f"{database}_{s.key()}"
    db_location = s.output_path("catalog", f"{database}.db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{db_location}'")
    name = "training_table"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} USING parquet LOCATION '{location}'")
    spark.sql(f"ALTER TABLE {database}.{name} RECOVER PARTITIONS")
    return spark.sql(f"SELECT '{name}' AS table_name, COUNT(*) AS rows, COUNT(DISTINCT person_id) AS members "
                     f"FROM {database}.{name}")
