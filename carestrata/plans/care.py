"""Jobs on care over time: the member timeline, coverage, use at equal observation time, readmissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestrata.operators import coverage
from carestrata.plans.claims import _study, events_stage

TIMELINE_COLUMNS = ["event_type", "event_id", "person_id", "event_date", "code"]


def member_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed table of all usable claims events; the others are stored with a reason."""
    return events_stage(_study(spark, data_dir)).where("reason IS NULL").select(*TIMELINE_COLUMNS)


def quarantined_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events without a readable date (no_date) or of people who are no members (no_member)."""
    return events_stage(_study(spark, data_dir)).where("reason IS NOT NULL").select(*TIMELINE_COLUMNS, "reason")


def coverage_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's continuous coverage and the uncovered days before it."""
    s = _study(spark, data_dir)
    return coverage.coverage_spans(s.tables["person"], s.tables["observation_period"])


def utilization_per_thousand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly visits, inpatient stays and drug exposures per 1,000 covered members."""
    s = _study(spark, data_dir)
    t = s.tables
    return coverage.utilization_per_thousand(t["person"], t["observation_period"], t["visit_occurrence"], t["drug_exposure"], s.windows.span)


def readmissions(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Readmission rate of every care site's inpatient stays."""
    return coverage.readmissions(_study(spark, data_dir).tables["visit_occurrence"], days)
