"""Study cohort: members observed across both windows, minus members who died too early."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestrata.config import WINDOWS, StudyWindows
from carestrata.functions import parse_date_text
from carestrata.operators.features import members


def eligible_members(person: DataFrame, periods: DataFrame, windows: StudyWindows = WINDOWS) -> DataFrame:
    """Members with one coverage period that starts by the end of history and ends in the outcome.

    Periods are never merged: two periods meeting at the new year do not qualify.  The test
    runs on the period table alone and the result is semi-joined to the member keys.
    """
    start = parse_date_text("observation_period_start_date")
    end = parse_date_text("observation_period_end_date")
    spanning = (periods.where((start <= F.lit(windows.history.end)) & (end >= F.lit(windows.outcome.start)))
                .select("person_id").distinct())
    return members(person).join(spanning, "person_id", "left_semi")


def censored_cohort(eligible: DataFrame, death: DataFrame, windows: StudyWindows = WINDOWS) -> DataFrame:
    """Eligible members without a death dated on or before the end of the outcome window.

    There is no lower bound: deaths before the history year censor too.  Null or invalid
    death dates never censor.
    """
    d = parse_date_text("death_date")
    early = death.where(d <= F.lit(windows.outcome.end)).select("person_id").distinct()
    return eligible.join(early, "person_id", "left_anti")


def cohort_counts(spark: SparkSession, person: DataFrame, eligible: DataFrame, cohort: DataFrame) -> DataFrame:
    """Members at each step: all members, eligible, after censoring (one aggregate per step)."""
    steps = [("members", members(person)), ("eligible", eligible), ("after_censoring", cohort)]
    out = None
    for i, (name, df) in enumerate(steps):
        row = df.agg(F.count(F.lit(1)).alias("members")).select(
            F.lit(i).alias("step_order"), F.lit(name).alias("step"), "members")
        out = row if out is None else out.unionByName(row)
    return out
