"""Timeline, coverage, use and readmissions: reference SQL over whole tables, and cases worked out by hand."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from carestrata.plans import care, care_sql, claims
from tests.conftest import assert_same_rows, duck_views

CASES = [
    (care.member_timeline, care_sql.MEMBER_TIMELINE_SQL),
    (care.coverage_spans, care_sql.COVERAGE_SPANS_SQL),
    (care.utilization_per_thousand, care_sql.UTILIZATION_PER_THOUSAND_SQL),
    (care.readmissions, care_sql.READMISSIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), duck_views(data_dir), sql)


def test_every_event_is_used_or_set_aside(spark, odd_dir):
    used = {r[0]: r[1] for r in care.member_timeline(spark, odd_dir).groupBy("event_type").count().collect()}
    aside = care.quarantined_events(spark, odd_dir)
    assert {r.reason for r in aside.select("reason").distinct().collect()} <= {"no_date", "no_member"}
    counts = {r[0]: r[1] for r in aside.groupBy("event_type").count().collect()}
    for table, key in (("visit_occurrence", "visit_occurrence_id"), ("drug_era", "drug_era_id")):
        keys = spark.read.parquet(f"{odd_dir}/{table}.parquet").select(key).distinct().count()
        assert used[table] + counts.get(table, 0) == keys


def test_history_features_read_the_history_year_only(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", 5000)
    plan = claims.history_features_of_cohort(claims._study(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert len(re.findall(r"PartitionFilters: \[[^\]]*\(event_year#\d+ <= 2008\)", plan)) == 5
