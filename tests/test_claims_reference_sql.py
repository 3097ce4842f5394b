"""Claims jobs against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from carestrata.plans import claims as C
from carestrata.plans import claims_sql as Q
from tests.conftest import assert_same_rows, duck_views

CASES = [
    ("date_parse_audit", C.date_parse_audit, Q.DATE_PARSE_AUDIT_SQL),
    ("condition_code_families", C.condition_code_families, Q.CONDITION_CODE_FAMILIES_SQL),
    ("demographics", C.demographics, Q.DEMOGRAPHICS_SQL),
    ("visit_features", C.visit_features, Q.VISIT_FEATURES_SQL),
    ("observation_months", C.observation_months, Q.OBSERVATION_MONTHS_SQL),
    ("history_months", C.history_months, Q.HISTORY_MONTHS_SQL),
    ("condition_features", C.condition_features, Q.CONDITION_FEATURES_SQL),
    ("pharmacy_features", C.pharmacy_features, Q.PHARMACY_FEATURES_SQL),
    ("procedure_features", C.procedure_features, Q.PROCEDURE_FEATURES_SQL),
    ("eligible_members", C.eligible_members, Q.ELIGIBLE_MEMBERS_SQL),
    ("censored_cohort", C.censored_cohort, Q.CENSORED_COHORT_SQL),
    ("outcome_scores", C.outcome_scores, Q.OUTCOME_SCORES_SQL),
    ("risk_labels", C.risk_labels, Q.RISK_LABELS_SQL),
    ("stratified_split", C.stratified_split, Q.STRATIFIED_SPLIT_SQL),
    ("member_features", C.member_features, Q.MEMBER_FEATURES_SQL),
    ("training_table", C.training_table, Q.TRAINING_TABLE_SQL),
    ("visit_terciles", C.visit_terciles, Q.VISIT_TERCILES_SQL),
    ("members_with_any_condition", C.members_with_any_condition, Q.MEMBERS_WITH_ANY_CONDITION_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    con = duck_views(data_dir)
    assert_same_rows(job(spark, data_dir), con, sql)
