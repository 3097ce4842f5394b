"""Traffic monitors against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from carestrata.plans import monitors as M
from carestrata.plans import monitors_sql as Q
from carestrata.plans import streams as S
from tests.conftest import assert_same_rows, duck_views

CASES = [
    ("ground_truth_join", M.ground_truth_join, Q.LABELLED_TRAFFIC_SQL),
    ("confusion_matrix", M.confusion_matrix, Q.CONFUSION_MATRIX_SQL),
    ("per_class_metrics", M.per_class_metrics, Q.PER_CLASS_METRICS_SQL),
    ("summary_metrics", M.summary_metrics, Q.SUMMARY_METRICS_SQL),
    ("log_loss", M.log_loss, Q.LOG_LOSS_SQL),
    ("label_agreement", M.label_agreement, Q.LABEL_AGREEMENT_SQL),
    ("traffic_windows", M.traffic_windows, Q.TRAFFIC_WINDOWS_SQL),
    ("threshold_alarms", M.threshold_alarms, Q.THRESHOLD_ALARMS_SQL),
    ("traffic_windows_stream", S.traffic_windows_stream, Q.TRAFFIC_WINDOWS_SQL),
    ("threshold_alarms_stream", S.threshold_alarms_stream, Q.THRESHOLD_ALARMS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_monitor_matches_reference_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    con = duck_views(data_dir)
    assert_same_rows(job(spark, data_dir), con, sql)
