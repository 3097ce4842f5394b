"""Model jobs over the claims tables: encoding, baselines, the champion and what it scores.

Expected values come from the training table, which has reference SQL of its own. The leaderboard
is made up for the test, so that one quick run is champion and no sweep is fitted.
"""

from __future__ import annotations

import json
import statistics
import threading
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from carestrata.config import CATEGORICAL_FEATURES, CLASSES, NUMERIC_FEATURES
from carestrata.plans import modeling as M
from carestrata.plans.claims import training_table
from carestrata.session import WORKSPACE_CONF

BOARD = [("forest", 0.9, 0.69, 0.9), ("logreg-c1", 0.8, 0.7, 0.75), ("z-same", 0.8, 0.9, 0.9), ("weak", 0.5, 1.0, 0.99)]


@pytest.fixture(scope="module")
def data_dir(spark, sf001, tmp_path_factory):
    before = spark.conf.get(WORKSPACE_CONF, None)
    spark.conf.set(WORKSPACE_CONF, str(tmp_path_factory.mktemp("workspace")))
    yield sf001
    if before is None:
        spark.conf.unset(WORKSPACE_CONF)
    else:
        spark.conf.set(WORKSPACE_CONF, before)


@pytest.fixture(scope="module")
def members(spark, data_dir):
    return {r.person_id: r for r in training_table(spark, data_dir).collect()}


@pytest.fixture
def board(spark, monkeypatch):
    rows = [(run, run, f1, recall, test, 0.5, 0.5) for run, f1, recall, test in BOARD]
    df = spark.createDataFrame(rows, "run string, model string, val_macro_f1 double, val_high_recall double, "
                                     "test_macro_f1 double, test_high_recall double, test_roc_auc double")
    monkeypatch.setattr(M, "leaderboard_stage", lambda s: df)


def encoded(r, categories) -> list[float]:
    return [float(r[c] or 0) for c in NUMERIC_FEATURES] + [
        float(r[c] == v) for c in CATEGORICAL_FEATURES for v in categories[c]]


@pytest.fixture(scope="module")
def categories(members):
    train = [r for r in members.values() if r.split == "train"]
    return {c: sorted({r[c] for r in train if r[c] is not None}) for c in CATEGORICAL_FEATURES}


def test_feature_matrix(spark, data_dir, members, categories):
    got = {r.person_id: (r.split, r.features) for r in M.feature_matrix(spark, data_dir).collect()}
    assert got == {k: (r.split, encoded(r, categories)) for k, r in members.items()}


def test_baselines(spark, data_dir, members):
    test = {k: r for k, r in members.items() if r.split == "test"}
    train = [r.risk_class for r in members.values() if r.split == "train"]
    majority = max(CLASSES, key=train.count)
    got = {r.person_id: r for r in M.baseline_predictions(spark, data_dir).collect()}
    assert got.keys() == test.keys()
    assert all(r.y_true == test[k].risk_class and r.y_pred_b1_majority == majority for k, r in got.items())
    # The visit rule never puts a member with more visits into a lower class.
    ranked = sorted(got, key=lambda k: test[k].total_visits)
    classes = [CLASSES.index(got[k].y_pred_b2_visits_rule) for k in ranked]
    assert classes == sorted(classes) and set(classes) == {0, 1, 2}
    metrics = {r.baseline: r for r in M.baseline_benchmark(spark, data_dir).collect()}
    hits = sum(r.y_true == r.y_pred_b2_visits_rule for r in got.values())
    assert metrics["visits_rule"].accuracy == pytest.approx(hits / len(test))
    assert metrics["majority"].roc_auc_ovr == 0.5 and metrics["majority"].n == len(test)


def test_baseline_statistics(spark, data_dir, members):
    ages = [r.age or 0 for r in members.values() if r.split == "train"]  # a missing age is encoded as 0
    rows = M.baseline_statistics(spark, data_dir).collect()
    assert [r.feature for r in rows][:len(NUMERIC_FEATURES)] == list(NUMERIC_FEATURES)
    age = rows[0]
    assert (age["count"], age["min"], age["max"]) == (len(ages), min(ages), max(ages))
    assert (age["mean"], age["std"]) == pytest.approx((statistics.mean(ages), statistics.stdev(ages)))
    assert age.p50 == sorted(ages)[(len(ages) + 1) // 2 - 1]


def test_samples_take_the_smallest_keys(spark, data_dir, members, categories):
    got = M.class_exemplars(spark, data_dir).collect()
    for c in CLASSES:
        want = sorted(k for k, r in members.items() if r.risk_class == c)[:4]
        assert sorted(r.person_id for r in got if r.risk_class == c) == want
    assert all(r.features == encoded(members[r.person_id], categories) and r.age == members[r.person_id].age for r in got)
    production = sorted(k for k, r in members.items() if r.split == "production")
    sample = {r.person_id: r.risk_class for r in M.replay_sample(spark, data_dir, 20).collect()}
    assert sample == {k: members[k].risk_class for k in production[:20]}
    labels = {r.eventId: tuple(r.groundTruthData) for r in M.ground_truth_export(spark, data_dir).collect()}
    assert labels == {str(k): (members[k].risk_class, "CSV") for k in production[:1500]}


def test_scoring_matrix_is_written_as_plain_lines(spark, data_dir, members):
    rows = {r.person_id: r.features for r in M.export_scoring_matrix(spark, data_dir).collect()}
    lines = [r.value.split(",") for r in spark.read.text(M._study(spark, data_dir).output_path("scoring_matrix_production_key")).collect()]
    assert {int(p[0]): [float(x) for x in p[1:]] for p in lines} == rows
    assert rows.keys() == {k for k, r in members.items() if r.split == "production"}


def test_champion_needs_the_recall_floor_and_must_beat_the_baseline(spark, data_dir, board, monkeypatch):
    base = lambda f1: monkeypatch.setattr(M, "baseline_benchmark", lambda *_: spark.createDataFrame(
        [("visits_rule", f1), ("majority", 0.99)], "baseline string, macro_f1 double"))
    base(0.7)
    assert [tuple(r) for r in M.select_champion(spark, data_dir).collect()] == [("logreg-c1", 0.8, 0.7, 0.75, 0.7)]
    base(0.75)
    with pytest.raises(M.NoChampion, match="does not beat"):
        M.select_champion(spark, data_dir)
    with pytest.raises(M.NoChampion, match="no run reaches"):
        M.champion(M._study(spark, data_dir), recall_floor=1.1)


def test_scores_worklist_and_reports_of_the_champion(spark, data_dir, members, board):
    M.train_logistic(spark, data_dir)
    scores = {r.person_id: r for r in M.batch_score_production(spark, data_dir).collect()}
    assert scores.keys() == {k for k, r in members.items() if r.split == "production"}
    assert all(r.passed for r in M.score_checks_job(spark, data_dir).collect())
    for r in scores.values():
        p = [r.proba_low, r.proba_medium, r.proba_high]
        assert sum(p) == pytest.approx(1) and r.predicted_risk == CLASSES[p.index(max(p))]

    ranked = sorted(scores.values(), key=lambda r: (-r.proba_high, r.person_id))
    worklist = M.risk_worklist(spark, data_dir, 25).orderBy("priority_rank").collect()
    assert [(r.priority_rank, r.person_id) for r in worklist] == [(i, r.person_id) for i, r in enumerate(ranked[:25])]

    shares = {r.predicted_risk: (r.members, r.share) for r in M.score_distribution(spark, data_dir).collect()}
    for c in CLASSES:
        n = sum(r.predicted_risk == c for r in scores.values())
        assert shares[c] == (n, pytest.approx(n / len(scores)))

    top = M.feature_importance(spark, data_dir, top=500).orderBy("rank").collect()
    assert sum(r.importance for r in top) == pytest.approx(1)
    assert [r.importance for r in top] == sorted((r.importance for r in top), reverse=True)

    predicted = M.train_logistic(spark, data_dir).where(F.col("split") == "test").collect()
    report = {(r.metric, r["class"], r.predicted): r.value for r in M.evaluation_report(spark, data_dir).where("split = 'test'").collect()}
    assert report["accuracy", None, None] == pytest.approx(sum(r.y_true == r.y_pred for r in predicted) / len(predicted))
    for t in CLASSES:
        assert report["support", t, None] == sum(r.y_true == t for r in predicted)
        for p in CLASSES:
            assert report["count", t, p] == sum((r.y_true, r.y_pred) == (t, p) for r in predicted)
    written = spark.read.text(M._study(spark, data_dir).output_path("evaluation_report")).collect()
    assert len(written) == 2 * len(report) and all("metric" in json.loads(r.value) for r in written)


def test_a_model_is_loaded_only_after_the_run_that_fits_it(spark, data_dir, monkeypatch):
    loaded = []
    monkeypatch.setattr(M.ml.TierModel, "load", staticmethod(lambda _, path: loaded.append(path)))
    study, spec = M._study(spark, data_dir), M.ml.RunSpec("logreg-quick", "logreg", max_iter=3)
    assert M.fitted(study, spec).spec == spec and not loaded
    M.fitted(study, spec)
    assert loaded == [M.model_path(study, spec.run)]


def test_runs_fit_side_by_side_and_keep_their_order(spark, monkeypatch):
    together = threading.Barrier(3)

    def waits_for_the_others(s, run):
        together.wait(timeout=20)
        return run

    monkeypatch.setattr(M, "feature_matrix_stage", lambda s: None)
    monkeypatch.setattr(M, "predictions", waits_for_the_others)
    assert M.all_predictions(SimpleNamespace(spark=spark), ("a", "b", "c")) == ["a", "b", "c"]
