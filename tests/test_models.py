"""Risk-tier models on a small hand-built table: valid probabilities, save/load, beat the majority."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from carestrata.config import CLASSES
from carestrata.operators import models as ml


@pytest.fixture(scope="module")
def frames(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(450):
        k = i % 3
        # The class shifts the first input; the second is noise; a few rows are mislabelled.
        x = [k * 2.0 + rnd.gauss(0, 0.6), rnd.gauss(0, 1.0), float(rnd.randint(0, 3))]
        label = CLASSES[k] if rnd.random() > 0.05 else CLASSES[(k + 1) % 3]
        rows.append((i, label, x))
    df = spark.createDataFrame(rows, "person_id long, risk_class string, features array<double>")
    frame = ml.as_training_frame(df)
    return frame.where(F.col("person_id") % 5 != 0).cache(), frame.where(F.col("person_id") % 5 == 0).cache()


SPECS = [
    ml.RunSpec("logreg-test", "logreg", max_iter=200),
    ml.RunSpec("rf-test", "rf", trees=20, depth=5, min_leaf=5),
    ml.RunSpec("boost-test", "boost", eta=0.3, depth=3, min_child_weight=1, rounds=8),
]


@pytest.mark.parametrize("spec", SPECS, ids=[s.run for s in SPECS])
def test_fit_save_load_and_quality(spark, frames, spec, tmp_path):
    train, held = frames
    model = ml.fit(spec, train)
    got = model.probabilities(held).select("person_id", "label", "y_pred", "proba_low", "proba_medium",
                                           "proba_high").orderBy("person_id").collect()
    for r in got:
        total = r.proba_low + r.proba_medium + r.proba_high
        assert abs(total - 1.0) <= 1e-6
        assert all(0.0 <= p <= 1.0 for p in (r.proba_low, r.proba_medium, r.proba_high))
        probs = [r.proba_low, r.proba_medium, r.proba_high]
        assert r.y_pred == CLASSES[probs.index(max(probs))]
    accuracy = sum(1 for r in got if CLASSES[int(r.label)] == r.y_pred) / len(got)
    majority = max(sum(1 for r in got if int(r.label) == k) for k in range(3)) / len(got)
    assert accuracy > majority + 0.2
    model.save(spark, str(tmp_path / spec.run))
    again = ml.TierModel.load(spark, str(tmp_path / spec.run)).probabilities(held).select(
        "person_id", "proba_low", "proba_medium", "proba_high").orderBy("person_id").collect()
    for a, b in zip(got, again):
        assert a.person_id == b.person_id
        assert a.proba_high == pytest.approx(b.proba_high, abs=1e-12)


@pytest.mark.parametrize("spec", SPECS[1:], ids=[s.run for s in SPECS[1:]])
def test_a_refit_does_not_depend_on_partitioning(spark, frames, spec):
    train, held = frames
    found = []
    for parts in (3, 11):
        model = ml.fit(spec, train.repartition(parts, "label", "features"))
        found.append([r.proba_high for r in model.probabilities(held).orderBy("person_id").collect()])
    assert found[0] == pytest.approx(found[1], abs=1e-9)


def test_boosting_stops_early_only_when_given_validation_rows(spark, frames):
    train, held = frames
    spec = ml.RunSpec("boost-long", "boost", eta=0.5, depth=3, min_child_weight=1, rounds=15)
    stopped = ml.fit(spec, train, held)
    assert min(m.getNumTrees for m in stopped.parts) < 15
    losses = ml.validation_loss_per_round(stopped, held).collect()
    assert len(losses) == sum(m.getNumTrees for m in stopped.parts)
    assert all(0 < r.log_loss < 1 for r in losses)


def test_argmax_takes_the_first_class_on_a_tie(spark):
    df = spark.createDataFrame([(0.4, 0.4, 0.2), (0.2, 0.4, 0.4), (1 / 3, 1 / 3, 1 / 3)],
                               "proba_low double, proba_medium double, proba_high double")
    assert [r.y_pred for r in ml.normalise(df).collect()] == ["Low", "Medium", "Low"]


def test_balanced_weights(spark):
    df = spark.createDataFrame([(0.0,)] * 6 + [(1.0,)] * 3 + [(2.0,)] * 1, "label double")
    w = ml.balanced_weights(df)
    assert w == pytest.approx({0.0: 10 / 18, 1.0: 10 / 9, 2.0: 10 / 3})


def test_forests_of_few_rows_use_several_tasks():
    forest, boost = ml.RunSpec("f", "rf"), ml.RunSpec("b", "boost")
    assert [ml.partitions(n, forest) for n in (0, 170, 17_000, 250_001)] == [1, 1, 8, 11]
    assert [ml.partitions(n, boost) for n in (0, 170, 17_000, 250_001)] == [1, 1, 1, 11]


def test_tasks_share_the_trees_of_a_forest(spark, tmp_path):
    rnd = random.Random(5)
    rows = [(i, CLASSES[i % 3], [i % 3 + rnd.gauss(0, 0.8), rnd.gauss(0, 1.0)]) for i in range(4_100)]
    train = ml.as_training_frame(spark.createDataFrame(rows, "person_id long, risk_class string, features array<double>"))
    model = ml.fit(ml.RunSpec("rf-shared", "rf", trees=7, depth=4), train)
    assert [m.getNumTrees for m in model.parts] == [3, 2, 2]
    assert len({t.toDebugString.split("\n", 1)[1] for m in model.parts for t in m.trees}) == 7  # no part repeats another
    model.save(spark, str(tmp_path / "rf"))
    held = train.where("person_id < 60").orderBy("person_id")
    votes = [[t.predictProbability(r.features).toArray() for m in model.parts for t in m.trees] for r in held.collect()]
    for r, trees in zip(ml.TierModel.load(spark, str(tmp_path / "rf")).probabilities(held).collect(), votes):
        assert [r.proba_low, r.proba_medium, r.proba_high] == pytest.approx(list(sum(trees) / 7))
    importances = sum(t.featureImportances.toArray() for m in model.parts for t in m.trees) / 7
    assert model.importances() == pytest.approx(list(importances))
