"""Classification metrics against brute-force versions on small hand-built prediction tables."""

from __future__ import annotations

import math
import random

import pytest

from carestrata.config import CLASSES
from carestrata.operators import monitoring as mon

SCHEMA = "grp string, true_class string, predicted_risk string, proba_low double, proba_medium double, proba_high double"


def _rows(seed: int, n: int, groups=("a", "b")) -> list[tuple]:
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        t = rnd.choice(CLASSES)
        # Coarse probabilities so that many scores tie.
        raw = [rnd.choice([0.1, 0.2, 0.3, 0.5]) for _ in CLASSES]
        s = sum(raw)
        p = [x / s for x in raw]
        pred = CLASSES[p.index(max(p))]
        rows.append((groups[i % len(groups)], t, pred, *p))
    # Odd rows: a group where High never occurs, and a perfectly predicted one.
    rows += [("c", "Low", "Low", 0.6, 0.3, 0.1), ("c", "Medium", "Low", 0.5, 0.4, 0.1),
             ("c", "Low", "Medium", 0.3, 0.6, 0.1)]
    rows += [("d", c, c, *[0.8 if k == c else 0.1 for k in CLASSES]) for c in CLASSES for _ in range(2)]
    return rows


def _brute_prf(rows, c):
    tp = sum(1 for r in rows if r[1] == c and r[2] == c)
    pred = sum(1 for r in rows if r[2] == c)
    sup = sum(1 for r in rows if r[1] == c)
    p = tp / pred if pred else 0.0
    r = tp / sup if sup else 0.0
    f = 2 * p * r / (p + r) if p + r else 0.0
    return p, r, f, sup


def _brute_auc(rows, c):
    k = CLASSES.index(c)
    pos = [r[3 + k] for r in rows if r[1] == c]
    neg = [r[3 + k] for r in rows if r[1] != c]
    if not pos or not neg:
        return None
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


@pytest.fixture(scope="module")
def preds(spark):
    rows = _rows(7, 240)
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_confusion_and_per_class(preds):
    rows, df = preds
    cells = mon.confusion_cells(df, ["grp"])
    conf = {(r.grp, r.true_class, r.predicted_class): r["count"] for r in mon.confusion_long(cells, ["grp"]).collect()}
    per = {(r.grp, r["class"]): r for r in mon.per_class_long(cells, ["grp"]).collect()}
    for g in {r[0] for r in rows}:
        sub = [r for r in rows if r[0] == g]
        for t in CLASSES:
            for p in CLASSES:
                assert conf[(g, t, p)] == sum(1 for r in sub if r[1] == t and r[2] == p)
            bp, br, bf, bs = _brute_prf(sub, t)
            got = per[(g, t)]
            assert got.precision == pytest.approx(bp)
            assert got.recall == pytest.approx(br)
            assert got.f1 == pytest.approx(bf)
            assert got.support == bs


def test_summary_metrics(preds):
    rows, df = preds
    got = {r.grp: r for r in mon.summary(mon.confusion_cells(df, ["grp"]), ["grp"]).collect()}
    for g in {r[0] for r in rows}:
        sub = [r for r in rows if r[0] == g]
        acc = sum(1 for r in sub if r[1] == r[2]) / len(sub)
        macro = sum(_brute_prf(sub, c)[2] for c in CLASSES) / 3
        assert got[g].n == len(sub)
        assert got[g].accuracy == pytest.approx(acc)
        assert got[g].macro_f1 == pytest.approx(macro)
        assert got[g].high_recall == pytest.approx(_brute_prf(sub, "High")[1])


def test_roc_auc_matches_pair_counting(preds):
    rows, df = preds
    got = {(r.grp, r["class"]): r.auc for r in mon.roc_auc_ovr(df, ["grp"]).collect()}
    for g in {r[0] for r in rows}:
        sub = [r for r in rows if r[0] == g]
        aucs = [_brute_auc(sub, c) for c in CLASSES]
        for c, a in zip(CLASSES, aucs):
            if a is None:
                assert got[(g, c)] is None
            else:
                assert got[(g, c)] == pytest.approx(a)
        macro = None if any(a is None for a in aucs) else sum(aucs) / 3
        assert (got[(g, "macro")] is None) if macro is None else got[(g, "macro")] == pytest.approx(macro)


def test_roc_auc_is_independent_of_partitioning(spark, preds):
    rows, _ = preds
    a = sorted(map(tuple, mon.roc_auc_ovr(spark.createDataFrame(rows, SCHEMA).coalesce(1), ["grp"]).collect()))
    b = sorted(map(tuple, mon.roc_auc_ovr(spark.createDataFrame(rows, SCHEMA).repartition(11), ["grp"]).collect()))
    assert [r[:2] for r in a] == [r[:2] for r in b]
    for x, y in zip(a, b):
        assert (x[2] is None and y[2] is None) or x[2] == pytest.approx(y[2])


def test_log_loss(preds):
    rows, df = preds
    got = {r.grp: r.log_loss for r in mon.log_loss(df, ["grp"]).collect()}
    for g in {r[0] for r in rows}:
        sub = [r for r in rows if r[0] == g]
        want = sum(-math.log(max(r[3 + CLASSES.index(r[1])], 1e-15)) for r in sub) / len(sub)
        assert got[g] == pytest.approx(want)


def test_fairness_slices_drop_small_groups(spark):
    rows = [("Male", "Low", "Low")] * 30 + [("Male", "Low", "High")] * 10 + [("Female", "High", "High")] * 5
    df = spark.createDataFrame(rows, "gender string, true_class string, predicted_risk string")
    got = [tuple(r) for r in mon.fairness_slices(df, ["gender"], min_n=30).collect()]
    assert got == [("gender", "Male", "Low", 0.75, 40)]


def test_latest_label_wins_and_bad_labels_are_ignored(spark):
    import datetime as dt
    t0 = dt.datetime(2024, 1, 1)
    rows = [("e1", t0, (" low ",)), ("e1", t0 + dt.timedelta(minutes=5), ("HIGH",)),
            ("e2", t0, ("unknown",)), ("e3", t0, (None,))]
    gt = spark.createDataFrame(rows, "event_id string, recorded_at timestamp, ground_truth struct<data:string>")
    got = {r.event_id: r.true_class for r in mon.latest_labels(gt).collect()}
    assert got == {"e1": "High"}
