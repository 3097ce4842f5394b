"""Feature drift against cumulative shares worked out value by value. All requests are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from carestrata.operators.drift import feature_drift

T0 = dt.datetime(2024, 3, 1, 10, 0, 0)
SCHEMA = "event_id string, ts timestamp, request string"


def gap(a, b):
    return max(abs(sum(x <= v for x in a) / len(a) - sum(x <= v for x in b) / len(b)) for v in {*a, *b})


def test_drift_equals_the_gap_over_all_values(spark):
    rng = random.Random(1)
    trained = [[float(rng.randint(0, 9)), rng.choice([0.0, 1.0])] for _ in range(50)]
    sent = {h: [[rng.randint(h, 12), rng.choice([0, 0.5]), rng.choice([0, 1])] for _ in range(9)] for h in range(3)}
    rows = [(f"{h}-{i}", T0 + dt.timedelta(hours=h, minutes=i), ",".join(map(str, r))) for h, part in sent.items() for i, r in enumerate(part)]
    odd = [rows[0], ("short", T0, "1,2"), ("text", T0, "1,x,0"), ("none", T0, None), ("alone", T0 + dt.timedelta(hours=7), "")]
    got = feature_drift(spark.createDataFrame([(t,) for t in trained], "features array<double>"), ["visits", "flag"],
                        spark.createDataFrame(rows + odd, SCHEMA), ["visits", "flag", "state_XX"], threshold=0.3).collect()
    assert len(got) == 9
    for r in got:
        place = ["visits", "flag", "state_XX"].index(r.feature)
        values = [x[place] for x in sent[(r.window_start - T0).seconds // 3600]]
        expected = gap([t[place] for t in trained] if place < 2 else [0.0] * 50, values)
        assert (r.requests, r.drift, r.drifted) == (9, pytest.approx(expected), expected > 0.3)


def test_equal_distributions_do_not_drift(spark):
    base = spark.createDataFrame([([1.0],), ([2.0],)], "features array<double>")
    log = spark.createDataFrame([("a", T0, "2"), ("b", T0, "1"), ("c", T0, "1"), ("d", T0, "2")], SCHEMA)
    [row] = feature_drift(base, ["visits"], log, ["visits"]).collect()
    assert (row.drift, row.drifted) == (0.0, False)
