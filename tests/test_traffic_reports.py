"""Reports on scoring traffic over small hand-built logs; requests and labels are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from carestrata.operators import monitoring as mon

T0 = dt.datetime(2024, 1, 1, 10)


def test_traffic_summary_keeps_the_last_hours(spark):
    windows = spark.createDataFrame(
        [(T0, 100, 9.0), (T0 + dt.timedelta(minutes=5), 3, 10.0), (T0 + dt.timedelta(hours=3), 1, 40.0)],
        "window_start timestamp, requests long, mean_latency_us double")
    got = [tuple(r)[1:] for r in mon.traffic_summary(windows).collect()]
    # The first window is exactly three hours old; the mean is one of windows, not of requests.
    assert got == [("10:05", 3, 10.0, 4, 25.0), ("13:00", 1, 40.0, 4, 25.0)]
    assert mon.traffic_summary(windows.limit(0)).count() == 0


def test_bias_windows(spark):
    def request(male: int) -> str:
        return ",".join(["0"] * (mon.GENDER_MALE_FIELD - 1) + [str(male)] + ["0"] * (mon.REQUEST_FIELDS - mon.GENDER_MALE_FIELD))

    cases = [(1, "High", "High"), (1, "High", "Low"), (1, "Low", "Low"), (1, "Low", "Low"), (0, "High", "High"), (0, "Low", "High")]
    rows = [(T0, request(m), t, p) for m, t, p in cases] + [(T0, "1,2", "High", "High"), (T0, "x" + request(1), "High", "High")]
    df = spark.createDataFrame(rows, "ts timestamp, request string, true_class string, predicted_risk string")
    got = {r["class"]: tuple(r)[2:] for r in mon.bias_windows(df).collect()}
    # n_facet, n_rest, predicted shares, their difference and ratio, difference of recalls
    assert got["High"] == pytest.approx((4, 2, 0.25, 1.0, 0.75, 0.25, 0.5))
    assert got["Low"] == (4, 2, 0.75, 0.0, -0.75, None, -1.0)
    assert got["Medium"] == (4, 2, 0.0, 0.0, 0.0, None, None)


def test_quality_windows(spark):
    rows = [(T0, "Low", "Low"), (T0 + dt.timedelta(minutes=59), "High", "Low"), (T0 + dt.timedelta(hours=1), "High", "High")]
    df = spark.createDataFrame(rows, "ts timestamp, true_class string, predicted_risk string")
    got = {r.window_start: (r.n, r.accuracy, r.high_recall) for r in mon.quality_windows(df).collect()}
    assert got == {T0: (2, 0.5, 0.0), T0 + dt.timedelta(hours=1): (1, 1.0, 1.0)}
