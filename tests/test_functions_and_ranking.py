"""Column functions, ranks, tercile bins and the exact stratified split on hand-built rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from carestrata.config import WINDOWS, SplitSpec
from carestrata.functions import age_band, code_family, code_prefix, gender_label, parse_date_text, period_months
from carestrata.operators import ranking
from carestrata.operators.splits import stratified_split


def _one_col(spark, values, type_):
    return spark.createDataFrame([(v,) for v in values], f"x {type_}")


def test_parse_date_text(spark):
    values = ["2008-01-31", "20081231", " 2009-06-01 ", "2009-02-30", "20081301", "", None, "garbage", "2008/01/01"]
    got = [r.d for r in _one_col(spark, values, "string").select(parse_date_text("x").alias("d")).collect()]
    assert got == [dt.date(2008, 1, 31), dt.date(2008, 12, 31), dt.date(2009, 6, 1), None, None, None, None,
                   None, None]


def test_dates_have_one_of_two_shapes(spark):
    """Text that a plain cast would read as a date, or that only looks like one."""
    values = ["2009-2-3", "2009-02-3T", "2009-02-03 10:00", "2009-02-03T", "-2009-01-1", "2009-2-3\n", "20090229", "2009-02-03\n", "\t20080229"]
    got = [r.d for r in _one_col(spark, values, "string").select(parse_date_text("x").alias("d")).collect()]
    assert got == [None] * 7 + [dt.date(2009, 2, 3), dt.date(2008, 2, 29)]


def test_code_prefix_and_family(spark):
    values = ["25000", "250.00", " 4280", "0389", "V5861", "E8889", "42", "", None, "49121", "1400"]
    rows = _one_col(spark, values, "string").select(code_prefix("x").alias("p")).select(
        "p", code_family("p").alias("f")).collect()
    assert [r.p for r in rows] == [250, 250, 428, 38, None, None, None, None, None, 491, 140]
    assert [r.f for r in rows] == ["diabetes", "diabetes", "chf", None, None, None, None, None, None, "copd",
                                   "cancer"]


def test_age_band_is_right_closed(spark):
    ages = [0, 64, 65, 74, 75, 84, 85, 110, None]
    got = [r.b for r in _one_col(spark, ages, "int").select(age_band("x").alias("b")).collect()]
    assert got == ["<65", "<65", "65-74", "65-74", "75-84", "75-84", "85+", "85+", None]


def test_gender_label(spark):
    got = [r.g for r in _one_col(spark, [8507, 8532, 0, None], "int").select(gender_label("x").alias("g")).collect()]
    assert got == ["Male", "Female", "Unknown", "Unknown"]


def test_period_months(spark):
    d = dt.date
    rows = [(d(2008, 1, 1), d(2008, 12, 31)), (d(2008, 1, 1), d(2009, 1, 1)), (d(2009, 1, 1), d(2008, 1, 1)),
            (None, d(2008, 1, 1)), (d(2007, 6, 1), d(2009, 6, 1)), (d(2008, 1, 1), d(2008, 1, 16))]
    df = spark.createDataFrame(rows, "s date, e date")
    got = df.select(period_months(F.col("s"), F.col("e")).alias("m"),
                    period_months(F.col("s"), F.col("e"), WINDOWS.history).alias("h")).collect()
    # 365 days / 30.4375 = 11.99 -> 12; negative spans and null dates give 0; 15 / 30.4375 -> 0.
    assert [r.m for r in got] == [12, 12, 0, 0, 24, 0]
    assert [r.h for r in got] == [12, 12, 0, 0, 12, 0]


def _brute_terciles(values):
    n = len(values)
    out = []
    for v in values:
        below = sum(1 for x in values if x < v)
        ties = sum(1 for x in values if x == v)
        k = 3 * (2 * below + ties + 1)
        out.append("Low" if k <= 2 * n else "Medium" if k <= 4 * n else "High")
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_tie_aware_terciles_match_average_rank(spark, seed):
    rnd = random.Random(seed)
    values = [rnd.choice([0, 0, 0, 1, 2, 3, 5, 8, 40, 1000]) for _ in range(301)]
    df = spark.createDataFrame(list(enumerate(values)), "id long, v long").repartition(7)
    got = {r.id: r.risk_class for r in ranking.tie_aware_terciles(df, "v").collect()}
    want = _brute_terciles(values)
    assert [got[i] for i in range(len(values))] == want


def test_terciles_keep_ties_together_and_null_stays_null(spark):
    df = spark.createDataFrame([(1, 0), (2, 0), (3, 0), (4, 0), (5, 7), (6, None)], "id long, v long")
    got = {r.id: r.risk_class for r in ranking.tie_aware_terciles(df, "v").collect()}
    assert got == {1: "Medium", 2: "Medium", 3: "Medium", 4: "Medium", 5: "High", 6: None}


def test_value_tercile_edges_match_linear_interpolation(spark):
    rnd = random.Random(5)
    values = [rnd.randint(0, 50) for _ in range(200)]
    e1, e2 = ranking.value_tercile_edges(_one_col(spark, values, "long"), "x")
    assert e1 == pytest.approx(float(np.quantile(values, 1 / 3)))
    assert e2 == pytest.approx(float(np.quantile(values, 2 / 3)))


def test_value_terciles_raise_on_repeated_edges(spark):
    with pytest.raises(ValueError):
        ranking.value_terciles(_one_col(spark, [0] * 10 + [1], "long"), "x")


def test_global_row_number_is_a_total_order(spark, tmp_path):
    rnd = random.Random(9)
    rows = [(i, rnd.choice([0.1, 0.5, 0.9])) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, p double").repartition(6)
    out = ranking.global_row_number(df, [F.desc("p"), F.col("id")], str(tmp_path / "rows"))
    got = [r.id for r in out.orderBy("position").collect()]
    assert got == [i for i, _ in sorted(rows, key=lambda r: (-r[1], r[0]))]
    assert sorted(r.position for r in out.collect()) == list(range(500))


def _bround(n: int, share: float) -> int:
    return int((Decimal(n) * Decimal(str(share))).quantize(Decimal(1), rounding=ROUND_HALF_EVEN))


@pytest.mark.parametrize("sizes", [(25, 25, 25), (1, 2, 3), (0, 45, 7), (1000, 3, 15)])
def test_stratified_split_exact_counts(spark, sizes):
    rows, pid = [], 0
    for c, n in zip(("Low", "Medium", "High"), sizes):
        for _ in range(n):
            rows.append((pid, c))
            pid += 1
    df = spark.createDataFrame(rows, "person_id long, risk_class string").repartition(4)
    spec = SplitSpec()
    out = stratified_split(df, spec=spec).collect()
    assert sorted(r.person_id for r in out) == list(range(pid))
    counts = Counter((r.risk_class, r.split) for r in out)
    for c, n in zip(("Low", "Medium", "High"), sizes):
        taken = 0
        for name, share in spec.shares:
            k = _bround(n, share)
            assert counts[(c, name)] == k
            taken += k
        assert counts[(c, spec.rest)] == n - taken


def test_stratified_split_is_independent_of_partitioning(spark):
    rows = [(i, ("Low", "Medium", "High")[i % 3]) for i in range(300)]
    a = stratified_split(spark.createDataFrame(rows, "person_id long, risk_class string").coalesce(1))
    b = stratified_split(spark.createDataFrame(rows, "person_id long, risk_class string").repartition(9))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
