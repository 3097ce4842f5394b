"""Profiles of small hand-built tables, with expected values worked out by hand."""

from __future__ import annotations

import math

import pytest

from carestrata.operators import profiling as P


def rows(df) -> set[tuple]:
    return {tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in df.collect()}


@pytest.fixture(scope="module")
def tables(spark):
    """Three members (one row repeated); member 3 has no events, and one event has no member."""
    visits = [(1, 9201, 7), (1, 9202, 7), (1, 9202, None), (2, 9202, 8), (9, 9202, 8)]
    return {
        "person": spark.createDataFrame([(1,), (2,), (2,), (3,)], "person_id long"),
        "visit_occurrence": spark.createDataFrame(visits, "person_id long, visit_concept_id int, care_site_id long"),
        "condition_occurrence": spark.createDataFrame(
            [(1, "4280"), (1, "4280"), (2, None)], "person_id long, condition_source_value string"),
        "drug_exposure": spark.createDataFrame([(2, 5), (2, 6)], "person_id long, drug_concept_id int"),
        "drug_era": spark.createDataFrame([], "person_id long, drug_concept_id int"),
        "procedure_occurrence": spark.createDataFrame([(3, "A")], "person_id long, procedure_source_value string"),
    }


def test_table_inventory_divides_by_distinct_members(tables):
    chosen = {n: tables[n] for n in ("person", "visit_occurrence", "drug_era")}
    got = rows(P.table_inventory(chosen, tables["person"], {"person": (1, 5)}))
    assert got == {("person", 4, round(4 / 3, 9), 1, 5), ("visit_occurrence", 5, round(5 / 3, 9), None, None),
                   ("drug_era", 0, 0.0, None, None)}


def test_event_density_counts_members_without_events(tables):
    got = {(r.table_name, r.measure): (r["mean"], r["median"], r["max"], r.share_with_data)
           for r in P.event_density(tables, tables["person"]).collect()}
    # Rows per member are 3, 1, 0: the event of the unknown member 9 counts for nobody.
    assert got["visit_occurrence", "rows"] == pytest.approx((4 / 3, 1, 3, 2 / 3))
    assert got["visit_occurrence", "distinct_codes"] == pytest.approx((1, 1, 2, 2 / 3))
    assert got["condition_occurrence", "distinct_codes"] == pytest.approx((1 / 3, 0, 1, 1 / 3))
    assert got["drug_era", "rows"] == (0, 0, 0, 0)


def test_care_site_concentration_keeps_visits_without_a_site_in_the_total(tables):
    visits = tables["visit_occurrence"]
    assert rows(P.care_site_concentration(visits, 1)) == {(2, 0.4, 0.4)}
    assert rows(P.care_site_concentration(visits)) == {(2, 0.4, 0.8)}
    assert rows(P.care_site_concentration(visits.where("person_id is null"))) == {(0, None, None)}


def test_describe_columns(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, None), (10, None), (None, None)], "a int, b int")
    got = {r.column_name: tuple(r)[1:] for r in P.describe_columns(df, ["a", "b"]).collect()}
    # Quartiles lie between neighbours: 1 + 0.75, 2 + 0.5, 3 + 0.25 * 7.
    assert got["a"] == pytest.approx((4, 4.0, math.sqrt(50 / 3), 1, 1.75, 2.5, 4.75, 10))
    assert got["b"] == (1, 5, None, 5, 5, 5, 5, 5)


def test_frequency_table_counts_nulls_as_members_but_not_as_a_value(spark):
    df = spark.createDataFrame([("x", 1), ("x", 2), ("y", 3), (None, 4)], "g string, n int")
    got = rows(P.frequency_table(df, ["g", "n"]))
    assert {("g", "x", 2, 0.5, 2), ("g", "y", 1, 0.25, 2), ("g", None, 1, 0.25, 2)} < got
    assert ("n", "4", 1, 0.25, 4) in got and len(got) == 7


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0, 3), (1, 3), (2, 3), (4, None)], "a int, same int")
    count = lambda closed: {(r.column_name, r.bin): r["count"] for r in P.histograms(df, ["a", "same"], 4, closed).collect()}
    right, left = count("right"), count("left")
    assert [right["a", b] for b in range(4)] == [2, 1, 0, 1]
    assert [left["a", b] for b in range(4)] == [1, 1, 1, 1]
    assert [right["same", b] for b in range(4)] == [3, 0, 0, 0]


def test_density_curve_is_the_sum_of_kernels(spark):
    values = [1.0, 1.0, 2.0, 6.0]
    df = spark.createDataFrame([("v", x) for x in values] + [("flat", 2.0)] * 3 + [("v", None)], "variable string, value double")
    got = P.density_curves(df, 50).orderBy("point").collect()
    assert {r.variable for r in got} == {"v"} and len(got) == 50
    h = math.sqrt(sum((x - 2.5) ** 2 for x in values) / 3) * 4 ** -0.2
    assert (got[0].x, got[-1].x) == pytest.approx((1 - 3 * h, 6 + 3 * h))
    for r in got:
        want = sum(math.exp(-((r.x - x) / h) ** 2 / 2) for x in values) / (4 * h * math.sqrt(2 * math.pi))
        assert r.density == pytest.approx(want)


def test_coverage_profile(spark, tables):
    periods = spark.createDataFrame(
        [(1, "2008-01-01", "2008-01-31"), (1, "2009-03-01", "2009-03-11"), (2, "2008-05-01", None), (9, "2008-01-01", "2008-02-01")],
        "person_id long, observation_period_start_date string, observation_period_end_date string")
    assert rows(P.coverage_profile(tables["person"], periods)) == {
        (1, 2, 1, 40, round(40 / 30.4375, 9), 2008, 2009), (2, 1, 0, 0, 0.0, 2008, None)}


def test_top_values_break_ties_by_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,), (None,), (None,)], "v string")
    got = [tuple(r) for r in P.top_values([("letter", df, 2), ("all", df, 9)]).collect()]
    assert sorted(got) == [("all", 1, "c", 2), ("all", 2, "a", 1), ("all", 3, "b", 1), ("letter", 1, "c", 2), ("letter", 2, "a", 1)]


def test_missingness(spark):
    tables = {"t": spark.createDataFrame([(1, None, None), (2, "x", None), (3, "x", None), (4, "x", None)], "a int, b string, c int"),
              "empty": spark.createDataFrame([], "a int")}
    assert rows(P.missingness_by_table(tables)) == {("t", 4, 3, round(125 / 3, 9), 1), ("empty", 0, 1, None, 0)}
    assert [tuple(r) for r in P.missingness_by_column(tables).collect()] == [("t", "c", 100.0), ("t", "b", 25.0)]
    assert [tuple(r) for r in P.missingness_by_column(tables, k=1).collect()] == [("t", "c", 100.0)]


def test_correlations_use_rows_where_both_are_present(spark):
    df = spark.createDataFrame([(1, 2, 9, 5), (2, 4, None, 5), (3, 7, 5, 5), (4, 8, 4, 5)], "a int, b int, c int, same int")
    matrix = P.correlation_matrix(df, ["a", "b", "c", "same"])
    got = {(r.column_a, r.column_b): r.r for r in matrix.collect()}

    def pearson(x, y):
        mx, my = sum(x) / len(x), sum(y) / len(y)
        return sum((p - mx) * (q - my) for p, q in zip(x, y)) / math.sqrt(
            sum((p - mx) ** 2 for p in x) * sum((q - my) ** 2 for q in y))

    assert got["a", "b"] == got["b", "a"] == pytest.approx(pearson([1, 2, 3, 4], [2, 4, 7, 8]))
    assert got["c", "b"] == pytest.approx(pearson([9, 5, 4], [2, 7, 8]))
    assert got["a", "a"] == 1.0 and got["same", "same"] is None and got["a", "same"] is None
    assert len(got) == 16
    top = [(r.column_a, r.column_b) for r in P.top_correlations(matrix, 2, 1.0).collect()]
    assert top == sorted([("a", "b"), ("a", "c"), ("b", "c")], key=lambda p: -abs(got[p]))[:2]
    assert P.top_correlations(matrix, max_abs=0.5).count() == 0


def test_prevalence_by_tercile(spark):
    df = spark.createDataFrame([(i, i, int(i > 3), 0) for i in range(1, 7)], "person_id long, total_visits long, chf int, copd int")
    got = {(str(r.tercile), r.flag): (r.members, r.pct) for r in P.prevalence_by_tercile(df, ("chf", "copd")).collect()}
    assert sorted(v for (_, f), v in got.items() if f == "chf") == [(2, 0.0), (2, 50.0), (2, 100.0)]
    assert [v for (_, f), v in got.items() if f == "copd"] == [(2, 0.0)] * 3


def test_tier_whiskers_stop_at_the_last_value_within_the_fences(spark):
    # Scores rise with the member's number, so each tier holds five members in a row.
    age = [10, 11, 12, 13, 90, 1, 1, 1, 1, 1, 0, 20, 21, 22, 23]
    df = spark.createDataFrame([(i, i, 0, 0, a) for i, a in enumerate(age)],
                               "person_id long, total_visits long, inpatient_visits long, drug_eras long, age int")
    got = {tuple(r)[2:] for r in P.tier_separability(df, ("age",)).collect()}
    assert got == {(5, 27.2, 11.0, 12.0, 13.0, 10.0, 13.0), (5, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0), (5, 17.2, 20.0, 21.0, 22.0, 20.0, 23.0)}


def test_class_and_member_zscores(spark):
    df = spark.createDataFrame([(1, "Low", 1, 7), (2, "Low", 3, 7), (3, "High", 8, 7)], "person_id long, risk_class string, x int, same int")
    std = math.sqrt((9 + 1 + 16) / 2)
    got = {(r.risk_class, r.feature): (r.class_mean, r.overall_mean, r.overall_std, r.z) for r in P.class_zprofile(df, ("x", "same")).collect()}
    assert got["Low", "x"] == pytest.approx((2, 4, std, -2 / std))
    assert got["High", "x"] == pytest.approx((8, 4, std, 4 / std))
    assert got["High", "same"] == (7, 7, 1, 0)
    members = {r.person_id: (r.z_x, r.z_same) for r in P.member_zscores(df, ("x", "same")).collect()}
    assert members[1] == pytest.approx((-3 / std, 0)) and members[3] == pytest.approx((4 / std, 0))
