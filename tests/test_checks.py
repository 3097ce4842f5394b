"""Validation reports on small hand-built tables: each fault fails its own check and no other."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carestrata.config import CLASSES, MEMBER_FEATURE_COLUMNS
from carestrata.operators import validation as V


def test_dataset_checks(spark):
    tables = {
        "person": spark.createDataFrame([(1,), (2,)], "person_id long"),
        "visit_occurrence": spark.createDataFrame([(10, 1), (10, 1), (11, 5), (12, None)], "visit_occurrence_id long, person_id long"),
        "drug_exposure": spark.createDataFrame([], "drug_exposure_id long, person_id long"),
        "observation_period": spark.createDataFrame([(1,)], "observation_period_id long"),
    }
    report = V.dataset_checks(tables, {"person": (1, 2), "visit_occurrence": (9, 99)})
    got = {(r.check, r.table_name): (r.passed, r.detail) for r in report.collect()}
    assert got == {
        ("non_empty", "person"): (True, "2"), ("row_range", "person"): (True, "2"), ("primary_key", "person"): (True, "0"),
        ("non_empty", "visit_occurrence"): (True, "4"), ("row_range", "visit_occurrence"): (False, "4"),
        ("person_fk", "visit_occurrence"): (False, "2"), ("primary_key", "visit_occurrence"): (False, "1"),
        ("non_empty", "drug_exposure"): (False, "0"), ("person_fk", "drug_exposure"): (True, "0"),
        ("primary_key", "drug_exposure"): (True, "0"),
        ("non_empty", "observation_period"): (True, "1"), ("person_id_present", "observation_period"): (False, "0"),
        ("primary_key", "observation_period"): (True, "0"),
    }
    with pytest.raises(V.CheckFailed, match="^5 check"):
        V.gate(report)
    V.gate(report.where("passed"))


def feature_rows(spark, keys):
    types = V.MEMBER_FEATURE_TYPES
    ids = spark.createDataFrame([(k,) for k in keys], "k long")
    return ids.select(*[(F.col("k") if c == "person_id" else F.lit(1)).cast(types[c]).alias(c) for c in MEMBER_FEATURE_COLUMNS])


def failed(report) -> set[str]:
    return {r.check for r in report.where(~F.col("passed")).collect()}


def test_feature_table_checks(spark):
    person = spark.createDataFrame([(1,), (2,), (2,)], "person_id long")
    good = feature_rows(spark, [1, 2])
    report = V.feature_table_checks(good, person)
    assert failed(report) == set()
    assert report.where("check = 'key_range'").first().detail == "1..2"
    assert failed(V.feature_table_checks(feature_rows(spark, [1, 2, 2]), person)) == {"rows_match_members", "no_repeated_rows"}
    assert failed(V.feature_table_checks(feature_rows(spark, [1]), person)) == {"rows_match_members"}
    assert failed(V.feature_table_checks(good.withColumn("age", F.lit(None).cast("long")), person)) == {"no_nulls"}
    wrong = V.feature_table_checks(good.withColumn("age", F.lit(1.5)).drop("gender"), person)
    assert failed(wrong) == {"types"} and wrong.where("check = 'types'").first().detail == "age,gender"


def test_training_table_checks(spark):
    spec = V.SPLITS
    rows, i = [], 0
    for s in spec.names:
        for _ in range(round(300 * spec.targets[s])):
            rows.append((i, s, CLASSES[i % 3]))
            i += 1
    table = spark.createDataFrame(rows, "person_id long, split string, risk_class string")
    assert failed(V.training_table_checks(table)) == set()
    assert failed(V.training_table_checks(table.withColumn("person_id", F.least("person_id", F.lit(i - 2))))) == {"unique_key"}
    skewed = table.withColumn("risk_class", F.when(F.col("person_id") < 30, "Low").otherwise(F.col("risk_class")))
    assert failed(V.training_table_checks(skewed)) == {"class_balance"}
    moved = table.withColumn("split", F.when(F.col("person_id") < 30, spec.names[-1]).otherwise(F.col("split")))
    assert failed(V.training_table_checks(moved)) == {f"share_{spec.names[0]}", f"share_{spec.names[-1]}"}
    assert "no_nulls" in failed(V.training_table_checks(table.withColumn("split", F.lit(None).cast("string"))))


def test_score_checks(spark):
    table = spark.createDataFrame([(1, "production"), (2, "production"), (3, "train")], "person_id long, split string")
    score = "person_id long, proba_low double, proba_medium double, proba_high double"
    report = lambda rows: V.score_checks(table, spark.createDataFrame(rows, score))
    assert failed(report([(1, 0.1, 0.2, 0.7), (2, 0.1, 0.2, 0.7)])) == set()
    bad = report([(1, 0.1, 0.2, 0.7), (1, 0.1, None, 0.7), (3, 0.1, 0.2, 0.7)])
    assert failed(bad) == {"one_score_per_input", "three_probabilities"}
    assert bad.where("check = 'one_score_per_input'").first().detail == "missing=1 extra=1 duplicated=1"
