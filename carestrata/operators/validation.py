"""Check reports over raw tables, the member feature table, the training table and scores.

Every report is a DataFrame of ``(check, table_name, passed, detail)`` rows (or ``(check,
passed, detail)``), built lazily from one-row aggregates.  Gating is a separate call that raises
when any row failed, so a report can always be written first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestrata.config import CLASSES, MEMBER_FEATURE_COLUMNS, SPLITS, SplitSpec

PERSON_FK_TABLES = ("visit_occurrence", "condition_occurrence", "drug_exposure", "observation_period")


class CheckFailed(RuntimeError):
    """Raised by a gate when a report holds a failed check."""


def _rows(one_row: DataFrame, rows: list[tuple[Column, ...]], names: list[str]) -> DataFrame:
    """Turn one aggregate row into report rows: each tuple holds the column expressions."""
    structs = [F.struct(*[e.alias(n) for e, n in zip(r, names)]) for r in rows]
    return one_row.select(F.inline(F.array(*structs)))


def _check(name: str, table: str, passed: Column, detail: Column) -> tuple[Column, ...]:
    return (F.lit(name), F.lit(table), passed.cast("boolean"), detail.cast("string"))


def _report(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dataset_checks(tables: dict[str, DataFrame], bounds: dict[str, tuple[int, int]] | None = None,
                   person_table: str = "person") -> DataFrame:
    """Emptiness, row-count bounds, orphan person keys and repeated primary keys, per table.

    Orphans are counted on per-member row counts (a small aggregate after partial
    aggregation) anti-joined to the member keys, never by joining raw event rows; a member
    holding a third of all rows therefore adds one row per map task to the shuffle.
    """
    bounds = bounds or {}
    names = ["check", "table_name", "passed", "detail"]
    parts = []
    person = tables.get(person_table)
    member_keys = None
    if person is not None and "person_id" in person.columns:
        member_keys = person.select("person_id").where(F.col("person_id").isNotNull()).distinct()
    for name, df in tables.items():
        n = F.col("rows")
        counted = df.agg(F.count(F.lit(1)).alias("rows"))
        rows = [_check("non_empty", name, n > 0, n)]
        if name in bounds:
            lo, hi = bounds[name]
            rows.append(_check("row_range", name, n.between(lo, hi), n))
        parts.append(_rows(counted, rows, names))
        if name in PERSON_FK_TABLES:
            if "person_id" not in df.columns:
                parts.append(_rows(counted, [_check("person_id_present", name, F.lit(False), F.lit(0))], names))
            else:
                per_key = df.groupBy("person_id").agg(F.count(F.lit(1)).alias("n"))
                if member_keys is None:
                    orphans = per_key
                else:
                    orphans = per_key.join(member_keys, "person_id", "left_anti")
                o = orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("o"))
                parts.append(_rows(o, [_check("person_fk", name, F.col("o") == 0, F.col("o"))], names))
        pk = f"{name}_id"
        if pk in df.columns:
            distinct = df.select(pk).distinct().count()
            dup = counted.select((F.col("rows") - F.lit(distinct)).alias("dup"))
            parts.append(_rows(dup, [_check("primary_key", name, F.col("dup") == 0, F.col("dup"))], names))
    return _report(parts)


def gate(report: DataFrame) -> None:
    """Raise :class:`CheckFailed` with the number of failed checks and the first 50, if any."""
    failures = report.where(~F.col("passed"))
    failed = failures.limit(50).collect()
    if failed:
        lines = ", ".join(f"{r['check']}:{r['table_name'] if 'table_name' in r else ''}={r['detail']}" for r in failed)
        raise CheckFailed(f"{failures.count()} check(s) failed: {lines}")


def null_cells(df: DataFrame) -> Column:
    """Number of null cells in a row's columns, summed over rows by the caller."""
    expr = F.lit(0)
    for c in df.columns:
        expr = expr + F.col(c).isNull().cast("long")
    return expr


MEMBER_FEATURE_TYPES: dict[str, T.DataType] = {
    **{c: T.LongType() for c in MEMBER_FEATURE_COLUMNS},
    "age_band": T.StringType(), "gender": T.StringType(), "state": T.StringType(),
    "race": T.IntegerType(), "ethnicity": T.IntegerType(),
}


def feature_table_checks(features: DataFrame, person: DataFrame) -> DataFrame:
    """Rows against members, null cells, repeated rows, declared types and the key range."""
    a = features.agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("person_id").alias("keys"),
        F.sum(null_cells(features)).alias("nulls"),
        F.min("person_id").alias("kmin"), F.max("person_id").alias("kmax"),
    )
    members = person.select("person_id").where(F.col("person_id").isNotNull()).distinct().count()
    distinct_rows = features.distinct().count()
    declared = MEMBER_FEATURE_TYPES
    bad = [f.name for f in features.schema.fields if f.name in declared and f.dataType != declared[f.name]]
    bad += [c for c in MEMBER_FEATURE_COLUMNS if c not in features.columns]
    one = a.select("*", F.lit(members).alias("members"), F.lit(distinct_rows).alias("drows"))
    names = ["check", "passed", "detail"]
    rows = [
        (F.lit("rows_match_members"), (F.col("rows") == F.col("keys")) & (F.col("keys") == F.col("members")),
         F.col("rows").cast("string")),
        (F.lit("no_nulls"), F.col("nulls") == 0, F.col("nulls").cast("string")),
        (F.lit("no_repeated_rows"), F.col("rows") == F.col("drows"), (F.col("rows") - F.col("drows")).cast("string")),
        (F.lit("types"), F.lit(not bad), F.lit(",".join(bad))),
        (F.lit("key_range"), F.lit(True), F.concat_ws("..", F.col("kmin").cast("string"), F.col("kmax").cast("string"))),
    ]
    return _rows(one, rows, names)


def training_table_checks(table: DataFrame, spec: SplitSpec = SPLITS, tolerance: float = 0.01,
                          balance: float = 0.02) -> DataFrame:
    """Nulls, split shares, three classes, class balance and key uniqueness of the training table."""
    n = F.col("n")
    split_counts = [F.count_if(F.col("split") == s).alias(f"s_{s}") for s in spec.names]
    class_counts = [F.count_if(F.col("risk_class") == c).alias(f"c_{c}") for c in CLASSES]
    a = table.agg(F.count(F.lit(1)).alias("n"), F.sum(null_cells(table)).alias("nulls"),
                  F.countDistinct("risk_class").alias("classes"), F.countDistinct("person_id").alias("keys"),
                  *split_counts, *class_counts)
    names = ["check", "table_name", "passed", "detail"]
    t = "training_table"
    rows = [_check("no_nulls", t, F.col("nulls") == 0, F.concat(F.lit("null cells="), F.col("nulls")))]
    for s, target in spec.targets.items():
        share = F.try_divide(F.col(f"s_{s}"), n)
        rows.append(_check(f"share_{s}", t, F.coalesce(F.abs(share - F.lit(target)) <= F.lit(tolerance + 1e-12),
                                                         F.lit(False)),
                           F.format_string("share=%.4f target=%.2f", F.coalesce(share, F.lit(0.0)), F.lit(target))))
    shares = [F.try_divide(F.col(f"c_{c}"), n) for c in CLASSES]
    spread = F.greatest(*shares) - F.least(*shares)
    rows.append(_check("three_classes", t, F.col("classes") == 3, F.concat(F.lit("classes="), F.col("classes"))))
    rows.append(_check("class_balance", t, F.coalesce(spread <= F.lit(balance + 1e-12), F.lit(False)),
                       F.format_string("max-min share=%.4f", F.coalesce(spread, F.lit(0.0)))))
    rows.append(_check("unique_key", t, F.col("keys") == n, F.concat(F.lit("duplicates="), n - F.col("keys"))))
    return _rows(a, rows, names)


def score_checks(table: DataFrame, scores: DataFrame, production: str = SPLITS.rest) -> DataFrame:
    """No null split, one score per production member, three probabilities per score.

    Scores are matched to members by key with a full outer join of per-key counts.
    """
    a = table.agg(F.count_if(F.col("split").isNull()).alias("null_split"))
    expected = table.where(F.col("split") == production).select("person_id").distinct().withColumn("e", F.lit(1))
    got = scores.groupBy("person_id").agg(F.count(F.lit(1)).alias("g"))
    m = expected.join(got, "person_id", "full_outer").agg(
        F.count_if(F.col("e").isNotNull() & F.col("g").isNull()).alias("missing"),
        F.count_if(F.col("e").isNull()).alias("extra"),
        F.count_if(F.col("g") > 1).alias("duplicated"))
    null_p = scores.where(F.col("proba_low").isNull() | F.col("proba_medium").isNull()
                          | F.col("proba_high").isNull()).count()
    mm = m.first()
    one = a.select("*", F.lit(mm["missing"]).alias("missing"), F.lit(mm["extra"]).alias("extra"),
                   F.lit(mm["duplicated"]).alias("duplicated"), F.lit(null_p).alias("null_p"))
    names = ["check", "passed", "detail"]
    rows = [
        (F.lit("no_null_split"), F.col("null_split") == 0, F.col("null_split").cast("string")),
        (F.lit("one_score_per_input"),
         (F.col("missing") == 0) & (F.col("extra") == 0) & (F.col("duplicated") == 0),
         F.format_string("missing=%d extra=%d duplicated=%d", "missing", "extra", "duplicated")),
        (F.lit("three_probabilities"), F.col("null_p") == 0, F.col("null_p").cast("string")),
    ]
    return _rows(one, rows, names)
