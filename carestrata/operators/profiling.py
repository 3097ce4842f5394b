"""Profiles of the raw tables and of the member feature table.

Each function returns the table behind a chart or printout.  Column-wise summaries are one
aggregate over the whole table (many aggregate columns, one pass), then unpivoted with
``inline`` into long form.  Standard deviations are sample (n - 1); quantiles are exact with
linear interpolation (Spark's ``percentile``, whose buffer holds distinct values with counts,
which suits count columns).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestrata.config import (
    COUNT_AND_FLAG_COLUMNS,
    FLAG_COLUMNS,
    INPATIENT,
    PROFILE_FEATURES,
    TIER_FEATURES,
    VISIT_TYPE_LABELS,
)
from carestrata.functions import parse_date_text
from carestrata.operators.features import flag_count, members
from carestrata.operators.ranking import value_terciles


def _long(one_row: DataFrame, rows: list[list[Column]], names: list[str]) -> DataFrame:
    structs = [F.struct(*[c.alias(n) for c, n in zip(r, names)]) for r in rows]
    return one_row.select(F.inline(F.array(*structs)))


def table_inventory(tables: dict[str, DataFrame], person: DataFrame,
                    bounds: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """Rows per table, rows per distinct member, and optional expected bounds."""
    bounds = bounds or {}
    n_members = members(person).count()
    out = None
    for name, df in tables.items():
        lo, hi = bounds.get(name, (None, None))
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows",
            F.try_divide(F.col("rows").cast("double"), F.lit(n_members)).alias("rows_per_member"),
            F.lit(lo).cast("long").alias("expected_lo"), F.lit(hi).cast("long").alias("expected_hi"))
        out = part if out is None else out.unionByName(part)
    return out


def describe_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max of each column."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__std"),
                 F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max"),
                 F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"{c}__q")]
    one = df.agg(*aggs)
    rows = [[F.lit(c), F.col(f"{c}__n"), F.col(f"{c}__mean"),
             F.when(F.col(f"{c}__n") >= 2, F.col(f"{c}__std")), F.col(f"{c}__min"),
             F.col(f"{c}__q")[0], F.col(f"{c}__q")[1], F.col(f"{c}__q")[2], F.col(f"{c}__max")] for c in columns]
    return _long(one, rows, ["column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max"])


def frequency_table(df: DataFrame, attributes: list[str]) -> DataFrame:
    """Members per (attribute, value as text) with share and the attribute's cardinality."""
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in attributes])))
    counts = pairs.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("members"))
    per_attr = counts.groupBy("attribute").agg(F.sum("members").alias("_total"),
                                               F.count("value").alias("cardinality"))
    return counts.join(per_attr, "attribute").select(
        "attribute", "value", "members", (F.col("members") / F.col("_total")).alias("share"), "cardinality")


def histograms(df: DataFrame, columns: list[str], bins: int = 20, closed: str = "right") -> DataFrame:
    """Equal-width bins between each column's min and max; empty bins kept.

    Right-closed bins put the minimum in bin 0 (index = max(ceil((x - lo) / w) - 1, 0));
    left-closed bins put the maximum in the last bin.  A constant column fills bin 0.
    """
    if closed not in ("right", "left"):
        raise ValueError("closed must be 'right' or 'left'")
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in columns])))
    long = long.where(F.col("x").isNotNull())
    rng = long.groupBy("column_name").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    w = (F.col("hi") - F.col("lo")) / F.lit(bins)
    raw = (F.greatest(F.ceil((F.col("x") - F.col("lo")) / w) - 1, F.lit(0)) if closed == "right"
           else F.least(F.floor((F.col("x") - F.col("lo")) / w), F.lit(bins - 1)))
    idx = F.when(w == 0, F.lit(0)).otherwise(raw).cast("int")
    counts = long.join(F.broadcast(rng), "column_name").groupBy("column_name", idx.alias("bin")).agg(
        F.count(F.lit(1)).alias("count"))
    grid = rng.select("column_name", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (grid.join(counts, ["column_name", "bin"], "left")
            .select("column_name", "bin", (F.col("lo") + F.col("bin") * w).alias("bin_lo"),
                    (F.col("lo") + (F.col("bin") + 1) * w).alias("bin_hi"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def density_curves(values: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density on a fixed grid for each variable of (variable, value) rows.

    Bandwidth h = s * n^(-1/5) (s the sample std); grid from min - 3h to max + 3h.  Values are
    first counted, so each distinct value contributes once with its weight; every distinct
    value emits one row per grid point, so the work is distinct values x points.
    """
    v = values.where(F.col("value").isNotNull()).select("variable", F.col("value").cast("double").alias("value"))
    stats = v.groupBy("variable").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("s"),
                                      F.min("value").alias("lo"), F.max("value").alias("hi"))
    stats = stats.where((F.col("n") >= 2) & (F.col("s") > 0)).withColumn(
        "h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    stats = stats.withColumn("g0", F.col("lo") - 3 * F.col("h")).withColumn(
        "step", (F.col("hi") - F.col("lo") + 6 * F.col("h")) / F.lit(points - 1))
    weights = v.groupBy("variable", "value").agg(F.count(F.lit(1)).alias("w"))
    grid = weights.join(F.broadcast(stats), "variable").select(
        "variable", "value", "w", "n", "h", "g0", "step",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    x = F.col("g0") + F.col("point") * F.col("step")
    z = (x - F.col("value")) / F.col("h")
    contrib = F.col("w") * F.exp(-(z * z) / 2) / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))
    return grid.groupBy("variable", "point").agg(F.first(x).alias("x"), F.sum(contrib).alias("density")).select(
        "variable", F.col("point").cast("int").alias("point"), "x", "density")


def coverage_profile(person: DataFrame, periods: DataFrame) -> DataFrame:
    """Per member with periods: periods, secondary periods, span days, unrounded months, years."""
    p = periods.select("person_id", parse_date_text("observation_period_start_date").alias("s"),
                       parse_date_text("observation_period_end_date").alias("e"))
    agg = p.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("periods"),
        F.coalesce(F.sum(F.when(F.col("s").isNotNull() & F.col("e").isNotNull(), F.datediff("e", "s"))),
                   F.lit(0)).cast("long").alias("span_days"),
        F.year(F.min("s")).alias("first_start_year"), F.year(F.max("e")).alias("last_end_year"))
    return agg.join(members(person), "person_id", "left_semi").select(
        "person_id", "periods", (F.col("periods") - 1).alias("secondary_periods"), "span_days",
        (F.col("span_days") / F.lit(30.4375)).alias("months"), "first_start_year", "last_end_year")


EVENT_CODES = {
    "visit_occurrence": "visit_concept_id",
    "condition_occurrence": "condition_source_value",
    "drug_exposure": "drug_concept_id",
    "drug_era": "drug_concept_id",
    "procedure_occurrence": "procedure_source_value",
}


def event_density(tables: dict[str, DataFrame], person: DataFrame) -> DataFrame:
    """Rows and distinct codes per member for each event table, zeros included: mean, median, max."""
    spine = members(person)
    wide = spine
    cols = []
    for t, code in EVENT_CODES.items():
        per = tables[t].groupBy("person_id").agg(F.count(F.lit(1)).alias(f"{t}__rows"),
                                                 F.countDistinct(code).alias(f"{t}__distinct_codes"))
        wide = wide.join(per, "person_id", "left")
        cols += [f"{t}__rows", f"{t}__distinct_codes"]
    wide = wide.fillna(0, subset=cols)
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.median(F.col(c).cast("double")).alias(f"{c}__median"),
                 F.max(c).cast("long").alias(f"{c}__max"), F.avg((F.col(c) > 0).cast("double")).alias(f"{c}__share")]
    one = wide.agg(*aggs)
    rows = []
    for c in cols:
        t, m = c.split("__")
        rows.append([F.lit(t), F.lit(m), F.col(f"{c}__mean"), F.col(f"{c}__median"), F.col(f"{c}__max"),
                     F.col(f"{c}__share")])
    return _long(one, rows, ["table_name", "measure", "mean", "median", "max", "share_with_data"])


def visit_type_mix(visits: DataFrame) -> DataFrame:
    """Rows and share per visit type; typed share of all rows on every row."""
    t = F.col("visit_concept_id")
    label = F.lit(None).cast("string")
    expr = None
    for code, name in VISIT_TYPE_LABELS.items():
        expr = F.when(t == code, name) if expr is None else expr.when(t == code, name)
    label = expr.otherwise(t.cast("string"))
    counts = visits.groupBy(label.alias("visit_type"), t.isin(*VISIT_TYPE_LABELS).alias("typed")).agg(
        F.count(F.lit(1)).alias("rows"))
    # The grouped table has one row per visit type, so a whole-table window over it is small.
    everything = Window.partitionBy()
    all_rows = F.sum("rows").over(everything)
    typed = F.coalesce(F.sum(F.when(F.col("typed"), F.col("rows"))).over(everything), F.lit(0))
    return counts.select("visit_type", "rows", (F.col("rows") / all_rows).alias("share"),
                         (typed / all_rows).alias("typed_share"))


def length_of_stay(visits: DataFrame) -> DataFrame:
    """Inpatient stays with both dates parsed: stays, members, per member, median/mean/max days."""
    v = visits.where(F.col("visit_concept_id") == INPATIENT).select(
        "visit_occurrence_id", "person_id",
        F.datediff(parse_date_text("visit_end_date"), parse_date_text("visit_start_date")).alias("los"))
    stays = v.where(F.col("los").isNotNull()).dropDuplicates(["visit_occurrence_id"])
    return stays.agg(
        F.count(F.lit(1)).alias("stays"), F.countDistinct("person_id").alias("members"),
        F.median(F.col("los").cast("double")).alias("median_los"), F.avg("los").alias("mean_los"),
        F.max("los").cast("long").alias("max_los")).select(
        F.when(F.col("stays") > 0, F.col("stays")).alias("stays"),
        F.when(F.col("stays") > 0, F.col("members")).alias("members"),
        F.try_divide(F.col("stays").cast("double"), F.col("members")).alias("stays_per_member"),
        "median_los", "mean_los", "max_los")


def care_site_concentration(visits: DataFrame, k: int = 10) -> DataFrame:
    """Distinct sites and the top-1 and top-k shares of all visit rows (null sites in the total).

    Both one-row aggregates read the same per-site counts inside one plan, so Spark reuses that
    exchange and the visit table is scanned once.
    """
    per_site = visits.groupBy("care_site_id").agg(F.count(F.lit(1)).alias("n"))
    totals = per_site.agg(F.sum("n").alias("total"),
                          F.count_if(F.col("care_site_id").isNotNull()).alias("distinct_sites"))
    # The null site sorts last and is excluded in the aggregate, not by a filter that the
    # optimizer would push below the per-site counts (which would stop the exchange reuse).
    site_n = F.when(F.col("care_site_id").isNotNull(), F.col("n"))
    top = (per_site.orderBy(F.col("care_site_id").isNull(), F.desc("n"), "care_site_id").limit(k)
           .agg(F.coalesce(F.max(site_n), F.lit(0)).alias("top1"), F.coalesce(F.sum(site_n), F.lit(0)).alias("topk")))
    return totals.crossJoin(top).select(
        "distinct_sites",
        F.try_divide(F.col("top1").cast("double"), F.coalesce(F.col("total"), F.lit(0))).alias("share_top1"),
        F.try_divide(F.col("topk").cast("double"), F.coalesce(F.col("total"), F.lit(0))).alias("share_top10"))


def top_values(lists: list[tuple[str, DataFrame, int]]) -> DataFrame:
    """Most frequent values of (attribute, single-column DataFrame, k): count desc, value asc."""
    out = None
    for attr, df, k in lists:
        v = df.select(F.col(df.columns[0]).cast("string").alias("value")).where(F.col("value").isNotNull())
        top = v.groupBy("value").agg(F.count(F.lit(1)).alias("count")).orderBy(F.desc("count"), "value").limit(k)
        ranked = top.select(F.lit(attr).alias("attribute"),
                            F.row_number().over(Window.orderBy(F.desc("count"), "value")).cast("int").alias("rank"),
                            "value", "count")
        out = ranked if out is None else out.unionByName(ranked)
    return out


def chronic_prevalence(features: DataFrame, flags=FLAG_COLUMNS) -> DataFrame:
    """Members with each flag and with any flag, and their share of all members."""
    any_flag = flag_count(flags) > 0
    one = features.agg(F.count(F.lit(1)).alias("_n"),
                       *[F.count_if(F.col(f) == 1).alias(f) for f in flags], F.count_if(any_flag).alias("any"))
    rows = [[F.lit(f), F.col(f), F.try_divide(F.col(f).cast("double"), F.col("_n"))] for f in [*flags, "any"]]
    return _long(one, rows, ["flag", "members_with", "prevalence"])


def comorbidity_counts(features: DataFrame, flags=FLAG_COLUMNS) -> DataFrame:
    """Members by number of flags set, with share and the overall mean number of flags."""
    n = features.select(flag_count(flags).alias("n_flags"))
    by = n.groupBy("n_flags").agg(F.count(F.lit(1)).alias("members"))
    # At most len(flags) + 1 rows, so a whole-table window over them is small.
    everything = Window.partitionBy()
    all_members = F.sum("members").over(everything)
    return by.select("n_flags", "members", (F.col("members") / all_members).alias("share"),
                     (F.sum(F.col("n_flags") * F.col("members")).over(everything) / all_members).alias("mean_flags"))


def earliest_death(person: DataFrame, death: DataFrame) -> DataFrame:
    """person_id, death_date (earliest parsed), year_of_birth for members with a parsed death."""
    d = death.select("person_id", parse_date_text("death_date").alias("d")).where(F.col("d").isNotNull())
    first = d.groupBy("person_id").agg(F.min("d").alias("death_date"))
    p = person.select("person_id", "year_of_birth").where(F.col("person_id").isNotNull()).dropDuplicates(["person_id"])
    return first.join(p, "person_id", "inner")


def mortality_profile(person: DataFrame, death: DataFrame) -> DataFrame:
    """Deaths per calendar year, death rate over all members, mean age at death."""
    deaths = earliest_death(person, death)
    n = members(person).count()
    by = deaths.groupBy(F.year("death_date").alias("year")).agg(
        F.count(F.lit(1)).alias("deaths"),
        F.avg(F.year("death_date") - F.col("year_of_birth")).alias("mean_age_at_death"))
    return by.select(F.col("year").cast("int"), "deaths", F.try_divide(F.col("deaths"), F.lit(n)).alias("death_rate"),
                     "mean_age_at_death")


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, rows, nulls) for every column; one aggregate per table."""
    out = None
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        rows = [[F.lit(name), F.lit(c), F.col("_rows"), F.col(f"`{c}`")] for c in df.columns]
        part = _long(one, rows, ["table_name", "column_name", "rows", "nulls"])
        out = part if out is None else out.unionByName(part)
    return out


def missingness_by_table(tables: dict[str, DataFrame]) -> DataFrame:
    prof = null_profile(tables)
    pct = F.try_divide(F.col("nulls") * 100.0, F.col("rows"))
    return prof.groupBy("table_name").agg(
        F.max("rows").alias("rows"), F.count(F.lit(1)).alias("columns"), F.avg(pct).alias("mean_null_pct"),
        F.count_if((F.col("nulls") == F.col("rows")) & (F.col("rows") > 0)).alias("empty_columns"))


def missingness_by_column(tables: dict[str, DataFrame], threshold: float = 20.0, k: int = 20) -> DataFrame:
    prof = null_profile(tables).select(
        "table_name", "column_name", F.try_divide(F.col("nulls") * 100.0, F.col("rows")).alias("null_pct"))
    return prof.where(F.col("null_pct") > threshold).orderBy(F.desc("null_pct"), "table_name", "column_name").limit(k)


def headline_metrics(t: dict[str, DataFrame], features: DataFrame) -> DataFrame:
    """(metric, value) for the eleven metrics used to compare two data sets."""
    spine = members(t["person"])
    visits = t["visit_occurrence"].groupBy("person_id").agg(F.count(F.lit(1)).alias("v"))
    per = spine.join(visits, "person_id", "left").fillna(0, subset=["v"])
    dead = t["death"].select("person_id").distinct().join(spine, "person_id", "left_semi")
    n_dead, n_conds = dead.count(), t["condition_occurrence"].count()
    prevalences = features.agg(*[F.avg(F.col(f).cast("double")).alias(f"prev_{f}") for f in FLAG_COLUMNS]).first()
    one = per.agg(F.count(F.lit(1)).alias("persons"), F.avg("v").alias("mean_visits"),
                  F.median(F.col("v").cast("double")).alias("median_visits")).select(
        "*", F.lit(n_dead).alias("dead"), F.lit(n_conds).alias("conds"),
        *[F.lit(prevalences[f"prev_{f}"]).cast("double").alias(f"prev_{f}") for f in FLAG_COLUMNS])
    rows = [[F.lit("persons"), F.col("persons").cast("double")],
            [F.lit("mortality_rate"), F.try_divide(F.col("dead").cast("double"), F.col("persons"))],
            [F.lit("mean_visits"), F.col("mean_visits")], [F.lit("median_visits"), F.col("median_visits")],
            [F.lit("conditions_per_person"), F.try_divide(F.col("conds").cast("double"), F.col("persons"))]]
    rows += [[F.lit(f"prevalence_{f}"), F.col(f"prev_{f}")] for f in FLAG_COLUMNS]
    return _long(one, rows, ["metric", "value"])


def compare_datasets(a: DataFrame, b: DataFrame) -> DataFrame:
    """Side-by-side values of two headline-metric tables."""
    return a.withColumnRenamed("value", "value_a").join(b.withColumnRenamed("value", "value_b"), "metric", "full_outer")


def zero_share(features: DataFrame, columns=COUNT_AND_FLAG_COLUMNS) -> DataFrame:
    one = features.agg(*[F.avg((F.col(c) == 0).cast("double")).alias(c) for c in columns])
    return _long(one, [[F.lit(c), F.col(c)] for c in columns], ["column_name", "zero_share"])


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r for every ordered pair over rows where both are non-null; null for zero variance.

    Two passes of plain sums: the first counts non-null values per column; the second sums
    values, squares and cross products.  Pairs of columns without nulls share whole-column
    sums; only pairs touching a column with nulls get sums restricted to rows where both are
    present.  r is computed from centred sums; the matrix is mirrored and the diagonal is 1
    where the column varies.
    """
    x = {c: F.col(c).cast("double") for c in columns}
    counts = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count(x[c]).alias(c) for c in columns]).first()
    n_all = counts["_n"]
    complete = {c: counts[c] == n_all for c in columns}
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, a in enumerate(columns):
        aggs += [F.sum(x[a]).alias(f"s__{i}"), F.sum(x[a] * x[a]).alias(f"q__{i}"), F.count(x[a]).alias(f"n__{i}")]
        for j in range(i + 1, len(columns)):
            b = columns[j]
            if complete[a] and complete[b]:
                aggs.append(F.sum(x[a] * x[b]).alias(f"p__{i}__{j}"))
            else:
                both = x[a].isNotNull() & x[b].isNotNull()
                aggs += [F.count_if(both).alias(f"pn__{i}__{j}"),
                         F.sum(F.when(both, x[a])).alias(f"pa__{i}__{j}"),
                         F.sum(F.when(both, x[b])).alias(f"pb__{i}__{j}"),
                         F.sum(F.when(both, x[a] * x[a])).alias(f"paa__{i}__{j}"),
                         F.sum(F.when(both, x[b] * x[b])).alias(f"pbb__{i}__{j}"),
                         F.sum(F.when(both, x[a] * x[b])).alias(f"p__{i}__{j}")]
    # One distributed pass; the result is a single row of sums, finished on the driver.
    one = df.agg(*aggs).first().asDict()

    def r_of(n, sa, sb, saa, sbb, sab):
        if n is None or n < 2 or sa is None or sb is None:
            return None
        va, vb = saa - sa * sa / n, sbb - sb * sb / n
        if va <= 1e-12 * max(saa, 1.0) or vb <= 1e-12 * max(sbb, 1.0):
            return None
        return max(-1.0, min(1.0, (sab - sa * sb / n) / math.sqrt(va * vb)))

    rows = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            lo, hi = min(i, j), max(i, j)
            if i == j:
                v = one[f"s__{i}"], one[f"q__{i}"]
                r = 1.0 if r_of(one[f"n__{i}"], v[0], v[0], v[1], v[1], v[1]) is not None else None
            elif complete[columns[lo]] and complete[columns[hi]]:
                r = r_of(one["n"], one[f"s__{lo}"], one[f"s__{hi}"], one[f"q__{lo}"], one[f"q__{hi}"],
                         one[f"p__{lo}__{hi}"])
            else:
                k = f"{lo}__{hi}"
                r = r_of(one[f"pn__{k}"], one[f"pa__{k}"], one[f"pb__{k}"], one[f"paa__{k}"], one[f"pbb__{k}"],
                         one[f"p__{k}"])
            rows.append((a, b, r))
    return df.sparkSession.createDataFrame(rows, "column_a string, column_b string, r double")


def top_correlations(matrix: DataFrame, k: int = 12, max_abs: float = 0.999) -> DataFrame:
    m = matrix.where((F.col("column_a") < F.col("column_b")) & F.col("r").isNotNull() & (F.abs("r") < max_abs))
    return m.orderBy(F.desc(F.abs("r")), "column_a", "column_b").limit(k).select("column_a", "column_b", "r")


def prevalence_by_tercile(features: DataFrame, flags=FLAG_COLUMNS) -> DataFrame:
    binned = value_terciles(features, "total_visits")
    by = binned.groupBy("tercile").agg(F.count(F.lit(1)).alias("members"),
                                       *[F.count_if(F.col(f) == 1).alias(f) for f in flags])
    return by.select("tercile", F.inline(F.array(*[
        F.struct(F.lit(f).alias("flag"), F.col("members").alias("members"),
                 (F.col(f) * 100.0 / F.col("members")).alias("pct")) for f in flags])))


def utilization_by_band(features: DataFrame) -> DataFrame:
    return features.groupBy("age_band").agg(
        F.count(F.lit(1)).alias("members"), F.avg("total_visits").alias("mean_total_visits"),
        F.avg("inpatient_visits").alias("mean_inpatient_visits"),
        F.avg("distinct_conditions").alias("mean_distinct_conditions"))


def tier_separability(features: DataFrame, feature_cols=TIER_FEATURES) -> DataFrame:
    """Per all-time utilisation tier and feature: size, mean, quartiles and 1.5 IQR whiskers."""
    scored = features.withColumn("score", F.col("total_visits") + 3 * F.col("inpatient_visits") + F.col("drug_eras"))
    tiered = value_terciles(scored, "score", out="tier")
    long = tiered.select("tier", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in feature_cols])))
    long = long.where(F.col("x").isNotNull())
    stats = long.groupBy("tier", "feature").agg(
        F.count(F.lit(1)).alias("members"), F.avg("x").alias("mean"),
        F.percentile("x", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"))
    stats = stats.select("tier", "feature", "members", "mean", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                         F.col("q")[2].alias("q3"))
    fence_lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    fence_hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    whiskers = long.join(F.broadcast(stats), ["tier", "feature"]).groupBy("tier", "feature").agg(
        F.min(F.when(F.col("x") >= fence_lo, F.col("x"))).alias("whisker_lo"),
        F.max(F.when(F.col("x") <= fence_hi, F.col("x"))).alias("whisker_hi"))
    return stats.join(whiskers, ["tier", "feature"])


def profile_stats(table: DataFrame, feature_cols=PROFILE_FEATURES) -> DataFrame:
    """One row: overall mean and sample std of each feature (a std of 0 or null counts as 1)."""
    aggs = []
    for f in feature_cols:
        aggs += [F.avg(f).alias(f"m__{f}"), F.stddev_samp(F.col(f).cast("double")).alias(f"s__{f}")]
    one = table.agg(*aggs)
    return one.select(*[F.col(f"m__{f}") for f in feature_cols],
                      *[F.when(F.coalesce(F.col(f"s__{f}"), F.lit(0.0)) == 0, F.lit(1.0))
                        .otherwise(F.col(f"s__{f}")).alias(f"s__{f}") for f in feature_cols])


def _stat_literals(stats: DataFrame) -> list[Column]:
    """The one-row statistics as literal columns (a handful of numbers collected once)."""
    row = stats.first()
    return [F.lit(row[c]).cast("double").alias(c) for c in stats.columns]


def class_zprofile(table: DataFrame, feature_cols=PROFILE_FEATURES) -> DataFrame:
    """(class mean - overall mean) / overall std for each risk class and feature."""
    stats = _stat_literals(profile_stats(table, feature_cols))
    j = table.groupBy("risk_class").agg(*[F.avg(f).alias(f"c__{f}") for f in feature_cols]).select("*", *stats)
    return j.select("risk_class", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"c__{f}").alias("class_mean"),
                 F.col(f"m__{f}").alias("overall_mean"), F.col(f"s__{f}").alias("overall_std"),
                 ((F.col(f"c__{f}") - F.col(f"m__{f}")) / F.col(f"s__{f}")).alias("z")) for f in feature_cols])))


def member_zscores(table: DataFrame, feature_cols=PROFILE_FEATURES) -> DataFrame:
    """Each member's z-score on the profile features, beside the class profiles."""
    j = table.select("*", *_stat_literals(profile_stats(table, feature_cols)))
    return j.select("person_id", "risk_class",
                    *[((F.col(f) - F.col(f"m__{f}")) / F.col(f"s__{f}")).alias(f"z_{f}") for f in feature_cols])


__all__ = [n for n in dir() if not n.startswith("_")] + ["COUNT_COLUMNS"]
