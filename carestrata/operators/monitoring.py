"""Monitors over captured scoring traffic and later ground-truth labels.

The metric functions take any predictions table with a true and a predicted class (and, for
AUC and log loss, the three class probabilities) plus optional group columns (model version,
time window, slice) and aggregate it: confusion cells come from one ``count_if`` aggregate per
group, and every per-class and summary metric is arithmetic on those cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestrata.config import CLASSES
from carestrata.operators.ranking import exclusive_prefix_sums

PROBA = {"Low": "proba_low", "Medium": "proba_medium", "High": "proba_high"}
REQUEST_FIELDS = 78
GENDER_MALE_FIELD = 23  # 1-based position of gender_Male in the encoded request


def normalised_label(text: Column) -> Column:
    """Trimmed, case-folded label text matched to Low / Medium / High; anything else null."""
    t = F.lower(F.btrim(text, F.lit(" \t\r\n\f\x0b")))
    expr = None
    for c in CLASSES:
        expr = F.when(t == c.lower(), c) if expr is None else expr.when(t == c.lower(), c)
    return expr


def class_index(c: Column) -> Column:
    return F.array_position(F.array(*[F.lit(x) for x in CLASSES]), c)


def captured_predictions(log: DataFrame) -> DataFrame:
    """Successful captures (status 200 with a prediction), one row per event id."""
    return log.where((F.col("status_code") == 200) & F.col("predicted_risk").isNotNull()).dropDuplicates(["event_id"])


def latest_labels(ground_truth: DataFrame) -> DataFrame:
    """event_id, true_class: the label of the latest-recorded labelled row (ties: later class)."""
    g = ground_truth.select("event_id", "recorded_at", normalised_label(F.col("ground_truth.data")).alias("label"))
    g = g.where(F.col("label").isNotNull())
    best = g.groupBy("event_id").agg(
        F.max(F.struct(F.col("recorded_at"), class_index(F.col("label")).alias("k"), F.col("label"))).alias("b"))
    return best.select("event_id", F.col("b.label").alias("true_class"))


LABELLED_COLUMNS = ["event_id", "ts", "model_version", "person_id", "request", "predicted_risk",
                    "proba_low", "proba_medium", "proba_high", "true_class"]


def labelled_traffic(log: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Captured predictions joined by event id to their latest ground-truth label."""
    return captured_predictions(log).join(latest_labels(ground_truth), "event_id", "inner").select(*LABELLED_COLUMNS)


# ----------------------------------------------------------------------------------------------
# Classification metrics

def confusion_cells(df: DataFrame, group_cols: list[str], true_col: str = "true_class",
                    pred_col: str = "predicted_risk") -> DataFrame:
    """One row per group with n and the nine (true, predicted) cell counts ``c_<t>_<p>``."""
    cells = [F.count_if((F.col(true_col) == t) & (F.col(pred_col) == p)).alias(f"c_{t}_{p}")
             for t in CLASSES for p in CLASSES]
    return df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"), *cells)


def _div0(a: Column, b: Column) -> Column:
    return F.when(b > 0, a / b).otherwise(F.lit(0.0))


def class_metric_columns(c: str) -> dict[str, Column]:
    tp = F.col(f"c_{c}_{c}")
    predicted = sum((F.col(f"c_{t}_{c}") for t in CLASSES), F.lit(0))
    support = sum((F.col(f"c_{c}_{p}") for p in CLASSES), F.lit(0))
    precision = _div0(tp.cast("double"), predicted)
    recall = _div0(tp.cast("double"), support)
    f1 = _div0(2 * precision * recall, precision + recall)
    return {"precision": precision, "recall": recall, "f1": f1, "support": support.cast("long")}


def summary_columns() -> dict[str, Column]:
    correct = sum((F.col(f"c_{c}_{c}") for c in CLASSES), F.lit(0))
    f1s = [class_metric_columns(c)["f1"] for c in CLASSES]
    return {
        "accuracy": _div0(correct.cast("double"), F.col("n")),
        "macro_f1": sum(f1s[1:], f1s[0]) / F.lit(float(len(CLASSES))),
        "high_recall": class_metric_columns("High")["recall"],
    }


def confusion_long(cells: DataFrame, group_cols: list[str]) -> DataFrame:
    return cells.select(*group_cols, F.inline(F.array(*[
        F.struct(F.lit(t).alias("true_class"), F.lit(p).alias("predicted_class"),
                 F.col(f"c_{t}_{p}").cast("long").alias("count")) for t in CLASSES for p in CLASSES])))


def per_class_long(cells: DataFrame, group_cols: list[str]) -> DataFrame:
    structs = []
    for c in CLASSES:
        m = class_metric_columns(c)
        structs.append(F.struct(F.lit(c).alias("class"), m["precision"].alias("precision"),
                                m["recall"].alias("recall"), m["f1"].alias("f1"), m["support"].alias("support")))
    return cells.select(*group_cols, F.inline(F.array(*structs)))


def summary(cells: DataFrame, group_cols: list[str]) -> DataFrame:
    s = summary_columns()
    return cells.select(*group_cols, "n", s["accuracy"].alias("accuracy"), s["macro_f1"].alias("macro_f1"),
                        s["high_recall"].alias("high_recall"))


def roc_auc_ovr(df: DataFrame, group_cols: list[str], true_col: str = "true_class",
                buckets: int = 4096) -> DataFrame:
    """One-vs-rest AUC per (group, class) with ties counting one half, and their mean 'macro'.

    Rows are counted per distinct (group, class, score); the count of negatives scoring below
    each score is an exclusive prefix sum over probability buckets (scores lie in [0, 1]), so
    no group is ever sorted inside one task.
    """
    long = df.select(*group_cols, F.inline(F.array(*[
        F.struct(F.lit(c).alias("class"), F.col(PROBA[c]).alias("score"),
                 (F.col(true_col) == c).alias("pos")) for c in CLASSES])))
    long = long.where(F.col("score").isNotNull() & F.col("pos").isNotNull())
    g = [*group_cols, "class"]
    counts = long.groupBy(*g, "score").agg(F.count_if(F.col("pos")).alias("p"), F.count_if(~F.col("pos")).alias("q"))
    bucket = F.least(F.greatest(F.floor(F.col("score") * buckets), F.lit(0)), F.lit(buckets)).cast("long")
    ranked = exclusive_prefix_sums(counts, "score", ["q"], bucket, group_cols=g)
    per = ranked.groupBy(*g).agg(
        F.sum(F.col("p") * (F.col("q_before") + F.col("q") / 2.0)).alias("wins"),
        F.sum("p").alias("P"), F.sum("q").alias("N"))
    auc = per.select(*g, F.when((F.col("P") > 0) & (F.col("N") > 0),
                                F.col("wins") / (F.col("P") * F.col("N"))).alias("auc"))
    macro = auc.groupBy(*group_cols).agg(
        F.when(F.count("auc") == len(CLASSES), F.avg("auc")).alias("auc"),
    ).select(*group_cols, F.lit("macro").alias("class"), "auc")
    return auc.unionByName(macro)


def log_loss(df: DataFrame, group_cols: list[str], true_col: str = "true_class", eps: float = 1e-15) -> DataFrame:
    p = F.coalesce(*[F.when(F.col(true_col) == c, F.col(PROBA[c])) for c in CLASSES])
    return df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"),
                                       F.avg(-F.log(F.greatest(p, F.lit(eps)))).alias("log_loss"))


def label_agreement(df: DataFrame, group: str = "model_version", true_col: str = "true_class",
                    pred_col: str = "predicted_risk") -> DataFrame:
    hit = (F.col(pred_col) == F.col(true_col)).cast("long")
    by = df.groupBy(F.col(group).cast("string").alias("group_value")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(hit).alias("agreements"))
    total = df.agg(F.count(F.lit(1)).alias("n"), F.sum(hit).alias("agreements")).select(
        F.lit("all").alias("group_value"), "n", F.coalesce("agreements", F.lit(0)).alias("agreements"))
    return by.unionByName(total).select("group_value", "n", F.col("agreements").cast("long"),
                                        (F.col("agreements") / F.col("n")).alias("agreement_rate"))


def fairness_slices(df: DataFrame, slices: list[str], min_n: int = 30, true_col: str = "true_class",
                    pred_col: str = "predicted_risk") -> DataFrame:
    """Recall of each true class within each subgroup value; groups below ``min_n`` dropped."""
    long = df.select(true_col, pred_col, F.inline(F.array(*[
        F.struct(F.lit(s).alias("slice"), F.col(s).cast("string").alias("value")) for s in slices])))
    by = long.groupBy("slice", "value", F.col(true_col).alias("class")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(pred_col) == F.col(true_col)).alias("hits"))
    return by.where((F.col("n") >= min_n) & F.col("class").isin(*CLASSES)).select(
        "slice", "value", "class", (F.col("hits") / F.col("n")).alias("recall"), "n")


# ----------------------------------------------------------------------------------------------
# Traffic

def window_start(ts: Column, seconds: int) -> Column:
    return F.window(ts, f"{seconds} seconds").start


def traffic_windows(log: DataFrame, period_seconds: int = 300) -> DataFrame:
    """Requests, errors and mean latency per tumbling window; repeated event rows count once."""
    d = log.dropDuplicates(["event_id"])
    return d.groupBy(window_start(F.col("ts"), period_seconds).alias("window_start")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status_code") != 200).alias("errors"),
        F.avg("latency_us").alias("mean_latency_us"))


def threshold_alarms(windows: DataFrame, min_errors: int = 1, latency_threshold_us: float = 30000.0) -> DataFrame:
    errors = windows.where(F.col("errors") >= min_errors).select(
        "window_start", F.lit("errors").alias("alarm"), F.col("errors").cast("double").alias("value"))
    latency = windows.where(F.col("mean_latency_us") >= latency_threshold_us).select(
        "window_start", F.lit("latency").alias("alarm"), F.col("mean_latency_us").alias("value"))
    return errors.unionByName(latency)


def traffic_summary(windows: DataFrame, hours: int = 3) -> DataFrame:
    """The last ``hours`` of window points with HH:mm labels, totals and the mean of window means.

    One plan: the latest window and the totals are one-row aggregates cross-joined back, so the
    windows' exchange is reused and the log is scanned once.
    """
    latest = windows.agg(F.max("window_start").alias("_latest"))
    kept = windows.crossJoin(latest).where(
        F.col("window_start") > F.col("_latest") - F.expr(f"INTERVAL {hours} HOURS")).drop("_latest")
    totals = kept.agg(F.sum("requests").cast("long").alias("total_requests"),
                      F.avg("mean_latency_us").cast("double").alias("mean_of_means"))
    return kept.crossJoin(totals).select(
        "window_start", F.date_format("window_start", "HH:mm").alias("label"), "requests", "mean_latency_us",
        "total_requests", "mean_of_means").orderBy("window_start")


def quality_windows(labelled: DataFrame, seconds: int = 3600) -> DataFrame:
    cells = confusion_cells(labelled.withColumn("window_start", window_start(F.col("ts"), seconds)), ["window_start"])
    return summary(cells, ["window_start"])


def request_fields(request: Column) -> Column:
    return F.split(request, ",")


def well_formed_request(request: Column, fields: int = REQUEST_FIELDS) -> Column:
    """True when the request is exactly ``fields`` comma-separated numbers."""
    parts = request_fields(request)
    return (F.size(parts) == fields) & F.forall(parts, lambda x: x.try_cast("double").isNotNull())


def bias_windows(labelled: DataFrame, seconds: int = 3600, facet_field: int = GENDER_MALE_FIELD) -> DataFrame:
    """Per window and class: facet (gender_Male = 1) against the rest, one-vs-rest."""
    d = labelled.where(well_formed_request(F.col("request")))
    facet = request_fields(F.col("request"))[facet_field - 1].try_cast("double") == 1.0
    d = d.withColumn("window_start", window_start(F.col("ts"), seconds)).withColumn("facet", facet)
    aggs = [F.count_if(F.col("facet")).alias("n_facet"), F.count_if(~F.col("facet")).alias("n_rest")]
    for c in CLASSES:
        for side, cond in (("f", F.col("facet")), ("r", ~F.col("facet"))):
            aggs += [F.count_if(cond & (F.col("predicted_risk") == c)).alias(f"pred_{side}_{c}"),
                     F.count_if(cond & (F.col("true_class") == c)).alias(f"true_{side}_{c}"),
                     F.count_if(cond & (F.col("true_class") == c) & (F.col("predicted_risk") == c)).alias(
                         f"hit_{side}_{c}")]
    w = d.groupBy("window_start").agg(*aggs)
    structs = []
    for c in CLASSES:
        rate_f = F.when(F.col("n_facet") > 0, F.col(f"pred_f_{c}") / F.col("n_facet"))
        rate_r = F.when(F.col("n_rest") > 0, F.col(f"pred_r_{c}") / F.col("n_rest"))
        rec_f = F.when(F.col(f"true_f_{c}") > 0, F.col(f"hit_f_{c}") / F.col(f"true_f_{c}"))
        rec_r = F.when(F.col(f"true_r_{c}") > 0, F.col(f"hit_r_{c}") / F.col(f"true_r_{c}"))
        structs.append(F.struct(
            F.lit(c).alias("class"), F.col("n_facet").alias("n_facet"), F.col("n_rest").alias("n_rest"),
            rate_f.alias("rate_facet"), rate_r.alias("rate_rest"), (rate_r - rate_f).alias("parity_difference"),
            F.when(rate_r != 0, rate_f / rate_r).alias("disparate_impact"),
            (rec_r - rec_f).alias("recall_difference")))
    return w.select("window_start", F.inline(F.array(*structs)))


# ----------------------------------------------------------------------------------------------
# Data quality against a baseline

CONSTRAINT_CHECKS = ("completeness", "data_type", "non_negative")


def feature_constraints(matrix: DataFrame, names: list[str], features_col: str = "features") -> DataFrame:
    """Constraints suggested by a baseline matrix (one ``array<double>`` row per member).

    Per input: ``data_type`` (Integral when every value is whole, else Fractional),
    ``completeness`` (share of rows with a non-null, non-NaN value), ``non_negative``, and the
    observed ``min`` / ``max``.  The inputs are exploded and aggregated by position, so the
    shuffle carries one partial row per (task, input), not the rows themselves.
    """
    rows = matrix.agg(F.count(F.lit(1)).alias("n")).select("n")
    long = matrix.select(F.posexplode(features_col).alias("i", "x"))
    good = F.col("x").isNotNull() & ~F.isnan("x")
    stats = long.groupBy("i").agg(
        F.count_if(good).alias("present"),
        F.count_if(good & (F.col("x") != F.floor("x"))).alias("fractional"),
        F.min(F.when(good, F.col("x"))).alias("min"), F.max(F.when(good, F.col("x"))).alias("max"))
    name_map = F.array(*[F.lit(n) for n in names])
    return stats.crossJoin(F.broadcast(rows)).select(
        F.element_at(name_map, (F.col("i") + 1).cast("int")).alias("feature"),
        F.when(F.col("fractional") > 0, "Fractional").otherwise("Integral").alias("data_type"),
        (F.col("present") / F.col("n")).alias("completeness"),
        F.coalesce(F.col("min") >= 0, F.lit(True)).alias("non_negative"),
        "min", "max").orderBy(F.array_position(name_map, F.col("feature")))


def constraint_violations(log: DataFrame, constraints: DataFrame, fields: list[str], seconds: int = 3600) -> DataFrame:
    """Per window, input and check: the captured requests measured against the constraints.

    A request that is not exactly ``len(fields)`` numbers counts as missing every input.
    ``completeness`` fails when the window's share of present values is below the baseline's,
    ``data_type`` when an Integral input carries a fractional value, ``non_negative`` when a
    non-negative input carries a negative one.  Inputs are matched to request fields by name;
    fields without a constraint, and inputs the request layout does not carry, are not checked.  ``violated_features`` counts the window's
    inputs failing at least one check.
    """
    d = log.dropDuplicates(["event_id"]).select(
        window_start(F.col("ts"), seconds).alias("window_start"),
        F.split(F.col("request"), ",").alias("parts"))
    d = d.select("window_start", F.when(F.size("parts") == len(fields),
                                       F.transform("parts", lambda x: x.try_cast("double"))).alias("v"))
    totals = d.groupBy("window_start").agg(F.count(F.lit(1)).alias("requests"))
    good = F.col("x").isNotNull() & ~F.isnan("x")
    per = (d.where(F.col("v").isNotNull()).select("window_start", F.posexplode("v").alias("i", "x"))
           .groupBy("window_start", "i").agg(
               F.count_if(good).alias("present"),
               F.count_if(good & (F.col("x") != F.floor("x"))).alias("fractional"),
               F.count_if(good & (F.col("x") < 0)).alias("negative")))
    field_map = F.array(*[F.lit(n) for n in fields])
    per = per.select("window_start", F.element_at(field_map, (F.col("i") + 1).cast("int")).alias("feature"),
                     "present", "fractional", "negative")
    # Constraints are one row per model input, so their size is bounded by the vocabulary.
    checked = constraints.where(F.col("feature").isin(fields)).select("feature", "data_type", "completeness",
                                                                        "non_negative")
    grid = totals.crossJoin(F.broadcast(checked))
    j = grid.join(per, ["window_start", "feature"], "left").fillna(0, ["present", "fractional", "negative"])
    share = F.col("present") / F.col("requests")
    checks = F.array(
        F.struct(F.lit("completeness").alias("check"), (F.col("requests") - F.col("present")).alias("failing"),
                 share.alias("observed"), F.col("completeness").alias("expected"),
                 (share < F.col("completeness") - 1e-12).alias("violated")),
        F.struct(F.lit("data_type").alias("check"),
                 F.when(F.col("data_type") == "Integral", F.col("fractional")).otherwise(F.lit(0)).alias("failing"),
                 F.when(F.col("present") > 0, 1 - F.col("fractional") / F.col("present")).alias("observed"),
                 F.when(F.col("data_type") == "Integral", 1.0).otherwise(0.0).alias("expected"),
                 ((F.col("data_type") == "Integral") & (F.col("fractional") > 0)).alias("violated")),
        F.struct(F.lit("non_negative").alias("check"),
                 F.when(F.col("non_negative"), F.col("negative")).otherwise(F.lit(0)).alias("failing"),
                 F.when(F.col("present") > 0, 1 - F.col("negative") / F.col("present")).alias("observed"),
                 F.when(F.col("non_negative"), 1.0).otherwise(0.0).alias("expected"),
                 (F.col("non_negative") & (F.col("negative") > 0)).alias("violated")))
    long = j.select("window_start", "feature", "requests", F.inline(checks))
    per_feature = long.groupBy("window_start", "feature").agg(F.bool_or("violated").alias("any_violated"))
    counts = per_feature.groupBy("window_start").agg(F.count_if("any_violated").alias("violated_features"))
    return long.join(counts, "window_start").select(
        "window_start", "feature", "check", "requests", F.col("failing").cast("long").alias("failing"),
        "observed", "expected", "violated", "violated_features")
