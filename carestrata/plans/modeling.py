"""Encoding, baselines, model fitting and selection, batch scoring and the outreach worklist.

Fitted models, their predictions, the leaderboard and the production scores are stages of the
study: the first job that needs one fits or scores and stores it, later jobs load it.  Scoring
always reloads the stored champion, as a separate scoring job would.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestrata.config import CLASSES, SPLITS
from carestrata.operators import models as ml
from carestrata.operators import monitoring as mon
from carestrata.operators.encoding import Vocabulary, encode, fit_vocabulary
from carestrata.operators.ranking import global_row_number, tie_aware_terciles
from carestrata.operators.validation import score_checks
from carestrata.plans.claims import _study, training_stage
from carestrata.plans.study import Study
from carestrata.sources import lake

TRAIN, VALIDATION, TEST = (n for n, _ in SPLITS.shares)
PRODUCTION = SPLITS.rest
PROBABILITIES = ("proba_low", "proba_medium", "proba_high")
PRED_COLUMNS = ["person_id", "split", "y_true", "y_pred", *PROBABILITIES]


# ----------------------------------------------------------------------------------------------
# Encoding

def vocabulary(s: Study, fit_on: str = TRAIN) -> Vocabulary:
    path = s.path(f"vocabulary_{fit_on}.json")
    if not lake.exists(s.spark, path):
        fit_vocabulary(training_stage(s), fit_on).save(s.spark, path)
    return Vocabulary.load(s.spark, path)


def feature_matrix_stage(s: Study, fit_on: str = TRAIN) -> DataFrame:
    vocab = vocabulary(s, fit_on)
    return s.stage(f"feature_matrix_{fit_on}", lambda: encode(training_stage(s), vocab, ("person_id", "split", "risk_class")))


def feature_matrix(spark: SparkSession, data_dir: str, fit_on: str = TRAIN) -> DataFrame:
    """person_id, split, features (array<double>); the vocabulary is saved beside it."""
    return feature_matrix_stage(_study(spark, data_dir), fit_on).select("person_id", "split", "features")


def _labelled_frame(s: Study, splits: tuple[str, ...]) -> DataFrame:
    return ml.as_training_frame(feature_matrix_stage(s).where(F.col("split").isin(*splits)))


# ----------------------------------------------------------------------------------------------
# Baselines

def baseline_predictions(spark: SparkSession, data_dir: str, split: str = TEST) -> DataFrame:
    """Majority class of the train split, and tie-aware visit terciles over the whole cohort."""
    s = _study(spark, data_dir)
    table = training_stage(s)
    counts = {r["risk_class"]: r["n"] for r in table.where(F.col("split") == TRAIN).groupBy("risk_class").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    majority = max(CLASSES, key=lambda c: (counts.get(c, 0), -CLASSES.index(c)))
    rule = tie_aware_terciles(table.select("person_id", "split", "risk_class", "total_visits"), "total_visits",
                              out="y_pred_b2_visits_rule")
    out = rule.where(F.col("split") == split).select(
        "person_id", F.col("risk_class").alias("y_true"), F.lit(majority).alias("y_pred_b1_majority"),
        "y_pred_b2_visits_rule")
    path = s.output_path(f"baseline_predictions_{split}")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def one_hot(pred: str) -> list:
    return [F.when(F.col(pred) == c, 1.0).otherwise(0.0).alias(ml_col) for c, ml_col in
            zip(CLASSES, PROBABILITIES)]


def evaluate(preds: DataFrame, group_cols: list[str], true_col: str = "y_true", pred_col: str = "y_pred") -> DataFrame:
    """n, accuracy, macro F1, High recall and macro one-vs-rest AUC per group."""
    d = preds.withColumnRenamed(true_col, "true_class").withColumnRenamed(pred_col, "predicted_risk")
    summ = mon.summary(mon.confusion_cells(d, group_cols), group_cols)
    auc = mon.roc_auc_ovr(d, group_cols).where(F.col("class") == "macro").select(
        *group_cols, F.col("auc").alias("roc_auc_ovr"))
    return summ.join(auc, group_cols, "left")


def baseline_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _study(spark, data_dir)
    bp = baseline_predictions(spark, s, TEST)
    parts = []
    for name, col in (("majority", "y_pred_b1_majority"), ("visits_rule", "y_pred_b2_visits_rule")):
        parts.append(bp.select(F.lit(name).alias("baseline"), "y_true", F.col(col).alias("y_pred"), *one_hot(col)))
    preds = parts[0].unionByName(parts[1])
    out = evaluate(preds, ["baseline"]).select("baseline", "n", "accuracy", "macro_f1", "high_recall", "roc_auc_ovr")
    out.write.mode("overwrite").json(s.output_path("baseline_metrics"))
    return out


# ----------------------------------------------------------------------------------------------
# Fitting

def model_path(s: Study, run: str) -> str:
    return s.path("models", run)


def fitted(s: Study, spec: ml.RunSpec) -> ml.TierModel:
    """The model of a run, fitted on the train split and saved on first use; only later uses load it.

    Loading rebuilds every tree, which takes long for a deep forest.
    """
    path = model_path(s, spec.run)
    if lake.exists(s.spark, f"{path}/spec.json"):
        return ml.TierModel.load(s.spark, path)
    held = _labelled_frame(s, (VALIDATION,)) if spec.early_stop else None
    model = ml.fit(spec, _labelled_frame(s, (TRAIN,)), held)
    model.save(s.spark, path)
    if spec.model == "boost":
        losses = ml.validation_loss_per_round(model, _labelled_frame(s, (VALIDATION,)))
        losses.write.mode("overwrite").parquet(s.path("models", spec.run + "_validation_loss"))
    return model


def predictions(s: Study, spec: ml.RunSpec) -> DataFrame:
    """Validation and test predictions of a run (stored stage)."""
    def build():
        model = fitted(s, spec)
        frame = _labelled_frame(s, (VALIDATION, TEST))
        out = model.probabilities(frame)
        return out.select("person_id", "split",
                          F.element_at(F.array(*[F.lit(c) for c in CLASSES]), (F.col("label") + 1).cast("int"))
                          .alias("y_true"), "y_pred", "proba_low", "proba_medium", "proba_high")
    return s.stage(f"predictions_{spec.run}", build).select(*PRED_COLUMNS)


def _spec(run: str) -> ml.RunSpec:
    return next(r for r in ml.SWEEP if r.run == run)


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions(_study(spark, data_dir), _spec("logreg-c1"))


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions(_study(spark, data_dir), _spec("rf-d16-l5"))


def train_boosted(spark: SparkSession, data_dir: str, early_stop: bool = False) -> DataFrame:
    """Predictions of the boosted trees; ``early_stop`` ends boosting by the validation rows' log loss."""
    spec = _spec("boost-e01-d6-w5")
    if early_stop:
        spec = replace(spec, run=f"{spec.run}-early", early_stop=True)
    return predictions(_study(spark, data_dir), spec)


def all_predictions(s: Study, runs: tuple[ml.RunSpec, ...]) -> list[DataFrame]:
    """Predictions of every run. The runs fit side by side, as the many small steps of one leave most of a cluster idle."""
    feature_matrix_stage(s)  # all runs read it
    with ThreadPoolExecutor(len(runs)) as pool:
        started = [pool.submit(inheritable_thread_target(s.spark)(predictions), s, spec) for spec in runs]
        return [f.result() for f in started]


def leaderboard_stage(s: Study, runs=ml.SWEEP) -> DataFrame:
    def build():
        preds = None
        for spec, found in zip(runs, all_predictions(s, runs)):
            p = found.select(F.lit(spec.run).alias("run"), F.lit(spec.model).alias("model"), "*")
            preds = p if preds is None else preds.unionByName(p)
        m = evaluate(preds, ["run", "model", "split"])
        val = m.where(F.col("split") == VALIDATION).select(
            "run", "model", F.col("macro_f1").alias("val_macro_f1"), F.col("high_recall").alias("val_high_recall"))
        test = m.where(F.col("split") == TEST).select(
            "run", F.col("macro_f1").alias("test_macro_f1"), F.col("high_recall").alias("test_high_recall"),
            F.col("roc_auc_ovr").alias("test_roc_auc"))
        return val.join(test, "run")
    return s.stage("leaderboard", build).orderBy(F.desc("val_macro_f1"), "run")


def model_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaderboard_stage(_study(spark, data_dir)).select(
        "run", "model", "val_macro_f1", "val_high_recall", "test_macro_f1", "test_high_recall", "test_roc_auc")


class NoChampion(RuntimeError):
    """No run meets the recall floor, or the best run does not beat the baseline."""


def champion(s: Study, recall_floor: float = 0.70, gate: bool = False) -> dict:
    """The champion run: the qualifying run (validation High recall >= floor) with the largest
    validation macro F1, ties to the smaller run name.

    The champion is chosen on validation rows only.  With ``gate`` it must also beat the
    visit-tercile baseline's test macro F1, which is the check :func:`select_champion` reports
    and fails on.  The scoring and evaluation jobs use the chosen champion either way, so a
    failed gate stops the approval step without stopping the reports that show why.
    """
    board = leaderboard_stage(s)
    best = (board.where(F.col("val_high_recall") >= recall_floor)
            .orderBy(F.desc("val_macro_f1"), "run").limit(1).collect())
    if not best:
        raise NoChampion(f"no run reaches validation High recall >= {recall_floor}")
    row = best[0].asDict()
    if gate:
        base = baseline_benchmark(s.spark, s).where(F.col("baseline") == "visits_rule").first()["macro_f1"]
        if not row["test_macro_f1"] > base:
            raise NoChampion(f"champion {row['run']} test macro F1 {row['test_macro_f1']:.4f} "
                             f"does not beat the visit-tercile baseline {base:.4f}")
        row["baseline_test_macro_f1"] = base
    return row


def select_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _study(spark, data_dir)
    c = champion(s, gate=True)
    return spark.createDataFrame(
        [(c["run"], c["val_macro_f1"], c["val_high_recall"], c["test_macro_f1"], c["baseline_test_macro_f1"])],
        "run string, val_macro_f1 double, val_high_recall double, test_macro_f1 double, "
        "baseline_test_macro_f1 double")


# ----------------------------------------------------------------------------------------------
# Scoring

def scores_stage(s: Study) -> DataFrame:
    def build():
        run = champion(s)["run"]
        model = ml.TierModel.load(s.spark, model_path(s, run))  # reload the saved champion
        prod = feature_matrix_stage(s).where(F.col("split") == PRODUCTION)
        frame = prod.select("person_id", F.col("features").alias("_a")).withColumn(
            "features", ml.array_to_vector("_a")).drop("_a")
        out = model.probabilities(frame)
        return out.select("person_id", "proba_low", "proba_medium", "proba_high",
                          F.col("y_pred").alias("predicted_risk"))
    return s.stage("production_scores", build)


def batch_score_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Champion probabilities and tier for every production member; checks written beside."""
    s = _study(spark, data_dir)
    scores = scores_stage(s)
    score_checks(training_stage(s), scores).write.mode("overwrite").parquet(s.output_path("score_checks"))
    return scores


def score_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _study(spark, data_dir)
    return score_checks(training_stage(s), scores_stage(s))


def risk_worklist(spark: SparkSession, data_dir: str, top_k: int | None = None) -> DataFrame:
    """Every scored member ranked by proba_high descending, then person_id; ranks from 0."""
    s = _study(spark, data_dir)
    def build():
        ranked = global_row_number(scores_stage(s), [F.desc("proba_high"), F.asc("person_id")],
                                   s.path("worklist_sorted"))
        return ranked.select(F.col("position").alias("priority_rank"), "person_id", "proba_high", "predicted_risk")
    out = s.stage("worklist", build)
    if top_k is not None:
        out = out.where(F.col("priority_rank") < top_k)
    return out


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _study(spark, data_dir)
    counts = {r["predicted_risk"]: r["n"] for r in scores_stage(s).groupBy("predicted_risk").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    rows = [(c, counts.get(c, 0), (counts.get(c, 0) / total) if total else None) for c in CLASSES]
    return spark.createDataFrame(rows, "predicted_risk string, members long, share double")


# ----------------------------------------------------------------------------------------------
# Evaluation report, exemplars, replay sample and exports

def champion_predictions(s: Study) -> DataFrame:
    return predictions(s, _spec(champion(s)["run"]))


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form metrics of the champion on validation and test, written with test fairness."""
    s = _study(spark, data_dir)
    preds = champion_predictions(s)
    d = preds.withColumnRenamed("y_true", "true_class").withColumnRenamed("y_pred", "predicted_risk")
    cells = mon.confusion_cells(d, ["split"])
    counts = mon.confusion_long(cells, ["split"]).select(
        "split", F.lit("count").alias("metric"), F.col("true_class").alias("class"),
        F.col("predicted_class").alias("predicted"), F.col("count").cast("double").alias("value"))
    pc = mon.per_class_long(cells, ["split"])
    per_class = pc.select("split", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col("class").alias("class"), F.lit(None).cast("string").alias("predicted"),
                 F.col(m).cast("double").alias("value")) for m in ("precision", "recall", "f1", "support")])))
    summ = mon.summary(cells, ["split"])
    auc = mon.roc_auc_ovr(d, ["split"]).where(F.col("class") == "macro").select(
        "split", F.col("auc").alias("roc_auc_ovr"))
    ll = mon.log_loss(d, ["split"]).select("split", "log_loss")
    wide = summ.join(auc, "split", "left").join(ll, "split", "left")
    summary_rows = wide.select("split", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.lit(None).cast("string").alias("class"),
                 F.lit(None).cast("string").alias("predicted"), F.col(m).cast("double").alias("value"))
        for m in ("accuracy", "macro_f1", "high_recall", "roc_auc_ovr", "log_loss")])))
    report = counts.unionByName(per_class).unionByName(summary_rows)
    report.write.mode("overwrite").json(s.output_path("evaluation_report"))
    audit = training_stage(s).select("person_id", "gender", "race", "age_band")
    test = d.where(F.col("split") == TEST).join(audit, "person_id", "left")
    mon.fairness_slices(test, ["gender", "race", "age_band"], 30).write.mode("overwrite").parquet(
        s.output_path("evaluation_fairness"))
    return report


def class_exemplars(spark: SparkSession, data_dir: str, per_class: int = 4) -> DataFrame:
    """The members with the smallest keys in each class, with a feature summary and vector.

    ``row_number() <= k`` lets Spark cut each class to k rows before the shuffle.
    """
    s = _study(spark, data_dir)
    t = training_stage(s)
    w = Window.partitionBy("risk_class").orderBy("person_id")
    first = t.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= per_class)
    fm = feature_matrix_stage(s).select("person_id", "features")
    return first.join(fm, "person_id", "left").select(
        "risk_class", "person_id", "age", "total_visits", "drug_eras", "observation_months", "chf", "diabetes",
        "copd", "stroke", "cancer", "renal_disease", "features")


def replay_sample(spark: SparkSession, data_dir: str, n: int = 1500) -> DataFrame:
    """The n production members with the smallest keys, true class and features (a top-n)."""
    s = _study(spark, data_dir)
    prod = training_stage(s).where(F.col("split") == PRODUCTION).select("person_id", "risk_class")
    first = prod.orderBy("person_id").limit(n)
    return first.join(feature_matrix_stage(s).select("person_id", "features"), "person_id", "left")


def export_scoring_matrix(spark: SparkSession, data_dir: str, split: str = PRODUCTION,
                          with_key: bool = True) -> DataFrame:
    """Write one split's encoded rows as headerless comma-separated lines; return the rows."""
    s = _study(spark, data_dir)
    rows = feature_matrix_stage(s).where(F.col("split") == split).select("person_id", "features")
    nums = F.array_join(F.transform("features", lambda x: x.cast("string")), ",")
    line = F.concat_ws(",", F.col("person_id").cast("string"), nums) if with_key else nums
    rows.select(line.alias("value")).write.mode("overwrite").text(
        s.output_path(f"scoring_matrix_{split}_{'key' if with_key else 'nokey'}"))
    return rows


def ground_truth_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON Lines label records {eventId, groundTruthData: {data, encoding}} for the replay sample."""
    s = _study(spark, data_dir)
    out = replay_sample(spark, s).select(
        F.col("person_id").cast("string").alias("eventId"),
        F.struct(F.col("risk_class").alias("data"), F.lit("CSV").alias("encoding")).alias("groundTruthData"))
    path = s.output_path("ground_truth_labels")
    out.write.mode("overwrite").json(path)
    return spark.read.schema(out.schema).json(path)


def baseline_statistics(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per model input on the train split: count, mean, std, min, max and approximate quantiles."""
    s = _study(spark, data_dir)
    names = vocabulary(s).feature_names
    fm = feature_matrix_stage(s).where(F.col("split") == TRAIN)
    long = fm.select(F.posexplode("features").alias("i", "x"))
    qs = [0.25, 0.5, 0.75, 0.9, 0.99]
    stats = long.groupBy("i").agg(
        F.count("x").alias("count"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"), F.max("x").alias("max"),
        F.percentile_approx("x", F.array(*[F.lit(q) for q in qs]), accuracy).alias("q"))
    name_map = F.array(*[F.lit(n) for n in names])
    out = stats.select(F.element_at(name_map, (F.col("i") + 1).cast("int")).alias("feature"), "i", "count", "mean",
                       "std", "min", "max", *[F.col("q")[k].alias(f"p{int(q * 100)}") for k, q in enumerate(qs)])
    out = out.orderBy("i").drop("i")
    out.write.mode("overwrite").json(s.output_path("baseline_statistics"))
    return out


def suggested_constraints_stage(s: Study) -> DataFrame:
    """Constraints on each model input suggested by the train split (stored stage)."""
    def build():
        fm = feature_matrix_stage(s).where(F.col("split") == TRAIN)
        return mon.feature_constraints(fm, vocabulary(s).feature_names)
    return s.stage("suggested_constraints", build)


def suggest_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model input: data type, completeness, non-negativity and range on the train split."""
    s = _study(spark, data_dir)
    out = suggested_constraints_stage(s)
    out.write.mode("overwrite").json(s.output_path("suggested_constraints"))
    return out


def feature_importance(spark: SparkSession, data_dir: str, run: str | None = None, top: int = 15) -> DataFrame:
    """The ``top`` model inputs of a run (default: the champion) by importance.

    Tree models report MLlib's impurity-gain importances (for the one-per-class booster, the mean
    of the three models' importances); the logistic model reports each input's largest absolute
    coefficient over the three classes.  Values are normalised to sum to one.  The importance
    vector is as long as the model vocabulary, so reading it on the driver is bounded.
    """
    s = _study(spark, data_dir)
    run = run or champion(s)["run"]
    model = ml.TierModel.load(spark, model_path(s, run))
    names = vocabulary(s).feature_names
    if model.spec.model == "logreg":
        m = model.parts[0].coefficientMatrix.toArray()
        raw = [float(max(abs(m[k][i]) for k in range(m.shape[0]))) for i in range(m.shape[1])]
    else:
        raw = model.importances()
    total = sum(raw) or 1.0
    ranked = sorted(zip(names, raw), key=lambda nv: (-nv[1], nv[0]))[:top]
    rows = [(run, n, v / total, k + 1) for k, (n, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "run string, feature string, importance double, rank int")
