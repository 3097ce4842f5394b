"""Risk-tier classifiers on MLlib: multinomial logistic, weighted random forest, boosted trees.

MLlib's gradient-boosted trees are binary, so the three-class booster fits one binary booster
per class (one against the rest) and normalises the three positive-class probabilities to sum
to one.  All fitting is distributed MLlib training on the cached train split; predictions are
JVM-side transforms, and the class with the largest probability wins, the first of Low,
Medium, High on a tie.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

from pyspark import inheritable_thread_target
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestrata.config import CLASSES
from carestrata.sources import lake

MAX_TREE_DEPTH = 30  # MLlib's limit; depth 0 ("unlimited") maps to it.
# A forest visits every row once per tree, so few rows keep several tasks busy. They share the trees:
# each partition of the rows adds statistics of every node to merge, so a forest has fewer and larger ones.
# The parts of a forest stay few, as each keeps its own copy of the rows.
FOREST_TASKS, FOREST_TASK_ROWS = 8, 2_000
FOREST_PARTITION = 4  # times the rows that other runs have in a partition


@dataclass(frozen=True)
class RunSpec:
    """One candidate model: family and its hyper-parameters."""

    run: str
    model: str  # "logreg", "rf" or "boost"
    c: float = 1.0
    max_iter: int = 5000
    tol: float = 1e-6  # relative change of the logistic loss at which L-BFGS stops
    trees: int = 300
    depth: int = 6
    min_leaf: int = 5
    eta: float = 0.1
    min_child_weight: float = 5.0
    subsample: float = 0.8
    colsample: float = 0.8
    rounds: int = 40
    seed: int = 42
    partition_rows: int = 25_000  # training rows in a partition; part of the model, as row sampling depends on it
    early_stop: bool = False  # boosting ends once the log loss of the validation rows no longer improves


SWEEP: tuple[RunSpec, ...] = (
    RunSpec("logreg-c1", "logreg", c=1.0, max_iter=5000),
    RunSpec("rf-d16-l5", "rf", trees=300, depth=16, min_leaf=5),
    RunSpec("boost-e01-d6-w5", "boost", eta=0.1, depth=6, min_child_weight=5),
    RunSpec("boost-e005-d6-w5", "boost", eta=0.05, depth=6, min_child_weight=5),
    RunSpec("boost-e01-d8-w1", "boost", eta=0.1, depth=8, min_child_weight=1),
)


def label_index(col: str = "risk_class") -> Column:
    """Low, Medium, High to 0.0, 1.0, 2.0."""
    return (F.array_position(F.array(*[F.lit(c) for c in CLASSES]), F.col(col)) - 1).cast("double")


def as_training_frame(encoded: DataFrame) -> DataFrame:
    """person_id, split (if given), label, features (vector) from encoded rows carrying risk_class."""
    keys = [c for c in ("person_id", "split") if c in encoded.columns]
    return encoded.select(*keys, label_index().alias("label"), array_to_vector("features").alias("features"))


def balanced_weights(train: DataFrame) -> dict[float, float]:
    """n / (k * n_class) per class index, from the train split's class counts (k rows)."""
    counts = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    n, k = sum(counts.values()), len(CLASSES)
    return {lbl: n / (k * c) for lbl, c in counts.items()}


def side_by_side(spark: SparkSession, job: Callable, items: Iterable) -> list:
    """``job`` of every item in its own thread, as small Spark jobs leave most of a cluster idle."""
    items = list(items)
    with ThreadPoolExecutor(len(items)) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(job), item) for item in items]
        return [f.result() for f in started]


def _depth(d: int) -> int:
    return MAX_TREE_DEPTH if d <= 0 else min(d, MAX_TREE_DEPTH)


class TierModel:
    """A fitted classifier with ``predict(features_df) -> probabilities`` and save/load."""

    def __init__(self, spec: RunSpec, parts: list):
        self.spec, self.parts = spec, parts

    def probabilities(self, df: DataFrame) -> DataFrame:
        """Add proba_low, proba_medium, proba_high to rows with a ``features`` vector column."""
        if self.spec.model == "rf":
            return normalise(self._votes(df))
        if self.spec.model == "logreg":
            m = self.parts[0]
            out = m.setProbabilityCol("_p").setRawPredictionCol("_raw").setPredictionCol("_pred").transform(df)
            p = vector_to_array("_p")
            out = out.select(*df.columns, p[0].alias("proba_low"), p[1].alias("proba_medium"),
                             p[2].alias("proba_high"))
            return normalise(out)
        out = df
        for i, m in enumerate(self.parts):
            out = (m.setProbabilityCol(f"_p{i}").setRawPredictionCol(f"_r{i}").setPredictionCol(f"_y{i}")
                   .transform(out))
            out = out.withColumn(f"_q{i}", vector_to_array(f"_p{i}")[1]).drop(f"_p{i}", f"_r{i}", f"_y{i}")
        out = out.select(*df.columns, F.col("_q0").alias("proba_low"), F.col("_q1").alias("proba_medium"),
                         F.col("_q2").alias("proba_high"))
        return normalise(out)

    def _votes(self, df: DataFrame) -> DataFrame:
        """Sum of the trees' class shares over all parts of a forest."""
        out = df
        for i, m in enumerate(self.parts):
            out = m.setRawPredictionCol(f"_r{i}").setProbabilityCol("").setPredictionCol("").transform(out)
        votes = [vector_to_array(f"_r{i}") for i in range(len(self.parts))]
        return out.select(*df.columns, *[sum((v[k] for v in votes[1:]), votes[0][k]).alias(name)
                                         for k, name in enumerate(("proba_low", "proba_medium", "proba_high"))])

    def importances(self) -> list[float]:
        """Impurity gain by input of a tree model: the mean over the boosters, or over all trees of a forest."""
        weights = [m.getNumTrees if self.spec.model == "rf" else 1 for m in self.parts]
        vectors = [m.featureImportances.toArray() for m in self.parts]
        return [float(sum(w * x for w, x in zip(weights, xs)) / sum(weights)) for xs in zip(*vectors)]

    def save(self, spark: SparkSession, path: str) -> None:
        side_by_side(spark, lambda i: self.parts[i].write().overwrite().save(f"{path}/part-{i}"), range(len(self.parts)))
        lake.write_text(spark, f"{path}/spec.json", json.dumps(asdict(self.spec) | {"parts": len(self.parts)}))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "TierModel":
        saved = json.loads(lake.read_text(spark, f"{path}/spec.json"))
        parts = saved.pop("parts")
        spec = RunSpec(**saved)
        loader = {"logreg": LogisticRegressionModel, "rf": RandomForestClassificationModel,
                  "boost": GBTClassificationModel}[spec.model]
        return TierModel(spec, side_by_side(spark, lambda i: loader.load(f"{path}/part-{i}"), range(parts)))


def normalise(df: DataFrame) -> DataFrame:
    """Scale the three probabilities to sum to one and add the argmax class (first on ties)."""
    total = F.col("proba_low") + F.col("proba_medium") + F.col("proba_high")
    out = df.select(*[c for c in df.columns if c not in ("proba_low", "proba_medium", "proba_high")],
                    *[(F.col(c) / total).alias(c) for c in ("proba_low", "proba_medium", "proba_high")])
    return out.withColumn("y_pred", argmax_class())


def argmax_class() -> Column:
    p = F.array("proba_low", "proba_medium", "proba_high")
    return F.element_at(F.array(*[F.lit(c) for c in CLASSES]), F.array_position(p, F.array_max(p)).cast("int"))


def partitions(rows: int, spec: RunSpec) -> int:
    """Tasks that a run's training rows are enough for; they follow from the number of rows alone."""
    least = min(FOREST_TASKS, -(-rows // FOREST_TASK_ROWS)) if spec.model == "rf" else 1
    return max(-(-rows // spec.partition_rows), least, 1)


def repeatable(train: DataFrame, spec: RunSpec) -> DataFrame:
    """The training rows dealt out by member and sorted, so that a seed draws the same samples.

    MLlib samples rows by partition and position; both must not depend on how the input was stored
    or shuffled. Their number follows from the number of rows, so that small populations do not pay for
    idle tasks in every step and large ones use the whole cluster.
    """
    rows = train.count()
    n = -(-rows // (FOREST_PARTITION * spec.partition_rows)) if spec.model == "rf" else partitions(rows, spec)
    return train.repartition(max(n, 1), "person_id").sortWithinPartitions("person_id", "label")


def fit(spec: RunSpec, train: DataFrame, validation: DataFrame | None = None) -> TierModel:
    """Fit one run on the train frame (person_id, label, features).

    With ``validation`` rows, boosting stops once their log loss no longer improves; the other
    families do not use them.
    """
    train = repeatable(train.select("person_id", "label", "features"), spec).cache()
    try:
        if spec.model == "logreg":
            return TierModel(spec, [_logistic(spec, train.count()).fit(train)])
        if spec.model == "rf":
            return TierModel(spec, _forest(spec, train))
        return TierModel(spec, _boosters(spec, train, validation))
    finally:
        train.unpersist()


def _logistic(spec: RunSpec, rows: int) -> LogisticRegression:
    return LogisticRegression(family="multinomial", regParam=1.0 / (spec.c * max(rows, 1)), elasticNetParam=0.0,
                              standardization=False, maxIter=spec.max_iter, tol=spec.tol)


def _forest(spec: RunSpec, train: DataFrame) -> list[RandomForestClassificationModel]:
    """The forest in parts that fit side by side; its trees do not depend on each other."""
    w = balanced_weights(train)
    wexpr = F.coalesce(*[F.when(F.col("label") == lbl, F.lit(v)) for lbl, v in w.items()], F.lit(1.0))
    weighted = train.withColumn("w", wexpr)
    parts = min(partitions(train.count(), spec), FOREST_TASKS, spec.trees)

    def one(k: int) -> RandomForestClassificationModel:
        # Deep trees: rows remember their node instead of walking down to it in every pass, and more nodes share a pass.
        rf = RandomForestClassifier(cacheNodeIds=True, maxMemoryInMB=512, numTrees=len(range(k, spec.trees, parts)), maxDepth=_depth(spec.depth),
                                    minInstancesPerNode=spec.min_leaf, weightCol="w", seed=spec.seed + k, featureSubsetStrategy="sqrt", maxBins=64)
        return rf.fit(weighted)

    return side_by_side(train.sparkSession, one, range(parts))


def _boosters(spec: RunSpec, train: DataFrame, validation: DataFrame | None) -> list[GBTClassificationModel]:
    """One booster per class against the rest; they do not depend on each other, so they fit side by side."""
    rows = train
    if validation is not None:
        held = repeatable(validation.select(*train.columns), spec)
        rows = train.withColumn("held", F.lit(False)).unionByName(held.withColumn("held", F.lit(True)))

    def one(k: int) -> GBTClassificationModel:
        gbt = GBTClassifier(maxIter=spec.rounds, stepSize=spec.eta, maxDepth=_depth(spec.depth),
                            minInstancesPerNode=max(1, int(spec.min_child_weight)), subsamplingRate=spec.subsample,
                            featureSubsetStrategy=str(spec.colsample), seed=spec.seed + k, maxBins=64)
        if validation is not None:
            gbt = gbt.setValidationIndicatorCol("held")
        return gbt.fit(rows.withColumn("label", (F.col("label") == float(k)).cast("double")))

    return side_by_side(train.sparkSession, one, range(len(CLASSES)))


def validation_loss_per_round(model: TierModel, validation: DataFrame) -> DataFrame | None:
    """Binary log loss per boosting round of each one-against-rest booster on validation rows.

    MLlib's boosting loss is twice the log loss.
    """
    if model.spec.model != "boost":
        return None
    spark = validation.sparkSession
    rows = []
    for k, m in enumerate(model.parts):
        binary = validation.withColumn("label", (F.col("label") == float(k)).cast("double"))
        for i, loss in enumerate(m.evaluateEachIteration(binary)):
            rows.append((model.spec.run, CLASSES[k], i + 1, float(loss) / 2))
    return spark.createDataFrame(rows, "run string, class string, round int, log_loss double")
