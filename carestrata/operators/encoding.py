"""Model input encoding: 17 numeric columns, then one-hot groups of age band, gender and state.

The vocabulary (each group's categories, sorted as text) is learned from the train split by
default and saved, so scoring later encodes with exactly the training columns; a category
outside the vocabulary, or a null, sets its whole group to zero.  The vocabulary is the size of
the category lists, so collecting it to the driver is bounded.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestrata.config import CATEGORICAL_FEATURES, NUMERIC_FEATURES, SPLITS
from carestrata.sources import lake


@dataclass(frozen=True)
class Vocabulary:
    numeric: tuple[str, ...]
    categories: tuple[tuple[str, tuple[str, ...]], ...]

    @property
    def feature_names(self) -> list[str]:
        names = list(self.numeric)
        for col, values in self.categories:
            names += [f"{col}_{v}" for v in values]
        return names

    def to_json(self) -> str:
        return json.dumps({"numeric": list(self.numeric),
                           "categories": [[c, list(v)] for c, v in self.categories],
                           "feature_names": self.feature_names})

    @staticmethod
    def from_json(text: str) -> "Vocabulary":
        d = json.loads(text)
        return Vocabulary(tuple(d["numeric"]), tuple((c, tuple(v)) for c, v in d["categories"]))

    def save(self, spark: SparkSession, path: str) -> None:
        lake.write_text(spark, path, self.to_json())

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Vocabulary":
        text = lake.read_text(spark, path)
        if text is None:
            raise FileNotFoundError(path)
        return Vocabulary.from_json(text)


def fit_vocabulary(table: DataFrame, fit_on: str = SPLITS.shares[0][0], numeric=NUMERIC_FEATURES,
                   categorical=CATEGORICAL_FEATURES) -> Vocabulary:
    """Sorted distinct non-null categories per group, from one split or from every split ('all')."""
    src = table if fit_on == "all" else table.where(F.col("split") == fit_on)
    row = src.agg(*[F.array_sort(F.collect_set(F.col(c).cast("string"))).alias(c) for c in categorical]).first()
    return Vocabulary(tuple(numeric), tuple((c, tuple(row[c] or [])) for c in categorical))


def feature_array(vocab: Vocabulary) -> Column:
    """The encoded row as ``array<double>`` in vocabulary order."""
    parts = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in vocab.numeric]
    for col, values in vocab.categories:
        parts += [F.coalesce((F.col(col).cast("string") == F.lit(v)).cast("double"), F.lit(0.0)) for v in values]
    return F.array(*parts)


def encode(table: DataFrame, vocab: Vocabulary, keep: tuple[str, ...] = ("person_id", "split")) -> DataFrame:
    return table.select(*keep, feature_array(vocab).alias("features"))


def parse_request(request: Column, n_fields: int) -> Column:
    """A captured request (comma-separated numbers) as ``array<double>``; null unless well formed."""
    parts = F.split(request, ",")
    nums = F.transform(parts, lambda x: x.try_cast("double"))
    ok = (F.size(parts) == n_fields) & F.forall(nums, lambda x: x.isNotNull())
    return F.when(ok, nums)
