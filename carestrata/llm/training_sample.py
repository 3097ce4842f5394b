"""Bounded training samples and the split into training and held-out rows."""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame


def fold(id_col: Column, folds: int) -> Column:
    """A row's fold, from 0 to ``folds - 1``, by the CRC-32 of its id written as text."""
    return F.crc32(id_col.cast("string").cast("binary")) % folds


def balanced_sample(rows: DataFrame, id_col: str, class_col: str, size: int, max_classes: int = 1000) -> tuple[DataFrame, dict]:
    """About ``size`` rows spread evenly over the classes, and the row count of each class.

    A row's chance is inverse to its class's count, so that rare classes are represented. The choice
    depends on ids and counts alone: the same table gives the same sample whatever its partitioning.
    Rows with a null class are left out. Only the ``max_classes`` largest classes are sampled.
    """
    counts = {r[0]: r[1] for r in rows.where(F.col(class_col).isNotNull()).groupBy(class_col).count()
              .orderBy(F.desc("count"), class_col).limit(max_classes).collect()}
    if not counts:
        return rows.limit(0), counts
    share = F.create_map(*[F.lit(x) for pair in counts.items() for x in pair])
    even = (F.xxhash64(F.col(id_col).cast("string")).bitwiseAND((1 << 52) - 1) + 1) / float(1 << 52)
    key = -F.log(even) * share[F.col(class_col)]
    keyed = rows.where(F.col(class_col).isNotNull()).withColumn("_key", key)
    last = keyed.select("_key").orderBy("_key").limit(size).agg(F.max("_key")).first()[0]
    return keyed.where(F.col("_key") <= F.lit(last)).drop("_key"), counts
