"""Exact stratified split: per class 40 / 10 / 10 percent, rounded half to even, rest production."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.config import SPLITS, SplitSpec
from carestrata.operators.ranking import bucketed_row_number, seeded_order_key


def stratified_split(labels: DataFrame, class_col: str = "risk_class", key: str = "person_id",
                     spec: SplitSpec = SPLITS) -> DataFrame:
    """Append ``split``: exact per-class counts, members chosen by a seeded hash order.

    The same seed gives the same membership on every run and for any partitioning, because the
    order is a function of (seed, key) only.  Class sizes come from one small aggregate.
    """
    ranked = bucketed_row_number(labels, class_col, seeded_order_key(spec.seed, key), key)
    sizes = labels.groupBy(class_col).agg(F.count(F.lit(1)).alias("_c"))
    cut = F.lit(0).cast("long")
    cuts = []
    for _, share in spec.shares:
        # Exact decimal product, so a share of an odd class size rounds half to even exactly.
        exact = F.col("_c").cast("decimal(20,0)") * F.lit(Decimal(str(share))).cast("decimal(4,3)")
        cut = cut + F.bround(exact, 0).cast("long")
        cuts.append(cut)
    names = [n for n, _ in spec.shares]
    split = None
    for name, c in zip(names, cuts):
        cond = F.col("position") < c
        split = F.when(cond, name) if split is None else split.when(cond, name)
    split = split.otherwise(spec.rest)
    return (ranked.join(F.broadcast(sizes), class_col, "inner")
            .withColumn("split", split).drop("_c", "position"))
