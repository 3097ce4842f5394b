"""Ranks and quantile bins over whole tables without pulling a table into one partition.

* :func:`exclusive_prefix_sums` -- running totals over an ordered key, computed per bucket of a
  monotone bucket expression: bucket totals are tiny (bounded by the bucket count) and get a
  window of their own, and each row adds the running sum inside its bucket.
* :func:`tie_aware_terciles` -- Low / Medium / High by average rank, equal values sharing a class.
  Classes are monotone in the value, so the job reduces to two threshold values computed from
  the value histogram, and members are classified by a plain expression (no join back).
* :func:`value_tercile_edges` -- exact interpolated 1/3 and 2/3 quantiles.
* :func:`bucketed_row_number` -- 0-based position inside a group in a hash order, with buckets of
  a hash prefix so no group (a class can hold a third of all members) lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestrata.config import CLASSES


def exclusive_prefix_sums(df: DataFrame, order_col: str, value_cols: list[str], bucket: Column,
                          group_cols: list[str] | tuple[str, ...] = (), suffix: str = "_before") -> DataFrame:
    """Add, for each value column v, ``v_before`` = sum of v over rows ordered strictly before.

    ``df`` has one row per (group_cols, order_col).  ``bucket`` must be non-decreasing in
    ``order_col`` and take a bounded number of values; the bucket totals table is that size.
    """
    g = list(group_cols)
    b = df.withColumn("_bucket", bucket)
    totals = b.groupBy(*g, "_bucket").agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    w_b = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*g, "_bucket", *[F.coalesce(F.sum(f"_t_{v}").over(w_b), F.lit(0)).alias(f"_o_{v}")
                                              for v in value_cols])
    w_in = Window.partitionBy(*g, "_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    inner = b.select("*", *[F.coalesce(F.sum(v).over(w_in), F.lit(0)).alias(f"_i_{v}") for v in value_cols])
    out = inner.join(offsets, [*g, "_bucket"], "inner")
    return out.select(*df.columns, *[(F.col(f"_o_{v}") + F.col(f"_i_{v}")).cast("long").alias(f"{v}{suffix}")
                                     for v in value_cols])


def integer_bucket(col: str, lo: int, hi: int, n_buckets: int = 4096) -> Column:
    """Monotone bucket of an integer column known to lie in [lo, hi]."""
    width = max(1, (hi - lo + n_buckets) // n_buckets)
    return F.floor((F.col(col) - F.lit(lo)) / F.lit(width)).cast("long")


def tercile_thresholds(df: DataFrame, value: str) -> tuple[int | None, int | None, int]:
    """Largest value classed Low and largest classed Medium under the tie-aware rank rule.

    For a value with ``below`` smaller values and ``ties`` equal ones (itself included) among n,
    k = 3 * (2 * below + ties + 1); Low when k <= 2n, Medium when k <= 4n, else High.
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("ties"))
    stats = hist.agg(F.min(value).alias("lo"), F.max(value).alias("hi"), F.sum("ties").alias("n")).first()
    if stats is None or stats["n"] is None:
        return None, None, 0
    lo, hi, n = int(stats["lo"]), int(stats["hi"]), int(stats["n"])
    ranked = exclusive_prefix_sums(hist, value, ["ties"], integer_bucket(value, lo, hi))
    k = 3 * (2 * F.col("ties_before") + F.col("ties") + 1)
    row = ranked.agg(F.max(F.when(k <= 2 * n, F.col(value))).alias("t_low"),
                     F.max(F.when(k <= 4 * n, F.col(value))).alias("t_medium")).first()
    return row["t_low"], row["t_medium"], n


def classify_by_thresholds(value: Column, t_low, t_medium) -> Column:
    low, medium, high = CLASSES
    expr = F.when(value.isNull(), F.lit(None).cast("string"))
    if t_low is not None:
        expr = expr.when(value <= F.lit(t_low), low)
    if t_medium is not None:
        expr = expr.when(value <= F.lit(t_medium), medium)
    return expr.otherwise(high)


def tie_aware_terciles(df: DataFrame, value: str, out: str = "risk_class") -> DataFrame:
    """Append the tie-aware rank tercile class of an integer column."""
    t_low, t_medium, _ = tercile_thresholds(df, value)
    return df.withColumn(out, classify_by_thresholds(F.col(value), t_low, t_medium))


def value_tercile_edges(df: DataFrame, value: str) -> tuple[float | None, float | None]:
    """Exact 1/3 and 2/3 quantiles with linear interpolation at (n - 1) q of the sorted values."""
    row = df.agg(F.percentile(F.col(value).cast("double"), F.array(F.lit(1 / 3), F.lit(2 / 3))).alias("q")).first()
    if row is None or row["q"] is None:
        return None, None
    return float(row["q"][0]), float(row["q"][1])


def value_terciles(df: DataFrame, value: str, out: str = "tercile") -> DataFrame:
    """Bin into value terciles: Low x <= e1 (minimum included), Medium e1 < x <= e2, High above.

    Raises ``ValueError`` when the two edges are equal, as the bins would not be distinct.
    """
    e1, e2 = value_tercile_edges(df, value)
    if e1 is None:
        raise ValueError(f"no values in {value!r} to bin")
    if e1 == e2:
        raise ValueError(f"tercile edges of {value!r} are equal ({e1}); bins are not distinct")
    low, medium, high = CLASSES
    x = F.col(value)
    return df.withColumn(out, F.when(x.isNull(), F.lit(None).cast("string"))
                         .when(x <= F.lit(e1), low).when(x <= F.lit(e2), medium).otherwise(high)
                         ).withColumn("e1", F.lit(e1)).withColumn("e2", F.lit(e2))


def seeded_order_key(seed: int, key: str) -> Column:
    """Pseudo-random but reproducible order: md5 of '<seed>:<key>' as 32 hex characters."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def bucketed_row_number(df: DataFrame, group_col: str, order_key: Column, tie_col: str,
                        prefix_chars: int = 3) -> DataFrame:
    """Add ``position``: 0-based row number within ``group_col`` ordered by (order_key, tie_col).

    ``order_key`` is a fixed-width hex string (a hash), so its first characters are a monotone,
    near-uniform bucket.  Positions are per-bucket row numbers plus the count of earlier buckets
    of the group; the bucket count table has at most groups x 16**prefix_chars rows and is
    broadcast.  Each window partition holds about 1 / 16**prefix_chars of a group.
    """
    d = df.withColumn("_key", order_key).withColumn("_bucket", F.substring("_key", 1, prefix_chars))
    counts = d.groupBy(group_col, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w_b = Window.partitionBy(group_col).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group_col, "_bucket", F.coalesce(F.sum("_n").over(w_b), F.lit(0)).alias("_off"))
    w_in = Window.partitionBy(group_col, "_bucket").orderBy("_key", tie_col)
    ranked = d.withColumn("_rn", F.row_number().over(w_in))
    return (ranked.join(F.broadcast(offsets), [group_col, "_bucket"], "inner")
            .withColumn("position", (F.col("_off") + F.col("_rn") - 1).cast("long"))
            .drop("_key", "_bucket", "_rn", "_off"))


def global_row_number(df: DataFrame, order: list[Column], scratch_path: str) -> DataFrame:
    """Add ``position``: 0-based row number of every row in a total order over the whole table.

    Spark's range-partitioned sort orders the rows across partitions (boundaries are sampled
    on the full sort key, so ties in the first column split on the next).  Each row records its
    sorted partition and its id inside it; the rows are written once, so the per-partition
    counts and the ids come from the same stored data even if an executor is lost.  Positions
    are the partition's offset (a running sum over one row per partition, broadcast) plus the
    row's place in its partition.  ``order`` must be a total order (end with a unique key).
    """
    spark = df.sparkSession
    marked = df.orderBy(*order).select("*", F.spark_partition_id().alias("_pid"),
                                       F.monotonically_increasing_id().alias("_mid"))
    marked.write.mode("overwrite").parquet(scratch_path)
    stored = spark.read.parquet(scratch_path)
    per_part = stored.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    # One row per sorted partition: the running sum is over the partition count, not the data.
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_pid", "_m0", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    return (stored.join(F.broadcast(offsets), "_pid")
            .withColumn("position", (F.col("_off") + F.col("_mid") - F.col("_m0")).cast("long"))
            .drop("_pid", "_mid", "_m0", "_off"))
