"""How far each model input in captured traffic has moved from its distribution in the training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestrata.operators.encoding import parse_request
from carestrata.operators.monitoring import window_start


def value_counts(features: DataFrame, names: list[str], keys: list[str]) -> DataFrame:
    """How often each value of each named place of ``features`` occurs, per ``keys``."""
    name_of = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("i") + 1)
    counts = features.select(*keys, F.posexplode("features").alias("i", "x")).groupBy(*keys, "i", "x").agg(F.count("*").alias("n"))
    return counts.select(*keys, name_of.alias("feature"), "x", "n")


def feature_drift(baseline: DataFrame, names: list[str], log: DataFrame, fields: list[str], seconds: int = 3600,
                  threshold: float = 0.1) -> DataFrame:
    """The largest gap between the two cumulative distributions of every input, per time window.

    ``baseline`` holds the training rows' ``features`` in the order of ``names``; a field without a
    name there counts as all 0. ``fields`` names the numbers of a captured request; requests of
    another shape do not count, and repeated events count once. Both sides are reduced to counts per
    distinct value first. The gap can only be largest at a value of the window or just below one,
    so the training rows' running counts are read off there.
    """
    spark = log.sparkSession
    sent = (log.dropDuplicates(["event_id"]).select(window_start(F.col("ts"), seconds).alias("window_start"),
                                                    parse_request(F.col("request"), len(fields)).alias("features"))
            .where("features IS NOT NULL"))
    traffic = value_counts(sent, fields, ["window_start"])
    known = value_counts(baseline.select("features"), names, []).where(F.col("feature").isin(fields))
    absent = spark.createDataFrame([(f,) for f in fields if f not in set(names)], "feature string")
    zeros = absent.crossJoin(baseline.agg(F.count("*").alias("n"))).select("feature", F.lit(0.0).alias("x"), "n")
    trained = known.unionByName(zeros)

    # Running counts of the training rows at every value of either side.
    places = trained.unionByName(traffic.select("feature", "x", F.lit(0).cast("long").alias("n"))).groupBy("feature", "x").agg(F.sum("n").alias("n"))
    by_value = Window.partitionBy("feature").orderBy("x")
    all_rows = F.sum("n").over(Window.partitionBy("feature"))
    upto = F.sum("n").over(by_value)
    shares = places.select("feature", "x", (upto / all_rows).alias("trained_upto"), ((upto - F.col("n")) / all_rows).alias("trained_below"))

    own = Window.partitionBy("window_start", "feature")
    seen, requests = F.sum("n").over(own.orderBy("x")), F.sum("n").over(own)
    gaps = traffic.select("*", seen.alias("seen"), requests.alias("requests")).join(shares, ["feature", "x"]).select(
        "window_start", "feature", "requests", F.greatest(
            F.abs(F.col("seen") / F.col("requests") - F.col("trained_upto")),
            F.abs((F.col("seen") - F.col("n")) / F.col("requests") - F.col("trained_below"))).alias("gap"))
    return gaps.groupBy("window_start", "feature").agg(F.first("requests").alias("requests"), F.max("gap").alias("drift")).withColumn(
        "drifted", F.col("drift") > threshold)
