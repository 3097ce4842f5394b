"""Connected groups of a table of links, and a small filter for semi-joins."""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, SparkSession

from carestrata.llm.tables import stored


def group_labels(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach, from links with columns ``a`` and ``b``.

    Returns id and label; ids without a link do not appear. Every round first ties a node's larger
    neighbours, then its smaller ones, to the least of them, until all hang on their group's least
    id. The number of rounds grows with the logarithm of a group's size, and only minima are kept
    per node, so no group is ever gathered in one place.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.explode(F.array(F.struct(F.col("u"), F.col("m").alias("v")),
                                                              F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = stored(small.select("e.u", "e.v").where("u <> v").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("u").alias("id"), F.col("v").alias("label")).unionByName(
        edges.select(F.col("v").alias("id"), F.col("v").alias("label")).distinct())


def hash_filter(hashes: Column, rows: DataFrame, bits: int = 20) -> list[int]:
    """A bitmap of ``2 ** bits`` slots that marks the slot of every 64-bit hash in ``rows``.

    Its size is fixed, so that it may travel to every task; with very many rows it passes more, but
    never loses one. The join behind it decides.
    """
    slot = hashes.bitwiseAND((1 << bits) - 1)
    words = rows.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("marks")).collect()
    table = [0] * (1 << bits - 6)
    for row in words:
        table[row["word"]] = row["marks"]
    return table


def passes_filter(spark: SparkSession, hashes: Column, table: list[int]) -> Column:
    """Whether a 64-bit hash's slot is marked in a table of :func:`hash_filter`."""
    slot = hashes.bitwiseAND(len(table) * 64 - 1)
    marks = spark.createDataFrame([(table,)], "marks array<bigint>").scalar()
    return F.getbit(F.get(marks, F.shiftright(slot, 6).cast("int")), slot.bitwiseAND(63).cast("int")) == 1
