"""Raw claims releases: folders of compressed CSV files, in one of the layouts in which they are published."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestrata.sources import lake
from carestrata.sources.claims import TABLE_SCHEMAS


@dataclass(frozen=True)
class Layout:
    """A table's file, or folder of files, is named ``<prefix><table><suffix>``, in any case."""

    prefix: str
    suffix: str


LAYOUTS = {"prefixed": Layout("cdm_", ".csv.bz2"), "plain": Layout("", ".csv.gz")}
# Names with a version, such as ..._5.2.2.csv.bz2, are leftovers of other releases.
VERSION = re.compile(r"\d+\.\d+\.\d+")
CSV_OPTIONS = {"header": True, "escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def find_tables(spark: SparkSession, folder: str, layout: str) -> dict[str, str]:
    """Path of every table of a release, by its lower-case name."""
    if layout not in LAYOUTS:
        raise ValueError(f"unknown layout {layout!r}; known are {', '.join(LAYOUTS)}")
    if not lake.exists(spark, folder):
        raise FileNotFoundError(f"no release folder at {folder}")
    own = LAYOUTS[layout]
    found = {}
    for path in lake.children(spark, folder):
        name = path.rstrip("/").rsplit("/", 1)[-1].lower()
        if name.startswith(own.prefix) and name.endswith(own.suffix) and not VERSION.search(name):
            found[name[len(own.prefix):-len(own.suffix)]] = path
    if not found:
        raise FileNotFoundError(f"{folder} has no file named {own.prefix}<table>{own.suffix}")
    return found


def typed(raw: DataFrame, name: str) -> DataFrame:
    """``raw`` with lower-case column names and the declared types of table ``name``.

    Columns without a declaration stay as they are. A declared column that is missing is an error.
    """
    raw = raw.toDF(*[c.strip().lower() for c in raw.columns])
    declared = {f.name: f.dataType for f in TABLE_SCHEMAS[name].fields} if name in TABLE_SCHEMAS else {}
    if missing := [c for c in declared if c not in raw.columns]:
        raise ValueError(f"{name} lacks the columns {', '.join(missing)}")
    order = [*declared, *[c for c in raw.columns if c not in declared]]
    return raw.select(*[(F.col(c).cast(declared[c]) if c in declared else F.col(c)).alias(c) for c in order])


def without_empty_text(table: DataFrame) -> DataFrame:
    """``table`` with null in place of empty text, which CSV files cannot tell apart."""
    return table.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if kind == "string" else F.col(c) for c, kind in table.dtypes])


def read_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    return typed(without_empty_text(spark.read.options(**CSV_OPTIONS).csv(path)), name)


def load_release(spark: SparkSession, folder: str, layout: str) -> dict[str, DataFrame]:
    """Every table of a release, typed. Codes and dates stay text, exactly as written."""
    return {name: read_csv(spark, path, name) for name, path in find_tables(spark, folder, layout).items()}


def changed_rows(source: DataFrame, loaded: DataFrame) -> DataFrame:
    """One row: ``rows`` loaded, and ``rows_changed``, source rows (repeats counted) without an equal loaded row of their own.

    Both come from one pass, as reading compressed text takes most of the time.
    """
    columns = source.columns
    both = source.withColumn("_side", F.lit(1)).unionByName(loaded.select(*columns).withColumn("_side", F.lit(-1)))
    left = both.groupBy(*columns).agg(F.sum("_side").alias("_left"), F.count_if(F.col("_side") < 0).alias("_loaded"))
    return left.agg(F.coalesce(F.sum("_loaded"), F.lit(0)).alias("rows"),
                    F.coalesce(F.sum(F.greatest("_left", F.lit(0))), F.lit(0)).alias("rows_changed"))


def release_report(spark: SparkSession, folder: str, layout: str, sources: dict[str, DataFrame]) -> DataFrame:
    """layout, table_name, rows and columns of each loaded table, and how many rows of its source changed."""
    report = None
    for name, loaded in load_release(spark, folder, layout).items():
        source = without_empty_text(typed(sources[name], name))
        row = changed_rows(source, loaded).select(
            F.lit(layout).alias("layout"), F.lit(name).alias("table_name"), "rows", F.lit(len(loaded.columns)).alias("columns"), "rows_changed")
        report = row if report is None else report.unionByName(row)
    return report
