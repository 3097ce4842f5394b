"""Raw-table ingest into the lake, and the versioned feature-record store.

Ingest reads every raw table with its declared types, lower-cases and trims column names,
writes each table as Parquet under the lake once, and records (table, path, byte size, rows)
in a manifest.  A rerun skips sources whose path and size are already in the manifest and
leaves their stored files untouched.  Stored and source row counts must agree.

Feature records are the training table keyed by a text record id, one version per load id,
stored partitioned by load; rewriting a load replaces only that load's partition, so reruns
and restarts of a load never add copies.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestrata.config import TRAINING_COLUMNS
from carestrata.plans.claims import _study, training_stage
from carestrata.session import workspace_path
from carestrata.sources import lake
from carestrata.sources.claims import ALL_TABLES, table_path
from carestrata.sources.release import read_csv, typed

MANIFEST_SCHEMA = "table_name string, path string, size long, rows long, ingested_at timestamp"


class IngestMismatch(RuntimeError):
    """Stored rows differ from source rows."""


def read_source(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table with its declared types; columns beyond the declared ones are kept."""
    return typed(spark.read.parquet(path), name) if fmt == "parquet" else read_csv(spark, path, name)


def ingest(spark: SparkSession, source_dir: str, lake_dir: str, tables=ALL_TABLES, fmt: str = "parquet") -> DataFrame:
    manifest_path = f"{lake_dir}/_manifest"
    seen: dict[str, tuple[str, int]] = {}
    stored_rows: dict[str, int] = {}
    if lake.exists(spark, manifest_path):
        for r in spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_path).orderBy("ingested_at").collect():
            seen[r["table_name"]] = (r["path"], r["size"])
            stored_rows[r["table_name"]] = r["rows"]
    out, new_entries = [], []
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    for name in tables:
        src = table_path(source_dir, name)
        files = lake.list_files(spark, src)
        size = sum(f[1] for f in files)
        df = read_source(spark, src, name, fmt)
        rows_read = df.count()
        target = f"{lake_dir}/{name}"
        if seen.get(name) == (src, size) and lake.exists(spark, target + "/_SUCCESS"):
            out.append((name, rows_read, stored_rows.get(name, spark.read.parquet(target).count()), True))
            continue
        df.write.mode("overwrite").parquet(target)
        rows_written = spark.read.parquet(target).count()
        if rows_written != rows_read:
            raise IngestMismatch(f"{name}: stored {rows_written} rows, source has {rows_read}")
        new_entries.append((name, src, size, rows_written, now))
        out.append((name, rows_read, rows_written, False))
    if new_entries:
        spark.createDataFrame(new_entries, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(manifest_path)
    return spark.createDataFrame(out, "table_name string, rows_read long, rows_written long, skipped boolean")


def lake_dir_for(spark: SparkSession, source_dir: str) -> str:
    tag = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return workspace_path(spark, "lake", tag)


def ingest_raw_tables(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Ingest every raw table of ``data_dir`` into the lake; unchanged sources are skipped."""
    return ingest(spark, data_dir, lake_dir or lake_dir_for(spark, data_dir))


# ----------------------------------------------------------------------------------------------
# Feature records

RECORD_COLUMNS = [c for c in TRAINING_COLUMNS if c != "person_id"]


def feature_records(table: DataFrame, load_id: str, event_time: dt.datetime) -> DataFrame:
    """Training rows as records: text id, nulls written as 0 / '0', one event time per load."""
    cols = []
    for f in table.schema.fields:
        if f.name == "person_id":
            continue
        zero = F.lit("0") if isinstance(f.dataType, T.StringType) else F.lit(0).cast(f.dataType)
        cols.append(F.coalesce(F.col(f.name), zero).alias(f.name))
    return table.select(F.col("person_id").cast("string").alias("record_id"), F.lit(load_id).alias("load_id"),
                        F.lit(event_time).cast("timestamp").alias("event_time"), *cols)


def store_path(spark: SparkSession, data_dir: str) -> str:
    tag = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return workspace_path(spark, "feature_store", tag)


def write_load(spark: SparkSession, records: DataFrame, path: str) -> None:
    """Replace one load's partition (dynamic overwrite), leaving other loads as they are."""
    (records.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_id").parquet(path))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    # The folder names hold load ids as text; without a schema "0001" would be read as a number.
    found = spark.read.parquet(path).schema
    schema = T.StructType([T.StructField(f.name, T.StringType()) if f.name == "load_id" else f for f in found])
    return spark.read.schema(schema).parquet(path).select("record_id", "load_id", "event_time", *RECORD_COLUMNS)


def feature_store_ingest(spark: SparkSession, data_dir: str, load_id: str = "load-0001") -> DataFrame:
    s = _study(spark, data_dir)
    path = store_path(spark, s.data_dir)
    start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    write_load(spark, feature_records(training_stage(s), load_id, start), path)
    return read_records(spark, path)


def current_records(records: DataFrame, record_ids: DataFrame | None = None) -> DataFrame:
    """Latest record per requested id (latest event_time, ties to the larger load id)."""
    r = records if record_ids is None else records.join(
        record_ids.select(F.col(record_ids.columns[0]).cast("string").alias("record_id")).distinct(),
        "record_id", "left_semi")
    best = r.groupBy("record_id").agg(F.max_by(F.struct(*[c for c in r.columns if c != "record_id"]),
                                               F.struct("event_time", "load_id")).alias("b"))
    return best.select("record_id", "b.*").select(*records.columns)


def _stored_or_ingested(spark: SparkSession, s) -> DataFrame:
    path = store_path(spark, s.data_dir)
    if not lake.exists(spark, path):
        feature_store_ingest(spark, s)
    return read_records(spark, path)


def feature_lookup(spark: SparkSession, data_dir: str, record_ids: DataFrame | None = None) -> DataFrame:
    """Current record for each requested id; by default every member of the training table."""
    s = _study(spark, data_dir)
    if record_ids is None:
        record_ids = training_stage(s).select(F.col("person_id").cast("string").alias("record_id"))
    return current_records(_stored_or_ingested(spark, s), record_ids)


def feature_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows against their current stored records, by split and class with totals."""
    s = _study(spark, data_dir)
    table = training_stage(s)
    cur = current_records(_stored_or_ingested(spark, s)).select(
        "record_id", F.col("risk_class").alias("s_class"), F.col("split").alias("s_split"),
        F.col("total_visits").alias("s_visits"), F.lit(True).alias("_stored"))
    j = table.select(F.col("person_id").cast("string").alias("record_id"), "split", "risk_class",
                     "total_visits").join(cur, "record_id", "left")
    differs = ~(F.col("risk_class").eqNullSafe(F.col("s_class")) & F.col("split").eqNullSafe(F.col("s_split"))
                & F.col("total_visits").eqNullSafe(F.col("s_visits")))
    matched = j.withColumn("_stored", F.coalesce(F.col("_stored"), F.lit(False)))
    return matched.rollup("split", "risk_class").agg(
        F.count(F.lit(1)).alias("source"), F.count_if(F.col("_stored")).alias("stored"),
        F.count_if(F.col("_stored") & differs).alias("mismatched"))
