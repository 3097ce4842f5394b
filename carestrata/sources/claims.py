"""Declared schemas of the claims and traffic tables, and typed readers.

Tables live one per file or folder under a data directory (``<dir>/<name>.parquet``).  Schemas
are declared, never inferred: ids are 64-bit, codes stay text (leading zeros matter) and date
columns stay raw text until :func:`carestrata.functions.parse_date_text` normalises them.
Readers select only the columns a job asks for, so the Parquet scan reads nothing else.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from carestrata.sources import lake

L, I, S, D = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType()
TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "person": _schema(
        ("person_id", L), ("gender_concept_id", I), ("gender_source_value", S), ("year_of_birth", I),
        ("month_of_birth", I), ("race_source_value", I), ("ethnicity_source_value", I),
        ("location_id", L), ("person_source_value", S),
    ),
    "locations": _schema(("location_id", L), ("state", S), ("county", S), ("zip", S)),
    "care_site": _schema(
        ("care_site_id", L), ("care_site_name", S), ("place_of_service_concept_id", I), ("location_id", L),
    ),
    "observation_period": _schema(
        ("observation_period_id", L), ("person_id", L), ("observation_period_start_date", S),
        ("observation_period_end_date", S), ("period_type_concept_id", I),
    ),
    "death": _schema(("person_id", L), ("death_date", S), ("death_type_concept_id", I)),
    "visit_occurrence": _schema(
        ("visit_occurrence_id", L), ("person_id", L), ("visit_concept_id", I), ("visit_start_date", S),
        ("visit_end_date", S), ("care_site_id", L), ("visit_source_value", S),
    ),
    "condition_occurrence": _schema(
        ("condition_occurrence_id", L), ("person_id", L), ("condition_source_value", S),
        ("condition_start_date", S), ("visit_occurrence_id", L), ("condition_type_concept_id", I),
    ),
    "drug_exposure": _schema(
        ("drug_exposure_id", L), ("person_id", L), ("drug_concept_id", L), ("drug_exposure_start_date", S),
        ("days_supply", I), ("quantity", D),
    ),
    "drug_era": _schema(
        ("drug_era_id", L), ("person_id", L), ("drug_concept_id", L), ("drug_era_start_date", S),
        ("drug_era_end_date", S), ("drug_exposure_count", I),
    ),
    "procedure_occurrence": _schema(
        ("procedure_occurrence_id", L), ("person_id", L), ("procedure_source_value", S),
        ("procedure_date", S), ("visit_occurrence_id", L),
    ),
    "inference_log": _schema(
        ("event_id", S), ("ts", TS), ("person_id", L), ("request", S), ("proba_low", D),
        ("proba_medium", D), ("proba_high", D), ("predicted_risk", S), ("latency_us", L),
        ("status_code", I), ("model_version", S),
    ),
    "request_fields": _schema(("position", L), ("input_name", S)),
    "ground_truth": T.StructType([
        T.StructField("event_id", S, True),
        T.StructField("ground_truth", T.StructType([
            T.StructField("data", S, True), T.StructField("encoding", S, True),
        ]), True),
        T.StructField("recorded_at", TS, True),
    ]),
}

# Date columns kept as text, per table.
DATE_COLUMNS: dict[str, tuple[str, ...]] = {
    "observation_period": ("observation_period_start_date", "observation_period_end_date"),
    "death": ("death_date",),
    "visit_occurrence": ("visit_start_date", "visit_end_date"),
    "condition_occurrence": ("condition_start_date",),
    "drug_exposure": ("drug_exposure_start_date",),
    "drug_era": ("drug_era_start_date", "drug_era_end_date"),
    "procedure_occurrence": ("procedure_date",),
}

CLAIMS_TABLES: tuple[str, ...] = (
    "person", "locations", "observation_period", "death", "visit_occurrence", "condition_occurrence",
    "drug_exposure", "drug_era", "procedure_occurrence",
)
ALL_TABLES: tuple[str, ...] = CLAIMS_TABLES + ("care_site", "inference_log", "ground_truth")


def table_path(data_dir: str, name: str) -> str:
    """``<dir>/<name>.parquet`` when present, else ``<dir>/<name>`` (a folder of part files)."""
    base = data_dir.rstrip("/")
    candidate = f"{base}/{name}.parquet"
    spark = SparkSession.getActiveSession() if "://" in base else None
    found = lake.exists(spark, candidate) if spark else "://" in base or os.path.exists(candidate)
    return candidate if found else f"{base}/{name}"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Typed read of one table; ``columns`` prunes the scan to what the caller needs."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    df = reader.parquet(table_path(data_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def load_tables(spark: SparkSession, data_dir: str, names=CLAIMS_TABLES) -> dict[str, DataFrame]:
    """Lazy typed DataFrames of several tables keyed by name."""
    return {n: read_table(spark, data_dir, n) for n in names}


def request_field_names(fields: DataFrame) -> list[str]:
    """The input names of a captured request in the order of their places; a table of fixed size."""
    return [r["input_name"] for r in fields.orderBy("position").collect()]
