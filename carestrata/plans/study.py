"""A study: one folder of input tables, its settings, and a store of the stages built from it.

Each stage (member features, training table, fitted models, scores, ...) is written once under
``<workspace>/carestrata/stages/<fingerprint>/<stage>`` and read back by every later job.  The
fingerprint hashes the input files' names, sizes and times together with this package's code,
so new data or new code gives new stages and stale ones are never read.  Reading a written
stage also cuts the lineage, so a lost executor recomputes from stored files, not from raw
tables.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from carestrata.config import SPLITS, WINDOWS, SplitSpec, StudyWindows
from carestrata.session import workspace_path
from carestrata.sources import lake
from carestrata.sources.claims import ALL_TABLES, read_table, table_path

_CODE_VERSION: str | None = None
# Files that a task may have open at once; Spark sorts the task's rows by folder if there are more folders.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters", 16


def code_version() -> str:
    """Hash of the source files that stages are built with; the text-corpus jobs build none."""
    global _CODE_VERSION
    if _CODE_VERSION is None:
        root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        h = hashlib.sha256()
        for dirpath, folders, files in os.walk(root):
            folders[:] = sorted(set(folders) - {"llm"})
            for f in sorted(files):
                if f.endswith((".py", ".sql")):
                    with open(os.path.join(dirpath, f), "rb") as fh:
                        h.update(f.encode() + b"\0" + fh.read())
        _CODE_VERSION = h.hexdigest()[:12]
    return _CODE_VERSION


class TableSet(dict):
    """Lazy mapping of table name to typed DataFrame."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__()
        self.spark, self.data_dir = spark, data_dir

    def __missing__(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.data_dir, name)
        self[name] = df
        return df


class Study:
    def __init__(self, spark: SparkSession, data_dir: str, windows: StudyWindows = WINDOWS,
                 split: SplitSpec = SPLITS):
        self.spark, self.data_dir = spark, data_dir.rstrip("/")
        self.windows, self.split = windows, split
        self.tables = TableSet(spark, self.data_dir)
        self._keys: dict[bool, str] = {}

    def key(self, traffic: bool = False) -> str:
        """Names the state of the inputs: the claims tables, and the scoring traffic if it is read."""
        if traffic not in self._keys:
            names = ALL_TABLES if traffic else [n for n in ALL_TABLES if n not in ("inference_log", "ground_truth")]
            self._keys[traffic] = lake.fingerprint(self.spark, [table_path(self.data_dir, n) for n in names], code_version())
        return self._keys[traffic]

    def path(self, *parts: str, traffic: bool = False, any_settings: bool = False) -> str:
        """Folder of a stage: under the key of its inputs, and there under the study's settings unless it ignores them."""
        settings = "any" if any_settings else hashlib.sha256(f"{self.windows}|{self.split}".encode()).hexdigest()[:12]
        return workspace_path(self.spark, "stages", self.key(traffic), settings, *parts)

    def output_path(self, *parts: str) -> str:
        """Folder for a job's written outputs (reports, exports), beside the stages."""
        return workspace_path(self.spark, "outputs", self.key(), *parts)

    def stream_path(self, name: str) -> str:
        """Folder of a stream's output and checkpoint. It stays when files arrive: only they are read."""
        return workspace_path(self.spark, "streams", hashlib.sha256(self.data_dir.encode()).hexdigest()[:16], name)

    def stage(self, name: str, build: Callable[[], DataFrame], partition_by: list[str] | None = None,
              traffic: bool = False, any_settings: bool = False) -> DataFrame:
        """Read stage ``name`` if written, else build, write and read it.

        Only a stage with ``traffic`` is built again when captured requests or labels arrive. Studies
        with other windows or splits share a stage with ``any_settings``.
        """
        path = self.path(name, traffic=traffic, any_settings=any_settings)
        if not lake.exists(self.spark, path + "/_SUCCESS"):
            if partition_by:
                self._write_folders(build, partition_by, path)
            else:
                build().write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def _write_folders(self, build: Callable[[], DataFrame], partition_by: list[str], path: str) -> None:
        """Write one folder per value. Stages have few, so a task keeps a file of each open and need not sort its rows."""
        conf, (name, files) = self.spark.conf, OPEN_FILES
        before = conf.get(name)
        rows = build()
        conf.set(name, files)
        try:
            rows.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
        finally:
            conf.set(name, before)
