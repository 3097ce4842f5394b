"""Cohort analytics and risk tiering on claims-style data, built on Spark DataFrames.

Sub-packages:

* ``sources``   -- typed table readers, raw-table ingest into a lake, sinks and SQL catalog tables.
* ``functions`` -- column expressions (date text parsing, diagnosis-code prefixes, age bands, ...).
* ``operators`` -- DataFrame-to-DataFrame stages: cohort, features, labels, splits, checks,
  profiles, encoding, models, metrics, scoring, feature records and monitors.
* ``plans``     -- whole jobs over a folder of tables, each returning one result DataFrame.
* ``streaming`` -- the monitors and the capture log as restartable Structured Streaming jobs.
"""

__version__ = "0.1.0"
