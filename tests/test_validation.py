"""The gate over check reports: silent when all pass, else it names every failure's total."""

import pytest

from carestrata.operators.validation import CheckFailed, gate

SCHEMA = "check string, table_name string, passed boolean, detail long"


def test_gate_passes_a_clean_report(spark):
    gate(spark.createDataFrame([("non_empty", "person", True, 5)], SCHEMA))
    gate(spark.createDataFrame([], SCHEMA))


def test_gate_counts_all_failures_beyond_those_it_lists(spark):
    rows = [("row_range", f"t{i}", False, i) for i in range(70)] + [("non_empty", "person", True, 5)]
    with pytest.raises(CheckFailed, match=r"^70 check\(s\) failed: row_range:t"):
        gate(spark.createDataFrame(rows, SCHEMA))
