"""Lake ingest reruns, feature records, streams against batch, and data-quality checks."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from carestrata.operators import monitoring as mon
from carestrata.plans import store
from carestrata.plans.study import OPEN_FILES, Study
from carestrata.sources.claims import TABLE_SCHEMAS
from carestrata.streaming import capture, labels, traffic

T0 = dt.datetime(2024, 3, 1, 10, 0, 0)


def _log_row(event, minutes, status=200, latency=1000, pred="Low", request="1,2"):
    return (event, T0 + dt.timedelta(minutes=minutes), None, request, 0.5, 0.3, 0.2,
            pred if status == 200 else None, latency, status, "v1")


def _write(spark, rows, path, name="inference_log"):
    spark.createDataFrame(rows, TABLE_SCHEMAS[name]).coalesce(1).write.mode("append").parquet(path)


def test_ingest_rerun_skips_unchanged_sources(spark, sf0001, tmp_path):
    lake_dir = str(tmp_path / "lake")
    first = {r.table_name: r for r in store.ingest(spark, sf0001, lake_dir).collect()}
    second = {r.table_name: r for r in store.ingest(spark, sf0001, lake_dir).collect()}
    assert not any(r.skipped for r in first.values())
    assert all(r.skipped for r in second.values())
    for name, r in first.items():
        assert r.rows_read == r.rows_written == second[name].rows_written
        assert spark.read.parquet(f"{lake_dir}/{name}").columns == [c.lower() for c in
                                                                   spark.read.parquet(f"{lake_dir}/{name}").columns]


def test_stage_with_folders_keeps_files_open_instead_of_sorting(spark, sf0001, monkeypatch):
    name, files = OPEN_FILES
    before, seen, write = spark.conf.get(name), [], DataFrameWriter.parquet

    def noted(writer, path):
        seen.append(spark.conf.get(name))
        write(writer, path)
    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    rows = Study(spark, sf0001).stage("remainders", lambda: spark.range(90).withColumn("k", F.col("id") % 3), partition_by=["k"])
    assert {r.k: r["count"] for r in rows.groupBy("k").count().collect()} == {0: 30, 1: 30, 2: 30}
    assert seen == [str(files)] and spark.conf.get(name) == before


def test_feature_records_are_idempotent_per_load(spark, tmp_path):
    rows = [(1, "train", "Low", 3, None), (2, "test", "High", None, "CA")]
    table = spark.createDataFrame(rows, "person_id long, split string, risk_class string, total_visits long, "
                                        "state string")
    path = str(tmp_path / "records")
    for _ in range(2):
        store.write_load(spark, store.feature_records(table, "load-1", T0), path)
    later = table.where(F.col("person_id") == 1).withColumn("total_visits", F.lit(9).cast("long"))
    store.write_load(spark, store.feature_records(later, "load-2", T0 + dt.timedelta(hours=1)), path)
    stored = spark.read.parquet(path)
    assert stored.count() == 3
    current = {r.record_id: r for r in store.current_records(stored).collect()}
    assert set(current) == {"1", "2"}
    assert current["1"].total_visits == 9 and current["1"].load_id == "load-2"
    # Nulls are written as zero (numbers) or "0" (text).
    assert current["2"].total_visits == 0 and current["1"].state == "0"


def test_traffic_stream_equals_batch_after_restart(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "log"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    first = [_log_row("a", 0), _log_row("b", 1, status=500, latency=40000), _log_row("c", 7),
             _log_row("c", 7), _log_row("d", 12, latency=3000)]
    _write(spark, first, src)
    traffic.run_windows(spark, src, out, ckpt, period_seconds=300)
    # A restart with new files: a repeat of an earlier event, a late row for an old window, a new window.
    second = [_log_row("a", 0), _log_row("e", 2, latency=5000), _log_row("f", 31)]
    _write(spark, second, src)
    traffic.run_windows(spark, src, out, ckpt, period_seconds=300)
    traffic.run_windows(spark, src, out, ckpt, period_seconds=300)
    streamed = sorted(map(tuple, traffic.current_windows(spark, out).collect()))
    batch_log = spark.read.schema(TABLE_SCHEMAS["inference_log"]).parquet(src)
    batch = sorted(map(tuple, mon.traffic_windows(batch_log, 300).collect()))
    assert streamed == batch
    assert [r[1] for r in batch] == [3, 1, 1, 1]


@pytest.mark.parametrize("single_file", [True, False])
def test_stream_reads_a_table_that_is_a_file_or_a_folder(spark, tmp_path, single_file):
    table, out = tmp_path / "inference_log.parquet", str(tmp_path / "out")
    _write(spark, [_log_row("a", 0), _log_row("b", 1)], str(tmp_path / "parts" if single_file else table))
    if single_file:
        shutil.copy(next((tmp_path / "parts").glob("*.parquet")), table)
    traffic.run_windows(spark, str(table), out, str(tmp_path / "ckpt"))
    assert [r.requests for r in traffic.current_windows(spark, out).collect()] == [2]


def test_capture_log_is_empty_before_the_first_batch(spark, tmp_path):
    assert capture.capture_log(spark, str(tmp_path / "none")).count() == 0


def test_each_alarm_is_sent_once(spark, tmp_path):
    sink, schema = str(tmp_path / "alarms"), "window_start timestamp, alarm string, value double"
    first = [(T0, "errors", 2.0), (T0, "latency", 40000.0)]
    for alarms in (first, first, [*first[:1], (T0 + dt.timedelta(minutes=5), "errors", 1.0)]):
        traffic.send_alarms(spark.createDataFrame(alarms, schema), sink)
    sent = sorted((r.window_start, r.alarm) for r in spark.read.parquet(sink).collect())
    assert sent == [(T0, "errors"), (T0, "latency"), (T0 + dt.timedelta(minutes=5), "errors")]


def test_a_repeated_batch_replaces_itself(spark, tmp_path):
    folder = str(tmp_path / "events")
    log = spark.createDataFrame([_log_row("a", 0), _log_row("b", 70), _log_row("b", 70)], TABLE_SCHEMAS["inference_log"])
    for batch in (0, 0, 1, 1, 2):
        rows = log if batch < 2 else log.unionByName(spark.createDataFrame([_log_row("c", 0)], log.schema))
        found = sorted(r.event_id for r in traffic.new_events(rows, batch, folder).collect())
        assert found == {0: ["a", "b"], 1: [], 2: ["c"]}[batch]


def test_threshold_alarms(spark):
    windows = spark.createDataFrame([(T0, 5, 0, 100.0), (T0 + dt.timedelta(minutes=5), 3, 2, 30000.0)],
                                    "window_start timestamp, requests long, errors long, mean_latency_us double")
    got = sorted((r.alarm, r.value) for r in mon.threshold_alarms(windows).collect())
    assert got == [("errors", 2.0), ("latency", 30000.0)]


def test_streamed_labels_equal_batch_join_however_late_they_are(spark, tmp_path):
    log_path, gt_path = str(tmp_path / "log"), str(tmp_path / "gt")
    out, ckpt = str(tmp_path / "landed"), str(tmp_path / "ckpt")

    def streamed():
        return sorted((r.event_id, r.predicted_risk, r.true_class)
                      for r in labels.join_landed_labels(spark, log_path, gt_path, out, ckpt).collect())

    _write(spark, [_log_row("a", 0, pred="Low"), _log_row("b", 1, pred="High"), _log_row("c", 2, status=500),
                   _log_row("d", 3, pred="Medium"), _log_row("d", 3, pred="Medium")], log_path)
    _write(spark, [("a", ("Low", "CSV"), T0 + dt.timedelta(hours=1)), ("b", ("medium\t", "CSV"), T0 + dt.timedelta(hours=1)),
                   ("c", ("Low", "CSV"), T0 + dt.timedelta(hours=1)), ("d", ("not a class", "CSV"), T0 + dt.timedelta(hours=1)),
                   ("late", ("Low", "CSV"), T0 + dt.timedelta(hours=1))], gt_path, "ground_truth")
    assert streamed() == [("a", "Low", "Low"), ("b", "High", "Medium")]
    # After a stop: a relabel after eight days, a first label after nine, and a capture behind its label.
    _write(spark, [_log_row("late", 4, pred="High")], log_path)
    _write(spark, [("a", ("High", "CSV"), T0 + dt.timedelta(days=8)), ("d", ("Low", "CSV"), T0 + dt.timedelta(days=9))],
           gt_path, "ground_truth")
    log, gt = (spark.read.schema(TABLE_SCHEMAS[n]).parquet(p) for n, p in (("inference_log", log_path), ("ground_truth", gt_path)))
    batch = sorted((r.event_id, r.predicted_risk, r.true_class) for r in mon.labelled_traffic(log, gt).collect())
    assert streamed() == streamed() == batch == [
        ("a", "Low", "High"), ("b", "High", "Medium"), ("d", "Medium", "Low"), ("late", "High", "Low")]



def test_constraints_and_violations(spark):
    # Baseline: x is whole and non-negative, y is fractional and may be negative.
    base = spark.createDataFrame([([1.0, 0.5],), ([2.0, -1.5],), ([0.0, 2.0],)], "features array<double>")
    cons = {r.feature: r for r in mon.feature_constraints(base, ["x", "y"]).collect()}
    assert cons["x"].data_type == "Integral" and cons["x"].non_negative and cons["x"].completeness == 1.0
    assert cons["y"].data_type == "Fractional" and not cons["y"].non_negative
    assert (cons["x"].min, cons["x"].max) == (0.0, 2.0)
    log = spark.createDataFrame([
        _log_row("a", 0, request="1,0.5"), _log_row("b", 1, request="1.5,-2"), _log_row("c", 2, request="3"),
        _log_row("c", 2, request="3"), _log_row("d", 61, request="-1,0"), _log_row("e", 62, request="2,x"),
    ], TABLE_SCHEMAS["inference_log"])
    got = {(r.window_start.hour, r.feature, r.check): r
           for r in mon.constraint_violations(log, mon.feature_constraints(base, ["x", "y"]), ["x", "y"]).collect()}
    first, second = T0.hour, T0.hour + 1
    assert got[(first, "x", "data_type")].violated and got[(first, "x", "data_type")].failing == 1
    assert got[(first, "x", "completeness")].failing == 1 and got[(first, "x", "completeness")].violated
    assert not got[(first, "y", "non_negative")].violated
    assert got[(second, "x", "non_negative")].violated
    assert got[(second, "y", "completeness")].failing == 1
    assert got[(first, "x", "data_type")].violated_features == 2
    assert got[(second, "x", "completeness")].requests == 2


@pytest.mark.parametrize("name", ["training_table", "member_features", "visit_terciles"])
def test_plans_have_no_python_udf(spark, sf001, name):
    from carestrata.plans import claims
    plan = getattr(claims, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert marker not in plan
