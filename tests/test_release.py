"""Loading a raw release: both layouts, text that must survive, and clear errors."""

from __future__ import annotations

import bz2
import gzip

import pytest

from carestrata.sources.release import find_tables, load_release, release_report

SITES = 'care_site_id,care_site_name,place_of_service_concept_id,location_id\n1," Café ""West"", no. 007 ",8717,\n2,,,5\n2,,,5\n'
ROWS = [(1, ' Café "West", no. 007 ', 8717, None), (2, None, None, 5), (2, None, None, 5)]
SCHEMA = "care_site_id long, care_site_name string, place_of_service_concept_id int, location_id long"


def test_both_layouts(spark, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "b" / "care_site.csv.gz").mkdir(parents=True)
    (tmp_path / "a" / "CDM_CARE_SITE.csv.bz2").write_bytes(bz2.compress(SITES.replace("care_site_", "CARE_SITE_").encode()))
    (tmp_path / "a" / "CDM_CARE_SITE_5.2.2.csv.bz2").write_bytes(bz2.compress(b"old"))
    (tmp_path / "b" / "care_site.csv.gz" / "part-0.csv.gz").write_bytes(gzip.compress(SITES.encode()))
    source = spark.createDataFrame(ROWS, SCHEMA)
    for folder, layout in (("a", "prefixed"), ("b", "plain")):
        loaded = load_release(spark, str(tmp_path / folder), layout)
        assert list(loaded) == ["care_site"] and sorted(map(tuple, loaded["care_site"].collect()), key=repr) == sorted(ROWS, key=repr)
        [row] = release_report(spark, str(tmp_path / folder), layout, {"care_site": source}).collect()
        assert tuple(row) == (layout, "care_site", 3, 4, 0)
    # One copy more, and one changed text.
    more = source.unionByName(spark.createDataFrame([ROWS[1], (1, "Cafe", 8717, None)], SCHEMA))
    assert release_report(spark, str(tmp_path / "a"), "prefixed", {"care_site": more}).first().rows_changed == 2


def test_errors_say_what_is_wrong(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown layout"):
        find_tables(spark, str(tmp_path), "zip")
    with pytest.raises(FileNotFoundError, match="no release folder"):
        find_tables(spark, str(tmp_path / "none"), "plain")
    with pytest.raises(FileNotFoundError, match="has no file named"):
        find_tables(spark, str(tmp_path), "plain")
    (tmp_path / "death.csv.gz").write_bytes(gzip.compress(b"person_id\n1\n"))
    with pytest.raises(ValueError, match="lacks the columns death_date"):
        load_release(spark, str(tmp_path), "plain")


def test_report_reads_each_file_once(spark, tmp_path):
    (tmp_path / "care_site.csv.gz").write_bytes(gzip.compress(SITES.encode()))
    report = release_report(spark, str(tmp_path), "plain", {"care_site": spark.createDataFrame(ROWS, SCHEMA)})
    assert report._jdf.queryExecution().executedPlan().toString().count("FileScan csv") == 1
