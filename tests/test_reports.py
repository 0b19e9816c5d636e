"""Reports, profiles, uploads and requests over the small tables with dirt: laws and bounds."""

import math
import os

import pytest

from freqmoments.plans import citations as C
from freqmoments.plans import reports, uploads
from tests.duck import duck_rows


@pytest.fixture(scope="module")
def odd(tables_root):
    return os.path.join(tables_root, "odd")


@pytest.fixture(scope="module")
def exact_plates(odd):
    _, rows = duck_rows(odd, "select count(*), sum(c * c) from (select plate_id, count(*) c from citations group by 1)")
    return rows[0]


def test_accuracy_report(spark, odd, exact_plates):
    f0, f2 = exact_plates
    rows = {(r["moment"], r["algorithm"]): r for r in reports.accuracy_report(spark, odd).collect()}
    assert set(rows) == {("F0", "exactF0"), ("F0", "tidemark"), ("F0", "BJKST"), ("F2", "exactF2"), ("F2", "ToW")}
    assert rows[("F0", "exactF0")]["estimate"] == f0 and rows[("F2", "exactF2")]["exact"] == f2
    assert abs(rows[("F0", "BJKST")]["rel_error"]) <= 0.05
    assert 0.5 <= rows[("F2", "ToW")]["estimate"] / f2 <= 2
    assert rows[("F0", "tidemark")]["params"] == "trials=5"
    r = rows[("F0", "BJKST")]
    assert math.isclose(r["rel_error"], (r["estimate"] - f0) / f0)


def test_width_sweep(spark, odd, exact_plates):
    rows = reports.bjkst_width_sweep(spark, odd).collect()
    assert sorted(r["width"] for r in rows) == [64, 256, 1024, 5200]
    for r in rows:
        assert r["exact"] == exact_plates[0]
        assert abs(r["rel_error"]) <= 4 / math.sqrt(r["width"])


def test_shape_sweep(spark, odd, exact_plates):
    rows = reports.tow_shape_sweep(spark, odd).collect()
    assert sorted((r["width"], r["depth"]) for r in rows) == [(10, 3), (60, 5), (100, 9)]
    for r in rows:
        assert r["exact"] == exact_plates[1]
        assert abs(r["rel_error"]) <= 3 * math.sqrt(2 / r["width"])


def test_seed_sweep(spark, odd):
    rows = {r["algorithm"]: r for r in reports.estimator_seed_sweep(spark, odd).collect()}
    assert set(rows) == {"tidemark", "BJKST", "ToW"}
    assert all(r["seeds"] == 100 for r in rows.values())
    assert abs(rows["BJKST"]["median_ratio"] - 1) <= 0.03
    assert abs(rows["ToW"]["median_ratio"] - 1) <= 0.25
    assert 0.5 <= rows["tidemark"]["median_ratio"] <= 4
    for r in rows.values():
        assert r["min_ratio"] <= r["median_ratio"] <= r["max_ratio"]
        assert r["min_ratio"] < r["max_ratio"]


def test_yardsticks(spark, odd, exact_plates):
    rows = {r["algorithm"]: r for r in C.f0_yardsticks(spark, odd).collect()}
    assert set(rows) == {"BJKST", "builtin"}
    for r in rows.values():
        assert r["exact"] == exact_plates[0] and abs(r["rel_error"]) <= 0.05


def test_column_profile(spark, odd):
    rows = {r["column_name"]: r for r in C.citation_column_profile(spark, odd).collect()}
    assert len(rows) == 13
    _, want = duck_rows(odd, "select count(*), count(distinct coalesce(violation_code, '<null>')) from citations")
    assert (rows["violation_code"]["f1"], rows["violation_code"]["f0"]) == tuple(want[0])
    for r in rows.values():
        assert r["f0"] <= r["f1"] <= r["f2"]
        assert 1 / r["f0"] - 1e-12 <= r["skew"] <= 1 + 1e-12


def test_upload_moments(spark, odd):
    rows = uploads.upload_moments(spark, odd).collect()
    _, files = duck_rows(odd, "select count(distinct file_name) from csv_lines")
    assert 0 < len(rows) <= files[0][0]
    for r in rows:
        assert r["f0"] <= r["f1"] <= r["f2"] <= r["f1"] ** 2


def test_upload_key_bag_counts_headers_as_data(spark, odd):
    keys = uploads.upload_key_bags(spark, odd)
    assert keys.columns == ["file_name", "key"]
    assert keys.where("key like '%plate_id'").count() > 0


def test_request_report(spark, odd):
    rows = uploads.estimator_requests(spark, odd).collect()
    _, want = duck_rows(odd, "select count(*) from run_requests")
    assert len(rows) == want[0][0]
    assert {r["status"] for r in rows} == {"ok", "usage"}
    assert all(r["estimate"] is None for r in rows if r["status"] == "usage")
    assert all(r["estimate"] is not None for r in rows if r["status"] == "ok")


def test_estimator_report_on_built_keys(spark):
    from tests.bags import bag, bjkst_estimate, odd_keys, tow_counters, tow_estimate
    keys = odd_keys()
    rows = {r["algorithm"]: r for r in reports.estimator_report(bag(spark, keys), width=64, trials=3,
                                                                tow_width=8, tow_depth=3).collect()}
    assert rows["BJKST"]["estimate"] == bjkst_estimate(keys, 64, 3)
    assert rows["BJKST"]["params"] == "width=64,trials=3"
    assert rows["ToW"]["estimate"] == tow_estimate(tow_counters(keys, 8, 3), 8, 3)
    assert rows["exactF0"]["exact"] == len(set(keys))


def test_estimator_report_on_no_rows(spark):
    from tests.bags import bag
    rows = reports.estimator_report(bag(spark, [])).collect()
    assert len(rows) == 5
    assert all(r["estimate"] == 0 and r["exact"] == 0 and r["rel_error"] is None for r in rows)
