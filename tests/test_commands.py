"""The estimator command line, the CSV source and the request table."""

import datetime as dt
import os

import pytest

from freqmoments.plans.commands import UsageError, parse_command, run_command, run_requests
from freqmoments.sources.csv_files import csv_key_bag, csv_scan, write_csv_files
from freqmoments.sources.tables import read_raw_records
from tests.bags import tow_counters, tow_estimate

# A comma-separated file with a header, a blank line, empty and quoted first
# fields, a key holding a comma, padding, case variants and ragged rows.
EDGE_CSV = 'key,other\nA,1\n\n,2\n"",3\n"x,y",4\n A,5\na,6\nA\n007,7,extra\n7,8\n'
EDGE_KEYS = ["key", "A", None, None, "x,y", " A", "a", "A", "007", "7"]


@pytest.mark.parametrize("argv,algorithm,params", [
    (["exactF0"], "exactF0", ()),
    (["exactF2"], "exactF2", ()),
    (["tidemark", "5"], "tidemark", (5,)),
    (["BJKST", "5200", "5"], "BJKST", (5200, 5)),
    (["ToW", "10", "03"], "ToW", (10, 3)),
    (["ToW", "2147483647", "1"], "ToW", (2147483647, 1)),
])
def test_valid_commands(argv, algorithm, params):
    c = parse_command(argv)
    assert (c.algorithm, c.params) == (algorithm, params)


@pytest.mark.parametrize("argv", [
    [], ["bjkst", "5200", "5"], [" exactF2"], ["exactF0", "x"], ["BJKST", "5200"],
    ["BJKST", "5,200", "5"], ["BJKST", "5200", "5 "], ["ToW", "ten", "3"], ["BJKST", "0", "5"],
    ["tidemark", "-2"], ["ToW", "2147483648", "1"], ["Tidemark", "5"], ["tidemark", "+5"],
])
def test_malformed_commands(argv):
    with pytest.raises(UsageError):
        parse_command(argv)


def _write(scratch, name, text):
    path = os.path.join(scratch, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_csv_edge_file(spark, scratch):
    path = _write(scratch, "edge.csv", EDGE_CSV)
    assert [r["key"] for r in csv_scan(spark, path).collect()] == EDGE_KEYS
    assert read_raw_records(spark, path).columns[0] == "_c0"


def test_commands_on_csv_edge_file(spark, scratch):
    path = _write(scratch, "edge.csv", EDGE_CSV)
    assert run_command(spark, path, ["exactF0"]).first()["f0"] == 8
    assert run_command(spark, path, ["exactF2"]).first()["f2"] == 14
    assert run_command(spark, path, ["BJKST", "8", "3"]).first()["estimate"] == 8.0


def test_bad_command_fails_before_reading(spark):
    with pytest.raises(UsageError):
        run_command(spark, "/no/such/path.csv", ["BJKST", "5200"])


def test_uploads_round_trip(spark, scratch):
    # Made-up upload lines: a header behind a byte-order mark, quoting, a blank
    # line, a short row, a row with extra fields and a trailing carriage return.
    lines = [
        ("f1.csv", 1, "﻿plate_id,summons_number"), ("f1.csv", 2, "ABC1234,1"),
        ("f1.csv", 3, ""), ("f1.csv", 4, '"X,Y",2'), ("f1.csv", 5, ",3"),
        ("f2.csv", 1, " ABC1234,9,extra,more"), ("f2.csv", 2, "ABC1234"),
        ("f2.csv", 3, '"",4\r'),
    ]
    df = spark.createDataFrame(lines, "file_name STRING, line_no BIGINT, line STRING")
    path = write_csv_files(df, os.path.join(scratch, "uploads"))
    got = sorted(((r["file_name"], r["key"]) for r in csv_key_bag(spark, path).collect()
                  if r["key"] is None or not r["key"].endswith("plate_id")), key=repr)
    assert got == sorted([("f1.csv", "ABC1234"), ("f1.csv", "X,Y"), ("f1.csv", None),
                          ("f2.csv", " ABC1234"), ("f2.csv", "ABC1234"), ("f2.csv", None)], key=repr)


def test_request_table(spark):
    when = dt.datetime(2017, 11, 1)
    requests = spark.createDataFrame([
        (1, when, "t.k", ["exactF0"]), (2, when, "t.k", ["exactF2"]),
        (3, when, "t.k", ["BJKST", "64", "3"]), (4, when, "t.k", ["ToW", "1", "1"]),
        (5, when, "t.k", ["tidemark", "1"]), (6, when, "t.nope", ["exactF0"]),
        (7, when, None, ["exactF0"]), (8, when, "t.k", []), (9, when, "t.k", ["ToW", "0", "1"]),
    ], "request_id BIGINT, submitted_at TIMESTAMP, input_name STRING, argv ARRAY<STRING>")
    source = spark.createDataFrame([(k,) for k in ["A", "A", "B", None]], "k STRING")
    rows = {r["request_id"]: r for r in run_requests(requests, {"t": source}).collect()}
    assert [rows[i]["status"] for i in range(1, 10)] == ["ok"] * 5 + ["usage"] * 4
    assert rows[1]["estimate"] == 3.0 and rows[2]["estimate"] == 6.0 and rows[3]["estimate"] == 3.0
    assert rows[4]["estimate"] == tow_estimate(tow_counters(["A", "A", "B", None], 1, 1), 1, 1)
    assert rows[8]["algorithm"] is None and rows[8]["estimate"] is None


def test_command_line_rejects_bad_commands_with_status_1(capsys):
    from freqmoments.__main__ import main
    assert main(["/no/such.csv", "BJKST", "5200"]) == 1
    assert main(["/no/such.csv", "bjkst", "5200", "5"]) == 1
    assert capsys.readouterr().err


def test_command_line_prints_result(spark, scratch, capsys):
    from freqmoments.__main__ import main
    path = _write(scratch, "edge.csv", EDGE_CSV)
    assert main([path, "exactF2"]) == 0
    assert capsys.readouterr().out.strip() == "f2: 14"


def test_large_upload_split_across_tasks_keeps_every_record(spark, scratch):
    # Made-up upload: one long file and one short one, shuffled before writing.
    lines = [("big.csv", i + 1, f"K{i % 700},{i}") for i in range(6000)] + [("small.csv", 1, "A,1")]
    df = spark.createDataFrame(lines, "file_name STRING, line_no BIGINT, line STRING").repartition(7)
    path = write_csv_files(df, os.path.join(scratch, "uploads"))
    parts = [n for n in os.listdir(os.path.join(path, "file_name=big.csv")) if n.startswith("part-")]
    assert len(parts) > 1
    back = csv_key_bag(spark, path)
    got = {(r["file_name"], r["key"]): r["n"] for r in back.groupBy("file_name", "key").count()
           .withColumnRenamed("count", "n").collect()}
    want = {}
    for f, _, line in lines:
        want[(f, line.split(",")[0])] = want.get((f, line.split(",")[0]), 0) + 1
    assert got == want


@pytest.mark.parametrize("argv,column", [
    (["exactF0"], "f0"), (["exactF2"], "f2"), (["tidemark", "5"], "estimate"),
    (["BJKST", "64", "3"], "estimate"), (["ToW", "10", "3"], "estimate"),
])
def test_every_command_gives_zero_on_an_empty_file(spark, scratch, argv, column):
    path = _write(scratch, "empty.csv", "")
    assert csv_scan(spark, path).count() == 0
    rows = run_command(spark, path, argv).collect()
    assert len(rows) == 1 and rows[0][column] == 0
