"""Uploads are loaded once, with every record accounted for."""

from __future__ import annotations

import csv
import os
from collections import Counter

from freqmoments.operators import exact
from freqmoments.plans.intake import CitationStore, load_uploads
from freqmoments.sources.csv_files import csv_key_bag, write_csv_files
from freqmoments.sources.tables import read_table

COLUMNS = ["plate_id", "summons_number", "registration_state", "plate_type", "issue_date", "violation_code", "vehicle_body_type",
           "vehicle_make", "issuing_agency", "street_name", "violation_time", "fine_amount", "source_file"]
LINES = "file_name string, line_no long, line string"


def record(number, plate="AB1", street="MAIN ST", agency="T"):
    """A made-up citation as a line of text."""
    return f"{plate},{number},NY,PAS,01/02/2015,21,SUBN,FORD,{agency},{street},0911A,65,f.csv"


# Made-up uploads with the reason for each record that is turned away.
UPLOADS = {
    "a.csv": [("﻿" + ",".join(COLUMNS) + "\r", None), (record(1), None), (record(2, street='"5TH, ""OLD"" AVE"') + "\r", None),
              ("   ", None), (record(1), None), (record(9), None), ('"AB"x' + record(3, plate=""), "text after a closing quote"),
              ('"AB,' + record(4), "no closing quote")],
    "b.csv": [("AB1,5", "2 fields"), (record(6) + ",more", "14 fields"), (record(""), f"no {COLUMNS[1]}"), (record(7, agency='""'), "no issuing_agency"),
              (record(2), None), (record(8, plate="", street=' "x'), None), (",".join(COLUMNS), None)],
    "": [("", None)],
}


def _lines(spark):
    return spark.createDataFrame([(f, i + 1, line) for f, ls in UPLOADS.items() for i, (line, _) in enumerate(ls)], LINES).repartition(3)


def test_uploads_load_once(spark, scratch):
    old = spark.createDataFrame([["Z9", "9", *["x"] * 11]], ", ".join(f"{c} string" for c in COLUMNS))
    store = CitationStore.create(old, scratch)
    first = sorted(map(tuple, load_uploads(_lines(spark), store).collect()))
    assert first == [("", 0, 0, 0, 0, 0), ("a.csv", 7, 1, 2, 2, 2), ("b.csv", 7, 1, 4, 1, 1)]
    stored = {r["summons_number"]: r for r in spark.read.parquet(store.citations).collect()}
    assert set(stored) == {"9", "1", "2", "8"} and stored["2"]["street_name"] == '5TH, "OLD" AVE'
    assert stored["8"]["plate_id"] is None and stored["8"]["street_name"] == ' "x'
    bad = {(r["file_name"], r["line_no"]): r["reason"] for r in spark.read.parquet(store.quarantine).collect()}
    assert bad == {(f, i + 1): why for f, ls in UPLOADS.items() for i, (_, why) in enumerate(ls) if why}
    again = load_uploads(_lines(spark), store).collect()
    assert all(r["loaded"] == 0 for r in again) and sum(r["repeated"] for r in again) == 6
    assert spark.read.parquet(store.citations).count() == 4 and spark.read.parquet(store.quarantine).count() == len(bad)


def test_report_equals_a_plain_reading(spark, tables_root, scratch):
    folder = os.path.join(tables_root, "odd")
    lines, citations = (read_table(spark, folder, t) for t in ("csv_lines", "citations"))
    got = {r[0]: tuple(r)[1:] for r in load_uploads(lines, CitationStore.create(citations, scratch)).collect()}
    seen, want = {r[0] for r in citations.select("summons_number").collect()}, {}
    for name, number, text in sorted(map(tuple, lines.select("file_name", "line_no", "line").collect())):
        count = want.setdefault(name, Counter())
        text = text.removesuffix("\r")
        text = text.removeprefix("﻿") if number == 1 else text
        if not text.strip(" "):
            continue
        count["records"] += 1
        try:
            fields = next(csv.reader([text], strict=True))
        except csv.Error:
            fields = []
        if fields == COLUMNS:
            count["headers"] += 1
        elif len(fields) != 13 or not all(fields[COLUMNS.index(c)] for c in ("summons_number", "plate_type", "violation_code", "issuing_agency", "source_file")):
            count["rejected"] += 1
        else:
            count["repeated" if fields[1] in seen else "loaded"] += 1
            seen.add(fields[1])
    assert got == {n: tuple(c[k] for k in ("records", "headers", "rejected", "repeated", "loaded")) for n, c in want.items()}


def test_odd_file_names_come_back_unchanged(spark, scratch):
    names = ["", "a/b=c %.csv", "007", "é\n"]
    lines = spark.createDataFrame([(n, i, f"k{i},x") for n in names for i in (1, 2)], LINES)
    keys = csv_key_bag(spark, write_csv_files(lines, scratch))
    assert sorted(map(tuple, keys.collect())) == sorted((n, f"k{i}") for n in names for i in (1, 2))
    assert {r["file_name"]: r["f1"] for r in exact.exact_moments(keys, by=["file_name"]).collect()} == dict.fromkeys(names, 2)
