"""Plates in several spellings, on rows made up for the test."""

import pytest

from freqmoments.plans import plates

ROWS = [("ABC123", "1"), ("ABC123", "1"), ("ABC123", "2"), ("abc-123", "3"), (" ABC123", "4"), ("XYZ9", "5"), ("XYZ9", "6"),
        ("k-1", "7"), ("K 1", "8"), ("k-1", None), ("0ABC123", "9"), ("--", "10"), ("", "11"), ("..", "12"), (None, "13"), (None, None),
        ("É7", "14"), ("7", "15"), ("q-5", "16")]


@pytest.fixture
def folder(spark, scratch):
    spark.createDataFrame(ROWS, "plate_id string, summons_number string").write.parquet(f"{scratch}/citations.parquet")
    return scratch


@pytest.mark.parametrize("groups", [plates.PLATE_GROUPS, 1])
def test_spellings_of_odd_plates(spark, folder, monkeypatch, groups):
    monkeypatch.setattr(plates, "PLATE_GROUPS", groups)
    got = {tuple(r) for r in plates.plate_spellings(spark, folder).collect()}
    assert got == {("ABC123", 3, 4, "ABC123"), ("K1", 2, 3, "k-1"), ("7", 2, 2, "7")}


def test_plates_of_one_spelling_are_left_out_before_the_shuffle(spark, folder):
    plan = plates.plate_spellings(spark, folder)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    distinct = next(i for i, line in enumerate(plan) if "Aggregate" in line and "summons_number" in line)
    assert any("Join LeftSemi" in line for line in plan[distinct:])
