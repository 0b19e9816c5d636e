"""Loading uploaded comma-separated files into the citation store.

Each line of an upload is one record: a header, a malformed record, a citation that is already stored, or a new one.
New citations are added to the store and malformed records to a quarantine table with the reason. Both are
matched against what is there first, so loading the same uploads again, after a success or a failure half way, adds nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freqmoments.sources.csv_files import FILE
from freqmoments.sources.store import cut_lineage, new_table_path, write_table
from freqmoments.sources.tables import read_table

ID = "summons_number"
REQUIRED = (ID, "plate_type", "violation_code", "issuing_agency", "source_file")

_QUOTED = '"[^"]*(?:""[^"]*)*"'
# One field and the comma after it, where the field before ended.
_FIELD = rf'\G(?:{_QUOTED}|[^",][^,]*|),'


@dataclass(frozen=True)
class CitationStore:
    """Paths of the stored citations and of the quarantined records."""

    citations: str
    quarantine: str

    @classmethod
    def create(cls, citations: DataFrame, path: str) -> CitationStore:
        """A new store under `path` that starts with a copy of `citations`."""
        write_table(citations, f"{path}/citations")
        write_table(citations.sparkSession.createDataFrame([], f"{FILE} string, line_no long, line string, reason string"), f"{path}/quarantine")
        return cls(f"{path}/citations", f"{path}/quarantine")


def parse_records(lines: DataFrame, columns: list[str]) -> DataFrame:
    """`(file_name, line_no, line, fields, reason)` of every record; lines without anything but spaces are none.

    A byte-order mark before the first line and one carriage return after any line are left out. A field that starts with a
    double quote ends at the next undoubled one. `reason` is 'header', null for a sound record, or what is wrong with it.
    """
    line = F.regexp_replace("line", r"\r\z", "")
    line = F.when(F.col("line_no") == 1, F.regexp_replace(line, "^﻿", "")).otherwise(line)
    records = lines.select(FILE, "line_no", line.alias("line")).where(~F.col("line").rlike(r"^ *\z"))
    # With a comma after the last field, every field has one.
    found = records.withColumn("found", F.regexp_extract_all(F.concat("line", F.lit(",")), F.lit(_FIELD), F.lit(0)))
    length = F.aggregate("found", F.lit(0), lambda n, f: n + F.length(f))

    def value(field: Column) -> Column:
        text = F.substring(field, F.lit(1), F.length(field) - 1)
        return F.when(text.startswith('"'), F.replace(F.substring(text, F.lit(2), F.length(text) - 2), F.lit('""'), F.lit('"'))).otherwise(text)

    fields = found.withColumn("fields", F.transform("found", value)).withColumn("rest", F.substring("line", length + 1, F.length("line")))
    missing = [F.when(F.get("fields", columns.index(c)) == "", F.lit(f"no {c}")) for c in REQUIRED]
    reason = (F.when(F.col("rest").rlike(f"^{_QUOTED}"), "text after a closing quote").when(F.col("rest") != "", "no closing quote")
              .when(F.col("fields") == F.array(*map(F.lit, columns)), "header")
              .when(F.size("fields") != len(columns), F.concat(F.size("fields"), F.lit(" fields"))).otherwise(F.coalesce(*missing)))
    return fields.select(FILE, "line_no", "line", "fields", reason.alias("reason"))


def load_uploads(lines: DataFrame, store: CitationStore) -> DataFrame:
    """Load uploads `(file_name, line_no, line)` into the store and account for every record.

    One row per file, also for files without records: records, headers, rejected, repeated and loaded. A record repeats if its
    summons number is stored already or stands in an earlier sound record, by file name and line. Loaded records keep empty fields as null.
    """
    spark = lines.sparkSession
    stored = spark.read.parquet(store.citations)
    columns = stored.columns
    records = cut_lineage(parse_records(lines, columns), "upload-records")
    sound = records.where("reason is null").withColumn("id", F.get("fields", columns.index(ID)))
    # The first record of each number, however often it was uploaded, then without the numbers in the store.
    first = sound.groupBy("id").agg(F.min(F.struct(FILE, "line_no", "fields")).alias("record"))
    new = cut_lineage(first.join(stored.select(F.col(ID).alias("id")), "id", "left_anti").select("record.*"), "new-citations")
    counts = (records.groupBy(FILE).agg(
        F.count("*").alias("records"), F.count_if(F.col("reason") == "header").alias("headers"),
        F.count_if(F.col("reason") != "header").alias("rejected"), F.count_if(F.col("reason").isNull()).alias("sound")))
    report = (lines.select(FILE).distinct().join(counts, FILE, "left").join(new.groupBy(FILE).agg(F.count("*").alias("loaded")), FILE, "left")
              .fillna(0, ["records", "headers", "rejected", "sound", "loaded"])
              .select(FILE, "records", "headers", "rejected", (F.col("sound") - F.col("loaded")).alias("repeated"), "loaded"))
    report = cut_lineage(report, "upload-report")

    quarantined = spark.read.parquet(store.quarantine)
    bad = records.where("reason != 'header'").select(FILE, "line_no", "line", "reason").join(quarantined, [FILE, "line_no", "line"], "left_anti")
    cut_lineage(bad, "new-rejects").write.mode("append").parquet(store.quarantine)
    (new.select(*[F.nullif(F.get("fields", i), F.lit("")).alias(c) for i, c in enumerate(columns)])
     .write.mode("append").parquet(store.citations))
    return report


def upload_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Load all uploads into a copy of the citations; what became of each file's records."""
    store = CitationStore.create(read_table(spark, folder, "citations"), new_table_path(spark, "citation-store"))
    return load_uploads(read_table(spark, folder, "csv_lines"), store)
