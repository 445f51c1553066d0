"""Delimited readers, alias-driven folding and address lookup on small made-up inputs."""

import datetime as dt

from pyspark.sql import types as T

from traycount.plans import attendance
from traycount.sources.files import read_feed_files, read_text_table
from traycount.sources.tables import SCHEMAS

CONTACT_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in
                               ("display_name", "email", "campus", "region", "job_title")])
CONTACT_COLUMNS = {"Name": "display_name", "Email": "email", "Campus": "campus", "Region": "region",
                   "JobTitle": "job_title"}


def test_csv_with_bom_and_crlf(spark, tmp_path):
    # Made-up contact file for the test.
    p = tmp_path / "contacts.csv"
    p.write_bytes("﻿Name,Email,Campus,Region,JobTitle\r\nAnn Oak,ann@example.org,Oak,R1,Cafeteria Manager\r\n"
                  "Reg One,reg@example.org,HQ,R1,Regional Manager\r\n".encode("utf-8"))
    df = read_text_table(spark, str(p), CONTACT_SCHEMA, ",", CONTACT_COLUMNS)
    rows = sorted(tuple(r) for r in df.collect())
    assert rows[0] == ("Ann Oak", "ann@example.org", "Oak", "R1", "Cafeteria Manager")
    assert rows[1][4] == "Regional Manager"


def test_feeds_padded_header_reordered_columns_and_missing_feed(spark, tmp_path):
    # Made-up feed files for the test.
    a = tmp_path / "a.txt"
    a.write_text("  SCHOOLNAME\tATTDATE\tMEMBERSHIP\tABSENCES\tATTENDANCE\nOak Academy\t4/15/2024\t100\t10\t5\n")
    b = tmp_path / "b.txt"
    b.write_text("ATTDATE\tABSENCES\tSCHOOLNAME\tMEMBERSHIP\n2024-04-15\t2.5\tElm Academy\t50\n")
    df = read_feed_files(spark, {"a": str(a), "b": str(b), "c": str(tmp_path / "missing.txt")}, optional=("c",))
    rows = {r.school_name: r for r in df.collect()}
    assert rows["Oak Academy"].membership == 100 and rows["Oak Academy"].feed == "a"
    assert rows["Elm Academy"].absences == 2.5 and rows["Elm Academy"].attendance is None
    prepared = {r.school_name: r for r in attendance.prepare_attendance(df).collect()}
    assert prepared["Oak Academy"].attendance == 90.0          # stored 5 is ignored
    assert prepared["Oak Academy"].att_date == dt.date(2024, 4, 15)
    assert prepared["Elm Academy"].attendance == 47.5


def test_alias_folding(spark):
    feed = spark.createDataFrame(
        [(1, "f", "m", "Oak Middle School", "2024-04-15", 100, 1.5, None, None),
         (2, "f", "m", "Oak College Prep", "2024-04-15", 200, 1.0, None, None),
         (3, "f", "m", "Oak Middle School", None, 5, 1.0, None, None),
         (4, "f", "m", "Elm Academy", "2024-04-15", 80, 3.5, None, None),
         (5, "f", "x", "Oak Middle School", "2024-04-15", 10, 2.5, None, None)],
        SCHEMAS["attendance_feed"],
    )
    aliases = spark.createDataFrame(
        [("m", "Oak Middle School", "Oak College Prep"), ("m", "Oak College Prep", "Oak College Prep")],
        "feed string, source string, target string",
    )
    out = {(r.feed, r.school_name): r for r in
           attendance.prepare_attendance_with_aliases(feed, aliases, rounded_feeds=("m",)).collect()}
    merged = out[("m", "Oak College Prep")]
    assert (merged.line_no, merged.membership, merged.absences) == (1, 300, 2.0)   # 2.5 rounds to 2
    assert out[("m", "Elm Academy")].absences == 4.0                               # 3.5 rounds to 4
    assert out[("x", "Oak Middle School")].absences == 2.5                         # other feed untouched
    assert len(out) == 3


def test_large_files_without_line_breaks_in_values_are_split(spark, tmp_path):
    path = tmp_path / "feed.txt"
    lines = [f"School {k}\t2024-01-08\t{k}" for k in range(5000)]
    path.write_bytes("\r\n".join(["\ufeffSCHOOLNAME\tATTDATE\t MEMBERSHIP ", *lines, ""]).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        whole, split = (read_feed_files(spark, {"a": str(path)}, multi_line=m) for m in (True, False))
        assert whole.rdd.getNumPartitions() == 1 < split.rdd.getNumPartitions()
        for df in (whole, split):
            assert [(r.school_name, r.membership) for r in df.orderBy("line_no").collect()] == [(f"School {k}", k) for k in range(5000)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
