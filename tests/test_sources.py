"""Readers recover exactly what was written: CSV with a header check, zipped CSV, label text files."""

import io
import zipfile

import pytest
from pyspark.sql import functions as F

from starforge.schemas import AIRPORT_CODES, LABEL_LINES
from starforge.sources.files import read_csv, write_csv
from starforge.sources.labels import parse_label_file, read_label_file
from starforge.sources.tables import RawTables
from tests.compare import rows_of
from tests.fixtures import LABEL_TEXT


def test_csv_round_trip_keeps_rows_and_na_text(spark, data_root, tmp_path):
    raw = RawTables(spark, str(data_root / "odd")).airport_codes
    path = str(tmp_path / "airports")
    write_csv(raw.repartition(3), path)
    back = read_csv(spark, path, schema=AIRPORT_CODES)
    assert back.schema == AIRPORT_CODES
    norm = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
            for c, t in raw.dtypes]
    assert rows_of(back.select(*norm).collect()) == rows_of(raw.select(*norm).collect())
    assert back.where(F.col("continent") == "NA").count() == raw.where(F.col("continent") == "NA").count()


def test_csv_header_is_checked(spark, tmp_path):
    path = str(tmp_path / "bad")
    # A made-up file whose header names do not match the declared schema.
    spark.createDataFrame([("x", 1)], "wrong STRING, cols INT").write.option("header", True).csv(path)
    with pytest.raises(Exception):
        read_csv(spark, path, schema=AIRPORT_CODES).collect()


def test_label_text_file(spark, tmp_path):
    (tmp_path / "labels.sas").write_bytes(LABEL_TEXT.encode())
    rows = {(r.list_name, r.code): r.label for r in read_label_file(spark, str(tmp_path / "labels.sas")).collect()}
    assert len(rows) == 13 and rows[("i94prtl", "OHA")] == "O'HARA; PIER, NC"


def test_csv_null_tokens_and_quoted_newlines(spark, tmp_path):
    # Made-up rows: a value with a quote and a line break, and an 'NA' token.
    df = spark.createDataFrame([("a", 'say "hi"\nthere'), ("NA", "x")], "k STRING, v STRING")
    path = str(tmp_path / "t")
    write_csv(df, path)
    back = read_csv(spark, path, schema=df.schema, multi_line=True, null_tokens=["NA"])
    assert sorted(map(tuple, back.collect()), key=repr) == sorted([("a", 'say "hi"\nthere'), (None, "x")], key=repr)


def test_label_entries_and_comments_may_span_lines(spark):
    # Made-up label lines.
    text = ["value colour 1 = 'RED'", "2 /* two", "lines */ = 'BLUE' /* 3 = 'NONE' */", ";", "value open 4 = 'LOST'"]
    lines = spark.createDataFrame([(i, line + "\r") for i, line in enumerate(text)], LABEL_LINES)
    found = parse_label_file(lines.repartition(3)).collect()
    assert sorted(map(tuple, found)) == [("colour", "1", "RED"), ("colour", "2", "BLUE")]
    assert parse_label_file(lines.limit(0)).count() == 0
