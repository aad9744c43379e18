"""Versions of the warehouse hold whole loads, and exported text gives back every value."""

import math
import shutil

import pytest

from starforge.plans import load
from starforge.plans.export import export_tables, exported_contents
from starforge.plans.releases import current_version, publish_load, read_version
from starforge.plans.warehouse import Warehouse, build_date_dimension
from starforge.schemas import STORED_TABLES
from starforge.sources.delimited import read_delimited, write_delimited
from tests.fixtures import write_raw_tables


def contents(table):
    return sorted(map(repr, (tuple(row) for row in table.select(*sorted(table.columns)).collect())))


def built(spark, folder):
    w = Warehouse(spark, folder)
    tables = {"immigrations": w.arrivals(), "temperatures": w.temperatures(), "cities": w.cities(),
              "population": w.population(), "airports": w.airports(),
              "dateevents": build_date_dimension(w.raw.arrival_records)}
    return {name: contents(table) for name, table in tables.items()}


def test_a_version_is_one_whole_load(spark, tmp_path):
    everything = write_raw_tables(spark, str(tmp_path / "all"))
    out, halves = str(tmp_path / "out"), [str(tmp_path / "one"), str(tmp_path / "two")]
    for half, early in zip(halves, ("cicid <= 2", "cicid > 2")):
        shutil.copytree(everything, half)
        rows = spark.read.parquet(f"{everything}/arrival_records.parquet").where(early)
        rows.write.mode("overwrite").parquet(f"{half}/arrival_records.parquet")
    with pytest.raises(FileNotFoundError):
        read_version(spark, out)
    assert publish_load(spark, halves[0], out) == 1
    first = built(spark, halves[0])
    reader = read_version(spark, out)

    # A load that fails after some of its tables are written publishes nothing.
    broken = str(tmp_path / "broken")
    shutil.copytree(halves[1], broken)
    for file in (tmp_path / "broken/airport_codes.parquet").glob("part-*"):
        file.write_bytes(b"not a table")
    with pytest.raises(Exception):
        publish_load(spark, broken, out)
    assert current_version(spark, out) == 1

    assert publish_load(spark, halves[1], out) == 2
    # The temperatures came whole with both, so they count once.
    assert {n: contents(t) for n, t in read_version(spark, out).items()} == built(spark, everything)
    assert {n: contents(t) for n, t in reader.items()} == first
    assert {n: contents(t) for n, t in read_version(spark, out, 1).items()} == first
    # Sent again, a delivery changes no table.
    assert publish_load(spark, halves[1], out) == 3
    assert {n: contents(t) for n, t in read_version(spark, out).items()} == built(spark, everything)


def test_delimited_numbers_are_read_without_splitting_them(spark, tmp_path, capsys):
    table = spark.createDataFrame([(1, 0.5), (None, math.nan)], "whole INT, number DOUBLE")
    write_delimited(table, str(tmp_path / "files"))
    stored = read_delimited(spark, str(tmp_path / "files"), table.schema)
    assert contents(stored) == contents(table)
    stored.explain()
    assert "split(" not in capsys.readouterr().out


def test_delimited_text_keeps_every_value(spark, tmp_path):
    # Made-up values that text formats tend to lose.
    texts = [None, "", " ", " a ", "\\", "\\N", "\\\\N", "\\n", "\n", "\\\n", "\n\\", "\r\n", "\t", "\\t\t\\", '"', '"a"', "a\"b,c;",
             "'", "#x", "NA", "99", "null", "é漢🙂", "\0", "\\0", "\u2028", "\ufeffa", "\\\\\\", "a\\", "\x01 "]
    numbers = [None, math.nan, math.inf, -0.0, 0.1, 1e-320, 1.7976931348623157e308, 1 / 3]
    rows = [(text, numbers[i % len(numbers)], text) for i, text in enumerate(texts)] + [(None, None, None), ("", None, "")] * 2
    table = spark.createDataFrame(rows, "first STRING, number DOUBLE, last STRING")
    write_delimited(table, str(tmp_path / "files"))
    assert contents(read_delimited(spark, str(tmp_path / "files"), table.schema)) == contents(table)


def test_exported_warehouse_equals_the_stored_one(spark, tmp_path):
    raw, stored, files = write_raw_tables(spark, str(tmp_path / "raw")), str(tmp_path / "stored"), str(tmp_path / "files")
    load.load_warehouse(spark, raw, stored)
    export_tables(spark, stored, files)
    counts = {row.table_name: row for row in exported_contents(spark, files).collect()}
    for name, (schema, _) in STORED_TABLES.items():
        table = load.read_stored(spark, stored, name)
        assert contents(read_delimited(spark, f"{files}/{name}", schema)) == contents(table)
        values = [value for row in table.collect() for value in row]
        assert counts[name][1:] == (table.count(), values.count(None), values.count(""))
    assert counts["immigrations"].null_values > 0
