"""Compare a Spark result with a DuckDB statement over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

RAW_TABLES = ["arrival_records", "city_temperature", "city_demographics", "airport_codes", "label_lines"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if v is None:
        return ("~null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("~nan",)
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.10g}")
    if isinstance(v, (dt.date, dt.datetime)):
        return str(v)[:10]
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def assert_same(spark_df, con, sql: str):
    cols = spark_df.columns
    got = rows_of(tuple(r) for r in spark_df.collect())
    rel = con.sql(sql)
    assert [c.lower() for c in rel.columns] == [c.lower() for c in cols], (rel.columns, cols)
    want = rows_of(rel.fetchall())
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from DuckDB"
    for g, w in zip(got, want):
        assert g == w, f"first difference: spark={g} duckdb={w}"
