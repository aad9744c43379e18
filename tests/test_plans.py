"""Physical plans have the shape the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from starforge.config import run_folder
from starforge.plans import arrival_reports
from starforge.plans.load import read_fact, store_arrivals
from starforge.plans.warehouse import Warehouse, build_arrivals
from starforge.schemas import IMMIGRATIONS, IMMIGRATIONS_PARTITIONS, TEMPERATURES, TEMPERATURES_PARTITIONS
from starforge.sources.files import read_partitioned, write_partitioned
from tests.compare import rows_of
from tests.fixtures import write_raw_tables


def formatted(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_arrivals_decode_with_broadcast_joins_and_no_python(spark, data_root):
    text = formatted(Warehouse(spark, str(data_root / "sf0.01")).arrivals())
    joins = [line for line in text.splitlines() if re.match(r"^\(\d+\) BroadcastHashJoin", line)]
    assert len(joins) == 5
    assert "EvalPython" not in text and "ArrowEvalPython" not in text
    assert "SortMergeJoin" not in text


def test_report_pre_aggregates_and_prunes_columns(spark, data_root):
    text = formatted(arrival_reports.arrivals_by_state_month(spark, str(data_root / "sf0.01")))
    assert "HashAggregate" in text and "partial_count" in text
    scan = [line for line in text.splitlines() if line.startswith("ReadSchema") and "cicid" in line or
            line.startswith("ReadSchema") and "arrdate" in line]
    assert scan and all("visatype" not in line for line in scan)


def test_state_filter_prunes_partitions(spark, data_root):
    w = Warehouse(spark, str(data_root / "sf0.01"))
    path = f"{run_folder(spark, 'pruning')}/temperatures"
    write_partitioned(w.temperatures(), path, TEMPERATURES_PARTITIONS)
    one = read_partitioned(spark, path, TEMPERATURES).where(F.col("stateCode") == "NR")
    text = formatted(one)
    assert "PartitionFilters" in text and "stateCode" in text.split("PartitionFilters")[1].splitlines()[0]
    assert one.count() == w.temperatures().where(F.col("stateCode") == "NR").count()


@pytest.mark.parametrize("report", [
    arrival_reports.rolling_7day_arrivals, arrival_reports.arrivals_by_week, arrival_reports.arrivals_by_weekday,
])
def test_reports_scan_the_arrivals_once(spark, data_root, report):
    text = formatted(report(spark, str(data_root / "sf0.01")))
    assert len(re.findall(r"^Location: .*arrival_records", text, re.MULTILINE)) == 1


def test_stored_arrivals_move_before_they_are_decoded(spark, tmp_path):
    w = Warehouse(spark, write_raw_tables(spark, str(tmp_path / "raw")))
    path = str(tmp_path / "fact")
    arrivals = w.arrivals()
    assert store_arrivals(w.raw.arrival_records, w.codes, path, "first") == arrivals.count()
    stored = read_fact(spark, path, IMMIGRATIONS, IMMIGRATIONS_PARTITIONS)
    assert rows_of(stored.select(*arrivals.columns).collect()) == rows_of(arrivals.collect())
    # Only the state's lookup comes before the shuffle, as the state is a partition column.
    text = formatted(build_arrivals(w.raw.arrival_records, w.codes, gather=IMMIGRATIONS_PARTITIONS))
    (columns,) = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: .*REBALANCE", text)
    assert "descrI94addr" in columns
    assert not any(label in columns for label in ("descI94cit", "descI94res", "newI94port", "descrI94mode", "stdArrdate"))
