"""Approximate, sampled and learned reports against exact answers computed with plain aggregates."""

import math

import pytest
from pyspark.sql import functions as F

from starforge.plans import arrival_reports, models, sketches, stays
from starforge.plans.warehouse import Warehouse

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_admissions_within_five_percent(spark, data_root, scale):
    root = str(data_root / scale)
    exact = Warehouse(spark, root).arrivals(["state"]).groupBy(F.col("i94addr").alias("state")).agg(
        F.count_distinct(F.when(~F.isnan("admnum"), F.col("admnum"))).alias("exact"))
    rows = sketches.approx_distinct_admissions_by_state(spark, root).join(exact, "state").collect()
    assert rows and all(abs(r.est_admissions - r.exact) <= 0.05 * r.exact for r in rows)


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_countries_by_port(spark, data_root, scale):
    root = str(data_root / scale)
    raw = Warehouse(spark, root).raw.arrival_records.where(F.col("i94port").isNotNull())
    exact = raw.groupBy("i94port").agg(F.count_distinct(F.when(~F.isnan("i94cit"), F.col("i94cit"))).alias("exact"))
    rows = sketches.approx_distinct_countries_by_port(spark, root).join(exact, "i94port").collect()
    assert len(rows) == exact.count()
    for r in rows:
        assert abs(r.est_countries - r.exact) <= (1 if r.exact < 20 else 0.05 * r.exact)


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_hitter_ports(spark, data_root, scale):
    root = str(data_root / scale)
    raw = Warehouse(spark, root).raw.arrival_records.where(F.col("i94port").isNotNull())
    n = raw.count()
    exact = {r.i94port: r["count"] for r in raw.groupBy("i94port").count().collect()}
    got = {r.i94port: r.est_arrivals for r in sketches.approx_top_ports(spark, root).collect()}
    assert {p for p, c in exact.items() if c >= 0.02 * n} <= set(got)
    assert all(exact[p] >= 0.01 * n and abs(c - exact[p]) <= 0.005 * n for p, c in got.items())


def test_stay_quantiles_rank_error(spark, data_root):
    root = str(data_root / "sf0.01")
    s = stays.stays(Warehouse(spark, root).arrivals(["state", "dates"]))
    values = {}
    per_state = s.groupBy(F.col("i94addr").alias("state")).agg(F.sort_array(F.collect_list("stay_days")).alias("v"))
    for r in per_state.collect():
        values[r.state] = r.v
    for r in stays.approx_stay_quantiles_by_state(spark, root).collect():
        v = values[r.state]
        assert r.stays == len(v)
        for q, got in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            target = math.ceil(q * len(v))
            tol = max(1, 0.01 * len(v))
            lo = v.index(got) + 1
            hi = len(v) - v[::-1].index(got)
            assert lo - tol <= target <= hi + tol


def test_sample_is_reproducible_and_stratified(spark, data_root):
    root = str(data_root / "sf0.01")
    a = arrival_reports.sample_arrivals_by_state(spark, root)
    b = arrival_reports.sample_arrivals_by_state(spark, root)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    sizes = {r.state: r["count"] for r in a.groupBy("state").count().collect()}
    totals = Warehouse(spark, root).arrivals(["state"]).groupBy("i94addr").count().collect()
    for r in totals:
        n = r["count"]
        assert abs(sizes.get(r.i94addr, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1


def test_mode_classifier_accuracy(spark, data_root):
    root = str(data_root / "sf0.01")
    raw = Warehouse(spark, root).raw.arrival_records
    truth = raw.where(F.col("i94mode").isin(1.0, 2.0, 3.0)).select(
        F.col("cicid").cast("int").alias("k"), F.col("i94mode").cast("int").alias("m")).distinct()
    held = models.classify_unreported_mode(spark, root).where("holdout").distinct()
    j = held.join(truth, F.col("cicid") == F.col("k"))
    acc = j.agg(F.avg((F.col("predicted_mode") == F.col("m")).cast("double"))).first()[0]
    majority = j.agg(F.avg((F.col("m") == 1).cast("double"))).first()[0]
    assert acc >= 0.95 and acc >= majority


def test_forecast_beats_repeating_october(spark, data_root):
    root = str(data_root / "sf0.01")
    a = Warehouse(spark, root).arrivals(["state", "dates"]).where(F.col("stdArrdate").isNotNull())
    m = a.groupBy(F.col("i94addr").alias("state"), F.month("stdArrdate").alias("month")).count()
    oct_ = m.where("month = 10").select("state", F.col("count").alias("oct"))
    j = models.forecast_monthly_arrivals_by_state(spark, root).join(m, ["state", "month"]).join(oct_, "state")
    r = j.agg(F.avg(F.abs(F.col("forecast") - F.col("count")) / F.col("count")).alias("ours"),
              F.avg(F.abs(F.col("oct") - F.col("count")) / F.col("count")).alias("naive")).first()
    assert r.ours <= 0.30 and r.ours <= r.naive


def test_stay_prediction_errors(spark, data_root):
    root = str(data_root / "sf0.01")
    predicted = models.predict_stay_length(spark, root)
    a = Warehouse(spark, root).arrivals(["dates"])
    assert predicted.count() == a.where(F.col("i94mon").between(10, 12)).count()
    s = stays.stays(a)
    early = s.where(F.col("i94mon") <= 9)
    median = F.percentile("stay_days", 0.5)
    by_class = early.groupBy("visatype").agg(median.alias("of_class"))
    late = s.where(F.col("i94mon") >= 10).join(by_class, "visatype", "left").crossJoin(early.agg(median.alias("overall")))
    # Repeated records are equal in all that counts here, so one of each will do.
    pairs = late.dropDuplicates(["cicid"]).join(predicted.dropDuplicates(["cicid"]), "cicid")
    ours, of_class, overall = pairs.agg(*(
        F.avg(F.abs(value - F.col("stay_days")))
        for value in (F.col("predicted_stay_days"), F.coalesce("of_class", "overall"), F.col("overall"))
    )).first()
    assert ours <= 1.03 * of_class and ours <= 0.8 * overall
