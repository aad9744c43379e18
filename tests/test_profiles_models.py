"""Reports without a SQL statement, checked against brute-force computations in pandas."""

import math

import numpy as np
import pandas as pd
import pytest

from starforge.plans import models, profiles
from starforge.plans.stays import stays
from starforge.plans.warehouse import Warehouse


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_null_profile_matches_pandas(spark, data_root, scale):
    root = str(data_root / scale)
    raw = Warehouse(spark, root).raw.arrival_records
    pdf = raw.toPandas()
    got = {r.column_name: r for r in profiles.null_profile(spark, root).collect()}
    assert [got[c].position for c in raw.columns] == list(range(1, len(raw.columns) + 1))
    for c, t in raw.dtypes:
        present = int(pdf[c].notna().sum())
        assert (got[c].data_type, got[c].non_missing, got[c].missing) == (t, present, len(pdf) - present)


def test_climate_clusters_are_nearest_centre(spark, data_root):
    root = str(data_root / "sf0.1")
    out = models.cluster_cities_by_climate(spark, root).toPandas()
    temps = Warehouse(spark, root).temperatures().where("temperatureDate IS NOT NULL").toPandas()
    temps["m"] = pd.to_datetime(temps["temperatureDate"]).dt.month
    means = temps.groupby(["cityCode", "m"])["AvgTemperature"].mean().unstack()
    overall = temps.groupby("cityCode")["AvgTemperature"].mean()
    profile = means.reindex(columns=range(1, 13)).apply(lambda row: row.fillna(overall[row.name]), axis=1)
    assert sorted(out["cityCode"]) == sorted(profile.index)
    vecs = np.array([profile.loc[c].to_numpy() for c in out["cityCode"]])
    assert np.allclose(np.array(out["monthly_means"].tolist()), vecs)
    centres = np.array([vecs[out["cluster"] == k].mean(axis=0) for k in sorted(out["cluster"].unique())])
    labels = sorted(out["cluster"].unique())
    for v, k, d in zip(vecs, out["cluster"], out["distance"]):
        dists = np.sqrt(((centres - v) ** 2).sum(axis=1))
        assert labels[int(np.argmin(dists))] == k
        assert math.isclose(d, dists[labels.index(k)], rel_tol=1e-6, abs_tol=1e-6)


SCALES = ["sf0.001", "sf0.01", "sf0.1", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_travel_mode_is_as_good_as_carrier_presence(spark, data_root, scale):
    root = str(data_root / scale)
    got = models.classify_unreported_mode(spark, root).toPandas()
    raw = Warehouse(spark, root).raw.arrival_records.select("cicid", "airline", "i94mode").toPandas()
    known = raw["i94mode"].isin([1, 2, 3])
    held = known & (raw["cicid"] // 1 % 5 == 0)
    assert len(got) == (held | raw["i94mode"].isna() | (raw["i94mode"] == 9)).sum()
    assert got["holdout"].sum() == held.sum() and got["predicted_mode"].isin([1, 2, 3]).all()
    # The likeliest mode with and without a carrier is what the tables let one know.
    train, test = raw[known & ~held], raw[held]
    usual = train.groupby(train["airline"].isna())["i94mode"].agg(lambda modes: modes.mode()[0])
    reachable = (test["airline"].isna().map(usual) == test["i94mode"]).mean()
    truth = test.drop_duplicates("cicid", keep=False).set_index("cicid")["i94mode"]
    scored = got[got["holdout"]].set_index("cicid")["predicted_mode"]
    right = (scored[scored.index.isin(truth.index)] == truth[scored.index[scored.index.isin(truth.index)]]).mean()
    assert right >= reachable - 0.002


def test_travel_mode_without_training_rows_keeps_every_record(spark, tmp_path):
    schema = "cicid double, i94mode double, airline string, fltno string, i94port string"
    rows = [(5.0, 1.0, "AA", "1", "NYC"), (6.0, None, None, None, None), (7.0, 9.0, "AA", None, "NYC")]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/arrival_records.parquet")
    got = models.classify_unreported_mode(spark, str(tmp_path)).collect()
    assert sorted(tuple(row) for row in got) == [(5, True, 1), (6, False, 1), (7, False, 1)]


@pytest.mark.parametrize("scale", SCALES)
def test_stay_length_is_the_median_of_the_class(spark, data_root, scale):
    root = str(data_root / scale)
    arrivals = Warehouse(spark, root).arrivals(["dates"])
    train = stays(arrivals.where("i94mon BETWEEN 1 AND 9")).select("visatype", "stay_days").toPandas()
    scored = arrivals.where("i94mon BETWEEN 10 AND 12").select("cicid", "visatype").toPandas()
    medians = train.groupby("visatype")["stay_days"].median()
    want = scored["visatype"].map(medians).fillna(train["stay_days"].median())
    got = models.predict_stay_length(spark, root).toPandas()
    assert sorted(zip(got["cicid"].fillna(-1), got["predicted_stay_days"])) == sorted(zip(scored["cicid"].fillna(-1), want))
