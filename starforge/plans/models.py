"""Learned reports: arrival forecasts, stay-length prediction, travel-mode filling, climate clusters.

Models are fitted with Spark aggregates (per-group counts, medians and sums of
products), so the fitted parameters are small tables that are joined back onto
the rows to score; no training data is collected to the driver.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.config import checkpoint_dir
from starforge.functions.scalars import present, truncate_to_int
from starforge.operators.lookup import bounded_broadcast
from starforge.plans.climate import dated
from starforge.plans.stays import stays
from starforge.plans.warehouse import Warehouse

# Forecast setup: months used for fitting, months forecast, and the smallest
# monthly count a state needs in every fitted month to be forecast.
FIT_MONTHS = list(range(1, 11))
FORECAST_MONTHS = [11, 12]
MIN_MONTHLY_ARRIVALS = 100


def _harmonics(month: Column) -> tuple[Column, Column]:
    angle = F.lit(2 * math.pi / 12) * month.cast("double")
    return F.cos(angle), F.sin(angle)


def fit_seasonal_curve(monthly: DataFrame) -> DataFrame:
    """Least-squares fit of ``y = a + b cos(2 pi m / 12) + c sin(2 pi m / 12)`` over (month, y) rows.

    The 3 x 3 normal equations are summed in one aggregate and solved by
    Cramer's rule, giving a one-row table ``(a, b, c)``; fewer than three distinct
    months leave the system singular and the parameters NULL.
    """
    c, s = _harmonics(F.col("month"))
    pts = monthly.select(F.lit(1.0).alias("o"), c.alias("c"), s.alias("s"), F.col("y").cast("double").alias("y"))
    sums = pts.agg(
        F.sum("o").alias("n"), F.sum("c").alias("sc"), F.sum("s").alias("ss"),
        F.sum(F.col("c") * F.col("c")).alias("scc"), F.sum(F.col("s") * F.col("s")).alias("sss"),
        F.sum(F.col("c") * F.col("s")).alias("scs"), F.sum("y").alias("sy"),
        F.sum(F.col("y") * F.col("c")).alias("syc"), F.sum(F.col("y") * F.col("s")).alias("sys"),
    )

    def det3(a, b, cc, d, e, f, g, h, i):
        return a * (e * i - f * h) - b * (d * i - f * g) + cc * (d * h - e * g)

    n, sc, ss, scc, sss, scs = (F.col(x) for x in ("n", "sc", "ss", "scc", "sss", "scs"))
    sy, syc, sys_ = F.col("sy"), F.col("syc"), F.col("sys")
    d = det3(n, sc, ss, sc, scc, scs, ss, scs, sss)
    return sums.select(
        F.try_divide(det3(sy, sc, ss, syc, scc, scs, sys_, scs, sss), d).alias("a"),
        F.try_divide(det3(n, sy, ss, sc, syc, scs, ss, sys_, sss), d).alias("b"),
        F.try_divide(det3(n, sc, sy, sc, scc, syc, ss, scs, sys_), d).alias("c"),
    )


def forecast_monthly_arrivals_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Forecast November and December arrivals per state from January to October.

    All states share one seasonal curve (a yearly harmonic fitted to the summed
    monthly counts); each state's forecast is that curve scaled by the state's
    share of January-October arrivals.
    """
    a = Warehouse(spark, root).arrivals(["state", "dates"]).where(F.col("stdArrdate").isNotNull())
    monthly = a.groupBy(F.col("i94addr").alias("state"), F.month("stdArrdate").alias("month")).agg(
        F.count(F.lit(1)).alias("arrivals")
    )
    fit = monthly.where(F.col("month").isin(FIT_MONTHS))
    eligible = fit.groupBy("state").agg(
        F.count_if(F.col("arrivals") >= MIN_MONTHLY_ARRIVALS).alias("__months"),
        F.sum("arrivals").alias("__state_total"),
    ).where(F.col("__months") == len(FIT_MONTHS))
    total = fit.groupBy("month").agg(F.sum("arrivals").alias("y"))
    curve = fit_seasonal_curve(total)
    grand = total.agg(F.sum("y").alias("__grand"))
    horizon = spark.range(1).select(F.explode(F.array(*[F.lit(m) for m in FORECAST_MONTHS])).alias("month"))
    cos_m, sin_m = _harmonics(F.col("month"))
    level = F.col("a") + F.col("b") * cos_m + F.col("c") * sin_m
    out = eligible.crossJoin(F.broadcast(curve.crossJoin(grand))).crossJoin(F.broadcast(horizon))
    forecast = F.greatest(F.lit(0.0), level * F.col("__state_total") / F.col("__grand"))
    return out.select("state", F.col("month").cast("int").alias("month"), forecast.alias("forecast"))


# Stay prediction: months whose stays train the model, months scored.
TRAIN_STAY_MONTHS = (1, 9)
SCORE_STAY_MONTHS = (10, 12)


def predict_stay_length(spark: SparkSession, root: str) -> DataFrame:
    """Predict stay days for arrivals of October to December from stays of January to September.

    The prediction is the median stay of the class of admission, or the overall
    median for a class without training stays. One pass learns all medians; they
    form a single row, as classes of admission are few, so scored rows never shuffle.
    """
    a = Warehouse(spark, root).arrivals(["dates"])
    train = stays(a.where(F.col("i94mon").between(*TRAIN_STAY_MONTHS)))
    medians = train.rollup("visatype").agg(
        F.grouping("visatype").alias("total"), F.percentile(F.col("stay_days"), F.lit(0.5)).alias("days")
    )
    of_class = F.when((F.col("total") == 0) & F.col("visatype").isNotNull(), F.struct("visatype", "days"))
    learned = medians.agg(
        F.map_from_entries(F.collect_list(of_class)).alias("__by_class"),
        F.max(F.when(F.col("total") == 1, F.col("days"))).alias("__overall"),
    )
    score = a.where(F.col("i94mon").between(*SCORE_STAY_MONTHS)).select("cicid", "visatype")
    days = F.coalesce(F.try_element_at("__by_class", F.col("visatype")), "__overall", F.lit(0.0))
    return score.crossJoin(F.broadcast(learned)).select("cicid", days.cast("double").alias("predicted_stay_days"))


# Travel modes learned by the classifier and the code that means "unknown".
KNOWN_MODES = [1.0, 2.0, 3.0]
UNKNOWN_MODE = 9.0
HOLDOUT_MODULUS = 5
# How many records of its own a group needs to weigh as much as the wider group it belongs to.
# Whether a carrier is given tells modes apart at once; ports and flights differ mostly by chance.
PRIOR_RECORDS = {"all": 1, "carrier": 1, "port": 1000, "flight": 1000}


def _smoothed(seen: Column, wider: Column, prior: int) -> Column:
    """Mode rates of a group from its counts, drawn towards the rates of the wider group."""
    seen = F.coalesce(seen, F.array_repeat(F.lit(0).cast("bigint"), len(KNOWN_MODES)))
    total = F.aggregate(seen, F.lit(0).cast("bigint"), lambda total, n: total + n)
    return F.zip_with(seen, wider, lambda n, rate: (n + prior * rate) / (total + prior))


def classify_unreported_mode(spark: SparkSession, root: str) -> DataFrame:
    """Fill travel mode for records reported as unknown, from carrier, flight and port.

    The likeliest mode is taken from smoothed rates: those of all records are
    refined by whether a carrier is given, then by port, then by flight. A group
    with few records hardly moves the rates, and one never seen leaves them as
    they are. Records whose number is divisible by 5 are held out of training and
    scored for accuracy.
    """
    raw = Warehouse(spark, root).raw.arrival_records
    cicid = truncate_to_int("cicid")
    labelled = F.coalesce(F.col("i94mode").isin(KNOWN_MODES), F.lit(False))
    holdout = labelled & F.coalesce(cicid % HOLDOUT_MODULUS == 0, F.lit(False))
    records = raw.select(
        cicid.alias("cicid"), F.col("airline").isNull().alias("no_carrier"), "i94port", "airline", "fltno", "i94mode",
        labelled.alias("labelled"), holdout.alias("holdout"),
    )
    keys = ["no_carrier", "i94port", "airline", "fltno"]
    levels = {"all": [], "carrier": keys[:1], "port": keys[:2], "flight": ["no_carrier", "airline", "fltno"]}
    checkpoint_dir(spark)
    counts = (
        records.where("labelled AND NOT holdout")
        .groupingSets([[F.col(key) for key in level] for level in levels.values()], *keys)
        .agg(
            F.grouping_id().alias("level"),
            F.array(*(F.count_if(F.col("i94mode") == mode) for mode in KNOWN_MODES)).alias("seen"),
        )
        .checkpoint()
    )
    rows = counts.count()

    scored = records.where(F.col("holdout") | ~present("i94mode") | (F.col("i94mode") == UNKNOWN_MODE))
    rates = F.array_repeat(F.lit(1 / len(KNOWN_MODES)), len(KNOWN_MODES))
    for name, level in levels.items():
        # The level's number has a bit for each key that it leaves out.
        number = int("".join("0" if key in level else "1" for key in keys), 2)
        own = counts.where(F.col("level") == number).select(
            *(F.col(key).alias(f"{name}_{key}") for key in level), F.col("seen").alias(name)
        )
        same = [F.col(key) == F.col(f"{name}_{key}") for key in level] or F.lit(True)
        scored = scored.join(bounded_broadcast(own, rows), same, "left")
        rates = _smoothed(F.col(name), rates, PRIOR_RECORDS[name])
    mode = F.array_position(F.col("rates"), F.array_max("rates"))
    return scored.select("cicid", "holdout", rates.alias("rates")).select(
        "cicid", "holdout", mode.cast("int").alias("predicted_mode")
    )


# Climate clustering: number of clusters and iterations to begin with.
CLIMATE_CLUSTERS = 4
CLIMATE_ITERATIONS = 100
CLIMATE_SEED = 7


def monthly_profiles(temps: DataFrame) -> DataFrame:
    """One row per city with its twelve calendar-month mean temperatures (``m1`` .. ``m12``).

    A month without readings takes the city's overall mean, so every city gets a
    complete profile.
    """
    t = dated(temps)
    per_month = t.groupBy("cityCode", F.month("temperatureDate").alias("m")).agg(F.avg("AvgTemperature").alias("v"))
    wide = per_month.groupBy("cityCode").pivot("m", list(range(1, 13))).agg(F.first("v"))
    overall = t.groupBy(F.col("cityCode").alias("__c")).agg(F.avg("AvgTemperature").alias("__all"))
    wide = wide.join(overall, F.col("cityCode") == F.col("__c")).drop("__c")
    return wide.select("cityCode", *[F.coalesce(F.col(str(m)), F.col("__all")).alias(f"m{m}") for m in range(1, 13)])


def cluster_cities_by_climate(spark: SparkSession, root: str, k: int = CLIMATE_CLUSTERS) -> DataFrame:
    """Cluster cities by their twelve monthly mean temperatures with k-means run to convergence.

    A fit that ends before no centre moves any more is repeated with twice the
    iterations. Returns each city's cluster, its distance to the cluster centre
    and its profile.
    """
    profiles = monthly_profiles(Warehouse(spark, root).temperatures())
    cols = [f"m{m}" for m in range(1, 13)]
    vec = VectorAssembler(inputCols=cols, outputCol="features").transform(profiles)
    means = KMeans(k=k, maxIter=CLIMATE_ITERATIONS, tol=0.0, seed=CLIMATE_SEED, featuresCol="features",
                   predictionCol="cluster")
    while (model := means.fit(vec)).summary.numIter >= means.getMaxIter():
        means.setMaxIter(2 * means.getMaxIter())
    scored = model.transform(vec)
    centres = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())], "cluster INT, centre ARRAY<DOUBLE>"
    )
    joined = scored.join(F.broadcast(centres), "cluster")
    diff = F.zip_with(vector_to_array("features"), F.col("centre"), lambda x, y: (x - y) * (x - y))
    dist = F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, x: acc + x))
    return joined.select(
        "cityCode", F.col("cluster").cast("int").alias("cluster"), dist.alias("distance"),
        F.array(*[F.col(c) for c in cols]).alias("monthly_means"),
    )
