"""Learned views of the trip histories, with Spark ML.

* tip model          - predicts card tips of yellow trips; fit on earlier months, scored on the last
* duration model     - predicts yellow trip minutes from distance, locations and pickup time
* demand clusters    - groups pickup locations by the shape of their 24-hour pickup profile
* demand forecast    - expected pickups per location, weekday and hour of a month, from the
                       months before it, next to what happened
* fare anomalies     - trips whose metered fare is far from what distance, duration and locations
                       predict, and trips that cannot be judged

Models are fit with Spark ML estimators (distributed least squares, k-means), so training data
never leaves the executors; features are built with built-in column expressions.
"""

from __future__ import annotations

import calendar
from datetime import date
from fractions import Fraction

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.functions.trips import seconds_between, ts_literal
from tripspark.plans.fleet_reports import exact_percentiles
from tripspark.session import materialize, scratch_path
from tripspark.sources.fleets import YELLOW, fleet_trips, standard_trips, yellow_trips

TRAIN_MONTHS = ("2024-01", "2024-05")
TEST_MONTH = "2024-06"


def _month_range(first: str, last: str) -> tuple[str, str]:
    """[first instant of ``first``, first instant after ``last``) as timestamp strings."""
    y, m = map(int, last.split("-"))
    end = f"{y + (m == 12):04d}-{m % 12 + 1:02d}-01 00:00:00"
    return f"{first}-01 00:00:00", end


def _in_months(col: str, first: str, last: str) -> F.Column:
    lo, hi = _month_range(first, last)
    return (F.col(col) >= ts_literal(lo)) & (F.col(col) < ts_literal(hi))


def _rmse(pred: DataFrame, label: str, prediction: str) -> F.Column:
    return F.sqrt(F.avg(F.pow(F.col(label) - F.col(prediction), 2)))


# --------------------------------------------------------------------------- tip model

TIP_FEATURES = ["fare_amount", "trip_distance", "extra", "mta_tax", "tolls_amount", "improvement_surcharge",
                "congestion_surcharge", "Airport_fee", "passenger_count"]


def tip_amount_model(trips: DataFrame, train=TRAIN_MONTHS, test=TEST_MONTH) -> DataFrame:
    """Least-squares tip model for card trips; one row: test rows, baseline and model RMSE.

    The baseline always predicts the mean training tip. Features exclude the tip and the total
    (which contains it).
    """
    used = trips.where(
        (F.col("payment_type") == 1) & F.col("tip_amount").between(0, 50) & (F.col("fare_amount") > 0)
    ).select(
        "pickup", F.col("tip_amount").alias("label"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in TIP_FEATURES],
        F.hour("pickup").cast("double").alias("hour"),
    )
    train_rows = used.where(_in_months("pickup", *train))
    test_rows = used.where(_in_months("pickup", test, test))
    assembler = VectorAssembler(inputCols=TIP_FEATURES + ["hour"], outputCol="features")
    model = Pipeline(stages=[assembler, LinearRegression(featuresCol="features", labelCol="label", regParam=0.0)]).fit(train_rows)
    mean_tip = train_rows.agg(F.avg("label")).first()[0]
    scored = model.transform(test_rows)
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(F.pow(F.col("label") - F.lit(mean_tip), 2))).alias("baseline_rmse"),
        _rmse(scored, "label", "prediction").alias("rmse"),
    )


def tip_amount_model_query(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["pickup", "payment_type", "tip_amount"] + TIP_FEATURES
    return tip_amount_model(standard_trips(yellow_trips(spark, folder), YELLOW, cols))


# --------------------------------------------------------------------------- duration model

def trip_duration_model(trips: DataFrame, train=TRAIN_MONTHS, test=TEST_MONTH) -> DataFrame:
    """Least-squares model of trip minutes; one row: test rows, baseline and model MAE.

    Features: distance (and its square root, for the slower start of short trips), pickup and
    drop-off location (one-hot), hour of day and weekday (one-hot). The baseline predicts the
    exact lower median of training durations.
    """
    minutes = seconds_between("pickup", "dropoff") / 60.0
    used = trips.select(
        "pickup", minutes.alias("label"), "trip_distance",
        F.sqrt("trip_distance").alias("sqrt_distance"),
        F.col("PULocationID").cast("string").alias("pu"), F.col("DOLocationID").cast("string").alias("do"),
        F.hour("pickup").cast("string").alias("hour"), F.weekday("pickup").cast("string").alias("weekday"),
    ).where((F.col("label") > 0) & (F.col("label") <= 180) & (F.col("trip_distance") > 0) & (F.col("trip_distance") <= 100))
    train_rows = used.where(_in_months("pickup", *train))
    test_rows = used.where(_in_months("pickup", test, test))
    cats = ["pu", "do", "hour", "weekday"]
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in cats]
    stages.append(OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats], handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=["trip_distance", "sqrt_distance"] + [f"{c}_v" for c in cats], outputCol="features"))
    stages.append(LinearRegression(featuresCol="features", labelCol="label", regParam=0.0))
    model = Pipeline(stages=stages).fit(train_rows)
    median = exact_percentiles(train_rows.select(F.lit(1).alias("_all"), "label"), ["_all"], "label", {"m": Fraction(1, 2)}, "_n").first()["m"]
    scored = model.transform(test_rows)
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(F.col("label") - F.lit(median))).alias("baseline_mae"),
        F.avg(F.abs(F.col("label") - F.col("prediction"))).alias("mae"),
    )


def trip_duration_model_query(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["pickup", "dropoff", "trip_distance", "PULocationID", "DOLocationID"]
    return trip_duration_model(standard_trips(yellow_trips(spark, folder), YELLOW, cols))


# --------------------------------------------------------------------------- demand clusters

def zone_demand_clusters(trips: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """k-means over each pickup location's 24-hour profile (share of its pickups per hour).

    Returns ``PULocationID, cluster, trips, peak_hour``.
    """
    hourly = trips.groupBy("PULocationID", F.hour("pickup").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    wide = hourly.groupBy("PULocationID").pivot("hour", list(range(24))).agg(F.first("n")).fillna(0)
    hours = [str(h) for h in range(24)]
    total = sum(F.col(h) for h in hours)
    shares = wide.select("PULocationID", total.alias("trips"), *[(F.col(h) / total).alias(f"h{h}") for h in hours])
    peak = F.array_position(F.array(*[F.col(f"h{h}") for h in hours]), F.greatest(*[F.col(f"h{h}") for h in hours])) - 1
    shares = shares.withColumn("peak_hour", peak.cast("int"))
    features = VectorAssembler(inputCols=[f"h{h}" for h in hours], outputCol="features").transform(shares)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    return model.transform(features).select("PULocationID", F.col("cluster").cast("int"), "trips", "peak_hour")


def zone_demand_clusters_query(spark: SparkSession, folder: str) -> DataFrame:
    return zone_demand_clusters(fleet_trips(spark, folder, ["pickup", "PULocationID"]))


# --------------------------------------------------------------------------- demand forecast

def _weekday_hours(first: str, last: str) -> list[tuple[int, int, int]]:
    """How many times each (ISO weekday, hour) occurs in the months ``first`` .. ``last``."""
    y, m = map(int, first.split("-"))
    ly, lm = map(int, last.split("-"))
    counts: dict[int, int] = {}
    while (y, m) <= (ly, lm):
        for d in range(1, calendar.monthrange(y, m)[1] + 1):
            wd = date(y, m, d).isoweekday()
            counts[wd] = counts.get(wd, 0) + 1
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return [(wd, h, n) for wd, n in counts.items() for h in range(24)]


def zone_hour_demand_forecast(trips: DataFrame, train=("2024-01", "2024-05"), target=TEST_MONTH) -> DataFrame:
    """Expected pickups per location, ISO weekday and hour of ``target``, from the ``train`` months.

    The forecast is the mean pickups in that weekday-hour over the training months; ``actual``
    is the same mean over the target month, for evaluation.
    """
    spark = trips.sparkSession
    slot = ["PULocationID", (F.weekday("pickup") + 1).alias("weekday"), F.hour("pickup").alias("hour")]

    def rate(first: str, last: str, name: str) -> DataFrame:
        occurrences = spark.createDataFrame(_weekday_hours(first, last), "weekday int, hour int, _occ int")
        counts = trips.where(_in_months("pickup", first, last)).groupBy(*slot).agg(F.count(F.lit(1)).alias("_n"))
        return counts.join(F.broadcast(occurrences), ["weekday", "hour"]).select(
            "PULocationID", "weekday", "hour", (F.col("_n") / F.col("_occ")).alias(name)
        )

    forecast = rate(*train, "forecast")
    actual = rate(target, target, "actual")
    joined = forecast.join(actual, ["PULocationID", "weekday", "hour"], "full")
    return joined.select(
        "PULocationID", "weekday", "hour",
        F.coalesce("forecast", F.lit(0.0)).alias("forecast"), F.coalesce("actual", F.lit(0.0)).alias("actual"),
    )


def zone_hour_demand_forecast_query(spark: SparkSession, folder: str) -> DataFrame:
    return zone_hour_demand_forecast(standard_trips(yellow_trips(spark, folder), YELLOW, ["pickup", "PULocationID"]))


# --------------------------------------------------------------------------- fare anomalies

# What a fare is judged by: the first of these of which the trip has all values.
FARE_FEATURES = (("trip_distance", "minutes", "route_fare"), ("trip_distance", "minutes"), ("route_fare",), ("trip_distance",), ("minutes",))
# Plausible trips that a pair of locations needs to have a typical fare; one odd trip does not move their median far.
ROUTE_TRIPS = 5


def fare_anomaly_detection(trips: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Trips whose metered fare is unusual for their distance, duration and locations, per fleet.

    Least-squares fare models (distance, minutes and the median fare between the two locations) are
    fit on plausible trips of each fleet. A trip that lacks some of these values is judged by the
    others. It is flagged when its residual exceeds ``threshold`` robust standard deviations (1.4826
    times the median absolute residual). Trips that cannot be judged are returned without a score;
    ``reason`` tells why a trip is in the result.
    """
    minutes = F.when(F.col("dropoff_ok"), seconds_between("pickup", "dropoff") / 60.0)
    plausible = F.col("trip_distance").between(0.01, 100) & F.col("minutes").between(1, 180) & (F.col("fare_amount") > 0)
    rows = trips.select(
        "fleet", "source_file", "pickup", "PULocationID", "DOLocationID", "trip_distance", "fare_amount",
        minutes.alias("minutes"),
    )
    route = ["fleet", "PULocationID", "DOLocationID"]
    typical = rows.where(plausible).groupBy(*route).agg(F.count("*").alias("_n"), F.percentile_approx("fare_amount", 0.5, 1000).alias("route_fare"))
    rows = rows.join(typical.where(F.col("_n") >= ROUTE_TRIPS).drop("_n"), route, "left")
    rows = materialize(rows, scratch_path(trips.sparkSession, "fares"))
    reason = F.when(F.col("fare_amount").isNull(), "no fare").when(F.col("score").isNull(), "nothing to judge the fare by").otherwise("unusual fare")
    number = F.lit(None).cast("double")
    judged = [rows.where(F.lit(False)).withColumns({"expected_fare": number, "score": number}).drop("route_fare")]
    for fleet in [r.fleet for r in rows.select("fleet").distinct().collect()]:
        part = rows.where(F.col("fleet") == fleet)
        expected = []
        for features in FARE_FEATURES:
            known = part.where(plausible).dropna(subset=list(features))
            if known.isEmpty():
                continue
            assembler = VectorAssembler(inputCols=list(features), outputCol="features")
            model = LinearRegression(featuresCol="features", labelCol="fare_amount").fit(assembler.transform(known))
            # Null if the trip lacks one of the values.
            expected.append(sum((F.col(f) * float(w) for f, w in zip(features, model.coefficients, strict=True)), F.lit(float(model.intercept))))
        residuals = [F.col("fare_amount") - fare for fare in expected]
        mads = part.where(plausible).agg(F.lit(0), *(F.percentile_approx(F.abs(x), 0.5, 10_000) for x in residuals)).first()[1:]
        none = F.lit(None).cast("double")
        scores = [x / max(1.4826 * (mad or 0.0), 0.01) for x, mad in zip(residuals, mads, strict=True)]
        judged.append(
            part.select(
                "fleet", "source_file", "pickup", "PULocationID", "DOLocationID", "trip_distance", "minutes",
                "fare_amount", F.coalesce(*expected, none).alias("expected_fare"), F.coalesce(*scores, none).alias("score"),
            )
        )
    out = judged[0].select("fleet", "source_file", "pickup", "PULocationID", "DOLocationID", "trip_distance", "minutes", "fare_amount", "expected_fare", "score")
    for j in judged[1:]:
        out = out.unionByName(j)
    return out.where(F.col("score").isNull() | (F.abs("score") > threshold)).withColumn("reason", reason)


def fare_anomaly_detection_query(spark: SparkSession, folder: str) -> DataFrame:
    trips = fleet_trips(spark, folder, ["source_file", "pickup", "dropoff", "PULocationID", "DOLocationID", "trip_distance", "fare_amount"])
    trips = trips.withColumn("dropoff_ok", F.col("dropoff").isNotNull() & (F.col("dropoff") > F.col("pickup")))
    return fare_anomaly_detection(trips)

