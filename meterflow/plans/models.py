"""Models over household load: profile clusters, a home-type classifier and a
short-term forecast of window averages.

Training runs on Spark: MLlib for k-means and the classifier, DataFrame window
functions for the forecast. Only model parameters (centroids, a choice among a few
forecast methods) reach the Spark driver, never rows.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.plans.exports import hourly_load_profile
from meterflow.plans.windows import window_average
from meterflow.sources.tables import read_household_info

HOURS = 24


def _hour_columns(profile: DataFrame) -> DataFrame:
    """One row per household with its 24 hourly mean powers as an array (nulls for
    hours without readings); a pivot on the fixed hour values."""
    wide = profile.groupBy("user_id").pivot("hour", list(range(HOURS))).agg(F.first("mean_power"))
    return wide.select("user_id", F.array(*[F.col(str(h)) for h in range(HOURS)]).alias("hours"))


def household_profiles(profile: DataFrame) -> DataFrame:
    """Normalised daily shapes: households with all 24 hours and a positive mean of
    their hourly means; each hour divided by that mean."""
    wide = _hour_columns(profile)
    complete = wide.where(F.forall("hours", lambda x: x.isNotNull()))
    mean = F.aggregate("hours", F.lit(0.0), lambda acc, x: acc + x) / HOURS
    shaped = complete.withColumn("_mean", mean).where(F.col("_mean") > 0)
    return shaped.select("user_id", F.transform("hours", lambda x: x / F.col("_mean")).alias("profile"))


def _squared_distance(a: F.Column, b: F.Column) -> F.Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, v: s + v)


def _assign(points: DataFrame, centers: list[list[float]]) -> DataFrame:
    """Nearest centre of each point (lowest index among equally near centres)."""
    dists = F.array(*[_squared_distance(F.col("profile"), F.array(*[F.lit(float(v)) for v in c]))
                      for c in centers])
    best = F.array_min(dists)
    return points.withColumns({"distance": best,
                                "cluster": (F.array_position(dists, best) - 1).cast("int")})


def kmeans_fixed_point(points: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """k-means under squared Euclidean distance, run to a fixed point: every centroid
    is the mean of its members and every point sits with a nearest centroid.

    MLlib's k-means (k-means|| start) gives the first centroids; Lloyd rounds then
    continue on the DataFrame until no point changes its cluster. A cluster that loses all
    points restarts at the point farthest from its centre. Each round gathers only the k
    centroids and that point.
    """
    vectors = points.select("user_id", "profile", array_to_vector("profile").alias("features"))
    model = KMeans(k=k, seed=seed, tol=0.0, maxIter=300).fit(vectors)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    assigned = _assign(points, centers)
    moved = True
    while moved:
        rows = (assigned.groupBy("cluster")
                .agg(F.array(*[F.avg(F.col("profile")[h]) for h in range(HOURS)]).alias("c"))
                .collect())
        new_centers = [list(c) for c in centers]
        for r in rows:
            new_centers[r["cluster"]] = [float(v) for v in r["c"]]
        empty = set(range(len(centers))) - {r["cluster"] for r in rows}
        if empty:
            far = assigned.where("distance > 0").orderBy(F.desc("distance"), "user_id").select("profile").first()
            if far:
                new_centers[min(empty)] = list(far["profile"])
        before = F.col("cluster").alias("before")
        assigned_now = _assign(assigned.select("user_id", "profile", before), new_centers)
        moved = not assigned_now.where(F.col("cluster") != F.col("before")).isEmpty()
        centers = new_centers
        assigned = _assign(points, centers)
    return assigned.select("user_id", "cluster", "distance")


def load_profile_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Households grouped into ``k`` clusters by the shape of their daily load."""
    points = household_profiles(hourly_load_profile(spark, tables_dir)).persist()
    return kmeans_fixed_point(points, k)


def _household_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per household with export readings: 24 hourly means (missing hours filled with
    the household's own mean), people and floor area when its dimension rows agree,
    and its home-type label when its rows give exactly one."""
    wide = _hour_columns(hourly_load_profile(spark, tables_dir))
    known = F.filter("hours", lambda x: x.isNotNull())
    own_mean = F.aggregate(known, F.lit(0.0), lambda a, x: a + x) / F.greatest(F.size(known), F.lit(1))
    filled = wide.withColumn("_m", own_mean).withColumn(
        "hours", F.transform("hours", lambda x: F.coalesce(x, F.col("_m"))))
    info = read_household_info(spark, tables_dir)
    labelled = info.withColumn("_t", F.lower(F.trim(F.col("home_type"))))
    attrs = labelled.groupBy("user_id").agg(
        F.collect_set("_t").alias("_types"),
        F.count_distinct("number_of_people").alias("_np"), F.first("number_of_people", True).alias("_p"),
        F.count_distinct(F.when(~F.isnan("square_meters"), F.col("square_meters"))).alias("_ns"),
        F.first(F.when(~F.isnan("square_meters"), F.col("square_meters")), True).alias("_s"))
    attrs = attrs.select(
        "user_id",
        F.when(F.size("_types") == 1, F.col("_types")[0]).alias("label"),
        F.when(F.col("_np") == 1, F.col("_p")).cast("double").alias("people"),
        F.when(F.col("_ns") == 1, F.col("_s")).alias("area"))
    joined = filled.join(attrs, "user_id", "left")
    held_out = F.col("label").isNotNull() & (F.col("user_id").endswith("0") | F.col("user_id").endswith("1"))
    return joined.select(
        "user_id", "label", held_out.alias("held_out"),
        F.concat("hours", F.array(F.coalesce("people", F.lit(-1.0)), F.coalesce("area", F.lit(-1.0)))).alias("x"))


def home_type_classifier(spark: SparkSession, tables_dir: str, folds: int = 3,
                         seed: int = 11) -> DataFrame:
    """Predicts each household's home type from its load profile and size.

    A random forest is trained on labelled households that are not held out (ids
    ending in 0 or 1 are held out). It replaces the most common training label only
    when it beats that baseline in cross-validation on the training households.
    """
    feats = _household_features(spark, tables_dir).persist()
    data = feats.select("user_id", "label", "held_out", array_to_vector("x").alias("features"))
    train = data.where(F.col("label").isNotNull() & ~F.col("held_out"))
    majority_row = train.groupBy("label").count().orderBy(F.col("count").desc(), "label").first()
    if majority_row is None:
        return data.select("user_id", F.lit(None).cast("string").alias("predicted_home_type"), "held_out")
    majority = majority_row["label"]
    indexer = StringIndexer(inputCol="label", outputCol="y", handleInvalid="keep").fit(train)
    indexed = indexer.transform(train).withColumn("_fold", F.abs(F.hash("user_id")) % folds)
    forest = RandomForestClassifier(labelCol="y", featuresCol="features", numTrees=50,
                                    maxDepth=5, seed=seed)
    model_hits, base_hits = 0, 0
    for fold in range(folds):
        fit_part = indexed.where(F.col("_fold") != fold)
        test_part = indexed.where(F.col("_fold") == fold)
        if fit_part.select("y").distinct().count() < 2:
            continue
        scored = forest.fit(fit_part).transform(test_part)
        fold_majority = fit_part.groupBy("label").count().orderBy(F.col("count").desc(), "label").first()["label"]
        hits = scored.agg(F.sum((F.col("prediction") == F.col("y")).cast("int")).alias("m"),
                          F.sum((F.col("label") == F.lit(fold_majority)).cast("int")).alias("b")).first()
        model_hits += hits["m"] or 0
        base_hits += hits["b"] or 0
    labels = indexer.labels
    if model_hits > base_hits:
        model = forest.fit(indexer.transform(train))
        to_label = F.element_at(F.array(*[F.lit(v) for v in labels]), F.col("prediction").cast("int") + 1)
        predicted = model.transform(data).withColumn("predicted_home_type", to_label)
    else:
        predicted = data.withColumn("predicted_home_type", F.lit(majority))
    return predicted.select("user_id", "predicted_home_type", "held_out")


# The forecast's cut-off and horizon end (2019-12-24 01:40 and 02:00 UTC, epoch ms).
FORECAST_CUTOFF_MS = 1577151600000
FORECAST_END_MS = 1577152800000


def _level_forecasts(history: DataFrame, origin: F.Column) -> DataFrame:
    """Per household, candidate level forecasts from windows starting before
    ``origin``: the last value, the mean of the last 3 and 6, and of all."""
    past = history.where(F.col("window_start_ms") < origin)
    recent = Window.partitionBy("household_key").orderBy(F.col("window_start_ms").desc())
    ranked = past.withColumn("_r", F.row_number().over(recent))
    return ranked.groupBy("household_key").agg(
        F.count(F.lit(1)).alias("_windows"),
        F.max(F.when(F.col("_r") == 1, F.col("avg_power"))).cast("double").alias("naive"),
        F.avg(F.when(F.col("_r") <= 3, F.col("avg_power"))).alias("mean3"),
        F.avg(F.when(F.col("_r") <= 6, F.col("avg_power"))).alias("mean6"),
        F.avg("avg_power").alias("mean_all"))


METHODS = ["naive", "mean3", "mean6", "mean_all"]


def window_average_forecast(spark: SparkSession, tables_dir: str,
                            cutoff_ms: int = FORECAST_CUTOFF_MS,
                            end_ms: int = FORECAST_END_MS, min_windows: int = 10) -> DataFrame:
    """Forecasts each household's window averages after ``cutoff_ms`` from earlier
    windows. The method (last value, or a mean of the last 3, 6 or all windows) is
    chosen by back-testing on the same horizon just before the cut-off."""
    avg = window_average(spark, tables_dir).select("household_key", "window_start_ms", "avg_power")
    horizon = end_ms - cutoff_ms
    before = avg.where(F.col("window_start_ms") < cutoff_ms)
    eligible = before.groupBy("household_key").agg(F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") >= min_windows).select("household_key")
    history = before.join(eligible, "household_key", "left_semi")
    # back-test: forecast the windows of the last horizon before the cut-off
    val_origin = cutoff_ms - horizon
    cand = _level_forecasts(history, F.lit(val_origin)).where(F.col("_windows") > 0)
    val = history.where(F.col("window_start_ms") >= val_origin).join(cand, "household_key")
    errors = val.agg(*[F.avg(F.abs(F.col(m) - F.col("avg_power"))).alias(m) for m in METHODS]).first()
    scored = [(errors[m], i, m) for i, m in enumerate(METHODS) if errors[m] is not None]
    method = min(scored)[2] if scored else "naive"
    final = _level_forecasts(history, F.lit(cutoff_ms))
    targets = avg.where((F.col("window_start_ms") >= cutoff_ms) & (F.col("window_start_ms") < end_ms))
    out = targets.join(final, "household_key")
    return out.select("household_key", "window_start_ms", F.col(method).alias("forecast"),
                      F.col("avg_power").alias("actual"))


