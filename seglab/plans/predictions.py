"""Predictions of the log error: linear models with and without clusters, and near sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seglab.operators.neighbours import nearest_neighbours
from seglab.operators.regression import fit_lines, fit_quality
from seglab.plans import parcels as P
from seglab.plans import segments

GROUPS = ["locale_cluster", "tax_cluster", "details_cluster", "sizing_cluster"]


def cluster_regression(spark: SparkSession, data_dir: str, k: int = 5) -> P.Report:
    """Log error of every cleaned sale by linear regression, without and with its clusters.

    Both models are fitted on the training rows, beside their mean as ``baseline``. Side reports:
    ``weights`` per model and feature, and ``quality`` (root mean squared error and R squared)
    per model and split.
    """
    matrix, clusters = P.model_matrix(spark, data_dir), segments.parcel_group_clusters(spark, data_dir, k)
    members = [(F.col(g) == c).cast("double") for g in GROUPS for c in range(1, k)]
    rows = matrix.join(clusters, "id").select("id", "split", "logerror", F.concat("features", F.array(*members)).alias("features")).persist()
    names = [r[0] for r in P.model_features(spark, data_dir).orderBy("position").select("feature").collect()]
    every = names + [f"{g}_{c}" for g in GROUPS for c in range(1, k)]
    train = rows.where("split = 'train'")
    plain, clustered = fit_lines(train, "features", "logerror", [range(len(names)), range(len(every))])
    baseline = train.agg(F.avg("logerror")).first()[0]
    out = rows.select("id", "split", "logerror", F.lit(baseline).cast("double").alias("baseline"),
                      plain.predict(F.slice("features", 1, len(names))).alias("plain_prediction"),
                      clustered.predict(F.col("features")).alias("cluster_prediction"))
    weights = spark.createDataFrame(
        [(model, name, float(w)) for model, line, used in (("plain_prediction", plain, names), ("cluster_prediction", clustered, every))
         for name, w in zip(["intercept", *used], [line.intercept, *line.weights], strict=True)], "model string, feature string, weight double")
    return P.Report(out, {"weights": weights, "quality": fit_quality(out, "split", "logerror", out.columns[3:])})


def cluster_regression_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cluster_regression(spark, data_dir).result


def nearest_sales_regression(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Log error of every sold parcel as the mean of its five nearest sold parcels'.

    Of records of one parcel, the one with the lowest id counts. A parcel's own error is never
    part of its prediction.
    """
    clean = P.clean_features(spark, data_dir)
    sold = clean.groupBy("parcelid").agg(F.min(F.struct("id", "latitude", "longitude", "logerror")).alias("x")).select("x.*")
    near = nearest_neighbours(sold, "id", "latitude", "longitude", k)
    errors = clean.select(F.col("id").alias("other"), F.col("logerror").alias("error"))
    mean = (near.select("id", F.explode("neighbours.id").alias("other")).join(errors, "other")
            .groupBy("id").agg(F.avg("error").alias("prediction")))
    return sold.join(near, "id").join(mean, "id", "left").select(
        "id", F.col("neighbours.id").alias("neighbour_ids"), F.try_element_at("neighbours", F.lit(-1))["distance"].alias("radius"),
        "logerror", "prediction")
