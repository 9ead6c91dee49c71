"""Mall shopper jobs: keyed extract, profile, preparation for modeling, tests, segments.

Input: a data folder holding the ``mall_shoppers`` Parquet table (customer_id key,
gender, age, annual_income, spending_score).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seglab.functions.columns import cut_right_closed
from seglab.operators import clean, cluster, profile, stats
from seglab.operators.features import features_and_target, fit_min_max
from seglab.operators.relational import transposed_head
from seglab.operators.split import exact_split
from seglab.plans.parcels import Report
from seglab.sources.files import cached_extract, keyed_scan, read_table

SHOPPERS = "mall_shoppers"
KEY = "customer_id"
DATA_COLUMNS = ["gender", "age", "annual_income", "spending_score"]
MEASURES = ["age", "annual_income", "spending_score"]
SEED = 123

# Age and income bands (right-closed edges), as used by the group tests.
AGE_EDGES = [0, 33, 40, 80]
INCOME_EDGES = [0, 40, 66, 140]


def shopper_extract(spark: SparkSession, data_dir: str, cache_root: str | None = None) -> DataFrame:
    """The whole shopper table keyed by customer_id, validated and saved for reuse.

    Fails when customer_id is null or repeated anywhere.
    """
    def build():
        return keyed_scan(read_table(spark, data_dir, SHOPPERS), [KEY])
    return cached_extract(spark, "shopper_extract", [data_dir, SHOPPERS, KEY], build, cache_root)


def gender_level() -> F.Column:
    """Gender trimmed and case-folded; only 'female' and 'male' are levels."""
    g = F.lower(F.trim(F.col("gender")))
    return F.when(g.isin("female", "male"), g)


def profile_report(spark: SparkSession, data_dir: str) -> Report:
    """Missing values per data column; side reports for an analyst."""
    df = shopper_extract(spark, data_dir)
    side = profile.profile_report(df, keys=[KEY])
    return Report(side.pop("column_nulls"), side)


def outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed Tukey distances of age, income and spending score for every shopper."""
    df = read_table(spark, data_dir, SHOPPERS)
    scored, names = clean.outlier_scores(df, MEASURES, 1.5, signed=True)
    return scored.select(KEY, *MEASURES, *names)


def binned_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.binned_counts(read_table(spark, data_dir, SHOPPERS), MEASURES)


def modeling_prep(spark: SparkSession, data_dir: str, seed: int = SEED) -> Report:
    """Profile, report outliers, prune sparse data, encode gender, split and scale on train.

    Returns customer_id, split, min-max scaled age, annual_income and Male (bounds from
    train rows only), and the unscaled spending_score target. Side reports: the profile,
    the signed outlier scores and ten-bin histograms.
    """
    df = shopper_extract(spark, data_dir)
    side = dict(profile_report(spark, data_dir).side)
    side["outliers"] = clean.outlier_scores(df, MEASURES, 1.5, signed=True)[0]
    side["histograms"] = profile.histogram(df, MEASURES)
    pruned = clean.prune_missing(df, 0.5, 0.75, keys=[KEY]).df
    male = F.coalesce(F.lower(F.trim(F.col("gender"))) == "male", F.lit(False))
    encoded = pruned.withColumn("Male", male.cast("double"))
    split = exact_split(encoded, [KEY], seed)
    features = [c for c in ["age", "annual_income", "Male"] if c in split.columns]
    scaler = fit_min_max(split.where(F.col("split") == "train"), features)
    out = split.select(KEY, "split", *[scaler.column(c).alias(c) for c in features], "spending_score")
    for part in ("train", "validate", "test"):
        features, target = features_and_target(out.where(F.col("split") == part), "spending_score", [KEY])
        side[f"{part}_features"], side[f"{part}_target"] = features, target
    return Report(out, side)


def _band(col: str, edges) -> F.Column:
    lo_idx = None
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = (F.col(col) > F.lit(lo)) & (F.col(col) <= F.lit(hi))
        lo_idx = F.when(cond, F.lit(float(lo))) if lo_idx is None else lo_idx.when(cond, F.lit(float(lo)))
    return F.struct(lo_idx.alias("sort"), cut_right_closed(F.col(col), edges).alias("label"))


def level_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tests of mean spending score between genders and between age and income bands."""
    df = read_table(spark, data_dir, SHOPPERS)
    g = gender_level()
    cats = {"gender": F.struct(g.alias("sort"), g.alias("label")),
            "age_bin": _band("age", AGE_EDGES), "income_bin": _band("annual_income", INCOME_EDGES)}
    long = stats.levels_long(df, cats, ["spending_score"])
    return stats.pairwise_group_tests(long).drop("measure")


def bin_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, SHOPPERS)
    keyed = df.select(gender_level().alias("gender"),
                      cut_right_closed(F.col("age"), AGE_EDGES).alias("age_bin"),
                      cut_right_closed(F.col("annual_income"), INCOME_EDGES).alias("income_bin"),
                      "spending_score")
    keys = ["gender", "age_bin", "income_bin"]
    return (keyed.dropna(subset=keys).groupBy(*keys)
            .agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.min("spending_score").alias("min_score"),
                 F.max("spending_score").alias("max_score"))
            .withColumn("score_range", F.col("max_score") - F.col("min_score")))


def rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, SHOPPERS)
    pairs = [("age", "annual_income"), ("age", "spending_score"), ("annual_income", "spending_score")]
    return stats.spearman_pairs(df, pairs)


def group_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, SHOPPERS).withColumn("__g", gender_level())
    return stats.kernel_densities(df, "__g", "spending_score").withColumnRenamed("grp", "gender")


def scaled_measures(df: DataFrame, columns=MEASURES) -> DataFrame:
    """Rows with every measure present, each min-max scaled over those rows."""
    used = df.dropna(subset=list(columns))
    model = fit_min_max(used, list(columns))
    return used.select(KEY, *[model.column(c).alias(c) for c in columns])


def segments(spark: SparkSession, data_dir: str, k: int = 5, seed: int = SEED) -> cluster.KMeansResult:
    """Five k-means clusters on age, income and spending score over their ranges, fitted once and saved."""
    return cluster.saved_clusters(read_table(spark, data_dir, SHOPPERS), "shoppers", KEY, MEASURES, k, seed, scaling="range")


def centroids(spark: SparkSession, data_dir: str, k: int = 5, seed: int = SEED) -> DataFrame:
    return segments(spark, data_dir, k, seed).centre_table(spark)


def elbow(spark: SparkSession, data_dir: str, ks=range(2, 12), seed: int = SEED) -> DataFrame:
    feats = scaled_measures(read_table(spark, data_dir, SHOPPERS))
    return cluster.elbow(feats, [KEY], MEASURES, list(ks), seed)


def scaling_comparison(spark: SparkSession, data_dir: str, k: int = 5, seed: int = SEED) -> Report:
    """Cluster raw and scaled measures of the same shoppers; side report: cross-tabulation."""
    df = read_table(spark, data_dir, SHOPPERS)
    raw_rows = df.dropna(subset=MEASURES).select(KEY, *[F.col(c).cast("double").alias(c) for c in MEASURES])
    raw = cluster.kmeans(raw_rows, [KEY], MEASURES, k, seed, cluster_col="raw_cluster")
    scaled = cluster.kmeans(scaled_measures(df), [KEY], MEASURES, k, seed, cluster_col="scaled_cluster")
    joined = raw.assignments.select(KEY, "raw_cluster").join(
        scaled.assignments.select(KEY, "scaled_cluster"), KEY)
    crosstab = joined.groupBy("raw_cluster", "scaled_cluster").count()
    return Report(joined, {"crosstab": crosstab})


def cluster_scoring(spark: SparkSession, data_dir: str, k: int = 5, seed: int = SEED) -> Report:
    """Fit clusters on the training split of the prepared shoppers and score every split.

    Side report: the saved centres, with which ``assign_to_centres`` scores later rows.
    """
    prep = modeling_prep(spark, data_dir, seed).result
    feats = ["age", "annual_income", "Male"]
    rows = prep.dropna(subset=feats)
    fit = cluster.saved_clusters(rows.where(F.col("split") == "train"), "shoppers-train", KEY, feats, k, seed, scaling="none")
    scored = cluster.assign_to_centres(rows, feats, fit.centres)
    return Report(scored.select(KEY, "split", "cluster"), {"centres": fit.centre_table(spark)})


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return transposed_head(shopper_extract(spark, data_dir), [KEY], 5)


# ---------------------------------------------------------------- returned tables of report jobs

def profile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_report(spark, data_dir).result


def modeling_prep_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling_prep(spark, data_dir).result


def segment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments(spark, data_dir).assignments


def scaling_comparison_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return scaling_comparison(spark, data_dir).result


def cluster_scoring_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cluster_scoring(spark, data_dir).result


def histograms(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Ten-bin, left-closed histograms of age, income and spending score."""
    return profile.histogram(shopper_extract(spark, data_dir), MEASURES, bins)


def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, exact quartiles and max of the shopper measures."""
    return profile.describe(shopper_extract(spark, data_dir), MEASURES)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every value of every shopper data column, as text."""
    return profile.value_counts_many(shopper_extract(spark, data_dir), DATA_COLUMNS)
