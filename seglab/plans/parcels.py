"""Property and sales jobs: extracts, cleaning, profiling, outliers, tests and segments.

Inputs are read from a data folder holding ``parcels``, ``parcel_sales`` and the seven
code lookups as Parquet tables. The two wide extracts and the cleaned feature table
are saved once in the shared folder (``spark.checkpoint.dir``) and read back by every
later job, which both cuts their lineage and spares the joins on reruns.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seglab.functions.columns import (cut_right_closed, fixed_width_parts, interval_label,
                                      inverse_log, nan_to_null, recode)
from seglab.operators import clean, cluster, profile, stats
from seglab.operators.quantiles import approx_quantiles, unpivot_numeric
from seglab.operators.encoding import encode, feature_array, fit_features
from seglab.operators.features import fit_standard, sigma_bands
from seglab.operators.relational import (changed_dates, in_day_range, latest_per_key, likely_matches, lookup_star_join,
                                         transposed_head)
from seglab.operators.split import exact_split, sample_exact
from seglab.sources.files import cached_extract, read_table, saved_in

PARCELS = "parcels"
SALES = "parcel_sales"
SEED = 123
YEAR_LO, YEAR_HI = "2017-01-01", "2017-12-31"
SINGLE_FAMILY = 261
SINGLE_FAMILY_DESC, CONDO_DESC = "Single Family Home", "Condo Unit"

# The seven code lookups: (table, code column, description column).
LOOKUPS = [
    ("aircon_types", "airconditioningtypeid", "airconditioningdesc"),
    ("arch_style_types", "architecturalstyletypeid", "architecturalstyledesc"),
    ("building_class_types", "buildingclasstypeid", "buildingclassdesc"),
    ("heating_types", "heatingorsystemtypeid", "heatingorsystemdesc"),
    ("land_use_types", "propertylandusetypeid", "propertylandusedesc"),
    ("story_types", "storytypeid", "storydesc"),
    ("construction_types", "typeconstructiontypeid", "typeconstructiondesc"),
]

# The eight attributes of the narrow single-family extract.
NARROW_COLUMNS = ["bedroomcnt", "bathroomcnt", "calculatedfinishedsquarefeet", "taxvaluedollarcnt",
                  "yearbuilt", "fips", "lotsizesquarefeet", "regionidzip"]

# Size and value columns screened for outliers.
OUTLIER_COLUMNS = ["bathroomcnt", "bedroomcnt", "calculatedbathnbr", "calculatedfinishedsquarefeet",
                   "finishedsquarefeet12", "lotsizesquarefeet", "unitcnt", "structuretaxvaluedollarcnt",
                   "taxvaluedollarcnt", "landtaxvaluedollarcnt", "taxamount"]

# Columns the cleaning job drops before deriving features.
CLEAN_DROP = ["roomcnt", "heatingorsystemtypeid", "unitcnt", "airconditioningtypeid", "regionidcity",
              "finishedsquarefeet12", "fullbathcnt", "regionidneighborhood", "regionidcounty",
              "propertylandusetypeid", "propertycountylandusecode", "propertyzoningdesc",
              "assessmentyear", "buildingqualitytypeid", "calculatedbathnbr", "transactiondate"]

# Columns the outlier screen drops before pruning.
SCREEN_DROP = ["roomcnt", "heatingorsystemtypeid", "airconditioningtypeid", "architecturalstyletypeid",
               "buildingclasstypeid", "typeconstructiontypeid", "storytypeid", "propertylandusetypeid"]

# County labels by fips code; any other code, or none, is Los Angeles.
COUNTY_LABELS = {6059: "Orange Cnty", 6111: "Ventura Cnty"}
DEFAULT_COUNTY = "Los Angeles Cnty"

# Census code parts: state, county, tract, block digit widths.
CENSUS_WIDTHS = [1, 3, 6, 4]

# Continuous cleaned features, in report order.
CONTINUOUS = ["basementsqft", "calculatedfinishedsquarefeet", "garagetotalsqft", "lotsizesquarefeet",
              "structuretaxvaluedollarcnt", "taxvaluedollarcnt", "landtaxvaluedollarcnt", "taxamount"]

# Cleaned columns that stand for categories, number codes among them.
CATEGORIES = ["fips", "airconditioningdesc", "heatingorsystemdesc", "propertylandusedesc",
              "garagecarcnt", "bathroomcnt", "bedroomcnt"]

ERROR_BANDS = ["<-1sig", "-1sig~1sig", ">1sig"]
DECADE_EDGES = [0] + list(range(1920, 2021, 10))
GARAGE_EDGES = [0, 136, 428, 567, 5000]
SEGMENT_FEATURES = ["lot_by_sqft", "basement_plus_garage", "logerror", "taxamount"]


def parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PARCELS)



def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SALES)


def lookups(spark: SparkSession, data_dir: str):
    return [(read_table(spark, data_dir, t), code, desc) for t, code, desc in LOOKUPS]


# ---------------------------------------------------------------- relational extracts

def sales_in_year(spark: SparkSession, data_dir: str, lo: str = YEAR_LO, hi: str = YEAR_HI) -> DataFrame:
    """Sales rows dated lo..hi (calendar days, both included); repeats stay repeated."""
    return sales(spark, data_dir).where(in_day_range("transactiondate", lo, hi))


def latest_sale_per_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest transaction date per (parcelid, logerror) over all sales."""
    return latest_per_key(sales(spark, data_dir), ["parcelid", "logerror"], "transactiondate")


def parcel_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parcel record with its seven code descriptions (left joins, broadcast lookups)."""
    return lookup_star_join(parcels(spark, data_dir), lookups(spark, data_dir))


def single_family_sales_2017(spark: SparkSession, data_dir: str, cache_root: str | None = None) -> DataFrame:
    """Eight attributes of single-family parcels per matching 2017 sale row, saved for reuse.

    The left join to sales is made inner by the date filter; a parcel sold twice gives two
    rows. The land-use filter is pushed into the parcel scan.
    """
    def build():
        p = parcels(spark, data_dir).where(F.col("propertylandusetypeid") == SINGLE_FAMILY)
        s = sales_in_year(spark, data_dir).select("parcelid")
        return p.join(s, "parcelid", "inner").select(*NARROW_COLUMNS)
    return cached_extract(spark, "single_family_sales_2017", [data_dir, YEAR_LO, YEAR_HI], build, cache_root)


def _enriched(spark: SparkSession, data_dir: str, keep) -> DataFrame:
    latest = latest_sale_per_error(spark, data_dir)
    p = likely_matches(parcels(spark, data_dir).where(keep), sales_in_year(spark, data_dir), ["parcelid"])
    joined = p.join(latest, "parcelid", "inner").where(in_day_range("transactiondate", YEAR_LO, YEAR_HI))
    joined = joined.select(*p.columns, "logerror", "transactiondate")
    return lookup_star_join(joined, lookups(spark, data_dir))


def enriched_schema(spark: SparkSession, data_dir: str) -> T.StructType:
    """Schema of the wide extracts, from the input schemas alone (nothing is run)."""
    sales_schema = sales(spark, data_dir).schema
    return T.StructType(list(parcels(spark, data_dir).schema.fields)
                        + [sales_schema["logerror"], sales_schema["transactiondate"]]
                        + [T.StructField(desc, T.StringType(), True) for _, _, desc in LOOKUPS])


def enriched_single_family_sales(spark: SparkSession, data_dir: str, cache_root: str | None = None,
                                 refresh: bool = False) -> DataFrame:
    """Single-family parcels with their latest 2017 sale per error value and descriptions.

    The date filter applies after the latest date is taken, so an error value whose latest
    sale falls in 2018 is dropped. Saved for reuse under its own cache identity.
    """
    return cached_extract(
        spark, "enriched_single_family_sales", [data_dir, "land use 261", YEAR_LO, YEAR_HI],
        lambda: _enriched(spark, data_dir, F.col("propertylandusetypeid") == SINGLE_FAMILY), cache_root, refresh)


def refresh_single_family(spark: SparkSession, data_dir: str, cache_root: str | None = None) -> DataFrame:
    """Replace the saved single-family extract by one of the present input; report what changed.

    One row per (id, logerror) that was added, removed or redated, with both dates. If the
    rebuild fails, the old copy stays in use.
    """
    old = enriched_single_family_sales(spark, data_dir, cache_root)
    new = enriched_single_family_sales(spark, data_dir, cache_root, refresh=True)
    return changed_dates(old, new, ["id", "logerror"], "transactiondate")


def enriched_located_sales(spark: SparkSession, data_dir: str, cache_root: str | None = None,
                           refresh: bool = False) -> DataFrame:
    """Parcels with both coordinates, with their latest 2017 sale per error value and descriptions."""
    return cached_extract(
        spark, "enriched_located_sales", [data_dir, "coordinates present", YEAR_LO, YEAR_HI],
        lambda: _enriched(spark, data_dir, F.col("latitude").isNotNull() & F.col("longitude").isNotNull()),
        cache_root, refresh)


def located_sales_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each recorded (parcelid, logerror) reaches the located extract, or does not.

    ``outcome`` is the first that applies: 'no parcel', 'other year' (by the latest date),
    'no coordinates', else 'extracted'. ``source_rows`` counts the sale rows behind the key and
    ``extract_rows`` the extract's rows for it: one per record of the parcel with coordinates.
    Sales and parcels are each reduced to their keys before they meet.
    """
    keyed = sales(spark, data_dir).groupBy("parcelid", "logerror").agg(
        F.max("transactiondate").alias("latest_date"), F.count("*").alias("source_rows"))
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    records = parcels(spark, data_dir).groupBy("parcelid").agg(F.count_if(located).alias("located"))
    in_year = F.coalesce(in_day_range("latest_date", YEAR_LO, YEAR_HI), F.lit(False))
    outcome = (F.when(F.col("located").isNull(), "no parcel").when(~in_year, "other year")
               .when(F.col("located") == 0, "no coordinates").otherwise("extracted"))
    extracted = F.when(outcome == "extracted", F.col("located")).otherwise(0)
    return keyed.join(records, "parcelid", "left").select(
        "parcelid", "logerror", "latest_date", "source_rows", extracted.cast("long").alias("extract_rows"), outcome.alias("outcome"))


# ---------------------------------------------------------------- cleaning and features

def _clean(ext: DataFrame, seed: int) -> DataFrame:
    d = clean.dedupe_keep_first(ext, ["id"], [("transactiondate", False), ("logerror", True)])
    d = clean.drop_columns(d, CLEAN_DROP)
    d = d.withColumn("fips", recode(F.col("fips"), COUNTY_LABELS, DEFAULT_COUNTY))
    d = d.fillna({"heatingorsystemdesc": "None", "airconditioningdesc": "None"})
    d = d.fillna({"basementsqft": 0.0, "garagecarcnt": 0.0, "garagetotalsqft": 0.0})
    state, county, tract, block = fixed_width_parts(F.col("censustractandblock"), CENSUS_WIDTHS)
    d = d.withColumns({"state": state, "county": county, "tract": tract, "block": block})
    d = d.persist()
    d = sigma_bands(d, "logerror", -6.0, 10.0, ERROR_BANDS, "logerror_bin")
    d = clean.drop_by_missing_pct(d, 75.0)
    d = clean.drop_incomplete_rows(d)
    d = d.withColumn("error", inverse_log(F.col("logerror")))
    return exact_split(d, ["id"], seed)


def clean_features(spark: SparkSession, data_dir: str, seed: int = SEED,
                   cache_root: str | None = None) -> DataFrame:
    """Cleaned located sales with place codes, error bands, the error ratio and a split.

    Steps: one row per id (latest sale, then smallest error); drop unused columns; county
    labels; fill descriptions with 'None' and sizes with 0; census state, county, tract and
    block; error band by mean +/- one sample deviation; drop columns over 75% missing and
    rows with any missing cell; error = 10^logerror; exact-size seeded 60/20/20 split.
    Saved for reuse, as every analysis job starts from it.
    """
    located = enriched_located_sales(spark, data_dir, cache_root)
    return cached_extract(spark, "clean_features", [saved_in(located), seed], lambda: _clean(located, seed), cache_root)


def scatter_sample(spark: SparkSession, data_dir: str, n: int = 10000, seed: int = SEED) -> DataFrame:
    """Exactly min(n, train rows) seeded training rows, the data behind scatter plots."""
    train = clean_features(spark, data_dir).where(F.col("split") == "train")
    return sample_exact(train, n, seed, ["id"])


# ---------------------------------------------------------------- profiling

def extract_column_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.nulls_by_column(enriched_located_sales(spark, data_dir))


def extract_row_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.nulls_by_row(enriched_located_sales(spark, data_dir))


@dataclass
class Report:
    """A job's returned table plus its side reports (computed on request)."""

    result: DataFrame
    side: dict[str, DataFrame] = field(default_factory=dict)


def sparse_column_report(spark: SparkSession, data_dir: str, col_pct: float = 75.0,
                         row_pct: float = 50.0) -> Report:
    """Columns more than 75% missing; side report: row groups more than 50% missing."""
    cols = extract_column_nulls(spark, data_dir).where(F.col("percent_rows_missing") > col_pct)
    rows = extract_row_nulls(spark, data_dir).where(F.col("percent_cols_missing") > row_pct)
    return Report(cols, {"sparse_row_groups": rows})


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_info(parcels(spark, data_dir))


def numeric_parcel_columns(df: DataFrame) -> list[str]:
    return profile.numeric_columns(df, exclude=["id", "parcelid"])


def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, exact quartiles and max of every numeric parcel column."""
    p = parcels(spark, data_dir)
    return profile.describe(p, numeric_parcel_columns(p))


def quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated q1 and q3 of the outlier columns, with the spread between them."""
    p = parcels(spark, data_dir)
    fences = clean.tukey_fences(p, OUTLIER_COLUMNS)
    rows = [(c, *fences.values.get(c, (0, None, None))[:3]) for c in OUTLIER_COLUMNS]
    df = spark.createDataFrame(rows, "column_name string, n bigint, q1 double, q3 double")
    return df.withColumn("iqr", F.col("q3") - F.col("q1"))


def null_cell_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_cell_rate(parcels(spark, data_dir))


def landuse_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.value_counts(enriched_located_sales(spark, data_dir), "propertylandusedesc")


def landuse_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.distinct_values(enriched_located_sales(spark, data_dir), "propertylandusedesc")


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out = profile.distinct_counts(parcels(spark, data_dir))
    return out.select("column_name", F.col("d").cast("bigint").alias("distinct_count"))


def approx_distinct_counts(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts of every parcel column (within about 3 rsd)."""
    out = profile.distinct_counts(parcels(spark, data_dir), approx_rsd=rsd)
    return out.select("column_name", F.col("d").cast("double").alias("approx_distinct"))


def histograms(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    p = parcels(spark, data_dir)
    return profile.histogram(p, numeric_parcel_columns(p), bins)


# ---------------------------------------------------------------- pruning and outliers

def prune_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole parcel table without sparse columns, then without sparse rows."""
    return clean.prune_missing(parcels(spark, data_dir), 0.5, 0.75).df


def parcel_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tukey distances (positive on both sides) of the eleven columns for every parcel."""
    p = parcels(spark, data_dir)
    scored, names = clean.outlier_scores(p, OUTLIER_COLUMNS, 1.5, signed=False)
    return scored.select("id", *names)


def _screened(spark: SparkSession, data_dir: str):
    ext = enriched_located_sales(spark, data_dir)
    reports = {"column_nulls": profile.nulls_by_column(ext), "row_nulls": profile.nulls_by_row(ext)}
    pruned = clean.prune_missing(ext, 0.5, 0.75, drop=SCREEN_DROP).df
    homes = pruned.where(F.col("propertylandusedesc").isin(SINGLE_FAMILY_DESC, CONDO_DESC)
                         & (F.col("unitcnt") < 2))
    scored, names = clean.outlier_scores(homes, OUTLIER_COLUMNS, 1.5, signed=False)
    return scored, names, reports


def outlier_screen(spark: SparkSession, data_dir: str) -> Report:
    """Single-unit homes and condos of the pruned located extract beyond the Tukey fences.

    Side reports: the missing-value reports of the extract before pruning.
    """
    scored, names, reports = _screened(spark, data_dir)
    rows = clean.outlier_rows(scored, names).select("id", "logerror", *OUTLIER_COLUMNS, *names)
    return Report(rows, reports)


def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the positive outlier distances per column among screened homes and condos."""
    scored, names, _ = _screened(spark, data_dir)
    return clean.outlier_summary(scored, names)


def with_every_column(quantiles: DataFrame) -> DataFrame:
    """A row for every outlier column, with n = 0 and no quantiles where it has no values."""
    columns = quantiles.sparkSession.createDataFrame([(c,) for c in OUTLIER_COLUMNS], "column_name string")
    return columns.join(quantiles, "column_name", "left").fillna(0, "n")


def approx_outlier_screen(spark: SparkSession, data_dir: str, k: float = 1.5,
                          accuracy: int = 10000) -> DataFrame:
    """Fences from one-pass approximate quartiles, with exact counts beyond them."""
    p = parcels(spark, data_dir)
    long = unpivot_numeric(p, OUTLIER_COLUMNS)
    q = with_every_column(approx_quantiles(long, ["column_name"], "value", [0.25, 0.75], accuracy))
    q = q.select("column_name", "n", F.col("q0").alias("q1"), F.col("q1").alias("q3"))
    q = q.withColumns({"lower": F.col("q1") - k * (F.col("q3") - F.col("q1")),
                       "upper": F.col("q3") + k * (F.col("q3") - F.col("q1"))})
    clean_long = long.where(F.col("value").isNotNull() & ~F.isnan("value"))
    counts = clean_long.join(F.broadcast(q.select("column_name", "lower", "upper")), "column_name") \
        .groupBy("column_name").agg(F.count_if(F.col("value") < F.col("lower")).alias("n_low"),
                                    F.count_if(F.col("value") > F.col("upper")).alias("n_high"))
    return q.join(counts, "column_name", "left").select(
        "column_name", F.col("n").cast("bigint"), "q1", "q3", "lower", "upper",
        F.coalesce("n_low", F.lit(0)).cast("bigint").alias("n_low"),
        F.coalesce("n_high", F.lit(0)).cast("bigint").alias("n_high"))


def approx_parcel_quartiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    long = unpivot_numeric(parcels(spark, data_dir), OUTLIER_COLUMNS)
    q = with_every_column(approx_quantiles(long, ["column_name"], "value", [0.25, 0.5, 0.75], accuracy))
    return q.select("column_name", F.col("n").cast("bigint"), F.col("q0").alias("q1"),
                    F.col("q1").alias("q2"), F.col("q2").alias("q3"))


def zip_outlier_rates(spark: SparkSession, data_dir: str, column: str = "taxvaluedollarcnt",
                      k: float = 1.5) -> DataFrame:
    """Share of each zip code's valued parcels above the table-wide upper fence."""
    p = parcels(spark, data_dir)
    fences = clean.tukey_fences(p, [column], k)
    upper = fences.values[column][4] if column in fences.values else None
    v = nan_to_null(column)
    high = (v > F.lit(upper)) if upper is not None else F.lit(False)
    agg = p.groupBy("regionidzip").agg(F.count(F.lit(1)).alias("parcels"), F.count(v).alias("valued"),
                                       F.count_if(high).alias("high"))
    return agg.select("regionidzip", F.col("parcels").cast("bigint"), F.col("valued").cast("bigint"),
                      F.col("high").cast("bigint"),
                      F.when(F.col("valued") > 0, F.col("high") / F.col("valued")).alias("high_share"))


# ---------------------------------------------------------------- groups and tests

def _bins(col: str, edges) -> F.Column:
    labels = [interval_label(lo, hi) for lo, hi in zip(edges[:-1], edges[1:])]
    idx = None
    for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:])):
        cond = (F.col(col) > F.lit(lo)) & (F.col(col) <= F.lit(hi))
        idx = F.when(cond, F.lit(float(lo))) if idx is None else idx.when(cond, F.lit(float(lo)))
    return F.struct(idx.alias("sort"), cut_right_closed(F.col(col), edges, labels).alias("label"))


def _band_level() -> F.Column:
    idx = None
    for i, band in enumerate(ERROR_BANDS):
        cond = F.col("logerror_bin") == F.lit(band)
        idx = F.when(cond, F.lit(float(i))) if idx is None else idx.when(cond, F.lit(float(i)))
    return F.struct(idx.alias("sort"), F.col("logerror_bin").alias("label"))


def _num_level(col: str) -> F.Column:
    v = F.col(col).cast("double")
    return F.struct(v.alias("sort"), v.cast("string").alias("label"))


def _text_level(col: str) -> F.Column:
    return F.struct(F.col(col).alias("sort"), F.col(col).alias("label"))


def error_band_feature_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levene then pooled or Welch t-tests of each feature between every pair of error bands."""
    cf = clean_features(spark, data_dir)
    long = stats.levels_long(cf, {"logerror_bin": _band_level()}, CONTINUOUS + ["logerror"])
    return stats.pairwise_group_tests(long)


def level_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tests of mean log error between every pair of levels of seven categories."""
    cf = clean_features(spark, data_dir)
    cats = {"bathroomcnt": _num_level("bathroomcnt"), "airconditioningdesc": _text_level("airconditioningdesc"),
            "heatingorsystemdesc": _text_level("heatingorsystemdesc"), "bedroomcnt": _num_level("bedroomcnt"),
            "county": _text_level("county"), "decade": _bins("yearbuilt", DECADE_EDGES),
            "propertylandusedesc": _text_level("propertylandusedesc")}
    long = stats.levels_long(cf, cats, ["logerror"])
    return stats.pairwise_group_tests(long).drop("measure")


def county_vs_all_ttest(spark: SparkSession, data_dir: str, county: str = "059") -> DataFrame:
    cf = clean_features(spark, data_dir)
    return stats.one_sample_ttest(cf, "logerror", F.col("county") == F.lit(county))


def condo_vs_all_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    cf = clean_features(spark, data_dir)
    return stats.one_sample_ttest(cf, "logerror", F.col("propertylandusedesc") == F.lit(CONDO_DESC))


def _with_all(df: DataFrame, group: F.Column) -> DataFrame:
    """Each row once under its own group and once under 'all' (one scan, no union)."""
    return df.withColumn("__grp", F.explode(F.array_compact(F.array(F.lit("all"), group))))


def condo_vs_all_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    cf = clean_features(spark, data_dir)
    g = F.when(F.col("propertylandusedesc") == F.lit(CONDO_DESC), F.lit(CONDO_DESC))
    return stats.kernel_densities(_with_all(cf, g), "__grp", "logerror")


def group_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    cf = clean_features(spark, data_dir)
    return stats.kernel_densities(_with_all(cf, F.col("fips")), "__grp", "logerror")


def error_moments_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.group_moments(clean_features(spark, data_dir), "fips", "logerror")


def zip_error_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.group_moments(enriched_located_sales(spark, data_dir), "regionidzip", "logerror")


def approx_zip_error_medians(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """One-pass approximate median log error per zip code; the sketch combines map-side."""
    ext = enriched_located_sales(spark, data_dir)
    q = approx_quantiles(ext, ["regionidzip"], "logerror", [0.5], accuracy)
    return q.select("regionidzip", F.col("n").cast("bigint"), F.col("q0").alias("median_logerror"))


def error_ranges_by_seven_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    cf = clean_features(spark, data_dir)
    keyed = cf.select(
        "logerror_bin", "regionidzip",
        cut_right_closed(F.col("yearbuilt"), DECADE_EDGES).alias("decade"),
        cut_right_closed(F.col("garagetotalsqft"), GARAGE_EDGES).alias("garage_bin"),
        "heatingorsystemdesc", "bathroomcnt", "bedroomcnt", "logerror")
    keys = ["logerror_bin", "regionidzip", "decade", "garage_bin", "heatingorsystemdesc",
            "bathroomcnt", "bedroomcnt"]
    return (keyed.dropna(subset=keys).groupBy(*keys)
            .agg(F.min("logerror").alias("min_logerror"), F.max("logerror").alias("max_logerror")))


def correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every pair of continuous features (and log error), lower triangle."""
    return stats.pearson_pairs(clean_features(spark, data_dir), CONTINUOUS + ["logerror"])


def trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.linear_trends(clean_features(spark, data_dir), CONTINUOUS, "logerror")


def trend_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log error of every cleaned sale beside its value on each feature's trend line."""
    rows = clean_features(spark, data_dir)
    lines = {r["feature"]: r for r in trend_lines(spark, data_dir).collect()}
    points = [F.struct(F.lit(c).alias("feature"), F.col(c).alias("x"),
                       (F.lit(lines[c]["slope"]).cast("double") * F.col(c) + F.lit(lines[c]["intercept"]).cast("double")).alias("fitted"))
              for c in CONTINUOUS]
    return rows.select("id", "logerror", F.inline(F.array(*points))).select("id", "feature", "x", "logerror", "fitted")


# ---------------------------------------------------------------- features for models

def model_features(spark: SparkSession, data_dir: str, cache_root: str | None = None) -> DataFrame:
    """Saved table of the model's features: name, level and training bounds, by position.

    ``encoding.encode`` turns later rows into the same features.
    """
    rows = clean_features(spark, data_dir, cache_root=cache_root)
    return cached_extract(spark, "model_features", [saved_in(rows)], lambda: fit_features(
        rows, CONTINUOUS, CATEGORIES, F.col("split") == "train"), cache_root)


def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned sales as ``id, split, features, logerror``: numbers and indicators, scaled on train."""
    rows, columns = encode(clean_features(spark, data_dir), model_features(spark, data_dir))
    return rows.select("id", "split", feature_array(columns, rows).alias("features"), "logerror")


# ---------------------------------------------------------------- segments

def segment_rows_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four engineered features of every cleaned sale that has them all."""
    cf = clean_features(spark, data_dir)
    return cf.select(
        "id",
        F.try_divide(F.col("lotsizesquarefeet"), F.col("calculatedfinishedsquarefeet")).alias("lot_by_sqft"),
        (F.col("basementsqft") + F.col("garagetotalsqft")).alias("basement_plus_garage"),
        "logerror", "taxamount").dropna()


def segment_input(spark: SparkSession, data_dir: str) -> DataFrame:
    derived = segment_rows_raw(spark, data_dir)
    return fit_standard(derived, SEGMENT_FEATURES).transform(derived)


def segments(spark: SparkSession, data_dir: str, k: int = 5, seed: int = SEED) -> cluster.KMeansResult:
    """Five k-means clusters on four standardized engineered features, fitted once and saved."""
    return cluster.saved_clusters(segment_rows_raw(spark, data_dir), "parcels", "id", SEGMENT_FEATURES, k, seed)


def cluster_ranges(spark: SparkSession, data_dir: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """Raw log error range per parcel cluster, joined back to the cleaned rows by id."""
    res = segments(spark, data_dir, k, seed)
    cf = clean_features(spark, data_dir).select("id", F.col("logerror").alias("raw_logerror"))
    joined = res.assignments.select("id", "cluster").join(cf, "id")
    return joined.groupBy("cluster").agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                                         F.min("raw_logerror").alias("min_logerror"),
                                         F.max("raw_logerror").alias("max_logerror"))


def elbow(spark: SparkSession, data_dir: str, ks=range(2, 15), seed: int = SEED) -> DataFrame:
    feats = segment_input(spark, data_dir)
    return cluster.elbow(feats, ["id"], SEGMENT_FEATURES, list(ks), seed)


# ---------------------------------------------------------------- previews and folders

def extract_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return transposed_head(enriched_single_family_sales(spark, data_dir), ["id", "logerror"], n)


# ---------------------------------------------------------------- returned tables of report jobs

def outlier_screen_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return outlier_screen(spark, data_dir).result


def sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return sparse_column_report(spark, data_dir).result


def segment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments(spark, data_dir).assignments


def segment_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre table of the parcel segments, one column per standardized feature."""
    return segments(spark, data_dir).centre_table(spark)


def code_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every value of the parcel code and text columns, as text."""
    p = parcels(spark, data_dir)
    cols = [t[1] for t in LOOKUPS] + ["fips", "propertycountylandusecode", "hashottuborspa",
                                      "taxdelinquencyflag"]
    return profile.value_counts_many(p, cols)
