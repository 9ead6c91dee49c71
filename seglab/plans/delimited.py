"""Preparation of any delimited file with a target column for modeling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seglab.functions.columns import is_numeric_type
from seglab.operators.clean import drop_incomplete_rows
from seglab.operators.encoding import encode, fit_features
from seglab.operators.split import exact_split
from seglab.session import fresh_dir
from seglab.sources.files import read_delimited

SEED = 123


def prepare_delimited_file(spark: SparkSession, path: str, key: str, target: str = "target",
                           sep: str = ";", seed: int = SEED) -> DataFrame:
    """Read a delimited file with a header and prepare it for modeling.

    Drops rows with any missing cell and splits 60/20/20 with exact sizes within each target
    class. Numeric columns are min-max scaled with bounds from the training rows. Each text
    column becomes an array of 0/1 indicators, scaled likewise, for its sorted levels except
    the first; levels may hold any characters. Returns key, split, the features and the target.
    """
    df = drop_incomplete_rows(read_delimited(spark, path, sep=sep))
    rest = [f for f in df.schema.fields if f.name not in (key, target)]
    numeric = [f.name for f in rest if is_numeric_type(f.dataType)]
    categories = [f.name for f in rest if isinstance(f.dataType, T.StringType)]
    split = exact_split(df, [key], seed, stratum_cols=[target])
    table = fresh_dir(spark, "delimited_features")
    fit_features(split, numeric, categories, F.col("split") == "train").write.parquet(table)
    rows, columns = encode(split, spark.read.parquet(table))
    return rows.select(key, "split", *[columns[f.name].alias(f.name) for f in rest if f.name in columns], target)
