"""Where jobs keep the tables they write: the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write extracts, partitioned copies and stored tables below it, so every
    executor can read them and lineage is cut at each saved table.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local["):
        # one machine runs everything, so its own folder is shared
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="seglab-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared folder, for one run of one job."""
    return f"{shared_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


def default_parallelism(spark: SparkSession) -> int:
    return max(1, spark.sparkContext.defaultParallelism)



def spread(df):
    """Spread rows over the cluster's cores when the input arrived in too few splits.

    Used before work that multiplies rows (unpivoting many columns). A large input
    already has at least as many splits as cores and is returned unchanged, so the
    shuffle only happens for small inputs, e.g. a file of one Parquet row group.
    """
    parallelism = default_parallelism(df.sparkSession)
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df
