"""Nearest neighbours in the plane, exact and without comparing all pairs.

Points are laid on a square grid. Each looks for neighbours in its own cell and the eight around
it, and is done once the last of them is nearer than anything outside can be. The others go on
to a grid of cells twice as wide, until all are done. The first cells are so small that none is
crowded, and a wide cell is only searched by points that found little nearby, so few pairs meet.

Rows at one place are one point. Since ties go to the lower id, only its first few rows can ever
be neighbours of anything, however many share the place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seglab.session import fresh_dir

#: Points in the fullest cell of the first grid.
CROWD = 32


def _cell(axis: str, size: float) -> Column:
    return F.floor(F.col(axis) / size)


def _first_size(places: DataFrame) -> tuple[float, float]:
    """Width of the first grid's cells, and a width at which nine cells hold everything."""
    box = places.agg(*[f(axis) for axis in ("x", "y") for f in (F.min, F.max)]).first()
    extent = max(box[1] - box[0], box[3] - box[2], 1e-9)
    size = extent
    while places.groupBy(_cell("x", size), _cell("y", size)).count().agg(F.max("count")).first()[0] > CROWD:
        size /= 8
    return size, extent


def nearest_neighbours(df: DataFrame, key: str, x: str, y: str, k: int) -> DataFrame:
    """``key`` and ``neighbours``: the k nearest other rows as (distance, key), nearest first.

    Distances are straight lines in the units of ``x`` and ``y``; equal ones go to the lower
    key. With k or fewer other rows, all are neighbours. Rows without a place take no part. Keys
    must be unique.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "neighbours")
    rows = df.select(F.col(key).alias("id"), F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).dropna()
    rows.write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    order = F.row_number().over(Window.partitionBy("x", "y").orderBy("id"))
    rows.withColumn("__order", order).where(F.col("__order") <= k + 1).groupBy("x", "y").agg(
        F.sort_array(F.collect_list("id")).alias("ids")).write.parquet(f"{path}/places")
    places = spark.read.parquet(f"{path}/places")
    found = df.select(F.col(key).alias("id"), F.array().cast("array<struct<distance:double,id:long>>").alias("neighbours")).limit(0)
    found.write.parquet(f"{path}/found")
    if places.isEmpty():
        return found.withColumnRenamed("id", key)

    size, extent = _first_size(places)
    near = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    step = 0
    while not rows.isEmpty():
        # all rows look up the same cells as their place does, so places search, not rows
        at = rows.select("x", "y").distinct().withColumnsRenamed({"x": "px", "y": "py"})
        cells = at.withColumn("cx", F.explode(F.transform(near, lambda i: i + F.floor(F.col("px") / size)))).withColumn(
            "cy", F.explode(F.transform(near, lambda i: i + F.floor(F.col("py") / size))))
        held = places.select("*", _cell("x", size).alias("cx"), _cell("y", size).alias("cy"))
        square = (F.col("x") - F.col("px")) ** 2 + (F.col("y") - F.col("py")) ** 2
        pairs = cells.join(held, ["cx", "cy"]).select("px", "py", square.alias("square"), F.explode("ids").alias("id"))
        rank = F.row_number().over(Window.partitionBy("px", "py").orderBy("square", "id"))
        # one more than k, since a row meets itself
        lists = pairs.withColumn("rank", rank).where(F.col("rank") <= k + 1).groupBy("px", "py").agg(
            F.sort_array(F.collect_list(F.struct("square", "id"))).alias("near"))
        inside = [F.least(F.col(p) - F.floor(F.col(p) / size) * size, (F.floor(F.col(p) / size) + 1) * size - F.col(p)) for p in ("x", "y")]
        reach = (size + F.least(*inside)) * (1 - 1e-12)
        others = F.slice(F.filter("near", lambda n: n["id"] != F.col("id")), 1, k)
        looked = rows.join(lists, (F.col("x") == F.col("px")) & (F.col("y") == F.col("py"))).select("id", "x", "y", others.alias("near"))
        certain = (F.size("near") == k) & (F.element_at("near", -1)["square"] < reach * reach) if size <= extent else F.lit(True)
        looked.withColumn("certain", certain).write.parquet(f"{path}/step-{step}")
        looked = spark.read.parquet(f"{path}/step-{step}")
        neighbours = F.transform("near", lambda n: F.struct(F.sqrt(n["square"]).alias("distance"), n["id"].alias("id")))
        looked.where("certain").select("id", neighbours.alias("neighbours")).write.mode("append").parquet(f"{path}/found")
        rows = looked.where("not certain").select("id", "x", "y")
        size, step = size * 2, step + 1
    return spark.read.parquet(f"{path}/found").withColumnRenamed("id", key)
