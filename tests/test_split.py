import pytest
from pyspark.sql import functions as F

from seglab.operators.split import below_cutoff, exact_split, sample_exact, seeded_hash, split_sizes


@pytest.mark.parametrize("n,expected", [(200, (120, 40, 40)), (150, (90, 30, 30)), (11, (6, 2, 3))])
def test_split_sizes(n, expected):
    assert split_sizes(n) == expected


def counts(df):
    return {r["split"]: r["count"] for r in df.groupBy("split").count().collect()}


def test_exact_split_sizes_and_repeatability(spark):
    df = spark.range(0, 1037).withColumn("x", F.col("id") * 2)
    a = exact_split(df, ["id"], 123)
    assert counts(a) == {"train": 621, "validate": 208, "test": 208}
    b = exact_split(df.repartition(7, "x"), ["id"], 123)
    assert sorted(a.select("id", "split").collect()) == sorted(b.select("id", "split").collect())
    c = exact_split(df, ["id"], 124)
    assert sorted(a.select("id", "split").collect()) != sorted(c.select("id", "split").collect())


def test_split_is_a_prefix_of_the_hash_order(spark):
    df = spark.range(0, 300)
    pdf = exact_split(df, ["id"], 5).withColumn("h", F.xxhash64(F.lit(5), "id")).toPandas()
    pdf = pdf.sort_values(["h", "id"])
    assert list(pdf.split) == ["test"] * 60 + ["validate"] * 60 + ["train"] * 180


def test_stratified_split_sizes_per_class(spark):
    df = spark.range(0, 230).withColumn("cls", F.when(F.col("id") < 11, "a").otherwise("b"))
    out = exact_split(df, ["id"], 123, stratum_cols=["cls"])
    got = {(r["cls"], r["split"]): r["count"] for r in out.groupBy("cls", "split").count().collect()}
    assert (got[("a", "train")], got[("a", "validate")], got[("a", "test")]) == (6, 2, 3)
    assert got[("b", "test")] == 44 and got[("b", "validate")] == 44


def test_stratified_split_is_a_prefix_of_each_stratum_hash_order(spark):
    df = spark.range(0, 2000).withColumn(
        "cls", F.when(F.col("id") % 7 == 0, None).when(F.col("id") % 3 == 0, "a").otherwise("b"))
    pdf = (exact_split(df, ["id"], 9, stratum_cols=["cls"])
           .withColumn("h", F.xxhash64(F.lit(9), "id")).toPandas())
    for _, part in pdf.groupby(pdf.cls.fillna("<null>")):
        n = len(part)
        train, validate, test = split_sizes(n)
        part = part.sort_values(["h", "id"])
        assert list(part.split) == ["test"] * test + ["validate"] * validate + ["train"] * train


def test_tiny_inputs(spark):
    one = exact_split(spark.range(0, 1), ["id"], 1).collect()
    assert [r["split"] for r in one] == ["test"]
    empty = exact_split(spark.range(0, 0), ["id"], 1)
    assert empty.count() == 0


def test_sample_exact(spark):
    df = spark.range(0, 500)
    a = sorted(r["id"] for r in sample_exact(df, 40, 123, ["id"]).collect())
    b = sorted(r["id"] for r in sample_exact(df.repartition(5), 40, 123, ["id"]).collect())
    assert a == b and len(set(a)) == 40
    assert sample_exact(df, 1000, 123, ["id"]).count() == 500


def test_sample_sorts_about_n_rows(spark):
    rows = spark.range(200_000).withColumn("__h", seeded_hash(7, ["id"]))
    below = below_cutoff(rows, 500)
    assert 500 <= below.count() <= 510
    want = [r.id for r in rows.orderBy("__h", "id").limit(500).collect()]
    assert [r.id for r in sample_exact(spark.range(200_000), 500, 7, ["id"]).collect()] == want
    assert sample_exact(spark.range(20), 500, 7, ["id"]).count() == 20


def test_a_class_of_most_rows_is_spread(spark):
    df = spark.range(400).select("id", F.when(F.col("id") % 8 == 0, "rare").otherwise("common").alias("kind"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        out = exact_split(df, ["id"], 1, ["kind"])
        plan = out._jdf.queryExecution().executedPlan().toString()
        by_class = [line for line in plan.splitlines() if "Exchange hashpartitioning(coalesce(kind" in line]
        assert by_class and all("pmod" in line or "__b" in line or "__salt" in line for line in by_class)
        assert out.groupBy("kind", "split").count().count() == 6
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
