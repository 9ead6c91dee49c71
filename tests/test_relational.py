from pyspark.sql import functions as F

from seglab.operators.relational import likely_matches


def test_likely_matches_keeps_all_matches_and_few_others(spark):
    rows = spark.range(100_000).withColumn("k", F.when(F.col("id") > 0, F.col("id")))
    keys = spark.createDataFrame([(None,), (5,), (5,), (77_777,), (-1,)], "k long")
    found = {r.id for r in likely_matches(rows, keys, ["k"]).select("id").collect()}
    assert {0, 5, 77_777} <= found and len(found) < 10
    others = {r.id for r in likely_matches(rows, keys, ["k"], others=True).select("id").collect()}
    assert others == set(range(100_000)) - found


def test_likely_matches_compares_keys_of_other_types(spark):
    rows = spark.createDataFrame([(1,), (2,), (3,)], "k int")
    keys = spark.createDataFrame([(2,), (2**40,)], "k long")
    assert [r.k for r in likely_matches(rows, keys, ["k"]).collect()] == [2]
    assert likely_matches(rows, keys.limit(0), ["k"]).count() == 0
