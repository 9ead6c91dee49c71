import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seglab.session import fresh_dir
from seglab.sources.files import cached_extract, keyed_scan, read_delimited, write_delimited
from seglab.streaming import sales as S
from seglab.streaming.stored import StoredTable


def test_cached_extract_builds_once(spark):
    root = fresh_dir(spark, "cache-test")
    built = []

    def build():
        built.append(1)
        return spark.range(0, 5)

    a = cached_extract(spark, "x", ["src", 1], build, root)
    b = cached_extract(spark, "x", ["src", 1], build, root)
    c = cached_extract(spark, "x", ["src", 2], build, root)
    assert a.count() == b.count() == c.count() == 5 and len(built) == 2


def test_cached_extract_ignores_incomplete_copy(spark):
    root = fresh_dir(spark, "cache-test")
    from seglab import __version__
    from seglab.sources.files import cache_key
    base = f"{root}/y-{cache_key('y', __version__, 'src')}"
    # A folder without Spark's success marker stands for a crashed write.
    spark.range(0, 3).write.parquet(f"{base}/broken")
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{base}/broken/_SUCCESS")
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, False)
    assert cached_extract(spark, "y", ["src"], lambda: spark.range(0, 9), root).count() == 9


def test_keyed_scan_rejects_null_and_repeated_keys(spark):
    keyed_scan(spark.createDataFrame([(1,), (2,)], "k bigint"), ["k"])
    with pytest.raises(ValueError):
        keyed_scan(spark.createDataFrame([(1,), (None,)], "k bigint"), ["k"])
    with pytest.raises(ValueError):
        keyed_scan(spark.createDataFrame([(1,), (1,)], "k bigint"), ["k"])


def test_delimited_round_trip(spark):
    rows = [(1, "a, \"quoted\"", 1.5, dt.date(2017, 1, 2)), (2, None, float("nan"), None),
            (3, "", 1e-300, dt.date(2018, 12, 31)), (4, "  Ünïcode  ", -0.0, dt.date(2016, 1, 1))]
    df = spark.createDataFrame(rows, "id bigint, s string, v double, d date")
    path = write_delimited(df, fresh_dir(spark, "csv-test"))
    back = sorted(read_delimited(spark, path, schema=df.schema).collect(), key=lambda r: r["id"])
    assert [r["s"] for r in back] == [r[1] for r in rows]
    assert back[0]["v"] == 1.5 and back[1]["v"] != back[1]["v"] and back[2]["v"] == 1e-300
    assert [r["d"] for r in back] == [r[3] for r in rows]


def test_delimited_read_fails_on_bad_row(spark):
    path = fresh_dir(spark, "csv-bad")
    spark.createDataFrame([("1", "x")], "a string, b string").write.option("header", True).csv(path)
    with pytest.raises(Exception):
        read_delimited(spark, path, schema="a bigint, b bigint").collect()


def sales_rows(spark):
    rows = [(1, 0.1, dt.date(2017, 2, 1), dt.datetime(2017, 2, 2)),
            (1, 0.1, dt.date(2017, 6, 1), dt.datetime(2017, 6, 2)),
            (1, 0.2, dt.date(2017, 3, 1), dt.datetime(2017, 3, 2)),
            (2, 0.3, dt.date(2017, 5, 1), dt.datetime(2017, 5, 2)),
            (2, 0.3, dt.date(2018, 1, 5), dt.datetime(2018, 1, 6)),
            # arrives months after the sale it records
            (1, 0.2, dt.date(2017, 1, 1), dt.datetime(2018, 3, 1))]
    return spark.createDataFrame(rows, S.SALES_SCHEMA)


def expected_latest():
    return {(1, 0.1): dt.date(2017, 6, 1), (1, 0.2): dt.date(2017, 3, 1), (2, 0.3): dt.date(2018, 1, 5)}


def test_monthly_upsert_and_replay(spark):
    root = fresh_dir(spark, "upsert-test")
    sales = sales_rows(spark)
    out = S.upsert_monthly(spark, sales, root)
    assert {(r[0], r[1]): r[2] for r in out.collect()} == expected_latest()
    table = S.latest_table(spark, root)
    S.upsert_batch(table, sales)
    assert {(r[0], r[1]): r[2] for r in table.read().collect()} == expected_latest()
    assert table.read().count() == 3


def test_monthly_upsert_keeps_sales_without_arrival_time(spark):
    root = fresh_dir(spark, "upsert-null-arrival")
    late = spark.createDataFrame([(2, 0.3, dt.date(2019, 2, 2), None), (9, 0.5, dt.date(2016, 5, 5), None)],
                                 S.SALES_SCHEMA)
    out = S.upsert_monthly(spark, sales_rows(spark).unionByName(late), root)
    want = dict(expected_latest())
    want[(2, 0.3)] = dt.date(2019, 2, 2)
    want[(9, 0.5)] = dt.date(2016, 5, 5)
    assert {(r[0], r[1]): r[2] for r in out.collect()} == want


def test_failed_commit_leaves_table_unchanged(spark):
    root = fresh_dir(spark, "versioned-test")
    table = S.latest_table(spark, root)
    S.upsert_batch(table, sales_rows(spark))
    bad = sales_rows(spark).withColumn("logerror", F.raise_error(F.lit("boom")).cast("double"))
    with pytest.raises(Exception):
        S.upsert_batch(table, bad)
    assert table.read().count() == 3


def test_stream_restart_resumes_without_double_counting(spark):
    base = fresh_dir(spark, "stream-test")
    sales = sales_rows(spark)
    month = F.date_trunc("month", "recorded_at")
    months = sorted(r[0] for r in sales.select(month).distinct().collect())
    for i, m in enumerate(months[:3]):
        sales.where(month == F.lit(m)).coalesce(1).write.parquet(f"{base}/src/part{i}")
    src = f"{base}/src/*"
    first = S.stream_latest(spark, src, f"{base}/table", f"{base}/ck", max_files=1)
    assert {(r[0], r[1]): r[2] for r in first.collect()} == {
        (1, 0.1): dt.date(2017, 2, 1), (1, 0.2): dt.date(2017, 3, 1), (2, 0.3): dt.date(2017, 5, 1)}
    for i, m in enumerate(months[3:], start=3):
        sales.where(month == F.lit(m)).coalesce(1).write.parquet(f"{base}/src/part{i}")
    again = S.stream_latest(spark, src, f"{base}/table", f"{base}/ck", max_files=1)
    assert {(r[0], r[1]): r[2] for r in again.collect()} == expected_latest()


def test_later_runs_add_to_an_existing_table(spark):
    root = fresh_dir(spark, "upsert-again")
    S.upsert_monthly(spark, sales_rows(spark), root)
    later = spark.createDataFrame([(7, 0.7, dt.date(2018, 4, 1), dt.datetime(2018, 4, 2)),
                                   (1, 0.1, dt.date(2018, 4, 3), None)], S.SALES_SCHEMA)
    out = S.upsert_monthly(spark, later, root)
    assert {(r[0], r[1]): r[2] for r in out.collect()} == expected_latest() | {
        (7, 0.7): dt.date(2018, 4, 1), (1, 0.1): dt.date(2018, 4, 3)}


def test_new_checkpoint_continues_an_existing_table(spark):
    base = fresh_dir(spark, "stream-new-checkpoint")
    sales = sales_rows(spark)
    early = F.col("recorded_at") < "2017-04-01"
    sales.where(early).coalesce(1).write.parquet(f"{base}/a/part0")
    S.stream_latest(spark, f"{base}/a/*", f"{base}/table", f"{base}/ck1")
    sales.where(~early).coalesce(1).write.parquet(f"{base}/b/part0")
    out = S.stream_latest(spark, f"{base}/b/*", f"{base}/table", f"{base}/ck2")
    assert {(r[0], r[1]): r[2] for r in out.collect()} == expected_latest()


def test_many_batches_are_merged_into_few_folders(spark):
    root = fresh_dir(spark, "stored-many")
    table = StoredTable(spark, root, T._parse_datatype_string("k long, v long"), lambda rows: rows.groupBy("k").agg(F.max("v").alias("v"), F.max("batch").alias("batch")))
    assert table.read().count() == 0
    for i in range(1, 21):
        assert table.append(spark.range(i, i + 3).select(F.col("id").alias("k"), F.lit(i).cast("long").alias("v"))) == i
    assert {r.k: r.v for r in table.read().collect()} == {k: min(k, 20) for k in range(1, 23)}
    assert [(p.first, p.last) for p in table._parts()] == [(1, 8), (9, 16), (17, 17), (18, 18), (19, 19), (20, 20)]
    for _ in range(44):
        table.append(spark.createDataFrame([(1, 99)], "k long, v long"))
    assert [(p.first, p.last) for p in table._parts()] == [(1, 64)]
    assert {r.k: r.v for r in table.read().collect()}[1] == 99


def test_writers_at_once_lose_no_batch(spark):
    root = fresh_dir(spark, "stored-at-once")
    schema = T._parse_datatype_string("k long")

    def write(i):
        return StoredTable(spark, root, schema, lambda rows: rows).append(spark.createDataFrame([(i,)], schema))

    with ThreadPoolExecutor(6) as pool:
        numbers = list(pool.map(write, range(18)))
    assert sorted(numbers) == list(range(1, 19))
    assert sorted(r.k for r in StoredTable(spark, root, schema, lambda rows: rows).read().collect()) == list(range(18))


def test_strict_reader_fails_on_a_bad_cell_of_an_unread_column(spark):
    path = fresh_dir(spark, "bad-csv")
    spark.createDataFrame([("a,day",), ("1,2017-01-01",), ("2,not a day",)], "value string").coalesce(1).write.text(path)
    table = read_delimited(spark, path, schema="a bigint, day date")
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ"):
        table.select("a").collect()
