"""Keep the latest sale per (parcel, error value), and the sales extract, current.

Sales arrive in batches (monthly files, or micro-batches of a file stream). Each batch
is added to the stored latest-sale table, which keeps the latest date per key; a replayed batch changes nothing, and no row is ever too late. State lives in the stored table, not in the
stream's state store, so it does not grow with the stream's run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seglab.operators.relational import in_day_range, likely_matches, lookup_star_join, small_sides
from seglab.plans import parcels as P
from seglab.session import fresh_dir
from seglab.sources.files import read_partitioned, write_partitioned
from seglab.streaming.stored import StoredTable

KEYS = ["parcelid", "logerror"]
LATEST_SCHEMA = T.StructType([T.StructField("parcelid", T.LongType()), T.StructField("logerror", T.DoubleType()),
                              T.StructField("transactiondate", T.DateType())])
SALES_SCHEMA = T.StructType(LATEST_SCHEMA.fields + [T.StructField("recorded_at", T.TimestampNTZType())])


def merge_latest(rows: DataFrame) -> DataFrame:
    """The latest date of each key; a batch that is merged twice changes nothing."""
    return rows.groupBy(*KEYS).agg(F.max("transactiondate").alias("transactiondate"), F.max("batch").alias("batch"))


def latest_table(spark: SparkSession, root: str) -> StoredTable:
    """The stored latest-sale table: one date per parcel and error value."""
    return StoredTable(spark, root, LATEST_SCHEMA, merge_latest)


def upsert_batch(table: StoredTable, batch: DataFrame) -> int:
    """Add one batch to the table; returns the batch's number."""
    return table.append(batch.select(LATEST_SCHEMA.names))


def upsert_monthly(spark: SparkSession, sales: DataFrame, table_root: str) -> DataFrame:
    """Merge sales month by month of ``recorded_at``, oldest first; return the stored table.

    The sales are first written once into one folder per arrival month below the
    shared folder, so each monthly batch reads only its own folder instead of scanning
    every sale again. Sales without an arrival time form the last batch.
    """
    table = latest_table(spark, table_root)
    batches_dir = fresh_dir(spark, "sales_by_month")
    month = F.date_format(F.date_trunc("month", F.col("recorded_at")), "yyyy-MM")
    write_partitioned(sales.select(*KEYS, "transactiondate", month.alias("arrival_month")),
                      batches_dir, "arrival_month")
    schema = T.StructType(LATEST_SCHEMA.fields + [T.StructField("arrival_month", T.StringType())])
    batches = read_partitioned(spark, batches_dir, schema)
    found = [r[0] for r in batches.select("arrival_month").distinct().collect()]
    months = sorted(m for m in found if m is not None)
    selectors = [F.col("arrival_month") == F.lit(m) for m in months]
    if None in found:
        selectors.append(F.col("arrival_month").isNull())
    for selector in selectors:
        upsert_batch(table, batches.where(selector))
    return table.read()


def _run_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str, handle,
                max_files: int | None = None) -> None:
    reader = spark.readStream.schema(SALES_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.parquet(source_dir)
    query = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_latest(spark: SparkSession, source_dir: str, table_root: str, checkpoint_dir: str,
                  max_files: int | None = None) -> DataFrame:
    """Maintain the latest-sale table from a folder of arriving sales files.

    Progress is checkpointed, and merging a micro-batch twice changes nothing, so a restart
    loses and double-counts no row. A new checkpoint may continue an existing table.
    """
    table = latest_table(spark, table_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(table, batch)

    _run_stream(spark, source_dir, checkpoint_dir, handle, max_files)
    return table.read()


def extract_rows(spark: SparkSession, data_dir: str, latest: DataFrame, dims=None) -> DataFrame:
    """Single-family 2017 extract rows for the given latest-sale rows."""
    p = P.parcels(spark, data_dir).where(F.col("propertylandusetypeid") == P.SINGLE_FAMILY)
    rows = latest.where(in_day_range("transactiondate", P.YEAR_LO, P.YEAR_HI))
    sold = likely_matches(p, rows, ["parcelid"])
    joined = sold.join(rows, "parcelid", "inner").select(*p.columns, "logerror", "transactiondate")
    return lookup_star_join(joined, dims if dims is not None else P.lookups(spark, data_dir))


def newest_per_key(rows: DataFrame) -> DataFrame:
    """Rows that the last batch to touch their key brought, its marker included."""
    last = F.max("batch").over(Window.partitionBy(*KEYS))
    return rows.withColumn("__last", last).where(F.col("batch") == F.col("__last")).drop("__last")


def stream_extract(spark: SparkSession, data_dir: str, source_dir: str, root: str,
                   checkpoint_dir: str, max_files: int | None = None) -> DataFrame:
    """Keep the single-family 2017 extract current while sales arrive as a stream.

    Each micro-batch is added to the latest-sale table. Then the extract rows of the keys it
    touched are built anew and added to the stored extract, where they replace all earlier ones
    of these keys. Each key also gets a marker, a row without id, so that a key whose latest
    date leaves 2017 loses its rows. Nothing else is rewritten.
    """
    latest = latest_table(spark, f"{root}/latest")
    schema = P.enriched_schema(spark, data_dir)
    extract = StoredTable(spark, f"{root}/extract", schema, newest_per_key)
    lk = P.lookups(spark, data_dir)
    dims = [(F.broadcast(t) if ok else t, code, desc)
            for (t, code, desc), ok in zip(lk, small_sides([t for t, _, _ in lk]))]

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(latest, batch)
        touched = batch.select(*KEYS).distinct()
        fresh = merge_latest(latest.rows().join(touched, KEYS, "left_semi")).drop("batch").persist()
        extract.append(extract_rows(spark, data_dir, fresh, dims).unionByName(touched, allowMissingColumns=True))
        fresh.unpersist()

    _run_stream(spark, source_dir, checkpoint_dir, handle, max_files)
    return extract.read().where("id is not null")
