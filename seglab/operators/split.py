"""Repeatable train / validate / test splits with exact sizes, and exact-size samples.

Rows are ordered by a seeded 64-bit hash of their key (ties broken by the key). The
hash's top bits form order-preserving buckets; one aggregate counts rows per
(stratum, bucket), a running count over those counts locates the bucket holding each
cut rank, and the rows of those few buckets are sorted within finer, 32-bit prefixes
to find the exact boundary row. Every row is then labelled by comparing its (hash, key) with the boundaries, a
map-only projection. No global sort and no single-task window is needed, and the split
does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 16
#: A stratum's rows meet its boundaries in so many parts, so that one that holds most rows is spread.
SALTS = 256


def split_sizes(n: int) -> tuple[int, int, int]:
    """(train, validate, test): test = ceil(0.2 n), validate = ceil(0.25 (n - test))."""
    test = (n + 4) // 5
    validate = (n - test + 3) // 4
    return n - test - validate, validate, test


def seeded_hash(seed: int, key_cols: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(int(seed)), *[F.col(k) for k in key_cols])


def _stratum_match(left: DataFrame, right: DataFrame, strata: Sequence[str]):
    cond = None
    for st in strata:
        c = left[st].eqNullSafe(right[f"__s_{st}"])
        cond = c if cond is None else (cond & c)
    return cond


def boundary_rows(df: DataFrame, key_cols: Sequence[str], seed: int,
                  stratum_cols: Sequence[str] = ()) -> DataFrame:
    """Per stratum, the (hash, key) of the last 'test' row and of the last 'validate' row.

    All of it runs in Spark, on two order-preserving bucket levels of the hash: counts
    per (stratum, top 16 bits) and a running count over them (at most 2^16 rows per
    stratum) find the bucket holding each cut rank; counts per 32-bit prefix inside
    only those buckets find the sub-bucket; only the rows of the boundary sub-buckets
    (about n / 2^32 per stratum) are sorted to find the exact row. The result has at
    most two rows per stratum: (strata..., cut, h, k0, k1, ...).
    """
    strata = list(stratum_cols)
    bucket = F.shiftright(F.col("__h"), 64 - BUCKET_BITS)
    sub_bucket = F.shiftright(F.col("__h"), 64 - 2 * BUCKET_BITS)
    hashed = (df.select(*strata, *key_cols, seeded_hash(seed, key_cols).alias("__h"))
              .withColumns({"__b": bucket, "__b2": sub_bucket}))
    counts = hashed.groupBy(*strata, "__b").count()
    w = Window.partitionBy(*strata).orderBy("__b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wn = Window.partitionBy(*strata)
    cum = (counts.withColumn("__cum", F.sum("count").over(w))
           .withColumn("__n", F.sum("count").over(wn)))
    test = F.expr("(__n + 4) div 5")
    cuts = cum.select("*", F.explode(F.array(
        F.struct(F.lit(0).alias("cut"), test.alias("rank")),
        F.struct(F.lit(1).alias("cut"), (test + F.expr("(__n - (__n + 4) div 5 + 3) div 4")).alias("rank"))
    )).alias("__c")).select(*strata, "__b", "count", "__cum", "__c.cut", "__c.rank")
    located = cuts.where((F.col("rank") > 0) & (F.col("__cum") - F.col("count") < F.col("rank"))
                         & (F.col("rank") <= F.col("__cum")))
    located = located.select(*[F.col(st).alias(f"__s_{st}") for st in strata], F.col("__b").alias("__lb"),
                             "cut", (F.col("rank") - (F.col("__cum") - F.col("count"))).alias("__r"))
    # Second level: rows of the boundary buckets are ranked inside their 32-bit prefix
    # (about n / 2^32 rows each); the prefix sizes, read from the same windowed rows (one
    # shared exchange), give each prefix's offset in its bucket.
    inside = _rows_in(hashed, located, "__b", "__lb", strata)
    sub = Window.partitionBy(*strata, "__b", "__b2")
    windowed = inside.withColumns({"__rn": F.row_number().over(sub.orderBy("__h", *key_cols)),
                                   "__c2": F.count(F.lit(1)).over(sub)})
    w2 = (Window.partitionBy(*strata, "__b").orderBy("__b2")
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    offsets = (windowed.where(F.col("__rn") == 1)
               .select(*[F.col(st).alias(f"__o_{st}") for st in strata], F.col("__b").alias("__ob"),
                       F.col("__b2").alias("__ob2"), (F.sum("__c2").over(w2) - F.col("__c2")).alias("__off")))
    ocond = (windowed["__b"] == offsets["__ob"]) & (windowed["__b2"] == offsets["__ob2"])
    for st in strata:
        ocond = ocond & windowed[st].eqNullSafe(offsets[f"__o_{st}"])
    ranked = windowed.join(offsets, ocond).withColumn("__rb", F.col("__off") + F.col("__rn"))
    cond2 = (ranked["__b"] == located["__lb"]) & (ranked["__rb"] == located["__r"])
    if strata:
        cond2 = cond2 & _stratum_match(ranked, located, strata)
    picked = ranked.join(located, cond2)
    return picked.select(*strata, "cut", F.col("__h").alias("h"),
                         *[F.col(k).alias(f"k{i}") for i, k in enumerate(key_cols)])


def _rows_in(rows: DataFrame, located: DataFrame, bucket_col: str, located_col: str,
             strata: Sequence[str]) -> DataFrame:
    """Rows whose (stratum, bucket) is one of the located boundary buckets."""
    wanted = located.select(located_col, *[f"__s_{st}" for st in strata]).distinct()
    cond = rows[bucket_col] == wanted[located_col]
    if strata:
        cond = cond & _stratum_match(rows, wanted, strata)
    return rows.join(wanted, cond, "left_semi")


def exact_split(df: DataFrame, key_cols: Sequence[str], seed: int = 123,
                stratum_cols: Sequence[str] = (), split_col: str = "split") -> DataFrame:
    """Add ``split`` ('train', 'validate', 'test') with exact sizes per stratum.

    The first ceil(0.2 n) rows in seeded-hash order are 'test', the next
    ceil(0.25 (n - test)) 'validate', the rest 'train'. The same seed and rows give the
    same split on every run and partitioning. Keys must be unique. The boundaries (two
    rows per stratum) are joined back by stratum and part of the hash, never by stratum
    alone, and each row is labelled by comparing its (hash, key) with them.
    """
    key_cols, strata = list(key_cols), list(stratum_cols)
    bounds = boundary_rows(df, key_cols, seed, strata)
    kfields = [f"k{i}" for i in range(len(key_cols))]
    bound_struct = F.struct(F.col("h"), *[F.col(k) for k in kfields])
    per_stratum = bounds.groupBy(*strata).agg(
        F.max(F.when(F.col("cut") == 0, bound_struct)).alias("__test_cut"),
        F.max(F.when(F.col("cut") == 1, bound_struct)).alias("__val_cut"))
    # Two boundaries per stratum; adaptive execution broadcasts them when measured small.
    per_stratum = per_stratum.select(*[F.col(st).alias(f"__s_{st}") for st in strata],
                                     "__test_cut", "__val_cut")
    order = F.struct(seeded_hash(seed, key_cols).alias("h"),
                     *[F.col(k).alias(f"k{i}") for i, k in enumerate(key_cols)])
    if strata:
        per_stratum = per_stratum.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        salt = F.pmod(seeded_hash(seed, key_cols), F.lit(SALTS)) == F.col("__salt")
        joined = df.join(per_stratum, _stratum_match(df, per_stratum, strata) & salt, "left")
    else:
        row = per_stratum.first()
        joined = df.withColumns({
            "__test_cut": F.lit(None) if row is None or row["__test_cut"] is None else _lit_struct(row["__test_cut"], df, key_cols),
            "__val_cut": F.lit(None) if row is None or row["__val_cut"] is None else _lit_struct(row["__val_cut"], df, key_cols)})
    label = (F.when(F.col("__test_cut").isNotNull() & (order <= F.col("__test_cut")), F.lit("test"))
             .when(F.col("__val_cut").isNotNull() & (order <= F.col("__val_cut")), F.lit("validate"))
             .otherwise(F.lit("train")))
    out = joined.withColumn(split_col, label)
    return out.select(*df.columns, split_col)


def _lit_struct(row, df: DataFrame, key_cols: Sequence[str]):
    types = ["bigint"] + [df.schema[k].dataType for k in key_cols]
    return F.struct(*[F.lit(v).cast(t).alias(f) for f, v, t in zip(row.__fields__, row, types)])


def sample_exact(df: DataFrame, n: int, seed: int, key_cols: Sequence[str]) -> DataFrame:
    """Exactly min(n, rows) distinct rows, the same for the same seed and rows.

    Rows with the smallest seeded hash are taken. Counts per hash bucket first tell up to
    which bucket they lie, so that only about n rows reach the final sort.
    """
    hashed = df.withColumn("__h", seeded_hash(seed, key_cols))
    return below_cutoff(hashed, int(n)).orderBy("__h", *key_cols).limit(int(n)).drop("__h")


def below_cutoff(hashed: DataFrame, n: int) -> DataFrame:
    """The rows of ``hashed`` up to the bucket of ``__h`` that holds the n-th smallest.

    The bucket is found by the hash's top 16 bits and, inside that one, by the next 16.
    """
    rows, wanted = hashed.select("__h"), n
    for bits in (BUCKET_BITS, 2 * BUCKET_BITS):
        bucket = F.shiftright(F.col("__h"), 64 - bits)
        upto = F.sum("count").over(Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, Window.currentRow))
        last = (rows.groupBy(bucket.alias("__b")).count().withColumn("__upto", upto)
                .where(F.col("__upto") >= wanted).orderBy("__b").first())
        if last is None:  # fewer than n rows
            return hashed
        cut = bucket <= last["__b"]
        rows, wanted = rows.where(bucket == last["__b"]), wanted - (last["__upto"] - last["count"])
    return hashed.where(cut)
