"""Joins, filters and previews.

Lookups are broadcast only after their size is checked; fact-to-fact joins are left to
Spark's shuffle joins with adaptive execution, which splits a skewed key at run time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BROADCAST_ROW_LIMIT = 1_000_000
#: Leading bits of a hash that name one of the 64-bit words of ``likely_matches``.
WORD_BITS = 20


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark a side for broadcast only when it provably holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows; a larger side is left to a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def small_sides(tables: Sequence[DataFrame], max_rows: int = BROADCAST_ROW_LIMIT) -> list[bool]:
    """For each table, whether it provably holds at most ``max_rows`` rows (one job for all).

    Each table contributes at most ``max_rows + 1`` rows to a single grouped count.
    """
    if not tables:
        return []
    parts = [t.select(F.lit(i).alias("__t")).limit(max_rows + 1) for i, t in enumerate(tables)]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    counts = {r["__t"]: r["count"] for r in union.groupBy("__t").count().collect()}
    return [counts.get(i, 0) <= max_rows for i in range(len(tables))]


def _is_broadcast(df: DataFrame) -> bool:
    return "ResolvedHint (strategy=broadcast)" in df._jdf.queryExecution().logical().toString()


def lookup_star_join(fact: DataFrame, lookups: Sequence[tuple[DataFrame, str, str]],
                     max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Left-join code lookups to a fact table, adding each description after the fact columns.

    ``lookups`` holds (lookup table, code column, description column). A null code or a
    code without a lookup row gives a null description. The fact keeps its column order.
    """
    out = fact
    added = []
    unchecked = [i for i, (t, _, _) in enumerate(lookups) if not _is_broadcast(t)]
    small = dict(zip(unchecked, small_sides([lookups[i][0] for i in unchecked], max_broadcast_rows)))
    for i, (table, code, desc) in enumerate(lookups):
        alias = f"__code{i}"
        dim = table.select(F.col(code).alias(alias), F.col(desc))
        dim = F.broadcast(dim) if _is_broadcast(table) or small.get(i) else dim
        out = out.join(dim, out[code] == dim[alias], "left").drop(alias)
        added.append(desc)
    return out.select(*fact.columns, *added)


def likely_matches(rows: DataFrame, keys: DataFrame, on: Sequence[str], others: bool = False) -> DataFrame:
    """The rows whose columns ``on`` are among ``keys``, and a few more; or the ``others`` only.

    For work that concerns few rows of a wide table: most of the rest drop out before a shuffle.
    Every key sets the bit that its hash names, and rows stay where theirs is set. Each task gets
    all bits, at most 2 ** 26 however many keys there are; 16 million keys let a fifth of the
    other rows pass. Nulls match each other.
    """
    hashed = F.xxhash64(*[F.col(c).try_cast(rows.schema[c].dataType) for c in on])
    bits = (keys.select(hashed.alias("__hash")).groupBy(F.shiftrightunsigned("__hash", 64 - WORD_BITS).alias("__word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, int(__hash & 63))")).alias("__bits")))
    own = F.xxhash64(*[rows[c] for c in on])
    is_set = F.getbit(bits["__bits"], own.bitwiseAND(F.lit(63))) == 1
    return rows.join(F.broadcast(bits), (F.shiftrightunsigned(own, 64 - WORD_BITS) == bits["__word"]) & is_set,
                     "left_anti" if others else "left_semi")


def latest_per_key(events: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Latest date per composite key; exact repeats collapse. Combined map-side."""
    return events.groupBy(*keys).agg(F.max(date_col).alias(date_col))


def changed_dates(old: DataFrame, new: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """What changed between two copies of a table: ``keys, change, old_date, new_date``.

    ``change`` is 'added' or 'removed' for keys that only one copy has, and 'redated' where the
    date differs; other keys are left out. Null is a key like any other. Of rows that repeat a
    key, the latest date counts. One grouped aggregate, combined before the shuffle.
    """
    def side(df: DataFrame, is_new: bool) -> DataFrame:
        dates = [F.col(date_col) if is_new == wanted else F.lit(None).cast(df.schema[date_col].dataType) for wanted in (False, True)]
        return df.select(*keys, F.lit(is_new).alias("is_new"), dates[0].alias("old_date"), dates[1].alias("new_date"))

    both = side(old, False).unionByName(side(new, True)).groupBy(*keys).agg(
        F.bool_or(~F.col("is_new")).alias("was"), F.bool_or("is_new").alias("is"),
        F.max("old_date").alias("old_date"), F.max("new_date").alias("new_date"))
    change = (F.when(~F.col("was"), "added").when(~F.col("is"), "removed")
              .when(~F.col("old_date").eqNullSafe(F.col("new_date")), "redated"))
    return both.select(*keys, change.alias("change"), "old_date", "new_date").where("change is not null")


def in_day_range(col: Column | str, lo: str | dt.date, hi: str | dt.date) -> Column:
    """Calendar days lo..hi, both included; a later time on day ``hi`` still counts."""
    c = F.col(col) if isinstance(col, str) else col
    lo_d = dt.date.fromisoformat(str(lo))
    hi_next = dt.date.fromisoformat(str(hi)) + dt.timedelta(days=1)
    return (c >= F.lit(lo_d)) & (c < F.lit(hi_next))


def transposed_head(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order_by``, one output row per column, values as text.

    Columns: column_name, position, row_1 .. row_n. The ordered limit is a top-n, so
    no full sort happens.
    """
    cols = df.columns
    top = df.orderBy(*order_by).limit(n)
    numbered = top.withColumn("__rn", F.row_number().over(Window.orderBy(*order_by)))
    # one row of n arrays, also where the table is empty
    rows = numbered.agg(*[F.max(F.when(F.col("__rn") == i, F.array(*[F.col(c).cast("string") for c in cols]))).alias(f"row_{i}")
                          for i in range(1, n + 1)])
    names = F.posexplode(F.array(*[F.lit(c) for c in cols])).alias("__at", "column_name")
    return rows.select("*", names).select("column_name", (F.col("__at") + 1).alias("position"),
                                          *[F.get(f"row_{i}", F.col("__at")).alias(f"row_{i}") for i in range(1, n + 1)])

