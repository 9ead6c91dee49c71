"""A keyed table in a shared folder that grows by small additions.

A batch is written as it is, and what it changes is worked out when the table is read. Eight
additions in a row are merged into one, eight of those again, and so on, so a row is rewritten
only a few times however many batches follow, and a reader meets few folders.

Folders are named for the numbers of the batches they hold. A folder counts once Spark has
committed it; it replaces the folders whose numbers it spans. A writer claims its number first,
so writers never share one, and only batches without a gap are merged, so one that is still
being written, or failed, is never passed over.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seglab.sources.files import create_new, is_complete, list_dirs

#: So many neighbours of a like size are merged.
FAN = 8
_NAME = re.compile(r"/(\d{10})-(\d{10})-[0-9a-f]+/?$")


@dataclass(frozen=True, order=True)
class _Part:
    first: int
    last: int
    path: str

    @property
    def level(self) -> int:
        size, level = self.last - self.first + 1, 0
        while size >= FAN:
            size, level = size // FAN, level + 1
        return level


class StoredTable:
    """Rows of ``schema``, and in ``batch`` the number of the batch that brought them.

    ``merge`` turns the rows of any batches into those that still count. It must give the same
    whether some of them were merged before or not.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.root, self.merge = spark, root.rstrip("/"), merge
        self.schema = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])

    def _parts(self) -> list[_Part]:
        """Complete folders that hold every batch once, the widest ones possible, in order."""
        found = [_Part(int(m[1]), int(m[2]), path) for path in list_dirs(self.spark, self.root) if (m := _NAME.search(path))]
        kept: list[_Part] = []
        for part in sorted(found, key=lambda p: p.first - p.last):  # the widest first, so that few are looked into
            held = any(k.first <= part.last and part.first <= k.last for k in kept)
            if not held and is_complete(self.spark, part.path):
                kept.append(part)
        return sorted(kept)

    def _read(self, parts: list[_Part]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[p.path for p in parts])

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        rows.select(self.schema.names).write.mode("errorifexists").parquet(f"{self.root}/{first:010d}-{last:010d}-{uuid.uuid4().hex}")

    def rows(self) -> DataFrame:
        """All stored rows, not yet merged."""
        return self._read(self._parts())

    def read(self) -> DataFrame:
        """The table's present rows; none where nothing was added yet."""
        return self.merge(self.rows()).drop("batch")

    def append(self, rows: DataFrame) -> int:
        """Add a batch and return its number. If that fails, the table is as before."""
        claims = f"{self.root}/claims"
        number = max((int(name.rsplit("/", 1)[1]) for name in list_dirs(self.spark, claims, files=True)), default=0) + 1
        while not create_new(self.spark, f"{claims}/{number:010d}"):
            number += 1
        self._write(rows.withColumn("batch", F.lit(number).cast("long")), number, number)
        self._tidy()
        return number

    def _tidy(self) -> None:
        """Merge the last additions while eight of a size stand in a row."""
        while True:
            last = self._parts()[-FAN:]
            in_a_row = all(a.last + 1 == b.first for a, b in zip(last, last[1:]))
            if len(last) < FAN or not in_a_row or len({p.level for p in last}) > 1:
                return
            self._write(self.merge(self._read(last)), last[0].first, last[-1].last)
