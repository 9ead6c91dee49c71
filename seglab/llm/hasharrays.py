"""Tables of numbers by 64-bit key, kept as sorted arrays in files that workers map into memory.

Spark sorts the keys by range, and every task writes one file of keys and one file for each
column of values. A worker looks keys up in the mapped files, so it holds only the pages in use.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import unquote, urlparse

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from seglab.llm.common import saved
from seglab.session import fresh_dir


def local_path(folder: str) -> str:
    """The path under which workers open files of a shared folder; it must be mounted."""
    parts = urlparse(folder)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"{folder} can't be mapped into memory; name a folder that every worker has mounted")
    return unquote(parts.path)


@lru_cache(maxsize=4096)
def _mapped(path: str, kind: str) -> np.ndarray:
    return np.memmap(path, kind, "r")


@dataclass(frozen=True)
class HashArrays:
    """Sorted keys and their values: files in order of their keys, with first key and place."""

    files: tuple[str, ...]
    firsts: tuple[int, ...]
    starts: tuple[int, ...]
    size: int
    columns: tuple[tuple[str, str], ...]

    def find(self, keys: np.ndarray, columns: tuple[str, ...]) -> list[np.ndarray]:
        """Values of ``columns`` for each key, 0 where it is missing. ``place`` is the key's
        rank among all keys, and the number of keys where it is missing."""
        kinds = dict(self.columns)
        wanted, back = np.unique(keys, return_inverse=True)
        found = {c: np.full(len(wanted), self.size) if c == "place" else np.zeros(len(wanted), kinds[c]) for c in columns}
        cuts = [0, *np.searchsorted(wanted, np.array(self.firsts[1:], np.int64)), len(wanted)]
        for file, start, lo, hi in zip(self.files, self.starts, cuts, cuts[1:], strict=False):
            if lo == hi:
                continue
            held = _mapped(f"{file}.key", "i8")
            at = np.minimum(np.searchsorted(held, wanted[lo:hi]), len(held) - 1)
            hit = np.flatnonzero(held[at] == wanted[lo:hi])
            for c in columns:
                found[c][lo + hit] = start + at[hit] if c == "place" else _mapped(f"{file}.{c}", kinds[c])[at[hit]]
        return [found[c][back] for c in columns]


def write(df: DataFrame, purpose: str) -> HashArrays:
    """Write ``df`` (``key`` long, unique, then columns of numbers) to the shared folder."""
    columns = tuple((f.name, {"bigint": "i8", "double": "f8"}[f.dataType.simpleString()]) for f in df.schema[1:])
    folder = local_path(fresh_dir(df.sparkSession, purpose))

    def store(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.makedirs(folder, exist_ok=True)
        file, first, n = f"{folder}/{uuid.uuid4().hex}", None, 0  # a task that runs twice leaves two files; one counts
        for batch in batches:
            if len(batch):
                first = int(batch["key"].iloc[0]) if first is None else first
                n += len(batch)
                for name, kind in (("key", "i8"), *columns):
                    with open(f"{file}.{name}", "ab") as out:
                        batch[name].to_numpy(kind).tofile(out)
        yield pd.DataFrame({"file": [file], "first": [first], "n": [n]})[:n]

    files = saved(df.repartitionByRange("key").sortWithinPartitions("key")
                  .mapInPandas(store, "file string, first long, n long"), f"{purpose}-files").orderBy("first").toPandas()
    return HashArrays(tuple(files["file"]), tuple(map(int, files["first"])), tuple(map(int, files["n"].cumsum() - files["n"])),
                      int(files["n"].sum()), columns)
