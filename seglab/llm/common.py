"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seglab.session import fresh_dir


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared folder and read it back.

    This cuts the lineage, so a lost executor costs no earlier stage, and gives Spark the
    table's real size when it plans joins.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """CRC-32 of the id's decimal text modulo ``modulus``: a fold that never changes."""
    return F.crc32(doc_id.cast("string")) % modulus


def text_pieces(texts: pd.Series, budget: int, overlap: int = 0) -> Iterator[tuple[list[int], list[str]]]:
    """Deal texts into lists of about ``budget`` characters, with each piece's row number.

    Longer texts are cut into several pieces that share ``overlap`` characters, so the
    arrays built for one list stay small however long a text is.
    """
    rows, pieces, held = [], [], 0
    for row, text in enumerate(texts):
        text = text or ""
        for start in range(0, max(len(text) - overlap, 1), budget):
            piece = text[start:start + budget + overlap]
            rows.append(row)
            pieces.append(piece)
            held += len(piece)
            if held >= budget:
                yield rows, pieces
                rows, pieces, held = [], [], 0
    if rows:
        yield rows, pieces


#: Lower case of every byte, for ASCII letters only.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of true entries starts, and how long it is."""
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    return edges[::2], edges[1::2] - edges[::2]


def packed(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The first ``sizes`` bytes (1 to 8; more count as 8) from each start as one number.

    Numbers order as the bytes do. ``text`` must go on for eight bytes beyond each start.
    """
    words = np.ndarray(len(text) - 7, ">u8", text, strides=(1,))[starts].astype(np.uint64)
    unused = (8 * (8 - np.minimum(sizes, 8))).astype(np.uint64)
    return words >> unused << unused
