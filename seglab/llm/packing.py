"""Packing documents into token sequences of a fixed capacity with little padding.

Only whole-number lengths up to the capacity matter, so their histogram is all that the
plan needs. Large lengths are rounded up within groups of equal cardinality (linear
grouping), a linear program over the few sizes picks how many sequences hold which
combination, the real lengths take the places of the rounded ones, and the small pieces
and leftovers go best-fit into the gaps. Spark then gives each piece its place by its rank
among the pieces of its length.
"""

from __future__ import annotations

import bisect
import os
import string
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seglab.llm.common import saved

SEPARATOR = np.array([0], dtype="<u4").tobytes()
CACHED_WORDS = 400_000
#: Few large calls of the tokenizer cost half as much as one call for each text.
TEXTS_AT_ONCE, WORDS_AT_ONCE = 1000, 20_000
#: Words that the tokenizer gets as one text, with a stop after each.
WORDS_IN_ROW = 100
#: Up to the end of Cyrillic, all libraries agree on what a letter is.
LAST_LETTER = "\u052f"
GROUPS = 300
#: Lengths above this share of the capacity are large.
LARGE = 0.4


class WordEncoder:
    """Token ids of whole texts, encoding each distinct word once.

    For tokenizers that ignore case, drop white space and part letters from digits and
    punctuation. Words are kept without the marks that end them, as most differ only in those.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core to itself
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        whole, *parts = self._ids(["Ab c.5", "ab", "c", ".5"])
        if whole != b"".join(parts):
            raise ValueError(f"{tokenizer_file} tells cases apart or joins words with what follows them")
        self.stop, = self._ids(["."])
        # special tokens stay in one piece
        ends = {token.content[-1] for token in self.tokenizer.get_added_tokens_decoder().values()}
        self.marks = "".join(set(string.punctuation + string.digits) - ends)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _ids(self, words: list[str]) -> list[bytes]:
        return [np.array(c.ids, dtype="<u4").tobytes() for c in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _ids_of_words(self, words: list[str]) -> list[bytes]:
        """The same as ``_ids``, but faster for many words."""
        if any("." in word for word in words):
            dotted = [word for word in words if "." in word]
            plain = [word for word in words if "." not in word]
            ids = dict(zip(dotted + plain, self._ids(dotted) + self._ids_of_words(plain), strict=True))
            return [ids[word] for word in words]
        rows = b"".join(self._ids([" . ".join([*words[at:at + WORDS_IN_ROW], ""]) for at in range(0, len(words), WORDS_IN_ROW)]))
        ends = 4 * np.flatnonzero(np.frombuffer(rows, "<u4") == np.frombuffer(self.stop, "<u4"))
        if len(ends) != len(words):  # a word has the id of a stop
            return self._ids(words)
        return [rows[start:end] for start, end in zip([0, *(ends + 4).tolist()], ends.tolist())]

    def _parts(self, word: str) -> tuple[str, str]:
        """The word in lower case and the marks after it."""
        stem = word.rstrip(self.marks)
        if not stem[-1:].lower().isalpha() or stem[-1] > LAST_LETTER:
            return word, ""
        return stem.lower() if stem.isascii() and stem.isalpha() else stem, word[len(stem):]

    def _learn(self, parts: set[str]) -> None:
        """Make all ``parts`` known. Of the others, those used lately stay."""
        if len(self.known) > CACHED_WORDS:
            self.known, self.older = {}, self.known
        new = []
        for part in parts.difference(self.known):
            if part in self.older:
                self.known[part] = self.older[part]
            else:
                new.append(part)
        for start in range(0, len(new), WORDS_AT_ONCE):
            some = new[start:start + WORDS_AT_ONCE]
            self.known.update(zip(some, self._ids_of_words(some), strict=True))

    def encode(self, texts: Sequence[str | None]) -> Iterator[bytes]:
        """Little-endian unsigned 32-bit ids of each text; none for null."""
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            split = [(text or "").replace("\n", " ").split(" ") for text in texts[at:at + TEXTS_AT_ONCE]]
            parts = {word: (word.lower(), "") if word.isascii() and word.isalpha() else self._parts(word) for word in set().union(*split)}
            self._learn(set().union(*parts.values()))
            ids = {word: self.known[stem] + self.known[marks] for word, (stem, marks) in parts.items()}
            for words in split:
                yield b"".join([ids[word] for word in words])


@cache
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, so that later tasks know the words of earlier ones."""
    return WordEncoder(tokenizer_file)


def cut_documents(docs: DataFrame, tokenizer_file: str, capacity: int) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32``.

    Every document's ids end with id 0, so null and empty texts are one id long. Documents
    longer than ``capacity`` are cut into full pieces and a last one that may be shorter.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encoder.encode(batch["text"].tolist()), strict=True):
                ids += SEPARATOR
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    # ids pass through pandas as text, where a null would turn long ids into doubles
    return (docs.select(F.col("doc_id").cast("string"), "text")
            .mapInPandas(cut, "doc_id string, piece int, start long, length long, ids_crc32 long")
            .withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType)))


@dataclass
class Plan:
    """Runs of equal lengths laid over runs of sequences.

    Each run is (length, first rank, pieces, first sequence, offset): the piece of that
    rank, counted from the first, goes to the sequence at the same distance.
    """

    runs: list[tuple[int, int, int, int, int]] = field(default_factory=list)
    sequences: int = 0


def _configurations(sizes: list[int], demand: list[int], capacity: int) -> list[tuple[list[int], int]]:
    """How many sequences should hold which counts of each size, by column generation."""
    k = len(sizes)
    basis = np.diag([float(capacity // s) for s in sizes])
    need, deepest = np.array(demand, float), capacity // min(sizes)
    for _ in range(40 * k):
        price = np.linalg.solve(basis.T, np.ones(k))
        best, choice = np.zeros(capacity + 1), []
        for _ in range(deepest):  # one more item in the sequence each time
            options = np.full((k + 1, capacity + 1), -np.inf)
            options[k] = best
            for g, size in enumerate(sizes):
                options[g, size:] = best[:capacity + 1 - size] + price[g]
            choice.append(options.argmax(axis=0))
            best = options.max(axis=0)
        if best[capacity] <= 1 + 1e-7:
            break
        column, room = np.zeros(k), capacity
        for taken in reversed(choice):
            if (g := taken[room]) < k:
                column[g] += 1
                room -= sizes[g]
        direction = np.linalg.solve(basis, column)
        amount = np.linalg.solve(basis, need)
        ratio = np.where(direction > 1e-9, amount / np.where(direction > 1e-9, direction, 1), np.inf)
        basis[:, ratio.argmin()] = column
    amount = np.linalg.solve(basis, need)
    return [(basis[:, j].astype(int).tolist(), int(amount[j] + 1e-6)) for j in range(k) if amount[j] >= 1]


def plan_sequences(histogram: dict[int, int], capacity: int) -> Plan:
    """Lay out ``histogram[length]`` pieces of each length in few sequences."""
    plan, left, rank = Plan(), dict(histogram), dict.fromkeys(histogram, 0)
    gaps: dict[int, list[tuple[int, int]]] = {}  # room -> runs of sequences (first, number)

    def put(length: int, n: int, first: int, room: int) -> None:
        plan.runs.append((length, rank[length], n, first, capacity - room))
        rank[length] += n
        left[length] -= n

    large = sorted((s for s in histogram if LARGE * capacity < s < capacity), reverse=True)
    total, groups, held = sum(histogram[s] for s in large), [[]], 0
    for size in large:
        if groups[-1] and held >= total * len(groups) / GROUPS:
            groups.append([])
        groups[-1].append(size)
        held += histogram[size]
    if large:
        demand = [sum(histogram[s] for s in group) for group in groups]
        for counts, n in _configurations([group[0] for group in groups], demand, capacity):
            runs = [(capacity, plan.sequences, n)]
            plan.sequences += n
            for group, count in zip(groups, counts, strict=True):
                for _ in range(count):
                    filled = []
                    for room, first, width in runs:
                        for size in group:
                            take = min(width, left[size])
                            if take:
                                put(size, take, first, room)
                                filled.append((room - size, first, take))
                                first, width = first + take, width - take
                        if width:
                            filled.append((room, first, width))
                    runs = filled
            for room, first, width in runs:
                gaps.setdefault(room, []).append((first, width))

    rooms = sorted(gaps)
    for size in sorted(left, reverse=True):
        while left[size]:
            at = bisect.bisect_left(rooms, size)
            if at == len(rooms):
                width = -(-left[size] // (capacity // size))
                room, first = capacity, plan.sequences
                plan.sequences += width
            else:
                room = rooms[at]
                first, width = gaps[room].pop()
                if not gaps[room]:
                    del gaps[room], rooms[at]
            each = min(room // size, left[size])
            full = min(width, left[size] // each)  # these sequences take ``each`` pieces
            for i in range(each):
                put(size, full, first, room - i * size)
            for now, start, n in ((room - each * size, first, full), (room, first + full, width - full)):
                if n and now:
                    if now not in gaps:
                        bisect.insort(rooms, now)
                    gaps.setdefault(now, []).append((start, n))
    return plan


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """Place every document (doc_id, text) in sequences of at most ``capacity`` ids.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``. Repeated rows are packed as often as they occur. Offsets in a sequence leave
    no gap. The plan on the driver holds at most one count per length.
    """
    spark = docs.sparkSession
    pieces = saved(cut_documents(docs, tokenizer_file, capacity), "packing-pieces")
    # equal lengths are ranked in slices, so that no task ranks all pieces of one length
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["doc_id", "piece", "ids_crc32"]
    sliced = pieces.withColumn("slice", F.pmod(F.xxhash64(*order), F.lit(slices)))
    sizes = saved(sliced.groupBy("length", "slice").agg(F.count("*").alias("n")), "packing-sizes")
    histogram = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_sequences(histogram, capacity)
    runs = np.array(sorted(plan.runs), dtype=np.int64).reshape(-1, 5)
    shared = spark.sparkContext.broadcast((runs[:, 0] << 44 | runs[:, 1], runs))

    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        keys, runs = shared.value
        run = runs[np.searchsorted(keys, length.to_numpy() << 44 | rank.to_numpy(), side="right") - 1]
        return pd.DataFrame({"sequence_id": run[:, 3] + rank.to_numpy() - run[:, 1], "offset": run[:, 4]})

    before = F.sum("n").over(Window.partitionBy("length").orderBy("slice")) - F.col("n")
    ranked = (sliced.withColumn("within", F.row_number().over(Window.partitionBy("length", "slice").orderBy(*order)))
              .join(sizes.select("length", "slice", before.alias("before")), ["length", "slice"])
              .withColumn("place", F.pandas_udf(place, "sequence_id long, offset long")(
                  "length", F.col("before") + F.col("within") - 1)))
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
