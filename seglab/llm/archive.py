"""Web archives (WARC 1.1) that store every distinct payload once.

Record headers are shuffled by payload digest; each group's first record keeps its payload
as a response, and the others become revisits that refer to it. The archives are written
with fresh headers by Spark's text writer, as gzip files in a new folder.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seglab.llm.common import saved
from seglab.session import fresh_dir

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
READ_BYTES = 1 << 20
#: Keeps archive files well below the 2 GB that one task can read.
RECORDS_PER_FILE = 10_000


def base32_sha1(payload: Column) -> Column:
    """Bare upper-case base32 SHA-1 of a text's UTF-8 bytes."""
    def encode(digests: pd.Series) -> pd.Series:
        return digests.map(lambda d: base64.b32encode(bytes.fromhex(d)).decode())

    return F.pandas_udf(encode, "string")(F.sha1(payload.cast("binary")))


def resolve_revisits(records: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``payload_bytes, payload_digest, record_type, refers_to`` to (record_id, url, payload).

    Of records with equal payloads of at least ``min_bytes`` bytes, the one with the
    smallest id is the response, and so is any row that repeats its id. Null payloads count
    as empty. Only ids, sizes and digests take part in the search for originals.
    """
    payload = F.coalesce("payload", F.lit(""))
    hashed = records.select("record_id", "url", payload.alias("payload"), F.octet_length(payload).cast("long")
                            .alias("payload_bytes"), base32_sha1(payload).alias("payload_digest"))
    headers = saved(hashed.select("record_id", "payload_bytes", "payload_digest"), "archive-headers").where(
        F.col("payload_bytes") >= min_bytes)
    originals = (headers.groupBy("payload_digest").agg(F.min("record_id").alias("refers_to"), F.max("record_id").alias("last"))
                 .where("refers_to < last").drop("last"))
    revisits = saved(headers.join(originals, "payload_digest").where("record_id > refers_to")
                     .select("record_id", "payload_digest", "refers_to").distinct(), "archive-revisits")
    # payloads meet their headers by id too, so copies of a popular page spread over all tasks
    return hashed.join(revisits, ["record_id", "payload_digest"], "left").select(
        "record_id", "url", "payload", "payload_bytes", "payload_digest",
        F.when(F.col("refers_to").isNotNull(), "revisit").otherwise("response").alias("record_type"), "refers_to")


def write_archives(resolved: DataFrame, path: str) -> None:
    """Write resolved records to ``path`` as gzip-compressed WARC files."""
    def header(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"\r\n{name}: "), value.cast("string"))

    revisit = F.col("record_type") == "revisit"
    body = F.when(revisit, HTTP_HEAD).otherwise(F.concat(F.lit(HTTP_HEAD), "payload"))
    # line ends inside an address would break the header
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")
    record = F.concat(
        F.lit("WARC/1.1"), header("WARC-Type", F.col("record_type")),
        header("WARC-Record-ID", F.concat(F.lit("<urn:record:"), F.coalesce(F.col("record_id").cast("string"), F.lit("")), F.lit(">"))),
        header("WARC-Target-URI", url),
        header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        F.when(revisit, F.concat(header("WARC-Refers-To", F.concat(F.lit("<urn:record:"), F.col("refers_to").cast("string"), F.lit(">"))),
                                 header("WARC-Profile", F.lit(PROFILE)))).otherwise(""),
        header("X-Payload-Length", F.col("payload_bytes")),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length(body)), F.lit("\r\n\r\n"), body, F.lit("\r\n\r"))
    # the writer's line end completes the blank lines after each record
    resolved.select(record.alias("value")).write.option("lineSep", "\n").option("compression", "gzip").option(
        "maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_records(compressed: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and content of each record of a gzip-compressed archive, unpacked bit by bit."""
    stream, held, at = zlib.decompressobj(31), bytearray(), 0

    def need(n: int) -> None:
        nonlocal stream, at
        while len(held) < n and at < len(compressed):
            part = compressed[at:at + READ_BYTES]
            held.extend(stream.decompress(part, READ_BYTES))
            at += len(part) - len(stream.unconsumed_tail) - len(stream.unused_data)
            if stream.eof:  # archives may compress each record by itself
                stream = zlib.decompressobj(31)
        if at >= len(compressed) and len(held) < n:
            held.extend(stream.flush())

    while True:
        end = held.find(b"\r\n\r\n")
        while end < 0:
            size = len(held)
            need(size + 1)
            if len(held) == size:
                return
            end = held.find(b"\r\n\r\n", max(0, size - 3))
        headers = dict(line.split(": ", 1) for line in held[:end].decode().split("\r\n")[1:])
        stop = end + 4 + int(headers["Content-Length"])
        need(stop + 4)
        yield headers, bytes(held[end + 4:stop])
        del held[:stop + 4]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of the archives in ``path`` as (record_id, url, payload, payload_bytes,
    payload_digest, record_type, refers_to); ids are text, and a revisit has no payload."""
    columns = ["record_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]

    def bare(record_id: str | None) -> str | None:
        return record_id[len("<urn:record:"):-1] or None if record_id else None

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                for headers, body in parse_records(content):
                    body = body.split(b"\r\n\r\n", 1)[1]
                    revisit = headers["WARC-Type"] == "revisit"
                    rows.append((bare(headers["WARC-Record-ID"]), headers["WARC-Target-URI"],
                                 None if revisit else body.decode(), int(headers["X-Payload-Length"]),
                                 headers["WARC-Payload-Digest"].removeprefix("sha1:"),
                                 "revisit" if revisit else "response", bare(headers.get("WARC-Refers-To"))))
                    size += len(body)
                    if size > READ_BYTES:
                        yield pd.DataFrame(rows, columns=columns, dtype=object)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=columns, dtype=object)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInPandas(
        parse, "record_id string, url string, payload string, payload_bytes long, payload_digest string, "
               "record_type string, refers_to string")


def rewrite(records: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Write ``records`` (record_id, url, payload) as deduplicated archives and read them back."""
    path = fresh_dir(records.sparkSession, "archives")
    write_archives(resolve_revisits(records, min_bytes), path)
    return read_archives(records.sparkSession, path)
