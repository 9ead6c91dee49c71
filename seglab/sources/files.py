"""File sources and sinks, and the saved-extract cache."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Sequence
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seglab.session import fresh_dir, shared_dir

SUCCESS_MARKER = "_SUCCESS"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_path(spark, path)
    return bool(fs.exists(jpath))


def create_new(spark: SparkSession, path: str) -> bool:
    """Create an empty file, or return False where it exists: of two writers, one succeeds."""
    fs, jpath = _fs_path(spark, path)
    if fs.getScheme() == "file":  # where only the operating system creates files atomically
        local = Path(jpath.toUri().getPath())
        local.parent.mkdir(parents=True, exist_ok=True)
        try:
            local.touch(exist_ok=False)
            return True
        except FileExistsError:
            return False
    try:
        return bool(fs.createNewFile(jpath))
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" in str(error.java_exception):
            return False
        raise


def list_dirs(spark: SparkSession, path: str, files: bool = False) -> list[str]:
    """Paths of the folders in a folder, or of its files; none if it doesn't exist."""
    fs, jpath = _fs_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(jpath) if s.isDirectory() != files)


def is_complete(spark: SparkSession, path: str) -> bool:
    """A written folder counts only once Spark's commit has left its success marker."""
    return path_exists(spark, f"{path}/{SUCCESS_MARKER}")


def cache_key(*parts: object) -> str:
    """Digest of what identifies an extract: source tables, query name and parameters."""
    text = json.dumps([str(p) for p in parts], sort_keys=True)
    return hashlib.sha256(text.encode()).hexdigest()[:20]


def cached_extract(spark: SparkSession, name: str, identity: Sequence[object],
                   build: Callable[[], DataFrame], root: str | None = None, refresh: bool = False) -> DataFrame:
    """Read the saved copy of an extract, or build it, save it and read it back.

    A saved copy is read as it is, even where its input has changed since. ``refresh`` builds
    a new copy from the present input, which counts from then on; if that fails, the copy
    before it still does. Tables that read the copy before it go on doing so.

    The copy lives in ``<root>/<name>-<digest>/<attempt>/`` where the digest covers
    ``identity`` (source paths and the query) and the library version, so two different
    queries, or two versions of one query, never share a copy. A copy counts only when complete (it has Spark's ``_SUCCESS`` marker); an
    incomplete or missing copy is rebuilt into a fresh attempt folder, so a crashed
    write is never read and nothing is deleted. Reading the copy back cuts the lineage.
    """
    from seglab import __version__
    root = root or f"{shared_dir(spark)}/extracts"
    base = f"{root}/{name}-{cache_key(name, __version__, *identity)}"
    attempts = list_dirs(spark, base)
    if not refresh:
        for attempt in reversed(attempts):
            if is_complete(spark, attempt):
                return spark.read.parquet(attempt)
    target = f"{base}/{len(attempts):08d}-{uuid.uuid4().hex}"
    build().write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def saved_in(extract: DataFrame) -> str:
    """The folder of a saved extract. Each copy has its own, so this tells copies apart."""
    return extract.inputFiles()[0].rsplit("/", 1)[0]


def keyed_scan(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Check that the key columns are never null and never repeated; fail otherwise.

    One grouped count (combined map-side) finds either fault: null keys fall into one
    group of their own, and a repeated key has a count above one. Only the first faulty
    group is fetched.
    """
    key = list(key)
    any_null = F.exists(F.array(*[F.col(k).isNull() for k in key]), lambda x: x)
    bad = df.groupBy(*key).count().where((F.col("count") > 1) | any_null).limit(1).collect()
    if bad:
        row = bad[0]
        if any(row[k] is None for k in key):
            raise ValueError(f"key {key} has a null value")
        raise ValueError(f"key {key} has a repeated value")
    return df


def read_delimited(spark: SparkSession, path: str, schema: T.StructType | None = None,
                   sep: str = ",", strict: bool = True) -> DataFrame:
    """Read delimited text with a header line.

    With a declared ``schema`` nothing is inferred, and in strict mode a row that does not
    parse fails the job, whichever columns are read. Without one, types are inferred and whole-number columns are
    widened to bigint.
    """
    reader = (spark.read.option("header", True).option("sep", sep)
              .option("mode", "FAILFAST" if strict else "PERMISSIVE")
              .option("escape", '"').option("nullValue", "").option("emptyValue", _EMPTY_MARK)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
              .option("dateFormat", "yyyy-MM-dd"))
    if schema is not None:
        if isinstance(schema, str):
            schema = T._parse_datatype_string(schema)
        rows = reader.schema(schema).csv(path)
        if strict:  # Spark parses only the columns in use, so this uses them all
            rows = rows.where(F.abs(F.hash(*rows.columns).cast("long")) >= 0)
        return _restore_empty(rows)
    df = _restore_empty(reader.option("inferSchema", True).csv(path))
    return df.select([F.col(f.name).cast("bigint").alias(f.name)
                      if isinstance(f.dataType, (T.IntegerType, T.ShortType, T.ByteType))
                      else F.col(f.name) for f in df.schema.fields])


# A quoted empty field ("") is read as this marker and turned back into an empty string,
# while an unquoted empty field stays null.
_EMPTY_MARK = "\u0000"


def _restore_empty(df: DataFrame) -> DataFrame:
    return df.select([F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
                      if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema.fields])


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> str:
    """Write delimited text with a header line; null is an empty field.

    Fields with the separator or quotes are quoted. Spark's commit protocol writes the
    ``_SUCCESS`` marker only after every part file is in place.
    """
    (df.write.mode("errorifexists").option("header", True).option("sep", sep)
     .option("nullValue", "").option("emptyValue", '""').option("quoteAll", False)
     .option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
     .option("dateFormat", "yyyy-MM-dd").csv(path))
    return path


def write_partitioned(df: DataFrame, path: str, column: str) -> str:
    """Write one folder per value of ``column`` (null in its own folder)."""
    df.write.mode("errorifexists").partitionBy(column).parquet(path)
    return path


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned folder back with its declared schema (partition column included)."""
    return spark.read.schema(schema).parquet(path)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    return fresh_dir(spark, purpose)
