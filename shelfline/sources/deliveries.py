"""Read CSV deliveries from a landing root into landed lines.

Every ``*.csv`` file below the root, at any depth, is read with an explicit
all-string schema named after the delivery header, so nothing is inferred and
dirty cells survive as text for the rules to judge.  The header of each file
is checked against the expected names (``enforceSchema=false``): a delivery
with a changed header fails the read instead of being bound by position.

A line with the wrong number of fields is kept (its cells filled as far as
they go) and gets its real field count in ``n_fields``.  Spark only notices a
wrong width when it parses every column, so the reader turns CSV column
pruning off for the session.

The key of each line is its file's path relative to the root, decoded from
the URI form Spark reports, e.g. ``20240115/a.csv``.
"""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfline.functions.keys import decode_path, strip_scheme
from shelfline.schema import CELL_COLUMNS, DELIVERY_HEADER, LINES_SCHEMA, WELL_FORMED_FIELDS
from shelfline.session import few_listing_tasks

CORRUPT = "_corrupt_record"

DELIVERY_SCHEMA = T.StructType(
    [T.StructField(h, T.StringType(), True) for h in DELIVERY_HEADER] + [T.StructField(CORRUPT, T.StringType(), True)]
)

CSV_OPTIONS = {
    "header": "true",
    # A wrong field count is only detected when every column is parsed.
    "columnPruning": "false",
    "enforceSchema": "false",
    "mode": "PERMISSIVE",
    # Cells may hold line breaks; a file is then read by one task.
    "multiLine": "true",
    "columnNameOfCorruptRecord": CORRUPT,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # An unquoted empty field is null and a quoted one ("") is empty text;
    # the null marker must not be the empty text for the two to differ.
    "nullValue": "\u0000",
}


def root_path(root: str) -> str:
    """Path part of a root URI or local path, without a trailing '/'."""
    parsed = urlparse(root)
    if parsed.scheme and len(parsed.scheme) > 1:
        path = parsed.path
    else:
        path = os.path.abspath(root)
    return path.rstrip("/")


def field_count(line: F.Column) -> F.Column:
    """Number of fields of a raw CSV line: commas outside quoted text, plus one."""
    unquoted = F.regexp_replace(F.regexp_replace(line, r"[\r\n]+$", ""), r'"([^"]|"")*"', "q")
    return (F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1).cast("int")


def key_below(root: str, file_path: F.Column) -> F.Column:
    """A file's path relative to ``root``, from the URI that Spark reports."""
    path, above = decode_path(strip_scheme(file_path)), root_path(root) + "/"
    return F.when(path.startswith(above), path.substr(len(above) + 1, 1 << 30)).otherwise(path)


def delivery_paths(root: str, days: list[str] | None) -> list[str]:
    """What to read: ``root``, or only the folders of ``days`` below it."""
    return [root] if days is None else [f"{root.rstrip('/')}/{d}" for d in days]


def to_lines(raw: DataFrame, root: str) -> DataFrame:
    """Landed lines from a raw delivery read that carries ``_metadata``."""
    # Spark refuses a CSV scan whose only column is the corrupt record, so the
    # count also reads the first cell (appending its empty prefix changes
    # nothing); a query using only n_fields then still scans a data column.
    anchor = F.coalesce(F.col(f"`{DELIVERY_HEADER[0]}`").substr(1, 0), F.lit(""))
    n_fields = F.when(F.col(CORRUPT).isNull(), F.lit(WELL_FORMED_FIELDS)).otherwise(
        field_count(F.concat(F.col(CORRUPT), anchor))
    )
    return raw.select(
        key_below(root, F.col("_metadata.file_path")).alias("source_key"),
        *[F.col(f"`{h}`").alias(c) for h, c in zip(DELIVERY_HEADER, CELL_COLUMNS)],
        n_fields.alias("n_fields"),
    )


def read_deliveries(
    spark: SparkSession, root: str, suffix_glob: str = "*.csv", days: list[str] | None = None
) -> DataFrame:
    """All deliveries below ``root`` as landed lines (source_key, eight cells,
    n_fields).  Only names matching ``suffix_glob`` are read (case-sensitive).

    ``days`` limits the read to those day folders, so only they are listed."""
    paths = delivery_paths(root, days)
    if not paths:
        return spark.createDataFrame([], LINES_SCHEMA)
    reader = (
        spark.read.schema(DELIVERY_SCHEMA)
        .options(**CSV_OPTIONS)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", suffix_glob)
    )
    with few_listing_tasks(spark):
        raw = reader.csv(paths)
    return to_lines(raw.select("*", "_metadata"), root)


def stream_deliveries(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same lines as a stream: each micro-batch holds whole files, and
    the checkpoint records which files were taken, so none is read twice."""
    reader = (
        spark.readStream.schema(DELIVERY_SCHEMA)
        .options(**CSV_OPTIONS)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.csv(root)
    return to_lines(raw.select("*", "_metadata"), root)


def folders(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders directly below ``root``, none if it isn't there,
    through the file system client that Spark reads with."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    client = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in client.listStatus(path) if s.isDirectory()] if client.exists(path) else []


def existing_day_folders(spark: SparkSession, root: str, days: list[str]) -> list[str]:
    """The day folders of ``days`` that exist below ``root``."""
    there = set(folders(spark, root))
    return [d for d in days if d in there]
