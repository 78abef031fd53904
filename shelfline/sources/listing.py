"""Object inventory of a file-system root as a listing DataFrame.

Spark's ``binaryFile`` source lists every file below a root; selecting only
``path``, ``length`` and ``modificationTime`` keeps it from reading any file
content.  It omits zero-byte files and names starting with ``_`` or ``.``,
so a listing kept by the object store itself is more complete; the inventory
operators accept either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.keys import strip_scheme
from shelfline.sources.deliveries import root_path


def list_objects(spark: SparkSession, root: str, bucket: str) -> DataFrame:
    """``(bucket, object_key, size, last_modified)`` for every file below
    ``root``; keys are relative to the root and never decoded."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length", "modificationTime")
    )
    prefix = root_path(root) + "/"
    path = strip_scheme(F.col("path"))
    key = F.when(path.startswith(prefix), path.substr(len(prefix) + 1, 1 << 30)).otherwise(path)
    return files.select(
        F.lit(bucket).alias("bucket"),
        key.alias("object_key"),
        F.col("length").alias("size"),
        F.col("modificationTime").alias("last_modified"),
    )
