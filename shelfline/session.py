"""Session-level settings the jobs rely on."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared work folder: the context's checkpoint directory or
    ``spark.checkpoint.dir``.  Without one, a session in local mode gets a
    fresh folder of its own machine; on a cluster, where executors could not
    see such a folder, this is an error."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise RuntimeError("no shared folder: set spark.checkpoint.dir")
        root = tempfile.mkdtemp(prefix="shelfline-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def few_listing_tasks(spark: SparkSession, tasks: int = 64) -> Iterator[None]:
    """Spark lists folders and files in up to 10,000 tasks, one for each.  Where they
    are many and small, starting the tasks takes far longer than the listing."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(tasks, int(before))))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path below the shared root for one run."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df, purpose: str, by: tuple[str, ...] = ()):
    """Write ``df`` once as Parquet below the shared folder and read it back.

    Used for results that are reused several times (per-file verdicts,
    flagged rows feeding several writes): the plan runs once, the lineage
    back to the scan is cut, and the copy survives the loss of executors.
    (``Dataset.checkpoint`` would compute an uncached plan twice.)  A reader that
    wants one value of the columns ``by`` reads only its rows."""
    spark = df.sparkSession
    path = new_run_folder(spark, purpose)
    (df.write.partitionBy(*by) if by else df.write).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
