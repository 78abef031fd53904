"""Readers for tables stored as one Parquet dataset per name under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.schema import LINES_SCHEMA


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` as a DataFrame (scan is lazy and pruned)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, folder: str, name: str = "tv_listings") -> DataFrame:
    """A stored landed-lines table, checked against the expected columns."""
    df = read_table(spark, folder, name)
    missing = [f.name for f in LINES_SCHEMA.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{name} lacks landed-line columns {missing}")
    return df.select(*[f.name for f in LINES_SCHEMA.fields])
