"""Data-quality views of landed lines across files, days and brands."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.dates import compact_date
from shelfline.functions.keys import key_day
from shelfline.operators.deliveries import (
    DEFAULT_LOOKBACK_DAYS,
    eligible_lines,
    file_verdicts,
    window_bounds,
)
from shelfline.schema import CELL_COLUMNS


def duplicate_rows(lines: DataFrame, as_of=None, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Rows repeated within one eligible file (all brands), with their count.
    Grouping compares nulls as equal."""
    return (
        eligible_lines(lines, as_of, lookback_days)
        .groupBy("source_key", *CELL_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def redelivered_rows(lines: DataFrame, as_of=None, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Rows found in at least two eligible files, with the first and last
    folder day holding them.  The rows are moved once, to where equal ones meet;
    files are deduplicated and counted there.  Days are compared as numbers, so
    that neither aggregation sorts."""
    per_file = eligible_lines(lines, as_of, lookback_days).select(*CELL_COLUMNS, "source_key").repartition(*CELL_COLUMNS).distinct()
    day = key_day("source_key").cast("int")
    return (
        per_file.groupBy(*CELL_COLUMNS)
        .agg(F.count(F.lit(1)).alias("files"), F.min(day).alias("first_day"), F.max(day).alias("last_day"))
        .where(F.col("files") >= 2)
        .withColumns({c: F.lpad(F.col(c).cast("string"), 8, "0") for c in ("first_day", "last_day")})
    )


def canonical_brand(brand) -> F.Column:
    """Brand text without surrounding white space, lower-cased (Unicode)."""
    c = F.col(brand) if isinstance(brand, str) else brand
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def brand_variants(lines: DataFrame) -> DataFrame:
    """Brand spellings that differ only in case or surrounding white space.

    The per-brand counts are tiny compared with the lines, so the grouping by
    canonical form runs on already aggregated rows."""
    per_brand = (
        lines.select("brand")
        .where(F.col("brand").isNotNull())
        .groupBy("brand")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("canonical", canonical_brand("brand"))
        .where(F.col("canonical") != F.lit(""))
    )
    shared = per_brand.groupBy("canonical").agg(F.count(F.lit(1)).alias("spellings")).where("spellings >= 2")
    return per_brand.join(shared, "canonical", "left_semi").select("brand", "canonical", "rows")


def daily_brand_counts(lines: DataFrame, as_of=None, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Rows and files per folder day and exact brand text, before admission."""
    return (
        eligible_lines(lines.select("source_key", "brand"), as_of, lookback_days)
        .groupBy("day", "brand")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("source_key").alias("files"))
    )


def missing_delivery_days(lines: DataFrame, brand: str, as_of=None, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Calendar days of the window with no admitted file of the brand, and
    the latest earlier day that had one.

    The calendar has ``lookback_days + 1`` rows whatever the data size, so the
    ordered window over it is bounded."""
    start, end = window_bounds(as_of, lookback_days)
    spark = lines.sparkSession
    admitted_days = (
        file_verdicts(lines, brand, as_of, lookback_days)
        .where("admitted")
        .select(compact_date("day").alias("day"))
        .distinct()
        .withColumn("has_delivery", F.lit(True))
    )
    calendar = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    flagged = calendar.join(admitted_days, "day", "left")
    ordered = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    prev = F.max(F.when(F.col("has_delivery"), F.col("day"))).over(ordered)
    return flagged.withColumn("previous_day", prev).where(F.col("has_delivery").isNull()).select("day", "previous_day")
