"""Delivery selection, lineage, admission and profiling over landed lines.

Every function takes a landed-lines DataFrame (see ``shelfline.schema``) and
returns a lazy DataFrame.  Per-file statistics are single hash aggregations on
``source_key`` with map-side partial aggregation, so a file of any size is
combined before the shuffle; rows of admitted files are found with a
semi-join against the (much smaller) per-file verdicts, which adaptive
execution broadcasts when its measured size allows and otherwise joins with
skew splitting.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.dates import as_date, compact_date, iso_text
from shelfline.functions.keys import key_day, key_file, target_key
from shelfline.schema import CELL_COLUMNS, PUBLISHED_COLUMNS, UNREADABLE_FIELDS, WELL_FORMED_FIELDS

DEFAULT_LOOKBACK_DAYS = 2500

# Verdict reasons, in the order they are checked.
UNREADABLE = "unreadable"
MALFORMED_ROW = "malformed_row"
NO_BRAND_ROWS = "no_brand_rows"
BAD_DATE = "bad_date"


def window_bounds(as_of=None, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> tuple[dt.date, dt.date]:
    """First and last day of the rolling window, both inclusive."""
    end = as_date(as_of)
    return end - dt.timedelta(days=int(lookback_days)), end


def with_lineage(lines: DataFrame) -> DataFrame:
    """Add ``day`` (text before the first '/') and ``file`` (the rest)."""
    return lines.withColumn("day", key_day("source_key")).withColumn("file", key_file("source_key"))


def key_between(start: dt.date, end: dt.date) -> Column:
    """A superset of the window's delivery keys that the Parquet reader can use
    against row-group statistics."""
    key = F.col("source_key")
    return (key >= F.lit(start.strftime("%Y%m%d"))) & (key < F.lit(end.strftime("%Y%m%d") + "0")) & key.endswith(".csv")


def eligible_lines(lines: DataFrame, as_of=None, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Lines of delivery files inside the window, with ``day``, ``file`` and
    ``day_date``.

    A key is eligible when it ends with '.csv' (exact case) and its first
    segment is a real ``yyyyMMdd`` date between ``as_of - lookback_days`` and
    ``as_of``.
    """
    start, end = window_bounds(as_of, lookback_days)
    key = F.col("source_key")
    lo, hi = start.strftime("%Y%m%d"), end.strftime("%Y%m%d")
    day = key_day(key)
    # Eight-digit day texts compare like their dates, so the window is a
    # string range; parsing only rejects impossible dates such as 20230230.
    in_window = day.rlike("^[0-9]{8}$") & (day >= F.lit(lo)) & (day <= F.lit(hi))
    return (
        lines.where(key_between(start, end))
        .withColumn("day", day)
        .where(in_window)
        .withColumn("day_date", F.try_to_date(F.col("day"), "yyyyMMdd"))
        .where(F.col("day_date").isNotNull())
        .withColumn("file", key_file(key))
    )


def delivery_window(lines: DataFrame, as_of=None, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """One row per eligible key: ``source_key, day, day_date``."""
    return (
        eligible_lines(lines.select("source_key"), as_of, lookback_days)
        .groupBy("source_key")
        .agg(F.first("day").alias("day"), F.first("day_date").alias("day_date"))
    )


def path_lineage(lines: DataFrame) -> DataFrame:
    """One row per distinct key with its day, file and publish target."""
    keys = lines.select("source_key").distinct()
    day, file = key_day("source_key"), key_file("source_key")
    return keys.select("source_key", day.alias("day"), file.alias("file"), target_key(day, file).alias("target_key"))


def brand_match(brand: str) -> Column:
    """Exact, case- and space-sensitive brand equality; null never matches
    (the comparison is null there, which filters and conditional counts
    treat as false).  A plain equality reaches the Parquet scan as a pushed
    filter."""
    if brand is None:
        raise ValueError("brand must be given")
    return F.col("brand") == F.lit(brand)


def judged_by(*brands: str) -> Column:
    """Lines that can change what is published for the brands: their own rows, and
    lines of the wrong width of any brand."""
    return F.col("brand").isin(*brands) | (F.col("n_fields") != WELL_FORMED_FIELDS)


def bad_date(brand: str) -> Column:
    """A brand row whose date is present but not a real ``yyyyMMdd`` date."""
    d = F.col("date")
    return brand_match(brand) & d.isNotNull() & (d != F.lit("")) & compact_date(d).isNull()


def verdict_reason(malformed_rows: Column, brand_rows: Column, bad_date_rows: Column, unreadable: Column | None = None) -> Column:
    return (
        F.when(F.lit(False) if unreadable is None else unreadable, F.lit(UNREADABLE))
        .when(malformed_rows > 0, F.lit(MALFORMED_ROW))
        .when(brand_rows == 0, F.lit(NO_BRAND_ROWS))
        .when(bad_date_rows > 0, F.lit(BAD_DATE))
    )


def _verdict_aggs(brand: str) -> list[Column]:
    return [
        F.bool_or(F.col("n_fields") == UNREADABLE_FIELDS).alias("unreadable"),
        F.count_if(F.col("n_fields") != WELL_FORMED_FIELDS).alias("malformed_rows"),
        F.count_if(brand_match(brand)).alias("brand_rows"),
        F.count_if(bad_date(brand)).alias("bad_date_rows"),
    ]


def file_verdicts(lines: DataFrame, brand: str, as_of=None, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Whole-file admission verdict of every eligible delivery.

    Columns: source_key, day, file, malformed_rows, brand_rows, bad_date_rows,
    admitted, reason.  A file is rejected when it couldn't be read, for a line
    of the wrong width (any brand), for having no row of the brand, or for a brand row with a
    malformed date, checked in that order.
    """
    start, end = window_bounds(as_of, lookback_days)
    # Lines are counted by key first, so that each key is taken apart once and not once a line.
    counted = lines.where(key_between(start, end)).groupBy("source_key").agg(*_verdict_aggs(brand))
    per_file = eligible_lines(counted, as_of, lookback_days).select("source_key", "day", "file", *counted.columns[1:])
    reason = verdict_reason(F.col("malformed_rows"), F.col("brand_rows"), F.col("bad_date_rows"), F.col("unreadable"))
    return per_file.withColumn("reason", reason).withColumn("admitted", F.col("reason").isNull()).drop("unreadable")


def brand_admissions(eligible: DataFrame) -> DataFrame:
    """``(source_key, day, day_date, brand)`` for every brand text that a file
    of the eligible lines is admitted for, in one aggregation."""
    d = F.col("date")
    bad = d.isNotNull() & (d != F.lit("")) & compact_date(d).isNull()
    counts = eligible.groupBy("source_key", "day", "day_date", "brand").agg(
        F.count_if(F.col("n_fields") != WELL_FORMED_FIELDS).alias("malformed"), F.count_if(bad).alias("bad")
    )
    of_file = counts.withColumn("malformed", F.sum("malformed").over(Window.partitionBy("source_key")))
    return of_file.where("malformed = 0 and bad = 0 and brand is not null").select("source_key", "day", "day_date", "brand")


def month_of(day: str = "day") -> Column:
    """``yyyy-MM`` of a folder day."""
    return F.concat(F.substring(day, 1, 4), F.lit("-"), F.substring(day, 5, 2))


def admission_gate(lines: DataFrame, brand: str, as_of=None, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    return file_verdicts(lines, brand, as_of, lookback_days).select("source_key", "day", "file", "admitted", "reason")


def rejected_files(lines: DataFrame, brand: str, as_of=None, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    return file_verdicts(lines, brand, as_of, lookback_days).where(~F.col("admitted")).select(
        "source_key", "day", "reason", "malformed_rows", "brand_rows", "bad_date_rows"
    )


def published_rows(
    lines: DataFrame, brand: str, as_of=None, lookback_days: int = DEFAULT_LOOKBACK_DAYS, verdicts: DataFrame | None = None
) -> DataFrame:
    """The brand's rows of every admitted file, cell text unchanged, with
    ``day`` and ``file``; repeated rows keep their multiplicity.

    ``verdicts`` may be given when they were already computed (and, for
    example, checkpointed) for the same parameters."""
    if verdicts is None:
        verdicts = file_verdicts(lines, brand, as_of, lookback_days)
    admitted = verdicts.where("admitted").select("source_key")
    rows = eligible_lines(lines.where(brand_match(brand)), as_of, lookback_days)
    return rows.join(admitted, "source_key", "left_semi").select(*PUBLISHED_COLUMNS, "source_key")


def delivery_profile(lines: DataFrame, brand: str, as_of=None, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Verdict and statistics of every eligible file in one aggregation.

    Files without a row of the brand are still reported.  ``unique_rows``
    counts distinct brand rows over the eight cells with nulls equal.
    """
    is_b = brand_match(brand)
    d = compact_date("date")
    b_date = F.when(is_b, d)
    profile = (
        eligible_lines(lines, as_of, lookback_days)
        .groupBy("source_key", "day", "file")
        .agg(
            *_verdict_aggs(brand),
            F.count_distinct(F.when(is_b, F.struct(*CELL_COLUMNS))).alias("unique_rows"),
            F.min(b_date).alias("min_date"),
            F.max(b_date).alias("max_date"),
            F.count_if(is_b & d.isNotNull() & (d != F.col("day_date"))).alias("off_day_rows"),
        )
    )
    reason = verdict_reason(F.col("malformed_rows"), F.col("brand_rows"), F.col("bad_date_rows"), F.col("unreadable"))
    return profile.select(
        "source_key",
        "day",
        "file",
        "brand_rows",
        "unique_rows",
        "min_date",
        "max_date",
        "off_day_rows",
        "malformed_rows",
        reason.isNull().alias("admitted"),
        reason.alias("reason"),
    )


def distinct_dates(lines: DataFrame, brand: str, as_of=None, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Distinct date texts of the brand's rows per eligible file, with counts."""
    return (
        eligible_lines(lines.select("source_key", "brand", "date"), as_of, lookback_days)
        .where(brand_match(brand))
        .groupBy("source_key", "date")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def date_range(lines: DataFrame, brand: str, as_of=None, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Earliest and latest valid date of the brand's rows per file, ISO text."""
    d = compact_date("date")
    return (
        eligible_lines(lines.select("source_key", "brand", "date"), as_of, lookback_days)
        .where(brand_match(brand) & d.isNotNull())
        .groupBy("source_key")
        .agg(F.min(d).alias("lo"), F.max(d).alias("hi"))
        .select("source_key", iso_text(F.col("lo")).alias("min_date"), iso_text(F.col("hi")).alias("max_date"))
    )


def unique_row_count(lines: DataFrame, brand: str, as_of=None, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Rows and exact distinct rows of the brand per file; nothing is dropped
    from the published output by this count."""
    return (
        eligible_lines(lines, as_of, lookback_days)
        .where(brand_match(brand))
        .groupBy("source_key")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.struct(*CELL_COLUMNS)).alias("unique_rows"))
    )


def off_day_rows(lines: DataFrame, brand: str, as_of=None, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Files whose brand rows carry valid dates other than their folder day."""
    d = compact_date("date")
    offset = F.datediff(d, F.col("day_date"))
    return (
        eligible_lines(lines.select("source_key", "brand", "date"), as_of, lookback_days)
        .where(brand_match(brand) & d.isNotNull() & (d != F.col("day_date")))
        .groupBy("source_key", "day")
        .agg(
            F.count(F.lit(1)).alias("off_day_rows"),
            F.min(offset).alias("min_offset_days"),
            F.max(offset).alias("max_offset_days"),
        )
    )


def malformed_rows(lines: DataFrame) -> DataFrame:
    """Lines of the wrong width per landed file (any suffix or folder)."""
    return (
        lines.select("source_key", "n_fields")
        .where(F.col("n_fields") != WELL_FORMED_FIELDS)
        .groupBy("source_key", "n_fields")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def normalize_dates(lines: DataFrame) -> DataFrame:
    """Every distinct non-null date text, parsed as ``yyyyMMdd``."""
    d = compact_date("date_text")
    return (
        lines.select(F.col("date").alias("date_text"))
        .where(F.col("date_text").isNotNull())
        .distinct()
        .select(
            "date_text",
            d.alias("parsed"),
            iso_text(d).alias("iso"),
            F.date_format(d, "yyyyMMdd").alias("compact"),
        )
    )


def delivery_scan(lines: DataFrame) -> DataFrame:
    """CSV deliveries (key ending '.csv', exact case) as all-string rows with
    their day, file and a flag for lines of the wrong width."""
    return (
        with_lineage(lines.where(F.col("source_key").endswith(".csv")))
        .select("day", "file", *CELL_COLUMNS, (F.col("n_fields") != WELL_FORMED_FIELDS).alias("malformed"))
    )
