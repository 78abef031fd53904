"""Price analytics over rule-accepted values, exact and approximate.

A value is *accepted* when its number rule finds nothing or only rounding
(``precision``); the rounded value is used.  Approximate statistics use
Spark's mergeable sketches (HyperLogLog++ for distinct counts, Greenwald-
Khanna summaries for quantiles), so each task keeps a fixed-size sketch per
group and a hot group never needs its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.operators.deliveries import month_of
from shelfline.operators.rules import PRECISION, NumberRule, fence, staged
from shelfline.schema import CELL_COLUMNS

FEED_NUMBER_RULE = NumberRule("value")


def with_accepted(rows: DataFrame, columns, rule: NumberRule = FEED_NUMBER_RULE) -> DataFrame:
    """Add ``<c>_value`` (rounded, bigint) and ``<c>_ok`` for each column."""
    tmp = "__p_"
    out = staged(rows, [rule.stages(F.col(c), f"{tmp}{c}") for c in columns])
    extra = {}
    for c in columns:
        reason = F.col(f"{tmp}{c}_reason")
        extra[f"{c}_ok"] = reason.isNull() | (reason == F.lit(PRECISION))
        extra[f"{c}_value"] = F.col(f"{tmp}{c}_value")
    out = out.withColumns(extra)
    return fence(out.drop(*[c for c in out.columns if c.startswith(tmp)]), list(extra))


# Rejected values are excluded by conditional aggregates and a filter on the
# aggregated count rather than a row filter: a row filter on the accepted
# flags would be pushed, with the rule expressions inlined, below the
# projection that evaluates them, evaluating every rule twice.


def brand_price_summary(rows: DataFrame) -> DataFrame:
    """Listings and selling-price range per resolution text and size value."""
    acc = with_accepted(rows, ("size", "selling_price"))
    ok = F.col("size_ok") & F.col("selling_price_ok")
    price = F.when(ok, F.col("selling_price_value"))
    return (
        acc.groupBy("resolution", F.when(ok, F.col("size_value")).alias("size"))
        .agg(
            F.count_if(ok).alias("listings"),
            F.min(price).alias("min_price"),
            F.max(price).alias("max_price"),
            F.avg(price).alias("avg_price"),
        )
        .where(F.col("listings") > 0)
    )


def discount_by_resolution(rows: DataFrame) -> DataFrame:
    """Mean markdown (original - selling) / original per resolution."""
    acc = with_accepted(rows, ("selling_price", "original_price"))
    ok = F.col("selling_price_ok") & F.col("original_price_ok") & (F.col("original_price_value") > 0)
    markdown = (F.col("original_price_value") - F.col("selling_price_value")) / F.col("original_price_value")
    return (
        acc.groupBy("resolution")
        .agg(F.count_if(ok).alias("listings"), F.avg(F.when(ok, markdown)).alias("avg_discount"))
        .where(F.col("listings") > 0)
    )


def daily_min_price(rows: DataFrame) -> DataFrame:
    acc = with_accepted(rows, ("size", "selling_price"))
    ok = F.col("size_ok") & F.col("selling_price_ok")
    return (
        acc.groupBy("day", "resolution", F.when(ok, F.col("size_value")).alias("size"))
        .agg(F.min(F.when(ok, F.col("selling_price_value"))).alias("min_price"), F.count_if(ok).alias("listings"))
        .where(F.col("listings") > 0)
    )


def brand_price_index(rows: DataFrame) -> DataFrame:
    """Mean selling price of each brand and month beside the market's for the
    same resolutions and sizes.  Prices are summed per brand and product kind
    first, so the market's means are taken over few rows."""
    acc = with_accepted(rows, ("size", "selling_price")).withColumn("month", month_of())
    ok = F.col("size_ok") & F.col("selling_price_ok")
    kinds = (
        acc.groupBy("month", "brand", "resolution", F.when(ok, F.col("size_value")).alias("size"))
        .agg(F.count_if(ok).alias("n"), F.sum(F.when(ok, F.col("selling_price_value"))).alias("total"))
        .where(F.col("n") > 0)
    )
    kind = Window.partitionBy("month", "resolution", "size")
    priced = kinds.withColumn("market", F.sum("total").over(kind) / F.sum("n").over(kind))
    listings = F.sum("n")
    sums = priced.groupBy("month", "brand").agg(
        listings.alias("listings"),
        (F.sum("total") / listings).alias("avg_price"),
        (F.sum(F.col("market") * F.col("n")) / listings).alias("market_price"),
    )
    return sums.withColumn("price_index", F.col("avg_price") / F.nullif("market_price", F.lit(0.0)))


def row_fingerprint(columns=CELL_COLUMNS):
    """64-bit hash of the cells that also encodes which cells are null, so
    rows differing only in where a null sits hash differently."""
    mask = F.lit(0)
    for i, c in enumerate(columns):
        mask = mask + F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0))
    return F.xxhash64(*[F.col(c) for c in columns], mask)


def approx_unique_rows(rows: DataFrame, keys, log_size: int = 14) -> DataFrame:
    """Exact row count and HyperLogLog distinct-row estimate per key.  A sketch
    grows with its group up to ``2 ** log_size`` bytes, so that many small
    groups stay cheap; its standard error is about ``0.83 / 2 ** (log_size / 2)``."""
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(row_fingerprint(), F.lit(log_size))).cast("double").alias("approx_unique_rows"),
    )


def approx_distinct_listings(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and estimated distinct (brand, resolution, size, os) per day."""
    fp = row_fingerprint(("brand", "resolution", "size", "os"))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(fp, rsd).cast("double").alias("approx_products")
    )


def approx_price_quantiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of accepted selling prices per brand
    text; rank error is at most ``1 / accuracy`` of the group."""
    acc = with_accepted(rows, ("selling_price",)).where("selling_price_ok")
    q = F.percentile_approx("selling_price_value", [0.5, 0.9, 0.99], accuracy)
    return (
        acc.groupBy("brand")
        .agg(F.count(F.lit(1)).alias("listings"), q.alias("q"))
        .select("brand", "listings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def quartiles(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Quartiles ``q`` of the log prices of each group of both ``keys`` (``level`` 0),
    of the first key (1) and of everything (3), from ``listings`` per key and ``price``.

    ``group_listings`` counts all listings, ``n`` those with a price above 0; without
    any, ``q`` is null."""
    sets = [[*keys, "price"], [keys[0], "price"], ["price"]]
    of_price = counts.groupingSets(sets, *keys, "price").agg(F.shiftright(F.grouping_id(), 1).alias("level"), F.sum("listings").alias("listings"))
    group = Window.partitionBy("level", *keys)
    priced = F.when(F.col("price") > 0, F.col("listings")).otherwise(0)
    ranked = of_price.withColumns({"n": F.sum(priced).over(group), "rank": F.sum(priced).over(group.orderBy("price"))})
    reached = [F.min(F.when((F.col("price") > 0) & (F.col("rank") >= part * F.col("n")), F.col("price"))) for part in (0.25, 0.5, 0.75)]
    q = F.when(F.max("n") > 0, F.array(*[F.log(p.cast("double")) for p in reached]))
    return ranked.groupBy("level", *keys).agg(F.sum("listings").alias("group_listings"), F.max("n").cast("double").alias("n"), q.alias("q"))


def price_outlier_flags(rows: DataFrame, fence: float = 3.0, prior: float = 8.0) -> DataFrame:
    """Flag listings whose accepted selling price is implausible for their
    resolution and size.

    Bounds are Tukey fences ``q1 - fence * iqr`` and ``q3 + fence * iqr`` on log
    prices.  A group's quartiles are averaged with those of its resolution, and
    these with those of all listings, where the wider group counts as ``prior``
    listings: large groups follow their own prices, and small ones still have
    bounds.  A price of 0 has no logarithm; it is left out of the quartiles and
    lies below every bound.  Listings are first counted per price, and the quartiles
    of all three levels come from these counts: a task's memory depends on how many
    prices there are, not on how many listings.  The listings are scanned twice
    rather than copied.
    """
    acc = with_accepted(rows, ("size", "selling_price")).where("size_ok AND selling_price_ok")
    keys = ["resolution", "size_value"]
    levels = quartiles(acc.groupBy(*keys, F.col("selling_price_value").alias("price")).agg(F.count(F.lit(1)).alias("listings")), keys)
    everything = F.max(F.when(F.col("level") == 3, F.col("q"))).over(Window.partitionBy(F.lit(0)))
    same = F.struct(F.col("n"), F.col("q"))
    of_resolution = F.max(F.when(F.col("level") == 1, same)).over(Window.partitionBy("resolution", F.col("level") == 3))

    def blended(own: Column, n: Column, wider: Column) -> Column:
        mean = F.zip_with(own, wider, lambda a, b: (a * n + b * prior) / (n + prior))
        return F.coalesce(mean, wider)

    levels = levels.withColumns({"all_q": everything, "wide": of_resolution})
    levels = levels.where("level = 0").withColumn("wide_q", blended(F.col("wide.q"), F.col("wide.n"), F.col("all_q")))
    stats = levels.withColumn("q", blended(F.col("q"), F.col("n"), F.col("wide_q")))
    iqr = F.col("q")[2] - F.col("q")[0]
    bounds = stats.select(
        *keys,
        "group_listings",
        F.round(F.exp(F.col("q")[1]), 2).alias("median_price"),
        F.round(F.exp(F.col("q")[0] - fence * iqr), 2).alias("lower_bound"),
        F.round(F.exp(F.col("q")[2] + fence * iqr), 2).alias("upper_bound"),
    )
    joined = acc.join(bounds, [acc[k].eqNullSafe(bounds[k]) for k in keys]).drop(*[bounds[k] for k in keys])
    price = F.col("selling_price_value")
    outlier = F.coalesce((price <= 0) | (price < F.col("lower_bound")) | (price > F.col("upper_bound")), price <= 0)
    return joined.select(
        "source_key",
        *CELL_COLUMNS,
        F.col("size_value").alias("size_inches"),
        price.alias("price"),
        "group_listings",
        "median_price",
        "lower_bound",
        "upper_bound",
        outlier.alias("outlier"),
    )
