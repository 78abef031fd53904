"""Prices over time: periods of unchanged prices, the last price before an offer,
and how far a feed's prices moved."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.operators.deliveries import month_of
from shelfline.operators.prices import with_accepted

PRODUCT = ("brand", "resolution", "size", "os")


def offers(eligible: DataFrame) -> DataFrame:
    """Rows whose size and selling price are both accepted, with their values."""
    checked = with_accepted(eligible.select("brand", "resolution", "os", "size", "selling_price", "day", "file"), ("size", "selling_price"))
    rows = checked.where("size_ok and selling_price_ok")
    return rows.select("day", "file", "brand", "resolution", F.col("size_value").alias("size"), "os", F.col("selling_price_value").alias("selling_price"))


def daily_prices(priced: DataFrame) -> DataFrame:
    """Each product's least price of each folder day.  What follows works on these
    rows: a product has no more of them than the window has days."""
    return priced.groupBy(*PRODUCT, "day").agg(F.min("selling_price").alias("price"))


def price_history(eligible: DataFrame) -> DataFrame:
    """Each product's periods of unchanged price, without gaps or overlaps; the last
    one is open.  Days without an accepted price end no period."""
    days = Window.partitionBy(*PRODUCT).orderBy("day")
    marked = daily_prices(offers(eligible)).withColumn("starts", ~F.lag("price").over(days).eqNullSafe(F.col("price")))
    # The last start so far names the period.
    named = marked.withColumn("valid_from", F.max(F.when(F.col("starts"), F.col("day"))).over(days))
    periods = named.groupBy(*PRODUCT, "valid_from").agg(F.first("price").alias("price"), F.count(F.lit(1)).alias("priced_days"))
    start = F.to_date("valid_from", "yyyyMMdd")
    following = F.lead(start).over(Window.partitionBy(*PRODUCT).orderBy("valid_from"))
    return periods.select(*PRODUCT, start.alias("valid_from"), F.date_sub(following, 1).alias("valid_to"), "price", "priced_days")


def with_last_price(offered: DataFrame, known: DataFrame) -> DataFrame:
    """``offered`` rows with the product's last known price before their day.

    Both sides are reduced to a row for each product and day, which are put in one
    order; the offers then join those few rows, so a product with very many offers
    is never sorted in one place.  Empty text counts as null."""
    blank = {c: F.nullif(c, F.lit("")) for c in ("brand", "resolution", "os")}
    offered, known = offered.withColumns(blank), daily_prices(known.withColumns(blank))
    asked = offered.select(*PRODUCT, "day").distinct().withColumn("price", F.lit(None).cast("long"))
    line = Window.partitionBy(*PRODUCT).orderBy("day", F.col("price").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.last(F.when(F.col("price").isNotNull(), F.struct(F.col("day").alias("last_day"), F.col("price").alias("last_price"))), ignorenulls=True).over(line)
    # On one day the question comes before the price, so only earlier days answer it.
    answers = asked.unionByName(known).withColumn("last", last).where("price is null").select(*[F.col(c).alias(f"_{c}") for c in (*PRODUCT, "day")], "last.*")
    same = [offered[c].eqNullSafe(answers[f"_{c}"]) for c in (*PRODUCT, "day")]
    found = offered.join(answers, same, "left")
    change = (F.col("selling_price") - F.col("last_price")) / F.nullif("last_price", F.lit(0))
    return found.select("day", "file", *PRODUCT, "selling_price", "last_day", "last_price", change.alias("price_change"))


def feed_of(key: str = "source_key"):
    """A delivery's name without its folder and number: ``tv`` for ``20240101/tv_7.csv``."""
    return F.regexp_replace(F.substring_index(key, "/", -1), "(?s)_[0-9].*$", "")


def feed_price_shift(eligible: DataFrame) -> DataFrame:
    """The greatest distance between a feed's price distributions of one month and
    the one before, from 0 to 1.  Rows are counted per price first, and each count
    takes part in two months' comparisons."""
    checked = with_accepted(eligible.select("selling_price", feed_of().alias("feed"), month_of().alias("month")), ("selling_price",))
    counts = checked.where("selling_price_ok").groupBy("feed", "month", F.col("selling_price_value").alias("price")).agg(F.count(F.lit(1)).alias("n"))
    months = counts.groupBy("feed", "month").agg(F.sum("n").alias("listings"))
    order = Window.partitionBy("feed").orderBy("month")
    months = months.withColumns({"previous_month": F.lag("month").over(order), "previous_listings": F.lag("listings").over(order), "next_month": F.lead("month").over(order)})
    own = counts.select("feed", "month", "price", "n", F.lit(0).cast("long").alias("before"))
    earlier = counts.join(months.select("feed", "month", "next_month"), ["feed", "month"]).where("next_month is not null")
    earlier = earlier.select("feed", F.col("next_month").alias("month"), "price", F.lit(0).cast("long").alias("n"), F.col("n").alias("before"))
    both = own.unionByName(earlier).groupBy("feed", "month", "price").agg(F.sum("n").alias("n"), F.sum("before").alias("before"))
    rising = Window.partitionBy("feed", "month").orderBy("price")
    shares = both.withColumns({"n": F.sum("n").over(rising), "before": F.sum("before").over(rising)}).join(months.where("previous_month is not null"), ["feed", "month"])
    gap = F.abs(F.col("n") / F.col("listings") - F.col("before") / F.col("previous_listings"))
    return shares.groupBy("feed", "month", "previous_month", "listings", "previous_listings").agg(F.max(gap).alias("shift"))
