"""Mix sources to target weights by repeating and sampling documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.texts import word_count
from shelfline.session import materialize

#: Weights of the sources in order, repeated.
WEIGHTS = (5.0, 2.0, 1.0)
#: A source is repeated this often at most.
REPEATS = 3
#: Seeds tried for each source; the one whose mix comes nearest the target is used.
SEEDS = 16


def targets(sources: DataFrame, weights=WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """Add ``target`` to one row for each ``source`` with its ``source_size``.

    Sources in code-point order, null last, take the weights in turn.  The
    targets share the total size by weight; a target stops at ``repeats``
    times its source's size and the others share the rest.  In the order of
    cap to weight, the sources that stop are a prefix: a source stops if its
    cap is at most its share of what the ones before it left.
    """
    everything = Window.orderBy(F.col("source").isNull(), "source")
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(F.lit(0))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(everything) - 1) % len(weights) + 1)
    ranked = sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(repeats))
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    shares = ranked.withColumn("level", left / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    stopped = shares.withColumn("free", F.col("cap") > F.col("weight") * F.col("level"))
    level = F.min(F.when(F.col("free"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(whole)["level"]
    target = F.when(F.col("free"), F.least("cap", F.col("weight") * level)).otherwise(F.col("cap"))
    return stopped.withColumn("target", target).select("source", "source_size", "target")


def copies(rate: Column, seed: Column, *key: Column) -> Column:
    """floor(rate) copies, and one more with the fraction's probability; the
    draw is a hash of the seed and the key, so reruns agree."""
    draw = F.pmod(F.xxhash64(seed, *key), F.lit(1 << 40)) / float(1 << 40)
    return F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")


def measure(docs: DataFrame, weights=WEIGHTS, repeats: int = REPEATS) -> tuple[DataFrame, DataFrame]:
    """Stored sizes ``(doc_id, source, size)`` of all rows, and one row for
    each source: ``source, source_size, target``, the ``rate`` at which its
    documents are repeated and the ``seed`` of their draws.

    For each source the copies are summed under a few seeds before the
    shuffle, and the seed that comes nearest the target is used: small sources
    would otherwise stray from it.  A source without a word has the rate 1.
    """
    sizes = materialize(docs.select("doc_id", "source", word_count("text").alias("size")), "sizes")
    wanted = targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, repeats)
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(repeats)))).otherwise(F.lit(1.0))
    wanted = materialize(wanted.withColumn("rate", rate), "targets")
    rated = sizes.join(wanted.withColumnRenamed("source", "wanted_source"), F.col("source").eqNullSafe(F.col("wanted_source")))
    sums = [F.sum(F.col("size") * copies(F.col("rate"), F.lit(s), F.col("doc_id"))).alias(f"mix_{s}") for s in range(SEEDS)]
    tried = rated.groupBy("source", "source_size", "target", "rate").agg(*sums)
    nearest = reduce(F.least, [F.struct(F.abs(F.col(f"mix_{s}") - F.col("target")).alias("off"), F.lit(s).alias("seed")) for s in range(SEEDS)])
    return sizes, materialize(tried.select("source", "source_size", "target", "rate", nearest["seed"].alias("seed")), "rates")


def plan_mix(docs: DataFrame, weights=WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """``(doc_id, source, size, source_size, target, copies)`` for each row of
    ``docs``; size is the number of words, 0 for a null text."""
    sizes, rates = measure(docs, weights, repeats)
    rated = sizes.join(rates.withColumnRenamed("source", "rated_source"), F.col("source").eqNullSafe(F.col("rated_source")))
    return rated.select("doc_id", "source", "size", "source_size", "target", copies(F.col("rate"), F.col("seed"), F.col("doc_id")).alias("copies"))


def mix_documents(docs: DataFrame, weights=WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``plan_mix`` says, with
    the same columns.  Rows meet only the table of sources, so texts stay where
    they are."""
    _, rates = measure(docs, weights, repeats)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    rated = rows.join(rates, F.col("row.source").eqNullSafe(F.col("source")))
    drawn = copies(F.col("rate"), F.col("seed"), F.col("row.doc_id")).cast("int")
    return rated.select("row", F.explode(F.array_repeat(F.lit(0), drawn))).select("row.*")
