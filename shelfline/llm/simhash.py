"""Near-duplicate documents by SimHash fingerprints.

Documents whose 64-bit fingerprints differ in few bits are linked, and linked
documents form groups.  Candidates come from a general pigeonhole argument:
the bits are dealt into parts, each part gets a number of differing bits it
tolerates, and two fingerprints within the distance must meet in a part.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations, repeat
from math import comb

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.graphs import connected_components
from shelfline.llm.texts import map_rows
from shelfline.session import materialize

BITS = 64
#: Shingles counted at once, so that one very long text needs little memory.
BLOCK = 1 << 16
#: Fingerprints that are compared with each other directly; larger candidate groups are first split on more bits.
GROUP = 512


def simhash(text: str | None, shingle: int = 3) -> int:
    """Fingerprint of one text as a signed 64-bit number.

    A-Z are lower-cased, words end at ASCII white space, and a bit is set when
    more than half of the shingles' hashes have it.  A text with fewer words
    than a shingle is one shingle; one without words (or null) gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else iter([b" ".join(words)])
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(42))
    total = max(1, len(words) - shingle + 1)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, total, BLOCK):
        block = np.fromiter(hashes, np.uint64, min(BLOCK, total - at))
        counts += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view(np.int64)[0])


def with_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, digest, simhash)`` for each row of ``docs``; the digest is a
    hash of the whole text, which tells apart rows that share an id."""
    return map_rows(
        docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("digest"), "text"),
        lambda ids, digests, texts: {"doc_id": ids, "digest": digests, "simhash": [simhash(t, shingle) for t in texts]},
        "doc_id long, digest long, simhash long",
    )


def bit_parts(prints: DataFrame, parts: int) -> list[list[int]]:
    """Deal the 64 bits into parts of nearly equal size with correlated bits
    together, so that what the other parts tell is as independent as it can be.
    The correlations are sums over all fingerprints (64 x 64 numbers)."""

    def products(batches):
        import pyarrow as pa

        total = np.zeros((BITS, BITS))
        for batch in batches:
            bits = np.unpackbits(batch.column(0).to_numpy().view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            signs = 2.0 * bits - 1
            total += signs.T @ signs
        a, b = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_pydict({"a": a.astype(np.int32), "b": b.astype(np.int32), "s": total.ravel()})

    together = np.zeros((BITS, BITS))
    for a, b, s in prints.select("simhash").mapInArrow(products, "a int, b int, s double").groupBy("a", "b").agg(F.sum("s")).collect():
        together[a, b] = abs(s) if a != b else 0
    left, dealt = set(range(BITS)), []
    for k in range(parts):
        part = [max(sorted(left), key=lambda i: together[i].sum())]
        left.remove(part[0])
        while len(part) < (BITS - sum(map(len, dealt))) // (parts - k):
            part.append(max(sorted(left), key=lambda i: together[i, part].sum()))
            left.remove(part[-1])
        dealt.append(sorted(part))
    return dealt


def mask_of(bits) -> int:
    """The bits as a signed 64-bit mask."""
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def thresholds(candidates: list[list[float]], distance: int) -> list[int]:
    """``candidates[p][e + 1]`` estimates the pairs that part ``p`` yields
    when it tolerates ``e`` differing bits (-1: the part isn't probed), plus the
    rows that probing takes.
    Returns the thresholds with the fewest candidates among those that miss
    no pair, whose sum is ``distance - parts + 1``."""

    @lru_cache(None)
    def best(part: int, total: int) -> tuple[float, tuple[int, ...]]:
        if part == len(candidates):
            return (0.0 if total == 0 else float("inf")), ()
        options = []
        for e in range(-1, distance + 1):
            cost, rest = best(part + 1, total - e)
            options.append((candidates[part][e + 1] + cost, (e, *rest)))
        return min(options)

    return list(best(0, distance - len(candidates) + 1)[1])


def first_masks(prints: DataFrame, distance: int) -> list[int]:
    """The masks to probe all fingerprints with: two of them within the
    distance agree on all bits of at least one mask."""
    parts = bit_parts(prints, distance + 1)
    ones = prints.agg(F.count("*"), *[F.sum(F.getbit("simhash", F.lit(b))) for b in range(BITS)]).first()
    share = [(n or 0) / max(1, ones[0]) for n in ones[1:]]
    values = prints.select(F.explode(F.array(*[F.lit(mask_of(p)) for p in parts])).alias("mask"), "simhash")
    equal = values.groupBy("mask", F.col("simhash").bitwiseAND(F.col("mask")).alias("value")).count()
    pairs = {r[0]: r[1] for r in equal.groupBy("mask").agg(F.sum(F.expr("count * (count - 1D) / 2"))).collect()}
    estimates = []
    for part in parts:
        odds = [2 * share[b] * (1 - share[b]) / max(1e-9, 1 - 2 * share[b] * (1 - share[b])) for b in part]
        ways = [1.0] + [0.0] * distance  # elementary symmetric sums: the odds that exactly e bits differ
        for o in odds:
            for e in range(distance, 0, -1):
                ways[e] += ways[e - 1] * o
        exact = pairs.get(mask_of(part), 0.0) + 1
        probes = [ones[0] * comb(len(part), e) for e in range(distance + 1)]
        estimates.append([0.0, *(exact * sum(ways[: e + 1]) + probes[e] for e in range(distance + 1))])
    return [mask_of(set(part) - set(free)) for part, e in zip(parts, thresholds(estimates, distance)) if e >= 0 for free in combinations(part, e)]


def finer_masks(mask: int, distance: int) -> list[int]:
    """Split the bits outside of ``mask`` into ``distance + 1`` parts and add
    each to it: fingerprints that agree on ``mask`` and are within the distance
    agree on one of the results too."""
    free = [b for b in range(BITS) if not mask >> b & 1]
    return [mask_of([b for b in range(BITS) if mask >> b & 1] + free[k :: distance + 1]) for k in range(distance + 1)]


def close_pairs(prints: DataFrame, distance: int) -> DataFrame:
    """All pairs ``(a, b)`` of distinct fingerprints that differ in at most
    ``distance`` bits (a pair may come more than once).

    Candidates are groups that agree under a mask.  Groups of up to ``GROUP``
    are compared directly; members of larger ones are probed again with finer
    masks, until few bits are free and a group can't be large.
    """
    masks = {m: None for m in first_masks(prints, distance)}
    members = prints.select("simhash", F.explode(F.array(*map(F.lit, masks))).alias("mask"))
    found = None
    while True:
        members = members.withColumn("value", F.col("simhash").bitwiseAND(F.col("mask")))
        sizes = members.groupBy("mask", "value").agg(F.count("*").alias("size")).where("size > 1")
        members = materialize(members.join(sizes, ["mask", "value"]), "candidates")
        few_free = F.lit(BITS) - F.bit_count("mask") <= 9
        direct = members.where((F.col("size") <= GROUP) | few_free)
        left, right = (direct.select("mask", "value", F.col("simhash").alias(n)) for n in "ab")
        near = left.join(right, ["mask", "value"]).where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)).select("a", "b")
        found = near if found is None else found.unionByName(near)
        large = members.where((F.col("size") > GROUP) & ~few_free)
        again = [r[0] for r in large.select("mask").distinct().collect()]  # masks follow from the first few, not from the data's size
        if not again:
            return found
        finer = F.create_map(*[x for m in again for x in (F.lit(m), F.array(*map(F.lit, finer_masks(m, distance))))])
        members = large.select("simhash", F.explode(F.try_element_at(finer, "mask")).alias("mask")).distinct()


def group_members(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """``(doc_id, digest, simhash, component, component_id)`` for each row of
    ``docs``.

    Fingerprints that differ in at most ``distance`` bits link their
    documents; ``component`` is one of the fingerprints of a group and
    ``component_id`` the smallest ``doc_id`` that links lead to.
    Copies share a fingerprint and are one node, so a group of any size costs
    one row.  Null and wordless texts have fingerprint 0 and are linked like
    others; a null ``doc_id`` never names a group unless no member has an id.
    """
    marked = materialize(with_fingerprints(docs, shingle), "fingerprints")
    prints = materialize(marked.groupBy("simhash").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(close_pairs(prints.select("simhash"), distance))
    grouped = prints.join(groups.withColumnRenamed("node", "simhash"), "simhash", "left").withColumn("component", F.coalesce("component", "simhash"))
    grouped = materialize(grouped, "groups")
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(grouped.join(names, "component").select("simhash", "component", "component_id"), "simhash")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for each row of ``docs``: its
    fingerprint in hex digits and its group, as ``group_members`` finds it."""
    found = group_members(docs, shingle, distance)
    return found.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """One row of ``docs`` for each group: the one with the smallest
    ``doc_id``.  Rows that share an id but not a text are told apart, so one
    that is no copy stays; equal rows count once."""
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "digest")).alias("first")
    kept = group_members(docs, shingle, distance).groupBy("component").agg(first)
    # One key that is never null serves the join and the removal of equal rows, so texts move once.
    key = lambda doc_id, digest: F.concat_ws(":", F.col(doc_id).cast("long").cast("string"), digest.cast("string")).alias("key")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), key("doc_id", F.xxhash64("text")))
    return rows.join(kept.select(key("first.doc_id", F.col("first.digest"))), "key", "left_semi").dropDuplicates(["key"]).select("row.*")
