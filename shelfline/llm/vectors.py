"""Exact top-k inner products through an impact-ordered index.

Rows are indexed in blocks.  A block keeps its vectors' components in segments
by quantised impact.  Queries add up segments from the highest impact down and
stop once every row that can't be in the answer is proven out; possible members
are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a block, at most about.
BLOCK = 8192
#: Queries searched together; a task holds a few numbers for each of them and each row of a block.
QUERIES = 512


def to_integers(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(vector.isNotNull() & F.forall(vector, finite), F.lit(False))


class Index:
    """Postings of one block of integer vectors, by descending impact.

    The impact of a component is its magnitude, quantised to powers of two.  A
    segment holds the components of one impact, as a matrix that is zero
    elsewhere, and how long the rest of each row still is.
    """

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids, self.rows = ids, rows
        impact = np.frexp(np.abs(rows).astype(float))[1]
        rest = (rows.astype(float) ** 2).sum(axis=1)
        self.segments = []
        for level in sorted(set(impact.ravel().tolist()), reverse=True):
            part = np.where(impact == level, rows, 0).astype(float)
            rest = rest - (part**2).sum(axis=1)
            self.segments.append((part.T, np.sqrt(rest)))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query ids, row ids and scores: for each query the best ``k`` rows
        but its own; ties go to the smaller id."""
        own = query_ids[:, None] == self.ids
        sums, possible = np.where(own, -np.inf, 0.0), ~own
        lengths = np.sqrt((queries.astype(float) ** 2).sum(axis=1))[:, None]
        k = min(k, len(self.ids))
        for part, rest in self.segments:
            sums += queries @ part
            reach = lengths * rest * (1 + 1e-9)  # what is left of a row can change its sum by no more
            certain = np.partition(sums - reach, -k, axis=1)[:, -k, None]
            possible = (sums + reach >= certain) & ~own
            if possible.sum() <= len(queries) * (k + len(self.ids) // 64):
                break  # every other row is proven to be out
        found = []
        for query_id, query, members in zip(query_ids, queries, possible):
            members = np.flatnonzero(members)
            scores = self.rows[members] @ query
            best = np.lexsort((self.ids[members], -scores))[:k]
            found.append((np.full(len(best), query_id), self.ids[members][best], scores[best]))
        return tuple(np.concatenate(column) for column in zip(*found))


def matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Vectors as rows of ``width`` numbers, by default the longest one's.  Shorter
    ones end in zeros; longer ones are cut."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    width = int(sizes.max(initial=0)) if width is None else width
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    inside = place < width
    out = np.zeros((len(sizes), width), np.int64)
    out[row[inside], place[inside]] = vectors.flatten().to_numpy(zero_copy_only=False)[inside]
    return out


def search_block(k: int):
    """Searches one block, whose rows come first and its queries after them: the rows
    are indexed once, and the queries are read a few at a time."""
    names = ["query_id", "vec_id", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[pa.RecordBatch] = []
        index = None
        for batch in batches:
            count = batch.num_rows - batch.column("asked").true_count
            rows += [batch.slice(0, count)] if count else []
            for at in range(count, batch.num_rows if rows else 0, QUERIES):
                if index is None:
                    block = pa.Table.from_batches(rows).combine_chunks()
                    index = Index(block["vec_id"].to_numpy(), matrix(block["vector"].combine_chunks()))
                asked = batch.slice(at, QUERIES)
                # What a query has beyond the longest row meets zeros only.
                found = index.search(asked.column("vec_id").to_numpy(), matrix(asked.column("vector"), index.rows.shape[1]), k)
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in found], names=names)

    return run


def top_k(rows: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row of ``queries`` the
    ``k`` rows with the highest inner product, or all if there are fewer.

    Both tables have ``vec_id`` and ``vector``, an array of integers small
    enough for their products' sum to be a long; null vectors have to be left out
    before.  A row with the query's id is its own and left out; ties go to the
    smaller id.  Each row is sent to one block and indexed once; the queries stream
    past every block, in a task of bounded memory.
    """
    spark = rows.sparkSession
    blocks = max(ceil(rows.count() / BLOCK), int(spark.conf.get("spark.sql.shuffle.partitions")))
    own = F.pmod(F.xxhash64("vec_id", F.lit("row")), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    vector = F.col("vector").cast("array<long>").alias("vector")
    left = rows.select(F.col("vec_id").cast("long"), vector, F.lit(False).alias("asked"), own.alias("block"))
    right = queries.select(F.col("vec_id").cast("long"), vector, F.lit(True).alias("asked"), every.alias("block"))
    met = left.unionByName(right).repartitionById(blocks, F.col("block")).sortWithinPartitions("asked")
    best = met.drop("block").mapInArrow(search_block(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
