"""Pack tokenised documents into training sequences of a fixed length.

Documents are cut only where they are longer than a sequence.  The pieces are
dealt evenly over tasks, and each task fills sequences by bin completion: it
takes the largest piece left, tries the fillings of the space beside it that
no other filling dominates, and gives a branch up once its waste rules out a
better result than the best one known.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from math import ceil

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.texts import map_rows
from shelfline.llm.tokens import word_ids
from shelfline.session import materialize

#: Pieces that one task packs.  A task leaves about one sequence partly empty.
PIECES = 4096
#: Branches followed beyond one for each piece before the best result so far is taken; the search's only limit.
EFFORT = 1000

PIECE = "doc_id long, piece int, start long, length long, ids binary"


class Stock:
    """How many pieces there are of each length."""

    def __init__(self, lengths, size: int):
        self.count = [0] * (size + 1)
        for n in lengths:
            self.count[n] += 1
        self.total = sum(n * c for n, c in enumerate(self.count))

    def largest(self, most: int) -> int:
        """The largest length up to ``most`` that is left, or 0."""
        while most > 0 and not self.count[most]:
            most -= 1
        return max(most, 0)

    def take(self, lengths, sign: int = 1) -> None:
        for n in lengths:
            self.count[n] -= sign
            self.total -= sign * n


def fillings(space: int, stock: Stock) -> Iterator[tuple[int, ...]]:
    """Every undominated filling of ``space``, those with the least waste first.

    A filling to which a left piece could be added is dominated, so one that wastes
    ``w`` holds all pieces up to ``w``.  The sums that pieces can reach are known
    before each is chosen, so no choice leads nowhere."""
    count = stock.count[: space + 1]
    lengths = [n for n, c in enumerate(count) if c]

    def sums_from(lengths: list[int]) -> list[int]:
        """For each number of lengths, the sums they reach, as bits."""
        sums = [1]
        for n in lengths:
            reached, left, step = sums[-1], count[n], 1
            while left:
                reached |= reached << n * min(step, left)
                left, step = left - min(step, left), 2 * step
            sums.append(reached & (2 << space) - 1)
        return sums

    def exact(left: int, most: int, lengths: list[int], sums: list[int]) -> Iterator[tuple[int, ...]]:
        if not left:
            yield ()
        for k in range(bisect_right(lengths, left, 0, most), 0, -1):
            if not sums[k] >> left & 1:
                return
            n = lengths[k - 1]
            for copies in range(min(count[n], left // n), 0, -1):
                if sums[k - 1] >> left - copies * n & 1:
                    for more in exact(left - copies * n, k - 1, lengths, sums):
                        yield (n,) * copies + more

    def by_waste() -> Iterator[tuple[int, ...]]:
        forced, larger, sums = (), lengths, sums_from(lengths)
        for waste in range(space + 1):
            if waste and count[waste]:
                forced, larger = forced + (waste,) * count[waste], larger[1:]
                sums = sums_from(larger)
            need = space - waste - sum(forced)
            if need < 0:
                return
            for chosen in exact(need, len(larger), larger, sums) if sums[-1] >> need & 1 else ():
                yield chosen + forced

    return by_waste()


def best_fit(lengths, size: int) -> list[tuple[int, ...]]:
    """Largest first, each into the fullest sequence that has room."""
    by_room: list[list[list[int]]] = [[] for _ in range(size + 1)]
    bins = []
    for n in sorted(lengths, reverse=True):
        room = next((r for r in range(n, size + 1) if by_room[r]), None)
        if room is None:
            room, chosen = size, []
            bins.append(chosen)
        else:
            chosen = by_room[room].pop()
        chosen.append(n)
        by_room[room - n].append(chosen)
    return [tuple(b) for b in bins]


def complete(lengths: list[int], size: int, effort: int = EFFORT) -> list[tuple[int, ...]]:
    """Lengths (1 to ``size``) grouped into as few sequences as the search
    finds.  Best fit is the first incumbent; the search ends when the count
    meets the lower bound, when no branch is left, or after ``effort``
    branches that led nowhere."""
    best = best_fit(lengths, size)
    least = max(ceil(sum(lengths) / size), sum(2 * n > size for n in lengths))
    stock, steps = Stock(lengths, size), effort + len(lengths)
    spare = (len(best) - 1) * size - stock.total  # waste that a better result may have
    path: list[tuple[int, ...]] = []
    branches: list[Iterator[tuple[int, ...]]] = []
    waste = 0

    def open_branch() -> None:
        first = stock.largest(size)
        stock.take([first])
        options = fillings(size - first, stock)
        stock.take([first], -1)
        branches.append((first, *f) for f in options)

    if len(best) > least:
        open_branch()
    while branches and steps > 0:
        chosen = next(branches[-1], None)
        if chosen is None:
            branches.pop()
            if path:
                last = path.pop()
                stock.take(last, -1)
                waste -= size - sum(last)
            continue
        steps -= 1
        lost = size - sum(chosen)
        if stock.total == sum(chosen):
            best = [*path, chosen]
            if len(best) <= least:
                break
            spare = (len(best) - 1) * size - sum(lengths)
            continue
        if waste + lost > spare:
            branches[-1] = iter(())  # the fillings that follow waste as much or more
            continue
        stock.take(chosen)
        path.append(chosen)
        waste += lost
        open_branch()
    return best


def cut_documents(docs: DataFrame, tokenizer: str, size: int, end: int = 0) -> DataFrame:
    """Token ids of each document and the ``end`` id, in pieces of up to
    ``size`` tokens; ``ids`` holds little-endian 32-bit numbers."""

    def convert(doc_ids, texts):
        table, stop, step = word_ids(tokenizer), end.to_bytes(4, "little"), 4 * size
        out: dict[str, list] = {n: [] for n in ("doc_id", "piece", "start", "length", "ids")}
        for doc_id, text in zip(doc_ids, texts):
            ids = table.encode(text) + stop
            for k, at in enumerate(range(0, len(ids), step)):
                part = ids[at : at + step]
                for name, value in zip(out, (doc_id, k, at // 4, len(part) // 4, part)):
                    out[name].append(value)
        return out

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), convert, PIECE)


def place(pieces: DataFrame, size: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` of 1
    to ``size``; the rows of a sequence follow each other in order.  Rows are
    dealt round-robin, so no document, source or length can crowd a task."""
    pieces = materialize(pieces, "pieces")
    tasks = ceil(pieces.count() / PIECES) or 1

    def pack(batches):
        import pyarrow as pa

        held = list(batches)
        if not held:
            return
        rows = pa.Table.from_batches(held)
        lengths = rows["length"].to_pylist()
        waiting: dict[int, list[int]] = {}
        for i, n in enumerate(lengths):
            waiting.setdefault(n, []).append(i)
        order, sequence, offset = [], [], []
        base = TaskContext.get().partitionId() << 32
        for k, chosen in enumerate(complete(lengths, size)):
            at = 0
            for n in chosen:
                order.append(waiting[n].pop())
                sequence.append(base + k)
                offset.append(at)
                at += n
        rows = rows.take(pa.array(order, pa.int64())).append_column("sequence_id", pa.array(sequence, pa.int64())).append_column("offset", pa.array(offset, pa.int64()))
        yield from rows.to_batches(1024)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return pieces.repartition(tasks).mapInArrow(pack, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048, end: int = 0) -> DataFrame:
    """The training sequences, as every document's pieces with their token ids
    and their place in a sequence: ``doc_id, piece, start, length, ids,
    sequence_id, offset``.  A null or empty text is the end id alone; repeated
    rows are packed each."""
    return place(cut_documents(docs, tokenizer, size, end), size)


def packed_sequences(docs: DataFrame, tokenizer: str, size: int = 2048, end: int = 0) -> DataFrame:
    """The training sequences, each as one row: ``sequence_id`` and ``ids``, the
    little-endian 32-bit token ids of its pieces in order."""
    placed = pack_documents(docs, tokenizer, size, end)
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(F.concat_ws("", F.transform(parts, lambda p: F.hex(p["ids"]))).alias("ids")).withColumn("ids", F.unhex("ids"))
