"""Finds and collapses stretches of words that repeat with a fixed period, such
as looping phrases and repeated lines."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.texts import map_rows

#: A run has at least this many words, and at least two periods.
SHORTEST = 12


def suffix_tree(words: list[int]) -> tuple[list[int], list[int], list[dict[int, int] | None]]:
    """Ukkonen's tree of all suffixes of ``words``, which are not negative; -1
    closes them.  Returns where each node's edge begins and ends in the text,
    and its children by their first word (None for a leaf)."""
    words = [*words, -1]
    end = len(words)
    first, last, link, children = [0], [0], [0], [{}]
    node = edge = length = pending = 0
    for i, word in enumerate(words):
        pending += 1
        unlinked = 0
        while pending:
            if not length:
                edge = i
            child = children[node].get(words[edge])
            if child is None:
                children[node][word] = len(first)
                first.append(i), last.append(end), link.append(0), children.append(None)
                if unlinked:
                    link[unlinked] = node
                    unlinked = 0
            else:
                size = last[child] - first[child]
                if length >= size:
                    node, edge, length = child, edge + size, length - size
                    continue
                split = first[child] + length
                if words[split] == word:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                inner = len(first)
                first += [first[child], i]
                last += [split, end]
                link += [0, 0]
                children += [{words[split]: child, word: inner + 1}, None]
                children[node][words[edge]] = inner
                first[child] = split
                if unlinked:
                    link[unlinked] = inner
                unlinked = inner
            pending -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - pending + 1
    return first, last, children


def walk(tree, order=None) -> tuple[np.ndarray, np.ndarray]:
    """The Euler tour of a suffix tree, kept where it matters: the leaves' suffixes
    in the order they are met, and the depth at which the tour turned before
    each, which is that of the lowest common ancestor with the leaf before."""
    first, last, children = tree
    suffixes, turns = [], []
    todo, turn = [(0, 0)], 0
    while todo:
        node, depth = todo.pop()
        if node < 0:
            turn = depth
            continue
        depth += last[node] - first[node]
        if children[node] is None:
            suffixes.append(last[node] - depth)
            turns.append(turn)
            continue
        for word in sorted(children[node], key=order, reverse=True):
            todo += [(children[node][word], depth), (-1, depth)]
        todo.pop()
    return np.array(suffixes), np.array(turns, np.int32)


class Extensions:
    """How far the words from two places on agree, in constant time: the depth of
    the lowest common ancestor of two leaves is the least one between them."""

    def __init__(self, suffixes: np.ndarray, turns: np.ndarray):
        self.rank = np.empty(len(suffixes), np.int64)
        self.rank[suffixes] = np.arange(len(suffixes))
        self.least = [turns]
        while len(self.least[-1]) > 1 << len(self.least) - 1:
            step = 1 << len(self.least) - 1
            self.least.append(np.minimum(self.least[-1][:-step], self.least[-1][step:]))

    def __call__(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """For places ``x`` and ``y`` that differ."""
        a, b = self.rank[x], self.rank[y]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(x), np.int64)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << int(k))])
        return found


def next_smaller(rank: list[int]) -> list[int]:
    """For each suffix but the last, the next one that comes before it in order."""
    found, open_ = [0] * (len(rank) - 1), []
    for i, r in enumerate(rank):
        while open_ and rank[open_[-1]] > r:
            found[open_.pop()] = i
        open_.append(i)
    return found


def runs_of(words: np.ndarray) -> np.ndarray:
    """Rows ``(start, length, period)`` of all runs of ``words``, by start and period.

    Every run has a root that is the longest Lyndon word at its place, for one
    order of the words or its reverse.  Those words end at the next smaller
    suffix; each is extended to both sides as far as its period holds."""
    size = len(words)
    tree = suffix_tree(words.tolist())
    suffixes, turns = walk(tree)
    ahead = Extensions(suffixes, turns)
    behind = Extensions(*walk(suffix_tree(words[::-1].tolist())))
    turned = np.empty(size + 1, np.int64)
    turned[walk(tree, lambda word: -word if word >= 0 else -np.inf)[0]] = np.arange(size + 1)
    begin = np.tile(np.arange(size), 2)
    after = np.array(next_smaller(ahead.rank.tolist()) + next_smaller(turned.tolist()))
    period = after - begin
    # In the reversed text, place k stands for the words before place size - k.
    start = begin - behind(size - begin, size - after)
    length = after + ahead(begin, after) - start
    found = np.stack([start, length, period], 1)[length >= np.maximum(SHORTEST, 2 * period)]
    return np.unique(found, axis=0) if len(found) else found


def recurring_stretches(words: np.ndarray) -> list[tuple[int, int]]:
    """Stretches that hold all runs: a run of 12 words or more and two periods
    consists of rows of 6 words that occur in it again."""
    width = SHORTEST // 2
    if len(words) < SHORTEST:
        return []
    mixed = words.astype(np.uint64)
    rows = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        # equal rows have equal numbers; others that happen to share one only add to the stretches
        rows = (rows + mixed[k : k + len(rows)] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        rows ^= rows >> np.uint64(29)
    order = np.argsort(rows, kind="stable")
    equal = rows[order[1:]] == rows[order[:-1]]
    again = np.concatenate([order[1:][equal], order[:-1][equal]])
    depth = np.zeros(len(words) + 1, np.int64)
    starts = np.unique(again)
    depth[starts] += 1
    depth[starts + width] -= 1
    covered = np.concatenate([[0], np.cumsum(depth[:-1]) > 0, [0]]).astype(np.int8)
    edges = np.flatnonzero(np.diff(covered))
    return [(a, b) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()) if b - a >= SHORTEST]


def find_runs(words: list[bytes]) -> np.ndarray:
    """All runs of a text's words, as ``runs_of`` gives them."""
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    found = [runs_of(ids[a:b]) + (a, 0, 0) for a, b in recurring_stretches(ids)]
    return np.concatenate(found) if found else np.empty((0, 3), np.int64)


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words, with only the first period of each run, joined by spaces."""
    if not len(runs):
        return b" ".join(words)
    start, length, period = runs.T
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, start + period, 1)
    np.add.at(depth, start + length, -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, runs, collapsed)`` for each row of ``docs``.

    Words lie between ASCII white space and are numbered from 0.  A run is a
    stretch with smallest period ``period`` (words so far apart are equal), of two
    periods and 12 words at least, that no neighbouring word extends.  ``collapsed``
    keeps the first period of each.  A null or blank text has no runs and an empty
    result; repeated rows are each treated alone.

    Each text is worked on where it lies.  The trees are built over its recurring
    stretches only, which hold all of its runs, and need about 1 KB for each word
    of a stretch while it is worked on.
    """

    def convert(ids, texts):
        found, kept = [], []
        for text in texts:
            words = (text or "").encode().split()
            runs = find_runs(words)
            found.append([dict(zip(("start", "length", "period"), r)) for r in runs.tolist()])
            kept.append(collapse(words, runs).decode())
        return {"doc_id": ids, "runs": found, "collapsed": kept}

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return map_rows(rows, convert, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def report(found: DataFrame) -> DataFrame:
    """One row for each of ``collapse_runs``: how many runs a text has, its longest
    one (the first, then that of the smallest period, if several are), and digests
    of all runs and of the collapsed text to compare deliveries by."""
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("fewer"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    longest = found.withColumns({"best": best, "lines": F.array_join(lines, "")})
    length, period = F.col("best.length"), -F.col("best.fewer")
    return longest.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.before")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.expr("1000 * best.length div -best.fewer").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
