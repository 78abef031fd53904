"""Sort places of a text by what follows them, comparing by hashes.

Prefix sums of a polynomial hash give the hash of any stretch at once, and a
binary search over them finds how far two suffixes agree.  A comparison so
takes logarithmic time, however long the common part is.  Arrays of places are
compared at a time.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: A number for each byte, so that texts of small numbers don't hash alike.
CODES = np.random.default_rng(50).integers(1, 1 << 63, 256, np.uint64)


@lru_cache(maxsize=4)
def powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def round_up(n: int) -> int:
    """The next power of two, so that tables of powers are made rarely."""
    return 1 << max(16, int(n).bit_length())


class PrefixHash:
    """Hashes of all stretches of ``text``, an array of bytes."""

    def __init__(self, text: np.ndarray):
        n = len(text)
        self.text, self.back = text, powers(INVERSE, round_up(n))
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(CODES[text] * powers(BASE, round_up(n))[:n], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.back[start]

    def every(self, length: int) -> np.ndarray:
        """The hash of each stretch of ``length`` bytes."""
        count = max(0, len(self.text) - length + 1)
        return (self.sums[length : length + count] - self.sums[:count]) * self.back[:count]

    def common(self, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
        """How many bytes from ``a`` and ``b`` on agree, up to ``most``."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), most)
        for _ in range(int(most).bit_length()):
            middle = (low + high + 1) // 2
            same = self.of(a, a + middle) == self.of(b, b + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def stretches(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts``, one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def sort_suffixes(hashed: PrefixHash, starts: np.ndarray, length: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``starts`` by key and then by the ``length`` bytes (8 or
    more) from there, and for each in that order whether it equals the one
    before.  Only places with one key are compared.

    A merge sort: in each round every element of two neighbouring runs finds
    its place in the other run by binary search; where the runs meet between
    two keys they are in order already.  Comparisons look at eight bytes first
    and at hashes where those agree.  Equality is confirmed on the bytes.
    """
    n, text = len(starts), hashed.text
    heads = np.lib.stride_tricks.sliding_window_view(text, 8)[starts].copy().view(">u8").ravel().astype(np.uint64)

    def before(a: np.ndarray, b: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Whether suffix a comes before b; ``ties`` says so where they are equal."""
        out = heads[a] < heads[b]
        same = np.flatnonzero(heads[a] == heads[b])
        if len(same):
            x, y = starts[a[same]], starts[b[same]]
            agree = hashed.common(x, y, length)
            differ = np.minimum(agree, length - 1)
            out[same] = np.where(agree == length, ties[same], text[x + differ] < text[y + differ])
        return out

    order = np.argsort(keys, kind="stable")
    cuts = np.flatnonzero(np.diff(keys[order])) + 1
    edges = np.concatenate([[0], cuts, [n]])
    sizes = np.diff(edges)
    begin, end = np.repeat(edges[:-1], sizes), np.repeat(edges[1:], sizes)  # of each place's key
    width = 1
    while width < n:
        meet = np.arange(width, n, 2 * width)
        meet = meet[begin[meet] < meet]
        first, last = np.maximum(meet - width, begin[meet]), np.minimum(meet + width, end[meet])
        place = stretches(first, last - first)
        first, meet, last = (np.repeat(x, last - first) for x in (first, meet, last))
        left = place < meet
        low, high = np.where(left, meet, first), np.where(left, last, meet)  # the other run
        open_ = np.arange(len(place))
        while len(open_):
            middle = (low[open_] + high[open_]) // 2
            ahead = before(order[middle], order[place[open_]], ~left[open_])  # of equal ones, the left run's come first
            low[open_] = np.where(ahead, middle + 1, low[open_])
            high[open_] = np.where(ahead, high[open_], middle)
            open_ = open_[low[open_] < high[open_]]
        moved = order[place]
        order[np.where(left, place + low - meet, place - meet + low)] = moved
        width *= 2
    equal = np.zeros(n, bool)
    near = np.flatnonzero(begin[1:] == begin[:-1])
    a, b = starts[order[near]], starts[order[near + 1]]
    same = hashed.of(a, a + length) == hashed.of(b, b + length)
    near, a, b = near[same], a[same], b[same]
    window = np.lib.stride_tricks.sliding_window_view(text, length)
    equal[near + 1] = (window[a] == window[b]).all(axis=1)
    return order, equal
