"""Document fingerprints by winnowing, as column expressions.

White space is left out.  Hashes of every run of ``GRAM`` characters are taken,
and of every ``WINDOW`` neighbouring ones the smallest is kept, the rightmost if
several are equal.  Two texts that share ``GRAM + WINDOW - 1`` characters in a
row share a fingerprint, whether or not their script puts blanks between words.
Everything is built from Spark's array functions and runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.llm.texts import BLANKS

#: Characters in a hashed run, and runs in a window.
GRAM, WINDOW = 12, 4
#: A fingerprint is one number: 34 bits of hash above 29 bits that fall with the position, so that the smallest number is the rightmost smallest hash.  No text has more than 2^29 characters, as Spark's values end at 2^31 bytes and each takes four.
PLACE_BITS = 29
LAST = (1 << PLACE_BITS) - 1


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def fingerprint(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The kept hashes of a text with their places, as an array of numbers in
    text order (see ``hashes`` and ``places``).

    A text with fewer characters than a run is one run, one with fewer runs
    than a window is one window, and a null, empty or blank text has no
    fingerprint (an empty array).
    """
    solid = F.encode(F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, ""), "UTF-32")  # four bytes each, so that runs are found at once
    number = lambda run, i: F.shiftrightunsigned(F.xxhash64(run), 1).bitwiseOR(F.lit(LAST)) - i
    count = lambda t: F.greatest(F.floor(F.octet_length(t) / 4).cast("int") - gram, F.lit(0))
    runs = let(solid, lambda t: F.transform(F.sequence(F.lit(0), count(t)), lambda i: number(F.substring(t, i * 4 + 1, F.lit(4 * gram)), i)))
    least = lambda p: F.transform(F.slice(p, 1, F.size(p) - (window - 1)), lambda x, i: F.least(x, *[F.get(p, i + k) for k in range(1, window)]) if window > 1 else x)
    kept = let(runs, lambda p: F.array_distinct(F.when(F.size(p) >= window, least(p)).otherwise(F.array(F.array_min(p)))))
    return let(solid, lambda t: F.when(F.octet_length(t) > 0, kept).otherwise(F.array().cast("array<bigint>")))


def hashes(print_: Column) -> Column:
    """The distinct hashes of a fingerprint."""
    return F.array_distinct(F.transform(print_, lambda x: F.shiftright(x, PLACE_BITS)))


def places(print_: Column) -> Column:
    """Number of the first character of each kept run, from 0; white space
    isn't counted."""
    return F.transform(print_, lambda x: F.lit(LAST) - x.bitwiseAND(F.lit(LAST)))


def as_text(print_: Column) -> Column:
    """The hashes in text order, in hex and joined by blanks."""
    return F.array_join(F.transform(print_, lambda x: F.lower(F.hex(F.shiftright(x, PLACE_BITS)))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Share of the hashes of two fingerprints that both have; 1 if both are
    empty."""
    return let(hashes(a), lambda x: let(hashes(b), lambda y: F.when((F.size(x) == 0) & (F.size(y) == 0), 1.0).otherwise(F.size(F.array_intersect(x, y)) / F.greatest(F.size(F.array_union(x, y)), F.lit(1)))))
