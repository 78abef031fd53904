"""Object-key lineage: the delivery day and file of a key relative to a root."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_day(key: Column | str) -> Column:
    """Text before the first '/', or the whole key when it has none."""
    return F.substring_index(_col(key), "/", 1)


def key_file(key: Column | str) -> Column:
    """Everything after the first '/', nested folders included; null when the
    key has no '/'."""
    k = _col(key)
    pos = F.instr(k, "/")
    return F.when(pos > 0, k.substr(pos + 1, F.length(k)))


def target_key(day: Column, file: Column) -> Column:
    """Relative path a delivery publishes to: ``day=<day>/<file>``."""
    return F.concat(F.lit("day="), day, F.lit("/"), file)


def strip_scheme(uri: Column) -> Column:
    """Drop ``scheme:`` and ``//authority`` from a URI, leaving its path."""
    return F.regexp_replace(uri, r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?", "")


def decode_path(path: Column) -> Column:
    """Percent-decode a URI path without turning '+' into a space."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
