"""Date parsing and formatting as JVM-side Column expressions."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPACT_PATTERN = "yyyyMMdd"
ISO_PATTERN = "yyyy-MM-dd"

# strftime directives a rule's date format may use, with the Spark pattern
# letters and the exact digit count each one stands for.
_DIRECTIVES = {"%Y": ("yyyy", 4), "%m": ("MM", 2), "%d": ("dd", 2)}


def as_date(value: dt.date | str | None) -> dt.date:
    """Coerce an ``as_of`` argument to a date; ``None`` means today in UTC."""
    if value is None:
        return dt.datetime.now(dt.timezone.utc).date()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def compact_date(text: Column | str) -> Column:
    """The date of a text that is exactly eight ASCII digits forming a real
    ``yyyyMMdd`` calendar date, else null (never an error)."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike("^[0-9]{8}$"), F.try_to_date(c, COMPACT_PATTERN))


def iso_text(d: Column) -> Column:
    return F.date_format(d, ISO_PATTERN)


def compact_text(d: Column) -> Column:
    return F.date_format(d, COMPACT_PATTERN)


class DateFormat:
    """A strftime-style format limited to ``%Y``, ``%m`` and ``%d``.

    ``regex`` matches exactly the texts of that shape and ``spark_pattern``
    parses them; together they accept only real calendar dates.
    """

    def __init__(self, fmt: str):
        if fmt is None:
            raise ValueError("date format is missing")
        self.fmt = fmt
        regex, pattern, literal = ["^"], [], []
        i = 0
        while i < len(fmt):
            if fmt[i] == "%":
                tok = fmt[i : i + 2]
                if tok not in _DIRECTIVES:
                    raise ValueError(f"unsupported date directive {tok!r} in {fmt!r}")
                if literal:
                    pattern.append("'" + "".join(literal).replace("'", "''") + "'")
                    literal = []
                letters, width = _DIRECTIVES[tok]
                pattern.append(letters)
                regex.append(f"[0-9]{{{width}}}")
                i += 2
            else:
                literal.append(fmt[i])
                regex.append(re.escape(fmt[i]))
                i += 1
        if literal:
            pattern.append("'" + "".join(literal).replace("'", "''") + "'")
        regex.append("$")
        self.regex = "".join(regex)
        self.spark_pattern = "".join(pattern)

    @staticmethod
    def problems(fmt: str | None) -> list[str]:
        """Directives of ``fmt`` other than %Y, %m and %d."""
        if fmt is None:
            return []
        return [t for t in re.findall(r"%.?", fmt) if t not in _DIRECTIVES]

    def parse(self, text: Column) -> Column:
        return F.when(text.rlike(self.regex), F.try_to_date(text, self.spark_pattern))
