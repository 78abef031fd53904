"""Reference SQL for the jobs in ``shelfline.plans.jobs``.

Each ``sql/<job>.sql`` file states, in plain SQL over the stored tables
(registered as views under their names), what the job of the same name
returns with its default parameters.  It is an independent statement of the
result used to test the Spark plans; it is written for DuckDB's dialect.
Shared fragments in files starting with ``_`` are spliced in where a file
says ``{eligible}``, ``{verdicts}``, ``{published}``, ``{targets}``,
``{partition_entries}`` or ``{locations}``, and
``{num_reason:c}``, ``{num_value:c}`` and ``{date_reason:c}`` expand to the
feed's number rule (0 decimals fixed by rounding half to even, bounds 0 to
86,400,000, default 0) and date rule (``yyyyMMdd``, -43,614 to +30 days from
2024-12-31) on column ``c``.
"""

from __future__ import annotations

import re
from pathlib import Path

_DIR = Path(__file__).with_name("sql")
_FRAGMENTS = ("eligible", "verdicts", "published", "targets", "partition_entries", "locations")

_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
_NUM = "TRY_CAST(" + _TRIM + " AS DECIMAL(38,18))"
_NUM_REASON = (
    "(CASE WHEN {c} IS NULL OR " + _TRIM + " = '' THEN 'missing' "
    "WHEN NOT regexp_full_match(" + _TRIM + ", '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN 'unparseable' "
    "WHEN " + _NUM + " IS NULL OR round_even(" + _NUM + ", 0) < 0 OR round_even(" + _NUM + ", 0) > 86400000 "
    "THEN 'out_of_range' WHEN round_even(" + _NUM + ", 0) <> " + _NUM + " THEN 'precision' END)"
)
_NUM_VALUE = (
    "(CASE WHEN coalesce(" + _NUM_REASON + ", 'precision') = 'precision' "
    "THEN CAST(round_even(" + _NUM + ", 0) AS BIGINT) ELSE 0 END)"
)
_DATE = "(CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN CAST(try_strptime({c}, '%Y%m%d') AS DATE) END)"
_DATE_REASON = (
    "(CASE WHEN {c} IS NULL OR regexp_full_match({c}, '\\s*') THEN 'missing' "
    "WHEN " + _DATE + " IS NULL THEN 'unparseable' "
    "WHEN " + _DATE + " - DATE '2024-12-31' < -43614 OR " + _DATE + " - DATE '2024-12-31' > 30 "
    "THEN 'out_of_range' END)"
)
_MACROS = {"num_reason": _NUM_REASON, "num_value": _NUM_VALUE, "date_reason": _DATE_REASON}


def _read(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    text = _read(name)
    for frag in _FRAGMENTS:
        token = "{" + frag + "}"
        if token in text:
            body = "\n".join(l for l in _read("_" + frag).splitlines() if not l.startswith("--"))
            text = text.replace(token, body)
    return re.sub(r"\{(num_reason|num_value|date_reason):(\w+)\}", lambda m: _MACROS[m.group(1)].format(c=m.group(2)), text)


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql") if not p.stem.startswith("_"))
