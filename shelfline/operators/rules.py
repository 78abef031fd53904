"""Declarative data-quality rules turned into Column expressions.

A rule checks one column and yields a cleaned value, a ``reason`` (null when
the cell passes) and an ``action``.  Each cell gets at most one finding; the
first failing check wins.  Rules never touch other columns, so a whole rule
set is one ``select`` that stays inside whole-stage code generation.

Fallback modes:

* ``use_default`` replaces a failing value with the default (action
  ``defaulted``);
* ``do_not_replace`` keeps the text (action ``kept``), so the cleaned column
  stays a string;
* ``quarantine`` marks the row for the quarantine output (action
  ``quarantined``).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from decimal import Decimal
from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfline.functions.dates import DateFormat, as_date
from shelfline.schema import CELL_COLUMNS, HEADER_TO_COLUMN

MISSING = "missing"
UNPARSEABLE = "unparseable"
OUT_OF_RANGE = "out_of_range"
PRECISION = "precision"
REASONS = (MISSING, UNPARSEABLE, OUT_OF_RANGE, PRECISION)

FALLBACK_ACTIONS = {"use_default": "defaulted", "do_not_replace": "kept", "quarantine": "quarantined"}
QUARANTINING_REASONS = (MISSING, UNPARSEABLE, OUT_OF_RANGE)

# Optional sign, digits, optional point and fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# Parsed numbers keep 18 fractional digits; larger magnitudes than the type
# holds are treated as out of range.
_PARSE_TYPE = "decimal(38,18)"

FINDING_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("field", T.StringType()),
            T.StructField("reason", T.StringType()),
            T.StructField("action", T.StringType()),
        ]
    )
)


class RuleConfigError(ValueError):
    """A rule set that cannot be applied."""


def _trimmed(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _not_quite_zero(x: Column, t: Column) -> Column:
    """``x``, parsed from the text ``t``.  A number nearer to zero than 1e-17 becomes
    that, with its sign: comparisons with whole numbers keep 17 decimals, and rounding
    and bounds have to notice that it isn't zero."""
    smallest = F.when(t.startswith("-"), F.lit(Decimal("-1e-17"))).otherwise(F.lit(Decimal("1e-17")))
    return F.when((F.abs(x) < F.lit(Decimal("1e-17"))) & t.rlike("^[^eE]*[1-9]"), smallest.cast(_PARSE_TYPE)).otherwise(x)


def _bound(value: float) -> Column:
    """A bound as an exact decimal: a double would round the cell it is compared with."""
    return F.lit(Decimal(str(value)))


@dataclass(frozen=True)
class NumberRule:
    """Numeric cell check: parse, round, bound, fall back."""

    field: str
    decimal_places: int = 0
    fix_decimal_places: bool = True
    minimum_value: float | None = 0
    maximum_value: float | None = 86_400_000
    fallback_mode: str = "use_default"
    default_value: float | None = 0

    rule_type = "Number"

    def value_type(self) -> T.DataType:
        if self.fallback_mode == "do_not_replace":
            return T.StringType()
        return T.LongType() if self.decimal_places <= 0 else T.DecimalType(38, self.decimal_places)

    def stages(self, cell: Column, tmp: str, as_of=None) -> list[dict[str, Column]]:
        """Projections computing ``<tmp>_value``, ``<tmp>_reason`` and
        ``<tmp>_action`` from ``cell``; each stage reads the previous one's
        columns, so every regular expression runs once per cell."""
        t, x = F.col(f"{tmp}_t"), F.col(f"{tmp}_x")
        rounded = F.bround(x, self.decimal_places)
        checked = rounded if self.fix_decimal_places else x
        out_of_range = x.isNull()
        if self.minimum_value is not None:
            out_of_range = out_of_range | (checked < _bound(self.minimum_value))
        if self.maximum_value is not None:
            out_of_range = out_of_range | (checked > _bound(self.maximum_value))
        reason = (
            F.when(cell.isNull() | (t == F.lit("")), F.lit(MISSING))
            .when(~F.col(f"{tmp}_num"), F.lit(UNPARSEABLE))
            .when(out_of_range, F.lit(OUT_OF_RANGE))
            .when(rounded != x, F.lit(PRECISION))
        )
        r = F.col(f"{tmp}_reason")
        fallback = F.lit(FALLBACK_ACTIONS[self.fallback_mode])
        if self.fix_decimal_places:
            action = F.when(r == F.lit(PRECISION), F.lit("rounded")).when(r.isNotNull(), fallback)
            accepted = r.isNull() | (r == F.lit(PRECISION))
        else:
            action = F.when(r.isNotNull(), fallback)
            accepted = r.isNull()
        vtype = self.value_type()
        if isinstance(vtype, T.StringType):
            good = rounded.cast(T.LongType()).cast("string") if self.decimal_places <= 0 else rounded.cast("string")
            value = F.when(accepted, good).otherwise(cell)
        else:
            if self.fallback_mode == "use_default":
                fallback_value = F.lit(self.default_value).cast(vtype)
            else:
                fallback_value = F.lit(None).cast(vtype)
            value = F.when(accepted, rounded.cast(vtype)).otherwise(fallback_value)
        return [
            {f"{tmp}_t": _trimmed(cell)},
            {f"{tmp}_num": t.rlike(NUMBER_PATTERN), f"{tmp}_x": t.try_cast(_PARSE_TYPE)},
            {f"{tmp}_x": _not_quite_zero(x, t)},
            {f"{tmp}_reason": reason},
            {f"{tmp}_value": value, f"{tmp}_action": action},
        ]


@dataclass(frozen=True)
class DateRule:
    """Date cell check: exact format, then a rolling range in days from
    ``as_of``.  The text itself is never replaced."""

    field: str
    date_format: str = "%Y%m%d"
    range_check: str = "rolling"
    range_minimum: int | None = -43614
    range_maximum: int | None = 30
    fallback_mode: str = "do_not_replace"

    rule_type = "Date"

    def value_type(self) -> T.DataType:
        return T.StringType()

    def stages(self, cell: Column, tmp: str, as_of=None) -> list[dict[str, Column]]:
        fmt = DateFormat(self.date_format)
        offset = F.datediff(F.col(f"{tmp}_d"), F.lit(as_date(as_of)))
        out_of_range = F.lit(False)
        if self.range_minimum is not None:
            out_of_range = out_of_range | (offset < F.lit(int(self.range_minimum)))
        if self.range_maximum is not None:
            out_of_range = out_of_range | (offset > F.lit(int(self.range_maximum)))
        reason = (
            F.when(F.col(f"{tmp}_blank"), F.lit(MISSING))
            .when(F.col(f"{tmp}_d").isNull(), F.lit(UNPARSEABLE))
            .when(out_of_range, F.lit(OUT_OF_RANGE))
        )
        r = F.col(f"{tmp}_reason")
        return [
            {f"{tmp}_blank": cell.isNull() | cell.rlike(r"^\s*$"), f"{tmp}_d": fmt.parse(cell)},
            {f"{tmp}_reason": reason},
            {f"{tmp}_value": cell, f"{tmp}_action": F.when(r.isNotNull(), F.lit(FALLBACK_ACTIONS[self.fallback_mode]))},
        ]



def fence(df: DataFrame, names) -> DataFrame:
    """Move columns ``names`` behind a one-row generator (to the end).

    Catalyst pushes a filter below the projection that computes its columns
    by inlining their expressions; for rule outcomes that means evaluating
    every rule again inside the filter, before any exchange.  A filter on a
    generator's output cannot move below the generator, so outcomes that are
    filtered on are passed through ``inline_outer`` of a one-element array."""
    names = list(names)
    keep = [F.col(c) for c in df.columns if c not in names]
    return df.select(*keep, F.inline_outer(F.array(F.struct(*[F.col(n) for n in names]))))


def explode_findings(rows: DataFrame, keys) -> DataFrame:
    """One row per finding, with ``keys`` and the finding as ``f``.

    ``explode_outer`` followed by a filter on the generated column: a plain
    explode lets the optimizer infer ``size(findings) > 0`` and push it,
    with every rule expression inlined, below the projections that compute
    the findings once."""
    out = rows.select(*keys, F.explode_outer("findings").alias("f"))
    return out.where(F.col("f").isNotNull())


def findings_array(entries) -> Column:
    """Concatenation of one-element arrays for the cells with a finding.
    Built without a lambda, so the projection keeps whole-stage code
    generation."""
    empty = F.array().cast(FINDING_TYPE)
    parts = [
        F.when(
            reason.isNotNull(),
            F.array(F.struct(F.lit(name).alias("field"), reason.alias("reason"), action.alias("action"))).cast(FINDING_TYPE),
        ).otherwise(empty)
        for name, reason, action in entries
    ]
    if not parts:
        return empty
    return F.concat(*parts) if len(parts) > 1 else parts[0]


def staged(df: DataFrame, stage_lists: list[list[dict[str, Column]]]) -> DataFrame:
    """Apply several rules' stages side by side: stage i of every rule in one
    projection, so later stages read earlier results as plain columns."""
    depth = max((len(st) for st in stage_lists), default=0)
    for i in range(depth):
        cols: dict[str, Column] = {}
        for st in stage_lists:
            if i < len(st):
                cols.update(st[i])
        df = df.withColumns(cols)
    return df


def with_rule(df: DataFrame, rule, column: str, as_of=None, out: str = "rule") -> DataFrame:
    """``df`` plus ``<out>_value``, ``<out>_reason`` and ``<out>_action`` for
    ``rule`` applied to ``column``; helper columns are dropped."""
    tmp = f"__{out}"
    res = staged(df, [rule.stages(F.col(column), tmp, as_of)])
    res = res.withColumnsRenamed({f"{tmp}_{k}": f"{out}_{k}" for k in ("value", "reason", "action")})
    return res.drop(*[c for c in res.columns if c.startswith(tmp + "_")])


Rule = NumberRule | DateRule


@dataclass(frozen=True)
class RuleSet:
    """An ordered list of rules, at most one per column."""

    rules: tuple = field(default_factory=tuple)

    def __post_init__(self):
        seen = set()
        for r in self.rules:
            if r.field not in CELL_COLUMNS:
                raise RuleConfigError(f"unknown field {r.field!r}")
            if r.field in seen:
                raise RuleConfigError(f"two rules on field {r.field!r}")
            seen.add(r.field)
            if r.fallback_mode not in FALLBACK_ACTIONS:
                raise RuleConfigError(f"unknown fallback mode {r.fallback_mode!r}")
            if isinstance(r, DateRule):
                DateFormat(r.date_format)
                if r.range_check != "rolling":
                    raise RuleConfigError(f"unsupported range check {r.range_check!r}")
            if isinstance(r, NumberRule) and r.fallback_mode == "use_default" and r.default_value is None:
                raise RuleConfigError(f"rule on {r.field!r} falls back to a missing default")

    @classmethod
    def from_config(cls, config: dict) -> "RuleSet":
        """Build from ``{"rules": [{"field", "rule_type", "params"}, ...]}``;
        fields are header names, resolved with surrounding spaces ignored."""
        return cls.from_entries((r["field"], r["rule_type"], r.get("params")) for r in config["rules"])

    @classmethod
    def from_entries(cls, entries: Iterable[tuple[str, str, dict | None]]) -> "RuleSet":
        rules = []
        for fld, rule_type, params in entries:
            name = str(fld).strip()
            if name not in HEADER_TO_COLUMN:
                raise RuleConfigError(f"unknown field {fld!r}")
            column = HEADER_TO_COLUMN[name]
            p = {k: v for k, v in (params or {}).items() if v is not None}
            if rule_type == "Number":
                keys = ("decimal_places", "fix_decimal_places", "minimum_value", "maximum_value", "fallback_mode", "default_value")
                rules.append(NumberRule(column, **{k: p[k] for k in keys if k in p}))
            elif rule_type == "Date":
                keys = ("date_format", "range_check", "range_minimum", "range_maximum", "fallback_mode")
                rules.append(DateRule(column, **{k: p[k] for k in keys if k in p}))
            else:
                raise RuleConfigError(f"unknown rule type {rule_type!r}")
        return cls(tuple(rules))

    def with_fallback(self, mode: str) -> "RuleSet":
        """The same checks with every fallback replaced by ``mode``."""
        return RuleSet(tuple(_replace(r, fallback_mode=mode) for r in self.rules))

    def with_outcomes(self, df: DataFrame, as_of=None, prefix: str = "__o_") -> DataFrame:
        """``df`` plus ``<prefix><field>_value/_reason/_action`` for every
        rule, computed in staged projections."""
        return staged(df, [r.stages(F.col(r.field), f"{prefix}{r.field}", as_of) for r in self.rules])

    def findings(self, prefix: str = "__o_") -> Column:
        """Array of findings in rule order from ``with_outcomes`` columns;
        empty when the row is clean."""
        return findings_array(
            [(r.field, F.col(f"{prefix}{r.field}_reason"), F.col(f"{prefix}{r.field}_action")) for r in self.rules]
        )

    def quarantined(self, prefix: str = "__o_") -> Column:
        """True when any ruled cell fails with a reason that quarantines a
        row (a precision finding alone never does)."""
        out = F.lit(False)
        for r in self.rules:
            out = out | F.coalesce(F.col(f"{prefix}{r.field}_reason").isin(*QUARANTINING_REASONS), F.lit(False))
        return out


def _replace(rule, **changes):
    import dataclasses

    return dataclasses.replace(rule, **changes)


# The rule configuration the TV listing ingest ships with: four number rules
# (0 decimals fixed by rounding, bounds 0 to 86,400,000, default 0) and a
# compact date rule from 43,614 days before to 30 days after the run date.
FEED_RULES = {
    "rules": [
        {
            "field": name,
            "rule_type": "Number",
            "params": {
                "decimal_places": 0,
                "fix_decimal_places": True,
                "minimum_value": 0,
                "maximum_value": 86400000,
                "fallback_mode": "use_default",
                "default_value": 0,
            },
        }
        for name in ("Selling Price", "Original Price", "Size", "Rating")
    ]
    + [
        {
            "field": "date",
            "rule_type": "Date",
            "params": {
                "date_format": "%Y%m%d",
                "range_check": "rolling",
                "range_minimum": -43614,
                "range_maximum": 30,
                "fallback_mode": "do_not_replace",
            },
        }
    ]
}


def feed_rule_set() -> RuleSet:
    return RuleSet.from_config(FEED_RULES)


def apply_rules(rows: DataFrame, rules: RuleSet, as_of=None) -> DataFrame:
    """Cleaned values for every ruled column plus ``findings``.

    Columns without a rule pass through unchanged.  One row out per row in."""
    prefix = "__o_"
    checked = rules.with_outcomes(rows, as_of, prefix)
    ruled = {r.field for r in rules.rules}
    cols = [F.col(f"{prefix}{c}_value").alias(c) if c in ruled else F.col(c) for c in rows.columns]
    return checked.select(*cols, rules.findings(prefix).alias("findings"))


def with_quarantine_flag(rows: DataFrame, rules: RuleSet, as_of=None, name: str = "quarantined") -> DataFrame:
    """``rows`` (unchanged) plus a flag for rows the rules quarantine."""
    prefix = "__q_"
    checked = rules.with_outcomes(rows, as_of, prefix)
    return fence(checked.select(*rows.columns, rules.quarantined(prefix).alias(name)), [name])


def rule_report(findings_rows: DataFrame, keys: Iterable[str] = ("day", "file")) -> DataFrame:
    """Findings per key, field and reason with their action and count."""
    keys = list(keys)
    return (
        explode_findings(findings_rows, keys)
        .groupBy(*keys, F.col("f.field").alias("field"), F.col("f.reason").alias("reason"))
        .agg(F.first("f.action").alias("action"), F.count(F.lit(1)).alias("cells"))
    )


def finding_counts(rows: DataFrame, rules: RuleSet, as_of, keys: Iterable[str]) -> DataFrame:
    """``cells`` of each field and reason found per group, and all ``rows`` of the
    group.  Each finding is a conditional count of one aggregation; only the few
    result rows are unfolded."""
    keys, prefix = list(keys), "__c_"
    found = [(r.field, reason, f"{r.field}_{reason}") for r in rules.rules for reason in REASONS]
    counts = [F.count_if(F.col(f"{prefix}{field}_reason") == reason).alias(name) for field, reason, name in found]
    groups = rules.with_outcomes(rows, as_of, prefix).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), *counts)
    cells = F.array(*[F.struct(F.lit(field).alias("field"), F.lit(reason).alias("reason"), F.col(name).alias("cells")) for field, reason, name in found])
    return groups.select(*keys, "rows", F.inline(cells)).where("cells > 0").select(*keys, "field", "reason", "cells", "rows")


def number_rule_table(lines: DataFrame, rule: NumberRule, columns: Iterable[str]) -> DataFrame:
    """Verdict of ``rule`` on every distinct text of each of ``columns``.

    Each column's distinct values are found with a partial aggregation before
    the rule is evaluated, so the rule runs once per distinct text."""
    parts = []
    for c in columns:
        vals = lines.select(F.lit(c).alias("field"), F.col(c).alias("value_text")).distinct()
        parts.append(
            with_rule(vals, rule, "value_text", out="r").select(
                "field", "value_text", F.col("r_value").alias("value"), F.col("r_reason").alias("reason"), F.col("r_action").alias("action")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def date_rule_table(lines: DataFrame, rule: DateRule, as_of=None, column: str = "date") -> DataFrame:
    vals = lines.select(F.col(column).alias("value_text")).distinct()
    return with_rule(vals, rule, "value_text", as_of, out="r").select(
        "value_text", F.col("r_value").alias("value"), F.col("r_reason").alias("reason"), F.col("r_action").alias("action")
    )


# ---------------------------------------------------------------------------
# Validation of a rules table (rule_set, rule_id, field, rule_type, params).

KNOWN_FIELDS = tuple(h.strip() for h in HEADER_TO_COLUMN)


def rule_problems(rules_table: DataFrame) -> DataFrame:
    """Every problem of every declared rule: one row per rule and problem.

    Checks, per rule: unknown rule type (no further checks), unknown field,
    a repeated field within the set, missing parameters, unknown fallback
    mode, unsupported date directives and an inverted range."""
    from pyspark.sql import Window

    p = F.col("params")
    fld = F.regexp_replace(F.col("field"), r"^\s+|\s+$", "")
    is_num = F.col("rule_type") == F.lit("Number")
    is_date = F.col("rule_type") == F.lit("Date")
    known_type = is_num | is_date
    fallback = p.getField("fallback_mode")
    num_missing = (
        p.getField("decimal_places").isNull()
        | p.getField("minimum_value").isNull()
        | p.getField("maximum_value").isNull()
        | fallback.isNull()
        | ((fallback == F.lit("use_default")) & p.getField("default_value").isNull())
    )
    date_missing = (
        p.getField("date_format").isNull()
        | p.getField("range_check").isNull()
        | p.getField("range_minimum").isNull()
        | p.getField("range_maximum").isNull()
        | fallback.isNull()
    )
    missing = p.isNull() | F.when(is_num, num_missing).otherwise(date_missing)
    earlier = Window.partitionBy("rule_set", "_field").orderBy("rule_id")
    bad_range = F.when(
        is_num, p.getField("minimum_value") > p.getField("maximum_value")
    ).otherwise(p.getField("range_minimum") > p.getField("range_maximum"))
    checks = [
        ("unknown_field", ~fld.isin(*KNOWN_FIELDS)),
        ("duplicate_field", F.col("_rank") > 1),
        ("missing_params", missing),
        ("unknown_fallback", fallback.isNotNull() & ~fallback.isin(*FALLBACK_ACTIONS)),
        ("bad_date_format", is_date & p.getField("date_format").rlike("%([^Ymd]|$)")),
        ("bad_range", bad_range),
        ("unknown_range_check", is_date & (p.getField("range_check") != "rolling")),
    ]
    problems = F.when(
        ~known_type | F.col("rule_type").isNull(), F.array(F.lit("unknown_rule_type"))
    ).otherwise(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]))
    return (
        rules_table.withColumn("_field", fld)
        .withColumn("_rank", F.row_number().over(earlier))
        .select("rule_set", "rule_id", F.explode(problems).alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def rule_parameters(rules_table: DataFrame) -> tuple[DataFrame, list]:
    """Valid rule sets as data: ``rule_set`` and, for each column that any set
    checks, the parameters of its rule (``rule_<column>``, null without one).

    Also returns the distinct ``(column, rule_type, decimal_places, date_format)``
    in use, which expressions need as constants; a configuration has few."""
    bad = rule_problems(rules_table).select("rule_set").distinct()
    columns = F.create_map(*[F.lit(x) for pair in HEADER_TO_COLUMN.items() for x in pair])
    column = F.try_element_at(columns, F.regexp_replace("field", r"^\s+|\s+$", ""))
    valid = rules_table.join(bad, "rule_set", "left_anti").select("rule_set", column.alias("column"), "rule_type", "params")
    shapes = valid.select("column", "rule_type", "params.decimal_places", "params.date_format").distinct().collect()
    checked = [c for c in CELL_COLUMNS if c in {s["column"] for s in shapes}]
    rules = [F.first(F.when(F.col("column") == c, F.col("params")), ignorenulls=True).alias(f"rule_{c}") for c in checked]
    return valid.groupBy("rule_set").agg(*(rules or [F.count(F.lit(1)).alias("rules")])), shapes


def parameter_stages(column: str, shapes: list, tmp: str, as_of) -> list[dict[str, Column]]:
    """The checks of ``NumberRule`` and ``DateRule`` on one cell, with the row's own
    parameters in ``rule_<column>``; a row without a rule there has no reason."""
    rule, cell = F.col(f"rule_{column}"), F.col(column)
    shapes = [s for s in shapes if s["column"] == column]
    places = sorted({s["decimal_places"] for s in shapes if s["rule_type"] == "Number"})
    formats = sorted({s["date_format"] for s in shapes if s["rule_type"] == "Date"})
    t, x, rounded, date, reason = (F.col(f"{tmp}_{name}") for name in ("t", "x", "rounded", "date", "reason"))
    fixed = F.coalesce(rule["fix_decimal_places"], F.lit(True))
    by_places = by_format = F.when(F.lit(False), F.lit(None))
    for n in places:
        by_places = by_places.when(rule["decimal_places"] == n, F.bround(x, n).cast(_PARSE_TYPE))
    for f in formats:
        by_format = by_format.when(rule["date_format"] == f, DateFormat(f).parse(cell))
    compared = F.when(fixed, rounded).otherwise(x)
    number_fits = compared.between(rule["minimum_value"].cast(_PARSE_TYPE), rule["maximum_value"].cast(_PARSE_TYPE))
    number = F.when(~F.col(f"{tmp}_num"), UNPARSEABLE).when(x.isNull() | ~number_fits, OUT_OF_RANGE).when(rounded != x, PRECISION)
    date_fits = F.datediff(date, F.lit(as_date(as_of))).between(rule["range_minimum"], rule["range_maximum"])
    dated = F.when(date.isNull(), UNPARSEABLE).when(~date_fits, OUT_OF_RANGE)
    fallbacks = F.create_map(*[F.lit(v) for pair in FALLBACK_ACTIONS.items() for v in pair])
    is_date = rule["date_format"].isNotNull()
    return [
        {f"{tmp}_t": _trimmed(cell)},
        {f"{tmp}_num": t.rlike(NUMBER_PATTERN), f"{tmp}_x": t.try_cast(_PARSE_TYPE), f"{tmp}_date": by_format.cast("date")},
        {f"{tmp}_x": _not_quite_zero(x, t)},
        {f"{tmp}_rounded": by_places.cast(_PARSE_TYPE)},
        {f"{tmp}_reason": F.when(rule.isNull(), None).when(cell.isNull() | (t == ""), MISSING).when(is_date, dated).otherwise(number)},
        {f"{tmp}_action": F.when((reason == PRECISION) & fixed, "rounded").when(reason.isNotNull(), fallbacks[rule["fallback_mode"]])},
    ]


def with_own_findings(rows: DataFrame, rules_table: DataFrame, as_of) -> DataFrame:
    """``rows`` plus ``findings`` of the rule set that each row names in
    ``rule_set``; rows whose set has a problem or no rule are left out.

    The parameters are joined as columns, so each cell is parsed and checked once,
    however many sets there are."""
    parameters, shapes = rule_parameters(rules_table)
    checked = [c.removeprefix("rule_") for c in parameters.columns if c.startswith("rule_") and c != "rule_set"]
    found = staged(rows.join(parameters, "rule_set"), [parameter_stages(c, shapes, f"__w_{c}", as_of) for c in checked])
    entries = [(c, F.col(f"__w_{c}_reason"), F.col(f"__w_{c}_action")) for c in checked]
    return found.select(*rows.columns, findings_array(entries).alias("findings"))


def rule_sets_from_table(rules_table: DataFrame) -> dict[str, RuleSet]:
    """Valid rule sets of a rules table, keyed by name.

    A rule set becomes part of a query's expressions, so its rules are brought
    to the driver.  Sets with any problem are left out."""
    bad = {r["rule_set"] for r in rule_problems(rules_table).select("rule_set").distinct().collect()}
    out: dict[str, list] = {}
    for r in rules_table.orderBy("rule_set", "rule_id").collect():
        if r["rule_set"] in bad:
            continue
        params = r["params"].asDict() if r["params"] is not None else None
        out.setdefault(r["rule_set"], []).append((r["field"], r["rule_type"], params))
    return {name: RuleSet.from_entries(entries) for name, entries in out.items()}
