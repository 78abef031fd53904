"""Rule semantics on hand-made cells, including the odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfline.operators import rules as rl

AS_OF = dt.date(2024, 1, 31)


def evaluate(spark, rule, values, as_of=AS_OF):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, c string")
    out = rl.with_rule(df, rule, "c", as_of, out="r").orderBy("i")
    return [tuple(r) for r in out.select("c", "r_value", "r_reason", "r_action").collect()]


NUMBER_CASES = [
    ("0", 0, None, None),
    ("86400000", 86400000, None, None),
    ("4.0", 4, None, None),
    ("1e3", 1000, None, None),
    (" 55", 55, None, None),
    ("4.4", 4, "precision", "rounded"),
    ("4.5", 4, "precision", "rounded"),
    ("3.5", 4, "precision", "rounded"),
    ("-0.4", 0, "precision", "rounded"),
    ("1e-30", 0, "precision", "rounded"),
    ("1e-18", 0, "precision", "rounded"),
    ("-0.0000000000000000000001", 0, "precision", "rounded"),
    ("-0.0e-30", 0, None, None),
    ("-1", 0, "out_of_range", "defaulted"),
    ("86400001", 0, "out_of_range", "defaulted"),
    ("1e400", 0, "out_of_range", "defaulted"),
    ("big", 0, "unparseable", "defaulted"),
    ("1,000", 0, "unparseable", "defaulted"),
    ("NaN", 0, "unparseable", "defaulted"),
    ("55 inch", 0, "unparseable", "defaulted"),
    ("", 0, "missing", "defaulted"),
    ("   ", 0, "missing", "defaulted"),
    (None, 0, "missing", "defaulted"),
]


def test_number_rule_cases(spark):
    got = evaluate(spark, rl.NumberRule("c"), [c[0] for c in NUMBER_CASES])
    assert got == [tuple(c) for c in NUMBER_CASES]


def test_number_rule_without_decimal_fixing(spark):
    rule = rl.NumberRule("c", fix_decimal_places=False)
    got = dict((r[0], r[1:]) for r in evaluate(spark, rule, ["4.0", "1e2", "4.4", "4.5", "-0.4", "7", "-1e-30"]))
    assert got["4.0"] == (4, None, None)
    assert got["1e2"] == (100, None, None)
    assert got["4.4"] == (0, "precision", "defaulted")
    assert got["4.5"] == (0, "precision", "defaulted")
    assert got["-0.4"] == got["-1e-30"] == (0, "out_of_range", "defaulted")
    assert got["7"] == (7, None, None)


def test_number_rule_keeps_text_without_replacement(spark):
    rule = rl.NumberRule("c", decimal_places=1, fallback_mode="do_not_replace", default_value=None)
    got = dict((r[0], r[1:]) for r in evaluate(spark, rule, ["4.55", "big", "4.2"]))
    assert got["4.55"] == ("4.6", "precision", "rounded")
    assert got["big"] == ("big", "unparseable", "kept")
    assert got["4.2"] == ("4.2", None, None)


DATE_CASES = [
    ("19040903", None),
    ("20240301", None),
    ("19040902", "out_of_range"),
    ("20240302", "out_of_range"),
    ("20240230", "unparseable"),
    ("2024011", "unparseable"),
    ("2024-01-15", "unparseable"),
    ("n.d.", "unparseable"),
    (" ", "missing"),
    (None, "missing"),
]


def test_date_rule_cases(spark):
    got = evaluate(spark, rl.DateRule("c"), [c[0] for c in DATE_CASES])
    assert [(r[0], r[2]) for r in got] == DATE_CASES
    assert all(r[1] == r[0] for r in got)
    assert all((r[3] == "kept") == (r[2] is not None) for r in got)


def test_date_rule_other_format(spark):
    rule = rl.DateRule("c", date_format="%Y-%m-%d", range_minimum=-10, range_maximum=10)
    got = dict((r[0], r[2]) for r in evaluate(spark, rule, ["2024-01-30", "20240130", "2024-02-30", "2023-01-01"]))
    assert got == {"2024-01-30": None, "20240130": "unparseable", "2024-02-30": "unparseable", "2023-01-01": "out_of_range"}


def test_rule_set_findings_in_rule_order(spark):
    rules = rl.feed_rule_set()
    cols = "brand string, resolution string, size string, selling_price string, original_price string, os string, rating string, date string"
    df = spark.createDataFrame([("A", "HD", "big", "-1", "900", "X", "4.4", None)], cols)
    row = rl.apply_rules(df, rules, AS_OF).first()
    assert [(f.field, f.reason, f.action) for f in row.findings] == [
        ("selling_price", "out_of_range", "defaulted"),
        ("size", "unparseable", "defaulted"),
        ("rating", "precision", "rounded"),
        ("date", "missing", "kept"),
    ]
    assert (row.size, row.selling_price, row.original_price, row.rating) == (0, 0, 900, 4)


def test_quarantine_ignores_precision_alone(spark):
    rules = rl.feed_rule_set().with_fallback("quarantine")
    cols = "brand string, resolution string, size string, selling_price string, original_price string, os string, rating string, date string"
    df = spark.createDataFrame(
        [("A", "HD", "55", "500", "900", "X", "4.4", "20240115"), ("A", "HD", "55", "500", "900", "X", None, "20240115")], cols
    )
    flags = [r.quarantined for r in rl.with_quarantine_flag(df, rules, AS_OF).collect()]
    assert flags == [False, True]


@pytest.mark.parametrize(
    "config",
    [
        {"rules": [{"field": "Colour", "rule_type": "Number", "params": {}}]},
        {"rules": [{"field": "Rating", "rule_type": "Regex", "params": None}]},
        {
            "rules": [
                {"field": "Rating", "rule_type": "Number", "params": {"fallback_mode": "use_default", "default_value": 0}},
                {"field": " Rating", "rule_type": "Number", "params": {"fallback_mode": "use_default", "default_value": 0}},
            ]
        },
        {"rules": [{"field": "date", "rule_type": "Date", "params": {"date_format": "%Y-%m-%d %H", "fallback_mode": "do_not_replace"}}]},
        {"rules": [{"field": "Size", "rule_type": "Number", "params": {"fallback_mode": "drop_it"}}]},
    ],
)
def test_invalid_rule_sets_are_refused_before_any_data(config):
    with pytest.raises((rl.RuleConfigError, ValueError)):
        rl.RuleSet.from_config(config)


def test_size_rule_resolves_header_with_trailing_space():
    rules = rl.RuleSet.from_config({"rules": [{"field": "Size ", "rule_type": "Number", "params": {"default_value": 0}}]})
    assert rules.rules[0].field == "size"


def test_rule_problems_on_a_made_up_rules_table(spark):
    params = (
        "struct<decimal_places:int,fix_decimal_places:boolean,minimum_value:double,maximum_value:double,"
        "fallback_mode:string,default_value:double,date_format:string,range_check:string,range_minimum:int,range_maximum:int>"
    )
    schema = f"rule_id bigint, rule_set string, field string, rule_type string, params {params}"
    num = (0, True, 0.0, 10.0, "use_default", 0.0, None, None, None, None)
    rows = [
        (1, "ok", "Size", "Number", num),
        (2, "bad", "Size", "Number", num),
        (3, "bad", " Size", "Number", (0, True, 5.0, 1.0, "use_default", None, None, None, None, None)),
        (4, "bad", "Screen", "Number", num),
        (5, "bad", "Rating", "Regex", None),
        (6, "bad", "date", "Date", (None, None, None, None, "drop_it", None, "%Y-%m-%d %H", "rolling", 5, -5)),
    ]
    got = {(r.rule_id, r.problem) for r in rl.rule_problems(spark.createDataFrame(rows, schema)).collect()}
    assert got == {
        (3, "duplicate_field"),
        (3, "missing_params"),
        (3, "bad_range"),
        (4, "unknown_field"),
        (5, "unknown_rule_type"),
        (6, "unknown_fallback"),
        (6, "bad_date_format"),
        (6, "bad_range"),
    }
