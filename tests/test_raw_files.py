"""Stored raw deliveries: columns bind by name, and one that can't be read is
rejected alone.  All contents here are made up for the test."""

from compare import sf_dir
from shelfline.operators import rules as rl
from shelfline.plans import jobs
from shelfline.sources.tables import read_table

USUAL = "Brand,Resolution,Size ,Selling Price,Original Price,Operating System,Rating,date\n"
FILES = {
    "20241201/usual.csv": USUAL + 'Acme,4K,55,100,200,"a ""b""\r\nc",4,20241201\n',
    "20241202/other.csv": "\r\ndate,Stock,Size,Brand\r\n20241202,9,43,Acme\r\n\r\n,,,Other\r\n",
    "20241203/open.csv": USUAL + 'Acme,4K,55,100,200,"x,4,20241203\n',
    "20241203/end.csv": USUAL + '"',
    "20241204/no_date.csv": "Brand,Size\nAcme,55\n",
    "20241205/empty.csv": "",
    "20241206/wide.csv": "Brand,date\nAcme,20241206,extra\n",
    "20241207/header.csv": USUAL,
    "20241208/date.csv": "Brand,date\nAcme,soon\n",
}


def files(spark):
    return spark.createDataFrame(list(FILES.items()), "source_key string, content string")


def test_rule_set_trial_counts_each_row_once(spark):
    folder = sf_dir("odd")
    rows = jobs._published(spark, folder, jobs.FEED_BRAND, jobs.FEED_AS_OF, jobs.FEED_LOOKBACK_DAYS)
    expected = {}
    for name, rules in rl.rule_sets_from_table(read_table(spark, folder, "quality_rules")).items():
        counts = dict.fromkeys(("quarantined", "changed", "kept", "clean"), 0)
        for (findings,) in rl.apply_rules(rows, rules, jobs.FEED_AS_OF).select("findings").collect():
            actions = {f.action for f in findings}
            counts["quarantined" if "quarantined" in actions else "changed" if actions & {"rounded", "defaulted"} else "kept" if actions else "clean"] += 1
        expected[name] = (sum(counts.values()), *counts.values())
    assert expected and {r[0]: tuple(r[1:]) for r in jobs.rule_set_trial(spark, folder).collect()} == expected
    nothing = jobs.rule_set_trial(spark, folder, brand="no such brand").collect()
    assert {r.rule_set for r in nothing} == set(expected) and all(r.rows == 0 for r in nothing)
