"""Runs after deliveries changed leave what a fresh run would.  All rows are
made up for the test."""

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfline.operators import prices as pr
from shelfline.operators import rules as rl
from shelfline.plans import ingest as ing
from shelfline.plans import tables as tb
from shelfline.schema import CELL_COLUMNS
from shelfline.sources.deliveries import read_deliveries

HEADER = "Brand,Resolution,Size ,Selling Price,Original Price,Operating System,Rating,date\n"
DAYS = ["20240101", "20240102", "20240103", "20240104"]


def line(day, price=300, end=""):
    return f"Acme,HD,40,{price},400,Pine,4.1,{day}{end}\n"


def deliver(root, day, body):
    os.makedirs(os.path.join(root, day), exist_ok=True)
    with open(os.path.join(root, day, "a.csv"), "w") as fh:
        fh.write(HEADER + body)


def published(spark, table):
    return Counter(tuple(r) for r in spark.table(table).collect())


@pytest.mark.parametrize("chunk_days", [None, 2])
def test_rerun_after_changes_equals_a_fresh_ingest(spark, scratch, chunk_days):
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "data")
    for day in DAYS:
        deliver(landing, day, line(day))
    database = f"rerun_{chunk_days or 0}"
    run = lambda where, table, **more: ing.publish_brand(spark, read_deliveries(spark, landing), where, "Acme", table=table, database=database, as_of="2024-01-05", lookback_days=10, **more)
    run(root, "kept", chunk_days=chunk_days)
    deliver(landing, DAYS[0], line(DAYS[0], 999))  # changed
    deliver(landing, DAYS[1], line(DAYS[1], end=",extra"))  # broken: rejected now
    deliver(landing, DAYS[2], "Borel,HD,40,300,400,Pine,4.1,20240103\n")  # the brand is gone
    again = run(root, "kept", chunk_days=chunk_days)
    fresh = run(os.path.join(scratch, "fresh"), "fresh")
    assert published(spark, again.table) == published(spark, fresh.table)
    assert again.days == [DAYS[0], DAYS[3]] and again.report.count() and again.profile.count() == 4
    tb.drop_table(spark, database, "kept")
    assert published(spark, tb.rebuild_table(spark, database, "kept", root)) == published(spark, fresh.table)
    tb.teardown(spark, database, "fresh")


def test_restart_with_another_chunk_length_and_a_changed_delivery(spark, scratch):
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "data")
    for day in DAYS:
        deliver(landing, day, line(day))
    options = dict(table="t", database="restarted", as_of="2024-01-04", lookback_days=3)
    run = lambda **more: ing.publish_brand(spark, read_deliveries(spark, landing), root, "Acme", **options, **more)

    def stop(first, last):
        if last.day == 2:
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        run(chunk_days=1, on_chunk=stop)
    deliver(landing, DAYS[0], line(DAYS[0], 777))
    name = run(chunk_days=4).table
    found = {r.day: r.selling_price for r in spark.table(name).collect()}
    assert found == {DAYS[0]: "777", DAYS[1]: "300", DAYS[2]: "300", DAYS[3]: "300"}
    tb.teardown(spark, "restarted", "t")


def test_implausible_prices_are_flagged_in_groups_of_any_size(spark):
    groups = [("HD", "40", 300 + i % 40) for i in range(200)] + [("4K", "55", p) for p in (300, 310, 305, 80_000_000)] + [("HD", "40", 0), ("8K", "75", 320)]
    rows = [("20240101/a.csv", "Acme", r, s, str(p), "400", "Pine", "4.1", "20240101") for r, s, p in groups]
    frame = spark.createDataFrame(rows, "source_key string, " + ", ".join(f"{c} string" for c in CELL_COLUMNS))
    flags = pr.price_outlier_flags(frame)
    assert flags.count() == len(rows)
    assert sorted(r.price for r in flags.where("outlier").collect()) == [0, 80_000_000]


def test_quartiles_come_from_counts_of_any_size(spark):
    many = 10**12
    counts = [("HD", 40, 0, many), ("HD", 40, 100, many), ("HD", 40, 200, many), ("HD", 40, 300, 2 * many), ("HD", 50, 500, 1), (None, 50, 0, 3)]
    found = pr.quartiles(spark.createDataFrame(counts, "resolution string, size int, price long, listings long"), ["resolution", "size"])
    prices = {(r.level, r.resolution, r.size): (r.group_listings, r.n, r.q and [round(math.exp(x)) for x in r.q]) for r in found.collect()}
    assert prices[0, "HD", 40] == (5 * many, 4 * many, [100, 200, 300])
    assert prices[0, None, 50] == (3, 0, None)
    assert prices[1, "HD", None] == (5 * many + 1, 4 * many + 1, [200, 300, 300])
    assert prices[3, None, None][0] == 5 * many + 4


def test_bounds_are_exact(spark):
    rule = rl.NumberRule("selling_price", decimal_places=0, fix_decimal_places=False)
    cells = spark.createDataFrame([("86400000.000000001",), ("86400000",)], "x string")
    out = rl.staged(cells, [rule.stages(F.col("x"), "t")])
    assert [r.t_reason for r in out.collect()] == [rl.OUT_OF_RANGE, None]
