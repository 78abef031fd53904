"""Delivery reading, admission and publishing on a landing area written by
the test.  All rows below are made up for the test."""

import os

import pytest
from pyspark.sql import functions as F

from shelfline.operators import deliveries as dlv
from shelfline.plans import ingest as ing
from shelfline.plans import tables as tb
from shelfline.schema import CELL_COLUMNS
from shelfline.sources.deliveries import read_deliveries

HEADER = "Brand,Resolution,Size ,Selling Price,Original Price,Operating System,Rating,date"
MAIN = """Acme,4K,55,500,900,Orbit,4.6,20240115
Acme,4K,55,500,900,Orbit,4.6,20240115
Acme,HD,32,150,200,Orbit,,20240115
Acme,HD,32,150,200,Orbit,,20240115
Acme,"HD, 28"" class",big,-1,86400001,Pine,4.0,20240114
acme,HD,32,150,200,Pine,3.1,20240115
Borel,8K,75,2000,2500,Pine,4.9,n.d.
,HD,24,90,120,Pine,3.0,20240115
Acme, padded ,"",40,50,Pine,3.3,20240115
"""
VALID = "Acme,HD,40,300,400,Pine,4.1,{day}\n"
FILES = {
    "20240115/a.csv": MAIN,
    "20240116/a.csv": VALID.format(day="20240116"),
    "20240116/sub/b.csv": VALID.format(day="20240116") * 2,
    "20240117/a.csv": "Borel,HD,40,300,400,Pine,4.1,20240117\n",
    "20240118/a.csv": VALID.format(day="20240118") + "Acme,HD,40,300,400,Pine,4.1,20240230\n",
    "20240119/a.csv": VALID.format(day="20240119") + "Acme,HD,40,300,400,Pine,4.1,20240119,extra\n",
    "20170328/a.csv": VALID.format(day="20170328"),
    "20240131/a.csv": VALID.format(day="20240131"),
    "20170327/a.csv": VALID.format(day="20170327"),
    "20240201/a.csv": VALID.format(day="20240201"),
    "misc/a.csv": VALID.format(day="20240120"),
    "20240115/a.txt": VALID.format(day="20240115"),
    "20240115/b.CSV": VALID.format(day="20240115"),
}
AS_OF = "2024-01-31"


@pytest.fixture()
def landing(scratch):
    root = os.path.join(scratch, "landing")
    for key, body in FILES.items():
        path = os.path.join(root, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write(HEADER + "\n" + body)
    return root


def test_reader_keeps_text_nulls_and_width(spark, landing):
    lines = read_deliveries(spark, landing)
    keys = {r[0] for r in lines.select("source_key").distinct().collect()}
    assert "20240115/a.txt" not in keys and "20240115/b.CSV" not in keys
    assert "20240116/sub/b.csv" in keys and "misc/a.csv" in keys
    main = lines.where(F.col("source_key") == "20240115/a.csv")
    assert main.count() == 9
    quoted = main.where(F.col("brand") == "Acme").where(F.col("size") == "big").first()
    assert quoted.resolution == 'HD, 28" class'
    padded = main.where(F.col("resolution") == " padded ").first()
    assert padded is not None and padded.size == ""
    assert main.where(F.col("rating").isNull()).count() == 2
    wide = lines.where(F.col("source_key") == "20240119/a.csv").groupBy("n_fields").count().collect()
    assert {(r[0], r[1]) for r in wide} == {(8, 1), (9, 1)}


def test_changed_header_is_refused(spark, scratch):
    root = os.path.join(scratch, "bad")
    os.makedirs(os.path.join(root, "20240115"))
    with open(os.path.join(root, "20240115", "a.csv"), "w") as fh:
        fh.write("Brand,Resolution,Size,Selling Price,Original Price,Operating System,Rating,date\nA,B,1,2,3,4,5,20240115\n")
    with pytest.raises(Exception):
        read_deliveries(spark, root).collect()


def test_admission_and_profile(spark, landing):
    lines = read_deliveries(spark, landing)
    v = {r.source_key: r.reason for r in dlv.admission_gate(lines, "Acme", AS_OF).collect()}
    assert v == {
        "20240115/a.csv": None,
        "20240116/a.csv": None,
        "20240116/sub/b.csv": None,
        "20240117/a.csv": "no_brand_rows",
        "20240118/a.csv": "bad_date",
        "20240119/a.csv": "malformed_row",
        "20170328/a.csv": None,
        "20240131/a.csv": None,
    }
    p = {r.source_key: r for r in dlv.delivery_profile(lines, "Acme", AS_OF).collect()}["20240115/a.csv"]
    assert (p.brand_rows, p.unique_rows, p.off_day_rows) == (6, 4, 1)
    assert (str(p.min_date), str(p.max_date)) == ("2024-01-14", "2024-01-15")


def published(spark, table):
    return sorted(tuple(r) for r in spark.table(table).select(*CELL_COLUMNS, "day", "file").collect())


def test_ingest_publishes_raw_rows_and_is_idempotent(spark, landing, scratch):
    dest = os.path.join(scratch, "curated")
    tb.create_database(spark, "t_ingest", os.path.join(scratch, "db"))
    res = ing.ingest(spark, landing, dest, "Acme", table="acme", database="t_ingest", as_of=AS_OF)
    first = published(spark, res.table)
    assert len(first) == 6 + 1 + 2 + 1 + 1
    assert ("Acme", 'HD, 28" class', "big", "-1", "86400001", "Pine", "4.0", "20240114", "20240115", "a.csv") in first
    assert sum(1 for r in first if r[-1] == "sub/b.csv") == 2
    assert {r[-2] for r in first} == {"20240115", "20240116", "20170328", "20240131"}
    rejected = {r.source_key: r.reason for r in res.rejected.collect()}
    assert rejected["20240119/a.csv"] == "malformed_row"
    ing.ingest(spark, landing, dest, "Acme", table="acme", database="t_ingest", as_of=AS_OF)
    assert published(spark, res.table) == first
    files = {f for _, _, fs in os.walk(res.dataset_root) for f in fs if f.endswith(".csv")}
    assert files


def test_scrubbed_ingest_and_rescrub(spark, landing, scratch):
    tb.create_database(spark, "t_scrub", os.path.join(scratch, "db"))
    res = ing.ingest(
        spark, landing, os.path.join(scratch, "curated"), "Acme", table="acme", database="t_scrub", as_of=AS_OF, publish=ing.SCRUBBED
    )
    t = spark.table(res.table)
    assert dict(t.dtypes)["rating"] == "bigint"
    odd = t.where(F.col("resolution") == 'HD, 28" class').first()
    assert (odd.size, odd.selling_price, odd.original_price, odd.rating) == (0, 0, 0, 4)
    assert t.where(F.col("rating").isNull() | F.col("size").isNull()).count() == 0
    cleaned = t.select(*[F.col(c).cast("string").alias(c) for c in CELL_COLUMNS])
    again = ing.rl.apply_rules(cleaned, ing.rl.feed_rule_set(), AS_OF)
    assert again.where(F.size("findings") > F.lit(0)).where(
        F.exists("findings", lambda f: f["field"] != F.lit("date"))
    ).count() == 0


def test_restart_after_stop_ends_like_one_run(spark, landing, scratch):
    lines = read_deliveries(spark, landing)
    tb.create_database(spark, "t_restart", os.path.join(scratch, "db"))
    root = os.path.join(scratch, "curated", "Acme-data")
    seen = []

    class Stop(Exception):
        pass

    def stop(lo, hi):
        seen.append(lo)
        if len(seen) == 2:
            raise Stop()

    opts = dict(table="acme", database="t_restart", as_of=AS_OF, chunk_days=1000)
    with pytest.raises(Stop):
        ing.publish_brand(spark, lines, root, "Acme", on_chunk=stop, **opts)
    # A stray half-written day left by the stopped attempt (made up for the test).
    stray = dlv.published_rows(lines, "Acme", AS_OF).where(F.col("file") == "sub/b.csv").limit(1)
    tb.write_by_day(stray, root)
    tb.drop_table(spark, "t_restart", "acme")
    redone = []
    res = ing.publish_brand(spark, lines, root, "Acme", on_chunk=lambda lo, hi: redone.append(lo), **opts)
    # Chunks committed before the stop are skipped on restart.
    assert len(seen) == 2 and set(seen).isdisjoint(redone) and len(redone) == 1
    tb.drop_table(spark, "t_restart", "whole")
    once = ing.publish_brand(spark, lines, os.path.join(scratch, "once"), "Acme", table="whole", database="t_restart", as_of=AS_OF)
    assert published(spark, res.table) == published(spark, once.table)


def test_catch_up_equals_widened_window(spark, landing, scratch):
    tb.create_database(spark, "t_catch", os.path.join(scratch, "db"))
    root = os.path.join(scratch, "curated", "Acme-data")
    results = ing.catch_up(spark, landing, root, "Acme", "2024-01-15", "2024-01-31", table="acme", database="t_catch", lookback_days=2500)
    lines = read_deliveries(spark, landing)
    expected = sorted(
        tuple(r)
        for r in dlv.published_rows(lines, "Acme", "2024-01-31", 2500 + 16).select(*CELL_COLUMNS, "day", "file").collect()
    )
    assert published(spark, results[-1].table) == expected
    assert len(results) == 17 and all(set(results[0].days) - set(r.days) <= {d for d in results[0].days if d < "20170501"} for r in results)


def test_stored_days_are_added_to_the_catalog(spark, scratch):
    targets = spark.createDataFrame([(1, "t_register", "acme", "s3://store/acme")], "target_id long, database_name string, table_name string, destination_root string")
    missing = spark.createDataFrame([(1, "acme", d, f"s3://store/acme/day={d}/") for d in ("20240102", "20240101")], "target_id long, table_name string, day string, location string")
    tb.create_database(spark, "t_register", os.path.join(scratch, "register.db"))
    for _ in range(2):  # partitions that exist are left alone
        assert ing.register_stored_days(spark, missing, targets, scratch).count() == 2
        assert [r[0] for r in spark.sql("SHOW PARTITIONS t_register.acme").collect()] == ["day=20240101", "day=20240102"]


def test_upsert_rewrites_only_the_given_days(spark, landing, scratch):
    tb.create_database(spark, "t_upsert", os.path.join(scratch, "db"))
    dest = os.path.join(scratch, "curated")
    res = ing.ingest(spark, landing, dest, "Acme", table="acme", database="t_upsert", as_of=AS_OF)
    untouched = os.path.join(res.dataset_root, "day=20240131")
    before = {f: os.path.getmtime(os.path.join(untouched, f)) for f in os.listdir(untouched)}
    # A new made-up row lands in one day's file; another day's only file turns malformed.
    with open(os.path.join(landing, "20240116", "a.csv"), "a") as fh:
        fh.write("Acme,HD,43,310,410,Pine,4.2,20240116\n")
    with open(os.path.join(landing, "20240115", "a.csv"), "a") as fh:
        fh.write("Acme,HD,43,310,410,Pine\n")
    ing.upsert_days(spark, landing, res.dataset_root, "Acme", ["20240116", "20240115"], table="acme", database="t_upsert", as_of=AS_OF)
    rows = published(spark, res.table)
    assert sum(1 for r in rows if r[-2] == "20240116") == 4
    assert not any(r[-2] == "20240115" for r in rows)
    assert {f: os.path.getmtime(os.path.join(untouched, f)) for f in os.listdir(untouched)} == before
