"""Approximate statistics against brute force, and the review sample."""

from collections import Counter

from pyspark.sql import functions as F

from compare import sf_dir
from shelfline.operators import deliveries as dlv
from shelfline.operators import prices as pr
from shelfline.plans import jobs
from shelfline.schema import CELL_COLUMNS
from shelfline.sources.tables import read_lines


def test_approx_unique_rows_within_five_percent(spark):
    d = sf_dir("odd")
    approx = {r.source_key: r for r in jobs.approx_unique_row_count(spark, d).collect()}
    exact = {r.source_key: r for r in jobs.unique_row_count(spark, d).collect()}
    assert approx.keys() == exact.keys()
    for k, e in exact.items():
        assert approx[k].rows == e.rows
        assert abs(approx[k].approx_unique_rows - e.unique_rows) <= 0.05 * e.unique_rows


def test_fingerprint_tells_null_positions_apart(spark):
    df = spark.createDataFrame([("a", None), (None, "a")], "brand string, resolution string")
    fps = [r[0] for r in df.select(pr.row_fingerprint(("brand", "resolution"))).collect()]
    assert fps[0] != fps[1]


def test_approx_distinct_listings_within_five_percent(spark):
    d = sf_dir("odd")
    rows = dlv.eligible_lines(read_lines(spark, d), jobs.FEED_AS_OF, jobs.FEED_LOOKBACK_DAYS)
    exact = {
        r.day: (r.rows, r.n)
        for r in rows.groupBy("day")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.struct("brand", "resolution", "size", "os")).alias("n"))
        .collect()
    }
    for r in jobs.approx_distinct_listings(spark, d).collect():
        assert r.rows == exact[r.day][0]
        assert abs(r.approx_products - exact[r.day][1]) <= 0.05 * exact[r.day][1]


def test_price_quantiles_are_within_one_percent_of_rank(spark):
    d = sf_dir("odd")
    rows = dlv.eligible_lines(read_lines(spark, d), jobs.FEED_AS_OF, jobs.FEED_LOOKBACK_DAYS)
    acc = pr.with_accepted(rows, ("selling_price",)).where("selling_price_ok")
    values: dict = {}
    for r in acc.select("brand", "selling_price_value").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_price_quantiles(spark, d).collect():
        v = sorted(values[r.brand])
        assert r.listings == len(v)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert got in v
            below = sum(1 for x in v if x < got) / len(v)
            at_or_below = sum(1 for x in v if x <= got) / len(v)
            assert below - 0.01 <= q <= at_or_below + 0.01


def test_review_sample_is_bounded_repeatable_and_drawn_from_quarantine(spark):
    d = sf_dir("odd")
    a = jobs.review_sample(spark, d, k=5, seed=11).collect()
    b = jobs.review_sample(spark, d, k=5, seed=11).collect()
    assert Counter(map(tuple, a)) == Counter(map(tuple, b))
    flagged = jobs.quarantine_flags(spark, d).where("quarantined").drop("quarantined")
    pool = Counter(map(tuple, flagged.collect()))
    picked = Counter(map(tuple, a))
    assert all(pool[k] >= n for k, n in picked.items())
    per_file = Counter((r.day, r.file) for r in a)
    files = Counter((k[0], k[1]) for k in pool.elements())
    assert per_file.keys() == files.keys()
    assert all(per_file[f] == min(5, files[f]) for f in files)


def test_outlier_flags_cover_every_accepted_listing(spark):
    d = sf_dir("sf0.001")
    flags = jobs.price_outlier_flags(spark, d)
    rows = dlv.eligible_lines(read_lines(spark, d), jobs.FEED_AS_OF, jobs.FEED_LOOKBACK_DAYS)
    acc = pr.with_accepted(rows, ("size", "selling_price")).where("size_ok AND selling_price_ok AND selling_price_value > 0")
    assert flags.count() == acc.count()
    bad = flags.where("outlier AND price BETWEEN lower_bound AND upper_bound").count()
    assert bad == 0
    assert set(flags.columns) >= {"source_key", *CELL_COLUMNS, "outlier"}
