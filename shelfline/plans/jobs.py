"""Jobs over a folder of stored tables, one function per report.

Each job takes ``(spark, tables_dir)`` plus keyword parameters, reads the
tables it needs from ``tables_dir`` and returns a lazy DataFrame.  Defaults
are the TV listing feed preset: brand ``Veltrona``, runs as of the feed's
last delivery day ``2024-12-31`` and a 2,500-day lookback.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators import deliveries as dlv
from shelfline.operators import history as hist
from shelfline.operators import inventory as inv
from shelfline.operators import listings as lst
from shelfline.operators import manifest as mf
from shelfline.operators import prices as pr
from shelfline.operators import resends as rs
from shelfline.operators import rules as rl
from shelfline.operators import targets as tg
from shelfline.plans import quarantine as qr
from shelfline.schema import CELL_COLUMNS, WELL_FORMED_FIELDS
from shelfline.session import materialize, new_run_folder
from shelfline.sources import raw_files as rf
from shelfline.sources.tables import read_lines, read_table

FEED_BRAND = "Veltrona"
FEED_AS_OF = "2024-12-31"
FEED_LOOKBACK_DAYS = 2500


def delivery_window(spark: SparkSession, tables_dir: str, as_of=FEED_AS_OF, lookback_days=FEED_LOOKBACK_DAYS) -> DataFrame:
    return dlv.delivery_window(read_lines(spark, tables_dir), as_of, lookback_days)


def path_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dlv.path_lineage(read_lines(spark, tables_dir))


def brand_filter(spark: SparkSession, tables_dir: str, brand=FEED_BRAND) -> DataFrame:
    lines = read_lines(spark, tables_dir)
    return lines.where(dlv.brand_match(brand))


def admission_gate(spark, tables_dir, brand=FEED_BRAND, as_of=FEED_AS_OF, lookback_days=FEED_LOOKBACK_DAYS):
    return dlv.admission_gate(read_lines(spark, tables_dir), brand, as_of, lookback_days)


def rejected_files(spark, tables_dir, brand=FEED_BRAND, as_of=FEED_AS_OF, lookback_days=FEED_LOOKBACK_DAYS):
    return dlv.rejected_files(read_lines(spark, tables_dir), brand, as_of, lookback_days)


def malformed_rows(spark, tables_dir):
    return dlv.malformed_rows(read_lines(spark, tables_dir))


def delivery_profile(spark, tables_dir, brand=FEED_BRAND, as_of=FEED_AS_OF, lookback_days=FEED_LOOKBACK_DAYS):
    return dlv.delivery_profile(read_lines(spark, tables_dir), brand, as_of, lookback_days)


def distinct_dates(spark, tables_dir, brand=FEED_BRAND, as_of=FEED_AS_OF, lookback_days=FEED_LOOKBACK_DAYS):
    return dlv.distinct_dates(read_lines(spark, tables_dir), brand, as_of, lookback_days)


def date_range(spark, tables_dir, brand=FEED_BRAND, as_of=FEED_AS_OF, lookback_days=FEED_LOOKBACK_DAYS):
    return dlv.date_range(read_lines(spark, tables_dir), brand, as_of, lookback_days)


def unique_row_count(spark, tables_dir, brand=FEED_BRAND, as_of=FEED_AS_OF, lookback_days=FEED_LOOKBACK_DAYS):
    return dlv.unique_row_count(read_lines(spark, tables_dir), brand, as_of, lookback_days)


def normalize_dates(spark, tables_dir):
    return dlv.normalize_dates(read_lines(spark, tables_dir))


def off_day_rows(spark, tables_dir, brand=FEED_BRAND, as_of=FEED_AS_OF, lookback_days=FEED_LOOKBACK_DAYS):
    return dlv.off_day_rows(read_lines(spark, tables_dir), brand, as_of, lookback_days)


def duplicate_rows(spark, tables_dir, as_of=FEED_AS_OF, lookback_days=FEED_LOOKBACK_DAYS):
    return lst.duplicate_rows(read_lines(spark, tables_dir), as_of, lookback_days)


def redelivered_rows(spark, tables_dir, as_of=FEED_AS_OF, lookback_days=FEED_LOOKBACK_DAYS):
    return lst.redelivered_rows(read_lines(spark, tables_dir), as_of, lookback_days)


def brand_variants(spark, tables_dir):
    return lst.brand_variants(read_lines(spark, tables_dir))


def daily_brand_counts(spark, tables_dir, as_of=FEED_AS_OF, lookback_days=FEED_LOOKBACK_DAYS):
    return lst.daily_brand_counts(read_lines(spark, tables_dir), as_of, lookback_days)


def missing_delivery_days(spark, tables_dir, brand=FEED_BRAND, as_of=FEED_AS_OF, lookback_days=FEED_LOOKBACK_DAYS):
    return lst.missing_delivery_days(read_lines(spark, tables_dir), brand, as_of, lookback_days)


# --- rules -------------------------------------------------------------------


def number_rule(spark, tables_dir):
    """The feed's number rule on every distinct text of the numeric cells."""
    rule = rl.NumberRule("value")
    return rl.number_rule_table(read_lines(spark, tables_dir), rule, ("size", "selling_price", "original_price", "rating"))


def number_rule_strict(spark, tables_dir):
    """The number rule without decimal fixing: fractions fall back too."""
    rule = rl.NumberRule("value", fix_decimal_places=False)
    return rl.number_rule_table(read_lines(spark, tables_dir), rule, ("size", "selling_price", "original_price", "rating"))


def date_rule(spark, tables_dir, as_of=FEED_AS_OF):
    rule = rl.DateRule("date")
    return rl.date_rule_table(read_lines(spark, tables_dir), rule, as_of)


def rule_config_check(spark, tables_dir):
    return rl.rule_problems(read_table(spark, tables_dir, "quality_rules"))


def apply_rules(spark, tables_dir, brand=FEED_BRAND, as_of=FEED_AS_OF, lookback_days=FEED_LOOKBACK_DAYS, rules=None):
    """Cleaned values and findings of the brand's published rows."""
    rules = rules or rl.feed_rule_set()
    rows = dlv.published_rows(read_lines(spark, tables_dir), brand, as_of, lookback_days)
    out = rl.apply_rules(rows.drop("source_key"), rules, as_of)
    return out.select("day", "file", *CELL_COLUMNS, "findings")


def rule_report(spark, tables_dir, brand=FEED_BRAND, as_of=FEED_AS_OF, lookback_days=FEED_LOOKBACK_DAYS, rules=None):
    return rl.rule_report(apply_rules(spark, tables_dir, brand, as_of, lookback_days, rules))


def rule_findings_by_brand(spark, tables_dir, as_of=FEED_AS_OF, lookback_days=FEED_LOOKBACK_DAYS):
    """Findings of the feed's rules per exact brand text over every eligible
    row, before any brand filter, with the brand's total rows."""
    return _finding_counts(spark, tables_dir, ["brand"], as_of, lookback_days)


def finding_trend(spark, tables_dir, as_of=FEED_AS_OF, lookback_days=FEED_LOOKBACK_DAYS):
    """Share of cells with each finding per brand text, folder day and field,
    to spot feeds that degrade."""
    counts = _finding_counts(spark, tables_dir, ["brand", "day"], as_of, lookback_days)
    return counts.withColumn("share", F.col("cells") / F.col("rows"))


def _finding_counts(spark, tables_dir, keys, as_of, lookback_days):
    rows = dlv.eligible_lines(read_lines(spark, tables_dir), as_of, lookback_days).select(*CELL_COLUMNS, "day")
    return rl.finding_counts(rows, rl.feed_rule_set(), as_of, keys)


def rule_set_trial(spark, tables_dir, brand=FEED_BRAND, as_of=FEED_AS_OF, lookback_days=FEED_LOOKBACK_DAYS):
    """What every valid rule set would do to the brand's published rows, to
    try a configuration before it is changed."""
    rule_sets = rl.rule_sets_from_table(read_table(spark, tables_dir, "quality_rules"))
    return tg.rule_set_trial(_published(spark, tables_dir, brand, as_of, lookback_days), rule_sets, as_of)


def quarantine_split(
    spark,
    tables_dir,
    brand=FEED_BRAND,
    as_of=FEED_AS_OF,
    lookback_days=FEED_LOOKBACK_DAYS,
    destination=None,
    quarantine=None,
):
    """Split the brand's published rows into clean and quarantined rows
    (feed rules, every fallback set to quarantine, decimals still fixed by
    rounding) and write both sides by day: clean rows cleaned below
    ``<destination>/<brand>-data``, quarantined rows with original text and
    findings below ``quarantine``.  Without locations, a fresh folder under
    the session's shared folder is used.  Returns the routed rows with their
    original text and flag, as written."""
    checks = rl.feed_rule_set().with_fallback("quarantine")
    rows = dlv.published_rows(read_lines(spark, tables_dir), brand, as_of, lookback_days)
    flagged = qr.flag_rows(rows, checks, as_of)
    base = new_run_folder(spark, "quarantine-split") if destination is None or quarantine is None else None
    destination = destination or f"{base}/curated"
    quarantine = quarantine or f"{base}/quarantine"
    routed = f"{quarantine.rstrip('/')}/_routed"
    qr.route_by_day(flagged, checks, rl.feed_rule_set(), as_of, f"{destination.rstrip('/')}/{brand}-data", quarantine, routed)
    return spark.read.schema(flagged.schema).parquet(routed).select("day", "file", *CELL_COLUMNS, "quarantined")


def quarantine_flags(spark, tables_dir, brand=FEED_BRAND, as_of=FEED_AS_OF, lookback_days=FEED_LOOKBACK_DAYS):
    """The brand's published rows, original text, flagged when any cell fails
    the feed rules with a quarantining reason; nothing is written."""
    checks = rl.feed_rule_set().with_fallback("quarantine")
    rows = dlv.published_rows(read_lines(spark, tables_dir), brand, as_of, lookback_days)
    return qr.flag_rows(rows, checks, as_of)


def review_sample(spark, tables_dir, brand=FEED_BRAND, as_of=FEED_AS_OF, lookback_days=FEED_LOOKBACK_DAYS, k=5, seed=7):
    """Up to ``k`` quarantined occurrences per file.  They are ordered by a hash
    of the seed, the row and its number among equal rows, so a seed gives the
    same sample however the rows are partitioned."""
    from pyspark.sql import Window

    flagged = quarantine_flags(spark, tables_dir, brand, as_of, lookback_days).where("quarantined")
    copies = Window.partitionBy("day", "file", *CELL_COLUMNS).orderBy(F.lit(0))
    keyed = flagged.withColumn("_copy", F.row_number().over(copies))
    keyed = keyed.withColumn("_pick", F.xxhash64(F.lit(seed), pr.row_fingerprint(), "_copy"))
    w = Window.partitionBy("day", "file").orderBy("_pick", *CELL_COLUMNS, "_copy")
    return keyed.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= k).select("day", "file", *CELL_COLUMNS)


def _published(spark, tables_dir, brand, as_of, lookback_days):
    return dlv.published_rows(read_lines(spark, tables_dir), brand, as_of, lookback_days)


def brand_price_summary(spark, tables_dir, brand=FEED_BRAND, as_of=FEED_AS_OF, lookback_days=FEED_LOOKBACK_DAYS):
    return pr.brand_price_summary(_published(spark, tables_dir, brand, as_of, lookback_days))


def discount_by_resolution(spark, tables_dir, brand=FEED_BRAND, as_of=FEED_AS_OF, lookback_days=FEED_LOOKBACK_DAYS):
    return pr.discount_by_resolution(_published(spark, tables_dir, brand, as_of, lookback_days))


def daily_min_price(spark, tables_dir, brand=FEED_BRAND, as_of=FEED_AS_OF, lookback_days=FEED_LOOKBACK_DAYS):
    return pr.daily_min_price(_published(spark, tables_dir, brand, as_of, lookback_days))


def approx_unique_row_count(spark, tables_dir, brand=FEED_BRAND, as_of=FEED_AS_OF, lookback_days=FEED_LOOKBACK_DAYS):
    rows = dlv.eligible_lines(read_lines(spark, tables_dir), as_of, lookback_days).where(dlv.brand_match(brand))
    return pr.approx_unique_rows(rows, ["source_key"])


def approx_distinct_listings(spark, tables_dir, as_of=FEED_AS_OF, lookback_days=FEED_LOOKBACK_DAYS):
    return pr.approx_distinct_listings(dlv.eligible_lines(read_lines(spark, tables_dir), as_of, lookback_days))


def approx_price_quantiles(spark, tables_dir, as_of=FEED_AS_OF, lookback_days=FEED_LOOKBACK_DAYS):
    return pr.approx_price_quantiles(dlv.eligible_lines(read_lines(spark, tables_dir), as_of, lookback_days))


def price_outlier_flags(spark, tables_dir, as_of=FEED_AS_OF, lookback_days=FEED_LOOKBACK_DAYS):
    """Every eligible listing with an accepted size and price, flagged when
    its price falls outside the fences learned for its resolution and size."""
    return pr.price_outlier_flags(dlv.eligible_lines(read_lines(spark, tables_dir), as_of, lookback_days))


def brand_price_index(spark, tables_dir, as_of=FEED_AS_OF, lookback_days=FEED_LOOKBACK_DAYS):
    """Each brand's monthly prices against the market's for the same kinds of
    product, to see who is dear or cheap."""
    return pr.brand_price_index(dlv.eligible_lines(read_lines(spark, tables_dir), as_of, lookback_days))


def price_history(spark, tables_dir, as_of=FEED_AS_OF, lookback_days=FEED_LOOKBACK_DAYS):
    """Periods of unchanged price of each product, to look up the price of any day."""
    return hist.price_history(dlv.eligible_lines(read_lines(spark, tables_dir), as_of, lookback_days))


def offers_vs_last_price(spark, tables_dir, as_of=FEED_AS_OF, lookback_days=FEED_LOOKBACK_DAYS):
    """Offers of the raw deliveries beside the last price known for the product
    before them, to catch bargains and pricing mistakes.  Deliveries that can't be
    read, or have a line of the wrong width, are left out."""
    lines = materialize(rf.read_raw_files(read_table(spark, tables_dir, "delivery_files"), as_of, lookback_days), "raw-lines")
    refused = lines.where(F.col("n_fields") != WELL_FORMED_FIELDS).select("source_key").distinct()
    # The line that stands for a file has no cells, so it is no offer.
    offered = hist.offers(dlv.eligible_lines(lines.join(refused, "source_key", "left_anti"), as_of, lookback_days))
    return hist.with_last_price(offered, hist.offers(dlv.eligible_lines(read_lines(spark, tables_dir), as_of, lookback_days)))


def feed_price_shift(spark, tables_dir, as_of=FEED_AS_OF, lookback_days=FEED_LOOKBACK_DAYS):
    """How far each feed's prices moved from month to month, to notice feeds that
    change their currency, unit or assortment."""
    return hist.feed_price_shift(dlv.eligible_lines(read_lines(spark, tables_dir), as_of, lookback_days))


def changed_resends(spark, tables_dir, as_of=FEED_AS_OF, lookback_days=FEED_LOOKBACK_DAYS):
    """Deliveries that were sent again with some rows changed, added or dropped."""
    return rs.changed_resends(dlv.eligible_lines(read_lines(spark, tables_dir), as_of, lookback_days))


def brand_misspellings(spark, tables_dir):
    """Brand names that are one or two typing errors apart, whose listings an exact
    brand filter may lose."""
    return rs.brand_misspellings(read_lines(spark, tables_dir))


def rolling_unique_rows(spark, tables_dir, as_of=FEED_AS_OF, lookback_days=FEED_LOOKBACK_DAYS, days=30, sketches=None):
    """Estimated distinct rows of each brand in the 30 days up to each delivery day.
    The daily sketches are stored, in ``sketches`` or a fresh folder, and the spans
    are read from there."""
    sketches = sketches or new_run_folder(spark, "row-sketches")
    daily = rs.daily_row_sketches(dlv.eligible_lines(read_lines(spark, tables_dir), as_of, lookback_days))
    daily.write.mode("overwrite").parquet(sketches)
    return rs.rolling_unique_rows(spark.read.schema(daily.schema).parquet(sketches), days)


# --- many targets ------------------------------------------------------------


def brand_rollup(spark, tables_dir, as_of=FEED_AS_OF):
    targets = read_table(spark, tables_dir, "ingest_targets")
    return tg.brand_rollup(read_lines(spark, tables_dir), targets, as_of)


def apply_rule_sets(spark, tables_dir, as_of=FEED_AS_OF):
    """Each target's own valid rule set on its published rows, as a report
    per target, file, field and reason.  Targets whose set is invalid or
    empty are left out."""
    rules_table = read_table(spark, tables_dir, "quality_rules")
    targets = read_table(spark, tables_dir, "ingest_targets")
    rows = tg.target_published_rows(read_lines(spark, tables_dir), targets, as_of)
    tagged = rows.join(targets.select("target_id", "rule_set"), "target_id").select("target_id", "rule_set", "day", "file", *CELL_COLUMNS)
    checked = rl.with_own_findings(tagged, rules_table, as_of)
    return rl.rule_report(checked.select("target_id", "day", "file", "findings"), ("target_id", "day", "file"))


def target_overlap(spark, tables_dir, as_of=FEED_AS_OF):
    """Rows that two targets with spellings of one brand would both publish,
    so that the targets can be merged."""
    rule_sets = rl.rule_sets_from_table(read_table(spark, tables_dir, "quality_rules"))
    targets = read_table(spark, tables_dir, "ingest_targets").where(F.col("rule_set").isin(*rule_sets.keys()))
    return tg.target_overlap(read_lines(spark, tables_dir), targets, as_of)


# --- raw deliveries ------------------------------------------------------------


def header_versions(spark, tables_dir, as_of=FEED_AS_OF, lookback_days=FEED_LOOKBACK_DAYS):
    """Headers that deliveries use, to catch suppliers that change their columns."""
    return rf.header_versions(read_table(spark, tables_dir, "delivery_files"), as_of, lookback_days)


def ingest_raw_files(
    spark, tables_dir, brand=FEED_BRAND, as_of=FEED_AS_OF, lookback_days=FEED_LOOKBACK_DAYS, destination=None, table=None
):
    """Publish the brand's rows of stored raw deliveries, whatever the order of
    their columns; one that can't be read is rejected alone.  Without a
    destination and table, the run gets a fresh folder and table of its own."""
    from shelfline.plans import ingest as ing

    run = new_run_folder(spark, "raw-ingest")
    table = table or f"{brand.lower()}_{run.rsplit('-', 1)[-1]}"
    lines = materialize(rf.read_raw_files(read_table(spark, tables_dir, "delivery_files"), as_of, lookback_days), "raw-lines")
    root = ing.dataset_root(destination or run, brand)
    result = ing.publish_brand(spark, lines, root, brand, table=table, as_of=as_of, lookback_days=lookback_days)
    return spark.table(result.table).select(*CELL_COLUMNS, "day", "file")


# --- object store inventory and catalog checks ---------------------------------

LANDING_BUCKET = "tvfeed-landing-qx7"
CURATED_BUCKET = "tvfeed-curated-qx7"


def _listing(spark, tables_dir):
    return read_table(spark, tables_dir, "object_listing")


def file_inventory(spark, tables_dir):
    return inv.file_inventory(_listing(spark, tables_dir))


def select_files(spark, tables_dir, bucket=LANDING_BUCKET, prefix="2024", suffix=".csv"):
    return inv.select_files(_listing(spark, tables_dir), bucket, prefix, suffix)


def partition_columns(spark, tables_dir):
    return inv.partition_columns(_listing(spark, tables_dir))


def partition_summary(spark, tables_dir):
    return inv.partition_summary(_listing(spark, tables_dir))


def late_arrivals(spark, tables_dir, bucket=LANDING_BUCKET, as_of=FEED_AS_OF, lookback_days=FEED_LOOKBACK_DAYS, lag_days=2):
    return inv.late_arrivals(_listing(spark, tables_dir), bucket, as_of, lookback_days, lag_days)


def upload_lag_by_brand(spark, tables_dir, bucket=LANDING_BUCKET, as_of=FEED_AS_OF, lookback_days=FEED_LOOKBACK_DAYS):
    """How late admitted deliveries are uploaded, to set the lookback sensibly."""
    eligible = dlv.eligible_lines(read_lines(spark, tables_dir), as_of, lookback_days)
    return inv.upload_lag(dlv.brand_admissions(eligible), _listing(spark, tables_dir), bucket)


def misplaced_files(spark, tables_dir, bucket=LANDING_BUCKET, as_of=FEED_AS_OF, lookback_days=FEED_LOOKBACK_DAYS):
    return inv.misplaced_files(_listing(spark, tables_dir), bucket, as_of, lookback_days)


def register_partitions(spark, tables_dir):
    """Stored day folders of each target's destination not yet registered."""
    return inv.unregistered_days(
        _listing(spark, tables_dir),
        read_table(spark, tables_dir, "ingest_targets"),
        read_table(spark, tables_dir, "catalog_partitions"),
    )


def orphan_partitions(spark, tables_dir):
    return inv.orphan_partitions(
        _listing(spark, tables_dir),
        read_table(spark, tables_dir, "ingest_targets"),
        read_table(spark, tables_dir, "catalog_partitions"),
    )


def stale_published_days(spark, tables_dir, brand=FEED_BRAND, as_of=FEED_AS_OF, lookback_days=FEED_LOOKBACK_DAYS, bucket=CURATED_BUCKET):
    published = _published(spark, tables_dir, brand, as_of, lookback_days).select("day")
    return inv.stale_published_days(_listing(spark, tables_dir), published, bucket, f"{brand}-data/", as_of, lookback_days)


def normalize_manifest(spark, tables_dir):
    return mf.normalize_manifest(read_table(spark, tables_dir, "location_manifest"))


def manifest_children(spark, tables_dir):
    return mf.manifest_children(read_table(spark, tables_dir, "location_manifest"))


def publish_by_day(
    spark, tables_dir, brand=FEED_BRAND, as_of=FEED_AS_OF, lookback_days=FEED_LOOKBACK_DAYS, destination=None
):
    """Write the brand's published rows as day folders (CSV with header,
    cell text unchanged) and report, from the folders read back, how many
    rows and source files each day holds.  Without a destination, a fresh
    folder under the session's shared folder is used."""
    from shelfline.plans import tables as tb

    rows = _published(spark, tables_dir, brand, as_of, lookback_days)
    root = f"{(destination or new_run_folder(spark, 'publish-by-day')).rstrip('/')}/{brand}-data"
    tb.write_by_day(rows, root)
    back = tb.read_by_day(spark, root)
    return back.groupBy("day").agg(
        F.count_distinct("file").alias("source_files"), F.count(F.lit(1)).alias("rows")
    )
