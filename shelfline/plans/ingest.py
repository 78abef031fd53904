"""Brand ingest: admit, publish by day, expose as a catalog table.

The plan for one brand:

1. validate the rule set (before any data is read);
2. per-file verdicts over the window (one aggregation on ``source_key``),
   written once to the shared checkpoint folder: they are small, are used
   three times (rows, days, reports) and cut the lineage back to the scan;
3. the brand's rows of admitted files (semi-join on the verdicts), raw or
   with the number rules' cleaned values, written by day with dynamic
   partition overwrite;
4. database and table created if absent, and the written days registered.

Every run leaves the table as a fresh ingest would: a published day of the
window that no longer has an admitted file is replaced by nothing and
unregistered.

Optionally the window is processed in chunks of days, each committed and
recorded in a progress log below the dataset (``_progress``) with a checksum
of each day's deliveries.  A run that stops part-way can be restarted, with
chunks of any length, and skips days that are complete and whose deliveries
haven't changed.  A finished run is closed: the next one starts anew.  A day is
always written whole by one chunk, so a partly written day from a stopped
attempt is replaced whole by the restart.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shelfline.functions.dates import as_date
from shelfline.operators import deliveries as dlv
from shelfline.operators import rules as rl
from shelfline.operators.prices import row_fingerprint
from shelfline.plans import tables as tb
from shelfline.schema import CELL_COLUMNS, NUMBER_COLUMNS
from shelfline.session import materialize
from shelfline.sources.deliveries import existing_day_folders
from shelfline.sources.headers import read_any_headers

RAW = "raw"
SCRUBBED = "scrubbed"


@dataclass
class IngestResult:
    table: str
    dataset_root: str
    days: list[str]
    verdicts: DataFrame
    published: DataFrame
    report: DataFrame | None
    profile: DataFrame | None = None

    @property
    def rejected(self) -> DataFrame:
        return self.verdicts.where(~F.col("admitted")).select(
            "source_key", "day", "reason", "malformed_rows", "brand_rows", "bad_date_rows"
        )


def dataset_root(destination: str, brand: str) -> str:
    """``<destination>/<brand>-data``: one dataset per brand."""
    return f"{destination.rstrip('/')}/{brand}-data"


def scrubbed_columns(rules: rl.RuleSet) -> dict[str, str]:
    types = {r.field: r.value_type().simpleString() for r in rules.rules if r.field in NUMBER_COLUMNS}
    return {c: types.get(c, "string") for c in tb.FILE_COLUMNS}


def _output(rows: DataFrame, publish: str, rules: rl.RuleSet, as_of) -> tuple[DataFrame, DataFrame | None]:
    checked = rl.apply_rules(rows.select(*CELL_COLUMNS, "day", "file"), rules, as_of)
    return rows if publish == RAW else checked.drop("findings"), rl.rule_report(checked)


def _chunks(start: dt.date, end: dt.date, chunk_days: int | None):
    if not chunk_days:
        yield start, end
        return
    s = start
    while s <= end:
        e = min(end, s + dt.timedelta(days=chunk_days - 1))
        yield s, e
        s = e + dt.timedelta(days=1)


def days_between(first: dt.date, last: dt.date) -> list[str]:
    return [(first + dt.timedelta(days=n)).strftime("%Y%m%d") for n in range((last - first).days + 1)]


def run_key(brand: str, as_of, lookback_days: int, publish: str, days, rules: rl.RuleSet) -> str:
    text = f"{brand}|{as_date(as_of).isoformat()}|{lookback_days}|{publish}|{','.join(sorted(days or []))}|{rules!r}"
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def delivery_checksums(lines: DataFrame) -> dict[str, int]:
    """For each folder day, a number that changes with any of its lines."""
    line = F.pmod(F.xxhash64("source_key", "n_fields", row_fingerprint()), F.lit(1 << 31)) + 1
    return {r[0]: r[1] for r in lines.groupBy(F.substring_index("source_key", "/", 1)).agg(F.sum(line)).collect()}


PROGRESS = "attempt int, day string, checksum long"


def unfinished(spark: SparkSession, progress_dir: str) -> tuple[int, dict[str, int | None]]:
    """Number of the current attempt, and its complete days with their
    deliveries' checksums.  A row without a day closes an attempt."""
    try:
        rows = spark.read.schema(PROGRESS).json(progress_dir).collect()
    except AnalysisException:
        rows = []
    attempt = sum(r.day is None for r in rows)
    return attempt, {r.day: r.checksum for r in rows if r.attempt == attempt and r.day}


def record(spark: SparkSession, progress_dir: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, PROGRESS).coalesce(1).write.mode("append").json(progress_dir)


def clear_stale_days(spark: SparkSession, table: str, root: str, scope: list[str], kept: list[str], rows: DataFrame) -> None:
    """Replace published days of ``scope`` that are not in ``kept`` by nothing
    and unregister them."""
    stale = sorted(set(tb.stored_days(spark, root)) & set(scope) - set(kept))
    if stale:
        full = tb.written_days(tb.read_by_day(spark, root).where(F.col("day").isin(stale)))
        tb.empty_days(root, full, rows.select(*tb.FILE_COLUMNS))
        tb.unregister_days(spark, table, stale)


def publish_brand(
    spark: SparkSession,
    lines: DataFrame,
    root: str,
    brand: str,
    *,
    table: str,
    database: str = "ingest",
    as_of=None,
    lookback_days: int = dlv.DEFAULT_LOOKBACK_DAYS,
    publish: str = RAW,
    rules: rl.RuleSet | None = None,
    only_days: list[str] | None = None,
    chunk_days: int | None = None,
    database_location: str | None = None,
    on_chunk: Callable[[dt.date, dt.date], None] | None = None,
) -> IngestResult:
    """Publish one brand's admitted rows from ``lines`` below ``root``.

    ``only_days`` restricts the work to those folder days (an incremental
    run)."""
    if publish not in (RAW, SCRUBBED):
        raise ValueError(f"unknown publish mode {publish!r}")
    rules = rules or rl.feed_rule_set()
    as_of = as_date(as_of)
    tb.create_database(spark, database, database_location)
    columns = {c: "string" for c in tb.FILE_COLUMNS} if publish == RAW else scrubbed_columns(rules)
    name = tb.create_day_table(spark, database, table, root, columns)

    scoped = lines
    if only_days is not None:
        scoped = lines.where(F.substring_index("source_key", "/", 1).isin(*only_days))
    judged = scoped
    verdicts = materialize(dlv.file_verdicts(judged, brand, as_of, lookback_days), "verdicts")
    start, end = dlv.window_bounds(as_of, lookback_days)
    progress_dir = f"{root.rstrip('/')}/_progress/{run_key(brand, as_of, lookback_days, publish, only_days, rules)}"
    attempt, done = unfinished(spark, progress_dir) if chunk_days else (0, {})
    if chunk_days:
        # Each chunk reads the lines again, now that every delivery is judged.
        scoped = materialize(scoped.where(dlv.judged_by(brand)), "judged-lines")
    checksums = delivery_checksums(scoped) if chunk_days else {}
    all_days: list[str] = []
    report_parts = []
    for lo, hi in _chunks(start, end, chunk_days):
        in_chunk = F.to_date(F.col("day"), "yyyyMMdd").between(F.lit(lo), F.lit(hi))
        chunk_verdicts = verdicts.where(in_chunk)
        days = tb.written_days(chunk_verdicts.where("admitted"))
        all_days += days
        rows = dlv.published_rows(scoped, brand, as_of, lookback_days, verdicts=chunk_verdicts)
        out, report = _output(rows, publish, rules, as_of)
        report_parts.append(report)
        chunk = days_between(lo, hi)
        if chunk_days and all(d in done and done[d] == checksums.get(d) for d in chunk):
            # Complete before a stop: its days only need to be registered.
            if days:
                tb.register_days(spark, name, root, days)
            continue
        if days:
            tb.write_by_day(out, root)
            if publish == SCRUBBED:
                write_rule_report(report, root)
            tb.register_days(spark, name, root, days)
        if chunk_days:
            record(spark, progress_dir, [(attempt, d, checksums.get(d)) for d in chunk])
        if on_chunk:
            on_chunk(lo, hi)
    scope = days_between(start, end) if only_days is None else only_days
    clear_stale_days(spark, name, root, scope, all_days, scoped.withColumn("file", F.lit("")))
    if chunk_days:
        record(spark, progress_dir, [(attempt, None, None)])
    rows = dlv.published_rows(scoped, brand, as_of, lookback_days, verdicts=verdicts)
    published, _ = _output(rows, publish, rules, as_of)
    report = None
    for r in report_parts:
        report = r if report is None else report.unionByName(r)
    profile = dlv.delivery_profile(judged, brand, as_of, lookback_days)
    return IngestResult(name, root, sorted(all_days), verdicts, published, report, profile)


def write_rule_report(report: DataFrame, root: str) -> None:
    """The rule report per file, as Parquet by day under ``_rule_report``."""
    (
        report.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(f"{root.rstrip('/')}/_rule_report")
    )


def ingest(
    spark: SparkSession,
    landing_root: str,
    destination: str,
    brand: str,
    *,
    table: str,
    database: str = "ingest",
    **options,
) -> IngestResult:
    """Read every CSV delivery below ``landing_root`` and publish ``brand``
    to ``<destination>/<brand>-data`` (see ``publish_brand`` for options)."""
    rules = options.get("rules")
    if rules is not None and not isinstance(rules, rl.RuleSet):
        raise rl.RuleConfigError("rules must be a RuleSet")
    lines = read_any_headers(spark, landing_root, keep=dlv.judged_by(brand))
    return publish_brand(spark, lines, dataset_root(destination, brand), brand, table=table, database=database, **options)


def catch_up(
    spark: SparkSession,
    landing_root: str,
    root: str,
    brand: str,
    first: dt.date | str,
    last: dt.date | str,
    *,
    table: str,
    database: str = "ingest",
    lookback_days: int = dlv.DEFAULT_LOOKBACK_DAYS,
    publish: str = RAW,
    rules: rl.RuleSet | None = None,
) -> list[IngestResult]:
    """Replay the daily run for every ``as_of`` from ``first`` to ``last``.

    Each run replaces the days of its own window and leaves older ones in
    place.  The deliveries of all windows are read and judged once; the
    brand's admitted rows are stored and every run writes from there."""
    first, last = as_date(first), as_date(last)
    rules = rules or rl.feed_rule_set()
    tb.create_database(spark, database)
    columns = None if publish == RAW else scrubbed_columns(rules)
    name = tb.create_day_table(spark, database, table, root, columns)
    lines, span = read_any_headers(spark, landing_root, keep=dlv.judged_by(brand)), lookback_days + (last - first).days
    verdicts = materialize(dlv.file_verdicts(lines, brand, last, span), "verdicts")
    admitted = dlv.published_rows(lines, brand, last, span, verdicts=verdicts)
    admitted = materialize(admitted.select(*tb.FILE_COLUMNS, "day"), "admitted-rows")
    results = []
    for n in range((last - first).days + 1):
        as_of = first + dt.timedelta(days=n)
        start, end = dlv.window_bounds(as_of, lookback_days)
        in_window = F.to_date(F.col("day"), "yyyyMMdd").between(F.lit(start), F.lit(end))
        judged, rows = verdicts.where(in_window), admitted.where(in_window)
        out, report = _output(rows, publish, rules, as_of)
        days = tb.written_days(judged.where("admitted"))
        if days:
            tb.write_by_day(out, root)
            tb.register_days(spark, name, root, days)
        clear_stale_days(spark, name, root, days_between(start, end), days, rows)
        results.append(IngestResult(name, root, days, judged, out, report))
    return results


def upsert_days(
    spark: SparkSession,
    landing_root: str,
    root: str,
    brand: str,
    days: list[str],
    *,
    table: str,
    database: str = "ingest",
    **options,
) -> IngestResult:
    """Republish only ``days`` (e.g. days whose delivery files changed),
    reading only their folders; other published days are untouched."""
    lines = read_any_headers(spark, landing_root, days=existing_day_folders(spark, landing_root, days), keep=dlv.judged_by(brand))
    return publish_brand(spark, lines, root, brand, table=table, database=database, only_days=days, **options)


@dataclass
class TargetsResult:
    published: DataFrame
    refused: DataFrame
    tables: dict[int, str]


def rebase_root(root: str, base: str | None) -> str:
    """``s3://bucket/path`` placed below ``base`` as ``<base>/bucket/path``
    (for staging runs); unchanged when ``base`` is None."""
    if base is None:
        return root
    rest = root.split("://", 1)[-1]
    return f"{base.rstrip('/')}/{rest}"


def ingest_all_targets(
    spark: SparkSession,
    lines: DataFrame,
    targets: DataFrame,
    rules_table: DataFrame,
    as_of=None,
    destination_base: str | None = None,
    max_parallel_targets: int = 4,
) -> TargetsResult:
    """Run every configured brand ingest in one job.

    Every rule set is validated before any target runs; a target whose set
    has a problem or no rule publishes nothing and is reported in
    ``refused``.  Verdicts for all targets come from one pass over the lines
    (targets are tagged on by a join on brand), the tagged rows are stored once,
    divided by target, and each target's rows are then written by day below its
    own destination, with its database and table created and days
    registered."""
    from shelfline.operators import targets as tg

    as_of = as_date(as_of)
    problems = rl.rule_problems(rules_table)
    rule_sets = rl.rule_sets_from_table(rules_table)
    declared = rules_table.select("rule_set").distinct()
    refused = (
        targets.join(problems.groupBy("rule_set").agg(F.sort_array(F.collect_set("problem")).alias("problems")), "rule_set", "left")
        .join(declared.withColumn("declared", F.lit(True)), "rule_set", "left")
        .where(F.col("problems").isNotNull() | F.col("declared").isNull())
        .select(
            "target_id",
            "rule_set",
            F.when(F.col("declared").isNull(), F.lit("no_rules"))
            .otherwise(F.concat(F.lit("invalid_rule_set: "), F.array_join("problems", ",")))
            .alias("reason"),
        )
    )
    runnable = targets.where(F.col("rule_set").isin(*rule_sets.keys()))
    config = [r.asDict() for r in runnable.collect()]
    # The lines are read several times from here on, and most belong to no target.
    lines = materialize(lines.where(dlv.judged_by(*sorted({t["brand"] for t in config} - {None}))), "target-lines")
    tagged = materialize(tg.target_published_rows(lines, runnable, as_of).hint("rebalance", "target_id"), "target-rows", by=("target_id",))
    for db in sorted({t["database_name"] for t in config}):
        tb.create_database(spark, db)

    def publish_target(t: dict) -> tuple[int, str]:
        root = rebase_root(t["destination_root"], destination_base)
        name = tb.create_day_table(spark, t["database_name"], t["table_name"], root)
        rows = tagged.where(F.col("target_id") == F.lit(t["target_id"]))
        days = tb.written_days(rows)
        if days:
            tb.write_by_day(rows, root)
            tb.register_days(spark, name, root, days)
        start, end = dlv.window_bounds(as_of, t["lookback_days"])
        clear_stale_days(spark, name, root, days_between(start, end), days, rows)
        return t["target_id"], name

    # Targets write to separate roots: their jobs run concurrently so one
    # target's commit (a rename per day folder) overlaps others' writing.
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel_targets, len(config)))) as pool:
        tables = dict(pool.map(publish_target, config))
    names = spark.createDataFrame(
        [(t["target_id"], t["table_name"]) for t in config], "target_id bigint, table_name string"
    )
    published = tagged.join(names, "target_id").select(
        "target_id", "table_name", *CELL_COLUMNS, "day", "file"
    )
    return TargetsResult(published, refused, tables)


def register_stored_days(spark: SparkSession, missing: DataFrame, targets: DataFrame, destination_base: str | None = None) -> DataFrame:
    """Add stored day folders, ``missing`` with ``(target_id, table_name, day,
    location)``, to the catalog and return them.

    Databases and tables are created if absent; partitions that exist are left
    alone."""
    missing = materialize(missing, "missing-days")
    days = {r[0]: r[1] for r in missing.groupBy("target_id").agg(F.sort_array(F.collect_set("day"))).collect()}
    for t in targets.where("database_name is not null and table_name is not null").collect():
        if t["target_id"] in days:
            root = rebase_root(t["destination_root"], destination_base)
            tb.create_database(spark, t["database_name"])
            name = tb.create_day_table(spark, t["database_name"], t["table_name"], root)
            tb.register_days(spark, name, root, days[t["target_id"]])
    return missing
