"""Day-partitioned CSV datasets and the catalog tables over them.

A brand dataset lives at ``<root>/day=<yyyyMMdd>/part-*.csv``: CSV with a
header, cell text exactly as delivered (quotes doubled, surrounding spaces
kept), the eight cells followed by ``file``, the delivery's path below its
day folder (Spark names its own part files, so the source file is kept as a
column instead of a file name).  ``day`` is only in the folder name.

Writes use dynamic partition overwrite: every day that receives rows is
replaced whole and days that receive none are left alone, so reruns never
append twice.  Before writing, rows are rebalanced on ``day`` so that
adaptive execution can split a hot day into several files and merge small
ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.schema import CELL_COLUMNS
from shelfline.sources.deliveries import folders, key_below

FILE_COLUMNS = CELL_COLUMNS + ("file",)

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Reading keeps an empty quoted cell ("") as empty text and an empty
# unquoted cell as null (the writer emits nulls as nothing), and line breaks
# inside quotes as part of the cell.
NULL_MARKER = "\u0000"
READ_OPTIONS = dict(WRITE_OPTIONS, mode="PERMISSIVE", nullValue=NULL_MARKER, multiLine="true")


def quote_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_text(value: str) -> str:
    """A SQL string literal; control characters are written as escapes."""
    out = value.replace("\\", "\\\\").replace("'", "\\'")
    out = "".join(ch if ch >= " " else f"\\u{ord(ch):04x}" for ch in out)
    return "'" + out + "'"


def write_by_day(rows: DataFrame, root: str, columns=FILE_COLUMNS, partition_by=("day",)) -> None:
    """Write ``columns`` plus the partition columns as CSV folders below
    ``root``, replacing each written partition whole."""
    (
        rows.select(*columns, *partition_by)
        .hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**WRITE_OPTIONS)
        .partitionBy(*partition_by)
        .csv(root)
    )


def read_by_day(spark: SparkSession, root: str, columns=FILE_COLUMNS) -> DataFrame:
    """Read a day-partitioned dataset back by path, ``day`` kept as text."""
    schema = ", ".join(f"{quote_ident(c)} string" for c in columns) + ", day string"
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(root)


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    loc = f" LOCATION {quote_text(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_ident(database)}{loc}")


def create_day_table(
    spark: SparkSession,
    database: str,
    table: str,
    location: str,
    columns: dict[str, str] | None = None,
    by_batch: bool = False,
) -> str:
    """Create, if absent, an external CSV table over a day-partitioned
    dataset, whose days a stream may divide by ``batch``.  ``columns`` maps names to SQL types in file order (default:
    the eight cells and ``file``, all strings).  Returns the qualified name."""
    columns = columns or {c: "string" for c in FILE_COLUMNS}
    name = f"{quote_ident(database)}.{quote_ident(table)}"
    cols = ", ".join(f"{quote_ident(c)} {t}" for c, t in columns.items())
    opts = ", ".join(f"{quote_text(k)} {quote_text(v)}" for k, v in READ_OPTIONS.items())
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}, day string{', batch bigint' if by_batch else ''}) USING csv OPTIONS ({opts}) "
        f"PARTITIONED BY (day{', batch' if by_batch else ''}) LOCATION {quote_text(location)}"
    )
    return name


def register_days(spark: SparkSession, table: str, location: str, days: list[str], at_once: int = 500, batch: int | None = None) -> None:
    """Add the partitions of ``days`` (of a stream's ``batch``, where days are
    divided so) that are not registered yet, several per statement."""
    base = location.rstrip("/")
    spec, folder = ("", "") if batch is None else (f", batch={batch}", f"/batch={batch}")
    for i in range(0, len(days), at_once):
        specs = " ".join(
            f"PARTITION (day={quote_text(d)}{spec}) LOCATION {quote_text(f'{base}/day={d}{folder}')}" for d in days[i : i + at_once]
        )
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {specs}")


def unregister_days(spark: SparkSession, table: str, days: list[str], batch: int = 500) -> None:
    """Drop the catalog entries of ``days``; the external files stay."""
    for i in range(0, len(days), batch):
        specs = ", ".join(f"PARTITION (day={quote_text(d)})" for d in days[i : i + batch])
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")


def recover_days(spark: SparkSession, table: str) -> None:
    """Register every ``day=`` folder found under the table's location."""
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def drop_table(spark: SparkSession, database: str, table: str) -> None:
    """Drop the table if present.  It is external: its files remain."""
    spark.sql(f"DROP TABLE IF EXISTS {quote_ident(database)}.{quote_ident(table)}")


def teardown(spark: SparkSession, database: str, table: str) -> None:
    """Drop the table, then the database, if present; never files."""
    drop_table(spark, database, table)
    spark.sql(f"DROP DATABASE IF EXISTS {quote_ident(database)} CASCADE")


def written_days(rows: DataFrame) -> list[str]:
    """Distinct days of ``rows``; the window bounds their number."""
    return sorted(r[0] for r in rows.select("day").distinct().collect())


def stored_days(spark: SparkSession, root: str) -> list[str]:
    """Days that have a folder below the dataset's root."""
    return sorted(name.removeprefix("day=") for name in folders(spark, root) if name.startswith("day="))


def empty_days(root: str, days: list[str], rows: DataFrame, kind: str = "csv") -> None:
    """Replace the content of ``days`` by none.  ``rows`` gives the columns;
    the write that replaces a day's rows can't do it where there are none."""
    none = rows.drop("day").limit(0)
    for day in days:
        none.write.mode("overwrite").options(**(WRITE_OPTIONS if kind == "csv" else {})).format(kind).save(f"{root.rstrip('/')}/day={day}")


def legacy_table(spark: SparkSession, database: str, table: str, location: str) -> str:
    """The original seven-column shape over the same files: columns bound by
    position, the fourth price column spelt ``oringinal_price``, and the
    date (eighth field) not exposed."""
    cols = {c: "string" for c in ("brand", "resolution", "size", "selling_price", "oringinal_price", "os", "rating")}
    return create_day_table(spark, database, table, location, cols)


def create_raw_table(spark: SparkSession, database: str, table: str, landing_root: str) -> str:
    """An unpartitioned table over every file below the landing root, all
    folders and suffixes, the eight cells bound by position."""
    name = f"{quote_ident(database)}.{quote_ident(table)}"
    cols = ", ".join(f"{quote_ident(c)} string" for c in CELL_COLUMNS)
    opts = dict(READ_OPTIONS, recursiveFileLookup="true")
    opt_text = ", ".join(f"{quote_text(k)} {quote_text(v)}" for k, v in opts.items())
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING csv OPTIONS ({opt_text}) LOCATION {quote_text(landing_root)}")
    return name


def rebuild_table(spark: SparkSession, database: str, table: str, location: str, columns: dict[str, str] | None = None) -> str:
    """Recreate database and table over stored files and register every day
    folder found there."""
    create_database(spark, database)
    name = create_day_table(spark, database, table, location, columns)
    recover_days(spark, name)
    return name


def raw_table_lines(spark: SparkSession, qualified: str, landing_root: str) -> DataFrame:
    """Rows of a raw landing table with the key of the file each came from."""
    return spark.table(qualified).select(key_below(landing_root, F.col("_metadata.file_path")).alias("source_key"), *CELL_COLUMNS)
