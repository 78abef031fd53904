"""Validation and normalisation of object locations, row-wise in the JVM.

A location is ``s3://bucket/key``, a bare ``bucket/key``, a path-style
``http(s)://s3*.amazonaws.com/bucket/key``, or a separate bucket and key.
The result is a canonical ``s3://bucket/key`` URL with bucket, key, prefix
(key before its last '/') and file (after it), or the first rejection
reason.  Everything is regular-expression and string work, so it runs inside
whole-stage code generation with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rejection reasons, in the order they are checked.
REASONS = ("no_bucket", "port", "password", "username", "leading_slash", "host", "scheme", "double_slash")

_URL = r"^([A-Za-z][A-Za-z0-9+.\-]*)://(.*)$"


def _nullif_empty(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def parse_locations(df: DataFrame, text: str, allow_double_slash: str) -> DataFrame:
    """Add ``url, bucket, key, prefix, file, reason`` for the location text in
    column ``text`` (already stripped of leading white space; null means no
    location).  Intermediate pieces are separate projections so each regular
    expression runs once per row."""
    t = F.col(text)
    step1 = df.withColumns(
        {
            "_is_url": t.rlike(_URL),
            "_scheme": F.lower(F.regexp_extract(t, _URL, 1)),
            "_rest": F.regexp_extract(t, _URL, 2),
            "_bare": F.regexp_extract(t, r"^([^?#]*)", 1),
        }
    )
    rest = F.col("_rest")
    step2 = step1.withColumns(
        {
            # Authority runs to the first '/', '?' or '#'; query and fragment are dropped.
            "_authority": F.regexp_extract(rest, r"^([^/?#]*)", 1),
            "_path": F.regexp_replace(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), r"^/", ""),
        }
    )
    auth = F.col("_authority")
    step3 = step2.withColumns(
        {
            "_hostport": F.regexp_extract(auth, r"([^@]*)$", 1),
            "_userinfo": F.regexp_extract(auth, r"^(.*)@", 1),
            "_has_user": F.instr(auth, "@") > 0,
        }
    )
    hp = F.col("_hostport")
    step4 = step3.withColumns(
        {
            "_host": F.lower(F.regexp_replace(hp, r":[^:]*$", "")),
            "_has_port": hp.rlike(r":[0-9]+$"),
        }
    )
    is_url, scheme, path, host, bare = (F.col(c) for c in ("_is_url", "_scheme", "_path", "_host", "_bare"))
    is_s3 = is_url & (scheme == F.lit("s3"))
    is_http = is_url & scheme.isin("http", "https")
    step5 = step4.withColumns(
        {
            "_is_s3": is_s3,
            "_is_http": is_http,
            "_bucket": F.when(is_s3, host)
            .when(is_http, F.substring_index(path, "/", 1))
            .otherwise(F.substring_index(bare, "/", 1)),
            "_key": F.when(is_s3, path)
            .when(is_http, F.regexp_extract(path, r"^[^/]*/(.*)$", 1))
            .otherwise(F.regexp_extract(bare, r"^[^/]*/(.*)$", 1)),
        }
    )
    bucket, key = F.col("_bucket"), F.col("_key")
    is_s3, is_http = F.col("_is_s3"), F.col("_is_http")
    s3_host = host.startswith("s3") & host.endswith(".amazonaws.com")
    double = F.instr(F.concat(bucket, F.lit("/"), key), "//") > 0
    reason = (
        F.when(t.isNull(), F.lit("no_bucket"))
        .when(is_url & F.col("_has_port"), F.lit("port"))
        .when(is_url & F.col("_has_user") & (F.instr(F.col("_userinfo"), ":") > 0), F.lit("password"))
        .when(is_url & F.col("_has_user"), F.lit("username"))
        .when(~is_url & t.startswith("/"), F.lit("leading_slash"))
        .when(is_s3 & (host == F.lit("")), F.lit("no_bucket"))
        .when(is_http & ~s3_host, F.lit("host"))
        .when(is_url & ~is_s3 & ~is_http, F.lit("scheme"))
        .when(bucket == F.lit(""), F.lit("no_bucket"))
        .when(double & ~F.coalesce(F.col(allow_double_slash), F.lit(False)), F.lit("double_slash"))
    )
    step6 = step5.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    out = step6.withColumns(
        {
            "url": F.when(ok, F.concat(F.lit("s3://"), bucket, F.lit("/"), key)),
            "bucket": F.when(ok, bucket),
            "key": F.when(ok, _nullif_empty(key)),
            "prefix": F.when(ok, _nullif_empty(F.regexp_extract(key, r"^(.*)/[^/]*$", 1))),
            "file": F.when(ok, _nullif_empty(F.substring_index(key, "/", -1))),
        }
    )
    return out.drop(*[c for c in out.columns if c.startswith("_")])


def location_text(location: Column, bucket: Column, object_key: Column) -> Column:
    """The location without leading white space, or ``s3://bucket/key`` from
    the separate parts; null when neither is given."""
    loc = F.regexp_replace(location, r"^\s+", "")
    from_parts = F.when(
        bucket.isNotNull(), F.concat(F.lit("s3://"), bucket, F.lit("/"), F.coalesce(object_key, F.lit("")))
    )
    return F.when(location.isNotNull(), loc).otherwise(from_parts)


def normalize_manifest(manifest: DataFrame) -> DataFrame:
    """Canonical location or rejection reason for every manifest row."""
    text = location_text(F.col("location"), F.col("bucket"), F.col("object_key"))
    base = manifest.select("loc_id", "allow_double_slash", text.alias("location_text"))
    return parse_locations(base, "location_text", "allow_double_slash").select(
        "loc_id", "url", "bucket", "key", "prefix", "file", "reason"
    )


def join_children(url: Column, children: Column) -> Column:
    """Children joined with '/' and appended to ``url``, with one '/' between
    only when the url does not already end with it."""
    sep = F.when(url.endswith("/"), F.lit("")).otherwise(F.lit("/"))
    return F.concat(url, sep, F.array_join(children, "/"))


def manifest_children(manifest: DataFrame) -> DataFrame:
    """Accepted locations with their child segments appended, validated again."""
    text = location_text(F.col("location"), F.col("bucket"), F.col("object_key"))
    base = manifest.where(F.col("children").isNotNull()).select(
        "loc_id", "children", "allow_double_slash", text.alias("location_text")
    )
    first = parse_locations(base, "location_text", "allow_double_slash").where(F.col("reason").isNull())
    joined = first.select("loc_id", "allow_double_slash", join_children(F.col("url"), F.col("children")).alias("joined"))
    return parse_locations(joined, "joined", "allow_double_slash").select("loc_id", "url", "reason")
