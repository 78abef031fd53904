"""Location normalisation cases; buckets, keys and credentials in them are
made up for the test."""

from shelfline.operators import manifest as mf

SCHEMA = "loc_id bigint, location string, bucket string, object_key string, children array<string>, allow_double_slash boolean"


def run(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return {r.loc_id: r for r in mf.normalize_manifest(df).collect()}


def test_accepted_forms(spark):
    got = run(
        spark,
        [
            (1, "s3://bk/a/b.csv", None, None, None, False),
            (2, "bk/a/b.csv", None, None, None, False),
            (3, "https://s3.amazonaws.com/bk/a/b.csv", None, None, None, False),
            (4, None, "bk", "a/b.csv", None, False),
            (5, "  s3://BK/a/b.csv?versionId=1#top", None, None, None, False),
        ],
    )
    for i in (1, 2, 3, 4, 5):
        r = got[i]
        assert (r.url, r.bucket, r.key, r.prefix, r.file, r.reason) == ("s3://bk/a/b.csv", "bk", "a/b.csv", "a", "b.csv", None), i


def test_bucket_only_and_folder(spark):
    got = run(spark, [(1, "s3://bk", None, None, None, False), (2, "s3://bk/a/", None, None, None, False)])
    assert (got[1].url, got[1].key, got[1].prefix, got[1].file) == ("s3://bk/", None, None, None)
    assert (got[2].key, got[2].prefix, got[2].file) == ("a/", "a", None)


def test_rejections_in_order(spark):
    rows = [
        (1, "s3://bk:80/a", None, None, None, False),
        (2, "s3://u:p@bk/a", None, None, None, False),
        (3, "s3://u@bk/a", None, None, None, False),
        (4, "/bk/a", None, None, None, False),
        (5, "s3:///a", None, None, None, False),
        (6, "https://example.com/bk/a", None, None, None, False),
        (7, "ftp://bk/a", None, None, None, False),
        (8, "s3://bk/a//b", None, None, None, False),
        (9, "s3://bk/a//b", None, None, None, True),
        (10, None, None, None, None, False),
    ]
    got = run(spark, rows)
    assert [got[i].reason for i in range(1, 11)] == [
        "port", "password", "username", "leading_slash", "no_bucket", "host", "scheme", "double_slash", None, "no_bucket",
    ]
    assert got[1].url is None and got[1].bucket is None


def test_children_are_joined_and_checked_again(spark):
    df = spark.createDataFrame(
        [
            (1, "s3://bk/a", None, None, ["day=1", "x.csv"], False),
            (2, "s3://bk/a/", None, None, ["x.csv"], False),
            (3, "s3://bk/a", None, None, ["/sub"], False),
            (4, "s3://bk/a", None, None, [], False),
            (5, "s3://bk:1/a", None, None, ["x"], False),
            (6, "s3://bk/a", None, None, None, False),
        ],
        SCHEMA,
    )
    got = {r.loc_id: (r.url, r.reason) for r in mf.manifest_children(df).collect()}
    assert got == {
        1: ("s3://bk/a/day=1/x.csv", None),
        2: ("s3://bk/a/x.csv", None),
        3: (None, "double_slash"),
        4: ("s3://bk/a/", None),
    }
