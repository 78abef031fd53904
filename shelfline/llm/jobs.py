"""Ready-made jobs over a folder of stored corpus tables: ``documents``,
``pages`` and ``embeddings``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm import alignment, articles, languages, mixing, packing, repeats, secrets, simhash, tokens, urls, vectors
from shelfline.sources.tables import read_table

#: Sites of the crawl: which parts of which domains are wanted.
SITE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near copies."""
    return simhash.near_duplicates(read_table(spark, tables, "documents"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 2048
    tokens, with a checksum of its token ids."""
    packed = packing.pack_documents(read_table(spark, tables, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which crawled pages the site rules allow or block."""
    return urls.judge(read_table(spark, tables, "pages"), urls.rule_table(spark, SITE_RULES))


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in each document, with a digest of those found by pattern."""
    found = secrets.scan(read_table(spark, tables, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five rows with the highest inner product for every fiftieth embedding."""
    rows = read_table(spark, tables, "embeddings").where(vectors.usable(F.col("embedding")))
    rows = rows.select("vec_id", vectors.to_integers(F.col("embedding")).alias("vector"))
    return vectors.top_k(rows, rows.where("vec_id % 50 = 0"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words the weighted mix takes from each document."""
    plan = mixing.plan_mix(read_table(spark, tables, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of each document, learned from two thirds of them."""
    docs = read_table(spark, tables, "documents")
    model = languages.learn(docs.where(~languages.held_out()))
    found = languages.identify(docs, model)
    return found.select("doc_id", languages.held_out().alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What each document keeps once passages of earlier documents are removed."""
    found = repeats.without_repeats(read_table(spark, tables, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 1024 tokens."""
    return tokens.count_tokens(read_table(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.json"))


def token_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in each
    document, with a digest of the stretches that both end together."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    found = alignment.align_documents(read_table(spark, tables, "documents"), *files)
    return found.withColumn("groups_sha256", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))).drop("groups")


def page_articles(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of each crawled page."""
    return articles.extract_articles(read_table(spark, tables, "pages"))
