"""Prepare ``documents`` for training: keep texts in known languages, drop near
copies, redact credentials, mix the sources and pack what is left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.llm import languages, mixing, packing, secrets, simhash
from shelfline.llm.jobs import tokenizer_file
from shelfline.session import materialize
from shelfline.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; those without a label
    get the predicted one, and texts in other scripts or without a letter go."""
    return languages.keep_languages(docs, languages.learn(docs))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    return simhash.drop_near_duplicates(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced."""
    return secrets.redact_documents(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as its source's target asks for."""
    return mixing.mix_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequences: each piece's token ids and its place."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language ID", known_language),
    ("near-duplicate removal", one_of_near_copies),
    ("secret redaction", without_secrets),
    ("source mixing", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``; each result is written to the shared
    folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
