"""What the chained corpus stages keep, drop and return.  All texts and the
credential are made up for the test."""

from __future__ import annotations

import os
import random

import numpy as np

import corpus_pipeline
from shelfline.llm.jobs import tokenizer_file
from shelfline.llm.tokens import load


def test_stages_take_effect(spark, scratch):
    draw = random.Random(8)
    text = lambda letters, n=60: " ".join("".join(draw.choices(letters, k=draw.randint(2, 8))) for _ in range(n))
    rows = [(i, text("abcdefgh" if i % 2 else "nopqrstu"), ("xx", "yy")[i % 2] if i > 3 else None, "web", None) for i in range(40)]
    rows += [(100, rows[7][1], "yy", "web", None), (101, "12 34 !", None, "web", None), (102, text("αβγδεζ"), None, "web", None), (103, None, None, None, None)]
    rows.append((104, text("abcdefgh") + " password: hunter2hunter2 end", None, "web", None))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")

    named = {r.doc_id: r.lang for r in corpus_pipeline.STAGES[0][1](spark, docs, scratch).collect()}
    assert named == {i: ("xx", "yy")[i % 2] for i in range(40)} | {100: "yy", 104: "yy"}

    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in packed} == {*range(40), 104}
    library = load(tokenizer_file("word_bpe_49k.json"))
    words = {r.doc_id: library.decode(np.frombuffer(r.ids, "<u4")[:-1].tolist()).replace(" ", "").replace("</w>", " ") for r in packed if r.piece == 0}
    assert "hunter2" not in words[104] and "redacted" in words[104]
    assert words[5].split() == rows[5][1].split()
    assert os.path.isdir(f"{scratch}/documents.parquet")
