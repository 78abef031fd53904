"""Runs of words against a search of all periods at all places.  All texts are
made up for the tests."""

from __future__ import annotations

import hashlib
import random

from shelfline.llm import runs

SCHEMA = "doc_id long, text string, runs int, collapsed int"


def plain_runs(words):
    """``(start, length, period)`` by comparing each word with those behind it."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                length = i - start + period
                if length >= max(12, 2 * period):
                    found.setdefault((start, length), period)  # the smallest period comes first
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def texts():
    draw = random.Random(4)
    odd = [None, "", " \t\n", "word", "ha " * 11, "ha " * 12, "ha\x0bha\x0cha\r\nha " * 4000, "not a loop", "not a loop", "é ü é " * 30]
    for _ in range(500):
        words = []
        while len(words) < draw.randint(0, 80):
            if words and draw.random() < 0.5:
                back = draw.randint(1, min(len(words), 15))
                for _ in range(draw.randint(1, 40)):
                    words.append(words[-back])
            else:
                words.append("abcd"[draw.randrange(draw.randint(1, 4))])
        odd.append(draw.choice([" ", "\n", "  "]).join(words))
    return odd


def test_runs_match_search_of_all_periods(spark):
    rows = texts()
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(rows)], SCHEMA).repartition(3)
    found = runs.collapse_runs(docs).cache()
    kept, reported = ({r.doc_id: r for r in df.collect()} for df in (found, runs.report(found)))
    assert len(kept) == len(reported) == len(rows)
    for i, text in enumerate(rows):
        words = (text or "").encode().split()
        expected = plain_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        assert [tuple(r) for r in kept[i].runs] == expected, text
        dropped = {k for start, length, period in expected for k in range(start + period, start + length)}
        assert kept[i].collapsed == b" ".join(w for k, w in enumerate(words) if k not in dropped).decode()
        best = min(expected, key=lambda r: (-r[1], r[0], r[2]), default=None)
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in ("".join(f"{s},{n},{p}\n" for s, n, p in expected), kept[i].collapsed)]
        longest = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
        assert tuple(reported[i]) == (i, len(expected), *longest, *digests)


def test_empty_table_has_no_rows(spark):
    assert runs.report(runs.collapse_runs(spark.createDataFrame([], SCHEMA))).count() == 0
