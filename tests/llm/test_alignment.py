"""Token alignment against the two libraries' encodings of whole texts.  All
texts are made up for the tests."""

from __future__ import annotations

import gc
import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfline.llm import alignment, jobs

SCHEMA = "doc_id long, text string, groups string, links int, n_a int"
BITS = ["a", "the", "Foo", " ", "  ", "\n", "\r\n", ")", ";", "'s", "'see", "'", "é", "²", ".", "▁", "中文", "😀", "123", "<s>", "<|endoftext|>", "\t", "　", "ß", "I'll", "\x00", "***", "_"]


def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def texts():
    draw = random.Random(5)
    odd = [None, "", " ", "\n", "a▁b", "Two words", "Two words", "The cat's mat; the dog's log.", "line\r\nline\r\n" * 40, "中文" * 300, "word " * 5000]
    return odd + ["".join(draw.choices(BITS, k=draw.randint(1, 12))) for _ in range(600)]


def plain_groups(rows):
    """Groups of each text as lists of ids, by the libraries' own whole encodings."""
    a, b = Tokenizer.from_file(files()[0]), SentencePieceProcessor(model_file=files()[1])
    a.encode_special_tokens = True
    letters = alignment.byte_values()
    entries = {i: bytes(letters[c] for c in t) for t, i in a.get_vocab(with_added_tokens=False).items()}
    for text in rows:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [entries[i] for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or {b"".join(bytes_a), b"".join(bytes_b)} != {b" " + text.encode()}:
            yield []
            continue
        ends_a, ends_b = list(accumulate(map(len, bytes_a))), list(accumulate(map(len, bytes_b)))
        cuts = [0, *sorted({*ends_a} & {*ends_b})]
        inside = lambda ids, ends, lo, hi: [i for i, end in zip(ids, ends) if lo < end <= hi]
        yield [(inside(ids_a, ends_a, lo, hi), inside(ids_b, ends_b, lo, hi)) for lo, hi in zip(cuts, cuts[1:])]


def test_alignment_matches_whole_encodings(spark, scratch):
    rows = texts()
    docs = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in enumerate(rows)], SCHEMA)
    docs.repartition(3).write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in jobs.token_alignment(spark, scratch).collect()}
    expected = list(plain_groups(rows))
    counts = Counter((a[-1], b[-1]) for groups in expected for a, b in groups)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    assert len(found) == len(rows) and sum(map(bool, expected)) > 400
    for i, groups in enumerate(expected):
        links = [(a[-1], b[-1]) for a, b in groups]
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        assert tuple(found[i]) == (
            i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
            sum(counts[k] == highest[k[1]] for k in links), sum(counts[k] for k in links),
            hashlib.sha256(text.encode()).hexdigest() if groups else "",
        ), rows[i]


def test_empty_table_has_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert alignment.align_documents(docs, *files()).count() == 0


def test_common_ends_are_the_intersection():
    draw = random.Random(9)
    for _ in range(300):
        a, b = (sorted(draw.sample(range(60), draw.randint(0, 40))) for _ in range(2))
        assert [a[i] for i, _ in alignment.common_ends(a, b)] == sorted({*a} & {*b})
        assert all(a[i] == b[j] for i, j in alignment.common_ends(a, b))


def test_kept_parts_are_small():
    """A worker keeps many parts: the garbage collector must not visit each again and again."""
    table = alignment.Aligner(*files())
    table.align("Two words, 12 more words")
    gc.collect()
    assert len(table) > 4 and not any(map(gc.is_tracked, table.values()))
    assert [table.link(pair >> 32, pair & 0xFFFFFFFF) for pair in table.pairs[::5000]] == [*range(0, len(table.pairs), 5000)]
