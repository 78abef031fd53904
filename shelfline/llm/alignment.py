"""Which tokens of two tokenizers cover the same bytes of a text, and how
often each pair of ids meets in a corpus."""

from __future__ import annotations

import os
from array import array
from bisect import bisect_left
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.texts import map_rows
from shelfline.llm.tokens import LONGEST, PRE_TOKENS
from shelfline.session import materialize

#: Both tokenizers start anew at the end of each of these parts: letters, digits
#: or signs with the white space before them, and English endings after an apostrophe.
PARTS = regex.compile(r"(?:\s*[^\S ])?'(?:s|t|re|ve|m|ll|d)\p{L}*|\s*(?:\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+)|\s+")
KINDS = regex.compile(r"(\s)|(\p{L})|(\p{N})|(.)", regex.DOTALL)

#: Parts that a worker keeps; others are encoded anew each time.
KEPT = 1 << 17


#: An aligned stretch of text: its groups, the numbers of A's and B's tokens and of
#: groups, and the links as places in ``Aligner.pairs``.  Plain tuples of texts and
#: numbers cost the garbage collector nothing.
Part = tuple[str, int, int, int, bytes]


def common_ends(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Places ``(i, j)`` where two rising lists have equal values.

    The shorter list drives: each of its values is sought in the longer one from
    the last place on, first in steps that double, then by halving the last step.
    """
    swapped = len(a) > len(b)
    short, long = (b, a) if swapped else (a, b)
    found, at = [], 0
    size = len(long)
    for i, end in enumerate(short):
        if at < size and long[at] < end:
            step = 1
            while at + step < size and long[at + step] < end:
                step *= 2
            at = bisect_left(long, end, at + step // 2, min(at + step + 1, size))
        if at == size:
            break
        if long[at] == end:
            found.append((at, i) if swapped else (i, at))
    return found


def shared_groups(a: list[int], b: list[int]) -> list[tuple[int, int, int, int]]:
    """Cuts two lists of token ends at their common values.  Each group is
    ``(first a, end of a, first b, end of b)``: tokens that overlap no other group."""
    groups, i, j = [], 0, 0
    for next_i, next_j in common_ends(a, b):
        groups.append((i, next_i + 1, j, next_j + 1))
        i, j = next_i + 1, next_j + 1
    return groups


def byte_values() -> dict[str, int]:
    """The character that a byte-level vocabulary writes for each byte: printable
    ones stand for themselves, the others are numbered from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


class Aligner(dict):
    """Aligned parts of texts, for a byte-level BPE (A) and a sentencepiece
    model with byte fallback (B) that puts a space before each text."""

    def __init__(self, a_file: str, b_file: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        a, values = Tokenizer.from_file(a_file), byte_values()
        self.merge = a.model.tokenize
        self.written = {b: c for c, b in values.items()}
        vocabulary = a.get_vocab(with_added_tokens=False)
        self.b = SentencePieceProcessor(model_file=b_file)
        self.a_bytes = {i: bytes(values[c] for c in entry) for entry, i in vocabulary.items()}
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.space = self.b.piece_to_id("▁")
        self.pairs = self.possible_pairs()
        # Where the pairs of each id of A begin, so that few are looked through.
        ids = np.arange(max(self.a_bytes) + 2, dtype=np.uint64) << np.uint64(32)
        self.first = array("I", np.searchsorted(np.frombuffer(self.pairs, np.uint64), ids).astype(np.uint32).tobytes())
        # A piece that reaches across the end of a part could join two parts.
        texts = [p.replace("▁", " ") for i, p in enumerate(pieces) if not (self.b.is_byte(i) or self.b.is_control(i) or self.b.is_unknown(i))]
        joins = {x + y for text in texts for x, y in zip(text, text[1:]) if self.kind(x) not in (1, self.kind(y))}
        self.joined = regex.compile("|".join(map(regex.escape, sorted(joins))) or "(?!)")

    @staticmethod
    def kind(character: str) -> int:
        return KINDS.match(character).lastindex

    def possible_pairs(self) -> array:
        """Every pair of ids whose tokens can end together, as one number: one's
        bytes end with the other's.  A token has no more such partners than bytes, but
        for entries with equal bytes, so the two vocabularies bound their number."""
        by_a, by_b = {}, {}
        for i, text in self.a_bytes.items():
            by_a.setdefault(text, []).append(i)
        for i, text in enumerate(self.b_bytes):
            by_b.setdefault(text, []).append(i)
        # Arrays, as sets of so many numbers would take most of a worker's memory.
        found = array("Q", (a << 32 | b for text, ids in by_a.items() for k in range(len(text)) for b in by_b.get(text[k:], ()) for a in ids))
        found.extend(a << 32 | b for text, ids in by_b.items() for k in range(len(text)) for a in by_a.get(text[k:], ()) for b in ids)
        return array("Q", np.unique(np.frombuffer(found, np.uint64)).tobytes())

    def link(self, a: int, b: int) -> int:
        """Place of a pair of ids in ``pairs``."""
        return bisect_left(self.pairs, a << 32 | b, self.first[a], self.first[a + 1])

    def a_ids(self, part: str) -> list[int]:
        """Special tokens' strings are plain text here, as each piece is merged by itself."""
        whole = part[1:].isalpha() and (part[0] == " " or part[0].isalpha())
        return [t.id for piece in ([part] if whole else PRE_TOKENS.findall(part)) for t in self.merge(piece.encode().decode("latin-1").translate(self.written))]

    def b_ids(self, part: str) -> list[int]:
        if part == " ":
            return [self.space]
        # The model adds a space; elsewhere a line feed, which is never merged, takes it.
        return self.b.encode(part[1:]) if part[0] == " " else self.b.encode("\n" + part)[2:]

    def __missing__(self, part: str) -> Part | None:
        a, b = self.a_ids(part), self.b_ids(part)
        a_texts, b_texts = [*map(self.a_bytes.__getitem__, a)], [*map(self.b_bytes.__getitem__, b)]
        if b"".join(a_texts) == b"".join(b_texts) == part.encode():
            groups = shared_groups([*accumulate(map(len, a_texts))], [*accumulate(map(len, b_texts))])
            ids_a, ids_b = [*map(str, a)], [*map(str, b)]
            texts = [f"{','.join(ids_a[i:k])}|{','.join(ids_b[j:m])}" for i, k, j, m in groups]
            links = array("I", [self.link(a[k - 1], b[m - 1]) for _, k, _, m in groups])
            found = ";".join(texts), len(a), len(b), len(groups), links.tobytes()
        else:
            found = None
        if len(self) < KEPT and len(part) <= LONGEST:
            self[part] = found
        return found

    def align(self, text: str | None) -> list[Part]:
        """Parts of a space and ``text``, none if the text is null or empty or a
        tokenizer changes its bytes."""
        if not text:
            return []
        text = " " + text
        parts = [self[p] for p in ([text] if self.joined.search(text) else PARTS.findall(text))]
        return [] if None in parts else parts


@lru_cache(maxsize=2)
def aligner(a_file: str, b_file: str) -> Aligner:
    """One table for each worker and pair of files; it lives as long as the worker."""
    return Aligner(a_file, b_file)


def count_pairs(links: DataFrame, size: int) -> np.ndarray:
    """How often each of ``size`` pairs occurs in the column ``links``.

    Tasks add up their own pairs first.  The result has a number for each pair
    that the vocabularies allow (about 400,000 for two of 50,000 and 32,000
    entries), however large the corpus is, so it may go to the driver."""

    def add_up(batches):
        # All texts are encoded by now: the worker's table would only take memory.
        aligner.cache_clear()
        counts = np.zeros(size, np.int64)
        for batch in batches:
            counts += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint32), minlength=size)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["pair", "n"])

    total = links.mapInArrow(add_up, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size, np.int64)
    counts[total["pair"].to_numpy()] = total["n"].to_numpy()
    return counts


def align_documents(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Aligns the tokens of two tokenizers in each row of ``docs``.

    ``groups`` lists the ids of each smallest stretch that both tokenizers end
    together, as ``a1,a2|b1;a3|b2,b3``.  A link is a token of A and one of B with
    the same end; ``count_sum`` adds up how often each link's ids are linked in all
    of ``docs``, and ``n_best`` counts links that no other id of A beats for their
    id of B.  Null and empty texts, and those whose bytes a tokenizer changes, have
    no tokens: zeros and an empty text.  Repeated rows count each.

    Texts are encoded once; their links are stored in the shared folder, since
    the counts of the whole corpus are needed before any row is complete.
    """

    def convert(ids, texts):
        table = aligner(a_file, b_file)
        found = [table.align(t) for t in texts]
        groups, n_a, n_b, n_groups, links = zip(*(zip(*parts) if parts else [()] * 5 for parts in found)) if found else [()] * 5
        return {
            "doc_id": ids, "n_a": [*map(sum, n_a)], "n_b": [*map(sum, n_b)], "n_groups": [*map(sum, n_groups)],
            "groups": [*map(";".join, groups)], "links": [*map(b"".join, links)],
        }

    schema = "doc_id long, n_a long, n_b long, n_groups long, groups string, links binary"
    aligned = materialize(map_rows(docs.select(F.col("doc_id").cast("long"), "text"), convert, schema), "aligned-tokens")
    pairs = aligner(a_file, b_file).pairs
    counts = count_pairs(aligned.select("links"), len(pairs))
    of_b = np.array(pairs) & 0xFFFFFFFF
    highest = np.zeros(int(of_b.max()) + 1, np.int64)
    np.maximum.at(highest, of_b, counts)
    shared = docs.sparkSession.sparkContext.broadcast((counts, counts == highest[of_b]))

    @F.arrow_udf("struct<n_best: long, count_sum: long>")
    def look_up(links: pa.Array) -> pa.Array:
        counts, best = shared.value
        found = [np.frombuffer(part.as_buffer(), np.uint32) for part in links]
        return pa.StructArray.from_arrays([pa.array([int(v[k].sum()) for k in found], pa.int64()) for v in (best, counts)], ["n_best", "count_sum"])

    n_links = (F.octet_length("links") / 4).cast("long").alias("n_links")
    rated = aligned.select("doc_id", "n_a", "n_b", "n_groups", n_links, look_up("links").alias("rated"), "groups")
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "rated.n_best", "rated.count_sum", "groups")
