"""Token ids and token counts by a tokenizer file, with whole-word shortcuts."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.texts import map_rows

#: Entries that a worker keeps; words beyond them are encoded anew each time.
KEPT = 1 << 20
#: Longer words are never kept, so that the kept ones need little memory.
LONGEST = 64

#: A word of ASCII letters, with or without signs after it.
SIGNED_WORD = re.compile(rb"([A-Za-z]+)([.,;:!?*#$%&]*)")

#: How a byte-level BPE of this family cuts text before it merges.
PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


@lru_cache(maxsize=4)
def load(path: str):
    """The tokenizer of a ``.json`` file, without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(path)
    found.no_truncation()
    found.no_padding()
    return found


class WordIds(dict):
    """Token ids of words (bytes between ASCII white space) as little-endian
    32-bit numbers, for tokenizers that ignore case, drop white space and never
    merge across it or between letters and signs."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = load(path)

    def __missing__(self, word: bytes) -> bytes:
        plain = SIGNED_WORD.fullmatch(word)
        if plain and (plain[2] or not word.islower()):
            # case is ignored and letters never merge with signs, so the parts are looked up by themselves
            found = self[plain[1].lower()] + (self[plain[2]] if plain[2] else b"")
        else:
            ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
            found = b"".join(i.to_bytes(4, "little") for i in ids)
        if len(self) < KEPT and len(word) <= LONGEST:
            self[word] = found
        return found

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or "").encode().split()))


@lru_cache(maxsize=4)
def word_ids(path: str) -> WordIds:
    """One table for each worker and file; it lives as long as the worker."""
    return WordIds(path)


class TokenCounts(dict):
    """Number of tokens of each pre-token of a byte-level BPE.

    Starts with the vocabulary strings that are proven to encode alone as one
    token: each is encoded once when the file is loaded, and only those that
    give their own id are taken.  Other pre-tokens are merged by the library.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = load(path)
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, self.specials)) or "(?!)")
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        strings = self.tokenizer.decode_batch([[i] for i in vocabulary.values()], skip_special_tokens=False)
        alone = self.tokenizer.encode_batch(strings, add_special_tokens=False)
        for i, text, found in zip(vocabulary.values(), strings, alone):
            if found.ids == [i] and PRE_TOKENS.fullmatch(text) and not self.special.search(text):
                self[text] = 1
        self.limit = len(self) + KEPT

    def __missing__(self, piece: str) -> int:
        count = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        if len(self) < self.limit and len(piece) <= LONGEST:
            self[piece] = count
        return count

    def count(self, text: str | None) -> int:
        """Tokens of a whole text.  One that holds a special token's string
        is cut there first, as the library does."""
        text = text or ""
        if not self.special.search(text):
            return sum(map(self.__getitem__, PRE_TOKENS.findall(text)))
        parts = self.special.split(text)
        return len(parts) - 1 + sum(sum(map(self.__getitem__, PRE_TOKENS.findall(p))) for p in parts)


@lru_cache(maxsize=4)
def token_counts(path: str) -> TokenCounts:
    return TokenCounts(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for each row of ``docs``,
    for the byte-level BPE in the file ``tokenizer``.  A null text is empty;
    repeated rows are counted each."""

    def convert(ids, texts):
        counts = token_counts(tokenizer)
        return {"doc_id": ids, "n_bytes": [len((t or "").encode()) for t in texts], "n_tokens": [counts.count(t) for t in texts]}

    counted = map_rows(docs.select(F.col("doc_id").cast("long"), "text"), convert, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
