"""Language identification that follows switches inside a text.

Words are scored under each language by their letter sequences, the script of
a word narrows the languages that can claim it, and the best path through the
scores, with a cost for each switch, labels spans of one language.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.texts import map_rows

UNKNOWN = "und"
WORDS = re.compile(r"[^\W\d_]+")
#: Letter sequences are hashed to this many slots.
SLOTS = 1 << 16
#: Labelled documents of each language to learn from, about; chosen by a hash of their id.
SAMPLE = 5_000
#: What a switch of language costs, in nats.
SWITCH = 30.0
#: What a word loses under a language that isn't written in its script.
FOREIGN = 50.0
#: Words whose scores a worker keeps before it starts anew.
KEPT = 1 << 20

#: First code points of ranges that hold one script, with the script's name.
SCRIPTS = (
    (0x0000, "Latin"),
    (0x0370, "Greek"),
    (0x0400, "Cyrillic"),
    (0x0530, "Armenian"),
    (0x0590, "Hebrew"),
    (0x0600, "Arabic"),
    (0x0900, "Indic"),
    (0x0E00, "Thai and Lao"),
    (0x10A0, "Georgian"),
    (0x1100, "Hangul"),
    (0x1200, "other"),
    (0x1E00, "Latin"),
    (0x1F00, "Greek"),
    (0x2000, "other"),
    (0x3040, "Kana"),
    (0x3100, "other"),
    (0x3400, "Han"),
    (0xA000, "other"),
    (0xAC00, "Hangul"),
    (0xD7B0, "other"),
)
STARTS = [start for start, _ in SCRIPTS]
NAMES = sorted({name for _, name in SCRIPTS})
SCRIPT_OF = [NAMES.index(name) for _, name in SCRIPTS]


def script(word: str) -> int:
    """Index into ``NAMES`` of the script of a word's first letter."""
    return SCRIPT_OF[bisect_right(STARTS, ord(word[0])) - 1]


def letters(text: str | None) -> list[str]:
    """Lower-case words of letters; digits and signs are left out."""
    found = (w if w.isalpha() else "".join(filter(str.isalpha, w)) for w in WORDS.findall((text or "").lower()))
    return [w for w in found if w]


def sequences(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all four-byte sequences of the words, each with blanks around
    it, and where each word's begin."""
    padded = [b"  " + w.encode() + b" " for w in words]
    text = np.frombuffer(b"".join(padded), np.uint8).astype(np.uint32)
    sizes = np.fromiter(map(len, padded), np.int64, len(padded))
    grams = (text[:-3] << 24) | (text[1:-2] << 16) | (text[2:-1] << 8) | text[3:]
    ends = np.cumsum(sizes)
    inside = np.ones(len(text), bool)
    for k in range(1, 4):
        inside[ends - k] = False  # sequences that would run into the next word
    slots = (grams * np.uint32(0x9E3779B1)) >> np.uint32(16)
    return slots[inside[:-3]], np.concatenate([[0], np.cumsum(sizes - 3)[:-1]])


@dataclass
class Model:
    """Log-likelihood of each slot (rows) under each language (columns)."""

    languages: list[str]
    slots: np.ndarray
    scripts: np.ndarray
    unused: np.ndarray  # of each script, whether no language is written in it
    known: dict[str, int] = field(default_factory=dict)
    scores: np.ndarray | None = None

    def __getstate__(self):
        return self.__dict__ | {"known": {}, "scores": None}

    def score(self, words: list[str]) -> np.ndarray:
        """One row of scores for each word."""
        if self.scores is None or len(self.known) > KEPT:
            self.known, self.scores = {}, np.empty((0, len(self.languages)), np.float32)
        new = [w for w in set(words) if w not in self.known]
        if new:
            slots, begins = sequences(new)
            rows = np.add.reduceat(self.slots[slots], begins, axis=0) - self.scripts[[script(w) for w in new]]
            at = len(self.known)
            if at + len(new) > len(self.scores):
                self.scores = np.concatenate([self.scores[:at], np.empty((at + 2 * len(new) + 4096, rows.shape[1]), np.float32)])
            self.scores[at : at + len(new)] = rows
            self.known.update(zip(new, range(at, at + len(new))))
        return self.scores[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))]


def learn(docs: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn from the rows of ``docs`` with a ``lang``: of each language all
    rows, or about ``sample`` picked by a hash of ``doc_id`` where there are
    more, so that a rare language is learned however large the table is.  The
    driver gets one row for each language, with its counts of slots and scripts as
    two arrays of at most ``SLOTS`` and a few numbers."""
    labelled = docs.where("lang is not null and text is not null")
    shares = {lang: int(sample / n * (1 << 30)) for lang, n in labelled.groupBy("lang").count().collect() if n > sample}
    if shares:
        most = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])
        drawn = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 30))
        labelled = labelled.where(drawn < F.coalesce(F.try_element_at(most, "lang"), F.lit(1 << 30)))

    def count(langs, texts):
        out: dict[str, list] = {"lang": [], "slot": [], "n": []}
        by_lang: dict[str, list[str]] = {}
        for lang, text in zip(langs, texts):
            by_lang.setdefault(lang, []).extend(letters(text))
        for lang, words in by_lang.items():
            if words:
                counts = np.bincount(sequences(words)[0], minlength=SLOTS)
                scripts = np.bincount([script(w) for w in words], minlength=len(NAMES))
                counts = np.concatenate([counts, scripts])
                seen = np.flatnonzero(counts)
                out["lang"] += [lang] * len(seen)
                out["slot"] += seen.tolist()
                out["n"] += counts[seen].tolist()
        return out

    seen = map_rows(labelled.select("lang", "text"), count, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    found = seen.groupBy("lang").agg(F.collect_list(F.struct("slot", "n")).alias("seen")).select("lang", "seen.slot", "seen.n").toArrow().sort_by("lang")
    languages = found["lang"].to_pylist()
    counts = np.zeros((SLOTS + len(NAMES), len(languages)))
    for column, (slot, n) in enumerate(zip(found["slot"], found["n"])):
        counts[slot.values.to_numpy(), column] = n.values.to_numpy()
    slots, scripts = counts[:SLOTS] + 0.1, counts[SLOTS:]
    rare = scripts < 0.001 * np.maximum(1, scripts.sum(axis=0))
    unused = rare.all(axis=1)
    rare[unused] = False  # a script that no language is written in excludes none
    return Model(languages, np.log(slots / slots.sum(axis=0)).astype(np.float32), np.where(rare, FOREIGN, 0.0).astype(np.float32), unused)


def stays(scores: np.ndarray, switch: float) -> int | None:
    """The language of a whole text if no path with switches can be better,
    else None.  Leaving the best language for another gains at most the
    largest sum of a run of differences; below half a switch it never pays."""
    best = int(scores.sum(axis=0).argmax())
    gains = np.cumsum(scores - scores[:, best : best + 1], axis=0, dtype=np.float64)
    lowest = np.minimum(np.minimum.accumulate(gains, axis=0), 0)
    lowest = np.vstack([np.zeros((1, scores.shape[1])), lowest[:-1]])
    return best if (gains - lowest).max() < switch / 2 else None


def best_path(scores: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The language of each word on the path with the highest sum of scores
    less ``switch`` for each change (Viterbi)."""
    n, width = scores.shape
    only = stays(scores, switch)
    if only is not None:
        return np.full(n, only)
    came = np.empty((n, width), np.int16)
    total, same = [0.0] * width, range(width)
    for t, row in enumerate(scores.tolist()):
        top = max(same, key=total.__getitem__)
        entry = total[top] - switch
        came[t] = [k if total[k] >= entry else top for k in same]
        total = [max(total[k], entry) + row[k] for k in same]
    path = np.empty(n, np.int64)
    state = max(same, key=total.__getitem__)
    for t in range(n - 1, -1, -1):
        path[t] = state
        state = came[t, state]
    return path


def spans(text: str | None, model: Model, switch: float = SWITCH) -> list[tuple[str, int, int]]:
    """Spans of one language as ``(language, first word, end)`` over the words
    of letters in ``text``."""
    words = letters(text)
    if not words or not model.languages:
        return []
    path = best_path(model.score(words), switch)
    edges = [0, *(np.flatnonzero(np.diff(path)) + 1).tolist(), len(path)]
    return [(model.languages[path[a]], a, b) for a, b in zip(edges, edges[1:])]


def main_language(text: str | None, model: Model, switch: float = SWITCH) -> tuple[str, float]:
    """The language with the most words in a text's spans and its share of
    them; ``und`` and 0 for a null text or one without a letter."""
    share: dict[str, int] = {}
    for lang, a, b in spans(text, model, switch):
        share[lang] = share.get(lang, 0) + b - a
    top = max(share, key=share.__getitem__, default=UNKNOWN)
    return top, share[top] / sum(share.values()) if share else 0.0


def identify(docs: DataFrame, model: Model, switch: float = SWITCH) -> DataFrame:
    """``(doc_id, lang_pred, score)``, as ``main_language`` gives them, for
    each row of ``docs``.  Of a document, only ``text`` is judged."""

    def convert(ids, texts):
        found = [main_language(t, model, switch) for t in texts]
        return {"doc_id": ids, "lang_pred": [lang for lang, _ in found], "score": [score for _, score in found]}

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), convert, "doc_id long, lang_pred string, score double")


def is_readable(text: str | None, model: Model) -> bool:
    """Whether a text has letters, at least half of them in words of scripts
    that languages of ``model`` are written in."""
    sizes = [0, 0]
    for word in letters(text) if model.languages else ():
        sizes[bool(model.unused[script(word)])] += len(word)
    return sizes[0] >= max(1, sizes[1])


def keep_languages(docs: DataFrame, model: Model, wanted: list[str] | None = None, switch: float = SWITCH) -> DataFrame:
    """The rows of ``docs`` whose text is predicted to be in one of the ``wanted``
    languages (all that ``model`` knows, by default), with all their columns.

    A row without a ``lang`` gets the predicted one; labels that are there stay.
    Texts without letters, or mostly in scripts that no known language uses, go.
    Each row is judged by itself where it lies, so rows that share a ``doc_id``
    don't affect each other and nothing is shuffled."""
    text, lang = docs.columns.index("text"), docs.columns.index("lang")
    wanted = set(model.languages if wanted is None else wanted)

    def run(batches):
        for batch in batches:
            found = [main_language(t, model, switch)[0] if is_readable(t, model) else UNKNOWN for t in batch.column(text).to_pylist()]
            labels = [old if old is not None else new for old, new in zip(batch.column(lang).to_pylist(), found)]
            named = batch.set_column(lang, batch.schema.field(lang), pa.array(labels, batch.schema.field(lang).type))
            yield named.filter(pa.array([f in wanted for f in found], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of the documents, by a checksum of the id, is kept from learning."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))
