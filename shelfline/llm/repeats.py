"""Remove passages that repeat earlier documents, byte by byte.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts in a
document with a smaller id.  Equal strings have equal content-chosen anchors.
Texts are dealt to groups once; short hashes of their anchors tell which ones
several documents have, and only strings with such an anchor are brought
together, where they are sorted as suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.suffixes import PrefixHash, sort_suffixes, stretches

#: Length of a repeated string, and of the anchor inside of it.
LENGTH, ANCHOR = 50, 20
#: Bytes of text that a task holds at once; longer texts are taken in parts.
PART = 1 << 19
#: Bytes of text for each group that strings or documents are dealt to.  Each
#: group of documents sends to each group of strings, so small ones cost more
#: the larger the input is.  Small inputs take them, to have enough tasks.
GROUP, SMALL_GROUP, TASKS = 1 << 23, 1 << 21, 64
#: Bytes of pieces that are compared at once, and pieces that are spelt out at once.
PIECES, SPELT = 1 << 22, 1 << 16

PACKED = "part int, data binary"


def pack(*columns: np.ndarray) -> bytes:
    """Arrays as one compressed value."""
    sizes = np.array([x for c in columns for x in (c.itemsize, len(c))], np.int64)
    return zstandard.compress(sizes.tobytes() + b"".join(c.tobytes() for c in columns), 1)


def unpack(data: bytes, *kinds: str) -> list[np.ndarray]:
    raw, at, out = zstandard.decompress(data), 16 * len(kinds), []
    for k, kind in enumerate(kinds):
        size, count = np.frombuffer(raw, np.int64, 2, 16 * k)
        out.append(np.frombuffer(raw, kind, count, at))
        at += int(size * count)
    return out


def rows(parts: list[int], data: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(data, pa.binary())], names=["part", "data"])


def count_groups(size: int) -> int:
    """Into how many groups ``size`` bytes of text are dealt."""
    return max(ceil(size / GROUP), min(ceil(size / SMALL_GROUP), TASKS), 1)


def deal_texts(groups: int):
    """Whole texts, packed for the groups that their documents are dealt to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            ids = batch.column(0).to_numpy()
            part = ids % groups
            for mine in split_by(part):
                own = texts.take(pa.array(mine)).to_pylist()
                sizes = np.array([len(t) for t in own], np.int64)
                yield rows([int(part[mine[0]])], [pack(ids[mine], sizes, np.frombuffer(b"".join(own), np.uint8))])

    return run


def split_by(part: np.ndarray) -> list[np.ndarray]:
    """Places of each value of ``part``."""
    order = np.argsort(part, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(order) else []


def parts_of(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """A group's texts in parts of bounded size: the bytes, and for each text
    in it the document's id, where its bytes begin here and how far into the
    text they are.  Parts of one text overlap so that each string is whole in
    one."""
    held, size = [], 0

    def flush():
        ids, offsets, texts = zip(*held)
        begins = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        return np.concatenate(texts), np.array(ids, np.int64), begins, np.array(offsets, np.int64)

    for data in table["data"].to_pylist():
        ids, sizes, text = unpack(data, "i8", "i8", "u1")
        for doc_id, n, end in zip(ids.tolist(), sizes.tolist(), np.cumsum(sizes).tolist()):
            for at in range(0, n - LENGTH + 1, PART):
                held.append((doc_id, at, text[end - n + at : min(end, end - n + at + PART + LENGTH - 1)]))
                size += len(held[-1][2])
                if size >= PART:
                    yield flush()
                    held, size = [], 0
    if held:
        yield flush()


def anchors(hashed: PrefixHash) -> tuple[np.ndarray, np.ndarray]:
    """For the string at each place, where its anchor is: the stretch whose
    hash is smallest, the first of several.  Also the mixed hashes."""
    mixed = hashed.every(ANCHOR)
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    bits = np.uint64(int(len(mixed)).bit_length())
    least = (mixed >> bits << bits) | np.arange(len(mixed), dtype=np.uint64)
    count, span = LENGTH - ANCHOR + 1, 1
    while 2 * span <= count:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < count:
        least = np.minimum(least[: len(least) - (count - span)], least[count - span :])
    return (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64), mixed


def strings_of(text: np.ndarray, begins: np.ndarray) -> tuple[PrefixHash, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with one anchor: where each begins, how many strings it
    has and where its anchor is.  Also the prefix hashes and the anchors'."""
    hashed = PrefixHash(text)
    anchor, mixed = anchors(hashed)
    inside = np.ones(len(anchor) + LENGTH - 1, bool)
    inside[stretches(begins[1:] - (LENGTH - 1), np.full(len(begins) - 1, LENGTH - 1))] = False
    whole = np.flatnonzero(inside[: len(anchor)])
    first = np.ones(len(whole), bool)
    first[1:] = (np.diff(whole) != 1) | (anchor[whole[1:]] != anchor[whole[:-1]])
    heads = np.flatnonzero(first)
    start = whole[heads]
    return hashed, start, np.diff(np.append(heads, len(whole))), anchor[start], mixed[anchor[start]]


def short(mixed: np.ndarray) -> np.ndarray:
    """What tells anchors of one group apart; equal ones by chance only cost work."""
    return (mixed >> np.uint64(32)).astype(np.uint32)


def list_anchors(groups: int):
    """Short hashes of the anchors of a group of documents, for the group that
    each is dealt to: once, or twice if several documents here have it."""

    def run(table: pa.Table) -> pa.Table:
        found, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for text, ids, begins, _ in parts_of(table):
            _, start, _, _, mixed = strings_of(text, begins)
            found.append(mixed)
            owners.append(ids[np.searchsorted(begins, start, side="right") - 1])
        mixed, owner = np.concatenate(found), np.concatenate(owners)
        order = np.lexsort((owner, mixed))
        mixed, owner = mixed[order], owner[order]
        new = np.diff(mixed, prepend=~mixed[:1]) != 0
        runs = np.flatnonzero(new)
        last = np.append(runs[1:], len(mixed)) - 1
        several = owner[runs] != owner[last] if len(runs) else np.empty(0, bool)
        mixed = np.repeat(mixed[runs], 1 + several)
        group = (mixed % np.uint64(groups)).astype(np.int64)
        home = table["part"][0].as_py()
        dealt = split_by(group)
        return pa.Table.from_batches([rows([int(group[m[0]]) for m in dealt], [pack(np.array([home]), short(mixed[m])) for m in dealt])])

    return run


def find_shared(table: pa.Table) -> pa.Table:
    """For each group of documents, which of its anchors in this group are not
    those of one document alone."""
    homes, lists = zip(*(unpack(data, "i8", "u4") for data in table["data"].to_pylist()))
    _, same, often = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    shared = np.split(often[same] > 1, np.cumsum([len(x) for x in lists])[:-1])
    group = np.array([table["part"][0].as_py()])
    kept = [(int(home[0]), pack(group, np.unique(x[s]))) for home, x, s in zip(homes, lists, shared) if s.any()]
    return pa.Table.from_batches([rows([home for home, _ in kept], [data for _, data in kept])])


def key_of(hashed: PrefixHash, start: np.ndarray, count: np.ndarray, shift: np.ndarray) -> np.ndarray:
    """What equal pieces have in common, wherever they are."""
    return hashed.of(start, start + count + LENGTH - 1) ^ (shift.astype(np.int64) * 64 + count).astype(np.uint64)


def smallest_owner(key: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct key has its smallest owner, and for each place the
    number of its key."""
    order = np.lexsort((owner, key))
    new = np.diff(key[order], prepend=~key[order[:1]]) != 0
    number = np.empty(len(key), np.int64)
    number[order] = np.cumsum(new) - 1
    return order[new], number


def deal_strings(groups: int):
    """Pieces of text with a shared anchor, for the group that the anchor is
    dealt to.  Equal pieces of a group of documents are sent once, with the
    smallest document that has them, so a passage that many documents hold
    grows with the groups only."""

    def run(table: pa.Table, shared: pa.Table) -> pa.Table:
        lists = [unpack(data, "i8", "u4") for data in shared["data"].to_pylist()]
        wanted = np.sort(np.concatenate([np.empty(0, np.uint64), *((g.astype(np.uint64) << np.uint64(32)) | x for g, x in lists)]))
        held, before = [], 0
        for text, ids, begins, _ in parts_of(table) if len(wanted) else ():
            hashed, start, count, at, mixed = strings_of(text, begins)
            group = mixed % np.uint64(groups)
            name = (group << np.uint64(32)) | short(mixed)
            met = wanted[np.minimum(np.searchsorted(wanted, name), len(wanted) - 1)] == name
            start, count, shift, group = start[met], count[met], (at - start)[met], group[met].astype(np.int64)
            owner = ids[np.searchsorted(begins, start, side="right") - 1]
            key = key_of(hashed, start, count, shift)
            once, _ = smallest_owner(key, owner)
            held.append((text, start[once] + before, key[once], owner[once], group[once], count[once], shift[once]))
            before += len(text)
        if not held:
            return pa.Table.from_batches([rows([], [])])
        text, begins, key, owner, group, count, shift = map(np.concatenate, zip(*held))
        sizes = count + LENGTH - 1
        once, _ = smallest_owner(key, owner)
        once = once[np.argsort(owner[once], kind="stable")]
        home, parts, data = np.array([table["part"][0].as_py()]), [], []
        for mine in split_by(group[once]):
            mine = once[mine]
            parts.append(int(group[mine[0]]))
            data.append(pack(text[stretches(begins[mine], sizes[mine])], count[mine].astype(np.uint8), shift[mine].astype(np.uint8), np.diff(owner[mine], prepend=0), home))
        return pa.Table.from_batches([rows(parts, data)])

    return run


def earliest(text: np.ndarray, count: np.ndarray, shift: np.ndarray, first_doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest document of each string of each piece, and where each
    piece's strings begin in that list.  Pieces with an anchor of their own
    are settled at once; strings of the others are sorted as suffixes."""
    sizes = count.astype(np.int64) + LENGTH - 1
    begins = np.cumsum(sizes) - sizes
    firsts = np.cumsum(count, dtype=np.int64) - count
    least = np.repeat(first_doc, count)
    hashed = PrefixHash(text)
    anchor = hashed.of(begins + shift, begins + shift + ANCHOR)
    _, same, often = np.unique(anchor, return_inverse=True, return_counts=True)
    shared = np.flatnonzero(often[same] > 1)
    if len(shared):
        starts = stretches(begins[shared], count[shared].astype(np.int64))
        strings = stretches(firsts[shared], count[shared].astype(np.int64))
        distance = np.repeat(begins[shared] + shift[shared], count[shared]) - starts
        keys = np.repeat(anchor[shared], count[shared]) + distance.astype(np.uint64)  # equal strings have one anchor at one distance
        order, equal = sort_suffixes(hashed, starts, LENGTH, keys)
        runs = np.flatnonzero(~equal)
        smallest = np.minimum.reduceat(least[strings[order]], runs)
        least[strings[order]] = np.repeat(smallest, np.diff(np.append(runs, len(order))))
    return least, firsts


def anchors_of(text: np.ndarray, begins: np.ndarray, sizes: np.ndarray, shift: np.ndarray) -> np.ndarray:
    """The hash of each piece's anchor."""
    found = [np.empty(0, np.uint64)]
    for mine in np.split(np.arange(len(begins)), np.flatnonzero(np.diff(begins // PART)) + 1):
        if len(mine):
            first, last = begins[mine[0]], begins[mine[-1]] + sizes[mine[-1]]
            at = begins[mine] - first + shift[mine]
            found.append(PrefixHash(text[first:last]).of(at, at + ANCHOR))
    return np.concatenate(found)


def find_repeats(table: pa.Table) -> pa.Table:
    """For each group of documents, which strings of its pieces a smaller
    document than its own smallest one has: the pieces' keys, and a bit for
    each string.  Pieces with one anchor are compared together, a bounded number
    of anchors at a time."""
    texts, counts, shifts, owners, homes = [], [], [], [], []
    for data in table["data"].to_pylist():
        text, count, shift, step, home = unpack(data, "u1", "u1", "u1", "i8", "i8")
        texts.append(text)
        counts.append(count)
        shifts.append(shift)
        owners.append(np.cumsum(step))
        homes.append(np.repeat(home, len(count)))
    text, count, shift, owner, home = map(np.concatenate, (texts, counts, shifts, owners, homes))
    sizes = count.astype(np.int64) + LENGTH - 1
    begins = np.cumsum(sizes) - sizes
    turns, held = ceil(len(text) / PIECES), [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint32))]
    turn = (anchors_of(text, begins, sizes, shift) >> np.uint64(32)) % np.uint64(turns) if turns > 1 else np.zeros(len(count))
    for mine in split_by(turn):
        near = text[stretches(begins[mine], sizes[mine])] if turns > 1 else text
        key, bits = repeats_among(near, count[mine], shift[mine], owner[mine])
        some = np.flatnonzero(bits)
        held.append((home[mine[some]], key[some], bits[some]))
    home, key, bits = map(np.concatenate, zip(*held))
    found = split_by(home)
    return pa.Table.from_batches([rows([int(home[m[0]]) for m in found], [pack(key[m], bits[m]) for m in found])])


def repeats_among(text: np.ndarray, count: np.ndarray, shift: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each piece's key, and a bit for each of its strings that a smaller document has."""
    many = count.astype(np.int64)
    sizes = many + LENGTH - 1
    begins = np.cumsum(sizes) - sizes
    key = key_of(PrefixHash(text), begins, many, shift)
    once, number = smallest_owner(key, owner)
    least, firsts = earliest(text[stretches(begins[once], sizes[once])], count[once], shift[once], owner[once])
    gone = least[stretches(firsts[number], many)] < np.repeat(owner, many)
    return key, np.bitwise_or.reduceat(gone.astype(np.uint32) << stretches(np.zeros_like(many), many).astype(np.uint32), np.cumsum(many) - many)


def repeated(texts: pa.Table, found: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of a group's texts that repeat a smaller document: owner,
    start and size, by owner.  Of equal pieces here all but the smallest
    document's go; what other groups have was ``found`` for that one."""
    held = []
    for text, ids, begins, offsets in parts_of(texts):
        hashed, start, count, at, _ = strings_of(text, begins)
        doc = np.searchsorted(begins, start, side="right") - 1
        held.append((key_of(hashed, start, count, at - start), ids[doc], start - begins[doc] + offsets[doc], count))
    if not held:
        return (np.empty(0, np.int64),) * 3
    key, owner, place, count = map(np.concatenate, zip(*held))
    once, number = smallest_owner(key, owner)
    bits = np.zeros(len(once), np.uint32)
    if found.num_rows:
        theirs, gone = map(np.concatenate, zip(*(unpack(data, "u8", "u4") for data in found["data"].to_pylist())))
        order = np.argsort(theirs)  # neighbours are found faster one after another
        bits[np.searchsorted(key[once], theirs[order])] = gone[order]
    bits = np.where(owner > owner[once][number], np.uint32(0xFFFFFFFF), bits[number])
    some, spans = np.flatnonzero(bits), [(np.empty(0, np.int64),) * 3]
    for at in range(0, len(some), SPELT):
        mine = some[at : at + SPELT]
        many = count[mine]
        string = stretches(np.zeros_like(many), many)
        gone = (np.repeat(bits[mine], many) >> string.astype(np.uint32)) & np.uint32(1) > 0
        whose, start = np.repeat(owner[mine], many)[gone], (np.repeat(place[mine], many) + string)[gone]
        first = np.ones(len(whose), bool)
        first[1:] = (np.diff(whose) != 0) | (np.diff(start) != 1)
        heads = np.flatnonzero(first)
        spans.append((whose[heads], start[heads], np.diff(np.append(heads, len(start))) + LENGTH - 1))
    owner, start, size = map(np.concatenate, zip(*spans))
    order = np.argsort(owner, kind="stable")
    return owner[order], start[order], size[order]


def cut(texts: pa.Table, found: pa.Table) -> pa.Table:
    """Each text of a group without the stretches that repeat."""
    owner, start, size = repeated(texts, found)
    out: dict[str, list] = {n: [] for n in ("doc_id", "n_bytes", "n_removed", "n_spans", "kept")}
    for data in texts["data"].to_pylist():
        ids, sizes, text = unpack(data, "i8", "i8", "u1")
        ends = np.cumsum(sizes)
        for doc_id, n, end, a, b in zip(ids.tolist(), sizes.tolist(), ends.tolist(), np.searchsorted(owner, ids), np.searchsorted(owner, ids, side="right")):
            kept, gone, runs = text[end - n : end], 0, 0
            if a < b:
                edges = np.bincount(np.minimum(start[a:b], n), minlength=n + 1) - np.bincount(np.minimum(start[a:b] + size[a:b], n), minlength=n + 1)
                removed = np.cumsum(edges)[:n] > 0
                gone, runs = int(removed.sum()), int((np.diff(removed, prepend=False) & removed).sum())
                kept = kept[~removed]
            for name, value in zip(out, (doc_id, n, gone, runs, kept.tobytes())):
                out[name].append(value)
    return pa.table(out, schema=pa.schema([(n, pa.binary() if n == "kept" else pa.int64()) for n in out]))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for each row of
    ``docs``: sizes in bytes of UTF-8, the number of separate stretches
    removed, and the bytes that stay.

    Strings are judged on the texts as they came, so a passage stays only
    where its smallest document has it.  A null text is empty.  Rows that
    share an id are one document: they never repeat each other, and what is
    found in one is removed in all of them.  Rows without an id come after all
    others.
    """
    last = F.lit((1 << 63) - 1)
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), last).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    groups = count_groups(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    dealt = texts.mapInArrow(deal_texts(groups), PACKED).groupBy("part")
    listed = dealt.applyInArrow(list_anchors(groups), PACKED).groupBy("part")
    shared = listed.applyInArrow(find_shared, PACKED).groupBy("part")
    strings = dealt.cogroup(shared).applyInArrow(deal_strings(groups), PACKED).groupBy("part")
    spans = strings.applyInArrow(find_repeats, PACKED).groupBy("part")
    found = dealt.cogroup(spans).applyInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return found.withColumn("doc_id", F.nullif("doc_id", last))
