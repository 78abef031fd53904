"""Find credentials in texts.

Patterns find what looks like a credential by its name or alphabet.  Encoded
runs are decoded as well and reported only when their structure holds: a key
whose nested lengths add up, or a signed token whose header names its
algorithm.  Keys may be wrapped over lines, also in source strings, where line
breaks are written as escapes.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfline.llm.texts import map_rows

#: name, pattern, the group whose length counts, and the least length.
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),  # runs end where the alphabet does, so the length can stand in the pattern
)
#: Spans found by structure.
KEY, SIGNED = "key", "signed"
ORDER = [name for name, *_ in PATTERNS] + [KEY, SIGNED]

ARMOR = re.compile(r"-----BEGIN ([A-Z0-9 ]*PRIVATE KEY)-----")
#: Line breaks and slashes as source strings and JSON write them, and where a string ends and the next one goes on.
ESCAPED_BREAK, ESCAPE, JOINT = re.compile(r"\\+(?:[nr]|u000[adAD])"), re.compile(r"\\+(?=[/\s])"), re.compile(r"""["']\s*[+.,]?\s*["']""")
HEADERS = re.compile(r"\s*(?:[A-Za-z][A-Za-z0-9-]*:[^\n]*\n(?:[ \t]+\S[^\n]*\n)*)+")
#: How an encoded key begins: a sequence of up to 4 GiB, or OpenSSH's name.
BEGINS = re.compile(r"M[A-P]"), re.compile(r"b3BlbnNzaC1rZXktdjEA")
#: The rest of a line of an encoded key, after the break before it.
LINE = re.compile(r"""(?:\\+(?:[nr]|u000[adAD]|(?=[/\s]))|["']\s*[+.,]?\s*["']|[ \t]*[\r\n]\s*)*([A-Za-z0-9+/_-]+)""")
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
ENCODED = re.compile(r"[A-Za-z0-9+/_-]{40,}={0,2}")
HEX = re.compile(r"(?:[0-9a-f]{2}){24,}|(?:[0-9A-F]{2}){24,}")

#: How an armored key begins once it is encoded again, as configuration files hold it, and the most bytes that any kind of key has.
ENCODED_ARMOR, LONGEST_KEY = ("LS0tLS1CRUdJTi", "2d2d2d2d2d424547494e", "2D2D2D2D2D424547494E"), 1 << 16

Span = tuple[str, int, int]


def decode64(text: str) -> bytes:
    """Decode either base64 alphabet with or without padding; b"" if it can't be."""
    text = "".join(text.split()).rstrip("=").translate({45: 43, 95: 47})
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return b""


def elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of DER elements that fill ``data`` exactly, else None."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size = data[at], data[at + 1]
        at += 2
        if size & 0x80:
            wide = size & 0x7F
            if not 1 <= wide <= 4 or at + wide > len(data):
                return None
            size = int.from_bytes(data[at : at + wide])
            at += wide
        if at + size > len(data):
            return None
        found.append((tag, data[at : at + size]))
        at += size
    return found


def is_private_key(data: bytes) -> bool:
    """Whether bytes are a private key in PKCS #1, PKCS #8 (plain or
    encrypted), SEC 1 or OpenSSH form.  Tags: 2 integer, 4 octets, 6 object
    id, 0x30 sequence."""
    if data.startswith(b"openssh-key-v1\0"):
        at, fields = 15, 0
        while at + 4 <= len(data) and fields < 3:  # cipher, key derivation and its options
            at += 4 + int.from_bytes(data[at : at + 4])
            fields += 1
        return fields == 3 and at + 4 <= len(data) and int.from_bytes(data[at : at + 4]) > 0
    outer = elements(data) if data[:1] == b"\x30" else None
    inner = elements(outer[0][1]) if outer and len(outer) == 1 else None
    if not inner:
        return False
    tags = [tag for tag, _ in inner]
    if tags[:3] == [2, 0x30, 4] or tags == [0x30, 4]:
        algorithm = elements(inner[tags.index(0x30)][1])
        return bool(algorithm) and algorithm[0][0] == 6
    if tags[:2] == [2, 4]:
        return inner[0][1] == b"\x01" and len(inner[1][1]) >= 16
    return len(tags) >= 9 and set(tags[:9]) == {2} and inner[0][1] in (b"\x00", b"\x01")


def extent(data: bytes) -> int:
    """How many bytes a key that begins with ``data`` has, as far as that can
    be read; more than there are if the lengths go on behind them."""
    if data[:1] == b"\x30":
        wide = data[1] & 0x7F if data[1] & 0x80 else 0
        return 2 + wide + (int.from_bytes(data[2 : 2 + wide]) if wide else data[1])
    at, fields = 15, 3  # cipher, key derivation and its options; then the number of keys, each of them and the private part
    while fields:
        if at + 4 > len(data):
            return at + 4
        at += 4 + int.from_bytes(data[at : at + 4])
        fields -= 1
    if at + 4 > len(data):
        return at + 4
    fields, at = min(int.from_bytes(data[at : at + 4]), 16) + 1, at + 4
    while fields:
        if at + 4 > len(data):
            return at + 4
        at += 4 + int.from_bytes(data[at : at + 4])
        fields -= 1
    return at


def key_end(text: str, start: int) -> int | None:
    """Where the encoded key that begins at ``start`` ends, or None if there
    is none.  Its own lengths say how many characters belong to it; they end
    where a line does."""
    held, at, size = "", start, 6
    while True:
        chars = -(-4 * size // 3)
        if chars > len(text) - start:
            return None
        lines = [held]
        count = len(held)
        while count < chars:
            line = LINE.match(text, at)
            if not line:
                return None
            lines.append(line[1])
            count += len(line[1])
            at = line.end()
        held = "".join(lines)
        data = decode64(held[:chars])
        known = extent(data)
        if known <= size:
            break
        if known > LONGEST_KEY:
            return None
        if data[:1] == b"\x30" and size == 6 and (known < 29 or data[2 + (data[1] & 0x7F if data[1] & 0x80 else 0) :][:1] not in (b"", b"\x02", b"\x30")):
            return None
        size = known
    if len(held) != chars or not is_private_key(data):
        return None
    return at + len(text[at : at + 2]) - len(text[at : at + 2].lstrip("="))


def wrapped_keys(text: str) -> Iterator[tuple[int, int]]:
    """Spans of encoded keys, on one line or several."""
    for begin in BEGINS:
        for m in begin.finditer(text):
            at = m.start()
            fresh = not at or not re.match(r"[A-Za-z0-9+_-]", text[at - 1]) or re.search(r"\\(?:[nr]|u000[adAD])$", text[max(0, at - 6) : at])
            end = key_end(text, at) if fresh else None
            if end:
                yield at, end


def armored_keys(text: str) -> Iterator[tuple[int, int]]:
    """Spans of keys between their BEGIN and END lines.  An encrypted body has
    no structure of its own; its headers confirm it."""
    for m in ARMOR.finditer(text):
        stop, last = text.find("-----", m.end()), f"-----END {m[1]}-----"
        if stop < 0 or not text.startswith(last, stop):
            continue
        body = JOINT.sub("\n", ESCAPE.sub("", ESCAPED_BREAK.sub("\n", text[m.end() : stop]))).replace("\r", "\n")
        headers = HEADERS.match(body)
        data = decode64(body[headers.end() if headers else 0 :].strip("\"' \t\n"))
        encrypted = headers and re.search(r"Proc-Type:\s*4\s*,\s*ENCRYPTED", headers[0]) and "DEK-Info:" in headers[0]
        if is_private_key(data) or (encrypted and data):
            yield m.start(), stop + len(last)


def holds_key(data: bytes, text: str) -> bool:
    """Whether an encoded run decodes to a key or to the text of an armored one."""
    return is_private_key(data) or text.startswith(ENCODED_ARMOR) and any(armored_keys(data.decode("latin-1")))


def is_signed_token(text: str) -> bool:
    """Whether the first part is a JSON header that names an algorithm and the
    second a JSON object."""
    try:
        header, claims = (json.loads(decode64(part)) for part in text.split(".")[:2])
    except (ValueError, RecursionError):  # no JSON, or nested without end
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(claims, dict)


def structured(text: str) -> Iterator[Span]:
    """Spans of encoded keys and signed tokens that decode as such."""
    armored = list(armored_keys(text)) if "PRIVATE KEY-----" in text else []
    for start, end in armored:
        yield KEY, start, end
    for m in TOKEN.finditer(text) if "eyJ" in text else ():
        if is_signed_token(m[0]):
            yield SIGNED, m.start(), m.end()
    encoded = {m.span() for m in ENCODED.finditer(text) if holds_key(decode64(m[0]), m[0])}
    for at, to in encoded.union(wrapped_keys(text)):
        if not any(start < at < end for start, end in armored):
            yield KEY, at, to
    for m in HEX.finditer(text):
        if holds_key(bytes.fromhex(m[0]), m[0]):
            yield KEY, m.start(), m.end()


def find(text: str | None) -> tuple[list[Span], list[Span]]:
    """Spans by pattern, and all spans with those found by structure; each is
    ``(kind, start, end)`` in code points, by start and then kind."""
    text = text or ""
    place = lambda s: (s[1], ORDER.index(s[0]), s[2])
    base = [(kind, m.start(), m.end()) for kind, pattern, group, least in PATTERNS for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return sorted(base, key=place), sorted({*base, *structured(text)}, key=place)


def digest(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def redact(text: str | None, mark: str = "[redacted]") -> str | None:
    """The text with each found span, or overlapping spans as one, replaced."""
    out, at = [], 0
    for _, start, end in find(text)[1]:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return text if not out else "".join(out) + text[at:]


def scan(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_assign, n_access, n_hex, base_spans, spans)`` for each row
    of ``docs``; span columns hold ``kind:start:end`` joined by commas.  A null
    text is empty."""

    def convert(ids, texts):
        found = [find(t) for t in texts]
        counts = {f"n_{kind}": [sum(s[0] == kind for s in base) for base, _ in found] for kind, *_ in PATTERNS}
        return {"doc_id": ids, **counts, "base_spans": [digest(b) for b, _ in found], "spans": [digest(s) for _, s in found]}

    columns = "doc_id long, n_assign long, n_access long, n_hex long, base_spans string, spans string"
    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), convert, columns)


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with credentials in ``text`` replaced and ``n_chars`` counted
    anew; every row and every other column stays."""
    kept = [f for f in docs.schema.fields if f.name != "n_chars"]
    text = docs.select(*[F.col(f"`{f.name}`") for f in kept])
    at = text.columns.index("text")
    clean = map_rows(text, lambda *columns: {f.name: [redact(t) for t in c] if k == at else c for k, (f, c) in enumerate(zip(kept, columns))}, StructType(kept))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*[F.col(f"`{n}`") for n in docs.columns])
