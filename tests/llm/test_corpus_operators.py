"""Corpus operators against plain versions of what they compute, on small rows
with nulls, empty texts, ties, repeated rows and clashing column names.  All
texts, keys and addresses are made up for the tests."""

from __future__ import annotations

import base64
import itertools
import json
import os
import random
import re
import time

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shelfline.llm import languages, mixing, packing, repeats, secrets, simhash, tokens, urls, vectors, winnowing
from shelfline.llm.graphs import connected_components
from shelfline.llm.suffixes import PrefixHash, sort_suffixes

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, component string"


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randint(1, 7))) for _ in range(n))


def documents(spark, texts, langs=None):
    """Rows with two columns whose names operators use themselves."""
    rows = [(i, t, langs[i] if langs else "en", ("a", "b", None)[i % 3], None, 7, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts():
    base = words(1, 200)
    changed = base.split()
    changed[100] = "changed"
    return [base, None, "", " \n", base, " ".join(changed), "one", "Two words", "é" * 300, base + " " + words(2, 3000), words(3, 40)]


def brute_simhash(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    shingles = [" ".join(w[i : i + 3]) for i in range(len(w) - 2)] or ([" ".join(w)] if w else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def groups_by_brute_force(prints: dict[int, int], distance: int) -> dict[int, int]:
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= distance)
    return group


def test_near_duplicates_match_brute_force(spark):
    texts = odd_texts()
    prints = {i: brute_simhash(t) for i, t in enumerate(texts)}
    group = groups_by_brute_force(prints, 2)
    found = simhash.near_duplicates(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in found) == sorted((i, f"{prints[i]:016x}", group[i]) for i in prints)
    kept = simhash.drop_near_duplicates(documents(spark, texts).union(documents(spark, texts)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))
    shared_id = documents(spark, [words(40, 50), words(41, 50), words(40, 50)]).withColumn("doc_id", F.lit(7).cast("long"))
    assert sorted(r.text for r in simhash.drop_near_duplicates(shared_id).collect()) == sorted([words(40, 50), words(41, 50)])


def test_close_pairs_are_complete_in_crowded_groups(spark, monkeypatch):
    """Groups above the size for direct comparison are split without a loss."""
    monkeypatch.setattr(simhash, "GROUP", 4)
    draw = random.Random(5)
    values = {draw.getrandbits(64) for _ in range(40)}
    values |= {v ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for v in list(values) for _ in range(4)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    pairs = simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "simhash long"), 2)
    expected = {(a, b) for i, a in enumerate(signed) for b in signed[i + 1 :] if ((a ^ b) & (2**64 - 1)).bit_count() <= 2}
    assert {tuple(r) for r in pairs.collect()} == expected


def test_thresholds_sum_to_the_general_pigeonhole_bound():
    assert simhash.thresholds([[0, 1, 5, 9], [0, 100, 200, 300], [0, 100, 200, 300]], 2) == [2, -1, -1]
    assert simhash.thresholds([[0, 1, 500, 900]] * 3, 2) == [0, 0, 0]


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 40)] + [(200, 200), (300, None), (301, 300), (300, 301)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert len({found[i] for i in range(61)}) == 1 and len({found[i] for i in range(100, 140)}) == 1
    assert len(set(found.values())) == 3 and 200 not in found


def fewest(lengths, size):
    best = len(lengths)

    def place(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(lengths):
            best = len(bins)
            return
        for k in range(len(bins)):
            if bins[k] + lengths[i] <= size:
                place(i + 1, [*bins[:k], bins[k] + lengths[i], *bins[k + 1 :]])
        place(i + 1, [*bins, lengths[i]])

    place(0, [])
    return best


def test_bin_completion_is_optimal_on_small_cases():
    for seed in range(60):
        draw = random.Random(seed)
        lengths = [draw.randint(1, 20) for _ in range(draw.randint(1, 8))]
        found = packing.complete(lengths, 20)
        assert sorted(n for b in found for n in b) == sorted(lengths) and all(sum(b) <= 20 for b in found)
        assert len(found) == fewest(lengths, 20), lengths
    # Best fit needs four sequences here.
    assert len(packing.complete([17, 16, 11, 11, 10, 8, 6, 6, 4], 30)) == 3


def test_fillings_are_all_undominated_ones_by_waste():
    for seed in range(80):
        draw = random.Random(seed)
        space, lengths = draw.randint(1, 16), [draw.randint(1, 12) for _ in range(draw.randint(1, 8))]
        expected = set()
        for chosen in itertools.product((False, True), repeat=len(lengths)):
            waste = space - sum(n for n, c in zip(lengths, chosen) if c)
            if waste >= 0 and all(c or n > waste for n, c in zip(lengths, chosen)):
                expected.add(tuple(sorted(n for n, c in zip(lengths, chosen) if c)))
        found = list(packing.fillings(space, packing.Stock(lengths, 20)))
        assert sorted(tuple(sorted(f)) for f in found) == sorted(expected)
        assert [sum(f) for f in found] == sorted(map(sum, found), reverse=True)


def test_packed_sequences_hold_every_document(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = odd_texts() + ["It's A.B, DON'T! <|endoftext|> x,y. ΑΣ"]
    docs = documents(spark, texts)
    packed = packing.pack_documents(docs, path, size=256).collect()
    sequences: dict[int, list] = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))] and sum(n for _, n in parts) <= 256
    library = tokens.load(path)
    ids = packing.cut_documents(docs, path, 256).collect()
    for i, text in enumerate(texts):
        own = b"".join(r.ids for r in sorted((r for r in ids if r.doc_id == i), key=lambda r: r.piece))
        assert np.frombuffer(own, "<u4").tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 0]
    cut = {(r.doc_id, r.piece): r.ids for r in ids}
    assert all(r.ids == cut[r.doc_id, r.piece] for r in packed) and len(packed) == len(cut)
    whole = packing.packed_sequences(docs, path, 256).collect()
    assert sum(len(r.ids) for r in whole) == sum(len(r.ids) for r in ids)


def test_token_counts_match_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = odd_texts() + ["It's  a\n\n test <|endoftext|> of 123 ½ ideas  日本語 👩‍🔬  "]
    library = tokens.load(path)
    found = {r.doc_id: r for r in tokens.count_tokens(documents(spark, texts), path).collect()}
    for i, text in enumerate(texts):
        count = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (found[i].n_tokens, found[i].n_bytes, found[i].over_limit) == (count, len((text or "").encode()), count > 1024)


def test_url_rules_spread_over_aliases(spark):
    canonical = '<link rel="canonical" href="https://bad.test/x/1">'
    pages = [
        (1, "http://bad.test/x/9?q", None),
        (2, "http://alias.test/a", canonical),
        (3, "http://HOP.test/b", '<meta http-equiv="refresh" content="0; url=http://alias.test/a">'),
        (4, "http://sub.good.test/x", canonical),
        (5, None, canonical),
        (6, "no scheme", None),
        (7, "http://free.test", None),
        (7, "http://free.test", None),
        (8, "http://notbad.test/x/1", None),
    ]
    rules = urls.rule_table(spark, [("bad.test", "/x/", "block"), ("good.test", "/", "allow"), ("test", "/x/9", "allow")])
    judge = lambda rows: sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in urls.judge(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect())
    spread = judge([p for p in pages if p[0] != 4])
    assert spread[:3] == [(1, "bad.test", "/x/9", "bad.test/x/", "block"), (2, "alias.test", "/a", None, "block"), (3, "hop.test", "/b", None, "block")]
    assert [r[4] for r in spread[3:]] == ["allow"] * 5 and spread[3][1:3] == ("", "")
    allowed = judge(pages)  # an alias that a rule allows outweighs the blocked one
    assert {r[0]: r[4] for r in allowed} == {1: "block", 2: "allow", 3: "allow", 4: "allow", 5: "allow", 6: "allow", 7: "allow", 8: "allow"}
    assert judge([]) == []


def brute_winnow(hashes: list[int], window: int) -> list[tuple[int, int]]:
    kept = []
    for i in range(max(1, len(hashes) - window + 1)):
        part = hashes[i : i + window]
        least = max(j for j, h in enumerate(part) if h == min(part))
        if (part[least], i + least) not in kept:
            kept.append((part[least], i + least))
    return kept


def test_winnowing_keeps_the_rightmost_minimum_of_each_window(spark):
    texts = odd_texts() + [" a b a b" * 30]
    docs = documents(spark, texts)
    every = winnowing.fingerprint(F.col("text"), window=1)
    rows = docs.select("doc_id", winnowing.fingerprint(F.col("text")).alias("kept"), every.alias("all"))
    rows = rows.select("doc_id", winnowing.places(F.col("kept")).alias("at"), F.transform("kept", lambda x: F.shiftright(x, 26)).alias("kept"), F.transform("all", lambda x: F.shiftright(x, 26)).alias("all")).collect()
    for r in rows:
        assert list(zip(r.kept, r.at)) == (brute_winnow(r["all"], winnowing.WINDOW) if r["all"] else []), r.doc_id
    shared = words(9, 9).replace(" ", "")[: winnowing.GRAM + winnowing.WINDOW - 1]
    pair = spark.createDataFrame([(words(10, 50) + " " + shared + " " + words(11, 50), words(12, 33) + " " + shared)], "a string, b string")
    prints = [winnowing.fingerprint(F.col(c)) for c in "ab"]
    assert pair.select(winnowing.likeness(*prints)).first()[0] > 0


def test_short_texts_and_texts_without_blanks_stay_alike_after_an_edit(spark):
    """The Chinese text is made up: code points in a random order."""
    chinese = "".join(map(chr, random.Random(3).sample(range(0x4E00, 0x9000), 60))) + "𠀀"
    pairs = [(words(13, 14), words(13, 14)[:30] + words(14, 7)), (chinese, chinese[:30] + "。" + chinese[31:])]
    likeness = winnowing.likeness(winnowing.fingerprint(F.col("a")), winnowing.fingerprint(F.col("b")))
    assert all(r[0] > 0.1 for r in spark.createDataFrame(pairs, "a string, b string").select(likeness).collect())


def der(tag: int, content: bytes) -> bytes:
    size = len(content)
    return bytes([tag]) + (bytes([size]) if size < 128 else b"\x82" + size.to_bytes(2)) + content


def test_secrets_are_confirmed_by_structure(spark):
    """The keys and tokens here are made up and open nothing."""
    number = der(2, b"\x01" * 64)
    key = der(0x30, der(2, b"\x00") + number * 8)
    text64 = base64.b64encode(key).decode()
    part = lambda x: base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
    signed = f"{part({'alg': 'HS256'})}.{part({'sub': 'nobody'})}.c2lnbmF0dXJl"
    armor = f"-----BEGIN RSA PRIVATE KEY-----\n{text64}\n-----END RSA PRIVATE KEY-----"
    assert secrets.find(f"{armor} and {text64}")[1] == [("key", 0, len(armor)), ("key", len(armor) + 5, len(armor) + 5 + len(text64))]
    texts = [f"x {text64} y", f"see {signed}.", armor, f"x {text64[:-8]} y", key.hex(), 'Token: "abcdef" token=abc AKIA' + "Q" * 16 + " " + "0a" * 12, None, ""]
    found = {r.doc_id: r for r in secrets.scan(documents(spark, texts)).collect()}
    kinds = lambda i: {s.split(":")[0] for s in found[i].spans.split(",") if s}
    assert [kinds(i) for i in range(8)] == [{"key"}, {"signed"}, {"key"}, set(), {"hex", "key"}, {"assign", "access", "hex"}, set(), set()]
    assert found[5].base_spans == found[5].spans and found[5].n_assign == 1
    clean = {r.doc_id: r for r in secrets.redact_documents(documents(spark, texts)).collect()}
    assert clean[0].text == "x [redacted] y" and clean[0].n_chars == 14 and clean[6].text is None and clean[0].component == "x"


def test_wrapped_and_escaped_keys_are_found():
    """The keys here are made up and open nothing."""
    text64 = base64.b64encode(der(0x30, der(2, b"\x00") + der(2, b"\x01" * 64) * 8)).decode()
    field = lambda x: len(x).to_bytes(4) + x
    openssh = base64.b64encode(b"openssh-key-v1\0" + field(b"none") * 2 + field(b"") + (1).to_bytes(4) + field(b"p" * 51) + field(b"s" * 136)).decode()
    lines = lambda x, n=64: [x[i : i + n] for i in range(0, len(x), n)]
    armor = lambda body, end="\n": f"-----BEGIN RSA PRIVATE KEY-----{end}{body}{end}-----END RSA PRIVATE KEY-----"
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00112233\n\n"
    wrapped = [end.join(lines(x, n)) for x in (text64, openssh) for n in (30, 64) for end in ("\n", "\r\n  ", "\\n", "\\r\\n", '\\n" +\n  "')]
    armored = [armor("\\n".join(lines(text64)), "\\n"), armor("Comment: mine\n\n" + "\n".join(lines(text64))), armor(headers + "\n".join(lines("q83v" * 40)))]
    for key in wrapped + armored:
        for before, after in (("", ""), ('{"k": "', '"}'), ("see\n", "\nand more"), ("see\\n", "\\nand more")):
            assert ("key", len(before), len(before) + len(key)) in secrets.find(before + key + after)[1], (before, key)
            assert secrets.redact(before + key + after) == f"{before}[redacted]{after}"
    file = armor("\n".join(lines(text64))).encode() + b"\n"
    for key in (base64.b64encode(file).decode(), file.hex(), file.hex().upper()):
        assert secrets.redact(f"tls.key: {key}\n") == "tls.key: [redacted]\n"
    assert secrets.redact(f"/keys/{text64}\n") == "/keys/[redacted]\n"
    assert not secrets.find(base64.b64encode(armor("q83v" * 40).encode()).decode())[1]
    for harmless in (armor("q83v" * 40), "\n".join(lines(text64)[:-1]), "MAP\nMILE\n" * 40, "MA", "M" + "A" * 90):
        assert not secrets.find(harmless)[1], harmless


def test_key_like_lines_take_time_in_proportion():
    """Each line begins like a made-up key of a megabyte, or like one of two thousand bytes."""
    for head in (b"\x30\x83\x10\x00\x00\x02\x01\x00", b"\x30\x82\x08\x00\x02\x01\x00\x02"):
        line, seconds = base64.b64encode(head + b"\x01" * 40).decode() + "\n", []
        for n in (4000, 16000):
            start = time.perf_counter()
            secrets.find(line * n)
            seconds.append(time.perf_counter() - start)
        assert seconds[1] < 8 * seconds[0]


def test_top_k_matches_brute_force_with_ties(spark):
    draw = np.random.default_rng(3)
    rows = [(i, draw.integers(-9, 9, 6).tolist()) for i in range(120)] + [(200 + i, [5, 5, 5, 5, 5, 5]) for i in range(20)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = vectors.top_k(table, table.where("vec_id % 20 = 0"), 5).collect()
    expected = []
    for q, v in rows:
        if q % 20 == 0:
            best = sorted((-int(np.dot(v, w)), i) for i, w in rows if i != q)[:5]
            expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert sorted(tuple(r) for r in found) == sorted(expected)
    odd = spark.createDataFrame([(1, None), (2, [1.0, None]), (3, [float("nan")]), (4, [float("inf")]), (5, [-0.001])], "vec_id long, v array<double>")
    assert odd.where(vectors.usable(F.col("v"))).select("vec_id", vectors.to_integers(F.col("v")).alias("x")).collect() == [(5, [-1])]
    assert vectors.top_k(table.where("vec_id = 0"), table.where("vec_id = 0")).collect() == []
    assert vectors.top_k(table.limit(0), table).collect() == vectors.top_k(table, table.limit(0)).collect() == []


def test_top_k_of_many_queries_and_vectors_of_several_lengths(spark):
    draw = np.random.default_rng(4)
    rows = [(i, draw.integers(-99, 99, draw.integers(0, 5)).tolist()) for i in range(1500)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<int>")
    full = np.array([v + [0] * (4 - len(v)) for _, v in rows])
    scores = full @ full.T
    expected = {(q, rank + 1, int(i), int(scores[q, i])) for q in range(1500) for rank, i in enumerate(x for x in np.lexsort((np.arange(1500), -scores[q]))[:4] if x != q) if rank < 3}
    assert {tuple(r) for r in vectors.top_k(table, table, 3).collect()} == expected


def test_mix_meets_targets_and_keeps_columns(spark):
    docs = documents(spark, [words(i, 5 + i % 40) for i in range(900)] + [None])
    plan = mixing.plan_mix(docs)
    sources = {r.source: r for r in plan.groupBy("source").agg(F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("source_size").alias("size"), F.max("copies").alias("most")).collect()}
    total = sum(r["size"] for r in sources.values())
    assert sum(r.target for r in sources.values()) == pytest.approx(total)
    for source, share in (("a", 5 / 8), ("b", 2 / 8), (None, 1 / 8)):
        assert sources[source].target == pytest.approx(total * share) and sources[source].taken == pytest.approx(sources[source].target, rel=0.03) and sources[source].most <= 3
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == plan.agg(F.sum("copies")).first()[0]
    assert sorted(plan.collect(), key=str) == sorted(mixing.plan_mix(docs).collect(), key=str)


def test_targets_stop_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 20), (None, 0)], "source string, source_size long")
    assert {r.source: round(r.target, 6) for r in mixing.targets(sizes).collect()} == {"a": 30, "b": 940, "c": 60, None: 0}


def test_languages_are_told_apart_and_switches_found(spark):
    """Two made-up languages that use different letters, and one in Greek."""
    speak = lambda letters, seed, n: " ".join("".join(random.Random(seed * 1000 + i).choices(letters, k=5)) for i in range(n))
    kinds = {"xx": "abcde", "yy": "defgh", "zz": "αβγδε"}
    rows = [(lang, speak(letters, s, 80)) for s in range(25) for lang, letters in kinds.items()]
    docs = documents(spark, [t for _, t in rows], [lang for lang, _ in rows])
    model = languages.learn(docs.where("doc_id >= 15"))
    texts = [t for _, t in rows[:15]] + [None, "123 ½ --", speak("abcde", 99, 50) + " " + speak("defgh", 98, 30)]
    found = {r.doc_id: r for r in languages.identify(documents(spark, texts), model).collect()}
    assert [found[i].lang_pred for i in range(18)] == [lang for lang, _ in rows[:15]] + ["und", "und", "xx"]
    assert found[17].score == pytest.approx(50 / 80, abs=0.03) and found[15].score == 0
    assert [s[0] for s in languages.spans(texts[17], model)] == ["xx", "yy"]
    kept = languages.keep_languages(documents(spark, texts).withColumn("doc_id", F.lit(1).cast("long")), model)
    assert sorted(r.text for r in kept.collect()) == sorted(texts[:15] + texts[17:]) and kept.columns == docs.columns
    foreign = documents(spark, ["привет мир", "你好世界你好世界 abcde", "abcde привет abcde"])
    assert [r.text for r in languages.keep_languages(foreign, model).collect()] == ["abcde привет abcde"]
    assert languages.identify(docs, languages.learn(docs.limit(0))).select("lang_pred").distinct().collect() == [("und",)]


def test_rare_languages_are_learned_whole_from_large_tables(spark):
    """Two made-up languages, one with 3 documents among 600."""
    speak = lambda letters, seed: " ".join("".join(random.Random(seed * 1000 + i).choices(letters, k=5)) for i in range(40))
    langs = ["yy" if i % 200 == 7 else "xx" for i in range(600)]
    docs = documents(spark, [speak("fghij" if lang == "yy" else "abcde", i) for i, lang in enumerate(langs)], langs)
    model = languages.learn(docs, sample=5)
    assert model.languages == ["xx", "yy"] and languages.main_language(speak("fghij", 999), model)[0] == "yy"


def test_best_path_matches_all_paths():
    for seed in range(40):
        scores = np.random.default_rng(seed).normal(0, 3, (6, 3))
        value = lambda path: sum(scores[i, k] for i, k in enumerate(path)) - 4 * sum(a != b for a, b in zip(path, path[1:]))
        paths = np.indices((3,) * 6).reshape(6, -1).T
        assert value(languages.best_path(scores, 4.0)) == pytest.approx(max(map(value, paths)))


def without_repeats_by_brute_force(texts):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        own = [data[p : p + 50] for p in range(len(data) - 49)]
        for p, string in enumerate(own):
            if string in seen:
                gone[p : p + 50] = b"\1" * 50
        seen |= set(own)
        out.append((len(data), sum(gone), len(re.findall(b"\1+", gone)), bytes(b for b, g in zip(data, gone) if not g)))
    return out


def test_repeated_passages_match_brute_force(spark, monkeypatch):
    passage = words(20, 30)
    texts = odd_texts() + [words(21, 20) + passage, passage + words(22, 90), words(23, 9) + passage[:49] + "!", "ab" * 400, "ab" * 30, words(24, 5) + passage + "é" * 60 + passage]
    found = {r.doc_id: r for r in repeats.without_repeats(documents(spark, texts)).collect()}
    for i, expected in enumerate(without_repeats_by_brute_force(texts)):
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans, bytes(found[i].kept)) == expected, i
    assert repeats.without_repeats(documents(spark, texts).limit(0)).count() == 0
    monkeypatch.setattr(repeats, "GROUP", 3000)  # several groups
    apart = {r.doc_id: r for r in repeats.without_repeats(documents(spark, texts)).collect()}
    assert apart == found
    monkeypatch.undo()
    monkeypatch.setattr(repeats, "PIECES", 700)  # few anchors at a time
    monkeypatch.setattr(repeats, "SPELT", 3)
    assert {r.doc_id: r for r in repeats.without_repeats(documents(spark, texts)).collect()} == found


def test_groups_of_documents_send_few_packets_to_each_other():
    assert repeats.count_groups(0) == 1
    assert repeats.count_groups(10**10) ** 2 < 2 * 10**6


def test_a_passage_is_sent_once_however_many_documents_hold_it():
    passage = np.frombuffer(words(25, 60).encode(), np.uint8)

    def sent(copies: int) -> int:
        texts = repeats.pack(np.arange(copies), np.full(copies, len(passage)), np.tile(passage, copies))
        table = repeats.pa.Table.from_batches([repeats.rows([0], [texts])])
        shared = repeats.find_shared(repeats.list_anchors(1)(table))
        found = repeats.deal_strings(1)(table, shared)["data"].to_pylist()
        return sum(len(c) for data in found for c in repeats.unpack(data, "u1", "u1", "u1", "i8", "i8"))

    assert sent(2) == sent(5000) > 0


def test_suffixes_are_sorted_and_equal_ones_marked():
    text = np.frombuffer((b"abracadabra" * 20 + words(30, 60).encode() + b"abracadabra" * 12), np.uint8)
    starts = np.random.default_rng(1).permutation(len(text) - 40)
    order, equal = sort_suffixes(PrefixHash(text), starts, 40, np.zeros(len(starts), np.uint64))
    strings = [text[s : s + 40].tobytes() for s in starts[order]]
    assert strings == sorted(strings) and equal.tolist() == [i > 0 and strings[i] == strings[i - 1] for i in range(len(strings))]


def test_operators_take_empty_tables(spark):
    docs = documents(spark, ["x"]).limit(0)
    path = os.environ["TOKENIZER_DIR"]
    for found in (
        simhash.near_duplicates(docs),
        packing.pack_documents(docs, os.path.join(path, "word_bpe_49k.json")),
        secrets.scan(docs),
        mixing.plan_mix(docs),
        mixing.mix_documents(docs),
        tokens.count_tokens(docs, os.path.join(path, "byte_bpe_50k.json")),
    ):
        assert found.count() == 0


def test_letters_beside_signs_are_words():
    assert languages.letters("5 m² 7² Ⅷ, Über_x") == ["m", "über", "x"]
