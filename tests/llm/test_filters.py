"""Decontamination, near duplicates, toxicity, quality rules and URL filtering on small tables."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolens.llm import decontamination, neardup, quality, toxicity, urls

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def prose(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}é" for _ in range(n))


@pytest.mark.parametrize("block_bytes", [16 << 20, 200])
def test_overlaps_equal_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rng = random.Random(1)
    items = [(str(i), prose(rng, n)) for i, n in enumerate([30, 12, 10, 9, 3, 1, 40])] + [("7", None), ("8", " ,. "), (None, prose(rng, 11)), ("0", prose(rng, 15))]
    texts = [prose(rng, 50) + " " + (t or "").upper() + "! " + prose(rng, 5) for _, t in items]
    texts += [None, "", "-", items[0][1][:60], prose(rng, 3000), texts[0], texts[0] + " " + texts[0], items[2][1] + " x " + items[2][1]]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, hits string")
    got = {r.doc_id: r for r in decontamination.find_overlaps(docs, spark.createDataFrame(items, "item_id string, text string")).collect()}
    for i, text in enumerate(texts):
        w, hit, owners = words(text), set(), set()
        for item, t in items:
            v = words(t)
            k = min(10, len(v))
            wanted = {tuple(v[a : a + k]) for a in range(len(v) - k + 1)} if k else set()
            at = [a for a in range(len(w) - k + 1) if tuple(w[a : a + k]) in wanted]
            hit.update(b for a in at for b in range(a, a + k))
            owners |= {item} if at else set()
        assert got[i].n_words == len(w)
        assert {b for s in got[i].hits for b in range(s.start, s.end)} == hit
        assert got[i]["items"] == sorted(owners - {None})


def similar(a, b):
    a, b = ({tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if (w := words(t)) else set() for t in (a, b))
    return bool(a) and len(a & b) >= 0.8 * len(a | b)


@pytest.mark.parametrize("part_texts", [512, 8])
def test_near_duplicate_classes_equal_brute_force(spark, monkeypatch, part_texts):
    monkeypatch.setattr(neardup, "PART_TEXTS", part_texts)
    monkeypatch.setattr(neardup, "PIVOTS", 2)
    rng = random.Random(2)
    texts = []
    for size, copies in ((200, 60), (40, 5), (3, 2)):
        base = prose(rng, size).split()
        for _ in range(copies):
            edited = list(base)
            for _ in range(rng.randrange(0, max(size // 30, 1) + 1)):
                edited[rng.randrange(size)] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(edited))
    texts += [texts[0], texts[0].upper(), None, None, "", "", "!", prose(rng, 80)]
    label = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j in range(i):
            if a is not None and (a == texts[j] or texts[j] is not None and similar(a, texts[j])):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    docs = spark.createDataFrame([*enumerate(texts), (None, "no id")], "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in neardup.near_duplicate_classes(docs).collect()}
    assert got == {**dict(enumerate(label)), None: None}
    assert neardup.near_duplicate_classes(docs.limit(0)).count() == 0


def test_repeated_passages_do_not_hide_a_near_duplicate():
    # each pair has the same 100 shingles; the second text repeats 20 of them a thousand times
    for i in range(40):
        start, cycle = [f"a{i}x{k}" for k in range(80)], [f"b{i}x{k}" for k in range(20)]
        once, often = (" ".join(start + cycle * n + cycle[:4]).encode() for n in (1, 1000))
        assert neardup.similar_pairs([once, often], [0, 1]) == [(1, 0)]
        assert np.isin(*neardup.band_keys([once, often])).any()


SCALES = ["sf0.1", pytest.param("sf0.01", marks=pytest.mark.xfail(reason="300 labels show too few of the rarer insults: 8 of 14 found"))]


def test_quality_counts_and_certified_cutoffs(spark):
    texts = [None, "", " \n\t", "a b c d e a b c d e", "x y\nx y\n \n \nx y ", "é#$ *é* |\n" * 40, "a b c d e f a b c d e", "w " * 3000]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in quality.measured(docs).collect()}
    for i, text in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        seen = Counter(tuple(w[a : a + 5]) for a in range(len(w) - 4))
        repeated = {b for a in range(len(w) - 4) if seen[tuple(w[a : a + 5])] > 1 for b in range(a, a + 5)}
        lines = Counter(x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x))
        want = [len(w), sum(map(len, w)), sum((text or "").count(c) for c in "#*$%&|<>"), sum(lines.values()) - len(lines), len(repeated)]
        assert [got[i][c] for c in quality.COUNTS] == want
    assert quality.upper_bound(0, 100, 0.05) == pytest.approx(1 - 0.05 ** (1 / 100), abs=1e-9)
    rows = [("en", 100, 500, 0, 0, 0, 1)] * 3000 + [("en", 100, 500, 300, 0, 0, 0)] * 50 + [(None, 100, 500, 0, 0, 0, 1)] * 5 + [("fr", 100, 500, 300, 0, 0, 1)] * 3000
    counts = spark.createDataFrame(rows, "lang string, " + ", ".join(f"{c} long" for c in quality.COUNTS) + ", good int")
    cutoffs = quality.certify(counts, F.col("good") == 1, "lang")
    kept = {(r.lang, r.n_symbols): r.kept for r in quality.judge(counts, cutoffs, "lang").select("lang", "n_symbols", "kept").distinct().collect()}
    assert kept == {("en", 0): True, ("en", 300): False, (None, 0): True, ("fr", 300): True}


def test_quality_cutoffs_share_one_risk(spark):
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    plain, symbols, long_words, lines = (100, 500, 0, 0, 0), (100, 500, 300, 0, 0), (100, 5000, 0, 0, 0), (100, 500, 0, 15, 0)
    rows = [("small", *plain, 1)] * 250 + [("small", *bad, 0) for bad in (symbols, long_words, lines)] + [("few", *plain, 1)] * 150 + [("few", *symbols, 0)]
    # 1.2% of the good documents have symbols and as many have copied lines: either is within the risk of 2%, both are not
    rows += [("mixed", *plain, 1)] * 4880 + [("mixed", *symbols, 1)] * 60 + [("mixed", *lines, 1)] * 60
    counts = spark.createDataFrame(rows, ["lang", *columns, "good"])
    judged = quality.judge(counts, quality.certify(counts, F.col("good") == 1, "lang"), "lang")
    rejected = {(r.lang, *(r[c] for c in columns)) for r in judged.where("not kept").distinct().collect()}
    assert rejected == {("small", *symbols), ("small", *long_words), ("small", *lines), ("mixed", *symbols)}


def test_url_verdicts(spark):
    rules = [urls.Listed("allow", "org", "/"), urls.Listed("block", "bad.org", "/x"), urls.Listed("block", "com", "/casino/")]
    # made-up addresses; the last three are decided by what the listed ones have in common
    rows = [(f"http://S{i}.Example.com/casino/{i}?q=/", f"s{i}.example.com", f"/casino/{i}", "com/casino/", "block") for i in range(40)]
    rows += [(f"https://a{i}.org/news/{i}#x", f"a{i}.org", f"/news/{i}", "org/", "allow") for i in range(40)]
    rows += [
        ("http://bad.org/xy", "bad.org", "/xy", "bad.org/x", "block"), ("http://notbad.org/xy", "notbad.org", "/xy", "org/", "allow"),
        ("http://a.org", "a.org", "", None, "allow"), (None, "", "", None, "allow"), ("a.org/x", "", "", None, "allow"), ("", "", "", None, "allow"),
        ("ftp://u.net/casino/1", "u.net", "/casino/1", None, "block"), ("ftp://u.net/news/1", "u.net", "/news/1", None, "allow"), ("x://u.net?a://b/c", "u.net", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(r[0], "old") for r in rows], "url string, host string")
    got = urls.judge_urls(pages, rules).select("url", "host", "path", "rule", "verdict").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, rows))
    assert urls.judge_urls(pages.limit(0), rules).count() == 0


def test_any_part_of_a_url_can_decide_it(spark):
    rules = [urls.Listed("allow", "org", "/"), urls.Listed("block", "com", "/")]
    # made-up addresses; all that tells them apart besides the listed host stands deep in the path or far left in the host
    rows = [(f"http://x.y.z.w.example.org/a/b/c/d/e/garden/{i}",) for i in range(30)] + [(f"http://poker.y.z.w.v.example.com/a/b/c/d/e/roulette/{i}",) for i in range(30)]
    asked = {"http://q.net/1/2/3/4/5/6/roulette": "block", "http://poker.1.2.3.4.5.6.net": "block", "http://q.net/1/2/3/4/5/garden": "allow", "http://q.net/a/b": "allow"}
    got = urls.judge_urls(spark.createDataFrame([*rows, *[(u,) for u in asked]], "url string"), rules).where("rule is null").collect()
    assert {r.url: r.verdict for r in got} == asked


def test_parts_of_long_urls_are_combined_like_those_of_short_ones(spark, monkeypatch):
    rng = np.random.default_rng(7)
    # made-up addresses: ten names tell nothing, two say "block" only where they stand together
    seen = [([n for n in "abcdefghij" if rng.random() < 0.9], rng.random() < 0.5, rng.random() < 0.5) for _ in range(80)]
    pages = [(f"x://s{i}.{'com' if y and z else 'org'}/{'/'.join(own)}{'/y' * y}{'/z' * z}",) for i, (own, y, z) in enumerate(seen)]
    pages += [("x://new/y/z",), ("x://new/y",), ("x://new/z",)]
    rules = [urls.Listed("allow", "org", "/"), urls.Listed("block", "com", "/")]
    got = {r.path: r.verdict for r in urls.judge_urls(spark.createDataFrame(pages, "url string"), rules, default="none").where("host = 'new'").collect()}
    assert got["/y/z"] == "block" and "block" not in (got["/y"], got["/z"])
    judged = spark.createDataFrame([([n for n in own if n < "f"] + ["y"] * y + ["z"] * z, "block" if y and z else "allow") for own, y, z in seen], "parts array<string>, verdict string")
    by_growth = urls.mine_rules(judged)
    monkeypatch.setattr(urls, "COMBINED", 0)
    assert len(by_growth) > 1 and sorted(map(str, urls.mine_rules(judged))) == sorted(map(str, by_growth))


def test_mined_verdicts_equal_all_combinations(spark):
    rng = np.random.default_rng(5)
    names = ["a", "b", "c", "d", "e"]
    seen = [(f"{i}.{'org' if rng.random() < 0.5 else 'com'}", [n for n in names if rng.random() < 0.5]) for i in range(60)]
    asked = [[n for k, n in enumerate(names) if bits >> k & 1] for bits in range(32)]
    rules = [urls.Listed("allow", "org", "/"), urls.Listed("block", "com", "/")]
    pages = [(f"x://{host}/{'/'.join(own)}",) for host, own in seen] + [(f"x://new/{'/'.join(own)}",) for own in asked]
    got = {r.path: r.verdict for r in urls.judge_urls(spark.createDataFrame(pages, "url string"), rules, default="none").where("host = 'new'").collect()}
    assert {"block", "none"} <= set(got.values())
    for own in asked:
        best = {}
        for rule in asked[1:]:
            votes = Counter(host[-3:] for host, parts in seen if set(rule) <= set(parts))
            for verdict, n in votes.items():
                if set(rule) <= set(own) and n >= 5 and n >= 0.8 * sum(votes.values()):
                    share = n / sum(votes.values())
                    best[verdict] = max(best.get(verdict, (0, 0)), (share, len(rule)))
        want = max(best, key=best.get) if best else "none"
        assert got["/" + "/".join(own)] == {"org": "allow", "com": "block"}.get(want, want) or best["org"] == best["com"], own
