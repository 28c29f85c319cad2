"""Mined phrases equal a plain count of all phrases."""

import re
from collections import Counter

from aerolens.llm import phrases


def brute_force(rows, support, max_words=3, top=2000):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for n in range(1, max_words + 1):
                for i in range(len(words) - n + 1):
                    counts[lang, tuple(words[i : i + n])] += 1
    found = {}
    inside = Counter()
    for (lang, p), a in counts.items():
        if a >= support:
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    inside[lang, p[i : i + n]] = max(inside[lang, p[i : i + n]], a)
    for (lang, p), a in counts.items():
        if len(p) > 1 and a >= support and not 2 * inside[lang, p] >= a:
            cuts = [(1000000 * a * a // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]]))
    return [
        (lang, i + 1, p.decode(), -a, l, r, total[lang], -s)
        for lang, all_of in found.items() for i, (s, a, p, l, r) in enumerate(sorted(all_of)[:top])
    ]


def check(spark, rows, **settings):
    docs = spark.createDataFrame([(lang, text, "x", 1) for lang, text in rows], "lang string, text string, phrase string, a int")
    got = [tuple(r) for r in phrases.collocations(docs, **settings).collect()]
    assert sorted(got) == sorted(brute_force(rows, **settings))
    return got


def test_phrases_of_odd_texts(spark):
    rows = [
        ("en", "New York is big. New York, NEW YORK; new\tyork  city"), ("en", "new york city"), ("en", None), ("en", ""),
        (None, "ça va bien ça va bien\nça va"), ("de", " . , "), ("en", "new york city"), ("de", "eins zwei"), ("de", "eins\rzwei"),
        (None, "Ça va"), ("en", "a a a a a a"), ("long", "so it goes on " * 90_000), ("cut", "So it goes, on we go. " * 120_000),  # longer than one slice
    ]
    got = check(spark, rows, support=2)
    assert ("en", "new york city") in {(r[0], r[2]) for r in got}
    assert len(check(spark, rows, support=2, top=1)) == 4
    assert check(spark, rows, support=1, max_words=4)


def test_no_rows(spark):
    assert check(spark, [], support=2) == []


def test_phrases_of_documents(spark, small_dir):
    rows = [(r.lang, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("lang", "text").collect()]
    assert len(check(spark, rows, support=10)) > 100
