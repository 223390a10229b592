"""The comparison of sources against a plain version, on documents made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from fundops.llm import divergence
from fundops.llm.divergence import source_divergence


def plain(rows, least, top=50):
    times, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        times[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    out = []
    for lang, counts in docs.items():
        kept = sorted(t for t, n in counts.items() if n >= least)
        groups = {s: c for (l, s), c in times.items() if l == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept}

        usual = shares(sum(groups.values(), Counter()))
        for source, counts in groups.items():
            p = shares(counts)
            pairs = []
            for other, others in groups.items():
                if other != source:
                    q = shares(others)
                    pairs.append((-sum(abs(p[t] - q[t]) for t in kept), other.encode(), other))
            terms = [(usual[t] - p[t], t.encode(), t) for t in kept if counts[t] and p[t] > usual[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, source, part, item, -value, i) for i, (value, _, item) in enumerate(found, 1)]
    return sorted(out)


def documents(n=400):
    r = random.Random(8)
    words = ["Straße", "été", "ÉTÉ", "the", "The", "it's", "日本", "x1y", "\U00010400"] + [f"w{chr(97 + i)}" for i in range(26)]
    texts = [" ".join(r.choices(words, k=r.choice([0, 5, 40]))) for _ in range(n // 3)] + [None]
    return [(r.choice(texts), r.choice(["en", "de", None, ""]), r.choice(["web", "web", "books", None, "új"])) for _ in range(n)] + [("alone here", "xx", "one"), ("", "yy", "a"), ("", "yy", "b")]


def found(spark, rows, **options):
    docs = spark.createDataFrame([(*x, "given", 1) for x in rows], "text string, lang string, source string, item string, rank int")
    return sorted(tuple(r) for r in source_divergence(docs, **options).select("lang", "source", "part", "item", "value", "rank").collect())


def test_sources_equal_a_plain_version(spark, monkeypatch):
    rows = documents()
    assert found(spark, rows, least_docs=20) == plain(rows, 20)
    monkeypatch.setattr(divergence, "_BLOCK", 40)
    assert found(spark, rows, least_docs=20, terms_kept=3) == plain(rows, 20, 3)


def test_no_documents(spark):
    assert found(spark, []) == []


def test_probabilities_of_very_large_counts():
    times, total = 7 * 10**12 + 3, 9 * 10**13 + 1
    assert divergence._probability(np.array([times]), np.array([total])).tolist() == [1 + 10**9 * times // total]
