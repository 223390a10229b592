"""The similarity join against a plain comparison of all pairs."""

from __future__ import annotations

import random
import re

from fundops.llm.similar import similar_components


def plain_sets(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_components(rows):
    sets = [plain_sets(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= 80 * (len(a) + len(sets[j]) - both):
                root[find(i)] = find(j)
    low = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            low[find(i)] = min(doc, low.get(find(i), doc))
    return sorted((str(doc), len(sets[i]), str(low.get(find(i)))) for i, (doc, _) in enumerate(rows))


def copies(seed: int, n: int = 150) -> list[tuple[int | None, str | None]]:
    """Made-up texts: originals, edited copies around the threshold, shared passages, odd rows."""
    r = random.Random(seed)
    word = lambda: "".join(r.choices("abcdeé", k=r.randint(1, 5)))
    passage = " ".join(word() for _ in range(30))
    texts: list[str | None] = []
    for _ in range(n):
        if texts and r.random() < 0.6:
            words = (r.choice(texts[:12]) or "a b").split(" ")
            for _ in range(r.randint(0, 1 + len(words) // 25)):
                words[r.randrange(len(words))] = word()
            texts.append(" ".join(words))
        else:
            texts.append(" ".join(word() for _ in range(r.choice([1, 3, 4, 5, 6, 40, 200]))) + (" " + passage) * r.randint(0, 1))
    texts += [None, "", " \t\n", "One two", "one  TWO", "one two three", texts[0], texts[0].upper() if texts[0] else ""]
    rows = list(enumerate(texts, start=-3))
    return rows + [rows[5], (7, "a repeated id with another text"), (None, None), (None, texts[1])]


def found(spark, rows, **options):
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, component_id string, set_id int")
    return sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in similar_components(docs, **options).collect())


def test_components_equal_all_pairs(spark):
    rows = copies(1) + [(d + 1000 if d is not None else None, t) for d, t in copies(2, 80)]
    assert found(spark, rows) == plain_components(rows)


def test_small_groups_give_the_same(spark):
    rows = copies(3)
    assert found(spark, rows, group_docs=2) == plain_components(rows)


def test_empty_table(spark):
    assert found(spark, []) == []
