"""Dropping repeated lines against a plain version, on documents made up for the tests."""

from __future__ import annotations

import random

from fundops.llm.lines import without_repeated_lines


def plain(rows, least=10):
    def key(line):
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))

    order = lambda doc: (doc is None, doc or 0)
    first = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            first[key(line)] = min(first.get(key(line), order(doc)), order(doc))
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < least or first[key(line)] == order(doc)]
        out.append((str(doc), len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


def check(spark, rows):
    docs = spark.createDataFrame([(d, "given", t, 1) for d, t in rows], "doc_id long, keep string, text string, n_lines int")
    out = without_repeated_lines(docs.repartition(3))
    assert out.columns == ["doc_id", "keep", "text", "n_lines", "n_dropped"]
    assert sorted((str(r.doc_id), r.n_lines, r.n_dropped, r.text) for r in out.collect()) == plain(rows)


def test_lines_equal_a_plain_version(spark):
    r = random.Random(4)
    common = ["All rights reserved", "  ALL RIGHTS reserved\t", "Übersicht der Seiten", "übersicht der seiten", "short", "", "\x0bexactly 10\x0c", " exactly 1"]
    rows = []
    for i in range(120):
        lines = [r.choice(common) if r.random() < 0.6 else f"line number {r.randrange(300)}" for _ in range(r.choice([1, 3, 70, 200]))]
        rows.append((r.randrange(-20, 200) if i % 9 else None, "\n".join(lines)))
    rows += [(1000, None), (1001, ""), (1002, "\n\n"), (1003, "x" * 100_000 + "\n" + "y\n" * 3000 + "All rights reserved"), rows[5], rows[5]]
    check(spark, rows)


def test_a_line_of_every_document_stays_once(spark):
    check(spark, [(i, "the same line everywhere\nline of document %d" % i) for i in range(400)])


def test_no_documents(spark):
    check(spark, [])
