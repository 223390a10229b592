"""The n-gram model against one made of plain dictionaries, and its pointers against the plain values."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from fundops.llm import monotone
from fundops.llm.ngrams import DISCOUNT, _arrow_uri, score_texts


@pytest.mark.parametrize("step", [1, 40, 3000, 10**6])
def test_pointers(step):
    values = np.cumsum(np.random.default_rng(step).integers(0, step + 1, 5000))
    assert (monotone.value_at(monotone.encode(values), np.arange(5000)) == values).all()
    assert monotone.value_at(monotone.encode(np.zeros(1, dtype=np.int64)), np.array([0])) == 0


def test_model_folders_in_any_store():
    assert _arrow_uri("s3a://bucket/a b") == "s3://bucket/a b" and _arrow_uri("s3n://bucket/x") == "s3://bucket/x"
    assert all(_arrow_uri(x) == x for x in ("/tmp/s3a", "file:///tmp/x", "hdfs://name/x", "s3://bucket/s3a://x"))


def plain_scores(rows, order=3):
    def tokens(text):
        return ["</s>", *(text or "").lower().split(), "</s>"]

    counts = Counter()
    for _, text, learn in rows:
        if learn:
            t = tokens(text)
            counts.update((x,) for x in t[1:])
            counts.update(tuple(t[i : i + n]) for n in range(2, order + 1) for i in range(len(t) - n + 1))
    total, words = sum(c for g, c in counts.items() if len(g) == 1), sum(len(g) == 1 for g in counts)
    rest = Counter()
    for g, c in counts.items():
        if len(g) > 1:
            rest[g[:-1]] += (c - DISCOUNT) / counts[g[:-1]]

    def chance(g):
        if len(g) == 1:
            return (counts[g] + 0.1) / (total + 0.1 * (words + 1))
        kept = (counts[g] - DISCOUNT) / counts[g[:-1]] if counts[g] else 0
        return kept + (1 - rest[g[:-1]]) * chance(g[1:])

    out = {}
    for doc, text, _ in rows:
        t = tokens(text)
        p = [chance(tuple(t[max(0, i - order + 1) : i + 1])) for i in range(1, len(t))]
        out[doc] = (len(t) - 1, sum(counts[x,] > 0 for x in t[1:]), total, sum(math.log10(chance((x,))) for x in t[1:]), sum(map(math.log10, p)))
    return out


def test_scores_equal_plain_counts(spark):
    r = random.Random(5)
    phrase = lambda: " ".join(r.choices(["a", "b", "c d", "e f g", "H", "é"], k=r.randint(0, 30)))
    rows = [(i, phrase(), r.random() < 0.7) for i in range(200)] + [(1000, None, True), (1001, "", False), (1002, "new words only", False), (1003, "x " * 3000, True)]
    docs = spark.createDataFrame([(*x, 1.5) for x in rows], "doc_id long, text string, learn boolean, score double")
    expected = plain_scores(rows)
    found = score_texts(docs).collect()
    assert len(found) == len(rows)
    for x in found:
        n, known, total, base, score = expected[x.doc_id]
        assert (x.n_tokens, x.n_known, x.train_tokens) == (n, known, total)
        assert math.isclose(x.base_score, base, abs_tol=1e-6)
        assert abs(x.score - score) < 0.001 * n


def test_a_phrase_seen_once_is_known(spark):
    rows = [(1, "one two three four", True), (2, "four three two one", True), (3, "one two three four", False), (4, "two four one three", False)]
    score = {x.doc_id: x.score for x in score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean")).collect()}
    assert score[3] > score[4] + 1


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", False), (2, "c", None)], "doc_id long, text string, learn boolean")
    assert {(x.doc_id, x.n_known, x.score) for x in score_texts(docs).collect()} == {(1, 0, 0.0), (2, 0, 0.0)}
    assert score_texts(docs.where("doc_id > 5")).count() == 0
