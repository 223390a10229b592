"""Each stage of the corpus pipeline on small documents made up for the tests, with columns whose names clash."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline as pipeline
from fundops.llm.bpe import BytePairEncoder
from fundops.llm.language import LanguageDetector, LanguageModel
from fundops.llm.queries import vocabulary_path

ENGLISH = "the cat and the dog were in the house when it began to rain and they had to stay there for the night"
GERMAN = "die Katze und der Hund waren im Haus als es zu regnen begann und sie mussten dort die Nacht bleiben"
KEY = "made up for this test: password = 'abcdefgh12345'"


@pytest.fixture(scope="module")
def docs(spark):
    texts = [f"{ENGLISH} number {i}" for i in range(6)] + [f"{GERMAN} Nummer {i}" for i in range(6)]
    texts += [None, "", "123 456", texts[0], f"{ENGLISH} {KEY}", "x " * 5000]
    rows = [(i, t, "en" if t and "cat" in t else "de", None if i % 5 == 0 else "web" if i % 2 else "news", len(t or ""), "given", "kept", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, secrets string, epoch string, position int")


def test_stages_keep_all_other_columns(spark, docs):
    for name, stage in pipeline.STAGES[:-1]:
        out = stage(spark, docs, "")
        assert out.columns == docs.columns, name
        assert {(r.secrets, r.epoch) for r in out.collect()} == {("given", "kept")}, name
        assert all(r.position == r.doc_id for r in out.collect()), name
        assert stage(spark, docs.limit(0), "").count() == 0, name


def test_known_language_drops_texts_without_letters(spark, docs):
    assert {12, 13, 14} & {r.doc_id for r in pipeline.known_language(spark, docs, "").collect()} == set()


def test_one_document_of_each_group_stays(spark, docs):
    kept = {r.doc_id for r in pipeline.without_copies(spark, docs, "").collect()}
    assert 15 not in kept and {0, 12, 13, 14, 16, 17} <= kept


def test_secrets_are_replaced_and_lengths_follow(spark, docs):
    found = {r.doc_id: r for r in pipeline.without_secrets(spark, docs, "").collect()}
    assert len(found) == docs.count()
    assert "abcdefgh12345" not in found[16].text and found[16].n_chars == len(found[16].text)
    assert found[12].text is None and found[0].text == f"{ENGLISH} number 0"


def test_mixing_keeps_every_document(spark, docs):
    found = Counter(r.doc_id for r in pipeline.mixed(spark, docs, "").collect())
    assert set(found) == set(range(18)) and max(found.values()) <= 2


def test_encoded_documents_have_the_ids_of_their_texts(spark, docs):
    rows = {r.doc_id: r.ids for r in pipeline.encoded(spark, docs, "").collect()}
    assert len(rows) == docs.count() and rows[12] == rows[13] == [] and rows[0] == rows[15] and len(rows[17]) == 5000
    digests = docs.select("doc_id", BytePairEncoder(spark, vocabulary_path()).digests("text").alias("x"))
    assert {r.doc_id: r.x.n_tokens for r in digests.collect()} == {i: len(ids) for i, ids in rows.items()}


def test_detector_tells_languages_apart(spark):
    detector = LanguageDetector(spark, LanguageModel([("en", ENGLISH), ("en", ENGLISH), ("de", GERMAN), ("de", GERMAN)]))
    texts = [("the dog and the rain", "en"), ("der Hund und die Nacht", "de"), ("housing", "en"), (None, "und"), ("", "und"), ("12 !", "und")]
    rows = spark.createDataFrame(texts, "text string, expected string").select("expected", detector.predict("text").alias("x")).collect()
    assert all(r.x.lang == r.expected and 0 <= r.x.score <= 1 for r in rows)
