"""Encoding, secrets, shards and mixing on small rows made up for the tests."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fundops.llm.bpe import BytePairCodec
from fundops.llm.mixture import mix_sources
from fundops.llm.quality import _dictionary
from fundops.llm.sampling import LONGEST, labelled_sample
from fundops.llm.secrets import find_secrets, listed, redacted
from fundops.llm.shards import deal_into_shards

ODD = ["", "a\u1c89B \U00010d50c", " \t", "İstanbul ΣΑΣ", "a\x1cb\x85c", "é<|endoftext|>É", "don't WE'LL 12345", "日本語 🎉", "ab" * 400, "½ ² ①", "\x00 a\x00b"]


def test_encoding_equals_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        codec = BytePairCodec(file.read())
    library = Tokenizer.from_file(path)
    for text in ODD:
        ids = codec.encode(text)
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, dtype="<u4").tolist() == expected
        assert codec.decode(ids) == library.decode(expected, skip_special_tokens=False)
    assert codec.encode(None) == b""


def test_known_secrets_equal_plain_search(spark):
    texts = [None, "", "é token = 'abcdefgh1' x", "secret: short", "AKIA" + "Q7" * 8, "0a" * 20 + " PASSWORD=" + "f" * 40]
    rows = find_secrets(spark.createDataFrame([(t, "x") for t in texts], "text string, secrets string"))
    found = {r.text: (r.all, r.clean) for r in rows.select("text", listed(F.col("secrets")).alias("all"), redacted(F.col("text"), F.col("secrets")).alias("clean")).collect()}
    assert found[None] == ("", None) and found[""] == ("", "") and found["secret: short"][0] == ""
    assert found[texts[2]] == ("assign:2:20", "é [secret]' x")
    assert found[texts[4]][0] == "access:0:20"
    assert [x for x in found[texts[5]][0].split(",")] == ["hex:0:40", "assign:41:90", "hex:50:90"]
    assert not re.search("f{9}", found[texts[5]][1])


def test_shards_are_even_and_gapless(spark):
    rows = spark.createDataFrame([(i % 90 or None, "x", 7) for i in range(101)], "doc_id long, shard string, n int")
    dealt = deal_into_shards(rows, ["doc_id"], 8).collect()
    assert sorted((r.slot, r.shard) for r in dealt) == [(i // 8, i % 8) for i in range(101)]
    again = deal_into_shards(rows.repartition(3), ["doc_id"], 8).collect()
    assert Counter(map(tuple, dealt)) == Counter(map(tuple, again))
    assert deal_into_shards(rows.limit(0), ["doc_id"], 8).count() == 0


def test_mixing_keeps_every_row(spark):
    rows = spark.createDataFrame([(i, None if i < 10 else "large") for i in range(110)], "doc_id long, source string")
    found = Counter(r.doc_id for r in mix_sources(rows, "source", F.lit(1), ["doc_id"]).rows.collect())
    assert set(found) == set(range(110)) and max(found.values()) == 2
    assert sum(found[i] for i in range(10)) >= 19


def test_dictionary_takes_from_all_texts():
    found = _dictionary([b"<%04d>" % i * 300 for i in range(1500)])
    kept = [i for i in range(1500) if b"<%04d>" % i in found]
    assert len(kept) >= 170
    assert all(any(low <= i < low + 300 for i in kept) for low in range(0, 1500, 300))


def test_long_texts_give_a_passage_to_the_sample(spark):
    long = "".join(f"{i:05d}" for i in range(LONGEST))
    rows = spark.createDataFrame([(1, "long", long), (2, "short", "é b"), (3, "short", "")], "doc_id long, label string, text string")
    (label, passage), *others = labelled_sample(rows, "label", "text", 10, ["doc_id"])
    assert label == "long" and len(passage) == LONGEST and passage in long
    assert others == [("short", ""), ("short", "é b")]
