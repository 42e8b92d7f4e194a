"""Encoding in parts and decoding, against the tokenizers library. All texts are made up for the tests."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerline.llm import packing, tree_bpe

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
BITS = ["a", "b", "ll", "'", "'", "s", "t", "'ll", "re", " ", " ", "  ", "\n", "1", "23", "!", "é", "🙂", "日", "本", "　", "\xa0", "the", " the", "ing", "==", "\x1c", "\x85", "<|endoftext|>", "<|endof", "|"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(VOCABULARY)


def test_parts_of_any_size_join_to_the_whole_encoding(library):
    encoder, pick = tree_bpe.PartEncoder(VOCABULARY), random.Random(7)
    for _ in range(3000):
        text = "".join(pick.choices(pick.sample(BITS, pick.randint(1, 12)), k=pick.randint(1, 60)))
        size = pick.choice([1, 2, 3, 5, 8, 13, 30])
        ids = encoder.join_all([(continues, encoder.encode(part)) for continues, part in tree_bpe.parts(encoder.tokens.bpe, text, size)])
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, (text, size)


def test_encoding_and_decoding_equal_the_library(spark, library):
    """Null, empty and long texts, repeated long rows, null ids, and extra columns named like results."""
    texts = [None, "", " ", "a <|endoftext|> b", "word " * 400, "日本語" * 300, "x" * 900, "x" * 900, " " * 700 + "y", "don't " * 200]
    rows = [(i, t, "x", None) for i, t in enumerate(texts)] + [(6, texts[6], "x", None), (None, texts[4], None, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, part string")
    found = tree_bpe.encode_texts(docs, VOCABULARY, part_chars=100)
    got = found.withColumn("text", tree_bpe.decoded("ids", VOCABULARY)).collect()
    expected = Counter((i, tuple(library.encode(t or "", add_special_tokens=False).ids), t or "") for i, t, *_ in rows)
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist()), r.text) for r in got) == expected
    assert tree_bpe.encode_texts(docs.limit(0), VOCABULARY).count() == 0


def test_ids_that_are_no_text_decode_like_the_library(spark, library):
    ids = [[8582], [8582, 64], [], [50256, 17312]]
    rows = spark.createDataFrame([(k, np.array(i, "<u4").tobytes()) for k, i in enumerate(ids)], "k int, ids binary")
    got = rows.select("k", tree_bpe.decoded("ids", VOCABULARY).alias("text")).orderBy("k").collect()
    assert [r.text for r in got] == [library.decode(i, skip_special_tokens=False) for i in ids]


def test_long_texts_without_spaces_are_not_remembered():
    tokens = packing.TokenIds(VOCABULARY)
    for i in range(50):
        tokens.of(chr(0x4E00 + i) * 5000 + " word")
    assert all(len(unit) <= packing.REMEMBERED_CHARS for unit in tokens.known)
