"""Encoding against the tokenizers library, and decoding back."""

from __future__ import annotations

import hashlib
import os
from array import array

import pyarrow as pa
import pytest

from dockwise.llm import bpe

TEXTS = [
    None, "", " \n ", "The quick brown fox's tail, isn't it? 12345", "ΟΔΟΣ ΑΣ İstanbul Été café ﬁ 日本語 ｶﾞ 😀😀",
    "<|endoftext|>x<|startoftext|> <|endoftext|", "a" * 5000, "!!!??? === ---\x1cb\x1f\x85c d", "the the the",
]


@pytest.fixture(scope="module")
def path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_ids_and_decoded_text_match_the_library(spark, path):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(8, TEXTS[8], "y"), (None, "a", "z")],
                                 "doc_id long, text string, ids string")
    reports = bpe.encoding_report(docs, path).collect()
    encoded = bpe.encode_documents(docs, path)
    assert encoded.columns == ["doc_id", "ids"]
    ids = {r.doc_id: r.ids for r in encoded.collect()}
    assert len(reports) == len(TEXTS) + 2
    for r in reports:
        want = library.encode("a" if r.doc_id is None else TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert ids[r.doc_id] == want
        text = library.decode(want, skip_special_tokens=False)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(want), hashlib.sha256(array("I", want).tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
    assert bpe.encoding_report(docs.limit(0), path).count() == 0


def test_every_letter_is_encoded_like_the_library(path):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        encoder = bpe.Encoder(f.read())
    for c in range(0x20, 0x3000, 3):
        text = f"a{chr(c)}b {chr(c).upper()}"
        assert list(encoder.encode(text)) == library.encode(text, add_special_tokens=False).ids, hex(c)


def test_long_stretches_are_not_remembered(path):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        encoder = bpe.Encoder(f.read())
    for i in range(20):  # texts without blanks, made up for the test
        text = "".join(chr(0x4E00 + (i * 7919 + k * k * 31) % 20000) for k in range(1500)) + "x" * (25 + i)
        assert list(encoder.encode(text)) == library.encode(text, add_special_tokens=False).ids
    assert encoder.encode_chunk.cache_info().currsize == encoder.encode_word.cache_info().currsize == 0


def test_workers_forget_the_texts_after_a_task(spark, path):
    def remembered(batches):
        n = sum(e.encode_chunk.cache_info().currsize + e.encode_word.cache_info().currsize for e in bpe._encoders.values())
        for _ in batches:
            yield pa.RecordBatch.from_arrays([pa.array([n])], ["n"])

    docs = spark.createDataFrame([(i, f"some words {i}") for i in range(40)], "doc_id long, text string").repartition(4)
    assert bpe.encode_documents(docs, path).count() == 40
    assert len(bpe.encode_documents(docs, path).collect()) == 40
    assert {r.n for r in docs.mapInArrow(remembered, "n long").collect()} == {0}
