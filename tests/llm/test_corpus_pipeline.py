"""The whole cleaning run over a small folder with a case for each stage."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(5)

    def words(n):
        return " ".join(f"{rng.choice('bdfgk')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{rng.randrange(999)}" for _ in range(n))

    clean, copied, passage = words(120), words(150), words(20)
    secret = "password=Zq81Lm20Xv"  # made up for the test
    docs = [
        (1, clean), (2, None), (3, ""), (4, "too short"), (5, copied), (6, copied + " end"), (7, copied),
        (8, f"{words(60)} {passage} {words(40)}"), (9, f"{clean[::-1]} {secret} {words(30)}"), (1, clean)]
    spark.createDataFrame([(*d, "en") for d in docs], "doc_id long, text string, lang string").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    got = {r.doc_id: list(r.ids) for r in rows}
    assert len(rows) == 3 and got.keys() - {5, 6, 7} == {1, 9}
    tokenizer = Tokenizer.from_file(os.path.join(folder, "word_bpe_49k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    assert got[1] == tokenizer.encode(clean, add_special_tokens=False).ids
    redacted = dict(docs)[9].replace(secret, "<assign>")
    assert got[9] == tokenizer.encode(redacted, add_special_tokens=False).ids
