"""Removed bytes against a comparison of all strings of 200 bytes."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np

from dockwise.llm import long_matches


def expected(rows, width=200):
    data = [(t or "").encode() for _, t in rows]
    seen = Counter(d[k:k + width] for d in data for k in range(len(d) - width + 1))
    out = []
    for (i, _), d in zip(rows, data):
        gone = bytearray(len(d))
        for k in range(len(d) - width + 1):
            if seen[d[k:k + width]] > 1:
                gone[k:k + width] = b"\1" * width
        kept = bytes(b for b, g in zip(d, gone) if not g)
        spans = sum(g and not (j and gone[j - 1]) for j, g in enumerate(gone))
        out.append((i, len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def test_removed_bytes_match_all_strings(spark, monkeypatch):
    rng = random.Random(5)

    def fresh(n):
        return "".join(rng.choice("abcdé 😀\0\n") for _ in range(n))

    pool = [fresh(rng.randrange(150, 600)) for _ in range(6)] + ["ab" * 300, "z" * 450]
    texts = [None, "", "x", "q" * 199, "q" * 200, "r" * 201]
    for _ in range(50):
        text = ""
        for _ in range(rng.randrange(1, 4)):
            p = rng.choice(pool)
            text += fresh(rng.randrange(0, 90)) + p[rng.randrange(0, 40):len(p) - rng.randrange(0, 40)]
        texts.append(text)
    rows = [*enumerate(texts), (8, texts[8]), (None, texts[9]), (10, texts[11]), (60, fresh(30000))]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, low string").repartition(4)
    # In one index and in many; with all groups in an index and with few.
    for block, crowd in ((long_matches.BLOCK_BYTES, long_matches.CROWD), (3000, 4)):
        monkeypatch.setattr(long_matches, "BLOCK_BYTES", block)
        monkeypatch.setattr(long_matches, "CROWD", crowd)
        got = sorted((tuple(r) for r in long_matches.matches_report(docs).collect()), key=str)
        assert got == expected(rows)
    assert long_matches.matches_report(docs.limit(0)).count() == 0


def test_index_gives_all_matching_lengths():
    rng = random.Random(6)
    for _ in range(40):
        parts = ["".join(rng.choice("ab") for _ in range(rng.randrange(1, 25))).encode() for _ in range(5)]
        text = b"".join(p + b"\xff" for p in parts)
        got, long = (long_matches.RunLengthIndex(np.frombuffer(text, np.uint8), 64, least).matching_lengths()
                     for least in (1, 7))
        for i in range(len(text)):
            tail = text[i:text.index(b"\xff", i)]
            want = max(k for k in range(len(tail) + 1)
                       if not k or any(text.startswith(tail[:k], j) for j in range(len(text)) if j != i))
            assert got[i] == want, (text, i)
            assert (long[i] >= 7) == (want >= 7), (text, i)
