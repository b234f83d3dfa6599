"""Removed words against a comparison of all windows."""

from __future__ import annotations

import hashlib
import random
import re

from dockwise.llm import repeats, substring_dedup


def expected(docs, width):
    first = {}
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in docs]
    for i, w in split:
        for k in range(len(w) - width + 1):
            key = tuple(w[k:k + width])
            if i is not None:
                first[key] = min(first.get(key, i), i)
    out = []
    for i, w in split:
        gone = set()
        for k in range(len(w) - width + 1):
            if i is not None and first[tuple(w[k:k + width])] < i:
                gone |= set(range(k, k + width))
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        out.append((i, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=str)


def texts(rng):
    """Invented texts that share passages of many lengths."""
    def fresh(n):
        return [rng.choice(["é", "the", "of", "a"]) + str(rng.randrange(300)) for _ in range(n)]
    pool = [fresh(rng.randrange(45, 140)) for _ in range(6)] + [["la"] * 130, ["x", "y"] * 70]
    out = [None, "", " \n", "word"]
    for _ in range(60):
        words = []
        for _ in range(rng.randrange(1, 4)):
            p = rng.choice(pool)
            a = rng.randrange(0, 30)
            words += fresh(rng.randrange(0, 40)) + p[a:len(p) - rng.randrange(0, 30)]
        out.append(rng.choice([" ", "\n", " \t "]).join(words) + rng.choice(["", " ", "\n"]))
    return out + out[10:14] + [" ".join(fresh(30000))]


def test_removed_words_match_all_windows(spark, monkeypatch):
    rows = list(enumerate(texts(random.Random(2))))
    rng = random.Random(3)
    rng.shuffle(rows)
    rows += [rows[0], rows[5], (None, rows[9][1]), (None, None), (rows[7][0], rows[8][1])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, start string").repartition(5)
    for block in (repeats.BLOCK_ITEMS, 1000):  # long texts are searched in blocks
        monkeypatch.setattr(repeats, "BLOCK_ITEMS", block)
        got = sorted((tuple(r) for r in substring_dedup.repeats_report(docs).collect()), key=str)
        assert got == expected(rows, 50)
    assert substring_dedup.repeats_report(docs.limit(0)).count() == 0
