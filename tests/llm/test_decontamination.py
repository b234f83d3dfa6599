"""Contaminated words against a plain search over small texts."""

from __future__ import annotations

import hashlib
import random
import re

from dockwise.llm import decontamination

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    doc, hit, found = words(text), set(), set()
    for name, item in items:
        w = words(item)
        n = min(13, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            for i in range(len(doc) - n + 1):
                if doc[i:i + n] == w[k:k + n]:
                    hit |= set(range(i, i + n))
                    found.add(str(name))
    return len(doc), len(hit), sorted(found)


def test_hits_match_plain_search(spark, monkeypatch):
    rng = random.Random(4)
    vocabulary = ["Élan", "the", "of", "a1", "B", "c", "ünder", "x9"]

    def some(n):
        return rng.choice([" ", ", ", "\n"]).join(rng.choice(vocabulary) for _ in range(n))

    items = [(i, some(rng.choice([3, 5, 13, 20, 40]))) for i in range(12)]
    items += [(12, items[4][1]), (12, items[4][1]), (100, "!!!"), (101, None), (None, "the of"), (102, "zebra")]
    texts = [None, "", "...", "the " * 4000, "a zebra", "a zebra " + "plain words " * 30]
    texts += [some(40) + " " + rng.choice(items[:12])[1].upper().replace("É", "é").replace("Ü", "ü") + "; " + some(30)
              for _ in range(30)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(7, texts[7], "y"), (None, "a zebra", "z")],
                                 "doc_id long, text string, row string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    real = [(n, t) for n, t in items if n is not None]
    for block in (decontamination.BLOCK_WINDOWS, 20):  # in one pass and in several
        monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", block)
        rows = decontamination.contamination_report(docs, bench).collect()
        assert len(rows) == len(texts) + 2
        for r in rows:
            n, hit, found = expected(texts[4 if r.doc_id is None else r.doc_id], real)
            assert (r.n_words, r.n_hit, r.n_items) == (n, hit, len(found)), r
            assert r.items_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()
            assert r.contaminated == (hit > 0 and 20 * hit >= n)
    kept = decontamination.remove_contaminated(docs, bench)
    assert kept.columns == docs.columns
    assert {0, 1, 2, 5} <= {r.doc_id for r in kept.collect()}
    assert decontamination.contamination_report(docs, bench.limit(0)).count() == len(texts) + 2
    assert decontamination.contamination_report(docs.limit(0), bench).count() == 0


def test_item_with_an_empty_id_counts(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    bench = spark.createDataFrame([("", "a b"), ("x", "b c"), (None, "c")], "item_id string, text string")
    (row,) = decontamination.contamination_report(docs, bench).collect()
    assert (row.n_hit, row.n_items) == (3, 2)
    assert row.items_sha256 == hashlib.sha256(b",x").hexdigest()
