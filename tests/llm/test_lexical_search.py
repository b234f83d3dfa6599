"""Ranked search against scores of all documents."""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from dockwise.llm import lexical_search


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return collections.Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower))


def brute_force(docs, items, k):
    counted = [(doc, terms(text)) for doc, text in docs]
    n, total = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    df = collections.Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in counted:
            m = 75 + 25 * sum(c.values()) * n // max(1, total)
            score = sum(q * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t, q in terms(text).items() if c[t])
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def invented(seed, n, longest):
    """Made-up texts whose words are of very different frequency, with ties."""
    rng = random.Random(seed)
    words = ["The", "of", "naïve", "x1", *(f"w{i}" for i in range(60))]
    weights = [1 / (i + 1) for i in range(len(words))]
    return [" ".join(rng.choices(words, weights, k=rng.randint(1, longest))) for _ in range(n)]


@pytest.mark.parametrize("pass_terms", [lexical_search.PASS_TERMS, 10])
def test_search_equals_scores_of_all_documents(spark, monkeypatch, pass_terms):
    monkeypatch.setattr(lexical_search, "PASS_TERMS", pass_terms)  # 10: several passes
    texts = [None, "", "-- !", *invented(1, 300, 40), *["same words here"] * 30]
    queries = [None, "", "...", "same HERE", "unknown", *invented(2, 12, 9)]
    docs, items = list(enumerate(texts)), list(enumerate(queries))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        got = lexical_search.search(spark.createDataFrame(docs, "doc_id long, text string"),
                                    spark.createDataFrame(items + items[-1:], "item_id long, text string"), 5).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, got)) == brute_force(docs, items, 5)


def test_reading_stops_early_with_exact_scores(monkeypatch):
    texts = invented(4, 400, 60)
    want = brute_force(list(enumerate(texts)), [(0, "w1 w2 w3 The the w40")], 5)
    words = ["w1", "w2", "w3", "the", "w40"]
    found = [h for *_, h in lexical_search.counted_terms(pa.array([" ".join(words)]))][0]
    vocabulary = np.unique(found)
    counted = [terms(t) for t in texts]
    n = len(texts)
    weight = [math.floor(1000 * math.log((2 * n + 2) / (2 * sum(words[found.tolist().index(h)] in c for c in counted) + 1)))
              for h in vocabulary.tolist()]
    corpus = lexical_search.Corpus(n, sum(sum(c.values()) for c in counted), np.array(weight))
    times = np.array([2 if words[found.tolist().index(h)] == "the" else 1 for h in vocabulary.tolist()])
    for depth in (1, 3, 1000):
        monkeypatch.setattr(lexical_search, "FIRST_DEPTH", depth)
        rows, scores = lexical_search.Postings(pa.array(texts), vocabulary, corpus).best(np.arange(5), times, 5, 1)
        best = sorted(zip((-scores).tolist(), rows.tolist()))[:5]
        assert [(row, -score) for score, row in best] == [(doc, score) for _, _, doc, score in sorted(want, key=lambda x: x[1])]


def test_no_queries_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert lexical_search.search(docs, items.limit(0)).count() == 0
    assert lexical_search.search(docs.limit(0), items).count() == 0
