"""Groups of similar shingle sets against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from dockwise.llm import set_join


def brute_force(rows):
    """Compares every text with every other one."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 90 * len(a | b) and group[i] != group[j]:
                old = group[i]
                group = [group[j] if g == old else g for g in group]
    return sorted((doc, len(s), min(rows[k][0] for k in range(len(rows)) if group[k] == group[i]))
                  for i, ((doc, _), s) in enumerate(zip(rows, sets)))


def invented_texts():
    """Made-up texts: chains of edits, a shared passage, short and odd ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    passage = [word() for _ in range(60)]
    texts = [None, "", " \n", "one", "One", "one two", "one two three", "ONE\ttwo  three", "one two three four", "É É É é"]
    for _ in range(6):
        chain = [word() for _ in range(rng.choice((12, 40, 120)))]
        for _ in range(12):
            chain = [word() if rng.random() < 0.02 else w for w in chain]
            texts.append(" ".join(chain))
    texts += [" ".join(passage + [word() for _ in range(30)]) for _ in range(20)]
    texts += texts[10:14]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("block", [set_join.BLOCK_SHINGLES, 300])
def test_groups_equal_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(set_join, "BLOCK_SHINGLES", block)  # 300: large groups are split
    rows = invented_texts()
    docs = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, node long")
    assert sorted(map(tuple, set_join.similar_groups(docs).collect())) == brute_force(rows)


def test_empty_table_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (None, None)], "doc_id long, text string")
    assert set_join.similar_groups(docs.limit(0)).count() == 0
    got = sorted(map(tuple, set_join.similar_groups(docs).collect()), key=repr)
    assert got == sorted([(None, 2, 7), (7, 2, 7), (7, 2, 7), (None, 0, None)], key=repr)


def test_long_texts_are_told_apart_before_they_are_compared(spark):
    """Long made-up texts share a passage; only the last two are similar."""
    rng = random.Random(6)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passage, last = words(200), words(7000)
    texts = [passage + words(7000) for _ in range(12)] + [passage + last, passage + last[:6900] + words(100)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    members = set_join.described(docs, set_join.class_counts(docs)).selectExpr(
        "doc_id", "0L tree", "0 block", "n_shingles", "bits", "bins").toArrow()
    forest = set_join.Forest(members)
    pairs = {frozenset(forest.rows[[x, y]].tolist()) for a, b in forest.walk() for x, y in zip(a, b)}
    assert [{members["doc_id"][row].as_py() for row in pair} for pair in pairs] == [{12, 13}]
