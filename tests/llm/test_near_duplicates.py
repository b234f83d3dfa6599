"""Near-duplicate groups against a comparison of all pairs of small texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from dockwise.llm import near_duplicates


def bag(text):
    words = text.split()
    return Counter([tuple(words[i:i + 5]) for i in range(len(words) - 4)] or ([tuple(words)] if words else []))


def similar_pairs(rows):
    """All pairs (i, j, similarity) of at least 0.8, by weighted shingles."""
    bags = [bag(t or "") for _, t in rows]
    texts = Counter(s for b in bags for s in b)
    weight = {s: 1 + math.log(len(rows) / n) / math.log(near_duplicates.COMMON) for s, n in texts.items()}
    total = [sum(n * weight[s] for s, n in b.items()) for b in bags]
    for i in range(len(rows)):
        for j in range(i):
            common = sum(min(bags[i][s], bags[j][s]) * weight[s] for s in bags[i].keys() & bags[j].keys())
            if common and common >= 0.8 * (total[i] + total[j] - common):
                yield i, j, common / (total[i] + total[j] - common)


def groups_of(rows):
    """Smallest id of each row's group, linking all pairs of similar texts."""
    label = list(range(len(rows)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    first = {}
    equal = [(i, first.setdefault(t or "", i)) for i, (_, t) in enumerate(rows)]
    for i, j in equal + [(i, j) for i, j, _ in similar_pairs(rows)]:
        label[root(i)] = root(j)
    members = {}
    for i, (doc, _) in enumerate(rows):
        members.setdefault(root(i), []).append(doc)
    return {doc: min(m) for m in members.values() for doc in m}


def changed(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups_match_all_pairs(spark):
    rng = random.Random(8)

    def fresh(n):
        return [f"w{rng.randrange(4000)}" for _ in range(n)]

    texts = [None, "", "one", "one", "two words", " \n"]
    for copies in (1, 2, 3, 40):
        for _ in range(6 if copies < 40 else 1):
            base = fresh(300)
            texts += [changed(rng, base, rng.choice([0, 0, 2, 4])) for _ in range(copies)]
    shared = fresh(60)  # a passage in many otherwise different texts
    texts += [" ".join(fresh(120) + shared + fresh(120)) for _ in range(30)] + ["same " * 500, "same " * 505]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, node string").repartition(4)
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates_report(docs).collect()}
    assert got == groups_of(rows)

    kept = near_duplicates.keep_one_of_each_group(docs.unionByName(docs.limit(3)))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(got.values()))
    assert near_duplicates.near_duplicates_report(docs.limit(0)).count() == 0


def test_pairs_among_pages_of_one_template(spark):
    """Pages (made up) share three quarters of their words; some come in pairs
    that are similar to each other only."""
    rng = random.Random(11)
    template = [f"t{rng.randrange(4000)}" for _ in range(230)]
    rows = []
    for page in range(250):
        own = template + [f"p{page}w{rng.randrange(4000)}" for _ in range(70)]
        for edits in (0, rng.choice([1, 2, 3, 4])):
            rows.append((len(rows), changed(rng, own, edits)))
    pairs = list(similar_pairs(rows))
    assert len(pairs) > 200 and min(s for *_, s in pairs) < 0.85
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates_report(docs).collect()}
    assert sum(got[i] == got[j] for i, j, _ in pairs) >= 0.99 * len(pairs)
    whole = groups_of(rows)
    assert all(whole[doc] == whole[first] for doc, first in got.items())


def test_texts_that_are_similar_to_few_of_their_family(spark):
    """Copies (made up) of one text with many changes each: most are similar to a
    few others only, whichever text of the family they are compared with first."""
    rng = random.Random(12)
    base = [f"w{rng.randrange(4000)}" for _ in range(300)]
    texts = [changed(rng, changed(rng, base, 3 * (i % 5)).split(), i % 3) for i in range(150)]
    texts += [changed(rng, text.split(), 3) for text in texts[:100]]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates_report(docs).collect()}
    assert len(set(got.values())) > 20
    assert got == groups_of(rows)


def test_a_family_gives_links_and_not_all_its_pairs():
    """Copies (made up) of one text, nearly all pairs of which are similar."""
    rng = random.Random(13)
    base = [f"w{rng.randrange(4000)}" for _ in range(300)]
    rows = [(i, changed(rng, base, i % 4)) for i in range(120)]
    assert len(list(similar_pairs(rows))) > 2000
    text = pa.array([t for _, t in rows])
    (_, _, row, digest, n), = near_duplicates.shingles(text)
    _, which, times = np.unique(digest, return_inverse=True, return_counts=True)
    count = times[which].astype(np.int32)
    weight = n * near_duplicates.inverse_frequency(count, len(rows))
    heads = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
    drawn = near_duplicates.rolling.mix(near_duplicates._draws(digest, weight, heads)) >> np.uint64(48)
    members = pa.table({
        "text": text, "counts": [count[row == i].tobytes() for i in range(120)],
        "draws": [d.tobytes() for d in drawn.astype(np.uint16)], "tree": np.zeros(120, np.int64), "block": np.zeros(120, np.int64),
        "label": np.arange(120), "total": np.bincount(row, weight), "shared": np.bincount(row, weight * (count > 1))})
    a, b = near_duplicates.Family(members, len(rows)).linked_rows()
    assert len(a) < 120
    label = list(range(120))
    for x, y in zip(a.tolist(), b.tolist()):
        old, new = max(label[x], label[y]), min(label[x], label[y])
        label = [new if k == old else k for k in label]
    assert dict(enumerate(label)) == groups_of(rows)


def test_common_shingles_count_less(spark):
    texts = [f"all texts share this phrase a{i} b{i} c{i} d{i} e{i}" for i in range(64)] + ["", None]
    texts[7] = texts[6] + " f6"
    docs = spark.createDataFrame([(i, i, b"", t, i % 5) for i, t in enumerate(texts)],
                                 "doc_id long, digest long, node binary, text string, block long")
    blocks = docs.repartition(3, "block").sortWithinPartitions("block")
    for row in near_duplicates.signatures(blocks, 66).collect():
        (_, _, _, digest, _), = near_duplicates.shingles(pa.array([texts[row.doc_id] or ""]))
        (_, _, _, (phrase,), _), = near_duplicates.shingles(pa.array(["all texts share this phrase"]))
        own = 2 if row.doc_id in (6, 7) else 1
        expected = [64 if d == phrase else own for d in digest]
        if row.doc_id == 7:  # its last shingle is in no other text
            (_, _, _, (last,), _), = near_duplicates.shingles(pa.array(["b6 c6 d6 e6 f6"]))
            expected[list(digest).index(last)] = 1
        assert np.frombuffer(row.counts, np.int32).tolist() == expected
    weight = near_duplicates.inverse_frequency(np.array([64, 2, 1]), 66)
    assert np.allclose(weight, [1 + math.log(66 / n) / math.log(near_duplicates.COMMON) for n in (64, 2, 1)])


def test_rare_shingles_decide_between_texts_of_one_family(spark):
    """Texts (made up) share 90 of 100 words with 19 others. Among 400 documents the
    words that they don't share weigh more, so that only one pair is similar."""
    rows = [(i, " ".join(f"x{i}y{j}" for j in range(100))) for i in range(380)]
    shared = " ".join(f"s{j}" for j in range(90))
    rows += [(i, f"{shared} " + " ".join(f"x{i}y{j}" for j in range(10))) for i in range(380, 399)]
    rows.append((399, rows[-1][1] + " end"))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates_report(docs).collect()}
    assert got == groups_of(rows) == {**{i: i for i in range(399)}, 399: 398}


def test_draws_agree_as_often_as_texts_are_similar():
    rng = random.Random(9)
    same = close = 0.0
    for _ in range(60):
        base = [f"w{rng.randrange(4000)}" for _ in range(200)]
        texts = pa.array([" ".join(base), changed(rng, base, 8)])
        (_, _, row, digest, n), = near_duplicates.shingles(texts)
        count = np.ones(len(digest), np.int32)
        drawn = near_duplicates._draws(digest, n * near_duplicates.inverse_frequency(count, 1000),
                                       np.flatnonzero(np.append(True, row[1:] != row[:-1])))
        same += (drawn[0] == drawn[1]).mean() / 60
        counts = [pa.array([count[row == r].tobytes()]) for r in (0, 1)]
        pair = pa.RecordBatch.from_arrays([texts.slice(0, 1), texts.slice(1, 1), *counts],
                                          ["text_a", "text_b", "counts_a", "counts_b"])
        close += near_duplicates.similarity(pair, 1000)[0] / 60
    assert abs(same - close) < 0.04
