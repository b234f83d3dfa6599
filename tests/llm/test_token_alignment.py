"""Token alignment against a plain walk over both token lists."""

from __future__ import annotations

import collections
import hashlib
import os

import numpy as np
import pytest

from dockwise.llm import token_alignment

TEXTS = [None, "", " ", "a", "naïve café <s> </s> <|endoftext|>", "ﬁne ▁ print", "日本語のテキスト 123", "x" * 3000,
         "the cat sat on the mat", "the cat sat on the mat", "\ttabs\r\nand  lines\n\n", "a\u0085b c\x1cd",
         "🙂🙃 emoji" * 20, " \n" * 900, "it's we'll THEY'RE 3.14 €5"]


@pytest.fixture(scope="module")
def vocabularies(spark):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return token_alignment.Vocabularies(*token_alignment.tokenizer_files(spark).value)


def walk(vocabularies, text):
    """(ids of A, ids of B, groups, links) of a text, token by token."""
    spaced = " " + (text or "")
    a = vocabularies.careful.encode(spaced, add_special_tokens=False).ids
    b = vocabularies.model.encode(text or "")
    bytes_a, bytes_b = ([of[i] for i in ids] for of, ids in ((vocabularies.bytes_a, a), (vocabularies.bytes_b, b)))
    if not text or b"".join(bytes_a) != spaced.encode() or b"".join(bytes_b) != spaced.encode():
        return [], [], [], []
    spans = []
    for ids, parts in ((a, bytes_a), (b, bytes_b)):
        ends = np.cumsum([len(p) for p in parts]).tolist()
        spans.append(list(zip(ids, [0, *ends], ends)))
    links = [(x, y) for x, s, e in spans[0] for y, t, f in spans[1] if s < f and t < e]
    cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
    groups = ["|".join(",".join(str(i) for i, _, e in side if start < e <= end) for side in spans)
              for start, end in zip([0, *cuts], cuts)]
    return a, b, groups, links


def test_report_equals_plain_walk(spark, vocabularies):
    docs = spark.createDataFrame([(i, "x", t) for i, t in enumerate(TEXTS)], "doc_id long, row string, text string")
    walked = [walk(vocabularies, t) for t in TEXTS]
    counts = collections.Counter(pair for *_, links in walked for pair in set(links))
    best = collections.Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    want = [(i, len(a), len(b), len(groups), len(links), sum(counts[x] == best[x[0]] for x in links),
             sum(counts[x] for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for i, (a, b, groups, links) in enumerate(walked)]
    for most in (token_alignment.COMMON_PAIRS, 7):  # 7: nearly all pairs are joined instead of looked up
        got = token_alignment.alignment_report(docs, most=most)
        assert sorted(map(tuple, got.collect())) == want
    assert token_alignment.alignment_report(docs.limit(0)).count() == 0
    written = token_alignment.aligned_groups(docs).orderBy("doc_id").collect()
    assert [(r.row, r.groups) for r in written] == [("x", ";".join(groups)) for _, _, groups, _ in walked]


def test_pieces_of_any_size_give_the_same_overlaps():
    random = np.random.default_rng(3)
    for n in (1, 2, 50):
        ends = [np.unique(np.append(random.integers(1, 3 * n, n), 3 * n)) for _ in range(2)]
        want = token_alignment.overlaps(*ends)
        assert len(want[0]) == len(np.union1d(*ends)) and want[2].sum() == len(np.intersect1d(*ends))
        for piece in (1, 2, 3, 7):
            at_a, at_b = token_alignment.merge_cuts(*ends, piece)
            assert set(np.diff(at_a + at_b)[:-1]) <= {piece}
            for got, expected in zip(token_alignment.overlaps(*ends, piece), want):
                assert got.tolist() == expected.tolist()


def test_fast_encoder_agrees_on_all_letters_it_gets(vocabularies):
    letters = [chr(i) for i in range(0x250)]
    texts = [f"{left}{c}{right}" for c in letters for left in ("a", " ", "1", "'", "  ") for right in ("b", " ", "2", "\n")]
    assert not any(map(token_alignment.UNUSUAL.search, texts))
    want = [e.ids for e in vocabularies.careful.encode_batch(texts, add_special_tokens=False)]
    assert [vocabularies.fast.encode_ordinary(t) for t in texts] == want
