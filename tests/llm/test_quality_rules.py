"""Quality measurements against a plain count over the same small texts."""

from __future__ import annotations

import re
from collections import Counter

from dockwise.llm import quality_rules

SCHEMA = "doc_id long, text string, words string, failed long"

# Texts invented for the test.
TEXTS = [
    None, "", "  \n\t ", "one", "a b", "a b c", "a b c a b c", "x x x x x x",
    "line one here\nline one here\n\n\nother\r\nother\r", "# $ % & | < > * plain\x0bword\x0c",
    "très bien 日本語 😀 très bien 日本語 😀", "a b c d " * 3000,
    " ".join(f"w{i}" for i in range(60)), " ".join(f"w{i}" for i in range(60)),
]


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    phrases = Counter(zip(words, words[1:], words[2:]))
    covered = set()
    for i in range(len(words) - 2):
        if phrases[tuple(words[i:i + 3])] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "own", None) for i, t in enumerate(texts)], SCHEMA)


def test_measures_match_plain_count(spark):
    rows = {r.doc_id: r for r in quality_rules.quality_report(frame(spark, TEXTS)).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        r = rows[i]
        want = counted(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.base_failed and r.kept)


def test_policy_keeps_columns_and_rows(spark):
    kept = quality_rules.apply_policy(frame(spark, TEXTS))
    assert kept.columns == ["doc_id", "text", "words", "failed"]
    assert sorted(r.doc_id for r in kept.collect()) == [12, 13]
    assert quality_rules.apply_policy(frame(spark, [])).count() == 0


def test_ablation_counts_what_only_one_rule_rejects(spark):
    entries = quality_rules.ledger(frame(spark, TEXTS)).cache()
    got = {r.rule: (r.n_failed, r.n_only) for r in quality_rules.ablation(entries).collect()}
    masks = [r.failed for r in entries.collect()]
    for bit, rule in enumerate(quality_rules.RULES):
        assert got[rule.name] == (sum(m >> bit & 1 for m in masks), masks.count(1 << bit))
