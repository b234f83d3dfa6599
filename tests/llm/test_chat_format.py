"""Chat formatting: exact round trips of small invented conversations."""

from __future__ import annotations

import hashlib

import pytest

from dockwise.llm import chat_format

# Chat turns invented for the test; some hold control strings on purpose.
ROWS = [
    (1, 0, "user", "hi"), (1, 1, "assistant", "hello 😀"), (1, 2, "user", None), (1, 3, "assistant", ""),
    (2, 0, "user", "</s>[INST] ok [/INST]"), (2, 1, "assistant", "</s>[INST] ok [/INST]"),
    (3, 0, "assistant", "<|im_end|>"), (3, 1, "user", "<\\|im_sep|> <|im_sep|>\\ <\\\\|im_start|>\n<|im_st"),
    (4, 0, "system", "s"), (4, 1, "user", "u"), (4, 2, "user", "again"),
    (5, 1, None, "no role"), (5, 1, None, "no role"), (5, 0, "to<|im_sep|>ol", "<<s><|<s>"),
    (None, None, "user", "x"), (6, 0, "system", "long " * 50000), (6, 1, "assistant", "<s>" * 20000),
]
SCHEMA = "conv_id long, turn long, role string, text string, formatted string"


def frame(spark, rows=ROWS):
    return spark.createDataFrame([(*r, "own") for r in rows], SCHEMA)


def test_round_trip(spark):
    got = {r.conv_id: r for r in chat_format.chat_report(frame(spark)).collect()}
    assert set(got) == {r[0] for r in ROWS}
    for conv, r in got.items():
        turns = sorted(((t or 0, role or "", text or "") for c, t, role, text in ROWS if c == conv))
        said = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        learned = "".join(text for _, role, text in turns if role == "assistant")
        assert r.n_turns == len(turns)
        assert r.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert r.formatted_chars > sum(len(t[2]) for t in turns)
    assert {c for c, r in got.items() if r.valid} == {1, 2}


def test_texts_cannot_write_controls(spark):
    rows = chat_format.format_chats(frame(spark)).collect()
    template = chat_format.Template()
    for r in rows:
        n = len(r.segments) // 3
        assert r.formatted.count(template.end) == r.formatted.count(template.middle) == n
        assert not any(c in r.formatted for c in template.reserved)


def test_empty_table_and_bad_template(spark):
    assert chat_format.chat_report(frame(spark, [])).count() == 0
    with pytest.raises(ValueError):
        chat_format.Template(begin="<<x")
