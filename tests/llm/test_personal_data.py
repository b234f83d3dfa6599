"""Identifier spans against Python's regular expressions, and terms that give
an identifier away."""

from __future__ import annotations

import hashlib
import re

from dockwise.llm import personal_data

# Personal data invented for the test.
TEXTS = [
    None, "", "nothing", "a@b.c%d@e.f x@y x@y.z. é.a@b-c.de.", "1.2.3.4 1.2.3.4.5.6.7.8 256.1.1.1 0001.02.255.0 1.2.3",
    "4111 1111 1111 1111 4111-1111-1111-1112 4111  1111 5500000000000004 1", "+1 (017) 555-7713 +12 +1234567890123456",
    "😀 call +49 30 1234567. or mail me.too@mail.example.com, 10.0.0.1", "1" * 3000, "a" * 3000 + "@", "1." * 3000,
    "a@" + "b." * 3000 + "c", "4111111111111111+1 (974) 555-3436",
]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = int(c) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def accepted(kind, hit):
    digits = re.sub("[^0-9]", "", hit)
    return {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in hit.split(".")),
            "card": lambda: 14 <= len(digits) <= 19 and luhn(digits),
            "phone": lambda: 10 <= len(digits) <= 15}[kind]()


def expected(text):
    text = text or ""
    out = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        out += [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}")
                for m in re.finditer(pattern, text) if accepted(kind, m[0])]
    return [x[2] for x in sorted(out)]


def test_identifiers_match_plain_search(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "y"), (None, TEXTS[7], "z")],
                                 "doc_id long, text string, term string")
    rows = personal_data.personal_data_report(docs).collect()
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        want = expected(TEXTS[7 if r.doc_id is None else r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), (r, want)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(
            sum(w.startswith(k) for w in want) for k in PATTERNS)


def test_telling_terms_are_found_and_removed(spark):
    # One person's nickname always stands by their address; plain words don't.
    rows = [(i, f"note {i} from zorblax writes zed@mail.example.com about the item{i}") for i in range(5)]
    rows += [(10 + i, f"the note from nobody about thing{i} writes") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    told = {(r.entity, r.term) for r in personal_data.disclosing_terms(docs).collect()}
    assert told == {("zed@mail.example.com", "zorblax")}
    clean = {r.doc_id: r.text for r in personal_data.sanitise(docs).collect()}
    assert clean[3] == "note 3 from  writes <email> about the item3"
    assert clean[12] == rows[7][1]
    assert personal_data.sanitise(docs.limit(0)).count() == 0


def test_terms_of_identifiers_seen_once_are_masked_everywhere(spark):
    # An invented person: one address in one text, the name also far from it.
    far = "the note writes about that thing " * 10
    rows = [(0, f"Quillfeather {far} zed@mail.example.com {far} quillfeather"), (1, "other@mail.example.com the note")]
    rows += [(10 + i, f"{far} and thing{i}") for i in range(20)]
    docs = spark.createDataFrame(rows + [(90 + i, rows[1][1]) for i in range(60)], "doc_id long, text string")
    told = {(r.entity, r.term) for r in personal_data.disclosing_terms(docs).collect()}
    assert told == {("zed@mail.example.com", "quillfeather")}
    clean = {r.doc_id: r.text for r in personal_data.sanitise(docs).collect()}
    assert clean[0] == f" {far} <email> {far} " and clean[1] == clean[95] == "<email> the note"
