"""Secret scanning through a trigram index.

Each rule's regular expression yields a Boolean query over three-character
sequences that any match must contain. Postings of those sequences are
intersected per document, and only the surviving documents are searched with
the rule. Rules without mandatory sequences search every document.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwise.llm import spans


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int
    group: int = 0


BASE_RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*"""
               r"""["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    SecretRule("access", r"AKIA[A-Z0-9]+", 16),
    SecretRule("hex", r"[0-9a-f]{32,}", 32),
)

#: Further credentials with a fixed public form.
MORE_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----", 1),
    SecretRule("code_host", r"gh[opsur]_[A-Za-z0-9]{36,}", 1),
    SecretRule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}", 1),
    SecretRule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 1),
)
RULES = BASE_RULES + MORE_RULES

#: Finite alternatives are spelled out up to this many strings; beyond it the
#: query only gets less selective.
MOST_SPELLINGS = 64


def _spellings(items: list) -> set[str] | None:
    """All strings that a parsed expression matches, if they are few."""
    out = {""}
    for op, arg in items:
        name = str(op)
        if name == "LITERAL":
            part = {chr(arg)}
        elif name == "IN" and all(str(o) == "LITERAL" for o, _ in arg):
            part = {chr(a) for _, a in arg}
        elif name == "SUBPATTERN":
            part = _spellings(arg[-1])
        elif name == "BRANCH":
            each = [_spellings(b) for b in arg[1]]
            part = None if None in each else set().union(*each)
        elif name == "MAX_REPEAT" and arg[1] == 1:
            part = _spellings(arg[2])
            part = part if part is None or arg[0] else part | {""}
        else:
            part = None
        if part is None or len(out) * len(part) > MOST_SPELLINGS:
            return None
        out = {a + b for a, b in product(out, part)}
    return out


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """What every match contains, in lower case: all clauses hold, and a
    clause holds if all trigrams of one of its alternatives are present."""
    clauses, run = [], []

    def close() -> None:
        options = {frozenset(s[i:i + 3] for i in range(len(s) - 2))
                   for s in map(str.lower, _spellings(run) or {""})}
        if frozenset() not in options:
            clauses.append(sorted((o for o in options if not any(p < o for p in options)), key=sorted))
        run.clear()

    for item in re._parser.parse(pattern):
        if _spellings([*run, item]) is None:
            close()
        if _spellings([item]) is not None:
            run.append(item)
    close()
    return clauses


def _grams(rules: tuple[SecretRule, ...]) -> list[str]:
    return sorted({g for r in rules for clause in trigram_query(r.pattern) for o in clause for g in o})


def postings(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """The inverted index: one row (trigram, doc_id) for each trigram that a
    rule asks for and a text contains, whatever its letters' case."""
    grams = F.array(*[F.lit(g) for g in _grams(rules)]).cast("array<string>")
    found = spans.bind(F.lower("text"), lambda t: F.filter(grams, lambda g: F.contains(t, g)))
    return docs.select("doc_id", F.explode(found).alias("trigram"))


def candidates(index: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Documents whose postings satisfy a rule's query, with those rules' bits.

    The postings of a document meet as bits of one number per 62 trigrams, so
    the intersection is an aggregate that Spark starts before the shuffle.
    """
    grams = _grams(rules)
    place = {g: divmod(i, 62) for i, g in enumerate(grams)}
    if not grams:
        return index.select("doc_id", F.lit(0).cast("long").alias("may_match")).limit(0)

    def word(k: int, wanted: set[str] | list[str]) -> int:
        return sum(1 << place[g][1] for g in wanted if place[g][0] == k)

    n_words = 1 + max(k for k, _ in place.values())
    bits = [F.bit_or(reduce(lambda other, g: F.when(F.col("trigram") == g,
                                                    F.lit(word(k, [g])).cast("long")).otherwise(other),
                            [g for g in grams if place[g][0] == k], F.lit(0).cast("long"))).alias(f"g{k}")
            for k in range(n_words)]

    def present(option: frozenset[str]) -> Column:
        return reduce(Column.__and__, [
            F.col(f"g{k}").bitwiseAND(F.lit(word(k, option)).cast("long")) == word(k, option)
            for k in range(n_words)])

    may = F.lit(0).cast("long")
    for bit, rule in enumerate(rules):
        if clauses := trigram_query(rule.pattern):
            holds = reduce(Column.__and__, [reduce(Column.__or__, map(present, c)) for c in clauses])
            may = may.bitwiseOR(F.when(holds, F.lit(1 << bit).cast("long")).otherwise(F.lit(0).cast("long")))
    return (index.groupBy("doc_id").agg(*bits)
            .select("doc_id", may.alias("may_match")).filter("may_match != 0"))


def scan(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """``struct row`` (all columns of the document) and its ``spans``.

    Null text counts as empty. Rows that share a ``doc_id``, also a null one,
    share the candidate bits and are then searched each for itself, so every
    row gets its own exact spans.
    """
    may = candidates(postings(docs, rules), rules).withColumnRenamed("doc_id", "candidate_id")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    # The candidates are the small side of each partition's hash table.
    joined = rows.join(may.hint("shuffle_hash"),
                       rows["row.doc_id"].eqNullSafe(may["candidate_id"]), "left")
    text = F.coalesce(F.col("row.text"), F.lit(""))
    found = []
    for bit, rule in enumerate(rules):
        hits = spans.find_spans(text, rule.pattern, rule.kind, bit, _long_enough(rule), rule.group)
        if trigram_query(rule.pattern):
            asked = F.coalesce(F.col("may_match"), F.lit(0)).bitwiseAND(F.lit(1 << bit).cast("long")) != 0
            hits = F.when(asked, hits).otherwise(F.array().cast(spans.SPAN_TYPE))
        found.append(hits)
    return joined.select("row", spans.ordered(*found).alias("spans"))


def _long_enough(rule: SecretRule) -> Callable[[Column], Column]:
    return lambda hit: F.length(hit) >= rule.least


def secret_report(docs: DataFrame) -> DataFrame:
    """One row per document: counts and digest of the base kinds, all spans."""
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_RULES))
    return scan(docs).select(
        "row.doc_id", *[spans.count_kind(F.col("spans"), r.kind).alias(f"n_{r.kind}") for r in BASE_RULES],
        F.sha2(spans.listed(base), 256).alias("base_sha256"), spans.listed(F.col("spans")).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """The same rows and columns with every secret in ``text`` replaced by
    ``<kind>``; texts without secrets stay as they are, null included."""
    clean = spans.replace_spans(F.col("row.text"), F.col("spans"),
                                lambda s: F.concat(F.lit("<"), s["kind"], F.lit(">")))
    return scan(docs).select(*[
        (clean if c == "text" else F.col("row").getField(c)).alias(c) for c in docs.columns])
