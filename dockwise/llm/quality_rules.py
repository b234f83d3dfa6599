"""Quality rules kept as a ledger of measurements and failure bits.

Every rule is evaluated once per document. Policies are masks over the stored
bits, so a new policy version, or the effect of dropping one rule, needs no
further look at the texts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwise.llm.spans import bind, words_of

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """A named test over the measurements that holds when a document fails."""

    name: str
    fails: Callable[[Column], Column]


#: The position of a rule is its bit; new rules are added at the end.
RULES = (
    Rule("too_few_words", lambda m: m["n_words"] < 50),
    Rule("repeated_phrases", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
    Rule("symbol_heavy", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    Rule("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    Rule("odd_word_length", lambda m: (m["word_chars"] < 2 * m["n_words"])
         | (m["word_chars"] > 20 * m["n_words"])),
)

#: Rules that each policy version applies.
POLICIES = {
    "base": ("too_few_words", "repeated_phrases"),
    "v1": tuple(r.name for r in RULES),
}


def mask_of(names: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    order = [r.name for r in RULES]
    return sum(1 << order.index(n) for n in names)


def _repeated_words(words: Column) -> Column:
    """Words covered by three-word phrases that occur twice or more."""
    def covered(hashes: Column) -> Column:
        # Sorted by (hash, position), equal phrases are neighbours.
        return bind(F.sort_array(F.transform(hashes, lambda h, i: F.struct(
            h.alias("h"), i.alias("i")))), total)

    def total(phrases: Column) -> Column:
        repeated = F.filter(phrases, lambda p, i: (
            F.coalesce(p["h"] == F.get(phrases, i - 1)["h"], F.lit(False))
            | F.coalesce(p["h"] == F.get(phrases, i + 1)["h"], F.lit(False))))
        places = F.sort_array(F.transform(repeated, lambda p: p["i"]))
        start = F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n"))
        return F.aggregate(places, start, lambda acc, i: F.struct(
            (i + 3).alias("upto"), (acc["n"] + i + 3 - F.greatest(acc["upto"], i)).alias("n")),
            lambda acc: acc["n"])

    phrases = F.slice(F.transform(words, lambda w, i: F.xxhash64(
        w, F.get(words, i + 1), F.get(words, i + 2))),
        F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))
    return bind(phrases, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0))
                .otherwise(covered(h)))


def ledger(docs: DataFrame) -> DataFrame:
    """Adds ``measures`` (one struct) and ``failed`` (rule bits) to each row.

    A null or empty text has no words and fails ``too_few_words``. Rows are
    judged alone: repeated rows get equal entries, and other columns, whatever
    their names, pass through inside the struct ``row``.
    """
    text = F.coalesce(F.col("row.text"), F.lit(""))
    # Arrays are bound once inside the expression: a separate column could be
    # merged into the lambdas by the optimiser and be computed per element.
    by_word = bind(words_of(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).cast("long").alias("n_repeat_words")))
    by_line = bind(
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
        lambda x: F.struct(F.size(x).cast("long").alias("n_lines"),
                           (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    counted = (
        docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
        .select("row", by_word.alias("w"), by_line.alias("l"),
                F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"))
        .select("row", F.struct("w.n_words", "w.word_chars", "n_symbols", "l.n_dup_lines",
                                "l.n_lines", "w.n_repeat_words").alias("measures")))
    bits = F.lit(0).cast("long")
    for bit, rule in enumerate(RULES):
        bits = bits.bitwiseOR(F.when(rule.fails(F.col("measures")), F.lit(1 << bit).cast("long"))
                              .otherwise(F.lit(0).cast("long")))
    return counted.withColumn("failed", bits)


def passes(policy: str, failed: Column | None = None) -> Column:
    """Whether a ledger entry has no failure that the policy counts."""
    failed = F.col("failed") if failed is None else failed
    return failed.bitwiseAND(F.lit(mask_of(POLICIES[policy])).cast("long")) == 0


def apply_policy(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The documents that pass the policy, with their own columns."""
    return ledger(docs).filter(passes(policy)).select("row.*")


def ablation(entries: DataFrame, policy: str = "v1") -> DataFrame:
    """Per rule of the policy: documents failing it, and documents that only
    it rejects (those a policy without the rule would keep).

    Ledger entries collapse to one row per combination of failures first.
    """
    mask = F.lit(mask_of(POLICIES[policy])).cast("long")
    combos = (entries.groupBy(F.col("failed").bitwiseAND(mask).alias("failed"))
              .agg(F.count("*").alias("docs")))
    rules = F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(mask_of((n,))).cast("long").alias("bit"))
                      for n in POLICIES[policy]])
    one = combos.withColumn("r", F.explode(rules))
    hit = F.col("failed").bitwiseAND(F.col("r.bit")) != 0
    alone = F.col("failed") == F.col("r.bit")
    return one.groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(hit, F.col("docs")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(alone, F.col("docs")).otherwise(0)).alias("n_only"))


def quality_report(docs: DataFrame) -> DataFrame:
    """One row per document: its measurements, failure bits and verdicts."""
    return ledger(docs).select(
        "row.doc_id", *[F.col(f"measures.{m}") for m in MEASURES if m != "n_lines"],
        (~passes("base")).alias("base_failed"), passes("v1").alias("kept"),
        F.col("measures.n_lines").alias("n_lines"), F.col("failed").alias("failed_rules"))
