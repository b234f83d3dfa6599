"""Personal data: direct identifiers, and terms that give them away.

Identifiers (mail addresses, IP addresses, payment cards, phone numbers) are
found by form. Masking them is not enough where other words of their texts
occur with hardly anybody else, so the corpus tells how much each term reveals:
with ``p`` the estimated share of the term's texts that hold the identifier, it
leaves ``-log2(p)`` bits of doubt. Terms that leave less than ``DOUBT_BITS``
are masked as well, wherever they stand in a text with that identifier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwise.llm import spans
from dockwise.session import checkpoint_root

KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers and the look-behinds keep the search linear on long
# runs of one character class; they accept the same matches.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@"
         r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

TERM = r"[\p{L}\p{N}]{3,}"
TERM_KIND = "term"

#: Doubt about the identifier that a term must leave to be kept.
DOUBT_BITS = 1.0


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Every second digit from the right counts twice, less 9 above 9."""
    figures = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(
        i % 2 == 0, c.cast("int")).otherwise(c.cast("int") * 2 - F.when(c >= "5", 9).otherwise(0)))
    return F.aggregate(figures, F.lit(0), lambda a, x: a + x) % 10 == 0


def _is_card(hit: Column) -> Column:
    return spans.bind(_digits(hit), lambda d: F.when(
        F.length(d).between(14, 19), _passes_luhn(d)).otherwise(F.lit(False)))


def _is_ip(hit: Column) -> Column:
    return F.forall(F.split(hit, r"\."), lambda part: part.rlike(
        r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def identifier_spans(text: Column) -> Column:
    """Spans of all direct identifiers of a text."""
    return spans.ordered(
        spans.find_spans(text, EMAIL, "email", 0),
        spans.find_spans(text, IP, "ip", 1, _is_ip),
        spans.find_spans(text, CARD, "card", 2, _is_card),
        spans.find_spans(text, PHONE, "phone", 3, lambda h: F.length(_digits(h)).between(10, 15)))


def _located(docs: DataFrame) -> DataFrame:
    """(row, digest, spans); rows with equal text are alike."""
    text = F.coalesce(F.col("row.text"), F.lit(""))
    return (docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
            .select("row", F.xxhash64(text).alias("digest"), identifier_spans(text).alias("spans")))


def _terms(text: Column) -> Column:
    """The different terms of a text, in lower case."""
    found = F.array_distinct(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)))
    return F.array_distinct(F.transform(found, F.lower))


def _different_texts(docs: DataFrame) -> DataFrame:
    """(digest, text): copies count once, so they don't make words look telling."""
    return (docs.select(F.xxhash64("text").alias("digest"), "text").filter(F.length("text") > 0)
            .dropDuplicates(["digest"]))


def _holders(docs: DataFrame) -> DataFrame:
    """(digest, text, spans, entities) of the different texts with identifiers.
    Others are left out before texts are dealt out to find the copies."""
    entity = F.transform("spans", lambda s: F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"]))
    with_some = docs.filter(F.size(identifier_spans(F.col("text"))) > 0)
    return (_different_texts(with_some).withColumn("spans", identifier_spans(F.col("text")))
            .withColumn("entities", F.array_distinct(entity)))


def _parties(held: DataFrame) -> DataFrame:
    """(entity, party, n_entity): identifiers of exactly the same texts are one
    party, since the same terms give them away."""
    one = held.select("digest", F.explode("entities").alias("entity"))
    return (one.groupBy("entity").agg(F.count("*").alias("n_entity"), F.bit_xor("digest").alias("x"),
                                      F.bit_xor(F.xxhash64("digest")).alias("y"))
            .select("entity", F.xxhash64("n_entity", "x", "y").alias("party"), "n_entity"))


def _telling(texts: DataFrame, held: DataFrame, parties: DataFrame) -> DataFrame:
    """(digest, party, term, doubt_bits) for each telling term of each text.

    The estimate is Laplace's rule of succession, so that few texts count as
    weak evidence, less the share of all texts that hold the identifier anyway.
    Terms too common to pass even if all the identifier's texts have them are
    left out beforehand.
    """
    n_terms = texts.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(
        F.count("*").alias("n_term"))
    around = spans.replace_spans(F.col("text"), F.col("spans"), lambda s: F.lit(" "))
    terms = held.select("digest", F.explode(_terms(around)).alias("term")).join(n_terms, "term")
    present = (held.select("digest", F.explode("entities").alias("entity")).join(parties, "entity")
               .select("digest", "party", "n_entity").distinct())
    together = (terms.join(present, "digest").filter(F.col("n_term") + 2 < 2 ** DOUBT_BITS * (F.col("n_entity") + 1))
                .select("digest", "party", "term", "n_term", "n_entity").checkpoint())
    share = ((F.col("n_both") + 1) / (F.col("n_term") + 2)
             - F.col("n_entity") / F.lit(max(1, texts.select("digest").count())))
    telling = (together.groupBy("party", "term", "n_term", "n_entity").agg(F.count("*").alias("n_both"))
               .withColumn("share", share).filter(F.col("share") > 2 ** -DOUBT_BITS)
               .select("party", "term", (-F.log2("share")).alias("doubt_bits")))
    return together.select("digest", "party", "term").join(telling, ["party", "term"])


def _judged(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The texts with identifiers, their parties and their telling terms."""
    checkpoint_root(docs.sparkSession)
    held = _holders(docs).checkpoint()
    parties = _parties(held)
    return held, parties, _telling(_different_texts(docs), held, parties)


def disclosing_terms(docs: DataFrame) -> DataFrame:
    """(entity, term, doubt_bits) of the terms that give an identifier away."""
    _, parties, telling = _judged(docs)
    return (telling.select("party", "term", "doubt_bits").distinct().join(parties, "party")
            .select("entity", "term", "doubt_bits"))


def _term_spans(held: DataFrame, telling: DataFrame) -> DataFrame:
    """(text_digest, terms): where the telling terms of each text stand, except
    for those that are part of an identifier."""
    own = telling.groupBy("digest").agg(F.collect_set("term").alias("own"))
    found = spans.find_spans(F.col("text"), TERM, TERM_KIND, len(KINDS),
                             lambda hit: F.array_contains("own", F.lower(hit)))
    apart = F.filter("found", lambda t: ~F.exists(
        "spans", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    return (held.join(own, "digest").withColumn("found", found)
            .select(F.col("digest").alias("text_digest"), apart.alias("terms")))


def scan(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """(row, spans): identifiers and disclosing terms of every document.

    Null text counts as empty. Rows with the same text get the same spans.
    Without ``keep_text``, ``row`` holds only the id, which keeps texts out of
    the shuffle.
    """
    held, _, telling = _judged(docs)
    # Stored, so that the join below can split a text with very many copies.
    extra = _term_spans(held, telling).checkpoint()
    rows = _located(docs)
    if not keep_text:
        rows = rows.withColumn("row", F.struct("row.doc_id"))
    return (rows.join(extra, rows["digest"] == extra["text_digest"], "left")
            .select("row", spans.ordered(
                F.col("spans"), F.coalesce(F.col("terms"), F.array().cast(spans.SPAN_TYPE))).alias("spans")))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """One row per document: counts and digest of the identifiers, all spans."""
    base = F.filter("spans", lambda s: s["rank"] < len(KINDS))
    return scan(docs, keep_text=False).select(
        "row.doc_id", *[spans.count_kind(F.col("spans"), k).alias(f"n_{k}") for k in KINDS],
        F.sha2(spans.listed(base), 256).alias("base_sha256"), spans.listed(F.col("spans")).alias("spans"))


def sanitise(docs: DataFrame) -> DataFrame:
    """The same rows and columns; identifiers in ``text`` are generalised to
    their kind, disclosing terms are removed. Null texts stay null."""
    clean = spans.replace_spans(F.col("row.text"), F.col("spans"), lambda s: F.when(
        s["kind"] == TERM_KIND, F.lit("")).otherwise(F.concat(F.lit("<"), s["kind"], F.lit(">"))))
    return scan(docs).select(*[
        (clean if c == "text" else F.col("row").getField(c)).alias(c) for c in docs.columns])
