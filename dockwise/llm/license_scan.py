"""Licence detection by digests of canonical texts.

Case, punctuation, titles, copyright lines and equivalent spellings are
normalised away; what is left is hashed and joined with the digests of known
licences. The whole text of a document is looked up, and so is each of its
lines, paragraphs and runs of paragraphs, since a notice or a full licence
often stands inside a longer text.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.llm.spans import bind

#: Spellings that count as the same, after lower-casing, also inside words.
EQUIVALENT_SPELLINGS = {
    "licence": "license", "organisation": "organization", "whilst": "while", "favour": "favor",
    "honour": "honor", "noncommercial": "non commercial", "merchantibility": "merchantability",
}

#: Titles that may stand above a licence or be left out.
TITLE = (r"(?m)^[\W_&&[^\n]]*+(?:the )?(?:mit|isc|apache|mozilla public|gnu (?:lesser |library )?general public|"
         r"(?:(?:new|revised|modified|simplified) )?bsd(?: [23][- ]clause)?)(?: [\"'][a-z0-9 -]+[\"'])? licen[sc]e"
         r"(?: \((?:mit|isc|x11|expat)\))?(?:,? version [0-9.]+)?[\W_&&[^\n]]*$")

#: A number before a list item, which starts a paragraph of its own.
ITEM = r"(?m)^[\W_&&[^\n]]*+[0-9]{1,2}[.)][\x20\t]+"

#: Full texts, named by their licence.
TEXTS = Path(__file__).with_name("licenses")
#: What follows this line explains how to apply the licence; many copies lack it.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

#: Known notices and short licences: identifier and a text that stands for it.
KNOWN_LICENSES = (
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE
LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING
FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS
ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
)


def full_texts() -> list[tuple[str, str]]:
    """(license, text) of the full texts, with and without what follows the terms."""
    texts = [(path.stem, path.read_text("utf-8")) for path in sorted(TEXTS.glob("*.txt"))]
    return texts + [(name, text.split(END_OF_TERMS)[0] + END_OF_TERMS) for name, text in texts if END_OF_TERMS in text]


def _canonical(text: Column) -> Column:
    """Lower-case words and single spaces; line ends stay, for the parts."""
    plain = F.regexp_replace(F.lower(text), r"(?m)^[\W_&&[^\n]]*+(?:copyright|©|\(c\)|all rights reserved).*$", "")
    plain = F.regexp_replace(F.regexp_replace(plain, TITLE, ""), r"[^\p{L}\p{N}\n]++", " ")
    for other, usual in EQUIVALENT_SPELLINGS.items():
        plain = F.replace(plain, F.lit(other), F.lit(usual))
    return plain


def _digests(text: Column) -> Column:
    """Digests of the whole text, its lines and its paragraphs. Paragraphs have
    their place ``at`` and their number ``n``. Empty parts have no digest."""
    def joined(part: Column) -> Column:
        return F.trim(F.regexp_replace(part, r"[ \n]+", " "))

    def filled(parts: Column) -> Column:
        return F.filter(F.transform(parts, joined), lambda p: p != "")

    def unit(part: Column, whole: bool, at: Column, n: Column) -> Column:
        return F.struct(F.lit(whole).alias("whole"), at.cast("int").alias("at"), n.cast("int").alias("n"),
                        F.sha2(part, 256).alias("digest"))

    none = F.lit(None)
    singles = bind(_canonical(text), lambda plain: F.concat(
        F.transform(filled(F.array(plain)), lambda p: unit(p, True, none, none)),
        F.transform(F.array_distinct(filled(F.split(plain, "\n"))), lambda p: unit(p, False, none, none))))
    blocks = F.split(_canonical(F.regexp_replace(text, ITEM, "\n")), r"\n *\n")
    paragraphs = bind(filled(blocks), lambda parts: F.transform(
        parts, lambda p, i: unit(p, False, i, F.size(parts))))
    return F.concat(singles, paragraphs)


def known_digests(spark: SparkSession, known: DataFrame | None = None) -> DataFrame:
    """(license, entry, place, length, known_digest) of a table (license, text),
    by default the texts above: each whole text, and the paragraphs of those
    with several, which count only together."""
    known = known if known is not None else spark.createDataFrame(
        [*KNOWN_LICENSES, *full_texts()], "license string, text string")
    one = known.select("license", F.sha2("text", 256).alias("entry"), F.explode(_digests(F.col("text"))).alias("d"))
    return (one.filter(F.col("d.whole") | (F.col("d.n") > 1))
            .select("license", "entry", F.coalesce("d.at", F.lit(0)).alias("place"),
                    F.coalesce("d.n", F.lit(1)).alias("length"), F.col("d.digest").alias("known_digest")).distinct())


def license_report(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row per document: ``licenses`` (sorted, comma-joined, empty if none),
    ``n_licenses`` and ``whole_license`` (set if the text is nothing else).

    A null or empty text has no licence. Rows with the same id and text have
    the same result, and each keeps its row.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", F.xxhash64(text).alias("text_digest"))
    parts = docs.select("doc_id", F.xxhash64(text).alias("text_digest"), F.explode(_digests(text)).alias("d"))
    # The paragraphs of a licence stand in its order, without others between
    # them, if all are as far from their places in the licence.
    runs = (parts.join(known_digests(docs.sparkSession, known), F.col("d.digest") == F.col("known_digest"))
            .filter((F.col("length") == 1) | F.col("d.at").isNotNull())
            .withColumn("shift", F.col("d.at") - F.col("place"))
            .groupBy("doc_id", "text_digest", "license", "entry", "length", "shift")
            .agg(F.size(F.collect_set("place")).alias("places"),
                 F.max(F.col("d.whole") | F.coalesce(F.col("d.n") == F.col("length"), F.lit(False))).alias("whole"))
            .filter(F.col("places") == F.col("length")))
    found = (runs.groupBy(F.col("doc_id").alias("id"), F.col("text_digest").alias("digest"))
             .agg(F.array_sort(F.collect_set("license")).alias("found"),
                  F.min(F.when(F.col("whole"), F.col("license"))).alias("whole_license")))
    return (rows.join(found, rows["doc_id"].eqNullSafe(found["id"]) & (rows["text_digest"] == found["digest"]), "left")
            .select("doc_id", F.coalesce(F.array_join("found", ","), F.lit("")).alias("licenses"),
                    F.coalesce(F.size("found"), F.lit(0)).cast("long").alias("n_licenses"), "whole_license"))
