"""Column helpers that locate pattern matches inside whole texts.

A span is ``struct<start, end, kind, rank>`` in code points, end exclusive.
Everything here is a built-in column expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN_TYPE = "array<struct<start:int,end:int,rank:int,kind:string>>"

#: Words are runs of characters other than the space and the five control
#: characters from tab to carriage return.
SPACE = r"[\x20\x09-\x0D]"


def words_of(text: Column) -> Column:
    """The words of a text, unchanged; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def find_spans(text: Column, pattern: str, kind: str, rank: int,
               accept: Callable[[Column], Column] | None = None,
               group: int = 0) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` that ``accept`` keeps.

    ``accept`` judges the given group of each match. Positions follow from
    the lengths of the matches and of the pieces between them.
    """
    def located(pieces: Column) -> Column:
        matches = F.arrays_zip(
            F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
            F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("judged"),
            pieces.alias("before"))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN_TYPE).alias("found"))

        def step(acc: Column, m: Column) -> Column:
            begin = acc["at"] + F.length(m["before"])
            end = begin + F.coalesce(F.length(m["hit"]), F.lit(0))
            ok = m["hit"].isNotNull()
            if accept is not None:
                ok = ok & F.coalesce(accept(m["judged"]), F.lit(False))
            span = F.struct(begin.alias("start"), end.alias("end"),
                            F.lit(rank).alias("rank"), F.lit(kind).alias("kind"))
            return F.struct(end.alias("at"),
                            F.when(ok, F.array_append(acc["found"], span))
                            .otherwise(acc["found"]).cast(SPAN_TYPE).alias("found"))

        return F.aggregate(matches, start, step, lambda acc: acc["found"])

    return (F.when(text.rlike(pattern), bind(F.split(text, pattern, -1), located))
            .otherwise(F.array().cast(SPAN_TYPE)))


def ordered(*spans: Column) -> Column:
    """All spans by start, then by the order of their kinds."""
    return F.sort_array(F.concat(*spans))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def replace_spans(text: Column, spans: Column, label: Callable[[Column], Column]) -> Column:
    """The text with each stretch covered by spans replaced by the label of
    its first span. ``spans`` is ordered by start; overlaps merge."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(acc: Column, s: Column) -> Column:
        fresh = F.array(F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), label(s))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= acc["at"], F.concat(acc["parts"], fresh))
                        .otherwise(acc["parts"]).alias("parts"))

    def finish(acc: Column) -> Column:
        return F.concat(F.array_join(acc["parts"], ""),
                        F.substring(text, acc["at"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, finish)).otherwise(text)
