"""Chat formatting from a declarative template.

A finite-state machine over roles checks the order of turns, each turn becomes
text segments with a flag that says whether training loss counts there, and
control strings inside texts are escaped so that the output reads back exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How a conversation is written and which role may follow which.

    A turn is ``begin`` role ``middle`` text ``end``. ``reserved`` are further
    control strings that must never come out of a text. A control string's
    first character occurs nowhere else in any of them, and none contains a
    backslash: an escaped one carries backslashes after its first character.
    """

    begin: str = "<|im_start|>"
    middle: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    loss_roles: tuple[str, ...] = ("assistant",)
    #: State (the last role, at first ``start``) and the roles it allows.
    order: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",),
        "user": ("assistant",), "assistant": ("user",)})
    final: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        first = {c[0] for c in self.controls}
        if any(set(c[1:]) & first or "\\" in c or len(c) < 2 for c in self.controls):
            raise ValueError("a control string needs a first character of its own and no backslash")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.begin, self.middle, self.end, *self.reserved)

    def _ahead(self, slashes: str) -> str:
        """A control's first character where the rest follows after slashes."""
        by_first: dict[str, list[str]] = {}
        for c in self.controls:
            by_first.setdefault(c[0], []).append(_quoted(c[1:]))
        return "|".join(rf"(?<={_quoted(f)}){slashes}(?=\\*+(?:{'|'.join(r)}))" for f, r in by_first.items())

    def escape(self, text: Column) -> Column:
        """One backslash more after the first character of each control."""
        return F.regexp_replace(text, self._ahead(""), r"\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._ahead(r"\\"), "")


def _quoted(text: str) -> str:
    return re.sub(r"([^A-Za-z0-9])", r"\\\1", text)


def format_chats(turns: DataFrame, template: Template | None = None) -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments`` (text, loss),
    ``formatted`` (the segments joined) and ``valid`` (the turns follow the
    template's order).

    Rows are ordered by turn; equal turns by role, then text, and repeated rows
    all count. A null role or text is empty. Conversations out of order are
    formatted too, so a filter on ``valid`` decides about them.
    """
    template = template or Template()
    rows = turns.select("conv_id", F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    moves = F.create_map(*[F.lit(x) for state, after in template.order.items()
                           for x in (state, ",".join(after))])
    last = F.aggregate("turns", F.lit("start"), lambda state, t: F.when(
        F.coalesce(F.array_contains(F.split(F.element_at(moves, state), ","), t["role"]), F.lit(False)),
        t["role"]).otherwise(F.lit("invalid")))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(F.concat(F.lit(template.begin), template.escape(t["role"]),
                          F.lit(template.middle)).alias("text"), F.lit(False).alias("loss")),
        F.struct(template.escape(t["text"]).alias("text"),
                 t["role"].isin(*template.loss_roles).alias("loss")),
        F.struct(F.lit(template.end).alias("text"), F.lit(False).alias("loss")))))
    return (chats.select("conv_id", segments.alias("segments"), last.isin(*template.final).alias("valid"))
            .select("conv_id", "segments", "valid",
                    F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted")))


def read_chats(chats: DataFrame, template: Template | None = None) -> DataFrame:
    """Reads ``formatted`` back: adds ``turns`` (role, text), unescaped."""
    template = template or Template()
    written = F.slice(F.split("formatted", _quoted(template.end), -1), F.lit(1),
                      F.greatest(F.size(F.split("formatted", _quoted(template.end), -1)) - 1, F.lit(0)))
    return chats.withColumn("turns", F.transform(written, lambda w: F.struct(
        template.unescape(F.substring_index(F.substring(
            w, F.lit(len(template.begin) + 1), F.length(w)), template.middle, 1)).alias("role"),
        template.unescape(F.substring_index(w, template.middle, -1)).alias("text"))))


def chat_report(turns: DataFrame, template: Template | None = None) -> DataFrame:
    """Digests of what the formatted conversations hold when read back."""
    template = template or Template()
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]),
                                       lambda s: template.unescape(s["text"])), "")
    read = read_chats(format_chats(turns, template), template).withColumn("learned", learned)
    said = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid")
