"""Removes word passages that an earlier document already has.

The 50-word windows of the corpus are the edges of a De Bruijn graph over
words. Paths without branches are compacted to one row each and settled by
joining their whole content; where paths branch, their single edges are joined.
Every removed range carries its document and place, and only the document's own
words are cut there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwise.llm import repeats, rolling

UNIT = repeats.Unit(width=50, part=12, of_words=True)


def branch_edges(docs: DataFrame, contents: DataFrame, unit: repeats.Unit) -> DataFrame:
    """The single windows of branching paths: (anchor, content, place in the
    path, window hash, first_doc, n_paths)."""
    def emit(codes, data, start, end, base, asked) -> pa.RecordBatch:
        n = asked.field("n").to_numpy(zero_copy_only=False).astype(np.int64)
        path = np.repeat(np.arange(len(n)), n)
        place = np.arange(len(path)) - np.repeat(np.cumsum(n) - n, n)
        first = (asked.field("start").to_numpy(zero_copy_only=False) + base)[path] + place
        edge = rolling.stretch_hash(rolling.prefix_sums(codes), first, first + unit.width)
        names = ["anchor", "content", "first_doc", "n_paths"]
        return pa.RecordBatch.from_arrays(
            [*[asked.field(x).take(pa.array(path)) for x in names], pa.array(place.astype(np.int32)),
             pa.array(edge.view(np.int64))], [*names, "place", "edge"])

    kind = dict(contents.dtypes)["first_doc"]
    return repeats.read_branches(
        docs, contents, emit, f"anchor long, content long, first_doc {kind}, n_paths long, place int, edge long", unit)


def earlier_ranges(docs: DataFrame, unit: repeats.Unit = UNIT) -> DataFrame:
    """(doc_id, digest, start, end): word ranges covered by windows that also
    start in a document with a smaller id. A null id has no order, so such
    documents neither lose words nor cost others any."""
    docs = docs.filter(F.col("doc_id").isNotNull())
    again = repeats.met_again(repeats.paths(docs, unit))
    whole = F.struct(F.col("start"), (F.col("start") + F.col("n") + unit.width - 1).alias("end"))
    straight = (again.filter(~F.col("branches") & (F.col("doc_id") > F.col("first_doc")))
                .select("doc_id", "digest", whole.alias("r")))

    contents = repeats.branch_contents(again)
    edges = branch_edges(docs, contents, unit)
    first = edges.groupBy("anchor", "edge").agg(F.min("first_doc").alias("edge_doc"), F.count("*").alias("n")).filter("n > 1")
    earlier = (edges.join(first, ["anchor", "edge"]).filter("edge_doc < first_doc")
               .groupBy("anchor", "content").agg(F.collect_set("place").alias("places")))
    known = contents.select("anchor", "content", F.col("first_doc").alias("content_doc")).join(
        earlier, ["anchor", "content"], "left")
    pieces = F.when(F.col("doc_id") > F.col("content_doc"), F.array(whole)).otherwise(
        F.transform("places", lambda p: F.struct((F.col("start") + p).alias("start"),
                                                 (F.col("start") + p + unit.width).alias("end"))))
    branching = (again.filter("branches").drop("first_doc").join(known, ["anchor", "content"])
                 .select("doc_id", "digest", F.explode(pieces).alias("r")))
    return straight.unionByName(branching).select("doc_id", "digest", "r.start", "r.end")


def remove_repeats(docs: DataFrame, unit: repeats.Unit = UNIT) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for each document; ``kept`` holds
    the words that stay, joined by single spaces.

    A null text has no words. Rows with the same id don't count as earlier
    than each other, so repeated rows stay alike.
    """
    def finish(batch: pa.RecordBatch, marks: Iterator[tuple]) -> pa.RecordBatch:
        n_words, n_removed, lengths, parts = [], [], [], []
        for _, covered, before, data, start, end in marks:
            removed = np.concatenate(([0], np.cumsum(covered)))[before]
            n_words.append(np.diff(before))
            n_removed.append(np.diff(removed))
            kept = np.flatnonzero(~covered)
            row = np.searchsorted(before, kept, "right") - 1
            follows = np.zeros(len(kept), bool)
            follows[1:] = row[1:] == row[:-1]
            # A word that follows another takes the byte before it as a space.
            low, high, text = start[kept] - follows, end[kept], data.copy()
            text[low[follows]] = 0x20
            inside = np.cumsum(np.bincount(low, minlength=len(data) + 1) - np.bincount(high, minlength=len(data) + 1))
            parts.append(text[inside[:len(data)] > 0])
            lengths.append(np.bincount(row, high - low, minlength=len(before) - 1).astype(np.int64))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), joined(n_words), joined(n_removed), text_array(lengths, parts)],
            ["doc_id", "n_words", "n_removed", "kept"])

    return repeats.remove_ranges(
        docs, earlier_ranges(docs, unit), finish,
        f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, n_removed long, kept string", unit)


def joined(parts: list[np.ndarray]) -> pa.Array:
    return pa.array(np.concatenate([np.zeros(0, np.int64), *parts]).astype(np.int64))


def text_array(lengths: list[np.ndarray], parts: list[np.ndarray], binary: bool = False) -> pa.Array:
    """Strings of the given byte lengths, cut from the parts in order."""
    offsets = np.concatenate(([0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *lengths])))).astype(np.int32)
    data = np.concatenate([np.zeros(0, np.uint8), *parts])
    return pa.Array.from_buffers(pa.binary() if binary else pa.string(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def repeats_report(docs: DataFrame) -> DataFrame:
    """One row per document: words, words removed, digest of what stays."""
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
