"""Repeated windows of a corpus, found without comparing all windows.

A window is ``width`` consecutive items (words or bytes) of one document. The
part of a window with the smallest hash is its anchor, so equal windows have
equal anchors. Consecutive windows that share an anchor form a *path*, one row
instead of dozens. An anchor met twice or more is *straight* if all its paths
read the same, which settles their windows at once; otherwise it *branches*,
and its windows are compared one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwise.llm import rolling
from dockwise.session import scratch_path

#: Items of one text that are searched for anchors at once.
BLOCK_ITEMS = 1 << 23
PLACE = np.uint64((1 << 24) - 1)

PATH_SCHEMA = "doc_id {id}, digest long, start int, n int, anchor long, content long"


@dataclass(frozen=True)
class Unit:
    """What windows consist of: ``width`` items with anchors of ``part``."""

    width: int
    part: int
    of_words: bool

    def items(self, text: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """By slice: first row, item codes, items before each row, the bytes,
        and each item's start and end in them."""
        for first, _, data, offsets in rolling.slices(text):
            if self.of_words:
                start, end, before = rolling.word_bounds(data, offsets, rolling.PLAIN_WORDS)
                yield first, rolling.word_hashes(data, start, end), before, data, start, end
            else:
                place = np.arange(len(data))
                yield first, rolling.BYTE_CODE[data], offsets, data, place, place + 1


def _paths(codes: np.ndarray, before: np.ndarray, unit: Unit) -> tuple[np.ndarray, ...]:
    """(row, first item, windows, anchor, content) of all paths of a slice."""
    if len(codes) > BLOCK_ITEMS:  # a single long text
        step = BLOCK_ITEMS - unit.width + 1
        blocks = []
        for at in range(0, len(codes) - unit.width + 1, step):
            part = codes[at:at + BLOCK_ITEMS]
            row, first, *rest = _paths(part, np.array([0, len(part)]), unit)
            blocks.append((row, first + at, *rest))
        return tuple(np.concatenate(x) for x in zip(*blocks))
    first, row = rolling.windows(before, unit.width)
    if not len(first):
        return (first, first, first, *[np.zeros(0, np.uint64)] * 2)
    sums = rolling.prefix_sums(codes)
    at = np.arange(len(codes) - unit.part + 1)
    part = rolling.stretch_hash(sums, at, at + unit.part)
    # Of equal parts the leftmost counts, so the place stands below the hash.
    least = rolling.sliding_minimum((part & ~PLACE) | at.astype(np.uint64), unit.width - unit.part + 1)
    place = (least[first] & PLACE).astype(np.int64)
    fresh = np.ones(len(first), bool)
    fresh[1:] = (place[1:] != place[:-1]) | (row[1:] != row[:-1])
    head = np.flatnonzero(fresh)
    n = np.diff(np.append(head, len(first)))
    start = first[head]
    return (row[head], start, n, part[place[head]],
            rolling.stretch_hash(sums, start, start + n + unit.width - 1))


def keyed(docs: DataFrame) -> DataFrame:
    """(doc_id, digest, text): rows with equal keys hold equal texts."""
    return docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("digest"), "text")


def paths(docs: DataFrame, unit: Unit) -> DataFrame:
    """All paths of all documents; see the module's description."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, codes, before, *_ in unit.items(batch.column("text")):
                row, start, n, anchor, content = _paths(codes, before, unit)
                row_place = pa.array(row + first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(row_place), batch.column("digest").take(row_place),
                     pa.array((start - before[row]).astype(np.int32)), pa.array(n.astype(np.int32)),
                     pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))],
                    ["doc_id", "digest", "start", "n", "anchor", "content"])

    return keyed(docs).mapInArrow(find, PATH_SCHEMA.format(id=dict(docs.dtypes)["doc_id"]))


def met_again(found: DataFrame) -> DataFrame:
    """The paths whose anchor occurs twice or more, with the anchor's first
    document (``first_doc``) and whether it branches.

    Copies are combined before the first shuffle. The anchors met again are few
    and are written to the session's shared folder first: as both sides of the
    join are then plain scans, Spark can split anchors that many documents
    share. The result is read several times, so it is written there too.
    """
    spark = found.sparkSession
    anchors, again = scratch_path(spark, "repeated-anchors"), scratch_path(spark, "repeated-paths")
    (found.groupBy("anchor")
     .agg(F.count("*").alias("n_paths"), F.min("doc_id").alias("first_doc"),
          F.min("content").alias("lowest"), F.max("content").alias("highest"))
     .filter("n_paths > 1")
     .select("anchor", "first_doc", (F.col("lowest") != F.col("highest")).alias("branches"))
     .write.parquet(anchors))
    found.join(spark.read.parquet(anchors), "anchor").write.parquet(again)
    return spark.read.parquet(again)


def branch_contents(again: DataFrame) -> DataFrame:
    """One row per different content of a branching anchor: how often and in
    which document first it occurs, and one place (``at``) to read it from."""
    return (again.filter("branches").groupBy("anchor", "content")
            .agg(F.count("*").alias("n_paths"), F.min("doc_id").alias("first_doc"),
                 F.min(F.struct("doc_id", "digest", "start", "n")).alias("at")))


def read_branches(docs: DataFrame, contents: DataFrame, emit: Callable, schema: str, unit: Unit) -> DataFrame:
    """Reads the texts that ``contents`` point at and calls
    ``emit(codes, bytes, start, end, first item, asked)`` for each."""
    asked = (contents.groupBy(F.col("at.doc_id").alias("id"), F.col("at.digest").alias("text_digest"))
             .agg(F.collect_list(F.struct("at.start", "at.n", "anchor", "content", "first_doc", "n_paths")).alias("asked")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("asked")
            lists = wanted.flatten()
            bounds = np.concatenate(([0], np.cumsum(wanted.value_lengths().to_numpy(zero_copy_only=False))))
            for first, codes, before, data, start, end in unit.items(batch.column("text")):
                low, high = bounds[first], bounds[first + len(before) - 1]
                row = np.searchsorted(bounds[first:first + len(before)], np.arange(low, high), "right") - 1
                yield emit(codes, data, start, end, before[row], lists.slice(low, high - low))

    texts = keyed(docs)
    joined = texts.join(asked, texts["doc_id"].eqNullSafe(asked["id"]) & (texts["digest"] == asked["text_digest"]))
    return joined.select("text", "asked").mapInArrow(read, schema)


def remove_ranges(docs: DataFrame, ranges: DataFrame, finish: Callable, schema: str, unit: Unit) -> DataFrame:
    """Calls ``finish(batch, marks)`` for batches of whole documents, where
    ``marks`` yields (first row, covered, items before each row, bytes, start,
    end) by slice and ``covered`` tells for each item whether one of
    ``ranges`` (doc_id, digest, start, end) holds it. No document is lost."""
    by_doc = (ranges.groupBy(F.col("doc_id").alias("id"), F.col("digest").alias("text_digest"))
              .agg(F.collect_list(F.struct("start", "end")).alias("ranges")))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield finish(batch, _covered_items(batch, unit))

    texts = keyed(docs)
    joined = texts.join(by_doc, texts["doc_id"].eqNullSafe(by_doc["id"]) & (texts["digest"] == by_doc["text_digest"]), "left")
    return joined.select("doc_id", "text", "ranges").mapInArrow(apply, schema)


def _covered_items(batch: pa.RecordBatch, unit: Unit) -> Iterator[tuple]:
    ranges = batch.column("ranges")
    flat = ranges.flatten()
    low_all, high_all = (flat.field(f).to_numpy(zero_copy_only=False).astype(np.int64) for f in ("start", "end"))
    count = ranges.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    bounds = np.concatenate(([0], np.cumsum(count)))
    for first, codes, before, data, start, end in unit.items(batch.column("text")):
        rows = len(before) - 1
        part = slice(bounds[first], bounds[first + rows])
        base = np.repeat(before[:-1], count[first:first + rows])
        depth = np.bincount(low_all[part] + base, minlength=len(codes) + 1).astype(np.int64)
        depth -= np.bincount(high_all[part] + base, minlength=len(codes) + 1)
        yield first, np.cumsum(depth)[:len(codes)] > 0, before, data, start, end
