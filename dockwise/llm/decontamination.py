"""Finds benchmark passages in documents by a prefix-filtered join.

Every benchmark item is cut into windows of 13 words (a shorter item is one
window). Containment needs all words of a window, so its rarest word is a
sufficient prefix: only places where a document has that word are looked at.
The word's place in the window bounds where an occurrence can start and end,
and the whole window is compared there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from dockwise.llm import rolling
from dockwise.session import checkpoint_root

WINDOW = 13

#: Benchmark windows that one pass over the documents takes along. A larger
#: benchmark takes several passes, so what executors hold stays bounded.
BLOCK_WINDOWS = 1 << 19

#: A word is made of digits, letters and everything beyond ASCII.
WORD_BYTES = rolling.byte_classes(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))

#: Capital ASCII letters have the code of their small ones.
LOWER_CODE = rolling.BYTE_CODE.copy()
LOWER_CODE[0x41:0x5B] = LOWER_CODE[0x61:0x7B]

MARKS = "n_words long, hit array<struct<start:int,end:int>>, items array<string>"


@dataclass
class Block:
    """Windows of some benchmark items as parallel arrays."""

    item: np.ndarray    # place in ``names``
    length: np.ndarray
    digest: np.ndarray  # of the whole window
    words: np.ndarray   # word hashes, one row of WINDOW (0 beyond the length)
    names: list[str]

    def keyed(self, counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The windows' order by rarest word, that word, and its place."""
        vocabulary, inverse = np.unique(self.words, return_inverse=True)
        rarity = np.array([counts.get(int(w), 0) for w in vocabulary.view(np.int64)])[inverse.reshape(self.words.shape)]
        rarity[np.arange(WINDOW) >= self.length[:, None]] = np.iinfo(np.int64).max
        place = rarity.argmin(axis=1)
        key = self.words[np.arange(len(place)), place]
        order = np.argsort(key, kind="stable")
        return order, key[order], place[order]


def _words(text: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, word hashes, words before each row) by slice."""
    for first, end, data, offsets in rolling.slices(text):
        start, stop, before = rolling.word_bounds(data, offsets, WORD_BYTES)
        yield first, end, rolling.word_hashes(data, start, stop, LOWER_CODE), before


def _blocks(benchmark: DataFrame) -> Iterator[Block]:
    """The benchmark's windows, at most about BLOCK_WINDOWS at once."""
    parts: list[tuple] = []
    names: list[str] = []

    def close() -> Block:
        item, length, digest, words = (np.concatenate(x) for x in zip(*parts))
        return Block(item, length, digest, words, list(names))

    def rows() -> Iterator[Row]:
        yield from (benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
                    .dropna().distinct().toLocalIterator())

    for row in rows():
        for _, _, hashes, _ in _words(pa.array([row.text])):
            if not len(hashes):
                continue
            length = min(WINDOW, len(hashes))
            first = np.arange(len(hashes) - length + 1)
            words = np.zeros((len(first), WINDOW), np.uint64)
            words[:, :length] = np.lib.stride_tricks.sliding_window_view(hashes, length)
            digest = rolling.stretch_hash(rolling.prefix_sums(hashes), first, first + length)
            parts.append((np.full(len(first), len(names)), np.full(len(first), length), digest, words))
            names.append(row.item)
        if sum(len(p[0]) for p in parts) >= BLOCK_WINDOWS:
            yield close()
            parts.clear()
            names.clear()
    if parts:
        yield close()


def _word_counts(docs: DataFrame, block: Block) -> dict[int, int]:
    """How often the block's words occur in all documents."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(np.unique(block.words))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            for _, _, hashes, _ in _words(batch.column(0)):
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                total += np.bincount(at[known[at] == hashes], minlength=len(known))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(known[seen].view(np.int64)), pa.array(total[seen])], ["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r.word: r.n for r in counts.collect()}


def mark_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(row, n_words, hit, items) for each document.

    ``hit`` lists the word ranges that benchmark windows cover (disjoint, in
    order within a pass), ``items`` the ids of items found, ``row`` all columns
    of the document. Null texts have no words; benchmark rows with a null id or
    text, and items without words, are ignored; an item given twice counts once.
    """
    spark = docs.sparkSession
    marked = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.lit(0).cast("long").alias("n_words"),
                         F.array().cast("array<struct<start:int,end:int>>").alias("hit"),
                         F.array().cast("array<string>").alias("items"))
    for number, block in enumerate(_blocks(benchmark)):
        if number:
            checkpoint_root(spark)
            marked = marked.checkpoint()
        order, key, place = block.keyed(_word_counts(docs, block))
        shared = spark.sparkContext.broadcast(
            (key, place, block.length[order], block.digest[order], block.item[order], block.names))
        marked = marked.mapInArrow(lambda batches, shared=shared: _mark(batches, *shared.value), marked.schema)
    return marked


def _mark(batches: Iterator[pa.RecordBatch], key: np.ndarray, place: np.ndarray, length: np.ndarray,
          digest: np.ndarray, item: np.ndarray, names: list[str]) -> Iterator[pa.RecordBatch]:
    """Adds one block's hits to the marks of each document."""
    some = np.zeros(1 << 16, bool)  # a quick test that most words fail
    some[key & np.uint64(0xFFFF)] = True
    for batch in batches:
        row = batch.column("row")
        n_words, hits, items = [], batch.column("hit").to_pylist(), batch.column("items").to_pylist()
        for first, _, hashes, before in _words(row.field("text")):
            n_words.append(np.diff(before))
            at = np.flatnonzero(some[hashes & np.uint64(0xFFFF)])
            low, high = np.searchsorted(key, hashes[at], "left"), np.searchsorted(key, hashes[at], "right")
            many = high - low
            window = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
            at = np.repeat(at, many)
            doc = np.searchsorted(before, at, "right") - 1
            start = at - place[window]
            end = start + length[window]
            fits = (start >= before[doc]) & (end <= before[doc + 1])
            window, doc, start, end = window[fits], doc[fits], start[fits], end[fits]
            same = rolling.stretch_hash(rolling.prefix_sums(hashes), start, end) == digest[window]
            window, doc, start, end = window[same], doc[same], start[same], end[same]
            for d, i in np.unique(np.stack([doc, item[window]], 1), axis=0):
                items[first + d].append(names[i])
            for d, s, e in zip(*covered(doc, start, end)):
                hits[first + d].append({"start": s - before[d], "end": e - before[d]})
        yield pa.RecordBatch.from_arrays(
            [row, pa.array(np.concatenate([np.zeros(0, np.int64), *n_words])),
             pa.array(hits, batch.schema.field("hit").type), pa.array(items, batch.schema.field("items").type)],
            ["row", "n_words", "hit", "items"])


def covered(row: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merges overlapping ranges of equal rows; ranges of different rows never
    overlap. Returns (row, start, end) in order."""
    order = np.argsort(start, kind="stable")
    row, start, end = row[order], start[order], np.maximum.accumulate(end[order]) if len(end) else end
    fresh = np.ones(len(start), bool)
    fresh[1:] = (start[1:] > end[:-1]) | (row[1:] != row[:-1])
    heads = np.flatnonzero(fresh)
    return row[heads], start[heads], end[np.append(heads[1:], len(end))[:len(heads)] - 1]


def _judged(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Adds ``n_hit`` and ``contaminated``: at least one word in 20 is hit."""
    def merge(acc, r):
        return F.struct(F.greatest(acc["upto"], r["end"]).alias("upto"), (
            acc["n"] + F.greatest(r["end"] - F.greatest(acc["upto"], r["start"]), F.lit(0))).alias("n"))

    hit = F.aggregate(F.sort_array("hit"), F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n")), merge,
                      lambda acc: acc["n"].cast("long"))
    return (mark_contamination(docs, benchmark).withColumn("n_hit", hit)
            .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))))


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: words, words hit, items found and the verdict."""
    items = F.array_sort(F.array_distinct("items"))
    return _judged(docs.select("doc_id", "text"), benchmark).select(
        "row.doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), "contaminated")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their own columns."""
    return _judged(docs, benchmark).filter(~F.col("contaminated")).select("row.*")
