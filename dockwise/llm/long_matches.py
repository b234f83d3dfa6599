"""Marks long byte strings that occur more than once, with a run-length index.

Strings of 200 bytes are grouped by anchor (see :mod:`dockwise.llm.repeats`).
Groups whose texts differ are put into blocks. A block's suffixes are sorted
into its Burrows-Wheeler transform, of which only the ends of equal-letter runs
are kept, each with the length that its suffix shares with its neighbour.
Streaming over the text, every other length follows from the last sample: one
letter further it is one less. Places with 200 or more are repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwise.llm import repeats
from dockwise.llm.substring_dedup import branch_edges, joined, text_array

UNIT = repeats.Unit(width=200, part=32, of_words=False)

#: Bytes of text in one index, unless a single group is larger.
BLOCK_BYTES = 1 << 20

#: Different texts around one anchor that an index takes in.
CROWD = 20_000

#: Ends every text in an index; the byte never occurs in UTF-8.
END = 0xFF


#: Letters that the first sort compares at once.
LETTERS = 5


class RunLengthIndex:
    """The run ends of a text's Burrows-Wheeler transform as samples.

    ``text`` consists of parts that END closes; shared lengths stop there.
    Strings up to ``longest`` are told apart, and those under ``least`` count
    as not shared at all, which spares measuring them.
    """

    def __init__(self, text: np.ndarray, longest: int, least: int = 1):
        n = len(text)
        self.size = n
        stop = np.flatnonzero(text == END)
        room = np.repeat(stop, np.diff(stop, prepend=-1)) - np.arange(n)
        levels, order = self._sorted(text, longest)
        before = text[order - 1]  # the transform; the text is a cycle here
        change = before[1:] != before[:-1]
        # Closed parts are separate texts, so runs of END hold no neighbours.
        change |= (before[1:] == END)
        heads = np.flatnonzero(np.append(True, change))
        tails = np.flatnonzero(np.append(change, True))
        self.samples = [self._sampled(text, order, at, side, levels, room, least)
                        for at, side in ((heads, -1), (tails, 1))]

    @staticmethod
    def _sorted(text: np.ndarray, longest: int) -> tuple[list[tuple[int, np.ndarray]], np.ndarray]:
        """(length, rank of each suffix by so many letters), the length doubling
        up to ``longest``, and the suffixes' order."""
        n = len(text)
        bits = n.bit_length()
        place = np.arange(n, dtype=np.uint64)
        padded = np.append(text, np.zeros(LETTERS, np.uint8)).astype(np.uint64)
        key = np.zeros(n, np.uint64)
        for i in range(LETTERS):
            key = key << np.uint64(8) | padded[i:n + i]
        width, size, levels = LETTERS, 8 * LETTERS, []
        while True:
            if size + bits <= 64:  # key and place fit one number, which sorts much faster
                both = np.sort(key << np.uint64(bits) | place)
                order, ranked = (both & np.uint64((1 << bits) - 1)).astype(np.int64), both >> np.uint64(bits)
            else:
                order = np.argsort(key)
                ranked = key[order]
            rank = np.empty(n, np.uint64)
            rank[order] = np.cumsum(np.append(True, ranked[1:] != ranked[:-1]))
            levels.append((width, rank))
            if width >= longest:
                return levels, order
            size = 2 * bits
            key = rank << np.uint64(bits)
            key[:-width] |= rank[width:]
            width *= 2

    @staticmethod
    def _sampled(text: np.ndarray, order: np.ndarray, at: np.ndarray, side: int, levels: list,
                 room: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Text places of the run ends, in order, with their shared lengths."""
        last = len(order) - 1
        has = (at + side >= 0) & (at + side <= last)
        place, other = order[at], order[np.where(has, at + side, at)]

        def equal(rank: np.ndarray, some: np.ndarray, ahead: np.ndarray | int) -> np.ndarray:
            return rank[np.minimum(place[some] + ahead, last)] == rank[np.minimum(other[some] + ahead, last)]

        some = np.flatnonzero(has)
        if fitting := [x for x in levels if x[0] <= least]:
            width, rank = fitting[-1]
            some = some[equal(rank, some, 0)]
            some = some[equal(rank, some, least - width)]
        length = np.zeros(len(some), np.int64)
        for width, rank in reversed(levels):
            length += np.where(equal(rank, some, length), width, 0)
        for _ in range(LETTERS - 1):
            length += equal(text, some, length)
        shared = np.zeros(len(place), np.int64)
        shared[some] = np.minimum(length, np.minimum(room[place[some]], room[other[some]]))
        by_place = np.argsort(place)
        return place[by_place], shared[by_place]

    def matching_lengths(self) -> np.ndarray:
        """For each place, the length of the longest string from there that
        also starts elsewhere, streamed from the samples."""
        longest, here = np.zeros(self.size, np.int64), np.arange(self.size)
        for place, shared in self.samples:
            last = np.full(self.size, -1)
            last[place] = np.arange(len(place))
            last = np.maximum.accumulate(last)
            length = np.where(last >= 0, shared[last] + place[last] - here, 0)
            longest = np.maximum(longest, length)
        return longest


def _repeated(anchor: np.ndarray, content: np.ndarray, n: np.ndarray, segments: list[bytes], width: int) -> pa.RecordBatch:
    """The repeated windows of some paths as ranges of places in the path."""
    text = np.frombuffer(b"".join(s + bytes([END]) for s in segments), np.uint8)
    size = n + width
    begin = np.cumsum(size) - size
    lengths = RunLengthIndex(text, 2 * width, width).matching_lengths()
    again = np.concatenate(([False], lengths >= width, [False]))
    low, high = np.flatnonzero(again[1:] & ~again[:-1]), np.flatnonzero(again[:-1] & ~again[1:])
    path = np.searchsorted(begin, low, "right") - 1
    return pa.RecordBatch.from_arrays(
        [pa.array(anchor[path]), pa.array(content[path]), pa.array((low - begin[path]).astype(np.int32)),
         pa.array((high - begin[path]).astype(np.int32))], ["anchor", "content", "low", "high"])


def branch_matches(docs: DataFrame, contents: DataFrame, unit: repeats.Unit) -> DataFrame:
    """(anchor, content, low, high): windows of branching paths that occur in
    another path, by index blocks of whole anchor groups."""
    def emit(codes, data, start, end, base, asked) -> pa.RecordBatch:
        n = asked.field("n").to_numpy(zero_copy_only=False)
        first = asked.field("start").to_numpy(zero_copy_only=False) + base
        return pa.RecordBatch.from_arrays(
            [asked.field("anchor"), asked.field("content"), asked.field("n"),
             pa.array([data[a:a + k + unit.width - 1].tobytes() for a, k in zip(first, n)], pa.binary())],
            ["anchor", "content", "n", "segment"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def flush(rows: pa.Table) -> pa.RecordBatch:
            anchor, content, n = (rows.column(c).to_numpy() for c in ("anchor", "content", "n"))
            return _repeated(anchor, content, n.astype(np.int64), rows.column("segment").to_pylist(), unit.width)

        for batch in batches:
            for at in range(0, len(batch), 1000):
                held.append(batch.slice(at, 1000))
                if sum(x.column("n").to_numpy().sum() + len(x) * unit.width for x in held) < BLOCK_BYTES:
                    continue
                rows = pa.Table.from_batches(held)
                anchors = rows.column("anchor").to_numpy()
                whole = int(np.searchsorted(anchors, anchors[-1]))  # the last group may go on
                if whole:
                    yield flush(rows.slice(0, whole))
                    held = rows.slice(whole).to_batches()
        if held:
            yield flush(pa.Table.from_batches(held))

    segments = repeats.read_branches(docs, contents, emit, "anchor long, content long, n int, segment binary", unit)
    return (segments.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(index, "anchor long, content long, low int, high int"))


def crowd_matches(docs: DataFrame, contents: DataFrame, unit: repeats.Unit) -> DataFrame:
    """The same as :func:`branch_matches` for groups too large for one task:
    their strings meet one by one in an aggregate."""
    edges = branch_edges(docs, contents, unit)
    again = edges.groupBy("anchor", "edge").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    return edges.join(again, ["anchor", "edge"]).select(
        "anchor", "content", F.col("place").alias("low"), (F.col("place") + 1).alias("high"))


def repeated_ranges(docs: DataFrame, unit: repeats.Unit = UNIT) -> DataFrame:
    """(doc_id, digest, start, end): byte ranges covered by strings of the
    unit's width that also start anywhere else, in the same document too."""
    again = repeats.met_again(repeats.paths(docs, unit))
    end = F.col("start") + F.col("n") + unit.width - 1
    straight = again.filter(~F.col("branches")).select("doc_id", "digest", "start", end.alias("end"))

    contents = repeats.branch_contents(again)
    crowds = contents.groupBy("anchor").agg(F.count("*").alias("n")).filter(F.col("n") > CROWD).select("anchor")
    matches = (branch_matches(docs, contents.join(crowds, "anchor", "left_anti"), unit)
               .unionByName(crowd_matches(docs, contents.join(crowds, "anchor", "left_semi"), unit))
               .groupBy("anchor", "content")
               .agg(F.collect_list(F.struct("low", "high")).alias("matches")))
    known = contents.select("anchor", "content", (F.col("n_paths") > 1).alias("copied")).join(
        matches, ["anchor", "content"], "left")
    pieces = F.when(F.col("copied"), F.array(F.struct("start", end.alias("end")))).otherwise(
        F.transform("matches", lambda m: F.struct((F.col("start") + m["low"]).alias("start"),
                                                  (F.col("start") + m["high"] + unit.width - 1).alias("end"))))
    branching = (again.filter("branches").join(known, ["anchor", "content"])
                 .select("doc_id", "digest", F.explode(pieces).alias("r")))
    return straight.unionByName(branching.select("doc_id", "digest", "r.start", "r.end"))


def remove_matches(docs: DataFrame, unit: repeats.Unit = UNIT) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for each document; ``kept``
    holds the remaining bytes. Null text counts as empty; a repeated row is a
    further occurrence of its whole text."""
    def finish(batch: pa.RecordBatch, marks: Iterator[tuple]) -> pa.RecordBatch:
        n_bytes, n_removed, n_spans, parts = [], [], [], []
        for _, covered, before, data, _, _ in marks:
            heads = covered.copy()
            heads[1:] &= ~covered[:-1]
            first = before[:-1][np.diff(before) > 0]
            heads[first] = covered[first]
            n_bytes.append(np.diff(before))
            n_removed.append(np.diff(np.concatenate(([0], np.cumsum(covered)))[before]))
            n_spans.append(np.diff(np.concatenate(([0], np.cumsum(heads)))[before]))
            parts.append(data[~covered])
        kept = [a - b for a, b in zip(n_bytes, n_removed)]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), joined(n_bytes), joined(n_removed), joined(n_spans), text_array(kept, parts, True)],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return repeats.remove_ranges(
        docs, repeated_ranges(docs, unit), finish,
        f"doc_id {dict(docs.dtypes)['doc_id']}, n_bytes long, n_removed long, n_spans long, kept binary", unit)


def matches_report(docs: DataFrame) -> DataFrame:
    """One row per document: bytes, bytes and runs removed, digest of the rest."""
    return remove_matches(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
