"""Alignment of two tokenizers' tokens over the same text.

A text's tokens end at ascending byte offsets in either vocabulary. Where a
token of A and one of B end together, the text is cut into groups; two tokens
whose bytes overlap are linked. Both follow from merging the two lists of ends.

The merge is cut along its diagonals: a binary search finds where the merged
list reaches a given length, so all pieces hold equally many ends, whatever the
texts' lengths. Each piece is merged for itself and emits its overlaps; ends
that two pieces share are stitched where the pieces meet.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dockwise.llm.bpe import byte_symbols
from dockwise.session import scratch_path

#: Merged ends in one piece, and bytes of text that are aligned at once.
PIECE = 1 << 17
SLICE_BYTES = 1 << 21

#: Linked pairs of ids whose counts every task holds; all others are joined.
COMMON_PAIRS = 1 << 20

#: How byte-level vocabularies of this family cut a text before they merge.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Letters that all versions of Unicode class alike, in runs short enough for
#: the fast encoder; other texts take the tokenizer file's own encoder.
UNUSUAL = re.compile("[ɐ-\U0010ffff]|\\S{500}|\\s{500}")


class Vocabularies:
    """Both tokenizers, and the bytes that each of their ids stands for."""

    def __init__(self, byte_level: str, pieces: bytes):
        byte_of = {symbol: b for b, symbol in byte_symbols().items()}
        vocab = json.loads(byte_level)["model"]["vocab"]
        self.careful = Tokenizer.from_str(byte_level)
        self.careful.encode_special_tokens = True
        names = {i: token for token, i in vocab.items()}
        special = {t["id"] for t in json.loads(byte_level)["added_tokens"]}
        self.bytes_a = [b"" if i in special else bytes(map(byte_of.__getitem__, names[i]))
                        for i in range(max(names) + 1)]
        ranks = {token: i for i, token in enumerate(self.bytes_a) if token}
        self.fast = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.model = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.bytes_b = [bytes([int(p[1:-1], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.model.id_to_piece, range(self.model.get_piece_size())))]
        self.length_a, self.length_b = (np.array(list(map(len, x))) for x in (self.bytes_a, self.bytes_b))
        # Each id as text, with the sign that follows it within and at the end of a group.
        self.written = [b"%d%c" % (i, sign) for signs, size in ((b",|", len(names)), (b",;", len(self.bytes_b)))
                        for i in range(size) for sign in signs]

    def encode(self, texts: list[str]) -> list[tuple[list[int], list[int]]]:
        """The ids of each text, empty where either side loses bytes of it."""
        out = []
        for text, b in zip(texts, self.model.encode(texts, num_threads=1)):
            spaced = " " + text
            a = (self.careful.encode(spaced, add_special_tokens=False).ids if UNUSUAL.search(text)
                 else self.fast.encode_ordinary(spaced))
            want = spaced.encode()
            whole = text and all(b"".join(map(of.__getitem__, ids)) == want
                                 for of, ids in ((self.bytes_a, a), (self.bytes_b, b)))
            out.append((a, b) if whole else ([], []))
        return out


def merge_cuts(a: np.ndarray, b: np.ndarray, piece: int) -> tuple[np.ndarray, np.ndarray]:
    """Where pieces of ``piece`` merged items begin in two ascending arrays, of
    equal items those of ``a`` first: one binary search per diagonal."""
    diagonal = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        ahead = a[middle] <= b[diagonal[open_] - middle - 1]
        low[open_[ahead]] = middle[ahead] + 1
        high[open_[~ahead]] = middle[~ahead]
    return low, diagonal - low


def overlaps(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place in a, place in b, cut) of all overlapping tokens, given where the
    tokens of both sides end; ``cut`` marks those that end together."""
    at_a, at_b = merge_cuts(a, b, piece)
    found, last = [], -1
    for a0, a1, b0, b1 in zip(at_a, at_a[1:], at_b, at_b[1:]):
        end = np.concatenate((a[a0:a1], b[b0:b1]))
        order = np.argsort(end, kind="stable")
        end, of_a = end[order], order < a1 - a0
        first = np.append(end[:1] != last, end[1:] != end[:-1])
        link_a = a0 + np.cumsum(of_a) - of_a
        link_b = b0 + np.cumsum(~of_a) - ~of_a
        cut = np.append(~first[1:], False)
        if not first[0]:
            found[-1][2][-1] = True  # the end that the piece before has too
        last = end[-1]
        found.append((link_a[first], link_b[first], cut[first]))
    none = np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (none, none, none.astype(bool))


@dataclass
class Aligned:
    """The tokens of some texts: ids, the text each belongs to, and its links."""

    ids: tuple[np.ndarray, np.ndarray]
    text: tuple[np.ndarray, np.ndarray]
    links: tuple[np.ndarray, np.ndarray, np.ndarray]

    def groups(self, vocabularies: Vocabularies, n_texts: int) -> list[bytes]:
        """The groups of each text, written as ``a1,a2|b1;a3|b2,b3``."""
        link_a, link_b, cut = self.links
        last_a, last_b = link_a[cut], link_b[cut]
        size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        # In the written order, all of a group's tokens of A come before those of B.
        place_a = np.arange(len(self.ids[0])) + np.repeat(last_b + 1 - size_b, size_a)
        place_b = np.arange(len(self.ids[1])) + np.repeat(last_a + 1, size_b)
        sign = [np.zeros(len(i), np.int64) for i in self.ids]
        sign[0][last_a], sign[1][last_b] = 1, 1
        written = np.empty(len(place_a) + len(place_b), np.int64)
        written[place_a] = 2 * self.ids[0] + sign[0]
        written[place_b] = 2 * (self.ids[1] + len(vocabularies.bytes_a)) + sign[1]
        ends = np.cumsum(sum(np.bincount(t, minlength=n_texts) for t in self.text))
        parts = list(map(vocabularies.written.__getitem__, written.tolist()))
        return [b"".join(parts[start:end])[:-1] for start, end in zip([0, *ends[:-1].tolist()], ends.tolist())]


def align(vocabularies: Vocabularies, texts: list[str]) -> Aligned:
    ids, text, ends = [], [], []
    encoded = vocabularies.encode(texts)
    for side, length in enumerate((vocabularies.length_a, vocabularies.length_b)):
        counts = [len(e[side]) for e in encoded]
        own = np.concatenate([np.zeros(0, np.int64), *(np.array(e[side], np.int64) for e in encoded)])
        ids.append(own)
        text.append(np.repeat(np.arange(len(texts)), counts))
        ends.append(np.cumsum(length[own]))
    return Aligned(tuple(ids), tuple(text), overlaps(*ends))


_loaded: dict[int, Vocabularies] = {}


def _vocabularies(content) -> Vocabularies:
    """The vocabularies, built once in each Python worker."""
    key = hash(content.value)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = Vocabularies(*content.value)
    return _loaded[key]


def tokenizer_files(spark: SparkSession, folder: str | None = None):
    """The content of both tokenizer files for the executors, which need not
    see the folder. It defaults to the one in TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, \
            open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return spark.sparkContext.broadcast((a.read(), b.read()))


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Rows of a batch with their texts, about ``SLICE_BYTES`` at a time."""
    texts = [t or "" for t in batch.column("text").to_pylist()]
    until = np.cumsum([len(t) for t in texts])
    start = 0
    while start < len(texts):
        done = until[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(until, done + SLICE_BYTES, "right")))
        yield batch.slice(start, end - start), texts[start:end]
        start = end


def aligned_groups(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """The documents with a column ``groups`` (string) instead of ``text``.

    Null and empty texts, and those whose bytes a tokenizer changes, have no
    groups: an empty string. Rows stand alone, so repeated ones come out alike;
    a column ``groups`` of the input is replaced.
    """
    content = tokenizer_files(docs.sparkSession, folder)
    kept = [c for c in docs.columns if c not in ("text", "groups")]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = _vocabularies(content)
        for batch in batches:
            for rows, texts in _slices(batch):
                groups = align(vocabularies, texts).groups(vocabularies, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in kept), pa.array([g.decode() for g in groups], pa.string())],
                    [*kept, "groups"])

    schema = docs.select(*kept, F.lit("").alias("groups")).schema
    return docs.select(*kept, "text").mapInArrow(write, schema)


def _lists(owner: np.ndarray, values: np.ndarray, n_rows: int) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=n_rows))))
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.astype(np.int32)))


def linked_pairs(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """One row per document: its counts, the digest of its groups, and the
    different pairs of linked ids (``a``, ``b``) with how often each occurs."""
    content = tokenizer_files(docs.sparkSession, folder)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = _vocabularies(content)
        size_a, size_b = len(vocabularies.bytes_a), len(vocabularies.bytes_b)
        for batch in batches:
            for rows, texts in _slices(batch):
                aligned, n = align(vocabularies, texts), len(texts)
                (ids_a, ids_b), (link_a, link_b, cut) = aligned.ids, aligned.links
                owner = aligned.text[0][link_a]
                pairs, times = np.unique((owner * size_a + ids_a[link_a]) * size_b + ids_b[link_b], return_counts=True)
                of = pairs // (size_a * size_b)
                digests = [hashlib.sha256(g).hexdigest() if g else "" for g in aligned.groups(vocabularies, n)]
                counts = [np.bincount(x, minlength=n) for x in (*aligned.text, owner[cut], owner)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("row"), rows.column("doc_id"), *map(pa.array, counts), pa.array(digests, pa.string()),
                     _lists(of, pairs // size_b % size_a, n), _lists(of, pairs % size_b, n), _lists(of, times, n)],
                    ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "a", "b", "times"])

    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        measure, f"row long, doc_id {dict(docs.dtypes)['doc_id']}, n_a long, n_b long, n_groups long, n_links long, "
                 "groups_sha256 string, a array<int>, b array<int>, times array<int>")


def _codes(batch: pa.RecordBatch) -> np.ndarray:
    """Both ids of each pair in one number, which sorts like the pair."""
    a, b = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("a", "b"))
    return a.astype(np.int64) << 32 | b


def pair_counts(linked: DataFrame) -> DataFrame:
    """(a, b, n): in how many documents each pair of ids is linked. Each task
    adds up its own documents first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            fresh, times = np.unique(_codes(batch), return_counts=True)
            code, place = np.unique(np.concatenate((code, fresh)), return_inverse=True)
            n = np.bincount(place, np.concatenate((n, times)), len(code)).astype(np.int64)
        for at in range(0, len(code), 1 << 16):
            part = slice(at, at + (1 << 16))
            yield pa.RecordBatch.from_arrays([pa.array((code[part] >> 32).astype(np.int32)),
                                              pa.array((code[part] & 0xFFFFFFFF).astype(np.int32)), pa.array(n[part])],
                                             ["a", "b", "n"])

    return linked.select("a", "b").mapInArrow(count, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def score_links(linked: DataFrame, counts: DataFrame, most: int = COMMON_PAIRS) -> DataFrame:
    """(row, n_best, count_sum) for each document: how many of its links have
    the highest count of their id of A, and the counts' sum over its links.

    Tasks look up the ``most`` commonest pairs in an array of fixed size; the
    links of rarer pairs are joined with their counts.
    """
    spark = linked.sparkSession
    best = counts.groupBy("a").agg(F.max("n").alias("best"))  # one row per id of the vocabulary
    common = (counts.join(F.broadcast(best), "a").orderBy(F.desc("n"), "a", "b").limit(most)
              .select("a", "b", "n", (F.col("n") == F.col("best")).alias("is_best")).toArrow().combine_chunks())
    known = (common["a"].to_numpy().astype(np.int64) << 32) | common["b"].to_numpy()
    order = np.argsort(known)
    table = spark.sparkContext.broadcast(
        (known[order], common["n"].to_numpy()[order], common["is_best"].to_numpy()[order].astype(np.int64)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, is_best = table.value
        for batch in batches:
            code, times = _codes(batch), batch.column("times").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            owner = np.repeat(np.arange(len(batch)), batch.column("a").value_lengths().to_numpy(zero_copy_only=False))
            at = np.searchsorted(known, code)
            at[at == len(known)] = 0
            found = known[at] == code if len(known) else np.zeros(len(code), bool)
            sums = []
            for value in (is_best, n):
                until = np.concatenate(([0], np.cumsum(np.where(found, value[at], 0) * times if len(known) else times * 0)))
                ends = np.cumsum(np.bincount(owner, minlength=len(batch)))
                sums.append(np.diff(until[ends], prepend=0))
            rare = ~found
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *map(pa.array, sums), _lists(owner[rare], code[rare] >> 32, len(batch)),
                 _lists(owner[rare], code[rare] & 0xFFFFFFFF, len(batch)), _lists(owner[rare], times[rare], len(batch))],
                ["row", "n_best", "count_sum", "a", "b", "times"])

    looked_up = linked.select("row", "a", "b", "times").mapInArrow(
        look_up, "row long, n_best long, count_sum long, a array<int>, b array<int>, times array<int>")
    if len(common) < most:  # all pairs are in the table
        return looked_up.select("row", "n_best", "count_sum")
    rare = looked_up.select("row", F.explode(F.arrays_zip("a", "b", "times")).alias("link")).select("row", "link.*")
    joined = rare.join(counts, ["a", "b"]).join(F.broadcast(best), "a").select(
        "row", F.when(F.col("n") == F.col("best"), F.col("times")).otherwise(0).cast("long").alias("n_best"),
        (F.col("n") * F.col("times")).alias("count_sum"))
    both = looked_up.select("row", "n_best", "count_sum").unionByName(joined)
    return both.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def alignment_report(docs: DataFrame, folder: str | None = None, most: int = COMMON_PAIRS) -> DataFrame:
    """Counts of tokens, groups and links of each document, how well its links
    agree with the corpus, and the digest of its groups.

    A text that is null or empty, or whose bytes a tokenizer changes, has no
    tokens. Repeated rows each count as a document and come out alike.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "alignment")
    linked_pairs(docs, folder).write.option("compression", "zstd").parquet(f"{path}/links")
    linked = spark.read.parquet(f"{path}/links")
    pair_counts(linked).write.parquet(f"{path}/pairs")
    scores = score_links(linked, spark.read.parquet(f"{path}/pairs"), most)
    return linked.join(scores, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
