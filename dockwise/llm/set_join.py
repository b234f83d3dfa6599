"""Groups of texts whose sets of word shingles are nearly equal.

All pairs of texts are found whose three-word shingles have a Jaccard similarity
of 0.9 or more. Two such texts share one of their rarest shingles, so the texts
that share one form a tree, which is small enough for a task or is split into
blocks. The nodes of a tree hold the OR of their texts' bitmaps and the range of
their sizes. Two trees are walked together from their roots; a pair of nodes is
left as soon as no texts below them can overlap enough. Long texts fill their
bitmaps; they are told apart by how many shingles fall into each of many bins.
Pairs of texts that remain are compared exactly, unless they are linked already.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwise.llm import rolling
from dockwise.operators.components import component_labels
from dockwise.session import scratch_path, shuffles_freed

WIDTH = 3

#: Texts link when this many hundredths of their shingles are common.
PERCENT = 90

#: Classes of shingles by whose counts common ones are told from rare ones.
#: They only order the shingles: results don't depend on them.
CLASSES = 1 << 18

#: Shingles of the texts that one block of a tree holds, and that are compared
#: at once: what bounds a task's memory.
BLOCK_SHINGLES = 1 << 20

#: 64-bit words of a bitmap, and children of a node. Beside the bits that shingles
#: set, each text has as many that shingles flip: every shingle that only one of two
#: texts has makes these differ in one bit at most, which also tells long texts apart.
BITMAP, FANOUT = 16, 8

#: Texts of more shingles than LONG also have the number of shingles in each of so
#: many bins (modulo 256): every shingle that only one of two texts has changes one
#: number by one at most, so the numbers' distance never exceeds that of the texts.
LONG, BINS = 1000, 2048

LOWER = rolling.BYTE_CODE.copy()
LOWER[ord("A"):ord("Z") + 1] = LOWER[ord("a"):ord("z") + 1]


def shingle_sets(text: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """By slice: first row, rows, and the different shingles as (row, hash), in
    this order. Fewer words than a shingle has are one shingle."""
    for first, end, data, offsets in rolling.slices(text):
        start, stop, before = rolling.word_bounds(data, offsets, rolling.PLAIN_WORDS)
        sums = rolling.prefix_sums(rolling.word_hashes(data, start, stop, LOWER))
        at, row = rolling.windows(before, WIDTH)
        n = np.diff(before)
        short = np.flatnonzero((n > 0) & (n < WIDTH))
        row = np.concatenate((row, short))
        shingle = np.concatenate((rolling.stretch_hash(sums, at, at + WIDTH),
                                  rolling.stretch_hash(sums, before[short], before[short + 1])))
        order = np.lexsort((shingle, row))
        row, shingle = row[order], shingle[order]
        fresh = np.ones(len(row), bool)
        fresh[1:] = (row[1:] != row[:-1]) | (shingle[1:] != shingle[:-1])
        yield first, end - first, row[fresh], shingle[fresh]


def class_counts(docs: DataFrame) -> np.ndarray:
    """How often each class of shingles occurs, over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES, np.int64)
        for batch in batches:
            for _, _, _, shingle in shingle_sets(batch.column(0)):
                total += np.bincount((shingle % np.uint64(CLASSES)).astype(np.int64), minlength=CLASSES)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(total[some])], ["k", "n"])

    found = docs.select("text").mapInArrow(count, "k int, n long").groupBy("k").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(CLASSES, np.int64)
    out[found["k"].to_numpy()] = found["n"].to_numpy()
    return out


def _named(docs: DataFrame) -> DataFrame:
    """(doc_id, name, text): ``name`` stands for the id and the text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", F.md5(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("?")), F.lit(" "), text))
                       .alias("name"), "text")


def described(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """One row per document: the digest, size, bitmap and (if it is long) bins of
    its shingle set, and its rarest shingles, one of which every text that links to
    it has as well."""
    rank = docs.sparkSession.sparkContext.broadcast(np.argsort(np.argsort(counts, kind="stable")).astype(np.int32))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, keys = np.zeros(len(batch), np.int64), np.zeros((len(batch), 2), np.uint64), []
            taken, bits = np.zeros(len(batch), np.int64), np.zeros((len(batch), 2 * BITMAP), np.uint64)
            bins: list[bytes | None] = [None] * len(batch)
            for first, n_rows, row, shingle in shingle_sets(batch.column("text")):
                size = np.bincount(row, minlength=n_rows)
                start = np.cumsum(size) - size
                rows = slice(first, first + n_rows)
                sizes[rows] = size
                bit = (shingle >> np.uint64(40)).astype(np.int64) % (64 * BITMAP)
                mask = np.uint64(1) << (bit % 64).astype(np.uint64)
                np.bitwise_or.at(bits[rows], (row, bit // 64), mask)
                np.bitwise_xor.at(bits[rows], (row, BITMAP + bit // 64), mask)
                for long in np.flatnonzero(size > LONG):
                    own = (shingle[start[long]:start[long] + size[long]] >> np.uint64(20)) % np.uint64(BINS)
                    bins[first + long] = np.bincount(own.astype(np.int64), minlength=BINS).astype(np.uint8).tobytes()
                for side, factor in enumerate((rolling.BASE, rolling.INVERSE)):
                    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(rolling.mix(shingle * factor), dtype=np.uint64)))
                    digests[rows, side] = sums[start + size] - sums[start]
                # A text that links to this one lacks a tenth of its shingles at most.
                need = np.where(size > 0, size - -(-size * PERCENT // 100) + 1, 0)
                order = np.lexsort((shingle, rank.value[(shingle % np.uint64(CLASSES)).astype(np.int64)], row))
                place = np.arange(len(row)) - start[row]
                keys.append(shingle[order][place < need[row]])
                taken[rows] = need
            offsets = pa.array(np.concatenate(([0], np.cumsum(taken))).astype(np.int32))
            chosen = pa.array(np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("row", "doc_id", "name")), pa.array(sizes),
                 *(pa.array([d.tobytes() for d in x], pa.binary()) for x in (digests, bits)), pa.array(bins, pa.binary()),
                 pa.ListArray.from_arrays(offsets, chosen)],
                ["row", "doc_id", "name", "n_shingles", "digest", "bits", "bins", "keys"])

    return _named(docs).select(F.monotonically_increasing_id().alias("row"), "*").mapInArrow(
        describe, f"row long, doc_id {dict(docs.dtypes)['doc_id']}, name string, n_shingles long, digest binary, "
                  "bits binary, bins binary, keys array<long>")


def shared_keys(entries: DataFrame) -> DataFrame:
    """(key, blocks) of the shingles that several sets have among their rarest,
    once for each group of sets, and into how many blocks the group is split."""
    groups = entries.groupBy("key").agg(
        F.count("*").alias("n"), F.sum("n_shingles").alias("size"), F.expr("bit_xor(xxhash64(node))").alias("members"),
        F.expr("bit_xor(xxhash64(node, 1))").alias("checked")).filter("n > 1")
    return groups.groupBy("n", "size", "members", "checked").agg(F.min("key").alias("key")).select(
        "key", F.ceil(F.col("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))


def in_blocks(members: DataFrame) -> DataFrame:
    """(node, tree, block) from (key, node, blocks): each set in all trees that
    it belongs to. A group of one block is joined with itself; of a larger one,
    each pair of blocks."""
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    spread = members.select("key", "node", block.alias("block"), F.explode(
        F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    return spread.select("node", F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("tree"),
                         "block")


@dataclass
class Level:
    """Nodes of one height: bitmaps, smallest and largest set, the least number
    of bits that a text below must share, and each node's children."""

    bits: np.ndarray
    low: np.ndarray
    high: np.ndarray
    need: np.ndarray
    first: np.ndarray
    children: np.ndarray


class Forest:
    """Signature trees over the sets of some groups, walked in pairs. Nodes
    whose sets all bear one label are not walked again."""

    def __init__(self, members: pa.Table):
        tree, block, size = (members[c].to_numpy() for c in ("tree", "block", "n_shingles"))
        self.rows = np.lexsort((size, block, tree))
        tree, block, self.size = tree[self.rows], block[self.rows], size[self.rows]
        bits = np.frombuffer(b"".join(members["bits"].to_pylist()), np.uint64).reshape(-1, 2 * BITMAP)[self.rows]
        bits, self.flipped = bits[:, :BITMAP], bits[:, BITMAP:]
        spare = self.size - -(-self.size * PERCENT // 100)
        none = np.zeros(0, np.int64)
        self.levels = [Level(bits, self.size, self.size, np.bitwise_count(bits).sum(1, dtype=np.int64) - spare, none, none)]
        root = np.cumsum(np.append(False, (tree[1:] != tree[:-1]) | (block[1:] != block[:-1])))
        of = root
        while len(of) > root[-1] + 1:
            below = self.levels[-1]
            position = np.arange(len(of)) - np.searchsorted(of, of)
            first = np.flatnonzero(position % FANOUT == 0)
            self.levels.append(Level(
                np.bitwise_or.reduceat(below.bits, first), np.minimum.reduceat(below.low, first),
                np.maximum.reduceat(below.high, first), np.minimum.reduceat(below.need, first),
                first, np.diff(np.append(first, len(of)))))
            of = of[first]
        # One root joins with itself; two blocks of a group with each other.
        heads = np.flatnonzero(np.append(True, root[1:] != root[:-1]))
        first = np.flatnonzero(np.append(True, tree[heads][1:] != tree[heads][:-1]))
        self.roots = first, np.append(first[1:], len(heads)) - 1
        self.label = np.arange(1, len(tree) + 1)
        bins = members["bins"].to_pylist() if "bins" in members.column_names else [None] * len(tree)
        bins = [bins[row] for row in self.rows]
        known = np.array([b is not None for b in bins])
        self.binned = np.where(known, np.cumsum(known) - 1, -1)
        self.bins = np.frombuffer(b"".join(b for b in bins if b is not None), np.uint8).reshape(-1, BINS)

    def walk(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of sets that can be similar, some at a time. Labels may change
        in between."""
        waiting = [(len(self.levels) - 1, *self.roots)]
        while waiting:
            height, p, q = waiting.pop()
            if len(p) > 1 << 13:
                waiting.append((height, p[1 << 13:], q[1 << 13:]))
                p, q = p[:1 << 13], q[:1 << 13]
            keep = self._may_link(height, p, q)
            p, q = p[keep], q[keep]
            if not height:
                different = np.bitwise_count(self.flipped[p] ^ self.flipped[q]).sum(1, dtype=np.int64)
                near = (100 + PERCENT) * different <= (100 - PERCENT) * (self.size[p] + self.size[q])
                p, q = p[near], q[near]
                near = self._bins_agree(p, q)
                yield p[near], q[near]
            elif len(p):
                level = self.levels[height]
                place, of = spread(np.zeros(len(p), np.int64), level.children[p] * level.children[q])
                a = level.first[p][of] + place // level.children[q][of]
                b = level.first[q][of] + place % level.children[q][of]
                half = (p != q)[of] | (a < b) | ((a == b) & (height > 1))
                waiting.append((height - 1, a[half], b[half]))

    def _bins_agree(self, p: np.ndarray, q: np.ndarray) -> np.ndarray:
        """Whether two texts can be similar by their bins, if both have any."""
        out = np.ones(len(p), bool)
        both = np.flatnonzero((self.binned[p] >= 0) & (self.binned[q] >= 0))
        for some in np.split(both, range(1 << 10, len(both), 1 << 10)):
            apart = self.bins[self.binned[p[some]]] - self.bins[self.binned[q[some]]]
            different = np.minimum(apart, -apart).sum(1, dtype=np.int64)
            out[some] = (100 + PERCENT) * different <= (100 - PERCENT) * (self.size[p[some]] + self.size[q[some]])
        return out

    def _may_link(self, height: int, p: np.ndarray, q: np.ndarray) -> np.ndarray:
        """Whether texts below two nodes can be similar and are not all linked."""
        level = self.levels[height]
        common = np.bitwise_count(level.bits[p] & level.bits[q]).sum(1, dtype=np.int64)
        low, high = self.label, self.label
        for above in self.levels[1:height + 1]:
            low, high = np.minimum.reduceat(low, above.first), np.maximum.reduceat(high, above.first)
        return ((common >= level.need[p]) & (common >= level.need[q])
                & (100 * level.high[p] >= PERCENT * level.low[q]) & (100 * level.high[q] >= PERCENT * level.low[p])
                & (np.minimum(low[p], low[q]) < np.maximum(high[p], high[q])))


class Linking:
    """Links similar texts. Linked ones bear one label: the place of their
    first one, counted from 1."""

    def __init__(self, label: np.ndarray, size: np.ndarray):
        self.label, self.size = label, size
        self.links: list[tuple[int, int]] = []

    def _similar(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the texts of each pair are similar enough."""
        raise NotImplementedError

    def _compare(self, a: np.ndarray, b: np.ndarray) -> None:
        """Compares texts exactly, each with one other at first, then with four
        times as many: most are soon linked and need no further comparison."""
        order = np.argsort(b, kind="stable")
        a, b, most = a[order], b[order], 1
        while len(a):
            now = np.arange(len(b)) - np.searchsorted(b, b) < most
            for left, right in zip(*(_portions(self.size[a[now]] + self.size[b[now]], x[now]) for x in (a, b))):
                similar = self._similar(left, right)
                self._link(left[similar], right[similar])
            rest = ~now & (self.label[a] != self.label[b])
            a, b, most = a[rest], b[rest], most * 4

    def _link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Gives linked texts one label: that of their first one, whose place
        it names, counted from 1."""
        label = self.label

        def first(x: int) -> int:
            while label[x] != x + 1:
                x = int(label[x]) - 1
            return x

        for x, y in zip(a.tolist(), b.tolist()):
            one, other = first(x), first(y)
            if one != other:
                label[max(one, other)] = min(one, other) + 1
                self.links.append((x, y))
        while (label[label - 1] != label).any():
            label[:] = label[label - 1]


class Comparison(Linking):
    """Compares the texts of a forest exactly, and links similar ones."""

    def __init__(self, members: pa.Table):
        self.forest = Forest(members)
        super().__init__(self.forest.label, self.forest.size)
        parts = [(first + row, shingle) for first, _, row, shingle in shingle_sets(members["text"].combine_chunks())]
        row, shingle = (np.concatenate(x) for x in zip(*parts))
        size = np.bincount(row, minlength=len(members))
        self.start = (np.cumsum(size) - size)[self.forest.rows]
        self.shingle = np.unique(shingle, return_inverse=True)[1]

    def linked_rows(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of rows that connect all texts which similar pairs connect."""
        for a, b in self.forest.walk():
            self._compare(a, b)
        a, b = np.array(self.links, np.int64).reshape(-1, 2).T
        return self.forest.rows[a], self.forest.rows[b]

    def _similar(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = []
        for side in (a, b):
            place, pair = spread(self.start[side], self.size[side])
            keys.append(pair << 32 | self.shingle[place])
        key = np.sort(np.concatenate(keys))
        common = np.bincount(key[1:][key[1:] == key[:-1]] >> 32, minlength=len(a))
        return 100 * common >= PERCENT * (self.size[a] + self.size[b] - common)


def spread(start: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of ranges given by start and length, and the range of each."""
    of = np.repeat(np.arange(len(n)), n)
    return np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n) + start[of], of


def _portions(size: np.ndarray, values: np.ndarray) -> list[np.ndarray]:
    """The values in portions whose sizes add up to about a block's."""
    return np.split(values, np.flatnonzero(np.diff(np.cumsum(size) // BLOCK_SHINGLES)) + 1)


def whole_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of sorted batches in portions, cut only between trees."""
    def portions(rows: pa.Table) -> Iterator[pa.Table]:
        tree = rows["tree"].to_numpy()
        first = np.flatnonzero(np.append(True, tree[1:] != tree[:-1]))
        size = np.add.reduceat(rows["n_shingles"].to_numpy(), first)
        starts = [p[0] for p in _portions(size, first)]
        for start, end in zip(starts, [*starts[1:], len(rows)]):
            yield rows.slice(start, end - start)

    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows])
        tree = held["tree"].to_numpy()
        last = int(np.searchsorted(tree, tree[-1]))
        if last:
            yield from portions(held.slice(0, last))
            held = held.slice(last)
    if held is not None:
        yield from portions(held)


def candidates(nodes: DataFrame) -> DataFrame:
    """The sets that may be similar to another one of their tree, judged by
    sizes and bitmaps alone, so that no other texts need to move."""
    entries = nodes.select("node", "n_shingles", F.explode("keys").alias("key"))
    members = in_blocks(entries.join(shared_keys(entries), "key"))
    return judged(members.join(nodes.select("node", "name", "n_shingles", "bits"), "node"))


def judged(members: DataFrame) -> DataFrame:
    """Those of the sets that may be similar to another one of their tree."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_trees(batches):
            forest = Forest(table)
            for a, b in forest.walk():
                forest.label[a] = forest.label[b] = 0
            kept = np.zeros(len(table), bool)
            kept[forest.rows[forest.label == 0]] = True
            yield from table.filter(pa.array(kept)).combine_chunks().to_batches()

    grouped = members.repartition("tree").sortWithinPartitions("tree")
    return grouped.mapInArrow(judge, members.schema)


def families(candidates: DataFrame) -> DataFrame:
    """(node, tree, block) of the candidates in new trees: those of trees that
    share sets are put together, so that each text moves once, or once for each
    block of a family that is too large for one."""
    first = candidates.groupBy("tree").agg(F.min("node").alias("b"))
    labels = component_labels(candidates.join(first, "tree").select(F.col("node").alias("a"), "b"))
    sized = labels.join(candidates.select("node", "n_shingles").distinct(), "node")
    blocks = sized.groupBy("label").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    return in_blocks(sized.join(blocks, "label").select(F.col("label").alias("key"), "node", "blocks"))


def similar_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Links (a, b) that connect the sets which pairs of similar ones connect."""
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "set-trees")
    candidates(nodes).write.parquet(f"{path}/by-bits")
    found = spark.read.parquet(f"{path}/by-bits")
    sets = nodes.select("node", "name", "n_shingles", "bits", "bins")
    judged(families(found).join(sets, "node")).write.parquet(f"{path}/by-bins")
    found = spark.read.parquet(f"{path}/by-bins")
    members = families(found).join(sets, "node").join(_named(docs).select("name", "text"), "name").drop("name")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_trees(batches):
            a, b = Comparison(table).linked_rows()
            yield pa.RecordBatch.from_arrays([pa.array(table["node"].to_numpy()[x]) for x in (a, b)], ["a", "b"])

    return members.repartition("tree").sortWithinPartitions("tree").mapInArrow(link, "a long, b long")


def similar_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id): the size of each document's shingle
    set and the smallest id that it reaches by links.

    Null texts and those without words have no shingles and link with nothing.
    Repeated rows and texts link like others; a row without an id lends its
    (null) id only to a group in which nobody has one.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "shingle-sets")
    with shuffles_freed(spark):
        described(docs, class_counts(docs)).write.parquet(path)
        stored = spark.read.parquet(path)
        firsts = stored.filter("n_shingles > 0").groupBy("digest").agg(F.min("row").alias("node"), F.min("doc_id").alias("least"))
        nodes = stored.join(firsts.select(F.col("node").alias("row")), "row").select(
            F.col("row").alias("node"), "name", "n_shingles", "bits", "bins", "keys")
        labels = component_labels(similar_sets(docs, nodes))
    labelled = firsts.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    ids = labelled.groupBy("label").agg(F.min("least").alias("component_id"))
    by_digest = labelled.join(ids, "label").select("digest", "component_id")
    return stored.join(by_digest, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
        .alias("component_id"))
