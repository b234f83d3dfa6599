"""Near-duplicate groups by consistent weighted sampling.

A text is a bag of five-word shingles with TF-IDF weights: how often the text has
a shingle, times the logarithm of how few documents have it. Improved consistent
weighted sampling draws shingles such that two texts draw the same one with the
probability of their weighted Jaccard similarity. Bands of draws bring texts
together, and in each band's bucket they are compared with one of them. This links
most texts. Two similar texts also share one of their rarest shingles: of the texts
that share one and are not linked yet, those whose draws agree with another one's
often enough form families. Each family is compared in one task, or in one for each
pair of its blocks, and only links leave the task. Linked texts form groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwise.llm import rolling
from dockwise.llm.set_join import Linking, families, in_blocks, spread, whole_trees
from dockwise.operators.components import component_labels
from dockwise.session import scratch_path, shuffles_freed

SHINGLE = 5
SIMILARITY = 0.8

#: Texts of similarity s share a band with probability 1 - (1 - s^3)^10:
#: 0.9992 at 0.8, 0.03 at 0.15.
BANDS, DRAWS = 10, 3

#: A shingle that one document in so many has weighs 2, one that all have 1.
COMMON = 16

#: Texts whose shingles are looked up together, and bytes of text for each part of
#: all shingles: a part is counted in one task, in so many portions, which take
#: less memory than the whole part at once.
BLOCK_TEXTS, PART_BYTES, PORTIONS = 256, 1 << 25, 16

#: Of 30 draws, texts of similarity 0.8 agree in fewer than LEAST once in three
#: million times.
LEAST = 12

#: Texts with a common shingle that form a block, and how much is compared at once.
BLOCK, PAIRS = 1 << 13, 1 << 20

_random = np.random.default_rng(20)
STEP = _random.gamma(2.0, size=1 << 16).astype(np.float32)
LOG_COST = np.log(_random.gamma(2.0, size=1 << 16)).astype(np.float32)
FACTORS = _random.integers(1 << 62, size=BANDS * DRAWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: pa.Array, most: int = 1 << 19) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """By slice: first row, rows, and the different shingles as (row, hash,
    count), by row. A text of fewer words than a shingle is one shingle."""
    for first, end, data, offsets in rolling.slices(text, most):
        start, stop, before = rolling.word_bounds(data, offsets, rolling.PLAIN_WORDS)
        sums = rolling.prefix_sums(rolling.word_hashes(data, start, stop))
        at, row = rolling.windows(before, SHINGLE)
        n_words = np.diff(before)
        short = np.flatnonzero((n_words > 0) & (n_words < SHINGLE))
        row = np.concatenate((row, short))
        digest = np.concatenate((rolling.stretch_hash(sums, at, at + SHINGLE),
                                 rolling.stretch_hash(sums, before[short], before[short + 1])))
        order = np.lexsort((digest, row))
        row, digest = row[order], digest[order]
        fresh = np.ones(len(row), bool)
        fresh[1:] = (row[1:] != row[:-1]) | (digest[1:] != digest[:-1])
        head = np.flatnonzero(fresh)
        yield first, end - first, row[head], digest[head], np.diff(np.append(head, len(row)))


def inverse_frequency(count: np.ndarray, n_docs: int) -> np.ndarray:
    """What shingles weigh that so many of all documents have."""
    return (1 + np.log(n_docs / count) / np.log(COMMON)).astype(np.float32)


def _binaries(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The values' bytes, cut after so many values each."""
    offsets = np.append(0, ends * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())])


def _values(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    """The binaries' bytes as numbers, without a copy of them if possible."""
    binaries = column.cast(pa.large_binary())
    if isinstance(binaries, pa.ChunkedArray):
        binaries = binaries.combine_chunks()
    if not len(binaries):
        return np.zeros(0, kind)
    _, ends, data = binaries.buffers()
    ends = np.frombuffer(ends, np.int64)[binaries.offset:binaries.offset + len(binaries) + 1]
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]].view(kind) if ends[-1] > ends[0] else np.zeros(0, kind)


def document_counts(texts: DataFrame) -> DataFrame:
    """(block, part, counts): in how many documents the different shingles of each
    block of texts occur, in the order of their hashes, one part after the other.

    A block sends its shingles, packed by ranges of their hashes, to where each
    range is counted. The number of ranges grows with the texts. A block must not
    be spread over partitions.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // PART_BYTES
    bounds = np.array([i * (1 << 64) // parts for i in range(1, parts)], np.uint64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, text in _blocks(batches):
            shingle, times = np.unique(np.concatenate([x[3] for x in shingles(text)]), return_counts=True)
            ends = np.append(np.searchsorted(shingle, bounds), len(shingle))
            some = np.flatnonzero(np.diff(ends, prepend=0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(some), block)), pa.array(some), _binaries(shingle, ends[some]),
                 _binaries(times.astype(np.int32), ends[some])], ["block", "part", "shingles", "times"])

    def count(part: pa.Table) -> pa.Table:
        shingle, times = _values(part["shingles"], np.uint64), _values(part["times"], np.int32)
        total, portion = np.zeros(len(shingle), np.int32), (shingle & np.uint64(PORTIONS - 1)).astype(np.uint8)
        for k in range(PORTIONS):
            some = np.flatnonzero(portion == k)
            which = np.unique(shingle[some], return_inverse=True)[1]
            total[some] = np.bincount(which, times[some])[which]
        ends = np.cumsum(pc.binary_length(part["shingles"]).to_numpy().astype(np.int64) // 8)
        return pa.table({"block": part["block"], "part": part["part"], "counts": _binaries(total, ends)})

    sent = texts.select("block", "text").mapInArrow(send, "block long, part long, shingles binary, times binary")
    return sent.groupBy("part").applyInArrow(count, "block long, part long, counts binary")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.ChunkedArray]]:
    """(block, its texts) from batches that may end within a block."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows])
        block = held["block"].to_numpy()
        first = np.flatnonzero(np.append(True, block[1:] != block[:-1])) if len(block) else np.zeros(1, np.int64)
        for start, end in zip(first, first[1:]):
            yield block[start], held["text"].slice(start, end - start)
        held = held.slice(first[-1])
    if held is not None and len(held):
        yield held["block"][0].as_py(), held["text"]


def _draws(digest: np.ndarray, weight: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """The shingle drawn for each text (a row) and draw (a column)."""
    log_weight = np.log(weight).astype(np.float32)
    out = np.empty((len(heads), len(FACTORS)), np.uint64)
    for k, factor in enumerate(FACTORS):
        number = digest * factor
        part = number.view(np.uint16).reshape(-1, 4)
        step, offset = STEP[part[:, 3]], part[:, 1] * np.float32(2 ** -16)
        level = np.floor(log_weight / step + offset)
        # The logarithm of the cost, raised to be positive: its bits then sort
        # like the number, above what identifies the shingle and its level.
        cost = LOG_COST[part[:, 2]] - step * (level - offset + 1) + np.float32(1000)
        name = (digest + level.astype(np.int64).view(np.uint64)) & np.uint64(0xFFFFFFFF)
        out[:, k] = np.minimum.reduceat(cost.view(np.uint32).astype(np.uint64) << np.uint64(32) | name, heads)
    return out


def _rarest(row: np.ndarray, digest: np.ndarray, weight: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, shingle) of each text's rarest shingles: so many that a text with
    none of them cannot be similar enough. Those of one document are left out."""
    order = np.lexsort((digest, count, row))
    heads = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
    size = np.diff(np.append(heads, len(row)))
    weight = weight[order].astype(np.float64)
    before = np.cumsum(weight) - weight
    total = np.add.reduceat(weight, heads)
    kept = before - np.repeat(before[heads], size) <= np.repeat((1 - SIMILARITY) * total + 1e-3, size)
    kept &= count[order] > 1
    return row[kept], digest[order][kept]


def _lists(count: np.ndarray, values: list[np.ndarray]) -> pa.Array:
    """Lists of so many values each."""
    offsets = np.concatenate(([0], np.cumsum(count))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.uint64), *values]).view(np.int64)))


def signatures(texts: DataFrame, n_docs: int) -> DataFrame:
    """(doc_id, digest, node, bands, rare, draws, counts, total, shared): ``node``
    stands for the text, similar texts meet under the keys ``bands`` and ``rare``
    (none without words), and agree in many of the ``draws``. ``counts`` tells how
    many documents have each of the text's shingles, ``total`` what these weigh, and
    ``shared`` what those weigh that other documents have too."""
    def sign(block: pa.Table, known: pa.Table) -> pa.Table:
        bags = list(shingles(block["text"]))
        different = np.unique(np.concatenate([x[3] for x in bags]))
        count_of = _values(known.sort_by("part")["counts"], np.int32)
        n_bands, n_rare, n_counts = np.zeros((3, len(block)), np.int64)
        total, shared = np.zeros((2, len(block)))
        bands, rare, counts, draws = [], [], [np.zeros(0, np.int32)], np.zeros((len(block), len(FACTORS)), np.uint16)
        for first, n_rows, row, digest, n in bags:
            if not len(row):
                continue
            count = count_of[np.searchsorted(different, digest)]
            heads = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
            weight = n * inverse_frequency(count, n_docs)
            drawn = _draws(digest, weight, heads)
            key = np.arange(BANDS, dtype=np.uint64) + np.uint64(1)
            for d in range(DRAWS):
                key = rolling.mix(key * rolling.BASE + drawn[:, d::DRAWS])
            total[first:first + n_rows] = np.bincount(row, weight, minlength=n_rows)
            shared[first:first + n_rows] = np.bincount(row, weight * (count > 1), minlength=n_rows)
            n_bands[first + row[heads]] = BANDS
            bands.append(key.ravel())
            draws[first + row[heads]] = rolling.mix(drawn) >> np.uint64(48)
            of, shingle = _rarest(row, digest, weight, count)
            n_rare[first:first + n_rows] = np.bincount(of, minlength=n_rows)
            rare.append(shingle)
            n_counts[first:first + n_rows] = np.bincount(row, minlength=n_rows)
            counts.append(count)
        return pa.table({**{c: block[c] for c in ("doc_id", "digest", "node")}, "bands": _lists(n_bands, bands),
                         "rare": _lists(n_rare, rare), "draws": pa.array([d.tobytes() for d in draws], pa.binary()),
                         "counts": _binaries(np.concatenate(counts), np.cumsum(n_counts)), "total": total, "shared": shared})

    counted = _stored(document_counts(texts), "counts")
    return texts.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(
        sign, f"doc_id {dict(texts.dtypes)['doc_id']}, digest long, node binary, "
              "bands array<long>, rare array<long>, draws binary, counts binary, total double, shared double")


def _node(text: Column) -> Column:
    return F.unhex(F.md5(text))


def _named(docs: DataFrame) -> DataFrame:
    """(doc_id, digest, node, text); digest and node name id and text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", F.xxhash64("doc_id", text).alias("digest"), _node(text).alias("node"), "text")


class Bags:
    """The weighted shingles of texts, to compare them exactly. ``counts`` tells
    how many documents have each text's shingles."""

    def __init__(self, text: pa.Array | pa.ChunkedArray, counts: pa.Array | pa.ChunkedArray, n_docs: int):
        parts = [(row + first, digest, n) for first, _, row, digest, n in shingles(text)]
        row, digest, self.n = (np.concatenate(x) for x in zip(*parts))
        self.weight = inverse_frequency(_values(counts, np.int32), n_docs).astype(np.float64)
        self.size = np.bincount(row, minlength=len(text))
        self.total = np.bincount(row, self.n * self.weight, minlength=len(text))
        self.start, self.shingle = np.cumsum(self.size) - self.size, np.unique(digest, return_inverse=True)[1]

    def similarity(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The weighted Jaccard similarity of each pair of texts."""
        common = np.zeros(len(a))
        for some in np.split(np.arange(len(a)), np.flatnonzero(np.diff(np.cumsum(self.size[a] + self.size[b]) // PAIRS)) + 1):
            (at, pair), (other, other_pair) = (spread(self.start[x[some]], self.size[x[some]]) for x in (a, b))
            key, wanted = other_pair << 32 | self.shingle[other], pair << 32 | self.shingle[at]
            place = np.minimum(np.searchsorted(key, wanted), len(key) - 1)
            both = key[place] == wanted
            at, other = at[both], other[place[both]]
            common[some] = np.bincount(pair[both], np.minimum(self.n[at], self.n[other]) * self.weight[at], minlength=len(some))
        return common / (self.total[a] + self.total[b] - common)


def similarity(pairs: pa.RecordBatch, n_docs: int) -> np.ndarray:
    """The weighted Jaccard similarity of each pair of texts. Texts that are in
    several pairs are taken apart once."""
    text = pa.concat_arrays([pairs.column(f"text_{side}").cast(pa.large_string()) for side in ("a", "b")]).dictionary_encode()
    of = text.indices.to_numpy()
    counts = pa.concat_arrays([pairs.column(f"counts_{side}") for side in ("a", "b")]).take(
        pa.array(np.unique(of, return_index=True)[1]))
    return Bags(text.dictionary, counts, n_docs).similarity(of[:len(pairs)], of[len(pairs):])


def _stored(rows: DataFrame, label: str) -> DataFrame:
    """The rows, written and read again: Spark can then split hot keys in the
    joins that follow."""
    path = scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _with_leaders(entries: DataFrame) -> DataFrame:
    """(key, a, b) for the keys of two texts ``a`` or more: ``b`` is one of them,
    with which the others are compared. Keys of the same texts count once."""
    leader = F.min(F.struct(F.xxhash64("key", "a").alias("at"), "a"))["a"]
    groups = entries.groupBy("key").agg(F.count("*").alias("n"), F.expr("bit_xor(xxhash64(a))").alias("members"),
                                        leader.alias("b")).filter("n > 1")
    once = groups.groupBy("n", "members").agg(F.min(F.struct("key", "b")).alias("one")).select("one.*")
    return entries.join(_stored(once, "leaders"), "key").select("key", "a", "b")


def _agreement(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """(a, b, agree): in how many draws two texts agree."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, len(FACTORS))
                    for c in ("draws_a", "draws_b"))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("a", "b")), pa.array((a == b).sum(1))],
                                             ["a", "b", "agree"])

    both = pairs.filter("a != b").select("a", "b").distinct()
    for side in ("a", "b"):
        both = both.join(texts.select(F.col("name").alias(side), F.col("draws").alias(f"draws_{side}")), side)
    return both.select("a", "b", "draws_a", "draws_b").mapInArrow(count, "a long, b long, agree long")


def bucket_pairs(texts: DataFrame) -> DataFrame:
    """Pairs (a, b) of names of texts that may be similar: of the texts in a
    band's bucket, each with one leader."""
    met = _with_leaders(texts.select(F.col("name").alias("a"), F.explode("bands").alias("key")))
    return _agreement(met, texts).filter(F.col("agree") >= LEAST).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def close_pairs(rows: pa.Table, label: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one tree that may be similar and have different labels,
    some at a time. Labels may change in between."""
    tree, block, total, shared = (rows[c].to_numpy() for c in ("tree", "block", "total", "shared"))
    draws = _values(rows["draws"], np.uint16).reshape(-1, len(FACTORS))
    first, last = np.searchsorted(tree, tree), np.searchsorted(tree, tree, "right") - 1
    # Each text with those before it; if there are two blocks, only with the other one's.
    n = np.arange(len(tree)) - first
    for some in np.split(np.arange(len(tree)), np.flatnonzero(np.diff(np.cumsum(n) // PAIRS)) + 1):
        b, of = spread(first[some], n[some])
        a = some[of]
        apart = (label[a] != label[b]) & ((block[a] != block[b]) | (block[first[a]] == block[last[a]]))
        a, b = a[apart], b[apart]
        # Texts have no more in common than either shares with any other document.
        enough = (1 + SIMILARITY) * np.minimum(shared[a], shared[b]) + 1e-3 >= SIMILARITY * (total[a] + total[b])
        a, b = a[enough], b[enough]
        near = (draws[a] == draws[b]).sum(1) >= LEAST
        yield a[near], b[near]


class Family(Linking):
    """Compares texts exactly that may be similar and are not linked yet."""

    def __init__(self, members: pa.Table, n_docs: int):
        self.members, self.bags = members, Bags(members["text"], members["counts"], n_docs)
        _, first, of = np.unique(members["label"].to_numpy(), return_index=True, return_inverse=True)
        super().__init__(first[of] + 1, self.bags.size)

    def linked_rows(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of rows that connect all texts which similar pairs connect."""
        for a, b in close_pairs(self.members, self.label):
            self._compare(a, b)
        a, b = np.array(self.links, np.int64).reshape(-1, 2).T
        return a, b

    def _similar(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return self.bags.similarity(a, b) >= SIMILARITY


def close_texts(texts: DataFrame) -> DataFrame:
    """(node, tree, n_shingles) of the texts that may be similar to one of another
    label, by name: a tree holds texts that share one of their rarest shingles.

    Texts of one label need no comparison, so a shingle counts only if texts of
    several labels have it. Many texts with one shingle are split into blocks,
    and each pair of blocks is a tree.
    """
    entries = _stored(texts.select("name", "label", F.explode("rare").alias("key")), "rare")
    groups = entries.groupBy("key").agg(F.count("*").alias("n"), F.expr("bit_xor(xxhash64(name))").alias("members"),
                                        F.min("label").alias("low"), F.max("label").alias("high")).filter("low != high")
    once = groups.groupBy("n", "members").agg(F.min("key").alias("key")).select(
        "key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    members = in_blocks(entries.join(_stored(once, "shared"), "key").select("key", F.col("name").alias("node"), "blocks"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_trees(batches):
            close = np.zeros(len(table), bool)
            for a, b in close_pairs(table, table["label"].to_numpy()):
                close[a] = close[b] = True
            yield from table.select(["node", "tree", "n_shingles"]).filter(pa.array(close)).combine_chunks().to_batches()

    rows = members.join(texts.select(F.col("name").alias("node"), "label", "draws", "total", "shared", "n_shingles"), "node")
    return rows.repartition("tree").sortWithinPartitions("tree", "block").mapInArrow(
        judge, "node long, tree long, n_shingles long")


def family_links(labelled: DataFrame, texts: DataFrame, n_docs: int) -> DataFrame:
    """Nodes (a, b) of similar texts that connect those of different labels. A text
    moves once, or once for each block of a family that is too large for one."""
    found = _stored(close_texts(labelled), "close")
    whole = _whole(found.select(F.col("node").alias("name")).distinct(), labelled, texts)
    members = families(found).withColumnRenamed("node", "name").join(whole, "name")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_trees(batches):
            rows = Family(table, n_docs).linked_rows()
            node = table["node"].combine_chunks()
            yield pa.RecordBatch.from_arrays([node.take(pa.array(x)) for x in rows], ["a", "b"])

    return members.repartition("tree").sortWithinPartitions("tree", "block").mapInArrow(link, "a binary, b binary")


def _whole(names: DataFrame, different: DataFrame, texts: DataFrame) -> DataFrame:
    """The named ones of the different texts, with ``text``."""
    wanted = different.drop("bands", "rare").join(names, "name", "left_semi")
    return _stored(texts.select("node", "digest", "text").join(wanted, ["node", "digest"]).dropDuplicates(["node"]), "compared")


def _verified(pairs: DataFrame, texts: DataFrame, n_docs: int) -> DataFrame:
    """Nodes (a, b) of the pairs whose texts are similar enough."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield batch.select(["a", "b"]).filter(pa.array(similarity(batch, n_docs) >= SIMILARITY))

    for side in ("a", "b"):
        pairs = pairs.withColumnRenamed(side, "name").join(texts, "name").drop("name").withColumnsRenamed(
            {"node": side, "text": f"text_{side}", "counts": f"counts_{side}"})
    return pairs.select("a", "b", "text_a", "text_b", "counts_a", "counts_b").mapInArrow(check, "a binary, b binary")


def _links(pairs: DataFrame, different: DataFrame, texts: DataFrame, n_docs: int) -> DataFrame:
    """Nodes (a, b) of the pairs of names whose texts are similar enough."""
    # Few bytes, but much work: dealt to all cores, the pairs of a text together.
    cores = pairs.sparkSession.sparkContext.defaultParallelism
    pairs = _stored(pairs.repartition(cores, "a", F.pmod("b", F.lit(16))).sortWithinPartitions("a", "b"), "pairs")
    compared = pairs.select(F.explode(F.array("a", "b")).alias("name")).distinct()
    whole = _whole(compared, different, texts)
    return _verified(pairs, whole.select("name", "node", "text", "counts"), n_docs)


def similar_texts(texts: DataFrame, signed: DataFrame, n_docs: int) -> DataFrame:
    """(node, label) of the texts that are similar to another one."""
    once = signed.filter(F.size("bands") > 0).groupBy("node").agg(
        F.min("digest").alias("digest"),
        *(F.first(c).alias(c) for c in ("bands", "rare", "draws", "counts", "total", "shared")))
    different = _stored(once.withColumns({
        "name": F.xxhash64("node"), "n_shingles": F.expr("octet_length(counts) div 4")}), "different")
    labels = _stored(component_labels(_links(bucket_pairs(different), different, texts, n_docs)), "labels")
    labelled = different.drop("bands").join(labels, "node", "left").withColumn(
        "label", F.xxhash64(F.coalesce("label", "node")))
    more = family_links(_stored(labelled, "labelled"), texts, n_docs)
    return component_labels(labels.select(F.col("node").alias("a"), F.col("label").alias("b")).unionByName(more))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, digest, node, class_id, kept_digest) for each document.

    ``class_id`` is the smallest id in the group; a document without near
    copies is its own group. Equal texts always group, null and empty ones too.
    Rows without an id join groups but lend their id only if nobody has one.
    """
    with shuffles_freed(docs.sparkSession):
        block = F.floor(F.monotonically_increasing_id() / BLOCK_TEXTS)
        texts = _stored(_named(docs).withColumn("block", block), "texts")
        n_docs = texts.count()
        signed = _stored(signatures(texts, n_docs), "signatures")
        labels = similar_texts(texts, signed, n_docs)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest"))
    firsts = (signed.groupBy("node").agg(first.alias("first"))
              .join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")))
    groups = firsts.groupBy("label").agg(F.min("first").alias("kept"))
    by_node = firsts.select("node", "label").join(groups, "label").select("node", "kept")
    return (signed.join(by_node, "node")
            .select("doc_id", "digest", "node", F.col("kept.doc_id").alias("class_id"),
                    F.col("kept.digest").alias("kept_digest")))


def near_duplicates_report(docs: DataFrame) -> DataFrame:
    """One row per document with the smallest id of its near-duplicate group."""
    return near_duplicate_groups(docs).select("doc_id", "class_id")


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, with its own columns."""
    kept = (near_duplicate_groups(docs).filter(F.col("digest") == F.col("kept_digest"))
            .select(F.col("node").alias("kept_node"), F.col("digest").alias("kept_digest")).distinct())
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row")).select(
        "row", _node(_text()).alias("node"), F.xxhash64("row.doc_id", _text()).alias("digest"))
    one = (rows.join(kept, (F.col("node") == F.col("kept_node")) & (F.col("digest") == F.col("kept_digest"))))
    return one.dropDuplicates(["node", "digest"]).select("row.*")


def _text() -> Column:
    return F.coalesce(F.col("row.text"), F.lit(""))
