"""Ranked search: the best documents for each of many word queries.

A document's score is the sum of its impacts: for each query term, how rare the
term is and how much of the document it makes up. Documents are searched where
they lie: a task sorts the postings of a block of documents by impact, and for
each query reads the terms' lists from the highest impact down, side by side.
What was read of a document is a lower bound of its score; the impacts that the
unread parts can still add give an upper bound. Lists are read until no other
document can enter the best ones and the scores of those are exact. Each task
keeps only its best documents for each query; these are merged at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockwise.llm import rolling

#: Terms are runs of ASCII letters and digits and of all other characters
#: beyond ASCII; only A-Z are lower-cased.
TERMS = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
LOWER = rolling.BYTE_CODE.copy()
LOWER[ord("A"):ord("Z") + 1] = LOWER[ord("a"):ord("z") + 1]

#: Different terms of the queries that are searched for in one pass.
PASS_TERMS = 1 << 21

#: Postings of each list that the first round reads; later rounds read four
#: times as many.
FIRST_DEPTH = 64


def counted_terms(text: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """By slice: first row, terms in each row, and each term's row and hash."""
    for first, _, data, offsets in rolling.slices(text):
        start, end, before = rolling.word_bounds(data, offsets, TERMS)
        n = np.diff(before)
        yield first, n, np.repeat(np.arange(len(n)), n), rolling.word_hashes(data, start, end, LOWER)


@dataclass
class Queries:
    """A set of queries over one sorted vocabulary of term hashes."""

    ids: pa.Array
    vocabulary: np.ndarray
    terms: list[np.ndarray]
    times: list[np.ndarray]


def query_passes(items: DataFrame) -> Iterator[Queries]:
    """The queries, in sets whose vocabulary fits each task.

    Rows are read one partition at a time. Repeated rows count once, texts that
    share an id form one query, and rows without an id are no queries.
    """
    texts = items.filter("item_id IS NOT NULL").select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct()
    merged = texts.groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_list("text")), " ").alias("text"))
    kind = pa.Table.from_batches([], merged.select("item_id").toArrow().schema).schema.field(0).type
    ids, lists, size = [], [], 0

    def finish() -> Queries:
        vocabulary = np.unique(np.concatenate(lists))
        counted = [np.unique(np.searchsorted(vocabulary, x), return_counts=True) for x in lists]
        return Queries(pa.array(ids, kind), vocabulary, [t for t, _ in counted], [n for _, n in counted])

    for row in merged.toLocalIterator():
        found = [term for _, _, _, term in counted_terms(pa.array([row["text"]], pa.string()))]
        terms = np.concatenate([np.zeros(0, np.uint64), *found])
        if not len(terms):
            continue
        ids.append(row["item_id"])
        lists.append(terms)
        size += len(terms)
        if size >= PASS_TERMS:
            yield finish()
            ids, lists, size = [], [], 0
    if lists:
        yield finish()


def known_terms(text: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(terms in each row, then of the vocabulary's terms: row, place in the
    vocabulary, occurrences in the row)."""
    sizes, keys, times = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for first, n, row, term in counted_terms(text):
        place = np.searchsorted(vocabulary, term)
        place[place == len(vocabulary)] = 0
        known = vocabulary[place] == term
        key, count = np.unique((row[known] + first) * len(vocabulary) + place[known], return_counts=True)
        sizes.append(n)
        keys.append(key)
        times.append(count)
    row, place = np.divmod(np.concatenate(keys), len(vocabulary))
    return np.concatenate(sizes), row, place, np.concatenate(times)


@dataclass
class Corpus:
    """What the scores need from all documents: how many have a term, all their
    terms, and the weight of each term of the vocabulary."""

    documents: int
    terms: int
    weight: np.ndarray


def corpus_statistics(docs: DataFrame, vocabulary: np.ndarray) -> Corpus:
    """Counted over all documents; each task adds up its own first. The result
    is one row per term of the queries."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, n_docs, n_terms = shared.value, 0, 0
        holding = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            sizes, _, place, _ = known_terms(batch.column("text"), vocabulary)
            n_docs, n_terms = n_docs + int((sizes > 0).sum()), n_terms + int(sizes.sum())
            holding += np.bincount(place, minlength=len(vocabulary))
        some = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(some, [-1, -2])),
                                          pa.array(np.append(holding[some], [n_docs, n_terms]))], ["k", "n"])

    sums = docs.select("text").mapInArrow(count, "k long, n long").groupBy("k").agg(F.sum("n").alias("n")).toArrow()
    n = np.zeros(len(vocabulary) + 2, np.int64)
    n[sums["k"].to_numpy()] = sums["n"].to_numpy()
    documents, terms = int(n[-1]), int(n[-2])
    weight = [math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in n[:-2].tolist()]
    return Corpus(documents, terms, np.array(weight, np.int64))


class Postings:
    """The postings of a block of documents, each term's by falling impact."""

    def __init__(self, text: pa.Array, vocabulary: np.ndarray, corpus: Corpus):
        sizes, row, place, tf = known_terms(text, vocabulary)
        length = 75 + np.array(25 * sizes.astype(object) * corpus.documents // max(1, corpus.terms), np.int64)
        impact = corpus.weight[place] * (1_000_000_000 * tf // (1000 * tf + 12 * length[row]))
        order = np.lexsort((-impact, place))
        self.row, self.impact = row[order], impact[order]
        self.start = np.searchsorted(place[order], np.arange(len(vocabulary) + 1))
        self.n_rows = len(text)

    def best(self, terms: np.ndarray, times: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """(rows, scores) of the documents that can be among the ``k`` best,
        with exact scores. None below ``least`` (at least 1) is needed; of
        documents that tie with the last one, all are returned."""
        start, end = self.start[terms], self.start[terms + 1]
        some = start < end
        start, end, times = start[some], end[some], times[some]
        low, met = np.zeros(self.n_rows, np.int64), np.zeros(self.n_rows, np.int64)
        at, depth, rows = start.copy(), FIRST_DEPTH, np.zeros(0, np.int64)
        while True:
            # What an unread posting of each list can add at most.
            until = np.minimum(end, start + depth)
            rest = np.where(until < end, self.impact[np.minimum(until, end - 1)] * times, 0)
            place, of = _ranges(at, until)
            row, gain = self.row[place], self.impact[place] * times[of]
            np.add.at(low, row, gain)
            at, depth = until, depth * 4
            open_ = int(rest.sum())
            rows = np.flatnonzero(low)
            if len(rows) >= k:
                least = max(least, int(np.partition(low[rows], -k)[-k]))
            if open_ < least or not open_:
                break
        # No unseen document can reach the best ones any more. The scores of
        # those seen become exact by reading on for them alone.
        rows = rows[low[rows] + open_ >= least]
        wanted = np.zeros(self.n_rows, bool)
        wanted[rows] = True
        place, of = _ranges(at, end)
        hit = wanted[self.row[place]]
        np.add.at(low, self.row[place[hit]], self.impact[place[hit]] * times[of[hit]])
        if len(rows) > k:
            least = max(least, int(np.partition(low[rows], -k)[-k]))
        rows = rows[low[rows] >= least]
        return rows, low[rows]


def _ranges(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places from each start up to its end, and the range each is of."""
    n = end - start
    of = np.repeat(np.arange(len(n)), n)
    return np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n) + start[of], of


def _leading(found: pa.Table, k: int) -> pa.Table:
    """The ``k`` best documents of each query, equal scores by id."""
    found = found.take(pc.sort_indices(found, [("query", "ascending"), ("score", "descending"), ("doc_id", "ascending")]))
    query = found["query"].to_numpy()
    return found.filter(pa.array(np.arange(len(query)) - np.searchsorted(query, query) < k))


def search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): each query's ``k`` best documents of a
    score above 0, equal scores by ascending id.

    Null and empty texts match nothing. Repeated documents count and rank each
    for itself; a document without an id comes after its equals.
    """
    kinds = dict(docs.dtypes)["doc_id"], dict(items.dtypes)["item_id"]
    parts = [_search_pass(docs, queries, k, *kinds) for queries in query_passes(items)]
    if not parts:
        return docs.sparkSession.createDataFrame([], f"item_id {kinds[1]}, rank int, doc_id {kinds[0]}, score long")
    best = parts[0]
    for part in parts[1:]:
        best = best.unionByName(part)
    by_score = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (best.withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def _search_pass(docs: DataFrame, queries: Queries, k: int, doc_kind: str, item_kind: str) -> DataFrame:
    """Each task's best documents for each query of one set."""
    corpus = corpus_statistics(docs, queries.vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast((queries, corpus))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, corpus = shared.value
        best, least = None, np.ones(len(queries.ids), np.int64)
        for batch in batches:
            postings = Postings(batch.column("text"), queries.vocabulary, corpus)
            found = [postings.best(t, n, k, int(s)) for t, n, s in zip(queries.terms, queries.times, least)]
            fresh = pa.table({
                "query": np.repeat(np.arange(len(found)), [len(rows) for rows, _ in found]),
                "doc_id": batch.column("doc_id").take(pa.array(np.concatenate([rows for rows, _ in found]))),
                "score": np.concatenate([scores for _, scores in found])})
            best = _leading(fresh if best is None else pa.concat_tables([best, fresh]), k)
            # A query with k documents needs no more that score below its last one.
            query, score = best["query"].to_numpy(), best["score"].to_numpy()
            full = np.flatnonzero(np.bincount(query, minlength=len(least)) == k)
            least[full] = score[np.searchsorted(query, full, "right") - 1]
        if best is not None:
            out = pa.table({"item_id": queries.ids.take(best["query"]), "doc_id": best["doc_id"], "score": best["score"]})
            yield from out.combine_chunks().to_batches()

    return docs.select("doc_id", "text").mapInArrow(find, f"item_id {item_kind}, doc_id {doc_kind}, score long")
