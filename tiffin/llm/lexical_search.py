"""Ranked lexical search with hashed max-sketches.

A document's score for a query is the sum of its terms' impacts: how often the
term occurs, damped and set against the document's length, times the term's
rarity. Scoring every document exactly for every query would look up each term
of each query in each document. Instead a document is folded into a short
sketch: terms are hashed to coordinates, and a coordinate holds the highest
impact of the terms that fall on it. Summing a query's coordinates can only
overstate the score, and for a batch of documents and all queries together that
sum is one matrix product. Per query, documents are then scored exactly in
falling order of that bound, until it is below the k-th best score so far.

Texts are read twice, once to count and once to search, and are never shuffled:
every task keeps its own best documents, and only those are merged.
"""

from __future__ import annotations

import collections
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.llm.common import UPPER, read

# Everything in ASCII but digits and letters separates terms; capitals count as small letters.
SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
FOLD = bytes.maketrans(SEPARATORS + UPPER.encode(), b" " * len(SEPARATORS) + UPPER.lower().encode())
COORDINATES = 1 << 14
REMEMBERED_TERMS = 500_000
# What a task holds at once: documents of a sketched batch, and queries of one search.
BATCH_DOCUMENTS = 256
BATCH_QUERIES = 512


def terms(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and all characters beyond ASCII; none for NULL."""
    return (text or b"").translate(FOLD).split()


@dataclass(frozen=True)
class Weights:
    """Figures over all documents: how many have terms, their terms in all, and the weight of each query term."""

    documents: int
    terms: int
    rarity: dict[bytes, int]

    def length(self, n: int) -> int:
        """Length of a document of ``n`` terms against the mean, 100 for the mean itself."""
        return 75 + 25 * n * self.documents // self.terms

    @staticmethod
    def impact(tf: int, length: int) -> int:
        """Damped frequency of a term, up to a million."""
        return 1_000_000_000 * tf // (1000 * tf + 12 * length)


def _count(vocabulary):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents per query term; the row without a term counts all documents and their terms."""
        known, holding, documents, total = vocabulary.value, collections.Counter(), 0, 0
        for batch in batches:
            for text in batch["text"]:
                found = terms(text.as_py())
                documents, total = documents + bool(found), total + len(found)
                holding.update(known.intersection(found))
        yield pa.record_batch({
            "term": pa.array([None, *holding], pa.binary()), "documents": pa.array([documents, *holding.values()], pa.int64()),
            "terms": pa.array([total] + [0] * len(holding), pa.int64())})

    return count


def weigh(texts: DataFrame, vocabulary: set[bytes]) -> Weights:
    """Count over all ``texts`` (column ``text``, binary) what the weights of ``vocabulary`` need."""
    known = texts.sparkSession.sparkContext.broadcast(frozenset(vocabulary))
    counted = texts.select("text").mapInArrow(_count(known), "term binary, documents long, terms long")
    sums = {r["term"] and bytes(r["term"]): r for r in counted.groupBy("term").agg(
        F.sum("documents").alias("documents"), F.sum("terms").alias("terms")).collect()}
    total = sums.pop(None, None)
    n = total["documents"] if total else 0
    rarity = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * r["documents"] + 1))) for t, r in sums.items()}
    return Weights(n, total["terms"] if total else 0, rarity)


class Sketches:
    """Folds documents into the coordinates that the queries look at."""

    def __init__(self, queries: list[dict[bytes, int]], rarity: dict[bytes, int]):
        place = lambda term: xxhash.xxh3_64_intdigest(term) % COORDINATES
        used = sorted({place(t) for q in queries for t in q})
        self.column = {c: i for i, c in enumerate(used)}
        self.place, self.columns = place, {}
        self.lookup = np.zeros((len(used), len(queries)), np.float32)
        for i, query in enumerate(queries):
            for term, times in query.items():
                self.lookup[self.column[place(term)], i] += times * rarity[term]

    def _column(self, term: bytes) -> int:
        """Where a term falls, or -1 if no query looks there."""
        if term not in self.columns:
            if len(self.columns) >= REMEMBERED_TERMS:
                self.columns.clear()
            self.columns[term] = self.column.get(self.place(term), -1)
        return self.columns[term]

    def bounds(self, documents: list[collections.Counter], lengths: list[int]) -> np.ndarray:
        """At least the score of every document (row) for every query (column)."""
        sizes = [len(d) for d in documents]
        row = np.repeat(np.arange(len(documents)), sizes)
        column = np.fromiter((self._column(t) for d in documents for t in d), np.int64, len(row))
        tf = np.fromiter((n for d in documents for n in d.values()), np.float64, len(row))
        seen = column >= 0
        row, column, tf = row[seen], column[seen], tf[seen]
        sketch = np.zeros(len(documents) * len(self.column), np.float32)
        impact = 1e9 * tf / (1000 * tf + 12 * np.asarray(lengths, np.float64)[row])
        np.maximum.at(sketch, row * len(self.column) + column, impact.astype(np.float32))
        # The margin covers what single precision rounds away.
        return (sketch.reshape(len(documents), -1) @ self.lookup) * np.float32(1.0001)


def _search(queries, weights: Weights, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The k best of this task's documents for every query."""
        asked = queries.value
        sketches = Sketches(asked, weights.rarity)
        # Per query (score, -id), lowest first, and the score to beat.
        best, least = [[] for _ in asked], np.zeros(len(asked))

        def offer(q: int, own: int, document: collections.Counter, length: int) -> None:
            score = sum(times * weights.rarity[t] * weights.impact(document[t], length) for t, times in asked[q].items() if t in document)
            if score > 0:
                best[q] = sorted([*best[q], (score, -own)])[-k:]
                least[q] = best[q][0][0] if len(best[q]) == k else 0

        for whole in batches:
            for start in range(0, len(whole), BATCH_DOCUMENTS):
                batch = whole.slice(start, BATCH_DOCUMENTS)
                documents = [collections.Counter(terms(t.as_py())) for t in batch["text"]]
                lengths = [weights.length(d.total()) for d in documents]
                ids = batch["id"].to_pylist()
                bounds = sketches.bounds(documents, lengths)
                for q in np.flatnonzero((bounds >= np.maximum(least, 1)).any(axis=0)):
                    for d in np.argsort(-bounds[:, q], kind="stable"):
                        if bounds[d, q] < max(least[q], 1):
                            break
                        offer(q, ids[d], documents[d], lengths[d])
        rows = [(q, -own, score) for q, found in enumerate(best) for score, own in found]
        yield pa.record_batch([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], names=["query", "id", "score"])

    return search


def _blocks(rows: Iterator, size: int) -> Iterator[list]:
    block = []
    for row in rows:
        block.append(row)
        if len(block) == size:
            yield block
            block = []
    if block:
        yield block


def search(docs: DataFrame, items: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
           query_col: str = "text", k: int = 20) -> DataFrame:
    """The ``k`` highest-scoring rows of ``docs`` for every row of ``items``.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; equal scores
    rank by smaller document id, and documents without any of an item's terms
    are left out. A term that an item repeats counts each time. NULL and empty
    texts have no terms, so they find and are found nowhere and count in no
    mean. Repeated documents are ranked one by one, repeated items are answered
    alike but each for itself; rows of either table without an id take part in
    the counts only. Other columns are not looked at. Items are taken in blocks
    of 512, each of which reads the texts anew, so memory does not grow with them.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    asked = items.where(F.col(item_col).isNotNull()).select(F.col(item_col).alias("item"), F.col(query_col).cast("binary").alias("text"))
    item_type = items.schema[item_col].dataType.simpleString()
    out = spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")
    for block in _blocks(asked.toLocalIterator(), BATCH_QUERIES):
        counted = [collections.Counter(terms(r["text"] and bytes(r["text"]))) for r in block]
        weights = weigh(texts, set().union(*counted))
        known = [{t: n for t, n in q.items() if t in weights.rarity} for q in counted]
        found = texts.where("id is not null").mapInArrow(
            _search(spark.sparkContext.broadcast(known), weights, k), "query long, id long, score long")
        best_first = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        names = spark.createDataFrame([(i, r["item"]) for i, r in enumerate(block)], f"query long, item_id {item_type}")
        ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
        out = out.unionByName(ranked.join(F.broadcast(names), "query").select("item_id", "rank", F.col("id").alias("doc_id"), "score"))
    return out


def run_benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents that come closest to every benchmark item."""
    return search(read(spark, root, "documents"), read(spark, root, "benchmark"))
