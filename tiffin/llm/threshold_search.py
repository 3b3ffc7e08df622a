"""Exact nearest neighbours by inner product with the threshold algorithm.

Every dimension has a list of the vectors in order of their component. For one
query, good neighbours stand near one end of each list: the high end where the
query's component is positive, the low end where it is negative. The lists are
read from both ends at once, and every vector that turns up in any of them is
scored in full. What has not turned up lies between the two reading positions
in every list, so the components at those positions bound its score. Once that
bound is below a query's k-th best score, the query is done.

Vectors are dealt into blocks, and every block of queries meets every block of
candidates in a task of its own. In a task the lists are walked for many queries
together, so scores are matrix products. A vector is scored at most once per
query, also where vectors are spread so evenly that no bound ever gets low.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.llm.common import read

# Rows of a block bound what a task holds: 64 components of 4 bytes make 16 and 4 MB.
CANDIDATE_ROWS = 1 << 16
QUERY_ROWS = 1 << 14
# Smaller blocks than this are not worth a task.
LEAST_ROWS = 1 << 12
# Queries and vectors of one matrix product.
QUERY_STEP = 1 << 10
ROW_STEP = 1 << 13
NO_ID = np.iinfo(np.int64).max


def usable(vector: Column) -> Column:
    """Neither NULL nor empty, and every component a finite number."""
    fine = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, fine) & (F.size(vector) > 0), F.lit(False))


def quantized(vector: Column, element: str, steps: int = 256) -> Column:
    """Components as whole numbers, floor(steps * x), kept in their own type ``element``."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast(element))


def _matrix(vectors: pa.ChunkedArray, dims: int) -> np.ndarray:
    """Vectors as rows of ``dims`` components; missing trailing ones are 0."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy().astype(np.float64)
    if (lengths == dims).all():
        return values.reshape(-1, dims)
    out = np.zeros((len(lengths), dims))
    out[np.arange(dims) < lengths[:, None]] = values
    return out


class SortedLists:
    """One sorted list per dimension over the rows of a matrix."""

    def __init__(self, rows: np.ndarray):
        n, dims = rows.shape
        self.values = np.sort(rows, axis=0)
        depth, place = np.full(n, n), np.empty(n, np.int64)
        for d in range(dims):
            place[np.argsort(rows[:, d], kind="stable")] = np.arange(n)
            np.minimum(depth, np.minimum(place, n - 1 - place), out=depth)
        # Rows in the order in which they turn up, and how deep each is in its nearest list.
        self.order = np.argsort(depth, kind="stable")
        self.depth = depth[self.order]

    def bound(self, queries: np.ndarray, seen: int) -> np.ndarray:
        """The highest score that a row beyond the first ``seen`` can have with each query."""
        depth = self.depth[seen]
        return np.maximum(queries, 0) @ self.values[-1 - depth] + np.minimum(queries, 0) @ self.values[depth]


class Best:
    """The k best (score, id) of every query: higher scores first, then smaller ids."""

    def __init__(self, queries: int, k: int):
        self.scores = np.full((queries, k), -np.inf)
        self.ids = np.full((queries, k), NO_ID)

    def add(self, at: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer ids to the queries numbered ``at``."""
        last_score, last_id = self.scores[at, -1], self.ids[at, -1]
        better = (scores > last_score) | ((scores == last_score) & (ids < last_id))
        at, scores, ids = at[better], scores[better], ids[better]
        k, touched = self.scores.shape[1], np.unique(at)
        at = np.concatenate([np.repeat(touched, k), at])
        scores = np.concatenate([self.scores[touched].ravel(), scores])
        ids = np.concatenate([self.ids[touched].ravel(), ids])
        order = np.lexsort((ids, -scores, at))
        at = at[order]
        kept = order[np.arange(len(at)) - np.searchsorted(at, at) < k]
        self.scores[touched], self.ids[touched] = scores[kept].reshape(-1, k), ids[kept].reshape(-1, k)


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> Best:
    """Each query's k best rows other than its own."""
    # Whole numbers below 2^24 are exact in the shorter type.
    exact = np.abs(queries).sum(axis=1).max() * np.abs(rows).max() < 2**24
    queries, rows = (x.astype(np.float32 if exact else np.float64) for x in (queries, rows))
    lists, found = SortedLists(rows), Best(len(queries), k)
    rows, ids = rows[lists.order], ids[lists.order]
    for first in range(0, len(queries), QUERY_STEP):
        open_ = np.arange(first, min(first + QUERY_STEP, len(queries)))
        seen, step = 0, max(64, 4 * k)
        while len(open_) and seen < len(rows):
            own = ids[seen:seen + step]
            scores = queries[open_] @ rows[seen:seen + step].T
            q, r = np.nonzero(scores >= found.scores[open_, -1:])
            other = query_ids[open_[q]] != own[r]
            q, r = q[other], r[other]
            found.add(open_[q], scores[q, r].astype(np.float64), own[r])
            seen, step = seen + step, min(2 * step, ROW_STEP)
            if seen < len(rows):
                # An unseen row may still tie with the k-th and have the smaller id.
                open_ = open_[lists.bound(queries[open_], seen) >= found.scores[open_, -1]]
    return found


def _search(k: int):
    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(queries) or not len(rows):
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        dims = max(pc.max(pc.list_value_length(t["vector"])).as_py() for t in (queries, rows))
        query_ids = queries["id"].to_numpy()
        found = best_of_block(_matrix(queries["vector"], dims), query_ids, _matrix(rows["vector"], dims), rows["id"].to_numpy(), k)
        q, place = np.nonzero(np.isfinite(found.scores))
        return pa.table({"query_id": query_ids[q], "id": found.ids[q, place], "score": found.scores[q, place].astype(np.int64)})

    return search


def nearest(vectors: DataFrame, is_query: Column, *, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 5,
            steps: int = 256) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for every row where ``is_query`` holds.

    Components count as floor(steps * x), so scores are whole numbers (exact
    below 2^53). Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``;
    ties go to the smaller id, and a query with fewer candidates gets them all.
    A row is no candidate for queries with its own id. Rows without an id, and
    vectors that are NULL, empty or hold NULL or non-finite components take no
    part. Shorter vectors are filled up with zeros. Other columns are not looked
    at, and an empty table gives an empty result.
    """
    element = vectors.schema[vector_col].dataType.elementType.simpleString()
    rows = vectors.where(F.col(id_col).isNotNull() & usable(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("id"), quantized(F.col(vector_col), element, steps).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
    total = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if("asks").alias("queries")).first()
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    blocks = max(-(-total["rows"] // CANDIDATE_ROWS), min(cores, total["rows"] // LEAST_ROWS), 1)
    query_blocks = max(-(-total["queries"] // QUERY_ROWS), 1)

    deal = lambda seed, n: F.pmod(F.xxhash64(F.lit(seed), "id", "vector"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = rows.where("asks").select("id", "vector", deal(1, query_blocks).alias("q"), every(blocks).alias("b"))
    held = rows.select("id", "vector", deal(2, blocks).alias("b"), every(query_blocks).alias("q"))
    found = asked.groupBy("q", "b").cogroup(held.groupBy("q", "b")).applyInArrow(_search(k), "query_id long, id long, score long")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def run_nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Five nearest neighbours of every fiftieth embedding among all others."""
    found = nearest(read(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
    return found.withColumnRenamed("id", "vec_id")
