"""The highest inner products of query vectors among all vectors, exactly.

Candidates are dealt into blocks.  In a block, each component is a list of the candidates sorted by it, which is
read from the end that raises a query's score.  After each stretch, what was read gives every candidate a lower
bound, and what the lists may still hold an upper one (aggregation without random access).  Reading stops once
no more than a few candidates can be among the highest; only their scores are then worked out in full.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.session import checkpointed
from tallyframe.sources.tables import load

HIGHEST = 5
# Candidates and queries of a block.  Scoring a block takes far longer than sending it, as its queries are many;
# few of them are scored at once, which bounds the memory of a task.
CANDIDATES, QUERIES, AT_ONCE = 8192, 32768, 512


def sorted_lists(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each component the place of every row in its list, and the list itself, highest first."""
    order = np.argsort(-rows, axis=0, kind="stable")
    place = np.empty(rows.shape, "int32")
    np.put_along_axis(place, order, np.arange(len(rows), dtype="int32")[:, None], axis=0)
    return place, np.take_along_axis(rows, order, axis=0)


def highest(queries: np.ndarray, rows: np.ndarray, place: np.ndarray, lists: np.ndarray, own: np.ndarray,
            k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, row and score of all pairs that can be among the ``k`` highest of a query, ties included.

    ``place`` and ``lists`` are the rows' sorted lists, ``own`` marks the pairs that take no part.  Queries and rows are integers.
    """
    n, width = rows.shape
    exact = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * width < 2 ** 24
    q, x, lists = (a.astype("float32" if exact else "float64") for a in (queries, rows, lists))
    up, down = np.maximum(q, 0), np.minimum(q, 0)
    open_ = ~own
    for depth in sorted({-(-n * part // 8) for part in (4, 6, 7)}):
        top, bottom = place < depth, place >= n - depth  # what has been read, from either end
        read = up @ (x * top).T + down @ (x * bottom).T
        best = read + (up * lists[depth - 1]) @ ~top.T + (down * lists[n - depth]) @ ~bottom.T
        least = read + (up * lists[-1]) @ ~top.T + (down * lists[0]) @ ~bottom.T
        if n > k:
            bar = np.partition(np.where(own, -np.inf, least), n - k, axis=1)[:, n - k]
            open_ &= best >= bar[:, None]
        if open_.sum() <= 20 * k * len(q):
            break
    a, b = np.nonzero(open_)
    score = np.concatenate([np.einsum("ij,ij->i", queries[i], rows[j]) for i, j in zip(
        np.array_split(a, len(a) // 500_000 + 1), np.array_split(b, len(a) // 500_000 + 1))])
    return a, b, score


def block_highest(k: int, queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    """The ``k`` highest of each query within one block; ties go to the smaller ``vec_id``."""
    if queries.empty or rows.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    q_id, r_id = queries["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
    vectors, candidates = np.stack(queries["vector"]), np.stack(rows["vector"])
    place, lists = sorted_lists(candidates)
    found = []
    for start in range(0, len(q_id), AT_ONCE):
        ids = q_id[start:start + AT_ONCE]
        a, b, score = highest(vectors[start:start + AT_ONCE], candidates, place, lists, ids[:, None] == r_id[None], k)
        order = np.lexsort((r_id[b], -score, a))
        a, b, score = a[order], b[order], score[order]
        kept = np.arange(len(a)) - np.searchsorted(a, a) < k
        found.append(pd.DataFrame({"query_id": ids[a[kept]], "vec_id": r_id[b[kept]], "score": score[kept]}))
    return pd.concat(found)


def nearest_vectors(vectors: DataFrame, is_query, k: int = HIGHEST) -> DataFrame:
    """The ``k`` highest inner products of each query among all ``vectors`` (``vec_id``, ``embedding``) but its own.

    A component x counts as floor(256 x).  Vectors that are NULL, empty or hold a NULL or non-finite component, and
    rows without ``vec_id``, take no part; vectors of another length than the query's aren't compared with it.
    Returns query_id, rank (from 1), vec_id and score.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = checkpointed(vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite).select(
        F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector")))
    queries = rows.where(is_query)
    row_blocks, query_blocks = rows.count() // CANDIDATES + 1, queries.count() // QUERIES + 1
    width, dealt = F.size("vector").alias("width"), F.xxhash64("vec_id")

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    queries = queries.select("vec_id", "vector", width, F.pmod(dealt, F.lit(query_blocks)).cast("int").alias("q"), every(row_blocks).alias("r"))
    rows = rows.select("vec_id", "vector", width, F.pmod(dealt, F.lit(row_blocks)).cast("int").alias("r"), every(query_blocks).alias("q"))
    block = ["width", "q", "r"]
    found = queries.groupBy(*block).cogroup(rows.groupBy(*block)).applyInPandas(
        partial(block_highest, k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest of every fiftieth vector of ``embeddings``."""
    return nearest_vectors(load(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
