"""Exact search for the vectors with the largest inner products.

The index is ordered by impact: a vector's components, each a posting, are cut
into segments by quantised magnitude. Queries add up the segments from the
largest impact down, score at a time. What the segments not yet read can still
add is bounded by the lengths of the query and of the vector's unread part, and
reading stops only when that bound proves nearly all vectors out. The possible
members are then scored exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_VECTORS_A_BLOCK, _QUERIES_A_BLOCK, _QUERIES_AT_ONCE = 16_384, 4_096, 128
_SEGMENTS, _FEW = 8, 0.02


def as_matrix(vectors, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones end in zeros."""
    if all(len(v) == width for v in vectors):
        return np.stack(vectors).astype(float)
    rows = np.zeros((len(vectors), width))
    for row, v in zip(rows, vectors):
        row[: len(v)] = v
    return rows


def impact_segments(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The postings of each impact level, largest first, as a matrix that holds
    only those components, with the length of what each vector has below."""
    size = np.abs(vectors)
    edges = np.unique(np.quantile(size, 1 - np.arange(1, _SEGMENTS) / _SEGMENTS)).tolist()[::-1] if size.size else []
    segments, above = [], np.inf
    for edge in [*edges, -1.0]:
        segments.append((np.where((size > edge) & (size <= above), vectors, 0), np.sqrt((np.where(size <= edge, vectors, 0) ** 2).sum(1))))
        above = edge
    return segments


def best_matches(query_ids, queries: np.ndarray, ids, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's ``k`` best vectors of other ids; equal scores go to the smaller id."""
    found, segments = [], impact_segments(vectors)
    # Sums of large products are rounded; the bounds allow for that, the final scores are exact.
    rounding = 1e-12 * np.sqrt((vectors**2).sum(1))
    for first in range(0, len(queries), _QUERIES_AT_ONCE):
        some, names = queries[first : first + _QUERIES_AT_ONCE], query_ids[first : first + _QUERIES_AT_ONCE]
        own = names[:, None] == ids[None, :]
        length = np.sqrt((some**2).sum(1, keepdims=True)) * (1 + 1e-9) + 1e-6
        scores = np.zeros((len(some), len(ids)))
        for postings, unread in segments:
            scores += some @ postings.T
            slack = length * (unread + rounding)
            sure = np.where(own, -np.inf, scores - slack)
            least = np.partition(sure, -k, axis=1)[:, -k, None] if len(ids) > k else -np.inf
            possible = (scores + slack >= least) & ~own
            if possible.mean() <= _FEW:
                break
        q, v = np.nonzero(possible)
        exact = np.einsum("ij,ij->i", some[q].astype(np.int64), vectors[v].astype(np.int64))
        order = np.lexsort((ids[v], -exact, q))
        q, v, exact = q[order], v[order], exact[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        found.append(pd.DataFrame({"query_id": names[q], "vec_id": ids[v], "score": exact})[rank < k])
    return pd.concat(found, ignore_index=True)


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): the ``k`` rows of ``vectors`` with
    the largest inner products for each row of ``queries``, all if there are
    fewer; rank 1 is the best and equal scores go to the smaller key.

    Components count as whole numbers, floor(``scale`` * x); scores must fit 64
    bits. A shorter vector counts as if it ended in zeros. A row with the query's own key is no match. Rows take no part whose
    key or vector is null, or whose vector holds a null or non-finite component.
    A query key that comes again is asked once, with its smallest vector.

    Both sides are cut into blocks of bounded size, and every block of queries
    meets every block of vectors, each pair in a task of its own.
    """
    usable = F.col("id").isNotNull() & F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    whole = F.transform("v", lambda x: F.floor(x.cast("double") * scale))
    index, asked = (t.select(F.col(key).alias("id"), F.col(vector).alias("v")).where(usable).select("id", whole.alias("v")) for t in (vectors, queries))
    asked = asked.groupBy("id").agg(F.min("v").alias("v"))
    blocks = [max(1, -(-t.count() // size)) for t, size in ((index, _VECTORS_A_BLOCK), (asked, _QUERIES_A_BLOCK))]

    def block(i: int, salt: int):
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(blocks[i])).cast("int")

    def every(i: int):
        return F.explode(F.sequence(F.lit(0), F.lit(blocks[i] - 1)))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        width = max(map(len, [*asked["v"], *held["v"]]))
        return best_matches(asked["id"].to_numpy(), as_matrix(asked["v"], width), held["id"].to_numpy(), as_matrix(held["v"], width), k)

    index = index.select("id", "v", block(0, 1).alias("b"), every(1).alias("q"))
    asked = asked.select("id", "v", block(1, 2).alias("q"), every(0).alias("b"))
    found = asked.groupBy("b", "q").cogroup(index.groupBy("b", "q")).applyInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
