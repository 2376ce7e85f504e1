"""Exact search for the highest inner products, pruned by segment statistics.

A vector is summed up by the mean and the deviation of each of its segments.
For one segment of l components, the inner product of two vectors is at most
l times (product of the means + product of the deviations); so is, over all
segments, the largest score a pair can reach, or its least distance. Few long
segments give a cheap and loose bound, more segments a tighter one. A pair is
dropped as soon as its bound is below the score that the query has k times
already; only survivors get an exact score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_EXACT = 2.0 ** 53  # whole numbers up to here are exact as doubles
_CHUNK = 256


def summaries(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of equal segments, scaled so that a dot product of two rows bounds their inner product."""
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % segments)))
    parts = padded.reshape(len(vectors), segments, -1)
    means, deviations = parts.mean(axis=2), parts.std(axis=2)
    return np.concatenate([means, deviations], axis=1) * np.sqrt(parts.shape[2])


def _matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors end in zeros."""
    rows = lists.combine_chunks()
    sizes = np.asarray(rows.value_lengths())
    values = rows.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int,
           resolutions=(4, 16)) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Query positions, vector positions and scores of each query's ``k`` best; equal scores go to smaller ids.

    Vectors with a query's own id are not its candidates.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    limit = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(1, vectors.shape[1])
    kind = np.float64 if limit < _EXACT else np.int64
    exact_queries, exact_vectors = queries.astype(kind), vectors.astype(kind)
    levels = [(summaries(queries, s), summaries(vectors, s)) for s in resolutions if s <= vectors.shape[1]]
    for at in range(0, len(queries), _CHUNK):
        part = exact_queries[at:at + _CHUNK]
        open_ = ids[None, :] != query_ids[at:at + _CHUNK, None]
        if levels and len(ids) > 4 * k:
            # Exact scores of the vectors with the best coarse bounds give each query a score to beat.
            bounds = np.where(open_, levels[0][0][at:at + _CHUNK] @ levels[0][1].T, -np.inf)
            first = np.argpartition(bounds, -k, axis=1)[:, -k:]
            seen = np.einsum("qd,qkd->qk", part, exact_vectors[first])
            seen = np.where(np.take_along_axis(open_, first, 1), seen, np.iinfo(np.int64).min)
            beat = seen.min(axis=1).astype(np.float64)[:, None]
            beat -= 1e-6 * np.abs(beat) + 1e-6
            open_ &= bounds >= beat
            for coarse, fine in levels[1:]:
                columns = np.flatnonzero(open_.any(axis=0))
                open_[:, columns] &= coarse[at:at + _CHUNK] @ fine[columns].T >= beat
        columns = np.flatnonzero(open_.any(axis=0))
        scores = part @ exact_vectors[columns].T
        for row in range(len(part)):
            left = np.flatnonzero(open_[row, columns])
            own = scores[row, left]
            if len(left) > k:
                worst = np.partition(own, -k)[-k]
                better = np.flatnonzero(own > worst)
                ties = np.flatnonzero(own == worst)[:k - len(better)]  # columns ascend by id
                chosen = np.concatenate([better, ties])
                left, own = left[chosen], own[chosen]
            yield np.full(len(left), at + row), order[columns[left]], own.astype(np.int64)


def top_scores(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "vector",
               block_rows: int = 8192) -> DataFrame:
    """The ``k`` highest inner products of each query with every other row.

    ``vector`` holds whole numbers. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; equal scores rank by id, and a query with fewer
    candidates has fewer rows. Rows with a null id or vector take no part,
    shorter vectors end in zeros, rows that repeat a query's id are neither its
    candidates nor queries of their own. Queries and candidates meet in blocks
    of about ``block_rows`` against ``block_rows`` rows, each pair of blocks in
    one task.
    """
    rows = vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull())
    rows = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("v"),
                       F.coalesce(is_query, F.lit(False)).alias("asks"))
    n, asking, width = rows.agg(F.count(F.lit(1)), F.count_if("asks"), F.max(F.size("v"))).first()
    width = width or 0

    def dealt(df: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        return df.select("id", "v", F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    blocks, query_blocks = -(-max(1, n) // block_rows), -(-max(1, asking) // block_rows)
    queries = rows.where("asks").groupBy("id").agg(F.min("v").alias("v"))
    left = dealt(rows, "block", blocks, "query_block", query_blocks)
    right = dealt(queries, "query_block", query_blocks, "block", blocks)

    def best(own: pa.Table, asked: pa.Table) -> pa.Table:
        ids, query_ids = own.column("id").to_numpy(), asked.column("id").to_numpy()
        found = list(search(_matrix(asked.column("v"), width), query_ids, _matrix(own.column("v"), width), ids, k)) \
            if len(ids) and len(query_ids) else []
        q, v, score = (np.concatenate(x) for x in zip(*found)) if found else np.zeros((3, 0), np.int64)
        return pa.table({"query_id": query_ids[q], "vec_id": ids[v], "score": score})

    found = (left.groupBy("block", "query_block").cogroup(right.groupBy("block", "query_block"))
             .applyInArrow(best, "query_id long, vec_id long, score long"))
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", ranked).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
