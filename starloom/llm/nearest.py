"""Exact top-k inner products by reading sorted lists in step (no random access).

Every component of the vectors is a list sorted by value. For a query, each list
is read from the end that adds most to its score. What has been read gives every
vector a lower and an upper bound; reading stops when vectors outside a short
list cannot qualify any more, and the short list's scores are then resolved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Queries compared in one pass, and vectors whose sorted lists a task holds at once.
QUERIES_PER_PASS = 2048
VECTORS_PER_BLOCK = 16_384
# Shares of each list read before the bounds are looked at.
DEPTHS = (0.25, 0.5, 0.75)
# Stop reading when no query has more candidates than this many times k.
SHORT_LIST = 20


def whole_components(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and ``whole``: floor(scale * x) of each component; vectors with missing or non-finite components are left out."""
    usable = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
    )
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return vectors.filter(usable).select("vec_id", scaled.alias("whole"))


def block_top_k(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, candidates among the vectors that include its k best (with all ties), and their scores.

    ``own`` tells for each query which vectors are its own rows; these are no candidates and set no bounds.
    """
    n = len(vectors)
    lowest = -np.inf if vectors.dtype.kind == "f" else np.iinfo(vectors.dtype).min
    positive, negative = np.maximum(queries, 0), np.minimum(queries, 0)
    open_queries = np.arange(len(queries))
    order = np.sort(vectors, axis=0)
    rank = np.argsort(np.argsort(vectors, axis=0, kind="stable"), axis=0)
    short: dict[int, np.ndarray] = {}
    for depth in DEPTHS if n > k * SHORT_LIST else ():
        read = max(1, int(n * depth))
        high, low = rank >= n - read, rank < read
        up, down = positive[open_queries], negative[open_queries]
        seen = up @ np.where(high, vectors, 0).T + down @ np.where(low, vectors, 0).T
        most = seen + up @ np.where(high, 0, order[n - read]).T + down @ np.where(low, 0, order[read - 1]).T
        least = seen + up @ np.where(high, 0, order[0]).T + down @ np.where(low, 0, order[-1]).T
        bar = np.partition(np.where(own[open_queries], lowest, least), n - k, axis=1)[:, n - k]
        able = (most >= bar[:, None]) & ~own[open_queries]
        done = able.sum(axis=1) <= k * SHORT_LIST
        short |= {int(q): np.flatnonzero(a) for q, a in zip(open_queries[done], able[done])}
        open_queries = open_queries[~done]
        if not len(open_queries):
            break
    rest = dict(zip(open_queries.tolist(), queries[open_queries] @ vectors.T))  # lists read to their ends
    for q in range(len(queries)):
        if q in short:
            yield short[q], vectors[short[q]] @ queries[q]
        else:
            scores = np.where(own[q], lowest, rest[q])
            bar = np.partition(scores, n - k)[n - k] if n > k else lowest
            best = np.flatnonzero((scores >= bar) & ~own[q])
            yield best, scores[best]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k vectors with the highest inner product for each query, other than itself.

    Both inputs have vec_id and ``whole`` (an array of whole numbers). Result:
    query_id, rank (from 1), vec_id, score; ties go to the smaller vec_id, and a
    query with fewer candidates gets all of them. Vectors only meet queries of
    the same length. Null ids take no part; other columns are ignored.

    Queries are taken in passes of QUERIES_PER_PASS, each against all vectors.
    """
    asked = queries.filter("vec_id IS NOT NULL").select("vec_id", "whole")
    passes = max(1, -(-asked.count() // QUERIES_PER_PASS))
    found = None
    for i in range(passes):
        block = asked.filter(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == i).toArrow()
        part = _scan(vectors.filter("vec_id IS NOT NULL").select("vec_id", "whole"), block, k)
        found = part if found is None else found.unionByName(part)
    best = Window.partitionBy("query_row", "query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _scan(vectors: DataFrame, block: pa.Table, k: int) -> DataFrame:
    ids, rows = block.column("vec_id").to_numpy(), block.column("whole").to_pylist()
    shared = vectors.sparkSession.sparkContext.broadcast((ids, rows))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, query_rows = shared.value
        lengths = np.array([len(r) for r in query_rows])
        for batch in _blocks(batches):
            sizes = np.diff(batch.column("whole").offsets.to_numpy())
            for size in set(lengths.tolist()) & set(sizes.tolist()):
                mine = np.flatnonzero(lengths == size)
                at = pa.array(np.flatnonzero(sizes == size))
                kept = batch.take(at)
                vec_ids = kept.column("vec_id").to_numpy()
                values = kept.column("whole").flatten().to_numpy().reshape(len(vec_ids), size)
                asked = np.array([query_rows[i] for i in mine], np.int64).reshape(len(mine), size)
                largest = int(np.abs(values).max(initial=0)) * int(np.abs(asked).max(initial=0)) * max(size, 1)
                kind = np.float64 if largest < 2**53 else np.int64  # both exact; matrix products are faster on floats
                out = []
                own = query_ids[mine][:, None] == vec_ids
                for q, (found, scores) in zip(mine, block_top_k(asked.astype(kind), values.astype(kind), own, k)):
                    scores = scores.astype(np.int64)
                    first = np.lexsort((vec_ids[found], -scores))[:k]
                    out.append((np.full(len(first), q), np.full(len(first), query_ids[q]), vec_ids[found][first], scores[first]))
                columns = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*out)]
                yield pa.RecordBatch.from_arrays(columns, ["query_row", "query_id", "vec_id", "score"])

    return vectors.mapInArrow(scan, "query_row long, query_id long, vec_id long, score long")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join small batches and cut large ones, so that sorted lists are long but bounded."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for a in range(0, batch.num_rows, VECTORS_PER_BLOCK):
            held.append(batch.slice(a, VECTORS_PER_BLOCK))
            if sum(b.num_rows for b in held) >= VECTORS_PER_BLOCK:
                yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                held = []
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
