"""The vectors with the highest inner product with each query, found exactly by MaxScore.

Each dimension is a term, and its postings are the vectors in which it is not zero. A term's bound is the most
it can add to a score. Terms with small bounds that cannot reach the current k-th best score together
are non-essential: only vectors in the postings of the others are candidates, and they are looked up in
the non-essential ones only while they can still compete. Each task searches its share of the vectors;
then the best of all shares are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.llm.storage import stored

#: Queries that are searched for in one pass over the vectors, and scores that a task holds at once.
PASS_QUERIES, HELD_SCORES = 8192, 1 << 21


def whole_vectors(vectors: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors have finite components only, and those as rows of floor(scale * x).

    Shorter vectors are filled up with zeros.
    """
    held = np.flatnonzero(~np.asarray(vectors.is_null()))
    vectors = vectors.take(pa.array(held))
    sizes = np.diff(np.asarray(vectors.offsets)) if len(held) else np.zeros(0, np.int64)
    values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # a null becomes NaN
    rows = np.repeat(np.arange(len(held)), sizes)
    matrix = np.zeros((len(held), int(sizes.max(initial=0))))
    matrix[rows, np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = np.floor(scale * values)
    fine = np.isfinite(matrix).all(axis=1)
    return held[fine], matrix[fine]


class Search:
    """The k best vectors so far for each of a block of queries."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int) -> None:
        self.ids, self.queries, self.k = ids, queries, k
        self.least = np.full(len(ids), -np.inf)  # k-th best score
        self.found = tuple(np.zeros(0, t) for t in (np.int64, np.float64, np.int64))  # query, score, vector

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Search a shard of vectors."""
        width = max(self.queries.shape[1], vectors.shape[1])
        queries, vectors = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (self.queries, vectors))
        step = max(1, HELD_SCORES // max(1, len(self.ids)))
        for at in range(0, len(ids), step):
            self._add(queries, ids[at : at + step], vectors[at : at + step])

    def _add(self, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        bounds = np.maximum(0, np.maximum(queries * vectors.max(axis=0), queries * vectors.min(axis=0)))
        order = np.argsort(bounds, axis=1)
        total = np.cumsum(np.take_along_axis(bounds, order, axis=1), axis=1)
        spare = np.zeros(bounds.shape, bool)
        np.put_along_axis(spare, order, total < self.least[:, None], axis=1)
        scores = np.where(spare, 0, queries) @ vectors.T  # traverse the essential postings
        rest = np.where(spare, bounds, 0).sum(axis=1)
        query, vector = np.nonzero(scores + rest[:, None] >= self.least[:, None])
        scores = scores[query, vector]
        for term in np.argsort(-bounds.max(axis=0), kind="stable"):  # probe the others while competitive
            probed = spare[query, term]
            if probed.any():
                q, v = query[probed], vector[probed]
                scores[probed] += queries[q, term] * vectors[v, term]
                rest[spare[:, term]] -= bounds[spare[:, term], term]
                going = scores + rest[query] >= self.least[query]
                query, vector, scores = query[going], vector[going], scores[going]
        other = ids[vector] != self.ids[query]
        self._keep(query[other], scores[other], ids[vector[other]])

    def _keep(self, *new: np.ndarray) -> None:
        query, score, vector = (np.concatenate(x) for x in zip(self.found, new))
        order = np.lexsort((vector, -score, query))
        query, score, vector = query[order], score[order], vector[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.least[query[rank == self.k - 1]] = score[rank == self.k - 1]
        self.found = tuple(x[rank < self.k] for x in (query, score, vector))


def top_vectors(vectors: DataFrame, is_query: str, k: int = 5, scale: int = 256) -> DataFrame:
    """The k vectors with the highest scores for each query: query_id, rank (from 1), vec_id and score.

    `vectors` has vec_id and embedding; `is_query` is a condition on vec_id. A score is the inner
    product of the vectors after each component x became floor(scale * x), exact up to 2**53. Every row
    with another vec_id than the query is a candidate; equal scores go to the smaller vec_id. Rows whose
    vec_id or embedding is null, or whose embedding holds a null or a value that is not finite, take no
    part. Missing components of shorter vectors count as zero. Of queries that repeat a vec_id, one that
    takes part is searched for. The queries are broadcast in blocks of about PASS_QUERIES, with a pass for each.
    """
    spark = vectors.sparkSession
    vectors = vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL").select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    queries = vectors.where(is_query).where(finite)
    passes = max(1, -(-queries.count() // PASS_QUERIES))
    results = []
    for part in range(passes):
        table = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == part).dropDuplicates(["vec_id"]).toArrow()
        fine, rows = whole_vectors(table.column("embedding").combine_chunks(), scale)
        block = spark.sparkContext.broadcast((table.column("vec_id").to_numpy()[fine], rows))

        def run(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            search = Search(*block.value, k)
            for batch in batches:
                fine, rows = whole_vectors(batch.column("embedding"), scale)
                if len(fine) and len(search.ids):
                    search.add(batch.column("vec_id").to_numpy()[fine], rows)
            query, score, vector = search.found
            yield pa.RecordBatch.from_arrays([pa.array(search.ids[query]), pa.array(vector), pa.array(score.astype(np.int64))], ["query_id", "vec_id", "score"])

        found = vectors.mapInArrow(run, "query_id long, vec_id long, score long")
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
        results.append(stored(found, "top-vectors") if passes > 1 else found)
    result = results[0]
    for more in results[1:]:
        result = result.union(more)
    return result
