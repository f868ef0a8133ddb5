"""Exact top-k search by inner product, with candidates in buckets of equal length.

Candidates are sorted by their length, so a bucket's vectors are about
equally long and tasks hold even parts, however many vectors are alike. For
a query's k-th best score so far, a bucket's longest vector tells how large
the cosine must be there: the local threshold. Above 1 no vector of the
bucket can qualify, and as later buckets are shorter, the query is done. Is
it high, the query's largest coordinate leaves a narrow range for the same
coordinate of a candidate; is it low, the candidates that are too short for
the score are left out. What remains is verified with full products.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a bucket.
BUCKET = 2048
#: Local thresholds from which one coordinate prunes better than the length does.
COORDINATE_FROM = 0.5
#: Numbers in the queries that are sent to all tasks at once; more queries take further passes.
PASS_NUMBERS = 8_000_000
#: Products below this are exact in floating point.
_EXACT = 2.0**53


class _Best:
    """The k best scores of each query so far, ties to the smaller id."""

    def __init__(self, n: int, k: int):
        self.k, self.scores, self.ids = k, [np.zeros(0, np.int64)] * n, [np.zeros(0, np.int64)] * n
        self.least = np.full(n, -np.inf)

    def add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids[query], ids]), np.concatenate([self.scores[query], scores])
        order = np.lexsort((ids, -scores))[: self.k]
        self.ids[query], self.scores[query] = ids[order], scores[order]
        if len(order) == self.k:
            self.least[query] = scores[order[-1]]


def search_bucket(best: _Best, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray) -> int:
    """Add the candidates of one bucket that are among the best of any query; returns the number of products it took."""
    lengths, sizes = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
    longest, slack = lengths.max(), 1 - 1e-9  # keeps ties in spite of rounding
    with np.errstate(divide="ignore", invalid="ignore"):
        local = best.least * slack / (sizes * longest)
        needed = np.where(best.least > 0, best.least * slack / sizes, 0.0)
    local = np.where(best.least <= 0, -1.0, np.where(sizes * longest == 0, 2.0, local))
    live = np.flatnonzero(local <= 1)
    wide = live[local[live] < COORDINATE_FROM]
    wide, taken = wide[np.argsort(needed[wide])], 0
    exact = sizes.max(initial=0) * longest < _EXACT
    for part in np.array_split(wide, len(wide) // 256 + 1) if len(wide) else ():
        near = np.flatnonzero(lengths >= needed[part[0]])
        some = vectors if len(near) == len(vectors) else vectors[near]
        products = queries[part] @ some.T if exact else (queries[part].astype(np.int64) @ some.T.astype(np.int64))
        taken += products.size
        for query, row in zip(part, products, strict=True):
            _take(best, query, ids[near], row.astype(np.int64), query_ids)
    for query in live[local[live] >= COORDINATE_FROM]:
        unit, cosine = queries[query] / sizes[query], local[query]
        axis = int(np.abs(unit).argmax())
        spread = np.sqrt(max(0.0, (1 - cosine**2) * (1 - unit[axis] ** 2))) + 1e-9
        share = vectors[:, axis] / np.maximum(lengths, 1e-300)
        near = (share >= unit[axis] * cosine - spread) if unit[axis] > 0 else (share <= unit[axis] * cosine + spread)
        near = np.flatnonzero(near & (lengths * sizes[query] >= best.least[query] * slack))
        if len(near):
            row = vectors[near] @ queries[query] if exact else vectors[near].astype(np.int64) @ queries[query].astype(np.int64)
            _take(best, query, ids[near], row.astype(np.int64), query_ids)
            taken += len(near)
    return taken


def _take(best: _Best, query: int, ids: np.ndarray, scores: np.ndarray, query_ids: np.ndarray) -> None:
    good = np.flatnonzero((scores >= best.least[query]) & (ids != query_ids[query]))
    if len(good) > 4 * best.k:  # only the best can stay
        floor = np.partition(scores[good], len(good) - best.k)[len(good) - best.k]
        good = good[scores[good] >= floor]
    if len(good):
        best.add(query, ids[good], scores[good])


def top_products(vectors: DataFrame, queries: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding", scale: float = 1024.0) -> DataFrame:
    """For each vector that meets ``queries``, the ``k`` others of the highest inner product.

    Components are first multiplied by ``scale`` and rounded down to whole
    numbers. Gives ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``;
    equal scores rank by key, and a query with fewer others has them all. A
    vector that is null or empty, or holds a null or non-finite component,
    takes no part, nor does a null key. Rows of the same key aren't each
    other's neighbours. All vectors need the same number of components.

    Queries are sent to all tasks in passes of bounded size.
    """
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(vector) > 0)
    usable = vectors.where(F.col(key).isNotNull() & F.coalesce(sound, F.lit(False)))
    table = usable.select(F.col(key).cast("long").alias("id"), whole.alias("v"), queries.alias("asked"))
    table = table.withColumn("length", F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    asked = table.where("asked")
    n, width = asked.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(1))).first()
    passes = -(-n * width // PASS_NUMBERS) or 1
    ordered = table.select("id", "v", "length").repartitionByRange(F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id")
    found = None
    for number in range(passes):
        block = asked.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == number).select("id", "v").toArrow()
        shared = vectors.sparkSession.sparkContext.broadcast((block["id"].to_numpy(), _matrix(block["v"].combine_chunks(), width)))
        part = ordered.mapInArrow(_searcher(shared, k), "query_id long, vec_id long, score long")
        found = part if found is None else found.union(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, width))


def _searcher(shared, k: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries = shared.value
        best = _Best(len(query_ids), k)
        for batch in batches:
            for at in range(0, batch.num_rows if len(query_ids) else 0, BUCKET):
                part = batch.slice(at, BUCKET)
                search_bucket(best, part.column("id").to_numpy(), _matrix(part.column("v"), queries.shape[1]), query_ids, queries)
        counts = [len(ids) for ids in best.ids]
        if sum(counts):
            yield pa.record_batch([np.repeat(query_ids, counts), np.concatenate(best.ids), np.concatenate(best.scores)], ["query_id", "vec_id", "score"])

    return run
