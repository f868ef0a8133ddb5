"""Hard negatives for contrastive training: rows of another label that score just below a positive.

The search scans blocks of candidates column by column. For each anchor it
reads the dimensions in the order of the anchor's descending magnitude. What the
unread dimensions can still add lies between sums of the block's smallest and
largest values in them, so a candidate whose partial score can no longer reach
any of the anchor's windows leaves the bitmap. Those that remain have their
exact scores once all dimensions are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payprep.llm.tables import saved

#: Candidates in a block, and dimensions read between two looks at the bitmap.
BLOCK, STEP = 4096, 8
#: Numbers in the anchors that tasks hold at once; more anchors take further passes.
PASS_NUMBERS = 4_000_000


class Anchors(NamedTuple):
    """Anchors of one pass and their score windows; window ``w`` belongs to the anchor at ``owner[w]``."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    owner: np.ndarray
    slot: np.ndarray
    low: np.ndarray
    high: np.ndarray


def scan_columns(columns: np.ndarray, ranges: np.ndarray, anchor: np.ndarray, bitmap: np.ndarray, low: float, high: float) -> tuple[np.ndarray, np.ndarray, int]:
    """Candidates of the bitmap whose product with ``anchor`` lies from ``low`` to ``high``.

    ``columns`` has a row per dimension and ``ranges`` each dimension's
    smallest and largest value. Returns the candidates' places, their products
    and how many numbers were read.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.sort(ranges[:, order] * anchor[order], axis=0)
    rest = ends[:, ::-1].cumsum(axis=1)[:, ::-1]
    alive, read = np.flatnonzero(bitmap), 0
    score = np.zeros(len(alive))
    for at in range(0, len(order), STEP):
        fits = (score + rest[1, at] >= low) & (score + rest[0, at] <= high)
        if not fits.all():
            alive, score = alive[fits], score[fits]
        if not len(alive):
            break
        dims = order[at : at + STEP]
        score = score + anchor[dims] @ (columns[dims] if len(alive) == columns.shape[1] else columns[np.ix_(dims, alive)])
        read += len(dims) * len(alive)
    fits = (score >= low) & (score <= high)
    return alive[fits], score[fits], read


def _search(shared, same_label: bool, k: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The ``k`` best candidates of the task in each window."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors: Anchors = shared.value
        least = anchors.low.copy()
        best = [(np.zeros(0, np.int64), np.zeros(0))] * len(least)
        first = np.searchsorted(anchors.owner, np.arange(len(anchors.ids) + 1))
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                ids, labels = part.column("id").to_numpy(), part.column("label").to_numpy(zero_copy_only=False)
                columns = np.ascontiguousarray(_matrix(part.column("v")).T)
                ranges = np.array([columns.min(axis=1), columns.max(axis=1)])
                for i in range(len(anchors.ids)):
                    windows = range(first[i], first[i + 1])
                    if not windows:
                        continue
                    bitmap = ((labels == anchors.labels[i]) == same_label) & (ids != anchors.ids[i])
                    low, high = min(least[w] for w in windows), max(anchors.high[w] for w in windows)
                    found, scores, _ = scan_columns(columns, ranges, anchors.vectors[i], bitmap, low, high)
                    for w in windows if len(found) else ():
                        inside = (scores >= least[w]) & (scores <= anchors.high[w])
                        if inside.any():
                            best[w] = _highest(np.append(best[w][0], ids[found[inside]]), np.append(best[w][1], scores[inside]), k)
                            least[w] = best[w][1][-1] if len(best[w][1]) == k else least[w]
        counts = [len(ids) for ids, _ in best]
        if sum(counts):
            owner, slot = np.repeat(anchors.owner, counts), np.repeat(anchors.slot, counts)
            scores = np.concatenate([s for _, s in best]).astype(np.int64)
            yield pa.record_batch([anchors.ids[owner], slot, np.concatenate([i for i, _ in best]), scores], ["anchor_id", "slot", "id", "score"])

    return run


def _highest(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    scale: float = 256.0,
) -> DataFrame:
    """For each row that meets ``anchors`` and each of its closest positives, the best rows of other labels.

    Components are multiplied by ``scale`` and rounded down to whole numbers;
    scores are inner products, ties go to the smaller key. An anchor's
    positives are its ``positives`` best other rows of the same label. A
    negative's score lies within ``window``, in percent of the positive's, so
    a positive with a negative score has none. Gives ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``. Other columns don't matter.

    Rows take no part if key, label or vector is null, or the vector is empty
    or holds a null or non-finite component. Rows that repeat a key are
    candidates of their own, but not for each other; the smallest of them is
    the anchor. All vectors need the same number of components. Scores are
    exact below 2 ** 53.

    Anchors are sent to all tasks in passes of bounded size, and each pass is
    saved before the next. No step gathers the rows of a label.
    """
    spark = vectors.sparkSession
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(vector) > 0)
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.coalesce(sound, F.lit(False)))
    table = usable.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), whole.alias("v"), anchors.alias("asked"))
    table = saved(table, "vectors")
    asked = table.where("asked").groupBy("id").agg(F.min(F.struct("label", "v")).alias("row")).select("id", "row.*")
    numbers = asked.agg(F.sum(F.size("v"))).first()[0] or 0
    passes, schema = -(-numbers // PASS_NUMBERS) or 1, "anchor_id long, slot int, id long, score long"
    mined = None
    for number in range(passes):
        block = asked.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == number).orderBy("id").toArrow().combine_chunks()
        ids, n = block["id"].to_numpy(), len(block)
        rows = (ids, block["label"].to_numpy(), _matrix(block["v"].combine_chunks()) if n else np.zeros((0, 1)))
        near = Anchors(*rows, np.arange(n), np.zeros(n, np.int32), np.full(n, -np.inf), np.full(n, np.inf))
        near = table.mapInArrow(_search(spark.sparkContext.broadcast(near), True, positives), schema)
        near = saved(_ranked(near, positives).select("anchor_id", F.col("rank").alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
        open_ = near.where("positive_score >= 0").orderBy("anchor_id", "slot").toArrow()
        scores = open_["positive_score"].to_numpy()
        bounds = (-(-window[0] * scores // 100)).astype(float), (window[1] * scores // 100).astype(float)
        wide = Anchors(*rows, np.searchsorted(ids, open_["anchor_id"].to_numpy()), open_["slot"].to_numpy(), *bounds)
        far = table.mapInArrow(_search(spark.sparkContext.broadcast(wide), False, negatives), schema)
        part = saved(_ranked(far, negatives).join(near, ["anchor_id", "slot"]), "negatives")
        mined = part if mined is None else mined.union(part)
    return mined.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
