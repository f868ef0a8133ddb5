"""Mixing the sources of a corpus to target weights by weighted fair queueing.

Each source is a queue of its documents in a shuffled order that repeats once
it is used up. A document's virtual finish time is the number of words that
its source has sent by then, divided by the source's target. All sources
advance at the same virtual speed, so the documents sorted by finish time are
a stream in which every source has its share at any point; it ends where the
budget does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payprep.llm.running_totals import with_running_totals
from payprep.llm.tables import saved
from payprep.operators.smalljoin import join_stats

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: int) -> DataFrame:
    """Add each source's ``target``: its weight's part of ``share`` times all sizes, but ``most`` times its own at most.

    ``sources`` has ``source`` and ``source_size``. Weights go round the
    sources by code point, null last. What a source cannot take goes to the
    others by their weights. In the order of size per weight, the sources
    that take all they can come first, so running totals tell for each source
    how much is left per weight for it and those after it.
    """
    numbered = with_running_totals(sources, [F.asc_nulls_last("source")], {"number": F.lit(1).cast("long")})
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), ((F.col("number") - 1) % len(weights) + 1).cast("int"))
    full = (most * F.col("source_size")).cast("double")
    weighted = numbered.withColumn("weight", weight).withColumns({"full": full, "ratio": full / F.col("weight")})
    sums = {"weight_sum": F.col("weight"), "full_sum": F.col("full")}
    ordered = saved(with_running_totals(weighted, [F.asc("ratio"), F.asc("number")], sums), "levels")
    size, all_weights = ordered.agg(F.sum("source_size"), F.sum("weight")).first()
    left = F.lit(share * (size or 0)) - (F.col("full_sum") - F.col("full"))
    per_weight = left / F.greatest(F.lit(all_weights or 0.0) - (F.col("weight_sum") - F.col("weight")), F.col("weight"))
    level = ordered.where(F.col("ratio") > per_weight).agg(F.max(per_weight)).first()[0]
    target = F.col("full") if level is None else F.least("full", F.col("weight") * level)
    return ordered.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: int = 2,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Place every document in a mix of ``share`` times all words, at most ``most`` times.

    Gives ``key``, ``size`` (its words), ``source_size``, its source's
    ``target`` and ``places``: the virtual times at which the mix takes it, in
    ascending order, none if it doesn't. Exploded and sorted by place, they are the
    mix. Other columns don't matter.

    A source's words in the mix differ from its target by about a document.
    Hashes of keys shuffle the documents, so every run gives the same. Null
    and empty texts have size 0 and no place. Null is a source of its own. A
    null key is one like others. Rows that repeat are placed each by itself. A source may hold
    any part of all documents: no task gathers it.
    """
    words = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    sized = saved(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), words.alias("size")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = saved(source_targets(sources, weights, share, most), "targets")
    shuffled = join_stats(sized, targets, ["source"]).withColumn("draw", F.xxhash64("key"))
    queue: list[Column] = [F.asc_nulls_last("source"), F.asc("draw"), F.asc_nulls_last("key"), F.asc("size")]
    sent = saved(with_running_totals(shuffled, queue, {"sent": F.col("size")}, within="source"), "queues")
    times = F.array(*(F.when(F.col("size") > 0, (F.col("sent") + n * F.col("source_size")) / F.col("target")) for n in range(most)))
    timed = sent.withColumn("places", F.array_compact(times))
    copies = timed.select("source", "draw", "key", "size", F.explode("places").alias("place"))
    order = [F.asc("place"), F.asc_nulls_last("source"), F.asc("draw"), F.asc_nulls_last("key"), F.asc("size")]
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    end = with_running_totals(copies, order, {"total": F.col("size")}).where(F.col("total") <= budget).agg(F.max("place")).first()[0]
    taken = F.filter("places", lambda place: place <= F.lit(end).cast("double"))
    return timed.select(F.col("key").alias(key), "size", "source_size", "target", taken.alias("places"))
