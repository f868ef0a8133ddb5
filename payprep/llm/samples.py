"""Bounded, repeatable samples of labelled documents for training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """About ``size`` documents with their label, as ``key``, ``text`` and ``label``.

    All labelled documents where there are fewer. A hash of the key chooses
    them, so the choice is the same in every run. Only the chosen labels,
    whose number is bounded by ``size``, are sent to the documents. Null
    labels and null keys are left out; null texts are empty ones.
    """
    labels = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(key, F.col(label).cast("int").alias("label"))
    share = min(1.0, size / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(1_000_000 * share))
    return docs.select(key, F.coalesce(text, F.lit("")).alias("text")).join(F.broadcast(chosen), key).select(F.col(key).alias("key"), "text", "label")
