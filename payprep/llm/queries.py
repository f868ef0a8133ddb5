"""The corpus operators over a data folder: one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payprep.llm import byte_pair, decontamination, importance, language_id, mixing, near_duplicates, page_text, quality, repeated_text, token_files, toxicity, vector_search
from payprep.session import scratch_path
from payprep.sources.tables import read_table


def read_vocabulary(name: str) -> bytes:
    """A tokenizer's file from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _fold(parts: int) -> Column:
    """A document's fold, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def encode_and_decode(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of every document's ids and of the bytes they decode to."""
    ranks = read_vocabulary("byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    coded = byte_pair.decode_ids(byte_pair.encode_texts(docs, ranks).drop("text"), ranks)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def write_and_read_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Position, length and checksum of every document's ids, from token files that this writes."""
    folder = scratch_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, root, "documents"), folder, read_vocabulary("byte_bpe_50k.json").decode())
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every stored page and its length in code points."""
    pages = page_text.extract_main_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document benchmark items cover, and which items these are."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    marked = decontamination.mark_benchmark_text(docs, read_table(spark, root, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return marked.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two of three folds of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    model = language_id.fit_languages(docs.where(_fold(3) != 1), key=F.col("doc_id"))
    labelled = language_id.label_languages(docs.drop("lang"), model)
    return labelled.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels of two of three folds."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, read_table(spark, root, "labels").where(_fold(3) != 1))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from good texts in three of four folds."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs.where(_fold(4) != 2), read_table(spark, root, "labels").where(_fold(4) != 2))
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates that every document belongs to, from pairs of words."""
    return near_duplicates.group_near_duplicates(read_table(spark, root, "documents").select("doc_id", "text"), shingle_words=2)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten vectors of the highest inner product with every hundredth vector."""
    return vector_search.top_products(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What every document loses when all byte strings of 400 that occur twice are removed, and the text that it keeps.

    A character that loses only some of its bytes shows as a replacement character in that text, not in the digest.
    """
    cut = repeated_text.remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select(
        "doc_id",
        size.alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Importance of every document for the benchmark's word frequencies, and a draw of a tenth by it."""
    docs, target = read_table(spark, root, "documents"), read_table(spark, root, "benchmark")
    return importance.draw_like_target(docs, target, percent=10, longest=1)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the corpus takes, by source weights."""
    mix = mixing.mix_sources(read_table(spark, root, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.size("places") * F.col("size")).alias("taken"))
