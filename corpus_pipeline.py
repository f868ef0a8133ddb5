"""Prepare a corpus of documents for training a language model, in five stages.

Each stage takes ``(spark, docs, root)``, where ``root`` is the data folder,
and works on what the stage before it kept. All but the last return the
columns they got: those of ``documents`` and any others, which stages neither
read nor change, whatever their names. Every column may hold nulls, and rows may
repeat; each stage says what it does with them. An empty table stays one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payprep.llm import byte_pair, decontamination, language_id, near_duplicates, repeated_text
from payprep.llm.queries import read_vocabulary
from payprep.llm.tables import saved
from payprep.sources.tables import read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Repeated passages of so many words are cut.
PASSAGE_WORDS = 51
#: Benchmark items of fewer words are no evidence of a leak: any document may hold them.
LEAK_WORDS = 10
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeps_columns(stage: Stage) -> Stage:
    """Give the columns that aren't those of ``documents`` neutral names while ``stage`` runs."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        aside = [c if c in DOCUMENT_COLUMNS else f"extra_{n}" for n, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*aside), root).select(aside).toDF(*docs.columns)

    return run


@keeps_columns
def identify_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Set each document's language; documents without a letter in any language go.

    So do those with a null text. Rows that repeat get the same language and stay.
    """
    model = language_id.fit_languages(docs, key=F.col("doc_id"))
    labelled = language_id.label_languages(docs, model).where(F.col("lang_pred") != language_id.UNDETERMINED)
    return labelled.withColumn("lang", F.col("lang_pred")).select(docs.columns)


@keeps_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each group of near duplicates, that with the smallest doc_id; null ids come last.

    Ids may be null or repeated, so rows are told apart by id and text. Rows
    without a text all stay.
    """
    named = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    texts = named.where(F.col("text").isNotNull())
    groups = near_duplicates.group_near_duplicates(texts, key="row").select("row", "component_id").distinct()
    order = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "row")
    first = groups.join(texts.select("row", "doc_id").distinct(), "row").groupBy("component_id").agg(F.min(order).alias("first"))
    kept = texts.join(first.select("first.row"), "row", "left_semi").dropDuplicates(["row"])
    return kept.unionByName(named.where(F.col("text").isNull())).select(docs.columns)


@keeps_columns
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of over 50 words that occur more than once; documents of which nothing is left go.

    Rows with equal texts of that length lose them all. Null and empty texts stay as they are.
    """
    cut = repeated_text.remove_repeats(docs, length=PASSAGE_WORDS, words=True).withColumn("text", F.col("kept").cast("string"))
    cut = cut.where((F.size("spans") == 0) | F.col("text").rlike(r"\S"))
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


@keeps_columns
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item; null and empty texts stay."""
    items = read_table(spark, root, "benchmark").where(F.regexp_count("text", F.lit(WORD)) >= LEAK_WORDS)
    marked = decontamination.mark_benchmark_text(docs, items)
    return marked.where(F.size("spans") == 0).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text; null counts as empty, and other columns end here."""
    ranks = read_vocabulary(VOCABULARY)
    coded = byte_pair.decode_ids(byte_pair.encode_texts(docs, ranks), ranks)
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("doc_id", "lang", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", same.alias("intact"))


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokenization", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each result is written and read again."""
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = saved(stage(spark, docs, root), f"corpus-{number}")
    return docs
