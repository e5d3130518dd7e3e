"""From raw documents to token ids: the stages of a training corpus.

Each stage takes ``(spark, docs, folder)`` and returns the documents that go on. Between
stages the documents are written as Parquet and read again, so a later failure never
repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import language, line_dedup, mixing, near_dedup, pieces
from strata.llm.tables import saved


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set ``lang`` by the text; documents without any letter go.

    Where no document has a language to learn from, ``lang`` stays as it is.
    """
    model = language.train_languages(docs)
    written = docs.filter(F.regexp_like("text", F.lit(r"\p{L}")))
    if not model.languages:
        return written
    found = language.identify(written, model)
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first of each group of equal or nearly equal lines; emptied documents go."""
    cleaned = line_dedup.drop_repeated_lines(docs)
    left = F.regexp_like("text", F.lit(r"[^\x20\x09-\x0D]")) | (F.col("n_dropped") == 0)
    return cleaned.filter(left).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, the one with the smallest doc_id, of each group.

    Rows that share a doc_id but not the text are different documents. Of rows that
    repeat both, one stays.
    """
    marks = saved(near_dedup.near_duplicates(docs).groupBy(F.col("doc_id").alias("_doc"), F.col("text_id").alias("_text")).agg(
        F.every("first").alias("stays"), F.count("*").alias("n")).filter("n > 1 OR NOT stays"), "near-marks")
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_text"))
    repeated = docs.join(marks.filter("stays"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(marks, same, "left_anti").union(repeated).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's documents as often as its share of the mix asks for."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document."""
    return pieces.encode_pieces(docs.select("doc_id", "lang", "source", "text"), decode=False).drop("text")


STAGES = [
    ("language", identify_language),
    ("repeated lines", remove_repeated_lines),
    ("near duplicates", remove_near_duplicates),
    ("mix", mix_to_weights),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
