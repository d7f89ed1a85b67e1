"""Turns raw documents into training sequences, one stage after another.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents that it
lets through, with the same columns; the last returns the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.language import UNKNOWN, learn_languages, with_language
from rivulet.llm.mixing import mixed, n_words
from rivulet.llm.near_duplicates import first_of_groups
from rivulet.llm.packing import packed
from rivulet.llm.quality import with_quality
from rivulet.llm.tables import stored

#: A text in which no language reaches this mean probability is in none that the model knows.
LEAST_LANGUAGE_SCORE = 0.35


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    judged = with_quality(docs)
    return judged.where(F.col(judged.columns[-1])["kept"]).select(*docs.columns)


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a recognisable language."""
    labelled = with_language(docs, learn_languages(docs))
    language = F.col(labelled.columns[-1])
    return labelled.where((language["lang"] != UNKNOWN) & (language["score"] >= LEAST_LANGUAGE_SCORE)).select(*docs.columns)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves one document of each group that shares 80% of its five-word shingles."""
    return first_of_groups(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes sources by weight; documents of heavy sources come twice."""
    return mixed(docs, weights=(3, 1, 2), share=1.5)


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs documents into sequences, never two copies into one."""
    return packed(docs, n_words(F.col("text")), F.xxhash64("text")).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", quality_rules),
    ("language ID", language_id),
    ("near duplicates", near_duplicate_removal),
    ("source mixing", source_mixing),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written and read again before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
