"""Corpus jobs: each takes ``(spark, root)`` with the tables ``documents`` and
``embeddings`` under ``root`` and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.language import learn_languages, with_language
from rivulet.llm.licenses import licensed_texts
from rivulet.llm.mixing import n_words, with_copies
from rivulet.llm.near_duplicates import near_duplicates
from rivulet.llm.packing import packed
from rivulet.llm.quality import with_quality
from rivulet.llm.sharding import with_places
from rivulet.llm.token_counts import token_counts
from rivulet.llm.token_files import read_token_checksums, write_token_files
from rivulet.llm.vector_search import top_inner_products


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 3, 1
    and 2 in turn and share one and a half times all words."""
    mix = with_copies(documents(spark, root).select("doc_id", "source", "text"), weights=(3, 1, 2), share=1.5, most_repeats=2)
    return mix.select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.copies") * F.col("mix.size")).alias("taken"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return near_duplicates(documents(spark, root), shingle_words=3, percent=85).withColumnRenamed("id", "doc_id")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Documents that are, or hold as a line, a known licence or notice."""
    return licensed_texts(documents(spark, root)).withColumnRenamed("id", "doc_id")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language by a model that learned from other documents
    only: those whose id hashes to 2 modulo 4 are held out."""
    docs = documents(spark, root)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labelled = with_language(docs.select("doc_id", "text"), learn_languages(docs, learn_from=~held_out))
    return labelled.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts of each document and whether the quality rules keep it."""
    judged = with_quality(documents(spark, root).select("doc_id", "lang", "source", "text"))
    return judged.select("doc_id", "quality.n_words", "quality.word_chars", "quality.n_symbols", "quality.n_dup_lines",
                         "quality.n_repeat_words", "quality.base_failed", "quality.kept")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best inner products of every fiftieth embedding with all others."""
    return top_inner_products(spark.read.parquet(f"{root}/embeddings.parquet"), k=5, every=50)


def training_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Documents packed into sequences of 4,096 words; those that share 80% of
    their five-word shingles, directly or through others, are kept apart."""
    docs = documents(spark, root)
    groups = near_duplicates(docs).select(F.col("id").alias("doc_id"), F.col("component_id").alias("cluster"))
    sized = docs.select("doc_id", "source", n_words(F.col("text")).alias("n_words"))
    return packed(sized.join(groups.dropDuplicates(["doc_id"]), "doc_id", "left"), F.col("n_words"), F.col("cluster")).withColumnRenamed("id", "doc_id")


def token_file_checksums(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of each document in token files, read back
    from files written for this call."""
    return read_token_checksums(write_token_files(documents(spark, root))).withColumnRenamed("id", "doc_id")


def document_token_counts(spark: SparkSession, root: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds ``limit`` tokens."""
    counted = token_counts(documents(spark, root)).withColumnRenamed("id", "doc_id")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Documents in 24 shards with near equal numbers of bytes; a text needs
    eight more for its length. Equal texts are neighbours."""
    docs = documents(spark, root).select("doc_id", F.crc32("text").alias("text_crc32"), F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes"),
                                         F.xxhash64("text").alias("text_hash"))
    placed = with_places(docs, F.col("bytes") + 8, F.col("text_hash"), shards=24)
    return placed.select("doc_id", "place.size", "text_crc32", F.lit("bytes").alias("law"), "place.shard", "place.slot",
                         F.lit(None).cast("int").alias("grown_shard"))
