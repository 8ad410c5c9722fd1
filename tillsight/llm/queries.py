"""The corpus operators applied to the tables of one folder, with production parameters."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import codes, decontamination, language, licenses, mixing, quality, repeats, sharding, simhash, tokens, toxicity, urls, vectors
from tillsight.llm.common import join_lookup, saved
from tillsight.sources.tables import read_table


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mixture of all sources takes from every document."""
    return mixing.mixture_counts(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics of every document and whether it is kept."""
    return quality.judge_documents(read_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and position of every document in 16 shards of nearly equal bytes."""
    rows = sharding.shard_rows(read_table(spark, folder, "documents"))
    return rows.withColumn("law", F.lit("bytes")).withColumn("grown_shard", F.lit(None).cast("int"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = decontamination.find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        decontamination.items_digest(F.col("items")).alias("items_sha256"), "contaminated", "spans")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=3, max_bits=2)


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each web page may be used, by rule or by its host's links."""
    return urls.judge_pages(read_table(spark, folder, "pages"))


def _fold(folds: int) -> Column:
    """Fold of a document for holding out test rows, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the documents is held out from learning."""
    return toxicity.score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), _fold(5) == 0)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a third of the documents is held out from learning."""
    return language.identify_languages(read_table(spark, folder, "documents"), _fold(3) == 1)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur more than once."""
    return repeats.remove_repeats(read_table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding, at a cosine of 0.95 or more."""
    return vectors.near_duplicate_vectors(read_table(spark, folder, "embeddings"), min_cosine=0.95)


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under a byte-level and a sentence-piece tokenizer, aligned by their ends."""
    return tokens.align_tokens(read_table(spark, folder, "documents"), tokens.tokenizer_file("byte_bpe_50k.json"),
                               tokens.tokenizer_file("piece_bpe_32k.model"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Four one-byte codes for every embedding, with its error and that of all embeddings with its label."""
    vectors_read = read_table(spark, folder, "embeddings").select("vec_id", "label", "embedding")
    coded, codebooks = codes.compress_vectors(vectors_read, parts=4, entries=256, rounds=4)
    coded = saved(coded)
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return join_lookup(coded, errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
