"""From raw documents to token ids, in five stages.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, sf_dir)`` and
returns the documents that stay, with the columns of ``documents``; the last
one returns token ids. ``run`` stores what a stage returns before the next one
reads it, so each stage works on exactly what its predecessor kept.

Where ids repeat or are NULL, the stages that drop copies number the rows first,
so that one row of each group stays all the same; an empty table passes through
as an empty table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflow.llm import byte_bpe, exact_dedup, mixing, quality, simhash
from metroflow.llm.jobs import tokenizer_file
from metroflow.llm.tables import stored
from metroflow.operators.indexing import with_row_index
from metroflow.sources.tables import read_table


ROW_NUMBER = "_row_number"


def _keep_one_per_group(docs: DataFrame, kept_ids: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``kept_ids`` names, given the rows and the column that tells them apart."""
    rows, distinct = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if rows == distinct:
        return docs.join(kept_ids(docs, "doc_id").toDF("doc_id"), "doc_id", "left_semi")
    numbered = with_row_index(docs, ROW_NUMBER)
    return numbered.join(kept_ids(numbered, ROW_NUMBER).toDF(ROW_NUMBER), ROW_NUMBER, "left_semi").select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality.score_quality(docs).where("kept").select("doc.*")


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, keep the document with the smallest id."""
    return _keep_one_per_group(docs, lambda rows, key: exact_dedup.exact_groups(rows, key).where("kept").select("id"))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest id."""
    return _keep_one_per_group(docs, lambda rows, key: simhash.near_groups(rows, key).where("id = component_id").select("id"))


def draw_source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics meet their target weights."""
    return mixing.mix_sources(docs).where("kept").select("doc.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers, and the digest of the text they decode to."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    encoded = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    n_tokens = (F.octet_length("tokens") / 4).cast("long")
    return encoded.select(F.col("id").alias("doc_id"), n_tokens.alias("n_tokens"), "tokens", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("exact duplicates", keep_one_exact_copy),
    ("near duplicates", keep_one_near_copy),
    ("source mix", draw_source_mix),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus_stage")
    return docs
