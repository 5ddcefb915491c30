"""The document operators bound to a folder of tables, with production parameters.

Each job is a function of ``(spark, data_dir)`` over the whole table
``<data_dir>/documents.parquet`` and returns one digest row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflow.llm import byte_bpe, exact_dedup, language, mixing, quality, sharding, simhash, suffix_dedup, token_counts, token_files
from metroflow.sources.tables import read_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals, base check and rule-based quality verdict of every document."""
    scored = quality.score_quality(documents(spark, data_dir), carry=["doc_id"])
    return scored.select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good"
    )


def exact_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: which copy of its text stays, how many copies there are, and the text's digest."""
    return exact_dedup.exact_groups(documents(spark, data_dir)).withColumnRenamed("id", "doc_id")


def simhash_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its SimHash fingerprint and the component of near-duplicates it belongs to."""
    return simhash.near_groups(documents(spark, data_dir)).withColumnRenamed("id", "doc_id")


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its cell, token weight, sampling probability and whether it is drawn."""
    mixed = mixing.mix_sources(documents(spark, data_dir), carry=["doc_id", "source", "lang"])
    return mixed.select("doc.doc_id", "source", "lang", "topic", "n_tokens", "probability", "kept")


def byte_bpe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document by the byte-level BPE ranks and decode it again: token count and both digests."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    return byte_bpe.round_trip_digests(documents(spark, data_dir), ranks).withColumnRenamed("id", "doc_id")


def token_counts_job(spark: SparkSession, data_dir: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        counts = token_counts.count_tokens(documents(spark, data_dir), file.read())
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to files in document order, read them back: place, length and checksum."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        segments = token_files.write_token_files(documents(spark, data_dir), file.read())
    return token_files.read_token_files(segments).withColumnRenamed("id", "doc_id")


def language_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents, by a checksum of the id, is held out of training."""
    held_out = lambda column: F.crc32(F.col(column).cast("string").cast("binary")) % 4 == 2
    docs = documents(spark, data_dir)
    model = language.train(docs.where(~held_out("doc_id")))
    return language.predict(docs, model).select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def suffix_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 400-byte passage that occurs elsewhere: bytes and runs removed, digest of the rest."""
    kept = suffix_dedup.remove_repeats(documents(spark, data_dir))
    return kept.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_shards_job(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Write every document to one of ``shards`` shards by its id: shard, slot, and the shard it would have with one more."""
    text, doc_id = F.coalesce(F.col("doc.text"), F.lit("")), F.col("doc.doc_id")
    return sharding.write_shards(documents(spark, data_dir), shards).select(
        doc_id, (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", sharding.jump_shard(doc_id, shards + 1).alias("grown_shard"),
    )
