"""Ready-to-run corpus jobs over a folder of tables.

Each job takes a session and the folder holding ``documents.parquet``.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm import byte_repeats, exact_copies, line_windows, near_copies, order_sketch, packing, phrases, pieces, pseudonyms, quality, ranked_search, sim_sketch, word_repeats
from paysift.llm.arrays import documents


# Runs with the same key give the same pseudonyms.
KEY_VARIABLE = "PSEUDONYM_KEY"
_OWN_KEY = secrets.token_hex(16)


def pseudonym_key() -> str:
    """The secret key of pseudonyms.  Without one in the environment, each
    process makes up its own, so nobody can turn its pseudonyms back."""
    return os.environ.get(KEY_VARIABLE) or _OWN_KEY


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def keep_one_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark, for each document, which of its exact copies stays."""
    return exact_copies.exact_copies(documents(spark, data_dir)).withColumnRenamed("id", "doc_id")


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into training sequences; list each document's pieces."""
    pieces = packing.packed(documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"))
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset", "queue")


def sketch_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-sensitive fingerprints, measured on half-replaced texts."""
    sketches = order_sketch.order_sketches(documents(spark, data_dir))
    return sketches.select(F.col("id").alias("doc_id"), "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                           "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def encode_varied_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the corpus with merge-dropout and confirm that it decodes."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = pieces.encode_pieces(documents(spark, data_dir), model)
    return pieces.decode_pieces(encoded, model).select(
        F.col("id").alias("doc_id"), "pieces", F.size("pieces").alias("n_pieces"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"))


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop passages of three and more lines that came before in the corpus."""
    cleaned = line_windows.remove_repeated_lines(documents(spark, data_dir))
    return cleaned.select("doc_id", "text", "lines_before", "lines_removed")


def pseudonymise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace personal data in all texts by linked pseudonyms."""
    return pseudonyms.pseudonymised(documents(spark, data_dir), pseudonym_key()).select(
        "doc_id", "text", "values_replaced")


def rate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate every document by its text and its site; say which to keep."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    return quality.rate_documents(documents(spark, data_dir), labels).select(
        "doc_id", "source", "lang", "low_quality", "toxic", "keep")


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share most of their runs of three words."""
    return near_copies.near_copies(documents(spark, data_dir), shingle_words=3, percent=85) \
        .withColumnRenamed("id", "doc_id")


def _removed(spans: Column) -> Column:
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])


def remove_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop all strings of 100 bytes and more that came before in the corpus."""
    return byte_repeats.remove_repeated_bytes(documents(spark, data_dir)).select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_bytes"), _removed(F.col("removed")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop all passages of 13 words and more that earlier documents have."""
    return word_repeats.remove_repeated_words(documents(spark, data_dir)).select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_words"), _removed(F.col("removed")).alias("n_removed"),
        F.sha2("kept", 256).alias("kept_sha256"))


def search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that share most with each benchmark item, to find leaks."""
    items = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return ranked_search.ranked_search(documents(spark, data_dir), items).select(
        F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language that hold together best."""
    return phrases.collocations(documents(spark, data_dir))


def group_similar_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by fingerprints of their runs of three words."""
    return sim_sketch.similar_sketches(documents(spark, data_dir), shingle_words=3).withColumnRenamed("id", "doc_id")
