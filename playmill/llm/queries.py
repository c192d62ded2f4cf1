"""Queries that run the corpus operators with production settings over full tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from playmill.llm import byte_bpe
from playmill.llm.best_fit import pack_sequences, unpack_pieces
from playmill.llm.chat_format import build_training_texts
from playmill.llm.chunk_dedup import remove_repeated_passages
from playmill.llm.decontamination import find_overlaps
from playmill.llm.line_dedup import remove_similar_lines
from playmill.llm.near_dedup import assign_near_duplicate_clusters
from playmill.llm.pseudonyms import pseudonymize
from playmill.llm.quality_rules import evaluate_quality, learn_quality_rules
from playmill.llm.text_encoder import TextEncoder
from playmill.llm.token_files import read_token_files, write_token_files
from playmill.operators.partitioning import cores
from playmill.scratch import new_scratch_path
from playmill.sources.files import total_bytes
from playmill.sources.tables import read_table, table_path

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
PACKED_EOS_TOKEN_ID = 0

SECRET_CONFIG_KEY = "spark.playmill.pseudonyms.secret"

# Spark's minimum file split size. Inputs with fewer bytes than this per core leave some cores idle.
_SPLIT_BYTES = 4 << 20


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it is too small to give every core an input split."""
    docs = read_table(spark, data_dir, "documents")
    is_small = (
        total_bytes(spark, table_path(data_dir, "documents"))
        < cores(docs) * _SPLIT_BYTES
    )
    return docs.repartition(cores(docs)) if is_small else docs


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def chat_training_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML with assistant response spans, dropping duplicates and prefixes of longer ones."""
    return build_training_texts(read_table(spark, data_dir, "conversations"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which benchmark items match."""
    return find_overlaps(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and report each document's offset and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    encoder = TextEncoder(get_tokenizer_path(WORD_TOKENIZER_FILE), by_words=True)
    write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, encoder, EOS_TOKEN_ID
    )
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("packed_ids").alias("ids_crc32")
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages across the corpus, keeping the first occurrence of each."""
    deduped_df = remove_repeated_passages(_read_texts(spark, data_dir))
    return deduped_df.withColumn("has_repeats", col("n_removed_bytes") > 0)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and quality filter result, using rules learned from ``labels``."""
    docs = _read_texts(spark, data_dir)
    evaluated_df = evaluate_quality(
        docs, learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the representative to keep."""
    return assign_near_duplicate_clusters(_read_texts(spark, data_dir)).drop("text")


def pseudonymized_documents(
    spark: SparkSession, data_dir: str, secret: str | None = None
) -> DataFrame:
    """Replace the personal identifiers in every document with pseudonyms.

    The key is ``secret``, falling back to the ``spark.playmill.pseudonyms.secret`` config. One of them is required.
    """
    return pseudonymize(
        _read_texts(spark, data_dir), secret or spark.conf.get(SECRET_CONFIG_KEY, None)
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and report digests of its token ids and of the decoded bytes."""
    vocabulary = byte_bpe.Vocabulary.read(get_tokenizer_path(BYTE_RANKS_FILE))
    return byte_bpe.encode(_read_texts(spark, data_dir), vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2(byte_bpe.decode(col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line from every document."""
    return remove_similar_lines(_read_texts(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 2,048-token sequences, unpack them, and report each piece's position and checksum."""
    encoder = TextEncoder(get_tokenizer_path(WORD_TOKENIZER_FILE), by_words=True)
    pieces_df = unpack_pieces(
        pack_sequences(_read_texts(spark, data_dir), encoder, PACKED_EOS_TOKEN_ID)
    )
    checksum = crc32("packed_ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )
