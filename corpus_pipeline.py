"""Corpus preprocessing pipeline: quality filtering, line and document deduplication, decontamination, tokenisation.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` is the data
directory containing ``documents``, ``labels`` and ``benchmark``. Every stage except the last preserves its input
columns, whatever their names, and all stages accept an empty table. Texts are never truncated.
Duplicate rows are processed identically until the near-deduplication stage keeps one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, sha2, size, struct, when

from playmill.llm import byte_bpe
from playmill.llm.decontamination import decontaminate
from playmill.llm.frames import document_key, materialize_with_cleanup
from playmill.llm.line_dedup import remove_similar_lines
from playmill.llm.near_dedup import drop_near_duplicates, assign_near_duplicate_clusters
from playmill.llm.quality_rules import (
    MIN_WORDS,
    drop_low_quality_documents,
    learn_quality_rules,
)
from playmill.llm.queries import BYTE_RANKS_FILE, read_documents, get_tokenizer_path
from playmill.llm.text_statistics import word_count
from playmill.sources.tables import read_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base or learned quality rules, including those with null or empty text."""
    return drop_low_quality_documents(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate lines, keeping the first occurrence, and drop documents reduced to fragments.

    A document that loses lines is dropped if it has fewer than ``MIN_WORDS`` words left or was a near duplicate.
    Near duplicates are flagged on the original text, because line removal leaves only their edits, which the next
    stage could not match. Documents with no removed lines, including null and empty texts, pass through unchanged.
    The ``n_chars`` column is updated if present.
    """
    original_key = document_key().alias("uncut")

    def find_near_duplicates() -> DataFrame:
        clusters = assign_near_duplicate_clusters(
            docs.select(original_key, "doc_id", "text")
        )
        return (
            clusters.filter(~col("kept"))
            .select("uncut", lit(True).alias("is_copy"))
            .distinct()
        )

    packed = docs.select(
        struct("*").withField("text", lit("")).alias("row"),
        original_key,
        "doc_id",
        "text",
    )
    deduped = remove_similar_lines(packed).join(
        materialize_with_cleanup(spark, find_near_duplicates), "uncut", "left"
    )
    is_unchanged = col("n_removed_lines") == 0
    text = col("text")
    has_enough_content = col("is_copy").isNull() & (word_count(text) >= MIN_WORDS)
    row = col("row").withField("text", text)
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", when(is_unchanged, col("row.n_chars")).otherwise(length(text))
        )
    return (
        deduped.filter(is_unchanged | has_enough_content)
        .select(row.alias("row"))
        .select("row.*")
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a window of benchmark text; null and empty texts never match."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ``ids`` and add ``n_tokens`` and ``text_sha256``; null is treated as empty.

    ``round_trips`` is true if decoding the ids reproduces the text. Existing columns with these four names are
    overwritten.
    """
    vocabulary = byte_bpe.Vocabulary.read(get_tokenizer_path(BYTE_RANKS_FILE))
    encoded = byte_bpe.encode(
        docs.withColumn("text_sha256", sha2(coalesce("text", lit("")), 256)), vocabulary
    )
    decoded_sha256 = sha2(byte_bpe.decode(col("ids"), vocabulary), 256)
    return encoded.withColumns(
        {
            "n_tokens": size("ids").cast("long"),
            "round_trips": decoded_sha256 == col("text_sha256"),
        }
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", drop_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``.

    Each stage's output is materialised as Parquet in the shared directory and deleted once the next one is written.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if not n_stages:
            return read_documents(spark, sf_dir)
        return materialize_with_cleanup(
            spark,
            lambda: STAGES[n_stages - 1][1](spark, run_stages(n_stages - 1), sf_dir),
        )

    return run_stages(len(STAGES))
