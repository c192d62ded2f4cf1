"""Jobs that run the corpus operators on Parquet tables, write to an output directory and return a summary report."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    size,
    try_divide,
    zeroifnull,
)

from playmill.llm import (
    best_fit,
    byte_bpe,
    chunk_dedup,
    decontamination,
    license_scan,
    line_dedup,
    periodic_runs,
    pseudonyms,
    quality_rules,
)
from playmill.llm.chat_format import build_training_parts, build_training_texts
from playmill.llm.conversation_repair import repair_conversations, get_repaired_turns
from playmill.llm.near_dedup import MinHashSettings, drop_near_duplicates
from playmill.llm.text_encoder import TextEncoder
from playmill.llm.token_files import write_token_files
from playmill.operators.totals import count_table_rows
from playmill.sources.tables import read_parquet, write_table


def _aggregate_totals(df: DataFrame, *count_cols: str) -> DataFrame:
    return df.agg(
        count("*").alias("n_rows"),
        *(zeroifnull(F.sum(name)).alias(name) for name in count_cols),
    )


def _write_filtered_documents(
    docs: DataFrame, filtered_df: DataFrame, output: str
) -> DataFrame:
    return count_table_rows(
        n_read=docs, n_kept=write_table(filtered_df, output, "documents")
    )


def format_chats(
    spark: SparkSession, conversations: str, output: str, part_turns: int | None = None
) -> DataFrame:
    """Write conversations to the ``chats`` table as ChatML, whole or in parts, skipping snapshots of other ones."""
    turns = read_parquet(spark, conversations)
    rendered_df = (
        build_training_parts(turns, part_turns)
        if part_turns
        else build_training_texts(turns)
    )
    return _aggregate_totals(write_table(rendered_df, output, "chats"), "n_turns")


def repair_chats(spark: SparkSession, conversations: str, output: str) -> DataFrame:
    """Write the repaired ``conversations`` and the applied ``edits``, and report edit counts by type."""
    edits = write_table(
        repair_conversations(read_parquet(spark, conversations)), output, "edits"
    )
    write_table(get_repaired_turns(edits), output, "conversations")
    count_col_by_edit = {
        "K": "n_kept",
        "R": "n_reroled",
        "D": "n_deleted",
        "I": "n_inserted",
    }
    counts = (
        count_if(col("edit") == edit).alias(name)
        for edit, name in count_col_by_edit.items()
    )
    return edits.agg(*counts, zeroifnull(F.sum("cost")).alias("cost"))


def scan_licenses(
    spark: SparkSession, files: str, output: str, templates: str | None = None
) -> DataFrame:
    """Scan a table of ``repo``, ``path`` and ``text``, write the ``licenses`` table, and count files by license."""
    scanned_df = license_scan.scan_licenses(
        read_parquet(spark, files), templates and read_parquet(spark, templates)
    )
    return (
        write_table(scanned_df.drop("text"), output, "licenses")
        .groupBy("license")
        .agg(count("*").alias("n_files"))
    )


def filter_quality(
    spark: SparkSession,
    documents: str,
    labels: str,
    output: str,
    max_examples: int = quality_rules.MAX_EXAMPLES,
) -> DataFrame:
    """Learn quality rules from the labels, write the ``documents`` that pass, and report the rules."""
    docs = read_parquet(spark, documents)
    rules = quality_rules.learn_quality_rules(
        docs, read_parquet(spark, labels), max_examples
    )
    report = _write_filtered_documents(
        docs, quality_rules.drop_low_quality_documents(docs, rules), output
    )
    return report.withColumn("rules", lit(list(map(str, rules))))


def dedup_lines(
    spark: SparkSession,
    documents: str,
    output: str,
    threshold: float = line_dedup.JACCARD_THRESHOLD,
) -> DataFrame:
    """Write the ``documents`` with near-duplicate lines removed, keeping the first occurrence."""
    deduped_df = line_dedup.remove_similar_lines(
        read_parquet(spark, documents), threshold
    )
    return _aggregate_totals(
        write_table(deduped_df, output, "documents"), "n_kept_lines", "n_removed_lines"
    )


def dedup_passages(
    spark: SparkSession,
    documents: str,
    output: str,
    min_span_bytes: int = chunk_dedup.MIN_SPAN_BYTES,
) -> DataFrame:
    """Write the ``documents`` with duplicate passages removed, keeping the first occurrence."""
    deduped_df = chunk_dedup.remove_repeated_passages(
        read_parquet(spark, documents), min_span_bytes
    )
    return _aggregate_totals(
        write_table(deduped_df, output, "documents"), "n_removed_bytes"
    )


def collapse_runs(
    spark: SparkSession,
    documents: str,
    output: str,
    min_repeats: int = periodic_runs.MIN_REPEATS,
) -> DataFrame:
    """Write the ``documents`` with each run of periodically repeated words collapsed to a single period."""
    collapsed_df = periodic_runs.collapse_runs(
        read_parquet(spark, documents), min_repeats=min_repeats
    )
    return _aggregate_totals(
        write_table(collapsed_df, output, "documents").withColumn(
            "n_runs", size("runs")
        ),
        "n_runs",
    )


def dedup_documents(
    spark: SparkSession,
    documents: str,
    output: str,
    threshold: float = MinHashSettings.threshold,
) -> DataFrame:
    """Write the deduplicated ``documents``, keeping the first of each near-duplicate cluster."""
    docs = read_parquet(spark, documents)
    return _write_filtered_documents(
        docs, drop_near_duplicates(docs, MinHashSettings(threshold=threshold)), output
    )


def decontaminate(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    output: str,
    remove: str = "documents",
) -> DataFrame:
    """Write the ``documents``, dropping those that overlap the benchmark or, with ``spans``, only the matching spans."""
    docs = read_parquet(spark, documents)
    return _write_filtered_documents(
        docs,
        decontamination.decontaminate(docs, read_parquet(spark, benchmark), remove),
        output,
    )


def pseudonymize(
    spark: SparkSession,
    documents: str,
    key_file: str,
    output: str,
    inverse: bool = False,
) -> DataFrame:
    """Write the ``documents`` with personal identifiers pseudonymized, or restored if ``inverse`` is set."""
    secret = Path(key_file).read_text().strip()
    rewritten_df = pseudonyms.pseudonymize(
        read_parquet(spark, documents), secret, inverse=inverse
    )
    return _aggregate_totals(
        write_table(rewritten_df, output, "documents"), "n_pseudonyms"
    )


def encode_bytes(
    spark: SparkSession, documents: str, ranks: str, output: str
) -> DataFrame:
    """Write the ``tokens`` table, replacing each text with its token ids from a ``.tiktoken`` ranks file."""
    encoded_df = byte_bpe.encode(
        read_parquet(spark, documents), byte_bpe.Vocabulary.read(ranks)
    )
    return _aggregate_totals(
        write_table(encoded_df.withColumn("n_tokens", size("ids")), output, "tokens"),
        "n_tokens",
    )


def pack_tokens(
    spark: SparkSession,
    documents: str,
    tokenizer: str,
    end_id: int,
    output: str,
    by_words: bool = False,
) -> DataFrame:
    """Write binary shards of token ids, with their indexes and manifest, to the new directory ``output``."""
    manifest = write_token_files(
        read_parquet(spark, documents), output, TextEncoder(tokenizer, by_words), end_id
    )
    return _aggregate_totals(manifest, "n_docs", "n_tokens").withColumnRenamed(
        "n_rows", "n_shards"
    )


def pack_sequences(
    spark: SparkSession,
    documents: str,
    tokenizer: str,
    end_id: int,
    output: str,
    length: int = best_fit.SEQUENCE_LENGTH,
    by_words: bool = False,
) -> DataFrame:
    """Pack documents into training sequences, write the ``sequences`` table, and report the fill ratio."""
    packed_df = best_fit.pack_sequences(
        read_parquet(spark, documents), TextEncoder(tokenizer, by_words), end_id, length
    )
    sequences_df = write_table(packed_df, output, "sequences").withColumn(
        "n_tokens", expr("length(packed_ids) div 4")
    )
    return _aggregate_totals(sequences_df, "n_tokens").withColumn(
        "fill", try_divide("n_tokens", col("n_rows") * length)
    )


JOBS = (
    repair_chats,
    format_chats,
    scan_licenses,
    filter_quality,
    dedup_lines,
    dedup_passages,
    collapse_runs,
    dedup_documents,
    decontaminate,
    pseudonymize,
    encode_bytes,
    pack_tokens,
    pack_sequences,
)
