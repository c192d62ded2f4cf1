"""Remove lines that are exact or near duplicates of an earlier line in the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from playmill.llm.arrays import lists, mix64
from playmill.llm.frames import (
    bind_once,
    document_key,
    semi_join_keys,
    join_lookup,
    map_texts,
    materialize,
    materialize_with_cleanup,
    share,
    iter_text_slices,
)
from playmill.llm.set_join import (
    SETS_PER_BLOCK,
    SUMMARY_FIELDS,
    find_matches_to_earlier_sets,
    summarize_sets,
    compute_token_frequency_levels,
)
from playmill.llm.words import (
    WORD_CHAR_PATTERN,
    TokenizedTexts,
    to_utf8_bytes,
    word_set,
)

JACCARD_THRESHOLD = 0.8


def _iter_word_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        TokenizedTexts(batch["text"]).hashes() for batch in iter_text_slices(batches)
    )


def _summarize_lines(
    texts: pa.Array, frequency_levels: np.ndarray, threshold: Fraction
) -> pa.Array:
    """For each text, return the line number, 128-bit word digest and set summary of every line that contains words."""
    words = TokenizedTexts(texts)
    line_starts = np.flatnonzero(
        np.frombuffer(b"\n" + words.data, np.uint8) == ord("\n")
    )
    first_line_indices = np.searchsorted(line_starts, words.text_starts)
    word_offsets = np.searchsorted(words.starts, line_starts)
    lines_with_words = np.flatnonzero(np.diff(word_offsets))
    text_offsets = np.searchsorted(lines_with_words, first_line_indices)

    hashes = words.hashes()
    offsets = np.append(word_offsets[lines_with_words], len(hashes))
    line_numbers = (
        lines_with_words - np.repeat(first_line_indices[:-1], np.diff(text_offsets))
    ).astype(np.int32)
    digests = [
        np.add.reduceat(hash_values, offsets[:-1]).view(np.int64)
        for hash_values in (hashes, mix64(hashes))
    ]
    fields = [
        line_numbers,
        *digests,
        *summarize_sets(offsets, hashes, frequency_levels, threshold),
    ]
    return lists(
        text_offsets,
        pa.StructArray.from_arrays(
            fields, "number digest check size bitmap prefix".split()
        ),
    )


def _deduplicate_exact_lines(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep the first of all lines with the same words, with its ``doc``, ``number``, set summary, ``id`` and ``rank``."""
    frequency_levels = share(
        texts.sparkSession,
        compute_token_frequency_levels(texts.select("text"), _iter_word_hashes),
    )
    lines = map_texts(
        texts,
        f"lines array<struct<number: int, digest: long, check: long, {SUMMARY_FIELDS}>>",
        lambda batch: [_summarize_lines(batch, frequency_levels.value, threshold)],
        drop=["text"],
    ).select("doc", inline("lines"))
    line = struct("doc", "number", "size", "bitmap", "prefix")
    first_occurrences = (
        lines.groupBy("digest", "check").agg(F.min(line).alias("line")).select("line.*")
    )
    rank = coalesce("doc.doc_id", lit(-(2**63)))
    return materialize(
        first_occurrences.withColumns(
            {"id": monotonically_increasing_id(), "rank": rank}
        )
    )


def _verify_candidate_pairs(
    pairs: DataFrame, lines: DataFrame, texts: DataFrame, threshold: Fraction
) -> DataFrame:
    """Fetch the text of each candidate pair and return the lines whose partner is earlier and meets the threshold."""
    candidate_lines = semi_join_keys(
        lines, col("id"), pairs.select(explode(array("id", "partner")))
    )
    candidates_by_doc = materialize(
        candidate_lines.groupBy("doc").agg(
            collect_list(struct("id", "number")).alias("wanted")
        )
    )

    def attach_line_text(all_lines: Column) -> Column:
        return transform(
            "wanted", lambda line: line.withField("line", all_lines[line["number"]])
        )

    candidate_docs = semi_join_keys(
        texts, xxhash64("doc"), candidates_by_doc.select(xxhash64("doc"))
    ).dropDuplicates(["doc"])
    line_texts = materialize(
        candidate_docs.join(candidates_by_doc, "doc").select(
            "doc", inline(bind_once(split("text", "\n"), attach_line_text))
        )
    )

    def filter_by_jaccard(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_set_pairs = zip(
                *(
                    map(word_set, to_utf8_bytes(batch[col_name]))
                    for col_name in ("line", "partner_line")
                )
            )
            is_similar = [
                len(a & b) * threshold.denominator >= len(a | b) * threshold.numerator
                for a, b in word_set_pairs
            ]
            yield batch.select(["id", "doc", "number"]).filter(
                pa.array(is_similar, pa.bool_())
            )

    position = struct("doc", "number")
    partners = line_texts.select("id", position, "line").toDF(
        "partner", "partner_place", "partner_line"
    )
    ordered_pairs = (
        pairs.join(line_texts, "id")
        .join(partners, "partner")
        .filter(col("partner_place") < position)
    )
    return ordered_pairs.drop("partner", "partner_place").mapInArrow(
        filter_by_jaccard, line_texts.select("id", "doc", "number").schema
    )


def _find_retained_lines(
    texts: DataFrame, threshold: Fraction, block_sets: int
) -> DataFrame:
    """For each ``doc``, return the numbers of the lines that contain words and match no earlier line."""
    lines = _deduplicate_exact_lines(texts, threshold)
    near_duplicates = find_matches_to_earlier_sets(
        lines,
        threshold,
        lambda pairs: _verify_candidate_pairs(pairs, lines, texts, threshold),
        block_sets,
    )
    removed_lines = near_duplicates.selectExpr("doc.*", "number gone")
    combined = lines.select("doc.*", "number").unionByName(
        removed_lines, allowMissingColumns=True
    )
    # A document's lines are spread across all partitions, so map-side aggregation would not reduce the shuffle.
    grouped = combined.repartition("text_hash", "doc_id").groupBy("text_hash", "doc_id")
    retained_lines = grouped.agg(
        array_except(collect_list("number"), collect_list("gone")).alias("numbers")
    )
    return retained_lines.select(struct("doc_id", "text_hash").alias("doc"), "numbers")


def _rebuild_text(kept: Column) -> Column:
    """Return a document's deduplicated text and line counts, given the numbers of its retained lines with words."""

    def remove_lines(lines: Column) -> Column:
        line_numbers = sequence(lit(0), size(lines) - 1)
        removal_candidates = array_except(line_numbers, coalesce(kept, array()))

        def build_result(removed: Column) -> Column:
            text = array_join(
                transform(
                    array_except(line_numbers, removed), lambda number: lines[number]
                ),
                "\n",
            )
            return struct(
                when(size(removed) > 0, text).otherwise(col("text")).alias("text"),
                size(coalesce(kept, array())).cast("long").alias("n_kept_lines"),
                size(removed).cast("long").alias("n_removed_lines"),
                removed.alias("removed_lines"),
            )

        return bind_once(
            F.filter(
                removal_candidates,
                lambda number: lines[number].rlike(WORD_CHAR_PATTERN),
            ),
            build_result,
        )

    return bind_once(split(coalesce("text", lit("")), "\n"), remove_lines)


def remove_similar_lines(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Remove from ``text`` each line whose word set has Jaccard similarity >= ``threshold`` with an earlier line's.

    Lines are split on ``\\n`` and ordered by ``doc_id``, then by position in the text. A line is compared with all
    earlier lines, including removed ones. Lines without words are always kept and are excluded from the counts.

    Adds ``n_kept_lines``, ``n_removed_lines`` and ``removed_lines`` (zero-based line numbers). Null and empty texts are
    unchanged, and a text with all lines removed becomes empty. Null ids sort first, and texts that share an id are
    ordered by hash. Duplicate rows are treated as one document and get the same result.

    Texts are never truncated, and empty input produces empty output. Existing columns with the same name as an output
    column are overwritten; all other columns are preserved.
    """
    if not 0.001 <= threshold <= 1:
        raise ValueError("the threshold must lie between 0.001 and 1")
    rational_threshold = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(document_key().alias("doc"), "text")
    retained_lines = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _find_retained_lines(texts, rational_threshold, block_sets),
    )
    return join_lookup(docs, document_key(), retained_lines, _rebuild_text)
