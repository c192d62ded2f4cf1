"""Quality filtering with a small set of interpretable rules learned from labelled documents.

Evaluating a corpus takes a single scan using built-in expressions, with no shuffle and no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, greatest, lit, struct, xxhash64

from playmill.llm.decision_list import Rule, first_matching_rule, learn_rules
from playmill.llm.frames import with_struct_fields
from playmill.llm.text_statistics import text_statistics

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_EXAMPLES = 20_000

# Features available to the rules, each defined as a (numerator, denominator) pair of text statistics.
_RATIO_FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stops_per_word": ("n_stops", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def _feature_columns() -> dict[str, Column]:
    return {
        name: col(numerator) / greatest(denominator, lit(1))
        for name, (numerator, denominator) in _RATIO_FEATURES.items()
    }


def _with_text_statistics(docs: DataFrame) -> DataFrame:
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return with_struct_fields(docs, text_statistics(col("text"))).withColumn(
        "base_failed", base_failed
    )


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> list[Rule]:
    """Learn rejection rules from ``labels``, which has columns ``doc_id`` and ``quality`` (0 is bad, 1 is good).

    Samples at most ``max_examples`` labelled documents by id hash and collects their features to the driver.
    Documents that fail the base rule are uninformative and are excluded. Null ids and labels are ignored, multiple
    labels for an id are resolved by majority vote (ties count as good), and examples are deduplicated. Returns no
    rules if there are no examples.
    """
    sample_order = [xxhash64("doc_id"), "doc_id"]
    sampled_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg((avg("quality") < 0.5).alias("bad"))
        .orderBy(*sample_order)
        .limit(max_examples)
    )
    examples = (
        _with_text_statistics(
            docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
        )
        .filter(~col("base_failed"))
        .select(
            "doc_id",
            "bad",
            *(column.alias(name) for name, column in _feature_columns().items()),
        )
        .distinct()
        .orderBy(*sample_order, *_RATIO_FEATURES)
        .limit(max_examples)
        .collect()
    )
    features = {
        name: np.array([example[name] for example in examples])
        for name in _RATIO_FEATURES
    }
    return learn_rules(features, np.array([example.bad for example in examples], bool))


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the :func:`text_statistics` columns and the quality filter result for each document.

    ``base_failed`` flags texts with fewer than 50 words, including null and empty ones, and texts with more than half
    their words in repeated n-grams. ``rejected_by`` is the first matching rule in ``rules``. ``kept`` is true if the
    document passes both checks. Rows are evaluated independently of their ids.

    Texts are never truncated, and empty input yields an empty result. Existing columns with an output column's name
    are overwritten and all others pass through.
    """
    evaluated_df = _with_text_statistics(docs).withColumn(
        "rejected_by", first_matching_rule(rules, _feature_columns())
    )
    return evaluated_df.withColumn(
        "kept", ~col("base_failed") & col("rejected_by").isNull()
    )


def drop_low_quality_documents(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with their original columns unchanged."""
    return (
        evaluate_quality(docs.select(struct("*").alias("row"), "text"), rules)
        .filter("kept")
        .select("row.*")
    )
