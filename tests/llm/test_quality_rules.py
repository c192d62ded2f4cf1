"""Test text statistics against a Python reference and learned rules on held-out labels. Low-quality text is synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql.functions import lit

from playmill.llm import queries, queries_sql
from playmill.llm.decision_list import Condition, Rule, learn_rules
from playmill.llm.quality_rules import (
    evaluate_quality,
    drop_low_quality_documents,
    learn_quality_rules,
)
from playmill.scratch import checkpoint
from playmill.sources.tables import read_table
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    make_documents_df,
    generate_text,
    read_document_texts,
)

LABELS_SCHEMA = "doc_id long, quality int"


def expected_base_statistics(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 50 or 2 * n_repeat > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat,
        failed,
    )


def test_statistics_match_python_reference(spark):
    rng = random.Random(7)
    random_texts = [
        "".join(rng.choices("ab#é\U0001f3b5   \n\r\x0b", k=3 * size))
        for size in range(100)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(
            [
                *random_texts,
                "a a a",
                "a a a a",
                *(generate_text(size, size, 4) for size in range(80)),
            ]
        ),
    ]
    actual = collect_and_check_passthrough(
        evaluate_quality(
            make_documents_df(spark, rows).withColumn("N_WORDS", lit("replaced")), []
        )
    )
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    assert len(actual) == len(rows)
    for row in actual:
        assert (
            tuple(row[column] for column in columns)
            == expected_base_statistics(row.text)
            and row.kept != row.base_failed
        )


def test_sequential_covering_learns_conjunction_and_second_rule_from_noisy_labels():
    rng = np.random.default_rng(8)

    def sample_dataset():
        features = {name: rng.random(6000) for name in "abcd"}
        return features, (features["a"] > 0.6) & (features["b"] <= 0.3) | (
            features["c"] > 0.95
        )

    (train_features, train_labels), (test_features, test_labels) = (
        sample_dataset(),
        sample_dataset(),
    )
    rules = learn_rules(train_features, train_labels ^ (rng.random(6000) < 0.04))
    assert len(rules) <= 3 and {"a", "b"} in [
        {condition.feature for condition in rule.conditions} for rule in rules
    ]
    assert (
        np.mean(
            np.any([rule.holds(test_features) for rule in rules], axis=0) == test_labels
        )
        > 0.995
    )
    assert learn_rules(train_features, rng.random(6000) < 0.04) == []


def test_first_condition_maximizes_information_gain():
    rng = np.random.default_rng(9)
    features = {name: rng.integers(20, size=400) / 2 for name in "abc"}
    target = (features["b"] <= 3) ^ (rng.random(400) < 0.1)
    grow_mask = np.random.default_rng(0).random(400) >= 1 / 3

    def compute_gain(condition):
        covered = target[grow_mask & condition.holds(features)]
        return (
            covered.sum() * math.log2(covered.mean() / target[grow_mask].mean())
            if covered.any()
            else 0
        )

    candidates = [
        Condition(name, above, split / 4)
        for name in "abc"
        for above in (True, False)
        for split in range(1, 38, 2)
    ]
    assert learn_rules(features, target, seed=0)[0].conditions[0] == max(
        candidates, key=compute_gain
    )


def test_rejected_by_reports_first_matching_rule(spark):
    rules = [
        Rule((Condition("symbols_per_word", True, 0.5),)),
        Rule((Condition("capital_share", True, 0.1),)),
    ]
    rows = list(
        enumerate(
            [
                generate_text(0, 60),
                generate_text(1, 60).upper(),
                generate_text(2, 60).upper().replace(" ", "# "),
                None,
            ]
        )
    )
    docs_df = make_documents_df(spark, rows)
    reasons = [None, "capital_share > 0.1", "symbols_per_word > 0.5", None]
    assert_rows_equal(
        evaluate_quality(docs_df, rules).select("doc_id", "rejected_by"),
        list(enumerate(reasons)),
    )
    assert_rows_equal(
        drop_low_quality_documents(docs_df, rules), docs_df.filter("doc_id = 0")
    )


def test_handles_dirty_labels_and_empty_tables(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (n, generate_text(n, 60).replace(" ", " | " if n % 3 == 0 else " "))
            for n in range(90)
        ),
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(90)] * 2 + [
        (0, 1),
        (1, None),
        (None, 0),
        (9001, 0),
        (777, 0),
    ]
    docs_df = make_documents_df(spark, rows)
    labels_df = spark.createDataFrame(labels, LABELS_SCHEMA)
    rules = learn_quality_rules(docs_df, labels_df, max_examples=60)
    filtered_df = drop_low_quality_documents(docs_df, rules).filter("doc_id < 90")
    assert_rows_equal(filtered_df.select("doc_id"), [(n,) for n in range(90) if n % 3])
    assert (
        learn_quality_rules(docs_df, labels_df.limit(0))
        == learn_quality_rules(docs_df.limit(0), labels_df)
        == []
    )
    assert evaluate_quality(make_documents_df(spark, []), rules).collect() == []


def test_learned_rules_generalize_to_held_out_documents(spark, medium_tables):
    docs_df = queries.read_documents(spark, medium_tables)
    labels_df = read_table(spark, medium_tables, "labels")
    rules = learn_quality_rules(docs_df, labels_df.filter("doc_id % 2 = 0"))
    held_out_df = evaluate_quality(
        docs_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"), rules
    ).filter("NOT base_failed")
    is_kept, is_good = np.array(held_out_df.select("kept", "quality").collect(), bool).T
    assert (
        is_kept[is_good].mean() > 0.995
        and is_kept[~is_good].mean() < 0.3
        and np.mean(is_kept == is_good) > 0.96
    )


def expected_features(text):
    n_words, n_chars, n_symbols, n_dup_lines, n_repeat, _ = expected_base_statistics(
        text
    )
    n_lines = sum(bool(line.strip()) for line in text.split("\n"))
    return {
        "symbols_per_word": n_symbols / n_words,
        "capital_share": sum(map(str.isupper, text)) / n_chars,
        "digit_share": sum(map(text.count, "0123456789")) / n_chars,
        "stops_per_word": sum(map(text.count, ".,;:!?")) / n_words,
        "repeat_word_share": n_repeat / n_words,
        "dup_line_share": n_dup_lines / n_lines,
        "distinct_word_share": len(set(text.split())) / n_words,
        "mean_word_length": n_chars / n_words,
        "words_per_line": n_words / n_lines,
    }


def test_quality_verdicts_match_sql_and_python_references(spark, small_tables):
    verdicts_df = checkpoint(queries.quality_verdicts(spark, small_tables))
    assert_matches_sql(
        verdicts_df.drop("kept", "rejected_by"),
        small_tables,
        queries_sql.BASE_QUALITY_STATISTICS,
    )
    rules = learn_quality_rules(
        *(read_table(spark, small_tables, name) for name in ("documents", "labels"))
    )
    expected = [
        (
            doc_id,
            not expected_base_statistics(text)[-1]
            and not any(rule.holds(expected_features(text)) for rule in rules),
        )
        for doc_id, text in read_document_texts(small_tables)
    ]
    assert rules
    assert_rows_equal(verdicts_df.select("doc_id", "kept"), expected)
