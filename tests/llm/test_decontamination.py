"""Test benchmark overlap detection against brute-force n-gram matching. The benchmark items are synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playmill.llm import queries, queries_sql
from playmill.llm.decontamination import (
    PASS_BYTES,
    BenchmarkIndex,
    decontaminate,
    find_overlaps,
)
from playmill.llm.words import TokenizedTexts
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    make_documents_df,
    generate_text,
    words_of,
)

QUESTION = "Which of the three rivers flows north into the frozen bay"
ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (10, f"{QUESTION} today"),
    (2, "the LARGEST"),
    (3, LONG_TEXT[-200:]),
    (None, "smallest id"),
    (4, None),
    (5, "?!"),
    (6, "éa"),
    *((100 + i, generate_text(i, 4 + i, n_distinct=2)) for i in range(12)),
]
ROWS = [
    *EDGE_CASE_ROWS,
    (1, f"Éé: {QUESTION.upper()}?\nNo idea."),
    (2, "Which of the three rivers"),
    (3, "flows north into the frozen bay"),
    *((100 + i, generate_text(f"doc {i}", 60, n_distinct=2)) for i in range(20)),
]


def create_benchmark_df(spark, items=ITEMS):
    return spark.createDataFrame(items, "item_id long, text string")


def expected_overlap(text):
    words = words_of(text)
    matched_positions = set()
    matched_item_ids = set()
    item_ids_by_ngram = {}
    for item_id, item_text in ITEMS:
        item_words = words_of(item_text)
        for start in range(max(len(item_words) - 9, bool(item_words))):
            item_ids_by_ngram.setdefault(
                tuple(item_words[start : start + 10]), set()
            ).add(item_id)
    for length in set(map(len, item_ids_by_ngram)):
        for start in range(len(words) - length + 1):
            if item_ids := item_ids_by_ngram.get(tuple(words[start : start + length])):
                matched_positions.update(range(start, start + length))
                matched_item_ids |= item_ids
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
    )


@pytest.mark.parametrize("pass_bytes", [PASS_BYTES, 300])
def test_overlaps_match_brute_force_in_single_and_multiple_passes(spark, pass_bytes):
    overlaps_df = find_overlaps(
        make_documents_df(spark, ROWS, "n_words n_hit"),
        create_benchmark_df(spark),
        pass_bytes=pass_bytes,
    )
    assert not any(
        "doc_id" in pq.read_schema(path.removeprefix("file://")).names
        for path in overlaps_df.inputFiles()
    )
    actual = collect_and_check_passthrough(overlaps_df)
    assert_rows_equal(
        [(row.doc_id, row.n_words, row.n_hit, row.item_ids) for row in actual],
        [(doc_id, *expected_overlap(text)) for doc_id, text in ROWS],
    )


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        TokenizedTexts, "hashes", lambda tokenized: tokenized.lengths.astype(np.uint64)
    )
    index = BenchmarkIndex(pa.table(list(zip(*ITEMS)), ["item_id", "text"]), 10)
    _, spans, _ = index.scan(pa.array([text for _, text in ROWS]))
    assert spans.value_lengths().to_pylist() == [
        expected_overlap(text)[1] for _, text in ROWS
    ]


def test_removes_contaminated_documents_or_spans(spark):
    rows = [
        (1, f"Éé: {QUESTION}?\nNo idea. The largest!"),
        (2, None),
        (3, "clean"),
        (4, QUESTION),
    ]
    docs = make_documents_df(spark, rows)
    docs_removed_df, spans_removed_df = (
        decontaminate(docs, create_benchmark_df(spark), mode)
        for mode in ("documents", "spans")
    )
    assert docs_removed_df.columns == spans_removed_df.columns == docs.columns
    assert_rows_equal(
        [row[:2] for row in collect_and_check_passthrough(docs_removed_df)], rows[1:3]
    )
    assert_rows_equal(
        [row[:2] for row in collect_and_check_passthrough(spans_removed_df)],
        [(1, "Éé: No idea. "), *rows[1:3], (4, "")],
    )


def test_empty_tables(spark):
    assert (
        find_overlaps(
            make_documents_df(spark, []), create_benchmark_df(spark)
        ).collect()
        == []
    )
    assert decontaminate(
        make_documents_df(spark, ROWS), create_benchmark_df(spark, [])
    ).count() == len(ROWS)


def test_query_matches_reference_sql(spark, small_tables):
    assert_matches_sql(
        queries.benchmark_overlap(spark, small_tables),
        small_tables,
        queries_sql.BENCHMARK_OVERLAP,
    )
