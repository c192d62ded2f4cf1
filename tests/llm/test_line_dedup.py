"""Test fuzzy line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
from fractions import Fraction

import pytest

from playmill.llm import frames, queries, set_join
from playmill.llm.line_dedup import remove_similar_lines
from playmill.llm.set_join import (
    SETS_PER_BLOCK,
    SUMMARY_FIELDS,
    find_matches_to_earlier_sets,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    corpus_order,
    make_documents_df,
    replace_random_words,
    generate_text,
    read_document_texts,
    words_of,
)


def expected_line_dedup(rows, threshold_percent=80):
    """Return ``doc_id``, the deduplicated text and the removed line numbers for each row."""
    seen_word_sets, results = set(), {}
    for doc_id, text in sorted(set(rows), key=corpus_order):
        lines, removed_lines = (text or "").split("\n"), []
        for line_number, words in enumerate(
            frozenset(words_of(line)) for line in lines
        ):
            overlaps = (
                (len(words & other), len(words) + len(other))
                for other in seen_word_sets
            )
            if words and any(
                100 * shared >= threshold_percent * (total - shared)
                for shared, total in overlaps
            ):
                removed_lines.append(line_number)
            seen_word_sets.add(words)
        deduped_text = "\n".join(
            line
            for line_number, line in enumerate(lines)
            if line_number not in removed_lines
        )
        results[doc_id, text] = doc_id, text and deduped_text, removed_lines
    return [results[row] for row in rows]


@pytest.fixture(scope="module")
def rows():
    """Build documents from small-vocabulary lines, near-threshold variants of several lengths and one very common line."""
    rng = random.Random(12)
    lines = [
        generate_text(seed, rng.randrange(1, 16), n_distinct=18) for seed in range(500)
    ]
    for size in (5, 10, 60, 70, 300):
        lines += [
            replace_random_words(
                generate_text(f"family {size}", size),
                rng.randrange(2 + size // 7),
                seed,
            )
            for seed in range(50)
        ]
    lines += ["", "---", "Click HERE to subscribe!", "subscribe: click here to"] * 40
    lines += [
        generate_text("edge", 8),
        generate_text("edge", 10),
        generate_text("edge", 13),
        replace_random_words(LONG_TEXT, 900, 1),
    ]
    rng.shuffle(lines)
    return [
        *EDGE_CASE_ROWS,
        *(
            (start, "\n".join(lines[start : start + 9]))
            for start in range(0, len(lines), 9)
        ),
    ]


@pytest.mark.parametrize(
    ("percent", "block_sets"), [(80, SETS_PER_BLOCK), (80, 8), (55, 30)]
)
def test_removed_lines_match_brute_force(spark, rows, percent, block_sets):
    actual = collect_and_check_passthrough(
        remove_similar_lines(
            make_documents_df(spark, rows, "removed_lines"), percent / 100, block_sets
        )
    )
    assert_rows_equal(
        [(row.doc_id, row.text, row.removed_lines) for row in actual],
        expected_line_dedup(rows, percent),
    )
    for row in actual:
        assert row.n_kept_lines == sum(
            bool(words_of(line)) for line in (row.text or "").split("\n")
        )


def test_large_cluster_is_matched_without_enumerating_all_pairs(spark):
    common_token = 5 << 44
    similar_sets = [(i, i, 10, bytes(8), [common_token]) for i in range(3000)]
    pair_counts = []

    def verify_pairs(pairs_df):
        """Accept every candidate pair, except that set 2000 matches only its immediate predecessor."""
        pair_counts.append(pairs_df.count())
        return pairs_df.filter("id != 2000 OR partner = 1999").select("id")

    sets_df = spark.createDataFrame(
        similar_sets, f"struct<id: long, rank: long, {SUMMARY_FIELDS}>"
    )
    assert_rows_equal(
        find_matches_to_earlier_sets(
            sets_df, Fraction(4, 5), verify_pairs, block_sets=500
        ),
        [(i,) for i in range(1, 3000)],
    )
    assert len(pair_counts) > 1 and sum(pair_counts) < 3 * len(similar_sets)


def test_templated_lines_below_threshold_are_pruned_before_pairing(spark, monkeypatch):
    assignment_counts = []
    original_search = set_join._search
    monkeypatch.setattr(
        set_join,
        "_search",
        lambda df, *args: assignment_counts.append(df.count())
        or original_search(df, *args),
    )
    rows = [(i, f"order {i} has been shipped") for i in range(600)] + [
        (400, "order has been shipped")
    ]
    actual_df = remove_similar_lines(
        make_documents_df(spark, rows), block_sets=10
    ).select("doc_id", "text", "removed_lines")
    assert_rows_equal(actual_df, expected_line_dedup(rows))
    assert sum(assignment_counts) < 5 * len(rows)


@pytest.mark.slow
def test_block_assignments_scale_linearly_for_lines_of_only_common_words(
    spark, monkeypatch
):
    assignment_counts = []
    original_search = set_join._search
    monkeypatch.setattr(
        set_join,
        "_search",
        lambda df, *args: assignment_counts.append(df.count())
        or original_search(df, *args),
    )

    def count_assignments(n_lines):
        rng = random.Random(n_lines)
        lines = (
            " ".join(f"f{field}v{rng.randrange(6)}" for field in range(12))
            for _ in range(n_lines)
        )
        rows = list(
            enumerate(
                [
                    *lines,
                    *(
                        generate_text(seed, 1 + seed % 6, n_distinct=5)
                        for seed in range(300)
                    ),
                ]
            )
        )
        assignment_counts.clear()
        actual_df = remove_similar_lines(
            make_documents_df(spark, rows), block_sets=10
        ).select("doc_id", "text", "removed_lines")
        assert_rows_equal(actual_df, expected_line_dedup(rows))
        return sum(assignment_counts)

    assert count_assignments(4000) < 8 * count_assignments(1000)


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert remove_similar_lines(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        remove_similar_lines(make_documents_df(spark, []), 0)


def test_query_matches_brute_force_without_broadcast_joins(
    spark, tiny_tables, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_KEYS", 0)
    actual_df = queries.line_dedup(spark, tiny_tables).select(
        "doc_id", "text", "removed_lines"
    )
    assert_rows_equal(actual_df, expected_line_dedup(read_document_texts(tiny_tables)))
