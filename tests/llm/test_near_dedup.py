"""Test near-duplicate clustering against exact similarity computed for all document pairs."""

import math
import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from playmill.llm import near_dedup, queries
from playmill.llm.components import connected_components
from playmill.llm.near_dedup import (
    MinHashSettings,
    drop_near_duplicates,
    assign_near_duplicate_clusters,
)
from playmill.llm.prob_minhash import WeightedShingles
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


def weights(text):
    words = words_of(text)
    counts = Counter(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def probability_jaccard(x, y):
    weight_pair_counts = Counter(
        (x[shingle], y[shingle]) for shingle in x.keys() | y.keys()
    )
    shared = ((a, b, count) for (a, b), count in weight_pair_counts.items() if a and b)
    return sum(
        count / sum(n * max(c / a, d / b) for (c, d), n in weight_pair_counts.items())
        for a, b, count in shared
    )


def expected_duplicate_classes(rows):
    """Yield the expected ``doc_id, class_id, class_size, kept`` for each row."""
    shingle_weights = {text or "": weights(text) for _, text in rows}
    cluster_by_text = {text: {text} for text in shingle_weights}
    for a, b in combinations(shingle_weights, 2):
        if (
            not shingle_weights[a].keys().isdisjoint(shingle_weights[b].keys())
            and probability_jaccard(shingle_weights[a], shingle_weights[b])
            >= 0.8 - 1e-9
        ):
            merged = cluster_by_text[a] | cluster_by_text[b]
            cluster_by_text.update(dict.fromkeys(merged, merged))
    for row in rows:
        cluster_rows = [
            other for other in rows if (other[1] or "") in cluster_by_text[row[1] or ""]
        ]
        representative = min(cluster_rows, key=corpus_order)
        yield row[0], representative[0], len(cluster_rows), row == representative


@pytest.fixture(scope="module")
def rows():
    """Build near-threshold variants, a chain with dissimilar ends, many exact duplicates and a pair at exactly 0.8 similarity."""
    texts = [
        replace_random_words(generate_text("family", 150), 1 + seed % 4, seed)
        for seed in range(70)
    ]
    chain = [generate_text("chain", 100)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], 2, 100 + step))
    texts += [
        *chain,
        *[generate_text("copies", 30)] * 40,
        generate_text("edge", 44),
        generate_text("edge", 54),
        generate_text("edge", 35),
    ]
    texts += [
        "Two words",
        "two, WORDS!",
        "two words more",
        replace_random_words(LONG_TEXT, 50, 0),
    ]
    random.Random(9).shuffle(texts)
    return [*EDGE_CASE_ROWS, *enumerate(texts)]


def test_similarity_upper_bound_and_signatures_agree_with_probability_jaccard():
    texts = [generate_text(seed, 30 + 40 * seed, n_distinct=2) for seed in range(5)] + [
        "w0 w1 w0 w1 w0"
    ]
    shingles = WeightedShingles(pa.array(texts), 5)
    signatures = shingles.signatures(4000)
    for a, b in combinations(range(len(texts)), 2):
        exact = probability_jaccard(weights(texts[a]), weights(texts[b]))
        assert shingles.similarity(a, b) == pytest.approx(exact)
        assert shingles.upper_bounds(a, np.array([b]))[0] >= exact - 1e-12
        assert np.mean(signatures[a] == signatures[b]) == pytest.approx(exact, abs=0.03)
    assert np.array_equal(
        WeightedShingles(pa.array(texts[2:3]), 5).signatures(4000)[0], signatures[2]
    )


def test_connected_components_on_long_chain_and_star_graphs(spark):
    chain = random.Random(10).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (200, leaf) for leaf in range(100, 200)
    ]
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in range(101, 201)
    ]
    assert_rows_equal(
        connected_components(spark.createDataFrame(edges, "node long, root long")),
        expected,
    )


@pytest.mark.parametrize("block_bytes", [MinHashSettings.block_bytes, 4000])
def test_clusters_match_brute_force_regardless_of_block_size(spark, rows, block_bytes):
    docs = make_documents_df(spark, rows, replaced="class_id kept")
    actual = collect_and_check_passthrough(
        assign_near_duplicate_clusters(docs, MinHashSettings(block_bytes=block_bytes))
    )
    assert_rows_equal(
        [(row.doc_id, row.class_id, row.class_size, row.kept) for row in actual],
        list(expected_duplicate_classes(rows)),
    )


def test_documents_sharing_only_one_passage_are_pruned_before_pairing(
    spark, monkeypatch
):
    assignment_counts = []
    original_links = near_dedup._links
    monkeypatch.setattr(
        near_dedup,
        "_links",
        lambda df, *args: assignment_counts.append(df.count())
        or original_links(df, *args),
    )
    texts = [
        f"{generate_text('passage', 100)} {generate_text(seed, 30)}"
        for seed in range(400)
    ]
    docs = make_documents_df(
        spark, list(enumerate([*texts, replace_random_words(texts[7], 1, 0)]))
    )
    actual_df = assign_near_duplicate_clusters(docs, MinHashSettings(block_bytes=4000))
    assert_rows_equal(
        actual_df.select("doc_id", "class_id"),
        [*((doc_id, doc_id) for doc_id in range(400)), (400, 7)],
    )
    assert sum(assignment_counts) < 4 * len(texts)


@pytest.mark.slow
def test_block_assignments_scale_linearly_for_templated_pages(spark, monkeypatch):
    assignment_counts = []
    original_links = near_dedup._links
    monkeypatch.setattr(
        near_dedup,
        "_links",
        lambda df, *args: assignment_counts.append(df.count())
        or original_links(df, *args),
    )

    def count_assignments(n_pages):
        layouts = random.Random(n_pages).sample(
            list(product(range(20), range(20, 40), range(40, 60))), n_pages
        )
        pages = [
            " ".join(
                [
                    generate_text("passage", 100),
                    *(generate_text(part, 25) for part in layout),
                ]
            )
            for layout in layouts
        ]
        near_duplicates = [
            replace_random_words(page, 2, seed) for seed, page in enumerate(pages[:40])
        ]
        assignment_counts.clear()
        docs = make_documents_df(spark, list(enumerate(pages + near_duplicates)))
        actual_df = assign_near_duplicate_clusters(
            docs, MinHashSettings(block_bytes=4000)
        ).select("doc_id", "class_id")
        assert_rows_equal(
            actual_df, [(doc_id, doc_id % n_pages) for doc_id in range(n_pages + 40)]
        )
        return sum(assignment_counts)

    assert count_assignments(1600) < 8 * count_assignments(400)


def test_keeps_exactly_one_row_per_cluster(spark):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    deduped_df = drop_near_duplicates(docs)
    expected = {
        row
        for row, (*_, is_representative) in zip(
            EDGE_CASE_ROWS, expected_duplicate_classes(EDGE_CASE_ROWS)
        )
        if is_representative
    }
    assert deduped_df.columns == docs.columns
    assert_rows_equal(
        [row[:2] for row in collect_and_check_passthrough(deduped_df)], list(expected)
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_near_duplicate_clusters(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, tiny_tables):
    assert_rows_equal(
        queries.near_duplicates(spark, tiny_tables),
        list(expected_duplicate_classes(read_document_texts(tiny_tables))),
    )
