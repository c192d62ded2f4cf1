"""Test periodic run detection against a brute-force search of all periods and word positions. All texts are synthetic."""

import hashlib
import random
import re
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import lit

from playmill.llm.arrays import lengths_to_offsets
from playmill.llm.pair_grammar import find_maximal_runs, build_re_pair_grammar
from playmill.llm.periodic_runs import collapse_runs, find_runs, build_run_report
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    make_documents_df,
    generate_text,
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_runs(words, min_length=6, min_repeats=4):
    """Return ``start, length, period`` for each run, keeping only the shortest period for each span."""
    word_to_id = {}
    ids = np.array(
        [word_to_id.setdefault(word, len(word_to_id)) for word in words], np.int32
    )
    runs = {}
    for period in range(1, len(ids) // min_repeats + 1):
        bounds = np.flatnonzero(
            np.diff(ids[period:] == ids[:-period], prepend=False, append=False)
        ).reshape(-1, 2)
        for start, end in bounds[
            bounds[:, 1] - bounds[:, 0] + period
            >= max(min_length, min_repeats * period)
        ].tolist():
            runs.setdefault((start, end - start + period), period)
    return sorted(
        ((*span, period) for span, period in runs.items()),
        key=lambda run: (run[0], run[2]),
    )


def brute_force_report(doc_id, words):
    runs = brute_force_runs(words)
    dropped_positions = {
        position
        for start, length, period in runs
        for position in range(start + period, start + length)
    }
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    collapsed_text = " ".join(
        word for position, word in enumerate(words) if position not in dropped_positions
    )
    hash_inputs = "".join("{},{},{}\n".format(*run) for run in runs), collapsed_text
    return (
        doc_id,
        len(runs),
        *top_run_stats,
        *(hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs),
    )


def generate_nested_repeats(rng, depth):
    if not depth:
        return rng.choices(range(rng.randrange(1, 4)), k=rng.randrange(1, 4))
    unit = [
        word
        for _ in range(rng.randrange(1, 3))
        for word in generate_nested_repeats(rng, depth - 1)
    ]
    return (
        unit * rng.randrange(1, 6)
        + unit[: rng.randrange(len(unit))]
        + generate_nested_repeats(rng, 0)
    )


def thue_morse(order):
    return [i.bit_count() % 2 for i in range(1 << order)]


@pytest.mark.parametrize("min_length, repeats", [(6, 4), (4, 4), (20, 5)])
def test_finds_all_maximal_runs_in_nested_and_overlapping_repeats(min_length, repeats):
    rng = random.Random(repeats * min_length)
    sequences = [generate_nested_repeats(rng, rng.randrange(4)) for _ in range(400)]
    sequences += [
        rng.choices([0, 1], [9, 1], k=400),
        [0] * 3000,
        ([0] * 300 + [1]) * 4,
        [],
        [0],
    ]
    # The two halves of the Thue-Morse sequence differ, but their polynomial hashes collide.
    sequences.append(thue_morse(11) * 4)
    offsets = lengths_to_offsets([len(sequence) for sequence in sequences])
    actual = find_maximal_runs(
        np.concatenate(sequences).astype(np.int32), offsets, min_length, repeats
    )
    assert actual.T.tolist() == [
        [offset + start, offset + start + length, period]
        for offset, sequence in zip(offsets.tolist(), sequences)
        for start, length, period in brute_force_runs(sequence, min_length, repeats)
    ]


def test_grammar_for_repeated_sequence_is_compact_and_expands_consistently():
    words = np.tile(np.random.default_rng(1).integers(30, size=50), 400)
    grammar = build_re_pair_grammar(words, np.array([0, len(words)]))
    assert len(grammar.use_rule) == len(words) - 1 and len(grammar.start) < 120
    for rule, start in zip(grammar.use_rule, grammar.use_start):
        expansion = words[grammar.start[rule] : grammar.end[rule]]
        assert np.array_equal(words[start : start + len(expansion)], expansion)


def test_reports_match_brute_force_on_edge_cases_and_repetitive_texts(spark):
    rng = random.Random(3)
    separators = [" ", "\n", "\t ", " \r\n"]
    texts = [
        "".join(
            f"é{word}{rng.choice(separators)}"
            for word in generate_nested_repeats(rng, 2)
        )
        for _ in range(200)
    ]
    texts += [
        "a a a a a",
        "a a a a a a",
        "a b a b a b a",
        "x A a A a A a A a",
        "a " * 6 + "b " * 6,
        "a\xa0" * 9,
    ]
    texts.append(f"start {(generate_text(4, 2500) + ' ') * 8}end")
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    expected = [brute_force_report(doc_id, split_words(text)) for doc_id, text in rows]
    assert_rows_equal(
        build_run_report(collapse_runs(make_documents_df(spark, rows))), expected
    )


def test_collapse_runs_preserves_whitespace_and_passthrough_columns(spark):
    rows = [
        (1, " So:\tno, é no, é\nno, é no, é no,\n\nthe end "),
        (2, None),
        (3, "left  alone\n"),
    ]
    collapsed = collect_and_check_passthrough(
        collapse_runs(
            make_documents_df(spark, rows).withColumn("runs", lit("replaced"))
        )
    )
    assert sorted(
        (row.doc_id, row.text, row.n_words, [tuple(run) for run in row.runs])
        for row in collapsed
    ) == [
        (1, " So:\tno, é\n\nthe end ", 12, [(1, 9, 2)]),
        (2, None, 0, []),
        (3, "left  alone\n", 2, []),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "word")]])
def test_empty_null_and_single_word_inputs_have_no_runs(spark, rows):
    assert [
        row.runs for row in find_runs(make_documents_df(spark, rows)).collect()
    ] == [[]] * len(rows)


def test_rejects_min_repeats_below_four(spark):
    with pytest.raises(ValueError, match="at least 4"):
        find_runs(make_documents_df(spark, []), min_repeats=3)
