"""Tests for content-defined chunking and passage deduplication against sequential reference implementations."""

from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

from playmill.llm import queries
from playmill.llm.chunk_dedup import (
    MIN_SPAN_BYTES,
    chunk_texts,
    gear_hashes,
    remove_repeated_passages,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    corpus_order,
    make_documents_df,
    generate_text,
    read_document_texts,
)


def chunks(text):
    extents = (
        divmod(chunk["extent"], 1 << 32)
        for chunk in chunk_texts(pa.array([text], pa.string()))[0].as_py()
    )
    data = (text or "").encode()
    return [data[start:end] for start, end in extents]


def reference_chunk_dedup(rows):
    """Deduplicate in one pass with a set of seen chunks and return ``(doc_id, text, n_removed_bytes)`` per row."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=corpus_order):
        flagged_chunks = []
        for chunk in chunks(text):
            flagged_chunks.append((chunk in seen, chunk))
            seen.add(chunk)
        runs = [
            (is_duplicate, b"".join(chunk for _, chunk in run))
            for is_duplicate, run in groupby(flagged_chunks, lambda pair: pair[0])
        ]
        deduplicated = b"".join(
            run
            for is_duplicate, run in runs
            if not is_duplicate or len(run) < MIN_SPAN_BYTES
        )
        results[doc_id, text] = (
            doc_id,
            text and deduplicated.decode(),
            len((text or "").encode()) - len(deduplicated),
        )
    return [results[row] for row in rows]


def test_gear_hashes_match_sequential_rolling_hash():
    data = np.random.default_rng(4).integers(0, 256, 300, np.uint8)
    rolling_hash, expected = 0, []
    for pos in range(len(data)):
        rolling_hash = (rolling_hash << 1) + int(
            gear_hashes(data[pos : pos + 1])[0]
        ) & 0xFFFF
        expected.append(rolling_hash)
    assert gear_hashes(data).tolist() == expected


def reference_chunks(data, gear_table):
    """Split at local hash minima (16 bytes on each side), preferring word starts, then character boundaries."""
    padded = b"\n" * 32 + data + b"\n" * 32
    rolling_hash = 0
    scores = [None]
    for prev_byte, byte in pairwise(padded):
        rolling_hash = (rolling_hash << 1) + gear_table[prev_byte] & 0xFFFF
        scores.append(
            (0x80 <= byte < 0xC0, prev_byte > 0x20 or byte <= 0x20, rolling_hash >> 2)
        )
    boundaries, last_min_pos = [0], 0
    for pos in range(1, len(data)):
        score = scores[pos + 32]
        left_scores = scores[pos + 16 : pos + 32]
        right_scores = scores[pos + 33 : pos + 49]
        if score < min(left_scores) and score <= min(right_scores):
            boundaries.append(last_min_pos := pos)
        elif (
            score <= min(left_scores + right_scores)
            and (pos - last_min_pos) // 32 > (boundaries[-1] - last_min_pos) // 32
        ):
            boundaries.append(pos)
    return [data[start:end] for start, end in pairwise([*boundaries, len(data)])]


def test_chunk_boundaries_match_reference():
    gear_table = [
        int(gear_hashes(np.array([byte], np.uint8))[0]) for byte in range(256)
    ]
    for text in (
        generate_text(1, 900),
        generate_text(2, 300, n_distinct=2),
        "é日 " * 90 + "la " * 200,
        "a" * 300,
        "x",
    ):
        assert chunks(text) == reference_chunks(text.encode(), gear_table)


def test_chunking_is_lossless_and_respects_character_boundaries():
    cjk_text = "".join(
        map(chr, np.random.default_rng(5).integers(0x4E00, 0x9FFF, 2000))
    )
    for text in (cjk_text, *(text for _, text in EDGE_CASE_ROWS)):
        assert "".join(chunk.decode() for chunk in chunks(text)) == (text or "")
    assert len(chunks(cjk_text)) > 100


def test_chunking_is_independent_of_batching():
    texts = [generate_text(i, i) if i % 3 else "\n" * i + "la " * i for i in range(60)]
    assert chunk_texts(pa.array(texts)).to_pylist() == [
        chunk_texts(pa.array([text]))[0].as_py() for text in texts
    ]


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(6, 2000)
    for pos in range(0, len(text), 701):
        assert len(set(chunks(text)) - set(chunks(f"{text[:pos]}!{text[pos:]}"))) <= 4


def test_removes_long_duplicate_passages_and_keeps_short_common_phrases():
    passages = [generate_text(f"passage {i}", 51) for i in range(300)]
    common_phrase = generate_text("stock", 12)
    texts = [
        f"{generate_text(i, i % 37)} {passages[i % 300]} {generate_text(f'end {i}', 30)} {common_phrase}"
        for i in range(600)
    ]
    removed_bytes = [
        n_bytes for *_, n_bytes in reference_chunk_dedup(list(enumerate(texts)))
    ]
    assert not any(removed_bytes[:300]) and all(removed_bytes[300:])


def test_deduplicates_long_runs_of_a_repeated_word():
    (_, first_text, _), (_, second_text, _) = reference_chunk_dedup(
        [(1, "One " + "la " * 300), (2, "Another " + "la " * 100 + "end")]
    )
    assert (
        len(first_text) < 200 and len(second_text) < 150 and second_text.endswith("end")
    )
    assert len(chunks("a" * 32_000)) < 1100


def test_deduplication_matches_reference(spark, like_a_cluster):
    passage = generate_text("hot", 80).replace("w", "é")
    rows = [
        *EDGE_CASE_ROWS,
        (9999, f"ahead {LONG_TEXT}"),
        (50, f"{generate_text(0, 60)}\n" * 3),
    ]
    rows += [
        (i, f"{generate_text(i, i)} {passage} {generate_text(f'end {i}', 20)}")
        for i in range(40)
    ]
    actual = collect_and_check_passthrough(
        remove_repeated_passages(make_documents_df(spark, rows, "n_removed_bytes"))
    )
    assert_rows_equal(
        [(row.doc_id, row.text, row.n_removed_bytes) for row in actual],
        reference_chunk_dedup(rows),
    )
    assert [row.doc_id for row in actual if passage in (row.text or "")] == [0]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_passage_dedup_query_matches_reference(spark, small_tables):
    actual = queries.passage_dedup(spark, small_tables).select(
        "doc_id", "text", "n_removed_bytes"
    )
    assert_rows_equal(actual, reference_chunk_dedup(read_document_texts(small_tables)))
