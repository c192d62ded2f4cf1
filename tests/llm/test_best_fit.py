"""Tests for sequence packing, checked against a linear-scan reference packer and direct tokenizer output."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from playmill.llm import queries
from playmill.llm.best_fit import pack_best_fit, pack_sequences, unpack_pieces
from playmill.llm.text_encoder import TextEncoder
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    read_document_texts,
)


@pytest.fixture(scope="module")
def tokenizer_path():
    return queries.get_tokenizer_path(queries.WORD_TOKENIZER_FILE)


def reference_best_fit(sizes, capacity, max_open_bins):
    """Run best-fit packing with a linear scan and return the bin loads in closing order."""
    open_loads, closed_loads = [], []
    for size in sizes:
        load = max((load for load in open_loads if load + size <= capacity), default=0)
        if load:
            open_loads.remove(load)
        if load + size == capacity:
            closed_loads.append(capacity)
            continue
        if len(open_loads) == max_open_bins:
            closed_loads.append(open_loads.pop(open_loads.index(max(open_loads))))
        open_loads.append(load + size)
    return closed_loads + sorted(open_loads, reverse=True)


def expected_pieces(tokenizer_path, rows, max_length):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = Counter()
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), max_length)):
            piece_tokens = token_ids[start : start + max_length]
            pieces[
                doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()
            ] += 1
    return pieces


def sequence_lengths(pieces):
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    return list(end_offsets.values())


@pytest.mark.parametrize("open_bins", [1, 2, 7, 1000])
def test_bitset_packer_matches_linear_scan(open_bins):
    sizes = random.Random(open_bins).choices(range(1, 101), k=3000)
    bins = list(
        pack_best_fit(((size, item) for item, size in enumerate(sizes)), 100, open_bins)
    )
    assert sorted(item for items in bins for item in items) == list(range(len(sizes)))
    assert [sum(sizes[item] for item in items) for items in bins] == reference_best_fit(
        sizes, 100, open_bins
    )


def test_edge_case_rows_round_trip_through_packing(
    spark, like_a_cluster, tokenizer_path
):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a " * 63),
        (2, "a " * 64),
        *((seed, generate_text(seed, seed % 30)) for seed in range(3, 99)),
    ]
    sequences = pack_sequences(
        make_documents_df(spark, rows),
        TextEncoder(tokenizer_path),
        0,
        length=64,
        open_bins=256,
    )
    pieces = unpack_pieces(sequences).collect()
    actual = Counter(
        (row.doc_id, row.piece, row.start, row.length, bytes(row.packed_ids))
        for row in pieces
    )
    assert actual == expected_pieces(tokenizer_path, rows, 64)
    assert max(sequence_lengths(pieces)) == 64


def test_duplicate_rows_are_distributed_across_packers(spark, tokenizer_path):
    docs = make_documents_df(spark, [(None, "one and the same row")] * 600)
    sequences = pack_sequences(
        docs, TextEncoder(tokenizer_path), 0, length=32, open_bins=8
    ).collect()
    pieces_per_packer = Counter(
        row.sequence_id >> 32 for row in sequences for _ in row.pieces
    )
    assert pieces_per_packer.total() == 600 and max(pieces_per_packer.values()) < 120


def test_packing_is_independent_of_partitioning(spark, tokenizer_path):
    docs = make_documents_df(
        spark, [(doc_id, generate_text(doc_id, doc_id % 9)) for doc_id in range(300)]
    )
    single_partition_rows, multi_partition_rows = (
        sorted(
            pack_sequences(
                partitioned_df, TextEncoder(tokenizer_path), 0, length=50, open_bins=10
            ).collect()
        )
        for partitioned_df in (docs.coalesce(1), docs.repartition(5))
    )
    assert single_partition_rows == multi_partition_rows


def test_empty_input_returns_no_sequences(spark, tokenizer_path):
    assert (
        pack_sequences(
            make_documents_df(spark, []), TextEncoder(tokenizer_path), 0
        ).collect()
        == []
    )


def test_corpus_packing_is_near_optimal(spark, small_tables, tokenizer_path):
    pieces = queries.packed_pieces(spark, small_tables).collect()
    expected = expected_pieces(tokenizer_path, read_document_texts(small_tables), 2048)
    assert sorted(row[:5] for row in pieces) == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 2048 and len(lengths) <= math.ceil(sum(lengths) / 2048) + 1
