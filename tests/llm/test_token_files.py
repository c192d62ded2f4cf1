"""Exact round-trip tests for Elias-Fano encoding and token files."""

import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playmill.llm import queries
from playmill.llm.elias_fano import EliasFano
from playmill.llm.text_encoder import TextEncoder
from playmill.llm.token_files import TokenShard, read_token_files, write_token_files
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus_order,
    make_documents_df,
    generate_text,
    read_document_texts,
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.get_tokenizer_path(queries.WORD_TOKENIZER_FILE))


@pytest.fixture(scope="module")
def forgetful_encoder():
    return TextEncoder(
        queries.get_tokenizer_path(queries.WORD_TOKENIZER_FILE),
        by_words=True,
        cached_words=50,
    )


def expected_token_layout(rows, tokenizer, end_id):
    """Yield ``doc_id, start, n_tokens`` and the packed token IDs for each row, in corpus order."""
    start = 0
    for doc_id, text in sorted(rows, key=corpus_order):
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            end_id,
        ]
        yield doc_id, start, len(token_ids), np.array(token_ids, "<u4").tobytes()
        start += len(token_ids)


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 20), max_size=40),
    st.integers(1, 40),
)
def test_select_returns_every_value(values, repeats):
    values = np.repeat(np.array(sorted(values), np.uint64), repeats)
    encoded = EliasFano.from_bytes(EliasFano.of(values).to_bytes())
    assert np.array_equal(encoded.select(np.arange(len(values))[::-1]), values[::-1])


def test_encoded_offsets_use_near_optimal_space():
    offsets = np.cumsum(np.random.default_rng(3).integers(1, 2000, 100_000))
    encoded = EliasFano.of(offsets)
    assert 8 * len(encoded.to_bytes()) / len(offsets) < np.log2(1000) + 2.25
    assert np.array_equal(encoded.select(np.arange(100_000)), offsets)
    with pytest.raises(IndexError):
        encoded.select([100_000])
    with pytest.raises(ValueError):
        EliasFano.of([2, 1])


@settings(deadline=None, database=None)
@given(
    texts=st.lists(
        st.text("aΣİs'1.é́   \n\x0b\x1c\x01日", max_size=30), min_size=1, max_size=5
    )
)
def test_per_word_encoding_matches_full_text_encoding(
    tokenizer, forgetful_encoder, texts
):
    offsets, token_ids = forgetful_encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids[start:end].tolist() for start, end in pairwise(offsets)
    ] == expected


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    path = queries.get_tokenizer_path("byte_bpe_50k.json")
    text = "two  spaces\n"
    assert (
        TextEncoder(path).encode(pa.array([text]))[1].tolist()
        == Tokenizer.from_file(path).encode(text).ids
    )
    with pytest.raises(ValueError):
        TextEncoder(path, by_words=True)


@pytest.mark.parametrize(("end_id", "width"), [(1, 2), (70_000, 4)])
def test_token_files_contain_all_rows_in_id_order(
    spark, like_a_cluster, tokenizer, forgetful_encoder, tmp_path, end_id, width
):
    rows = [
        *EDGE_CASE_ROWS,
        *((i * 7 % 40, generate_text(i, 30 * i)) for i in range(40)),
    ]
    manifest = sorted(
        write_token_files(
            make_documents_df(spark, rows), str(tmp_path), forgetful_encoder, end_id
        ).collect()
    )
    expected = list(expected_token_layout(rows, tokenizer, end_id))
    # Simulate a partial shard left by a task attempt on a lost executor.
    (tmp_path / "shard-0000000-00000-lost.ids").write_bytes(b"torn")
    assert_rows_equal(read_token_files(spark, str(tmp_path)), expected)

    assert len(manifest) > 2
    token_stream = np.concatenate(
        [
            np.fromfile(tmp_path / f"{shard.name}.ids", f"<u{width}")
            for shard in manifest
        ]
    )
    assert token_stream.astype("<u4").tobytes() == b"".join(row[-1] for row in expected)
    last_shard = TokenShard(f"file:{tmp_path}/{manifest[-1].name}")
    assert last_shard[len(last_shard) - 1].astype("<u4").tobytes() == expected[-1][-1]
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents_df(spark, rows), str(tmp_path), forgetful_encoder, end_id
        )


def test_task_rolls_over_to_new_shard_at_token_limit(
    spark, configure, tokenizer, forgetful_encoder, tmp_path
):
    configure(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
        }
    )
    rows = [(doc_id, f"word {doc_id}") for doc_id in range(6)]
    assert (
        write_token_files(
            make_documents_df(spark, rows),
            str(tmp_path),
            forgetful_encoder,
            1,
            shard_tokens=2,
        ).count()
        == 3
    )
    assert_rows_equal(
        read_token_files(spark, str(tmp_path)),
        list(expected_token_layout(rows, tokenizer, 1)),
    )


def test_empty_table_writes_no_shards(spark, forgetful_encoder, tmp_path):
    assert (
        write_token_files(
            make_documents_df(spark, []), str(tmp_path), forgetful_encoder, 1
        ).collect()
        == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_token_file_contents_query_matches_tokenizer(spark, tiny_tables, tokenizer):
    expected = [
        (*metadata, zlib.crc32(packed_ids))
        for *metadata, packed_ids in expected_token_layout(
            read_document_texts(tiny_tables), tokenizer, 1
        )
    ]
    assert_rows_equal(queries.token_file_contents(spark, tiny_tables), expected)
