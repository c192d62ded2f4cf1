"""Tests for byte-level BPE: parity with tiktoken and lossless round trips."""

import hashlib
import random
import string

import pytest
import tiktoken
from pyspark.sql.functions import col

from playmill.llm import queries
from playmill.llm.byte_bpe import (
    SPLIT_PATTERN,
    Vocabulary,
    decode,
    encode,
    make_pretokenizer,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    make_documents_df,
    read_document_texts,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(queries.get_tokenizer_path(queries.BYTE_RANKS_FILE))


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    encoding = tiktoken.Encoding(
        "own",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


def test_encoding_matches_tiktoken_and_round_trips(
    spark, configure, vocabulary, expected_ids
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(11)
    texts = [
        "".join(rng.choices("aaes'll12.=é日\U0001f3b5 \x1c  \n", k=size))
        for size in range(150)
    ]
    texts += [char * size for char in "a =0" for size in (2, 3, 5, 47, 48, 49, 50, 333)]
    texts += [
        "".join(rng.choices(string.ascii_lowercase, k=20_000)),
        "".join(rng.choices("acgt", k=5000)),
    ]
    texts.append("a\u0558's")
    texts.append("\n".join(token.decode(errors="ignore") for token in vocabulary.ranks))
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    encoded_df = encode(
        make_documents_df(spark, rows, replaced="ids"), vocabulary, cached_words=200
    )
    actual = collect_and_check_passthrough(
        encoded_df.withColumn("decoded", decode(col("ids"), vocabulary))
    )
    assert_rows_equal(
        [(row.doc_id, row.ids, row.decoded) for row in actual],
        [(doc_id, expected_ids(text), (text or "").encode()) for doc_id, text in rows],
    )


def test_character_classes_match_tiktoken_for_all_code_points():
    characters = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    pretokenize = make_pretokenizer()
    unmatched_chars = set(characters)
    for char_class, example in {r"\p{L}": "a", r"\p{N}": "1", r"\s": "\n"}.items():
        class_encoding = tiktoken.Encoding(
            "sieve", pat_str=char_class, mergeable_ranks=byte_ranks, special_tokens={}
        )
        matched_chars = example + class_encoding.decode(
            class_encoding.encode_ordinary(characters)
        )
        assert pretokenize(matched_chars) == [matched_chars]
        unmatched_chars -= set(matched_chars)
    assert len(pretokenize("!" + "".join(unmatched_chars))) == 1


def test_no_shuffle_between_operators_sharing_word_ids(spark, vocabulary, capsys):
    encode(
        make_documents_df(spark, EDGE_CASE_ROWS[:3]).repartition(2), vocabulary
    ).explain()
    plan_sections = capsys.readouterr().out.split("MapInArrow")
    assert len(plan_sections) == 3 and "Exchange" not in plan_sections[1]


def test_encodes_very_long_word_and_invalid_utf8(spark, vocabulary, expected_ids):
    # The second document is intentionally invalid UTF-8.
    raw_df = spark.createDataFrame(
        [(0, b"ab" * 200_000), (1, b"caf\xe9 ok")], "doc_id long, text binary"
    )
    long_word_row, invalid_utf8_row = sorted(
        encode(
            raw_df.withColumn("text", col("text").cast("string")), vocabulary
        ).collect()
    )
    assert long_word_row.ids == expected_ids("ab" * 1000) * 200
    assert invalid_utf8_row.ids == expected_ids("caf� ok")


def test_decoding_keeps_partial_characters_and_skips_unknown_ids(spark, vocabulary):
    lead_byte_id = vocabulary.ranks[b"\xc3"]
    ids_df = spark.createDataFrame(
        [([lead_byte_id, -1, 10**6, None, lead_byte_id],), ([],), (None,)],
        "ids array<int>",
    )
    assert_rows_equal(
        ids_df.select(decode(col("ids"), vocabulary).alias("bytes")),
        [(b"\xc3\xc3",), (b"",), (None,)],
    )


def test_rejects_invalid_bpe_vocabularies():
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    with pytest.raises(ValueError):
        Vocabulary({b"a": 0})
    with pytest.raises(ValueError):
        list(Vocabulary({**byte_ranks, b"abc": 256, b"ab": 257}).merges())


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert encode(make_documents_df(spark, []), vocabulary).collect() == []


def test_round_trip_query_matches_tiktoken(spark, tiny_tables, expected_ids):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = (
        (doc_id, text, expected_ids(text))
        for doc_id, text in read_document_texts(tiny_tables)
    )
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in encoded
    ]
    assert_rows_equal(queries.byte_bpe_round_trip(spark, tiny_tables), expected)
