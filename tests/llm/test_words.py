"""Test the array helpers against pure Python reference implementations."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from playmill.llm.arrays import (
    unique_per_segment,
    lengths_to_offsets,
    align_batches_by_key,
)
from playmill.llm.words import TokenizedTexts
from tests.llm.corpora import words_of


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("aAb9é日 _\n\x00", max_size=60), min_size=1, max_size=6
    )
)
def test_tokenization_matches_reference_and_hashes_are_consistent(texts):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()))
    words = tokenized.spellings().to_pylist()
    hashes = tokenized.hashes().tolist()
    assert [words[start:end] for start, end in pairwise(tokenized.offsets)] == list(
        map(words_of, texts)
    )
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * position + "b" + "a" * (99 - position) for position in range(100)]
    assert len(set(TokenizedTexts(pa.array(variants)).hashes())) == 100


def test_unique_per_segment_handles_many_segments():
    rng = np.random.default_rng(1)
    offsets = lengths_to_offsets(rng.integers(0, 4, 140_000))
    values = rng.integers(0, 3, offsets[-1]).astype(np.uint64)
    new_offsets, distinct, counts = unique_per_segment(offsets, values)
    actual = list(zip(distinct.tolist(), counts.tolist()))
    expected = [
        sorted(Counter(values[start:end].tolist()).items())
        for start, end in pairwise(offsets)
    ]
    assert [actual[start:end] for start, end in pairwise(new_offsets)] == expected


def test_key_groups_are_not_split_across_batches():
    batches = [
        pa.record_batch({"k": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [1, 2], [], [2], [2, 3, 4])
    ]
    assert [batch["k"].to_pylist() for batch in align_batches_by_key(batches, "k")] == [
        [1, 1, 1],
        [2, 2, 2, 3],
        [4],
    ]
