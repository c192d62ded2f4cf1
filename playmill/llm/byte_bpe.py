"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

Merges are applied by a fold (``aggregate``) over a word's bytes that looks up pairs in a literal rank map. Each task
merges only the words missing from its cache. A small Python step before the fold pretokenizes the texts and finds
the cache misses, and another after it concatenates the token ids, so words are never shuffled.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Callable, Iterator, Mapping
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_position,
    array_prepend,
    coalesce,
    concat,
    element_at,
    flatten,
    from_json,
    get,
    lit,
    replace,
    shiftleft,
    shiftright,
    split,
    transform,
    trim,
    when,
    zip_with,
)

from playmill.llm.arrays import lists, lengths_to_offsets
from playmill.llm.frames import (
    bind_once,
    add_columns_in_batches,
    coalesce_small_partitions,
    iter_text_slices,
    unique_column_name,
)
from playmill.llm.word_cache import CACHE_CAPACITY, WordTokenCache, WordIndexer

# Pretokenization pattern used by GPT-2 and related models. Each match is merged independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16. Existing tokenizers do not classify them as letters or numbers.
_POST_UNICODE_16_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

# Bit shift that distributes pairs of small ids, which are the most common, across the rank map's hash buckets.
_BUCKET_SPREAD = 6
_ID_BITS = 32
_NO_MERGE = 1 << 62

# Up to this many tokens, each fold step merges one occurrence of a pair; above it, all occurrences of that pair.
_SHORT_WORD_BYTES = 48

# A fold cannot exit early, and even a no-op step copies its state, so long words are merged in rounds of growing size.
_STEP_BUDGETS = [_SHORT_WORD_BYTES, 1 << 9, 1 << 13, 1 << 30]


class Vocabulary:
    """A mapping from tokens to their ranks, which also serve as token ids.

    Every byte must be a token, and every longer token must be built from lower-rank merges, as BPE training ensures.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("every single byte must have a rank")
        self.ranks = dict(ranks)

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
        with open(path, "rb") as lines:
            return cls(
                {
                    base64.b64decode(token): int(rank)
                    for token, rank in map(bytes.split, lines)
                }
            )

    @property
    def size(self) -> int:
        """The highest token id plus one."""
        return max(self.ranks.values()) + 1

    def merges(self) -> Iterator[tuple[int, int, int]]:
        """Yield ``(left_id, right_id, merged_id)`` for each multi-byte token."""
        for token, rank in self.ranks.items():
            parts = [bytes([byte]) for byte in token]
            while len(parts) > 2:
                min_rank, pos = min(
                    (self.ranks.get(a + b, rank), i)
                    for i, (a, b) in enumerate(pairwise(parts))
                )
                if min_rank >= rank:
                    raise ValueError(
                        f"no merges of lower rank make the token {token!r}"
                    )
                parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
            if len(parts) == 2:
                yield self.ranks[parts[0]], self.ranks[parts[1]], rank

    def joinable_bytes(self) -> np.ndarray:
        """Return a 256x256 boolean matrix marking the byte pairs that are adjacent in at least one token."""
        joinable = np.zeros((256, 256), bool)
        for pair in {pair for token in self.ranks for pair in pairwise(token)}:
            joinable[pair] = True
        return joinable


def _json_literal(value: list, json_type: str, data_type: str) -> Column:
    """Build a large literal by sending it to the JVM as one JSON string, which the optimizer constant-folds."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), json_type).cast(
        data_type
    )


def merge_bytes(word: Column, vocabulary: Vocabulary) -> Column:
    """Return the BPE token ids of a word, given as a non-empty array of byte values."""
    # Spark map lookups are linear scans, so the rank map is split into small hash buckets, about one per token id.
    # The bucket and the left id together determine the right id.
    bucket_mask = (1 << vocabulary.size.bit_length()) - 1
    buckets = [{} for _ in range(bucket_mask + 1)]
    for left, right, rank in vocabulary.merges():
        buckets[(left << _BUCKET_SPREAD ^ right) & bucket_mask][left] = rank << _ID_BITS
    rank_map = _json_literal(
        buckets, "array<map<string, long>>", "array<map<long, long>>"
    )
    byte_ids = _json_literal(
        [vocabulary.ranks[bytes([byte])] for byte in range(256)],
        "array<long>",
        "array<long>",
    )
    return bind_once(
        rank_map,
        lambda bound_rank_map: _apply_merges(
            word, byte_ids, bound_rank_map, bucket_mask
        ),
    )


def _apply_merges(
    word: Column, byte_ids: Column, rank_map: Column, bucket_mask: int
) -> Column:
    """Apply BPE merges to a word in rank order until no pair can be merged.

    The accumulator is a start sentinel followed by an array of links, and becomes the plain token ids when merging is
    done. A link is a bit-packed long with a token's id in the low bits and the rank of its merge with the next token
    in the high bits. The minimum link is therefore the next merge, and each merge updates only two links.
    """

    def pack_link(left: Column, right: Column) -> Column:
        bucket = rank_map[
            shiftleft(left, _BUCKET_SPREAD).bitwiseXOR(right).bitwiseAND(bucket_mask)
        ]
        return coalesce(bucket[left], lit(_NO_MERGE)).bitwiseOR(left)

    def build_links(ids: Column) -> Column:
        return zip_with(array_prepend(ids, bucket_mask), ids, pack_link)

    def merge_at(links: Column, pos: Column) -> Column:
        prev_link = get(links, pos - 2)
        link = element_at(links, pos)
        next_link = get(links, pos + 1)
        merged_id = shiftright(link, _ID_BITS)
        new_links = array(
            pack_link(_unpack_token_id(prev_link), merged_id),
            pack_link(merged_id, _unpack_token_id(next_link)),
        )
        merged_once = concat(
            F.slice(links, 1, pos - 2),
            new_links,
            F.slice(links, pos + 2, _SHORT_WORD_BYTES),
        )

        ids = transform(F.slice(links, 2, F.size(links)), _unpack_token_id)
        merged_all = bind_once(
            _replace_pair(
                ids,
                array(_unpack_token_id(link), _unpack_token_id(links[pos])),
                array(merged_id),
            ),
            build_links,
        )
        return (
            when(link >= _NO_MERGE, ids)
            .when(F.size(links) <= _SHORT_WORD_BYTES, merged_once)
            .otherwise(merged_all)
        )

    def merge_step(links: Column, _: Column) -> Column:
        min_pos = array_position(links, array_min(links)).cast("int")
        return when(links[0] < _NO_MERGE, links).otherwise(
            bind_once(min_pos, lambda pos: merge_at(links, pos))
        )

    def run_round(links: Column, max_steps: Column) -> Column:
        return when(links[0] < _NO_MERGE, links).otherwise(
            aggregate(F.slice(word, 1, max_steps), links, merge_step)
        )

    return aggregate(
        lit(_STEP_BUDGETS),
        bind_once(transform(word, lambda byte: byte_ids[byte]), build_links),
        run_round,
    )


def _unpack_token_id(link: Column) -> Column:
    return link.bitwiseAND((1 << _ID_BITS) - 1)


def _replace_pair(ids: Column, pair: Column, replacement: Column) -> Column:
    """Replace all occurrences of a pair, left to right. This is safe because a merge never creates a lower-rank pair."""

    def to_delimited_string(tokens: Column) -> Column:
        return concat(
            lit(" "), array_join(tokens.cast("array<string>"), "  "), lit(" ")
        )

    return split(
        trim(
            replace(
                to_delimited_string(ids),
                to_delimited_string(pair),
                to_delimited_string(replacement),
            )
        ),
        "  ",
    ).cast("array<long>")


def make_pretokenizer() -> Callable[[str], list[str]]:
    """Return a function that finds all ``SPLIT_PATTERN`` matches under Unicode 16, though ``regex`` uses a later version."""
    excluded_chars = regex.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _POST_UNICODE_16_RANGES
    )
    unicode16_pattern = regex.compile(
        regex.sub(r"\\p\{[LN]\}", rf"[\g<0>--[{excluded_chars}]]", SPLIT_PATTERN),
        regex.VERSION1,
    )
    default_pattern = regex.compile(SPLIT_PATTERN)
    return lambda text: (
        default_pattern if text.isascii() else unicode16_pattern
    ).findall(text, concurrent=False)


def _split_into_byte_runs(
    texts: list[str], pretokenize: Callable[[str], list[str]], joinable: np.ndarray
) -> pa.Array:
    """Split each text into byte runs to merge, at word boundaries and between bytes that no token can span.

    The extra splits do not affect the result, but keep the folds short even for very long words.
    """
    words = list(map(pretokenize, texts))
    word_bytes = list(map(str.encode, chain.from_iterable(words)))
    data = np.frombuffer(b"".join(word_bytes), np.uint8)
    offsets = lengths_to_offsets(list(map(len, word_bytes)))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~joinable[data[:-1], data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return lists(
        np.searchsorted(boundaries, offsets[lengths_to_offsets(list(map(len, words)))]),
        lists(boundaries, data.astype(np.int16)),
    )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, cached_words: int = CACHE_CAPACITY
) -> DataFrame:
    """Replace the ``text`` column with its token ``ids``. Each match of ``SPLIT_PATTERN`` is merged independently.

    A null text is treated as empty and has no ids. Special tokens are not recognized and are encoded as ordinary
    text. Invalid UTF-8 bytes become U+FFFD. Each row is encoded independently, regardless of its id.

    Texts are never truncated, and empty input produces empty output. An input column with the same name as an output
    column is overwritten, and all others pass through.
    """
    word_ids_col, first_new_col, new_words_col = (
        unique_column_name(docs, name) for name in ("numbers", "first_new", "new_words")
    )
    joinable = vocabulary.joinable_bytes()

    def pretokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator:
        """Index the words in each slice, and attach the slice's uncached words to its first row."""
        pretokenize = make_pretokenizer()
        indexer = WordIndexer(cached_words)
        for rows in iter_text_slices(batches):
            indexed = indexer.number(rows["text"])
            new_word_offsets = np.minimum(np.arange(len(rows) + 1), 1) * len(
                indexed.new_words
            )
            first_new_ids = pa.array(
                [indexed.first_new] + [None] * (len(rows) - 1), pa.int32()
            )
            runs = lists(
                new_word_offsets,
                _split_into_byte_runs(indexed.new_words, pretokenize, joinable),
            )
            yield rows, [lists(indexed.offsets, indexed.numbers), first_new_ids, runs]

    def assemble_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator:
        cache = WordTokenCache()
        for batch in batches:
            slice_starts = np.flatnonzero(
                batch[first_new_col].is_valid().to_numpy(zero_copy_only=False)
            )
            for start, stop in pairwise(np.union1d(slice_starts, [0, len(batch)])):
                rows = batch[start:stop]
                if rows[first_new_col][0].is_valid:
                    ids = rows[new_words_col].flatten()
                    cache.store(
                        rows[first_new_col][0].as_py(),
                        ids.value_lengths().to_numpy(),
                        ids.flatten().to_numpy(),
                    )
                offsets = lengths_to_offsets(
                    rows[word_ids_col].value_lengths().to_numpy()
                )
                yield rows, [
                    lists(
                        *cache.gather(offsets, rows[word_ids_col].flatten().to_numpy())
                    )
                ]

    schema = f"{word_ids_col} array<int>, {first_new_col} int, {new_words_col} array<array<array<smallint>>>"
    token_ids = transform(
        new_words_col,
        lambda runs: flatten(transform(runs, lambda run: merge_bytes(run, vocabulary))),
    )
    merged_df = add_columns_in_batches(
        coalesce_small_partitions(docs), schema, pretokenize_partition, drop=["text"]
    ).withColumn(new_words_col, token_ids)
    return add_columns_in_batches(
        merged_df,
        "ids array<int>",
        assemble_token_ids,
        drop=[word_ids_col, first_new_col, new_words_col],
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. Null input returns null, and out-of-vocabulary ids are skipped."""
    base64_tokens = {
        rank: base64.b64encode(token).decode()
        for token, rank in vocabulary.ranks.items()
    }
    # Spark concatenates only strings in linear time, and casts between string and binary preserve every byte.
    token_lookup = _json_literal(
        [base64_tokens.get(rank) for rank in range(vocabulary.size)],
        "array<binary>",
        "array<string>",
    )
    return array_join(
        transform(ids, lambda token_id: get(token_lookup, token_id)), ""
    ).cast("binary")
