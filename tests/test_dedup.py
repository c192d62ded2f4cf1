"""Test track key normalization, similarity scoring and deduplication, using synthetic misspellings."""

import random
import re
import unicodedata

import pytest
from pyspark.sql.functions import col

from playmill.functions import track_keys
from playmill.plans.dedup import TRACK_INDEX_SCHEMA, TrackDedup, with_normalized_names
from tests.comparison import assert_rows_equal


def create_track_index_df(spark, keys):
    return spark.createDataFrame(list(enumerate(keys)), TRACK_INDEX_SCHEMA)


def reference_normalize(text, patterns):
    for pattern in patterns:
        text = re.sub(pattern, "", text)
    chars = (
        char
        for char in unicodedata.normalize("NFD", text)
        if unicodedata.category(char) != "Mn"
    )
    return " ".join(re.findall(r"\w+", "".join(chars).lower()))


def test_normalization_matches_unicode_reference_across_scripts(spark):
    fragments = [
        " - ",
        " - ",
        " ",
        " ",
        "\n",
        "\r",
        " ",
        " ",
        "\x1f",
        "01",
        "٣",
        "1234",
        ".",
        "-",
        "&",
        ",",
        "_",
        "²",
    ]
    fragments += [
        "feat",
        "Feat.",
        "FT",
        "ft.",
        "featuring",
        "(",
        "(",
        ")",
        ")",
        "[",
        "]",
        "（",
        "）",
        "Live",
        "radio edit",
    ]
    fragments += [
        "é",
        "é",
        "İ",
        "ß",
        "ΟΔΟΣ",
        "Й",
        "が",
        "한글",
        "कि",
        "ø",
        "ﬁ",
        "\U0001d400",
        "\U0001f3b5",
        "Daft",
    ]
    rng = random.Random(9)
    keys = [
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(1, 12))) for _ in range(6000)),
    ]
    expected = []
    for track_id, key in enumerate(keys):
        *artist, title = key.split(" - ", 1)
        parts = reference_normalize(
            "".join(artist), track_keys.ARTIST_NOISE_PATTERNS
        ), reference_normalize(title, track_keys.TITLE_NOISE_PATTERNS)
        expected.append((track_id, key, *parts, " - ".join(filter(None, parts))))
    assert_rows_equal(
        with_normalized_names(create_track_index_df(spark, keys)), expected
    )


def reference_similarity_score(left, right):
    lcs_lengths = [0] * (len(right) + 1)
    for left_char in left:
        prev_lengths, lcs_lengths = lcs_lengths, [0]
        for j, right_char in enumerate(right):
            lcs_lengths.append(
                prev_lengths[j] + 1
                if left_char == right_char
                else max(prev_lengths[j + 1], lcs_lengths[-1])
            )
    return 200 * lcs_lengths[-1] / len(left + right) if left + right else 100.0


def test_extracts_blocking_keys_and_title_numbers(spark):
    cases = [
        ("alpha gamma - with tide song", "alpha_tide", []),
        ("abc - part iv 01 4 xiii", "part", ["01", "4"]),
        ("abcdefghi", "abcd_efghi", []),
        ("this - a2b", None, ["2"]),
        ("", None, []),
    ]
    normalized_df = spark.createDataFrame([case[:1] for case in cases], "norm string")
    assert_rows_equal(
        normalized_df.select(
            "norm",
            track_keys.blocking_key("norm"),
            track_keys.extract_title_numbers("norm"),
        ),
        cases,
    )


def test_merges_only_matching_spelling_variants(spark):
    matching_pairs = [
        ("Été - Chanson (Live)", "ETE - 01. chanson feat. Someone"),
        ("Marlow - Winter Harbour Lights", "Marlow & Guest - Lights Harbour Wintr"),
        ("???", "!!!"),
        ("Orlan - Symphonie No II", "Orlan - Symphonie No 2"),
    ]
    non_matching_pairs = [
        ("Tessa - Longing Part I", "Tessa - Longing Part II"),
        ("Tessa - Atmosphere Part 1", "Tessa - Atmosphere Part"),
        ("Northern Kid - Intro", "Northern Valley Trio - Intro"),
        ("Vera - Morning Feat. Somebody Else", "Vera - Morning"),
    ]
    redirects_df = TrackDedup(
        create_track_index_df(
            spark, [key for pair in matching_pairs + non_matching_pairs for key in pair]
        )
    ).redirects()
    assert_rows_equal(redirects_df.select("canonical_key", "track_key"), matching_pairs)


def test_long_typo_chain_forms_one_cluster_with_oldest_key_as_canonical(
    spark, like_a_cluster
):
    suffixes = ["b" * n_edits + "a" * (40 - n_edits) for n_edits in range(41)]
    keys = [
        f"Drifter - {'w' * 11} "
        + " ".join(f"{prefix}{suffix[8 * i:][:8]}" for i, prefix in enumerate("klmno"))
        for suffix in suffixes
    ]
    random.Random(11).shuffle(keys)
    dedup = TrackDedup(create_track_index_df(spark, keys), threshold=98)
    assert dedup.fuzzy_pairs().count() == 40
    assert_rows_equal(dedup.clusters(), [(0, keys[0], 41, 41, 1, list(range(41)))])


@pytest.mark.parametrize(("max_block_size", "n_merged"), [(3, 2), (2, 0)])
def test_skips_blocks_above_size_limit(spark, max_block_size, n_merged):
    keys = [f"Marlow - Northernmost {word}" for word in ("lights", "light", "lighte")]
    report = (
        TrackDedup(create_track_index_df(spark, keys), max_block_size=max_block_size)
        .report()
        .first()
    )
    assert (report.n_merged, report.n_skipped_blocks) == (
        n_merged,
        0 if n_merged else 1,
    )


def test_keys_split_on_first_separator_only(spark):
    keys_df = create_track_index_df(
        spark, ["a - b - c", " - ", "no separator", "a -  - b"]
    )
    parts_df = keys_df.select(
        track_keys.extract_artist(col("track_key")),
        track_keys.extract_title("track_key"),
    )
    assert_rows_equal(
        parts_df, [("a", "b - c"), ("", ""), ("Unknown", "no separator"), ("a", " - b")]
    )
