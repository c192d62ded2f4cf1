"""Build, split and normalise track keys (``artist - title``)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_position,
    array_union,
    coalesce,
    concat,
    concat_ws,
    contains,
    element_at,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    shiftright,
    sort_array,
    split,
    substr,
    substring_index,
    transform,
    when,
)

from playmill.functions.text import normalize_text, unicode_pattern

SEPARATOR = " - "
UNKNOWN_ARTIST = "Unknown"

# Removed from artist names, in order: featured artists, then co-billed artists.
ARTIST_NOISE_PATTERNS = (
    r"(?i)\s*(feat\.?|ft\.?|featuring)\b.*",
    r"\s*[&,]\s*.*",
)
# Removed from titles, in order: the track number, featured artists, then bracketed variant tags.
TITLE_NOISE_PATTERNS = (
    r"^\s*\d{1,3}[.\-\s]+",
    r"\b(feat\.?|ft\.?|featuring)\b.*",
    r"(?i)[(\[（][^)\]）]*\b(remix|rmx|live|acoustic|radio.?edit|radio.?version|remaster|remastered|official"
    r"|video|clip|lyric|version|edit|extended|instrumental|cover|tribute|karaoke)\b[^)\]）]*[)\]）]",
)
# Words of at least this length help identify a song, unless they are stop words.
MIN_LONG_WORD_LENGTH = 4
STOP_WORDS = ("this", "that", "with", "have", "from", "dans", "avec")
# Roman numerals used for movements and parts, in ascending order from one.
ROMAN_NUMERALS = (
    "i",
    "ii",
    "iii",
    "iv",
    "v",
    "vi",
    "vii",
    "viii",
    "ix",
    "x",
    "xi",
    "xii",
)


def artist_or_unknown(artist: Column | str = "artist_name") -> Column:
    """Return the artist, or ``UNKNOWN_ARTIST`` if it is null."""
    return coalesce(artist, lit(UNKNOWN_ARTIST))


def track_key(
    artist: Column | str = "artist_name", title: Column | str = "track_name"
) -> Column:
    """Build the ``artist - title`` key used to aggregate plays."""
    return concat(artist_or_unknown(artist), lit(SEPARATOR), title).alias("track_key")


def extract_artist(key: Column | str, default: str = UNKNOWN_ARTIST) -> Column:
    """Return the text before the key's first separator, or ``default`` if there is no separator."""
    return when(
        contains(key, lit(SEPARATOR)), substring_index(key, SEPARATOR, 1)
    ).otherwise(default)


def extract_title(key: Column | str) -> Column:
    """Return the text after the key's first separator, or the whole key if there is no separator."""
    return element_at(split(key, SEPARATOR, 2), -1)


def _remove_patterns(text: Column, patterns: tuple[str, ...]) -> Column:
    return reduce(
        lambda acc, pattern: regexp_replace(acc, unicode_pattern(pattern), ""),
        patterns,
        text,
    )


def normalize_artist(key: Column | str) -> Column:
    """Return the key's normalised primary artist, or an empty string if it has none."""
    return normalize_text(
        _remove_patterns(extract_artist(key, default=""), ARTIST_NOISE_PATTERNS)
    )


def normalize_title(key: Column | str) -> Column:
    """Return the key's normalised title, without track number, featured artists or variant tags."""
    return normalize_text(_remove_patterns(extract_title(key), TITLE_NOISE_PATTERNS))


def extract_long_words(text: Column | str) -> Column:
    """Return the space-separated words with at least ``MIN_LONG_WORD_LENGTH`` characters."""
    return F.filter(split(text, " "), lambda word: length(word) >= MIN_LONG_WORD_LENGTH)


def _longest_word(text: Column) -> Column:
    def pick_longer(longest: Column, word: Column) -> Column:
        return when(
            longest.isNull() | (length(word) > length(longest)), word
        ).otherwise(longest)

    keywords = F.filter(extract_long_words(text), lambda word: ~word.isin(*STOP_WORDS))
    return aggregate(keywords, lit(None).cast("string"), pick_longer)


def blocking_key(normalized_key: Column | str) -> Column:
    """Build a blocking key from the longest keyword on each side of a normalised key; null if neither side has one.

    Keywords are long words other than stop words. A key without a separator is split at its midpoint.
    """
    has_separator = contains(normalized_key, lit(SEPARATOR))
    midpoint = shiftright(length(normalized_key), 1)
    left = when(has_separator, extract_artist(normalized_key)).otherwise(
        F.left(normalized_key, midpoint)
    )
    right = when(has_separator, extract_title(normalized_key)).otherwise(
        substr(normalized_key, midpoint + 1)
    )
    return nullif(concat_ws("_", _longest_word(left), _longest_word(right)), lit(""))


def extract_title_numbers(title: Column | str) -> Column:
    """Return the sorted, distinct numbers in a normalised title, with Roman numerals converted to digits."""
    arabic_numbers = regexp_extract_all(title, lit(unicode_pattern(r"\d+")), 0)
    numerals = lit(list(ROMAN_NUMERALS))
    roman_values = transform(
        array_intersect(split(title, " "), numerals),
        lambda numeral: array_position(numerals, numeral).cast("string"),
    )
    return sort_array(array_union(arabic_numbers, roman_values))


def fuzzy_key(key: Column | str) -> Column:
    """Drop bracketed text and reduce a key to ASCII letters and digits, to deduplicate spelling variants in search."""
    return regexp_replace(
        lower(regexp_replace(key, r"[(\[{][^)\]}]*[)\]}]", "")), "[^a-z0-9]+", ""
    )
