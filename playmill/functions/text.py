"""Unicode-aware text expressions."""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    trim,
)

# U+10000 is already a letter; listing it makes JVM lookbehinds step by code point instead of by UTF-16 code unit.
_WORD = "\\p{L}\\p{N}_\U00010000"
_UNICODE_CLASSES = {
    r"\b": f"(?:(?<![{_WORD}])(?=[{_WORD}])|(?![{_WORD}])(?<=[{_WORD}]))",
    r"\W": f"[^{_WORD}]",
    r"\d": r"\p{Nd}",
    r"\s": r"[\p{IsWhite_Space}\x1c-\x1f]",
}


def unicode_pattern(pattern: str) -> str:
    """Expand a regex's shorthand character classes so that they match consistently on every JVM.

    Word characters are letters and numbers of any script plus the underscore, excluding combining marks. A
    dot matches anything except a line feed.
    """
    return "(?du)" + re.sub(
        r"\\.", lambda escape: _UNICODE_CLASSES.get(escape[0], escape[0]), pattern
    )


def has_text(text: Column | str) -> Column:
    """Check that text is neither null nor empty. The result is never null."""
    return coalesce(octet_length(text) > 0, lit(False))


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace, including tabs and no-break spaces."""
    return regexp_replace(text, unicode_pattern(r"^\s+|(?<!\s)\s+\z"), "")


def char_ngrams(text: Column | str, length: int, shortest: int | None = None) -> Column:
    """Return all n-grams of ``length`` code points in order, followed by shorter suffixes down to ``shortest``."""
    return regexp_extract_all(
        text, lit(f"(?s)(?=(.{{{shortest or length},{length}}}))."), 1
    )


def _normalize_nfd(text: pa.Array) -> pa.Array:
    return pc.utf8_normalize(text, "NFD")


def normalize_text(text: Column | str) -> Column:
    """Normalise text to lowercase words without accents or punctuation, separated by single spaces."""
    decomposed = arrow_udf(_normalize_nfd, "string")(text)
    unaccented = lower(regexp_replace(decomposed, r"\p{Mn}+", ""))
    return trim(regexp_replace(unaccented, unicode_pattern(r"\W+"), " "))
