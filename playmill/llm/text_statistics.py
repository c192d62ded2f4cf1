"""Text statistics as Spark column expressions. A word here is any run of characters delimited by ASCII whitespace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from playmill.llm.frames import bind_once

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_CHAR_COUNT_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"[0-9]",
    "n_stops": r"[.,;:!?]",
}


def word_count(text: Column) -> Column:
    """Count words without the cost of computing the other statistics."""
    return regexp_count(text, lit(_WORD_PATTERN))


def text_statistics(text: Column) -> Column:
    """Return a struct of long counts over the whole text; null is treated as empty.

    The fields are ``n_words``, ``n_distinct_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_capitals``, ``n_digits``, ``n_stops`` (punctuation), ``n_lines`` (non-blank lines), ``n_dup_lines`` (those that
    duplicate an earlier line) and ``n_repeat_words`` (words covered by a trigram that occurs more than once).
    """
    text = coalesce(text, lit(""))

    def build_stats(words: Column, lines: Column) -> Column:
        fields = {
            "n_words": size(words),
            "n_distinct_words": size(array_distinct(words)),
            "word_chars": length(concat_ws("", words)),
            **{
                name: regexp_count(text, lit(pattern))
                for name, pattern in _CHAR_COUNT_PATTERNS.items()
            },
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > 3, _count_repeated_words(words)
            ).otherwise(0),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )
    all_words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
    return bind_once(
        all_words,
        lambda words: bind_once(
            non_blank_lines, lambda lines: build_stats(words, lines)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated trigrams. Sorting makes duplicates adjacent, keeping the cost near linear."""
    trigrams = transform(
        sequence(lit(0), size(words) - 3),
        lambda pos: struct(
            concat_ws(" ", words[pos], words[pos + 1], words[pos + 2]).alias("words"),
            pos.alias("at"),
        ),
    )

    def find_duplicate_positions(sorted_trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            current = trigram["words"]
            return (current == get(sorted_trigrams, index - 1)["words"]) | (
                current == get(sorted_trigrams, index + 1)["words"]
            )

        return F.filter(sorted_trigrams, is_duplicate)["at"]

    covered = flatten(
        transform(
            bind_once(sort_array(trigrams), find_duplicate_positions),
            lambda pos: array(pos, pos + 1, pos + 2),
        )
    )
    return size(array_distinct(covered))
