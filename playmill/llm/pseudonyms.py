"""Keyed, format-preserving pseudonymization of personal identifiers (PII).

Card numbers, IBANs, phone numbers, social security numbers, IPv4 addresses, dates and email addresses are validated
and then permuted within their format: a card number stays Luhn-valid and a date stays a valid date. The mapping is
deterministic across documents and collision-free, and needs no lookup table. It runs as a single scan using built-in
expressions, with no shuffle and no Python on the executors.

Every possible start position is tested, so a candidate that fails validation cannot hide an overlapping identifier.
When valid candidates overlap, the leftmost takes precedence.

Keys derived from the secret appear in the query plan, so treat plans and event logs as being as sensitive as the secret.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    element_at,
    flatten,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from playmill.llm.feistel import Feistel
from playmill.llm.frames import bind_once, with_struct_fields
from playmill.llm.identifier_formats import (
    EMAIL_FORMAT,
    EMAIL_LOCAL_CHAR,
    NUMBER_FORMATS,
    IdentifierFormat,
    build_date_format,
)

DATE_LAYOUTS = (
    "yyyy-MM-dd",
    "yyyy/M/d",
    "d.M.yyyy",
    "M/d/yyyy",
    "d/M/yyyy",
    "MMMM d, yyyy",
    "MMM d, yyyy",
    "d MMMM yyyy",
    "d MMM yyyy",
)

# A number or date must not be part of a longer word or number, but a time (T12:00) or an extension (x12) may follow.
_NUMBER_START_PATTERN = (
    rf"(?=[{string.digits}{string.ascii_uppercase}+(])(?<![A-Za-z\d])(?<!\d\.)"
)
_NUMBER_END_PATTERN = r"(?:(?=T\d\d:|(?i:x|ext)\.? ?\d)|(?![A-Za-z\d]|\.\d))"
_SCAN_CHUNK_SIZE = 256


def _pseudonymize_match(
    match: Column, formats: Sequence[IdentifierFormat], secret: str, inverse: bool
) -> Column:
    """Return the ``kind``, ``new`` text and ``length`` of a match using the first matching format; ``new`` is null if invalid."""
    branches = []
    for fmt in formats:
        replacement = fmt.rewrite(match, Feistel(secret, fmt.kind, inverse))
        fields = (
            lit(fmt.kind).alias("kind"),
            replacement.alias("new"),
            length(match).alias("length"),
        )
        branches.append(when(match.rlike(f"^(?:{fmt.pattern})$"), struct(*fields)))
    return coalesce(*branches)


def _exclusive_scan(values: Column, step: Callable[[Column, Column], Column]) -> Column:
    """Return the accumulator before each value, starting at 0. Runs in chunks, as ``aggregate`` copies its state at each step."""

    def append_state(states: Column, value: Column) -> Column:
        return array_append(states, step(element_at(states, -1), value))

    def scan_chunk(chunks: Column, chunk_start: Column) -> Column:
        states = aggregate(
            F.slice(values, chunk_start, _SCAN_CHUNK_SIZE),
            F.slice(element_at(chunks, -1), -1, 1),
            append_state,
        )
        return array_append(chunks, F.slice(states, 2, _SCAN_CHUNK_SIZE))

    chunk_starts = sequence(lit(1), size(values) + 1, lit(_SCAN_CHUNK_SIZE))
    return F.slice(
        flatten(
            aggregate(chunk_starts, lit([[0]]).cast("array<array<int>>"), scan_chunk)
        ),
        1,
        size(values),
    )


def _apply_replacements(segments: Column, replacements: Column) -> Column:
    """Return the rewritten ``text`` with its pseudonym count and kinds. ``segments`` is the text split before each candidate."""

    def is_selected(overlap: Column, candidate: Column) -> Column:
        return (overlap == 0) & candidate["new"].isNotNull()

    def chars_to_skip(overlap: Column, candidate: Column) -> Column:
        return when(is_selected(overlap, candidate), candidate["length"]).otherwise(
            overlap
        )

    def next_overlap(overlap: Column, candidate: Column) -> Column:
        return greatest(
            chars_to_skip(overlap, candidate) - length(candidate["piece"]), lit(0)
        )

    def rewrite_segment(overlap: Column, candidate: Column) -> Column:
        selected = when(is_selected(overlap, candidate), candidate)
        suffix = substr(candidate["piece"], chars_to_skip(overlap, candidate) + 1)
        return struct(
            concat_ws("", selected["new"], suffix).alias("text"),
            selected["kind"].alias("kind"),
        )

    def build_result(parts: Column) -> Column:
        kinds = array_compact(parts["kind"])
        text = concat_ws("", substr(segments[0], lit(2)), parts["text"])
        return struct(
            when(size(kinds) > 0, text).otherwise(col("text")).alias("text"),
            size(kinds).cast("long").alias("n_pseudonyms"),
            sort_array(array_distinct(kinds)).alias("pseudonym_kinds"),
        )

    candidates = transform(
        replacements,
        lambda replacement, i: replacement.withField("piece", segments[i + 1]),
    )
    return bind_once(
        bind_once(
            candidates,
            lambda bound: zip_with(
                _exclusive_scan(bound, next_overlap), bound, rewrite_segment
            ),
        ),
        build_result,
    )


def pseudonymize(
    docs: DataFrame,
    secret: str,
    date_layouts: Sequence[str] = DATE_LAYOUTS,
    inverse: bool = False,
) -> DataFrame:
    """Replace every valid identifier in ``text`` with a pseudonym, or restore the originals if ``inverse`` is set.

    Adds ``n_pseudonyms`` and ``pseudonym_kinds``, the sorted distinct identifier kinds found. Candidates that fail
    validation are left unchanged, as are null and empty texts. Rows are processed independently of their ids.
    Inversion can fail only when an invalid candidate overlaps an identifier from the left and happens to become valid
    once that identifier is pseudonymized.

    Texts are never truncated, and empty input yields an empty result. Existing columns with an output column's name
    are overwritten and all others pass through.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    formats = [
        EMAIL_FORMAT,
        *NUMBER_FORMATS,
        *([build_date_format(date_layouts)] if date_layouts else []),
    ]
    number_pattern = f"{_NUMBER_START_PATTERN}(?:{'|'.join(fmt.pattern for fmt in formats[1:])}){_NUMBER_END_PATTERN}"
    candidate_pattern = (
        f"(?=((?<!{EMAIL_LOCAL_CHAR}){EMAIL_FORMAT.pattern}|{number_pattern}))"
    )
    # split() emits no leading segment for a match at position 0, so prepend a space and strip it afterwards.
    padded_text = concat_ws("", lit(" "), "text")

    def replace_matches(matches: Column) -> Column:
        segments = when(size(matches) > 0, split(padded_text, candidate_pattern))
        replacements = transform(
            matches, lambda match: _pseudonymize_match(match, formats, secret, inverse)
        )
        return bind_once(
            segments, lambda bound: _apply_replacements(bound, replacements)
        )

    all_matches, number_matches = (
        regexp_extract_all(padded_text, lit(pattern), 1)
        for pattern in (candidate_pattern, f"(?=({number_pattern}))")
    )
    return with_struct_fields(
        docs,
        bind_once(
            when(padded_text.contains("@"), all_matches).otherwise(number_matches),
            replace_matches,
        ),
    )
