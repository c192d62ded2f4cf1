"""Text ranges, expressed as zero-based UTF-8 byte offsets.

An *extent* packs a start and an end into one long, which Spark sorts and compares far faster than a struct.
A *span* is a struct of ``start`` and ``end``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_append,
    array_except,
    array_join,
    array_prepend,
    length,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from playmill.llm.frames import bind_once


def pack_extents(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Pack start and end offsets into extents."""
    return starts << 32 | ends


def merge_adjacent_extents(extents: Column) -> Column:
    """Merge adjacent extents into a sorted array of spans. Extents must not overlap."""

    def merge(sorted_extents: Column) -> Column:
        starts = transform(
            sorted_extents, lambda extent: shiftright(extent, 32).cast("int")
        )
        ends = transform(
            sorted_extents, lambda extent: extent.bitwiseAND(0xFFFFFFFF).cast("int")
        )
        return zip_with(
            array_except(starts, ends),
            array_except(ends, starts),
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    return bind_once(sort_array(extents), merge)


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the given spans from the text. Spans must be sorted."""

    def remove_from_bytes(text_bytes: Column) -> Column:
        retained_parts = zip_with(
            array_prepend(spans["end"], 0),
            array_append(spans["start"], length(text_bytes)),
            lambda start, end: substring(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )
        return array_join(retained_parts, "")

    return when(
        size(spans) > 0, bind_once(text.cast("binary"), remove_from_bytes)
    ).otherwise(text)
