"""Deduplicate conversation snapshots in chat logs and format them as training texts.

A service that logs the full history with every request stores many snapshots of each conversation, each a prefix of
the next. A rolling hash identifies every prefix of every conversation, and an anti-join keeps the conversations that
are not a prefix of another. Only built-in expressions are used, and hashing a long conversation is distributed
across tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count,
    dense_rank,
    floor,
    lag,
    length,
    lit,
    replace,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
)

from playmill.llm.frames import materialize
from playmill.operators.partitioning import join_skewed_aggregate
from playmill.operators.ranking import with_group_row_number, with_preceding_aggregates

UNKNOWN_ROLE = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """The prefix and suffix that wrap each turn's text. ``{role}`` in the prefix is replaced with the turn's role."""

    opening: str
    closing: str
    trained_role: str = "assistant"


CHATML = ChatTemplate("<|im_start|>{role}\n", "<|im_end|>\n")


def _build_keyed_messages(turns: DataFrame) -> DataFrame:
    """Return ``role`` and ``text`` with a composite ``key`` of conversation id, turn number and content digest."""
    role = coalesce("role", lit(UNKNOWN_ROLE))
    text = coalesce("text", lit(""))
    digest = unhex(sha2(concat_ws(":", length(role), role, text), 256))
    key = struct(
        col("conv_id").alias("conv_id"),
        col("turn").alias("turn"),
        digest.alias("digest"),
    )
    return turns.select(key.alias("key"), role.alias("role"), text.alias("text"))


def _rolling_hash_term() -> Column:
    """Hash a message and its position to 90 bits. The rolling hash is the terms' prefix sum, so it can be parallelized."""
    hex_digest = sha2(concat_ws(":", "position", F.hex("digest")), 256)
    high, low = (
        conv(substring(hex_digest, start, 12), 16, 10).cast("long") % 2**45
        for start in (1, 13)
    )
    return (high.cast("decimal(14, 0)") * 2**45 + low).cast("decimal(28, 0)")


def _find_maximal_conversations(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct conversations that are not a prefix of another, and all message keys with their ``position``."""
    numbered_df = with_group_row_number(
        messages.select("key.*").distinct(), "position", ["conv_id"], ["turn", "digest"]
    )
    hash_terms = materialize(numbered_df.withColumn("term", _rolling_hash_term()))
    prefix_hashes = with_preceding_aggregates(
        hash_terms, ["conv_id"], ["position"], {"hash": (F.sum, col("term"))}
    )

    conversation = struct("conv_id").alias("conversation")
    conversation_hashes = hash_terms.groupBy(conversation).agg(
        F.sum("term").alias("hash")
    )
    deduplicated_df = conversation_hashes.groupBy("hash").agg(
        F.min("conversation").alias("conversation")
    )
    maximal_df = deduplicated_df.join(
        prefix_hashes.select("hash").dropna().distinct(), "hash", "left_anti"
    )
    positions_df = hash_terms.select(
        conversation, struct("conv_id", "turn", "digest").alias("key"), "position"
    )
    return maximal_df.select("conversation"), positions_df


def deduplicate_snapshots(turns: DataFrame) -> DataFrame:
    """Drop conversations that are a prefix of another. Among exact duplicates, keep the one with the smallest id.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. The result has ``conv_id``,
    a one-based ``position``, ``role`` and ``text``. Turn numbers are used only for ordering, with nulls first.
    Duplicate rows count once, and different messages with the same turn number are ordered by content digest.
    A null role becomes ``unknown`` and a null text becomes empty. Rows with a null id form a single conversation,
    which sorts first.
    """
    messages = _build_keyed_messages(turns)
    maximal_df, positions_df = _find_maximal_conversations(messages)
    retained_keys = join_skewed_aggregate(
        positions_df, maximal_df, "conversation", "left_semi"
    )
    return retained_keys.join(messages.dropDuplicates(["key"]), "key").select(
        "key.conv_id", "position", "role", "text"
    )


def build_training_texts(
    turns: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Render the conversations kept by :func:`deduplicate_snapshots` as training texts.

    Return one row per conversation, regardless of length, with ``conv_id``, ``n_turns``, ``text`` and
    ``trained_spans``. Texts are shuffled only once. ``trained_spans`` are the zero-based character ranges of ``text``
    on which to compute the loss: the trained role's messages, including their closing markers. Texts are not escaped,
    so rely on the spans instead of parsing the markers. Empty input produces no rows.
    """
    messages = _build_keyed_messages(turns)
    keyed_df = messages.withColumn(
        "conversation", struct(col("key.conv_id").alias("conv_id"))
    )
    retained_df = keyed_df.join(
        _find_maximal_conversations(messages)[0], "conversation"
    )
    turn_window = Window.partitionBy("conversation").orderBy("key")
    numbered_df = retained_df.withColumns(
        {
            "position": dense_rank().over(turn_window),
            "before": lag("key").over(turn_window),
        }
    )
    rendered_df = _render_turns(
        numbered_df.filter(~col("key").eqNullSafe(col("before"))),
        ["conversation"],
        template,
    )
    return rendered_df.select("conversation.conv_id", *rendered_df.columns[1:])


def build_training_parts(
    turns: DataFrame, turns_per_part: int, template: ChatTemplate = CHATML
) -> DataFrame:
    """Like :func:`build_training_texts`, for conversations that are too long for one row or one task.

    Each conversation is split every ``turns_per_part`` turns. Each row has a zero-based ``part`` index, and its spans
    are relative to the start of that part.
    """
    parts_df = deduplicate_snapshots(turns).withColumn(
        "part", floor((col("position") - 1) / turns_per_part)
    )
    return _render_turns(parts_df, ["conv_id", "part"], template)


def _render_turns(
    turns: DataFrame, group_keys: list[str], template: ChatTemplate
) -> DataFrame:
    opening = replace(lit(template.opening), lit("{role}"), col("role"))
    end_offset = F.sum(length("piece")).over(
        Window.partitionBy(group_keys).orderBy("position")
    )
    span = struct(
        (col("end") - length("piece") + length(opening)).alias("start"), "end"
    )
    return (
        turns.withColumn("piece", concat(opening, "text", lit(template.closing)))
        .withColumn("end", end_offset)
        .groupBy(group_keys)
        .agg(
            count("*").alias("n_turns"),
            array_join(
                sort_array(collect_list(struct("position", "piece")))["piece"], ""
            ).alias("text"),
            sort_array(
                collect_list(when(col("role") == template.trained_role, span))
            ).alias("trained_spans"),
        )
    )
