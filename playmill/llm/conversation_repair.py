"""Repair logged conversations so that user and assistant turns alternate after an optional system turn.

Spark classifies each turn's fault and encodes each conversation as a compact shape string. The minimum-cost edit search
(:mod:`playmill.llm.edit_search`) runs on the shape alone, so the texts stay in the JVM. Long conversations are split
into segments, each searched for every pair of entry and goal states. The shortest path through those costs yields
exactly the same edits as a single search over the whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_distinct,
    count_if,
    element_at,
    explode,
    floor,
    get,
    inline,
    lag,
    lead,
    left,
    length,
    lit,
    max_by,
    right,
    rtrim,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    upper,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from playmill.llm import edit_search
from playmill.llm.frames import bind_once, materialize
from playmill.llm.words import to_utf8_bytes
from playmill.operators.partitioning import (
    repartition_for_fan_out,
    join_skewed_aggregate,
)
from playmill.operators.ranking import with_row_number

SEGMENT_TURNS = 512
FAULT_TYPES = ("blank", "duplicate", "truncated")

_WHITESPACE = " \t\n\x0b\x0c\r"
_VALID_TRANSITIONS = ("su", "ua", "au")
_SHAPE_CACHE_SIZE = 4096


def _make_memoized_udf(
    func: Callable[..., list], fields_ddl: str
) -> Callable[..., Column]:
    """Wrap a function of scalar arguments as an Arrow UDF that caches results for identical rows within a batch."""
    return_type = DataType.fromDDL(f"array<struct<{fields_ddl}>>")
    arrow_type = to_arrow_type(return_type)

    def apply(rows: pa.Array) -> pa.Array:
        cached_func = lru_cache(_SHAPE_CACHE_SIZE)(func)
        return pa.array(
            map(cached_func, *(column.to_pylist() for column in rows.flatten())),
            arrow_type,
            size=len(rows),
        )

    return lambda *columns: arrow_udf(apply, return_type)(struct(*columns))


def _compute_routes(conversations: pa.Array) -> pa.Array:
    routes = (
        edit_search.find_best_route(
            [
                [tuple(option.values()) for option in options]
                for options in segments.as_py()
            ]
        )
        for segments in conversations
    )
    return pa.array(
        list(routes), pa.list_(pa.struct({"entry": pa.string(), "goal": pa.string()}))
    )


def _role_initial(turn: Column) -> Column:
    return left(turn["role"], lit(1))


def _build_segments(turns: DataFrame) -> DataFrame:
    """Collect each segment's ``turns`` in order, add a ``fault`` to each turn, and encode the segment's ``shape``."""

    def flag_faults(sorted_turns: Column) -> Column:
        def with_fault(messages: Column, turn: Column, index: Column) -> Column:
            last_char = right(rtrim(turn["text"], lit(_WHITESPACE)), lit(1))
            is_duplicate = turn["seen"] | (
                array_position(messages, messages[index]) <= index
            )
            fault = (
                when(last_char == "", "blank")
                .when(is_duplicate, "duplicate")
                .when(~last_char.isin(*".!?"), "truncated")
            )
            return turn.withField("fault", fault)

        messages = arrays_zip(sorted_turns["role"], sorted_turns["text"])
        return bind_once(
            messages,
            lambda bound: transform(
                sorted_turns, lambda turn, i: with_fault(bound, turn, i)
            ),
        )

    def encode_turn(turn: Column) -> Column:
        role = when(_role_initial(turn).isin(*"sua"), _role_initial(turn)).otherwise(
            "x"
        )
        symbol = when(turn["fault"].isNull(), role).when(
            turn["fault"] == "truncated", upper(role)
        )
        return symbol.otherwise(edit_search.UNUSABLE_TURN)

    grouped = turns.groupBy("conversation", "segment").agg(
        sort_array(collect_list(struct("turn", "role", "text", "seen"))).alias("turns")
    )
    flagged = grouped.withColumn("turns", explode(array(flag_faults(col("turns")))))
    return flagged.withColumn("shape", array_join(transform("turns", encode_turn), ""))


def _segment_long_conversations(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Split long conversations into segments with ``entry`` and ``goal`` states and the ``previous`` role's initial."""
    message_key = struct(
        "conversation", sha2(concat_ws(":", length("role"), "role", "text"), 256)
    )
    # Identical rows are interchangeable, so break ties by source partition id to keep them from all landing in one
    # range partition.
    sort_cols = ["conversation", "turn", "role", "text", "origin"]
    numbered = with_row_number(
        turns.withColumns({"origin": spark_partition_id(), "message": message_key}),
        "place",
        sort_cols,
    )
    first_seen = numbered.groupBy("message").agg(F.min("place").alias("first_place"))
    flagged = join_skewed_aggregate(numbered, first_seen, "message").withColumns(
        {
            "seen": col("first_place") < col("place"),
            "segment": floor(col("place") / segment_turns),
        }
    )
    segments = materialize(_build_segments(flagged))

    window = Window.partitionBy("conversation").orderBy("segment")
    last_initials = segments.select(
        "conversation",
        "segment",
        _role_initial(element_at("turns", -1)).alias("initial"),
    )
    neighbours = last_initials.withColumns(
        {
            "previous": lag("initial").over(window),
            "is_last": lead("initial").over(window).isNull(),
        }
    )
    crossings_udf = _make_memoized_udf(
        edit_search.crossings, "entry: string, goal: string, cost: long"
    )
    segment_costs = repartition_for_fan_out(
        neighbours.join(segments.drop("turns"), ["conversation", "segment"]), "segment"
    ).withColumn("ways", crossings_udf("shape", col("previous").isNull(), "is_last"))
    routes = (
        segment_costs.groupBy("conversation")
        .agg(
            sort_array(collect_list(struct("segment", "previous", "ways"))).alias(
                "stop"
            )
        )
        .withColumn(
            "route",
            arrow_udf(_compute_routes, "array<struct<entry: string, goal: string>>")(
                "stop.ways"
            ),
        )
        .select("conversation", inline(arrays_zip("stop", "route")))
        .select("conversation", "stop.segment", "stop.previous", "route.*")
    )
    return segments.join(routes, ["conversation", "segment"])


def _plan_edits(segments: DataFrame, segment_turns: int) -> DataFrame:
    def build_edit_row(step: Column, index: Column) -> Column:
        edit = step["edit"]
        turn = get("turns", step["place"])
        prev_role = when(
            step["place"] > 0, _role_initial(get("turns", step["place"] - 1))
        ).otherwise(col("previous"))
        new_role = when(step["state"] == edit_search.USER, "user").otherwise(
            "assistant"
        )
        edit_cost = coalesce(
            *(when(edit == name, cost) for name, cost in edit_search.EDIT_COSTS.items())
        )
        penalty = when(
            (turn["fault"] == "truncated") & (edit != "D"), edit_search.TRUNCATED_COST
        ).otherwise(0)
        fields = {
            # A segment has at most two insertions per turn, plus one at the end.
            "step": col("segment") * (3 * segment_turns + 1) + index,
            "edit": edit,
            "cost": (edit_cost + penalty).cast("long"),
            "role": when(edit.isin("R", "I"), new_role).otherwise(turn["role"]),
            "text": coalesce(turn["text"], lit("")),
            "turn": turn["turn"],
            "fault": turn["fault"],
            "out_of_turn": coalesce(
                ~concat(prev_role, _role_initial(turn)).isin(*_VALID_TRANSITIONS),
                lit(False),
            ),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    steps_udf = _make_memoized_udf(
        edit_search.steps, "edit: string, place: int, state: string"
    )
    planned = segments.withColumn("steps", steps_udf("shape", "entry", "goal"))
    return planned.select(
        "conversation.conv_id", inline(transform("steps", build_edit_row))
    )


def repair_conversations(
    turns: DataFrame, segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Compute the minimum-cost edits for each conversation in ``conv_id, turn, role, text``, one row per edit.

    A turn's ``fault`` is the first that applies: ``blank``, ``duplicate`` (same role and text as an earlier turn) or
    ``truncated`` (does not end in ``.``, ``!`` or ``?``). Each ``edit`` has a ``cost``: K keeps a turn (0), R reassigns
    its role (2), D deletes it (3), and I inserts an empty turn (2). Blank and duplicate turns are always deleted, and
    retaining a truncated turn costs 1 more. Ties go to the lexicographically smallest edit sequence. ``step`` orders a
    conversation's edits; ``role`` and ``text`` hold repaired values, while ``turn`` and ``out_of_turn`` describe the
    original log.

    Roles are identified by their first letter. Turns are sorted by number (nulls first), then by role and text, so a
    repeated row is a duplicate. Null roles and texts are treated as empty, and rows with a null id form one
    conversation. Texts and conversations may be of any length; ``segment_turns`` bounds per-task memory and does not
    affect the edits. Other columns are ignored, and empty input produces no edits.
    """
    normalized = turns.select(
        struct("conv_id").alias("conversation"),
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    turn_counts = normalized.groupBy("conversation").count()
    long_ids = materialize(
        turn_counts.where(col("count") > segment_turns).select("conversation")
    )
    short_df = normalized.join(long_ids, "conversation", "left_anti").withColumns(
        {"segment": lit(0), "seen": lit(False)}
    )
    boundary_cols = {
        "previous": lit(None).cast("string"),
        "entry": lit(edit_search.START),
        "goal": lit(edit_search.END),
    }
    segments = _build_segments(short_df).withColumns(
        {**boundary_cols, "segment": lit(0).cast("long")}
    )
    if not long_ids.isEmpty():
        long_df = normalized.join(long_ids, "conversation", "left_semi")
        segments = segments.unionByName(
            _segment_long_conversations(long_df, segment_turns)
        )
    return _plan_edits(segments, segment_turns)


def get_repaired_turns(edits: DataFrame) -> DataFrame:
    """Return the repaired conversations as ``conv_id, turn, role, text``. Turn numbers increase but may have gaps."""
    return edits.where(col("edit") != "D").select(
        "conv_id", col("step").alias("turn"), "role", "text"
    )


def _with_running_digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each ``line`` with the running SHA-256 of its conversation's lines. The edits must be sorted."""
    current_id = object()
    hasher = hashlib.sha256()
    separator = b""
    for batch in batches:
        digests = []
        for conv_id, line in zip(
            batch["conv_id"].to_pylist(), to_utf8_bytes(batch["line"])
        ):
            if conv_id != current_id:
                current_id = conv_id
                hasher = hashlib.sha256()
                separator = b""
            if line:
                hasher.update(separator + line)
                separator = b"\n"
            digests.append(hasher.hexdigest())
        yield batch.drop_columns("line").append_column(
            "line", pa.array(digests, pa.string())
        )


def build_repair_report(edits: DataFrame) -> DataFrame:
    """Summarize the faults and edits from :func:`repair_conversations`, one row per conversation.

    ``gaps`` counts missing turn numbers, each fault type has a count column, and ``illegal`` counts invalid role
    transitions. ``audit`` is the concatenated edit sequence. ``repaired_sha256`` is the hash of the repaired
    ``role:text`` lines, computed incrementally so that they are never collected in memory.
    """
    line = when(col("edit") != "D", concat_ws(":", "role", "text"))
    lines = repartition_for_fan_out(
        edits.withColumn("line", line).drop("role", "text"), "conv_id"
    )
    hashed = lines.sortWithinPartitions("conv_id", "step").mapInArrow(
        _with_running_digest, lines.schema
    )
    expected_turns = F.max("turn").cast("decimal(20, 0)") - F.min("turn") + 1
    return hashed.groupBy("conv_id").agg(
        zeroifnull(expected_turns - count_distinct("turn"))
        .try_cast("long")
        .alias("gaps"),
        *(count_if(col("fault") == fault).alias(fault) for fault in FAULT_TYPES),
        count_if("out_of_turn").alias("illegal"),
        F.sum("cost").alias("cost"),
        array_join(sort_array(collect_list(struct("step", "edit")))["edit"], "").alias(
            "audit"
        ),
        max_by("line", "step").alias("repaired_sha256"),
    )
