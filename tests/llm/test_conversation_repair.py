"""Tests for conversation repair against brute-force and dynamic programming references. All chats are synthetic."""

import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

import pytest

from playmill.llm import edit_search
from playmill.llm.conversation_repair import (
    repair_conversations,
    build_repair_report,
    get_repaired_turns,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpora import LONG_TEXT, with_conflicting_columns

ROLES = {"u": "user", "a": "assistant"}


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(
            rows, "conv_id long, turn long, role string, text string"
        ).coalesce(3)
    )


def brute_force_repair(shape):
    insert_options = [(0, "", ""), (2, "I", "u"), (2, "I", "a")]
    choices = [insert_options]
    for turn_code in shape:
        retain_options = [(0, "K", turn_code.lower()), (2, "R", "u"), (2, "R", "a")] * (
            turn_code != "-"
        )
        choices += [
            [
                (3, "D", ""),
                *(
                    (cost + turn_code.isupper(), edit, role)
                    for cost, edit, role in retain_options
                ),
            ],
            insert_options,
        ]
    repairs = (zip(*edits) for edits in itertools.product(*choices))
    return min(
        (sum(costs), "".join(edits))
        for costs, edits, roles in repairs
        if re.fullmatch("(s?(ua)+)?", "".join(roles))
    )


def dynamic_programming_repair(turns):
    """Return the minimum ``(cost, edit_script, lines)`` for ``(role, text, defect)`` turns, iterating backwards."""
    transitions = {"": "su", "s": "u", "u": "a", "a": "u"}

    def prepend_edit(cost, edit, line, suffix):
        return cost + suffix[0], edit + suffix[1], line + suffix[2]

    best = {
        "": (0, "", ()),
        "a": (0, "", ()),
        "u": (2, "I", ("assistant:",)),
        "s": (4, "II", ("user:", "assistant:")),
    }
    for role, text, defect in reversed(turns):
        candidates = {
            state: [prepend_edit(3, "D", (), best[state])] for state in transitions
        }
        for state, allowed_states in transitions.items():
            if defect in (None, "truncated"):
                next_state = allowed_states[-1]
                candidates[state].append(
                    prepend_edit(
                        2 + bool(defect),
                        "R",
                        (f"{ROLES[next_state]}:{text}",),
                        best[next_state],
                    )
                )
                if role and role[0] in allowed_states:
                    candidates[state].append(
                        prepend_edit(
                            bool(defect), "K", (f"{role}:{text}",), best[role[0]]
                        )
                    )
        for state in [*transitions] * 2:
            next_state = transitions[state][-1]
            candidates[state].append(
                prepend_edit(
                    2, "I", (f"{ROLES[next_state]}:",), min(candidates[next_state])
                )
            )
        best = {state: min(candidates[state]) for state in transitions}
    return best[""]


def expected_report(conv_id, rows):
    rows = sorted(
        (turn is not None, turn, role or "", text or "") for turn, role, text in rows
    )
    seen, turns = set(), []
    for _, _, role, text in rows:
        last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        defect_flags = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
        }
        turns.append(
            (
                role,
                text,
                next(
                    (
                        defect
                        for defect, is_present in defect_flags.items()
                        if is_present
                    ),
                    None,
                ),
            )
        )
        seen.add((role, text))
    turn_numbers = {row[1] for row in rows} - {None}
    defect_counts = Counter(defect for *_, defect in turns)
    n_missing_turns = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_invalid_transitions = sum(
        prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
        for prev, curr in itertools.pairwise(turns)
    )
    cost, edit_script, lines = dynamic_programming_repair(turns)
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return (
        conv_id,
        n_missing_turns,
        defect_counts["blank"],
        defect_counts["duplicate"],
        defect_counts["truncated"],
        n_invalid_transitions,
        cost,
        edit_script,
        digest,
    )


def build_turns(shape):
    defect_by_code = {"-": "blank", **dict.fromkeys("SUAX", "truncated")}
    return [
        (turn_code.lower(), "", defect_by_code.get(turn_code)) for turn_code in shape
    ]


def test_edit_search_matches_brute_force():
    for length in range(4):
        for shape in map("".join, itertools.product("suaxSU-", repeat=length)):
            assert edit_search.find_min_cost_edits(shape) == brute_force_repair(
                shape
            ), shape


def test_edit_search_matches_dynamic_programming_and_respects_lower_bound():
    rng = random.Random(1)
    for length in [*range(40)] * 25 + [600]:
        shape = "".join(
            rng.choices(rng.choice(["ua", "uaUA-", "suax", "suaxSUAX-"]), k=length)
        )
        cost, edit_script = edit_search.find_min_cost_edits(shape)
        assert (cost, edit_script) == dynamic_programming_repair(build_turns(shape))[
            :2
        ], shape
        assert (
            edit_search.compute_lower_bounds(shape, edit_search.END)[0][
                edit_search.START
            ]
            <= cost
        )


def test_edit_script_is_independent_of_segment_boundaries():
    rng = random.Random(2)
    for _ in range(400):
        shapes = [
            "".join(rng.choices("suaxSUA-", k=rng.randrange(1, 5)))
            for _ in range(rng.randrange(1, 5))
        ]
        segment_transitions = [
            edit_search.crossings(shape, pos == 1, pos == len(shapes))
            for pos, shape in enumerate(shapes, 1)
        ]
        route = edit_search.find_best_route(segment_transitions)
        edit_scripts = (
            edit_search.find_min_cost_edits(shape, *boundary_states)[1]
            for shape, boundary_states in zip(shapes, route)
        )
        assert (
            "".join(edit_scripts) == edit_search.find_min_cost_edits("".join(shapes))[1]
        ), shapes


@pytest.mark.parametrize("segment_turns", [5, 512])
def test_edge_case_reports_are_independent_of_segment_size(
    spark, like_a_cluster, segment_turns
):
    rng = random.Random(3)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "agent", "User", "", None]
    texts = [None, "", " \t\n", "Same.", "Same.", "cut of", "Done! \n", "\xa0", "é?"]
    rows = [
        (
            conv_id,
            rng.choice([turn, turn, turn, turn + 1, None]),
            rng.choice(roles),
            text,
        )
        for conv_id in [None, *range(150)]
        for turn in range(700 if conv_id == 7 else rng.randrange(1, 12))
        for text in [rng.choice(texts) if rng.random() < 0.4 else f"Turn {turn}."]
    ]
    rows += [
        *rng.sample(rows, 60),
        (200, None, "user", LONG_TEXT),
        *[(201, 1, "user", "Again.")] * 40,
    ]
    turns_by_conv_id = defaultdict(list)
    for conv_id, *turn in rows:
        turns_by_conv_id[conv_id].append(turn)
    edits = repair_conversations(
        make_turns_df(spark, rng.sample(rows, len(rows))), segment_turns
    )
    assert_rows_equal(
        build_repair_report(edits),
        [expected_report(*conversation) for conversation in turns_by_conv_id.items()],
    )


def test_repair_alternates_roles_and_prefers_insertion_on_ties(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi."),
        ("user", "Hi."),
        ("user", "Hello!"),
        ("user", "Why?"),
    ]
    edits = repair_conversations(
        make_turns_df(
            spark, [(1, turn, *message) for turn, message in enumerate(messages)]
        )
    )
    assert [row[2:] for row in sorted(get_repaired_turns(edits).collect())] == [
        ("system", "Be brief."),
        ("user", "Hi."),
        ("assistant", ""),
        ("user", "Hello!"),
        ("assistant", "Why?"),
    ]


def test_empty_input_returns_empty_report(spark):
    assert (
        build_repair_report(repair_conversations(make_turns_df(spark, []))).collect()
        == []
    )
