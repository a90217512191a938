"""Test conversation repair against a brute-force edit search. All chat turns are synthetic."""

import heapq
import random
import re
from hashlib import sha256
from itertools import groupby, pairwise, product

import pytest

from cohortscan.llm import hirschberg
from cohortscan.llm.conversations import (
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from cohortscan.llm.hirschberg import EditCosts
from cohortscan.llm.jobs import store_repairs
from cohortscan.operators.joins import BROADCAST_SETTING
from cohortscan.sources.scratch import materialize
from tests.llm.samples import LONG_TEXT, EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import create_df, physical_plan, rows_of

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = ("user", "assistant")


def brute_force_min_edits(
    rows: list[tuple], costs: EditCosts = EditCosts()
) -> tuple[int, str, tuple]:
    """Find the minimum-cost repair of (role, text, fault) rows, breaking ties by audit string."""
    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, position, messages = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in messages)
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or (position, initials, audit[-1:]) in visited
        ):
            continue
        visited.add((position, initials, audit[-1:]))
        if position == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, messages
        edits = [(costs.insert, "I", 0, ((role, ""),)) for role in ROLES]
        if position < len(rows):
            role, text, fault = rows[position]
            edits.append((costs.delete, "D", 1, ()))
            if fault not in ("blank", "duplicate"):
                penalty = costs.truncated * (fault == "truncated")
                edits.append((penalty, "K", 1, ((role, text),)))
                edits += [
                    (penalty + costs.rerole, "R", 1, ((new_role, text),))
                    for new_role in ROLES
                ]
        for edit_cost, op, consumed, added in edits:
            heapq.heappush(
                queue,
                (cost + edit_cost, audit + op, position + consumed, messages + added),
            )


def reference_repair_report(turns: list[tuple]) -> list[tuple]:
    """Compute the expected output of ``build_repair_report``, in ``rows_of`` order."""
    filled = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in turns
    ]
    filled.sort(
        key=lambda r: (r[0] is None, r[0] or 0, r[1] is not None, r[1] or 0, *r[2:])
    )
    report = []
    for conv_id, conv_turns in groupby(filled, lambda row: row[0]):
        rows, turn_numbers = [], set()
        for _, turn, role, text in conv_turns:
            last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
            checks = {
                "blank": not last_char,
                "duplicate": (role, text) in [row[:2] for row in rows],
                "truncated": last_char not in ".!?",
            }
            rows.append(
                (role, text, next((name for name in checks if checks[name]), None))
            )
            turn_numbers |= {turn} - {None}
        n_gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        fault_counts = [[row[2] for row in rows].count(name) for name in checks]
        n_invalid_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
        )
        cost, audit, messages = brute_force_min_edits(rows)
        digest = sha256("\n".join(map(":".join, messages)).encode()).hexdigest()
        report.append(
            (conv_id, n_gaps, *fault_counts, n_invalid_transitions, cost, audit, digest)
        )
    return report


def rows_from_pattern(pattern: str) -> list[tuple]:
    faults = {"-": "blank"} | dict.fromkeys("SUAO", "truncated")
    return [
        (letter.lower(), str(index), faults.get(letter))
        for index, letter in enumerate(pattern)
    ]


def random_turns(seed: int, conv_id: int | None, n_turns: int) -> list[tuple]:
    rng = random.Random(seed)
    roles = [*ROLES * 5, "system", "tool", "User", "", None]
    texts = [
        f"Text {k}{suffix}" for k in range(n_turns) for suffix in (".", "?\n", "! ", "")
    ]
    return [
        (
            conv_id,
            rng.choice([None, *range(-2, 2 * n_turns)]),
            rng.choice(roles),
            rng.choice(pool),
        )
        for pool in rng.choices([texts, EDGE_CASE_TEXTS], [6, 1], k=n_turns)
    ]


def test_short_patterns_minimize_cost_and_break_ties_by_audit():
    steps = hirschberg.build_row_steps(EditCosts())
    for pattern in ("".join(s) for n in range(5) for s in product("suaoUA-", repeat=n)):
        actual = hirschberg.find_min_cost_repair(
            [steps[letter] for letter in pattern + "$"]
        )
        assert (
            actual[:2] == brute_force_min_edits(rows_from_pattern(pattern))[:2]
        ), pattern


@pytest.mark.parametrize(
    "costs",
    [EditCosts(), EditCosts(1, 1, 1, 1), EditCosts(3, 9, 1, 2), EditCosts(2, 2, 1, 1)],
)
def test_longer_patterns_match_brute_force_across_edit_costs(costs):
    steps = hirschberg.build_row_steps(costs)
    rng = random.Random(1)
    for _ in range(60):
        rows = rows_from_pattern(
            pattern := "".join(rng.choices("suuuaaaoSUA-", k=rng.randrange(20)))
        )
        cost, audit, sources, roles = hirschberg.find_min_cost_repair(
            [steps[letter] for letter in pattern + "$"]
        )
        source_rows = [
            ("", "") if source is None else rows[source] for source in sources
        ]
        messages = tuple(
            (role or row[0], row[1]) for role, row in zip(roles, source_rows)
        )
        assert (cost, audit, messages) == brute_force_min_edits(rows, costs), pattern


def test_repair_matches_hand_computed_example(spark):
    turns = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 4, "user", "Hi!"),
        (1, 5, "user", " "),
        (1, 6, "user", "And then"),
    ]
    (actual,) = repair_conversations(create_df(spark, TURNS_SCHEMA, turns)).collect()
    assert actual[:-1] == (1, 0, 1, 2, 1, 1, 1, 4, 7, "KKDRDD")
    assert actual.messages == [
        ("system", "Be brief."),
        ("user", "Hello?"),
        ("assistant", "Hi!"),
    ]


def test_edge_case_conversations_match_reference(spark, out_dir):
    turns = [row for n in range(80) for row in random_turns(n, n or None, 1 + n % 12)]
    turns += [
        *turns[::7],
        (100, 0, "user", LONG_TEXT + "."),
        (100, 1, "assistant", "Yes."),
    ]
    report_df = store_repairs(
        with_conflicting_columns(create_df(spark, TURNS_SCHEMA, turns)), out_dir
    )
    assert rows_of(report_df) == reference_repair_report(turns)


@pytest.mark.parametrize("part_bytes, broadcast_bytes", [(1, 0), (3000, 1 << 20)])
def test_splitting_long_conversations_preserves_report(
    spark, scattered, configure, part_bytes, broadcast_bytes
):
    configure(BROADCAST_SETTING, broadcast_bytes)
    turns = random_turns(1, 1, 90) + random_turns(2, None, 40) + random_turns(3, 3, 4)
    turns += [(1, 7, "user", "Again.")] * 30
    parts_df = repair_conversations(
        with_conflicting_columns(create_df(spark, TURNS_SCHEMA, turns)),
        part_bytes=part_bytes,
    )
    parts_df = materialize(parts_df)
    assert parts_df.filter("conv_id = 1").count() > 10
    assert rows_of(build_repair_report(parts_df)) == reference_repair_report(turns)


def test_texts_are_shuffled_once_and_not_passed_to_python_udf(spark):
    plan = physical_plan(
        repair_conversations(create_df(spark, TURNS_SCHEMA, random_turns(0, 1, 5)))
    )
    assert plan.count("Exchange hashpartitioning") == 1
    (udf_args,) = re.findall(r"ArrowEvalPython \[search\((.*)\)#", plan)
    assert re.findall(r"rows#\d+(\.\w+|)", udf_args) == [".letter"]


def test_empty_input_returns_empty_report(spark):
    assert store_repairs(create_df(spark, TURNS_SCHEMA, [])).count() == 0


@pytest.mark.parametrize("part_bytes", [1000, 1 << 20])
def test_repaired_turns_are_numbered_consecutively_across_parts(spark, part_bytes):
    # Synthetic chat turns.
    rows = [(None, 3 * n, "user", f"Line {n}.") for n in range(20)]
    rows += [(None, 4, "user", " "), (1, 7, "assistant", "Yes."), (2, 0, "user", None)]
    turns_df = create_df(spark, TURNS_SCHEMA, rows)
    repaired_df = materialize(
        repair_conversations(turns_df, EditCosts(delete=9), part_bytes)
    )
    assert rows_of(explode_repaired_turns(repaired_df)) == [
        (1, 0, "user", ""),
        (1, 1, "assistant", "Yes."),
        *((None, n, ROLES[n % 2], f"Line {n}.") for n in range(20)),
    ]
    assert explode_repaired_turns(repaired_df.limit(0)).count() == 0
