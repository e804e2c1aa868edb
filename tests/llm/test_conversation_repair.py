"""Tests for conversation repair. All chat turns are synthetic."""

import heapq
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pytest

from ferryline.llm.conversation_repair import repair_conversations
from ferryline.llm.turn_lattice import START, STATES, EditCosts, Lattice
from ferryline.operators.rows import create_report_df
from tests.llm.odd_rows import LONG_TEXT, with_conflicting_columns
from tests.support.plans import PlanRecorder, capture_job_ids
from tests.support.rows import assert_same_rows

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
WELL_FORMED = re.compile("(s?(ua)+)?")
WELL_BEGUN = re.compile("s?(ua)*u?")
SPEAKERS = ("user", "assistant")


def detect_faults(turns):
    seen = set()
    for role, text in turns:
        last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        faults = {"blank": not last_char, "duplicate": (role, text) in seen}
        yield next(
            (name for name in faults if faults[name]),
            last_char not in ".!?" and "truncated",
        )
        seen.add((role, text))


def brute_force_repair(turns, costs=EditCosts()):
    """Search all edit sequences for the minimum-cost repair, breaking ties lexicographically."""
    faults = list(detect_faults(turns))
    queue, best_costs = [(0, "", 0, "", ())], {}
    while True:
        cost, edit_ops, position, initials, result = heapq.heappop(queue)
        state = position, initials[-1:]
        if (
            not WELL_BEGUN.fullmatch(initials)
            or best_costs.setdefault(state, cost) < cost
        ):
            continue
        if position == len(turns) and WELL_FORMED.fullmatch(initials):
            return cost, edit_ops, list(result)
        steps = [(costs.insert, "I", 0, [(role, "")]) for role in SPEAKERS]
        if position < len(turns):
            steps.append((costs.delete, "D", 1, []))
        if position < len(turns) and faults[position] not in ("blank", "duplicate"):
            penalty, text = (
                costs.truncated * (faults[position] == "truncated"),
                turns[position][1],
            )
            steps.append((penalty, "K", 1, [turns[position]]))
            steps += [
                (costs.rerole + penalty, "R", 1, [(role, text)]) for role in SPEAKERS
            ]
        for step_cost, op, consumed, emitted in steps:
            new_initials = "".join(role[:1] or "?" for role, _ in emitted)
            entry = (
                cost + step_cost,
                edit_ops + op,
                position + consumed,
                initials + new_initials,
                (*result, *emitted),
            )
            heapq.heappush(queue, entry)


def unchunked_repair(turns, costs=EditCosts()):
    """Repair a whole conversation using the lattice, without chunking."""
    lattice = Lattice(costs)
    faults = list(detect_faults(turns))
    candidate_indices = [
        i for i, fault in enumerate(faults) if fault not in ("blank", "duplicate")
    ]
    turn_codes = "".join(
        turns[i][0][0].upper() if faults[i] else turns[i][0][0]
        for i in candidate_indices
    )
    turn_edits, state = lattice.trace(turn_codes, costs.at_end, START)
    edits_by_index = {
        **dict(zip(candidate_indices, turn_edits, strict=True)),
        len(turns): lattice.closing(state),
    }
    edits = [
        (i, *edit)
        for i in range(len(turns) + 1)
        for edit in edits_by_index.get(i, [("D", None)])
    ]
    result = [
        (role or turns[i][0], "" if op == "I" else turns[i][1])
        for i, op, role in edits
        if op != "D"
    ]
    cost = lattice.sweep(turn_codes, costs.at_end)[1] + costs.delete * (
        len(turns) - len(candidate_indices)
    )
    return cost, "".join(op for _, op, _ in edits), result


def expected_repairs(rows, repair_fn=brute_force_repair, costs=EditCosts()):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is not None, turn, role or "", text or ""))
    for conv_id, conv_rows in conversations.items():
        turns = [row[2:] for row in sorted(conv_rows)]
        turn_numbers, faults = {row[1] for row in conv_rows if row[0]}, list(
            detect_faults(turns)
        )
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        fault_counts = [
            faults.count(name) for name in ("blank", "duplicate", "truncated")
        ]
        invalid_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
        )
        yield conv_id, gaps, *fault_counts, invalid_transitions, *repair_fn(
            turns, costs
        )


def actual_repairs(repair):
    edits = defaultdict(list)
    for row in sorted(repair.edits.collect(), key=lambda row: row.position):
        edits[row.conv_id].append(row)
    for row in repair.report.collect():
        result = [
            (edit_row.role, edit_row.text)
            for edit_row in edits[row.conv_id]
            if edit_row.edit != "D"
        ]
        yield *row, "".join(edit_row.edit for edit_row in edits[row.conv_id]), result


def generate_conversation_rows(rng, conv_id, count):
    for turn in range(count):
        role = rng.choice([*[SPEAKERS[turn % 2]] * 4, *SPEAKERS, "system", "tool"])
        text = f"line {rng.randrange(2 * count)}{rng.choice(['.', '!', '?\n', ''])}"
        turn_number = turn + rng.choice([0, 0, 0, 1, 3])
        yield conv_id, turn_number, role, rng.choice([text] * 9 + [" "])


def test_lattice_matches_brute_force_on_all_short_conversations():
    turn_types = list(product(["system", "user", "assistant", "tool"], [".", ""]))
    for length in range(5):
        for sequence in product(turn_types, repeat=length):
            turns = [
                (role, f"{i}{suffix}") for i, (role, suffix) in enumerate(sequence)
            ]
            assert unchunked_repair(turns) == brute_force_repair(turns)


def test_repairs_match_known_examples(spark):
    conversations = {
        "KKK": [("system", "Be brief."), ("user", "Why?"), ("assistant", "Because.")],
        "KI": [("user", "Anyone?")],
        "IK": [("assistant", "Hello!")],
        "KR": [("user", "Why?"), ("user", "Because.")],
        "D": [("system", "Be brief.")],
        "KDDK": [
            ("user", "Why?"),
            ("user", "Why?"),
            ("assistant", ""),
            ("assistant", "Well"),
        ],
        "KDI": [("user", "Why?"), ("assistant", "\t")],
    }
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in enumerate(conversations.values())
        for turn, message in enumerate(turns)
    ]
    repair = repair_conversations(create_report_df(spark, rows, SCHEMA))
    actual = sorted(actual_repairs(repair))
    assert [row[-2] for row in actual] == list(conversations)
    assert [row[-3] for row in actual] == [0, 3, 3, 3, 4, 11, 7]
    repaired_df = (
        repair.repaired()
        .filter("conv_id = 3")
        .orderBy("position")
        .select("role", "text")
    )
    assert repaired_df.collect() == [("user", "Why?"), ("assistant", "Because.")]


@pytest.mark.parametrize(
    "chunk_turns, costs", [(3, EditCosts()), (5, EditCosts(5, 2, 1, 0))]
)
def test_repair_with_small_chunks_matches_brute_force(spark, chunk_turns, costs):
    rng = random.Random(chunk_turns)
    rows = [
        row
        for conv_id in range(200)
        for row in generate_conversation_rows(rng, conv_id, rng.randint(1, 10))
    ]
    repair = repair_conversations(
        create_report_df(spark, rows, SCHEMA), costs, chunk_turns
    )
    assert_same_rows(actual_repairs(repair), expected_repairs(rows, costs=costs))


def test_long_conversation_converges_in_few_jobs(spark, no_broadcast, many_partitions):
    rows = [
        *generate_conversation_rows(random.Random(0), 1, 6000),
        *[(1, 3000, "user", "Again.")] * 3000,
    ]
    recorder = PlanRecorder(spark)
    tracker = spark.sparkContext.statusTracker()
    baseline_job_id = max(tracker.getJobIdsForGroup(), default=0)
    repair = repair_conversations(
        create_report_df(spark, rows, SCHEMA).repartition(4), chunk_turns=50
    )
    assert max(tracker.getJobIdsForGroup()) - baseline_job_id < 100
    assert_same_rows(actual_repairs(repair), expected_repairs(rows, unchunked_repair))
    assert recorder.faults() == []


def test_non_converging_costs_propagate_to_first_chunk(spark):
    rows = [(1, turn, "tool", f"{turn}.") for turn in range(17)]
    repair = repair_conversations(create_report_df(spark, rows, SCHEMA), chunk_turns=5)
    assert_same_rows(actual_repairs(repair), expected_repairs(rows))


def test_cost_matrix_matches_sweep():
    rng = random.Random(1)
    for _ in range(2000):
        costs = EditCosts(
            *(rng.randint(lower_bound, 9) for lower_bound in (0, 0, 1, 0))
        )
        lattice = Lattice(costs)
        turn_codes, suffix_codes = (
            "".join(rng.choices("suaxSUAX", k=rng.randrange(6))) for _ in "ab"
        )
        suffix_costs = lattice.sweep(suffix_codes, costs.at_end)[0][0]
        matrix, (vectors, cost_offset) = lattice.cost_matrix(turn_codes), lattice.sweep(
            turn_codes, suffix_costs
        )
        for state in STATES:
            min_cost = min(
                matrix[end_state][state] + suffix_costs[end_state]
                for end_state in STATES
            )
            assert min_cost == vectors[0][state] + cost_offset


def test_long_single_role_runs_need_far_fewer_jobs_than_chunks(spark):
    rng = random.Random(2)
    role_runs = [role for role in ["user", "tool", "assistant"] * 2 for _ in range(151)]
    roles_by_conv_id = {
        1: ["user"] * 2001,
        2: ["assistant"] * 500,
        3: role_runs,
        None: ["tool"] * 999,
    }
    rows = [
        (conv_id, turn, role, f"{turn}.")
        for conv_id, roles in roles_by_conv_id.items()
        for turn, role in enumerate(roles)
    ]
    rows += generate_conversation_rows(rng, 4, 300)
    recorder = PlanRecorder(spark)
    with capture_job_ids(spark) as job_ids:
        repair = repair_conversations(
            create_report_df(spark, rows, SCHEMA), chunk_turns=5
        )
    assert len(job_ids) < 150
    assert_same_rows(actual_repairs(repair), expected_repairs(rows, unchunked_repair))
    assert recorder.faults() == []


def test_repairs_edge_case_rows(spark):
    rows = [
        (1, None, None, None),
        (1, None, "user", "First, as its turn is null."),
        (1, 4, "assistant", LONG_TEXT),
        (1, 4, "assistant", LONG_TEXT),
        (1, 4, "assistant", "A tie, which sorts first."),
        (1, -3, None, "Nobody's."),
        (2, None, "User", "Capitals count."),
        (2, None, "unknown", "So does only the initial. "),
        (3, 0, "user", ""),
        (None, 0, "user", "No id?"),
        (None, 9, "assistant", "None."),
    ]
    turns_df = create_report_df(spark, rows, SCHEMA).withColumnRenamed("text", "saying")
    columns = ("conv_id", "turn", "role", "saying")
    repair = repair_conversations(with_conflicting_columns(turns_df), columns=columns)
    assert_same_rows(actual_repairs(repair), expected_repairs(rows))


def test_empty_input_returns_empty_results(spark):
    repair = repair_conversations(create_report_df(spark, [], SCHEMA))
    assert repair.edits.count() == repair.report.count() == 0
