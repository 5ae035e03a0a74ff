"""Test conversation repair against an exhaustive edit script search. Inline turns are synthetic."""

import re
from collections import defaultdict
from hashlib import sha256
from heapq import heappop, heappush
from itertools import pairwise, product
from random import Random

import pytest
from pyspark.sql import functions as F

from gradmart.llm import jobs
from gradmart.llm.conversations import audit_conversations, repair_conversations
from gradmart.sources.inline import create_local_dataframe
from tests.comparing import assert_rows_equal
from tests.warehouses import LARGE_DATA_SETTINGS

WHITESPACE = " \t\n\x0b\x0c\r"
CONFLICTING_COLUMNS = (
    "step",
    "edit",
    "cost",
    "fault",
    "kind",
    "block",
    "position",
    "size",
    "copy",
    "a.b",
)
EMPTY_AUDIT = (0, 0, 0, 0, 0, 0, "", sha256().hexdigest())


def make_turns_df(spark, rows):
    turns = create_local_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)
    return turns.select(
        "*", *(F.lit("other").alias(name) for name in CONFLICTING_COLUMNS)
    )


def find_min_cost_edit_script(
    rows: list[tuple[str, str, str | None]],
) -> tuple[int, str, tuple[str, ...]]:
    """Search edit scripts in (cost, audit) order. Scripts at the same row with the same trailing roles share continuations."""
    heap, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, row_index, role_initials, lines = heappop(heap)
        if (
            not re.fullmatch("s?(ua)*u?", role_initials)
            or (row_index, role_initials[-2:], len(audit)) in visited
        ):
            continue
        visited.add((row_index, role_initials[-2:], len(audit)))
        if row_index == len(rows) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, audit, lines
        edits = [(2, "I", 0, role, "") for role in ("user", "assistant")]
        if row_index < len(rows):
            original_role, text, fault = rows[row_index]
            heappush(heap, (cost + 3, audit + "D", row_index + 1, role_initials, lines))
            if fault in (None, "truncated"):
                role_edits = [
                    (0, "K", original_role),
                    (2, "R", "user"),
                    (2, "R", "assistant"),
                ]
                edits += [
                    (edit_cost + bool(fault), op, 1, role, text)
                    for edit_cost, op, role in role_edits
                    if role
                ]
        for edit_cost, op, consumed, role, text in edits:
            next_lines = (*lines, f"{role}:{text}")
            heappush(
                heap,
                (
                    cost + edit_cost,
                    audit + op,
                    row_index + consumed,
                    role_initials + role[0],
                    next_lines,
                ),
            )


def reference_audits(rows) -> list[tuple]:
    conversations, audits = defaultdict(list), []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    conversations.pop(None, None)
    for conv_id, turns in conversations.items():
        seen, classified = set(), []
        for *_, role, text in sorted(turns):
            last_char = text.rstrip(WHITESPACE)[-1:]
            faults = {
                "blank": not last_char,
                "duplicate": (role, text) in seen,
                "truncated": last_char not in ".!?",
                None: True,
            }
            classified.append(
                (
                    role,
                    text,
                    next(fault for fault, detected in faults.items() if detected),
                )
            )
            seen.add((role, text))
        turn_numbers = {turn for has_turn_number, turn, *_ in turns if has_turn_number}
        gaps = (
            min(
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers), 2**63 - 1
            )
            if turn_numbers
            else 0
        )
        fault_counts = [
            [fault for *_, fault in classified].count(name)
            for name in ("blank", "duplicate", "truncated")
        ]
        invalid_transitions = sum(
            prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(classified)
        )
        cost, audit, lines = find_min_cost_edit_script(classified)
        audits.append(
            (
                conv_id,
                gaps,
                *fault_counts,
                invalid_transitions,
                cost,
                audit,
                sha256("\n".join(lines).encode()).hexdigest(),
            )
        )
    return audits


def random_rows(seed: int, conversations: int, longest: int) -> list[tuple]:
    rng = Random(seed)
    roles = [
        "user",
        "user",
        "assistant",
        "assistant",
        "system",
        "tool",
        "User",
        "agent",
        "",
        None,
    ]
    texts = [
        None,
        "",
        " \n",
        "Same.",
        "cut of",
        "Café? \t",
        *[f"Turn {{}}{end}" for end in "...!?,"],
    ]
    return [
        (
            conv_id,
            rng.choice([None, turn // 2, *[turn] * 8]),
            rng.choice(roles),
            text and text.format(turn),
        )
        for conv_id in range(conversations)
        for turn, text in enumerate(rng.choices(texts, k=rng.randint(1, longest)))
    ]


def test_selects_lexicographically_first_min_cost_script_for_up_to_four_turns(spark):
    turn_templates = [
        *product(["system", "user", "assistant", "tool"], ["Turn {}.", "Turn {}"]),
        ("user", ""),
    ]
    conversations = [
        turns
        for length in range(1, 5)
        for turns in product(turn_templates, repeat=length)
    ]
    rows = [
        (conv_id, turn, role, text.format(turn))
        for conv_id, turns in enumerate(conversations)
        for turn, (role, text) in enumerate(turns)
    ]
    assert_rows_equal(
        audit_conversations(make_turns_df(spark, rows)), reference_audits(rows)
    )


@pytest.mark.parametrize("block_rows", [1, 5, 4_096])
def test_audits_are_independent_of_block_and_batch_size(spark, settings, block_rows):
    rows = random_rows(block_rows, conversations=120, longest=24)
    with settings(
        LARGE_DATA_SETTINGS | {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        assert_rows_equal(
            audit_conversations(make_turns_df(spark, rows), block_rows=block_rows),
            reference_audits(rows),
        )


def test_edit_script_contains_original_and_repaired_turns(spark):
    turns = [
        ("system", "Be brief."),
        ("tool", "Hello."),
        ("tool", "Hello."),
        ("assistant", "Why"),
        ("user", " "),
    ]
    script = repair_conversations(
        make_turns_df(spark, [(7, turn, *row) for turn, row in enumerate(turns)])
    )
    assert [row[2:] for row in script.orderBy("step").collect()] == [
        ("K", 0, 0, "system", None, False, "system", "Be brief."),
        ("R", 2, 1, "tool", None, True, "user", "Hello."),
        ("D", 3, 2, "tool", "duplicate", True, "tool", "Hello."),
        ("K", 1, 3, "assistant", "truncated", True, "assistant", "Why"),
        ("D", 3, 4, "user", "blank", False, "user", " "),
    ]
    single_turn_script = (
        repair_conversations(make_turns_df(spark, [(7, 0, "user", "Hi.")]))
        .orderBy("step")
        .collect()
    )
    assert single_turn_script[1][2:] == (
        "I",
        2,
        None,
        None,
        None,
        False,
        "assistant",
        "",
    )


def test_handles_edge_cases_and_empty_conversations(spark):
    rows = [
        (None, 0, "user", "Nobody's."),
        (-(2**63), -(2**63), "user", "First."),
        (-(2**63), 2**63 - 1, "assistant", "Last \U0001f393."),
        (1, None, None, None),
        (2, 0, "user", "long " * 4_000_000),
        (2, 1, "assistant", "Yes."),
        *[(3, 4, "user", "Again.")] * 30,
    ]
    expected_ids = create_local_dataframe(
        spark, [(1,), (9,), (9,), (None,)], "conv_id int"
    )
    assert_rows_equal(
        audit_conversations(make_turns_df(spark, rows), expected_ids),
        [*reference_audits(rows), (9, *EMPTY_AUDIT)],
    )
    assert (
        repair_conversations(make_turns_df(spark, [])).isEmpty()
        and audit_conversations(make_turns_df(spark, [])).isEmpty()
    )


def test_large_conversation_repair_is_distributed_across_tasks(spark, as_if_large):
    role = F.when(F.col("id") % 2 == 0, "user").otherwise("assistant")
    turns = (
        spark.range(60_000)
        .where("id % 1000 != 501")
        .select(F.lit(1), "id", role, F.concat("id", F.lit(".")))
    )
    script = repair_conversations(
        turns.toDF("conv_id", "turn", "role", "text"), block_rows=512
    )
    edits = (
        script.select("step", "edit", F.spark_partition_id().alias("task"))
        .toPandas()
        .sort_values("step")
    )
    assert "".join(edits.edit) == ("K" * 501 + "I" + "K" * 498) * 60
    assert edits.task.value_counts().max() < 20_000


def test_job_audits_all_sample_conversations(spark, sample_folder):
    rows = jobs.read_table(spark, sample_folder, "conversations").collect()
    assert_rows_equal(
        jobs.conversation_audits(spark, sample_folder), reference_audits(rows)
    )
