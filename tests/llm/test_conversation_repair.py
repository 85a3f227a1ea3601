"""Tests for conversation repair. All conversations defined here are synthetic and deliberately corrupted."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256
from itertools import product
from operator import add

import pytest

from spinledger.llm.conversation_repair import repair_conversations, build_repair_report
from spinledger.llm.repair_tables import RepairCosts
from spinledger.llm.tables import read_corpus_table
from tests.comparison import to_sorted_tuples

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def detect_faults(messages: list[tuple[str, str]]) -> list[str | None]:
    def classify_fault(index: int, last_char: str) -> str | None:
        if not last_char:
            return "blank"
        return (
            "duplicate"
            if messages.index(messages[index]) < index
            else None if last_char in ".!?" else "truncated"
        )

    return [
        classify_fault(index, text.rstrip(" \t\n\x0b\x0c\r")[-1:])
        for index, (_, text) in enumerate(messages)
    ]


def find_min_cost_repair(
    input_messages: list[tuple[str, str]], costs: RepairCosts, exhaustive: bool
) -> tuple[int, str, tuple]:
    """Return the minimum-cost repair as (cost, audit, messages) by trying every edit at every row.

    Unless `exhaustive` is set, the search keeps only the best partial repair for each last role.
    """

    def get_role_initials(messages: tuple) -> str:
        return "".join(role[:1] or "-" for role, _ in messages)

    def extend_repairs(repairs: list[tuple], edits: list[tuple]) -> list[tuple]:
        candidates = (
            tuple(map(add, repair, edit)) for repair in repairs for edit in edits
        )
        return [
            repair
            for repair in candidates
            if re.fullmatch("s?(ua)*u?", get_role_initials(repair[2]))
        ]

    def extend_with_insertions(repairs: list[tuple]) -> list[tuple]:
        insertions = [
            tuple((role, "") for role in roles)
            for n in range(3)
            for roles in product(speakers, repeat=n)
        ]
        return extend_repairs(
            repairs,
            [
                (costs.insert * len(inserted), "I" * len(inserted), inserted)
                for inserted in insertions
            ],
        )

    speakers, repairs = ("user", "assistant"), [(0, "", ())]
    for (role, text), fault in zip(input_messages, detect_faults(input_messages)):
        keep_cost, edits = costs.truncated * (fault == "truncated"), [
            (costs.delete, "D", ())
        ]
        if fault in (None, "truncated"):
            edits += [(keep_cost, "K", ((role, text),))]
            edits += [
                (keep_cost + costs.rerole, "R", ((speaker, text),))
                for speaker in speakers
            ]
        repairs = extend_repairs(extend_with_insertions(repairs), edits)
        if not exhaustive:
            repairs = list(
                {
                    get_role_initials(repair[2][-1:]): repair
                    for repair in sorted(repairs, reverse=True)
                }.values()
            )
    return min(
        repair
        for repair in extend_with_insertions(repairs)
        if re.fullmatch("(s?(ua)+)?", get_role_initials(repair[2]))
    )


def build_reference_report(
    rows: list[tuple],
    conv_ids=(),
    costs: RepairCosts = RepairCosts(),
    exhaustive: bool = False,
) -> list[tuple]:
    conversations = defaultdict(list, {conv_id: [] for conv_id in conv_ids})
    report = []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is not None, turn, role or "", text or ""))
    for conv_id, conv_rows in conversations.items():
        messages, turns = [row[2:] for row in sorted(conv_rows)], {
            row[1] for row in conv_rows
        } - {None}
        cost, audit, repaired_messages = find_min_cost_repair(
            messages, costs, exhaustive
        )
        gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        fault_counts = map(
            detect_faults(messages).count, ("blank", "duplicate", "truncated")
        )
        illegal_transitions = sum(
            left[0][:1] + right[0][:1] not in ("su", "ua", "au")
            for left, right in zip(messages, messages[1:])
        )
        digest = sha256(
            "\n".join(map(":".join, repaired_messages)).encode()
        ).hexdigest()
        report.append(
            (
                conv_id,
                gaps if gaps < 2**63 else None,
                *fault_counts,
                illegal_transitions,
                cost,
                audit,
                digest,
            )
        )
    return to_sorted_tuples(report)


def run_repair_report(spark, rows: list[tuple], **options) -> list[tuple]:
    turns_df = spark.createDataFrame(rows, SCHEMA)
    return to_sorted_tuples(
        build_repair_report(repair_conversations(turns_df, **options), turns_df)
    )


def generate_turn_rows(rng: random.Random, lengths: list[int]) -> list[tuple]:
    def generate_row(conv_id: int, index: int, length: int) -> tuple:
        role = rng.choice(
            [("user", "assistant")[index % 2]] * 8
            + ["user", "assistant", "system", "tool", "", None]
        )
        edge_case_texts = [
            f"{index}? \n",
            f"cut {index}",
            f"Line {rng.randrange(length)}.",
            "\t",
            None,
        ]
        text = rng.choice([f"Line {index}."] * 8 + edge_case_texts)
        return conv_id, rng.choice([2 * index] * 20 + [2 * index - 2, None]), role, text

    return [
        generate_row(conv_id, index, length)
        for conv_id, length in enumerate(lengths)
        for index in range(length)
    ]


def test_repairs_conversation_at_minimum_cost(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("user", "Hello."),
        ("user", " "),
    ]
    messages += [
        ("user", "Why?"),
        ("assistant", "Because"),
        ("user", "Bye."),
        ("assistant", "Bye."),
    ]
    turns_df = spark.createDataFrame(
        [(7, 2 * index, *message) for index, message in enumerate(messages)], SCHEMA
    )
    (row,) = repair_conversations(turns_df.repartition(3)).collect()
    assert row[:-1] == (7, 0, False, 8, 1, 1, 1, 4, 9, "KDDKDRDKK")
    assert row.messages == [
        messages[0],
        messages[3],
        ("assistant", "Why?"),
        *messages[-2:],
    ]


@pytest.mark.parametrize(
    "costs", [RepairCosts(), RepairCosts(rerole=3, delete=4, insert=1, truncated=2)]
)
def test_all_short_conversations_match_exhaustive_search(spark, costs):
    turn_variants = [
        (role, suffix)
        for role in ("system", "user", "assistant", "tool")
        for suffix in (".", "")
    ] + [("user", None)]
    conversations = [
        conversation
        for length in (1, 2, 3)
        for conversation in product(turn_variants, repeat=length)
    ]
    rows = [
        (conv_id, index, role, None if suffix is None else f"{index}{suffix}")
        for conv_id, conversation in enumerate(conversations)
        for index, (role, suffix) in enumerate(conversation)
    ]
    assert run_repair_report(spark, rows, costs=costs) == build_reference_report(
        rows, costs=costs, exhaustive=True
    )


@pytest.mark.parametrize(
    "part_rows, costs",
    [(4, RepairCosts()), (7, RepairCosts(2, 3, 1, 1)), (512, RepairCosts())],
)
def test_result_is_independent_of_part_boundaries(spark, part_rows, costs):
    rng = random.Random(part_rows)
    rows = generate_turn_rows(
        rng,
        [rng.randrange(1, 20) for _ in range(150)] + [600 if part_rows == 512 else 70],
    )
    assert run_repair_report(
        spark, rows, costs=costs, part_rows=part_rows
    ) == build_reference_report(rows, costs=costs)


def test_splits_skewed_conversation_into_bounded_parts(spark):
    column_exprs = [
        "0L AS conv_id",
        "id AS turn",
        "if(id % 2 = 1, 'user', 'assistant') AS role",
        "id || '.' AS text",
    ]
    duplicates_df = spark.range(20_000).selectExpr("0L", "1L", "'user'", "'1.'")
    parts = sorted(
        repair_conversations(
            spark.range(30_001).selectExpr(*column_exprs).union(duplicates_df)
        ).collect()
    )
    assert "".join(part.audit for part in parts) == "DK" + "D" * 20_000 + "K" * 29_999
    assert (
        max(len(part.audit) for part in parts) == 512
        and sum(part.cost for part in parts) == 40_002
    )


@pytest.mark.parametrize("part_rows", [2, 512])
def test_handles_edge_case_rows(spark, part_rows):
    rows = [(1, None, None, None)] * 3 + [
        (None, 1, "assistant", "é" * 10**6 + "!"),
        (None, 0, "usher", "a\n."),
    ]
    rows += [
        (None, 0, "usher", "a\n."),
        (2, 0, "user", "b."),
        (2, 0, "user", "a."),
        (2, None, "User", "\xa0"),
    ]
    rows += [(3, turn, "user", "far.") for turn in (-(2**63), 0, 2**63 - 1)]
    turns_df = spark.createDataFrame(
        [(*row, 1, 1) for row in rows], f"{SCHEMA}, part INT, cost INT"
    )
    conv_ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in (None, 1, 2, 3, 4, 4)], "conv_id BIGINT"
    )
    assert to_sorted_tuples(
        build_repair_report(
            repair_conversations(turns_df, part_rows=part_rows), conv_ids_df
        )
    ) == build_reference_report(rows, [4])
    assert repair_conversations(turns_df.limit(0)).isEmpty()


def test_matches_reference_on_dirty_data(spark, dirty_dir):
    turns_df = read_corpus_table(spark, dirty_dir, "conversations")
    assert to_sorted_tuples(
        build_repair_report(repair_conversations(turns_df), turns_df)
    ) == build_reference_report(turns_df.collect())
