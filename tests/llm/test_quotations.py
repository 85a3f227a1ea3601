"""Tests for quotation-based message threading. All messages are synthetic."""

from __future__ import annotations

import random
import re
import textwrap
from collections import Counter
from fractions import Fraction
from itertools import groupby

from spinledger.llm.quotations import link_quotations
from tests.llm.corpus import assert_no_python_udfs

SCHEMA = "message_id BIGINT, sent_at INT, role STRING, text STRING"


def run_link_quotations(spark, texts: list[str | None]) -> dict:
    messages_df = spark.createDataFrame(
        [(i, i, "user", text) for i, text in enumerate(texts)], SCHEMA
    )
    return {
        row.message_id: row
        for row in link_quotations(messages_df.repartition(3)).collect()
    }


def test_links_replies_to_parents_and_strips_quoted_text(spark):
    rows = run_link_quotations(
        spark,
        [
            "How do I sort\na long list?\n\nIt has numbers.\nSome repeat.",
            "Ann wrote:\n\n> HOW do I   sort a long\n> list?\n\nUse sorted, x > y.",
            "Use a set.\r\n > Some repeat.\r\n",
            "> Ann wrote:\n> > How do I sort a long list?\n> Use sorted, x > y.\nThanks!",
            "> a message that was lost\n>> Use a set.\nI agree.",
            "> written only later\nA new topic.",
            "written only later",
        ],
    )
    assert {
        message_id: (row.conversation_id, row.turn, row.parent_id, row.depth, row.text)
        for message_id, row in rows.items()
    } == {
        0: (
            0,
            0,
            None,
            0,
            "How do I sort\na long list?\n\nIt has numbers.\nSome repeat.",
        ),
        1: (0, 1, 0, 1, "Use sorted, x > y."),
        2: (0, 2, 0, 1, "Use a set."),
        3: (0, 3, 1, 2, "Thanks!"),
        4: (0, 4, 2, 2, "I agree."),
        5: (5, 0, None, 0, "A new topic."),
        6: (6, 0, None, 0, "written only later"),
    }
    assert rows[3].formatted == "<|user|>\nThanks!<|end|>\n"


def test_nested_quote_disambiguates_parents_with_identical_text(spark):
    texts = [
        "Tea?",
        "Coffee?",
        "> Tea?\nYes.",
        "> Coffee?\nYes.",
        ">> Tea?\n> Yes.\nGood.",
        "> Yes.\nFine.",
    ]
    rows = run_link_quotations(spark, texts + ["Hello", "> Hello\nHi"] * 100)
    assert (rows[4].parent_id, rows[5].parent_id) == (2, 3)
    assert all(rows[i].parent_id == i - 1 for i in range(7, 206, 2))


def test_links_on_sentence_but_not_common_line_and_preserves_repl_prompts(spark):
    texts = [
        "The printer is broken. It eats paper. Who can help?\nThanks",
        "> When do you open?\n> Thanks\nAt nine.",
    ]
    rows = run_link_quotations(
        spark,
        [*texts, "> It eats paper.\nTry:\n>>> print(1)", "> >>> print(1)\nIt works."],
    )
    assert [rows[i].parent_id for i in range(4)] == [None, None, 0, 2]
    assert rows[2].text == "Try:\n>>> print(1)"


def brute_force_parent(texts: list[str]) -> int | None:
    """Return the index of the last text's parent by comparing its quoted passages with every earlier text."""

    def extract_passages(text: str) -> list[tuple]:
        lines = [
            (line.count(">"), " ".join(line.lstrip("> ").lower().split()))
            for line in text.split("\n")
        ]
        blocks = groupby(lines, lambda line: (line[0], bool(line[1])))
        paragraphs = [
            (level, " ".join(body for _, body in block))
            for (level, has_text), block in blocks
            if has_text
        ]
        sentences = [
            (level, part)
            for level, body in paragraphs
            for part in re.split("(?<=[.!?]) ", body)
        ]
        text_by_level = {
            level: " ".join(
                body for other_level, body in paragraphs if other_level == level
            )
            for level, _ in paragraphs
        }
        return [
            (
                level,
                granularity,
                body,
                text_by_level.get(level + 1),
                Fraction(len(body) + 1, len(text_by_level[level]) + 1),
            )
            for granularity, segments in enumerate((paragraphs, lines, sentences))
            for level, body in segments
            if body
        ]

    source_passages = [
        (i, *passage[2:4])
        for i, text in enumerate(texts[:-1])
        for passage in extract_passages(text)
        if passage[0] == 0
    ]
    quoted_passages = [passage for passage in extract_passages(texts[-1]) if passage[0]]
    coverage_by_match = Counter()
    for level, granularity, body, context, coverage in quoted_passages:
        for strict in (True, False):
            if source_ids := [
                i
                for i, *source in source_passages
                if source[0] == body and (source[1] == context or not strict)
            ]:
                coverage_by_match[
                    level, strict, granularity, max(source_ids)
                ] += coverage
    matches = [
        (-level, strict, coverage, i, granularity)
        for (level, strict, granularity, i), coverage in coverage_by_match.items()
    ]
    valid_matches = [match for match in matches if match[2] >= 0.5]
    paragraph_matches = [
        match
        for match in valid_matches
        if match[0] == -min(quoted_passages)[0] and match[4] == 0
    ]
    return max(paragraph_matches or valid_matches)[3] if valid_matches else None


def test_parents_match_brute_force(spark):
    rng, texts = random.Random(11), []
    for _ in range(150):
        reply_body = "".join(
            f"Remark {int(300 ** rng.random())} here."
            + rng.choice(["  ", "\n", "\n\n"])
            for _ in range(3)
        )
        lines = rng.choice(texts or [""]).split("\n")[rng.choice([0, 0, 1, 2]) :]
        if rng.random() < 0.3:
            lines = textwrap.wrap(
                " ".join(line for line in lines if ">" not in line)[
                    rng.randrange(20) :
                ],
                25,
            )
        texts.append("".join(f"> {line}\n" for line in lines) + reply_body)
    del texts[::7]
    parents = [
        row.parent_id for _, row in sorted(run_link_quotations(spark, texts).items())
    ]
    assert (
        parents == [brute_force_parent(texts[: i + 1]) for i in range(len(texts))]
        and 5 < parents.count(None) < 60
    )


def test_long_reply_chain_preserves_order(spark):
    rows = run_link_quotations(
        spark, ["line 0"] + [f"> line {i - 1}\nline {i}" for i in range(1, 40)]
    )
    assert all(
        (row.conversation_id, row.turn, row.depth) == (0, message_id, message_id)
        for message_id, row in rows.items()
    )


def test_handles_edge_case_messages(spark):
    long_text = "\n\n".join(f"paragraph {i}" for i in range(20_000))
    rows = [
        (1, None, None, None),
        (2, 5, "a", ""),
        (3, None, "a", "same\n> same"),
        (3, None, "a", "same\n> same"),
    ]
    rows += [
        (4, None, "b", ">" * 5000 + " same"),
        (None, 0, "a", "same"),
        (5, 1, "a", long_text),
        (5, 2, "a", "later"),
    ]
    rows += [(6, 1, "b", "> paragraph 19999\n100%s")]
    messages_df = spark.createDataFrame(
        [(*row, 0) for row in rows], f"{SCHEMA}, depth INT"
    )
    linked_df = link_quotations(messages_df)
    assert_no_python_udfs(linked_df)
    assert sorted(
        linked_df.select("message_id", "parent_id", "role", "text").collect()
    ) == [
        (1, None, "unknown", ""),
        (2, None, "a", ""),
        (3, None, "a", "same"),
        (4, 3, "b", ""),
        (5, None, "a", long_text),
        (6, 5, "b", "100%s"),
    ]
    assert link_quotations(messages_df.limit(0)).isEmpty()
