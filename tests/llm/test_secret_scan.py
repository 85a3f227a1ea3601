"""Tests for secret scanning and redaction. All passwords, keys and tokens are fake."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from hashlib import sha256
from math import log2

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spinledger.llm.secret_scan import (
    ALLOWLIST_PATTERNS,
    CHARACTER_CLASSES,
    SecretRule,
    SecretScanner,
    redact_secrets,
    scan_secrets,
    secret_report,
    compute_window_entropies,
)
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, read_document_texts

FAKE_SECRET = "q7Zr2LmX9vB4nKd1Wp8sTy3HcF6gJa0U"
KINDS = ["assign", "access", "hex", "entropy"]
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 16),
    "hex": ("([0-9a-f]+)", 32),
}
TEXT_FRAGMENTS = [
    "token",
    "Secret",
    "API_KEY",
    "toKen",
    "=",
    ":",
    " ",
    '"',
    "\n",
    "AKIA",
    "Q2W3E4R5",
    "é😀",
    "-",
    "a" * 25,
]
TEXT_FRAGMENTS += ["9f86d081884c7d65", "3b1c", FAKE_SECRET, FAKE_SECRET[:13], "example"]


def entropy(window: str) -> float:
    return -sum(
        count / len(window) * log2(count / len(window))
        for count in Counter(window).values()
    )


def brute_force_spans(text: str | None, group: int = 1) -> list[tuple[str, int, int]]:
    """Return secret spans by matching each pattern and computing every window's entropy from scratch."""
    text, text_mask = text or "", [" "] * len(text or "")
    spans = [
        (kind, *match.span(group))
        for kind, (pattern, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    for candidate in re.finditer("[A-Za-z0-9+/_-]{20,}", text):
        if any(re.search(pattern, candidate[0]) for pattern in ALLOWLIST_PATTERNS):
            continue
        for characters, window_size, min_entropy in CHARACTER_CLASSES:
            for run in re.compile(
                f"[{re.escape(characters)}]{{{window_size},}}"
            ).finditer(text, *candidate.span()):
                run_mask = [" "] * len(run[0])
                for i in range(len(run_mask) - window_size + 1):
                    if entropy(run[0][i : i + window_size]) >= min_entropy:
                        run_mask[i : i + window_size] = "#" * window_size
                for segment in re.finditer(
                    f"#+|(?<! ) {{1,{window_size - 1}}}(?! )", "".join(run_mask)
                ):
                    text_mask[
                        run.start() + segment.start() : run.start() + segment.end()
                    ] = "#" * len(segment[0])
    spans += [
        ("entropy", *match.span()) for match in re.finditer("#+", "".join(text_mask))
    ]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def scan_texts(
    texts: list[str | None], scanner: SecretScanner = SecretScanner()
) -> list[list[tuple]]:
    spans = scanner.find(pa.array(["skipped é", *texts], pa.string())[1:])
    return [[tuple(span.values()) for span in row] for row in spans.to_pylist()]


@given(st.lists(st.text("abcdef01", min_size=5, max_size=200), max_size=5))
def test_sliding_window_entropies_match_direct_computation(strings):
    lengths = np.array([len(text) for text in strings], np.int64)
    data = np.frombuffer("".join(strings).encode(), np.uint8)
    expected = [
        entropy(text[i : i + 5]) for text in strings for i in range(len(text) - 4)
    ]
    assert compute_window_entropies(
        data, np.cumsum(lengths) - lengths, lengths, 5
    ) == pytest.approx(expected, abs=1e-8)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
        max_size=4,
    )
)
def test_spans_match_brute_force(texts):
    assert scan_texts(texts) == [brute_force_spans(text) for text in texts]


def test_rules_use_code_point_offsets_and_skip_short_matches():
    texts = [
        "é😀 PassWord\" : 'hunter22'",
        "token=secret:abcdefghij",
        "AKIA" + "A" * 11,
        "xAKIA" + "A" * 12,
    ]
    assert scan_texts(texts) == [[("assign", 16, 24)], [], [], [("access", 1, 17)]]
    assert scan_texts(["apikey=" + "a" * 32]) == [[("assign", 7, 39), ("hex", 7, 39)]]


def test_detects_key_inside_long_low_entropy_string():
    ((kind, start, end),) = scan_texts(["Z" * 5000 + FAKE_SECRET + "Z" * 5000])[0]
    assert kind == "entropy" and 5000 - 24 < start <= 5000 and 5032 <= end < 5032 + 24


@pytest.mark.parametrize(
    "characters",
    [
        "0123456789ABCDEF",
        CHARACTER_CLASSES[1].characters,
        CHARACTER_CLASSES[2].characters,
    ],
)
def test_detects_full_span_of_random_keys(characters):
    rng = random.Random(5)
    spans = scan_texts(
        [f"use {''.join(rng.choices(characters, k=32))} here" for _ in range(5000)]
    )
    assert spans.count([("entropy", 4, 36)]) >= 0.97 * len(spans)


def test_allowlist_suppresses_only_entropy_matches():
    false_positives = [
        "TheQuickBrownFoxJumpsOverLazyDogs2024",
        "/usr/local/Backup/question_7/jazz-MIX",
        "uri/9f86d0e1-b34c-7a25-9a2f-eaa0c55ad3b4",
        f"sha256-{FAKE_SECRET}",
        f"{FAKE_SECRET}EXAMPLE",
        string.ascii_letters + string.digits,
    ]
    assert not any(scan_texts(false_positives)) and all(
        scan_texts(false_positives, SecretScanner(allowed=()))
    )
    custom_scanner = SecretScanner(allowed=[f"^{FAKE_SECRET}$"])
    assert scan_texts([FAKE_SECRET, f"token: {FAKE_SECRET}"], custom_scanner) == [
        [],
        [("assign", 7, 39)],
    ]
    assert scan_texts(
        [f"pin 1234 {FAKE_SECRET}"],
        SecretScanner([SecretRule("pin", "pin ([0-9]+)")], ()),
    ) == [[("pin", 4, 8)]]


def test_scans_and_redacts_edge_case_rows(spark):
    long_text = "wörd " * 600_000 + FAKE_SECRET
    rows = [(i, text, 7) for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, f"{FAKE_SECRET} é token={FAKE_SECRET}, so", 7)
    ] * 2
    documents_df = spark.createDataFrame(
        [*rows, (-1, long_text, 7)], "doc_id BIGINT, text STRING, spans INT"
    )
    actual = [
        (row.doc_id, list(map(tuple, row.spans)))
        for row in scan_secrets(documents_df).collect()
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, brute_force_spans(text)) for doc_id, text, _ in documents_df.collect()
    )

    redacted_rows = [(None, "[SECRET] é token=[SECRET], so", 7)] * 2 + [
        (-1, long_text.replace(FAKE_SECRET, "[SECRET]"), 7)
    ]
    assert to_sorted_tuples(redact_secrets(documents_df)) == to_sorted_tuples(
        rows[:-2] + redacted_rows
    )
    assert (
        scan_secrets(documents_df.limit(0)).isEmpty()
        and redact_secrets(documents_df.limit(0)).isEmpty()
    )


@pytest.mark.parametrize("data_dir", ["medium", "dirty"], indirect=True)
def test_report_matches_brute_force(spark, data_dir):
    def build_expected_row(text: str | None) -> tuple:
        spans = brute_force_spans(text, group=0)
        rule_spans = ",".join(
            "%s:%d:%d" % span for span in spans if span[0] != "entropy"
        )
        counts = (sum(span[0] == kind for span in spans) for kind in SECRET_PATTERNS)
        return (
            *counts,
            sha256(rule_spans.encode()).hexdigest(),
            ",".join("%s:%d:%d" % span for span in spans),
        )

    rows = to_sorted_tuples(secret_report(spark, data_dir))
    assert rows == to_sorted_tuples(
        (doc_id, *build_expected_row(text))
        for doc_id, text in read_document_texts(data_dir).items()
    )
    assert any(row[-1] for row in rows) and all(
        any(row[1:4]) for row in rows if row[-1]
    )


def test_report_assignment_span_includes_key_name(spark, tmp_path):
    rows = [(1, "é token = '" + "a" * 32 + "' secret=short")]
    spark.createDataFrame(rows, "doc_id BIGINT, text STRING").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spans = "assign:2:43,hex:11:43"
    assert to_sorted_tuples(secret_report(spark, str(tmp_path))) == [
        (1, 1, 0, 1, sha256(spans.encode()).hexdigest(), spans)
    ]
