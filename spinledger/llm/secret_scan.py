"""Detect passwords, keys and tokens in text so that models are not trained on them.

Regex rules detect secrets with a known format. Other secrets are detected by entropy: a window slides over each
long run of a character class, and its Shannon entropy is compared with that class's threshold. An allowlist
suppresses false positives from the entropy check. Scanning runs within each partition and needs no shuffle.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    make_valid_utf8,
    sha2,
    transform,
)

from spinledger.llm.arrays import lengths_to_offsets, concat_ranges
from spinledger.llm.tables import read_corpus_table
from spinledger.llm.text import find_true_runs, get_text_buffers, iter_text_chunks


class SecretRule(NamedTuple):
    """A regex whose single capture group is the secret. Secrets shorter than `least` characters are ignored."""

    kind: str
    pattern: str
    least: int = 1


class CharacterClass(NamedTuple):
    """An ASCII alphabet. A `window` of its `characters` is flagged if it has at least `bits` of entropy per character."""

    characters: str
    window: int
    bits: float


# Assignments to credential-like names, AWS access key ids, and long hexadecimal strings.
SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    SecretRule("access", "(AKIA[A-Z0-9]{12,})"),
    SecretRule("hex", "([0-9a-f]{32,})"),
)

# Hexadecimal, Base32, and standard and URL-safe Base64. About 95% of random windows meet each threshold.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, 20, 3.0),
    CharacterClass(string.ascii_uppercase + "234567", 20, 3.5),
    CharacterClass(string.ascii_letters + string.digits + "+/_-", 24, 4.0),
)

# Identifiers, paths and numbers; UUIDs; integrity hashes; placeholders; and sequential digits or letters.
_IDENTIFIER_PATTERN = "([a-z]*([A-Z][a-z]{2,})*|[A-Z]+)[0-9]*"
ALLOWLIST_PATTERNS = (
    f"^{_IDENTIFIER_PATTERN}([+/_-]{_IDENTIFIER_PATTERN})*$",
    "(?i)^([a-z]*[/_-])*[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    "^(md5|sha1|sha256|sha384|sha512)-",
    "(?i)example|placeholder|changeme|xxxxxx",
    "(?i)0123456789|abcdefghij",
)

ENTROPY_KIND = "entropy"
SPANS_SCHEMA = "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"

# Long strings are split into lanes of WINDOWS_PER_LANE windows, which are processed in vectorised batches of N_LANES.
WINDOWS_PER_LANE = 64
N_LANES = 4096

# Entropy is updated in fixed point at this resolution, so rounding errors don't accumulate along a string.
ENTROPY_RESOLUTION = 2.0**-32


@dataclass(frozen=True)
class SecretScanner:
    """A configurable secret detector. Patterns match UTF-8 bytes and must be valid in both RE2 and Python's `re`.

    A candidate is a maximal run of characters from any of the `classes`. Candidates that match an `allowed` pattern
    are exempt from the entropy check, but rule matches are never suppressed. With `whole_matches`, a rule's span
    covers the entire match, such as a name and its value, rather than just the secret.
    """

    rules: Sequence[SecretRule] = SECRET_RULES
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allowed: Sequence[str] = ALLOWLIST_PATTERNS
    whole_matches: bool = False

    def find(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's secrets as (`kind`, `start`, `end`), in zero-based code points with an exclusive end.

        Spans are sorted by start and then by rule order, with 'entropy' last. Spans of different kinds may overlap.
        """
        data, offsets = get_text_buffers(texts)
        matches = [
            _find_rule_matches(rule, texts, offsets, 0 if self.whole_matches else 1)
            for rule in self.rules
        ]
        matches.append(self._random_stretches(data, offsets))
        kind_ids, byte_spans = np.repeat(
            np.arange(len(matches)), [len(pairs) for pairs in matches]
        ), np.concatenate(matches)
        order = np.argsort(byte_spans[:, 0], kind="stable")
        kind_ids, byte_spans = kind_ids[order], byte_spans[order]

        span_offsets = np.searchsorted(byte_spans[:, 0], offsets)
        continuation_positions = np.flatnonzero(data & 0xC0 == 0x80)
        text_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
        starts, ends, text_starts = (
            pos - np.searchsorted(continuation_positions, pos)
            for pos in (*byte_spans.T, text_starts)
        )
        kind_names = pa.array([*(rule.kind for rule in self.rules), ENTROPY_KIND]).take(
            kind_ids
        )
        spans = pa.StructArray.from_arrays(
            [kind_names, starts - text_starts, ends - text_starts],
            ["kind", "start", "end"],
        )
        return pa.ListArray.from_arrays(span_offsets, spans)

    def _random_stretches(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the (start, end) byte offsets of each span that is high-entropy in any class and not allowlisted."""
        characters = "".join(char_class.characters for char_class in self.classes)
        min_window = min((char_class.window for char_class in self.classes), default=1)
        run_starts, lengths = _find_character_runs(
            characters, min_window, data, offsets
        )
        candidate_bytes = data[concat_ranges(run_starts, lengths)]
        candidate_offsets = lengths_to_offsets(lengths)

        is_flagged = np.zeros(len(candidate_bytes), bool)
        for char_class in self.classes:
            is_flagged[
                _find_high_entropy_positions(
                    char_class, candidate_bytes, candidate_offsets
                )
            ] = True
        candidates = pa.LargeStringArray.from_buffers(
            len(lengths), pa.py_buffer(candidate_offsets), pa.py_buffer(candidate_bytes)
        )
        for pattern in self.allowed:
            is_flagged &= ~np.repeat(
                pc.match_substring_regex(candidates, pattern).to_numpy(
                    zero_copy_only=False
                ),
                lengths,
            )

        starts, lengths = find_true_runs(is_flagged, candidate_offsets)
        starts += (run_starts - candidate_offsets[:-1])[
            np.searchsorted(candidate_offsets, starts, side="right") - 1
        ]
        return np.column_stack((starts, starts + lengths))


def _find_rule_matches(
    rule: SecretRule, texts: pa.Array, offsets: np.ndarray, group: int
) -> np.ndarray:
    """Return the (start, end) byte offsets of `group` in each match. Only matching texts are converted to Python objects."""
    pattern = re.compile(rule.pattern.encode())
    encoded = texts.cast(pa.large_binary())

    def iter_spans() -> Iterator[tuple[int, int]]:
        for text_idx in pc.indices_nonzero(
            pc.match_substring_regex(encoded, rule.pattern)
        ).to_pylist():
            for match in pattern.finditer(encoded[text_idx].as_py()):
                if len(match[1]) >= rule.least:
                    yield offsets[text_idx] + match.start(group), offsets[
                        text_idx
                    ] + match.end(group)

    return np.fromiter(iter_spans(), np.dtype((np.int64, 2)))


def _find_character_runs(
    characters: str, min_length: int, data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each maximal run of `characters` that is at least `min_length` long."""
    lookup_table = bytes(chr(byte) in characters for byte in range(256))
    starts, lengths = find_true_runs(
        np.frombuffer(data.tobytes().translate(lookup_table), bool), offsets
    )
    return starts[lengths >= min_length], lengths[lengths >= min_length]


def _find_high_entropy_positions(
    char_class: CharacterClass, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the byte positions in high-entropy windows, plus adjacent remainders too short to fill a window."""
    starts, lengths = _find_character_runs(
        char_class.characters, char_class.window, data, offsets
    )
    window_starts = concat_ranges(starts, lengths - char_class.window + 1)
    flagged_starts = window_starts[
        compute_window_entropies(data, starts, lengths, char_class.window)
        >= char_class.bits
    ]
    coverage_deltas = np.zeros(len(data) + 1, np.int32)
    coverage_deltas[flagged_starts] += 1
    coverage_deltas[flagged_starts + char_class.window] -= 1
    is_covered = np.cumsum(coverage_deltas[:-1]) > 0
    is_in_run = np.zeros(len(data), bool)
    is_in_run[concat_ranges(starts, lengths)] = True
    starts, lengths = find_true_runs(is_in_run & ~is_covered, offsets)
    return np.append(
        np.flatnonzero(is_covered),
        concat_ranges(
            starts[lengths < char_class.window], lengths[lengths < char_class.window]
        ),
    )


def compute_window_entropies(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the entropy, in bits per character, of every sliding window over the given ASCII strings, in order.

    Each string must be at least `window_size` long. Entropy is a sum of one term per distinct character, determined
    by its count, so each step only needs to update two counts and two terms.
    """
    probabilities = np.arange(1, window_size + 1) / window_size
    entropy_deltas = np.diff(
        np.rint(-probabilities * np.log2(probabilities) / ENTROPY_RESOLUTION).astype(
            np.int64
        ),
        prepend=0,
    )
    n_windows = lengths - window_size + 1
    n_lanes = -(-n_windows // WINDOWS_PER_LANE)
    lane_offsets = WINDOWS_PER_LANE * concat_ranges(np.zeros_like(n_lanes), n_lanes)
    lane_starts = np.repeat(starts, n_lanes) + lane_offsets
    remaining_windows = np.repeat(n_windows, n_lanes) - lane_offsets

    entropies = np.zeros((len(lane_starts), WINDOWS_PER_LANE), np.int64)
    for i in range(0, len(lane_starts), N_LANES):
        batch_starts = lane_starts[i : i + N_LANES]
        n_steps = min(remaining_windows[i : i + N_LANES].max(), WINDOWS_PER_LANE)
        counts = np.zeros(128 * len(batch_starts), np.int16)
        count_offsets = 128 * np.arange(len(batch_starts))
        entropy = np.zeros(len(batch_starts), np.int64)
        for step in range(1 - window_size, n_steps):
            incoming = count_offsets + data.take(
                batch_starts + step + window_size - 1, mode="clip"
            )
            entropy += entropy_deltas[counts[incoming]]
            counts[incoming] += 1
            if step >= 0:
                entropies[i : i + N_LANES, step] = entropy
                outgoing = count_offsets + data.take(batch_starts + step, mode="clip")
                counts[outgoing] -= 1
                entropy -= entropy_deltas[counts[outgoing]]
    return (
        entropies[np.arange(WINDOWS_PER_LANE) < remaining_windows[:, None]]
        * ENTROPY_RESOLUTION
    )


def scan_secrets(
    documents: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Return (`doc_id`, `spans`) for every row, with spans as produced by `SecretScanner.find`.

    Texts are scanned in full regardless of length, after replacing invalid UTF-8. Null and empty texts have no spans.
    Duplicate rows and null ids are scanned too, other columns are ignored, and empty input gives empty output.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "spans": scanner.find(chunk["text"])}
            )

    texts = documents.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(scan_batches, f"doc_id BIGINT, spans {SPANS_SCHEMA}")


def redact_secrets(
    documents: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret in `text` with `mask`, using a single mask for overlapping or adjacent secrets.

    Null texts stay null, and all rows and other columns are preserved.
    """

    def mask_spans(text: str, spans: list[dict]) -> str:
        segments, cursor = [], 0
        for span in spans:
            if span["start"] > cursor or not segments:
                segments.append(text[cursor : span["start"]])
            cursor = max(cursor, span["end"])
        return mask.join([*segments, text[cursor:]])

    def redact_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            texts = chunk["text"]
            spans = scanner.find(chunk["text"])
            has_secrets = pc.greater(spans.value_lengths(), 0)
            redacted = map(
                mask_spans,
                texts.filter(has_secrets).to_pylist(),
                spans.filter(has_secrets).to_pylist(),
            )
            texts = pc.replace_with_mask(
                texts, has_secrets, pa.array(redacted, texts.type)
            )
            yield chunk.set_column(chunk.schema.get_field_index("text"), "text", texts)

    utf8_documents = documents.withColumn("text", make_valid_utf8("text"))
    return utf8_documents.mapInArrow(redact_batches, utf8_documents.schema)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per rule, a SHA-256 digest of those whole-match spans, and all secret spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    rule_kinds = [rule.kind for rule in SECRET_RULES]
    return scan_secrets(
        read_corpus_table(spark, data_dir, "documents"),
        SecretScanner(whole_matches=True),
    ).select(
        "doc_id",
        *(
            array_size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        sha2(format_spans(filter_spans(*rule_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )
