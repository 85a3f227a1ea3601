"""Repair conversations with minimum-cost edits so each is an optional system message followed by user/assistant pairs.

Spark sorts each conversation, detects faults and applies the edits. Python receives only one symbol per row and
looks up the edits in `repair_tables`. Long conversations are split into parts of bounded size. Boundary state is
propagated between parts up and down a tree of small summaries, so no task has to hold more than one part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    get,
    isnull,
    lit,
    nvl,
    posexplode,
    right,
    rtrim,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    try_subtract,
    unhex,
    when,
    zip_with,
)

from spinledger.functions.arrays import integer_divide
from spinledger.llm import repair_tables as rules
from spinledger.llm.arrays import lengths_to_offsets, concat_ranges
from spinledger.llm.repair_tables import RepairCosts, RepairTables
from spinledger.llm.tables import bind_once
from spinledger.llm.text import WHITESPACE
from spinledger.operators.joins import join_on
from spinledger.operators.ordered import with_position
from spinledger.operators.parsing import with_column_no_pushdown
from spinledger.workspace import materialize, replace_working_table

ROLES = ("system", "user", "assistant")
SENTENCE_TERMINATORS = (".", "!", "?")
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
FAULT_TYPES = ("blank", "duplicate", "truncated")
METRIC_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")

PART_KEYS = ["conv_id", "part"]
REPAIR_PLAN_SCHEMA = (
    "STRUCT<cost: BIGINT, edits: ARRAY<STRUCT<letter: STRING, row: INT, role: STRING>>>"
)


def repair_conversations(
    turns: DataFrame, costs: RepairCosts = RepairCosts(), part_rows: int = 512
) -> DataFrame:
    """Repair the conversations in `turns` (`conv_id`, `turn`, `role`, `text`), returning one row per `part`.

    A conversation has a single part, numbered 0, unless it exceeds `part_rows`, in which case `is_split` is true.
    Concatenating its parts in order gives its repaired `messages` (`role`, `text`) and `audit`, and summing them
    gives its metrics, regardless of where it is split.

    A row's fault is the first that applies: `blank` (only whitespace), `duplicate` (same role and text as an earlier
    row) or `truncated` (does not end in one of `.!?`). `gaps` counts missing turn numbers, and `illegal` counts
    invalid role transitions between adjacent rows. Roles are matched by their first letter. The audit has one letter
    per edit: K (keep), R (reassign the role), D (delete, required for blank and duplicate rows) or I (insert an empty
    message). The edit sequence with the lowest `cost` is applied, with ties broken by the alphabetically first audit.

    Rows are ordered by turn, role and text, nulls first. A null role or text is treated as empty, and a repeated row
    counts as a duplicate. Rows with a null `conv_id` form one conversation. `gaps` is null on 64-bit overflow. Texts
    may have any length, other columns are ignored, and empty input produces empty output.
    """
    if part_rows < 2:
        raise ValueError("A part needs room for two rows.")
    tables = RepairTables(costs)
    rows = turns.select("conv_id", col("turn").cast("long"), "role", "text").fillna(
        "", ["role", "text"]
    )
    long_conv_ids = materialize(
        rows.groupBy("conv_id")
        .count()
        .filter(col("count") > part_rows)
        .select("conv_id")
    )

    unsplit_rows = join_on(rows, long_conv_ids, ["conv_id"], "left_anti").withColumns(
        {"part": lit(0), "seen": lit(False)}
    )
    unsplit_defaults = {
        "is_split": lit(False),
        "is_last": lit(True),
        "previous": F.slice(_adjacent_row_comparison_key(), 1, 0),
    }
    parts = _with_default_boundary_states(_build_parts(unsplit_rows)).withColumns(
        unsplit_defaults
    )
    if not long_conv_ids.isEmpty():
        parts = parts.unionByName(
            _split_long_conversations(
                join_on(rows, long_conv_ids, ["conv_id"], "left_semi"),
                tables,
                part_rows,
            )
        )

    def build_message(edit: Column) -> Column:
        row = get("rows", edit.row)
        return struct(
            coalesce(edit.role, row.role).alias("role"),
            coalesce(row.text, lit("")).alias("text"),
        )

    def count_faults(fault_type: str) -> Column:
        return (
            array_size(F.filter("faults", lambda fault: fault == fault_type))
            .cast("long")
            .alias(fault_type)
        )

    plan = _apply_arrow_udf(
        partial(_plan_repairs, tables),
        REPAIR_PLAN_SCHEMA,
        "symbols",
        "behind",
        "entered",
        "is_last",
    )
    comparison_keys = concat("previous", _adjacent_row_comparison_key())
    return parts.withColumn("plan", plan).select(
        *PART_KEYS,
        "is_split",
        bind_once(
            array_distinct(array_compact(comparison_keys.turn)), _count_turn_gaps
        ).alias("gaps"),
        *map(count_faults, FAULT_TYPES),
        bind_once(comparison_keys.initial, _count_invalid_transitions).alias("illegal"),
        "plan.cost",
        array_join("plan.edits.letter", "").alias("audit"),
        transform(
            F.filter("plan.edits", lambda edit: edit.letter != "D"), build_message
        ).alias("messages"),
    )


def _build_parts(rows: DataFrame) -> DataFrame:
    """Collect each part's sorted `rows`, `faults` and `symbols`. `seen` flags rows that may repeat an earlier part."""

    def detect_fault(messages: Column, row: Column, idx: Column) -> Column:
        last_char = right(rtrim(row.said.text, lit(WHITESPACE)), lit(1))
        is_duplicate = row.seen | (array_position(messages, row.said) <= idx)
        return (
            when(last_char == "", "blank")
            .when(is_duplicate, "duplicate")
            .when(~last_char.isin(*SENTENCE_TERMINATORS), "truncated")
        )

    def encode_symbol(row: Column, fault: Column) -> Column:
        role_cases = (
            when(row.role.startswith(name[0]), role_id)
            for role_id, name in enumerate(ROLES)
        )
        role = coalesce(*role_cases, lit(rules.OTHER))
        return (
            when(fault.isNull(), role)
            .when(fault == "truncated", role + rules.CUT_OFF)
            .otherwise(rules.UNUSABLE)
        )

    sorted_rows = sort_array(
        collect_list(struct("turn", struct("role", "text").alias("said"), "seen"))
    )
    faults = bind_once(
        col("sorted.said"),
        lambda messages: transform(
            "sorted", lambda row, idx: detect_fault(messages, row, idx)
        ),
    )
    parts = (
        rows.groupBy("conv_id", col("part").cast("long").alias("part"))
        .agg(sorted_rows.alias("sorted"))
        .select(
            *PART_KEYS,
            col("sorted.turn").alias("turns"),
            col("sorted.said").alias("rows"),
            faults.alias("faults"),
        )
    )
    return with_column_no_pushdown(
        parts, "symbols", zip_with("rows", "faults", encode_symbol)
    )


def _adjacent_row_comparison_key() -> Column:
    """Return each row's turn number and role initial, which are used to compare adjacent rows."""
    initials = transform("rows", lambda row: substring(row.role, 1, 1))
    return zip_with(
        "turns",
        initials,
        lambda turn, initial: struct(turn.alias("turn"), initial.alias("initial")),
    )


def _count_turn_gaps(turns: Column) -> Column:
    missing = try_subtract(array_max(turns) - (array_size(turns) - 1), array_min(turns))
    return when(array_size(turns) == 0, 0).otherwise(missing)


def _count_invalid_transitions(initials: Column) -> Column:
    transitions = transform(
        initials, lambda initial, idx: concat(initial, get(initials, idx + 1))
    )
    return array_size(
        F.filter(
            transitions, lambda transition: ~transition.isin(*VALID_ROLE_TRANSITIONS)
        )
    ).cast("long")


def _with_default_boundary_states(parts: DataFrame) -> DataFrame:
    return parts.withColumns(
        {"behind": lit(rules.END_VECTOR_ID), "entered": lit(rules.START)}
    )


def _split_long_conversations(
    rows: DataFrame, tables: RepairTables, part_rows: int
) -> DataFrame:
    """Split long conversations with `_build_parts` and add the context each part needs from the other parts."""
    materialized = materialize(rows)
    numbered = with_position(
        materialized, ["conv_id"], ["turn", "role", "text"], "position"
    )
    numbered = numbered.withColumn("digest", unhex(sha2("text", 256)))
    dedup_keys = ["conv_id", "role", "digest"]
    first_occurrences = numbered.groupBy(*dedup_keys).agg(
        F.min("position").alias("first"), count("*").alias("copies")
    )
    position = col("position")
    part_columns = {
        "part": integer_divide(position, part_rows),
        "seen": position > coalesce("first", position),
    }
    parts = replace_working_table(
        materialized,
        _build_parts(
            join_on(
                numbered, first_occurrences.filter("copies > 1"), dedup_keys, "left"
            ).withColumns(part_columns)
        ),
    )

    def compute_transfers(symbols: pa.ListArray) -> pa.Array:
        return pa.array(
            [
                transfer.tobytes()
                for transfer in tables.transfers(*_flatten_symbols(symbols))
            ],
            pa.binary(),
        )

    boundary_states = _compute_boundary_states(
        parts.select(
            *PART_KEYS,
            _apply_arrow_udf(compute_transfers, "BINARY", "symbols").alias("transfer"),
        ),
        part_rows,
    )
    previous_rows = parts.select(
        "conv_id",
        (col("part") + 1).alias("part"),
        F.slice(_adjacent_row_comparison_key(), -1, 1).alias("previous"),
    )
    non_last_parts = parts.select(
        "conv_id", (col("part") - 1).alias("part"), lit(False).alias("is_last")
    )
    context = join_on(
        join_on(boundary_states, previous_rows, PART_KEYS, "left"),
        non_last_parts,
        PART_KEYS,
        "left",
    ).fillna(True, ["is_last"])
    return join_on(parts, context, PART_KEYS).withColumns(
        {"is_split": lit(True), "previous": nvl("previous", array())}
    )


def _compute_boundary_states(parts: DataFrame, fan_in: int) -> DataFrame:
    """Compute each part's suffix cost vector (`behind`) and entry state (`entered`) from the `transfer` column.

    Recursively combines up to `fan_in` parts into one parent part until each conversation has a single root.
    """

    def deserialize_transfers(members: pa.ListScalar) -> np.ndarray:
        return np.frombuffer(b"".join(members.as_py()), np.int32).reshape(
            len(members), -1, len(rules.STATES) + 1
        )

    def compose_groups(groups: pa.ListArray) -> pa.Array:
        return pa.array(
            [
                rules.compose_transfers(deserialize_transfers(members)).tobytes()
                for members in groups
            ],
            pa.binary(),
        )

    def propagate_states(
        groups: pa.ListArray, behind: pa.Array, entered: pa.Array
    ) -> pa.Array:
        member_states = map(
            rules.inner_ends,
            map(deserialize_transfers, groups),
            behind.to_pylist(),
            entered.to_pylist(),
        )
        return pa.array(
            map(list, member_states),
            pa.list_(pa.struct({"behind": pa.int32(), "entered": pa.int32()})),
        )

    members = sort_array(collect_list(struct("part", "transfer")))["transfer"].alias(
        "members"
    )
    groups = materialize(
        parts.groupBy("conv_id", integer_divide(col("part"), fan_in).alias("part")).agg(
            members
        )
    )
    if groups.filter(col("part") > 0).isEmpty():
        groups = _with_default_boundary_states(groups)
    else:
        parent_parts = groups.select(
            *PART_KEYS,
            _apply_arrow_udf(compose_groups, "BINARY", "members").alias("transfer"),
        )
        groups = join_on(
            groups, _compute_boundary_states(parent_parts, fan_in), PART_KEYS
        )
    member_states = _apply_arrow_udf(
        propagate_states,
        "ARRAY<STRUCT<behind: INT, entered: INT>>",
        "members",
        "behind",
        "entered",
    )
    exploded = groups.select(
        *PART_KEYS, posexplode(member_states).alias("member", "ends")
    )
    return exploded.select(
        "conv_id", (col("part") * fan_in + col("member")).alias("part"), "ends.*"
    )


def _apply_arrow_udf(
    function: Callable[..., pa.Array], return_type: str, *columns: str
) -> Column:
    def on_batch(*arrays: pa.Array) -> pa.Array:
        return function(*arrays)

    return arrow_udf(on_batch, return_type)(*columns)


def _flatten_symbols(symbols: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return symbols.flatten().to_numpy(), symbols.value_lengths().to_numpy()


def _plan_repairs(
    tables: RepairTables,
    symbols: pa.ListArray,
    behind: pa.Array,
    entered: pa.Array,
    is_last: pa.Array,
):
    """Return each part's cost and edits. An edit holds its source `row` and the `role` it assigns, where applicable."""
    (symbols, counts), is_last = _flatten_symbols(symbols), is_last.to_numpy(
        zero_copy_only=False
    )
    trace = tables.trace(symbols, counts, behind.to_numpy(), entered.to_numpy())
    expected_role = np.array(rules.EXPECTED_ROLE)
    next_state = np.array(rules.NEXT_STATE)

    # Each row has two edit slots, as does the end of each part. The first slot is reserved for an insertion.
    letters = np.array([[move[:-1], move[-1:]] for move in rules.EDIT_OPERATIONS])[
        trace.moves
    ]
    trailing_inserts = np.where(
        np.arange(2)
        < (np.array(rules.MISSING_TURNS)[trace.last_states] * is_last)[:, None],
        "I",
        "",
    )
    letters = np.insert(letters, np.cumsum(counts), trailing_inserts, axis=0)
    states = np.insert(trace.states, np.cumsum(counts), trace.last_states)
    roles = expected_role[
        np.column_stack(
            (states, np.where(letters[:, 0] == "I", next_state[states], states))
        )
    ]
    positions, slots = np.nonzero(letters)
    letters = letters[positions, slots]
    roles = roles[positions, slots]
    rows = concat_ranges(0 * counts, counts + 1)[positions]

    columns = {
        "letter": pa.array(letters, pa.string()),
        "row": pa.array(rows, pa.int32(), mask=letters == "I"),
        "role": pa.array(ROLES).take(
            pa.array(roles, mask=(letters != "I") & (letters != "R"))
        ),
    }
    edit_offsets = np.searchsorted(positions, lengths_to_offsets(counts + 1))
    edits = pa.ListArray.from_arrays(
        edit_offsets, pa.record_batch(columns).to_struct_array()
    )
    costs = (
        trace.costs + is_last * tables.vectors[rules.END_VECTOR_ID, trace.last_states]
    )
    return pa.StructArray.from_arrays([costs, edits], ["cost", "edits"])


def build_repair_report(parts: DataFrame, conversations: DataFrame) -> DataFrame:
    """Aggregate repaired `parts` into metrics, an audit and a transcript digest per `conv_id` in `conversations`.

    The transcript has one `role:text` line per message. A conversation with no parts gets zero metrics and an empty
    transcript. SHA-256 digests cannot be combined, so the parts of a split conversation are hashed sequentially.
    """
    lines = transform(
        "messages", lambda message: concat(message.role, lit(":"), message.text)
    )
    transcript = (
        when(array_size("messages") > 0, array_join(lines, "\n"))
        .cast("binary")
        .alias("chat")
    )
    unsplit_report = parts.filter(~col("is_split")).select(
        "conv_id", *METRIC_COLUMNS, "audit", sha2(transcript, 256).alias("digest")
    )
    split_parts = parts.filter("is_split").select(
        *PART_KEYS, *METRIC_COLUMNS, "audit", transcript
    )
    split_report = (
        split_parts.repartition("conv_id")
        .sortWithinPartitions(*PART_KEYS)
        .mapInArrow(_merge_parts, unsplit_report.schema.toNullable())
    )
    return join_on(
        conversations.select("conv_id").distinct(),
        unsplit_report.unionByName(split_report),
        ["conv_id"],
        "left",
    ).select(
        "conv_id",
        *(
            when(isnull("audit"), 0).otherwise(col(name)).alias(name)
            for name in METRIC_COLUMNS
        ),
        coalesce("audit", lit("")).alias("audit"),
        coalesce("digest", lit(sha256().hexdigest())).alias("repaired_sha256"),
    )


def _merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (batch.slice(idx, 1) for batch in batches for idx in range(len(batch)))
    for conv_id, parts in groupby(rows, key=lambda row: row["conv_id"][0]):
        metrics, audits, digest, separator = [], [], sha256(), b""
        for part in (row.to_pylist()[0] for row in parts):
            metrics.append([part[name] for name in METRIC_COLUMNS])
            audits.append(part["audit"])
            if part["chat"] is not None:
                digest.update(separator + part["chat"])
                separator = b"\n"
        sums = (
            None if None in values or sum(values) >= 2**63 else sum(values)
            for values in zip(*metrics)
        )
        totals = {
            name: pa.array([total], pa.int64())
            for name, total in zip(METRIC_COLUMNS, sums)
        }
        string_columns = {"audit": ["".join(audits)], "digest": [digest.hexdigest()]}
        yield pa.record_batch(
            {"conv_id": pa.repeat(conv_id, 1), **totals, **string_columns}
        )
