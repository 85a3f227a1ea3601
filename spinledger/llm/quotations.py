"""Reconstruct conversation threads from quoted replies, as in mailing lists, and format them as chats."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    flatten,
    format_string,
    get,
    greatest,
    inline,
    instr,
    lit,
    lower,
    map_from_arrays,
    map_keys,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    substr,
    substring,
    transform,
    trim,
    try_element_at,
    when,
    xxhash64,
)

from spinledger.llm.tables import bind_once
from spinledger.llm.text import WHITESPACE
from spinledger.operators.ordered import scan_in_order, with_position
from spinledger.workspace import drop_working_tables, materialize, replace_working_table

# The prefix of a quoted line, and the attribution line that mail clients insert before a quotation.
QUOTE_PREFIX_PATTERN = r"^[> \t]*"
ATTRIBUTION_PATTERN = r"wrote:\s*$"
# A line whose last three quote markers could be a Python REPL prompt.
REPL_PROMPT_PATTERN = r"^(?:[> \t]*[ \t])?(>>> [^>].*)$"
SENTENCE_BOUNDARY_PATTERN = "(?<=[.!?]) "

MESSAGE_ORDER_COLUMNS = ["sent_at", "message_id"]

TURN_TEMPLATE = "<|%s|>\n%s<|end|>\n"


def link_quotations(
    messages: DataFrame, template: str = TURN_TEMPLATE, min_share: float = 0.5
) -> DataFrame:
    """Thread `messages` (`message_id`, `sent_at`, `role`, `text`) into conversations, with one row per message.

    `parent_id` is the earlier message that a message quotes, `conversation_id` is the id of the thread's root, and
    `depth` is the distance from that root. `turn` is zero-based and ordered by depth and then time, so a reply
    always follows its parent. `text` is stripped of quotations and attribution lines, and `formatted` is `template`
    filled with the role and text; concatenate it in turn order to get the chat transcript.
    Conversations are never collected in one place, so they may be any length.

    A quoted passage is matched to the latest earlier message that wrote it, ignoring case and whitespace. A parent
    must cover at least `min_share` of a quote level. Paragraphs at the shallowest level are matched first. As a
    fallback, every level is matched by paragraph, line and sentence, which handles trimmed or rewrapped quotations
    and skips missing messages. Candidates are ranked by shallowest level, then by whether they also quoted the next
    level, then by share, then by recency. `>>> ` is treated as a REPL prompt rather than a quotation unless the
    message has a line one level shallower.

    A null text is treated as empty, a null role becomes `unknown`, and a null `sent_at` sorts first. Timestamp ties
    are broken by id. Rows are deduplicated by id, keeping the earliest. Rows with a null id are dropped and other
    columns are ignored. Texts may be any length, and empty input gives empty output.
    """
    earliest_record = F.min(struct("sent_at", "role", "text"))
    deduplicated = materialize(
        messages.filter(col("message_id").isNotNull())
        .groupBy("message_id")
        .agg(earliest_record.alias("first"))
        .select("message_id", "first.*")
    )
    parents = _find_parent_messages(deduplicated, min_share)
    replies = materialize(
        deduplicated.select("message_id", "sent_at").join(parents, "message_id", "left")
    )
    threads = _resolve_threads(replies)
    turns = with_position(
        threads, ["conversation_id"], ["depth", "sent_at", "message_id"], "turn"
    )
    drop_working_tables(replies)

    role = coalesce("role", lit("unknown"))
    return (
        turns.join(
            deduplicated.select(
                "message_id", role.alias("role"), _extract_unquoted_text().alias("text")
            ),
            "message_id",
        )
        .select(
            "conversation_id",
            "turn",
            "message_id",
            "parent_id",
            "depth",
            "role",
            "text",
        )
        .withColumn("formatted", format_string(template, "role", "text"))
    )


def _parse_lines() -> Column:
    """Split `text` into lines, each with its quote `level` and unprefixed `body`, dropping attribution lines."""

    def parse_line(line: Column) -> Column:
        level = regexp_count(regexp_extract(line, QUOTE_PREFIX_PATTERN, 0), lit(">"))
        body = when(level == 0, line).otherwise(
            regexp_replace(line, QUOTE_PREFIX_PATTERN, "")
        )
        return struct(level.alias("level"), body.alias("body"))

    def parse_with_prompts(levels: Column) -> Column:
        def parse_prompt_or_quote(line: Column) -> Column:
            as_quote = parse_line(line)
            body = regexp_extract(line, REPL_PROMPT_PATTERN, 1)
            as_prompt = struct((as_quote.level - 3).alias("level"), body.alias("body"))
            return when(
                (body != "") & ~array_contains(levels, as_quote.level - 1), as_prompt
            ).otherwise(as_quote)

        return transform(raw_lines, parse_prompt_or_quote)

    def drop_attributions(lines: Column) -> Column:
        def is_attribution(line: Column, index: Column) -> Column:
            next_level = greatest(
                get(lines, index + 1).level, get(lines, index + 2).level
            )
            return (
                (next_level > line.level) & line.body.rlike(ATTRIBUTION_PATTERN)
            ).eqNullSafe(True)

        return F.filter(lines, lambda line, index: ~is_attribution(line, index))

    raw_lines = split(coalesce("text", lit("")), r"\r?\n")
    lines = transform(raw_lines, parse_line)
    lines = when(
        col("text").contains(">>> "),
        bind_once(array_distinct(lines.level), parse_with_prompts),
    ).otherwise(lines)
    return bind_once(lines, drop_attributions)


def _extract_unquoted_text() -> Column:
    unquoted_lines = F.filter(_parse_lines(), lambda line: line.level == 0)
    return btrim(array_join(unquoted_lines.body, "\n"), lit(WHITESPACE))


def _merge_into_paragraphs(lines: Column) -> Column:
    """Merge consecutive non-empty `lines` at the same quote level into paragraphs. Expects normalised lines."""

    def encode_line(line: Column, index: Column) -> Column:
        previous = get(lines, index - 1)
        is_continuation = (
            (previous.level == line.level) & (previous.body != "") & (line.body != "")
        )
        return concat(
            when(is_continuation, " ").otherwise(
                concat(lit("\n"), line.level, lit(">"))
            ),
            line.body,
        )

    def decode_paragraph(text: Column) -> Column:
        delimiter_pos = instr(text, ">")
        level = substring(text, 1, delimiter_pos - 1).try_cast("int")
        return struct(
            level.alias("level"), substr(text, delimiter_pos + 1).alias("body")
        )

    return transform(
        split(array_join(transform(lines, encode_line), ""), "\n"), decode_paragraph
    )


def _split_sentences(lines: Column) -> Column:
    def split_paragraph(paragraph: Column) -> Column:
        return transform(
            split(paragraph.body, SENTENCE_BOUNDARY_PATTERN),
            lambda body: paragraph.withField("body", body),
        )

    return flatten(transform(_merge_into_paragraphs(lines), split_paragraph))


def _extract_passages(
    messages: DataFrame, *splitters: Callable[[Column], Column]
) -> DataFrame:
    """Emit each passage produced by `splitters` under two hash keys: with and without the text it was replying to.

    `share` is the passage's fraction of the text at its `level`, and `nearest` is the shallowest level its message quotes.
    """

    def normalise_line(line: Column) -> Column:
        return line.withField(
            "body", lower(trim(regexp_replace(line.body, r"\s\s+|[^\S ]", " ")))
        )

    def build_passages(lines: Column, level_stats: Column) -> Column:
        def build_passage(segment: Column, grain: int) -> Column:
            # The text being replied to is the next quote level, whose hash is independent of line wrapping.
            context_hash = try_element_at(level_stats, segment.level + 1)["hash"]
            return struct(
                segment.level.alias("level"),
                lit(grain).alias("grain"),
                (
                    (octet_length(segment.body) + 1)
                    / level_stats[segment.level]["size"]
                ).alias("share"),
                array(
                    xxhash64(segment.body, lit(0), context_hash), xxhash64(segment.body)
                ).alias("keys"),
            )

        def split_at_grain(grain: int) -> Column:
            return transform(
                _filter_non_empty_lines(splitters[grain](lines)),
                lambda segment: build_passage(segment, grain),
            )

        min_quote_level = array_min(array_remove(map_keys(level_stats), 0))
        return struct(
            min_quote_level.alias("nearest"),
            concat(*map(split_at_grain, range(len(splitters)))).alias("passages"),
        )

    def build_with_level_stats(lines: Column) -> Column:
        def summarise_level(level: Column) -> Column:
            text = array_join(
                F.filter(
                    _filter_non_empty_lines(lines), lambda line: line.level == level
                ).body,
                " ",
            )
            return struct(
                xxhash64(text).alias("hash"), (octet_length(text) + 1).alias("size")
            )

        levels = array_distinct(_filter_non_empty_lines(lines).level)
        return bind_once(
            map_from_arrays(levels, transform(levels, summarise_level)),
            partial(build_passages, lines),
        )

    parsed = inline(
        array(
            bind_once(transform(_parse_lines(), normalise_line), build_with_level_stats)
        )
    )
    passages = messages.select(*MESSAGE_ORDER_COLUMNS, parsed).select(
        *MESSAGE_ORDER_COLUMNS, "nearest", inline("passages")
    )
    return passages.select("*", posexplode("keys").alias("lacks_context", "key")).drop(
        "keys"
    )


def _filter_non_empty_lines(lines: Column) -> Column:
    return F.filter(lines, lambda line: line.body != "")


def _find_parent_messages(messages: DataFrame, min_share: float) -> DataFrame:
    """Return (`message_id`, `parent_id`) for each message that quotes a known message.

    Most replies quote whole paragraphs, so only the unmatched ones are split at a finer grain. In that second
    pass, a semi join limits the sort to the original passages that those replies quote.
    """
    is_unquoted = col("level") == 0
    paragraphs = materialize(
        _extract_passages(messages, _merge_into_paragraphs).filter(
            is_unquoted | (col("level") == col("nearest"))
        )
    )
    parents = materialize(_find_best_source_messages(paragraphs, min_share))
    unmatched_ids = replace_working_table(
        paragraphs,
        paragraphs.filter(~is_unquoted)
        .select("message_id")
        .subtract(parents.select("message_id")),
    )
    if unmatched_ids.isEmpty():
        return parents
    splitters = _merge_into_paragraphs, _filter_non_empty_lines, _split_sentences
    quoted = materialize(
        _extract_passages(
            messages.join(unmatched_ids, "message_id", "left_semi"), *splitters
        ).filter(~is_unquoted)
    )
    originals = (
        _extract_passages(messages, *splitters)
        .filter(is_unquoted)
        .join(quoted.select("key").distinct(), "key", "left_semi")
    )
    return parents.unionByName(
        _find_best_source_messages(
            replace_working_table(quoted, quoted.unionByName(originals)), min_share
        )
    )


def _find_best_source_messages(passages: DataFrame, min_share: float) -> DataFrame:
    is_unquoted = col("level") == 0
    # A running maximum finds each quotation's most recent source, no matter how many messages wrote or quoted it.
    latest_author = {"author": when(is_unquoted, struct(*MESSAGE_ORDER_COLUMNS))}
    return (
        scan_in_order(
            passages.withColumn("is_own", is_unquoted),
            ["key"],
            [*MESSAGE_ORDER_COLUMNS, "is_own"],
            maxima=latest_author,
        )
        .filter(~is_unquoted & col("author").isNotNull())
        .groupBy("message_id", "level", "lacks_context", "grain", "author")
        .agg(F.round(F.sum("share"), 9).alias("share"))
        .filter(col("share") >= min_share)
        .groupBy("message_id")
        .agg(
            F.max(
                struct(-col("level"), -col("lacks_context"), "share", "author")
            ).alias("best")
        )
        .select("message_id", col("best.author.message_id").alias("parent_id"))
    )


def _resolve_threads(replies: DataFrame) -> DataFrame:
    """Add `conversation_id` and `depth` by pointer jumping, in O(log(max depth)) iterations."""
    is_root = col("parent_id").isNull()
    state = replies.withColumns(
        {
            "conversation_id": coalesce("parent_id", "message_id"),
            "depth": (~is_root).cast("long"),
            "arrived": is_root,
        }
    )
    while not state.filter(~col("arrived")).isEmpty():
        ancestors = state.select(
            col("message_id").alias("conversation_id"),
            struct("conversation_id", "depth", "arrived").alias("ahead"),
        )
        updated = (
            state.filter(~col("arrived"))
            .join(ancestors, "conversation_id")
            .select(
                "message_id",
                "sent_at",
                "parent_id",
                col("ahead.conversation_id").alias("conversation_id"),
                (col("depth") + col("ahead.depth")).alias("depth"),
                col("ahead.arrived").alias("arrived"),
            )
        )
        state = replace_working_table(
            state, state.filter("arrived").unionByName(updated)
        )
    return state.drop("arrived")
