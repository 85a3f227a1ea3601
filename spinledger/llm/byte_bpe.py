"""Byte-level byte-pair encoding (BPE) and decoding with Spark's higher-order functions.

Spark applies the ranked merges to the bytes of each distinct word using `aggregate`. Words that are frequent across
the corpus are encoded once and broadcast. Each task then collects the distinct words of a document batch into one
row, encodes the remaining words, and concatenates their tokens for each document. Document text is never shuffled.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Callable, Container, Iterator, Sequence
from functools import partial
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_min,
    array_position,
    array_remove,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    flatten,
    floor,
    from_json,
    get,
    inline,
    instr,
    least,
    length,
    lit,
    log2,
    make_valid_utf8,
    regexp_replace,
    sha2,
    shiftleft,
    shiftright,
    split,
    struct,
    transform,
    when,
)

from spinledger.llm.arrays import lengths_to_offsets, concat_ranges
from spinledger.llm.tables import bind_once, read_corpus_table
from spinledger.llm.text import get_text_buffers, iter_text_chunks
from spinledger.llm.vocabulary import (
    Vocabulary,
    split_into_segments,
    spelled_out_pattern,
)
from spinledger.workspace import drop_working_tables, materialize

# Bytes of text encoded per batch. Larger batches deduplicate more words but use more memory.
BATCH_BYTES = 6 * 2**20

# For words above this many bytes, each step merges all lowest-rank pairs at once, so no position bits are needed.
LONG_WORD_THRESHOLD = 512

# Together with `most_shared_words`, this bounds the size of the broadcast.
MAX_SHARED_WORD_LENGTH = 32
# Number of Arrow batches of frequent words to encode in a single row.
BATCHES_PER_ROW = 8

# While merging, each piece is bit-packed into one integer: the rank of merging it with the next piece, its position
# in the word, and its token id. The minimum over a word is therefore the leftmost merge with the lowest rank.
TOKEN_BITS, PLACE_BITS = 21, 10
RANK_SHIFT = TOKEN_BITS + PLACE_BITS
TOKEN_MASK = 2**TOKEN_BITS - 1
PLACE_MASK = 2**RANK_SHIFT - 2**TOKEN_BITS
NO_MERGE_SENTINEL = 2**62
FINISHED_SENTINEL = -(2**TOKEN_BITS)

WORD_SCHEMA = "STRUCT<pieces: ARRAY<INT>, merged: BOOLEAN>"
WORD_BATCH_SCHEMA = f"words ARRAY<{WORD_SCHEMA}>, documents ARRAY<STRUCT<doc_id: BIGINT, words: ARRAY<INT>>>"


def encode(
    documents: DataFrame, vocabulary: Vocabulary, most_shared_words: int = 2**19
) -> DataFrame:
    """Tokenize documents, returning (`doc_id`, `token_ids`) for every row, including duplicates and null ids.

    At most `most_shared_words` words are broadcast with their tokens; this limit does not affect the result. Null
    text yields no tokens, special tokens are treated as ordinary text, and invalid UTF-8 is replaced first. Texts
    and words may have any length, other columns are ignored, and empty input produces empty output.
    """
    texts = documents.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    ranks = _build_rank_map(vocabulary)
    matches = partial(
        _pretokenize, pattern=spelled_out_pattern(), vocabulary=vocabulary
    )

    def encode_words(rank_map: Column) -> Column:
        def encode_word(word: Column) -> Column:
            return when(word.merged, word.pieces).otherwise(
                _apply_merges(word.pieces, rank_map, len(vocabulary.pieces))
            )

        return transform("words", encode_word)

    def build_word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while word_arrays := [
            batch["word"] for batch in islice(batches, BATCHES_PER_ROW)
        ]:
            words = pa.concat_arrays(word_arrays)
            yield _to_single_row_batch(
                {"word": words, "words": _build_initial_pieces(words, vocabulary)}
            )

    frequent_words = _find_frequent_words(texts, matches, most_shared_words)
    tokens = bind_once(ranks, encode_words)
    word_rows = frequent_words.mapInArrow(
        build_word_rows, f"word ARRAY<BINARY>, words ARRAY<{WORD_SCHEMA}>"
    )
    token_lookup = materialize(
        word_rows.select(inline(arrays_zip("word", tokens))).toDF("word", "tokens")
    )
    shared = documents.sparkSession.sparkContext.broadcast(token_lookup.toArrow())
    drop_working_tables(token_lookup)

    def encode_documents(word_tokens: Column) -> Column:
        def lookup_tokens(document: Column) -> Column:
            return transform(
                document.words, lambda word_idx: word_tokens[word_idx]
            ).alias("by_word")

        return transform(
            "documents",
            lambda document: struct(
                document.doc_id.alias("doc_id"), lookup_tokens(document)
            ),
        )

    build_batches = partial(
        _build_word_batches, matches=matches, vocabulary=vocabulary, shared=shared
    )
    batches = texts.mapInArrow(build_batches, WORD_BATCH_SCHEMA)
    encoded = batches.select(inline(bind_once(tokens, encode_documents)))
    # Flatten outside the lambda so that it uses codegen and avoids allocating an object per token.
    return encoded.select("doc_id", flatten("by_word").alias("token_ids"))


def _find_frequent_words(
    texts: DataFrame, matches: Callable, max_words: int
) -> DataFrame:
    """Return up to `max_words` words that occur in multiple batches, preferring those in the most batches."""

    def extract_distinct_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, BATCH_BYTES):
            yield pa.record_batch(
                {
                    "word": matches(
                        split_into_segments(chunk["text"])[0].dictionary
                    ).values.unique()
                }
            )

    words = texts.mapInArrow(extract_distinct_words, "word BINARY").filter(
        length("word") <= MAX_SHARED_WORD_LENGTH
    )
    batch_counts = materialize(
        words.groupBy("word")
        .agg(F.count("*").alias("batches"))
        .filter(col("batches") > 1)
    )
    # Log-scale buckets (20 per doubling) keep the histogram small regardless of the number of batches.
    bucket = floor(20 * log2("batches"))
    histogram = sorted(batch_counts.groupBy(bucket).count().collect(), reverse=True)
    running_totals = accumulate(count for _, count in histogram)
    selected_buckets = [
        bucket_id
        for (bucket_id, _), total in zip(histogram, running_totals)
        if total <= max_words
    ]
    # The data is small but CPU-intensive to encode, so repartition it across all cores.
    num_partitions = texts.sparkSession.sparkContext.defaultParallelism
    return (
        batch_counts.filter(bucket.isin(selected_buckets))
        .select("word")
        .repartition(num_partitions)
    )


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. A null array returns null; null or unknown ids are skipped."""
    return _concat_token_bytes(token_ids, vocabulary.pieces)


def as_uint32_bytes(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Serialize token ids as little-endian uint32 values, the format that trainers expect in token files."""
    return _concat_token_bytes(
        token_ids,
        [token.to_bytes(4, "little") for token in range(len(vocabulary.pieces))],
    )


def _concat_token_bytes(token_ids: Column, pieces: Sequence[bytes]) -> Column:
    # Only strings can be concatenated in a single pass. The casts preserve the bytes, even if they are invalid UTF-8.
    encoded = _json_literal([base64.b64encode(piece).decode() for piece in pieces])
    lookup = from_json(encoded, "ARRAY<BINARY>").cast("ARRAY<STRING>")
    return array_join(transform(token_ids, lambda token: get(lookup, token)), "").cast(
        "binary"
    )


def _json_literal(value: list) -> Column:
    """Serialize a large constant as a JSON string literal so that it is sent to the JVM in a single call."""
    return lit(json.dumps(value, separators=(",", ":")))


def _build_rank_map(vocabulary: Vocabulary) -> Column:
    """Build a lookup of the rank of each mergeable token pair, indexed by `[left ^ right][left]`.

    Spark map lookups are linear scans, so the pairs are bucketed into many small maps. The JSON is not parsed until
    a task evaluates a row of many words. Otherwise the optimizer would constant-fold the maps, and they would be
    printed and serialized with every query plan.
    """
    ranks = vocabulary.ranks()
    if len(ranks) >= TOKEN_MASK:
        raise ValueError(f"A vocabulary must have fewer than {TOKEN_MASK} tokens.")
    buckets: list[dict[int, int]] = [{} for _ in range(2 ** len(ranks).bit_length())]
    for piece, rank in ranks.items():
        if split_idx := _find_final_merge_split(piece, ranks):
            left = ranks[piece[:split_idx]]
            right = ranks[piece[split_idx:]]
            buckets[left ^ right][left] = rank
    parsed = bind_once(
        _json_literal(buckets),
        lambda text: from_json(text, "ARRAY<MAP<STRING, BIGINT>>"),
    )
    return parsed.cast("ARRAY<MAP<BIGINT, BIGINT>>")


def _find_final_merge_split(token: bytes, ranks: dict[bytes, int]) -> int | None:
    """Return the split offset of the final merge that produces `token`, if any. It is the same in every word."""
    boundaries = list(range(len(token) + 1))
    while len(boundaries) > 3:
        rank, idx = min(
            (ranks.get(token[a:b], NO_MERGE_SENTINEL), idx)
            for idx, (a, b) in enumerate(zip(boundaries, boundaries[2:]), 1)
        )
        if rank == NO_MERGE_SENTINEL:
            return None
        del boundaries[idx]
    return boundaries[-2]


def _apply_merges(byte_ids: Column, ranks: Column, pad_id: int) -> Column:
    """Merge the leftmost lowest-rank pair until no mergeable pair remains. `pad_id` pads both ends while merging."""

    def get_rank_bits(left: Column, right: Column) -> Column:
        return coalesce(
            shiftleft(ranks[left.bitwiseXOR(right)][left], RANK_SHIFT),
            lit(NO_MERGE_SENTINEL),
        )

    def pack_pieces(tokens: Column, with_positions: bool = False) -> Column:
        def pack_piece(token: Column, idx: Column) -> Column:
            packed = get_rank_bits(
                token, coalesce(get(tokens, idx + 1), token)
            ).bitwiseOR(token)
            return (
                packed.bitwiseOR(shiftleft(idx, TOKEN_BITS))
                if with_positions
                else packed
            )

        return transform(tokens, pack_piece)

    def merge_pair(pieces: Column, best: Column, prev_idx: Column) -> Column:
        token = shiftright(best, RANK_SHIFT)
        next_token = pieces[prev_idx + 3].bitwiseAND(TOKEN_MASK)

        def update_piece(piece: Column, idx: Column) -> Column:
            prev_piece = get_rank_bits(piece.bitwiseAND(TOKEN_MASK), token).bitwiseOR(
                piece.bitwiseAND(PLACE_MASK | TOKEN_MASK)
            )
            merged_piece = (
                get_rank_bits(token, next_token)
                .bitwiseOR(best.bitwiseAND(PLACE_MASK))
                .bitwiseOR(token)
            )
            return (
                when(idx == prev_idx, prev_piece)
                .when(piece == best, merged_piece)
                .otherwise(piece)
            )

        # Inside a lambda, this is much faster than concatenating slices.
        return transform(array_remove(pieces, pieces[prev_idx + 2]), update_piece)

    def merge_all_pairs(pieces: Column, token: Column) -> Column:
        """Merge the pairs that form `token` from left to right, stopping once a merge creates a lower-rank pair."""

        def get_token(idx: Column) -> Column:
            return pieces[idx].bitwiseAND(TOKEN_MASK)

        def flag_piece(piece: Column, idx: Column) -> Column:
            new_rank = least(
                get_rank_bits(get_token(idx - 1), token),
                get_rank_bits(token, token),
                get_rank_bits(token, get_token(idx + 2)),
            )
            is_last = shiftright(new_rank, RANK_SHIFT) < token
            return (
                when(shiftright(piece, RANK_SHIFT) != token, "-")
                .when(is_last, "L")
                .otherwise("M")
            )

        def apply_flags(flags: Column, end: Column) -> Column:
            def resolve_token(flag: Column, idx: Column) -> Column:
                return when((flag == "-") | (idx > end), get_token(idx)).when(
                    flag != "x", token
                )

            return bind_once(
                array_compact(transform(split(flags, ""), resolve_token)), pack_pieces
            )

        # Pairs overlap in a run of equal pieces. Regex matches, like merges, are left to right and non-overlapping.
        merge_flags = regexp_replace(
            array_join(transform(pieces, flag_piece), ""), "([ML]).", "$1x"
        )
        return bind_once(
            merge_flags,
            lambda flags: bind_once(
                instr(concat(flags, lit("L")), "L"), partial(apply_flags, flags)
            ),
        )

    def short_word_step(pieces: Column, _: Column) -> Column:
        def merge_best(best: Column) -> Column:
            prev_idx = array_position(pieces, best).cast("int") - 2
            return when(best >= NO_MERGE_SENTINEL, pieces).otherwise(
                bind_once(prev_idx, partial(merge_pair, pieces, best))
            )

        return bind_once(array_min(pieces), merge_best)

    def long_word_step(pieces: Column, _: Column) -> Column:
        """Run one merge step on a long word. Most steps are no-ops, so mark finished words to avoid rescanning."""

        def merge_or_finish(token: Column) -> Column:
            finished = concat(
                array(lit(FINISHED_SENTINEL + pad_id).cast("long")), pieces
            )
            return when(token >= NO_MERGE_SENTINEL >> RANK_SHIFT, finished).otherwise(
                merge_all_pairs(pieces, token)
            )

        return when(pieces[0] < 0, pieces).otherwise(
            bind_once(shiftright(array_min(pieces), RANK_SHIFT), merge_or_finish)
        )

    def unpack_tokens(pieces: Column) -> Column:
        return array_remove(
            transform(pieces, lambda piece: piece.bitwiseAND(TOKEN_MASK).cast("int")),
            pad_id,
        )

    def run_merges(
        step_fn: Callable[[Column, Column], Column], with_positions: bool
    ) -> Column:
        padding = array(lit(pad_id))
        tokens = concat(padding, byte_ids, padding).cast("ARRAY<BIGINT>")
        return aggregate(
            byte_ids,
            bind_once(tokens, partial(pack_pieces, with_positions=with_positions)),
            step_fn,
            unpack_tokens,
        )

    return when(
        array_size(byte_ids) <= LONG_WORD_THRESHOLD, run_merges(short_word_step, True)
    ).otherwise(run_merges(long_word_step, False))


def _pretokenize(parts: pa.Array, pattern: str, vocabulary: Vocabulary) -> pa.ListArray:
    """Split each segment into words (as bytes) using `pattern`, splitting long words further where it is safe."""
    max_token_len = max(map(len, vocabulary.pieces))
    is_long = pc.binary_length(parts).to_numpy() > 2 * max_token_len
    # Fast path: most segments are a single word of Latin letters and need no conversion to Python strings.
    needs_split = is_long | ~pc.match_substring_regex(
        parts, "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
    ).to_numpy(zero_copy_only=False)
    segment_words = list(
        map(re.compile(pattern).findall, parts.filter(needs_split).to_pylist())
    )
    tokens = set(vocabulary.pieces if is_long.any() else ())
    for idx in np.flatnonzero(is_long[needs_split]):
        segment_words[idx] = [
            part
            for word in segment_words[idx]
            for part in _split_long_word(word.encode(), tokens, max_token_len)
        ]
    return _replace_lists(
        pa.ListArray.from_arrays(np.arange(len(parts) + 1), parts.cast(pa.binary())),
        needs_split,
        segment_words,
    )


def _split_long_word(
    word: bytes, tokens: Container[bytes], max_token_len: int
) -> Iterator[bytes]:
    """Split a word at offsets that no token, and thus no merge, can span. Each part is too long to match a token."""
    start = 0
    for split_idx in range(len(word) - max_token_len):
        spans = (
            word[idx : idx + size]
            for size in range(2, max_token_len + 1)
            for idx in range(split_idx - size + 1, split_idx)
        )
        if split_idx - start > max_token_len and not any(
            span in tokens for span in spans
        ):
            yield word[start:split_idx]
            start = split_idx
    yield word[start:]


def _split_words(
    texts: pa.Array, pretokenize: Callable
) -> tuple[pa.Array, pa.ListArray]:
    """Dictionary-encode texts, returning the distinct words and each text's word indices in order."""
    segments, text_offsets = split_into_segments(texts)
    segment_words = pretokenize(segments.dictionary)
    segment_indices = segments.indices.to_numpy()
    words = segment_words.values.dictionary_encode()
    word_offsets = segment_words.offsets.to_numpy()
    counts = np.diff(word_offsets)[segment_indices]
    word_indices = words.indices.take(
        concat_ranges(word_offsets[segment_indices], counts)
    )
    return words.dictionary, pa.ListArray.from_arrays(
        lengths_to_offsets(counts)[text_offsets], word_indices
    )


def _replace_lists(
    lists: pa.ListArray, mask: np.ndarray, replacements: pa.Array | list
) -> pa.ListArray:
    indices = np.where(mask, len(lists) + np.cumsum(mask) - 1, np.arange(len(lists)))
    return pa.concat_arrays([lists, pa.array(replacements, lists.type)]).take(indices)


def _build_word_batches(
    batches: Iterator[pa.RecordBatch],
    matches: Callable,
    vocabulary: Vocabulary,
    shared: Broadcast,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per batch, containing its distinct words and each document's word indices."""
    for chunk in iter_text_chunks(batches, BATCH_BYTES):
        words, word_indices = _split_words(chunk["text"], matches)
        cached = shared.value.filter(pc.is_in(shared.value["word"], words))
        cache_indices = pc.index_in(words, cached["word"].combine_chunks())
        initial = _build_initial_pieces(words, vocabulary)
        is_cached = cache_indices.is_valid().to_numpy(zero_copy_only=False)
        pieces = _replace_lists(
            initial.field("pieces"),
            is_cached,
            cached["tokens"].take(cache_indices.drop_null()).combine_chunks(),
        )
        is_merged = pc.or_(initial.field("merged"), is_cached)
        columns = {
            "words": pa.StructArray.from_arrays(
                [pieces, is_merged], ["pieces", "merged"]
            ),
            "documents": pa.StructArray.from_arrays(
                [chunk["doc_id"], word_indices], ["doc_id", "words"]
            ),
        }
        yield _to_single_row_batch(columns)


def _to_single_row_batch(columns: dict[str, pa.Array]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in columns.items()
        }
    )


def _build_initial_pieces(words: pa.Array, vocabulary: Vocabulary) -> pa.StructArray:
    """Map each word to its byte token ids. A word that is itself a token gets that id and is flagged as `merged`."""
    vocab_pieces = pa.array(vocabulary.pieces, pa.binary())
    byte_ids = pc.index_in(
        pa.array([bytes([byte]) for byte in range(256)]), vocab_pieces
    ).to_numpy()
    (data, offsets), token_ids = get_text_buffers(words), pc.index_in(
        words, vocab_pieces
    )
    pieces = pa.ListArray.from_arrays(offsets, byte_ids[data])
    is_merged = token_ids.is_valid().to_numpy(zero_copy_only=False)
    single_tokens = pa.ListArray.from_arrays(
        np.arange(is_merged.sum() + 1), token_ids.drop_null()
    )
    return pa.StructArray.from_arrays(
        [_replace_lists(pieces, is_merged, single_tokens), pa.array(is_merged)],
        ["pieces", "merged"],
    )


def round_trip_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = Vocabulary.read()
    token_ids = col("token_ids")
    return encode(read_corpus_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        array_size(token_ids).cast("long").alias("n_tokens"),
        sha2(as_uint32_bytes(token_ids, vocabulary), 256).alias("ids_sha256"),
        sha2(decode(token_ids, vocabulary), 256).alias("decoded_sha256"),
    )
