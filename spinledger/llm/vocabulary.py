"""Byte-level BPE vocabularies, and pre-tokenization of texts into independently encoded words."""

from __future__ import annotations

import base64
import os
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from spinledger.llm.arrays import lengths_to_offsets, runs
from spinledger.llm.text import is_whitespace, get_text_buffers, iter_text_chunks

# The pre-tokenization pattern used to build the public 50,000-token rank files. Merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Indexed by a character's UTF-8 lead byte. All non-ASCII whitespace starts with one of these four bytes.
NEVER_STARTS_WHITESPACE = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary holding each token's bytes. A token's index in `pieces` is both its id and its merge rank."""

    pieces: tuple[bytes, ...]

    @classmethod
    def read(cls, path: str | None = None) -> Vocabulary:
        """Read a rank file, defaulting to the 50,000-token file in `TOKENIZER_DIR`."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE), "rb"
        ) as rank_file:
            by_rank = {
                int(rank): base64.b64decode(piece)
                for piece, rank in map(bytes.split, rank_file)
            }
        return cls(tuple(by_rank[rank] for rank in range(len(by_rank))))

    def ranks(self) -> dict[bytes, int]:
        return {piece: rank for rank, piece in enumerate(self.pieces)}


@cache
def spelled_out_pattern() -> str:
    """Return `SPLIT_PATTERN` for Python's `re`, with Unicode classes expanded to the tokenizer's code point ranges.

    Regex libraries follow different Unicode versions, so the classes are derived from the tokenizer itself.
    """
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
    chars = code_points.astype("<u4").tobytes().decode("utf-32-le")
    ranks = {bytes([byte]): byte for byte in range(256)}

    def expand_class(char_class: str) -> str:
        matcher = tiktoken.Encoding(
            "", pat_str=char_class, mergeable_ranks=ranks, special_tokens={}
        )
        matched = np.frombuffer(
            bytes(matcher.encode_ordinary(chars)).decode().encode("utf-32-le"), "<u4"
        )
        spans = zip(*runs(matched - np.arange(len(matched))))
        return "".join(
            rf"\U{matched[start]:08x}-\U{matched[start + length - 1]:08x}"
            for start, length in spans
        )

    letters = expand_class(r"\p{L}")
    numbers = expand_class(r"\p{N}")
    spaces = expand_class(r"\s")
    pattern = SPLIT_PATTERN.replace(
        r"\s\p{L}\p{N}", spaces + letters + numbers
    ).replace(r"\S", f"[^{spaces}]")
    return (
        pattern.replace(r"\p{L}", f"[{letters}]")
        .replace(r"\p{N}", f"[{numbers}]")
        .replace(r"\s", f"[{spaces}]")
    )


def split_into_segments(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts at word boundaries detectable from two bytes, returning the segments and each text's segment offset.

    Splits occur before the last whitespace preceding a word, after it unless it is a space, and between an ASCII
    letter and a following ASCII non-letter. No `SPLIT_PATTERN` match depends on text beyond such a boundary, so
    only the distinct segments need to be matched.
    """
    data, offsets = get_text_buffers(texts)
    is_letter = (data | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    separators = is_whitespace(data)
    separators[offsets[offsets > 0] - 1] = False
    separators = np.flatnonzero(separators)
    separators = separators[NEVER_STARTS_WHITESPACE[data[separators + 1]]]
    is_boundary[separators] = is_boundary[separators[data[separators] != 0x20] + 1] = (
        True
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return segments.dictionary_encode(), np.searchsorted(boundaries, offsets)


def count_tokens(
    documents: DataFrame, vocabulary: Vocabulary, *extra_cols: Column
) -> DataFrame:
    """Return `doc_id`, `extra_cols` and `n_tokens` per row. Null texts have zero tokens; invalid UTF-8 is replaced."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding(
            "",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=vocabulary.ranks(),
            special_tokens={},
        )
        # Larger chunks contain more duplicate segments, which are encoded only once.
        for chunk in iter_text_chunks(batches, 16 * 2**20):
            segments, offsets = split_into_segments(chunk["text"])
            lengths = np.array(
                [
                    len(encoding.encode_ordinary(s))
                    for s in segments.dictionary.to_pylist()
                ],
                np.int32,
            )
            n_tokens = np.diff(
                lengths_to_offsets(lengths[segments.indices.to_numpy()])[offsets]
            )
            yield chunk.drop_columns("text").append_column(
                "n_tokens", pa.array(n_tokens)
            )

    texts = documents.select(
        col("doc_id").cast("long"), *extra_cols, make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        count_partition, texts.drop("text").schema.add("n_tokens", "long")
    )
