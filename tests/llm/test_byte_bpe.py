from __future__ import annotations

import random
import struct
import sys
from hashlib import sha256
from itertools import product

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from spinledger.llm.byte_bpe import _pretokenize, decode, encode, round_trip_digests
from spinledger.llm.vocabulary import (
    NEVER_STARTS_WHITESPACE,
    SPLIT_PATTERN,
    Vocabulary,
    split_into_segments,
    spelled_out_pattern,
)
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, read_document_texts

EDGE_CHARACTERS = "asrelZ'.@[`{7 \n\r\t\x0b\x1c\x7f\x85\xa0\u1680\u2003\u3000éя漢😀"


def test_encode_matches_tiktoken_and_round_trips(spark, vocabulary, encoding):
    rng = random.Random(3)
    alphabet = [
        "a",
        "a",
        "th",
        "E",
        "'s",
        "'",
        " ",
        " ",
        "\n",
        "\t",
        " ",
        "\x85",
        "\x1c",
        "7",
        "½",
        ".",
        "é",
        "😀",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(400)
    ]
    texts += ["a" * length for length in (2, 3, 7, 511, 512, 513, 100_000)] + [
        " " * 700 + "x",
        "=" * 129,
    ]
    texts += [
        "".join(rng.choices("etaoinshr", k=length)) for length in (511, 512, 513, 3000)
    ]
    texts += [
        "\u088f's",
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=50_000)),
        "漢字" * 5000,
    ]
    encoded_df = encode(
        create_documents_df(spark, texts), vocabulary, most_shared_words=100
    )
    encoded_df = encoded_df.withColumn("back", decode(col("token_ids"), vocabulary))
    assert {row.doc_id: (row.token_ids, row.back) for row in encoded_df.collect()} == {
        doc_id: (encoding.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    }


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.none() | st.text(EDGE_CHARACTERS, max_size=14), max_size=5))
def test_segmentation_preserves_word_boundaries(texts):
    segments, offsets = split_into_segments(
        pa.array(["skipped\n", *texts], pa.string())[1:]
    )
    segment_words = [
        regex.findall(SPLIT_PATTERN, segment) for segment in segments.to_pylist()
    ]
    actual = [
        sum(segment_words[start:end], []) for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [regex.findall(SPLIT_PATTERN, text or "") for text in texts]


def test_segmentation_splits_non_latin_words_and_never_misclassifies_whitespace():
    segments, _ = split_into_segments(pa.array(["да нет да\nand, so"]))
    assert segments.to_pylist() == ["да", " нет", " да", "\n", "and", ",", " so"]
    whitespace = regex.findall(r"\s", "".join(map(chr, range(0x110000))))
    assert not any(
        NEVER_STARTS_WHITESPACE[character.encode()[0]] for character in whitespace
    )


def test_pretokenize_matches_tiktoken_for_every_code_point():
    # With this synthetic vocabulary, the token IDs show whether a character merges with each of its neighbours.
    tokens = [bytes([byte]) for byte in range(256)] + [
        bytes([prefix, byte]) for prefix in b"a1!" for byte in range(256)
    ]
    vocabulary = Vocabulary(tuple(tokens))
    encoding = tiktoken.Encoding(
        "pairs",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks(),
        special_tokens={},
    )
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    text = "".join(
        f"a{character}\n1{character}\n!{character}\n" for character in characters
    )
    words = _pretokenize(
        pa.array([text]), spelled_out_pattern(), vocabulary
    ).values.to_pylist()
    merged_pairs = [word[:2] for word in words if len(word) > 1 and word[0] in b"a1!"]
    assert merged_pairs == [
        tokens[token_id]
        for token_id in encoding.encode_ordinary(text)
        if token_id >= 256
    ]


def test_encodes_long_words_with_shuffled_merge_ranks(spark):
    # Synthetic vocabulary in which a merge can create a pair with a lower rank.
    rng = random.Random(7)
    multibyte_tokens = [
        bytes(word) for size in (2, 3, 4) for word in product(b"ab", repeat=size)
    ]
    vocabulary = Vocabulary(
        (
            *(bytes([byte]) for byte in range(256)),
            *rng.sample(multibyte_tokens, len(multibyte_tokens)),
        )
    )
    encoding = tiktoken.Encoding(
        "mixed",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks(),
        special_tokens={},
    )
    texts = [
        "a" * 1501,
        "ab" * 400,
        *(
            "".join(rng.choices(letters, k=900))
            for letters in ("ab", "aaab", "abababc")
        ),
    ]
    assert to_sorted_tuples(
        encode(create_documents_df(spark, texts), vocabulary)
    ) == list(enumerate(map(encoding.encode_ordinary, texts)))


@pytest.mark.parametrize("data_dir", ["small", "dirty"], indirect=True)
def test_round_trip_digests_match_reference(spark, data_dir, encoding):
    def compute_digests(text: str) -> tuple:
        token_ids = encoding.encode_ordinary(text)
        return (
            len(token_ids),
            sha256(struct.pack(f"<{len(token_ids)}I", *token_ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    expected = [
        (doc_id, *compute_digests(text or ""))
        for doc_id, text in read_document_texts(data_dir).items()
    ]
    assert to_sorted_tuples(round_trip_digests(spark, data_dir)) == to_sorted_tuples(
        expected
    )


def test_handles_edge_case_rows_and_token_unreachable_by_merges(spark):
    # Synthetic vocabulary in which no sequence of merges produces "xyz".
    vocabulary = Vocabulary((*(bytes([byte]) for byte in range(256)), b"ab", b"xyz"))
    rows = [
        (1, "abab", 0),
        (1, "abab", 0),
        (None, "xyz", 0),
        (2, "xyza", 0),
        (3, None, 0),
    ]
    documents_df = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, words INT")
    expected = [
        (1, [256, 256]),
        (1, [256, 256]),
        (None, [257]),
        (2, [120, 121, 122, 97]),
        (3, []),
    ]
    assert to_sorted_tuples(encode(documents_df, vocabulary)) == to_sorted_tuples(
        expected
    )
    assert to_sorted_tuples(
        encode(documents_df.filter("text IS NULL"), vocabulary)
    ) == [(3, [])]
    assert encode(documents_df.limit(0), vocabulary).isEmpty()

    token_ids_df = spark.createDataFrame(
        [([256, 255, None, -1, 999],), (None,)], "ids ARRAY<INT>"
    )
    assert to_sorted_tuples(
        token_ids_df.select(decode(col("ids"), vocabulary))
    ) == to_sorted_tuples([(b"ab\xff",), (None,)])
