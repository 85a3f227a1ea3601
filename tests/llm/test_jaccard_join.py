from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from spinledger.llm import jaccard_join, packs
from spinledger.llm.divide_skip import InvertedIndex, merge_skip
from spinledger.llm.jaccard_join import (
    drop_near_duplicates,
    find_jaccard_components,
    similar_document_groups,
)
from spinledger.llm.text import hash_words
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    create_documents_df,
    apply_random_edits,
    generate_words,
    get_shingles,
    read_document_texts,
    tokenize,
)

SETS = st.lists(st.sets(st.integers(0, 25), min_size=1), min_size=2, max_size=12)


def brute_force_clusters(
    texts: dict[int, str | None], width: int, threshold_percent: int
) -> list[tuple]:
    shingles = {doc_id: get_shingles(text, width) for doc_id, text in texts.items()}

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        )

    components = find_connected_components(
        shingles,
        (
            pair
            for pair in combinations(shingles, 2)
            if is_similar(shingles[pair[0]], shingles[pair[1]])
        ),
    )
    return to_sorted_tuples(
        (doc_id, len(shingles[doc_id]), components[doc_id]) for doc_id in shingles
    )


def generate_near_duplicate_texts() -> list[str | None]:
    """Generate a corpus for near-duplicate detection.

    It contains exact duplicates, near duplicates above and below the threshold,
    a chain of successive edits and texts that share a passage.
    """
    rng = random.Random(5)
    base = generate_words(rng, 160)
    passage = generate_words(rng, 90)
    chain = [generate_words(rng, 120)]
    while len(chain) < 50:
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = (
        [base] * 25
        + [apply_random_edits(rng, base, rng.randrange(1, 7)) for _ in range(120)]
        + chain
    )
    texts += [
        passage + generate_words(rng, rng.randrange(3, 25)) for _ in range(60)
    ] + [generate_words(rng, 50) for _ in range(30)]
    texts = [" ".join(words) for words in texts] + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "percent", "block_size"), [(4, 85, 16), (5, 80, 1024), (1, 50, 40)]
)
def test_clusters_match_brute_force(spark, width, percent, block_size):
    texts = generate_near_duplicate_texts()
    components_df = find_jaccard_components(
        create_documents_df(spark, texts), width, percent / 100, block_size
    )
    assert to_sorted_tuples(components_df) == brute_force_clusters(
        dict(enumerate(texts)), width, percent
    )


def test_multi_level_shuffle_and_broadcast_overflow_do_not_change_clusters(
    spark, monkeypatch
):
    monkeypatch.setattr(packs, "MOST_PACKS", 3)
    monkeypatch.setattr(jaccard_join, "POSTINGS_PER_BUCKET", 2000)
    monkeypatch.setattr(jaccard_join, "MOST_CROWDED_SHINGLES", 50)
    monkeypatch.setattr(jaccard_join, "LONGEST_LIST", 20)
    monkeypatch.setattr(jaccard_join, "BITMAP_WORDS", 32)
    texts = generate_near_duplicate_texts()
    assert to_sorted_tuples(
        find_jaccard_components(create_documents_df(spark, texts))
    ) == brute_force_clusters(dict(enumerate(texts)), 5, 80)


def test_skewed_posting_lists_are_spread_across_buckets_beyond_shingle_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "MOST_CROWDED_SHINGLES", 1)
    counts = {5: 10**9, -(2**62) - 1: 10**8, 7: 10}
    frequent_df = spark.createDataFrame(
        [(*row, 0) for row in counts.items()],
        "shingle BIGINT, count BIGINT, leader BIGINT",
    )
    frequent_broadcast = spark.sparkContext.broadcast(
        jaccard_join._build_frequent_shingle_columns(frequent_df)
    )
    partitioned = [
        jaccard_join._partition_postings(
            50, frequent_broadcast, [np.arange(5000), np.full(5000, shingle)], 1
        )
        for shingle in counts
    ]
    assert list(map(len, partitioned)) == [50, 50, 1]


@pytest.mark.parametrize("data_dir", ["medium", "dirty"], indirect=True)
def test_similar_document_groups_match_brute_force(spark, data_dir):
    assert to_sorted_tuples(
        similar_document_groups(spark, data_dir)
    ) == brute_force_clusters(read_document_texts(data_dir), 4, 85)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(20)]
    texts = [" ".join(words), " ".join(words[:17]), " ".join(words[4:])]
    assert to_sorted_tuples(
        find_jaccard_components(create_documents_df(spark, texts), 1, 0.85)
    ) == [(0, 20, 0), (1, 17, 0), (2, 16, 2)]


def test_handles_duplicate_ids_null_ids_and_extra_columns(spark):
    rows = [
        (-5, "a b", 0),
        (-5, "a b", 0),
        (-5, "c", 0),
        (2**62, "c b a", 0),
        (None, "a b c", 0),
        (3, None, 0),
    ]
    documents_df = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, size INT")
    assert to_sorted_tuples(
        find_jaccard_components(documents_df, width=1)
    ) == to_sorted_tuples([(-5, 3, -5), (2**62, 3, -5), (3, 0, 3)])
    assert to_sorted_tuples(
        drop_near_duplicates(documents_df, width=1)
    ) == to_sorted_tuples(row for row in rows if row[0] != 2**62)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_corpus_and_empty_texts(spark, texts):
    assert to_sorted_tuples(
        find_jaccard_components(create_documents_df(spark, texts))
    ) == [(doc_id, 0, doc_id) for doc_id in range(len(texts))]


@given(st.lists(st.none() | st.text("aAbZ[@ \t\n\x0e\x00é", max_size=40), max_size=8))
def test_word_hashes_are_consistent_and_collision_free(texts):
    hashes, counts = hash_words(pa.array(["skipped", *texts], pa.string())[1:])
    words = [word for text in texts for word in tokenize(text)]
    assert counts.tolist() == [len(tokenize(text)) for text in texts]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@given(SETS, st.integers(1, 6))
def test_merge_skip_returns_values_meeting_count_threshold(sets, threshold):
    values = [value for members in sets for value in sorted(members)]
    merged = merge_skip(values, np.cumsum([0, *map(len, sets)]).tolist(), threshold)
    assert list(merged) == sorted(
        item for item in Counter(values).items() if item[1] >= threshold
    )


@given(SETS, st.integers(1, 8))
def test_index_search_returns_sets_meeting_overlap_threshold(sets, threshold):
    index = InvertedIndex([np.array(sorted(members)) for members in sets])
    if index.shared[0] >= threshold:
        matches = index.search(
            0, np.arange(len(sets)) > 0, np.full(len(sets), threshold)
        )
        assert matches.tolist() == [
            i for i in range(1, len(sets)) if len(sets[i] & sets[0]) >= threshold
        ]
