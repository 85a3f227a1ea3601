from __future__ import annotations

import random
import zlib
from bisect import bisect_left
from collections import Counter
from math import log10

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from spinledger.llm import language_model, packs
from spinledger.llm.elias_fano import EliasFano, PackedIntegers, TrieLevel
from spinledger.llm.language_model import (
    language_model_scores,
    score_documents,
    train_language_model,
)
from spinledger.llm.ngram_trie import QUANTISATION_STEPS, ModelHeader
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    read_document_texts,
    tokenize,
)

NUMBERS = st.lists(
    st.integers(0, 40) | st.integers(0, 2**20) | st.integers(0, 2**63 - 1), max_size=60
)


class ReferenceModel:
    """Dictionary-based reference trigram model without quantisation. None is the end token."""

    def __init__(self, texts, bigram_prior=1000.0, trigram_prior=10.0):
        self.counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.trigrams(text)
            for start in range(3)
        )
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.n_tokens = sum(unigram_counts)
        self.total = sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)
        self.priors = bigram_prior, trigram_prior

    @staticmethod
    def trigrams(text):
        tokens = [None, None, *tokenize(text), None]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def probability(self, u, v, w):
        counts, (bigram_prior, trigram_prior) = self.counts, self.priors
        bigram_prob = (
            counts[v, w] + bigram_prior * (counts[w,] + 0.5) / self.total
        ) / (
            counts[v,] + bigram_prior
        )
        trigram_prior *= 1 + counts[v,] / bigram_prior
        return (
            bigram_prob
            if v is None
            else (counts[u, v, w] + trigram_prior * bigram_prob)
            / (counts[u, v] + trigram_prior)
        )

    def check(self, row, text):
        ngrams = self.trigrams(text)
        counts = [self.counts[ngram[2:]] for ngram in ngrams]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(ngrams),
            np.count_nonzero(counts),
            self.n_tokens,
        )
        assert row.base_score == pytest.approx(
            sum(log10((c + 0.5) / self.total) for c in counts), rel=1e-9, abs=1e-8
        )
        assert row.score == pytest.approx(
            sum(log10(self.probability(*ngram)) for ngram in ngrams),
            abs=len(ngrams) / QUANTISATION_STEPS,
        )


@pytest.mark.parametrize(
    ("most_head_words", "most_packs"), [(1, 8192), (60, 3), (2**23, 8192)]
)
def test_scores_match_reference_model_across_shard_layouts(
    spark, tmp_path, monkeypatch, most_head_words, most_packs
):
    monkeypatch.setattr(packs, "MOST_PACKS", most_packs)
    monkeypatch.setattr(language_model, "DOCUMENTS_PER_HOME", 100)
    rng = random.Random(4)
    train_texts = (
        [" ".join(generate_words(rng, rng.randrange(40), 150)) for _ in range(300)]
        + EDGE_CASE_TEXTS[:-1]
        + ["w1 " * 200]
    )
    test_texts = [
        " ".join(generate_words(rng, rng.randrange(6), 300)) for _ in range(200)
    ] + EDGE_CASE_TEXTS[-1:]
    priors = {"bigram_prior": 20.0, "trigram_prior": 3.0}
    layout = {"most_head_words": most_head_words, "tokens_per_shard": 400}
    train_language_model(
        create_documents_df(spark, train_texts),
        str(tmp_path / "a model"),
        **priors,
        **layout,
    )
    scores = score_documents(
        create_documents_df(spark, train_texts + test_texts), str(tmp_path / "a model")
    ).collect()

    reference = ReferenceModel(train_texts, **priors)
    assert len(scores) == len(train_texts + test_texts)
    for row in scores:
        reference.check(row, (train_texts + test_texts)[row.doc_id])
    tokens = [ngram[0] for ngram in reference.counts if len(ngram) == 1] + [
        "never seen"
    ]
    for context in [
        (None, None),
        (None, "w1"),
        ("w1", "w2"),
        ("w1", "w90"),
        ("never seen", "w3"),
    ]:
        assert sum(
            reference.probability(*context, token) for token in tokens
        ) == pytest.approx(1)


def test_trigrams_of_frequent_bigram_are_spread_across_shards():
    header = ModelHeader(
        np.arange(3),
        np.array([10, 3 * 10**8, 3 * 10**8, 10]),
        10**9,
        10**6,
        5000,
        1.0,
        1.0,
    )
    for last_token, expected_shards in ((2, 307), (3, 1)):
        trigrams = np.array(
            [np.arange(10_000), np.full(10_000, 1), np.full(10_000, last_token)]
        )
        assert len(np.unique(header.shard_of(trigrams))) == expected_shards


@pytest.mark.parametrize("data_dir", ["medium", "dirty"], indirect=True)
def test_trigram_model_beats_unigram_baseline_on_held_out_documents(spark, data_dir):
    texts = read_document_texts(data_dir)
    scores = language_model_scores(spark, data_dir).collect()
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    reference = ReferenceModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids]
    )
    assert (
        len(scores) == len(texts)
        and {row.doc_id for row in scores if row.held_out} == held_out_ids
    )
    for row in scores:
        reference.check(row, texts[row.doc_id])
    held_out_rows = [row for row in scores if row.held_out]
    assert sum(row.score for row in held_out_rows) > 0.98 * sum(
        row.base_score for row in held_out_rows
    )


def test_handles_empty_training_set_and_duplicate_or_null_ids(spark, tmp_path):
    model = train_language_model(create_documents_df(spark, []))
    documents_df = spark.createDataFrame(
        [(1, "a b", 0)] * 2 + [(None, "a", 0)], "doc_id BIGINT, text STRING, score INT"
    )
    assert score_documents(documents_df, model).collect() == [(1, 6, 0, 0.0, 0.0, 0)]
    assert score_documents(documents_df.limit(0), model).isEmpty()
    with pytest.raises(FileExistsError):
        train_language_model(documents_df, str(tmp_path))


@given(NUMBERS, NUMBERS)
def test_elias_fano_access_and_successor_match_sorted_list(values, queries):
    values.sort()
    sequence = EliasFano(EliasFano.encode(np.array(values, np.int64)))
    assert sequence[np.arange(len(values))].tolist() == values
    positions, is_match = sequence.successor(np.array(queries + values, np.int64))
    assert list(zip(positions, is_match)) == [
        (bisect_left(values, value), value in values) for value in queries + values
    ]


@given(st.lists(st.integers(-(2**54), 2**54) | st.integers(-3, 3)))
def test_packed_integers_round_trip(values):
    assert (
        PackedIntegers(PackedIntegers.encode(np.array(values, np.int64)))[
            np.arange(len(values))
        ].tolist()
        == values
    )


@given(st.sets(st.tuples(st.integers(0, 5), st.integers(0, 9))))
def test_trie_level_finds_only_encoded_nodes(nodes):
    nodes, queries = sorted(nodes), [
        (parent, label) for parent in range(-1, 6) for label in range(-1, 25)
    ]
    level = TrieLevel(*TrieLevel.encode(*np.array(nodes, np.int64).reshape(-1, 2).T, 6))
    assert level.find(*np.array(queries).T).tolist() == [
        nodes.index(node) if node in nodes else -1 for node in queries
    ]
