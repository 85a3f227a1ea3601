"""Storage format for a trigram model: a header with the frequent words, and shards that each hold a reversed trie.

A word's key is its rank in the header or, for a rare word, a large integer derived from its hash. N-grams that end
in a rare word are sharded by that word, and those that end in a frequent word by their last two words. To limit
skew, trigrams that end in two very frequent words are salted by their first word across several shards, each of
which stores the total count of that bigram.

Each order is smoothed towards the next lower order with a Dirichlet prior:

    p(w)       = (c(w) + 1/2) / (N + (V + 1) / 2)
    p(w | v)   = (c(v w) + bigram_prior * p(w)) / (c(v) + bigram_prior)
    p(w | u v) = (c(u v w) + prior(v) * p(w | v)) / (c(u v) + prior(v))

The denominators depend only on the context. They are stored as backoff weights on the n-gram that ends one token
earlier, so a text's score is a sum of terms that each read a single shard. To allow this, `prior(v)` is defined as
`trigram_prior * (1 + c(v) / bigram_prior)`. The choice of header words affects only sharding, never scores.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs

from spinledger.llm.arrays import mix64, lengths_to_offsets, concat_ranges
from spinledger.llm.elias_fano import EliasFano, PackedIntegers, TrieLevel
from spinledger.llm.text import GOLDEN_RATIO_64, hash_words
from spinledger.sources.task_files import resolve_filesystem

# End-of-text token. It also serves as the context for a text's first word.
END_TOKEN_ID = 0

# Probabilities and backoff weights are quantised to this many steps per power of ten.
QUANTISATION_STEPS = 128

# With the corpus split into this many equal partitions, a bigram gets one salt for each partition it could fill.
CORPUS_PARTITIONS = 1024

SHARDS_PER_FOLDER = 4096


@dataclass(frozen=True)
class ModelHeader:
    """Metadata shared by all shards. `counts[0]` is for `END_TOKEN_ID`, which has no entry in `hashes`."""

    hashes: np.ndarray
    counts: np.ndarray
    n_tokens: int
    n_distinct: int
    n_shards: int
    bigram_prior: float
    trigram_prior: float

    def write(self, folder: str) -> None:
        _write_arrays(
            f"{folder}/head",
            {name: np.atleast_1d(value) for name, value in asdict(self).items()},
        )

    @classmethod
    def open(cls, folder: str) -> ModelHeader:
        arrays = _load_arrays(f"{folder}/head")
        return cls(
            arrays.pop("hashes"),
            arrays.pop("counts"),
            **{name: value.item() for name, value in arrays.items()},
        )

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.hashes)

    def trigrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys (u, v, w) of each token w and its two preceding tokens, and the token count of each text."""
        hashes, word_counts = hash_words(texts)
        ranks = self._index.get_indexer(hashes) + 1
        keys = np.where(
            ranks > 0,
            ranks,
            (hashes.view(np.uint64) >> np.uint64(1)).view(np.int64) | 1 << 32,
        )
        w = np.insert(keys, lengths_to_offsets(word_counts)[1:], END_TOKEN_ID)
        v = np.roll(w, 1)
        return (
            np.array([np.where(v == END_TOKEN_ID, END_TOKEN_ID, np.roll(w, 2)), v, w]),
            word_counts + 1,
        )

    def shard_of(self, trigrams: np.ndarray) -> np.ndarray:
        u, v, w = trigrams
        shard_ids = (
            mix64(w * GOLDEN_RATIO_64 + np.where(w < len(self.counts), v, 0)) >> 1
        )
        salted_indices, n_salts = self.split_pairs(trigrams)
        shard_ids[salted_indices] += u[salted_indices] % n_salts
        return shard_ids % self.n_shards

    def split_pairs(self, trigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the trigrams that end in a salted bigram, and the number of salts for each."""
        n_salts = np.minimum(
            self.counts[:CORPUS_PARTITIONS]
            * CORPUS_PARTITIONS
            // max(self.n_tokens, 1),
            self.n_shards,
        )
        _, v, w = trigrams
        frequent_indices = np.flatnonzero(
            np.maximum(v, w) <= np.count_nonzero(n_salts[1:] > 1)
        )
        n_salts = np.minimum(n_salts[v[frequent_indices]], n_salts[w[frequent_indices]])
        return frequent_indices[n_salts > 1], n_salts[n_salts > 1]

    def with_pair_totals(
        self, trigrams: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Append each salted bigram's total count once per salt, as synthetic trigrams with a negative first key."""
        salted_indices, n_salts = self.split_pairs(trigrams)
        _, v, w = trigrams[:, salted_indices]
        _, first_indices, bigram_ids = np.unique(
            v * CORPUS_PARTITIONS + w, return_index=True, return_inverse=True
        )
        replica_indices = np.repeat(first_indices, n_salts[first_indices])
        u = -concat_ranges(np.ones_like(first_indices), n_salts[first_indices])
        totals = np.bincount(bigram_ids, counts[salted_indices]).astype(np.int64)[
            bigram_ids[replica_indices]
        ]
        return np.hstack(
            (trigrams, [u, v[replica_indices], w[replica_indices]])
        ), np.append(counts, totals)

    def probability(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 0.5) / (self.n_tokens + 0.5 * (self.n_distinct + 1))

    def backoff(self, counts: np.ndarray) -> np.ndarray:
        return self.bigram_prior / (self.bigram_prior + counts)


def write_shard(
    folder: str,
    shard_id: int,
    header: ModelHeader,
    trigrams: np.ndarray,
    counts: np.ndarray,
) -> None:
    """Build and write one shard's trie from distinct `trigrams` and their `counts`. The input may be empty."""
    n_frequent = len(header.counts)
    word_ids = trigrams.copy()
    rare_words, rare_indices = np.unique(
        trigrams[trigrams >= n_frequent], return_inverse=True
    )
    word_ids[trigrams >= n_frequent] = n_frequent + rare_indices
    n_words, (u, v, w) = n_frequent + len(rare_words), word_ids
    rare_counts = np.bincount(w, counts, n_words)[n_frequent:].astype(np.int64)
    word_counts = np.concatenate((header.counts, rare_counts))
    salted_indices = header.split_pairs(trigrams)[0]
    bigram_contributions = counts.copy()
    bigram_contributions[salted_indices[u[salted_indices] >= 0]] = 0

    bigrams, parents = np.unique(w * n_words + v, return_inverse=True)
    last_words, context_words = np.divmod(bigrams, n_words)
    bigram_counts = np.bincount(parents, bigram_contributions, len(bigrams))
    bigram_probabilities = (
        header.probability(word_counts[last_words])
        + bigram_counts / header.bigram_prior
    )
    backoffs = header.backoff(word_counts[last_words])
    priors = header.trigram_prior / backoffs
    backoffs *= np.where(
        last_words == END_TOKEN_ID, 1, priors / (priors + bigram_counts)
    )

    order = np.argsort(parents * n_words + u)
    order = order[((v != END_TOKEN_ID) & (u >= 0))[order]]
    trigram_probabilities = (
        bigram_probabilities[parents[order]] + counts[order] / header.trigram_prior
    )

    arrays = {
        "rare_words": EliasFano.encode(rare_words),
        "rare_counts": PackedIntegers.encode(rare_counts),
        "bigram_probabilities": PackedIntegers.encode(
            _quantise_log10(bigram_probabilities)
        ),
        "bigram_backoffs": PackedIntegers.encode(_quantise_log10(backoffs)),
        "trigram_probabilities": PackedIntegers.encode(
            _quantise_log10(trigram_probabilities)
        ),
    }
    arrays["bigram_pointers"], arrays["bigram_labels"] = TrieLevel.encode(
        last_words, context_words, n_words
    )
    arrays["trigram_pointers"], arrays["trigram_labels"] = TrieLevel.encode(
        parents[order], u[order], len(bigrams)
    )
    _write_arrays(_get_shard_path(folder, shard_id), arrays)


def lookup_trigrams(
    folder: str, shard_id: int, header: ModelHeader, trigrams: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the training count of each trigram's last word, and its score term in units of 1 / `QUANTISATION_STEPS`."""
    arrays = _load_arrays(_get_shard_path(folder, shard_id))
    n_frequent = len(header.counts)
    word_ids = trigrams.copy()
    rare_keys, inverse_indices = np.unique(
        trigrams[trigrams >= n_frequent], return_inverse=True
    )
    rare_indices, is_known = EliasFano(arrays["rare_words"]).successor(rare_keys)
    word_ids[trigrams >= n_frequent] = np.where(
        is_known, n_frequent + rare_indices, -1
    )[inverse_indices]
    u, v, w = word_ids

    counts = np.where(
        (w >= 0) & (w < n_frequent), header.counts.take(w, mode="clip"), 0
    )
    counts[w >= n_frequent] = PackedIntegers(arrays["rare_counts"])[
        w[w >= n_frequent] - n_frequent
    ]
    log_probabilities = _quantise_log10(header.probability(counts))
    log_backoffs = _quantise_log10(header.backoff(counts))

    nodes = TrieLevel(arrays["bigram_pointers"], arrays["bigram_labels"]).find(w, v)
    log_probabilities[nodes >= 0] = PackedIntegers(arrays["bigram_probabilities"])[
        nodes[nodes >= 0]
    ]
    log_backoffs[nodes >= 0] = PackedIntegers(arrays["bigram_backoffs"])[
        nodes[nodes >= 0]
    ]
    nodes = TrieLevel(arrays["trigram_pointers"], arrays["trigram_labels"]).find(
        nodes, u
    )
    log_probabilities[nodes >= 0] = PackedIntegers(arrays["trigram_probabilities"])[
        nodes[nodes >= 0]
    ]
    return counts, log_probabilities + log_backoffs


def _quantise_log10(values: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(values) * QUANTISATION_STEPS).astype(np.int64)


def _get_shard_path(folder: str, shard_id: int) -> str:
    return f"{folder}/shards-{shard_id // SHARDS_PER_FOLDER}/{shard_id}"


def _write_arrays(uri: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write arrays to a temporary file and rename it into place, so that retried or speculative tasks are idempotent."""
    file_system, path = resolve_filesystem(uri)
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(values)], values)
            for name, values in arrays.items()
        }
    )
    file_system.create_dir(path.rpartition("/")[0])
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write(batch)
    file_system.move(temp_path, path)


def _load_arrays(uri: str) -> dict[str, np.ndarray]:
    """Return views of a file's arrays. Local files are memory-mapped, and remote files are downloaded."""
    file_system, path = resolve_filesystem(uri)
    source = (
        pa.memory_map(path)
        if isinstance(file_system, fs.LocalFileSystem)
        else file_system.open_input_file(path)
    )
    batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}
