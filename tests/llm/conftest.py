from __future__ import annotations

import pytest
import tiktoken

from spinledger.llm.vocabulary import SPLIT_PATTERN, Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.read()


@pytest.fixture(scope="session")
def encoding(vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "expected",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks(),
        special_tokens={},
    )
