"""Operators for preparing LLM training data: cleaning, deduplication, scoring and packing.

Nothing else in the library depends on this package. Each module defines one operator as a DataFrame
transformation, followed by a convenience wrapper that applies it to the tables in a data directory.
"""

from spinledger.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
