from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spinledger.llm.packs import MOST_PACKS, pack_by_bucket, spans, unpack_all

NUMBERS = st.integers(-3, 3) | st.integers(-(2**63), 2**63 - 1)
BUCKETS = st.sampled_from([0, 1, 300, 2**31 - 1])


@settings(deadline=None)
@given(
    st.lists(st.tuples(BUCKETS, NUMBERS)),
    st.lists(st.tuples(BUCKETS, NUMBERS, NUMBERS)),
)
def test_pack_round_trip_preserves_row_order_per_bucket(narrow_rows, wide_rows):
    tables = [
        np.array(rows, np.int64).reshape(-1, width).T
        for rows, width in ((narrow_rows, 2), (wide_rows, 3))
    ]
    packs = pack_by_bucket(*((table[0], table[1:]) for table in tables)).to_pylist()
    assert [pack["bucket"] for pack in packs] == sorted(
        {row[0] for row in narrow_rows + wide_rows}
    )
    for selected_packs in filter(None, (packs[1:], packs[::-1])):
        expected = [
            np.hstack(
                [table[1:, table[0] == pack["bucket"]] for pack in selected_packs]
            ).tolist()
            for table in tables
        ]
        columns = unpack_all([pack["packed"] for pack in selected_packs])
        assert [column.tolist() for column in columns] == sum(expected, [])
        assert sum(map(len, columns)) == sum(
            pack["n_values"] for pack in selected_packs
        )


@pytest.mark.parametrize(
    "buckets", [1, 2, MOST_PACKS, MOST_PACKS + 1, 10**6, MOST_PACKS**2, 2**31 - 1]
)
def test_fan_out_per_level_is_bounded_for_any_bucket_count(buckets):
    levels = [buckets, *spans(buckets)]
    assert levels[-1] == 1 and len(levels) <= 4
    assert all(
        parent_span / span <= MOST_PACKS
        for parent_span, span in zip(levels, levels[1:])
    )
