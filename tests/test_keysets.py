"""Tests for filtering rows by key set, using either a broadcast or a prefilter."""

import pytest

from hirelake import keysets
from tests.support import to_multiset, make_df


@pytest.mark.parametrize("few, most_blocks", [(10**6, 1), (0, 1), (0, 1_000)])
def test_matches_semi_and_anti_join_at_any_prefilter_saturation(
    spark, monkeypatch, few, most_blocks
):
    monkeypatch.setattr(keysets, "BROADCAST_KEYS", few)
    monkeypatch.setattr(keysets, "MOST_BLOCKS", most_blocks)
    lookup_keys = [None, 0, *range(-900, 900, 3)]
    row_keys = [None, 0, 1, *range(-500, 500)]
    key_set = keysets.KeySet.of(make_df(spark, "key bigint", zip(lookup_keys)))
    df = make_df(spark, "key int", zip(row_keys))
    expected_matches = to_multiset(
        (key,) for key in row_keys if key is not None and key % 3 == 0
    )
    assert to_multiset(key_set.matching(df)) == expected_matches
    assert (
        to_multiset(key_set.others(df)) == to_multiset(zip(row_keys)) - expected_matches
    )
