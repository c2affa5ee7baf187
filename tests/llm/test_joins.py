"""Tests that pre-filtered joins give the same results when a lookup is too large to broadcast."""

import pytest

from hirelake.llm import joins
from hirelake.llm.exact_dedup import drop_exact_duplicates
from hirelake.llm.joins import Shortlist, with_row_key
from hirelake.llm.near_dedup import drop_near_duplicates
from tests.llm.corpora import documents, prose, with_conflicting_columns
from tests.support import to_multiset, physical_plan


@pytest.fixture
def copied(spark):
    """Return documents with duplicate texts, duplicate rows, a null ID and a null text."""
    rows = [
        (doc_id, prose(doc_id % 20, 30), None, None) for doc_id in [*range(30), 5, 15]
    ]
    rows += [(None, "words", None, None), (40, None, None, None)]
    return with_conflicting_columns(documents(spark, rows))


@pytest.mark.parametrize("cells", [1, joins.SIEVE_CELLS])
def test_prefiltered_join_matches_plain_join_even_with_saturated_filter(
    copied, monkeypatch, cells
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "SIEVE_CELLS", cells)
    docs = with_row_key(copied)
    lookup = docs.where("coalesce(row.doc_id, 1) % 3 > 0").selectExpr(
        "row", "7 AS copies"
    )
    shortlist = Shortlist.of(lookup, "row")
    for how in ("inner", "left", "left_semi", "left_anti"):
        assert to_multiset(shortlist.join(docs, how)) == to_multiset(
            docs.join(lookup, "row", how)
        )


def test_rows_are_prefiltered_before_shuffle(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "SIEVE_CELLS", 200)
    df = spark.range(50_000)
    shortlist = Shortlist.of(spark.range(1_000), "id")
    plan = physical_plan(shortlist.join(df, "left_semi"))
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")
    assert shortlist.sieve.count() <= 200
    assert (
        1_000
        <= Shortlist(spark.range(50_000), "id", shortlist.sieve).join(df).count()
        < 2_000
    )


@pytest.mark.parametrize("drop", [drop_exact_duplicates, drop_near_duplicates])
def test_deduplication_is_unchanged_when_lookups_are_not_broadcast(
    copied, monkeypatch, drop
):
    expected = to_multiset(drop(copied))
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    assert to_multiset(drop(copied)) == expected and len(expected) == 22
