"""Tests that compare global ordering operators with plain Python on data with a hot key."""

import statistics
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from hirelake.operators import ordering
from hirelake.operators.keys import with_surrogate_ids
from hirelake.operators.medians import exact_medians
from tests.support import to_multiset, make_df

pytestmark = pytest.mark.usefixtures("as_if_large")

_random = Random(9)
INGEST_SEQS = [-(2**63), *sorted(_random.sample(range(-900, 9000), 600)), 2**63 - 1]
ROWS = [
    (
        seq,
        _random.choice(["hot"] * 4 + [*"abcdefgh"]),
        _random.choice([None] * 30 + [*range(9)]),
    )
    for seq in INGEST_SEQS
]


@pytest.fixture
def rows(spark, monkeypatch):
    monkeypatch.setattr(ordering, "MIN_BLOCK_ROWS", 1)
    return make_df(
        spark, "seq bigint, key string, value int", Random(1).sample(ROWS, len(ROWS))
    )


def test_rows_are_numbered_consecutively_across_tasks(rows):
    numbered_df = ordering.number_rows(rows, [F.desc("seq")], "number", after=2**40)
    assert len(numbered_df.inputFiles()) > 1
    assert to_multiset(numbered_df, "number", "seq") == to_multiset(
        enumerate(reversed(INGEST_SEQS), 2**40 + 1)
    )


def test_row_numbers_start_at_one_per_group(rows):
    dfs_by_key = ordering.number_rows_by_part(
        rows, "key", ["hot", "a", "absent"], ["seq"], "number"
    )
    for group_key, group_df in dfs_by_key.items():
        expected_seqs = (seq for seq, key, _ in ROWS if key == group_key)
        assert to_multiset(group_df, "number", "seq") == to_multiset(
            enumerate(expected_seqs, 1)
        )


def test_running_total_and_forward_fill(spark, rows):
    totals_df, total = ordering.compute_running_total(
        rows, "seq", F.length("key"), "before"
    )
    *prefix_sums, expected_total = accumulate(
        (len(key) for _, key, _ in ROWS), initial=0
    )
    assert (to_multiset(totals_df, "seq", "before"), total) == (
        to_multiset(zip(INGEST_SEQS, prefix_sums)),
        expected_total,
    )
    assert max(to_multiset(totals_df, ordering.BLOCK_COLUMN).values()) < len(ROWS) / 4

    last_values, expected = {"a": 77, "b": None}, []
    initial_df = make_df(spark, "key string, value int", last_values.items())
    for seq, key, value in ROWS:
        is_first, last_values[key] = key not in last_values, (
            last_values.get(key) if value is None else value
        )
        expected.append((seq, last_values[key], is_first))
    filled_df = ordering.forward_fill(totals_df, "key", "seq", "value", initial_df)
    assert to_multiset(filled_df, "seq", "value", "is_first") == to_multiset(expected)


def test_surrogate_ids_are_unique_increasing_and_independent_of_partitioning(
    rows, configure
):
    keyed_rows = (
        with_surrogate_ids(rows, "id", 500, "key", ["seq"]).orderBy("id").collect()
    )
    assert len({row.id for row in keyed_rows}) == len(ROWS) and keyed_rows[0].id > 500
    assert [row.seq for row in keyed_rows if row.key == "hot"] == [
        r[0] for r in ROWS if r[1] == "hot"
    ]
    configure({"spark.sql.shuffle.partitions": 3})
    assert to_multiset(
        with_surrogate_ids(rows.repartition(5), "id", 500, "key", ["seq"])
    ) == to_multiset(keyed_rows)


@pytest.mark.parametrize("column", ["seq % 1000", "value"])
def test_exact_medians(rows, column):
    amounts_df = rows.selectExpr("key", f"double({column}) AS amount")
    groups = {}
    for key, amount in amounts_df.dropna().collect():
        groups.setdefault(key, []).append(amount)
    expected = [
        (key, len(amounts), statistics.median(amounts))
        for key, amounts in groups.items()
    ]
    assert to_multiset(exact_medians(amounts_df, ["key"], "amount")) == to_multiset(
        expected
    )
