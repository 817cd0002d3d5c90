"""Compare partitioned operators with plain Python, using a hot key that spans many partitions."""

import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.operators.ordered import forward_fill, number_rows
from shelfcast.operators.quantiles import describe
from shelfcast.session import session_settings
from tests.tables import collect_sorted_rows

keys = st.sampled_from(["hot"] * 6 + ["", "cold", "warm", None])
values = st.one_of(st.none(), st.integers(-3, 3).map(float), st.floats(-1e6, 1e6))
# Runs of identical entries produce long null sequences and many ties.
run_lists = st.lists(
    st.tuples(keys, values, st.integers(1, 30)), min_size=12, max_size=40
)
property_settings = settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module", autouse=True)
def unmerged_slices(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def table(spark, entries):
    pairs = [
        (key, value) for key, value, run_length in entries for _ in range(run_length)
    ]
    rows = [(position, *pair) for position, pair in enumerate(pairs)]
    return rows, spark.createDataFrame(
        rows[::-1], "place int, key string, value double"
    )


@property_settings
@given(run_lists)
def test_forward_fill(spark, entries):
    rows, df = table(
        spark, [("hot", 1.0, 1), ("hot", None, 200), *entries, ("warm", None, 90)]
    )
    last_non_null, expected = {}, []
    for position, key, value in rows:
        last_non_null[key] = last_non_null.get(key) if value is None else value
        expected.append(
            (
                position,
                key,
                last_non_null[key],
                value is None and last_non_null[key] is not None,
            )
        )
    assert (
        collect_sorted_rows(forward_fill(df, "value", ["key"], ["place"])) == expected
    )


@property_settings
@given(run_lists)
def test_number_rows(spark, entries):
    rows, df = table(spark, entries)
    counters = {key: itertools.count(1) for _, key, _ in rows}
    expected = [(*row, next(counters[row[1]])) for row in rows]
    assert (
        collect_sorted_rows(number_rows(df, ["key"], ["place"], "number")) == expected
    )


@property_settings
@given(run_lists)
def test_describe(spark, entries):
    rows, df = table(spark, [("single", 2.5, 1), *entries])
    stats_by_key = {row[0]: row[1:] for row in describe(df, "value", ["key"]).collect()}
    assert set(stats_by_key) == {key for _, key, value in rows if value is not None}
    for group_key, stats in stats_by_key.items():
        x = np.array(
            [value for _, key, value in rows if key == group_key and value is not None]
        )
        std = x.std(ddof=1) if len(x) > 1 else None
        expected = (
            len(x),
            x.sum(),
            x.mean(),
            std,
            *np.quantile(x, [0, 0.25, 0.5, 0.75, 1]),
        )
        assert stats == pytest.approx(expected, abs=1e-6)
