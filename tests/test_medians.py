import random
import statistics
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flagfall.operators import medians
from flagfall.operators.medians import compute_exact_medians, roll_up, value_counts
from flagfall.sources.scratch import create_small_df
from tests.builders import rows


def make_value_counts_df(spark, pairs):
    df = create_small_df(
        spark,
        [{"key": key, "amount": amount} for key, amount in pairs],
        "key string, amount double",
    )
    return value_counts(df, ["key"], "amount")


def compute_reference_medians(pairs):
    groups = defaultdict(list)
    for key, amount in pairs:
        if amount is not None:
            groups[key].append(amount)
    return {
        key: (len(group), statistics.median_low(group), statistics.median(group))
        for key, group in groups.items()
    }


def collect_medians(df):
    return {
        key: tuple(stats)
        for key, *stats in rows(df, "key", "n", "lower_median", "median")
    }


def test_even_count_returns_lower_and_interpolated_medians(spark):
    counts_df = make_value_counts_df(
        spark, [("a", value) for value in (4.0, 1.0, 3.0, 2.0)]
    )
    assert collect_medians(compute_exact_medians(counts_df)) == {"a": (4, 2.0, 2.5)}


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["a", "b", None]),
            st.none() | st.sampled_from([0.0, 2.5]) | st.floats(-1e300, 1e300),
        ),
        max_size=40,
    )
)
def test_medians_match_brute_force(spark, pairs):
    assert collect_medians(
        compute_exact_medians(make_value_counts_df(spark, pairs))
    ) == compute_reference_medians(pairs)


@pytest.mark.parametrize("spread", [50.0, 1e-7], ids=["wide", "crowded"])
def test_skewed_high_cardinality_group_is_pruned_before_sorting(
    spark, monkeypatch, spread
):
    rng = random.Random(3)
    pairs = [("hot", rng.gauss(20, spread)) for _ in range(4000)]
    pairs += [(None, rng.gauss(-5, spread)) for _ in range(701)] + [
        ("far apart", -1e200),
        ("far apart", 3.0),
    ]
    max_group_sizes = []
    original_middle = medians._middle

    def middle_spy(counts_df, keys, low, high):
        if low == "value":
            max_group_sizes.append(
                max(size for _, size in counts_df.groupBy(*keys).count().collect())
            )
        return original_middle(counts_df, keys, low, high)

    monkeypatch.setattr(medians, "_middle", middle_spy)
    assert collect_medians(
        compute_exact_medians(
            make_value_counts_df(spark, pairs), max_values_per_task=200
        )
    ) == compute_reference_medians(pairs)
    assert max_group_sizes and max(max_group_sizes) <= 200


def test_rollup_median_uses_underlying_rows_not_group_medians(spark):
    counts_df = make_value_counts_df(
        spark, [("a", 1.0)] * 3 + [("b", 5.0), (None, 9.0)]
    )
    assert rows(
        compute_exact_medians(roll_up(counts_df, {"key": ["key"], "all": []})),
        "level",
        "key",
        "n",
        "median",
    ) == [
        ("all", None, 5, 1.0),
        ("key", None, 1, 9.0),
        ("key", "a", 3, 1.0),
        ("key", "b", 1, 5.0),
    ]
