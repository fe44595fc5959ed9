"""Results must not change when tasks fail midway and are retried, or when the input is partitioned differently."""

from dataclasses import replace

import pytest
from pyspark import TaskContext
from flagfall.models.ridge import RidgeModel
from flagfall.operators.routes import RouteStatistics
from flagfall.operators.training_data import select_modelling_columns
from flagfall.schemas import Month
from tests.builders import make_features_df, make_metered_trips
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def features(spark):
    return make_features_df(spark, make_metered_trips(600))


@pytest.fixture(scope="module")
def flaky(features):
    """Return the same rows as `features`, with each task's first attempt failing after it emits its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made up: the executor is lost")

    return features.mapInArrow(fail_first_attempt, features.schema)


def test_retried_writes_store_each_row_once(warehouse, features, flaky):
    warehouse.features.replace_months(flaky)
    warehouse.features.append_once(
        flaky, [Month.of(2025, month) for month in range(1, 5)], "batch"
    )
    assert_same_rows(
        warehouse.features.read().select(*features.columns), features.union(features)
    )


def test_retried_aggregations_count_each_row_once(zones, features, flaky):
    actual = RouteStatistics.of(flaky, zones)
    expected = RouteStatistics.of(features, zones)
    assert_same_rows(actual.zone_pair_stats, expected.zone_pair_stats)
    assert RidgeModel.fit(select_modelling_columns(flaky)).train_rows == 600
