import pytest

from flagfall import schemas
from flagfall.jobs import maintenance, statistics
from flagfall.operators import deliveries
from flagfall.operators.routes import RouteStatistics
from flagfall.schemas import Month
from flagfall.sources.scratch import create_small_df
from tests.builders import at, make_clean_df, column, make_source_key, rows, trip

ORPHAN_KEY = "legacy/trial.parquet"
MONDAY = at("2025-06-02")
TUESDAY = at("2025-06-03")

DELIVERIES = [
    *[trip("2025-01-20", trip_distance=5.0, delivered_at=TUESDAY)] * 2,
    trip("2025-01-21", route=(6, 6), delivered_at=MONDAY),
    trip("2025-02-20", passenger_count=None, delivered_at=MONDAY),
    trip("2025-04-20", route=(4, 4), delivered_at=MONDAY),
    trip(source_key=ORPHAN_KEY, delivered_at=MONDAY),
]


@pytest.fixture
def table(spark, warehouse):
    existing_trips = [
        trip("2025-01-05"),
        trip("2025-02-05", route=(2, 2)),
        trip("2025-03-05", route=(3, 3)),
    ]
    table = warehouse.month_table("trips")
    table.replace_all(
        make_clean_df(
            spark, [*existing_trips, trip(source_key=ORPHAN_KEY, route=(3, 3))]
        )
    )
    return table


def make_redelivered_trips_df(spark, records):
    return create_small_df(spark, records, schemas.REDELIVERED_TRIPS_SCHEMA)


def test_redelivery_keeps_latest_delivery_per_month_and_is_idempotent(spark, table):
    assert rows(
        maintenance.replace_redelivered_months(
            table, make_redelivered_trips_df(spark, DELIVERIES)
        )
    ) == [
        ("2025-01", 2, TUESDAY, 1, 2, 24.0),
        ("2025-02", 1, MONDAY, 1, 0, 0.0),
        ("2025-03", 0, None, 1, 1, 12.0),
        ("2025-04", 1, MONDAY, 0, 1, 12.0),
        ("orphan", 0, None, 1, 1, 12.0),
    ]
    first_run_rows = rows(table.read())
    maintenance.apply_deliveries(table, make_redelivered_trips_df(spark, DELIVERIES))
    assert rows(table.read()) == first_run_rows


def test_preview_reports_row_level_diff_and_flags_shrinking_months(spark, table):
    redelivered_trips = [
        trip(
            "2025-03-05",
            route=(3, 3),
            source_key=make_source_key("2025-03", suffix="_b"),
            delivered_at=MONDAY,
        )
    ] * 3
    assert rows(
        deliveries.preview_redelivery(
            table.read(),
            make_redelivered_trips_df(spark, DELIVERIES + redelivered_trips),
        )
    ) == [
        ("2025-01", TUESDAY, 0, 2, 1, False),
        ("2025-02", MONDAY, 0, 0, 1, True),
        ("2025-03", MONDAY, 1, 2, 0, False),
        ("2025-04", MONDAY, 0, 1, 0, False),
    ]


def test_stale_delivery_in_later_run_is_skipped(spark, table):
    assert maintenance.apply_deliveries(
        table, make_redelivered_trips_df(spark, DELIVERIES[:2])
    ) == [Month.of(2025, 1)]
    assert (
        maintenance.apply_deliveries(
            table, make_redelivered_trips_df(spark, DELIVERIES[2:3])
        )
        == []
    )
    assert column(table.read().filter("processing_month = '01'"), "trip_distance") == [
        5.0,
        5.0,
    ]


def test_incremental_refresh_of_changed_months_matches_full_recompute(
    spark, warehouse, table, zones
):
    statistics.publish_route_statistics(warehouse, table.read(), zones)
    changed_months = maintenance.apply_deliveries(
        table, make_redelivered_trips_df(spark, DELIVERIES)
    )
    changes_df = statistics.refresh_route_statistics(
        warehouse, table.read_months(changed_months), zones, changed_months
    )
    assert rows(
        changes_df,
        "pulocationid",
        "change",
        "trips_before",
        "trips_after",
        "distance_after",
    ) == [
        (1, "changed", 1, 2, 5.0),
        (2, "removed", 1, 0, None),
        (4, "added", 0, 1, 2.0),
    ]
    assert statistics.refresh_route_statistics(
        warehouse, table.read(), zones, changed_months
    ).isEmpty()
    for name, expected_df in RouteStatistics.of(table.read(), zones).tables().items():
        assert rows(spark.table(warehouse.catalog_name(name))) == rows(expected_df)


def test_delete_orphans_preserves_other_rows_and_is_idempotent(table):
    retained_counts = [
        (make_source_key(month), 1, 0, 1) for month in ("2025-01", "2025-02", "2025-03")
    ]
    assert rows(maintenance.delete_orphans(table)) == [
        (ORPHAN_KEY, 1, 1, 0),
        *retained_counts,
    ]
    assert rows(maintenance.delete_orphans(table)) == retained_counts
