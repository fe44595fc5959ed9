from datetime import date

import pytest

from flagfall import schemas
from flagfall.errors import SchemaGapError
from flagfall.jobs import audits
from flagfall.operators import arrivals, inventory, schema_drift
from flagfall.sources.scratch import create_small_df
from tests.builders import (
    arrival_events,
    column,
    make_source_key,
    lake_file,
    payload,
    make_raw_df,
    rows,
    trip,
    write_parquet,
)

TRIP_FILE = make_source_key("2024-01")

# Synthetic notifications, most of them intentionally invalid.
NOTIFICATIONS = [
    (payload(TRIP_FILE), ("process", "2024", "01")),
    (payload(TRIP_FILE).replace("raw/", "\\u0072aw\\/"), ("process", "2024", "01")),
    (
        payload("raw/year=24/month=13/year=2025/month=02/yellow_tripdata.parquet"),
        ("process", "2025", "13"),
    ),
    (payload("raw/yellow_tripdata_2024-01.parquet"), ("invalid_key", None, None)),
    (payload("raw/year=2024/month=01/other.parquet"), ("skipped", None, None)),
    (payload(TRIP_FILE + " "), ("skipped", None, None)),
    (payload(make_source_key("2024-01", "historical")), ("ignored", None, None)),
    (payload(TRIP_FILE, bucket="Trip-Lake"), ("ignored", None, None)),
    (payload(TRIP_FILE, kind="Object Deleted"), ("ignored", None, None)),
    (payload(TRIP_FILE, kind=None), ("ignored", None, None)),
    (payload(""), ("invalid_event", None, None)),
    (payload(TRIP_FILE, bucket=5), ("invalid_event", None, None)),
    (payload(TRIP_FILE)[:-1], ("invalid_event", None, None)),
    (payload(TRIP_FILE) + "x", ("invalid_event", None, None)),
    ('{"detail": {}}', ("invalid_event", None, None)),
    (None, ("invalid_event", None, None)),
]


def make_arrival_events_df(spark, payloads, copies=1):
    return create_small_df(
        spark, arrival_events(payloads) * copies, schemas.ARRIVAL_EVENTS_SCHEMA
    )


def make_lake_files_df(spark, *records):
    return create_small_df(spark, records, schemas.LAKE_FILES_SCHEMA)


def make_monthly_history(spark, **columns_by_month):
    """Build a historical file listing with one file per given month of 2025 (``m01``, ``m02``, etc.)."""
    records = [
        lake_file(
            make_source_key(f"2025-{month[1:]}", "historical"),
            [(name, "double") for name in column_names.split()],
        )
        for month, column_names in columns_by_month.items()
    ]
    return make_lake_files_df(spark, *records)


def test_route_deduplicates_events_and_assigns_first_matching_action(spark):
    routed_df = arrivals.route(
        make_arrival_events_df(spark, [body for body, _ in NOTIFICATIONS], copies=2)
    )
    actual = rows(routed_df, "event_id", "action", "source_year", "source_month")
    assert [row[1:] for row in actual] == [expected for _, expected in NOTIFICATIONS]


def test_route_parses_object_key_when_bucket_has_wrong_type(spark):
    routed_df = arrivals.route(
        make_arrival_events_df(
            spark, ['{"detail": {"bucket": "trip-lake", "object": {"key": "k"}}}']
        )
    )
    assert rows(routed_df, "bucket", "object_key") == [(None, "k")]


def test_duplicate_json_keys_use_last_value_at_any_depth(spark):
    valid_payload = payload(make_source_key("2025-01"))
    payloads = [
        valid_payload.replace('"key"', '"size": 1, "size": 2, "key": 7, "key"'),
        valid_payload.replace('"bucket"', '"bucket": [], "bucket"'),
        valid_payload[:-2] + ', "object": [{"key": "raw/a"}]}}',
        valid_payload[:-2] + ', "object": "{\\"key\\": \\"raw/a\\"}"}}',
    ]
    routed_df = arrivals.route(
        create_small_df(spark, arrival_events(payloads), schemas.ARRIVAL_EVENTS_SCHEMA)
    )
    assert [action for _, action in rows(routed_df, "event_id", "action")] == [
        "process"
    ] * 2 + ["invalid_event"] * 2


def test_month_is_missing_without_exact_key_in_landing_area(spark):
    keys = [make_source_key("2024-11"), make_source_key("2024-11", "historical")]
    keys += [
        make_source_key("2024-12", "staging"),
        make_source_key("2025-01", suffix="_b"),
    ]
    missing_df = inventory.missing_months(
        make_lake_files_df(spark, *map(lake_file, keys)), date(2025, 3, 31), 1, 4
    )
    assert rows(missing_df) == [
        (month, make_source_key(month, "historical"))
        for month in ("2024-12", "2025-01", "2025-02")
    ]


def test_empty_listing_reports_all_months_missing(spark):
    assert (
        inventory.missing_months(make_lake_files_df(spark), date(2025, 12, 5)).count()
        == 18
    )


def test_reconcile_months_reports_ingestion_status_per_month(spark):
    listing_df = make_lake_files_df(
        spark,
        *map(
            lake_file,
            [
                make_source_key("2025-03"),
                make_source_key("2025-04"),
                make_source_key("2025-06", "staging"),
            ],
        ),
    )
    events_df = make_arrival_events_df(
        spark,
        [payload(make_source_key("2025-04")), payload(make_source_key("2025-05"))],
        copies=2,
    )
    raw_df = make_raw_df(spark, [trip("2025-01-05"), trip("2025-02-05", seconds=0)])
    assert rows(inventory.reconcile_months(listing_df, events_df, raw_df)) == [
        ("2025-01", 0, 0, 1, 1, "loaded"),
        ("2025-02", 0, 0, 1, 0, "all_rejected"),
        ("2025-03", 1, 0, 0, 0, "landed"),
        ("2025-04", 1, 1, 0, 0, "triggered"),
        ("2025-05", 0, 1, 0, 0, "no_file"),
    ]


def test_schema_gap_is_documented_only_when_months_match_exactly(spark, warehouse):
    listing_df = make_monthly_history(
        spark, m01="fare smaller", m02="fare", m03="fare exact larger smaller unlisted"
    )
    documented_gaps = {
        "exact": ["2025-02", "2025-01"],
        "larger": ["2025-01"],
        "smaller": ["2025-01", "2025-02"],
    }
    gaps_df = audits.audit_schemas(warehouse, listing_df, documented=documented_gaps)
    assert column(gaps_df.filter("documented"), "column_name") == ["exact"]
    with pytest.raises(
        SchemaGapError,
        match="larger is missing in 2025-01,2025-02; smaller .*; unlisted ",
    ):
        audits.require_documented_gaps(gaps_df)
    audits.require_documented_gaps(gaps_df.filter("column_name = 'exact'"))


def test_schema_audit_handles_no_documented_gaps_and_identical_schemas(
    spark, warehouse
):
    gaps_df = audits.audit_schemas(
        warehouse, make_monthly_history(spark, m01="a", m02="a b"), documented={}
    )
    assert rows(gaps_df) == [("b", "2025-01", 1, False)]
    assert audits.audit_schemas(
        warehouse, make_monthly_history(spark, m01="a", m02="a")
    ).isEmpty()


def test_listing_real_files_reports_schemas_and_drift(landing, bucket):
    write_parquet(bucket / make_source_key("2025-01"), [], "Fee int, at timestamp_ntz")
    write_parquet(bucket / make_source_key("2025-02"), [{"fee": 1.0}], "fee double")
    (bucket / make_source_key("2025-02", suffix="_empty")).touch()
    listing_df = landing.listing()
    assert rows(
        inventory.build_month_inventory(listing_df),
        "year_month",
        "parquet_files",
        "unreadable_files",
    ) == [
        ("2025-01", 1, 0),
        ("2025-02", 2, 1),
    ]
    presence_df = schema_drift.build_presence_matrix(listing_df)
    assert rows(
        presence_df.filter("column_name = 'at'"), "year_month", "present", "data_type"
    ) == [
        ("2025-01", True, "timestamp_ntz"),
        ("2025-02", False, None),
    ]
    assert rows(
        schema_drift.detect_type_drift(listing_df),
        "column_name",
        "data_type",
        "variant_count",
    ) == [
        ("Fee", "int", 2),
        ("fee", "double", 2),
    ]
