import json
from itertools import count

import pytest

from flagfall import cli, schemas
from tests.builders import (
    NOON,
    arrival_events,
    column,
    make_source_key,
    write_landing_files,
    make_metered_trips,
    make_model_run,
    payload,
    quote_requests,
    request_body,
    trip,
    write_parquet,
)


@pytest.fixture
def flagfall(spark, capsys):
    """Provide a helper that runs a CLI command, asserts its exit status and returns its stdout."""

    def run_command(*args, status=0):
        assert cli.main([str(arg) for arg in args]) == status
        return capsys.readouterr().out.strip()

    return run_command


@pytest.fixture
def store(warehouse):
    return "--warehouse", warehouse.root, "--namespace", warehouse.namespace


@pytest.fixture
def given(tmp_path):
    """Provide a helper that writes records to a new directory and returns the matching ``--input`` arguments."""
    counter = count()

    def write_input(records, schema):
        input_dir = tmp_path / f"input-{next(counter)}"
        write_parquet(input_dir / "1.parquet", records, schema)
        return "--input", input_dir

    return write_input


@pytest.mark.parametrize(
    "function", cli.COMMANDS, ids=lambda function: function.__name__
)
def test_every_command_prints_help(function, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([function.__name__.replace("_", "-"), "--help"])
    assert function.__doc__.split()[0] in capsys.readouterr().out


def test_end_to_end_from_landing_files_to_quote(
    spark, flagfall, store, given, bucket, zone_csv, tmp_path
):
    historical_trips = make_metered_trips(600, days=59)
    for record in historical_trips:
        record["source_key"] = record["source_key"].replace("raw/", "historical/")
    write_landing_files(
        bucket,
        historical_trips + make_metered_trips(200, "2025-03-01", days=31, seed=2),
    )
    source_args = "--landing", bucket, "--zones", zone_csv

    assert flagfall("backfill", *store, *source_args).count("success") == 2
    flagfall("export-bundle", *store, status=1)
    assert "first_champion" in flagfall(
        "retrain", "2025-03", *store, *source_args, "--trees", 2, "--column-sample", 1
    )
    assert json.loads(
        flagfall("sql", "SELECT count(*) AS trips FROM trip_features", *store)
    ) == {"trips": 800}
    flagfall("sql", "DELETE FROM trip_features", *store, status=1)

    request_args = given(
        quote_requests([request_body()]), schemas.QUOTE_REQUESTS_SCHEMA
    )
    flagfall("export-bundle", *store, status=1)
    flagfall("route-stats", *store)
    bundle_path = flagfall("export-bundle", *store)
    flagfall(
        "quote",
        "--bundle",
        bundle_path,
        *request_args,
        "--output",
        tmp_path / "responses",
    )
    assert bundle_path.endswith("/v1")
    assert (
        10
        < spark.read.json(str(tmp_path / "responses")).first().estimated_fare_total
        < 28
    )


def test_audit_schemas_and_missing_months_report_gaps(flagfall, store, bucket):
    write_parquet(
        bucket / make_source_key("2025-01", "historical"),
        [trip()],
        "fare_amount double",
    )
    write_parquet(
        bucket / make_source_key("2025-03", "historical"),
        [trip()],
        "fare_amount double, tip_amount double",
    )
    assert "tip_amount" in flagfall(
        "audit-schemas", *store, "--landing", bucket, status=1
    )
    flagfall(
        "audit-schemas", *store, "--landing", bucket, "--gap", "tip_amount", "2025-01"
    )
    output = flagfall(
        "missing-months", "--landing", bucket, "--as-of", "2025-05-05", "--months", 3
    )
    assert [
        month for month in ("2025-01", "2025-02", "2025-03") if month in output
    ] == ["2025-02"]


def test_undocumented_schema_gap_aborts_training_before_fit(
    flagfall, store, warehouse, bucket, zone_csv, caplog
):
    write_parquet(
        bucket / make_source_key("2024-11", "historical"),
        [trip()],
        "fare_amount double",
    )
    write_parquet(
        bucket / make_source_key("2024-12", "historical"),
        [trip()],
        "fare_amount double, tip_amount double",
    )
    write_landing_files(
        bucket,
        [
            record | {"source_key": make_source_key("2025-04")}
            for record in make_metered_trips(200)
        ],
    )
    retrain_command = (
        "retrain",
        "2025-04",
        *store,
        "--landing",
        bucket,
        "--zones",
        zone_csv,
        "--trees",
        1,
        "--depth",
        1,
    )
    for command in (retrain_command, ("train", *store), ("tune", *store)):
        flagfall(*command, status=1)
    assert caplog.text.count("tip_amount is missing in 2024-11") == 3
    assert not warehouse.registry.revision()
    flagfall(*retrain_command, "--gap", "tip_amount", "2024-11")
    assert warehouse.registry.revision()


def test_applies_redelivered_month_and_monitors_imported_models(
    flagfall, store, warehouse, given, bucket, zone_csv
):
    write_landing_files(bucket, [trip("2025-01-02"), trip("2025-01-20")])
    assert "RecordsWritten" in flagfall(
        "process-month", "2025-01", *store, "--landing", bucket, "--zones", zone_csv
    )
    flagfall("route-stats", *store)

    corrected_trips = [
        trip(f"2025-01-{day}", delivered_at=NOON) for day in ("02", "20", "20")
    ]
    redelivery_args = given(corrected_trips, schemas.REDELIVERED_TRIPS_SCHEMA)
    assert "false" in flagfall("preview-deliveries", *store, *redelivery_args)
    flagfall("apply-deliveries", *store, *redelivery_args)
    assert column(warehouse.features.read(), "season") == ["winter"] * 3
    assert "changed" in flagfall("route-stats", *store, "--changed", "2025-01")

    model_runs = [
        make_model_run(1, 9.5, "1", model_alias="champion"),
        make_model_run(2, model_name="demand"),
    ]
    import_args = given(model_runs, schemas.MODEL_RUNS_SCHEMA)
    flagfall("refresh-forecast", *store, status=1)
    assert flagfall("import-runs", *store, *import_args) == "2 runs imported"
    flagfall("import-runs", *store, *import_args, status=1)
    assert "|2.5" in flagfall("ground-truth", *store)
    assert flagfall("score", *store) == "3 trips scored"
    assert flagfall("refresh-forecast", *store) == "168 zone-hours forecast"


def test_arrival_event_triggers_month_processing(
    flagfall, store, warehouse, given, bucket, zone_csv, tmp_path
):
    write_landing_files(bucket, [trip()])
    assert flagfall("load-zones", *store, "--zones", zone_csv) == "7 zones loaded"
    event_args = given(
        arrival_events([payload(make_source_key("2025-01"))]),
        schemas.ARRIVAL_EVENTS_SCHEMA,
    )
    flagfall(
        "stream-triggers",
        *event_args,
        "--output",
        tmp_path / "triggers",
        "--checkpoint",
        tmp_path / "routing",
    )
    source_args = "--landing", bucket, "--zones", zone_csv
    flagfall(
        "stream-months",
        *store,
        *source_args,
        "--input",
        tmp_path / "triggers",
        "--checkpoint",
        tmp_path / "loading",
    )
    assert warehouse.features.read().count() == 1
