"""Streaming tests that restart each query and replay its micro-batches to simulate a crash before commit."""

import shutil
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from flagfall import schemas
from flagfall.jobs import ingest, maintenance
from flagfall.models.ensemble import SavedModel
from flagfall.operators.quoting import Quoter
from flagfall.operators.scoring import compute_error_by_month, score
from flagfall.sources.keyed_table import KeyedTable
from flagfall.streaming import messages, trips
from flagfall.streaming.runtime import STATE_STORE_SETTINGS, StreamRun
from tests.builders import (
    arrival_events,
    at,
    make_clean_df,
    make_features_df,
    make_source_key,
    write_landing_files,
    make_metered_trips,
    make_model_run,
    payload,
    quote_requests,
    request_body,
    rows,
    make_model_runs_df,
    make_stump,
    trip,
    write_parquet,
)
from tests.comparing import assert_same_rows


@pytest.fixture
def run_and_replay(tmp_path):
    """Run a stream over the available input, then rerun it from a checkpoint that lacks the last commit."""
    checkpoint_ids = count()
    checkpoints = [tmp_path / f"checkpoint-{next(checkpoint_ids)}"]

    def run(start_query):
        start_query(StreamRun(str(checkpoints[-1]))).awaitTermination()
        commits_dir = checkpoints[-1] / "commits"
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))

        def ignore_last_commit(directory, _):
            return (
                [str(last_batch_id), f".{last_batch_id}.crc"]
                if str(directory) == str(commits_dir)
                else []
            )

        checkpoints.append(
            shutil.copytree(
                checkpoints[-1],
                tmp_path / f"checkpoint-{next(checkpoint_ids)}",
                ignore=ignore_last_commit,
            )
        )
        replay_query = start_query(StreamRun(str(checkpoints[-1])))
        replay_query.awaitTermination()
        assert replay_query.recentProgress[0].batchId == last_batch_id

    return run


@pytest.fixture
def feed(spark, tmp_path, run_and_replay):
    """Send batches of records through a stream, with a replay and a restart after each."""

    def send_batches(schema, batches, start_query):
        for batch_index, records in enumerate(batches):
            write_parquet(
                tmp_path / "inbox" / f"{batch_index}.parquet", records, schema
            )
            run_and_replay(
                lambda config: start_query(
                    spark.readStream.schema(schema).parquet(str(tmp_path / "inbox")),
                    config,
                )
            )

    return send_batches


@pytest.fixture(scope="module")
def model(spark):
    return SavedModel.first_of(
        make_model_runs_df(
            spark, make_model_run(1, 0.0, nodes=make_stump(0, 5.0, 11.0, 25.0))
        )
    )


def test_ingests_landed_files_once_and_ignores_unrelated_files(
    spark, warehouse, landing, bucket, zones, run_and_replay
):
    first_batch = [trip(), trip(), trip(seconds=0)]
    second_batch = [
        trip("2024-12-31", source_key=make_source_key("2025-01", suffix=" b")),
        trip("2025-02-05"),
    ]
    ignored_keys = [
        make_source_key("2025-01", "historical"),
        "raw/year=2025/month=01/shuttles.parquet",
        "raw/yellow_tripdata.parquet",
    ]
    write_landing_files(bucket, [trip(source_key=key) for key in ignored_keys])
    (bucket / "raw/year=2025/month=01/notes.parquet").write_text("made up: not Parquet")
    for batch in (first_batch, second_batch):
        write_landing_files(bucket, batch)
        run_and_replay(
            lambda config: trips.ingest_landed_files(warehouse, landing, zones, config)
        )
    expected_df = make_features_df(spark, first_batch + second_batch)
    assert_same_rows(
        warehouse.features.read().select(*expected_df.columns), expected_df
    )


def test_stream_and_monthly_job_store_each_row_once_in_either_order(
    spark, warehouse, landing, bucket, zones, zone_csv, run_and_replay
):
    def assert_features_match(records):
        expected_df = make_features_df(spark, records)
        assert_same_rows(
            warehouse.features.read().select(*expected_df.columns), expected_df
        )

    january = [
        trip(),
        trip(),
        trip(source_key=make_source_key("2025-01", "historical")),
    ]
    february = [trip("2025-02-05")]
    write_landing_files(bucket, january + february)
    ingest.process_month(
        warehouse, landing, schemas.Month.of(2025, 1), zone_csv, ["raw", "historical"]
    )
    run_and_replay(
        lambda config: trips.ingest_landed_files(warehouse, landing, zones, config)
    )
    assert_features_match(january + february)
    ingest.process_month(warehouse, landing, schemas.Month.of(2025, 2), zone_csv)
    assert_features_match(january + february)


def test_streaming_ingest_handles_type_drift_and_new_columns(
    warehouse, landing, bucket, zones, tmp_path
):
    config = StreamRun(str(tmp_path / "checkpoint"))
    write_landing_files(bucket, [trip()])
    trips.ingest_landed_files(warehouse, landing, zones, config).awaitTermination()
    drifted_schema = (
        schemas.TRIP_FILE_SCHEMA.replace(
            "passenger_count bigint", "passenger_count double"
        )
        + ", night_fee double"
    )
    write_parquet(
        bucket / make_source_key("2025-01", suffix="_b"),
        [trip(passenger_count=2.0, night_fee=0.5)],
        drifted_schema,
    )
    trips.ingest_landed_files(warehouse, landing, zones, config).awaitTermination()
    assert rows(warehouse.features.read(), "passenger_count", "night_fee") == [
        (1, None),
        (2, 0.5),
    ]


def test_late_trips_are_counted_by_event_time_after_future_dated_trip(warehouse, feed):
    batches = [
        [trip(), trip(), trip("2091-01-01"), trip("2025-06-01")],
        [trip(), trip(seconds=0), trip("2001-01-01")],
    ]
    feed(
        schemas.RAW_TRIPS_SCHEMA,
        batches,
        lambda raw_df, config: trips.maintain_hourly_demand(warehouse, raw_df, config),
    )
    assert rows(trips.demand_table(warehouse).read(), "ts", "trips") == [
        (at("2001-01-01"), 1),
        (at("2025-01-15 12:00"), 3),
        (at("2025-06-01"), 1),
        (at("2091-01-01"), 1),
    ]


def test_stream_recovers_counts_after_publish_failure(
    spark, warehouse, tmp_path, monkeypatch
):
    def send_batch(batch_index):
        write_parquet(
            tmp_path / "inbox" / f"{batch_index}.parquet",
            [trip()],
            schemas.RAW_TRIPS_SCHEMA,
        )
        raw_df = spark.readStream.schema(schemas.RAW_TRIPS_SCHEMA).parquet(
            str(tmp_path / "inbox")
        )
        trips.maintain_hourly_demand(
            warehouse, raw_df, StreamRun(str(tmp_path / "checkpoint"))
        ).awaitTermination()

    def fail_publish(*_):
        raise ConnectionError("made up: storage goes away")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "_publish", fail_publish)
        send_batch(1)
    send_batch(2)
    assert rows(trips.demand_table(warehouse).read(), "trips") == [(2,)]


def test_streaming_champion_error_matches_batch_result(
    spark, warehouse, zones, model, feed
):
    records = [
        *make_metered_trips(60),
        trip(tip_amount=None),
        trip(source_key="legacy/a.parquet"),
    ]
    batches = [records[:40], records[30:]]
    feed(
        schemas.RAW_TRIPS_SCHEMA,
        batches,
        lambda raw_df, config: trips.maintain_champion_error(
            warehouse, raw_df, zones, model, config
        ),
    )
    expected_df = compute_error_by_month(
        score(make_features_df(spark, batches[0] + batches[1]), model)
    )
    assert_same_rows(trips.champion_error_table(warehouse).read(), expected_df)


def test_keeps_latest_delivery_across_out_of_order_batches(spark, warehouse, feed):
    def make_redelivered_trip(month, delivery_day, zone, **overrides):
        return trip(
            f"2025-{month}-10",
            route=(zone, 1),
            delivered_at=at(f"2025-06-{delivery_day}"),
            **overrides,
        )

    table = warehouse.month_table("trips")
    table.replace_all(
        make_clean_df(
            spark,
            [trip(f"2025-{month}-10", route=(9, 1)) for month in ("01", "02", "03")],
        )
    )
    batches = [
        [make_redelivered_trip("01", 20, 1), make_redelivered_trip("02", 10, 2)],
        [
            make_redelivered_trip("01", 20, 1),
            make_redelivered_trip("01", 10, 3),
            make_redelivered_trip("02", 20, 4, passenger_count=None),
        ],
        [
            make_redelivered_trip("01", 10, 5),
            make_redelivered_trip("02", 10, 6),
            make_redelivered_trip("04", 10, 7),
        ],
    ]
    feed(
        schemas.REDELIVERED_TRIPS_SCHEMA,
        batches,
        lambda redelivered_df, config: trips.apply_redeliveries(
            table, redelivered_df, config
        ),
    )
    assert rows(maintenance.compute_control_totals(table)) == [
        ("2025-01", 1, 2, 24.0, at("2025-06-20")),
        ("2025-03", 9, 1, 12.0, None),
        ("2025-04", 7, 1, 12.0, at("2025-06-10")),
    ]


def test_each_qualifying_event_triggers_once(spark, tmp_path, feed):
    events = arrival_events(
        [payload(make_source_key("2025-01")), "{", payload(make_source_key("2025-01"))]
    )
    batches = [events[:2] * 2, events]
    output_path = str(tmp_path / "out")
    feed(
        schemas.ARRIVAL_EVENTS_SCHEMA,
        batches,
        lambda events_df, config: messages.emit_job_triggers(
            events_df, output_path, config
        ),
    )
    assert rows(spark.read.parquet(output_path).drop("received_at")) == [
        (event_id, "trip-lake", make_source_key("2025-01"), "2025", "01")
        for event_id in ("event-000", "event-002")
    ]
    assert not any(spark.conf.get(name, None) for name in STATE_STORE_SETTINGS)


def test_trigger_reloads_overwritten_file_and_recovers_failed_month(
    warehouse, landing, bucket, zone_csv, feed
):
    def make_triggers(*months):
        return [{"source_year": "2025", "source_month": month} for month in months]

    def generate_batches():
        write_landing_files(bucket, [trip("2025-01-05"), trip("2025-02-05")])
        yield make_triggers("01", "01", "02", "03", "13")
        write_landing_files(
            bucket, [trip("2025-01-06"), trip("2025-01-07"), trip("2025-03-05")]
        )
        yield make_triggers("01", "03")

    feed(
        messages.JOB_TRIGGER_SCHEMA,
        generate_batches(),
        partial(messages.process_triggered_months, warehouse, landing, zone_csv),
    )
    assert rows(
        messages.month_status_table(warehouse).read(),
        "year_month",
        "status",
        "final_records",
    ) == [
        ("2025-01", "success", 2),
        ("2025-02", "success", 1),
        ("2025-03", "success", 1),
        ("2025-13", "failed", None),
    ]


def test_each_request_is_answered_once(spark, tmp_path, zones, model, feed):
    quoter = Quoter.from_history(model, make_clean_df(spark, [trip()]), zones)
    output_path = str(tmp_path / "out")
    requests = quote_requests([request_body(), "{", request_body(passenger_count=2)])
    batches = [requests[:2] * 2, requests]
    feed(
        schemas.QUOTE_REQUESTS_SCHEMA,
        batches,
        lambda requests_df, config: messages.answer_quote_requests(
            requests_df, quoter, output_path, config
        ),
    )
    assert rows(spark.read.parquet(output_path).drop("received_at")) == [
        (0, None, 11.0, "USD"),
        (1, "invalid_json", None, None),
        (2, None, 11.0, "USD"),
    ]
