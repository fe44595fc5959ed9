from pathlib import Path

import pytest

from flagfall.errors import EmptyInputError, JobError, UnreadableFileError
from flagfall.jobs import ingest
from flagfall.schemas import TRIP_FILE_SCHEMA, Month
from flagfall.sources import footers
from flagfall.sources.landing import Landing
from flagfall.sources.warehouse import Warehouse
from tests.builders import (
    column,
    make_features_df,
    make_source_key,
    write_landing_files,
    rows,
    trip,
    write_parquet,
)
from tests.comparing import assert_same_rows

JANUARY = Month.of(2025, 1)


def historical(year_month, suffix="", **overrides):
    return trip(
        f"{year_month}-10",
        source_key=make_source_key(year_month, "historical", suffix),
        **overrides,
    )


def test_process_month_loads_all_files_and_overwrites_only_its_partition(
    spark, warehouse, landing, bucket, zone_csv
):
    late_trip = trip(
        "2024-11-30",
        source_key="historical/year=2025/month=01/late [1] a+b 100% ó.parquet",
    )
    january_trips = [trip(), trip(), trip(seconds=0), late_trip]
    warehouse.features.replace_all(
        make_features_df(spark, [trip(route=(4, 4)), trip("2025-02-05")])
    )
    write_landing_files(
        bucket,
        [*january_trips, trip("2025-02-06"), trip("2025-02-07"), historical("2025-03")],
    )
    (bucket / (make_source_key("2025-01") + ".crc")).write_text("made up: a checksum")
    for _ in range(2):
        stored_df = ingest.process_month(
            warehouse,
            landing,
            JANUARY,
            zone_csv,
            [make_source_key("2025-01"), "historical"],
        )

    expected_df = make_features_df(spark, january_trips)
    assert_same_rows(stored_df.select(*expected_df.columns), expected_df)
    assert stored_df.select("processed_timestamp").dropna().distinct().count() == 1
    assert column(
        spark.table(warehouse.catalog_name("trip_features")), "processing_month"
    ) == ["01"] * 3 + ["02"]
    metrics = dict(
        rows(warehouse.table("processing_metrics"), "metric_name", "metric_value")
    )
    assert (
        metrics["InitialRecords"],
        metrics["RecordsWritten"],
        metrics["DataQualityPercent"],
    ) == (4, 3, 75)
    assert (
        spark.read.json(warehouse.path("processing_logs", "success", "*")).count() == 4
    )


def test_process_month_lists_and_registers_only_its_partition(
    spark, warehouse, landing, bucket, zone_csv, monkeypatch
):
    write_landing_files(bucket, [trip(), trip("2025-02-05"), trip("2025-03-05")])
    ingest.process_month(warehouse, landing, Month.of(2025, 2), zone_csv)
    listed_paths = []
    original_parquet_uris = footers.parquet_uris
    monkeypatch.setattr(
        footers,
        "parquet_uris",
        lambda *args: listed_paths.extend(args[1]) or original_parquet_uris(*args),
    )
    monkeypatch.delattr(type(spark.catalog), "recoverPartitions")
    assert spark.table(warehouse.catalog_name("trip_features")).count() == 1
    ingest.process_month(warehouse, landing, JANUARY, zone_csv)
    assert listed_paths == [f"{bucket}/raw/year=2025/month=01"]
    assert column(
        spark.table(warehouse.catalog_name("trip_features")), "processing_month"
    ) == ["01", "02"]


def test_files_with_same_schema_are_summarized_and_read_by_directory(landing, bucket):
    write_landing_files(
        bucket,
        [
            trip(source_key=make_source_key("2025-01", suffix=f"_{index}"))
            for index in range(5)
        ],
    )
    (summary,) = landing.summarize(landing.month_locations("raw", [JANUARY]))
    assert (summary.month, summary.row_count, summary.paths) == (
        JANUARY,
        5,
        [f"{bucket}/raw/year=2025/month=01"],
    )


def test_process_month_handles_schema_drift_in_columns_types_and_case(
    warehouse, landing, bucket, zone_csv
):
    drifted_schema = TRIP_FILE_SCHEMA.replace(
        "passenger_count bigint", "passenger_count double"
    ).replace("airport", "Airport")
    write_parquet(
        bucket / make_source_key("2025-01"),
        [
            trip(passenger_count=count, Airport_fee=1.75, RateCode=2)
            for count in (2.0, 2.5, float("nan"))
        ],
        f"{drifted_schema}, RateCode int",
    )
    narrow_schema = (
        TRIP_FILE_SCHEMA.replace("bigint", "int")
        .replace(", airport_fee double", "")
        .replace(" tolls_amount double,", "")
    )
    write_parquet(
        bucket / make_source_key("2025-01", suffix="_b") / "part-0.parquet",
        [trip()],
        narrow_schema,
    )
    write_landing_files(
        bucket, [trip(source_key=make_source_key("2025-01", "staging"))]
    )
    stored_df = ingest.process_month(warehouse, landing, JANUARY, zone_csv)
    assert rows(
        stored_df,
        "source_key",
        "passenger_count",
        "airport_fee",
        "ratecode",
        "tolls_amount",
    ) == [
        (make_source_key("2025-01"), 2, 1.75, 2, 0.0),
        (make_source_key("2025-01", suffix="_b"), 1, None, None, None),
    ]


def test_empty_or_unreadable_month_raises_and_writes_nothing(
    warehouse, landing, bucket, zone_csv
):
    with pytest.raises(EmptyInputError):
        ingest.process_month(warehouse, landing, JANUARY, zone_csv)
    write_parquet(bucket / make_source_key("2025-01"), [])
    with pytest.raises(EmptyInputError):
        ingest.process_month(warehouse, landing, JANUARY, zone_csv)
    write_landing_files(bucket, [trip()])
    (bucket / make_source_key("2025-01", suffix="_b")).touch()
    with pytest.raises(UnreadableFileError, match="2025-01_b.parquet"):
        ingest.process_month(warehouse, landing, JANUARY, zone_csv)
    assert not list(Path(warehouse.root).iterdir())


def test_backfill_isolates_failed_months_and_retries_them_on_rerun(
    warehouse, landing, bucket, zone_csv
):
    readable_trips = [
        historical("2025-01"),
        historical("2025-01", "_b"),
        historical("2025-02", seconds=0),
        historical("2025-07"),
    ]
    write_landing_files(
        bucket,
        [
            *readable_trips,
            historical("2025-04"),
            historical("2025-05"),
            trip("2025-01-20"),
        ],
    )
    write_parquet(bucket / make_source_key("2025-03", "historical"), [])
    (bucket / "historical/year=2025/month=06").mkdir()
    # Simulate corruption: April has a non-Parquet file, and May's file has a valid footer but corrupt pages.
    (bucket / make_source_key("2025-04", "historical", "_b")).write_text("not Parquet")
    may_path = bucket / make_source_key("2025-05", "historical")
    may_path.write_bytes(b"PAR1" + b"\xff" * 300 + may_path.read_bytes()[304:])

    status_df = ingest.backfill_months(warehouse, landing, zone_csv)
    assert rows(status_df.drop("error")) == [
        ("2025-01", "success", 2, 2),
        ("2025-02", "success", 1, 0),
        *[(f"2025-0{month}", "failed", None, None) for month in (3, 4, 5, 6)],
        ("2025-07", "success", 1, 1),
    ]
    assert all(
        bool(row.error) == (row.status == "failed") for row in status_df.collect()
    )
    assert column(warehouse.features.read(), "processing_month") == ["01", "01", "07"]

    write_landing_files(bucket, [historical("2025-05")])
    assert (
        ingest.backfill_months(warehouse, landing, zone_csv)
        .filter("status = 'success'")
        .count()
        == 4
    )
    assert column(warehouse.features.read(), "processing_month") == [
        "01",
        "01",
        "05",
        "07",
    ]


def test_bucket_and_warehouse_support_hadoop_only_filesystems(
    spark, bucket, tmp_path, zone_csv
):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.fleet.link./data", tmp_path.as_uri())
    warehouse = Warehouse(spark, "viewfs://fleet/data/warehouse", "mounted")
    landing = Landing(spark, f"viewfs://fleet/data/{bucket.name}")
    write_landing_files(
        bucket, [historical("2025-01"), historical("2025-02"), historical("2025-03")]
    )
    (bucket / make_source_key("2025-02", "historical", "_b")).touch()
    (bucket / make_source_key("2025-03", "historical", "_b")).write_text(
        "made up: not Parquet"
    )
    assert column(ingest.backfill_months(warehouse, landing, zone_csv), "status") == [
        "failed",
        "failed",
        "success",
    ]
    assert column(warehouse.features.read(), "source_key") == [
        make_source_key("2025-01", "historical")
    ]


def test_zone_lookup_preserves_special_characters_and_is_unchanged_by_invalid_csv(
    spark, warehouse, tmp_path
):
    path = tmp_path / "zones.csv"
    lines = [
        "LocationID,Borough,Zone,service_zone",
        '1," Añó ","The ""Spindle"", \\\nLower",""',
        "2,,N/A,Core",
    ]
    path.write_text("\n".join(lines), "utf-8")
    expected = [
        (1, " Añó ", 'The "Spindle", \\\nLower', None),
        (2, None, "N/A", "Core"),
    ]
    for _ in range(2):
        assert rows(ingest.load_zone_lookup(warehouse, str(path))) == expected
    path.write_text("LocationID,Borough,Zone,service_zone\n1,a,b,c\n1,d,e,f\n")
    with pytest.raises(JobError, match="unique"):
        ingest.load_zone_lookup(warehouse, str(path))
    assert rows(spark.table(warehouse.catalog_name("zone_lookup"))) == expected
