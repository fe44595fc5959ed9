"""Tests that tasks write partitioned tables without buffering and sorting their rows."""

import pyarrow.parquet as pq

from flagfall.sources import files
from tests.comparing import partitioned_writes


def test_concurrent_writers_write_partitions_without_sorting(spark, tmp_path):
    numbers_df = spark.range(0, 90, numPartitions=1).selectExpr("id", "id % 3 AS part")
    with partitioned_writes(spark) as sort_flags:
        files.partition_with_concurrent_writers(
            spark, numbers_df.write, "part"
        ).parquet(str(tmp_path / "numbers"))
    assert sort_flags == [False]
    ids_per_file = [
        pq.read_table(file)["id"].to_pylist()
        for file in sorted(tmp_path.glob("numbers/*/part-*"))
    ]
    assert ids_per_file == [list(range(partition, 90, 3)) for partition in range(3)]


def test_session_writer_limit_is_preserved_and_excess_partitions_lose_no_rows(
    spark, tmp_path, configure
):
    configure(files.MAX_OPEN_FILES_SETTING, 2)
    numbers_df = spark.range(0, 90, numPartitions=1).selectExpr(
        "id", "int(id % 5) AS part"
    )
    files.partition_with_concurrent_writers(spark, numbers_df.write, "part").parquet(
        str(tmp_path / "numbers")
    )
    assert spark.conf.get(files.MAX_OPEN_FILES_SETTING) == "2"
    assert (
        sorted(spark.read.parquet(str(tmp_path / "numbers")).collect())
        == numbers_df.collect()
    )
