from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from flagfall.errors import JobError
from flagfall.functions.keys import in_source_month
from flagfall.schemas import Month
from flagfall.sources import scratch
from flagfall.sources.keyed_table import KeyedTable
from flagfall.sources.month_table import MonthTable
from flagfall.sources.scratch import create_small_df
from tests.builders import column, rows
from tests.comparing import get_physical_plan

JANUARY = Month.of(2025, 1)
FEBRUARY = Month.of(2025, 2)


@pytest.fixture
def table(warehouse):
    return warehouse.month_table("amounts")


def amounts(spark, month, *values, schema="amount bigint"):
    column_name = schema.split()[0]
    records = [
        {
            column_name: value,
            "processed_year": month.year,
            "processing_month": month.month,
        }
        for value in values
    ]
    return create_small_df(
        spark, records, f"{schema}, processed_year string, processing_month string"
    )


def list_partition_files(table, month):
    return set(Path(table.path).glob(f"*={month.year}/*={month.month}/part-*"))


def test_replace_months_preserves_other_partitions_and_leading_zeros(spark, table):
    table.replace_all(amounts(spark, JANUARY, 1).union(amounts(spark, FEBRUARY, 2, 2)))
    january_files = list_partition_files(table, JANUARY)
    for _ in range(2):
        table.replace_months(amounts(spark, FEBRUARY, 3), [FEBRUARY])
    assert rows(table.read()) == [(1, "2025", "01"), (3, "2025", "02")]
    assert list_partition_files(table, JANUARY) == january_files
    assert "PartitionFilters" in get_physical_plan(
        table.read().filter(in_source_month(JANUARY))
    )


def test_replace_months_with_empty_input_clears_partition(spark, table):
    table.replace_all(amounts(spark, JANUARY, 1))
    table.replace_months(amounts(spark, JANUARY), [JANUARY, FEBRUARY])
    assert table.read().isEmpty()


def test_new_column_is_null_in_older_partitions_for_direct_and_catalog_reads(
    spark, warehouse, table
):
    table.replace_months(amounts(spark, JANUARY, 1))
    warehouse.register("amounts")
    table.replace_months(
        amounts(spark, FEBRUARY, 2.0, schema="amount double").withColumn(
            "fee", lit(0.75)
        )
    )
    warehouse.register("amounts")
    for stored_df in (table.read(), spark.table(warehouse.catalog_name("amounts"))):
        assert rows(stored_df, "processing_month", "amount", "fee") == [
            ("01", 1, None),
            ("02", 2, 0.75),
        ]
        assert dict(stored_df.dtypes)["amount"] == "bigint"


def test_lossy_cast_fails_write_and_preserves_partition(spark, table):
    table.replace_months(amounts(spark, JANUARY, 1))
    with pytest.raises(PySparkException, match="1.5 does not fit a bigint"):
        table.replace_months(
            amounts(spark, JANUARY, 7.0, 1.5, schema="amount double").repartition(2),
            [JANUARY],
        )
    assert column(table.read(), "amount") == [1]


def test_retry_completes_partial_append_without_duplicates(spark, table, monkeypatch):
    new_df = amounts(spark, JANUARY, 2).union(amounts(spark, FEBRUARY, 3))
    original_append = MonthTable._append
    table.append_once(amounts(spark, JANUARY, 1), [JANUARY], "first")

    def append_one_row_and_fail(self, df):
        original_append(self, df.filter("amount = 2"))
        raise ConnectionError("made up: storage goes away")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(MonthTable, "_append", append_one_row_and_fail)
        table.append_once(new_df, [JANUARY, FEBRUARY], "second")
    for _ in range(2):
        table.append_once(new_df, [JANUARY, FEBRUARY], "second")
    assert column(table.read(), "amount") == [1, 2, 3]


def test_replace_sources_preserves_other_sources_after_interrupted_swap(
    spark, table, monkeypatch
):
    def replace_source(source_key, amount, token):
        new_df = amounts(spark, JANUARY, amount).withColumn(
            "source_key", lit(source_key)
        )
        table.replace_sources(new_df, {source_key: JANUARY}, token)

    def clear_partition_and_fail(*_):
        table.empty_month(JANUARY)
        raise ConnectionError(
            "made up: the old month is gone and the new one not yet there"
        )

    replace_source("a", 1, "first")
    original_files = list_partition_files(table, JANUARY)
    replace_source("b", 2, "second")
    assert original_files < list_partition_files(table, JANUARY)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(MonthTable, "replace_months", clear_partition_and_fail)
        replace_source("b", 3, "third")
    replace_source("b", 3, "third")
    assert rows(table.read(), "source_key", "amount") == [("a", 1), ("b", 3)]


def test_upsert_rewrites_only_affected_partitions_and_recovers_from_interrupted_swap(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(
        spark, str(tmp_path / "counts"), "id int, n int", ("id",), "id DIV 10"
    )

    def make_updates_df(counts):
        return create_small_df(
            spark, [{"id": key, "n": n} for key, n in counts.items()], table.schema
        )

    def clear_partition_and_fail(*_):
        make_updates_df({}).write.mode("overwrite").parquet(f"{table.path}/part=0")
        raise ConnectionError(
            "made up: the old partition is gone and the new one not yet there"
        )

    assert table.read().isEmpty()
    table.upsert(make_updates_df({1: 1, 2: 1, 11: 1}), "first")
    original_files = set((tmp_path / "counts" / "part=1").iterdir())
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(KeyedTable, "_publish", clear_partition_and_fail)
        table.upsert(make_updates_df({2: 5, 3: 1}), "second")
    table.upsert(make_updates_df({2: 5, 3: 1}), "second")
    assert rows(table.read()) == [(1, 1), (2, 5), (3, 1), (11, 1)]
    assert set((tmp_path / "counts" / "part=1").iterdir()) == original_files


def test_materialize_writes_to_session_checkpoint_dir(spark):
    file, *_ = scratch.materialize(spark.range(3)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cluster_without_checkpoint_dir_raises_instead_of_using_local_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
