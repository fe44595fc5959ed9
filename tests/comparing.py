"""Helpers for comparing Spark results with each other and with DuckDB, ignoring row order."""

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from flagfall.sources.inputs import INPUT_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in an in-process DuckDB with the input tables registered as views."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    exact_columns = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    rounded_columns = [
        column.cast(pa.float32(), safe=False)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {
            str(position): column
            for position, column in enumerate(exact_columns + rounded_columns)
        }
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, including duplicates. Floats use a tolerance for summation order."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in expected.column_names:
        actual_column = actual[name]
        expected_column = expected[name]
        if pa.types.is_floating(expected_column.type):
            matches = np.isclose(
                actual_column.to_numpy(),
                expected_column.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
            )
        else:
            matches = (
                pc.equal(actual_column, expected_column).fill_null(False).to_numpy()
            )
        mismatches = np.flatnonzero(
            ~(
                matches
                | pc.and_(actual_column.is_null(), expected_column.is_null()).to_numpy()
            )
        )
        first_mismatch = mismatches[:1]
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows: {actual.take(first_mismatch).to_pylist()} "
            f"instead of {expected.take(first_mismatch).to_pylist()}"
        )


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextmanager
def partitioned_writes(spark: SparkSession) -> Iterator[list[bool]]:
    """Yield a list that is populated on exit with whether each partitioned write in the block included a sort.

    The concurrent writer limit is reset to Spark's default on entry.
    """

    def get_recent_plans() -> dict[int, str]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        store = spark._jsparkSession.sharedState().statusStore()
        executions = store.executionsList(max(store.executionsCount() - 100, 0), 100)
        return {
            execution.executionId(): execution.physicalPlanDescription()
            for execution in map(executions.apply, range(executions.size()))
        }

    spark.conf.unset("spark.sql.maxConcurrentOutputFileWriters")
    previous_plans = get_recent_plans()
    sort_flags = []
    yield sort_flags
    write_plans = [
        plan
        for execution_id, plan in get_recent_plans().items()
        if execution_id not in previous_plans and "__partition_columns" in plan
    ]
    sort_flags += [
        bool(re.search(r"WriteFiles \(\d+\)\n\W*Sort ", plan)) for plan in write_plans
    ]
