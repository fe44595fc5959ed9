"""Ad hoc SQL queries over the published tables.

Only statements starting with ``select`` are run, so queries cannot modify tables. This guards against
accidents but is not access control: a query can still read anything the session can.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Literal, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from flagfall.concurrency import run_concurrently
from flagfall.errors import summarize_error
from flagfall.functions.numbers import quote_identifier
from flagfall.sources.scratch import create_small_df

log = logging.getLogger(__name__)

MAX_ROWS = 100


class QueryResult(NamedTuple):
    status: Literal["ok", "refused", "error"]
    rows: Sequence[str] = ()
    """One JSON object per row."""
    reason: str | None = None


def answer(
    spark: SparkSession,
    statement: str,
    tables: Mapping[str, DataFrame],
    max_rows: int = MAX_ROWS,
) -> QueryResult:
    """Run a statement and return its first ``max_rows`` rows in order, or the reason it was refused or failed.

    ``tables`` are exposed under their short names as CTEs, so no temporary views are left in the session.
    """
    if not statement.strip().lower().startswith("select"):
        return QueryResult(
            "refused", reason="Only statements that begin with SELECT are run."
        )
    table_bindings = {f"table{index}": df for index, df in enumerate(tables.values())}
    ctes = ", ".join(
        f"{quote_identifier(name)} AS (SELECT * FROM {{table{index}}})"
        for index, name in enumerate(tables)
    )
    query = (
        f"WITH {ctes} " + statement.replace("{", "{{").replace("}", "}}")
        if tables
        else statement
    )
    try:
        row_json = to_json(struct("*"), {"ignoreNullFields": "false"})
        result_df = spark.sql(query, **table_bindings).limit(max_rows).select(row_json)
        return QueryResult("ok", [row for (row,) in result_df.collect()])
    except (PySparkException, Py4JJavaError) as error:
        return QueryResult("error", reason=summarize_error(error))


def run_queries(
    spark: SparkSession, statements: Sequence[str], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run statements concurrently and return their rows, with statements and rows numbered from 1.

    A refused or failed statement produces a single row numbered 0 and does not affect the others.
    """
    records = []
    results = run_concurrently(
        spark, *[partial(answer, spark, statement, tables) for statement in statements]
    )
    for statement_no, (status, rows, reason) in enumerate(results, start=1):
        if reason:
            log.warning("Statement %d has no answer: %s", statement_no, reason)
        numbered_rows = enumerate(rows, start=1) if status == "ok" else [(0, None)]
        records += [
            {
                "statement_no": statement_no,
                "row_no": row_no,
                "status": status,
                "row_json": row,
            }
            for row_no, row in numbered_rows
        ]
    return create_small_df(
        spark, records, "statement_no int, row_no int, status string, row_json string"
    )
