import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flagfall.llm import plans, plans_sql
from tests.comparing import assert_same_rows

SQL_EQUIVALENTS = {
    plans.near_duplicates: plans_sql.NEAR_DUPLICATE_GROUPS_SQL,
    plans.deduplicated_lines: plans_sql.TEXTS_WITHOUT_RECURRING_LINES_SQL,
}


@pytest.mark.parametrize("plan", SQL_EQUIVALENTS, ids=lambda plan: plan.__name__)
def test_plan_matches_equivalent_sql(spark, small_dir, tmp_path, plan):
    source_table = pq.read_table(f"{small_dir}/documents.parquet")
    texts = [
        None,
        "",
        " \n",
        "One",
        "one ",
        *(f"page {i} of 9\n{i} 9" for i in range(5)),
    ]
    edge_cases = pa.Table.from_pylist(
        [{"doc_id": -i, "text": text} for i, text in enumerate(texts, 1)],
        source_table.schema,
    )
    pq.write_table(
        pa.concat_tables([source_table, edge_cases]), tmp_path / "documents.parquet"
    )
    with duckdb.connect() as connection:
        connection.read_parquet(str(tmp_path / "documents.parquet")).create_view(
            "documents"
        )
        assert_same_rows(
            plan(spark, str(tmp_path)),
            connection.sql(SQL_EQUIVALENTS[plan]).to_arrow_table(),
        )
