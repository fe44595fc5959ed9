import json

from flagfall.jobs import adhoc
from flagfall.plans import trips
from tests.builders import rows


def test_returns_first_100_rows_in_order(spark):
    tables = {"numbers": spark.range(1000, numPartitions=7)}
    result_df = adhoc.run_queries(
        spark, ["\n  SeLeCt id FROM numbers ORDER BY id % 500 DESC, -id;"], tables
    )
    expected = sorted(range(1000), key=lambda value: (-(value % 500), -value))[:100]
    assert rows(result_df) == [
        (1, row_no, "ok", f'{{"id":{value}}}')
        for row_no, value in enumerate(expected, 1)
    ]
    assert not spark.catalog.tableExists("numbers")


def test_json_preserves_column_order_nulls_accents_and_braces(spark, zones):
    statement = "select zone_name, '{x}' AS `a.b`, nullif(1, 1) nothing FROM zone_lookup WHERE locationid = 4 -- note"
    assert adhoc.answer(spark, statement, {"zone_lookup": zones}).rows == [
        '{"zone_name":"Öster (Old Town)","a.b":"{x}","nothing":null}'
    ]
    assert adhoc.answer(spark, "select '{}' AS empty", {}).rows == ['{"empty":"{}"}']


def test_rejects_non_select_statements_without_parsing(spark):
    statements = [
        "DROP TABLE zone_lookup",
        "WITH a AS (SELECT 1) INSERT INTO b SELECT * FROM a",
        "",
        "nonsense",
    ]
    assert rows(adhoc.run_queries(spark, statements, {})) == [
        (query_no, 0, "refused", None) for query_no in (1, 2, 3, 4)
    ]


def test_stacked_statements_fail_to_parse(spark, zones):
    result = adhoc.answer(
        spark, "SELECT 1; DROP TABLE zone_lookup", {"zone_lookup": zones}
    )
    assert result.status == "error"
    assert "PARSE_SYNTAX_ERROR" in result.reason


def test_runtime_error_does_not_abort_other_queries(spark):
    statements = [
        "SELECT 1 / id FROM range(3)",
        "SELECT 1 WHERE false",
        "SELECT 2 AS a",
    ]
    assert rows(adhoc.run_queries(spark, statements, {})) == [
        (1, 0, "error", None),
        (3, 1, "ok", '{"a":2}'),
    ]


def test_adhoc_plan_exposes_all_feature_columns_and_numbers_result_rows(
    spark, small_dir
):
    features_df = trips.trip_features(spark, small_dir)
    statements = [
        "SELECT * FROM trip_features LIMIT 1",
        "SELECT count(*) AS n FROM trip_features UNION ALL SELECT 2",
        "SELECT total_amount FROM trip_features ORDER BY 1 DESC",
    ]
    results = rows(trips.adhoc_select(spark, small_dir, statements))
    assert [row[:2] for row in results] == [
        (1, 1),
        (2, 1),
        (2, 2),
        *[(3, row_no) for row_no in range(1, 101)],
    ]
    sample_row, count_row, literal_row, *top_amount_rows = (
        json.loads(row_json) for *_, row_json in results
    )
    assert list(sample_row) == features_df.columns
    assert {"processed_year", "processing_month"} <= set(sample_row)
    assert (count_row, literal_row) == ({"n": features_df.count()}, {"n": 2})
    assert [(row["total_amount"],) for row in top_amount_rows] == rows(
        features_df, "total_amount"
    )[:-101:-1]
