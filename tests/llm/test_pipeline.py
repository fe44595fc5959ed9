from collections import Counter

from pyspark.sql.functions import lit

import corpus_pipeline
from flagfall.llm.tables import materialize_and_cleanup
from tests.llm import corpus
from tests.llm.corpus import collect_row_counts, documents, make_sentence


def test_each_stage_removes_expected_rows_and_passes_edge_cases_through(
    spark, tmp_path
):
    item = make_sentence("item", 30)
    documents(spark, [(1, item)]).withColumnRenamed("doc_id", "item_id").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    rows = [
        (i, f"{make_sentence(i, 60)}\nSeen {i} times today", "xx", "web")
        for i in range(6)
    ]
    rows += [
        (10, None),
        (11, ""),
        (12, "1 + 2"),
        (13, "Seen 13 times today"),
        (14, make_sentence(3, 61)),
    ]
    rows += [
        (15, f"{make_sentence(15, 40)} {item}"),
        (None, make_sentence("no id", 9)),
        *[(16, make_sentence(16, 40_000))] * 2,
    ]
    # Synthetic document containing an invalid UTF-8 byte.
    invalid_utf8_df = documents(spark, [(17, "")]).withColumn(
        "text", lit(b"caf\xe9 au lait").cast("string")
    )
    docs_df = corpus.with_clashing_columns(
        documents(spark, rows).union(invalid_utf8_df), "lang_pred", "n_dropped_lines"
    )

    removed_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize_and_cleanup(
            stage(spark, docs_df, str(tmp_path))
        )
        assert docs_df.dtypes == input_df.dtypes
        removed_ids.append(
            sorted(
                doc_id
                for (doc_id,) in collect_row_counts(input_df, "doc_id")
                - collect_row_counts(docs_df, "doc_id")
            )
        )
    assert removed_ids == [[10, 11, 12], [13], [14, 16], [15]]
    expected_texts = [rows[0][1], *(make_sentence(i, 60) for i in range(1, 6))]
    assert collect_row_counts(
        docs_df.filter("doc_id < 6"), "text", "n_chars", "kept"
    ) == Counter((t, len(t), "mine") for t in expected_texts)

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    assert collect_row_counts(
        packed_df.filter("start = 0"), "doc_id"
    ) == collect_row_counts(docs_df, "doc_id")


def test_near_duplicates_are_fully_removed_after_boilerplate_removal(spark):
    near_duplicates = list(enumerate(corpus.make_near_duplicates(10)))
    docs_df = materialize_and_cleanup(
        corpus_pipeline.drop_boilerplate(spark, documents(spark, near_duplicates), "")
    )
    assert collect_row_counts(
        corpus_pipeline.drop_near_duplicates(spark, docs_df, ""), "doc_id", "text"
    ) == Counter(near_duplicates[:1])


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    documents(spark, []).withColumnRenamed("doc_id", "item_id").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
