from flagfall.llm.tasks import BATCH_BYTES, map_partitions


def test_map_partitions_limits_batch_size_for_long_texts(spark):
    texts_df = spark.range(300, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    batch_sizes = map_partitions(
        texts_df,
        lambda batches: ({"size": [batch.nbytes]} for batch in batches),
        "size bigint",
    )
    batch_sizes = [size for (size,) in batch_sizes.collect()]
    assert sum(batch_sizes) >= 300 * 100_000
    assert max(batch_sizes) <= BATCH_BYTES + 101_000
