"""A Parquet table with one row per key, maintained by streaming upserts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from flagfall.sources import files
from flagfall.sources.scratch import cached, create_small_df


@dataclass(frozen=True)
class KeyedTable:
    """``partition_sql`` maps the key to an integer partition value; upserts rewrite only the affected partitions."""

    spark: SparkSession
    path: str
    schema: str
    key: tuple[str, ...]
    partition_sql: str

    def read(self) -> DataFrame:
        return self._read_with_partition(self.path).drop("part")

    def upsert(self, updates_df: DataFrame, idempotency_key: str) -> None:
        """Insert rows or replace those with the same key. The operation is idempotent.

        The merged partitions are committed to a hidden staging folder named by ``idempotency_key`` before they
        overwrite the existing ones. If the job fails during the overwrite, a retry publishes them from staging.
        """
        staging_path = f"{self.path}/_upserts/{idempotency_key}"
        if files.exists(self.spark, staging_path):
            if files.is_committed(self.spark, staging_path):
                # Force evaluation, because a streaming query only commits state when its micro-batch is computed.
                updates_df.write.format("noop").mode("overwrite").save()
            else:
                self._merge(updates_df, staging_path)
            self._publish(staging_path)
        else:
            with files.folder_until_done(self.spark, staging_path):
                self._merge(updates_df, staging_path)
                self._publish(staging_path)

    def _merge(self, updates_df: DataFrame, staging_path: str) -> None:
        with cached(
            updates_df.withColumn("part", expr(self.partition_sql).cast("int"))
        ) as incoming_df:
            affected_partitions = [
                row.part for row in incoming_df.select("part").distinct().collect()
            ]
            existing_df = self._read_with_partition(self.path).filter(
                col("part").isin(affected_partitions)
            )
            unchanged_df = existing_df.join(incoming_df, list(self.key), "left_anti")
            files.overwrite_with_success_marker(
                unchanged_df.unionByName(incoming_df)
            ).parquet(staging_path)

    def _publish(self, staging_path: str) -> None:
        writer = (
            self._read_with_partition(staging_path)
            .repartitionByRange("part", *self.key)
            .write.partitionBy("part")
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )

    def _read_with_partition(self, folder: str) -> DataFrame:
        schema = f"{self.schema}, part int"
        if not files.exists(self.spark, folder):
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(folder)
