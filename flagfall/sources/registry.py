"""Model registry that stores training runs, model versions and the champion alias."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from flagfall.functions.clock import timestamp_ntz_literal
from flagfall.functions.numbers import null_as_false
from flagfall.models import selection
from flagfall.schemas import MODEL_RUNS_SCHEMA
from flagfall.sources import files
from flagfall.sources.scratch import create_small_df


@dataclass(frozen=True)
class ModelRegistry:
    """A versioned table of training runs. Each change writes a full snapshot as the next revision.

    Readers use the latest committed revision, so partial writes are never visible. Earlier revisions
    provide a history of which model was serving at the time.
    """

    spark: SparkSession
    path: str

    def revision(self) -> int:
        """Return the current revision number, or 0 if none has been committed."""
        markers = files.glob_paths(self.spark, self.path, "[0-9]*/_SUCCESS")
        return max((int(marker.split("/")[0]) for marker in markers), default=0)

    def runs(self) -> DataFrame:
        if revision := self.revision():
            return self.spark.read.schema(MODEL_RUNS_SCHEMA).parquet(
                f"{self.path}/{revision:06d}"
            )
        return create_small_df(self.spark, [], MODEL_RUNS_SCHEMA)

    def store(self, runs_df: DataFrame) -> None:
        files.overwrite_with_success_marker(runs_df).parquet(
            f"{self.path}/{self.revision() + 1:06d}"
        )

    def add_fare_run(
        self, run_id: int, run_name: str, start_time: datetime, ensemble_df: DataFrame
    ) -> None:
        """Upsert a fitted fare model by ``run_id``, without assigning a version."""
        run_df = ensemble_df.withColumns(
            {
                "run_id": lit(run_id).cast("bigint"),
                "model_name": lit(selection.FARE_MODEL),
                "run_name": lit(run_name),
                "start_time": timestamp_ntz_literal(start_time),
            }
        )
        self.store(
            self.runs()
            .filter(col("run_id") != run_id)
            .unionByName(run_df, allowMissingColumns=True)
        )

    def assign_version(self, run_id: int, version: str) -> None:
        model_version = when(col("run_id") == run_id, version).otherwise(
            col("model_version")
        )
        self.store(self.runs().withColumn("model_version", model_version))

    def make_champion(self, run_id: int) -> None:
        """Assign the champion alias to this run and remove it from all other fare models."""
        alias = when(col("run_id") == run_id, selection.CHAMPION_ALIAS)
        alias = alias.when(~null_as_false(selection.is_champion()), col("model_alias"))
        self.store(self.runs().withColumn("model_alias", alias))
