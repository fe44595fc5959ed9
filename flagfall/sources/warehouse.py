"""Storage layout for the jobs' tables, models, reports and logs."""

import uuid
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flagfall.functions.numbers import quote_identifier
from flagfall.schemas import SOURCE_MONTH, Month
from flagfall.sources import files
from flagfall.sources.month_table import MonthTable
from flagfall.sources.registry import ModelRegistry
from flagfall.sources.scratch import make_scratch_folder

FEATURE_TABLE = "trip_features"
ZONE_TABLE = "zone_lookup"


@dataclass(frozen=True)
class Warehouse:
    """A root directory and the catalog namespace in which its tables are registered.

    Jobs read each other's output by path, so they don't require a persistent catalog.
    """

    spark: SparkSession
    root: str
    namespace: str = "flagfall"

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in scratch storage."""
        return cls(
            spark,
            make_scratch_folder(spark, "warehouse"),
            f"flagfall_{uuid.uuid4().hex[:12]}",
        )

    @property
    def features(self) -> MonthTable:
        return self.month_table(FEATURE_TABLE)

    @property
    def registry(self) -> ModelRegistry:
        return ModelRegistry(self.spark, self.path("registry"))

    def path(self, *parts: object) -> str:
        return "/".join([self.root.rstrip("/"), *map(str, parts)])

    def month_table(self, name: str) -> MonthTable:
        return MonthTable(self.spark, self.path("tables", name))

    def table_names(self) -> list[str]:
        return list(files.glob_paths(self.spark, self.path("tables"), "*"))

    def table(self, name: str) -> DataFrame:
        month_table = self.month_table(name)
        return (
            month_table.read()
            if month_table.exists()
            else self.spark.read.parquet(month_table.path)
        )

    def catalog_name(self, name: str) -> str:
        return f"{quote_identifier(self.namespace)}.{quote_identifier(name)}"

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back through the catalog."""
        self._create_namespace()
        location = files.qualify_path(self.spark, self.path("tables", name))
        df.write.saveAsTable(
            self.catalog_name(name), format="parquet", mode="overwrite", path=location
        )
        return self.spark.table(self.catalog_name(name))

    def register(
        self, name: str, written_months: Collection[Month] | None = None
    ) -> None:
        """Register a month table in the catalog, or sync its columns and partitions if already registered.

        Partition discovery is skipped when the table is already registered and ``written_months`` is provided.
        """
        self._create_namespace()
        table = self.month_table(name)
        full_name = self.catalog_name(name)
        schema = table.schema()
        is_new = not self.spark.catalog.tableExists(full_name)
        if is_new:
            self.spark.sql(
                f"CREATE TABLE {full_name} ({schema.toDDL()}) USING parquet "
                f"PARTITIONED BY ({', '.join(SOURCE_MONTH)}) LOCATION {self._location_sql(table.path)}"
            )
        catalog_columns = self.spark.table(full_name).columns
        if new_fields := [
            field for field in schema if field.name not in catalog_columns
        ]:
            self.spark.sql(
                f"ALTER TABLE {full_name} ADD COLUMNS ({StructType(new_fields).toDDL()})"
            )
        if is_new or written_months is None:
            self.spark.catalog.recoverPartitions(full_name)
        elif written_months:
            year_column, month_column = SOURCE_MONTH
            specs = [
                f"PARTITION ({year_column} = '{year}', {month_column} = '{month}')"
                for year, month in written_months
            ]
            self.spark.sql(
                f"ALTER TABLE {full_name} ADD IF NOT EXISTS {' '.join(specs)}"
            )

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a report and read it back."""
        df.write.mode("overwrite").parquet(self.path("reports", name))
        return self.spark.read.schema(df.schema).parquet(self.path("reports", name))

    def record(self, name: str, entry: object, df: DataFrame) -> DataFrame:
        """Write or overwrite the ``entry`` partition of a history table and read it back."""
        folder = self.path("tables", name, f"entry={entry}")
        df.write.mode("overwrite").parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def _create_namespace(self) -> None:
        location = self._location_sql(self.path("tables"))
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {quote_identifier(self.namespace)} LOCATION {location}"
        )

    def _location_sql(self, path: str) -> str:
        return (
            "'"
            + files.qualify_path(self.spark, path)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
            + "'"
        )
