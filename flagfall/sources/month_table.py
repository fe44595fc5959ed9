"""A Parquet table partitioned by source month, with support for overwriting individual partitions.

Plain Parquet has no transactions, so only one writer per table is supported at a time. All writes are
idempotent and can be retried after a failure.
"""

import uuid
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, StringType, StructField, StructType

from flagfall.errors import EmptyInputError
from flagfall.functions.numbers import lossless_cast_sql, quote_identifier
from flagfall.schemas import SOURCE_MONTH, Month
from flagfall.sources import files

# The directory name Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
ORPHAN_PARTITION = Month(NULL_PARTITION, NULL_PARTITION)


@dataclass(frozen=True)
class MonthTable:
    spark: SparkSession
    path: str

    @property
    def _schema_path(self) -> str:
        return f"{self.path}/_schema.json"

    def exists(self) -> bool:
        return files.exists(self.spark, self._schema_path)

    def schema(self) -> StructType:
        """Return the merged schema of all partitions, stored alongside the data to avoid merging footers on read."""
        if not self.exists():
            raise EmptyInputError(f"Nothing has been written to {self.path} yet.")
        return StructType.fromJson(files.read_json(self.spark, self._schema_path))

    def read(self) -> DataFrame:
        """Read the full table. Columns added after a row was written are null for that row."""
        return self.spark.read.schema(self.schema()).parquet(self.path)

    def read_months(self, months: Iterable[Month]) -> DataFrame:
        """Read the given months without listing files in other partitions."""
        folders = [
            folder
            for folder in map(self._folder, months)
            if files.exists(self.spark, folder)
        ]
        return (
            self.spark.read.schema(self.schema())
            .option("basePath", self.path)
            .parquet(*folders)
        )

    def admit(self, df: DataFrame) -> DataFrame:
        """Evolve the table schema with any new columns in ``df``, and cast existing columns to their stored types."""
        stored_types = (
            {field.name: field.dataType for field in self.schema()}
            if self.exists()
            else {}
        )
        new_types = {
            field.name: field.dataType
            for field in df.schema
            if field.name not in stored_types
        }
        types = stored_types | new_types
        if new_types:
            self._store_schema(types)
        cast_exprs = [
            _strict_cast_sql(name, dtype, types[name].simpleString())
            for name, dtype in df.dtypes
        ]
        return df.selectExpr(*cast_exprs)

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire table, including its schema."""
        _write_by_month(df, self.path, "static")
        self._store_schema({field.name: field.dataType for field in df.schema})

    def replace_months(self, df: DataFrame, months: Iterable[Month] = ()) -> None:
        """Overwrite the partitions present in ``df``, and truncate any of ``months`` that have no new rows.

        Spark commits the new files only after all tasks succeed. Dynamic overwrite skips partitions
        with no new rows, so these are detected by checking whether one of their old files still exists.
        """
        old_files = {month: self._any_file(month) for month in months}
        _write_by_month(self.admit(df), self.path, "dynamic")
        for month, old_file in old_files.items():
            if old_file and files.exists(self.spark, old_file):
                self.empty_month(month)

    def replace_sources(
        self, df: DataFrame, sources: Mapping[str, Month], idempotency_key: str
    ) -> None:
        """Replace all rows from the given source files with ``df``, preserving rows from other files.

        If all the source files are new to the table, their rows are appended. Otherwise their partitions are rewritten.
        """
        df = self.admit(df)
        months = set(sources.values())
        existing_df = self.read_months(months)
        from_sources = col("source_key").isin(*sources)
        staging_path = f"{self.path}/_rewrites/{idempotency_key}"
        if files.exists(self.spark, staging_path):
            self._rewrite(existing_df.filter(~from_sources), df, months, staging_path)
        elif existing_df.filter(from_sources).isEmpty():
            self._append(df)
        else:
            with files.folder_until_done(self.spark, staging_path):
                self._rewrite(
                    existing_df.filter(~from_sources), df, months, staging_path
                )

    def append_once(
        self, df: DataFrame, months: Collection[Month], idempotency_key: str
    ) -> None:
        """Append ``df`` to ``months``, unless a call with the same ``idempotency_key`` has already completed.

        The existing files are journaled first, so a retry after a partial write can roll back to that snapshot.
        """
        journal_path = f"{self.path}/_appends/{idempotency_key}"
        if files.exists(self.spark, f"{journal_path}/done.json"):
            return
        df = self.admit(df)
        existing_df = self.read_months(months)
        file_path = existing_df.metadataColumn("_metadata")["file_path"]
        if files.is_committed(self.spark, f"{journal_path}/files"):
            manifest_df = self.spark.read.parquet(f"{journal_path}/files")
            self._rewrite(
                existing_df.join(
                    manifest_df, file_path == manifest_df["file"], "left_semi"
                ),
                df,
                months,
                f"{journal_path}/kept",
            )
        else:
            files.overwrite_with_success_marker(
                existing_df.select(file_path.alias("file")).distinct()
            ).parquet(f"{journal_path}/files")
            self._append(df)
        files.write_json(self.spark, f"{journal_path}/done.json", True)

    def empty_month(self, month: Month) -> None:
        """Truncate a month partition, or ``ORPHAN_PARTITION``, if it exists."""
        if self._any_file(month):
            empty_df = (
                self.spark.range(0).drop("id").to(self.schema()).drop(*SOURCE_MONTH)
            )
            empty_df.write.mode("overwrite").parquet(self._folder(month))

    def _append(self, df: DataFrame) -> None:
        # Use a unique attempt ID to avoid committing files left over from a crashed write.
        writer = df.write.option(
            "mapreduce.job.application.attempt.id", uuid.uuid4().int % 2**31
        )
        files.partition_with_concurrent_writers(
            df.sparkSession, writer.mode("append"), *SOURCE_MONTH
        ).parquet(self.path)

    def _rewrite(
        self,
        retained_df: DataFrame,
        new_df: DataFrame,
        months: Collection[Month],
        staging_path: str,
    ) -> None:
        """Overwrite ``months`` with retained and new rows, staging the retained rows to survive a partial commit."""
        if not files.is_committed(self.spark, staging_path):
            files.overwrite_with_success_marker(retained_df).parquet(staging_path)
        staged_df = self.spark.read.schema(retained_df.schema).parquet(staging_path)
        self.replace_months(
            staged_df.unionByName(new_df, allowMissingColumns=True), months
        )

    def _folder(self, month: Month) -> str:
        return "/".join(
            [
                self.path,
                *(
                    f"{name}={value}"
                    for name, value in zip(SOURCE_MONTH, month, strict=True)
                ),
            ]
        )

    def _any_file(self, month: Month) -> str | None:
        name = next(files.glob_paths(self.spark, self._folder(month), "part-*"), None)
        return name and f"{self._folder(month)}/{name}"

    def _store_schema(self, types: dict[str, DataType]) -> None:
        fields = [
            StructField(name, dtype)
            for name, dtype in types.items()
            if name not in SOURCE_MONTH
        ]
        partition_fields = [StructField(name, StringType()) for name in SOURCE_MONTH]
        files.write_json(
            self.spark,
            self._schema_path,
            StructType(fields + partition_fields).jsonValue(),
        )


def _write_by_month(df: DataFrame, folder: str, overwrite_mode: str) -> None:
    """Write ``df`` partitioned by month. Each task writes its own rows, avoiding a shuffle at any partition size."""
    writer = files.overwrite_with_success_marker(df).option(
        "partitionOverwriteMode", overwrite_mode
    )
    files.partition_with_concurrent_writers(
        df.sparkSession, writer, *SOURCE_MONTH
    ).parquet(folder)


def _strict_cast_sql(name: str, source_type: str, target_type: str) -> str:
    column = quote_identifier(name)
    if source_type == target_type:
        return column
    error_expr = f"raise_error(concat('The {source_type} ', string({column}), ' does not fit a {target_type} column.'))"
    cast_expr = lossless_cast_sql(name, source_type, target_type)
    return (
        f"IF({column} IS NULL, NULL, coalesce({cast_expr}, {error_expr})) AS {column}"
    )
