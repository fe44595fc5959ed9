"""Select models by role from the recorded training runs. Ties are broken by the highest run id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, length

from flagfall.models.ensemble import SavedModel

FARE_MODEL = "fare"
DEMAND_MODEL = "demand"
CHAMPION_ALIAS = "champion"

# The monthly training job records its boosted model under this run name; experiments use others.
CANDIDATE_RUN = "boosted_default"


def is_fare_model() -> Column:
    return col("model_name") == FARE_MODEL


def is_champion() -> Column:
    return is_fare_model() & (col("model_alias") == CHAMPION_ALIAS)


def _sort_newest_first(runs: DataFrame) -> DataFrame:
    return runs.orderBy(desc("start_time"), desc("run_id"))


def _sort_by_version_desc(runs: DataFrame) -> DataFrame:
    version_digits = expr("trim(LEADING '0' FROM model_version)")
    versioned_runs = runs.filter(
        is_fare_model() & col("model_version").rlike(r"\A[0-9]+\z")
    )
    return versioned_runs.orderBy(
        length(version_digits).desc(), version_digits.desc(), desc("run_id")
    )


def champion(runs: DataFrame) -> SavedModel | None:
    """Return the fare model currently used for serving."""
    return SavedModel.first_of(runs.filter(is_champion()).orderBy(desc("run_id")))


def challenger(runs: DataFrame) -> SavedModel | None:
    """Return the fare model with the numerically highest version."""
    return SavedModel.first_of(_sort_by_version_desc(runs))


def candidate(runs: DataFrame) -> SavedModel | None:
    """Return the latest model from the monthly training job, whether or not it is registered."""
    return SavedModel.first_of(
        _sort_newest_first(
            runs.filter(is_fare_model() & (col("run_name") == CANDIDATE_RUN))
        )
    )


def get_latest_demand_model(runs: DataFrame) -> SavedModel | None:
    """Return the latest demand model. Demand models aren't registered because they don't serve requests."""
    return SavedModel.first_of(
        _sort_newest_first(runs.filter(col("model_name") == DEMAND_MODEL))
    )


def get_model_by_run_id(runs: DataFrame, run_id: int) -> SavedModel | None:
    return SavedModel.first_of(runs.filter(col("run_id") == run_id))


def get_next_version(runs: DataFrame) -> str:
    latest_version_row = _sort_by_version_desc(runs).select("model_version").first()
    return str(int(latest_version_row.model_version) + 1) if latest_version_row else "1"
