"""Export the champion model for serving, and generate batch fare quotes for logged requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flagfall.errors import MissingModelError
from flagfall.models import selection
from flagfall.operators.quoting import Quoter
from flagfall.operators.requests import validate
from flagfall.operators.routes import RouteStatistics
from flagfall.operators.zones import zone_flags
from flagfall.sources.bundle import bundle_name, write_bundle
from flagfall.sources.warehouse import Warehouse

RESPONSE_COLUMNS = ("error_code", "estimated_fare_total", "currency")


def export_bundle(
    warehouse: Warehouse, statistics: RouteStatistics, zones: DataFrame, runs: DataFrame
) -> str:
    """Bundle the champion with the published route statistics, and return the path for ``load_bundle``.

    No trip data is read. Re-exporting a version overwrites its entire bundle.
    """
    champion = selection.champion(runs)
    if champion is None:
        raise MissingModelError(
            "The registry has no champion to export; promote one first."
        )
    bundle_dir = warehouse.path("bundles", bundle_name(champion))
    champion_run_df = runs.filter(col("run_id") == champion.run_id)
    write_bundle(bundle_dir, champion_run_df, zone_flags(zones), statistics)
    return bundle_dir


def quote_requests(requests: DataFrame, quoter: Quoter, output_dir: str) -> DataFrame:
    """Write one JSON response per request to ``output_dir``, which must not exist, and return the stored rows."""
    responses_df = quoter.quote(validate(requests)).select(
        "request_id", *RESPONSE_COLUMNS
    )
    responses_df.write.json(output_dir)
    return requests.sparkSession.read.schema(responses_df.schema).json(output_dir)
