"""Run Flagfall's jobs from the command line."""

import argparse
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, replace
from datetime import date, datetime
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flagfall import schemas
from flagfall.errors import JobError
from flagfall.functions.keys import BUCKET, HISTORICAL_AREA, in_source_month
from flagfall.jobs import (
    adhoc,
    audits,
    forecasting,
    governance,
    ingest,
    maintenance,
    retraining,
    serving,
    statistics,
    training,
)
from flagfall.models import selection
from flagfall.models.boosting import DEMAND_SETTINGS, FARE_SETTINGS, BoostingSettings
from flagfall.models.tuning import DEFAULT_TRIALS
from flagfall.operators import deliveries, inventory
from flagfall.operators.demand import DemandHistory, hourly_demand
from flagfall.operators.schema_drift import DOCUMENTED_GAPS
from flagfall.operators.training_data import (
    TimeSplit,
    hold_out_last_month,
    select_modelling_columns,
)
from flagfall.session import build_session
from flagfall.sources.bundle import load_bundle
from flagfall.sources.landing import Landing
from flagfall.sources.warehouse import FEATURE_TABLE, ZONE_TABLE, Warehouse
from flagfall.streaming import messages, trips
from flagfall.streaming.runtime import StreamRun

log = logging.getLogger("flagfall")

# argparse options for every argument used by any command.
ARGUMENTS = {
    "month": {"type": schemas.Month.parse, "help": "the source month, as YYYY-MM"},
    "statement": {"help": "a SELECT over the warehouse's tables by their short names"},
    "name": {"help": "the plan's module and function, such as quotes.zone_pair_stats"},
    "--warehouse": {
        "required": True,
        "help": "the folder of the tables, models and reports",
    },
    "--namespace": {
        "default": "flagfall",
        "help": "the catalog namespace of the tables",
    },
    "--landing": {"required": True, "help": "the bucket in which trip files land"},
    "--zones": {"required": True, "help": "the zone lookup CSV"},
    "--input": {"required": True, "help": "the folder of Parquet files to read"},
    "--output": {"required": True, "help": "the folder to write"},
    "--bundle": {"required": True, "help": "a folder written by export-bundle"},
    "--checkpoint": {
        "required": True,
        "help": "the shared folder in which the stream keeps its progress",
    },
    "--interval": {
        "help": "how often to look for input, such as '1 minute'; by default, stop when there is no more"
    },
    "--area": {
        "default": HISTORICAL_AREA,
        "help": "the landing area (default: %(default)s)",
    },
    "--bucket": {
        "default": BUCKET,
        "help": "the bucket whose notifications count (default: %(default)s)",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the day to plan for (default: today)",
    },
    "--lag": {
        "type": int,
        "default": 2,
        "help": "the months until a month's file is published",
    },
    "--months": {"type": int, "default": 18, "help": "how many months are expected"},
    "--gap": {
        "action": "append",
        "nargs": "+",
        "metavar": ("COLUMN", "MONTH"),
        "help": "a documented gap; repeatable",
    },
    "--changed": {
        "type": schemas.Month.parse,
        "nargs": "+",
        "help": "read only these months, as YYYY-MM",
    },
    "--before": {
        "type": datetime.fromisoformat,
        "help": "leave out pickups from this time on (default: now)",
    },
    "--sample-fraction": {
        "type": float,
        "default": 1.0,
        "help": "the share of the rows to train on",
    },
    "--attempt": {
        "type": int,
        "default": 1,
        "help": "raise this to run a finished month again",
    },
    "--trials": {
        "type": int,
        "default": DEFAULT_TRIALS,
        "help": "how many settings to try",
    },
    **{
        f"--{field.name.replace('_', '-')}": {"type": field.type}
        for field in fields(BoostingSettings)
    },
}

WAREHOUSE_ARGS = ("--warehouse", "--namespace")
STREAM_ARGS = ("--checkpoint", "--interval")
BOOSTING_ARGS = tuple(
    f"--{field.name.replace('_', '-')}" for field in fields(BoostingSettings)
)


class Call(argparse.Namespace):
    """Parsed command-line arguments, plus the objects that commands derive from them."""

    spark: SparkSession

    @property
    def store(self) -> Warehouse:
        return Warehouse(self.spark, self.warehouse, self.namespace)

    @property
    def source(self) -> Landing:
        return Landing(self.spark, self.landing)

    @property
    def features(self) -> DataFrame:
        return self.store.features.read()

    @property
    def zone_lookup(self) -> DataFrame:
        return self.store.table(ZONE_TABLE)

    @property
    def upper_bound(self) -> datetime:
        return self.before or datetime.now()

    @property
    def split(self) -> TimeSplit:
        return hold_out_last_month(
            select_modelling_columns(self.features), self.upper_bound
        )

    @property
    def documented_gaps(self) -> Mapping[str, Sequence[str]]:
        return (
            {column_name: months for column_name, *months in self.gap}
            if self.gap
            else DOCUMENTED_GAPS
        )

    @property
    def stream_run(self) -> StreamRun:
        return StreamRun(self.checkpoint, self.interval)

    def settings(self, defaults: BoostingSettings) -> BoostingSettings:
        overrides = {
            field.name: getattr(self, field.name) for field in fields(defaults)
        }
        return replace(
            defaults,
            **{name: value for name, value in overrides.items() if value is not None},
        )

    def read(self, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.input)

    def read_stream(self, schema: str) -> DataFrame:
        return self.spark.readStream.schema(schema).parquet(self.input)


Command = Callable[[Call], DataFrame | StreamingQuery | str | None]
COMMANDS: dict[Command, Sequence[str]] = {}


def command(*arg_names: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name that accepts the given ``ARGUMENTS``."""

    def decorator(handler: Command) -> Command:
        COMMANDS[handler] = arg_names
        return handler

    return decorator


@command(*WAREHOUSE_ARGS, "--zones")
def load_zones(call: Call) -> str:
    """Overwrite the zone lookup table from a CSV file."""
    return f"{ingest.load_zone_lookup(call.store, call.zones).count()} zones loaded"


@command("month", *WAREHOUSE_ARGS, "--landing", "--zones")
def process_month(call: Call) -> DataFrame:
    """Overwrite one month of the feature table from its files in the raw area, and show its metrics."""
    ingest.process_month(call.store, call.source, call.month, call.zones)
    return call.store.table(ingest.METRICS_TABLE).filter(in_source_month(call.month))


@command(*WAREHOUSE_ARGS, "--landing", "--zones", "--area")
def backfill(call: Call) -> None:
    """Backfill every month in a landing area; fail at the end if any month needs a retry."""
    status_df = ingest.backfill_months(call.store, call.source, call.zones, call.area)
    _show(status_df.orderBy("year_month"))
    if not status_df.filter("status = 'failed'").isEmpty():
        raise JobError("Some months failed.")


@command(*WAREHOUSE_ARGS, "--input")
def quarantine(call: Call) -> DataFrame:
    """Quarantine raw records that fail validation, and count them by failed rules."""
    return (
        ingest.quarantine_rejected_records(
            call.store, call.read(schemas.RAW_TRIPS_SCHEMA)
        )
        .groupBy("failed_rules")
        .count()
    )


@command("--landing", "--as-of", "--lag", "--months")
def missing_months(call: Call) -> DataFrame:
    """List the expected monthly files that have not landed."""
    listing_df = call.source.deliveries().withColumnRenamed("source_key", "object_key")
    return inventory.missing_months(
        listing_df, call.as_of or date.today(), call.lag, call.months
    ).orderBy("year_month")


@command(*WAREHOUSE_ARGS, "--landing", "--area", "--gap")
def audit_schemas(call: Call) -> None:
    """List columns missing from some months; fail if any schema gap is undocumented."""
    gaps_df = audits.audit_schemas(
        call.store, call.source.listing(call.area), call.area, call.documented_gaps
    )
    _show(gaps_df)
    audits.require_documented_gaps(gaps_df)


@command(*WAREHOUSE_ARGS)
def audit_features(call: Call) -> DataFrame:
    """Profile the feature table: count rows per month, outliers, invalid targets and nulls."""
    return audits.audit_feature_table(call.store, call.features).orderBy(
        "check_name", "subject"
    )


@command(*WAREHOUSE_ARGS, "--input")
def preview_deliveries(call: Call) -> DataFrame:
    """Preview how redelivered months would change the feature table."""
    return deliveries.preview_redelivery(
        call.features, call.read(schemas.REDELIVERED_TRIPS_SCHEMA)
    ).orderBy("year_month")


@command(*WAREHOUSE_ARGS, "--input")
def apply_deliveries(call: Call) -> DataFrame:
    """Overwrite months in the feature table with their redelivered data."""
    build_features = partial(ingest.feature_rows, zones=call.zone_lookup)
    report_df = maintenance.replace_redelivered_months(
        call.store.features, call.read(schemas.REDELIVERED_TRIPS_SCHEMA), build_features
    )
    call.store.register(FEATURE_TABLE)
    return report_df.orderBy("year_month")


@command(*WAREHOUSE_ARGS)
def delete_orphans(call: Call) -> DataFrame:
    """Delete feature table rows that have no source month."""
    return maintenance.delete_orphans(call.store.features)


@command(*WAREHOUSE_ARGS, "--changed")
def route_stats(call: Call) -> DataFrame:
    """Publish the zone pair, borough pair and global statistics, or refresh them and show what changed."""
    if call.changed:
        changed_trips_df = call.store.features.read_months(call.changed)
        return statistics.refresh_route_statistics(
            call.store, changed_trips_df, call.zone_lookup, call.changed
        )
    return statistics.publish_route_statistics(
        call.store, call.features, call.zone_lookup
    ).global_stats


@command(*WAREHOUSE_ARGS, "--before", "--sample-fraction", *BOOSTING_ARGS)
def train(call: Call) -> DataFrame:
    """Train and compare the three fare models; the boosted model becomes the candidate."""
    audits.require_last_audit_passed(call.store)
    return training.train_fare_models(
        call.store, call.split, call.sample_fraction, call.settings(FARE_SETTINGS)
    )


@command(*WAREHOUSE_ARGS, "--before", "--sample-fraction", "--trials", *BOOSTING_ARGS)
def tune(call: Call) -> DataFrame:
    """Tune the boosted fare model's hyperparameters, and refit with the best ones."""
    audits.require_last_audit_passed(call.store)
    split = call.split.sampled(call.sample_fraction)
    return training.tune_fare_model(
        call.store, split, call.trials, call.settings(FARE_SETTINGS)
    )


@command(*WAREHOUSE_ARGS, "--input")
def import_runs(call: Call) -> str:
    """Initialize the model registry from a table of previous training runs."""
    registry = call.store.registry
    if registry.revision():
        raise JobError("This warehouse already has a registry.")
    registry.store(call.read(schemas.MODEL_RUNS_SCHEMA))
    return f"{registry.runs().count()} runs imported"


@command(*WAREHOUSE_ARGS, "--before")
def register(call: Call) -> DataFrame:
    """Register the latest candidate as a model version if it clearly outperforms the baseline."""
    return governance.register_candidate(call.store, call.split)


@command(*WAREHOUSE_ARGS, "--before")
def promote(call: Call) -> DataFrame:
    """Promote the latest model version to champion if it is more accurate than the current one."""
    return governance.promote_champion(call.store, call.split)


@command(*WAREHOUSE_ARGS)
def ground_truth(call: Call) -> DataFrame:
    """Evaluate the champion model against the latest month's actual fares."""
    return governance.evaluate_ground_truth(
        call.store, call.features, call.store.registry.runs()
    )


@command(*WAREHOUSE_ARGS)
def score(call: Call) -> str:
    """Score every trip with the champion model and store the predictions."""
    return f"{governance.score_trips(call.store, call.features, call.store.registry.runs()).count()} trips scored"


@command(
    "month",
    *WAREHOUSE_ARGS,
    "--landing",
    "--zones",
    "--before",
    "--sample-fraction",
    "--attempt",
    "--gap",
    *BOOSTING_ARGS,
)
def retrain(call: Call) -> DataFrame:
    """Run the monthly pipeline: process the month, evaluate the champion, train, register and promote."""
    options = (
        call.upper_bound,
        call.sample_fraction,
        call.settings(FARE_SETTINGS),
        call.attempt,
    )
    inputs = call.store, call.source, call.month, call.zones
    return retraining.run_monthly_cycle(
        *inputs, *options, documented=call.documented_gaps
    )


@command(*WAREHOUSE_ARGS)
def export_bundle(call: Call) -> str:
    """Export the champion model with the published route statistics, and print the bundle path."""
    published_stats = statistics.read_published_statistics(call.store)
    return serving.export_bundle(
        call.store, published_stats, call.zone_lookup, call.store.registry.runs()
    )


@command("--bundle", "--input", "--output")
def quote(call: Call) -> DataFrame:
    """Write JSON responses for logged quote requests, and count them by error code."""
    quoter = load_bundle(call.spark, call.bundle)
    return (
        serving.quote_requests(
            call.read(schemas.QUOTE_REQUESTS_SCHEMA), quoter, call.output
        )
        .groupBy("error_code")
        .count()
    )


@command(*WAREHOUSE_ARGS, "--before", *BOOSTING_ARGS)
def forecast(call: Call) -> str:
    """Train the demand model and publish a seven-day forecast."""
    forecast_df = forecasting.forecast_demand(
        call.store, call.features, call.upper_bound, call.settings(DEMAND_SETTINGS)
    )
    return f"{forecast_df.count()} zone-hours forecast"


@command(*WAREHOUSE_ARGS, "--before")
def refresh_forecast(call: Call) -> str:
    """Publish a seven-day forecast from the latest saved demand model, without retraining."""
    predict = forecasting.load_latest_predictor(call.store)
    history = DemandHistory.of(hourly_demand(call.features), call.upper_bound)
    return f"{forecasting.publish_forecast(call.store, history, predict).count()} zone-hours forecast"


@command("statement", *WAREHOUSE_ARGS)
def sql(call: Call) -> str:
    """Print the first 100 rows of a SELECT as JSON lines."""
    tables = {
        name: call.store.table(name)
        for name in call.store.table_names()
        if name in call.statement.lower()
    }
    result = adhoc.answer(call.spark, call.statement, tables)
    if result.status != "ok":
        raise JobError(result.reason)
    return "\n".join(result.rows)


@command("name", "--input")
def plan(call: Call) -> DataFrame:
    """Run a plan from flagfall.plans on a directory of input tables, and show the result."""
    module_name, _, function_name = call.name.partition(".")
    return getattr(import_module(f"flagfall.plans.{module_name}"), function_name)(
        call.spark, call.input
    )


@command(*WAREHOUSE_ARGS, "--landing", *STREAM_ARGS)
def stream_ingest(call: Call) -> StreamingQuery:
    """Ingest trip files into the feature table as they land in the raw area."""
    return trips.ingest_landed_files(
        call.store, call.source, call.zone_lookup, call.stream_run
    )


@command(*WAREHOUSE_ARGS, "--input", *STREAM_ARGS)
def stream_deliveries(call: Call) -> StreamingQuery:
    """Keep each month of the feature table in sync with its latest delivery."""
    build_features = partial(ingest.feature_rows, zones=call.zone_lookup)
    redelivered_df = call.read_stream(schemas.REDELIVERED_TRIPS_SCHEMA)
    return trips.apply_redeliveries(
        call.store.features, redelivered_df, call.stream_run, build_features
    )


@command(*WAREHOUSE_ARGS, "--input", *STREAM_ARGS)
def stream_demand(call: Call) -> StreamingQuery:
    """Incrementally update trip counts per zone and hour."""
    return trips.maintain_hourly_demand(
        call.store, call.read_stream(schemas.RAW_TRIPS_SCHEMA), call.stream_run
    )


@command(*WAREHOUSE_ARGS, "--input", *STREAM_ARGS)
def stream_errors(call: Call) -> StreamingQuery:
    """Incrementally update the champion model's accuracy metrics per source month."""
    raw_df = call.read_stream(schemas.RAW_TRIPS_SCHEMA)
    champion = selection.champion(call.store.registry.runs())
    return trips.maintain_champion_error(
        call.store, raw_df, call.zone_lookup, champion, call.stream_run
    )


@command("--input", "--output", "--bucket", *STREAM_ARGS)
def stream_triggers(call: Call) -> StreamingQuery:
    """Write one job trigger per qualifying storage notification."""
    events_df = call.read_stream(schemas.ARRIVAL_EVENTS_SCHEMA)
    return messages.emit_job_triggers(
        events_df, call.output, call.stream_run, call.bucket
    )


@command(*WAREHOUSE_ARGS, "--landing", "--zones", "--input", *STREAM_ARGS)
def stream_months(call: Call) -> StreamingQuery:
    """Run the monthly job for each trigger that stream-triggers writes."""
    triggers_df = call.read_stream(messages.JOB_TRIGGER_SCHEMA)
    return messages.process_triggered_months(
        call.store, call.source, call.zones, triggers_df, call.stream_run
    )


@command("--bundle", "--input", "--output", *STREAM_ARGS)
def stream_quotes(call: Call) -> StreamingQuery:
    """Respond to each quote request exactly once."""
    requests_df = call.read_stream(schemas.QUOTE_REQUESTS_SCHEMA)
    quoter = load_bundle(call.spark, call.bundle)
    return messages.answer_quote_requests(
        requests_df, quoter, call.output, call.stream_run
    )


def _show(df: DataFrame) -> None:
    df.show(adhoc.MAX_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="flagfall", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, arg_names in COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        summary = handler.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(function=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 0 on success, 1 on a ``JobError``."""
    call = _build_parser().parse_args(argv, Call())
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    call.spark = SparkSession.getActiveSession() or build_session()
    try:
        result = call.function(call)
    except JobError as error:
        log.error("%s", error)
        return 1
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        _show(result)
    elif result:
        print(result)
    return 0
