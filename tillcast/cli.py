"""Command-line interface with one subcommand per job, taking input paths and an output directory."""

import argparse
import datetime as dt
import pkgutil
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillcast.errors import InputError
from tillcast.jobs import (
    bands,
    deployment,
    ensemble,
    exploration,
    forecast,
    model_selection,
    publishing,
    scenarios,
    uploads,
)
from tillcast.jobs.common import Locations, Output
from tillcast.models.families import CANDIDATES, FAMILIES, USUAL_CANDIDATES, Candidates
from tillcast.models.trees import STANDARD, Forest
from tillcast.operators.averages import StoreAverages
from tillcast.operators.cleaning import clean_history
from tillcast.operators.outlook import filter_valid_forecasts
from tillcast.session import build_session
from tillcast.sources import schemas
from tillcast.sources.inputs import Layout, read_profiles, read_reports, read_table
from tillcast.sources.result_tables import list_superseded_paths
from tillcast.sources.upsert_table import PERIOD_DAYS
from tillcast.streaming.ledger import ReportLedger
from tillcast.streaming.scoring import build_scoring_writer
from tillcast.streaming.source import run_available_now, read_stream
from tillcast.streaming.views import AreaTotals, MapeAlerts, NextDayFeatures

Arguments = argparse.Namespace

OPTIONS = {
    "history": {
        "required": True,
        "help": "sales reports: a Parquet table or headered CSV",
    },
    "horizon": {
        "required": True,
        "help": "store-days to predict: a Parquet table or headered CSV",
    },
    "stores": {
        "required": True,
        "help": "store profiles: a Parquet table or headered CSV",
    },
    "forecasts": {"required": True, "help": "Parquet table of issued forecasts"},
    "uploads": {"required": True, "help": "Parquet table of uploaded CSV lines"},
    "name": {
        "required": True,
        "help": "module and function in tillcast.plans, such as patterns.holiday_effects",
    },
    "data": {
        "required": True,
        "help": "folder that holds each of the six tables as <name>.parquet",
    },
    "model": {"required": True, "help": "folder of the saved model"},
    "output": {"required": True, "help": "folder for the results"},
    "origin": {
        "required": True,
        "nargs": "+",
        "type": dt.date.fromisoformat,
        "help": "last date to train on",
    },
    "date-format": {
        "help": "Spark pattern of dates that are not in ISO form, such as dd/MM/yyyy"
    },
    "store-column": {
        "help": "header of the store column, if its name does not contain 'store'"
    },
    "date-column": {
        "help": "header of the date column, if its name does not contain 'date'"
    },
    "sales-column": {
        "help": "header of the sales column, if its name does not contain 'sale'"
    },
    "single-series": {
        "action": "store_true",
        "help": "the history has no store column because it is one series",
    },
    "table": {"required": True, "help": "folder of a table that a job has written"},
    "forest": {
        "action": "store_true",
        "help": "fit a random forest instead of boosted trees",
    },
    "models": {
        "nargs": "+",
        "choices": CANDIDATES,
        "help": "the models to fit, in place of the usual ones",
    },
    "period-days": {
        "type": int,
        "default": PERIOD_DAYS,
        "help": "days per partition of a new table",
    },
    "every": {
        "help": "keep running with this interval, such as '5 minutes'; otherwise stop once caught up"
    },
}


def inspect(spark: SparkSession, args: Arguments) -> Output:
    """Profile the three raw input tables."""
    return exploration.run_inspection(
        spark, Locations(args.history, args.horizon, args.stores), args.output
    )


def explore(spark: SparkSession, args: Arguments) -> Output:
    """Write the daily sales series and the seasonal profiles."""
    return exploration.run_exploration(
        spark, args.history, args.output, _build_layout(args)
    )


def features(spark: SparkSession, args: Arguments) -> Output:
    """Write the feature table."""
    return exploration.run_feature_table(
        spark, args.history, args.stores, args.output, _build_layout(args)
    )


def training_rows(spark: SparkSession, args: Arguments) -> Output:
    """Write the training rows that have all numeric columns and ten lags populated."""
    return exploration.run_training_rows(
        spark, args.history, args.stores, args.output, _build_layout(args)
    )


def lag_forecast(spark: SparkSession, args: Arguments) -> Output:
    """Forecast the horizon from lagged sales."""
    return forecast.run_lag_forecast(
        spark,
        _build_input_paths(args),
        args.output,
        Forest() if args.forest else STANDARD,
    )


def safe_forecast(spark: SparkSession, args: Arguments) -> Output:
    """Forecast the horizon from store averages and features known in advance."""
    return forecast.run_horizon_safe_forecast(
        spark, _build_input_paths(args), args.output
    )


def select_model(spark: SparkSession, args: Arguments) -> Output:
    """Compare models on the holdout, save the best under 'winner' and forecast with it."""
    candidates = _select_candidates(args, USUAL_CANDIDATES)
    return model_selection.run_model_selection(
        spark, _build_input_paths(args), args.output, candidates
    )


def score_winner(spark: SparkSession, args: Arguments) -> Output:
    """Forecast the horizon with a model that select-model has saved."""
    return model_selection.run_winner_scoring(
        spark, args.model, args.horizon, args.stores, args.output, _build_layout(args)
    )


def blend(spark: SparkSession, args: Arguments) -> Output:
    """Forecast the horizon with a model ensemble and prediction intervals."""
    return ensemble.run_ensemble_forecast(
        spark, _build_input_paths(args), args.output, _select_candidates(args, FAMILIES)
    )


def banded_forecast(spark: SparkSession, args: Arguments) -> Output:
    """Forecast store-days and the chain's daily and weekly totals with prediction intervals."""
    return bands.run_banded_forecast(spark, _build_input_paths(args), args.output)


def multistep_forecast(spark: SparkSession, args: Arguments) -> Output:
    """Forecast the horizon using the best of the recursive, direct and multi-output strategies."""
    return forecast.run_multistep_forecast(
        spark, args.history, args.horizon, args.output, _build_layout(args)
    )


def promotions(spark: SparkSession, args: Arguments) -> Output:
    """Forecast every store-day with and without a promotion."""
    return scenarios.run_promotion_scenarios(
        spark, _build_input_paths(args), args.output
    )


def train(spark: SparkSession, args: Arguments) -> None:
    """Train a model on the full history and save it."""
    deployment.run_training(
        spark, args.history, args.stores, args.model, _build_layout(args)
    )


def score(spark: SparkSession, args: Arguments) -> Output:
    """Predict the horizon with a saved model."""
    return deployment.run_scoring(
        spark, args.model, args.horizon, args.stores, args.output, _build_layout(args)
    )


def retrain(spark: SparkSession, args: Arguments) -> Output:
    """Retrain at each unprocessed forecast origin and predict the following week."""
    history = deployment.load_training_history(spark, args.history, _build_layout(args))
    retraining = deployment.WeeklyRetraining(
        spark, args.output, schemas.store_id_type(history)
    )
    retraining.run(history, *args.origin)
    return Output(
        args.output, reports={"runs": retraining.log.read().orderBy("origin_date")}
    )


def export(spark: SparkSession, args: Arguments) -> Output:
    """Publish issued forecasts as daily and weekly CSV files."""
    return publishing.run_export(spark, args.forecasts, args.output)


def advise(spark: SparkSession, args: Arguments) -> Output:
    """Generate stock, staffing and marketing recommendations from the best issued forecast."""
    return publishing.run_recommendations(
        spark, args.history, args.forecasts, args.output, _build_layout(args)
    )


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Ingest uploaded CSV lines and quarantine invalid records."""
    uploads.ingest_uploads(
        read_table(spark, args.uploads, schemas.UPLOAD_LINES_SCHEMA), args.output
    )


def merge(spark: SparkSession, args: Arguments) -> None:
    """Upsert uploaded store-days into the cleaned history table."""
    history = clean_history(read_reports(spark, args.history, _build_layout(args)))
    uploads.merge_uploads(
        history,
        read_table(spark, args.uploads, schemas.UPLOAD_LINES_SCHEMA),
        args.output,
        args.period_days,
    )


def follow_reports(spark: SparkSession, args: Arguments) -> None:
    """Update latest reports, area totals, next-day features and MAPE alerts from a Parquet file stream."""
    forecasts = filter_valid_forecasts(
        read_table(spark, args.forecasts, schemas.ISSUED_FORECASTS_SCHEMA)
    )
    ledger = ReportLedger(
        spark,
        args.output,
        AreaTotals(f"{args.output}/area_totals", read_profiles(spark, args.stores)),
        NextDayFeatures(f"{args.output}/next_day_features"),
        MapeAlerts(f"{args.output}/mape_alerts", forecasts),
        period_days=args.period_days,
    )
    _run_stream(
        ledger.writer(read_stream(spark, args.history, schemas.STORE_HISTORY_SCHEMA)),
        args.every,
    )


def follow_requests(spark: SparkSession, args: Arguments) -> None:
    """Score store-day requests from a Parquet file stream using historical averages."""
    averages = StoreAverages.fit(
        clean_history(read_reports(spark, args.history, _build_layout(args)))
    )
    requests = read_stream(spark, args.horizon, schemas.HORIZON_DAYS_SCHEMA)
    _run_stream(build_scoring_writer(requests, averages, args.output), args.every)


def query(spark: SparkSession, args: Arguments) -> Output:
    """Run a built-in query and write its result."""
    module, _, name = args.name.rpartition(".")
    try:
        query_fn = pkgutil.resolve_name(f"tillcast.plans.{module}:{name}")
    except (ImportError, AttributeError, ValueError) as error:
        raise InputError(f"there is no query {args.name} in tillcast.plans") from error
    output = Output(args.output)
    output.table(name, query_fn(spark, args.data))
    return output


def expired(spark: SparkSession, args: Arguments) -> None:
    """List directories that a table no longer references and that can be deleted."""
    for path in list_superseded_paths(spark, args.table):
        print(path)


LAYOUT_OPTIONS = "date-format store-column date-column sales-column single-series"
COMMANDS = {
    inspect: "history horizon stores output",
    explore: f"history output {LAYOUT_OPTIONS}",
    features: f"history stores output {LAYOUT_OPTIONS}",
    training_rows: f"history stores output {LAYOUT_OPTIONS}",
    lag_forecast: f"history horizon stores output {LAYOUT_OPTIONS} forest",
    safe_forecast: f"history horizon stores output {LAYOUT_OPTIONS}",
    select_model: f"history horizon stores output {LAYOUT_OPTIONS} models",
    score_winner: f"model horizon stores output {LAYOUT_OPTIONS}",
    blend: f"history horizon stores output {LAYOUT_OPTIONS} models",
    banded_forecast: f"history horizon stores output {LAYOUT_OPTIONS}",
    multistep_forecast: f"history horizon output {LAYOUT_OPTIONS}",
    promotions: f"history horizon stores output {LAYOUT_OPTIONS}",
    train: f"history stores model {LAYOUT_OPTIONS}",
    score: f"model horizon stores output {LAYOUT_OPTIONS}",
    retrain: f"history origin output {LAYOUT_OPTIONS}",
    export: "forecasts output",
    advise: f"history forecasts output {LAYOUT_OPTIONS}",
    ingest: "uploads output",
    merge: f"history uploads output {LAYOUT_OPTIONS} period-days",
    follow_reports: "history stores forecasts output period-days every",
    follow_requests: f"history horizon output {LAYOUT_OPTIONS} every",
    query: "name data output",
    expired: "table",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print the first rows of its results."""
    parser = argparse.ArgumentParser(
        prog="tillcast", description="Sales analysis and demand forecasting on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for command, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options.split():
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    args = parser.parse_args(argv)

    try:
        output = args.command(build_session(), args)
    except InputError as error:
        parser.exit(1, f"tillcast: {error}\n")
    for name, result in (output.tables | output.reports if output else {}).items():
        print(name)
        result.show()


def _build_layout(args: Arguments) -> Layout:
    column_mapping = {
        "store_id": args.store_column,
        "trade_date": args.date_column,
        "sales": args.sales_column,
    }
    return Layout(
        args.date_format,
        {role: name for role, name in column_mapping.items() if name},
        args.single_series,
    )


def _select_candidates(args: Arguments, defaults: Candidates) -> Candidates:
    return {name: CANDIDATES[name] for name in args.models or defaults}


def _build_input_paths(args: Arguments) -> Locations:
    return Locations(args.history, args.horizon, args.stores, _build_layout(args))


def _run_stream(writer: DataStreamWriter, interval: str | None) -> None:
    if interval is None:
        run_available_now(writer)
    else:
        writer.trigger(processingTime=interval).start().awaitTermination()
