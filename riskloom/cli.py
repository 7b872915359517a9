"""Command-line interface with one subcommand per job.

Each command is a function that takes the Spark session as its first parameter. The remaining
parameter names define its CLI arguments, and its docstring is used as the help text.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import SparkSession

from riskloom.errors import MissingInputError, RiskloomError
from riskloom.evaluation.drift import report_drift
from riskloom.features.rfm import DEFAULT_SNAPSHOT
from riskloom.models.model import BOOSTED
from riskloom.plans import (
    end_to_end,
    features,
    feed,
    ingest,
    labels,
    profile,
    scoring,
    training,
)
from riskloom.plans.scorecard import build_scorecard, fit_woe_encoding
from riskloom.profiling.overview import data_dictionary
from riskloom.queries.catalog import get_all_queries
from riskloom.schemas import CUSTOMER_ID, LABEL
from riskloom.session import get_session
from riskloom.sources import exports
from riskloom.sources.feature_csv import read_feature_table, write_feature_csv
from riskloom.sources.registry import SERVED_MODEL, ModelRegistry
from riskloom.sources.tables import read_table
from riskloom.sources.versions import VersionedFolder
from riskloom.streaming.common import Pace
from riskloom.streaming.customers import track_customers, track_risk
from riskloom.streaming.exports import watch_exports
from riskloom.streaming.feed import alert_on_outliers, profile_feed
from riskloom.streaming.requests import monitor_requests, serve_requests

_MAX_DISPLAY_ROWS = 50

# Arguments with a default are options; the others are positional.
_ARGUMENTS: dict[str, dict[str, Any]] = {
    "csv": {"help": "a headed CSV file, or a folder of them"},
    "definitions": {"help": "a headed CSV file of variable names and their meanings"},
    "transactions": {"help": "a Parquet transaction table"},
    "feed_path": {
        "metavar": "feed",
        "help": "Parquet feed rows with feed_offset and delivered_at",
    },
    "feature_table": {"help": "a feature table, in Parquet or CSV"},
    "labelled": {"help": "a feature table with is_high_risk, in Parquet or CSV"},
    "requests": {"help": "Parquet requests with request_id, received_at and body"},
    "registry": {"help": "a model registry, as written by the train command"},
    "labelled_csv": {"help": "the folder in which to publish the labelled CSV"},
    "output": {"help": "the folder to write into"},
    "table": {"help": "any table that a command wrote"},
    "delivery": {
        "help": "a name for this delivery; one that was applied before is skipped"
    },
    "name": {"help": "the name of a ready-made query"},
    "data_dir": {"help": "a folder that holds the standard tables"},
    "snapshot": {
        "default": DEFAULT_SNAPSHOT,
        "type": datetime.fromisoformat,
        "help": "the instant that recency is measured to; UTC unless it names a zone",
    },
    "camel_case": {
        "default": None,
        "action": "store_const",
        "const": exports.CAMEL_CASE_HEADERS,
        "help": "the headers read CustomerId, Value and so on",
    },
    "iso_times": {
        "default": False,
        "action": "store_true",
        "help": "also read times with offsets, fractions or no clock",
    },
    "monotone": {
        "default": False,
        "action": "store_true",
        "help": "merge bins until each feature's weights of evidence only rise or only fall",
    },
    "key": {"default": CUSTOMER_ID, "help": "the id column, such as account_id"},
    "spelling": {
        "default": [],
        "nargs": 2,
        "action": "append",
        "metavar": ("FEATURE", "HEADER"),
        "help": "the file's name for a clustering feature",
    },
    "model": {"default": SERVED_MODEL, "help": "the name of the model"},
    "version": {
        "default": None,
        "type": int,
        "help": "a model version other than the latest",
    },
    "leave_out": {
        "default": (),
        "nargs": "+",
        "help": "features that are not to be predictors",
    },
    "run_name": {
        "default": "first",
        "help": "repeat a name to resume, or give a new one to rerun",
    },
    "every": {
        "default": None,
        "help": "keep running with this interval, such as '1 minute'",
    },
}

_COMMANDS: list[Callable[..., None]] = []


def _command(function: Callable[..., None]) -> Callable[..., None]:
    _COMMANDS.append(function)
    return function


@_command
def _ingest(spark, csv, output, camel_case, iso_times):
    """Load CSV exports into a typed table and quarantine malformed lines."""
    ingest.ingest_folder(spark, csv, output, camel_case, iso_times)


@_command
def _audit(spark, csv, output, camel_case):
    """Audit every line of the CSV exports and infer their column types."""
    lines_df = exports.read_numbered_csv_lines(spark, csv)
    ingest.audit_export_lines(lines_df, output, camel_case).show(_MAX_DISPLAY_ROWS)
    exports.infer_column_types(lines_df).show(_MAX_DISPLAY_ROWS)


@_command
def _describe(spark, definitions, transactions):
    """Show a data dictionary with each column's definition, type and completeness."""
    definitions_df = exports.read_definitions(spark, definitions)
    data_dictionary(definitions_df, read_table(spark, transactions)).show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


@_command
def _validate(spark, transactions, output, snapshot):
    """Count and write the transactions that fail a validation rule."""
    profile.validate_transactions(
        read_table(spark, transactions), output, snapshot
    ).show()


@_command
def _profile(spark, transactions, output):
    """Write all data profiling reports."""
    profile.profile_transactions(spark, transactions, output).sort("column_no").show(
        _MAX_DISPLAY_ROWS
    )


@_command
def _profile_csv(spark, csv, output):
    """Write profiling reports for any CSV files with headers, inferring column types."""
    profile.profile_csv_files(spark, csv, output).sort("column_name").show(
        _MAX_DISPLAY_ROWS
    )


@_command
def _features(spark, transactions, output, snapshot, key, iso_times):
    """Build the customer feature table."""
    features.build_features(spark, transactions, output, snapshot, key, iso_times)


@_command
def _feature_file(spark, csv, output, snapshot, camel_case, iso_times):
    """Build customer features from CSV exports and write them to a CSV file."""
    features.build_feature_file(spark, csv, output, snapshot, camel_case, iso_times)


@_command
def _label(spark, feature_table, transactions, output, snapshot, key):
    """Cluster the customers and label the least engaged cluster high risk."""
    labels.label_customers(
        spark, feature_table, transactions, output, snapshot, key=key
    )


@_command
def _label_file(
    spark, csv, transactions, labelled_csv, output, key, spelling, snapshot
):
    """Label an external feature CSV and publish the result."""
    paths = (csv, transactions, labelled_csv, output)
    labels.label_feature_file(spark, *paths, key, dict(spelling), snapshot)


@_command
def _to_csv(spark, feature_table, output, key):
    """Export a feature table or labelled table to CSV with a header."""
    write_feature_csv(read_feature_table(spark, feature_table, key=key), output, key)


@_command
def _train(spark, labelled, output, model, leave_out, key):
    """Train, evaluate and register logistic regression and boosted tree models."""
    settings = training.TrainingSettings(model, tuple(leave_out), key=key)
    training.train_models(spark, labelled, output, settings).drop("params").show()


@_command
def _evidence(spark, labelled, output, monotone):
    """Bin every feature and write each bin's weight of evidence (WoE)."""
    bins_df = fit_woe_encoding(
        read_feature_table(spark, labelled, [LABEL]), output, monotone
    )
    iv_df = bins_df.select("feature", "information_value").distinct()
    iv_df.sort("information_value", ascending=False).show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


@_command
def _scorecard(spark, labelled, output, monotone):
    """Fit and evaluate a points-based scorecard, then score every customer."""
    build_scorecard(read_feature_table(spark, labelled, [LABEL]), output, monotone)


@_command
def _run(spark, transactions, output, run_name, snapshot, model, leave_out, key):
    """Run the end-to-end scoring pipeline, or resume an interrupted run."""
    settings = training.TrainingSettings(model, tuple(leave_out), key=key)
    end_to_end.ScoringRun(
        spark, transactions, output, run_name, snapshot, settings
    ).run()


@_command
def _score(spark, transactions, registry, output, snapshot, model, version, key):
    """Score every customer in a transaction table."""
    risk_model = ModelRegistry(spark, registry).load(model, version)
    scoring.score_transactions(
        read_table(spark, transactions), risk_model, output, snapshot, key
    )


@_command
def _score_features(spark, feature_table, registry, output, model, version):
    """Score every row in a feature table."""
    risk_model = ModelRegistry(spark, registry).load(model, version)
    scoring.score_feature_table(
        read_feature_table(spark, feature_table), risk_model, output
    )


@_command
def _score_best(spark, feature_table, labelled, registry, output, model):
    """Score a feature table with the model version that performs best on the labelled data."""
    labelled_df = read_feature_table(spark, labelled, [LABEL])
    features_df = read_feature_table(spark, feature_table)
    scoring.score_with_best_model(
        ModelRegistry(spark, registry), labelled_df, features_df, output, model
    )


@_command
def _explain(spark, feature_table, registry, output, model, version):
    """Compute exact feature contributions to each customer's boosted model score."""
    risk_model = ModelRegistry(spark, registry).load(model, version, BOOSTED)
    scoring.explain_scores(read_feature_table(spark, feature_table), risk_model, output)


@_command
def _drift(spark, requests, labelled, registry, output, model, version):
    """Report daily drift between scoring requests and the training data."""
    risk_model = ModelRegistry(spark, registry).load(model, version)
    report_drift(
        read_table(spark, requests),
        read_feature_table(spark, labelled),
        risk_model,
        output,
    )


@_command
def _answer(spark, requests, registry, output, model, version):
    """Process a table of scoring requests."""
    risk_model = ModelRegistry(spark, registry).load(model, version)
    scoring.write_request_scores(read_table(spark, requests), risk_model, output)


@_command
def _refresh(spark, transactions, feed_path, delivery, output, snapshot):
    """Merge a feed delivery into the transaction and customer tables, creating them if needed."""
    customer_view = feed.CustomerView(spark, output, snapshot)
    customer_view.create(read_table(spark, transactions))
    customer_view.apply(read_table(spark, feed_path), delivery)


@_command
def _watch_exports(spark, csv, output, camel_case, iso_times, every):
    """Stream: ingest CSV exports as they arrive."""
    watch_exports(
        spark, csv, output, camel_case, Pace(every), iso_times
    ).awaitTermination()


@_command
def _serve(spark, requests, registry, output, model, every):
    """Stream: process scoring requests as they arrive."""
    serve_requests(
        spark, requests, registry, output, model, Pace(every)
    ).awaitTermination()


@_command
def _monitor(spark, requests, registry, output, model, every):
    """Stream: maintain hourly metrics for scoring requests."""
    monitor_requests(
        spark, requests, registry, output, model, Pace(every)
    ).awaitTermination()


@_command
def _track_customers(spark, transactions, output, snapshot, every):
    """Stream: keep the unscaled customer table up to date."""
    track_customers(
        spark, transactions, output, snapshot, Pace(every)
    ).awaitTermination()


@_command
def _track_risk(
    spark, transactions, feed_path, registry, output, snapshot, model, every
):
    """Stream: update customer risk scores from a feed that includes corrections."""
    paths = (transactions, feed_path, registry, output)
    track_risk(
        spark, *paths, snapshot, model_name=model, pace=Pace(every)
    ).awaitTermination()


@_command
def _profile_feed(spark, feed_path, output, every):
    """Stream: maintain a daily profile of the feed's numeric columns."""
    profile_feed(spark, feed_path, output, Pace(every)).awaitTermination()


@_command
def _alert(spark, transactions, feed_path, output, every):
    """Stream: flag outliers in the feed using IQR bounds from historical transactions."""
    alert_on_outliers(
        spark, transactions, feed_path, output, Pace(every)
    ).awaitTermination()


@_command
def _superseded(spark, table):
    """List a table's superseded version directories, whose data files are no longer needed."""
    for version in VersionedFolder(spark, table).superseded():
        print(version.path)


@_command
def _queries(spark):
    """List the built-in queries."""
    for name, query in get_all_queries().items():
        print(f"{name}: {query.__doc__}")


@_command
def _query(spark, name, data_dir):
    """Run a built-in query and show its first rows."""
    if name not in get_all_queries():
        raise MissingInputError(
            f"There is no query {name}; the queries command lists them."
        )
    get_all_queries()[name](spark, data_dir).show(_MAX_DISPLAY_ROWS)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "riskloom", description="Customer risk scoring on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in _COMMANDS:
        name = command.__name__.strip("_").replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters)[1:]:
            spec = _ARGUMENTS[parameter]
            flag = (
                f"--{parameter.replace('_', '-')}" if "default" in spec else parameter
            )
            subparser.add_argument(flag, **spec)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = vars(_parser().parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        arguments.pop("command")(spark or get_session(), **arguments)
    except RiskloomError as error:
        print(f"riskloom: {error}", file=sys.stderr)
        return 1
    return 0
