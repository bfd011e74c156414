"""Command-line interface: ``update`` sets floors, ``run`` runs a job by name, ``stream`` processes incoming files."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from floorwright.jobs import discover_jobs
from floorwright.operators.tenants import create_single_tenant_df
from floorwright.plans.delivery import update_service
from floorwright.plans.floor_run import TenantRunError
from floorwright.plans.floor_update import update_from_folder, update_from_tables
from floorwright.rules import (
    DEFAULT_AD_TYPE,
    DEFAULT_PLATFORM,
    DEFAULT_RULES,
    FloorRules,
)
from floorwright.schemas import TENANTS_SCHEMA
from floorwright.session import build_session
from floorwright.sinks.ad_service import FAILED
from floorwright.sinks.tables import Table, store
from floorwright.sources.ad_service import (
    DEFAULT_CONNECTIONS,
    HttpAdService,
    key_from_environment,
)
from floorwright.streaming.live import STREAMS, run_stream
from floorwright.workspace import scratch_scope

# Job parameters exposed as options of the ``run`` command.
_JOB_OPTIONS = {
    "caps": {"type": int, "nargs": "+", "help": "the price caps to compare"},
    "days": {"type": date.fromisoformat, "nargs": "+", "help": "the days to backfill"},
    "hold_out_from": {
        "type": datetime.fromisoformat,
        "help": "models learn only from requests before this time",
    },
    "max_factor": {"type": float, "help": "how far a floor may move in one run"},
    "min_samples": {
        "type": int,
        "help": "the sales that a country needs for percentiles of its own",
    },
    "tiers": {"type": int, "help": "the number of price tiers"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        for name, job in sorted(discover_jobs().items()):
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    if usage_error := _get_usage_error(arguments):
        parser.error(usage_error)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(arguments.master)
    try:
        with scratch_scope(spark):
            return arguments.handler(spark, arguments)
    except TenantRunError as error:
        print(f"{error.status}: {error}", file=sys.stderr)
        return 1


def _run_update(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Update floors. Failed validation raises for a single tenant; batches report it in the summary and status table."""
    single_tenant = arguments.tenants is None
    if single_tenant:
        app_fields = arguments.customer_id, arguments.app_id, arguments.package_name
        tenants = create_single_tenant_df(
            spark, *app_fields, arguments.platform, arguments.ad_type
        )
    else:
        tenants = spark.read.schema(TENANTS_SCHEMA).parquet(arguments.tenants)
    rules = FloorRules(
        arguments.cap,
        arguments.cap_setback,
        arguments.name_token,
        arguments.excluded_suffix,
    )
    roots = (arguments.input_root or arguments.data_dir, arguments.output)
    outcome_counts = {}
    if arguments.service_url:
        service = HttpAdService(
            arguments.service_url, key_from_environment, arguments.connections
        )
        outcome_counts = _report_value_counts(
            update_service(*roots, tenants, service, rules, single_tenant), "outcome"
        )
    elif arguments.input_root:
        update_from_folder(*roots, tenants, rules, single_tenant)
    else:
        update_from_tables(*roots, tenants, rules, single_tenant)
    _report_value_counts(Table(spark, f"{arguments.output}/status").read(), "status")
    return int(FAILED in outcome_counts)


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> int:
    job = discover_jobs()[arguments.job]
    options = {
        name: value
        for name, value in vars(arguments).items()
        if name in inspect.signature(job).parameters
    }
    path = f"{arguments.output}/{arguments.job}"
    print(f"{store(job(spark, **options), path).count()} rows in {path}")
    return 0


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> int:
    run_stream(
        spark,
        arguments.stream,
        arguments.data_dir,
        arguments.output,
        arguments.interval,
    )
    return 0


def _report_value_counts(df: DataFrame, column: str) -> dict[str, int]:
    """Print and return the value counts of a low-cardinality ``column``."""
    counts = dict(sorted(df.groupBy(column).count().collect()))
    print(
        f"{column}: {', '.join(f'{count} {value}' for value, count in counts.items()) or 'none'}"
    )
    return counts


def _get_usage_error(arguments: argparse.Namespace) -> str | None:
    """Return an error message if the combination of options is invalid, otherwise None."""
    if arguments.command == "update":
        if not arguments.tenants and None in (arguments.app_id, arguments.package_name):
            return "--customer-id needs --app-id and --package-name"
        if arguments.service_url and not arguments.input_root:
            return "--service-url needs --input-root"
    if arguments.command == "run":
        for name in (
            _JOB_OPTIONS.keys()
            - inspect.signature(discover_jobs()[arguments.job]).parameters.keys()
        ):
            if name in arguments:
                return f"{arguments.job} doesn't take {_to_cli_flag(name)}"
    return None


def _to_cli_flag(parameter: str) -> str:
    return f"--{parameter.replace('_', '-')}"


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "floorwright", description="Price floors for in-app ads, computed with Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default whatever spark-submit was given"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe the jobs that 'run' knows")

    update = subparsers.add_parser(
        "update", help="set floors from each tenant's newest percentile file"
    )
    input_group = update.add_mutually_exclusive_group(required=True)
    input_group.add_argument(
        "--input-root",
        help="a folder tree with percentile/ and, without a service, ad_units/",
    )
    input_group.add_argument(
        "--data-dir", help="a folder with the Parquet tables store_objects and ad_units"
    )
    tenant_group = update.add_mutually_exclusive_group(required=True)
    tenant_group.add_argument("--tenants", help="a Parquet table of tenants")
    tenant_group.add_argument("--customer-id", type=int, help="run one tenant")
    update.add_argument("--app-id", type=int)
    update.add_argument("--package-name")
    update.add_argument("--platform", default=DEFAULT_PLATFORM)
    update.add_argument("--ad-type", default=DEFAULT_AD_TYPE)
    update.add_argument(
        "--service-url",
        help="read the units from the ad service and send the floors to it",
    )
    update.add_argument(
        "--connections",
        type=int,
        default=DEFAULT_CONNECTIONS,
        help="calls to the service at one time",
    )
    update.add_argument(
        "--cap",
        type=float,
        default=DEFAULT_RULES.cap,
        help="highest CPM taken at face value",
    )
    update.add_argument("--cap-setback", type=float, default=DEFAULT_RULES.cap_setback)
    update.add_argument(
        "--name-token",
        default=DEFAULT_RULES.name_token,
        help="marks the units to manage",
    )
    update.add_argument(
        "--excluded-suffix",
        default=DEFAULT_RULES.excluded_suffix,
        help="marks the catch-all unit",
    )

    run = subparsers.add_parser(
        "run", help="run one job on a folder of Parquet tables and store its result"
    )
    run.add_argument(
        "job", choices=sorted(discover_jobs()), metavar="job", help="see 'list'"
    )
    run.add_argument("--data-dir", required=True)
    for name, settings in _JOB_OPTIONS.items():
        run.add_argument(_to_cli_flag(name), default=argparse.SUPPRESS, **settings)

    stream = subparsers.add_parser(
        "stream", help="keep tables current from the files that land in a data folder"
    )
    stream.add_argument("stream", choices=sorted(STREAMS))
    stream.add_argument("--data-dir", required=True)
    stream.add_argument(
        "--interval",
        help="such as '10 minutes'; without it the stream catches up and ends",
    )

    for subparser, handler in [
        (update, _run_update),
        (run, _run_job),
        (stream, _run_stream),
    ]:
        subparser.add_argument(
            "--output", required=True, help="the folder for everything that is stored"
        )
        subparser.set_defaults(handler=handler)
    return parser
