"""Command-line interface. Arguments are validated before Spark starts, so an invalid command writes nothing."""

from __future__ import annotations

import argparse
import datetime as dt
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import functions as F

from monthwise.named_queries import discover_queries
from monthwise.operators.columns import union_feeds
from monthwise.operators.filters import keep_values
from monthwise.plans.features.publish import publish_features, reload_batches
from monthwise.plans.incremental import FolderJob, Job
from monthwise.plans.jobs import JOBS, WIDE_JOBS, run_id, run_jobs
from monthwise.plans.market.reports import BENCHMARK
from monthwise.plans.store.progress import adopt_finished_folders
from monthwise.plans.weather.extract import extract_and_transform
from monthwise.plans.web.monthly import SEGMENTED_SITE, WebJob
from monthwise.plans.web.wide import WideWebJob
from monthwise.session import build_session
from monthwise.sources.lake import Lake
from monthwise.sources.tables import SCHEMAS
from monthwise.storage import QUERY_OUTPUT_DIR, exists

ALL_JOBS = "all"

EXIT_FAILURE = 1
EXIT_USAGE_ERROR = 2


def _configure_jobs(arguments: argparse.Namespace) -> dict[str, Job]:
    wide_job = WideWebJob(
        arguments.segmented_site, arguments.site, dict(arguments.rename)
    )
    return (
        JOBS
        | WIDE_JOBS
        | {job.name: job for job in (WebJob(arguments.segmented_site), wide_job)}
    )


def _select_jobs(names: Sequence[str], jobs: dict[str, Job]) -> list[Job]:
    return [
        job
        for name, job in jobs.items()
        if name in names or (ALL_JOBS in names and name in JOBS)
    ]


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not (name and separator and value):
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_location(text: str) -> tuple[str, str]:
    name, path = _parse_assignment(text)
    if name not in {*SCHEMAS, *[job.feed for job in JOBS.values()]}:
        raise argparse.ArgumentTypeError(f"{name!r} is neither a feed nor a table")
    return name, path.rstrip("/")


def _run(lake: Lake, arguments: argparse.Namespace) -> int:
    """Load the pending batches of the named jobs into their cleaned and transformed layers."""
    jobs = _select_jobs(arguments.jobs, _configure_jobs(arguments))
    if arguments.adopt:
        for job in jobs:
            if isinstance(job, FolderJob):
                adopt_finished_folders(lake, job)
    reports = run_jobs(lake, jobs)
    for report in reports:
        summary = (
            f"{report.output_rows} rows, {report.first_date} to {report.last_date}"
        )
        print(
            f"{report.job_name}: {report.error or f'{summary}, {report.pending_batches} batches pending'}"
        )
    return (
        EXIT_FAILURE
        if any(
            report.error or (arguments.strict and report.pending_batches)
            for report in reports
        )
        else 0
    )


def _reload(lake: Lake, arguments: argparse.Namespace) -> int:
    """Process batches again that were corrected in place, and write what that changes in the feature store."""
    job = _configure_jobs(arguments)[arguments.job]
    known_batches_df = (
        keep_values(lake.ledger(job.name).entries(), "batch", arguments.folders)
        .select("batch")
        .distinct()
    )
    if unknown_batches := sorted(
        set(arguments.folders) - {row.batch for row in known_batches_df.collect()}
    ):
        print(
            f"monthwise: error: {job.name} has never seen: {', '.join(unknown_batches)}",
            file=sys.stderr,
        )
        return EXIT_USAGE_ERROR
    path = lake.path(f"features/changes/{job.feed}/{run_id()}")
    reload_batches(lake, job, arguments.folders).write.parquet(path)
    print(path)
    return 0


def _extract(lake: Lake, arguments: argparse.Namespace) -> int:
    """Land a weather snapshot from the provider's archive, then transform it."""
    extract_and_transform(lake, arguments.as_of, arguments.months)
    return 0


def _build_features(lake: Lake, arguments: argparse.Namespace) -> int:
    """Build the monthly feature table, the feature store and the wide export from the jobs' layers."""
    publish_features(lake, arguments.benchmark)
    return 0


def _run_query(lake: Lake, arguments: argparse.Namespace) -> int:
    """Run a named query on the input root, keeping its result and all it stores under the output root."""
    output_dir = lake.path(f"queries/{arguments.name}/{run_id()}")
    lake.spark.conf.set(QUERY_OUTPUT_DIR, output_dir)
    try:
        discover_queries()[arguments.name](lake.spark, lake.input_root).write.parquet(
            f"{output_dir}/result"
        )
    finally:
        lake.spark.conf.unset(QUERY_OUTPUT_DIR)
    print(f"{output_dir}/result")
    return 0


def _list_problems(lake: Lake, arguments: argparse.Namespace) -> int:
    """List what kept batches pending in each job's latest run."""
    jobs = _select_jobs(arguments.jobs, JOBS | WIDE_JOBS)
    problems_df = union_feeds(
        [
            lake.ledger(job.name).problems().select(F.lit(job.name).alias("job"), "*")
            for job in jobs
        ]
    )
    for row in problems_df.orderBy("job", "batch", "source").toLocalIterator():
        print(row.job, row.batch, row.status, row.source or "", row.reason, sep="\t")
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="monthwise",
        description="Turn indicator feeds into monthly feature tables.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        action: Callable[[Lake, argparse.Namespace], int],
        takes_jobs: bool = False,
    ):
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        if takes_jobs:
            job_names = [*JOBS, ALL_JOBS, *WIDE_JOBS]
            subparser.add_argument(
                "jobs", nargs="+", choices=job_names, metavar="job", help="%(choices)s"
            )
        subparser.add_argument(
            "--input", required=True, help="root of the raw deliveries and side tables"
        )
        subparser.add_argument(
            "--output", required=True, help="root of the layers and the ledgers"
        )
        subparser.add_argument(
            "--table-prefix",
            default="",
            help="put before every table name, such as 'analytics.'",
        )
        subparser.add_argument(
            "--location",
            type=_parse_location,
            action="append",
            default=[],
            metavar="NAME=PATH",
            help="where a feed's deliveries or a side table lie, if not under the input root",
        )
        return subparser

    run_parser = add_command("run", _run, takes_jobs=True)
    run_parser.add_argument(
        "--strict", action="store_true", help="also fail if a batch stays pending"
    )
    run_parser.add_argument(
        "--adopt",
        action="store_true",
        help="skip series folders that have outputs under the input root",
    )
    reload_parser = add_command("reload", _reload)
    reload_parser.add_argument(
        "job", choices=[*JOBS, *WIDE_JOBS], metavar="job", help="%(choices)s"
    )
    reload_parser.add_argument(
        "folders",
        nargs="+",
        metavar="folder",
        help="a batch, named as in the job's ledger",
    )
    for job_parser in (run_parser, reload_parser):
        job_parser.add_argument(
            "--segmented-site",
            default=SEGMENTED_SITE,
            help="the site that reports by segment",
        )
        job_parser.add_argument(
            "--site",
            action="append",
            help="a site for the wide web table; all by default",
        )
        job_parser.add_argument(
            "--rename",
            type=_parse_assignment,
            action="append",
            default=[],
            metavar="SITE=HEADER",
            help="a traffic header",
        )
    extract_parser = add_command("extract", _extract)
    extract_parser.add_argument(
        "--as-of",
        type=dt.date.fromisoformat,
        default=dt.date.today(),
        help="the run date",
    )
    extract_parser.add_argument(
        "--months",
        type=int,
        help="look back this far instead of deciding from what has landed",
    )
    features_parser = add_command("features", _build_features)
    features_parser.add_argument(
        "--benchmark", default=BENCHMARK, help="the ticker of the market index"
    )
    add_command("query", _run_query).add_argument(
        "name", choices=list(discover_queries()), metavar="name", help="%(choices)s"
    )
    add_command("problems", _list_problems, takes_jobs=True)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = build_session()
    if not exists(spark, arguments.input):
        print(
            f"monthwise: error: no such input root: {arguments.input}", file=sys.stderr
        )
        return EXIT_USAGE_ERROR
    lake = Lake(
        spark,
        arguments.input,
        arguments.output,
        arguments.table_prefix,
        dict(arguments.location),
    )
    return arguments.action(lake, arguments)
