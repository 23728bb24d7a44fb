"""Command-line interface: ``python -m citytide refresh | run | list``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from citytide.functions.arrivals import FEATURED_STATIONS
from citytide.functions.times import as_wall_clock
from citytide.jobs import discover_jobs
from citytide.plans.exports.arrivals import BoardOptions
from citytide.plans.exports.refresh import refresh
from citytide.session import create_cluster_session, create_local_session
from citytide.sources.tables import CatalogSchema, Location


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    source = common.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--input",
        metavar="FOLDER",
        help="folder with a <table>.parquet for each input table",
    )
    source.add_argument(
        "--schema",
        metavar="[CATALOG.]SCHEMA",
        help="read the input tables by name from this schema",
    )
    common.add_argument(
        "--table",
        action="append",
        default=[],
        metavar="INPUT=NAME",
        help="an input that the schema calls otherwise",
    )
    common.add_argument(
        "--target",
        type=as_wall_clock,
        help="the time that arrival boards show, on the city's clock",
    )
    common.add_argument(
        "--cores",
        type=int,
        help="run on this many local cores, not on the master of spark-submit",
    )

    parser = argparse.ArgumentParser(
        prog="citytide", description="City transport analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    refresh_cmd = subparsers.add_parser(
        "refresh", parents=[common], help="publish the documents of the map page"
    )
    refresh_cmd.add_argument(
        "--out-dir",
        required=True,
        help="folder for profile.js, boundary.js and arrivals.js",
    )
    refresh_cmd.add_argument(
        "--arrivals-only",
        action="store_true",
        help="leave the profile and the boundary as they are",
    )
    refresh_cmd.add_argument(
        "--featured",
        nargs="*",
        default=FEATURED_STATIONS,
        metavar="STATION",
        help="listed first",
    )
    refresh_cmd.add_argument(
        "--date-column",
        help="the date column by which the arrival log is partitioned, if any",
    )

    run_cmd = subparsers.add_parser("run", parents=[common], help="run any job")
    run_cmd.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run_cmd.add_argument("--out-dir", help="folder for what the job stores")
    run_cmd.add_argument(
        "--save",
        metavar="FOLDER",
        help="save the result in this new Parquet folder; do not show it",
    )
    return parser


def _resolve_location(args: argparse.Namespace) -> Location:
    if args.input:
        return args.input
    catalog, _, schema = args.schema.rpartition(".")
    return CatalogSchema(
        catalog or "spark_catalog",
        schema,
        dict(pair.split("=", 1) for pair in args.table),
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:33}{inspect.getdoc(job).splitlines()[0]}"
                for name, job in sorted(discover_jobs().items())
            )
        )
        return

    job = refresh if args.command == "refresh" else discover_jobs()[args.job]
    job_kwargs = {
        name: getattr(args, name, None)
        for name in ("out_dir", "target", "arrivals_only")
    }
    job_kwargs = {
        name: value for name, value in job_kwargs.items() if value is not None
    }
    if args.command == "refresh":
        job_kwargs["options"] = BoardOptions(
            args.featured, date_column=args.date_column
        )
    job_params = inspect.signature(job).parameters.keys()
    for name in job_kwargs.keys() - job_params:
        parser.error(f"{job.__name__} takes no --{name.replace('_', '-')}")
    if "target" in job_params - job_kwargs.keys():
        parser.error(f"{job.__name__} needs --target")

    spark = create_local_session(args.cores) if args.cores else create_cluster_session()
    result_df = job(spark, _resolve_location(args), **job_kwargs)
    if getattr(args, "save", None):
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=60)
