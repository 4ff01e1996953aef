"""The command line: list the jobs, run one, or turn scraper folders into input tables."""

import argparse
import inspect
import re
from collections.abc import Sequence

from pyspark.sql import SparkSession

from prospectra.layout import SiteRules
from prospectra.registry import JOBS
from prospectra.session import build_session
from prospectra.sources.outputs import OutputFolder
from prospectra.sources.site_folders import read_site_folder_tables


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the requested command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:<28} {inspect.getdoc(job).splitlines()[0]}")
    elif args.command == "import":
        for name, table in read_site_folder_tables(
            _create_spark_session(args), args.folders
        ).items():
            table.write.parquet(f"{args.data}/{name}.parquet")
    else:
        _run_job_from_args(parser, args)


def _run_job_from_args(
    parser: argparse.ArgumentParser, args: argparse.Namespace
) -> None:
    job = JOBS[args.job]
    job_params = inspect.signature(job).parameters
    options = {"out_dir": args.out, "run_id": args.run_id, "sites": args.sites}
    options |= {
        "years": args.years,
        "rules": args.years and SiteRules(years=args.years),
    }
    for option in ("run_id", "sites", "rules" if "rules" in job_params else "years"):
        if options[option] and option not in job_params:
            parser.error(f"{args.job} takes no --{option.replace('_', '-')}")

    spark = _create_spark_session(args)
    result = job(
        spark,
        args.data,
        **{
            name: value
            for name, value in options.items()
            if value and name in job_params
        },
    )
    if args.out:
        result = OutputFolder(spark, args.out).child("results").save(args.job, result)
    result.show(args.show, truncate=40)


def _create_spark_session(args: argparse.Namespace) -> SparkSession:
    return build_session(args.master, dict(args.conf))


def _parse_conf_entry(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _parse_year_range(text: str) -> range:
    match = re.fullmatch("([0-9]{4})-([0-9]{4})", text)
    if not match or match[1] > match[2]:
        raise argparse.ArgumentTypeError(
            f"expected FIRST-LAST, such as 2011-2025, got {text!r}"
        )
    return range(int(match[1]), int(match[2]) + 1)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    common_parser.add_argument(
        "--master", help="Spark master, unless spark-submit names one"
    )
    common_parser.add_argument(
        "--conf",
        type=_parse_conf_entry,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )

    parser = argparse.ArgumentParser(prog="prospectra", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run one job"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--out",
        help="folder for the job's outputs, and for its result under results/JOB",
    )
    run_parser.add_argument(
        "--run-id", help="yyyyMMdd_HHmmss; naming a stopped run resumes it"
    )
    run_parser.add_argument(
        "--sites",
        nargs="+",
        default=(),
        metavar="HOST",
        help="sites for crawl_sites to add",
    )
    run_parser.add_argument(
        "--years",
        type=_parse_year_range,
        metavar="FIRST-LAST",
        help="the years whose scores are valid",
    )
    run_parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows of the result to print"
    )

    import_parser = subparsers.add_parser(
        "import",
        parents=[common_parser],
        help="write input tables from scraper folders",
    )
    import_parser.add_argument("folders", help="folder with one subfolder per site")
    return parser
