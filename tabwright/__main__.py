"""Command line: ``python -m tabwright list``, ``import TABLE FILES --data FOLDER`` and ``run JOB --data FOLDER``."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Mapping, Sequence

from tabwright.catalog import discover_jobs, get_job_summary, has_parameter
from tabwright.session import build_session
from tabwright.sources.importing import (
    CSV_TABLES,
    IMPORTABLE_TABLES,
    import_table,
    rejected_path,
)
from tabwright.sources.storage import write_atomically

DEFAULT_JOB = "search_top_five_by_booking_rate"


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tabwright", description="Tabular analytics jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show the jobs and what they do")

    import_parser = subparsers.add_parser(
        "import", help="make an input table from CSV files or workbooks"
    )
    import_parser.add_argument("table", choices=IMPORTABLE_TABLES)
    import_parser.add_argument("source", help="a file, or a folder of files")

    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument(
        "job",
        nargs="?",
        default=DEFAULT_JOB,
        help="a name from 'list' (default %(default)s)",
    )
    run_parser.add_argument(
        "--out",
        help="folder for the job's own outputs; give the same one again to resume",
    )
    run_parser.add_argument(
        "--ranker",
        help="for ranker_score_only: the --out folder of the run that trained the ranker",
    )
    run_parser.add_argument(
        "--save",
        help="new folder to store the result in as Parquet, instead of showing it",
    )
    run_parser.add_argument(
        "--show",
        type=int,
        default=20,
        help="number of result rows to show (default 20)",
    )

    for subparser in (import_parser, run_parser):
        subparser.add_argument(
            "--data", required=True, help="folder with the input tables"
        )
        subparser.add_argument(
            "--master",
            help="Spark master, such as local[8]; leave out under spark-submit",
        )
    return parser


def _run(
    parser: argparse.ArgumentParser,
    args: argparse.Namespace,
    known: Mapping[str, Callable],
) -> None:
    job = known.get(args.job)
    if job is None:
        parser.error(f"unknown job {args.job!r}; see 'tabwright list'")
    if args.out and not has_parameter(job, "out_dir"):
        parser.error(
            f"{args.job} has no outputs of its own; use --save to store its result"
        )
    if args.ranker and not has_parameter(job, "ranker_dir"):
        parser.error(f"{args.job} uses no stored ranker")
    dir_kwargs = {"out_dir": args.out, "ranker_dir": args.ranker}
    spark = build_session(args.master)
    result_df = job(
        spark, args.data, **{name: path for name, path in dir_kwargs.items() if path}
    )
    if args.save:
        write_atomically(spark, args.save, result_df.write.parquet)
    else:
        result_df.show(args.show, truncate=40)


def _run_import(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    print(
        f"{args.table}: {import_table(spark, args.table, args.source, args.data).count()} rows"
    )
    if args.table in CSV_TABLES:
        quarantine_path = rejected_path(args.data, args.table)
        for status, count in sorted(
            spark.read.parquet(quarantine_path).groupBy("status").count().collect()
        ):
            print(f"rejected as {status}: {count} records, kept in {quarantine_path}")


def main(
    argv: Sequence[str] | None = None, known: Mapping[str, Callable] | None = None
) -> None:
    """Run the CLI with the jobs in ``known``, defaulting to the job catalog."""
    parser = _build_parser()
    known = known or discover_jobs()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in known.items():
            print(f"{name:36} {get_job_summary(job)}")
    elif args.command == "import":
        _run_import(args)
    else:
        _run(parser, args, known)


if __name__ == "__main__":
    main()
