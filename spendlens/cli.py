"""Command line: run a job against a persistent namespace, or a predefined query against a directory of tables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from spendlens import commands
from spendlens.functions.csv_fields import STANDARD_CSV
from spendlens.jobs.audit import AuditError
from spendlens.jobs.clean import LEDGER, LedgerError
from spendlens.operators.checklist import CHECKS
from spendlens.queries.catalog import all_queries, render_markdown
from spendlens.session import job_session
from spendlens.sources.csv_files import write_csv
from spendlens.sources.namespace import Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exit with an error message and status 1 if input is missing or a check fails."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        plain_text = "\n".join(
            f"{name}: {inspect.getdoc(query)}" for name, query in all_queries().items()
        )
        print(render_markdown() if args.markdown else plain_text)
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("spendlens").setLevel(logging.INFO)
    try:
        _output_result(_run_job(args), args)
    except (AuditError, LedgerError, FileNotFoundError) as error:
        raise SystemExit(f"{args.command} failed:\n{error}") from error


def _run_job(args: argparse.Namespace) -> DataFrame:
    spark = job_session()
    if args.command == "query":
        return all_queries()[args.name](spark, args.data)
    return args.job(Namespace(spark, args.namespace, args.location), args)


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if not args.output:
        result.show(args.rows, truncate=40)
    elif args.format == "csv":
        write_csv(result, args.output)
    else:
        result.write.parquet(args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spendlens", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    list_parser = subparsers.add_parser("list", help="List the ready-made queries.")
    list_parser.add_argument(
        "--markdown", action="store_true", help="as a page with one section per topic"
    )

    def add_command(
        name: str, summary: str, reads_data: bool
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        if reads_data:
            subparser.add_argument(
                "--data",
                required=True,
                help="folder with the staged files or input tables",
            )
        subparser.add_argument(
            "--rows",
            type=int,
            default=20,
            help="rows of the result to show (default: 20)",
        )
        subparser.add_argument(
            "--output", help="write the whole result to this new folder instead"
        )
        subparser.add_argument(
            "--format",
            choices=("parquet", "csv"),
            default="parquet",
            help="of the output",
        )
        return subparser

    def add_job(
        name: str, job: Callable, reads_data: bool = False
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, inspect.getdoc(job), reads_data)
        subparser.add_argument(
            "--location", required=True, help="folder that holds the namespace's tables"
        )
        subparser.add_argument(
            "--namespace", default="finance", help="catalog database (default: finance)"
        )
        subparser.set_defaults(job=job)
        return subparser

    query_parser = add_command("query", "Run a ready-made query.", reads_data=True)
    query_parser.add_argument(
        "name",
        choices=all_queries(),
        metavar="name",
        help="one of those that 'list' shows",
    )

    add_job("run", commands.run_all, reads_data=True)
    add_job("load", commands.load_files, reads_data=True)
    import_parser = add_job("import", commands.import_folder, reads_data=True)
    import_parser.add_argument("table", choices=commands.IMPORTABLE_SPECS)
    import_parser.add_argument("--delimiter", default=STANDARD_CSV.delimiter)
    import_parser.add_argument("--quote", default=STANDARD_CSV.quote)
    import_parser.add_argument(
        "--header-lines", type=int, default=STANDARD_CSV.header_lines
    )
    import_parser.add_argument(
        "--null",
        nargs="+",
        default=[],
        metavar="TOKEN",
        help="further values that mean null",
    )
    add_job("sync", commands.sync_files, reads_data=True)
    add_job("profile", commands.profile_tables)
    check_parser = add_job("check", commands.check_tables)
    check_parser.add_argument(
        "--waive",
        nargs="+",
        default=[],
        choices=CHECKS,
        metavar="CHECK",
        help="any of: %(choices)s",
    )
    add_job("clean", commands.clean_ledger)
    release_parser = add_job("release", commands.release_ledger)
    release_parser.add_argument(
        "--ledger", default=LEDGER, help="the table to release (default: %(default)s)"
    )
    add_job("analyze", commands.analyze, reads_data=True)
    add_job("revise", commands.revise_budget, reads_data=True)
    add_job("append", commands.append_deliveries, reads_data=True)
    add_job("totals", commands.refresh_totals, reads_data=True)
    add_job("star", commands.build_star)
    add_job("superseded", commands.list_superseded)

    archive_parser = add_job("archive", commands.archive_ledger)
    archive_parser.add_argument(
        "--to", required=True, help="folder for the subfolders reportable and set_aside"
    )
    archive_parser.add_argument(
        "--month",
        type=int,
        choices=range(1, 13),
        help="rewrite this month of an existing archive",
    )
    dashboard_parser = add_job("dashboard", commands.show_dashboard)
    dashboard_parser.add_argument(
        "--quarter",
        type=int,
        choices=range(1, 5),
        help="default: the first that has rows",
    )
    stream_parser = add_job("stream", commands.run_stream, reads_data=True)
    stream_parser.add_argument("table", choices=commands.STREAMING_TABLES)
    stream_parser.add_argument(
        "--every",
        help="keep running at an interval such as '1 minute' (default: stop when caught up)",
    )
    return parser
