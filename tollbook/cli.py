"""Ingest the conflict event feeds, publish the fatalities report, or run any other job."""

import argparse
import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from tollbook.catalog import get_all_jobs, reads_raw_feeds
from tollbook.plans.ingest.pages import PageLake
from tollbook.plans.ingest.releases import ReleaseLake
from tollbook.plans.ingest.repair import repair_lake
from tollbook.plans.reports.answers import aggregate_by_dimensions
from tollbook.plans.reports.fatalities import (
    publish_report,
    read_events,
    sum_fatalities,
    verify_totals,
)
from tollbook.plans.reports.from_raw import ingest_and_report
from tollbook.schema import DOWNLOAD_SCHEMA, HISTORICAL_VERSION, RESPONSE_SCHEMA
from tollbook.session import RAW_FEED_SETTINGS, build_session
from tollbook.sinks.publish import Table, write_parquet
from tollbook.sources.paged_api import PAGE_SIZE, PagedSource, UrlCall
from tollbook.sources.releases import (
    FILE_PREFIX,
    download_files,
    release_batches,
    read_stored_files,
)


def _ingest_pages(args: Namespace) -> None:
    """Ingest a dataset version from the paginated API into a lake."""
    spark = build_session(args.master, RAW_FEED_SETTINGS)
    lake = PageLake(spark, args.lake)
    if args.url:
        source = PagedSource(
            UrlCall(args.url), args.page_size, args.max_in_flight, pause_seconds=5
        )
        lake.ingest_whole_pull(
            source.fetch_pull(spark, args.api_version), args.api_version
        )
    else:
        lake.ingest(
            spark.read.schema(RESPONSE_SCHEMA).parquet(args.responses), args.api_version
        )
    lake.pulls(args.api_version).filter("NOT complete").show(truncate=False)


def _ingest_releases(args: Namespace) -> None:
    """Ingest a year's monthly or full-year CSV releases into a lake."""
    spark = build_session(args.master, RAW_FEED_SETTINGS)
    file_names = release_batches(args.year, args.months, args.prefix)
    if args.url:
        downloads = download_files(
            spark, [f"{args.url.rstrip('/')}/{name}" for name in file_names]
        )
    elif args.files:
        downloads = read_stored_files(
            spark, *[f"{args.files.rstrip('/')}/{name}" for name in file_names]
        )
    else:
        downloads = spark.read.schema(DOWNLOAD_SCHEMA).parquet(args.downloads)
    ReleaseLake(spark, args.lake, args.prefix).ingest(downloads, args.year, args.months)


def _compact(args: Namespace) -> None:
    """Compact the small files in a page lake."""
    PageLake(build_session(args.master), args.lake).compact(args.rows_per_file)


def _repair(args: Namespace) -> None:
    """Validate a release lake against its downloads and re-ingest the batches that fail."""
    spark = build_session(args.master, RAW_FEED_SETTINGS)
    findings = repair_lake(
        args.lake, spark.read.schema(DOWNLOAD_SCHEMA).parquet(args.downloads)
    )
    findings.filter("finding != 'sound'").show(truncate=False)


def _aggregate_lakes(args: Namespace) -> None:
    """Aggregate both lakes by year, region and conflict, with and without double counting."""
    write_parquet(
        aggregate_by_dimensions(
            build_session(args.master), args.historical, args.candidates
        ),
        args.output,
    )


def _report(args: Namespace) -> None:
    """Publish the fatalities report from the two ingested feeds."""
    events = read_events(
        build_session(args.master), args.historical, args.candidates, args.drifted
    )
    report = sum_fatalities(events)
    published = publish_report(
        report, args.output, _table(args), not args.keep_table, not args.many_files
    )
    if args.verify:
        verify_totals(events, folder=published)


def _run_end_to_end(args: Namespace) -> None:
    """Ingest both raw feeds and publish their report; rerun it to resume."""
    spark = build_session(args.master, RAW_FEED_SETTINGS)
    responses = spark.read.schema(RESPONSE_SCHEMA).parquet(args.responses)
    downloads = spark.read.schema(DOWNLOAD_SCHEMA).parquet(args.downloads)
    ingest_and_report(responses, downloads, args.root, _table(args), args.api_version)


def _run_job(args: Namespace) -> None:
    """Run a job on a data directory."""
    job = get_all_jobs()[args.job]
    spark = build_session(
        args.master, RAW_FEED_SETTINGS if reads_raw_feeds(job) else None
    )
    result = job(spark, args.data_dir, **dict(args.location))
    if args.output:
        write_parquet(result, args.output)
    else:
        result.show()


def _list_jobs(args: Namespace) -> None:
    """List the jobs that 'run' accepts."""
    print(
        "\n".join(
            f"{name:30} {inspect.getdoc(job).splitlines()[0]}"
            for name, job in get_all_jobs().items()
        )
    )


def _table(args: Namespace) -> Table:
    return Table(args.table, args.table_format, dict(args.table_option))


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _add_key_value_option(parser: ArgumentParser, flag: str, description: str) -> None:
    parser.add_argument(
        flag,
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="KEY=VALUE",
        help=description,
    )


def _add_table_options(parser: ArgumentParser) -> None:
    parser.add_argument("--table", required=True, help="name of the table to publish")
    parser.add_argument(
        "--table-format",
        default="parquet",
        help="a file format or a warehouse connector",
    )
    _add_key_value_option(
        parser,
        "--table-option",
        "an option of the table's writer, such as its path or staging bucket",
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tollbook", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable[[Namespace], None]) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        return subparser

    pages = add_command("ingest-pages", _ingest_pages)
    pages.add_argument("--lake", required=True)
    pages.add_argument("--api-version", default=HISTORICAL_VERSION)
    pages.add_argument("--page-size", type=int, default=PAGE_SIZE)
    pages.add_argument(
        "--max-in-flight", type=int, default=4, help="most calls open at a time"
    )
    source_group = pages.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--url", help="address of a page, with {page} and {page_size} to fill in"
    )
    source_group.add_argument(
        "--responses", help="Parquet log of responses fetched earlier"
    )

    releases = add_command("ingest-releases", _ingest_releases)
    releases.add_argument("--lake", required=True)
    releases.add_argument(
        "--year", type=int, required=True, help="two digits, as in the file names"
    )
    releases.add_argument(
        "--months", type=int, nargs="+", help="leave out for the full-year release"
    )
    releases.add_argument(
        "--prefix", default=FILE_PREFIX, help="what the file names have before '_v'"
    )
    source_group = releases.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--url", help="address of the folder to download the files from"
    )
    source_group.add_argument(
        "--files", help="folder, or pattern of folders, that holds the files"
    )
    source_group.add_argument(
        "--downloads", help="Parquet log of files downloaded earlier"
    )

    compact = add_command("compact", _compact)
    compact.add_argument("--lake", required=True)
    compact.add_argument("--rows-per-file", type=int, default=1_000_000)

    repair = add_command("repair", _repair)
    repair.add_argument("--lake", required=True)
    repair.add_argument(
        "--downloads", required=True, help="Parquet log of downloaded files"
    )

    answers = add_command("answers", _aggregate_lakes)
    answers.add_argument("--historical", required=True, help="the lake of pages")
    answers.add_argument("--candidates", required=True, help="the lake of releases")
    answers.add_argument(
        "--output", required=True, help="Parquet folder for the result"
    )

    report = add_command("report", _report)
    report.add_argument(
        "--historical",
        required=True,
        help="a lake, or a path or pattern of Parquet files",
    )
    report.add_argument(
        "--candidates",
        required=True,
        help="a lake, or a path or pattern of Parquet files",
    )
    report.add_argument(
        "--output", required=True, help="folder for the report's Parquet file"
    )
    report.add_argument(
        "--drifted",
        action="store_true",
        help="the files within a feed differ in schema",
    )
    report.add_argument(
        "--many-files",
        action="store_true",
        help="sort and write a large report in parallel",
    )
    report.add_argument(
        "--keep-table", action="store_true", help="fail if the table exists"
    )
    report.add_argument(
        "--verify",
        action="store_true",
        help="check the published totals against the events",
    )
    _add_table_options(report)

    end_to_end = add_command("end-to-end", _run_end_to_end)
    end_to_end.add_argument(
        "--responses", required=True, help="Parquet log of responses"
    )
    end_to_end.add_argument(
        "--downloads", required=True, help="Parquet log of downloaded files"
    )
    end_to_end.add_argument(
        "--root", required=True, help="folder for both lakes and the report"
    )
    end_to_end.add_argument("--api-version", default=HISTORICAL_VERSION)
    _add_table_options(end_to_end)

    run = add_command("run", _run_job)
    run.add_argument("job", choices=get_all_jobs(), metavar="JOB")
    run.add_argument("data_dir", metavar="DATA_DIR")
    run.add_argument(
        "--output",
        help="Parquet folder for the result; without it, the first rows are shown",
    )
    _add_key_value_option(
        run, "--location", "the job's 'root' or 'folder', if it stores something"
    )

    add_command("jobs", _list_jobs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    args.action(args)
