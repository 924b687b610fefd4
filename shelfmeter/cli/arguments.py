"""The commands' arguments."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfmeter.cli import commands
from shelfmeter.operators.cleaning import FILTERS
from shelfmeter.operators.requests import DEFAULT_BATCH_SIZE
from shelfmeter.plans.streams import STREAM_JOBS
from shelfmeter.queries.catalog import QUERIES
from shelfmeter.sources.search import SearchCluster

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def _add_period(
    parser: ArgumentParser, required: Sequence[str], optional: Sequence[str] = ()
) -> None:
    parser.set_defaults(year=None, month=None, day=None)
    parser.add_argument(
        "-s", "--sites", type=int, nargs="+", help="site ids (default: all)"
    )
    for part in [*required, *optional]:
        parser.add_argument(
            f"-{part[0]}", f"--{part}", type=int, required=part in required
        )


def _add_document_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "-t", "--level", choices=["R", "N", "L"], help="default: each site's type"
    )
    parser.add_argument(
        "--filters",
        nargs="*",
        choices=FILTERS,
        default=["robots", "assets"],
        help="in order",
    )
    parser.add_argument(
        "--sum-collisions",
        action="store_true",
        help="add up identifiers that remap alike",
    )
    parser.add_argument(
        "--carry-country",
        action="store_true",
        help="let renamed items keep their country",
    )
    parser.add_argument(
        "--ignore-map-files",
        action="store_true",
        help="only normalize at sites with a map file",
    )


def _add_open_from(parser: ArgumentParser) -> None:
    explanation = "the date from which the tracker's logs are complete; earlier periods are left alone"
    parser.add_argument(
        "--open-from",
        type=date.fromisoformat,
        required=True,
        metavar="DATE",
        help=explanation,
    )


def _add_indexing_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--send", action="store_true", help="do the same in the search cluster"
    )
    parser.add_argument("--connections", type=int, default=SearchCluster.connections)


def _add_batch_ranges(parser: ArgumentParser) -> None:
    parser.set_defaults(run_id=1)
    parser.add_argument(
        "-s",
        "--site",
        dest="idsite",
        type=int,
        help="one site (default: all within the bounds)",
    )
    parser.add_argument("--exclude-sites", type=int, nargs="+")
    parser.add_argument(
        "--dry-run", action="store_true", help="report, but write nothing"
    )
    when = parser.add_mutually_exclusive_group(required=True)
    when.add_argument("-y", "--year", type=int)
    when.add_argument("--date", dest="run_date", help="one day, as yyyy-MM-dd")
    for part in ("site", "month", "day"):
        parser.add_argument(f"--from-{part}", type=int)
        parser.add_argument(f"--to-{part}", type=int)


def build_parser() -> ArgumentParser:
    """A subcommand for each `run_` function, named and described after it."""
    root = ArgumentParser(
        prog="shelfmeter", description="Usage statistics for document repositories."
    )
    subcommands = root.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Command, *, settings: bool = True) -> ArgumentParser:
        name = run.__name__.removeprefix("run_").replace("_", "-")
        summary = inspect.getdoc(run)
        parser = subcommands.add_parser(name, help=summary, description=summary)
        parser.set_defaults(run=run, sites=None)
        parser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result as Parquet instead of showing it",
        )
        if settings:
            parser.add_argument(
                "-c", "--settings", default="settings.ini", metavar="FILE"
            )
        return parser

    parser = command(commands.run_extract)
    _add_period(parser, ["year", "month"], ["day"])
    parser.add_argument(
        "--dry-run", action="store_true", help="report, but write nothing"
    )
    parser.add_argument(
        "--append",
        action="store_true",
        help="add to the period instead of replacing it",
    )
    parser.add_argument(
        "--ignore-case", action="store_true", help="drop thumbnails whatever their case"
    )
    parser.add_argument(
        "--visits-by-events",
        action="store_true",
        help="file a visit under each day it was active",
    )

    _add_open_from(command(commands.run_extract_new))

    parser = command(commands.run_documents)
    _add_period(parser, ["year", "month"], ["day"])
    _add_document_options(parser)
    parser.add_argument(
        "--synchronize",
        action="store_true",
        help="also delete documents that no longer arise",
    )
    _add_indexing_options(parser)

    parser = command(commands.run_extract_and_publish)
    _add_period(parser, ["year", "month"], ["day"])
    _add_document_options(parser)

    parser = command(commands.run_refresh)
    _add_document_options(parser)
    _add_indexing_options(parser)
    _add_open_from(parser)

    parser = command(commands.run_year)
    _add_period(parser, ["year"])
    _add_document_options(parser)

    _add_batch_ranges(command(commands.run_batch_extract))

    parser = command(commands.run_batch_documents)
    _add_batch_ranges(parser)
    _add_document_options(parser)
    parser.add_argument(
        "--ledger", required=True, metavar="FOLDER", help="the record of finished tasks"
    )

    parser = command(commands.run_item)
    _add_period(parser, ["year"], ["month", "day"])
    parser.add_argument("-i", "--identifier", required=True)
    parser.add_argument(
        "--remapped",
        action="store_true",
        help="the identifier is a new one, not a raw one",
    )

    _add_period(command(commands.run_volume), ["year"], ["month", "day"])
    command(commands.run_validate)

    parser = command(commands.run_export)
    _add_period(parser, [], ["year", "month", "day"])
    parser.add_argument("--target", required=True, metavar="FOLDER")

    parser = command(commands.run_send_documents)
    _add_period(parser, [], ["year", "month", "day"])
    parser.add_argument("--connections", type=int, default=SearchCluster.connections)

    parser = command(commands.run_stream)
    parser.add_argument("job", choices=STREAM_JOBS)
    parser.add_argument(
        "--inbox",
        required=True,
        metavar="FOLDER",
        help="has a subfolder per table, like log_events",
    )
    parser.add_argument("--target", required=True, metavar="FOLDER")
    parser.add_argument(
        "--checkpoint",
        required=True,
        metavar="FOLDER",
        help="the job's progress and state",
    )
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, e.g. '5 minutes' (default: catch up once)",
    )

    _add_period(command(commands.run_compact), [], ["year", "month"])
    command(commands.run_migrate).add_argument(
        "--target", required=True, metavar="FOLDER"
    )

    parser = command(commands.run_take_over)
    _add_document_options(parser)
    parser.add_argument("--target", required=True, metavar="FOLDER")

    parser = command(commands.run_purge)
    _add_document_options(parser)
    _add_indexing_options(parser)
    parser.add_argument(
        "--labels",
        required=True,
        metavar="PATH",
        help="Parquet with idvisit and is_robot",
    )
    parser.add_argument(
        "--quarantine",
        required=True,
        metavar="FOLDER",
        help="a new one, or that of a purge to finish",
    )

    command(commands.run_recover)

    for run in (
        commands.run_pack_requests,
        commands.run_send_requests,
        commands.run_convert_dumps,
    ):
        parser = command(run, settings=False)
        parser.add_argument(
            "paths", nargs="+", help="plain or gzip files, or folders of them"
        )
        if run is not commands.run_convert_dumps:
            parser.add_argument("--batch-size", type=int, default=DEFAULT_BATCH_SIZE)
        if run is commands.run_send_requests:
            parser.add_argument(
                "--url", required=True, help="the tracker's bulk endpoint"
            )
            parser.add_argument(
                "--receipts",
                required=True,
                metavar="FOLDER",
                help="the record of sent batches",
            )
            parser.add_argument("--connections", type=int, default=1)
        else:
            parser.add_argument("--target", required=True, metavar="FOLDER")

    parser = command(commands.run_query, settings=False)
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES)
    )
    parser.add_argument("tables", help="the folder with the input tables")
    return root
