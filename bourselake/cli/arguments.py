"""CLI subcommand definitions and argument parsing."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence
from datetime import date, timedelta
from pkgutil import resolve_name

from bourselake.cli import jobs
from bourselake.operators.columns import BATCH_USER_ID
from bourselake.plans.flows.cleaning import FLOW_KINDS
from bourselake.plans.ingest.intake import PORTION_BYTES
from bourselake.plans.landing.catalog import FEED_PATTERNS
from bourselake.plans.landing.delivery import DEFAULT_BASE_URL
from bourselake.plans.named import QUERIES
from bourselake.plans.prices.fact import STOCKS_PER_RANGE
from bourselake.plans.stored import TABLES
from bourselake.session import build_session
from bourselake.sources.documents import decode_by_extension
from bourselake.sources.tables import SOURCE_TABLES, STREAM_BATCH_BYTES

MAX_DISPLAY_ROWS = 50


def _option(name: str, help_text: str, **kwargs) -> tuple[str, dict]:
    return name, {"help": help_text, **kwargs}


def _date_option(name: str, help_text: str, default: date) -> tuple[str, dict]:
    return _option(
        name, help_text, type=date.fromisoformat, default=default, metavar="YYYY-MM-DD"
    )


def _command_options(today: date) -> dict:
    """Map each job function to its CLI options."""
    source = _option(
        "--input", "folder of the source tables (default: the current one)", default="."
    )
    warehouse = _option("--warehouse", "folder of the stored tables", required=True)
    folder = _option(
        "--folder", "read the raw files in this folder in place of their source table"
    )
    exchange = _option(
        "--exchange-id",
        "the folder is this exchange's own, not one subfolder per exchange",
        type=int,
    )
    output = _option(
        "--output",
        "write the whole result to this new Parquet folder in place of showing its start",
    )
    target_date = _date_option(
        "--date", "target date (default: yesterday)", today - timedelta(days=1)
    )
    since = _date_option(
        "--arrived-since", "take only files that arrived from this date on", date.min
    )
    audit_opts = (
        _date_option(
            "--load-date", "date for the audit columns (default: today)", today
        ),
        _option(
            "--user", "user id for the audit columns", type=int, default=BATCH_USER_ID
        ),
    )
    ledger_opts = (*audit_opts, _option("--run-id", "name of this run in the ledger"))
    range_size = _option(
        "--stocks-per-range",
        "most stocks in a folder of the fact",
        type=int,
        default=STOCKS_PER_RANGE,
    )
    jdbc_opts = (
        _option("--url", "JDBC URL", required=True),
        _option("--login", "database user"),
        _option("--password-file", "file that holds the password"),
        _option("--table", "the table's name in the database (default: NAME)"),
        _option(
            "--columns",
            "columns to take, each maybe with AS and a new name",
            nargs="+",
            default=["*"],
        ),
    )
    decoder = _option(
        "--decoder",
        "function that decodes the folder's workbooks and reports",
        type=resolve_name,
        default=decode_by_extension,
        metavar="MODULE:FUNCTION",
    )
    multiline = _option(
        "--multiline",
        "let the quoted fields of CSV files hold line breaks",
        action="store_true",
    )
    csv_opts = (source, folder, exchange, warehouse, multiline)
    discover = _option(
        "--discover-dates",
        "read dates in the order that each file's values show",
        action="store_true",
    )
    landing_opts = (source, folder, exchange, warehouse, decoder, discover)
    stream_opts = (
        source,
        warehouse,
        _option(
            "--batch-bytes",
            "most input per batch",
            type=int,
            default=STREAM_BATCH_BYTES,
        ),
    )
    return {
        jobs.clean_flows: (
            *csv_opts,
            output,
            _option("--kind", "default: both", choices=FLOW_KINDS, action="append"),
        ),
        jobs.load_flows: (*csv_opts, *ledger_opts),
        jobs.reload_flow_days: csv_opts,
        jobs.add_lookups: (
            _option("kind", "what the list holds", choices=("client_type", "sector")),
            _option("csv", "the list, with a header"),
            _option(
                "--key-column",
                "header of the client type or the sector code",
                required=True,
            ),
            _option("--description-column", "header of the description"),
            source,
            warehouse,
            *audit_opts,
        ),
        jobs.load_lookup_lists: (source, folder, warehouse, output, *audit_opts),
        jobs.replay_flows: (source, warehouse, *audit_opts),
        jobs.load_prices: (
            source,
            folder,
            warehouse,
            multiline,
            discover,
            range_size,
            *ledger_opts,
            _option(
                "--date-format",
                "a format that dates may have, such as dd.MM.yyyy",
                action="append",
            ),
            _option(
                "--infer-dates",
                "give each file the one format that reads most of it",
                action="store_true",
            ),
        ),
        jobs.load_all: (source, warehouse, output, range_size, *ledger_opts),
        jobs.list_files: (source, folder, exchange, output),
        jobs.missing_downloads: (
            _option(
                "--base-url",
                "where the files are published; may hold {exchange_id}",
                default=DEFAULT_BASE_URL,
            ),
            source,
            folder,
            exchange,
            target_date,
            output,
        ),
        jobs.ingest: (
            *landing_opts,
            output,
            _option("--feed", "default: all", choices=FEED_PATTERNS, action="append"),
            _option(
                "--retry-rejected",
                "also try the files that were rejected before",
                action="store_true",
            ),
            _option(
                "--copies-replace",
                "let a file named 'NAME (1).EXT' replace 'NAME.EXT'",
                action="store_true",
            ),
        ),
        jobs.daily_run: (*landing_opts, target_date, output),
        jobs.load_daily_facts: (*landing_opts, since, *ledger_opts),
        jobs.update_quotes: (
            *landing_opts,
            since,
            range_size,
            *audit_opts,
            _option(
                "--add-listings",
                "add unknown symbols to the stock master first",
                action="store_true",
            ),
        ),
        jobs.update_report_series: (*landing_opts, since),
        jobs.load_entities: (source, folder, exchange, warehouse, decoder, output),
        jobs.stream_files: stream_opts,
        jobs.stream_downloads: (
            _option("--folder", "the download folders", required=True),
            _option(
                "--portion-bytes",
                "publish a backlog in portions of this size",
                type=int,
                default=PORTION_BYTES,
            ),
            exchange,
            warehouse,
            decoder,
            discover,
            output,
        ),
        jobs.stream_flows: (*stream_opts, *audit_opts),
        jobs.stream_prices: (*stream_opts, range_size, *audit_opts),
        jobs.import_table: (
            _option(
                "name", "one of %(choices)s", choices=SOURCE_TABLES, metavar="NAME"
            ),
            _option("--split-by", "integer column whose ranges are read in parallel"),
            *jdbc_opts,
            source,
        ),
        jobs.export_table: (
            _option("name", "one of %(choices)s", choices=TABLES, metavar="NAME"),
            _option(
                "--where",
                "SQL condition for the rows to take (default: all)",
                default="true",
            ),
            *jdbc_opts,
            warehouse,
        ),
        jobs.query: (
            _option("name", "one of %(choices)s", choices=QUERIES, metavar="NAME"),
            source,
            output,
        ),
        jobs.sql: (_option("statement", "a SELECT statement"), warehouse, output),
        jobs.compact: (
            _option(
                "tables",
                "any of %(choices)s",
                choices=TABLES,
                nargs="+",
                metavar="TABLE",
            ),
            warehouse,
        ),
    }


def build_parser(today: date) -> ArgumentParser:
    """Build the argument parser. The parsed `job` attribute holds the selected subcommand's function."""
    parser = ArgumentParser(
        prog="bourselake", description="Load and analyse stock-exchange feeds on Spark."
    )
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    parser.add_argument(
        "--conf", help="Spark setting", action="append", default=[], metavar="KEY=VALUE"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job, options in _command_options(today).items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name, kwargs in options:
            subparser.add_argument(name, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and, if it returns a DataFrame, write it to Parquet or display it."""
    options = build_parser(date.today()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("bourselake").setLevel(logging.INFO)
    spark = build_session(
        options.master, dict(setting.split("=", 1) for setting in options.conf)
    )
    result_df = options.job(jobs.Run(spark, options))
    if result_df is None:
        return
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)
