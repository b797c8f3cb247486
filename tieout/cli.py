"""Finance controls on Spark. Each job is a subcommand; run it with --help to list its options."""

import sys
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Sequence
from dataclasses import fields
from datetime import date, datetime
from decimal import Decimal, InvalidOperation

from pyspark.errors import SparkRuntimeException

from tieout import commands
from tieout.commands import LIMIT_CLASSES
from tieout.functions.periods import MonthOrder
from tieout.limits import BudgetLimits, LedgerLimits, PriceLimits
from tieout.queries.catalog import get_all_queries
from tieout.schemas import INPUT_TABLES
from tieout.session import session_builder
from tieout.sources.store import FILE_FORMATS

_DEFAULT_SHOW_ROWS = 40

# Command name -> (handler, positional folder arguments, limit classes exposed as options).
_COMMANDS = {
    "end-of-day": (commands.end_of_day, ["input", "output"], LIMIT_CLASSES),
    "setup-tables": (commands.setup_tables, ["input", "store"], []),
    "load-inferred": (commands.load_inferred, ["input", "store"], []),
    "refresh-tables": (commands.refresh_tables, ["data", "store"], []),
    "price-qa": (commands.price_qa, ["store", "results"], [PriceLimits]),
    "ledger-recon": (commands.ledger_recon, ["store", "results"], [LedgerLimits]),
    "budget-analysis": (commands.budget_analysis, ["store", "results"], [BudgetLimits]),
    "exception-queue": (commands.exception_queue, ["store", "results"], LIMIT_CLASSES),
    "review-report": (commands.review_report, ["store", "results"], LIMIT_CLASSES),
    "clear-items": (commands.clear_items, ["store", "results"], [LedgerLimits]),
    "clean-folder": (commands.clean_folder, ["deliveries", "results"], []),
    "catch-up": (commands.catch_up, ["deliveries", "store"], LIMIT_CLASSES),
    "screen-ledger": (commands.screen_ledger, ["store"], []),
    "load-deliveries": (commands.load_deliveries, ["deliveries", "staging"], []),
    "watch-deliveries": (commands.watch_deliveries, ["deliveries", "staging"], []),
    "merge-prices": (commands.merge_prices, ["deliveries", "store"], []),
    "merge-master": (commands.merge_master, ["deliveries", "store"], []),
    "merge-ledger": (commands.merge_ledger, ["deliveries", "store"], [LedgerLimits]),
    "backfill": (commands.backfill, ["store"], []),
    "stream": (commands.stream, ["landing", "store"], LIMIT_CLASSES),
    "query": (commands.query, ["data", "results"], LIMIT_CLASSES),
    "show": (commands.show, ["store"], []),
    "compact": (commands.compact, ["store"], []),
}

_FOLDER_HELP = {
    "input": "folder of the six CSV inputs",
    "output": "folder for the stored tables and the report",
    "data": "folder of Parquet tables, each as <name>.parquet",
    "store": "folder of the stored tables",
    "results": "folder to publish in",
    "deliveries": "folder of delivered CSV files, in any subfolders",
    "staging": "folder for the delivered rows, apart from the stored tables",
    "landing": "folder with one subfolder of arriving Parquet files per table",
}


def _parse_decimal(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise ArgumentTypeError(f"{text!r} is not a number") from None


def _parse_file_override(text: str) -> tuple[str, str]:
    table_name, _, file_name = text.partition("=")
    valid_names = [table.name for table in INPUT_TABLES]
    if table_name not in valid_names or not file_name:
        raise ArgumentTypeError(
            f"expected TABLE=FILE, with one of the tables {', '.join(valid_names)}"
        )
    return table_name, file_name


def _add_folder_options(parser: ArgumentParser, folders: Sequence[str]) -> None:
    for folder in folders:
        parser.add_argument(folder, help=_FOLDER_HELP[folder])
    if "input" in folders:
        parser.add_argument(
            "--file",
            type=_parse_file_override,
            action="append",
            default=[],
            metavar="TABLE=FILE",
            help="read a table from a file of another name",
        )
        parser.add_argument(
            "--single-line",
            action="store_true",
            help="no text spans lines, so skip that check",
        )
    if "output" in folders or "results" in folders:
        parser.add_argument("--format", choices=FILE_FORMATS, default="parquet")


def _add_limit_options(parser: ArgumentParser, limit_class: type) -> None:
    group = parser.add_argument_group("limits", limit_class.__doc__)
    for field in fields(limit_class):
        group.add_argument(
            f"--{field.name.replace('_', '-')}",
            type=_parse_decimal if field.type is Decimal else field.type,
            default=field.default,
            metavar="N",
            help="default: %(default)s",
        )


def _add_command_options(parsers: dict[str, ArgumentParser]) -> None:
    parsers["end-of-day"].add_argument(
        "--flag-low-prices",
        action="store_true",
        help="grade price gaps in both directions",
    )
    for name in ("ledger-recon", "clear-items", "query"):
        parsers[name].add_argument(
            "--as-of",
            type=date.fromisoformat,
            required=name != "query",
            help="the date to age to",
        )
    parsers["review-report"].add_argument(
        "--category-limits",
        metavar="FILE",
        help="CSV of category, notable_pct and material_pct",
    )
    parsers["budget-analysis"].add_argument(
        "--month-order",
        type=MonthOrder,
        choices=list(MonthOrder),
        default=MonthOrder.LABEL,
    )
    for name in ("backfill", "query"):
        parsers[name].add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            required=name != "query",
            help="the load time to record",
        )
    parsers["query"].add_argument(
        "--cutoff", type=date.fromisoformat, help="first day to predict"
    )
    parsers["query"].add_argument(
        "--from-year", type=int, help="first year to forecast"
    )
    parsers["stream"].add_argument("--job", choices=commands.STREAMS, required=True)
    for name in ("stream", "watch-deliveries"):
        parsers[name].add_argument("--interval", help="such as '1 minute'")
    parsers["query"].add_argument(
        "--name",
        choices=get_all_queries(),
        metavar="QUERY",
        required=True,
        help="one of %(choices)s",
    )
    parsers["show"].add_argument("table", nargs="?")


def build_parser() -> ArgumentParser:
    """Build the argument parser. Parsing stores the selected handler in ``args.command``."""
    parser = ArgumentParser(prog="tieout", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, folders, limit_classes) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        subparser.add_argument(
            "--rows",
            type=int,
            default=_DEFAULT_SHOW_ROWS,
            metavar="N",
            help="rows of a result to preview",
        )
        _add_folder_options(subparser, folders)
        for limit_class in limit_classes:
            _add_limit_options(subparser, limit_class)
    _add_command_options(subparsers.choices)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and preview its result, if any. Use ``show`` to locate the full stored output."""
    args = build_parser().parse_args(argv)
    try:
        result_df = args.command(session_builder().getOrCreate(), args)
    except (ValueError, LookupError, FileNotFoundError, SparkRuntimeException) as exc:
        sys.exit(f"tieout: {exc}")
    if result_df is not None:
        result_df.show(args.rows, truncate=False)
