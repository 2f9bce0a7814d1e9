"""CLI argument definitions. Each is passed to its command as a keyword argument of the same name."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Callable
from datetime import date, datetime

from tillbook.cli import commands
from tillbook.jobs.load import FILES_PER_COMMIT
from tillbook.plans.changes import OPS
from tillbook.plans.discounts import Campaign
from tillbook.queries.catalog import discover_queries
from tillbook.schema import CHANGE_TABLES

_ARGUMENTS = {
    "location": {"help": "the warehouse's folder"},
    "folder": {
        "help": "a table folder, with one <table>.parquet per table, or a warehouse"
    },
    "csv_folder": {"help": "a folder of Latin-1 CSV files"},
    "extract": {
        "help": "Parquet files of flat order records, with the columns of order_extract"
    },
    "export": {
        "help": "Parquet files of order lines, with the columns of sales_orders"
    },
    "inbox": {"help": "the folder in which Parquet files arrive"},
    "destination": {"help": "the folder to write to"},
    "table": {"help": "the name of a stored table"},
    "files": {"nargs": "+", "help": "the values of file_name to withdraw"},
    "statement": {"help": "a select statement"},
    "job": {"choices": commands.STREAM_JOBS},
    "name": {
        "choices": discover_queries(),
        "metavar": "name",
        "help": "a query that `list` shows",
    },
    "--run-id": {
        "required": True,
        "help": "names this run; a finished run of that name is not repeated",
    },
    "--start": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the report's first day, as YYYY-MM-DD",
    },
    "--end": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the report's last day",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the day from which recency is counted",
    },
    "--campaign": {
        "type": Campaign.parse,
        "help": "a discount to add, such as Technology,West,0.05",
    },
    "campaign": {
        "type": Campaign.parse,
        "help": "category, region and amount, such as Technology,West,0.05",
    },
    "--table": {
        "choices": [table.name for table in CHANGE_TABLES],
        "default": "sales_orders",
    },
    "--ops": {
        "nargs": "+",
        "choices": OPS,
        "default": OPS,
        "help": "apply only these kinds of request",
    },
    "--by-row": {
        "action": "store_true",
        "help": "load the valid records of faulty files too",
    },
    "--repair": {
        "action": "store_true",
        "help": "first rewrite notations such as 2016-03-09, 1,204.50 and 20%%",
    },
    "--since": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "a moment, such as 2017-06-30T18:00",
    },
    "--files-per-commit": {"type": int, "default": FILES_PER_COMMIT},
    "--years": {"nargs": "+", "type": int, "help": "redo only these years"},
    "--every": {
        "help": "keep running at this interval, such as '1 minute', instead of stopping when caught up"
    },
    "--files-per-batch": {"type": int},
    "--version": {"type": int, "help": "an earlier version instead of the latest"},
    "--output": {
        "help": "a new folder for the whole result as Parquet; without it the first rows are printed"
    },
}

_COMMANDS: dict[str, tuple[Callable[..., None], str]] = {
    "create": (commands.create, "location"),
    "import": (commands.import_tables, "folder location"),
    "load-csv": (commands.load_csv, "csv_folder location"),
    "load": (commands.load_extract, "extract location --by-row --repair"),
    "load-backlog": (commands.load_backlog, "extract location --files-per-commit"),
    "apply": (commands.apply_requests, "folder location --table --ops"),
    "maintain": (commands.run_maintenance, "folder location --run-id --campaign"),
    "discount": (commands.discount, "location campaign --run-id"),
    "upsert": (commands.upsert, "export location"),
    "undo": (commands.undo, "location --since"),
    "merge-accounts": (commands.merge_accounts, "extract location"),
    "retract": (commands.retract, "extract location files"),
    "refresh": (commands.refresh, "location --years"),
    "publish": (commands.publish_reports, "location destination --start --end --as-of"),
    "end-to-end": (
        commands.run_end_to_end,
        "extract location campaign --run-id --start --end",
    ),
    "close-period": (
        commands.close_period,
        "folder location destination --run-id --start --end --as-of",
    ),
    "export-csv": (commands.export_csv, "location destination"),
    "stream": (commands.stream, "job inbox location --every --files-per-batch"),
    "stream-inserts": (
        commands.stream_inserts,
        "inbox location --every --files-per-batch",
    ),
    "cluster": (commands.cluster, "location destination"),
    "compact": (commands.compact, "location table"),
    "check": (commands.check, "folder --output"),
    "describe": (commands.describe, "location --version"),
    "show": (commands.show, "location table --version --output"),
    "sql": (commands.sql, "location statement --version --output"),
    "query": (commands.query, "name folder --output"),
    "list": (commands.list_queries, ""),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillbook",
        description="Load, maintain and report on a retail sales warehouse.",
    )
    _add_key_value_option(parser, "--conf", "a Spark setting")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, arguments) in _COMMANDS.items():
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(command=command)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    _add_key_value_option(
        subparsers.choices["query"],
        "--param",
        "a parameter of the query, such as as_of=2018-06-30",
    )
    return parser


def _add_key_value_option(parser: ArgumentParser, option: str, help_text: str) -> None:
    def parse_key_value(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    parser.add_argument(
        option,
        type=parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=help_text,
    )
