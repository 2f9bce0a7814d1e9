"""The command line: `python -m tillbook --help`."""

from __future__ import annotations

import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from tillbook.cli.arguments import build_parser
from tillbook.cli.commands import CommandError, list_queries
from tillbook.runtime.session import build_session
from tillbook.sources.warehouse import ConcurrentWriteError, UnknownTableError

_USER_ERRORS = (
    CommandError,
    ConcurrentWriteError,
    UnknownTableError,
    FileNotFoundError,
    FileExistsError,
    AnalysisException,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Returns 0 on success and 1 if the job was refused; wrong arguments exit with 2."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    settings = dict(options.pop("conf"))
    if command is list_queries:
        list_queries()
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    try:
        command(build_session(f"tillbook {command.__name__}", settings), **options)
    except _USER_ERRORS as error:
        print(f"tillbook: {error}", file=sys.stderr)
        return 1
    return 0
