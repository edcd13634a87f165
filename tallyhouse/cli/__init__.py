"""Run reports, loads and streaming jobs from a shell or a scheduler."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from tallyhouse.cli.arguments import build_parser
from tallyhouse.cli.commands import CommandError
from tallyhouse.loads.bulk import BadRecordError
from tallyhouse.loads.forecasts import InvalidResponseError
from tallyhouse.warehouse import (
    ConcurrentChangeError,
    EmptyResultError,
    ForeignRootError,
    TableExistsError,
    TableMissingError,
)

log = logging.getLogger(__name__)

# These errors have self-explanatory messages, so they are logged without a traceback.
_HANDLED_ERRORS = (
    BadRecordError,
    CommandError,
    ConcurrentChangeError,
    EmptyResultError,
    ForeignRootError,
    TableExistsError,
    TableMissingError,
    InvalidResponseError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if a job failed or any input was rejected."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        args.handler(args)
    except _HANDLED_ERRORS as error:
        log.error("%s", error)
        return 1
    return 0
