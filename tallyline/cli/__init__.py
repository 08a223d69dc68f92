"""Command-line interface with one subcommand per job. The caller is responsible for scheduling and retries."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyline.cli import applications, payments, tables, users
from tallyline.errors import DataQualityError
from tallyline.session import build_session

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return its exit code: 0 on success, 1 on a data quality error."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    try:
        args.job(
            SparkSession.getActiveSession()
            or build_session(f"tallyline {args.command}"),
            args,
        )
    except DataQualityError as error:
        logger.error("%s", error)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand is named after its function and uses its docstring as help text."""
    parser = argparse.ArgumentParser(prog="tallyline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for module in (users, applications, payments, tables):
        for job, options in module.commands.options.items():
            subparser = subparsers.add_parser(
                job.__name__.replace("_", "-"),
                help=job.__doc__,
                description=job.__doc__,
            )
            subparser.set_defaults(job=job)
            for name, kwargs in options:
                subparser.add_argument(name, **kwargs)
    return parser
