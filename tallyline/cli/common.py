"""Shared helpers for declaring subcommand options and printing or writing results."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyline.sources.tables import replace_table
from tallyline.streaming.runner import POLL_INTERVAL

Job = Callable[[SparkSession, Namespace], None]
# An argument name and its keyword arguments for argparse's add_argument().
Option = tuple[str, dict[str, Any]]

_MAX_DISPLAY_ROWS = 200


class CommandRegistry:
    """Registry of a module's subcommands and their options."""

    def __init__(self) -> None:
        self.options: dict[Job, Sequence[Option]] = {}

    def add(self, *options: Option) -> Callable[[Job], Job]:
        """Return a decorator that registers a function as a subcommand."""

        def register(job: Job) -> Job:
            self.options[job] = options
            return job

        return register


def required(name: str, help_text: str, **kwargs: Any) -> Option:
    """Define a required option."""
    return name, {"help": help_text, "required": True, **kwargs}


def optional(name: str, help_text: str, **kwargs: Any) -> Option:
    """Define an optional argument. The help text includes the default, if there is one."""
    return name, {
        "help": (
            f"{help_text} (default: %(default)s)" if "default" in kwargs else help_text
        ),
        **kwargs,
    }


def positional(name: str, help_text: str, **kwargs: Any) -> Option:
    """Define a positional argument."""
    return name, {"help": help_text, "metavar": name, **kwargs}


def boolean_flag(name: str, help_text: str) -> Option:
    """Define a boolean flag that takes no value."""
    return name, {"help": help_text, "action": "store_true"}


OUTPUT_OPTION = required("--output", "folder for the tables that the job writes")
RESULT_OPTION = optional(
    "--output",
    "Parquet path or catalog table to replace with the result, instead of printing it",
)
STREAM_OPTIONS = (
    optional("--interval", "how often to look for new files", default=POLL_INTERVAL),
    optional(
        "--once",
        "take up what has arrived, then stop",
        dest="interval",
        action="store_const",
        const=None,
    ),
)


def show(df: DataFrame) -> None:
    """Print the first rows of a DataFrame."""
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def show_all(results: Mapping[str, DataFrame]) -> None:
    """Print each DataFrame under its name."""
    for name, df in results.items():
        print(name)
        show(df)


def write_or_show(df: DataFrame, location: str | None) -> None:
    """Overwrite the table at ``location`` with ``df``, or print the first rows if no location is given."""
    if location:
        replace_table(df, location)
    else:
        show(df)
