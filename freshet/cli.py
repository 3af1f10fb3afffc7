"""The command line: ``python -m freshet JOB --data-dir FOLDER [--output-dir FOLDER] [options]``."""

import argparse
import inspect
from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import UTC, date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame

from freshet.catalog import JOBS
from freshet.functions.dates import BUSINESS_ZONE
from freshet.session import build_session
from freshet.workspace import temporary_steps


def _instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_TEXT_LIST = {"nargs": "+"}
# Maps the type annotation of a job parameter to its argparse options.
_ARGPARSE_OPTIONS_BY_TYPE = {
    str: {},
    str | None: {},
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat},
    datetime: {"type": _instant},
    datetime | None: {"type": _instant},
    Sequence[str]: _TEXT_LIST,
    Iterable[str]: _TEXT_LIST,
    Collection[str] | None: _TEXT_LIST,
}
_HELP = {
    "output_dir": "where the job keeps its tables (default: a new folder under spark.checkpoint.dir)",
    "database": "a catalog database in which to name the stored tables",
    "cadences": "default: every cadence but manual",
    "tenants": "default: every tenant",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then show the first rows of its result or write the full result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="freshet", description="Keep warehouse tables current from their feeds."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        _add_job_subcommand(subparsers, job)
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result_dir")
    spark = build_session()
    with temporary_steps(spark):
        result = job(spark, **options)
        if result_dir:
            result.write.parquet(result_dir)
        else:
            result.show(truncate=40)


def _add_job_subcommand(subparsers, job: Callable[..., DataFrame]) -> None:
    description = inspect.getdoc(job)
    subparser = subparsers.add_parser(
        job.__name__, help=description.splitlines()[0], description=description
    )
    subparser.set_defaults(job=job)
    subparser.add_argument(
        "--data-dir",
        required=True,
        help="a folder of <table>.parquet, or catalog:<database>",
    )
    subparser.add_argument(
        "--result-dir",
        help="a new folder to save the result in, instead of showing its first rows",
    )
    now = datetime.now(UTC)
    time_defaults = {
        "now": now,
        "today": now.astimezone(ZoneInfo(BUSINESS_ZONE)).date(),
    }
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        flag = f"--{name.replace('_', '-')}"
        help_text = _HELP.get(name, "default: %(default)s")
        default = time_defaults.get(name, parameter.default)
        subparser.add_argument(
            flag,
            default=default,
            help=help_text,
            **_ARGPARSE_OPTIONS_BY_TYPE[parameter.annotation],
        )
