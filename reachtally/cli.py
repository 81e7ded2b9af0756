"""Command-line interface: `python -m reachtally JOB DATA_DIR [options]`.

Options are generated from each job's keyword parameters, so the two stay in sync. Dates have no
CLI defaults and must be given as `2024-08-19` or `today`. `@FILE` reads arguments from a file, one
per line, which keeps secrets out of the process list.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields, is_dataclass
from datetime import UTC, date, datetime, time
from typing import get_args, get_origin

from reachtally.jobs import Job, discover_jobs
from reachtally.session import build_session


def calendar_date(text: str) -> date:
    """Parse an ISO date, or `today` as the current date in UTC, the schedule's time zone."""
    return datetime.now(UTC).date() if text == "today" else date.fromisoformat(text)


_READERS = {
    str: str,
    int: int,
    float: float,
    date: calendar_date,
    datetime: datetime.fromisoformat,
    time: time.fromisoformat,
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="reachtally",
        description="Weekly outreach metrics.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in sorted(discover_jobs().items()):
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.partition("\n")[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder with the source tables")
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new folder"
        )
        for parameter in _get_job_parameters(job):
            if is_dataclass(parameter.annotation):
                for field in fields(parameter.annotation):
                    _add_option(subparser, field.name, field.type, field.default)
            elif not callable(parameter.default):
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and save its result as Parquet or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    destination = options.pop("save")
    for parameter in _get_job_parameters(job):
        if is_dataclass(cls := parameter.annotation):
            options[parameter.name] = cls(
                *(options.pop(field.name) for field in fields(cls))
            )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reachtally").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if destination:
        result.write.parquet(destination)
    else:
        result.show(truncate=False)


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    """Add the option for a parameter of type `bool`, `T`, `T | None` or `Sequence[T]`."""
    flag = f"--{name.replace('_', '-')}"
    if annotation is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
        return
    is_sequence = get_origin(annotation) is Sequence
    defaults = default if is_sequence else [default]
    kwargs = {"type": _READERS[(get_args(annotation) or [annotation])[0]]}
    if is_sequence:
        kwargs["nargs"] = "+"
    if any(isinstance(value, date) for value in defaults):
        parser.add_argument(flag, required=True, **kwargs)
    else:
        help_text = (
            None if default is None else f"default: {' '.join(map(str, defaults))}"
        )
        parser.add_argument(flag, default=default, help=help_text, **kwargs)
