"""Command-line interface with one subcommand per job and an option for each job parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from coachlake.catalog import jobs
from coachlake.session import build_session
from coachlake.streaming.runner import Pace


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("coachlake").setLevel(logging.INFO)
    job = options.pop("job")
    output_path = options.pop("output")
    num_rows = options.pop("show")
    if "every" in options:
        options["pace"] = Pace(options.pop("every"), options.pop("max_files"))
    result = job(build_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "coachlake", description="Run a job on a coaching database."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--output", help="a new folder to save the result in, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    required = default is parameter.empty
    if parameter.name == "source":
        help_text = "a folder to read; repeat it to lay one over another"
        parser.add_argument(flag, action="append", required=required, help=help_text)
    elif parameter.name == "target":
        parser.add_argument(
            flag, required=True, help="the warehouse folder to write to"
        )
    elif required:
        parser.add_argument(flag, required=True)
    elif isinstance(default, Pace):
        parser.add_argument(
            "--every", help="keep running, such as '1 minute'; default: catch up"
        )
        parser.add_argument(
            "--max-files", type=int, help="the most files in one micro-batch"
        )
    elif isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    else:
        converter = (
            type(default).fromisoformat if isinstance(default, date) else type(default)
        )
        parser.add_argument(
            flag, type=converter, default=default, help=f"default: {default}"
        )
