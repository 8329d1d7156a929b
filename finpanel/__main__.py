"""Run any job from the command line: ``python -m finpanel --help``."""

from __future__ import annotations

import argparse
import ast
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from contextlib import suppress

from finpanel.plans.registry import Job, get_all_jobs
from finpanel.session import get_session


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _parse_literal(value: str) -> object:
    """Parse a JSON or Python literal, falling back to the original string."""
    for parse in (json.loads, ast.literal_eval):
        with suppress(ValueError, SyntaxError):
            return parse(value)
    return value


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="finpanel", description="Run a job over a data folder."
    )
    subparsers = parser.add_subparsers(dest="name", metavar="JOB", required=True)
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        parameters = inspect.signature(job).parameters
        options = [
            f"{param.name}={param.default}"
            for param in parameters.values()
            if param.kind is param.KEYWORD_ONLY
        ]
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            epilog=(
                f"Job options and their defaults: {', '.join(options)}"
                if options
                else None
            ),
        )
        subparser.set_defaults(job=job, output=None)
        subparser.add_argument("data", help="the folder with the job's input")
        if "output_dir" in parameters:
            subparser.add_argument(
                "--output", help="the folder for the files that the job writes"
            )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result as a new Parquet table"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        for flag, help_text in (
            ("--set", "a job option"),
            ("--conf", "a Spark setting"),
        ):
            subparser.add_argument(
                flag,
                type=_parse_assignment,
                action="append",
                default=[],
                metavar="NAME=VALUE",
                help=help_text,
            )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the job named in ``argv``, then save its result or show the first rows."""
    args = _build_parser(jobs or get_all_jobs()).parse_args(argv)
    options = {name: _parse_literal(value) for name, value in args.set}
    if args.output:
        options["output_dir"] = args.output
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("finpanel").setLevel(logging.INFO)

    result_df = args.job(
        get_session(args.master, dict(args.conf)), args.data, **options
    )
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
