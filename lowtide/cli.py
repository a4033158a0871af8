"""CLI: ``python -m lowtide <job> --data-dir <folder> [options]``. Options are derived from the job's signature."""

import argparse
import inspect
import logging
import typing
from collections.abc import Iterator, Mapping, Sequence
from datetime import date

from lowtide.catalog import Job, get_file_jobs, jobs
from lowtide.session import build_session
from lowtide.settings import ScreenRules
from lowtide.sources.store import publish


def main(
    argv: Sequence[str] | None = None,
    offered: Mapping[str, Job] | None = None,
    program: str = "lowtide",
    description: str = "Indicators, dip screens and portfolio reports.",
) -> None:
    offered = offered or jobs() | get_file_jobs()
    parser = _build_parser(offered, program, description)
    options = vars(parser.parse_args(argv))
    name = options.pop("job")
    output = options.pop("output")
    preview_rows = options.pop("show")
    job = offered[name]
    if "rules" in inspect.signature(job).parameters:
        options["rules"] = ScreenRules(*map(options.pop, ScreenRules._fields))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("lowtide").setLevel(logging.INFO)

    spark = build_session(f"lowtide {name}")
    try:
        if "output" in inspect.signature(job).parameters:
            result = job(spark, output=output, **options)
        elif output:
            result = publish(spark, output, **{name: job(spark, **options)}).read(name)
        else:
            result = job(spark, **options)
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{name}: {error}\n")
    if preview_rows:
        result.show(preview_rows, truncate=60)


def _build_parser(
    offered: Mapping[str, Job], program: str, summary: str
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=summary)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in offered.items():
        description = inspect.getdoc(job)
        help_kwargs = {
            "help": description.splitlines()[0],
            "formatter_class": argparse.RawDescriptionHelpFormatter,
        }
        subparser = subparsers.add_parser(name, description=description, **help_kwargs)
        if "folder" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--folder", required=True, help="folder of the files to read"
            )
        else:
            subparser.add_argument(
                "--data-dir", required=True, help="folder of the input tables"
            )
        subparser.add_argument("--output", help="location of the store to publish to")
        subparser.add_argument(
            "--show",
            type=int,
            default=5,
            metavar="ROWS",
            help="rows to preview (default: 5)",
        )
        for parameter in _get_job_parameters(job):
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_get_argument_kwargs(parameter),
            )
    return parser


def _get_job_parameters(job: Job) -> Iterator[inspect.Parameter]:
    """Yield the job-specific parameters, expanding ``rules`` into one parameter per ``ScreenRules`` field."""
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        if parameter.name == "rules":
            yield from inspect.signature(ScreenRules).parameters.values()
        elif parameter.name != "output":
            yield parameter


def _get_argument_kwargs(parameter: inspect.Parameter) -> dict:
    """Return ``add_argument`` kwargs for a parameter annotated with a plain, optional, sequence or literal type."""
    default_kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if parameter.annotation is bool:
        return {"action": "store_true"}
    if typing.get_origin(parameter.annotation) is typing.Literal:
        return {"choices": typing.get_args(parameter.annotation), **default_kwargs}
    arg_type = (typing.get_args(parameter.annotation) or (parameter.annotation,))[0]
    return {
        "type": date.fromisoformat if arg_type is date else arg_type,
        "nargs": "+" if typing.get_origin(parameter.annotation) is Sequence else None,
        **default_kwargs,
    }
