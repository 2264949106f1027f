"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType, NoneType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from cardsignal.plans import (
    audits,
    cards,
    ensemble,
    ingest,
    matrices,
    profiles,
    replay,
    runs,
    scoring,
    selection,
    stacking,
    streams,
    timing,
    training,
)
from cardsignal.session import build_session

JOB_MODULES = (
    ingest,
    replay,
    profiles,
    timing,
    cards,
    matrices,
    audits,
    training,
    selection,
    scoring,
    runs,
    stacking,
    ensemble,
    streams,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: public functions whose first parameters are ``spark, data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run a job and either write its result as Parquet or show the first rows."""
    jobs = discover_jobs(modules)
    options = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    output = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cardsignal").setLevel(logging.INFO)

    result = job(build_session(), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show()


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("cardsignal", description="Run one job on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("data_dir", help="folder that holds the input tables")
        subparser.add_argument("--output", help="new folder for the result, as Parquet")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                required=parameter.default is parameter.empty,
                help=(
                    None
                    if parameter.default is parameter.empty
                    else "default: %(default)s"
                ),
                **_argparse_options(parameter.annotation),
            )
    return parser


def _argparse_options(annotation: Any) -> dict[str, Any]:
    """Map a type annotation to ``add_argument`` options. Optional types accept ``none``."""
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(annotation) is Sequence:
        return {"type": get_args(annotation)[0], "nargs": "+"}
    if NoneType in get_args(annotation):

        def optional(text: str) -> Any:
            return None if text == "none" else get_args(annotation)[0](text)

        return {"type": optional}
    return {"type": next(iter(get_args(annotation)), annotation)}
