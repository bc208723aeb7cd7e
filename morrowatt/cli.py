"""Command-line interface: each job in :mod:`morrowatt.plans` is a subcommand, with its parameters as options."""

import argparse
import inspect
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, is_dataclass, replace

from pyspark.sql import DataFrame

from morrowatt.plans import (
    baselines,
    deployment,
    ensembles,
    evaluation,
    exploration,
    features,
    folders,
    ingestion,
    preparation,
    quality,
    regression,
    seasonality,
    streams,
)
from morrowatt.session import build_session
from morrowatt.sources.archives import PASSWORD_ENV_VAR
from morrowatt.sources.sinks import write_dataset

Jobs = Mapping[str, Callable[..., DataFrame]]

JOB_MODULES = (
    ingestion,
    folders,
    quality,
    features,
    preparation,
    exploration,
    baselines,
    regression,
    seasonality,
    ensembles,
    deployment,
    evaluation,
    streams,
)


def discover_jobs() -> Jobs:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def _get_job_defaults(job: Callable[..., DataFrame]) -> dict[str, object]:
    return {
        name: parameter.default
        for name, parameter in list(inspect.signature(job).parameters.items())[2:]
    }


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = "--" + name.replace("_", "-")
    if is_dataclass(default):
        for field in asdict(default).items():
            _add_option(parser, *field)
    elif name == "password":
        # No password flag: command-line arguments are visible to other users on the machine.
        parser.epilog = f"The archives' password is taken from the environment variable {PASSWORD_ENV_VAR}."
    elif name == "output_dir":
        parser.add_argument(
            flag, help="the folder for what the job writes; without it nothing is kept"
        )
    elif default is None:
        parser.add_argument(flag)
    elif isinstance(default, tuple):
        parser.add_argument(
            flag, nargs="+", default=default, help=f"default: {' '.join(default)}"
        )
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help=f"default: {default}"
        )


def build_parser(offered: Jobs | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="morrowatt", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in (offered or discover_jobs()).items():
        description = re.sub(r":\w+:|`", "", inspect.getdoc(job))
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--save",
            help="a new folder for the job's main result as Parquet; otherwise it is shown",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit gives one"
        )
        for parameter in _get_job_defaults(job).items():
            _add_option(subparser, *parameter)
    return parser


def main(argv: Sequence[str] | None = None, offered: Jobs | None = None) -> None:
    """Run the job named in ``argv``. ``offered`` holds the available jobs and defaults to the forecasting jobs."""
    options = vars(build_parser(offered).parse_args(argv))
    job = (offered or discover_jobs())[options.pop("job")]
    save_dir = options.pop("save")
    for name, default in _get_job_defaults(job).items():
        if is_dataclass(default):
            options[name] = replace(
                default, **{field: options.pop(field) for field in asdict(default)}
            )
    result_df = job(build_session(options.pop("master")), **options)
    if save_dir:
        write_dataset(result_df, save_dir, "parquet")
    else:
        result_df.show(truncate=False)
