"""Run any job from the command line: ``python -m laytime JOB DATA_DIR [options]``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from laytime.plans import (
    evaluation,
    ingest,
    modelling,
    monitoring,
    preparation,
    profiling,
    reporting,
    retraining,
    scoring,
    training,
)
from laytime.session import build_session
from laytime.sources.tables import write_table
from laytime.streaming import jobs as streaming

_MODULES = (
    ingest,
    profiling,
    preparation,
    modelling,
    training,
    retraining,
    evaluation,
    reporting,
    scoring,
    monitoring,
    streaming,
)

# Job parameters that can be set from the command line.
_OPTIONS = {
    "output_dir": {
        "help": "folder for the job's files (default: a fresh one under spark.laytime.output.dir)"
    },
    "model_dir": {"help": "folder of a saved model (default: train one first)"},
    "preferred_model": {
        "help": "saved model or ensemble strategy to use instead of the best one"
    },
    "strategy": {
        "help": "simple_average, weighted_average or majority_vote (default: the best of the run)"
    },
    "with_networks": {
        "action": "store_true",
        "help": "also train and save the recall networks",
    },
    "current_from": {
        "type": date.fromisoformat,
        "help": "first day of the current period",
    },
    "files_per_batch": {"type": int, "help": "most input files in one micro-batch"},
    "bulk": {
        "action": "store_true",
        "help": "answer the stored records in one batch instead of as a stream",
    },
    "every": {"help": "keep running at this interval, such as '1 minute'"},
}


def discover_jobs(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: public functions whose required parameters are exactly ``spark`` and ``data_dir``."""

    def is_job(func: Callable) -> bool:
        parameters = inspect.signature(func).parameters.values()
        required = [
            parameter.name
            for parameter in parameters
            if parameter.default is parameter.empty
        ]
        return required == ["spark", "data_dir"] and not func.__name__.startswith("_")

    return {
        name: func
        for module in modules
        for name, func in vars(module).items()
        if inspect.isfunction(func) and is_job(func)
    }


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="laytime", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        summary = inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="folder that holds the input tables as <name>.parquet"
        )
        subparser.add_argument(
            "--result-dir",
            help="write the result to <folder>/<job> instead of showing its first rows",
        )
        for option, settings in _OPTIONS.items():
            if option in inspect.signature(job).parameters:
                subparser.add_argument(
                    f"--{option.replace('_', '-')}",
                    default=argparse.SUPPRESS,
                    **settings,
                )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    """Parse the command-line arguments and run the selected job from ``modules``."""
    options = vars(_build_parser(modules).parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result_dir")
    result_df = job(build_session(), **options)
    if result_dir:
        write_table(result_df, f"{result_dir}/{job.__name__}")
    else:
        result_df.show(50, truncate=40)
