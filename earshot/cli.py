"""Command-line interface: ``python -m earshot <job> --data-dir ... --out-dir ...``.

A job is a function that takes a SparkSession and a ``data_dir``. Its remaining parameters become CLI options.
"""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path
from types import ModuleType, UnionType
from typing import Any, get_args, get_origin

from earshot import plans
from earshot.scratch import remove_scratch
from earshot.session import build_session
from earshot.sources.output import Output
from earshot.streaming import jobs as streaming_jobs

# Help text for options shared by multiple jobs.
_HELP = {
    "files": "a file, glob or folder of text to read instead of the job's input table",
    "database": "a file of JDBC options, to read the plays from a database",
    "model_dir": "the folder of a saved model",
    "model_dirs": "the folders of saved models or chains of steps",
    "train_files": "triplet files of the training ratings, instead of the job's input table",
    "vectors_dir": "the folder of saved word vectors, instead of the table word_vectors",
    "title_files": "segmented title files whose words replace the tracks' own titles",
    "tracks_table": "the input table that holds the tracks",
    "published_dir": "the output folder in which the similarity tables were published",
    "inbox": "a folder in which Parquet files arrive; without it, the input table is worked off",
    "every": "keep running, and look for new files at this interval, such as '1 minute'",
    "categories": "rebuild only these categories",
    "pool_size": "how many of a category's most played tracks get lists",
    "step": "the number of the step in a chain of training runs",
    "rank": "the number of factors",
    "alpha": "the step size",
    "reg_lambda": "the penalty on squared factors",
    "gain": "how much confidence each play adds",
    "k": "the length of each list",
    "users": "answer only for these user ids",
    "songs": "answer only for these song ids",
    "words": "answer only for these words",
    "min_count": "how often a word must occur to count",
    "min_recall": "the share of the exact matches that a sample of each category must reach",
    "min_share": "the share of a table's rows from which a key counts as hot",
    "pictures": "the kind of picture to learn from: pitch, tempo or spectrum",
    "seed": "the seed of all random draws",
}


def all_jobs() -> dict[str, Callable]:
    """Return all batch and streaming jobs, keyed by name."""
    modules = [
        importlib.import_module(f"{plans.__name__}.{m.name}")
        for m in pkgutil.iter_modules(plans.__path__)
    ]
    return jobs_in(*modules, streaming_jobs)


def jobs_in(*modules: ModuleType) -> dict[str, Callable]:
    """Return the jobs defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _json_file(path: str) -> dict[str, str]:
    return json.loads(Path(path).read_text())


def _option(parameter: inspect.Parameter) -> dict[str, Any]:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = get_args(param_type)[0]
    help_suffix = "" if parameter.default is None else " (default: %(default)s)"
    option = {
        "default": parameter.default,
        "help": (_HELP.get(parameter.name, "") + help_suffix).strip(),
    }
    if param_type is bool:
        return {**option, "action": "store_true"}
    if get_origin(param_type) is Mapping:
        # Read from a file to keep passwords out of the process list.
        return {**option, "type": _json_file, "metavar": "JSON_FILE"}
    if get_origin(param_type) is Sequence:
        return {**option, "type": get_args(param_type)[0], "nargs": "+"}
    return {**option, "type": param_type}


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="earshot", description="Run one job over a folder of tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in (jobs or all_jobs()).items():
        command = subparsers.add_parser(
            name,
            help=inspect.getdoc(job).splitlines()[0],
            description=inspect.getdoc(job),
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--data-dir", required=True, help="the folder of the input tables"
        )
        command.add_argument(
            "--out-dir",
            required=True,
            help="the folder for the result and all other output",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in ("spark", "data_dir", "out_dir"):
                command.add_argument(
                    f"--{parameter.name.replace('_', '-')}", **_option(parameter)
                )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run one job and write its result to the ``results/<job>`` table in the output directory."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("earshot").setLevel(logging.INFO)
    spark = build_session(job.__name__)
    output = Output(spark, options["out_dir"])
    job_kwargs = {
        name: value
        for name, value in options.items()
        if name in inspect.signature(job).parameters
    }
    try:
        output.table(f"results/{job.__name__}", job(spark, **job_kwargs)).show(
            10, truncate=40
        )
    finally:
        remove_scratch(spark)
