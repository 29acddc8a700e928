"""Command-line interface: list the jobs, run one on a data directory, or run all stages on a CSV dump."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from voxtally.errors import VoxtallyError
from voxtally.jobs import JOBS
from voxtally.models.feature_weights import FeatureWeightModel
from voxtally.models.pretrained import load_onnx_model
from voxtally.operators.sentiment import SentimentModel
from voxtally.plans.runs import run_from_csv
from voxtally.session import build_session
from voxtally.sources.csv_files import read_csv
from voxtally.sources.scratch import scratch_scope
from voxtally.sources.tables import ALIASES, COLUMN_TYPES
from voxtally.streaming.runtime import Pace


def _get_job_summary(job: Callable) -> str:
    return " ".join(inspect.getdoc(job).split("\n\n")[0].split())


def _add_model_options(parser: argparse.ArgumentParser, required: bool) -> None:
    model_group = parser.add_mutually_exclusive_group(required=required)
    model_group.add_argument("--weights", help="Parquet table of sentiment weights")
    model_group.add_argument("--onnx", help="folder of a pretrained sentiment network")


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add command-line options for each of the job's parameters after ``spark``."""
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        option = "--" + name.replace("_", "-")
        default = parameter.default
        # Require output_dir: otherwise the job writes its tables to scratch space, which is deleted on exit.
        required = default is parameter.empty or name == "output_dir"
        if name == "model":
            _add_model_options(parser, required)
        elif name == "pace":
            parser.add_argument("--files-per-batch", type=int)
            parser.add_argument(
                "--interval",
                help='keep running, with a batch this often, such as "1 hour"',
            )
        elif isinstance(default, bool):
            parser.add_argument(option, action="store_true")
        elif required or default is None:
            parser.add_argument(option, required=required)
        else:
            parser.add_argument(
                option, type=type(default), default=default, help="default: %(default)s"
            )
    parser.add_argument(
        "--result", help="store the returned rows in this new folder, as Parquet"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print; default: %(default)s"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="voxtally", description="Run a job on Spark.")
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in (run_from_csv, *JOBS.values()):
        job_parser = subparsers.add_parser(
            job.__name__,
            help=_get_job_summary(job).replace("%", "%%"),
            description=job.__doc__,
        )
        job_parser.set_defaults(job=job)
        _add_job_options(job_parser, job)
    return parser


def _load_model(spark: SparkSession, args: argparse.Namespace) -> SentimentModel | None:
    if args.onnx:
        return load_onnx_model(spark, args.onnx)
    return FeatureWeightModel.load(spark, args.weights) if args.weights else None


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    factories = {
        "model": lambda: _load_model(spark, args),
        "pace": lambda: Pace(args.files_per_batch, args.interval),
        "aliases": lambda: (
            read_csv(spark, args.aliases, COLUMN_TYPES[ALIASES])
            if args.aliases
            else None
        ),
    }
    param_names = list(inspect.signature(args.job).parameters)[1:]
    return args.job(
        spark,
        **{
            name: factories[name]() if name in factories else getattr(args, name)
            for name in param_names
        },
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job named on the command line. Return 1 on invalid input or a failed data quality check."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("voxtally").setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        with scratch_scope(spark):
            result_df = _run(spark, args)
            if args.result:
                result_df.write.parquet(args.result)
                result_df = spark.read.parquet(args.result)
            result_df.show(args.show, truncate=40)
    except VoxtallyError as error:
        print(f"voxtally: {error}", file=sys.stderr)
        return 1
    return 0
