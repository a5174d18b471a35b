"""Command-line interface for the model build and its steps, table jobs and streaming jobs."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from wordcast.catalog import get_job_defaults, discover_table_jobs
from wordcast.maintenance.repair import repair_run
from wordcast.plans import steps
from wordcast.plans.dataset import Dataset
from wordcast.plans.staged import STAGES, StagedBuild
from wordcast.prediction.released_model import write_suggestions
from wordcast.runtime.files import require_new_path, write_table
from wordcast.runtime.session import get_session
from wordcast.sources.corpus import CORPUS_FORMATS, read_stop_words
from wordcast.streaming.catalog import STREAMS, run_stream

logger = logging.getLogger("wordcast")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in discover_table_jobs().items():
            defaults = "".join(
                f" [{key}={value}]" for key, value in get_job_defaults(job).items()
            )
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}{defaults}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.run(get_session(f"wordcast {args.command}"), args)
    except (OSError, ValueError, PySparkException, Py4JJavaError) as error:
        logger.error("%s failed: %s", args.command, error)
        return 1
    return 0


def _load_corpus(spark: SparkSession, args: argparse.Namespace) -> steps.CorpusFiles:
    stop_words = read_stop_words(spark, args.stop_words)
    return steps.CorpusFiles(spark, args.corpus, stop_words, args.format)


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """build the sorted next-word table from a corpus"""
    steps.build_model(_load_corpus(spark, args), args.output, args.single_file)


def _build_from_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """build the model from the table written by the load_corpus_table job"""
    steps.build_model_from_table(
        spark, args.table, args.output, args.decades, args.single_file
    )


def _total(spark: SparkSession, args: argparse.Namespace) -> None:
    """step 1: count all words"""
    steps.save_total(_load_corpus(spark, args), args.output)


def _context(spark: SparkSession, args: argparse.Namespace) -> None:
    """step 2: save each trigram's middle-word and context counts"""
    steps.save_context_stats(_load_corpus(spark, args), args.output)


def _target(spark: SparkSession, args: argparse.Namespace) -> None:
    """step 3: save each trigram's total, last-word and last-bigram counts"""
    steps.save_target_stats(_load_corpus(spark, args), args.total, args.output)


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """step 4: compute an unsorted model from saved statistics"""
    steps.score_saved_stats(spark, args.stats, args.output)


def _sort(spark: SparkSession, args: argparse.Namespace) -> None:
    """step 5: sort saved model files"""
    steps.sort_saved_model(
        spark, args.model, args.output, args.single_file, args.collation
    )


def _staged(spark: SparkSession, args: argparse.Namespace) -> None:
    """run the five steps as persisted stages, skipping completed ones"""
    build = StagedBuild(_load_corpus(spark, args), args.output, args.single_file)
    build.run([args.stage] if args.stage else STAGES)


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """recompute a run's statistics and sorted model from its saved trigram counts"""
    repair_run(spark, args.stats, args.output, args.single_file)


def _suggest(spark: SparkSession, args: argparse.Namespace) -> None:
    """generate suggestions for typing requests from model files"""
    write_suggestions(
        args.model, spark.read.parquet(args.requests), args.output, args.top
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """run a table job on a data directory"""
    job = discover_table_jobs()[args.job]
    options = dict(args.set)
    if unknown_options := sorted(options.keys() - get_job_defaults(job)):
        raise ValueError(f"{args.job} has no setting {', '.join(unknown_options)}")
    if "output" in inspect.signature(job).parameters:
        options["output"], result_path = args.output, args.result
    else:
        result_path = args.output
    if result_path:
        require_new_path(spark, result_path)
    result_df = job(spark, args.data, **options)
    if result_path:
        write_table(result_df, result_path)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """start or resume a stream"""
    dataset = Dataset(spark, args.data, args.saved_counts)
    micro_batch_args = (args.files_per_batch, args.interval, args.state_partitions)
    if args.keep_models is not None and args.name != "model_refresh":
        raise ValueError(f"{args.name} publishes no models")
    options = {} if args.keep_models is None else {"keep_models": args.keep_models}
    run_stream(
        args.name, dataset, args.inbox, args.output, *micro_batch_args, **options
    )


def _parse_setting(text: str) -> tuple[str, Any]:
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    required_paths = {"nargs": "+", "required": True, "metavar": "PATH"}
    required_path = {"required": True, "metavar": "PATH"}
    argument_specs = {
        "--corpus": {
            **required_paths,
            "help": "corpus files, folders or glob patterns",
        },
        "--format": {
            "choices": list(CORPUS_FORMATS),
            "default": "text",
            "help": "of the corpus",
        },
        "--stop-words": {
            "metavar": "PATH",
            "help": "text file of words; none by default",
        },
        "--table": {**required_path, "help": "the corpus table"},
        "--decades": {"type": int, "nargs": 2, "metavar": ("FIRST", "LAST")},
        "--total": {**required_path, "help": "the output of step 1"},
        "--stats": {**required_paths, "help": "the outputs of steps 2 and 3"},
        "--model": {**required_paths, "help": "model files"},
        "--requests": {
            **required_path,
            "help": "Parquet table of request_id, left_text and typed_prefix",
        },
        "--top": {
            "type": int,
            "default": 3,
            "metavar": "K",
            "help": "completions per request",
        },
        "--single-file": {
            "action": "store_true",
            "help": "write one file, from one task",
        },
        "--collation": {"help": "order contexts by this ICU collation, such as 'he'"},
        "--stage": {"choices": STAGES, "help": "run only this stage"},
        "job": {
            "choices": list(discover_table_jobs()),
            "metavar": "JOB",
            "help": "see the command 'jobs'",
        },
        "--data": {**required_path, "help": "folder of input tables"},
        "--result": {
            "metavar": "PATH",
            "help": "for a job with files of its own: save its rows",
        },
        "--set": {
            "type": _parse_setting,
            "action": "append",
            "default": [],
            "metavar": "NAME=VALUE",
        },
        "name": {"choices": list(STREAMS)},
        "--inbox": {**required_path, "help": "folder in which Parquet files arrive"},
        "--saved-counts": {
            "metavar": "PATH",
            "help": "start from this output of trigram_counts",
        },
        "--keep-models": {
            "type": int,
            "metavar": "N",
            "help": "retire this run's older models",
        },
        "--files-per-batch": {"type": int, "metavar": "N"},
        "--state-partitions": {
            "type": int,
            "metavar": "N",
            "help": "fixed by the first start",
        },
        "--interval": {"help": "such as '1 minute'; without it, catch up and stop"},
        "--output": {**required_path, "help": "folder to write to"},
    }
    corpus_flags = ["--corpus", "--format", "--stop-words"]
    micro_batch_flags = ["--files-per-batch", "--interval", "--state-partitions"]
    storage_flags = ["--saved-counts", "--keep-models"]
    commands = {
        "build": (_build, [*corpus_flags, "--single-file"]),
        "build-from-table": (
            _build_from_table,
            ["--table", "--decades", "--single-file"],
        ),
        "total": (_total, corpus_flags),
        "context": (_context, corpus_flags),
        "target": (_target, [*corpus_flags, "--total"]),
        "score": (_score, ["--stats"]),
        "sort": (_sort, ["--model", "--single-file", "--collation"]),
        "staged": (_staged, [*corpus_flags, "--single-file", "--stage"]),
        "repair": (_repair, ["--stats", "--single-file"]),
        "suggest": (_suggest, ["--model", "--requests", "--top"]),
        "run": (_run, ["job", "--data", "--result", "--set"]),
        "stream": (
            _stream,
            ["name", "--data", "--inbox", *micro_batch_flags, *storage_flags],
        ),
    }
    parser = argparse.ArgumentParser(prog="wordcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, argument_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in [*argument_names, "--output"]:
            subparser.add_argument(argument, **argument_specs[argument])
    subparsers.add_parser("jobs", help="list the table jobs and their settings")
    return parser
