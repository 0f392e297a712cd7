"""Command-line interface with one subcommand per job. Arguments map to the job's parameters."""

import argparse
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.sql import SparkSession

from tallyword.errors import InputError
from tallyword.functions.text import TOKENIZERS
from tallyword.jobs import ingest, scoring, training, word_scores
from tallyword.jobs.staged_tfidf import STAGES, StagedTfidf
from tallyword.operators.validation import count_outcomes
from tallyword.plans.catalog import get_all_queries
from tallyword.session import start_session
from tallyword.settings import PRESETS
from tallyword.sources import files
from tallyword.streaming.base import StreamJob
from tallyword.streaming.error_monitor import ErrorMonitor
from tallyword.streaming.feed import FeedIngestion, StreamingLexicon
from tallyword.streaming.model_refresh import ModelRefresh
from tallyword.streaming.new_comments import (
    StreamingFeatures,
    StreamingIdf,
    StreamingScoring,
)

OPTIONS: dict[str, dict[str, Any]] = {
    "--drop-invalid": {
        "action": "store_true",
        "help": "leave out invalid rows instead of failing",
    },
    "--preset": {"choices": list(PRESETS), "default": "standard"},
    "--tokenizer": {"choices": list(TOKENIZERS), "help": "instead of the preset's"},
    "--with-category": {
        "action": "store_true",
        "help": "add the subreddit as a ninth feature",
    },
    "--time-zone": {"help": "zone of the calendar features; UTC unless given"},
    "--num-trees": {"type": int},
    "--max-depth": {"type": int},
    "--max-bins": {"type": int},
    "--model-path": {"help": "save the forest with its word statistics here"},
    "--export-path": {"help": "write an 'actual,predicted' line per test comment here"},
    "--stage": {"choices": STAGES, "help": "run this stage alone"},
    "--every": {
        "help": "keep running and look for files this often, such as '1 minute'"
    },
    "--files-per-batch": {
        "type": int,
        "help": "the most files that one micro-batch reads",
    },
    "--output-path": {
        "help": "write the rows to this new Parquet folder instead of showing them"
    },
}


def _run_validate(spark: SparkSession, raw_path: str) -> None:
    """Show row counts by validation outcome for raw comment files or an ingested table."""
    count_outcomes(ingest.read_comment_rows(spark, raw_path)).show()


def _run_train(spark: SparkSession, preset: str, **arguments: Any) -> None:
    """Train the random forest and print its test RMSE alongside the mean baseline's."""

    def apply_overrides(defaults: Any, *field_names: str) -> Any:
        overrides = {name: arguments.pop(name) for name in field_names}
        return replace(
            defaults,
            **{name: value for name, value in overrides.items() if value is not None},
        )

    settings = replace(
        PRESETS[preset],
        features=apply_overrides(
            PRESETS[preset].features, "tokenizer", "with_category", "time_zone"
        ),
        forest=apply_overrides(
            PRESETS[preset].forest, "num_trees", "max_depth", "max_bins"
        ),
    )
    training.train_and_evaluate(spark, settings=settings, **arguments)


def _run_tfidf(spark: SparkSession, stage: str | None, **arguments: Any) -> None:
    """Compute each comment's total TF-IDF weight in three checkpointed, restartable stages."""
    StagedTfidf(spark, **arguments).run((stage,) if stage else STAGES)


def _run_query(
    spark: SparkSession, name: str, data_dir: str, output_path: str | None
) -> None:
    """Run a predefined query against a data directory."""
    query = get_all_queries()[name]
    if output_path:
        files.require_path_absent(spark, output_path)
        files.publish_once(spark, output_path, query(spark, data_dir).write.parquet)
    else:
        query(spark, data_dir).show(truncate=40)


def _run_stream(
    job: type[StreamJob],
    spark: SparkSession,
    every: str | None,
    files_per_batch: int | None,
    **arguments: Any,
) -> None:
    job(spark, **arguments).start(every, files_per_batch).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="tallyword", description="Predict comments' scores."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, arg_spec: str, doc: str = ""
    ) -> argparse.ArgumentParser:
        summary = (doc or handler.__doc__).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for argument in arg_spec.split():
            subparser.add_argument(argument, **OPTIONS.get(argument, {}))
        return subparser

    def add_stream_command(name: str, job: type[StreamJob], arg_spec: str) -> None:
        add_command(
            name,
            partial(_run_stream, job),
            f"{arg_spec} --every --files-per-batch",
            job.__doc__,
        )

    add_command(
        "train",
        _run_train,
        "comments_path --drop-invalid --model-path --export-path --preset --tokenizer "
        "--with-category --time-zone --num-trees --max-depth --max-bins",
    ).add_argument(
        "corpus_path", nargs="?", help="a second corpus to learn word scores from"
    )
    add_command(
        "tune", training.tune_forest, "comments_path --model-path --drop-invalid"
    )
    add_command(
        "score", scoring.score_comments, "comments_path model_path predictions_path"
    )
    add_command("validate", _run_validate, "raw_path")
    add_command("ingest", ingest.ingest_comments, "raw_path table_path quarantine_path")
    add_command("merge", ingest.merge_feed, "feed_path table_path")
    add_command("refresh", ingest.refresh_word_counts, "table_path counts_path")
    add_command("tfidf", _run_tfidf, "comments_path output_path --stage --drop-invalid")
    add_command("lexicon", word_scores.build_lexicon, "corpus_path lexicon_path")
    add_command(
        "export",
        word_scores.export_word_scores,
        "comments_path export_path --drop-invalid",
    )
    add_command(
        "word-weights",
        word_scores.store_word_weights,
        "comments_path corpus_path weights_path --drop-invalid",
    )
    add_stream_command("stream-ingest", FeedIngestion, "feed_path output_path")
    add_stream_command("stream-lexicon", StreamingLexicon, "feed_path output_path")
    add_stream_command("stream-idf", StreamingIdf, "comments_path output_path")
    add_stream_command(
        "stream-features", StreamingFeatures, "comments_path weights_path output_path"
    )
    add_stream_command(
        "stream-score", StreamingScoring, "comments_path model_path output_path"
    )
    add_stream_command(
        "stream-retrain",
        ModelRefresh,
        "archive_path feed_path output_path --drop-invalid",
    )
    add_stream_command(
        "stream-errors",
        ErrorMonitor,
        "archive_path comments_path feed_path output_path --drop-invalid",
    )
    query_names = list(get_all_queries())
    query_parser = add_command("query", _run_query, "--output-path")
    query_parser.add_argument(
        "name",
        choices=query_names,
        metavar="name",
        help=f"one of {', '.join(query_names)}",
    )
    query_parser.add_argument("data_dir")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = vars(build_parser().parse_args(argv))
    try:
        arguments.pop("run")(start_session(), **arguments)
    except InputError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
