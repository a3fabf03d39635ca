"""Command-line interface for training, recommendation, exploration, file ingestion and predefined queries."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from reelrank.errors import BadInputError, ReelrankError
from reelrank.jobs.explore import LENIENT, STANDARD, Probes, explore
from reelrank.jobs.recommend import Recommender, train_and_recommend, write_report
from reelrank.jobs.train import train
from reelrank.model import MOVIE, USER
from reelrank.operators.scoring.requests import REQUEST_TYPES
from reelrank.operators.training.fitting import (
    EXPLORATION_SETTINGS,
    PRODUCTION_SETTINGS,
    TrainingSettings,
)
from reelrank.plans import Query, find_queries
from reelrank.session import build_session
from reelrank.sources.files import write_table
from reelrank.sources.text import stream_lines
from reelrank.streaming.ratings import FileIngest

Command = Callable[[SparkSession, argparse.Namespace], None]

_PATH_HELP = {
    "--data": "rating file, or folder of them",
    "--catalogue": "catalogue file",
    "--inbox": "folder in which rating files land",
    "--keep-in": "folder for the tables and the stream's checkpoint",
    "--model": "model folder",
    "--output": "new folder for the result",
    "--tables": "folder of Parquet tables",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 on failure, or 2 (with a usage message) on invalid arguments."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command is _run_recommend and args.requests and not args.output:
        parser.error("recommend --requests needs --output")
    if (
        args.command is _run_query
        and args.keep_in
        and not _persists_output(find_queries()[args.name])
    ):
        parser.error(f"{args.name} stores nothing but its result; use --output")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("reelrank").setLevel(
        logging.INFO if args.verbose else logging.WARNING
    )
    try:
        args.command(SparkSession.getActiveSession() or build_session(), args)
    except (ReelrankError, AnalysisException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _run_train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit a model to rating files and save it."""
    files = train(
        spark,
        args.data,
        args.model,
        args.checkpoints,
        _settings_from_args(args),
        args.strict,
        args.overwrite,
    ).files
    print(f"rating lines: {files.n_lines} ({files.n_bad} skipped)")
    print(f"first rating: {files.first_rating}")
    print(f"model saved to {args.model}")


def _run_recommend(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report the top movies for a user or the top users for a movie, or process a table of requests."""
    recommender = Recommender.load(
        spark, args.model, args.catalogue, args.top, args.strict, args.encoding
    )
    if args.requests:
        recommender.write_report(spark.read.parquet(args.requests), args.output)
        return
    side, input_id = (MOVIE, args.movie) if args.user is None else (USER, args.user)
    report = recommender.report_on(side, input_id)
    if args.output:
        write_report(report, args.output)
        return
    lines = report.orderBy("position").take(args.top + 1)
    if not lines:
        raise BadInputError(f"{side} {input_id} is not in the model")
    print("\n".join(row.line for row in lines))


def _run_train_and_recommend(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train and save a model if none exists, then write recommendations for every user."""
    paths = args.data, args.catalogue, args.model, args.output
    train_and_recommend(
        spark,
        *paths,
        _settings_from_args(args),
        args.top,
        args.strict,
        args.encoding,
        args.checkpoints,
    )


def _run_explore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile the files, fit a model without saving it, and spot-check it on a user and a movie."""
    config = LENIENT if args.lenient else STANDARD
    probes = Probes(args.user, args.movie, args.predict, args.top)
    exploration = explore(
        spark,
        args.data,
        args.catalogue,
        config,
        probes,
        _settings_from_args(args),
        args.strict,
        args.encoding,
    )
    print("\n".join(exploration.report))


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest new rating files from a folder into a table and quarantine invalid lines."""
    job = FileIngest(spark, args.keep_in)
    lines = stream_lines(spark, args.inbox)
    if args.every:
        job.start(lines, every=args.every).awaitTermination()
    else:
        job.catch_up(lines)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query over a folder of tables."""
    options = {"keep_in": args.keep_in} if args.keep_in else {}
    result = find_queries()[args.name](spark, args.tables, **options)
    if args.output:
        write_table(result, args.output)
    else:
        result.show(truncate=60)


def _persists_output(query: Query) -> bool:
    return "keep_in" in inspect.signature(query).parameters


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelrank", description="Collaborative filtering on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *path_options: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, allow_abbrev=False
        )
        sub.set_defaults(command=handler)
        for option in path_options:
            sub.add_argument(
                option, required=True, metavar="PATH", help=_PATH_HELP[option]
            )
        sub.add_argument(
            "--verbose", action="store_true", help="log what is read and skipped"
        )
        if handler not in (_run_ingest, _run_query):
            sub.add_argument(
                "--strict",
                action="store_true",
                help="fail on bad input instead of skipping it",
            )
        if "--catalogue" in path_options:
            sub.add_argument(
                "--encoding",
                default="UTF-8",
                choices=["UTF-8", "ISO-8859-1"],
                help="of the catalogue",
            )
        if handler in (_run_train, _run_train_and_recommend):
            sub.add_argument(
                "--checkpoints",
                metavar="PATH",
                help="shared folder; a stopped training resumes from it",
            )
        return sub

    _add_train_options(add_command("train", _run_train, "--data", "--model"))
    _add_recommend_options(
        add_command("recommend", _run_recommend, "--model", "--catalogue")
    )
    pipeline_parser = add_command(
        "train-and-recommend",
        _run_train_and_recommend,
        "--data",
        "--catalogue",
        "--model",
        "--output",
    )
    _add_top_option(pipeline_parser, 10)
    _add_hyperparameter_options(pipeline_parser, PRODUCTION_SETTINGS)
    _add_explore_options(add_command("explore", _run_explore, "--data", "--catalogue"))
    ingest_parser = add_command("ingest", _run_ingest, "--inbox", "--keep-in")
    ingest_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running and look this often, as in '5 minutes'",
    )
    _add_query_options(add_command("query", _run_query, "--tables"))
    return parser


def _add_train_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--overwrite",
        action="store_true",
        help="replace a model, keeping the old one beside it",
    )
    _add_hyperparameter_options(parser, PRODUCTION_SETTINGS)


def _add_recommend_options(parser: argparse.ArgumentParser) -> None:
    input_group = parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument(
        REQUEST_TYPES[USER], dest="user", type=int, help="recommend movies to this user"
    )
    input_group.add_argument(
        REQUEST_TYPES[MOVIE],
        dest="movie",
        type=int,
        help="recommend users for this movie",
    )
    input_group.add_argument(
        "--requests",
        metavar="PATH",
        help="Parquet table of request_id, recommend_type, input_id",
    )
    parser.add_argument(
        "--output",
        metavar="PATH",
        help="write the report to this new folder instead of printing it",
    )
    _add_top_option(parser, 10)


def _add_explore_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--lenient",
        action="store_true",
        help="use a line's first three fields; last title wins",
    )
    parser.add_argument(
        "--user", type=int, default=Probes.user_id, help="user to recommend movies to"
    )
    parser.add_argument(
        "--movie",
        type=int,
        default=Probes.movie_id,
        help="movie to recommend users for",
    )
    parser.add_argument(
        "--predict",
        type=int,
        default=Probes.predicted_movie_id,
        help="movie to predict for the user",
    )
    _add_top_option(parser, Probes.k)
    _add_hyperparameter_options(parser, EXPLORATION_SETTINGS)


def _add_query_options(parser: argparse.ArgumentParser) -> None:
    queries = find_queries()
    parser.add_argument(
        "name", choices=sorted(queries), metavar="NAME", help="one of the queries below"
    )
    parser.add_argument(
        "--output",
        metavar="PATH",
        help="write the result to this new table instead of showing some",
    )
    parser.add_argument(
        "--keep-in",
        metavar="PATH",
        help="keep the models, tables and stream state that it makes here",
    )
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    summaries = (
        f"{name}\n    {inspect.getdoc(queries[name]).splitlines()[0]}"
        for name in sorted(queries)
    )
    parser.epilog = "\n".join(summaries)


def _add_hyperparameter_options(
    parser: argparse.ArgumentParser, defaults: TrainingSettings
) -> None:
    parser.add_argument(
        "--rank",
        type=_make_positive_parser(int),
        default=defaults.rank,
        help="vector length (%(default)s)",
    )
    parser.add_argument(
        "--iterations",
        type=_make_positive_parser(int),
        default=defaults.iterations,
        help="(%(default)s)",
    )
    parser.add_argument(
        "--reg",
        type=_make_positive_parser(float),
        default=defaults.reg,
        help="lambda (%(default)s)",
    )
    parser.add_argument("--seed", type=int, default=defaults.seed, help="(%(default)s)")


def _add_top_option(parser: argparse.ArgumentParser, default: int) -> None:
    parser.add_argument(
        "--top",
        type=_make_positive_parser(int),
        default=default,
        help="length of a list (%(default)s)",
    )


def _settings_from_args(args: argparse.Namespace) -> TrainingSettings:
    return TrainingSettings(args.rank, args.iterations, args.reg, args.seed)


def _make_positive_parser(number_type: type) -> Callable[[str], float]:
    def positive_number(text: str) -> float:
        if not number_type(text) > 0:
            raise ValueError(text)
        return number_type(text)

    return positive_number
