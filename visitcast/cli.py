"""Command-line interface with one subcommand per job."""

import argparse
import datetime as dt
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from visitcast.models.boosting import Boosting
from visitcast.operators.periods import HOLDOUT_CUTOFF, PERIODS, Period, TimeRange
from visitcast.operators.records import leading_lines
from visitcast.plans import baseline, cross_validation, deliveries, visitor_models
from visitcast.plans.end_to_end import predict_from_exports
from visitcast.plans.ensembles import FOLD_BOOSTING
from visitcast.plans.exploration import explore
from visitcast.plans.geography import REPAIR_METHODS, store_sessions
from visitcast.plans.preparation import prepare_exports
from visitcast.plans.rescoring import score_delivered_files, score_new_sessions
from visitcast.plans.visitor_totals import merge_period
from visitcast.queries.catalog import all_queries
from visitcast.scratch import clear_scratch, get_shared_dir
from visitcast.session import build_session
from visitcast.sources.deliveries import read_lines
from visitcast.sources.runs import new_run
from visitcast.sources.tables import load_table, save_table
from visitcast.streaming import jobs

logger = logging.getLogger(__name__)

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame]

STREAMS = {
    "sessions": jobs.session_stream,
    "daily-activity": jobs.daily_activity_stream,
    "visitor-revenue": jobs.visitor_revenue_stream,
}

_EXPORT_INPUTS = {
    "train": "raw train export, as Parquet or *.csv",
    "test": "raw test export, as Parquet or *.csv",
}
_EXPORT_OR_DELIVERY_INPUTS = {
    name: f"{help_text}, or a folder of delivered CSV files"
    for name, help_text in _EXPORT_INPUTS.items()
}
_TRAIN_TEST_INPUTS = {
    "train": "cleaned train sessions",
    "test": "cleaned test sessions",
}
_SESSION_INPUTS = {"sessions": "cleaned sessions"}
_DELIVERY_INPUTS = {"deliveries": "folder of delivered CSV files"}
_MODEL_INPUTS = {"models": "node table of fitted models"}
_STREAM_INPUTS = {"inbox": "folder in which Parquet files arrive"}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, show the first rows of its result, and clean up its scratch files."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("visitcast").setLevel(logging.INFO)
    spark = build_session(f"visitcast {args.command}", dict(args.conf))
    logger.info("Intermediate results go to %s", get_shared_dir(spark))
    try:
        args.run(spark, args).show(args.show)
    finally:
        clear_scratch(spark)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Parsed arguments expose the selected subcommand's handler as ``run``."""
    parser = argparse.ArgumentParser(
        "visitcast",
        description="Web-session analytics and revenue prediction on Spark.",
    )
    parser.add_argument(
        "--conf",
        action="append",
        type=_parse_setting,
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=5,
        metavar="ROWS",
        help="how many rows of the result to print",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, inputs: dict[str, str]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument, help_text in (
            inputs | {"output": "location to write below"}
        ).items():
            subparser.add_argument(argument, help=help_text)
        subparser.set_defaults(run=handler)
        return subparser

    prepare_parser = add_command("prepare", _prepare, _EXPORT_OR_DELIVERY_INPUTS)
    add_command("explore", _explore, _EXPORT_INPUTS)
    repair_parser = add_command("repair-countries", _repair_countries, _SESSION_INPUTS)
    repair_parser.add_argument("--method", choices=REPAIR_METHODS, default="majority")

    add_command("validate-csv", _validate_csv, _DELIVERY_INPUTS)
    load_parser = add_command("load-csv", _load_csv, _DELIVERY_INPUTS)
    add_command("merge-csv", _merge_csv, _DELIVERY_INPUTS)
    add_command(
        "merge-totals",
        _merge_totals,
        _SESSION_INPUTS | {"period": "name under which the sessions count once"},
    )

    baseline_parser = add_command("baseline", _baseline, _EXPORT_INPUTS)
    baseline_parser.add_argument(
        "--cutoff",
        type=dt.date.fromisoformat,
        default=HOLDOUT_CUTOFF,
        help="last day to fit on",
    )
    _add_boosting_options(baseline_parser, baseline.BASELINE_BOOSTING)
    cv_parser = add_command("cross-validate", _cross_validate, _SESSION_INPUTS)
    cv_parser.add_argument(
        "--scheme", choices=cross_validation.SCHEMES, default="visitor"
    )
    backtest_parser = add_command("backtest", _backtest, _SESSION_INPUTS)
    _add_period_options(backtest_parser, PERIODS["validation"])
    predict_parser = add_command("predict", _predict, _TRAIN_TEST_INPUTS)
    run_parser = add_command("run", _run, _EXPORT_OR_DELIVERY_INPUTS)
    for subparser in (
        cv_parser,
        add_command("curves", _record_learning_curves, _SESSION_INPUTS),
        backtest_parser,
        predict_parser,
        run_parser,
    ):
        _add_boosting_options(subparser, FOLD_BOOSTING)
    _add_boosting_options(
        add_command("forecast", _forecast, _TRAIN_TEST_INPUTS),
        visitor_models.FORECAST_BOOSTING,
    )
    score_parser = add_command(
        "score",
        _score,
        _SESSION_INPUTS
        | _MODEL_INPUTS
        | {"dictionary": "the dictionary of the models' matrices"},
    )
    score_csv_parser = add_command(
        "score-csv", _score_csv, _DELIVERY_INPUTS | _MODEL_INPUTS
    )

    for subparser in (prepare_parser, load_parser):
        subparser.add_argument(
            "--strict",
            action="store_true",
            help="fail at invalid JSON instead of quarantining it",
        )
    for subparser in (prepare_parser, load_parser, run_parser):
        subparser.add_argument(
            "--rows",
            type=int,
            help="for a trial, load only this many rows of each input",
        )
    for subparser in (
        baseline_parser,
        backtest_parser,
        predict_parser,
        run_parser,
        score_parser,
        score_csv_parser,
    ):
        subparser.add_argument(
            "--single-file",
            action="store_true",
            help="write predictions as one sorted CSV file",
        )

    stream_parser = add_command("stream", _run_stream, _STREAM_INPUTS)
    stream_parser.add_argument(
        "--keep", choices=STREAMS, default="sessions", help="the table to keep current"
    )
    for subparser in (
        stream_parser,
        add_command("stream-scores", _stream_scores, _STREAM_INPUTS | _MODEL_INPUTS),
    ):
        subparser.add_argument(
            "--every",
            metavar="INTERVAL",
            help="keep running at this interval, such as '1 minute'",
        )

    add_command(
        "query",
        _run_query,
        {
            "name": f"one of: {', '.join(all_queries())}",
            "data_dir": "folder of session tables",
        },
    )
    return parser


def _prepare(spark: SparkSession, args: Arguments) -> DataFrame:
    """Flatten and clean two exports, and drop train's constant columns."""
    return prepare_exports(
        spark, args.train, args.test, args.output, strict=args.strict, rows=args.rows
    ).train


def _explore(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the exploration report on two exports."""
    return explore(spark, args.train, args.test, args.output)


def _repair_countries(spark: SparkSession, args: Arguments) -> DataFrame:
    """Overwrite countries that contradict their city and region."""
    return store_sessions(
        load_table(spark, args.sessions), args.output, repair=args.method
    ).sessions


def _validate_csv(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the delivered lines that would not load."""
    return deliveries.validate_lines(read_lines(spark, args.deliveries), args.output)


def _load_csv(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load delivered files into one flat table."""
    lines_df = read_lines(spark, args.deliveries)
    selected_df = lines_df if args.rows is None else leading_lines(lines_df, args.rows)
    return deliveries.ingest_lines(selected_df, args.output, strict=args.strict)


def _merge_csv(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge new, late and corrected sessions into a store."""
    return deliveries.merge_deliveries(read_lines(spark, args.deliveries), args.output)


def _merge_totals(spark: SparkSession, args: Arguments) -> DataFrame:
    """Add a period's sessions to stored per-visitor totals."""
    return merge_period(load_table(spark, args.sessions), args.period, args.output)


def _baseline(spark: SparkSession, args: Arguments) -> DataFrame:
    """Predict test visitors with one time-validated model."""
    paths = args.train, args.test, args.output
    return baseline.predict_baseline(
        spark,
        *paths,
        args.cutoff,
        _build_boosting_config(args),
        single_file=args.single_file,
    )


def _cross_validate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Predict every session out of fold."""
    return cross_validation.cross_validate(
        load_table(spark, args.sessions),
        args.scheme,
        args.output,
        _build_boosting_config(args),
    )


def _record_learning_curves(spark: SparkSession, args: Arguments) -> DataFrame:
    """Record the errors of every fold model of both schemes, round by round."""
    return cross_validation.record_curves(
        load_table(spark, args.sessions), args.output, _build_boosting_config(args)
    )


def _backtest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fit on one period and score a later one."""
    period = Period(
        TimeRange(*args.observe, args.whole_last_day),
        TimeRange(*args.target, args.whole_last_day),
    )
    paths = args.sessions, args.output
    return cross_validation.backtest(
        spark,
        *paths,
        period,
        _build_boosting_config(args),
        single_file=args.single_file,
    )


def _predict(spark: SparkSession, args: Arguments) -> DataFrame:
    """Predict test visitors with both ten-fold ensembles."""
    paths = args.train, args.test, args.output
    return cross_validation.predict_revenue(
        spark, *paths, _build_boosting_config(args), single_file=args.single_file
    )


def _run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Go from raw exports to the prediction file, resuming after a stop."""
    paths = args.train, args.test, args.output
    return predict_from_exports(
        spark,
        *paths,
        _build_boosting_config(args),
        rows=args.rows,
        single_file=args.single_file,
    )


def _forecast(spark: SparkSession, args: Arguments) -> DataFrame:
    """Forecast what test's visitors will spend in a later period."""
    history_df = load_table(spark, args.train)
    recent_df = load_table(spark, args.test)
    return visitor_models.forecast_spending(
        history_df, recent_df, args.output, settings=_build_boosting_config(args)
    )


def _score(spark: SparkSession, args: Arguments) -> DataFrame:
    """Predict the visitors of new sessions with models that were fitted earlier."""
    paths = args.sessions, args.models, args.dictionary, args.output
    return score_new_sessions(spark, *paths, single_file=args.single_file)


def _score_csv(spark: SparkSession, args: Arguments) -> DataFrame:
    """Predict the visitors of delivered files with models over the cleaned columns."""
    paths = args.deliveries, args.models, args.output
    return score_delivered_files(spark, *paths, single_file=args.single_file).visitors


def _run_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Keep a table current while export files arrive."""
    return _await_stream_result(
        STREAMS[args.keep](spark, jobs.FileSource(args.inbox), args.output), args.every
    )


def _stream_scores(spark: SparkSession, args: Arguments) -> DataFrame:
    """Keep visitor predictions current while cleaned sessions arrive."""
    nodes_df = load_table(spark, args.models)
    return _await_stream_result(
        jobs.visitor_score_stream(
            spark, jobs.FileSource(args.inbox), args.output, nodes_df
        ),
        args.every,
    )


def _run_query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a ready-made query and store its result."""
    query = all_queries().get(args.name)
    if query is None:
        raise SystemExit(
            f"There is no query named {args.name}; see visitcast query --help"
        )
    with new_run(spark, args.output) as run_dir:
        return save_table(query(spark, args.data_dir), f"{run_dir}/{args.name}")


def _await_stream_result(
    stream: jobs.TableStream, trigger_interval: str | None
) -> DataFrame:
    stream.start(trigger_interval).awaitTermination()
    return stream.read_table()


def _add_period_options(
    parser: argparse.ArgumentParser, default_period: Period
) -> None:
    for flag, time_range in (
        ("--observe", default_period.observation),
        ("--target", default_period.target),
    ):
        parser.add_argument(
            flag,
            nargs=2,
            type=dt.date.fromisoformat,
            default=(time_range.first, time_range.last),
            metavar=("FIRST", "LAST"),
        )
    parser.add_argument(
        "--whole-last-day",
        action="store_true",
        help="end ranges with their last day, not before it",
    )


def _add_boosting_options(parser: argparse.ArgumentParser, preset: Boosting) -> None:
    parser.add_argument(
        "--rounds",
        type=int,
        default=preset.round_budget,
        help="round budget (%(default)s)",
    )
    parser.add_argument(
        "--depth", type=int, default=preset.max_depth, help="tree depth (%(default)s)"
    )
    parser.add_argument(
        "--rate",
        type=float,
        default=preset.learning_rate,
        help="learning rate (%(default)s)",
    )
    parser.add_argument(
        "--patience",
        type=int,
        default=preset.patience,
        help="rounds to go on after the best one (%(default)s)",
    )
    parser.add_argument(
        "--tolerance",
        type=float,
        default=preset.tolerance,
        help="without patience, the least gain (%(default)s)",
    )
    parser.set_defaults(preset=preset)


def _build_boosting_config(args: Arguments) -> Boosting:
    stopping_params = {
        "round_budget": args.rounds,
        "patience": args.patience,
        "tolerance": args.tolerance,
    }
    return replace(
        args.preset, max_depth=args.depth, learning_rate=args.rate, **stopping_params
    )


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value
