"""Load chess histories into a store, report on them, or run a built-in job."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime

from rookery.files import publish
from rookery.plans.catalog import JOBS
from rookery.schemas import DEFAULT_TIME_CLASSES, MONTH_KEY, TIME_CLASSES
from rookery.session import build_session
from rookery.sources import landing
from rookery.sources.store import GameStore
from rookery.sources.tables import read_table, stream_table
from rookery.streaming.ingest import ArchiveIngest
from rookery.workflows import ingest, reports

# argparse settings for options that are not plain strings, integers or boolean flags.
_OPTIONS = {
    "players": {"nargs": "+", "metavar": "NAME", "help": "load only these players"},
    "time_classes": {
        "nargs": "+",
        "choices": TIME_CLASSES,
        "help": "the time classes to keep",
    },
    "run_time": {
        "type": datetime.fromisoformat,
        "help": "the UTC time that decides the current month",
    },
    "landed_before": {
        "nargs": "*",
        "type": datetime.fromisoformat,
        "help": "what each of the earlier runs sees",
    },
    "learn_before": {
        "type": int,
        "metavar": "SECONDS",
        "help": "learn from the games before this Unix time only",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in `argv`, which defaults to the command-line arguments."""
    args = vars(_build_parser().parse_args(argv))
    args.pop("command")(**args)


def _ingest_archives(
    store: str,
    tables: str | None,
    landed: str | None,
    player_buckets: int | None,
    reload_partial: bool,
    **options,
) -> None:
    """Incrementally load landed responses into a store."""
    spark = build_session()
    if landed:
        lists_df = landing.read_landed_lists(spark, landed)
        archives_df = landing.read_landed_archives(spark, landed)
    else:
        lists_df, archives_df = (
            read_table(spark, tables, name)
            for name in ("archive_lists", "monthly_archives")
        )
    game_store = GameStore(spark, store, player_buckets)
    if reload_partial:
        report_df = ingest.reload_partial_months(game_store, archives_df, **options)
        print(
            f"Reloaded {report_df.filter('reloaded').count()} months that were logged before they ended."
        )
    summary = ingest.ingest(game_store, lists_df, archives_df, **options)
    print(f"Loaded {summary.games_loaded} games from {summary.months_loaded} months.")
    if summary.months_failed:
        print(f"{summary.months_failed} months failed and will be tried again:")
        for username, year, month, cause in summary.failures.orderBy(
            *MONTH_KEY
        ).toLocalIterator():
            print(f"  {username} {year}-{month:02}: {cause}")
    print(f"The store holds {summary.games_stored} games.")


def _stream_archives(
    store: str,
    tables: str | None,
    landed: str | None,
    time_classes: Sequence[str],
    every: str | None,
) -> None:
    """Merge monthly archives into a store as they land."""
    spark = build_session()
    archives_df = (
        landing.stream_landed_archives(spark, landed)
        if landed
        else stream_table(spark, tables, "monthly_archives")
    )
    job = ArchiveIngest(GameStore(spark, store), time_classes)
    if every:
        job.follow(archives_df, every=every).awaitTermination()
    else:
        print(f"The store holds {job.catch_up(archives_df).count()} games.")


def _publish_reports(store: str, output: str) -> None:
    """Publish a store's summary, rating, hourly, weekday and opening tables."""
    overview_df = reports.publish_history_report(
        read_table(build_session(), store, "games"), output
    )
    overview_df.orderBy("section", "n_games", ascending=False).show(100, truncate=False)


def _run_job(job: Callable, tables: list[str], save: str | None, **options) -> None:
    """Run a built-in job on one or more directories of tables."""
    result_df = job(build_session(), tables, **options)
    (publish(result_df, save) if save else result_df).show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rookery", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    ingest_parser, follow_parser, report_parser, run_parser = (
        _add_command(subparsers, name, command=handler)
        for name, handler in (
            ("ingest", _ingest_archives),
            ("follow", _stream_archives),
            ("report", _publish_reports),
            ("run", _run_job),
        )
    )
    for subparser in (ingest_parser, follow_parser, report_parser):
        subparser.add_argument(
            "--store", required=True, help="folder of the game store"
        )
    for subparser in (ingest_parser, follow_parser):
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--tables", help="folder of Parquet tables of responses"
        )
        source_group.add_argument("--landed", help="folder of responses as JSON files")
        _add_option(subparser, "time_classes", DEFAULT_TIME_CLASSES)
    _add_option(ingest_parser, "players", None)
    _add_option(ingest_parser, "run_time", None)
    ingest_parser.add_argument(
        "--reload-partial",
        action="store_true",
        help="first reload all months that were logged before they ended",
    )
    ingest_parser.add_argument(
        "--player-buckets",
        type=int,
        help="for a new, large store: the parts of each month",
    )
    follow_parser.add_argument(
        "--every",
        help="keep running at this interval, such as '5 minutes', once caught up",
    )
    report_parser.add_argument(
        "--output", required=True, help="new folder for the tables"
    )

    job_subparsers = run_parser.add_subparsers(required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = _add_command(job_subparsers, name, job=job)
        subparser.add_argument(
            "--tables",
            required=True,
            nargs="+",
            help="folders of input tables, or game stores",
        )
        subparser.add_argument(
            "--save", help="new folder to write the result to, as Parquet"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.default is not parameter.empty:
                _add_option(subparser, parameter.name, parameter.default)
    return parser


def _add_command(
    subparsers, name: str, **defaults: Callable
) -> argparse.ArgumentParser:
    (handler,) = defaults.values()
    summary = handler.__doc__.splitlines()[0].replace("%", "%%")
    subparser = subparsers.add_parser(name, help=summary, description=handler.__doc__)
    subparser.set_defaults(**defaults)
    return subparser


def _add_option(parser: argparse.ArgumentParser, name: str, default) -> None:
    type_kwargs = {bool: {"action": "store_true"}, int: {"type": int}}.get(
        type(default), {}
    )
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        **_OPTIONS.get(name, type_kwargs),
    )
