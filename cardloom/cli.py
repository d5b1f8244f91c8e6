"""The command line: one command per job, for a scheduler or a person to call."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from cardloom.functions.dates import run_day
from cardloom.functions.documents import collect_sorted_cards, to_envelope
from cardloom.operators.joins import create_small_df
from cardloom.plans.catalogue.history import CardHistory
from cardloom.plans.daily.chain import STAGES, DailyPipeline
from cardloom.plans.formatting.format import format_day
from cardloom.plans.ingest.download import download_day, resume_day
from cardloom.plans.publishing.delta import publish_changes
from cardloom.plans.publishing.export import (
    read_cards_to_export,
    export_day,
    export_to_store,
)
from cardloom.plans.publishing.guard import publish_days_with_size_check
from cardloom.plans.publishing.upsert import merge_cards
from cardloom.plans.search.index import SearchIndex
from cardloom.plans.search.single import search
from cardloom.plans.upkeep.archive import archive_days
from cardloom.plans.upkeep.old_days import OldDays
from cardloom.plans.upkeep.retention import RETENTION_DAYS, find_expired_folders
from cardloom.queries import all_queries
from cardloom.schemas import API_RESPONSES, CARD_ORDER
from cardloom.session import get_or_create_session
from cardloom.sources.live import LiveFetcher, SilentSource
from cardloom.sources.paged import PageFetcher, RecordedFetcher
from cardloom.sources.tables import read_table
from cardloom.storage.document_store import DocumentStore
from cardloom.storage.lake import Lake
from cardloom.storage.layers import AbsentDay
from cardloom.streaming.cards import AlertStream, ExportStream, LatestCardsStream
from cardloom.streaming.pages import CrawlProgressStream, FormatStream, IngestStream
from cardloom.streaming.requests import AnswerStream, TrafficStream, VisitStream

_STREAMING_JOBS = {
    job.name: job
    for job in (
        IngestStream,
        CrawlProgressStream,
        FormatStream,
        ExportStream,
        LatestCardsStream,
        AlertStream,
        AnswerStream,
        TrafficStream,
        VisitStream,
    )
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. Refused input, such as an absent day or a malformed search, gives exit status 1."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cardloom").setLevel(logging.INFO)
    try:
        args.command(get_or_create_session(args.master), args)
    except (AbsentDay, SilentSource, ValueError) as refusal:
        print(f"cardloom: {refusal}", file=sys.stderr)
        return 1
    return 0


def _download(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store one day of the paged source in the raw layer."""
    lake = Lake(spark, args.root)
    download_day(_build_fetcher(lake, args), lake, args.year, args.month, args.day)


def _resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the usable pages of a stored raw day and fetch the rest."""
    lake = Lake(spark, args.root)
    resume_day(_build_fetcher(lake, args), lake, args.year, args.month, args.day)


def _format(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn one raw day into final cards."""
    format_day(Lake(spark, args.root), args.year, args.month, args.day)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring the served collection to one final day."""
    lake = Lake(spark, args.root)
    if args.mode == "delta":
        publish_changes(
            lake.collection, read_cards_to_export(lake, _get_run_date(args))
        )
    elif args.mode == "merge":
        merge_cards(lake.collection, read_cards_to_export(lake, _get_run_date(args)))
    elif args.mode == "guarded":
        [decision] = publish_days_with_size_check(
            lake.collection, read_cards_to_export(lake, _get_run_date(args))
        )
        if not decision.published:
            raise ValueError(
                f"held back: {decision.n_cards} cards would replace {decision.n_before}"
            )
    else:
        export_day(
            lake,
            args.year,
            args.month,
            args.day,
            CARD_ORDER if args.mode == "sorted" else (),
        )


def _push(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the contents of an outside document store by one final day."""
    export_to_store(
        Lake(spark, args.root),
        _get_run_date(args),
        DocumentStore(spark, args.connector, dict(args.option)),
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Download, format and export one date, going on where an earlier run stopped."""
    lake = Lake(spark, args.root)
    chain = DailyPipeline(_build_fetcher(lake, args), lake)
    stages = (chain.rerun if args.again else chain.run)(args.date, args.through)
    print(f"{args.date}: {', '.join(stages) or 'nothing left to do'}")


def _search(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the first 20 cards for a text as JSON, from the served collection or from an outside store."""
    store = (
        Lake(spark, args.root).collection
        if args.root
        else DocumentStore(spark, args.connector, dict(args.option))
    )
    hits = search(store.read(), args.text, literal=args.literal)
    print(hits.agg(to_envelope(collect_sorted_cards("hit_no"))).first()[0])


def _index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the substring index of the served collection."""
    SearchIndex(Lake(spark, args.root)).rebuild()


def _history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge one final day into the history of card versions."""
    lake = Lake(spark, args.root)
    CardHistory(lake.root / "history").merge_day(
        read_cards_to_export(lake, _get_run_date(args)), _get_run_date(args)
    )


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy one final day to the columnar archive."""
    archive_days(Lake(spark, args.root), [_get_run_date(args)])


def _fold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fold the expired final days into the archive of old days, and list the folders that it gives back exactly."""
    lake = Lake(spark, args.root)
    for day in OldDays(lake).add_expired(args.keep_days):
        print(lake.final.folder(day).path)


def _restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a day from the archive of old days to its final folder again."""
    OldDays(Lake(spark, args.root)).restore(_get_run_date(args))


def _obsolete(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the expired day folders, the displaced copies of days, and the superseded versions of the tables."""
    lake = Lake(spark, args.root)
    for folder in [
        *find_expired_folders([lake.raw, lake.final], args.keep_days),
        *lake.superseded(),
    ]:
        print(folder.path)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume one of the streaming jobs."""
    lake = Lake(spark, args.root)
    kind = _STREAMING_JOBS[args.job]
    job = (
        AlertStream(lake, read_table(spark, args.data, "search_terms"))
        if kind is AlertStream
        else kind(lake)
    )
    job.start(job.arrivals(args.data), args.every).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the queries on a folder of input tables."""
    result = all_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _get_run_date(args: argparse.Namespace) -> date:
    return run_day(args.year, args.month, args.day)


def _build_fetcher(lake: Lake, args: argparse.Namespace) -> PageFetcher:
    if args.recorded:
        return RecordedFetcher(
            lake.spark.read.schema(API_RESPONSES).parquet(args.recorded)
        )
    feeds = create_small_df(
        lake.spark, enumerate(args.url, 1), "feed_id bigint, url string"
    )
    return LiveFetcher(
        feeds, lake.responses, connections=args.connections, resume=not args.again
    )


def _build_parser() -> argparse.ArgumentParser:
    lake, day, data, source = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    lake.add_argument(
        "--root", required=True, help="the folder that holds raw, final and collection"
    )
    for part in ("--year", "--month", "--day"):
        day.add_argument(part, required=True, type=int)
    data.add_argument("--data", required=True, help="the folder of the input tables")
    origin = source.add_mutually_exclusive_group(required=True)
    origin.add_argument(
        "--url",
        action="append",
        help="the address of a feed's first page; repeat for more feeds",
    )
    origin.add_argument(
        "--recorded",
        help="a Parquet log of responses to read instead of the live source",
    )
    source.add_argument(
        "--connections", type=int, default=8, help="requests that may be open at a time"
    )
    source.add_argument(
        "--again",
        action="store_true",
        help="start the date over instead of going on with it",
    )

    parser = argparse.ArgumentParser(prog="cardloom")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        own = commands.add_parser(
            command.__name__.lstrip("_"), help=command.__doc__, parents=shared
        )
        own.set_defaults(command=command)
        return own

    add(_download, lake, day, source)
    add(_resume, lake, day, source)
    add(_format, lake, day)
    add(_export, lake, day).add_argument(
        "--mode",
        choices=["replace", "sorted", "guarded", "delta", "merge"],
        default="replace",
        help="replace all; do so in order of name; do so unless the day has shrunk; write only changes; never delete",
    )
    push = add(_push, lake, day)
    searching = add(_search)
    searched = searching.add_mutually_exclusive_group(required=True)
    searched.add_argument("--root", help="the folder that holds the collection")
    searched.add_argument(
        "--connector",
        help="the format name of the Spark connector of a store that push has filled",
    )
    push.add_argument(
        "--connector",
        required=True,
        help="the format name of the store's Spark connector",
    )
    for own in (push, searching):
        own.add_argument(
            "--option",
            nargs=2,
            action="append",
            default=[],
            metavar=("KEY", "VALUE"),
            help="passed to the connector",
        )
    run = add(_run, lake, source)
    run.add_argument("--date", required=True, help="the logical date, YYYY-MM-DD")
    run.add_argument(
        "--through", choices=STAGES, default=STAGES[-1], help="the last stage to do"
    )
    searching.add_argument("text", help="a regular expression; case is ignored")
    searching.add_argument(
        "--literal",
        action="store_true",
        help="take every character of the text as itself",
    )
    add(_index, lake)
    add(_history, lake, day)
    add(_archive, lake, day)
    add(_restore, lake, day)
    for command in (_fold, _obsolete):
        add(command, lake).add_argument("--keep-days", type=int, default=RETENTION_DAYS)
    stream = add(_stream, lake, data)
    stream.add_argument("job", choices=list(_STREAMING_JOBS))
    stream.add_argument(
        "--every",
        help="keep running and look for rows at this interval, such as '1 minute'",
    )
    query = add(_query, data)
    query.add_argument(
        "name", choices=sorted(all_queries()), metavar="NAME", help="one of %(choices)s"
    )
    query.add_argument(
        "--output",
        help="a new folder for the result as Parquet; by default its first rows are shown",
    )
    return parser
