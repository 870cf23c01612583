"""Command-line interface with one command per job. Exits with status 1 if a job's checks fail."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from bookwatch.functions.clock import PACIFIC
from bookwatch.jobs import backlog, curation, ingest, models, monitoring, upkeep
from bookwatch.plans import dashboard, freshness, tiers
from bookwatch.plans.facts import books_from_facts
from bookwatch.plans.staging import CUTOFF, DEFAULT_FENCE, Fence, filter_priced_since
from bookwatch.plans.trends import SPIKE
from bookwatch.registry import get_all_queries
from bookwatch.session import build_session
from bookwatch.sources.inputs import read_input, stream_input, write_output
from bookwatch.sources.tables import TARGET_FILE_BYTES, Table
from bookwatch.streaming.boards import follow_hourly_market, follow_latest_prices
from bookwatch.streaming.facts import follow_facts
from bookwatch.streaming.gaps import follow_gaps
from bookwatch.streaming.loading import follow_and_refresh, follow_backlog, follow_pulls
from bookwatch.streaming.runner import Source, catch_up
from bookwatch.streaming.tiers import follow_tiers
from bookwatch.warehouse import TABLES, Warehouse

log = logging.getLogger(__name__)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _parse_hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


# Maps each path option to its input dataset.
INPUT_OPTIONS = {
    "pulls": "book_pulls",
    "basket": "basket",
    "lookup": "item_lookup",
    "pairs": "tier_pairs",
    "backlog": "listing_backlog",
    "searches": "name_searches",
    "listings": "raw_listings",
}

_OPTIONS = {
    **{
        option: {"required": True, "help": f"location of {name}"}
        for option, name in INPUT_OPTIONS.items()
    },
    "basket?": {
        "help": "location of a hand-kept basket, which the stored basket adds to"
    },
    "listings?": {
        "help": "location of raw_listings; default: the history that the ingest keeps"
    },
    "warehouse": {"required": True, "help": "folder of the stored tables"},
    "inputs": {
        "required": True,
        "help": "folder of inputs, which may also be a warehouse",
    },
    "name": {"required": True, "choices": list(get_all_queries()), "metavar": "QUERY"},
    "database": {"default": "default", "help": "existing database to hold the views"},
    "statement": {
        "required": True,
        "help": "Spark SQL over the warehouse's tables and views",
    },
    "output": {
        "help": "new .parquet, .csv or .json folder for the result; default: show its top"
    },
    "target-megabytes": {"type": int, "default": TARGET_FILE_BYTES >> 20},
    "rebuild": {
        "action": "store_true",
        "help": "redo all books, not only those that changed",
    },
    "cutoff": {
        "type": _parse_timestamp,
        "default": CUTOFF,
        "help": "first snapshot time to use",
    },
    "reach": {
        "type": float,
        "default": DEFAULT_FENCE.reach,
        "help": "fence width in quartile ranges",
    },
    "floor-percent": {
        "type": float,
        "default": DEFAULT_FENCE.floor_percent,
        "help": "floor against Q1",
    },
    "as-of": {"type": _parse_timestamp, "help": "moment to judge at; default: now"},
    "warn-hours": {
        "type": _parse_hours,
        "default": freshness.FRESHNESS_THRESHOLDS.warn_after,
    },
    "error-hours": {
        "type": _parse_hours,
        "default": freshness.FRESHNESS_THRESHOLDS.error_after,
    },
    "min-snapshots": {"type": int, "default": tiers.MIN_SNAPSHOTS},
    "min-share": {"type": float, "default": tiers.MIN_SHARE},
    "items": {"type": int, "nargs": "+", "help": "item ids; default: all"},
    "first-day": {"type": date.fromisoformat},
    "last-day": {"type": date.fromisoformat},
    "zone": {"default": PACIFIC, "help": "time zone of the report's days"},
    "every": {
        "help": "keep running at this interval, like '5 minutes'; default: catch up and end"
    },
    "files-per-batch": {"type": int},
}
_RULE_OPTIONS = ("cutoff", "reach", "floor-percent")
_STREAMING_OPTIONS = ("warehouse", "every", "files-per-batch")


class _CommandContext(Namespace):
    """Parsed command options, with I/O helpers bound to the `spark` session."""

    spark: SparkSession

    @property
    def store(self) -> Warehouse:
        return Warehouse(self.spark, self.warehouse)

    @property
    def history(self) -> Table:
        return self.store["listing_history"]

    @property
    def rules(self) -> tuple[datetime, Fence]:
        return self.cutoff, Fence(self.reach, self.floor_percent)

    def read(self, option: str) -> DataFrame | None:
        path = getattr(self, option)
        return (
            None
            if path is None
            else read_input(self.spark, INPUT_OPTIONS[option], path)
        )

    def stream(self, option: str) -> Source:
        if (path := getattr(self, option)) is None:
            return self.history
        return stream_input(
            self.spark, INPUT_OPTIONS[option], path, self.files_per_batch
        )

    def give(self, result: DataFrame) -> None:
        if self.output:
            write_output(result, self.output)
        else:
            result.show(50, truncate=False)

    def follow(self, build_writer: Callable, *args: object, **kwargs: object) -> None:
        writer = build_writer(self.store, *args, **kwargs)
        if self.every:
            writer.trigger(processingTime=self.every).start().awaitTermination()
        else:
            catch_up(writer)


_CommandHandler = Callable[[_CommandContext], int | None]
_commands: dict[str, tuple[_CommandHandler, Sequence[str]]] = {}


def _command(name: str, *options: str) -> Callable[[_CommandHandler], _CommandHandler]:
    def register(handler: _CommandHandler) -> _CommandHandler:
        _commands[name] = handler, options
        return handler

    return register


@_command("refresh", "warehouse", "pulls", "basket?", "lookup", *_RULE_OPTIONS)
def _refresh(run: _CommandContext) -> None:
    """Run the hourly job: ingest new pulls, update staging and facts, and validate the facts."""
    inputs = map(run.read, ["pulls", "basket", "lookup"])
    models.refresh_all(run.store, *inputs, *run.rules)


@_command("ingest", "warehouse", "pulls", "basket?")
def _ingest(run: _CommandContext) -> None:
    """Load the basket's listings from landed pulls into the history."""
    ingest.ingest_pulls(run.store, run.read("pulls"), run.read("basket"))


@_command("adopt", "warehouse", "listings")
def _import_history(run: _CommandContext) -> None:
    """Initialize a new warehouse's history from an existing Parquet export, read in place."""
    run.history.adopt(run.listings)


@_command("load-batches", "warehouse", "backlog")
def _load_batches(run: _CommandContext) -> None:
    """Load spooled batches into the history."""
    backlog.load_batches(run.store, run.read("backlog"))


@_command("merge-batches", "warehouse", "backlog", "output", *_RULE_OPTIONS)
def _merge_batches(run: _CommandContext) -> None:
    """Load spooled batches and update only the affected facts."""
    run.give(backlog.merge_batches(run.store, run.read("backlog"), *run.rules))


@_command("load-market", "warehouse", "pulls")
def _load_market(run: _CommandContext) -> None:
    """Load all listings from landed pulls, tracked or not, into the flat market table."""
    ingest.store_market(run.store, run.read("pulls"))


@_command("load-lookup", "warehouse", "lookup")
def _load_lookup(run: _CommandContext) -> None:
    """Overwrite the item names from a CSV file."""
    curation.load_lookup(run.store, run.lookup)


@_command("stage", "warehouse", *_RULE_OPTIONS)
def _stage(run: _CommandContext) -> None:
    """Update only the staging table."""
    models.build_staging(run.store, *run.rules)


@_command("build", "warehouse", "lookup", "rebuild", *_RULE_OPTIONS)
def _build(run: _CommandContext) -> None:
    """Update names, staging and facts, and validate the facts. Fails on duplicate lookup ids."""
    models.build_models(run.store, run.read("lookup"), *run.rules, run.rebuild)
    models.require_sound_facts(
        run.store, models.publish_models(run.store, mend_lookup=False)
    )


@_command("freshness", "warehouse", "as-of", "warn-hours", "error-hours")
def _check_freshness(run: _CommandContext) -> int:
    """Check the age of the latest snapshot."""
    thresholds = freshness.FreshnessThresholds(run.warn_hours, run.error_hours)
    as_of = run.as_of or datetime.now(timezone.utc)
    check = freshness.check_freshness(run.history.read(), as_of, thresholds).first()
    age = (
        "missing"
        if check.age_seconds is None
        else f"{check.age_seconds:.0f} seconds old"
    )
    print(f"{check.status}: the newest snapshot is {age}")
    return int(check.status == "error")


@_command("monitor", "warehouse", "basket?", "lookup", "cutoff", "first-day", "output")
def _monitor(run: _CommandContext) -> None:
    """Update the daily quality report, for all UTC days or from a start date."""
    inputs = run.read("basket"), run.read("lookup")
    run.give(monitoring.monitor_quality(run.store, *inputs, run.cutoff, run.first_day))


@_command("dashboard", "warehouse", "items", "first-day", "last-day", "zone", "output")
def _dashboard(run: _CommandContext) -> None:
    """Export dashboard metrics from the stored facts."""
    filters = dashboard.ReportFilter(run.items, run.first_day, run.last_day, run.zone)
    books = books_from_facts(
        run.store["book_facts"].read_between(*filters.span(dashboard.LOOKBACK_BUFFER))
    )
    run.give(
        dashboard.build_report_pages(books, run.store["item_names"].read(), filters)
    )


@_command("compare-tiers", "pulls", "pairs", "output")
def _compare_tiers(run: _CommandContext) -> None:
    """Show the current lowest prices of each pair's two ids."""
    run.give(tiers.compare_current_prices(run.read("pulls"), run.read("pairs")))


@_command(
    "vote-tiers", "warehouse", "pairs", "cutoff", "min-snapshots", "min-share", "output"
)
def _vote_tiers(run: _CommandContext) -> None:
    """Determine each pair's Gold id from the history, and store the results."""
    inputs = filter_priced_since(
        run.history.read_between(run.cutoff), run.cutoff
    ), run.read("pairs")
    run.give(
        curation.decide_tiers(run.store, *inputs, run.min_snapshots, run.min_share)
    )


@_command("widen-basket", "warehouse", "pulls", "basket?", "pairs")
def _expand_basket(run: _CommandContext) -> None:
    """Store a basket with both tiers of each item, and backfill the new tiers from landed pulls."""
    ingest.widen_basket(run.store, *map(run.read, ["pulls", "basket", "pairs"]))


@_command("resolve-names", "warehouse", "searches", "output")
def _resolve_names(run: _CommandContext) -> None:
    """Resolve searched names to ids, and store the matches as a proposed basket."""
    run.give(curation.propose_basket(run.store, run.read("searches")))


@_command("merge-names", "warehouse", "searches", "output")
def _merge_names(run: _CommandContext) -> None:
    """Fill in missing item names from search matches."""
    run.give(curation.adopt_resolved_names(run.store, run.read("searches")))


@_command("track-names", "warehouse", "searches", "basket?")
def _track_names(run: _CommandContext) -> None:
    """Add search matches to the stored basket, and fill in their missing names."""
    curation.track_searched_items(run.store, run.read("searches"), run.read("basket"))


@_command("follow-pulls", "pulls", "basket?", *_STREAMING_OPTIONS)
def _stream_pulls(run: _CommandContext) -> None:
    """Stream landed pulls into the history."""
    run.follow(follow_pulls, run.stream("pulls"), run.read("basket"))


@_command(
    "follow-refresh", "pulls", "basket?", "lookup", *_RULE_OPTIONS, *_STREAMING_OPTIONS
)
def _stream_refresh(run: _CommandContext) -> None:
    """Run the hourly job on only the pull files that landed since its last run."""
    inputs = run.stream("pulls"), run.read("basket"), run.read("lookup")
    run.follow(follow_and_refresh, *inputs, *run.rules)


@_command("follow-backlog", "backlog", *_STREAMING_OPTIONS)
def _stream_backlog(run: _CommandContext) -> None:
    """Stream spooled batches into a deduplicated table, keeping each listing's first record."""
    run.follow(follow_backlog, run.stream("backlog"))


@_command("follow-facts", "listings?", "cutoff", *_STREAMING_OPTIONS)
def _stream_facts(run: _CommandContext) -> None:
    """Stream listings into live facts and spike alerts."""
    run.follow(follow_facts, run.stream("listings"), cutoff=run.cutoff, alert_on=SPIKE)


@_command("follow-hours", "listings?", "cutoff", *_STREAMING_OPTIONS)
def _stream_hourly_stats(run: _CommandContext) -> None:
    """Stream listings into running hourly aggregates."""
    run.follow(follow_hourly_market, run.stream("listings"), cutoff=run.cutoff)


@_command("follow-prices", "listings?", "cutoff", *_STREAMING_OPTIONS)
def _stream_prices(run: _CommandContext) -> None:
    """Stream listings into the latest prices table."""
    run.follow(follow_latest_prices, run.stream("listings"), cutoff=run.cutoff)


@_command("follow-gaps", "listings?", "cutoff", *_STREAMING_OPTIONS)
def _stream_gaps(run: _CommandContext) -> None:
    """Stream listings and alert on gaps in an item's data."""
    run.follow(follow_gaps, run.stream("listings"), cutoff=run.cutoff)


@_command("follow-tiers", "listings?", "pairs", "cutoff", *_STREAMING_OPTIONS)
def _stream_tiers(run: _CommandContext) -> None:
    """Stream listings to confirm each pair's Gold id."""
    run.follow(
        follow_tiers, run.stream("listings"), run.read("pairs"), cutoff=run.cutoff
    )


@_command("query", "name", "inputs", "output")
def _query(run: _CommandContext) -> None:
    """Run a named query."""
    run.give(get_all_queries()[run.name](run.spark, run.inputs))


@_command("sql", "warehouse", "statement", "output")
def _sql(run: _CommandContext) -> None:
    """Run a SQL statement on the warehouse."""
    models.publish_warehouse(run.store)
    run.give(run.spark.sql(run.statement))


@_command("register", "warehouse", "database")
def _register_views(run: _CommandContext) -> None:
    """Create views in the metastore for BI tools and other readers. The jobs keep them current."""
    upkeep.register_in_catalog(run.store, run.database)


@_command("compact", "warehouse", "target-megabytes")
def _compact(run: _CommandContext) -> None:
    """Compact small files in the history's closed daily partitions, and list those days."""
    for day in run.history.compact(target_bytes=run.target_megabytes << 20):
        print(day)


@_command("unused", "warehouse")
def _list_unused_folders(run: _CommandContext) -> None:
    """List folders that are no longer referenced by any table."""
    for name in TABLES:
        for folder in run.store[name].unused_folders():
            print(folder)


@_command("list")
def _list_queries(run: _CommandContext) -> None:
    """List the named queries."""
    for name, query_fn in get_all_queries().items():
        print(f"{name}: {query_fn.__doc__.splitlines()[0]}")


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="bookwatch", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(f"--{option.removesuffix('?')}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    run = _parser().parse_args(argv, _CommandContext())
    handler, options = _commands[run.command]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("bookwatch").setLevel(logging.INFO)
    if options:
        run.spark = spark or build_session()
    try:
        with (
            upkeep.current_views(run.store) if "warehouse" in options else nullcontext()
        ):
            return handler(run) or 0
    except models.FailedTests as exc:
        log.error("%s", exc)
        return 1
