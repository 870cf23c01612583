"""Parse collector console logs into run and failure records, and use them to explain gaps.

Parsing a line depends on the preceding lines. That context is carried forward in blocks of line
numbers, so a collector's entire log is never sorted in a single task, regardless of its size.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    substr,
    substring_index,
    when,
)

from bookwatch.functions.clock import epoch_hour, parse_iso_timestamp
from bookwatch.functions.columns import explode_records
from bookwatch.operators.ordered import Measure, with_preceding_aggregates
from bookwatch.plans.coverage import with_gap_after, with_hour
from bookwatch.registry import query
from bookwatch.session import max_group_rows
from bookwatch.sources.inputs import Inputs
from bookwatch.sources.scratch import checkpoint

# Collector log line formats, and the suffixes of Python's exception chaining messages.
SNAPSHOT_PREFIX = "Snapshot time: "
MATCHED_LINE_PATTERN = r"\AMatched \d+ listings across \d+ / \d+ items\.\z"
INSERTED_LINE_PATTERN = r"\AInserted up to \d+ rows\.\z"
NO_INSERT_LINE = "Nothing to insert."
WARNING_PREFIX = "WARNING"
TRACEBACK_PREFIX = "Traceback"
CHAINED_EXCEPTION_SUFFIXES = ("exception:", "exception occurred:")

LINES_PER_BLOCK = 50_000


def _parse_lines(run_log: DataFrame) -> DataFrame:
    """Strip a trailing carriage return and parse `logged_time` from snapshot lines."""
    line = col("line")
    stripped_line = expr(
        r"if(endswith(line, '\r'), left(line, length(line) - 1), line)"
    )
    logged_time = parse_iso_timestamp(substr(line, lit(len(SNAPSHOT_PREFIX) + 1)))
    lines = run_log.withColumn("line", stripped_line)
    return lines.withColumn(
        "logged_time", when(line.startswith(SNAPSHOT_PREFIX), logged_time)
    )


def _with_preceding_aggregates(
    lines: DataFrame, measures: Mapping[str, Measure]
) -> DataFrame:
    block = expr(
        f"line_no div {min(LINES_PER_BLOCK, max_group_rows(lines.sparkSession))}"
    )
    return with_preceding_aggregates(
        lines, ["collector_id"], ["line_no"], measures, block=block
    )


def _line_no_if(condition: Column) -> Column:
    return when(condition, col("line_no"))


def _last_line_measure(condition: Column) -> Measure:
    return F.max, _line_no_if(condition)


def _last_snapshot_measure() -> Measure:
    return F.max, when(isnotnull("logged_time"), struct("line_no", "logged_time"))


def _parse_number_at(word: int) -> Column:
    """Parse the token at 1-based position `word` in the line as a bigint."""
    token = substring_index(substring_index("line", " ", word), " ", -1)
    return token.try_cast("bigint")


def parse_runs(run_log: DataFrame) -> DataFrame:
    """Return one row per run, which spans from a snapshot line to the collector's next one."""
    line = col("line")
    is_run_start = isnotnull("logged_time")
    measures = {
        "run_line": _last_line_measure(is_run_start),
        "line_before": _last_line_measure(lit(True)),
        "warning_line": _last_line_measure(line.startswith(WARNING_PREFIX)),
    }
    line_no_cols = {
        "run_line": coalesce(_line_no_if(is_run_start), "run_line"),
        "matched_line": _line_no_if(line.rlike(MATCHED_LINE_PATTERN)),
        "inserted_line": _line_no_if(line.rlike(INSERTED_LINE_PATTERN)),
    }

    def parse_first_match(line_no_col: str, word: int) -> Column:
        return min_by(when(isnotnull(line_no_col), _parse_number_at(word)), line_no_col)

    outcome = (
        when(count("inserted_line") > 0, "loaded")
        .when(bool_or(line == NO_INSERT_LINE), "empty")
        .otherwise("unfinished")
    )
    has_warning = count_if(is_run_start & expr("warning_line = line_before")) > 0
    return (
        _with_preceding_aggregates(_parse_lines(run_log), measures)
        .withColumns(line_no_cols)
        .filter("run_line is not null")
        .groupBy("collector_id", "run_line")
        .agg(
            F.max("logged_time").alias("snapshot_timestamp"),
            parse_first_match("matched_line", word=2).alias("matched"),
            parse_first_match("matched_line", word=5).alias("items_matched"),
            parse_first_match("matched_line", word=7).alias("basket_size"),
            parse_first_match("inserted_line", word=4).alias("inserted_up_to"),
            outcome.alias("outcome"),
            has_warning.alias("used_request_time"),
        )
        .withColumnRenamed("run_line", "line_no")
    )


def _find_traceback_boundaries(run_log: DataFrame) -> DataFrame:
    """Return the lines that start a traceback, end one with its error, or both.

    Traceback frames are indented, so the next unindented line contains the error type.
    """
    line = col("line")
    is_traceback_start = line.startswith(TRACEBACK_PREFIX)
    is_unindented = ~line.startswith(" ")
    measures = {
        "line_before": _last_line_measure(lit(True)),
        "chaining_line": _last_line_measure(
            reduce(or_, map(line.endswith, CHAINED_EXCEPTION_SUFFIXES))
        ),
        "flush_line": _last_line_measure(is_unindented),
        "traceback_line": _last_line_measure(is_traceback_start),
        "snapshot": _last_snapshot_measure(),
    }
    is_chained = expr("traceback_line is not null and chaining_line <=> line_before")
    lines = _with_preceding_aggregates(
        _parse_lines(run_log).filter(line != ""), measures
    ).select(
        "collector_id",
        "line_no",
        is_traceback_start.alias("opens"),
        (is_traceback_start & ~is_chained).alias("opens_failure"),
        (is_unindented & expr("flush_line = traceback_line")).alias("closes"),
        substring_index(line, ":", 1).alias("error"),
        col("snapshot.logged_time").alias("after_snapshot"),
    )
    return lines.filter("opens or closes")


def parse_failures(run_log: DataFrame) -> DataFrame:
    """Return one row per failure, grouping chained tracebacks together."""
    measures = {"ongoing": _last_line_measure(col("opens_failure"))}
    boundaries = _with_preceding_aggregates(
        checkpoint(_find_traceback_boundaries(run_log)), measures
    )
    failure_line = expr("if(opens, if(opens_failure, line_no, ongoing), null)")
    events = explode_records(
        [
            {"failure": failure_line, "is_error": lit(False)},
            {"failure": expr("if(closes, ongoing, null)"), "is_error": lit(True)},
        ]
    )
    error_line = expr("if(is_error, line_no, null)")
    traceback_count = count_if(~col("is_error"))
    is_complete = count_if("is_error") == traceback_count
    return (
        boundaries.select("*", events)
        .filter("failure is not null")
        .groupBy("collector_id", "failure")
        .agg(
            traceback_count.alias("traceback_count"),
            min_by("error", error_line).alias("root_error"),
            when(is_complete, max_by("error", error_line)).alias("final_error"),
            min_by("after_snapshot", "line_no").alias("after_snapshot"),
        )
        .withColumnRenamed("failure", "line_no")
    )


def _aggregate_logs_by_hour(run_log: DataFrame) -> DataFrame:
    """Return the `earliest` and `latest` logged snapshot per collector and hour.

    Each includes how often it was logged (`mentions`) and the number of tracebacks before its
    first occurrence (`crashes`).
    """
    is_crash = col("line").startswith(TRACEBACK_PREFIX)
    lines = (
        _parse_lines(run_log).filter(is_crash | isnotnull("logged_time")).drop("line")
    )
    crash_counts = _with_preceding_aggregates(
        lines, {"crashes": (F.sum, isnull("logged_time").cast("int"))}
    )
    snapshots = (
        crash_counts.filter("logged_time is not null")
        .groupBy("collector_id", "logged_time")
        .agg(
            count("*").alias("mentions"),
            expr("min(coalesce(crashes, 0))").alias("crashes"),
        )
    )
    snapshot = struct("logged_time", "mentions", "crashes")
    return snapshots.groupBy(
        "collector_id", epoch_hour("logged_time").alias("hour")
    ).agg(F.min(snapshot).alias("earliest"), F.max(snapshot).alias("latest"))


def explain_gaps(run_log: DataFrame, listings: DataFrame) -> DataFrame:
    """Classify gaps in each collector's logged snapshots by cause and flag market-wide gaps."""
    hourly_logs = with_gap_after(
        checkpoint(_aggregate_logs_by_hour(run_log)),
        "collector_id",
        with_hour(listings),
    )
    next_snapshot = lead("earliest").over(
        Window.partitionBy("collector_id").orderBy("hour")
    )
    gaps = hourly_logs.withColumn("following", next_snapshot).filter(
        "missing_hours > 0"
    )
    return gaps.selectExpr(
        "collector_id",
        "latest.logged_time as snapshot_before",
        "following.logged_time as snapshot_after",
        "missing_hours",
        """case when latest.mentions > 1 then 'repeated_snapshot'
                when following.crashes > latest.crashes then 'failed_run'
                else 'no_run' end as cause""",
        "captured_hours = 0 as market_wide",
    )


def reconcile_loads(run_log: DataFrame, listings: DataFrame) -> DataFrame:
    """Reconcile the logged count of matched listings with the stored row count per snapshot."""
    lines = _parse_lines(run_log).filter(
        col("line").rlike(MATCHED_LINE_PATTERN) | isnotnull("logged_time")
    )
    logged_counts = (
        _with_preceding_aggregates(lines, {"snapshot": _last_snapshot_measure()})
        .filter("logged_time is null and snapshot is not null")
        .groupBy(
            "collector_id", col("snapshot.logged_time").alias("snapshot_timestamp")
        )
        .agg(F.max(_parse_number_at(word=2)).alias("claim"))
        .groupBy("snapshot_timestamp")
        .agg(F.sum("claim").alias("logged_listings"))
    )
    stored_counts = listings.groupBy("snapshot_timestamp").agg(
        count("*").alias("stored_listings")
    )
    status = """
        case when logged_listings is null then 'unlogged'
             when stored_listings < logged_listings then 'short'
             when stored_listings > logged_listings then 'excess'
             else 'ok' end"""
    joined = logged_counts.join(stored_counts, "snapshot_timestamp", "full").fillna(
        0, ["stored_listings"]
    )
    return joined.withColumn("status", expr(status))


@query
def run_log_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each logged ingestion run with its counts and outcome."""
    return parse_runs(Inputs(spark, folder)["run_log"])


@query
def run_log_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return each logged failure with its root cause and final error."""
    return parse_failures(Inputs(spark, folder)["run_log"])


@query
def explain_missing_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute missing hours to a stale source, a failed run or a run that never started."""
    inputs = Inputs(spark, folder)
    return explain_gaps(inputs["run_log"], inputs["raw_listings"])


@query
def log_load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare stored and logged row counts per snapshot and flag mismatches."""
    inputs = Inputs(spark, folder)
    return reconcile_loads(inputs["run_log"], inputs["raw_listings"])
