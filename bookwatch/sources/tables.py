"""Versioned Parquet tables with atomic commits.

A plain append exposes partial writes, and a plain overwrite deletes the old rows before the new
ones are durable. Instead, each change writes Parquet to a new directory and then commits a small
version file that lists the directories to read:

    <table>/write=<id>/utc_day=2026-07-14/part-*.parquet
    <table>/_versions/0000000007.json

A job that fails before committing leaves the table unchanged. Concurrency is optimistic: if two
writers start from the same version, the second commit fails. Files are never overwritten or deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field, replace
from datetime import date, datetime, timedelta, timezone
from itertools import groupby
from math import ceil

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, struct
from pyspark.sql.types import StructType

from bookwatch.functions.clock import date_of_hour, epoch_hour, in_hours, utc_day
from bookwatch.operators.skew import lookup_join, unique_key_join
from bookwatch.sources.files import HadoopFileSystem
from bookwatch.sources.scratch import checkpoint

DAY_PARTITION_COLUMN = "utc_day"
TARGET_FILE_BYTES = 256 * 1024 * 1024

_COMPACTED_PREFIX = "write=merged-"


@dataclass(frozen=True)
class TableVersion:
    """The manifest of one table version.

    `appended` lists the directories appended by this commit. `note` holds writer-supplied metadata
    about the inputs that the table was built from.
    """

    number: int = 0
    folders: list[str] = field(default_factory=list)
    adopted: list[str] = field(default_factory=list)
    note: dict = field(default_factory=dict)
    appended: list[str] = field(default_factory=list)

    def on_days(self, predicate: Callable[[date], bool]) -> TableVersion:
        """Prune day partitions by `predicate`. Adopted files may hold any day, so they are kept."""
        return replace(
            self,
            folders=[
                name for name in self.folders if predicate(_parse_partition_date(name))
            ],
        )


def _parse_partition_date(folder: str) -> date:
    return date.fromisoformat(folder.rpartition("=")[2])


class Table:
    """A named table under `root`, partitioned by the UTC day of `time_column` if there is one."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        schema: str,
        time_column: str | None = None,
    ):
        self.spark = spark
        self.name = name
        self.path = f"{root.rstrip('/')}/{name}"
        self.versions_folder = f"{self.path}/_versions"
        self.schema = StructType.fromDDL(schema)
        self.time_column = time_column
        self._files = HadoopFileSystem(spark, self.path)

    def version(self, number: int | None = None) -> TableVersion:
        """Load version `number`, or the latest by default. Version 0 is the initial empty table."""
        if number is None:
            number = self._files.last_in_series(self._version_file)
        if number == 0:
            return TableVersion()
        fields = json.loads(self._files.read_text(self._version_file(number)))
        adopted = fields.pop("adopted") or []
        return TableVersion(
            adopted=[adopted] if isinstance(adopted, str) else adopted, **fields
        )

    def read(self, filter_keys: DataFrame | None = None) -> DataFrame:
        """Read the current version, optionally semi-joined on all columns of `filter_keys`.

        Partitions are pruned if `filter_keys` includes the time column. The result is a snapshot
        and is unaffected by later writes.
        """
        if filter_keys is None:
            return self._rows(self.version())
        return lookup_join(
            self.read_around(filter_keys), filter_keys, filter_keys.columns, "left_semi"
        )

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Read the current rows for the UTC hours present in `rows`."""
        pruned_version, hour_filter = self._around(self.version(), rows)
        return self._rows(pruned_version).filter(hour_filter)

    def read_between(
        self, start: datetime | None, end: datetime | None = None
    ) -> DataFrame:
        """Read the current rows in the time range `[start, end)`, pruning other partitions."""
        first_day = start.astimezone(timezone.utc).date() if start else date.min
        last_day = (
            (end.astimezone(timezone.utc) - timedelta.resolution).date()
            if end
            else date.max
        )
        rows = self._rows(
            self.version().on_days(lambda day: first_day <= day <= last_day)
        )
        if start:
            rows = rows.filter(col(self.time_column) >= start)
        return rows.filter(col(self.time_column) < end) if end else rows

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return self.spark.range(1).limit(0).to(self.schema)

    def added_since(
        self, number: int, end_version: int | None = None
    ) -> DataFrame | None:
        """Return the rows appended after version `number` through `end_version`, or None if empty.

        If those rows have since been compacted, their entire day partitions are returned.
        """
        current = self.version()
        version_numbers = range(number + 1, (end_version or current.number) + 1)
        appended = {
            folder for n in version_numbers for folder in self.version(n).appended
        }
        compacted_days = set(
            map(_parse_partition_date, appended.difference(current.folders))
        )
        folders = [
            name
            for name in current.folders
            if name in appended or _parse_partition_date(name) in compacted_days
        ]
        increment = TableVersion(
            folders=folders, adopted=[] if number else current.adopted
        )
        return self._rows(increment) if increment.folders or increment.adopted else None

    def days_changed_since(self, number: int) -> DataFrame:
        """Read the current rows of the day partitions written to after version `number`."""
        current = self.version()
        changed_days = set(
            map(
                _parse_partition_date,
                set(current.folders).difference(self.version(number).folders),
            )
        )
        return self._rows(current.on_days(changed_days.__contains__))

    def adopt(self, *paths: str) -> None:
        """Initialize the table as a shallow clone of the Parquet files at `paths`.

        The files are read in place and never modified. New rows go to the table's own directory.
        """
        current = self.version()
        if current.number == 0:
            self._commit(TableVersion(adopted=[*paths]), [])
        elif current.adopted != [*paths]:
            raise FileExistsError(
                f"Table {self.name} exists already, so it can't adopt {paths}."
            )

    def replace(self, rows: DataFrame, note: dict | None = None) -> None:
        """Overwrite the table's contents with `rows`."""
        self._commit(TableVersion(self.version().number), self._write(rows), note)

    def clear(self, note: dict | None = None) -> None:
        """Truncate the table."""
        self._commit(TableVersion(self.version().number), [], note)

    def insert_new(
        self, rows: DataFrame, key: Sequence[str], timestamps: DataFrame | None = None
    ) -> DataFrame:
        """Insert the `rows` whose `key` is not in the table yet, and return them as stored.

        `key` must include the time column and be unique within `rows`. Only existing rows in the
        same hours are checked; pass `timestamps` to supply those hours if `rows` is expensive to
        compute twice. No version is committed if there are no new rows.
        """
        base = self.version()
        pruned_version, hour_filter = self._around(
            base, rows if timestamps is None else timestamps
        )
        if pruned_version.folders or pruned_version.adopted:
            existing_keys = self._rows(pruned_version).filter(hour_filter).select(*key)
            rows = unique_key_join(rows, existing_keys, key, "left_anti")
        return self._append(base, rows)

    def insert_or_find(
        self, rows: DataFrame, key: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Like `insert_new`, but return (inserted rows, matched existing rows) from one join."""
        base = self.version()
        pruned_version, hour_filter = self._around(base, rows)
        existing_rows = (
            self._rows(pruned_version)
            .filter(hour_filter)
            .select(*key, struct("*").alias("_stored"))
        )
        joined = checkpoint(unique_key_join(rows, existing_rows, key, "left"))
        inserted_rows = self._append(base, joined.filter("_stored is null"))
        return inserted_rows, joined.filter("_stored is not null").select("_stored.*")

    def append(self, rows: DataFrame) -> None:
        """Append `rows` without checking for duplicate keys."""
        self._append(self.version(), rows)

    def upsert(
        self, rows: DataFrame, scope: DataFrame, note: dict | None = None
    ) -> None:
        """Delete the existing rows that match `scope` on all of its columns, and insert `rows`.

        Keys in `scope` but not in `rows` are therefore removed. Only directories with matching
        rows are rewritten, so inserting new keys costs no more than an append.
        """
        base = self.version()
        if base.adopted:
            raise ValueError(
                f"{self.name} holds adopted files, so it can only be appended to."
            )
        affected_folders = self._folders_holding(
            self._around(base, scope)[0].folders, scope
        )
        if affected_folders:
            existing_rows = self._rows(TableVersion(folders=affected_folders))
            unmatched_rows = lookup_join(
                existing_rows, scope, scope.columns, "left_anti"
            )
            rows = unmatched_rows.unionByName(rows.select(*self.schema.names))
        self._commit(
            base,
            set(base.folders).difference(affected_folders).union(self._write(rows)),
            note,
        )

    def compact(
        self,
        open_days: int = 1,
        target_bytes: int = TARGET_FILE_BYTES,
        min_folders: int = 1,
    ) -> list[date]:
        """Compact fragmented day partitions and return their dates.

        Each is rewritten to one directory of files of roughly `target_bytes`. The latest
        `open_days` days and days with fewer than `min_folders` directories are skipped.
        """
        base, file_counts = self.version(), {}
        latest_day = max(map(_parse_partition_date, base.folders), default=None)
        for day, group in groupby(
            sorted(base.folders, key=_parse_partition_date), _parse_partition_date
        ):
            folders = list(group)
            is_compacted = len(folders) == 1 and folders[0].startswith(
                _COMPACTED_PREFIX
            )
            if (
                is_compacted
                or len(folders) < min_folders
                or (latest_day - day).days < open_days
            ):
                continue
            sizes = [
                size
                for name in folders
                for size in self._files.data_sizes(f"{self.path}/{name}")
            ]
            target_count = min(len(sizes), ceil(sum(sizes) / target_bytes))
            if len(folders) > 1 or target_count < len(sizes):
                file_counts[day] = target_count
        if file_counts:
            old_folders = base.on_days(file_counts.__contains__).folders
            new_folders = self._merge_days(base, file_counts)
            self._commit(
                base,
                set(base.folders).difference(old_folders).union(new_folders),
                base.note,
            )
        return list(file_counts)

    def data_paths(self) -> list[str]:
        """Return paths and globs from which a plain Parquet reader gets exactly the current rows."""
        version = self.version()
        managed_glob = f"{self.path}/{{{','.join(version.folders)}}}/*.parquet"
        return [managed_glob, *version.adopted] if version.folders else version.adopted

    def as_sql(self) -> str:
        """Return a SQL query for the current rows that any Spark session can run."""
        columns = ", ".join(self.schema.names)
        selects = [
            f"select {columns} from parquet.`{path}`" for path in self.data_paths()
        ]
        typed_nulls = [
            f"cast(null as {f.dataType.simpleString()}) as {f.name}"
            for f in self.schema
        ]
        return " union all ".join(
            [f"select {', '.join(typed_nulls)} where false", *selects]
        )

    def unused_folders(self) -> list[str]:
        """List directories outside the current version: superseded, orphaned or being written."""
        used = set(self.version().folders)
        partly_used = {folder.partition("/")[0] for folder in used} - used
        folders = {
            name
            for name in self._files.names_in(self.path)
            if name.startswith("write=")
        }
        for write_folder in partly_used:
            names = self._files.names_in(f"{self.path}/{write_folder}")
            folders.update(
                f"{write_folder}/{name}"
                for name in names
                if name.startswith(DAY_PARTITION_COLUMN)
            )
        return [
            f"{self.path}/{folder}" for folder in sorted(folders - used - partly_used)
        ]

    def _version_file(self, number: int) -> str:
        return f"{self.versions_folder}/{number:010d}.json"

    def _around(
        self, version: TableVersion, rows: DataFrame
    ) -> tuple[TableVersion, Column]:
        """Return `version` pruned to the days in `rows`, and a filter for the hours in `rows`."""
        if version.number == 0 or self.time_column not in rows.columns:
            return version, lit(True)
        # Safe to collect: the number of distinct hours is bounded by the time range.
        hour_rows = (
            rows.select(epoch_hour(self.time_column)).distinct().dropna().collect()
        )
        hours = [hour for (hour,) in hour_rows]
        if not hours:
            return TableVersion(), lit(False)
        days = set(map(date_of_hour, hours))
        return version.on_days(days.__contains__), in_hours(self.time_column, hours)

    def _folders_holding(self, folders: list[str], scope: DataFrame) -> list[str]:
        if not folders:
            return []
        day_suffix = (
            concat(lit(f"/{DAY_PARTITION_COLUMN}="), DAY_PARTITION_COLUMN)
            if self.time_column
            else lit("")
        )
        existing_rows = self._scan(folders).withColumn(
            "_folder", concat(lit("write="), "write", day_suffix)
        )
        matched_rows = lookup_join(existing_rows, scope, scope.columns, "left_semi")
        return [
            folder for (folder,) in matched_rows.select("_folder").distinct().collect()
        ]

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add("write", "string")
            .add(DAY_PARTITION_COLUMN, "string")
        )
        paths = [f"{self.path}/{folder}" for folder in folders]
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def _rows(self, version: TableVersion) -> DataFrame:
        rows = (
            self._scan(version.folders).to(self.schema)
            if version.folders
            else self.no_rows()
        )
        if version.adopted:
            rows = rows.unionByName(
                self.spark.read.schema(self.schema).parquet(*version.adopted)
            )
        return rows

    def _write(self, rows: DataFrame) -> list[str]:
        folder = f"write={uuid.uuid4().hex}"
        # The union rebinds a micro-batch to the table's session, where AQE is enabled.
        rows = self.no_rows().unionByName(
            rows.select(*self.schema.names).to(self.schema)
        )
        if not self.time_column:
            rows.write.parquet(f"{self.path}/{folder}")
            return [folder]
        # Rebalancing coalesces small day partitions into one task and splits skewed ones.
        rebalanced = rows.withColumn(
            DAY_PARTITION_COLUMN, utc_day(self.time_column)
        ).hint("rebalance", DAY_PARTITION_COLUMN)
        return self._write_days(rebalanced, folder)

    def _write_days(self, rows: DataFrame, folder: str) -> list[str]:
        path = f"{self.path}/{folder}"
        rows.write.partitionBy(DAY_PARTITION_COLUMN).parquet(path)
        return [
            f"{folder}/{name}"
            for name in self._files.names_in(path)
            if name.startswith(DAY_PARTITION_COLUMN)
        ]

    def _merge_days(
        self, base: TableVersion, file_counts: dict[date, int]
    ) -> list[str]:
        """Rewrite each day into `file_counts[day]` files and return the new directories.

        Each day runs as a separate job with one task per file, so a day that fits in a single
        file needs no shuffle.
        """
        write_folder = f"{_COMPACTED_PREFIX}{uuid.uuid4().hex}"

        def compact_day(day: date) -> str:
            rows = self._scan(base.on_days(day.__eq__).folders).to(self.schema)
            num_files = file_counts[day]
            rows = (
                rows.coalesce(1)
                if num_files == 1
                else rows.repartition(num_files, *rows.columns)
            )
            folder = f"{write_folder}/{DAY_PARTITION_COLUMN}={day}"
            rows.write.parquet(f"{self.path}/{folder}")
            return folder

        with ThreadPoolExecutor(self.spark.sparkContext.defaultParallelism) as pool:
            # Wrap separately for each day so every job gets a copy of the caller's local properties.
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(compact_day), day)
                for day in file_counts
            ]
            return [future.result() for future in futures]

    def _append(self, base: TableVersion, rows: DataFrame) -> DataFrame:
        if new_folders := self._write(rows):
            self._commit(base, base.folders + new_folders, None, new_folders)
        return self._rows(TableVersion(folders=new_folders))

    def _commit(
        self,
        base: TableVersion,
        folders: Iterable[str],
        note: dict | None = None,
        appended: Sequence[str] = (),
    ) -> None:
        version = TableVersion(
            base.number + 1, sorted(folders), base.adopted, note or {}, [*appended]
        )
        self._files.create_text(
            self._version_file(version.number), json.dumps(asdict(version))
        )
