"""Readers for landed input data, using explicit schemas instead of schema inference."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from bookwatch.sources.files import HadoopFileSystem
from bookwatch.sources.log_files import read_log_files
from bookwatch.sources.tables import Table

BOOK_KEY = ["item_id", "snapshot_timestamp"]
"""A *book* is all the listings of one item in one snapshot."""

LISTING_KEY = ["snapshot_timestamp", "auction_id"]
"""Snapshots cover the whole market, so a listing appears in every snapshot while it is active."""

LISTING_VALUES = ["item_id", "quantity", "unit_price"]
LISTING_COLUMNS = LISTING_KEY + LISTING_VALUES
LISTING_SCHEMA = (
    "snapshot_timestamp timestamp, auction_id bigint, item_id bigint, quantity bigint,"
    " unit_price bigint"
)

SCHEMAS = {
    "raw_listings": f"{LISTING_SCHEMA}, loaded_at timestamp",
    "listing_backlog": f"batch_id bigint, row_no int, received_at timestamp, {LISTING_SCHEMA}",
    "book_pulls": (
        "pull_id bigint, collector_id bigint, fetched_at timestamp, http_status int,"
        " last_modified string, body string"
    ),
    "run_log": "collector_id bigint, line_no bigint, line string",
    "basket": "item_id bigint",
    "item_lookup": "item_id bigint, item_name string",
    "tier_pairs": "name string, low_id bigint, high_id bigint",
    "item_catalog": (
        "item_id bigint, name struct<en_us: string, de_de: string>,"
        " quality struct<type: string, name: string>, level int"
    ),
    "item_probes": (
        "probe_id bigint, item_id bigint, fetched_at timestamp, http_status int, body string"
    ),
    "name_searches": (
        "search_id bigint, searched_name string, searched_at timestamp,"
        " results array<struct<data: struct<id: bigint, name: struct<en_us: string>>>>"
    ),
    "price_checks": (
        "check_id bigint, name string, tier string, seen_at timestamp, price_gold decimal(20,4)"
    ),
}

# Spreadsheet-style CSV: quotes are escaped by doubling, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_READ_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST", "timeZone": "UTC"},
    "csv": {
        **_CSV_OPTIONS,
        "multiLine": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
        "timeZone": "UTC",
    },
}


def _infer_format(path: str) -> str:
    suffix = path.rstrip("/").rpartition(".")[2]
    return suffix if suffix in _READ_OPTIONS else "parquet"


def read_input(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read input `name` from a file or folder.

    The format is inferred from the suffix (.csv, .json or .log) and defaults to Parquet.
    """
    if name == "run_log" and path.rstrip("/").endswith(".log"):
        return read_log_files(spark, path)
    file_format = _infer_format(path)
    return spark.read.load(
        path, file_format, SCHEMAS[name], **_READ_OPTIONS[file_format]
    )


def stream_input(
    spark: SparkSession, name: str, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read input `name` as a stream of the files that arrive at `path`, oldest first."""
    file_format = _infer_format(path)
    options = dict(_READ_OPTIONS[file_format])
    if files_per_batch:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    if HadoopFileSystem(spark, path).is_file(path):
        # The file stream source requires a folder or glob, so pass a single file as a glob.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    return spark.readStream.load(path, file_format, SCHEMAS[name], **options)


def write_output(df: DataFrame, path: str) -> None:
    """Write `df` to a new folder, inferring the format from the suffix as `read_input` does."""
    file_format = _infer_format(path)
    options = {**_CSV_OPTIONS, "quoteAll": "true"} if file_format == "csv" else {}
    df.write.save(
        path, file_format, timeZone="UTC", timestampFormat=_TIME_FORMAT, **options
    )


@dataclass(frozen=True)
class Inputs:
    """Reader for a folder of inputs, each stored as a file or subfolder named `<name>.<format>`.

    If the folder is also a warehouse, `raw_listings` is read from the listing history table
    maintained by the jobs.
    """

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        history = self.history(name)
        return (
            history.read() if history else read_input(self.spark, name, self.path(name))
        )

    def history(self, name: str = "raw_listings") -> Table | None:
        """Return the warehouse table backing input `name`, or None if there isn't one."""
        if name != "raw_listings":
            return None
        table = Table(
            self.spark,
            str(self.folder),
            "listing_history",
            SCHEMAS[name],
            "snapshot_timestamp",
        )
        return table if table.version().number else None

    def path(self, name: str) -> str:
        """Resolve the path of input `name`."""
        fs = HadoopFileSystem(self.spark, str(self.folder))
        for file_format in (*_READ_OPTIONS, "log"):
            if fs.exists(path := f"{self.folder}/{name}.{file_format}"):
                return path
        raise FileNotFoundError(f"There is no input {name} in {self.folder}.")

    def stream(self, name: str) -> DataFrame | Table:
        """Return input `name` as a streaming source."""
        return self.history(name) or stream_input(self.spark, name, self.path(name))
