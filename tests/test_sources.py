"""Test the supported input formats and the read and write guarantees of stored tables."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from bookwatch.plans.staging import CUTOFF
from bookwatch.sources.inputs import Inputs, read_input, write_output
from bookwatch.sources.scratch import create_scratch_dir
from bookwatch.sources.tables import Table
from tests.market import HOUR, create_df, collect_sorted_tuples
from tests.stopping import stopping_before

SCHEMA = "at timestamp, id int, value string"
KEY = ["at", "id"]
MONDAY, TUESDAY = CUTOFF - HOUR, CUTOFF


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path), "things", SCHEMA, "at")


def test_insert_new_skips_existing_keys_and_is_idempotent(spark, table):
    table.insert_new(create_df(spark, SCHEMA, [(MONDAY, 1, "old")]), KEY)
    incoming_df = create_df(spark, SCHEMA, [(MONDAY, 1, "new"), (TUESDAY, 1, "new")])
    assert collect_sorted_tuples(table.insert_new(incoming_df, KEY)) == [
        (TUESDAY, 1, "new")
    ]
    assert collect_sorted_tuples(table.insert_new(incoming_df, KEY)) == []
    assert collect_sorted_tuples(table.read()) == [
        (MONDAY, 1, "old"),
        (TUESDAY, 1, "new"),
    ]
    assert collect_sorted_tuples(table.added_since(1)) == [(TUESDAY, 1, "new")]
    assert table.version().number == 2


def test_upsert_rewrites_only_partitions_with_matching_keys(spark, table):
    table.replace(
        create_df(
            spark, SCHEMA, [(MONDAY, 1, "a"), *[(TUESDAY, n, "a") for n in (1, 2, 3)]]
        )
    )
    original_df, (monday_partition, _) = table.read(), table.version().folders
    changes_df = create_df(
        spark, SCHEMA, [(MONDAY, 9, "b"), (TUESDAY, 1, "b"), (TUESDAY, 2, None)]
    )
    table.upsert(changes_df.dropna(), changes_df.select(*KEY))

    assert collect_sorted_tuples(table.read()) == [
        (MONDAY, 1, "a"),
        (MONDAY, 9, "b"),
        (TUESDAY, 1, "b"),
        (TUESDAY, 3, "a"),
    ]
    assert monday_partition in table.version().folders
    assert original_df.filter("value = 'a'").count() == 4


def test_read_by_keys_prunes_partitions(spark, table):
    table.replace(create_df(spark, SCHEMA, [(MONDAY, 1, "a"), (TUESDAY, 1, "b")]))
    result_df = table.read(create_df(spark, "at timestamp", [(TUESDAY,)]))
    assert collect_sorted_tuples(result_df) == [(TUESDAY, 1, "b")]
    assert [Path(file).parent.name for file in result_df.inputFiles()] == [
        "utc_day=2026-07-14"
    ]


def test_read_between_prunes_partitions(spark, table):
    midnight = TUESDAY.replace(minute=0, second=0)
    rows = [(midnight + hours * HOUR, hours, "a") for hours in (-1, 0, 23, 24)]
    table.replace(create_df(spark, SCHEMA, rows))
    result_df = table.read_between(midnight, midnight + 24 * HOUR)
    assert collect_sorted_tuples(result_df) == rows[1:3]
    assert [Path(file).parent.name for file in result_df.inputFiles()] == [
        "utc_day=2026-07-14"
    ]


def test_compaction_merges_files_in_closed_partitions_and_preserves_rows(spark, table):
    def insert_batch(row_id):
        batch_df = create_df(
            spark, SCHEMA, [(MONDAY, row_id, "a"), (TUESDAY, row_id, "a")]
        )
        return table.insert_new(batch_df, KEY).count()

    def list_file_partition_days():
        return sorted(Path(file).parent.name[-2:] for file in table.read().inputFiles())

    assert [insert_batch(row_id) for row_id in range(3)] == [2, 2, 2]
    rows = collect_sorted_tuples(table.read())
    with stopping_before("things"):
        table.compact()
    assert collect_sorted_tuples(table.read()) == rows

    assert (table.compact(), table.compact()) == ([MONDAY.date()], [])
    assert collect_sorted_tuples(
        table.read()
    ) == rows and list_file_partition_days() == ["13", "14", "14", "14"]
    assert sum(folder.endswith("2026-07-13") for folder in table.unused_folders()) == 3
    assert len(table.unused_folders()) == 4
    assert table.added_since(3) is None
    assert collect_sorted_tuples(table.added_since(2)) == [*rows[:3], rows[5]]
    assert (insert_batch(2), insert_batch(3)) == (0, 2)


def test_compaction_writes_at_most_one_day_per_task(spark, table):
    for batch_id in range(2):
        table.append(
            create_df(
                spark,
                SCHEMA,
                [(MONDAY + 24 * n * HOUR, batch_id, "a") for n in range(13)],
            )
        )
    rows = collect_sorted_tuples(table.read())
    assert len(table.compact()) == 12
    # The file name prefix before the first dot identifies the task and job that wrote it.
    file_names = [
        Path(file).name for file in table.read().inputFiles() if "write=merged" in file
    ]
    assert len(file_names) == len({name.partition(".")[0] for name in file_names}) == 12
    assert collect_sorted_tuples(table.read()) == rows


def test_compaction_splits_partition_exceeding_target_file_size(spark, table):
    for batch_id in range(3):
        table.append(
            create_df(
                spark, SCHEMA, [(MONDAY, 3 * n + batch_id, "a") for n in range(20)]
            )
        )
    rows = collect_sorted_tuples(table.read())
    total_bytes = sum(
        file.stat().st_size for file in Path(table.path).rglob("*.parquet")
    )
    assert table.compact(open_days=0, target_bytes=total_bytes - 1) == [MONDAY.date()]
    assert (
        collect_sorted_tuples(table.read()) == rows
        and len(table.read().inputFiles()) == 2
    )


def test_failed_write_leaves_table_unchanged(spark, table):
    df = create_df(spark, SCHEMA, [(MONDAY, 1, "a")])
    table.replace(df)
    with pytest.raises(PySparkException):
        table.replace(
            table.read().withColumn("value", raise_error("broken").cast("string"))
        )
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(df)


def test_concurrent_writer_fails_on_commit_conflict(
    spark, table, tmp_path, monkeypatch
):
    df = create_df(spark, SCHEMA, [(MONDAY, 1, "a")])
    original_write = table._write

    def write_after_concurrent_commit(new_df):
        Table(spark, str(tmp_path), "things", SCHEMA, "at").insert_new(df, KEY)
        return original_write(new_df)

    monkeypatch.setattr(table, "_write", write_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        table.insert_new(df, KEY)
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(df)
    assert len(table.unused_folders()) == 1


def test_adopted_external_files_are_read_but_not_modified(spark, table, tmp_path):
    export_dir = tmp_path / "export"
    create_df(spark, SCHEMA, [(MONDAY, 1, "old")]).write.parquet(str(export_dir))
    original_files = sorted(export_dir.iterdir())
    table.adopt(str(export_dir))
    table.insert_new(
        create_df(spark, SCHEMA, [(MONDAY, 1, "new"), (MONDAY, 2, "new")]), KEY
    )
    table.adopt(str(export_dir))

    assert collect_sorted_tuples(table.read()) == [
        (MONDAY, 1, "old"),
        (MONDAY, 2, "new"),
    ]
    assert sorted(export_dir.iterdir()) == original_files
    with pytest.raises(FileExistsError):
        table.adopt(str(tmp_path / "another"))


def test_scratch_dir_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in create_scratch_dir(spark)


def test_csv_reader_preserves_whitespace_quotes_and_backslashes(spark, tmp_path):
    csv_text = 'item_id,item_name\n1, Ash \n2,"Flint, ""Select"""\n,\n3,a\\b\n'
    (tmp_path / "item_lookup.csv").write_text(csv_text, encoding="utf-8")
    assert collect_sorted_tuples(Inputs(spark, str(tmp_path))["item_lookup"]) == [
        (1, " Ash "),
        (2, 'Flint, "Select"'),
        (3, "a\\b"),
        (None, None),
    ]


def test_book_pulls_round_trip_through_json_lines(spark, awkward, tmp_path):
    pulls_df = Inputs(spark, awkward)["book_pulls"]
    write_output(pulls_df, str(tmp_path / "book_pulls.json"))
    assert collect_sorted_tuples(
        Inputs(spark, str(tmp_path))["book_pulls"]
    ) == collect_sorted_tuples(pulls_df)


def test_log_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    lines = [
        f"line {line_number}\r" if line_number % 9 else ""
        for line_number in range(1, 121)
    ]
    (tmp_path / "7-a.log").write_bytes(
        "".join(f"{line}\n" for line in lines[:100]).encode()
    )
    (tmp_path / "7-b.log").write_bytes("\n".join(lines[100:]).encode())
    (tmp_path / "ingest.log").write_bytes(b"only\n")
    assert collect_sorted_tuples(
        read_input(session, "run_log", f"{tmp_path}/*.log")
    ) == [
        (0, 1, "only"),
        *[(7, line_number, line) for line_number, line in enumerate(lines, 1)],
    ]
