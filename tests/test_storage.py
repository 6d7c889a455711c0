"""Tests for storage round trips and read consistency after a writer crashes."""

import os
from contextlib import contextmanager
from datetime import date, datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from buslake.plans import compaction, snapshots
from buslake.plans.compaction import CompactionError, compact_refined
from buslake.plans.snapshots import POSITIONS
from buslake.session import configured, new_scratch_path
from buslake.sources import folders
from buslake.storage import batches, files, small_files
from buslake.storage.batches import FileLedgerTable
from tests.samples import make_document, poll
from tests.support import (
    Crash,
    assert_rows_equal,
    after_noon,
    crash_before_commit,
    make_df,
    collect_rows,
)

EDGE_CASE_CHAR_STRATEGY = st.sampled_from('a ,"\\\n\r\t#ç\0') | st.characters(
    codec="utf-8"
)
EDGE_CASE_TEXT_STRATEGY = st.none() | st.text(EDGE_CASE_CHAR_STRATEGY)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(EDGE_CASE_TEXT_STRATEGY, EDGE_CASE_TEXT_STRATEGY),
        min_size=40,
        max_size=60,
    )
)
@example(
    [
        ("a", "b"),
        (None, None),
        ("\r\n", "\r"),
        ('\\"', "ends in \\"),
        (" x ", "y" * 99_999),
    ]
)
@example([])
def test_csv_round_trip_preserves_text_and_row_order(spark, rows):
    csv_dir = new_scratch_path(spark, "csv")
    assert files.replace_csv(
        make_df(spark, "a string, b string", rows), csv_dir
    ) == len(rows)
    stored_rows = files.read_csv(spark, csv_dir, ["b", "a"]).collect()
    assert [(row.a, row.b) for row in sorted(stored_rows)] == [
        (a or None, b or None) for a, b in rows
    ]


def test_read_csv_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        files.read_csv(spark, str(tmp_path), ["a", "b"]).collect()


@pytest.fixture
def table(spark, tmp_path):
    return FileLedgerTable(
        spark, str(tmp_path), StructType.fromDDL("nome_arquivo string"), ["dia"]
    )


def polls(spark, *rows):
    return make_df(spark, "nome_arquivo string, dia string", rows)


def test_append_writes_one_file_per_partition_and_task(spark, table):
    table.append(polls(spark, ("a", "01"), ("b", "02"), ("c", "01")).coalesce(1))
    written_files = [
        path for path in Path(table.folder).glob("dia=*/**/*") if path.is_file()
    ]
    assert sorted(path.parent.parent.name for path in written_files) == [
        "dia=01",
        "dia=02",
    ]


def test_uncommitted_batch_is_not_visible(spark, table):
    table.append(polls(spark, ("a", "01")))
    with crash_before_commit(), pytest.raises(Crash):
        table.append(polls(spark, ("b", "01")))
    assert collect_rows(table.files(), "nome_arquivo") == [("a",)]

    table.append(table.without_known_files(polls(spark, ("a", "01"), ("b", "01"))))
    assert collect_rows(table.read(), "nome_arquivo", "dia") == [
        ("a", "01"),
        ("b", "01"),
    ]


@contextmanager
def crash_at_move(number: int):
    """Simulate a crash in place of the nth data directory move, where n is `number` (1-based)."""
    move_counter, original_move = count(1), files.move

    def failing_move(*args) -> None:
        if next(move_counter) == number:
            raise Crash
        original_move(*args)

    with patch.object(files, "move", failing_move), pytest.raises(Crash):
        yield


def test_external_readers_see_no_partial_or_duplicate_files_after_a_crash(spark, table):
    def read_externally() -> list[tuple]:
        return collect_rows(spark.read.parquet(table.folder), "nome_arquivo")

    table.append(polls(spark, ("a", "01")))
    new_df = polls(spark, *[("b", "01"), ("c", "02")] * 2).repartition(4)
    with crash_before_commit(), pytest.raises(Crash):
        table.append(new_df)
    assert read_externally() == [("a",)]
    with crash_at_move(2):
        table.append(table.without_known_files(new_df))
    assert read_externally() == [(name,) for name in "abb"]
    assert table.append(table.without_known_files(new_df)) == 0
    assert read_externally() == [(name,) for name in "abbcc"]


def test_ledger_keeps_committed_entries_across_volume_rollover(
    spark, table, monkeypatch
):
    monkeypatch.setattr(batches, "BATCHES_PER_VOLUME", 2)
    table.append(polls(spark, ("a", "01")))
    with crash_before_commit(), pytest.raises(Crash):
        table.append(polls(spark, ("b", "01")))
    for name in "cd":
        table.append(polls(spark, (name, "01")))
    assert collect_rows(table.files(), "nome_arquivo", "batch_no") == [
        ("a", 1),
        ("c", 3),
        ("d", 4),
    ]


def test_backlog_reads_only_partitions_with_unprocessed_files(spark, table):
    table.append(polls(spark, ("a", "01"), ("b", "02"), ("c", "02")))
    (backlog,) = table.unprocessed(polls(spark, ("a", "01"), ("b", "02")))
    assert collect_rows(backlog.rows, "nome_arquivo") == [("c",)]
    assert not any("dia=01" in path for path in backlog.rows.inputFiles())
    assert not list(table.unprocessed(table.files()))


def test_large_backlog_is_split_into_chunks_oldest_first(spark, table, monkeypatch):
    monkeypatch.setattr(batches, "FILES_PER_PORTION", 35)
    days = [f"{day:02d}" for day in range(40)]
    table.append(polls(spark, *zip(days, days)))
    chunks = list(table.unprocessed(polls(spark, ("01", "01"))))
    expected = [
        [(day,) for day in chunk_days if day != "01"]
        for chunk_days in (days[:36], days[36:])
    ]
    assert [collect_rows(chunk.rows, "dia") for chunk in chunks] == expected
    assert [collect_rows(chunk.files, "dia") for chunk in chunks] == expected


def test_non_contiguous_backlog_prunes_intermediate_partitions(spark, table):
    rows = [(f"{day:02d}",) * 2 for day in range(80)]
    table.append(polls(spark, *rows))
    for file in Path(table.folder).glob("dia=40/*/*.parquet"):
        file.write_bytes(b"corrupted on purpose")
    (backlog,) = table.unprocessed(polls(spark, *rows[::2]))
    assert collect_rows(backlog.rows, "nome_arquivo", "dia") == rows[1::2]


def test_backlog_keeps_same_day_polls_in_one_spark_partition_with_large_ledger(
    spark, table
):
    table.append(polls(spark, *((f"poll{n}", "01") for n in range(40))).coalesce(1))
    large_ledger_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, large_ledger_conf):
        (backlog,) = table.unprocessed(polls(spark, ("poll0", "01")))
        assert collect_rows(
            backlog.rows.groupBy(F.spark_partition_id()).count(), "count"
        ) == [(39,)]


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_backlog_spanning_many_partitions_matches_spark_reader(
    spark, tmp_path, monkeypatch, file_format
):
    schema = "nome_arquivo string, text string, instant timestamp, wall timestamp_ntz"
    table = FileLedgerTable(
        spark, str(tmp_path), StructType.fromDDL(schema), ["dia"], file_format
    )

    def append_batch(prefix: str) -> None:
        values = [
            ('"ç"\r\n', after_noon(0.5), datetime(2024, 1, 2, 3)),
            (None, None, None),
        ] * 20
        values[0] = (str(list(range(9_000))), after_noon(0), None)
        rows = [
            (f"{prefix}{day}", *row, f"{day:02d}") for day, row in enumerate(values)
        ]
        table.append(make_df(spark, f"{schema}, dia string", rows))

    append_batch("in tasks ")
    int96_timestamps = configured(
        spark, {"spark.sql.parquet.outputTimestampType": "INT96"}
    )
    with patch.object(small_files, "mounted", return_value=None), int96_timestamps:
        append_batch("by spark ")
        (spark_backlog,) = table.unprocessed(polls(spark))
    monkeypatch.setattr(small_files, "SMALL_FILE_BYTES", 10_000)
    (direct_backlog,) = table.unprocessed(polls(spark))
    spark_input_files = [
        path for path in direct_backlog.rows.inputFiles() if "/dia=" in path
    ]
    assert [Path(path).parent.parent.name for path in spark_input_files] == [
        "dia=00"
    ] * 2
    assert direct_backlog.rows.dtypes == spark_backlog.rows.dtypes
    assert (
        collect_rows(direct_backlog.rows)
        == collect_rows(spark_backlog.rows)
        == collect_rows(table.read())
    )


def test_quarantine_deduplicates_across_runs_but_not_within_a_run(spark, lake):
    quarantine = lake.quarantine("things", "trusted")
    rows = [("a", "bad", "x"), ("a", "bad", "x"), ("a", None, None)]
    schema = "nome_arquivo string, reason string, record string"
    quarantine.keep(make_df(spark, schema, rows))
    quarantine.keep(make_df(spark, schema, [*rows, ("a", "bad", None)]))
    assert_rows_equal(
        quarantine.read(), [("a", "bad", "x"), ("a", "bad", "x"), ("a", "bad", None)]
    )


POLL_SCHEMA = "nome_arquivo string, captured_at timestamp, prefixo_veiculo bigint"


def promote_positions(lake, rows: list[tuple]) -> None:
    snapshots.promote_rows(POSITIONS, make_df(lake.spark, POLL_SCHEMA, rows), lake)


def read_refined_externally(lake):
    stored_df = lake.spark.read.parquet(POSITIONS.refined(lake).folder)
    return stored_df.select("nome_arquivo", "captured_at", "prefixo_veiculo")


def test_compaction_preserves_rows_and_other_partitions_when_rerun(lake):
    def list_partition_files(day: str) -> set[Path]:
        return set(Path(lake.refined).glob(f"*/ano=*/*/dia={day}/*/*.parquet"))

    monday_rows = [
        (f"poll{n % 3}", after_noon(n % 3 * 120), n // 2 or None) for n in range(60)
    ]
    tuesday_rows = [("late", after_noon(12 * 3600), 1)] * 30
    promote_positions(lake, monday_rows + tuesday_rows)
    summary_df = compact_refined(POSITIONS, lake, rows_per_file=10)
    assert collect_rows(
        summary_df, "dia", "row_count", "source_files", "first_poll", "last_poll"
    ) == [
        ("28", 60, 3, after_noon(0), after_noon(240)),
        ("29", 30, 1, after_noon(12 * 3600), after_noon(12 * 3600)),
    ]
    for day, output_count, source_count in collect_rows(
        summary_df, "dia", "output_files", "source_files"
    ):
        assert 1 <= output_count == len(list_partition_files(day)) <= source_count

    tuesday_files = list_partition_files("29")
    rerun_summary_df = compact_refined(POSITIONS, lake, [date(2024, 10, 28)])
    assert collect_rows(rerun_summary_df, "dia", "output_files") == [("28", 1)]
    assert list_partition_files("29") == tuesday_files
    assert_rows_equal(read_refined_externally(lake), monday_rows + tuesday_rows)


def test_compaction_preserves_rows_from_all_sources_and_aborts_on_count_mismatch(
    spark, lake
):
    documents_df = make_df(spark, "position_files", [make_document("a", poll())])
    snapshots.ingest_documents_to_trusted(POSITIONS, documents_df, lake)
    snapshots.promote(POSITIONS, lake)
    promote_positions(lake, [("b", after_noon(0), 2)] * 5)
    expected = [("a.parquet", after_noon(0), 1), *[("b", after_noon(0), 2)] * 5]
    row_loss_patch = patch.object(compaction, "_arranged", lambda df, *_: df.limit(1))
    with row_loss_patch, pytest.raises(CompactionError):
        compact_refined(POSITIONS, lake)
    assert_rows_equal(read_refined_externally(lake), expected)
    compact_refined(POSITIONS, lake)
    assert_rows_equal(read_refined_externally(lake), expected)


@pytest.mark.parametrize("move", [1, 2])
def test_compaction_recovers_from_interrupted_swap_without_losing_late_files(
    lake, move
):
    promote_positions(lake, [("a", after_noon(0), 1)])
    with crash_at_move(move):
        compact_refined(POSITIONS, lake)
    promote_positions(lake, [("late", after_noon(0), 2)])
    compact_refined(POSITIONS, lake, [])
    assert_rows_equal(
        read_refined_externally(lake),
        [("a", after_noon(0), 1), ("late", after_noon(0), 2)],
    )


def write_file(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    os.utime(path, (after_noon(60).timestamp(),) * 2)


def test_json_documents_are_read_as_whole_files_and_listed(spark, tmp_path):
    keys = ["raw/feed/ano=ano=2024/poll_20241028_1200.json", "raw/feed/a b+c.json"]
    for key in keys:
        write_file(tmp_path / key, '{\n"np": "Praça"}')
    write_file(tmp_path / "raw/feed/notes.tmp", "x")
    write_file(tmp_path / "raw/feed/0% + empty.json", "")

    assert collect_rows(folders.read_documents(spark, str(tmp_path)).drop("path")) == [
        ("0% + empty.json", after_noon(60), after_noon(60), ""),
        ("a b+c.json", after_noon(60), after_noon(60), '{\n"np": "Praça"}'),
        ("poll_20241028_1200.json", after_noon(0), after_noon(60), '{\n"np": "Praça"}'),
    ]
    listing_df = folders.list_objects(spark, str(tmp_path)).filter(
        F.col("size_bytes") != 1
    )
    empty_file_row = ("raw/feed/0% + empty.json", 0, after_noon(60))
    assert_rows_equal(
        listing_df, [empty_file_row, *((key, 17, after_noon(60)) for key in keys)]
    )


def test_monthly_file_area_is_derived_from_parent_directory(spark, tmp_path):
    for name in (
        "zona sul/Consolidado 04-Abril-2024.xls",
        "north/a.csv",
        "north/notes.txt",
    ):
        write_file(tmp_path / name, "x")
    assert collect_rows(
        folders.read_monthly_files(spark, str(tmp_path)).drop("file_id")
    ) == [
        ("north", "a.csv", after_noon(60), b"x"),
        ("zona sul", "Consolidado 04-Abril-2024.xls", after_noon(60), b"x"),
    ]


def test_static_feed_files_are_read_as_numbered_lines(spark, tmp_path):
    write_file(
        tmp_path / "agency.txt", "\N{ZERO WIDTH NO-BREAK SPACE}agency_id\r\n\r\n07\r\n"
    )
    lines_df = folders.read_text_lines(spark, str(tmp_path))
    assert collect_rows(lines_df, "line_no", "line_text") == [
        (1, "agency_id"),
        (2, ""),
        (3, "07"),
    ]
