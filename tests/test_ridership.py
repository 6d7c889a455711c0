"""Tests for decoding monthly ridership files and applying corrections to the lake and warehouse."""

import csv
import io
from codecs import BOM_UTF8
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from buslake.operators.expected_sql import TYPED_RIDERSHIP
from buslake.operators.ridership import HEADERS
from buslake.plans import queries, ridership
from buslake.sources import sheets
from buslake.storage import files as stored_files
from buslake.storage.warehouse import RIDERSHIP, ParquetWarehouse
from tests.samples import (
    HEADER_NAMES,
    make_csv_bytes,
    make_monthly_file,
    ridership_row,
    make_workbook_bytes,
)
from tests.support import (
    Crash,
    assert_matches_sql,
    assert_rows_equal,
    crash_before_commit,
    get_data_dir,
    make_df,
    collect_rows,
    run_sql,
    tasks_run,
)


def make_workbook_file(file_id: int, folder: str, *totals) -> dict:
    return make_monthly_file(
        file_id,
        make_workbook_bytes([HEADER_NAMES, *map(ridership_row, totals)]),
        folder,
    )


def write_files_table(spark, folder: Path, files: list[dict]) -> str:
    make_df(spark, "ridership_files", files).write.parquet(
        str(folder / "ridership_files.parquet")
    )
    return str(folder)


def collect_totals(df) -> list[tuple]:
    return collect_rows(df.select(F.substring_index("nome_arquivo", "/", 1), "passtot"))


def test_parsing_preserves_cell_values_across_formats_and_column_orders(spark):
    rows = [ridership_row(empresa=' "A" & <B>,\n\\ '), ridership_row(None, grupo=None)]
    reordered_rows = [["Tipo", *reversed(row)] for row in [HEADER_NAMES, *rows]]
    files = [
        make_monthly_file(
            1,
            make_workbook_bytes(
                [["Title"], [], HEADER_NAMES, rows[0], [], rows[1]], first_row=1
            ),
        ),
        make_monthly_file(
            2, make_workbook_bytes(reordered_rows, inline=True), extension="csv"
        ),
        make_monthly_file(
            3,
            BOM_UTF8 + make_csv_bytes([HEADER_NAMES, rows[0], [], rows[1][:-1]]),
            extension="csv",
        ),
        make_monthly_file(4, make_csv_bytes(reordered_rows), extension="csv"),
    ]
    decoded_df = sheets.decode_sheets(make_df(spark, "ridership_files", files))
    string_rows = [
        [None if value is None else str(value) for value in row] for row in rows
    ]
    assert_rows_equal(
        sheets.parse_sheet_rows(decoded_df.select("file_id", "content"), HEADERS),
        [(file["file_id"], *row) for file in files for row in string_rows],
    )


def test_only_latest_readable_workbook_lands_in_raw(spark, tmp_path):
    valid_bytes = make_workbook_bytes(
        [["A", None, "B"], [1], [None, None, None, "beyond the header"]]
    )
    # Deliberately invalid files: truncated, modified, empty and not a workbook.
    corrupt_contents = [
        valid_bytes[:-30],
        valid_bytes.replace(b"<sheetData/>", b"<sheetDate/>"),
        b"",
        b"<html>",
    ]
    contents = [
        make_workbook_bytes([["No header"]], first_row=4),
        valid_bytes,
        *corrupt_contents,
    ]
    data_dir = write_files_table(
        spark, tmp_path, [make_monthly_file(n, data) for n, data in enumerate(contents)]
    )
    assert_rows_equal(
        queries.ridership_to_raw(spark, data_dir),
        [(0, "2024", "03", "replaced", "", 1), (1, "2024", "03", "landed", "A|B", 2)]
        + [(n, "2024", "03", "unreadable", None, None) for n in range(2, 6)],
    )


def test_workbook_rows_are_cast_to_warehouse_schema(spark, tmp_path):
    rows = [
        ridership_row("12.0", data_servico="31/02/2024", linha="Nº 1"),
        ridership_row(12.5),
        ridership_row(lote="x" * 51),
        ridership_row(),
    ]
    files = [
        make_monthly_file(
            1, make_workbook_bytes([HEADER_NAMES[1:], ridership_row()[1:]])
        ),
        make_monthly_file(2, make_workbook_bytes([HEADER_NAMES, *rows])),
    ]
    file_name = "north/Consolidado 03-Março-2024.parquet"
    operator_fields = ("G1", "L1", "Viação Um")
    assert_rows_equal(
        queries.ridership_workbooks_to_warehouse(
            spark, write_files_table(spark, tmp_path, files)
        ),
        [
            (None, *operator_fields, "Nº 1", 100, 20, 12, "Nº 1", file_name),
            (
                date(2024, 3, 1),
                *operator_fields,
                "100110 - CENTRO",
                100,
                20,
                135,
                "100110",
                file_name,
            ),
        ],
    )


def test_lake_applies_corrections_and_warehouse_keeps_first_load(
    spark, lake, warehouse
):
    def ingest(*files):
        ridership.ingest_files(
            make_df(spark, "ridership_files", files), lake, warehouse
        )

    other_month_file = {
        **make_workbook_file(9, "west", 90),
        "file_name": "odd name.xls",
    }
    versions = [
        make_workbook_file(1, "north", "n/d"),
        make_workbook_file(2, "north", 20, 20),
        make_workbook_file(3, "north", 30),
    ]
    ingest(*versions, make_workbook_file(4, "São = 1%", 40), other_month_file)
    first_load_totals = [("São = 1%", 40), ("north", 20), ("north", 20), ("west", 90)]
    assert collect_totals(warehouse.read(RIDERSHIP)) == first_load_totals
    assert collect_totals(ridership.refined(lake).read()) == [
        ("São = 1%", 40),
        ("north", 30),
        ("west", 90),
    ]

    corrections = [
        make_workbook_file(10, "north", 31),
        {**make_workbook_file(11, "west"), "file_name": "odd name.xls"},
    ]
    with crash_before_commit(f"{lake.audit}/issues"), pytest.raises(Crash):
        ingest(*corrections)
    ingest(*corrections)
    assert collect_totals(warehouse.read(RIDERSHIP)) == first_load_totals
    assert collect_totals(ridership.refined(lake).read()) == [
        ("São = 1%", 40),
        ("north", 31),
    ]
    rejected_df = lake.quarantine(ridership.DATASET, "trusted").read()
    assert collect_rows(rejected_df, "reason") == [("passtot: not_integer",)]


def test_only_newer_changed_version_overwrites_month_partition(spark, lake, warehouse):
    def ingest(*files) -> int:
        raw_stats, *_ = ridership.ingest_files(
            make_df(spark, "ridership_files", files), lake, warehouse
        )
        return raw_stats.kept

    def make_april_file(file_id: int, total: int) -> dict:
        return {
            **make_workbook_file(file_id, "north", total),
            "file_name": "Consolidado 04-Abril-2024.xls",
        }

    assert ingest(make_workbook_file(5, "north", 30), make_april_file(6, 40)) == 2
    march_files = set(Path(lake.refined).glob("*/*/mes=03/*/*.parquet"))
    assert ingest(make_workbook_file(7, "north", 30), make_april_file(1, 39)) == 0
    assert ingest(make_workbook_file(8, "north", 30), make_april_file(9, 41)) == 1
    assert (
        set(Path(lake.refined).glob("*/*/mes=03/*/*.parquet")) == march_files != set()
    )
    assert collect_totals(ridership.refined(lake).read()) == [
        ("north", 30),
        ("north", 41),
    ]


def run(lake, warehouse, *files: dict) -> list:
    return ridership.ingest_files(
        make_df(lake.spark, "ridership_files", files), lake, warehouse
    )


def test_new_warehouse_is_backfilled_from_unchanged_lake(
    spark, lake, warehouse, tmp_path
):
    new_warehouse = ParquetWarehouse(spark, str(tmp_path / "new"))
    for target in (warehouse, new_warehouse):
        run(lake, target, make_workbook_file(1, "north", 1, 2))
    assert collect_totals(new_warehouse.read(RIDERSHIP)) == [("north", 1), ("north", 2)]


def test_rerun_decodes_only_files_not_ingested_by_a_completed_run(lake, warehouse):
    # The third file is corrupted on purpose.
    files = [
        make_workbook_file(1, "north", 1),
        make_workbook_file(2, "south", 2),
        make_monthly_file(3, b"PK", "west"),
    ]
    run(lake, warehouse, *files)
    files[1] = make_workbook_file(2, "south", 22)
    with patch.object(
        sheets, "decode_sheets", wraps=sheets.decode_sheets
    ) as decode_spy:
        raw_stats, *_ = run(lake, warehouse, *files, make_workbook_file(4, "east", 4))
    assert collect_rows(decode_spy.call_args.args[0], "file_id") == [(2,), (3,), (4,)]
    assert (raw_stats.read, raw_stats.kept, raw_stats.rejected, raw_stats.skipped) == (
        4,
        1,
        1,
        2,
    )
    assert collect_totals(warehouse.read(RIDERSHIP)) == [
        ("east", 4),
        ("north", 1),
        ("south", 2),
    ]


def test_warehouse_load_does_not_read_already_loaded_files(lake, warehouse):
    run(lake, warehouse, make_workbook_file(1, "São = 1%", 1))
    for file in Path(lake.refined).glob("*/ano=*/**/part-*"):
        file.write_bytes(b"corrupted on purpose")
    *_, load_stats = run(lake, warehouse, make_workbook_file(2, "south", 2, 3))
    assert (load_stats.read, load_stats.kept) == (2, 2)
    assert collect_totals(warehouse.read(RIDERSHIP)) == [
        ("São = 1%", 1),
        ("south", 2),
        ("south", 3),
    ]


def test_rows_keep_their_file_id_when_one_task_parses_small_and_large_sheets(spark):
    row_counts = {1: 2, 2: 10_050, 3: 0, 4: 3}
    files = [
        make_workbook_file(file_id, "north", *range(row_count))
        for file_id, row_count in row_counts.items()
    ]
    decoded_df = sheets.decode_sheets(make_df(spark, "ridership_files", files))
    parsed_df = sheets.parse_sheet_rows(
        decoded_df.select("file_id", "content").coalesce(1), HEADERS
    )
    assert_rows_equal(
        parsed_df.select("file_id", "tot_passageiros_transportados"),
        [
            (file_id, str(total))
            for file_id, row_count in row_counts.items()
            for total in range(row_count)
        ],
    )


def test_late_arriving_version_does_not_overwrite_newer_unchanged_version(
    lake, warehouse
):
    for file_id, total in ((1, 10), (9, 10), (5, 99)):
        run(lake, warehouse, make_workbook_file(file_id, "north", total))
    assert collect_totals(ridership.refined(lake).read()) == [("north", 10)]


def test_correction_rewrites_only_its_own_partition_even_after_a_crash(
    lake, warehouse, tmp_path
):
    def list_south_files() -> set[Path]:
        return set(tmp_path.glob("lake/*/*/*/mes=03/file=south*/part-*"))

    run(
        lake,
        warehouse,
        make_workbook_file(1, "north", 1),
        make_workbook_file(2, "south", 2),
    )
    files_before = list_south_files()
    with patch.object(ridership, "_refine", side_effect=Crash), pytest.raises(Crash):
        run(lake, warehouse, make_workbook_file(3, "north", 3))
    run(lake, warehouse)
    assert collect_totals(ridership.refined(lake).read()) == [
        ("north", 3),
        ("south", 2),
    ]
    assert list_south_files() == files_before and len(files_before) == 3


def test_reading_monthly_files_does_not_run_one_task_per_partition_directory(
    spark, lake
):
    file_names = [
        f"área {n}%=*.csv"
        for n in range(40 + 4 * spark.sparkContext.defaultParallelism)
    ]
    ridership.ingest_rows(
        make_df(spark, "ridership_rows", [(name,) for name in file_names]), lake
    )
    filter_df = make_df(
        spark,
        "nome_arquivo string, ano string, mes string",
        [("área 7%=*.parquet",)] * 2,
    )
    with tasks_run(spark) as task_counts:
        filtered_rows = collect_rows(
            ridership.refined(lake).read(filter_df), *filter_df.columns
        )
        total_count = ridership.refined(lake).read().count()
    assert (filtered_rows, total_count) == (
        [("área 7%=*.parquet", None, None)],
        len(file_names),
    )
    assert sum(task_counts) < len(file_names)


def test_new_month_is_published_with_one_rename_per_layer(lake, warehouse):
    name_override = {"file_name": "Consolidado 04-Abril-2024.xls"}
    april_files = [make_workbook_file(n, f"area{n}", n) | name_override for n in (3, 4)]
    run(lake, warehouse, make_workbook_file(1, "north", 1))
    with patch.object(stored_files, "move", wraps=stored_files.move) as move_spy:
        run(lake, warehouse, make_workbook_file(2, "north", 2), *april_files)
    moved_dirs = [Path(call.args[2]).name for call in move_spy.call_args_list]
    assert moved_dirs == ["mes=04"] * 3 + ["batch_no=2"] * 2
    assert collect_totals(ridership.refined(lake).read()) == [
        ("area3", 3),
        ("area4", 4),
        ("north", 2),
    ]
    assert ridership.raw(lake).read().count() == 3


def test_corrections_report_flags_stale_warehouse_data(spark, tmp_path):
    history = [
        ("same", 5),
        ("fixed", 1),
        ("fixed", 2),
        ("fixed", 3, 4),
        ("late", "x"),
        ("late", 7),
    ]
    history += [("emptied", 9), ("emptied",)]
    files = [
        make_monthly_file(
            file_id,
            make_csv_bytes([HEADER_NAMES, *map(ridership_row, totals)]),
            folder,
            "csv",
        )
        for file_id, (folder, *totals) in enumerate(history)
    ]
    files.append(make_monthly_file(99, b"<html>", "same", "csv"))
    assert_rows_equal(
        queries.ridership_corrections(
            spark, write_files_table(spark, tmp_path, files)
        ).drop("file_name"),
        [
            ("same", 1, 1, 1, 5, 5, False),
            ("fixed", 3, 2, 1, 7, 1, True),
            ("late", 2, 1, 1, 7, 7, False),
            ("emptied", 2, 0, 1, 0, 9, True),
        ],
    )


def test_sample_csv_files_match_python_csv_reader(spark, tmp_path):
    data_dir = get_data_dir("sf0.01")
    versions_sql = (
        "FROM ridership_files WHERE file_name LIKE '%.csv' ORDER BY fetched_at, file_id"
    )
    latest_by_file = {}
    for file in run_sql(versions_sql, data_dir).to_pylist():
        reader = csv.DictReader(io.StringIO(file["file_bytes"].decode(), newline=""))
        if set(HEADER_NAMES) <= set(reader.fieldnames or []):
            latest_by_file[f"{file['folder']}/{file['file_name'][:-4]}.parquet"] = list(
                reader
            )
    rows = [
        (name, *(row[header] or None for header in HEADER_NAMES))
        for name in latest_by_file
        for row in latest_by_file[name]
    ]
    make_df(spark, "ridership_rows", rows).write.parquet(
        str(tmp_path / "ridership_rows.parquet")
    )
    expected_sql = f"SELECT * EXCLUDE (letreiro) RENAME (file_name AS nome_arquivo) FROM ({TYPED_RIDERSHIP})"
    assert_matches_sql(
        queries.ridership_to_trusted(spark, data_dir), expected_sql, str(tmp_path)
    )
