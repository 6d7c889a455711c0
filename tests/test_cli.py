"""Tests for the CLI commands, run in the shared test Spark session."""

import json

import pytest

from buslake.cli import main
from buslake.plans.expected_sql import STOPS_REFRESH
from buslake.plans.gtfs import read_feed
from buslake.storage import warehouse as tables
from buslake.storage.jdbc import JdbcWarehouse
from tests.samples import poll
from tests.support import assert_matches_sql, get_data_dir, collect_rows


def test_run_loads_selected_pipeline_into_jdbc_warehouse(spark, tmp_path):
    url = "jdbc:derby:memory:command_line;create=true"
    data_dir = get_data_dir("sf0.001")
    main(
        [
            "run",
            "--only=stops",
            f"--tables={data_dir}",
            f"--lake={tmp_path}",
            f"--warehouse={url}",
        ]
    )
    assert_matches_sql(
        JdbcWarehouse(spark, url).read(tables.STOPS), STOPS_REFRESH, data_dir
    )


def test_stream_drains_inbox_into_warehouse(warehouse, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/poll_20241028_1200.json").write_text(json.dumps(poll()))
    path_args = [
        f"--{name}={tmp_path / name}" for name in ("inbox", "lake", "warehouse")
    ]
    main(["stream", "positions", "--drain", *path_args])
    assert collect_rows(warehouse.read(tables.POSITIONS), "codigo_linha") == [(7,)]


def test_gtfs_loads_text_files_into_typed_tables(lake, tmp_path):
    (tmp_path / "agency.txt").write_text(
        "agency_id,name,url,zone,lang\n07,Expresso,,,pt\n"
    )
    main(["gtfs", f"--lake={tmp_path / 'lake'}", str(tmp_path)])
    assert collect_rows(read_feed(lake), "agency_id", "agency_url") == [("07", None)]


def test_query_writes_result_as_parquet(spark, tmp_path):
    output_path = str(tmp_path / "gaps")
    main(
        [
            "query",
            "poll_gaps",
            "--tables",
            get_data_dir("sf0.001"),
            "--output",
            output_path,
        ]
    )
    assert spark.read.parquet(output_path).columns == [
        "feed",
        "gap_start",
        "gap_end",
        "missed_polls",
    ]


def test_workbooks_option_requires_folders_and_years(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--lake=a", "--warehouse=b", "--workbooks=https://files.example"])
    assert "--workbooks needs" in capsys.readouterr().err
