"""Compare each query's output with the result of its reference SQL."""

import re

import pytest

from buslake.analytics import expected_sql as analytics_sql
from buslake.cli import discover_queries
from buslake.plans import expected_sql as plans_sql
from buslake.quality import expected_sql as quality_sql
from tests.support import assert_matches_sql, get_data_dir, collect_rows, run_sql

QUERIES = discover_queries()
EXPECTED_SQL = {
    name: getattr(module, name.upper())
    for module in (plans_sql, quality_sql, analytics_sql)
    for name in QUERIES
    if hasattr(module, name.upper())
}
FLAT_TABLE_QUERIES = [
    name
    for name, sql in EXPECTED_SQL.items()
    if not re.search("api_responses|_files|lake_objects|gtfs_text", sql)
]


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_query_matches_sql_on_sample_tables(spark, name):
    data_dir = get_data_dir("sf0.01")
    assert_matches_sql(QUERIES[name](spark, data_dir), EXPECTED_SQL[name], data_dir)


@pytest.mark.parametrize("name", FLAT_TABLE_QUERIES)
def test_query_matches_sql_on_edge_case_tables(spark, awkward_folder, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_folder), EXPECTED_SQL[name], awkward_folder
    )


@pytest.mark.parametrize(
    ("name", "open_column", "sql"),
    [
        ("completed_titles_load", "id", plans_sql.COMPLETED_TITLES),
        ("snapshot_compaction", "output_files", plans_sql.COMPACTED_DAYS),
    ],
    ids=["titles", "compaction"],
)
def test_query_matches_sql_excluding_implementation_defined_column(
    spark, name, open_column, sql
):
    data_dir = get_data_dir("sf0.01")
    assert_matches_sql(QUERIES[name](spark, data_dir).drop(open_column), sql, data_dir)


def test_all_pipelines_use_refreshed_lines_file_and_are_idempotent(spark):
    data_dir = get_data_dir("sf0.01")
    refreshed_lines_cte = f"""bus_lines AS (
        SELECT try_cast(cl AS BIGINT) AS cl, sl, row_number() OVER () AS row_no
        FROM ({plans_sql.LINES_TO_RAW}))"""
    sql_by_table = {
        "tb_linhas": plans_sql.LINES_REFRESH,
        "tb_paradas": plans_sql.STOPS_REFRESH,
        "tb_paradasporlinhas": plans_sql.LINE_STOPS_REFRESH,
        "tb_buscar_posicao": plans_sql.POSITIONS_POLL_TO_WAREHOUSE,
        "tb_buscar_previsao_linha": plans_sql.PREDICTIONS_POLL_TO_WAREHOUSE,
    }
    row_counts = {
        table: run_sql(f"WITH {refreshed_lines_cte} FROM ({sql})", data_dir).num_rows
        for table, sql in sql_by_table.items()
    }
    ridership_df = QUERIES["ridership_workbooks_to_warehouse"](spark, data_dir)
    row_counts["tb_pass_transportados"] = ridership_df.count()
    expected = sorted((table, count, count) for table, count in row_counts.items())
    assert collect_rows(QUERIES["all_chains_run"](spark, data_dir)) == expected
