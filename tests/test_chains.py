"""End-to-end pipeline tests covering loaded rows, quarantined records and failure recovery.

All API responses are synthetic, and the malformed ones are corrupted on purpose.
"""

import json
import threading
import time
from datetime import date
from pathlib import Path

import pytest

from buslake.operators.screening import TIME_OF_DAY
from buslake.plans import (
    catalogues,
    chains,
    gtfs,
    live_map,
    loose_files,
    ridership,
    snapshots,
    todos,
)
from buslake.plans.compaction import compact_refined
from buslake.plans.queries import chain_stage_counts
from buslake.plans.snapshots import POSITIONS, PREDICTIONS
from buslake.quality import listings
from buslake.sources import client
from buslake.sources.service import RecordedService
from buslake.storage import batches
from buslake.storage import warehouse as tables
from tests.samples import (
    ABSENT,
    make_api_response,
    make_document,
    make_line,
    poll,
    make_stop,
    make_vehicle,
)
from tests.support import (
    Crash,
    assert_rows_equal,
    after_noon,
    crash_before_commit,
    get_data_dir,
    make_df,
    collect_rows,
    tasks_run,
)


def make_recorded_service(spark, *responses) -> RecordedService:
    return RecordedService(make_df(spark, "api_responses", responses))


def get_reject_reasons(lake, dataset: str, stage: str) -> list[str]:
    return [
        reason
        for (reason,) in collect_rows(lake.quarantine(dataset, stage).read(), "reason")
    ]


def make_line_search_result(**overrides) -> dict:
    return {
        "cl": 7,
        "lc": False,
        "lt": "0300",
        "tl": 10,
        "sl": 1,
        "tp": "A",
        **overrides,
    }


def test_lines_feed_downstream_pipelines_and_are_preserved_during_outage(
    spark, lake, warehouse
):
    search_results = [
        make_line_search_result(),
        make_line_search_result(tp="B"),
        make_line_search_result(cl="8", lt="", tl=None),
        make_line_search_result(cl=9, lc="True"),
        5,
    ]
    stops = [
        make_stop(np=' "Um",\\\n'),
        make_stop(ed=ABSENT),
        make_stop(py="-23.5"),
        make_stop(cp=""),
    ]
    service = make_recorded_service(
        spark,
        make_api_response(1, client.LINE_SEARCH, search_results, search_term="0"),
        make_api_response(
            2, client.LINE_SEARCH, [make_line_search_result()], search_term="3"
        ),
        make_api_response(3, client.LINE_SEARCH, None, None),
        make_api_response(
            3, client.LINE_SEARCH, [make_line_search_result(cl=99)], attempt=2
        ),
        make_api_response(4, client.STOPS_OF_LINE, stops, codigo_linha=7),
        make_api_response(5, client.STOPS_OF_LINE, [make_stop()], codigo_linha=8),
        make_api_response(6, client.STOPS_OF_LINE, "<html>", codigo_linha=8),
    )
    reports = chains.run_pipelines(
        lake, warehouse, service, only=["line_stops", "lines"]
    )

    expected_lines = [(7, False, 1, "0300,10"), (8, False, 1, "")]
    assert_rows_equal(warehouse.read(tables.LINES), expected_lines)
    assert_rows_equal(
        warehouse.read(tables.LINE_STOPS), [(7, 501, ' "Um",\\\n', -23.51, -46.61)] * 2
    )
    assert [report[1:] for report in reports[:2]] == [
        ("raw", 7, 4, 2, 1, 4),
        ("trusted", 4, 2, 1, 1, 2),
    ]
    assert get_reject_reasons(lake, "linhas", "raw") == [
        "connection_error",
        "not_object",
    ]
    assert get_reject_reasons(lake, "linhas", "trusted") == ["circular: not_boolean"]
    assert get_reject_reasons(lake, "paradas-por-linha", "raw") == [
        "bad_json",
        "empty_number",
        "missing_key",
    ]

    unavailable_service = make_recorded_service(
        spark,
        make_api_response(1, client.LINE_SEARCH, "", 503),
        make_api_response(2, client.POSITIONS, {}),
    )
    with pytest.raises(catalogues.EmptyResponseError):
        chains.run_pipelines(
            lake, warehouse, unavailable_service, only=["lines", "positions"]
        )
    assert_rows_equal(warehouse.read(tables.LINES), expected_lines)
    assert POSITIONS.raw(lake).read().isEmpty()


def test_stage_counts_reconcile(spark):
    counts_df = chain_stage_counts(spark, get_data_dir("sf0.001"))
    assert collect_rows(counts_df.filter("read != kept + rejected + skipped")) == []
    kept_counts_df = (
        counts_df.groupBy("dataset")
        .pivot("stage", ["trusted", "refined", "warehouse"])
        .sum("kept")
    )
    assert kept_counts_df.count() == len(chains.PIPELINES)
    for dataset, trusted, refined, loaded in collect_rows(kept_counts_df):
        assert trusted == refined > 0
        assert loaded == refined or dataset == ridership.DATASET


def test_backlog_of_small_daily_partitions_uses_few_tasks(spark, lake, warehouse):
    days = 150 * max(spark.sparkContext.defaultParallelism, 8)
    responses = [
        make_api_response(n, client.POSITIONS, poll(), run_at=after_noon(n * 86_400))
        for n in range(days)
    ]
    original_open_cost = spark.conf.get("spark.sql.files.openCostInBytes")
    with tasks_run(spark) as task_counts:
        reports = chains.run_pipelines(
            lake,
            warehouse,
            make_recorded_service(spark, *responses),
            only=["positions"],
        )
    assert [report.kept for report in reports] == [days] * 4
    assert max(task_counts) <= days / 64
    assert spark.conf.get("spark.sql.files.openCostInBytes") == original_open_cost


@pytest.mark.parametrize("days", [1, 40])
def test_days_without_vehicles_pass_all_stages(spark, lake, warehouse, days):
    responses = [
        make_api_response(
            n, client.POSITIONS, poll(l=[]), run_at=after_noon(n * 86_400)
        )
        for n in range(days)
    ]
    reports = snapshots.poll_positions(
        make_recorded_service(spark, *responses), lake, warehouse
    )
    assert [(report.read, report.kept) for report in reports] == [
        (days, days),
        *[(0, 0)] * 3,
    ]
    assert POSITIONS.refined(lake).files().count() == days


def test_stage_report_detects_row_loss(spark, lake, warehouse, monkeypatch):
    snapshots.promote_rows(
        POSITIONS, make_df(spark, "vehicle_positions", [("a", after_noon(0))] * 3), lake
    )
    original_load = warehouse.load
    monkeypatch.setattr(
        warehouse, "load", lambda table, df: original_load(table, df.limit(2))
    )
    assert snapshots.load(POSITIONS, lake, warehouse).unexplained == 1


def test_load_reuses_counted_rows_without_rereading_files(
    spark, lake, warehouse, monkeypatch
):
    snapshots.promote_rows(
        POSITIONS, make_df(spark, "vehicle_positions", [("a", after_noon(0))] * 3), lake
    )
    original_load = warehouse.load

    def corrupt_files_and_load(table, df) -> int:
        for file in Path(lake.refined).glob("*/ano=*/**/*.parquet"):
            file.write_bytes(b"corrupted on purpose")
        return original_load(table, df)

    monkeypatch.setattr(warehouse, "load", corrupt_files_and_load)
    assert snapshots.load(POSITIONS, lake, warehouse)[2:4] == (3, 3)


def test_failure_prevents_new_stages_in_all_pipelines(spark, lake, warehouse):
    recorded_service = make_recorded_service(
        spark, make_api_response(1, client.POSITIONS, poll())
    )
    poll_started = threading.Event()

    class FailingStopSearchService:
        def ask(self, endpoint, lines=None):
            if endpoint == client.STOP_SEARCH:
                poll_started.wait(60)
                raise Crash
            poll_started.set()
            time.sleep(1)
            return recorded_service.ask(endpoint)

    with pytest.raises(Crash):
        chains.run_pipelines(
            lake, warehouse, FailingStopSearchService(), only=["stops", "positions"]
        )
    assert POSITIONS.raw(lake).read().count() == 1
    assert POSITIONS.trusted(lake).files().isEmpty()


def test_rejects_unknown_pipelines_and_missing_sources(lake, warehouse):
    with pytest.raises(ValueError, match="unknown chains: trams"):
        chains.run_pipelines(lake, warehouse, only=["trams"])
    with pytest.raises(ValueError, match="no source given for: ridership"):
        chains.run_pipelines(lake, warehouse, only=["ridership"])


def test_positions_load_exactly_once_after_crash_in_each_stage(
    spark, lake, warehouse, tmp_path
):
    partially_valid_body = poll(
        l=[
            make_line(
                vs=[make_vehicle(p=2), make_vehicle(p=2), make_vehicle(px=ABSENT)]
            )
        ]
    )
    service = make_recorded_service(
        spark,
        make_api_response(1, client.POSITIONS, poll()),
        make_api_response(
            2, client.POSITIONS, partially_valid_body, run_at=after_noon(30)
        ),
        make_api_response(3, client.POSITIONS, '{"hr":', run_at=after_noon(40)),
        make_api_response(4, client.POSITIONS, poll(l=[]), run_at=after_noon(-86_400)),
        make_api_response(5, client.POSITIONS, "null", run_at=after_noon(240)),
    )
    for layer in (lake.raw, lake.trusted, lake.refined, str(tmp_path / "warehouse")):
        with crash_before_commit(layer), pytest.raises(Crash):
            snapshots.poll_positions(service, lake, warehouse)
        assert warehouse.read(tables.POSITIONS).isEmpty()
    reports = snapshots.poll_positions(service, lake, warehouse)

    assert [(report.read, report.kept) for report in reports] == [
        (0, 0),
        (0, 0),
        (0, 0),
        (2, 2),
    ]
    loaded_rows = collect_rows(
        warehouse.read(tables.POSITIONS), "prefixo_veiculo", "nome_arquivo"
    )
    assert loaded_rows == [(2, "veiculos_posicao_20241028_1200.parquet")] * 2
    assert get_reject_reasons(lake, POSITIONS.dataset, "raw") == ["bad_json"]
    assert get_reject_reasons(lake, POSITIONS.dataset, "trusted") == [
        "bad_structure",
        "missing_key",
    ]
    for table_dir in (
        *Path(lake.trusted).iterdir(),
        tmp_path / "warehouse" / tables.POSITIONS.name,
    ):
        assert spark.read.parquet(str(table_dir)).count() == 2
    assert Path(lake.raw, "veiculos-posicao/ano=2024/mes=10/dia=28/hora=12").is_dir()
    assert (
        collect_rows(POSITIONS.history(lake), "horario_referencia", "dia")
        == [("12:00", "28")] * 2
    )


def test_malformed_prediction_response_affects_only_its_line(spark, lake, warehouse):
    def make_prediction_response(
        request_id: int, line_code: int, vehicles: list, **columns
    ) -> dict:
        body = {"ps": [make_stop(vs=vehicles)]}
        return make_api_response(
            request_id, client.PREDICTIONS, body, codigo_linha=line_code, **columns
        )

    service = make_recorded_service(
        spark,
        make_prediction_response(1, 7, [make_vehicle(p=1)]),
        make_prediction_response(2, 7, [], status=500),
        make_prediction_response(2, 7, [make_vehicle(p=2)], attempt=2),
        make_prediction_response(2, 7, [make_vehicle(p=3)], attempt=3),
        make_prediction_response(3, 8, [make_vehicle(p=4), "out of service"]),
        make_prediction_response(4, 9, [make_vehicle(p=5)], attempt=4),
    )
    lines_df = make_df(
        spark, "row_no bigint, cl bigint", [(1, 7), (2, 8), (3, 9), (4, 7)]
    )
    snapshots.poll_predictions(service, lake, warehouse, lines_df)
    assert collect_rows(warehouse.read(tables.PREDICTIONS), "prefixo_veiculo") == [
        (2,),
        (2,),
    ]
    assert get_reject_reasons(lake, PREDICTIONS.dataset, "raw") == [
        "bad_structure",
        "http_error",
    ]


def test_each_document_is_ingested_once_even_if_empty_or_invalid(spark, lake):
    def ingest(*documents):
        return snapshots.ingest_documents_to_trusted(
            POSITIONS, make_df(spark, "position_files", documents), lake
        )

    ingest(make_document("empty", poll(l=[])), make_document("cut", "{"))
    duplicates = [make_document("old", poll(), -1e8)] * 2
    second_report = ingest(
        make_document("empty", poll()), make_document("cut", poll()), *duplicates
    )
    assert (second_report.read, second_report.kept) == (1, 1)


def test_duplicate_file_name_with_different_body_is_quarantined(spark, lake):
    deliveries = [("a", "[2]", 60), ("a", poll(), 0)], [
        ("a", poll(), 120),
        ("a", "[3]", -60),
    ]
    for delivery in deliveries:
        documents_df = make_df(
            spark, "position_files", [make_document(*args) for args in delivery]
        )
        snapshots.ingest_documents_to_trusted(POSITIONS, documents_df, lake)
    assert POSITIONS.trusted(lake).read().count() == 1
    rejected_df = lake.quarantine(POSITIONS.dataset, "trusted").read()
    assert_rows_equal(
        rejected_df, [("a.parquet", "name_taken", body) for body in ("[2]", "[3]")]
    )


def test_external_documents_are_committed_in_batches(spark, lake, monkeypatch):
    monkeypatch.setattr(batches, "FILES_PER_PORTION", 2)
    documents = [make_document(f"day{n}", poll(), n * 86_400) for n in range(3)]
    snapshots.ingest_documents_to_trusted(
        POSITIONS, make_df(spark, "position_files", documents), lake
    )
    stored_rows = collect_rows(POSITIONS.trusted(lake).read(), "dia", "batch_no")
    assert stored_rows == [("28", 1), ("29", 1), ("30", 2)]


def test_raw_folder_import_is_idempotent_and_tracks_zero_byte_files(lake, tmp_path):
    partition_dir = tmp_path / "old/raw/veiculos-posicao/ano=2023/mes=01/dia=02/hora=03"
    partition_dir.mkdir(parents=True)
    bodies = {"a": json.dumps(poll(), indent=1), "b": "", "c": json.dumps(poll(l=[]))}
    for name, body in bodies.items():
        (partition_dir / f"{name}.json").write_text(body)
    runs = [
        loose_files.import_raw_folder(f"{tmp_path}/old/raw", lake) for _ in range(2)
    ]
    assert [(report.kept, report.rejected) for (report,) in runs] == [(1, 1), (0, 0)]
    assert collect_rows(POSITIONS.trusted(lake).read(), *snapshots.DAY_PARTITIONS) == [
        ("2023", "01", "02")
    ]
    outcomes = collect_rows(loose_files.get_file_outcomes(lake), "file_name", "outcome")
    assert outcomes == [
        ("a.json", "imported"),
        ("b.json", "quarantined"),
        ("c.json", "empty"),
    ]
    inventory_df = listings.build_inventory(
        loose_files.store_file_listing(f"{tmp_path}/old", lake)
    )
    assert collect_rows(inventory_df, "files", "empty_files") == [(3, 1)]


def test_import_packs_small_files_into_few_tasks(spark, lake, tmp_path):
    partition_dir = tmp_path / "raw/veiculos-posicao/ano=2023/mes=01/dia=02/hora=03"
    partition_dir.mkdir(parents=True)
    file_count = 200 * max(spark.sparkContext.defaultParallelism, 8)
    for index in range(file_count):
        (partition_dir / f"{index}.json").write_text(json.dumps(poll()))
    with tasks_run(spark) as task_counts:
        (report,) = loose_files.import_raw_folder(f"{tmp_path}/raw", lake)
    assert report.kept == file_count
    assert max(task_counts) <= file_count / 64


def test_load_optionally_accepts_times_with_seconds(spark, lake, warehouse):
    times = ["23:59", "23:59:59", "23:59:60", "24:00:00"]
    positions_df = make_df(
        spark, "vehicle_positions", [("a", after_noon(0), text) for text in times]
    )
    snapshots.load_rows(POSITIONS, positions_df, lake, warehouse, TIME_OF_DAY)
    loaded_df = warehouse.read(tables.POSITIONS)
    assert collect_rows(loaded_df, "horario_referencia") == [
        ("23:59:00",),
        ("23:59:59",),
    ]


def test_external_file_stays_in_one_partition_and_is_validated_on_load(
    spark, lake, warehouse
):
    times = [(12 * 3600 - 1, "23:59"), (12 * 3600, "24:00"), (12 * 3600, None)]
    positions_df = make_df(
        spark,
        "vehicle_positions",
        [("a", after_noon(seconds), text) for seconds, text in times],
    )
    for _ in range(2):
        snapshots.promote_rows(POSITIONS, positions_df, lake)
        snapshots.load_rows(POSITIONS, positions_df, lake, warehouse)
    assert collect_rows(POSITIONS.refined(lake).read(), "dia") == [("28",)] * 3
    loaded_df = warehouse.read(tables.POSITIONS)
    assert collect_rows(loaded_df, "horario_referencia") == [("23:59:00",), (None,)]
    assert get_reject_reasons(lake, POSITIONS.dataset, "warehouse") == [
        "horario_referencia: not_clock_time"
    ]


def test_refined_compaction_preserves_rows_for_subsequent_loads(spark, lake, warehouse):
    for name in "abc":
        documents_df = make_df(spark, "position_files", [make_document(name, poll())])
        snapshots.ingest_documents_to_trusted(POSITIONS, documents_df, lake)
        if name != "c":
            snapshots.promote(POSITIONS, lake)
    summary_df = compact_refined(
        POSITIONS, lake, [date(2024, 10, 28), date(2024, 10, 29)]
    )
    assert collect_rows(summary_df, "dia", "source_files", "output_files") == [
        ("28", 2, 1)
    ]

    snapshots.promote(POSITIONS, lake)
    snapshots.load(POSITIONS, lake, warehouse)
    loaded_rows = collect_rows(warehouse.read(tables.POSITIONS), "nome_arquivo")
    assert loaded_rows == [(f"{name}.parquet",) for name in "abc"]


def test_late_arriving_position_does_not_overwrite_newer_position(spark, lake):
    def merge_positions(*positions):
        defaults = {
            "latitude_veiculo": -23.5,
            "longitude_veiculo": -46.6,
            "captured_at": after_noon(0),
        }
        rows = [
            {
                **defaults,
                "prefixo_veiculo": vehicle_id,
                "horario_localizacao": after_noon(s),
            }
            for vehicle_id, s in positions
        ]
        live_map.merge_batch(make_df(spark, "vehicle_positions", rows), lake)

    merge_positions((1, 60), (2, 60), (3, 60))
    merge_positions((1, 0), (2, 120), (4, 0))
    latest_positions = collect_rows(
        live_map.last_positions_table(lake).read(),
        "prefixo_veiculo",
        "horario_localizacao",
    )
    assert latest_positions == [
        (1, after_noon(60)),
        (2, after_noon(120)),
        (3, after_noon(60)),
        (4, after_noon(0)),
    ]


def test_backlog_upsert_reads_one_day_partition_per_merge(spark, lake, monkeypatch):
    input_files = []
    monkeypatch.setattr(
        live_map, "merge_batch", lambda df, _: input_files.append(df.inputFiles())
    )
    defaults = {
        "latitude_veiculo": -23.5,
        "longitude_veiculo": -46.6,
        "prefixo_veiculo": 1,
    }
    rows = [
        {**defaults, "captured_at": after_noon(s), "horario_localizacao": after_noon(s)}
        for s in (0, 86_400)
    ]
    live_map.upsert_by_day(make_df(spark, "vehicle_positions", rows), lake)
    partitions = [{Path(file).parent.name for file in files} for files in input_files]
    assert partitions == [{"day=2024-10-28"}, {"day=2024-10-29"}]


def test_appends_completed_titles_and_reports_skipped_and_rejected_records(
    spark, lake, warehouse
):
    titles = ["a", "a", "", None, "ç" * 255]
    records = [{"title": title, "completed": True} for title in [*titles, "x" * 256]]
    records += [{"title": "b", "completed": state} for state in (False, None, "true")]
    service = make_recorded_service(
        spark,
        make_api_response(1, client.TODOS, records),
        make_api_response(2, client.TODOS, [], 500),
    )
    reports = todos.load_completed_titles(service, lake, warehouse)
    assert_rows_equal(
        warehouse.read(tables.TODOS).drop("id"), [(title,) for title in titles]
    )
    assert [report[1:] for report in reports] == [
        ("fetch", 10, 6, 1, 3, 6),
        ("warehouse", 6, 5, 1, 0, 5),
    ]
    assert get_reject_reasons(lake, "todos", "fetch") == ["http_error"]
    assert get_reject_reasons(lake, "todos", "warehouse") == ["title: too_long"]


def test_gtfs_ingestion_handles_merge_conflict_markers(spark, lake):
    # Synthetic file with merge conflict markers left in on purpose.
    duplicated_lines = ['"fare_id","price"', '"Comum","4.4","BRL","0","","7200"']
    invalid_lines = ["Curta,1", "Livre,grátis,BRL,0,0,0", '"Aberta,1,BRL,0,0,0', ""]
    file_lines = [
        "<<<<<<< HEAD",
        *duplicated_lines,
        "=======",
        *duplicated_lines,
        *invalid_lines,
        ">>>>>>> other",
    ]
    rows = [
        ("fare_attributes.txt", line_no, text)
        for line_no, text in enumerate(file_lines, 1)
    ]
    gtfs.ingest_feed(make_df(spark, "gtfs_text", rows), lake)
    assert collect_rows(gtfs.read_feed(lake), "fare_id", "transfers") == [
        ("Comum", None)
    ]
    part_files = sorted(
        Path(lake.raw).glob("gtfs/file_name=fare_attributes.txt/part-*")
    )
    assert (
        "".join(part.read_text("utf-8") for part in part_files).splitlines()
        == file_lines
    )
    expected_reasons = ["broken_quotes", "price: not_decimal", "wrong_field_count"]
    assert get_reject_reasons(lake, "gtfs", "fare_attributes.txt") == expected_reasons
