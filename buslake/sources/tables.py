"""Schemas and readers for the input tables used by the predefined queries."""

from pyspark.sql import DataFrame, SparkSession

_DOCUMENTS_SCHEMA = (
    "file_name string, captured_at timestamp, landed_at timestamp, body string"
)

SCHEMAS = {
    "api_responses": """
        request_id bigint, attempt int, run_at timestamp, endpoint string, search_term string,
        codigo_linha bigint, http_status int, body string""",
    "position_files": _DOCUMENTS_SCHEMA,
    "prediction_files": _DOCUMENTS_SCHEMA,
    "lake_objects": "object_key string, size_bytes bigint, modified_at timestamp",
    "bus_lines": """
        row_no bigint, cl bigint, lc boolean, lt string, sl int, tl int, tp string, ts string""",
    "bus_stops": "cp bigint, np string, ed string, py double, px double",
    "line_stops": """
        codigo_linha bigint, sentido int, codigo_parada bigint, nome_parada string,
        endereco string, latitude double, longitude double""",
    "vehicle_positions": """
        nome_arquivo string, captured_at timestamp, horario_referencia string,
        letreiro_completo string, codigo_linha bigint, sentido_operacao int,
        letreiro_destino string, letreiro_origem string, quantidade_veiculos int,
        prefixo_veiculo bigint, acessivel boolean, horario_localizacao timestamp,
        latitude_veiculo double, longitude_veiculo double""",
    "arrival_predictions": """
        nome_arquivo string, captured_at timestamp, codigo_linha bigint, codigo_parada bigint,
        nome_parada string, latitude_parada double, longitude_parada double,
        prefixo_veiculo bigint, horario_chegada string, acessivel boolean,
        horario_localizacao timestamp, latitude_veiculo double, longitude_veiculo double""",
    "ridership_files": """
        file_id bigint, folder string, file_name string, fetched_at timestamp, file_bytes binary""",
    "ridership_rows": """
        file_name string, data_servico string, grupo string, lote string, empresa string,
        linha string, passageiros_pagantes string, passageiros_com_gratuidade string,
        tot_passageiros_transportados string""",
    "gtfs_text": "file_name string, line_no bigint, line_text string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables from the same folder."""
    return [read_table(spark, folder, name) for name in names]
