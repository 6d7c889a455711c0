"""Transformations for the three weekly catalogues: lines, stops and stops by line.

Each catalogue goes from API responses to raw text records, then to typed trusted rows, and finally
to refined rows for loading into the warehouse.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buslake.functions import json_values, names, text
from buslake.operators import documents, screening
from buslake.operators.screening import BOOLEAN, CODE, INTEGER, NUMBER, TEXT, Field

# Mappings from the API's JSON keys, which are also the raw file headers, to trusted columns.
LINE_KEYS = ("cl", "lc", "lt", "sl", "tl", "tp", "ts")
LINE_FIELDS = (
    Field("cl", "codigo_linha", CODE),
    Field("lc", "circular", BOOLEAN),
    Field("lt", "prim_letreiro", TEXT),
    Field("tl", "seg_letreiro", INTEGER),
    Field("sl", "sentido", INTEGER),
)
STOP_FIELDS = (
    Field("cp", "codigo_parada", CODE),
    Field("np", "nome_parada", TEXT),
    Field("ed", "endereco_parada", TEXT),
    Field("py", "latitude", NUMBER),
    Field("px", "longitude", NUMBER),
)
STOP_KEYS = screening.source_names(STOP_FIELDS)
LINE_STOP_FIELDS = (
    Field("codigo_linha", "codigo_linha", CODE),
    Field("sentido", "sentido", INTEGER),
    Field("codigo_parada", "codigo_parada", CODE),
    Field("nome_parada", "nome_parada", TEXT),
    Field("endereco", "endereco", TEXT),
    Field("latitude", "latitude", NUMBER),
    Field("longitude", "longitude", NUMBER),
)

_UNQUOTED_FIELD_RULES = {"lc": BOOLEAN, "py": NUMBER, "px": NUMBER}


def _to_raw_text(key: str) -> Column:
    """Convert a variant to raw text, quoting strings that would parse as the expected number or boolean."""
    value = F.col(key)
    raw_text = json_values.as_cell(F.col(key))
    if key not in _UNQUOTED_FIELD_RULES:
        return raw_text
    needs_quotes = (F.schema_of_variant(value) == "STRING") & ~_UNQUOTED_FIELD_RULES[
        key
    ].refuses(raw_text)
    return F.when(needs_quotes, F.to_json(value)).otherwise(raw_text)


def parse_search_hits(responses: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Parse search responses into one validated raw text record per hit, with its `search_term`."""
    hits = documents.explode_array_records(
        documents.parse_array_responses(responses), keys
    )
    return hits.select(
        "search_term",
        *[_to_raw_text(key).alias(key) for key in keys],
        "reason",
        "record"
    )


def deduplicate_hits(hits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate accepted hits on all `keys`. Differing records with the same code are all kept."""
    return screening.accepted(hits).select(*keys).distinct()


def get_lines_to_request(raw_lines: DataFrame) -> DataFrame:
    """Select the row number, line code and direction from the raw lines file for the per-line jobs."""
    return raw_lines.select(
        "row_no",
        text.code(F.col("cl")).alias("cl"),
        text.integer(F.col("sl")).alias("sl"),
    )


def parse_stops_by_line(responses: DataFrame) -> DataFrame:
    """Parse each line's latest response into validated raw text stops. All stop keys are required."""
    response = F.struct("request_id", "http_status", "body")
    latest = responses.groupBy("codigo_linha").agg(
        F.max_by(response, "request_id").alias("answer")
    )
    parsed = documents.parse_array_responses(latest.select("codigo_linha", "answer.*"))
    stops = documents.explode_array_records(parsed, STOP_KEYS, all_keys=True)
    raw_stops = stops.withColumns({key: _to_raw_text(key) for key in STOP_KEYS})
    # CSV cannot distinguish an empty string from null, so reject empty numeric fields here.
    has_empty_number = F.array_contains(F.array("cp", "py", "px"), "")
    return screening.reject(
        raw_stops,
        F.when(has_empty_number, "empty_number"),
        screening.to_json_record(*STOP_KEYS),
    )


def build_line_stop_records(lines: DataFrame, stops: DataFrame) -> DataFrame:
    """Build raw records by joining each row of the lines file to its line's accepted stops."""
    directions = lines.select(F.col("cl").alias("codigo_linha"), "sl")
    records = directions.join(screening.accepted(stops), "codigo_linha")
    columns = screening.source_names(LINE_STOP_FIELDS)
    return records.select("codigo_linha", "sl", *STOP_KEYS).toDF(*columns)


def refine_lines(trusted: DataFrame) -> DataFrame:
    """Concatenate the two parts of the route sign into `letreiro`."""
    route_sign = names.route_sign(F.col("prim_letreiro"), F.col("seg_letreiro"))
    return trusted.select(
        "codigo_linha", "circular", "sentido", route_sign.alias("letreiro")
    )


def refine_stops(trusted: DataFrame) -> DataFrame:
    """Return trusted stops unchanged, as they already match the warehouse schema."""
    return trusted


def refine_line_stops(trusted: DataFrame) -> DataFrame:
    """Drop the direction and address columns, keeping any resulting duplicate rows."""
    return trusted.drop("sentido", "endereco")
