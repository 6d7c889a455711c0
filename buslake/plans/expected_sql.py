"""Expected output of the jobs in `queries`, as DuckDB SQL over the same input tables."""

from buslake.functions.names import MONTH_NAMES
from buslake.operators import expected_sql as rules
from buslake.operators.expected_sql import (
    DOCUMENT,
    elements,
    select_valid_rows,
    local_time,
    search_hits,
)
from buslake.operators.gtfs import WEEKDAYS


def _empty_strings_to_null(hits_sql: str) -> str:
    return f"""(SELECT regexp_replace(json(hit), '([{{,]"[a-z]+":)""', '\\1null', 'g')::JSON AS hit
        FROM {hits_sql})"""


SWEPT_LINES = select_valid_rows(
    _empty_strings_to_null(search_hits("Linha/Buscar")),
    "hit.cl cl BIGINT",
    "hit.lc lc BOOLEAN",
    "hit.lt lt VARCHAR",
    "hit.tl tl INTEGER",
    "hit.sl sl INTEGER",
)


def _refined_lines(lines: str) -> str:
    return f"""
    SELECT cl AS codigo_linha, lc AS circular, sl AS sentido, concat_ws(',', lt, tl) AS letreiro
    FROM (SELECT DISTINCT cl, lc, nullif(lt, '') AS lt, tl, sl FROM {lines})"""


LINES_REFRESH = _refined_lines(f"({SWEPT_LINES})")
LINES_TO_REFINED = _refined_lines("bus_lines")

LINES_TO_RAW = f"""
    SELECT nullif(COLUMNS(*), '') AS "\\0" FROM (
        SELECT DISTINCT hit->>'cl' AS cl,
            CASE hit->'lc' WHEN 'true' THEN 'True' WHEN 'false' THEN 'False'
                ELSE hit->>'lc' END AS lc,
            hit->>'lt' AS lt, hit->>'sl' AS sl, hit->>'tl' AS tl, hit->>'tp' AS tp, hit->>'ts' AS ts
        FROM {search_hits("Linha/Buscar")})"""

_DISTINCT_STOPS = f"""(
    SELECT DISTINCT json_object(
        'cp', hit->'cp', 'np', hit->'np', 'ed', hit->'ed', 'py', hit->'py', 'px', hit->'px') AS hit
    FROM {search_hits("Parada/Buscar")})"""

STOPS_TO_RAW = f"""
    SELECT nullif(COLUMNS(*), '') AS "\\0" FROM (
        SELECT hit->>'cp' AS cp, hit->>'np' AS np, hit->>'ed' AS ed,
            regexp_replace(hit->>'py', '[.]0$', '') AS py,
            regexp_replace(hit->>'px', '[.]0$', '') AS px
        FROM {_DISTINCT_STOPS})"""

STOPS_REFRESH = select_valid_rows(
    _empty_strings_to_null(_DISTINCT_STOPS),
    "hit.cp codigo_parada BIGINT",
    "hit.np nome_parada VARCHAR",
    "hit.ed endereco_parada VARCHAR",
    "hit.py latitude DOUBLE",
    "hit.px longitude DOUBLE",
)

STOPS_TO_REFINED = """
    SELECT cp AS codigo_parada, nullif(np, '') AS nome_parada, nullif(ed, '') AS endereco_parada,
        py AS latitude, px AS longitude
    FROM bus_stops"""

_ANSWERED_STOPS = select_valid_rows(
    f"(FROM elements WHERE {rules.has_keys('stop', 'cp np ed py px')})",
    "stop.cp codigo_parada BIGINT",
    "stop.np nome_parada VARCHAR",
    "stop.ed endereco VARCHAR",
    "stop.py latitude DOUBLE",
    "stop.px longitude DOUBLE",
    kept="codigo_linha",
)

LINE_STOPS_TO_TRUSTED = f"""
    WITH answers AS (
        FROM api_responses WHERE endpoint = 'Parada/BuscarParadasPorLinha' AND attempt = 1
        QUALIFY row_number() OVER (PARTITION BY codigo_linha ORDER BY request_id DESC) = 1),
    elements AS (
        SELECT codigo_linha, unnest({elements(DOCUMENT)}) AS stop
        FROM answers WHERE http_status = 200)
    SELECT codigo_linha, sl AS sentido, codigo_parada, nullif(nome_parada, '') AS nome_parada,
        nullif(endereco, '') AS endereco, latitude, longitude
    FROM ({_ANSWERED_STOPS}) JOIN bus_lines ON cl = codigo_linha"""

LINE_STOPS_REFRESH = (
    f"SELECT * EXCLUDE (sentido, endereco) FROM ({LINE_STOPS_TO_TRUSTED})"
)

LINE_STOPS_TO_REFINED = """
    SELECT codigo_linha, codigo_parada, nullif(nome_parada, '') AS nome_parada, latitude, longitude
    FROM line_stops"""

_POSITION_POLLS = f"""(
    SELECT strftime({local_time("run_at")}, 'veiculos_posicao_%Y%m%d_%H%M.json') AS file_name,
        run_at, body
    FROM api_responses
    WHERE endpoint = 'Posicao' AND attempt = 1 AND http_status = 200 AND json_valid(body)
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY request_id DESC) = 1)"""


def day_columns(timestamp: str) -> str:
    """Return SQL for a timestamp's zero-padded local `ano`, `mes` and `dia` columns."""
    formats = (("ano", "%Y"), ("mes", "%m"), ("dia", "%d"))
    return ", ".join(
        f"strftime({local_time(timestamp)}, '{fmt}') AS {name}" for name, fmt in formats
    )


POSITIONS_TO_RAW = f"""
    SELECT file_name, {day_columns("run_at")}, strftime({local_time("run_at")}, '%H') AS hora,
        run_at AS captured_at, length(body) AS body_chars
    FROM {_POSITION_POLLS}"""

POSITIONS_TO_TRUSTED = rules.position_rows("position_files")
POSITIONS_POLL_TO_WAREHOUSE = rules.position_rows(_POSITION_POLLS)


def _consolidated_predictions(condition: str) -> str:
    return f"""
    answers AS (
        SELECT strftime({local_time("run_at")}, 'previsao_linha_consolidado_%Y%m%d_%H%M.json')
            AS file_name, codigo_linha, {DOCUMENT}->'$.ps' AS ps
        FROM api_responses WHERE endpoint = 'Previsao/Linha' AND attempt <= 3 AND http_status = 200
        QUALIFY row_number() OVER (
            PARTITION BY file_name, codigo_linha ORDER BY request_id DESC, attempt) = 1),
    entries AS (
        SELECT file_name, codigo_linha, ps,
            json_object('codigo_linha', codigo_linha, 'previsoes', ps) AS entry,
            row_number() OVER (PARTITION BY file_name ORDER BY row_no)::INTEGER AS entry_no
        FROM answers JOIN bus_lines ON cl = codigo_linha
        WHERE {condition} AND json_array_length(ps) > 0)"""


PREDICTIONS_TO_RAW = f"""
    WITH {_consolidated_predictions(rules.all_objects("ps"))}
    SELECT file_name, entry_no, codigo_linha, json_array_length(ps)::BIGINT AS stops,
        list_sum(list_transform({elements("ps")}, lambda s: len({elements("s->'$.vs'")})))::BIGINT
            AS vehicles
    FROM entries"""

PREDICTIONS_POLL_TO_WAREHOUSE = f"""
    WITH {_consolidated_predictions(rules.is_valid_stop_array("ps"))}, {rules.PREDICTED_VEHICLES}
    {rules.PREDICTION_ROWS}"""

PREDICTIONS_TO_TRUSTED = f"""
    WITH {rules.PREDICTION_ENTRIES}, {rules.PREDICTED_VEHICLES}
    SELECT *, {local_time("horario_localizacao")} AS horario_localizacao_local
    FROM ({rules.PREDICTION_ROWS})"""

COMPLETED_TITLES = f"""
    SELECT hit->>'title' AS title FROM {search_hits("todos")}
    WHERE {rules.typed_value("hit", "completed", "BOOLEAN")} AND coalesce(length(title), 0) <= 255"""

COMPACTED_DAYS = f"""
    SELECT {day_columns("captured_at")}, count(*) AS row_count,
        count(DISTINCT nome_arquivo) AS source_files, min(captured_at) AS first_poll,
        max(captured_at) AS last_poll
    FROM vehicle_positions GROUP BY ALL"""

VEHICLE_LAST_POSITION_UPSERT = f"""
    SELECT prefixo_veiculo, codigo_linha, horario_localizacao, captured_at, latitude_veiculo,
        longitude_veiculo
    FROM vehicle_positions
    WHERE {rules.has_valid_location()} AND prefixo_veiculo IS NOT NULL AND horario_localizacao IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY prefixo_veiculo
        ORDER BY horario_localizacao DESC, captured_at DESC, latitude_veiculo DESC,
            longitude_veiculo DESC, codigo_linha DESC NULLS LAST) = 1"""

_MONTHLY_CSV = r"'^Consolidado (\d\d)-[^-]+-(\d{4})\.csv$'"

RIDERSHIP_TO_REFINED = rf"""
    SELECT * EXCLUDE (file_name),
        nullif(regexp_extract(file_name, {_MONTHLY_CSV}, 2), '') AS ano,
        nullif(regexp_extract(file_name, {_MONTHLY_CSV}, 1), '') AS mes,
        regexp_replace(file_name, '\.csv$', '.parquet') AS nome_arquivo
    FROM ({rules.TYPED_RIDERSHIP})"""

WORKBOOK_MANIFEST = f"""
    WITH wanted AS (
        SELECT folder, '2024' AS ano, printf('%02d', month) AS mes,
            printf('Consolidado %02d-%s-2024.xls', month, {list(MONTH_NAMES)}[month]) AS file_name
        FROM (SELECT folder, unnest(range(1, 13)) AS month FROM ridership_files GROUP BY folder))
    SELECT folder, ano, mes, file_name,
        replace(concat_ws('/', 'https://files.example/passageiros', folder, file_name), ' ', '%20')
            AS url,
        count(file_id) AS versions, max(fetched_at) AS last_fetched_at
    FROM wanted LEFT JOIN ridership_files USING (folder, file_name) GROUP BY ALL"""


def _feed_file(file_name: str, columns: dict[str, str]) -> str:
    """Return SQL for a GTFS file's distinct valid records; `{}` is the raw field's placeholder."""
    fields = {name: f"f[{index}]" for index, name in enumerate(columns, 1)}
    values = {
        name: columns[name].replace("{}", field) for name, field in fields.items()
    }
    validity_checks = [
        f"({fields[name]} IS NULL OR {values[name]} IS NOT NULL)" for name in columns
    ]
    return f"""
    SELECT DISTINCT file_name, {", ".join(f"{values[name]} AS {name}" for name in columns)}
    FROM records
    WHERE file_name = '{file_name}' AND len(f) = {len(columns)}
        AND f[1] IS DISTINCT FROM '{next(iter(columns))}' AND {" AND ".join(validity_checks)}"""


_FLAG = "(CASE {} WHEN '1' THEN true WHEN '0' THEN false END)"
_INTEGER = (
    "(CASE WHEN regexp_full_match({}, '-?[0-9]+') THEN try_cast({} AS INTEGER) END)"
)
_AGENCIES = {
    f"agency_{name}": "{}" for name in ("id", "name", "url", "timezone", "lang")
}
_FARES = {
    "fare_id": "{}",
    "price": rules.parse_price("{}"),
    "currency_type": "{}",
    **dict.fromkeys(("payment_method", "transfers", "transfer_duration"), _INTEGER),
}

CALENDAR = _feed_file(
    "calendar.txt",
    {
        "service_id": "{}",
        **dict.fromkeys(WEEKDAYS, _FLAG),
        **dict.fromkeys(("start_date", "end_date"), rules.parse_compact_date("{}")),
    },
)

GTFS_FEED_INGEST = f"""
    WITH {rules.FEED_RECORDS}
    {_feed_file("agency.txt", _AGENCIES)}
    UNION ALL BY NAME {CALENDAR}
    UNION ALL BY NAME {_feed_file("fare_attributes.txt", _FARES)}"""


def _exceeds_max_speed(side: str) -> str:
    distance_m = rules.haversine_m(f"{side}(y) OVER w", f"{side}(x) OVER w", "y", "x")
    return f"{distance_m} * 3.6 / abs({rules.seconds(f'{side}(t) OVER w', 't')}) > 120"


CLEAN_VEHICLE_TRACKS = f"""
    WITH reports AS (
        SELECT prefixo_veiculo, horario_localizacao AS t, codigo_linha, latitude_veiculo AS y,
            longitude_veiculo AS x, captured_at, feed
        FROM (
            SELECT *, 'positions' AS feed FROM vehicle_positions
            UNION ALL BY NAME SELECT *, 'predictions' AS feed FROM arrival_predictions)
        WHERE {rules.has_valid_location()} AND prefixo_veiculo IS NOT NULL AND t <= captured_at),
    fixes AS (
        SELECT *, if(count(DISTINCT feed) OVER fix = 2, 'both', feed) AS feeds FROM reports
        WINDOW fix AS (PARTITION BY prefixo_veiculo, t)
        QUALIFY row_number() OVER (fix ORDER BY captured_at, y, x, codigo_linha NULLS LAST) = 1)
    SELECT prefixo_veiculo, t AS horario_localizacao, codigo_linha, y AS latitude_veiculo,
        x AS longitude_veiculo, captured_at AS first_seen, feeds
    FROM fixes WINDOW w AS (PARTITION BY prefixo_veiculo ORDER BY t)
    QUALIFY NOT coalesce({_exceeds_max_speed("lag")} AND {_exceeds_max_speed("lead")}, false)"""


def _service_time(timestamp: str) -> str:
    noon = "timezone('America/Sao_Paulo', service_date + INTERVAL 12 HOUR)"
    elapsed_s = f"(floor({rules.seconds(noon, timestamp)})::BIGINT + 43200)"
    return f"printf('%02d:%02d:%02d', {elapsed_s} // 3600, {elapsed_s} // 60 % 60, {elapsed_s} % 60)"


_TO_STOP = rules.haversine_m(
    "latitude_veiculo", "longitude_veiculo", "latitude", "longitude"
)

OBSERVED_TIMETABLE_EXPORT = f"""
    WITH sightings AS (
        SELECT prefixo_veiculo || '-' || trip_no AS trip_id, codigo_linha AS route_id,
            horario_localizacao AS t,
            first(codigo_parada ORDER BY {_TO_STOP}, codigo_parada) AS stop_id
        FROM ({rules.TRIPS})
        JOIN (FROM vehicle_positions WHERE {rules.has_valid_location()}) USING (prefixo_veiculo, codigo_linha)
        JOIN (FROM line_stops WHERE {rules.has_valid_location("latitude", "longitude")}) USING (codigo_linha)
        WHERE t BETWEEN started_at AND ended_at AND codigo_parada IS NOT NULL AND {_TO_STOP} <= 100
        GROUP BY ALL),
    marked AS (
        SELECT *, stop_id IS DISTINCT FROM lag(stop_id) OVER w AS arrives,
            {local_time("min(t) OVER w")}::DATE AS service_date
        FROM sightings WINDOW w AS (PARTITION BY trip_id ORDER BY t)),
    numbered AS (
        SELECT *, sum(arrives::INTEGER) OVER (PARTITION BY trip_id ORDER BY t)::INTEGER
            AS stop_sequence
        FROM marked QUALIFY sum(arrives::INTEGER) OVER (PARTITION BY trip_id) >= 2)
    SELECT trip_id, stop_sequence, route_id, stop_id, service_date,
        {_service_time("min(t)")} AS arrival_time, {_service_time("max(t)")} AS departure_time
    FROM numbered GROUP BY 1, 2, 3, 4, 5"""
