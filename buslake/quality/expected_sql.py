"""Reference DuckDB SQL for the expected results of the audits in `queries`, over the same tables."""

from buslake.operators import expected_sql as rules
from buslake.operators.expected_sql import (
    COUNT_COLUMNS,
    DOCUMENT,
    count,
    elements,
    local_time,
    typed_value,
)
from buslake.plans.expected_sql import SWEPT_LINES


def _build_audit_sql(vehicles: str, /, **counts: str) -> str:
    count_exprs = ", ".join(
        f"if(valid, (SELECT count(*) FROM {filtered_source} AND file_name = f.file_name), NULL) AS {name}"
        for name, filtered_source in counts.items()
    )
    return f"""
    SELECT file_name,
        CASE WHEN doc IS NULL THEN 'bad_json' WHEN NOT valid THEN 'bad_structure'
            WHEN {vehicles} = 0 THEN 'empty' ELSE 'ok' END AS outcome, {", ".join(counts)}
    FROM (SELECT f.*, {count_exprs} FROM files f)"""


POSITION_FILE_AUDIT = f"WITH {rules.position_vehicles('position_files')}" + _build_audit_sql(
    "complete_vehicles",
    lines="lines WHERE true",
    complete_vehicles="vehicles WHERE complete",
    incomplete_vehicles="vehicles WHERE NOT complete",
    miscounted_lines=f"lines WHERE {typed_value('line', 'qv', 'DOUBLE')} <> len(line->'$.vs[*]')",
)

POSITION_VEHICLE_REJECTS = f"""
    WITH {rules.position_vehicles("position_files")}
    SELECT file_name, line_no::INTEGER AS line_no, vehicle_no::INTEGER AS vehicle_no,
        CASE WHEN json_type(vehicle) = 'OBJECT' THEN 'missing_key' ELSE 'not_object' END AS reason,
        CASE WHEN json_type(vehicle) = 'OBJECT' THEN array_to_string(list_filter(
            ['p', 'a', 'ta', 'py', 'px'], lambda key: NOT list_contains(json_keys(vehicle), key)
        ), ',') END AS missing_keys
    FROM vehicles WHERE NOT complete"""

_PREDICTIONS = f"WITH {rules.PREDICTION_ENTRIES}, {rules.PREDICTED_VEHICLES}"
_PARTIAL = " OR ".join(
    f"(vehicle->>'{key}') IS NULL" for key in ("p", "t", "a", "ta", "py", "px")
)

PREDICTION_FILE_AUDIT = _PREDICTIONS + _build_audit_sql(
    "vehicles",
    entries="entries WHERE true",
    stops="stops WHERE true",
    stops_without_vehicles="stops WHERE coalesce(json_array_length(stop, '$.vs'), 0) = 0",
    vehicles="vehicles WHERE true",
    partial_vehicles=f"vehicles WHERE ({_PARTIAL})",
)

PREDICTION_PREVIEW = f"""{_PREDICTIONS}
    SELECT file_name,
        row_number() OVER (PARTITION BY file_name ORDER BY entry_no, stop_no, vehicle_no)::INTEGER
            AS row_no,
        line->>'codigo_linha' AS codigo_linha, stop->>'cp' AS codigo_parada,
        vehicle->>'p' AS prefixo_veiculo, vehicle->>'t' AS horario_chegada
    FROM vehicles QUALIFY row_no <= 3"""

FETCH_OUTCOMES = """
    SELECT request_id, endpoint, attempt AS attempts, http_status,
        CASE WHEN success THEN 'ok' WHEN http_status IS NULL THEN 'connection_error'
            WHEN http_status = 200 THEN 'login_refused' ELSE 'http_error' END AS outcome
    FROM (
        SELECT *, coalesce(
            http_status = 200 AND (endpoint <> 'Login/Autenticar' OR body = 'true'), false
        ) AS success
        FROM api_responses
        WHERE attempt BETWEEN 1 AND CASE endpoint WHEN 'Previsao/Linha' THEN 3 ELSE 1 END)
    QUALIFY row_number() OVER (
        PARTITION BY request_id
        ORDER BY success DESC, CASE WHEN success THEN attempt ELSE -attempt END) = 1"""

SEARCH_TERM_COUNTS = f"""
    WITH answers AS (
        SELECT endpoint, search_term, CASE WHEN http_status = 200 THEN {DOCUMENT} END AS doc
        FROM api_responses WHERE endpoint IN ('Linha/Buscar', 'Parada/Buscar') AND attempt = 1),
    hits AS (
        SELECT endpoint, search_term, CASE endpoint
            WHEN 'Linha/Buscar' THEN {typed_value("hit", "cl", "BIGINT")}
            ELSE {typed_value("hit", "cp", "BIGINT")} END AS code
        FROM (SELECT *, unnest({elements("doc")}) AS hit FROM answers)
        WHERE json_type(hit) = 'OBJECT'),
    found AS (
        SELECT endpoint, search_term, count(*) AS hits, count(DISTINCT code) AS codes,
            count(DISTINCT code) FILTER (NOT EXISTS (
                FROM hits other WHERE other.endpoint = h.endpoint AND other.code = h.code
                    AND other.search_term IS DISTINCT FROM h.search_term)) AS only_here
        FROM hits h GROUP BY endpoint, search_term)
    SELECT a.endpoint, a.search_term, count(*) AS requests,
        count(*) FILTER (json_type(doc) IS DISTINCT FROM 'ARRAY') AS failed,
        coalesce(max(hits), 0) AS hits, coalesce(max(codes), 0) AS codes,
        coalesce(max(only_here), 0) AS only_here
    FROM answers a LEFT JOIN found f
        ON a.endpoint = f.endpoint AND a.search_term IS NOT DISTINCT FROM f.search_term
    GROUP BY a.endpoint, a.search_term"""

LINE_CATALOGUE_CHANGES = f"""
    WITH before AS (
        SELECT cl, list_sort(list(DISTINCT (lc, nullif(lt, ''), tl, sl))) AS versions
        FROM bus_lines GROUP BY cl),
    after AS (
        SELECT cl, list_sort(list(DISTINCT (lc, lt, tl, sl))) AS versions
        FROM ({SWEPT_LINES}) GROUP BY cl)
    SELECT cl AS codigo_linha,
        CASE WHEN b.versions IS NULL THEN 'added' WHEN a.versions IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
        coalesce(len(b.versions), 0) AS old_versions, coalesce(len(a.versions), 0) AS new_versions
    FROM before b FULL JOIN after a USING (cl)
    WHERE cl IS NOT NULL AND a.versions IS DISTINCT FROM b.versions"""

_DATA_FILES = r"""
    data_files AS (
        SELECT *, parts[1] AS layer, parts[2] AS dataset, parts[-1] AS name
        FROM (SELECT *, string_split(object_key, '/') AS parts FROM lake_objects)
        WHERE regexp_matches(parts[-1], '\.(json|parquet)$') AND parts[-1][1] NOT IN ('.', '_'))"""

_PARTITIONS = ", ".join(
    f"split_part(list_filter(parts, lambda p: regexp_full_match(p, '{name}=[0-9]+'))[1], '=', 2)"
    f" AS {name}"
    for name in ("ano", "mes", "dia", "hora")
)

LAKE_INVENTORY = f"""
    WITH {_DATA_FILES}
    SELECT layer, dataset, {_PARTITIONS}, count(*) AS files, sum(size_bytes)::BIGINT AS total_bytes,
        count(*) FILTER (size_bytes = 0) AS empty_files, max(modified_at) AS last_modified
    FROM data_files GROUP BY ALL"""

UNPROCESSED_FILES = rf"""
    WITH {_DATA_FILES},
    known AS (
        SELECT *, regexp_replace(name, '\.json$', '.parquet') AS nome_arquivo FROM data_files),
    due AS (
        SELECT *, CASE layer WHEN 'raw' THEN 'trusted' ELSE 'refined' END AS target
        FROM known WHERE layer IN ('raw', 'trusted'))
    SELECT 'to_' || target AS stage, dataset, nome_arquivo, min(object_key) AS source_key,
        min(modified_at) AS waiting_since
    FROM due WHERE NOT EXISTS (
        FROM known WHERE known.layer = due.target AND known.dataset = due.dataset
            AND known.nome_arquivo = due.nome_arquivo)
    GROUP BY ALL"""

PARTITION_KEY_REPAIR = rf"""
    WITH {_DATA_FILES},
    planned AS (
        SELECT *, printf('%s/%s/ano=%s/mes=%s/dia=%s/%s',
            layer, dataset, name[-21:-18], name[-17:-16], name[-15:-14], name) AS target_key
        FROM data_files
        WHERE layer IN ('trusted', 'refined')
            AND regexp_matches(name, '_\d{{8}}_\d{{4}}\.parquet$'))
    SELECT object_key, target_key,
        CASE WHEN target_key NOT IN (SELECT object_key FROM lake_objects)
            AND row_number() OVER (
                PARTITION BY target_key ORDER BY modified_at DESC, object_key) = 1
        THEN 'move' ELSE 'duplicate' END AS action
    FROM planned WHERE object_key <> target_key"""

_REFUSALS = [
    *[(name, f"{count(name)} IS NULL", "not_integer") for name in COUNT_COLUMNS],
    *[
        (name, f"length({name}) > 100", "too_long")
        for name in ("grupo", "empresa", "linha")
    ],
    ("lote", "length(lote) > 50", "too_long"),
]

RIDERSHIP_REJECTS = " UNION ALL ".join(
    f"""SELECT file_name, data_servico, linha, '{name}' AS column_name, {name} AS bad_value,
        '{reason}' AS reason
    FROM ridership_rows WHERE {name} IS NOT NULL AND {reject_condition}"""
    for name, reject_condition, reason in _REFUSALS
)

RIDERSHIP_QUALITY_REPORT = rf"""
    SELECT file_name, count(*) AS row_count, count(*) - count(DISTINCT whole) AS repeated_rows,
        count(*) FILTER (date IS NULL) AS bad_dates,
        count(*) FILTER (regexp_full_match(file_name, 'Consolidado \d\d-[^-]+-\d{{4}}\.csv')
            AND strftime(date, '%m%Y') <> file_name[13:14] || file_name[-8:-5]) AS other_month,
        count(*) FILTER (excess > 0) AS total_above, count(*) FILTER (excess < 0) AS total_below,
        coalesce(sum(excess), 0)::BIGINT AS unexplained
    FROM (
        SELECT file_name, r AS whole, {rules.SERVICE_DATE} AS date,
            {count(COUNT_COLUMNS[2])}::BIGINT - {count(COUNT_COLUMNS[0])}
                - {count(COUNT_COLUMNS[1])} AS excess
        FROM ridership_rows r)
    GROUP BY file_name"""

_CODES = [
    ("vehicle_positions", "codigo_linha", "bus_lines", "cl"),
    ("arrival_predictions", "codigo_linha", "bus_lines", "cl"),
    ("line_stops", "codigo_linha", "bus_lines", "cl"),
    ("arrival_predictions", "codigo_parada", "bus_stops", "cp"),
    ("line_stops", "codigo_parada", "bus_stops", "cp"),
]

ORPHAN_REFERENCES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS code,
        count(*) AS row_count
    FROM {table} ANTI JOIN {catalogue} ON {column} = {key}
    WHERE {column} IS NOT NULL GROUP BY {column}"""
    for table, column, catalogue, key in _CODES
)

FEED_FRESHNESS = f"""
    SELECT codigo_linha, {local_time("captured_at")}::DATE AS service_date, count(*) AS readings,
        count(*) - count(lag) AS no_time, count(*) FILTER (lag < 0) AS future,
        count(*) FILTER (lag > 300) AS stale,
        list(lag ORDER BY lag NULLS LAST)[(count(lag) + 1) // 2] AS median_lag,
        list(lag ORDER BY lag NULLS LAST)[(95 * count(lag) + 99) // 100] AS p95_lag,
        count(fix) - count(DISTINCT fix) AS repeated_fixes
    FROM (
        SELECT *, {rules.seconds("horario_localizacao", "captured_at")} AS lag,
            prefixo_veiculo || ' ' || horario_localizacao AS fix
        FROM vehicle_positions)
    GROUP BY 1, 2"""

POLL_GAPS = """
    WITH slots AS (
        SELECT 'positions' AS feed, floor(epoch(captured_at) / 120)::BIGINT AS slot
        FROM vehicle_positions
        UNION
        SELECT 'predictions', floor(epoch(captured_at) / 120)::BIGINT FROM arrival_predictions)
    SELECT feed, to_timestamp((before + 1) * 120) AS gap_start, to_timestamp(slot * 120) AS gap_end,
        slot - before - 1 AS missed_polls
    FROM (SELECT *, lag(slot) OVER (PARTITION BY feed ORDER BY slot) AS before FROM slots)
    WHERE slot - before > 1"""

ROUTE_SIGN_CROSSWALK = """
    SELECT upper(regexp_replace(sign, '[^A-Za-z0-9]', '', 'g')) AS route_key,
        count(*) FILTER (source = 1) AS catalogue_count,
        count(*) FILTER (source = 2) AS position_count,
        count(*) FILTER (source = 3) AS ridership_count, count(DISTINCT source) = 3 AS in_all
    FROM (
        SELECT concat(lt, tl) AS sign, 1 AS source FROM bus_lines
        UNION ALL SELECT letreiro_completo, 2 FROM vehicle_positions
        UNION ALL SELECT left(linha, 6), 3 FROM ridership_rows)
    WHERE route_key <> '' GROUP BY route_key"""
