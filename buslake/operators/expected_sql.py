"""DuckDB SQL fragments for the shared cleaning rules, used to build expected query results.

This reference implementation favours clarity over speed. It implements each rule independently of
the Spark code so that the tests can compare the two.
"""


def local_time(timestamp: str) -> str:
    """Return SQL that converts a timestamp to local wall-clock time."""
    return f"timezone('America/Sao_Paulo', {timestamp})"


def seconds(start: str, end: str) -> str:
    """Return SQL for the number of seconds between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def has_valid_location(
    latitude: str = "latitude_veiculo", longitude: str = "longitude_veiculo"
) -> str:
    """Return a predicate checking that coordinates are in range and not (0, 0)."""
    return f"""({latitude} BETWEEN -90 AND 90 AND {longitude} BETWEEN -180 AND 180
        AND NOT ({latitude} = 0 AND {longitude} = 0))"""


def haversine_m(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return SQL for the haversine distance in metres."""
    return f"""(2 * 6371000 * asin(sqrt(least(1, greatest(0, pow(sin(radians({lat2} - {lat1}) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))))"""


def is_clock_time(text: str) -> str:
    """Return a predicate checking that text is a valid HH:mm time."""
    return f"regexp_full_match({text}, '([01][0-9]|2[0-3]):[0-5][0-9]')"


def count(text: str) -> str:
    """Return SQL that parses a passenger count, yielding null if invalid."""
    return rf"""(CASE WHEN regexp_full_match({text}, '-?[0-9]+(\.0)?')
        THEN try_cast(split_part({text}, '.', 1) AS INTEGER) END)"""


def elements(array: str) -> str:
    """Return SQL that converts a JSON array to a list of JSON values (empty for non-arrays)."""
    return f"if(json_type({array}) = 'ARRAY', json_extract({array}, '$[*]'), [])"


def has_keys(value: str, keys: str) -> str:
    """Return a predicate checking that a JSON value is an object with all the space-separated keys."""
    return f"(json_type({value}) = 'OBJECT' AND list_has_all(json_keys({value}), {keys.split()}))"


def typed_value(json_object: str, key: str, sql_type: str) -> str:
    """Return SQL that extracts `key` as `sql_type`, yielding null if it is missing or invalid."""
    text = f"({json_object}->>'$.{key}')"
    json_type = f"json_type({json_object}, '$.{key}')"
    if sql_type == "VARCHAR":
        return text
    if sql_type == "TIME":
        return f"(CASE WHEN {is_clock_time(text)} THEN {text} || ':00' END)"
    timestamp_pattern = (
        r"\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)"
    )
    matches_type = {
        "BOOLEAN": f"{json_type} = 'BOOLEAN'",
        "DOUBLE": f"{json_type} IN ('DOUBLE', 'BIGINT', 'UBIGINT')",
        "TIMESTAMPTZ": f"regexp_full_match({text}, '{timestamp_pattern}')",
    }.get(sql_type, f"regexp_full_match({text}, '-?[0-9]+')")
    if sql_type == "TIMESTAMPTZ":
        text = rf"regexp_replace({text}, '(T..:..)([Z+-])', '\1:00\2')"
    return f"(CASE WHEN {matches_type} THEN try_cast({text} AS {sql_type}) END)"


def select_valid_rows(source: str, *column_specs: str, kept: str = "") -> str:
    """Return a query for rows whose non-null values all cast. Specs have the form `object.key name TYPE`."""
    projections, conditions = [], []
    for spec in column_specs:
        path, name, sql_type = spec.split()
        json_object, key = path.split(".")
        cast_expr = typed_value(json_object, key, sql_type)
        projections.append(f"{cast_expr} AS {name}")
        conditions.append(
            f"(({json_object}->>'$.{key}') IS NULL OR {cast_expr} IS NOT NULL)"
        )
    return f"SELECT {', '.join(projections)}, {kept} FROM {source} WHERE {' AND '.join(conditions)}"


DOCUMENT = "(CASE WHEN json_valid(body) THEN body END)::JSON"


def search_hits(endpoint: str) -> str:
    """Return a subquery with one `hit` per object in an endpoint's successful first attempts."""
    return f"""(SELECT hit FROM (
        SELECT unnest({elements(DOCUMENT)}) AS hit FROM api_responses
        WHERE endpoint = '{endpoint}' AND attempt = 1 AND http_status = 200
    ) WHERE json_type(hit) = 'OBJECT')"""


def position_vehicles(source: str) -> str:
    """Return CTEs for `files`, with a `valid` flag, and the `lines` and `vehicles` of valid files."""
    is_complete_line = (
        f"{has_keys('x', 'c cl sl lt0 lt1 qv vs')} AND json_type(x, '$.vs') = 'ARRAY'"
    )
    lines = elements("doc->'$.l'")
    vehicles = elements("line->'$.vs'")
    return f"""
    files AS (
        SELECT file_name, doc, coalesce({has_keys("doc", "hr l")}
            AND json_type(doc, '$.l') = 'ARRAY'
            AND len(list_filter({lines}, lambda x: {is_complete_line})) = len({lines}), false) AS valid
        FROM (SELECT file_name, {DOCUMENT} AS doc FROM {source})),
    lines AS (
        SELECT file_name, json_object('hr', doc->'$.hr') AS poll, unnest({lines}) AS line,
            generate_subscripts({lines}, 1) AS line_no
        FROM files WHERE valid),
    vehicles AS (
        SELECT *, coalesce({has_keys("vehicle", "p a ta py px")}, false) AS complete FROM (
            SELECT *, unnest({vehicles}) AS vehicle,
                generate_subscripts({vehicles}, 1) AS vehicle_no
            FROM lines))"""


def position_rows(source: str) -> str:
    """Return a query that flattens position documents into typed rows."""
    query = select_valid_rows(
        "(FROM vehicles WHERE complete)",
        "poll.hr horario_referencia TIME",
        "line.c letreiro_completo VARCHAR",
        "line.cl codigo_linha BIGINT",
        "line.sl sentido_operacao INTEGER",
        "line.lt0 letreiro_destino VARCHAR",
        "line.lt1 letreiro_origem VARCHAR",
        "line.qv quantidade_veiculos INTEGER",
        "vehicle.p prefixo_veiculo BIGINT",
        "vehicle.a acessivel BOOLEAN",
        "vehicle.ta horario_localizacao TIMESTAMPTZ",
        "vehicle.py latitude_veiculo DOUBLE",
        "vehicle.px longitude_veiculo DOUBLE",
        kept=r"regexp_replace(file_name, '\.json$', '.parquet') AS nome_arquivo",
    )
    return f"WITH {position_vehicles(source)} {query}"


def all_objects(array: str, condition: str = "true", name: str = "x") -> str:
    """Return a predicate checking that a JSON value is an array of objects that all meet `condition`."""
    items = elements(array)
    matching_items = f"list_filter({items}, lambda {name}: json_type({name}) = 'OBJECT' AND {condition})"
    return f"coalesce(json_type({array}) = 'ARRAY' AND len({matching_items}) = len({items}), false)"


def is_valid_stop_array(array: str) -> str:
    """Return a predicate checking that a JSON value is an array of stops with valid vehicle lists."""
    has_valid_vehicles = all_objects("s->'$.vs'", name="v")
    has_no_vehicles = "coalesce(json_type(s, '$.vs'), 'NULL') = 'NULL'"
    return all_objects(array, f"({has_no_vehicles} OR {has_valid_vehicles})", "s")


_STOPS = elements("entry->'$.previsoes'")
_VEHICLES = elements("stop->'$.vs'")
_IS_VALID_ENTRY = f"""(json_type(e, '$.previsoes') IS NULL OR {is_valid_stop_array("e->'$.previsoes'")})"""

PREDICTION_ENTRIES = f"""
    files AS (
        SELECT file_name, doc, {all_objects("doc", _IS_VALID_ENTRY, "e")} AS valid
        FROM (SELECT file_name, {DOCUMENT} AS doc FROM prediction_files)),
    entries AS (
        SELECT file_name, unnest({elements("doc")}) AS entry,
            generate_subscripts({elements("doc")}, 1) AS entry_no
        FROM files WHERE valid)"""

PREDICTED_VEHICLES = f"""
    stops AS (
        SELECT file_name, entry_no, json_object('codigo_linha', entry->'$.codigo_linha') AS line,
            unnest({_STOPS}) AS stop, generate_subscripts({_STOPS}, 1) AS stop_no
        FROM entries),
    vehicles AS (
        SELECT *, unnest({_VEHICLES}) AS vehicle, generate_subscripts({_VEHICLES}, 1) AS vehicle_no
        FROM stops)"""

PREDICTION_ROWS = select_valid_rows(
    "vehicles",
    "line.codigo_linha codigo_linha BIGINT",
    "stop.cp codigo_parada BIGINT",
    "stop.np nome_parada VARCHAR",
    "stop.py latitude_parada DOUBLE",
    "stop.px longitude_parada DOUBLE",
    "vehicle.p prefixo_veiculo BIGINT",
    "vehicle.t horario_chegada TIME",
    "vehicle.a acessivel BOOLEAN",
    "vehicle.ta horario_localizacao TIMESTAMPTZ",
    "vehicle.py latitude_veiculo DOUBLE",
    "vehicle.px longitude_veiculo DOUBLE",
    kept=r"regexp_replace(file_name, '\.json$', '.parquet') AS nome_arquivo",
)

SERVICE_DATE = r"""(CASE WHEN regexp_full_match(data_servico, '\d\d/\d\d/\d{4}')
    THEN try_strptime(data_servico, '%d/%m/%Y')::DATE END)"""

COUNT_COLUMNS = (
    "passageiros_pagantes",
    "passageiros_com_gratuidade",
    "tot_passageiros_transportados",
)

TYPED_RIDERSHIP = f"""
    SELECT {SERVICE_DATE} AS data, grupo, lote, empresa, linha,
        {count(COUNT_COLUMNS[0])} AS passpag, {count(COUNT_COLUMNS[1])} AS passgra,
        {count(COUNT_COLUMNS[2])} AS passtot, left(linha, 6) AS letreiro, file_name
    FROM ridership_rows
    WHERE {" AND ".join(f"({name} IS NULL OR {count(name)} IS NOT NULL)" for name in COUNT_COLUMNS)}
        AND coalesce(length(lote), 0) <= 50
        AND coalesce(greatest(length(grupo), length(empresa), length(linha)), 0) <= 100"""

RIDERSHIP = f"""
    ridership AS (
        SELECT *, date_trunc('month', data)::DATE AS month_start FROM ({TYPED_RIDERSHIP})
        WHERE data IS NOT NULL AND passtot IS NOT NULL),
    daily AS (
        SELECT letreiro, data AS service_date, sum(passtot)::BIGINT AS passengers
        FROM ridership WHERE letreiro IS NOT NULL GROUP BY ALL)"""

WAITS = f"""
    waits AS (
        SELECT *, date_trunc('minute', captured_at) + to_minutes(wait) AS arrives_at FROM (
            SELECT *, (
                (try_cast(horario_chegada[1:2] AS INTEGER) - hour({local_time("captured_at")})) * 60
                + try_cast(horario_chegada[4:5] AS INTEGER) - minute({local_time("captured_at")}) + 1440
            )::INTEGER % 1440 AS wait
            FROM arrival_predictions WHERE {is_clock_time("horario_chegada")})
        WHERE wait < 720)"""

SERVED_STOPS = """
    served AS (
        SELECT DISTINCT codigo_linha, codigo_parada FROM line_stops
        WHERE codigo_linha IS NOT NULL AND codigo_parada IS NOT NULL)"""

FEED_RECORDS = """
    records AS (
        SELECT file_name, list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda x: nullif(CASE WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
        ) AS f
        FROM gtfs_text
        WHERE line_text <> '' AND NOT regexp_matches(line_text, '^(<{7}|={7}|>{7})'))"""


def parse_price(text: str) -> str:
    """Return SQL that parses a decimal price, yielding null if invalid."""
    return rf"""(CASE WHEN regexp_full_match({text}, '[-+]?(\d+\.?\d*|\.\d+)')
        THEN try_cast({text} AS DECIMAL(12, 6)) END)"""


def parse_compact_date(text: str) -> str:
    """Return SQL that parses a yyyyMMdd date, yielding null if invalid."""
    return rf"""(CASE WHEN regexp_full_match({text}, '\d{{8}}')
        THEN try_strptime({text}, '%Y%m%d')::DATE END)"""


TRIPS = f"""
    WITH fixes AS (
        SELECT prefixo_veiculo, horario_localizacao AS t, min(codigo_linha) AS codigo_linha
        FROM vehicle_positions
        WHERE codigo_linha IS NOT NULL AND prefixo_veiculo IS NOT NULL AND t IS NOT NULL
        GROUP BY 1, 2),
    marked AS (
        SELECT *, coalesce(codigo_linha <> lag(codigo_linha) OVER w
            OR {seconds("lag(t) OVER w", "t")} > 600, true) AS starts
        FROM fixes WINDOW w AS (PARTITION BY prefixo_veiculo ORDER BY t)),
    trips AS (
        SELECT prefixo_veiculo, trip_no, codigo_linha, min(t) AS started_at, max(t) AS ended_at,
            count(*) AS fixes
        FROM (
            SELECT *, sum(starts::INTEGER) OVER (PARTITION BY prefixo_veiculo ORDER BY t)::INTEGER
                AS trip_no
            FROM marked)
        GROUP BY ALL)
    SELECT *, {seconds("lag(ended_at) OVER w", "started_at")} AS pause_seconds
    FROM trips WINDOW w AS (PARTITION BY prefixo_veiculo ORDER BY trip_no)"""
