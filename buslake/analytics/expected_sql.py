"""DuckDB reference SQL giving the expected results of the reports in `queries` on the same tables.

These are brute-force implementations: full-partition windows, all-pairs joins, unbounded recursion.
"""

from buslake.operators import expected_sql as rules
from buslake.operators.expected_sql import (
    RIDERSHIP,
    SERVED_STOPS,
    WAITS,
    local_time,
    has_valid_location,
    haversine_m,
    seconds,
)
from buslake.operators.gtfs import WEEKDAYS
from buslake.plans.expected_sql import CALENDAR

_POLL_DATE = f"{local_time('captured_at')}::DATE"
_POLL_HOUR = f"hour({local_time('captured_at')})::INTEGER"
_IN_SERVICE = "codigo_linha IS NOT NULL AND prefixo_veiculo IS NOT NULL"


def _steps_cte(condition: str = "true") -> str:
    return f"""
    fixes AS (
        SELECT prefixo_veiculo, codigo_linha, horario_localizacao AS t, latitude_veiculo AS y,
            longitude_veiculo AS x
        FROM vehicle_positions
        WHERE {has_valid_location()} AND prefixo_veiculo IS NOT NULL AND t IS NOT NULL AND {condition}
        QUALIFY row_number() OVER (
            PARTITION BY prefixo_veiculo, t ORDER BY y, x, codigo_linha) = 1),
    steps AS (
        SELECT *, {seconds("t0", "t")} AS s, {haversine_m("y0", "x0", "y", "x")} AS m FROM (
            SELECT *, lag(t) OVER w AS t0, lag(y) OVER w AS y0, lag(x) OVER w AS x0,
                lag(codigo_linha) OVER w AS line0
            FROM fixes WINDOW w AS (PARTITION BY prefixo_veiculo ORDER BY t))
        WHERE t0 IS NOT NULL)"""


LINE_ACTIVITY_SUMMARY = f"""
    SELECT codigo_linha, count(*) AS readings, count(DISTINCT prefixo_veiculo) AS vehicles,
        count(*) FILTER (acessivel) AS accessible_readings
    FROM ({rules.position_rows("position_files")}) GROUP BY ALL"""

FLEET_BY_HOUR = f"""
    SELECT codigo_linha, service_date, local_hour, count(DISTINCT nome_arquivo) AS polls,
        count(DISTINCT prefixo_veiculo) AS vehicles, max(in_poll) AS peak_vehicles,
        count(DISTINCT prefixo_veiculo) FILTER (acessivel) AS accessible_vehicles,
        accessible_vehicles / vehicles AS accessible_share
    FROM (
        SELECT *, {_POLL_DATE} AS service_date, {_POLL_HOUR} AS local_hour,
            count(DISTINCT prefixo_veiculo)
                OVER (PARTITION BY codigo_linha, service_date, local_hour, nome_arquivo) AS in_poll
        FROM vehicle_positions WHERE {_IN_SERVICE})
    GROUP BY 1, 2, 3"""

EXACT_ACTIVE_VEHICLES = f"""
    SELECT ['line_day', 'line', 'day', 'all'][grouping(codigo_linha, service_date) + 1] AS scope,
        codigo_linha, service_date, count(*) AS readings,
        count(DISTINCT prefixo_veiculo) AS vehicles
    FROM (SELECT *, {_POLL_DATE} AS service_date FROM vehicle_positions WHERE {_IN_SERVICE})
    GROUP BY CUBE (codigo_linha, service_date)"""

VEHICLE_DAILY_DISTANCE = f"""
    WITH {_steps_cte()}
    SELECT prefixo_veiculo, {local_time("t")}::DATE AS service_date,
        count(*) FILTER (good) AS good_steps, count(*) FILTER (NOT good) AS dropped_steps,
        coalesce(sum(m) FILTER (good), 0) / 1000 AS km,
        coalesce(sum(s) FILTER (good), 0) / 3600 AS hours
    FROM (SELECT *, s <= 600 AND m / s * 3.6 <= 120 AS good FROM steps) GROUP BY 1, 2"""

LINE_SPEED_BY_HOUR = f"""
    WITH {_steps_cte("codigo_linha IS NOT NULL")}
    SELECT codigo_linha, hour({local_time("t")})::INTEGER AS local_hour, count(*) AS steps,
        sum(m) / sum(s) * 3.6 AS speed_kmh,
        sum(sum(m)) OVER line / sum(sum(s)) OVER line * 3.6 AS line_speed_kmh
    FROM steps WHERE codigo_linha = line0 AND s <= 600 AND m / s * 3.6 <= 120
    GROUP BY 1, 2 WINDOW line AS (PARTITION BY codigo_linha)"""

VEHICLE_TRIPS = rules.TRIPS

BUS_BUNCHING = f"""
    WITH sightings AS (
        SELECT codigo_linha, captured_at, prefixo_veiculo, latitude_veiculo AS y,
            longitude_veiculo AS x
        FROM vehicle_positions WHERE {has_valid_location()} AND {_IN_SERVICE}
        QUALIFY row_number() OVER (
            PARTITION BY codigo_linha, captured_at, prefixo_veiculo ORDER BY y, x) = 1)
    SELECT codigo_linha, {_POLL_DATE} AS service_date, count(*) AS sightings,
        count(*) FILTER (is_close) AS bunched, avg(is_close::INTEGER) AS bunched_share
    FROM (
        SELECT *, EXISTS (
            FROM sightings b WHERE a.codigo_linha = b.codigo_linha
                AND a.captured_at = b.captured_at AND a.prefixo_veiculo <> b.prefixo_veiculo
                AND {haversine_m("a.y", "a.x", "b.y", "b.x")} <= 200) AS is_close
        FROM sightings a)
    GROUP BY 1, 2"""

POSITION_DENSITY_GRID = f"""
    SELECT cell_y, cell_x, local_hour, count(*) AS readings,
        count(DISTINCT prefixo_veiculo) AS vehicles, count(DISTINCT codigo_linha) AS lines,
        first(codigo_linha ORDER BY codigo_linha IS NULL, on_line DESC, codigo_linha) AS top_line
    FROM (
        SELECT *, floor(latitude_veiculo * 100)::INTEGER AS cell_y,
            floor(longitude_veiculo * 100)::INTEGER AS cell_x, {_POLL_HOUR} AS local_hour,
            count(*) OVER (PARTITION BY cell_y, cell_x, local_hour, codigo_linha) AS on_line
        FROM vehicle_positions WHERE {has_valid_location()})
    GROUP BY 1, 2, 3"""

CONGESTION_ZONES = f"""
    WITH RECURSIVE {_steps_cte()},
    cells AS (
        SELECT floor(y0 * 250)::INTEGER AS cell_y, floor(x0 * 250)::INTEGER AS cell_x,
            count(*) FILTER (m / s * 3.6 < 10) AS slow_fixes
        FROM steps WHERE s <= 600 GROUP BY 1, 2
        HAVING slow_fixes >= 3 AND 2 * slow_fixes >= count(*)),
    reach AS (
        SELECT *, cell_y AS y, cell_x AS x FROM cells
        UNION
        SELECT r.cell_y, r.cell_x, r.slow_fixes, c.cell_y, c.cell_x
        FROM reach r JOIN cells c ON abs(c.cell_y - r.y) <= 1 AND abs(c.cell_x - r.x) <= 1)
    SELECT cell_y, cell_x, slow_fixes, min(y) AS zone_y, first(x ORDER BY y, x) AS zone_x,
        count(*) AS zone_cells
    FROM reach GROUP BY 1, 2, 3"""

NEAREST_STOP_MATCH = f"""
    WITH {_steps_cte()},
    near AS (
        SELECT prefixo_veiculo, t, cp, {haversine_m("y", "x", "py", "px")} AS distance_m
        FROM fixes JOIN bus_stops ON py BETWEEN y - 0.001 AND y + 0.001
        WHERE cp IS NOT NULL AND {has_valid_location("py", "px")} AND distance_m <= 100
        QUALIFY row_number() OVER (PARTITION BY prefixo_veiculo, t ORDER BY distance_m, cp) = 1)
    SELECT prefixo_veiculo, t AS horario_localizacao, cp AS codigo_parada, distance_m
    FROM fixes LEFT JOIN near USING (prefixo_veiculo, t)"""

STOP_HEADWAYS = f"""
    WITH sightings AS (
        SELECT DISTINCT codigo_linha, codigo_parada, prefixo_veiculo, horario_localizacao AS t
        FROM vehicle_positions JOIN line_stops USING (codigo_linha)
        WHERE {has_valid_location()} AND {has_valid_location("latitude", "longitude")}
            AND codigo_parada IS NOT NULL AND prefixo_veiculo IS NOT NULL AND t IS NOT NULL
            AND {haversine_m("latitude_veiculo", "longitude_veiculo", "latitude", "longitude")} <= 100),
    passages AS (
        FROM sightings
        WINDOW w AS (PARTITION BY codigo_linha, codigo_parada, prefixo_veiculo ORDER BY t)
        QUALIFY coalesce({seconds("lag(t) OVER w", "t")} > 600, true)),
    gaps AS (
        SELECT *, {seconds("lag(t) OVER w", "t")} AS gap FROM passages
        WINDOW w AS (PARTITION BY codigo_linha, codigo_parada ORDER BY t))
    SELECT codigo_linha, codigo_parada, count(*) AS passages,
        count(*) FILTER (gap <= 3600) AS headways, avg(gap) FILTER (gap <= 3600) AS mean_seconds,
        max(gap) FILTER (gap <= 3600) AS max_seconds
    FROM gaps GROUP BY 1, 2"""

STOP_SERVICE_SUMMARY = f"""
    WITH {SERVED_STOPS}
    SELECT cp AS codigo_parada, min(nullif(np, '')) AS nome_parada,
        count(DISTINCT codigo_linha) AS lines,
        count(DISTINCT codigo_linha) FILTER (cl IS NULL) AS unknown_lines,
        string_agg(DISTINCT sign, '|' ORDER BY sign) AS letreiros
    FROM bus_stops LEFT JOIN served ON cp = served.codigo_parada
    LEFT JOIN (SELECT cl, nullif(concat_ws(',', nullif(lt, ''), tl), '') AS sign FROM bus_lines)
        ON cl = codigo_linha
    WHERE cp IS NOT NULL GROUP BY cp"""

WALKING_TRANSFERS = f"""
    WITH {SERVED_STOPS},
    stops AS (
        SELECT cp, py, px,
            coalesce((SELECT list(codigo_linha) FROM served WHERE codigo_parada = cp), []) AS lines
        FROM bus_stops WHERE cp IS NOT NULL AND {has_valid_location("py", "px")}
        QUALIFY row_number() OVER (PARTITION BY cp ORDER BY py, px) = 1)
    SELECT a.cp AS from_stop, b.cp AS to_stop,
        {haversine_m("a.py", "a.px", "b.py", "b.px")} AS distance_m,
        len(b.lines) - len(list_intersect(a.lines, b.lines)) AS new_lines
    FROM stops a JOIN stops b ON b.py BETWEEN a.py - 0.003 AND a.py + 0.003
    WHERE a.cp <> b.cp AND distance_m <= 300"""

STOP_WAIT_TIMES = f"""
    WITH {WAITS}
    SELECT codigo_linha, codigo_parada, count(*) AS polls, avg(soonest) AS mean_wait,
        max(soonest) AS max_wait, count(accessible) AS accessible_polls,
        avg(accessible) AS mean_accessible_wait
    FROM (
        SELECT codigo_linha, codigo_parada, captured_at, min(wait) AS soonest,
            min(wait) FILTER (acessivel) AS accessible
        FROM waits WHERE codigo_linha IS NOT NULL AND codigo_parada IS NOT NULL GROUP BY 1, 2, 3)
    GROUP BY 1, 2"""

APPROX_WAIT_QUANTILES = f"""
    WITH {WAITS}
    SELECT codigo_linha, {_POLL_HOUR} AS local_hour, count(*) AS predictions,
        list(wait ORDER BY wait)[(50 * count(*) + 99) // 100] AS p50,
        list(wait ORDER BY wait)[(90 * count(*) + 99) // 100] AS p90,
        list(wait ORDER BY wait)[(99 * count(*) + 99) // 100] AS p99
    FROM waits WHERE codigo_linha IS NOT NULL GROUP BY 1, 2"""

_APPROACHES = f"""{WAITS},
    approaches AS (
        SELECT codigo_parada, codigo_linha, prefixo_veiculo, captured_at, min(wait) AS wait_minutes,
            min(arrives_at) AS arrives_at
        FROM waits WHERE {_IN_SERVICE} AND codigo_parada IS NOT NULL GROUP BY 1, 2, 3, 4)"""

NEXT_ARRIVALS_BOARD = f"""
    WITH {_APPROACHES}
    SELECT codigo_parada,
        row_number() OVER (
            PARTITION BY codigo_parada ORDER BY wait_minutes, codigo_linha, prefixo_veiculo
        )::INTEGER AS place,
        codigo_linha, prefixo_veiculo, captured_at, wait_minutes, arrives_at
    FROM (FROM approaches QUALIFY captured_at = max(captured_at) OVER (PARTITION BY codigo_parada))
    QUALIFY place <= 3"""

PREDICTION_DRIFT = f"""
    WITH {_APPROACHES},
    revisions AS (
        SELECT codigo_linha,
            ({seconds("lag(arrives_at) OVER w", "arrives_at")} / 60)::INTEGER AS drift
        FROM approaches
        WINDOW w AS (PARTITION BY codigo_linha, codigo_parada, prefixo_veiculo ORDER BY captured_at)
        QUALIFY {seconds("lag(captured_at) OVER w", "captured_at")} <= 300)
    SELECT codigo_linha, count(*) AS revisions, count(*) FILTER (drift > 0) AS later,
        count(*) FILTER (drift < 0) AS earlier, avg(abs(drift)) AS mean_abs_drift,
        max(abs(drift)) AS max_abs_drift
    FROM revisions GROUP BY 1"""


def observed_arrival_sql(within_s: int) -> str:
    """Build a subquery for the first time the vehicle in prediction `p` was observed at its stop."""
    vehicle_coords = ("v.latitude_veiculo", "v.longitude_veiculo")
    stop_coords = ("latitude_parada", "longitude_parada")
    return f"""(
        SELECT min(v.horario_localizacao) FROM vehicle_positions v
        WHERE v.codigo_linha = p.codigo_linha AND v.prefixo_veiculo = p.prefixo_veiculo
            AND {seconds("p.captured_at", "v.horario_localizacao")} BETWEEN 0 AND {within_s}
            AND {has_valid_location(*vehicle_coords)} AND {has_valid_location(*stop_coords)} AND {haversine_m(*vehicle_coords, *stop_coords)} <= 100)"""


PREDICTION_ACCURACY = f"""
    WITH {WAITS}
    SELECT codigo_linha, least(wait // 5 * 5, 30) AS horizon, count(*) AS predictions,
        count(late) AS matched, avg(late) AS mean_error, avg(abs(late)) AS mean_abs_error
    FROM (
        SELECT *, {seconds("arrives_at", observed_arrival_sql(3600))} AS late
        FROM waits p WHERE {_IN_SERVICE})
    GROUP BY 1, 2"""

RIDERSHIP_ROLLUP = f"""
    WITH {RIDERSHIP}
    SELECT (3 - bit_count(grouping(month_start, grupo, empresa)))::INTEGER AS depth, month_start,
        grupo, empresa, count(*) AS row_count, coalesce(sum(passpag), 0)::BIGINT AS passpag,
        coalesce(sum(passgra), 0)::BIGINT AS passgra, sum(passtot)::BIGINT AS passtot,
        coalesce(sum(passgra), 0) / nullif(sum(passtot), 0) AS free_share
    FROM ridership GROUP BY ROLLUP (month_start, grupo, empresa) HAVING count(*) > 0"""

RIDERSHIP_TOP_ROUTES = f"""
    WITH {RIDERSHIP}
    SELECT month_start, grupo,
        row_number() OVER (market ORDER BY sum(passtot) DESC, letreiro)::INTEGER AS place, letreiro,
        sum(passtot)::BIGINT AS passengers,
        sum(passtot) / nullif(sum(sum(passtot)) OVER market, 0) AS share
    FROM ridership WHERE letreiro IS NOT NULL GROUP BY month_start, grupo, letreiro
    WINDOW market AS (PARTITION BY month_start, grupo) QUALIFY place <= 10"""

_WEEKDAY_MEANS = ", ".join(
    f"avg(passengers) FILTER (isodow(service_date) = {day_number}) AS {day}"
    for day_number, day in enumerate(WEEKDAYS, 1)
)

RIDERSHIP_WEEKDAY_PROFILE = f"""
    WITH {RIDERSHIP} SELECT letreiro, count(*) AS days, {_WEEKDAY_MEANS} FROM daily GROUP BY 1"""

RIDERSHIP_MONTH_CHANGE = f"""
    WITH {RIDERSHIP},
    months AS (
        SELECT letreiro, month_start, sum(passtot)::BIGINT AS passengers
        FROM ridership WHERE letreiro IS NOT NULL GROUP BY 1, 2)
    SELECT m.*, p.passengers AS previous_passengers,
        (m.passengers - p.passengers) / nullif(p.passengers, 0) AS change_ratio,
        sum(m.passengers) OVER (
            PARTITION BY m.letreiro, year(m.month_start) ORDER BY m.month_start
        )::BIGINT AS year_to_date
    FROM months m LEFT JOIN months p
        ON p.letreiro = m.letreiro AND p.month_start = m.month_start - INTERVAL 1 MONTH"""

RIDERSHIP_ANOMALIES = f"""
    WITH {RIDERSHIP}
    SELECT *, CASE WHEN passengers < baseline THEN 'drop' ELSE 'surge' END AS kind FROM (
        SELECT d.*, median(p.passengers)::DOUBLE AS baseline
        FROM daily d JOIN daily p ON p.letreiro = d.letreiro
            AND d.service_date - p.service_date IN (7, 14, 21, 28, 35, 42, 49, 56)
        GROUP BY ALL HAVING count(*) >= 4)
    WHERE baseline > 0 AND (passengers < baseline / 2 OR passengers > baseline * 2)"""

PASSENGERS_PER_VEHICLE = f"""
    WITH {RIDERSHIP}
    SELECT *, passengers / vehicles AS per_vehicle FROM (
        SELECT replace(letreiro_completo, '-', '') AS letreiro, {_POLL_DATE} AS service_date,
            count(DISTINCT prefixo_veiculo) AS vehicles
        FROM vehicle_positions
        WHERE letreiro_completo IS NOT NULL AND prefixo_veiculo IS NOT NULL GROUP BY 1, 2
    ) LEFT JOIN daily USING (letreiro, service_date)"""

FARE_REVENUE_ESTIMATE = f"""
    WITH {RIDERSHIP}, {rules.FEED_RECORDS},
    fare AS (
        SELECT min({rules.parse_price("f[2]")}) FROM records
        WHERE file_name = 'fare_attributes.txt' AND f[1] = 'Comum')
    SELECT *, (paying * (FROM fare))::DECIMAL(28, 6) AS revenue,
        (free * (FROM fare))::DECIMAL(28, 6) AS waived
    FROM (
        SELECT month_start, empresa, coalesce(sum(passpag), 0)::BIGINT AS paying,
            coalesce(sum(passgra), 0)::BIGINT AS free
        FROM ridership GROUP BY 1, 2)"""

RIDERSHIP_BY_SERVICE = f"""
    WITH {RIDERSHIP}, {rules.FEED_RECORDS},
    dates AS (
        SELECT DISTINCT service_id, day::DATE AS data FROM (
            SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS day
            FROM ({CALENDAR}) WHERE COLUMNS(*) IS NOT NULL)
        WHERE [{", ".join(WEEKDAYS)}][isodow(day)])
    SELECT service_id, date_trunc('month', dates.data)::DATE AS month_start,
        count(DISTINCT dates.data) AS service_days, count(DISTINCT r.data) AS days_with_data,
        coalesce(sum(passtot), 0)::BIGINT AS passengers
    FROM dates LEFT JOIN ridership r ON r.data = dates.data GROUP BY 1, 2"""

_RIDES = f"""{SERVED_STOPS},
    links AS MATERIALIZED (
        SELECT DISTINCT a.codigo_parada AS node, b.codigo_parada AS target, 1 AS cost
        FROM served a JOIN served b USING (codigo_linha))"""


def _shortest_paths_cte(
    start: str, candidate_cost: str = "best.cost + links.cost"
) -> str:
    return f"""
    best(node, cost) USING KEY (node) AS (
        {start}
        UNION ALL
        SELECT target, min({candidate_cost})
        FROM best JOIN links USING (node) LEFT JOIN recurring.best known ON known.node = target
        WHERE known.cost IS NULL OR {candidate_cost} < known.cost GROUP BY target)"""


NETWORK_COMPONENTS = f"""
    WITH RECURSIVE {_RIDES}, {_shortest_paths_cte("SELECT DISTINCT node, node FROM links", "best.cost")},
    parts AS (
        SELECT cost, count(DISTINCT node) AS component_stops,
            count(DISTINCT codigo_linha) AS component_lines
        FROM best JOIN served ON node = codigo_parada GROUP BY cost)
    SELECT node AS codigo_parada, cost AS component, component_stops, component_lines
    FROM best JOIN parts USING (cost)"""

RIDES_FROM_HUB = f"""
    WITH RECURSIVE {_RIDES},
    hub AS (SELECT codigo_parada FROM served GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
    {_shortest_paths_cte("SELECT codigo_parada, 0 FROM hub")}
    SELECT DISTINCT codigo_parada, (FROM hub) AS hub, cost AS rides
    FROM served LEFT JOIN best ON node = codigo_parada"""

MINUTES_FROM_TERMINAL = f"""
    WITH RECURSIVE {_APPROACHES},
    links AS MATERIALIZED (
        SELECT a.codigo_parada AS node, b.codigo_parada AS target,
            list_sort(list(b.wait_minutes - a.wait_minutes))[(count(*) + 1) // 2] AS cost
        FROM approaches a JOIN approaches b USING (captured_at, codigo_linha, prefixo_veiculo)
        WHERE b.wait_minutes > a.wait_minutes GROUP BY 1, 2),
    terminals AS (
        SELECT DISTINCT cp FROM bus_stops
        WHERE cp IS NOT NULL AND lower(ltrim(np, ' ')) LIKE 'terminal%'),
    {_shortest_paths_cte("SELECT cp, 0::BIGINT FROM terminals")}
    SELECT node AS codigo_parada, cost AS minutes FROM best"""

_SCORES = ", ".join(f"""scores_{iteration + 1} AS MATERIALIZED (
        SELECT codigo_parada, count(*) AS lines, 0.15 / (FROM size) + 0.85 * sum(share) AS score
        FROM served JOIN (
            SELECT codigo_linha, sum(score / lines) / count(*) AS share
            FROM served JOIN scores_{iteration} USING (codigo_parada) GROUP BY 1
        ) USING (codigo_linha) GROUP BY 1)""" for iteration in range(20))

STOP_CENTRALITY = f"""
    WITH {SERVED_STOPS},
    size AS (SELECT count(DISTINCT codigo_parada) FROM served),
    scores_0 AS (
        SELECT codigo_parada, count(*) AS lines, 1 / (FROM size) AS score FROM served GROUP BY 1),
    {_SCORES}
    FROM scores_20"""

APPROX_SIMILAR_LINES = f"""
    WITH {SERVED_STOPS},
    sized AS (SELECT *, count(*) OVER (PARTITION BY codigo_linha) AS stops FROM served)
    SELECT a.codigo_linha AS line_a, b.codigo_linha AS line_b, count(*) AS shared_stops,
        count(*) / (a.stops + b.stops - count(*)) AS similarity
    FROM sized a JOIN sized b USING (codigo_parada) WHERE a.codigo_linha < b.codigo_linha
    GROUP BY 1, 2, a.stops, b.stops HAVING similarity >= 0.5"""
