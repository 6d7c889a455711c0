"""Parse the arrival prediction feed: each poll has one entry per line, with nested stops and vehicles.

Validation is lenient. A missing key yields a null column, and a stop without vehicles yields no
rows. A whole document is rejected only if its nested structure is malformed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buslake.functions import clock
from buslake.functions.json_values import is_object_array, is_given, build_object_schema
from buslake.operators import documents, screening
from buslake.operators.columns import with_columns_evaluated_once
from buslake.operators.screening import Field, target_names, source_names
from buslake.operators.skew import broadcast_if_small

# Mapping from the API's JSON keys to warehouse columns.
LINE_FIELD = Field("codigo_linha", "codigo_linha", screening.JSON_CODE)
STOP_FIELDS = (
    Field("cp", "codigo_parada", screening.JSON_CODE),
    Field("np", "nome_parada", screening.JSON_TEXT),
    Field("py", "latitude_parada", screening.JSON_NUMBER),
    Field("px", "longitude_parada", screening.JSON_NUMBER),
)
VEHICLE_FIELDS = (
    Field("p", "prefixo_veiculo", screening.JSON_CODE),
    Field("t", "horario_chegada", screening.JSON_CLOCK_TIME),
    Field("a", "acessivel", screening.JSON_BOOLEAN),
    Field("ta", "horario_localizacao", screening.JSON_INSTANT),
    Field("py", "latitude_veiculo", screening.JSON_NUMBER),
    Field("px", "longitude_veiculo", screening.JSON_NUMBER),
)
FIELDS = (LINE_FIELD, *STOP_FIELDS, *VEHICLE_FIELDS)
STOP_KEYS = source_names(STOP_FIELDS)
VEHICLE_KEYS = source_names(VEHICLE_FIELDS)

_VEHICLES_SCHEMA = f"array<{build_object_schema(VEHICLE_KEYS)}>"
_STOPS_SCHEMA = f"array<{build_object_schema(STOP_KEYS, vs=_VEHICLES_SCHEMA)}>"
_ENTRIES_SCHEMA = (
    f"array<{build_object_schema(['codigo_linha'], previsoes=_STOPS_SCHEMA)}>"
)


def _vehicles_well_formed(stops: Column) -> Column:
    """Check that every stop's `vs` is absent, null or an array of objects."""

    def is_well_formed(stop: Column) -> Column:
        return ~is_given(stop["vs"]) | is_object_array(
            stop["vs"].try_cast("array<struct<>>")
        )

    return F.forall(stops, is_well_formed)


def validate_responses(answers: DataFrame, check_vehicles: bool) -> DataFrame:
    """Return one response per line and poll (`file_name`) as a JSON `entry`, plus failed attempts.

    Successful responses are deduplicated to the first successful attempt of the latest request.
    With `check_vehicles`, a response with a malformed vehicle list is rejected here, which loses
    only one line; if stored, it would invalidate the whole poll.

    Bodies are parsed before the shuffle, so that one poll's work is spread across tasks. The
    entries are then repartitioned once by `hour`, for both deduplication and `consolidate`.
    """
    failed = F.col("failed")
    requests = documents.reject_failed_requests(answers).withColumn(
        "failed", F.isnotnull("reason")
    )
    attempts = requests.withColumn("body", F.when(~failed, F.col("body")))
    stops = F.col("_stops")
    well_formed = is_object_array(stops)
    if check_vehicles:
        well_formed &= _vehicles_well_formed(stops)
    no_stops = F.isnotnull("document") & F.isnull("document.ps")
    parsed = documents.parse_bodies(
        attempts, build_object_schema([], ps="array<variant>")
    )
    stop_maps = F.col("document.ps").try_cast("array<map<string, variant>>")
    with_stops = with_columns_evaluated_once(parsed, _stops=stop_maps)
    entries = documents.reject_malformed(with_stops, no_stops | well_formed).select(
        *("file_name", "codigo_linha", "run_at", "failed", "request_id", "attempt"),
        *(F.when(F.isnull("reason"), _entry(stops)).alias("entry"), "reason", "record"),
    )
    line_window = Window.partitionBy("hour", "file_name", "codigo_linha")
    row_num = F.row_number().over(
        line_window.orderBy(failed, F.desc("request_id"), "attempt")
    )
    return (
        documents.repartition_by_hour(entries)
        .withColumn("place", row_num)
        .filter(failed | (F.col("place") == 1))
        .select(
            "hour", "file_name", "codigo_linha", "run_at", "entry", "reason", "record"
        )
    )


def _entry(stops: Column) -> Column:
    """Build a line's JSON entry, setting the line code in every stop; null if it has no stops."""
    line_code_map = F.create_map(
        F.lit("codigo_linha"), F.col("codigo_linha").cast("variant")
    )

    def set_line_code(stop: Column) -> Column:
        return F.map_concat(
            F.map_filter(stop, lambda key, _: key != "codigo_linha"), line_code_map
        )

    entry = F.struct(
        "codigo_linha", F.transform(stops, set_line_code).alias("previsoes")
    )
    return F.when(F.size(stops) > 0, F.to_json(entry))


def consolidate(answers: DataFrame, lines: DataFrame) -> DataFrame:
    """Build one JSON array per poll, with an entry per matching row of the lines file, in file order.

    The `answers` output column counts the responses included in the array.
    """
    line_order = lines.select(F.col("cl").alias("codigo_linha"), "row_no")
    line_order = broadcast_if_small(line_order, line_order.count())
    sorted_entries = F.sort_array(F.collect_list(F.struct("row_no", "entry")))["entry"]
    entries = answers.filter(F.isnotnull("entry")).join(line_order, "codigo_linha")
    polls = documents.group_by_poll(entries).agg(
        F.min("run_at").alias("captured_at"),
        F.concat(F.lit("["), F.array_join(sorted_entries, ","), F.lit("]")).alias(
            "body"
        ),
        F.size(F.collect_set("codigo_linha")).alias("answers"),
    )
    return polls.drop("hour")


def summarize_entries(files: DataFrame) -> DataFrame:
    """Count the stops and vehicles in each entry of consolidated documents, numbering entries from 1."""
    schema = (
        "array<struct<codigo_linha: bigint, previsoes: array<struct<vs: variant>>>>"
    )
    parsed = documents.parse_bodies(files, schema).select("file_name", "document")
    vehicles = F.array_compact(
        F.col("entry.previsoes.vs").try_cast("array<array<variant>>")
    )
    return documents.explode_with_index(parsed, "document", "entry").select(
        "file_name",
        (F.col("entry_index") + 1).alias("entry_no"),
        "entry.codigo_linha",
        F.size("entry.previsoes").cast("bigint").alias("stops"),
        F.size(F.flatten(vehicles)).cast("bigint").alias("vehicles"),
    )


def screen_documents(files: DataFrame) -> DataFrame:
    """Parse raw files into `document`, rejecting those with a malformed nested structure."""

    def is_valid_stop(stop: Column) -> Column:
        return stop.isNotNull() & (stop["vs"].isNull() | is_object_array(stop["vs"]))

    def is_valid_entry(entry: Column) -> Column:
        stops = entry["previsoes"]
        return entry.isNotNull() & (stops.isNull() | F.forall(stops, is_valid_stop))

    def has_null_stops(entry: Column) -> Column:
        return F.map_contains_key(entry, "previsoes") & entry["previsoes"].isNull()

    # `previsoes` may be absent but not an explicit `null`. Both parse to null, so only in that
    # case is the body reparsed as maps to check for the key.
    entries = F.col("document")
    entry_maps = F.from_json("body", "array<map<string, string>>")
    no_null_stops = is_object_array(entries["previsoes"]) | ~F.exists(
        entry_maps, has_null_stops
    )
    parsed = documents.parse_bodies(files, _ENTRIES_SCHEMA)
    checked = with_columns_evaluated_once(
        parsed, _sound=F.forall(entries, is_valid_entry) & no_null_stops
    )
    return documents.reject_malformed(checked, F.col("_sound")).drop("body", "_sound")


def explode_entries(validated: DataFrame) -> DataFrame:
    """Explode to one row per entry, with its fields and `entry_index`. Empty files keep one row."""
    return (
        documents.explode_with_index(validated, "document", "entry")
        .select("*", "entry.*")
        .drop("entry")
    )


def explode_stops(entries: DataFrame) -> DataFrame:
    """Explode to one row per stop, with its fields and `stop_index`. Empty entries keep one row."""
    stops = documents.explode_with_index(entries, "previsoes", "stop")
    return stops.select("*", "stop.*").drop("stop")


def each_vehicle(stops: DataFrame) -> DataFrame:
    """Explode to one row per `vehicle`, with `vehicle_index`. Stops without vehicles keep one row."""
    return documents.explode_with_index(stops, "vs", "vehicle")


def flatten_predictions(files: DataFrame, *carried: str) -> DataFrame:
    """Flatten raw files into validated, typed rows, one per line, stop and vehicle, without a shuffle.

    The line code always comes from the entry, never from the copy inside a stop.
    """
    polls = screen_documents(documents.with_canonical_file_name(files, *carried))
    entries = screening.cast_and_validate(explode_entries(polls), [LINE_FIELD])
    stops = screening.cast_and_validate(explode_stops(entries), STOP_FIELDS)
    vehicles = each_vehicle(stops).filter(
        F.isnotnull("vehicle_index") | F.isnotnull("reason")
    )
    record = screening.to_json_record("codigo_linha", "codigo_parada", "vehicle")
    return screening.cast_and_validate(
        vehicles.select("*", "vehicle.*"), VEHICLE_FIELDS, record
    ).select(
        *target_names(FIELDS),
        "nome_arquivo",
        clock.wall_time("horario_localizacao").alias("horario_localizacao_local"),
        "captured_at",
        *carried,
        "reason",
        "record",
    )
