"""Parse the vehicle position feed: one document per poll, with vehicles nested under lines.

Validation is strict. A key missing from the document or from any line rejects the whole file, and a
key missing from a vehicle rejects that vehicle. A key with a `null` value counts as present.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buslake.functions.json_values import build_object_schema
from buslake.operators import documents, screening
from buslake.operators.screening import Field, target_names, source_names

# Mappings from the API's JSON keys to warehouse columns.
POLL_FIELD = Field("hr", "horario_referencia", screening.JSON_CLOCK_TIME)
LINE_FIELDS = (
    Field("c", "letreiro_completo", screening.JSON_TEXT),
    Field("cl", "codigo_linha", screening.JSON_CODE),
    Field("sl", "sentido_operacao", screening.JSON_INTEGER),
    Field("lt0", "letreiro_destino", screening.JSON_TEXT),
    Field("lt1", "letreiro_origem", screening.JSON_TEXT),
    Field("qv", "quantidade_veiculos", screening.JSON_INTEGER),
)
VEHICLE_FIELDS = (
    Field("p", "prefixo_veiculo", screening.JSON_CODE),
    Field("a", "acessivel", screening.JSON_BOOLEAN),
    Field("ta", "horario_localizacao", screening.JSON_INSTANT),
    Field("py", "latitude_veiculo", screening.JSON_NUMBER),
    Field("px", "longitude_veiculo", screening.JSON_NUMBER),
)
FIELDS = (POLL_FIELD, *LINE_FIELDS, *VEHICLE_FIELDS)
LINE_KEYS = source_names(LINE_FIELDS)
VEHICLE_KEYS = source_names(VEHICLE_FIELDS)

_DOCUMENT_SCHEMA = build_object_schema(
    ["hr"], l=f"array<{build_object_schema(LINE_KEYS, vs='array<variant>')}>"
)


def validate_polls(responses: DataFrame) -> DataFrame:
    """Reject polls (request attempts with a `file_name`) that failed or returned invalid JSON."""
    parsed = documents.parse_bodies(
        documents.reject_failed_requests(responses), "string"
    )
    return documents.reject_malformed(parsed, F.lit(True)).select(
        "file_name",
        F.col("run_at").alias("captured_at"),
        "request_id",
        "body",
        "reason",
        "record",
    )


def poll_documents(polls: DataFrame) -> DataFrame:
    """Return one raw document per file name, keeping the latest request among polls in the same minute."""
    latest_poll = F.max_by(F.struct("captured_at", "body"), "request_id").alias("poll")
    deduplicated = documents.group_by_poll(documents.repartition_by_hour(polls)).agg(
        latest_poll
    )
    return deduplicated.select("file_name", "poll.*", F.lit(1).alias("answers"))


def validate_documents(files: DataFrame) -> DataFrame:
    """Parse raw files into `hr` and `l`, rejecting those with missing document or line keys."""

    def has_required_keys(line: Column) -> Column:
        return documents.has_keys(line, [*LINE_KEYS, "vs"])

    is_well_formed = F.isnotnull("document.hr") & F.forall(
        "document.l", has_required_keys
    )
    validated = documents.reject_malformed(
        documents.parse_bodies(files, _DOCUMENT_SCHEMA), is_well_formed
    )
    return validated.select("*", "document.*").drop("body", "document")


def explode_lines(validated: DataFrame) -> DataFrame:
    """Explode to one row per line, with its fields and `line_index`. A file with no lines keeps one row."""
    return (
        documents.explode_with_index(validated, "l", "line")
        .select("*", "line.*")
        .drop("line")
    )


def explode_vehicles(lines: DataFrame) -> DataFrame:
    """Explode to one row per `vehicle`, rejecting incomplete ones. A line with no vehicles keeps one row."""
    vehicles = documents.explode_with_index(lines, "vs", "vehicle").withColumnRenamed(
        "vehicle", "element"
    )
    vehicles = vehicles.withColumn(
        "vehicle", F.col("element").try_cast(build_object_schema(VEHICLE_KEYS))
    )
    reason = F.when(
        F.isnotnull("vehicle_index"),
        documents.incomplete_reason(F.col("vehicle"), VEHICLE_KEYS),
    )
    return screening.reject(vehicles, reason, F.to_json("element")).drop("element")


def flatten_positions(files: DataFrame, *carried: str) -> DataFrame:
    """Flatten raw `(file_name, captured_at, body)` files into one typed, validated row per vehicle.

    No shuffle is required, and each nesting level is cast before the next one is exploded.
    """
    polls = validate_documents(documents.with_canonical_file_name(files, *carried))
    lines = screening.cast_and_validate(
        explode_lines(screening.cast_and_validate(polls, [POLL_FIELD])), LINE_FIELDS
    )
    vehicles = explode_vehicles(lines).filter(
        F.isnotnull("vehicle_index") | F.isnotnull("reason")
    )
    record = screening.to_json_record("codigo_linha", "vehicle")
    return screening.cast_and_validate(
        vehicles.select("*", "vehicle.*"), VEHICLE_FIELDS, record
    ).select(
        *target_names(FIELDS),
        "nome_arquivo",
        "captured_at",
        *carried,
        "reason",
        "record",
    )
