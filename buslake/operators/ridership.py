"""Validate daily passenger counts per route and operator, and cast them to the warehouse schema."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buslake.functions import names, text
from buslake.operators import screening
from buslake.operators.screening import Field, Rule, varchar_rule

# Mapping from the publisher's eight column headers to raw string column names.
HEADERS = {
    "Data": "data_servico",
    "Grupo": "grupo",
    "Lote": "lote",
    "Empresa": "empresa",
    "Linha": "linha",
    "Passageiros Pagantes": "passageiros_pagantes",
    "Passageiros Com Gratuidade": "passageiros_com_gratuidade",
    "Tot Passageiros Transportados": "tot_passageiros_transportados",
}

_COUNT_RULE = Rule(text.passenger_count, "not_integer")
COUNT_FIELDS = (
    Field("passageiros_pagantes", "passpag", _COUNT_RULE),
    Field("passageiros_com_gratuidade", "passgra", _COUNT_RULE),
    Field("tot_passageiros_transportados", "passtot", _COUNT_RULE),
)

# An invalid date becomes null instead of rejecting the row, so its passengers are still counted.
FIELDS = (
    Field("data_servico", "data", Rule(text.service_date)),
    Field("grupo", "grupo", varchar_rule(100)),
    Field("lote", "lote", varchar_rule(50)),
    Field("empresa", "empresa", varchar_rule(100)),
    Field("linha", "linha", varchar_rule(100)),
    *COUNT_FIELDS,
)


def validate_rows(df: DataFrame) -> DataFrame:
    """Cast and validate raw rows. The total is not recomputed, since it includes other ride types."""
    return screening.cast_and_validate(df, FIELDS)


def refine(trusted_df: DataFrame) -> DataFrame:
    """Add the route sign (`letreiro`), taken from the prefix of `linha`."""
    return trusted_df.withColumn("letreiro", names.route_prefix(F.col("linha")))


def to_refined_rows(df: DataFrame) -> DataFrame:
    """Convert raw rows to the refined layer's schema, dropping those that fail validation."""
    return refine(screening.accepted(validate_rows(df)))


def with_file_identifiers(files: DataFrame) -> DataFrame:
    """Add a monthly file's `ano`, `mes` and `nome_arquivo`, which are shared by all its versions."""
    file_name = F.col("file_name")
    canonical_name = F.concat(
        "folder", F.lit("/"), names.parquet_name(file_name, "xls", "csv")
    )
    return files.withColumns(
        {
            **names.period_from_name(file_name, "xls", "csv"),
            "nome_arquivo": canonical_name,
        }
    )


def source_digest() -> Column:
    """Return the MD5 digest of a source file's name, version and raw bytes."""
    version_cols = F.unix_micros("fetched_at").alias("fetched_at"), "file_id"
    content_hash = F.md5("file_bytes").alias("file_bytes")
    return F.md5(
        screening.to_json_record("folder", "file_name", *version_cols, content_hash)
    )


def validate_sheets(sheets: DataFrame, require_headers: bool = True) -> DataFrame:
    """Reject decoded files that are corrupt or, by default, missing any of the eight headers."""
    reason = F.when(F.isnotnull("damage"), "not_a_workbook")
    if require_headers:
        missing_headers = F.array_except(F.lit(list(HEADERS)), "header")
        reason = reason.when(F.size(missing_headers) > 0, "missing_header")
    record = screening.to_json_record(
        "file_id", "fetched_at", "damage", "header", "content"
    )
    return screening.reject(sheets, reason, record).drop("damage")


def _first_per_file(versions: DataFrame, *order_by: Column) -> DataFrame:
    row_num = F.row_number().over(Window.partitionBy("nome_arquivo").orderBy(*order_by))
    return (
        versions.withColumn("place", row_num).filter(F.col("place") == 1).drop("place")
    )


def get_earliest_versions(versions: DataFrame) -> DataFrame:
    """Return the earliest version of each file."""
    return _first_per_file(versions, F.asc("fetched_at"), F.asc("file_id"))


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each file."""
    return _first_per_file(versions, F.desc("fetched_at"), F.desc("file_id"))


def filter_newer_versions(sheets: DataFrame, known_versions: DataFrame) -> DataFrame:
    """Return the metadata of valid sheets that are newer than their file's latest known version.

    Contents are compared by MD5 `digest`. `changed` is true if any newer version of the sheet's
    file differs from the latest known one.
    """
    version = F.struct("fetched_at", "file_id")
    latest = get_latest_versions(known_versions).select(
        "nome_arquivo", version.alias("known"), "digest"
    )
    incoming = screening.accepted(sheets).select(
        "nome_arquivo",
        "fetched_at",
        "file_id",
        "source_digest",
        F.md5("content").alias("digest"),
    )
    is_changed = ~F.col("digest").eqNullSafe(F.col("known_digest"))
    return (
        incoming.join(
            latest.withColumnRenamed("digest", "known_digest"), "nome_arquivo", "left"
        )
        .filter(F.isnull("known") | (version > F.col("known")))
        .withColumn(
            "changed", F.bool_or(is_changed).over(Window.partitionBy("nome_arquivo"))
        )
        .drop("known", "known_digest")
    )
