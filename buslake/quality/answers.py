"""Audits of API responses, based on an attempt log with the `api_responses` schema."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buslake.functions import json_values, text
from buslake.operators import catalogues, documents, screening
from buslake.sources import client


def get_request_outcomes(attempts: DataFrame) -> DataFrame:
    """Return each request's last attempt and its outcome."""
    status = F.col("http_status")
    is_login_refused = (F.col("endpoint") == client.LOGIN.path) & ~F.col(
        "body"
    ).eqNullSafe("true")
    outcome = (
        F.when(status.isNull(), "connection_error")
        .when(status != 200, "http_error")
        .when(is_login_refused, "login_refused")
        .otherwise("ok")
    )
    attempt_count = F.col("attempt").alias("attempts")
    attempt_result = F.struct(
        "endpoint", attempt_count, status, outcome.alias("outcome")
    )
    last_attempts = attempts.groupBy("request_id").agg(
        F.max_by(attempt_result, "attempt").alias("ending")
    )
    return last_attempts.select("request_id", "ending.*")


def summarize_search_terms(search_responses: DataFrame) -> DataFrame:
    """Count requests, hits and codes found by no other term, per endpoint and search term."""
    responses = search_responses.withColumn(
        "body", F.when(F.col("http_status") == 200, F.col("body"))
    )
    parsed = documents.parse_bodies(responses, "array<variant>")
    hits_schema = f"array<{json_values.build_object_schema(['cl', 'cp'])}>"
    is_line_search = F.col("endpoint") == client.LINE_SEARCH.path
    code = json_values.as_code(
        F.when(is_line_search, F.col("hit.cl")).otherwise(F.col("hit.cp"))
    )
    code_stats = (
        documents.explode_with_index(
            parsed.withColumn("failed", F.isnull("document")),
            "document",
            "hit",
            hits_schema,
        )
        .groupBy("endpoint", "search_term", code.alias("code"))
        .agg(
            F.count_if(F.coalesce("hit_index", F.lit(0)) == 0).alias("requests"),
            F.count_if("failed").alias("failed"),
            F.count("hit").alias("hits"),
        )
    )
    # Window partitions stay small: a code has one row per matching term, and there are few terms.
    terms_per_code = F.count("code").over(Window.partitionBy("endpoint", "code"))
    return (
        code_stats.withColumn("finders", terms_per_code)
        .groupBy("endpoint", "search_term")
        .agg(
            *[F.sum(name).alias(name) for name in ("requests", "failed", "hits")],
            F.count("code").alias("codes"),
            F.count_if(F.col("finders") == 1).alias("only_here"),
        )
    )


def diff_line_catalogue(bus_lines: DataFrame, search_responses: DataFrame) -> DataFrame:
    """Return the line codes added, removed or changed in new search results vs. the lines file."""
    fields = catalogues.LINE_FIELDS
    version_columns = screening.target_names(fields)
    old_lines = bus_lines.withColumn("lt", text.empty_to_null(F.col("lt")))
    old_lines = old_lines.select(screening.source_names(fields)).toDF(*version_columns)
    hits = catalogues.parse_search_hits(
        search_responses, screening.source_names(fields)
    )
    raw_lines = catalogues.deduplicate_hits(
        hits, screening.source_names(fields)
    ).select(
        [
            text.empty_to_null(F.col(field.source)).alias(field.source)
            for field in fields
        ]
    )
    new_lines = screening.accepted(screening.cast_and_validate(raw_lines, fields))
    versions = (
        old_lines.withColumn("is_new", F.lit(False))
        .unionByName(new_lines.withColumn("is_new", F.lit(True)))
        .filter(F.isnotnull("codigo_linha"))
        .groupBy(version_columns)
        .agg(
            F.bool_or(~F.col("is_new")).alias("in_old"),
            F.bool_or("is_new").alias("in_new"),
        )
    )
    change_type = (
        F.when(F.col("old_versions") == 0, "added")
        .when(F.col("new_versions") == 0, "removed")
        .otherwise("changed")
    )
    return (
        versions.groupBy("codigo_linha")
        .agg(
            F.count_if("in_old").alias("old_versions"),
            F.count_if("in_new").alias("new_versions"),
            F.bool_or(F.col("in_old") != F.col("in_new")).alias("differs"),
        )
        .filter("differs")
        .select(
            "codigo_linha", change_type.alias("change"), "old_versions", "new_versions"
        )
    )
