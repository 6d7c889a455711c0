"""Parse JSON response bodies once and explode the arrays returned by the API."""

import uuid
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from buslake.functions import json_values, names
from buslake.operators.columns import with_columns_evaluated_once
from buslake.operators.screening import to_json_record, reject

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "misfit",
}
# Random sentinel keys prevent a body from spoofing part of its envelope.
_OPENING, _CLOSING = (f"key_{uuid.uuid4().hex}" for _ in range(2))


def with_canonical_file_name(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Replace `file_name` with `nome_arquivo`, the name used by downstream layers and loads."""
    canonical_name = names.parquet_name(F.col("file_name"), "json")
    return files.select(
        canonical_name.alias("nome_arquivo"), "captured_at", "body", *passthrough_cols
    )


def _parse_in_envelope(schema: str) -> Column:
    """Wrap `body` in a JSON envelope and parse it with `schema`.

    Spark's parser stops after the first value and ignores trailing content. The envelope is intact
    after parsing only if the body is exactly one JSON value.
    """
    prefix = f'{{"{_OPENING}":{{"{_OPENING}":['
    suffix = f'],"{_CLOSING}":[]}}}}'
    envelope_schema = f"{_OPENING} map<string, array<{schema}>>, misfit string"
    return F.from_json(
        F.concat(F.lit(prefix), "body", F.lit(suffix)),
        envelope_schema,
        _STRICT_JSON_OPTIONS,
    )


def _is_envelope_intact(envelope: Column) -> Column:
    entries = envelope[_OPENING]
    is_complete = (F.map_keys(entries) == F.lit([_OPENING, _CLOSING])) & (
        F.size(entries[_OPENING]) == 1
    )
    return F.coalesce(envelope["misfit"].isNull() & is_complete, F.lit(False))


def parse_bodies(df: DataFrame, schema: str) -> DataFrame:
    """Parse `body` with `schema`, adding `is_json` and `document` (null on any schema mismatch).

    The body is streamed directly into the schema, whose leaves are small variants, so body size is
    not a constraint. Only mismatched bodies are parsed again, to check whether they are valid JSON.

    For duplicate object keys, the last value is kept. Spark only supports this through a session
    config, which this function enables as a side effect.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    typed = with_columns_evaluated_once(df, _typed=_parse_in_envelope(schema))
    matches_schema = _is_envelope_intact(F.col("_typed"))
    parsed = with_columns_evaluated_once(
        typed, _untyped=F.when(~matches_schema, _parse_in_envelope("string"))
    )
    output_cols = {
        "is_json": matches_schema | _is_envelope_intact(F.col("_untyped")),
        "document": F.when(
            matches_schema, F.get(F.col("_typed")[_OPENING][_OPENING], 0)
        ),
    }
    return parsed.withColumns(output_cols).drop("_typed", "_untyped")


def repartition_by_hour(responses: DataFrame) -> DataFrame:
    """Add `hour` from `file_name` and repartition by it, so an hour's polls share one raw file."""
    hour = F.regexp_replace("file_name", r"..\.json\z", "")
    return responses.withColumn("hour", hour).repartition("hour")


def group_by_poll(partitioned: DataFrame) -> GroupedData:
    """Group the output of `repartition_by_hour` by `file_name` without an additional shuffle."""
    return partitioned.groupBy("hour", "file_name")


def reject_malformed(parsed: DataFrame, is_well_formed: Column) -> DataFrame:
    """Reject bodies that are invalid JSON or fail `is_well_formed`. Rejected rows get a null `document`."""
    reason = F.when(~F.col("is_json"), "bad_json").when(
        ~F.coalesce(is_well_formed, F.lit(False)), "bad_structure"
    )
    validated = reject(parsed, reason, F.col("body")).drop("is_json")
    return validated.withColumn(
        "document", F.when(F.isnull("reason"), F.col("document"))
    )


def explode_with_index(
    df: DataFrame, array_col: str, element_col: str, schema: str | None = None
) -> DataFrame:
    """Explode `array_col` into `element_col` and its 0-based position, `<element_col>_index`.

    Rows with a null or empty array are kept, with both columns null. Pass `schema` to cast a variant
    column before exploding it.
    """
    elements = F.col(array_col).try_cast(schema) if schema else F.col(array_col)
    exploded = F.posexplode_outer(elements).alias(f"{element_col}_index", element_col)
    return df.select("*", exploded).drop(array_col)


def has_keys(element: Column, keys: Sequence[str]) -> Column:
    """Check that an element is an object containing all `keys`. JSON `null` values are allowed."""
    return reduce(and_, (element[key].isNotNull() for key in keys), element.isNotNull())


def incomplete_reason(element: Column, keys: Sequence[str]) -> Column:
    """Return an element's rejection reason, or null if it is an object containing all `keys`."""
    return F.when(element.isNull(), "not_object").when(
        ~has_keys(element, keys), "missing_key"
    )


def reject_failed_requests(responses: DataFrame) -> DataFrame:
    """Reject request attempts that did not return HTTP 200."""
    status = F.col("http_status")
    reason = F.when(status.isNull(), "connection_error").when(
        status != 200, "http_error"
    )
    return reject(responses, reason, to_json_record(*responses.columns))


def parse_array_responses(responses: DataFrame) -> DataFrame:
    """Parse JSON array responses into `document`, rejecting failed or malformed responses."""
    parsed = parse_bodies(reject_failed_requests(responses), "array<variant>")
    return reject_malformed(parsed, F.isnotnull("document")).drop("body")


def explode_array_records(
    parsed: DataFrame, keys: Sequence[str], all_keys: bool = False
) -> DataFrame:
    """Explode the output of `parse_array_responses` into validated rows with a variant column per key.

    Non-object elements are rejected. If `all_keys` is set, objects missing a key are also rejected.
    A failed response is kept as a single rejected row.
    """
    elements = (
        parsed.withColumn("_element", F.explode_outer("document"))
        .filter(F.isnotnull("_element") | F.isnotnull("reason"))
        .withColumn(
            "_object", F.col("_element").try_cast(json_values.build_object_schema(keys))
        )
    )
    reason = incomplete_reason(F.col("_object"), keys if all_keys else ())
    validated = reject(elements, reason, F.to_json("_element"))
    return validated.select("*", "_object.*").drop("document", "_element", "_object")
