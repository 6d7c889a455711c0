"""Row-level casting and validation, so that an invalid value rejects its row, not the whole file.

A validated DataFrame holds both accepted and rejected rows, so its input is parsed only once. It
has two extra columns: `reason`, null for an accepted row, and `record`, a rejected row's source text.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buslake.functions import json_values, text
from buslake.operators.columns import with_columns_evaluated_once


class Rule(NamedTuple):
    """A casting rule. If `failure` is set, a value that is present but casts to null is rejected."""

    convert: Callable[[Column], Column]
    failure: str | None = None
    is_given: Callable[[Column], Column] = F.isnotnull

    def refuses(self, value: Column) -> Column:
        """Check whether the value is present but cannot be cast."""
        return self.is_given(value) & self.convert(value).isNull()


class Field(NamedTuple):
    """A mapping from a source column to a target column, with its casting rule."""

    source: str
    name: str
    rule: Rule


TEXT = Rule(lambda value: value)
INTEGER = Rule(text.integer, "not_integer")
CODE = Rule(text.code, "not_integer")
NUMBER = Rule(text.number, "not_number")
BOOLEAN = Rule(text.flag, "not_boolean")
CLOCK_TIME = Rule(text.clock_time, "not_clock_time")
TIME_OF_DAY = Rule(text.time_of_day, "not_clock_time")

JSON_TEXT = Rule(json_values.as_text)
JSON_INTEGER = Rule(json_values.as_integer, "not_integer", json_values.is_given)
JSON_CODE = Rule(json_values.as_code, "not_integer", json_values.is_given)
JSON_NUMBER = Rule(json_values.as_number, "not_number", json_values.is_given)
JSON_BOOLEAN = Rule(json_values.as_boolean, "not_boolean", json_values.is_given)
JSON_CLOCK_TIME = Rule(
    json_values.as_clock_time, "not_clock_time", json_values.is_given
)
JSON_INSTANT = Rule(json_values.as_instant, "not_instant", json_values.is_given)


def varchar_rule(max_length: int) -> Rule:
    """Return the rule for a `VARCHAR(max_length)` column."""
    return Rule(lambda value: F.when(F.length(value) <= max_length, value), "too_long")


def source_names(fields: Sequence[Field]) -> list[str]:
    """Return the fields' source column names."""
    return [field.source for field in fields]


def target_names(fields: Sequence[Field]) -> list[str]:
    """Return the fields' target column names."""
    return [field.name for field in fields]


def to_json_record(*columns: Column | str) -> Column:
    """Serialize columns to the JSON string stored for a rejected row."""
    return F.to_json(F.struct(*columns), {"timeZone": "UTC"})


def reject(df: DataFrame, reason: Column, record: Column) -> DataFrame:
    """Mark rows as rejected where `reason` is not null. An earlier rejection takes precedence."""
    flagged = df.withColumn("_reason", reason)
    rejection_cols = {
        "reason": F.col("_reason"),
        "record": F.when(F.isnotnull("_reason"), record),
    }
    if "reason" in df.columns:
        rejection_cols = {
            name: F.coalesce(name, value) for name, value in rejection_cols.items()
        }
    return flagged.withColumns(rejection_cols).drop("_reason")


def cast_and_validate(
    df: DataFrame, fields: Sequence[Field], record: Column | None = None
) -> DataFrame:
    """Replace the fields' source columns with typed ones, and reject rows with an invalid value.

    The reason names the first failing column. The record defaults to the fields' source values.
    """
    fields_by_alias = {f"_typed_{field.name}": field for field in fields}
    converted = with_columns_evaluated_once(
        df,
        **{
            alias: field.rule.convert(F.col(field.source))
            for alias, field in fields_by_alias.items()
        },
    )
    failures = [
        F.when(
            rule.is_given(F.col(source)) & F.isnull(alias), f"{name}: {rule.failure}"
        )
        for alias, (source, name, rule) in fields_by_alias.items()
        if rule.failure
    ]
    reason = F.coalesce(*failures, F.lit(None).cast("string"))
    record = to_json_record(*source_names(fields)) if record is None else record
    return (
        reject(converted, reason, record)
        .drop(*source_names(fields))
        .withColumnsRenamed(
            {alias: field.name for alias, field in fields_by_alias.items()}
        )
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the `reason` and `record` columns."""
    return validated.filter(F.isnull("reason")).drop("reason", "record")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their `reason` and `record`."""
    return validated.filter(F.isnotnull("reason"))
