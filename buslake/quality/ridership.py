"""Ridership checks for invalid values that cannot be loaded and anomalies that load without error."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buslake.functions import names, text
from buslake.operators import ridership
from buslake.storage.lake import Quarantine


class RowCountMismatchError(RuntimeError):
    """Raised when the accepted and rejected row counts do not add up to the input count."""


def find_invalid_values(df: DataFrame) -> DataFrame:
    """Return one row per value that violates its warehouse column type."""
    checks = [
        F.when(
            rule.refuses(F.col(source)),
            F.struct(
                F.lit(source).alias("column_name"),
                F.col(source).alias("bad_value"),
                F.lit(rule.failure).alias("reason"),
            ),
        )
        for source, _, rule in ridership.FIELDS
        if rule.failure
    ]
    invalid_df = df.filter(F.coalesce(*checks).isNotNull())
    failures_df = invalid_df.select(
        "file_name", "data_servico", "linha", F.inline(F.array(checks))
    )
    return failures_df.filter(F.isnotnull("reason"))


def quarantine_and_reconcile(df: DataFrame, quarantine: Quarantine) -> None:
    """Write the full rejected rows to an empty quarantine and reconcile row counts with the input."""
    validated_df = ridership.validate_rows(df)
    quarantine.keep(validated_df, "file_name")
    input_count, accepted_count = validated_df.agg(
        F.count("*"), F.count_if(F.isnull("reason"))
    ).first()
    quarantined_count = quarantine.read().count()
    if accepted_count + quarantined_count != input_count:
        raise RowCountMismatchError(
            f"read {input_count} rows, but accepted {accepted_count} and stored {quarantined_count}"
        )


def count_anomalies_per_file(df: DataFrame) -> DataFrame:
    """Count duplicate rows, invalid or out-of-month dates, and mismatched totals per monthly file."""
    occurrences = F.col("count")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, occurrences).otherwise(0))

    paying, free, total = (
        text.passenger_count(F.col(field.source)).cast("bigint")
        for field in ridership.COUNT_FIELDS
    )
    period = names.period_from_name(F.col("file_name"), "csv")
    file_month = period["ano"].cast("int") * 100 + period["mes"].cast("int")
    excess = F.col("excess")
    return (
        df.groupBy(df.columns)
        .count()
        .withColumn("date", text.service_date(F.col("data_servico")))
        .withColumn("excess", total - paying - free)
        .groupBy("file_name")
        .agg(
            F.sum(occurrences).alias("row_count"),
            F.sum(occurrences - 1).alias("repeated_rows"),
            count_rows_where(F.isnull("date")).alias("bad_dates"),
            count_rows_where(
                F.year("date") * 100 + F.month("date") != file_month
            ).alias("other_month"),
            count_rows_where(excess > 0).alias("total_above"),
            count_rows_where(excess < 0).alias("total_below"),
            F.coalesce(F.sum(excess * occurrences), F.lit(0)).alias("unexplained"),
        )
    )
