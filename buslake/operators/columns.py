"""Helpers to avoid re-evaluating expensive column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns under new names, evaluating each only once per row.

    During predicate pushdown, the optimiser inlines a regular column's expression into every
    downstream filter that references it. It cannot inline the output of a generator.
    """
    struct_col = F.struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select("*", F.inline(F.array(struct_col)))
