"""Report model error on holdout data."""

import logging

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from buslake.storage.lake import Lake

_LOG = logging.getLogger("buslake")


def report_mae(
    model_name: str,
    holdout_df: DataFrame,
    actual_col: str,
    predicted_col: str,
    lake: Lake,
) -> Row:
    """Publish and log the mean absolute errors of a model and of the `baseline` column."""

    def mae(estimate_col: str) -> Column:
        return F.avg(F.abs(F.col(actual_col) - F.col(estimate_col)))

    metrics = holdout_df.agg(
        F.count(actual_col).alias("rows"),
        mae(predicted_col).alias("model_error"),
        mae("baseline").alias("baseline_error"),
    )
    summary = lake.publish(f"{model_name}-error", metrics).first()
    _LOG.info("%s on %d held-out rows: error %s, baseline %s", model_name, *summary)
    return summary
