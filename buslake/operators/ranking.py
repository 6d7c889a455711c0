"""Top-N rows and exact percentiles per key, without sorting a hot key's rows in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buslake.operators.skew import join_with_aggregate
from buslake.session import materialize

_BUCKETS_PER_LOG_UNIT = 128


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows per key, with their 1-based rank in `place`.

    Spark optimizes the filter into a window group limit that also runs before the shuffle.
    """
    row_num = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_num).filter(F.col("place") <= n)


def _percentile_rank(percent: Column | int, total: Column) -> Column:
    return F.floor((total * percent + 99) / 100)


def _histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    return df.filter(F.isnotnull(value_col)).groupBy(*keys, value_col).count()


def _with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add each value's inclusive cumulative count (`up_to`) and its key's `total` count."""
    window = Window.partitionBy(*keys)
    return histogram.withColumns(
        {
            "up_to": F.sum("count").over(window.orderBy(value_col)),
            "total": F.sum("count").over(window),
        }
    )


def percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percents: Mapping[str, int]
) -> DataFrame:
    """Compute nearest-rank percentiles and the `total` count of non-null values per key.

    Each percentile is the value at rank `ceil(percent / 100 * total)`. Intended for
    low-cardinality values, such as minutes: only their histogram is sorted.
    """
    agg_exprs = [
        F.min(
            F.when(
                F.col("up_to") >= _percentile_rank(percent, F.col("total")),
                F.col(value_col),
            )
        ).alias(name)
        for name, percent in percents.items()
    ]
    cumulative = _with_cumulative_counts(
        _histogram(df, keys, value_col), keys, value_col
    )
    return cumulative.groupBy(*keys, "total").agg(*agg_exprs)


def high_cardinality_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percents: Mapping[str, int]
) -> DataFrame:
    """Compute `percentiles`, without the total, for numeric values that may all be distinct.

    The first pass finds the logarithmic bucket containing each rank, out of a few thousand at
    most. The second pass sorts only the values in that bucket.
    """
    bucket = F.floor(
        F.signum(value_col) * F.log1p(F.abs(value_col)) * _BUCKETS_PER_LOG_UNIT
    )
    # Wrap the keys in a struct to make the join null-safe.
    columns = [F.struct(*keys).alias("key"), bucket.alias("band"), value_col, "count"]
    bucketed = materialize(_histogram(df, keys, value_col).select(columns))
    bucket_counts = bucketed.groupBy("key", "band").agg(F.sum("count").alias("count"))
    target_percent = F.explode(F.lit(list(percents.values())))
    rank_in_bucket = (
        _percentile_rank(F.col("percent"), F.col("total"))
        - F.col("up_to")
        + F.col("count")
    )
    target_buckets = (
        _with_cumulative_counts(bucket_counts, ["key"], "band")
        .withColumn("percent", target_percent)
        .withColumn("rank", rank_in_bucket)
        .filter(F.col("rank").between(1, F.col("count")))
        .select("key", "band", "percent", "rank")
    )
    bucket_values = join_with_aggregate(bucketed, target_buckets, ["key", "band"])
    candidates = _with_cumulative_counts(
        bucket_values, ["key", "percent", "rank"], value_col
    ).filter("up_to >= rank")
    agg_exprs = [
        F.min(F.when(F.col("percent") == percent, F.col(value_col))).alias(name)
        for name, percent in percents.items()
    ]
    return candidates.groupBy("key").agg(*agg_exprs).select("key.*", *percents)


def rounded_median(value: Column, decimals: int) -> Column:
    """Return an aggregate expression for the median of values rounded to `decimals` places.

    Spark keeps a count per distinct value, so the aggregation state is bounded by the value range
    regardless of group size. Unlike an approximate sketch, the result is independent of row order.
    """
    return F.median(F.rint(value * 10**decimals)) / 10**decimals
