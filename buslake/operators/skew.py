"""Join helpers for data with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslake.session import materialize

MAX_BROADCAST_ROWS = 500_000
ROWS_PER_TASK = 200_000


def estimate_num_tasks(df: DataFrame) -> int:
    """Estimate the task count for a stage that holds several copies of its rows in memory."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism, df.count() // ROWS_PER_TASK + 1
    )


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if `row_count` is small. Assumes narrow rows of a few numeric columns."""
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def join_with_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with an aggregate over the same keys, allowing skewed partitions to be split.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle, which an aggregate already partitioned by the keys does not. Passing its keys through
    an identity expression forces that shuffle, unless it is small enough to broadcast.
    """
    join_keys = [keys] if isinstance(keys, str) else keys
    return df.join(
        agg_df.withColumns({key: F.greatest(key, key) for key in join_keys}), keys, how
    )


def salt_hot_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_block: int
) -> tuple[DataFrame, DataFrame]:
    """Add a `_block` join key to both sides, salting hot keys in `left` and replicating them in `right`.

    Unlike AQE skew handling, this lets the join output be grouped without another shuffle.
    """
    keys = list(keys)
    block_counts = left.groupBy(keys).agg(
        F.ceil(F.count("*") / rows_per_block).alias("_blocks")
    )
    hot_keys = materialize(block_counts.filter(F.col("_blocks") > 1))
    hot_keys = broadcast_if_small(hot_keys, hot_keys.count())
    num_blocks = F.coalesce("_blocks", F.lit(1))
    salt = F.pmod(F.xxhash64(*left.columns), num_blocks)
    all_salts = F.sequence(F.lit(0), num_blocks - 1)
    return (
        left.join(hot_keys, keys, "left").withColumn("_block", salt).drop("_blocks"),
        right.join(hot_keys, keys, "left")
        .withColumn("_block", F.explode(all_salts))
        .drop("_blocks"),
    )


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_block: int = 512
) -> DataFrame:
    """Run a many-to-many equi-join, salting each key's left rows into small blocks.

    A hot key's cost grows with the product of its row counts on both sides, which splitting by
    input bytes ignores. The key's right rows are replicated per block, so blocks join in parallel.
    """
    keys = list(keys)
    block_counts = left.groupBy(keys).agg(
        F.ceil(F.count("*") / rows_per_block).alias("_blocks")
    )
    salted = join_with_aggregate(left, block_counts, keys).withColumn(
        "_block", F.pmod(F.xxhash64(*left.columns), "_blocks")
    )
    replicated = join_with_aggregate(right, block_counts, keys).withColumn(
        "_block", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    )
    # Use an explicit partition count, otherwise AQE would coalesce the small partitions.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sides = [
        df.drop("_blocks").repartition(num_partitions, *keys, "_block")
        for df in (salted, replicated)
    ]
    return sides[0].join(sides[1], [*keys, "_block"]).drop("_block")
