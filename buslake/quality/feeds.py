"""Freshness and completeness checks for the two-minute feeds, and referential integrity checks."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buslake.functions import clock, names
from buslake.operators.fixes import FIX_KEY
from buslake.operators.ranking import high_cardinality_percentiles

STALE_AFTER_S = 300

_SLOTS_PER_DAY = clock.SECONDS_PER_DAY // clock.POLL_INTERVAL_SECONDS


def compute_freshness(positions_df: DataFrame) -> DataFrame:
    """Compute GPS fix lag at poll time and count duplicate fixes, per line and day."""
    group_keys = ["codigo_linha", "service_date"]
    lag = F.col("lag")
    readings_df = positions_df.select(
        "codigo_linha",
        clock.local_date("captured_at").alias("service_date"),
        clock.seconds_between("horario_localizacao", "captured_at").alias("lag"),
        *FIX_KEY,
    )
    has_fix_key = F.isnotnull("prefixo_veiculo") & F.isnotnull("horario_localizacao")
    counts_df = readings_df.groupBy(group_keys).agg(
        F.count("*").alias("readings"),
        F.count_if(lag.isNull()).alias("no_time"),
        F.count_if(lag < 0).alias("future"),
        F.count_if(lag > STALE_AFTER_S).alias("stale"),
        (F.count_if(has_fix_key) - F.count_distinct(*FIX_KEY)).alias("repeated_fixes"),
    )
    lags_df = high_cardinality_percentiles(
        readings_df, group_keys, "lag", {"median_lag": 50, "p95_lag": 95}
    )
    metrics = [
        "readings",
        "no_time",
        "future",
        "stale",
        "median_lag",
        "p95_lag",
        "repeated_fixes",
    ]
    # Union and aggregate instead of joining, so that rows with a null line code also match.
    combined_df = counts_df.unionByName(lags_df, allowMissingColumns=True)
    return combined_df.groupBy(group_keys).agg(
        *[F.max(name).alias(name) for name in metrics]
    )


def poll_gaps(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Find ranges of consecutive two-minute slots in which a feed has no rows."""
    slot = F.floor(F.unix_seconds("captured_at") / clock.POLL_INTERVAL_SECONDS).alias(
        "slot"
    )
    slot_dfs = [
        df.select(F.lit(name).alias("feed"), slot) for name, df in feeds.items()
    ]
    day_window = Window.partitionBy("feed", F.floor(F.col("slot") / _SLOTS_PER_DAY))
    polled_slots_df = (
        reduce(DataFrame.union, slot_dfs)
        .distinct()
        .withColumn("previous", F.lag("slot").over(day_window.orderBy("slot")))
        .withColumn("day_end", F.max("slot").over(day_window))
    )
    # Only each day's first slot needs a cross-day window, to get the last slot of the previous day.
    prev_day_end = F.lag("day_end").over(Window.partitionBy("feed").orderBy("slot"))
    first_slots_df = polled_slots_df.filter(F.isnull("previous")).withColumn(
        "previous", prev_day_end
    )
    missed_polls = F.col("slot") - F.col("previous") - 1
    return (
        polled_slots_df.union(first_slots_df)
        .filter(missed_polls > 0)
        .select(
            "feed",
            F.timestamp_seconds(
                (F.col("previous") + 1) * clock.POLL_INTERVAL_SECONDS
            ).alias("gap_start"),
            F.timestamp_seconds(F.col("slot") * clock.POLL_INTERVAL_SECONDS).alias(
                "gap_end"
            ),
            missed_polls.alias("missed_polls"),
        )
    )


def find_orphan_references(
    tables: Mapping[str, DataFrame], bus_lines_df: DataFrame, bus_stops_df: DataFrame
) -> DataFrame:
    """Return referenced line and stop codes that are missing from the catalogues, with row counts."""

    def unpivot_codes(table_name: str, df: DataFrame) -> DataFrame:
        code_columns = [
            name for name in ("codigo_linha", "codigo_parada") if name in df.columns
        ]
        tagged_df = df.withColumn("table_name", F.lit(table_name))
        return tagged_df.unpivot("table_name", code_columns, "column_name", "code")

    references_df = reduce(
        DataFrame.union, [unpivot_codes(name, df) for name, df in tables.items()]
    )
    line_codes_df = unpivot_codes(
        "bus_lines", bus_lines_df.withColumnRenamed("cl", "codigo_linha")
    )
    stop_codes_df = unpivot_codes(
        "bus_stops", bus_stops_df.withColumnRenamed("cp", "codigo_parada")
    )
    catalogue_df = (
        line_codes_df.union(stop_codes_df)
        .distinct()
        .withColumnRenamed("table_name", "catalogue")
    )
    # Use a left join: the optimiser would push an anti join below the aggregation and shuffle every row.
    return (
        references_df.filter(F.isnotnull("code"))
        .groupBy("table_name", "column_name", "code")
        .agg(F.count("*").alias("row_count"))
        .join(catalogue_df, ["column_name", "code"], "left")
        .filter(F.isnull("catalogue"))
        .select("table_name", "column_name", "code", "row_count")
    )


def build_sign_crosswalk(
    bus_lines_df: DataFrame, positions_df: DataFrame, ridership_df: DataFrame
) -> DataFrame:
    """Count rows per normalised route key in the three datasets, which format route signs differently."""
    sign_sources = {
        "catalogue_count": (bus_lines_df, F.concat_ws("", "lt", "tl")),
        "position_count": (positions_df, F.col("letreiro_completo")),
        "ridership_count": (ridership_df, names.route_prefix(F.col("linha"))),
    }
    count_dfs = [
        df.groupBy(sign.alias("sign")).agg(F.count("*").alias(name))
        for name, (df, sign) in sign_sources.items()
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs)
        .groupBy(names.route_key(F.col("sign")).alias("route_key"))
        .agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in sign_sources])
        .filter(F.isnotnull("route_key"))
        .withColumn("in_all", F.least(*sign_sources) > 0)
    )
