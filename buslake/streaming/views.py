"""Incrementally maintained result tables that stay exact regardless of how late data arrives.

Without a watermark, Spark's state store would retain every window and session indefinitely.
Instead, each micro-batch is reduced to compact intermediate state (`evidence`) partitioned by hour,
and only the affected hours are re-aggregated. The cost of a batch depends on those hours, not on
the total history. Both writes overwrite partitions, so replaying a batch is idempotent.
"""

from abc import ABC, abstractmethod
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from buslake.functions.clock import MICROS_PER_SECOND, seconds_between
from buslake.plans.snapshots import POSITIONS, PREDICTIONS, Feed
from buslake.storage import files
from buslake.storage.lake import Lake
from buslake.streaming.ingest import start_foreach_batch

SESSION_GAP_S = 900
MATCH_TOLERANCE_S = 120


def _time_bucket(
    timestamp: Column | str, bucket_size_s: int, offset_s: Column | int = 0
) -> Column:
    return F.floor((F.unix_seconds(timestamp) + offset_s) / bucket_size_s)


def _epoch_hour(timestamp: Column | str, offset_s: Column | int = 0) -> Column:
    """Return whole hours since the Unix epoch for `timestamp` plus `offset_s` seconds."""
    return _time_bucket(timestamp, 3600, offset_s)


class HourlyView(ABC):
    """An hourly result table stored in `folder` with its intermediate state and checkpoint."""

    summary_columns: str
    feeds: tuple[Feed, ...] = (POSITIONS,)

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def combine(self, *feed_dfs: DataFrame) -> DataFrame:
        """Combine the DataFrames, one per entry in `feeds`, into the view's input."""
        return feed_dfs[0]

    @abstractmethod
    def evidence(self, batch_df: DataFrame) -> DataFrame:
        """Reduce a batch to intermediate state, tagging each row with the `hour` it affects."""

    @abstractmethod
    def summarise(self, state_df: DataFrame) -> DataFrame:
        """Aggregate the complete state of a set of hours into `summary_columns` and `hour`."""

    def follow(self, stream_df: DataFrame, drain: bool = False) -> StreamingQuery:
        """Start a query that updates the view on each batch, resuming from the checkpoint."""
        return start_foreach_batch(
            stream_df, self.update, f"{self.folder}/checkpoint", drain
        )

    def follow_lake(self, lake: Lake, drain: bool = False) -> StreamingQuery:
        """Like `follow`, but consume the batches committed to the lake's refined layer."""
        tables = {feed.dataset: feed.refined(lake) for feed in self.feeds}

        def process_commits(commits_df: DataFrame, batch_id: int) -> None:
            feed_dfs = [
                tables[name].added_by(commits_df.filter(F.col("feed") == name))
                for name in tables
            ]
            self.update(self.combine(*feed_dfs), batch_id)

        log_streams = [
            tables[name].log.watch().withColumn("feed", F.lit(name)) for name in tables
        ]
        checkpoint_path = f"{self.folder}/checkpoint"
        return start_foreach_batch(
            reduce(DataFrame.union, log_streams),
            process_commits,
            checkpoint_path,
            drain,
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's intermediate state and recompute the affected hours."""
        state_path = f"{self.folder}/evidence"
        state_df = self.evidence(batch_df).withColumn("batch_id", F.lit(batch_id))
        observation = Observation()
        rebalanced_df = state_df.hint("rebalance", "hour")
        observed_df = rebalanced_df.observe(
            observation, F.collect_set("hour").alias("hours")
        )
        files.overwrite_partitions(observed_df, state_path, ["hour", "batch_id"])
        if partition_paths := [
            f"{state_path}/hour={hour}" for hour in observation.get["hours"]
        ]:
            reader = self.spark.read.schema(state_df.schema).option(
                "basePath", state_path
            )
            summary_df = self.summarise(reader.parquet(*partition_paths)).hint(
                "rebalance", "hour"
            )
            files.overwrite_partitions(summary_df, f"{self.folder}/hours", ["hour"])

    def read(self) -> DataFrame:
        """Return the result as of the last processed batch."""
        schema = StructType.fromDDL(f"{self.summary_columns}, hour bigint")
        return files.read_parquet(self.spark, f"{self.folder}/hours", schema).drop(
            "hour"
        )


class LineFleetWindows(HourlyView):
    """Readings and vehicles per line in 10-minute windows of GPS time, sliding every 5 minutes."""

    summary_columns = """
        codigo_linha bigint, window_start timestamp, readings bigint, accessible_readings bigint,
        vehicles bigint"""

    def evidence(self, batch_df: DataFrame) -> DataFrame:
        """Count readings per vehicle, line and window."""
        window = F.window("horario_localizacao", "10 minutes", "5 minutes")
        return (
            batch_df.filter(
                F.isnotnull("codigo_linha") & F.isnotnull("horario_localizacao")
            )
            .withColumn("window_start", window["start"])
            .groupBy("codigo_linha", "window_start", "prefixo_veiculo")
            .agg(
                F.count("*").alias("readings"),
                F.count_if("acessivel").alias("accessible"),
            )
            .withColumn("hour", _epoch_hour("window_start"))
        )

    def summarise(self, state_df: DataFrame) -> DataFrame:
        """Aggregate reading and distinct vehicle counts per line and window."""
        return state_df.groupBy("hour", "codigo_linha", "window_start").agg(
            F.sum("readings").alias("readings"),
            F.sum("accessible").alias("accessible_readings"),
            F.count_distinct("prefixo_veiculo").alias("vehicles"),
        )


def _merge_sessions(intervals_df: DataFrame, *keys: str) -> DataFrame:
    """Merge each key's activity intervals that overlap or are at most `SESSION_GAP_S` apart."""
    window = Window.partitionBy(*keys).orderBy("started_at")
    max_prior_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn(
            "breaks", seconds_between(max_prior_end, "started_at") > SESSION_GAP_S
        )
        .withColumn("session", F.count_if("breaks").over(window))
        .groupBy(*keys, "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("readings").alias("readings"),
            F.array_distinct(F.flatten(F.collect_set("line_codes"))).alias(
                "line_codes"
            ),
        )
        .drop("session")
    )


class VehicleSessions(HourlyView):
    """In-service sessions per vehicle. Late data can extend or merge existing sessions.

    Sessions are stored per vehicle and hour, then merged across hours at read time, so a batch
    only needs to read the hourly partitions it affects.
    """

    summary_columns = """
        prefixo_veiculo bigint, started_at timestamp, ended_at timestamp, readings bigint,
        line_codes array<bigint>"""

    def evidence(self, batch_df: DataFrame) -> DataFrame:
        """Build intervals per vehicle and line in time buckets too short to hold a session gap."""
        time_bucket = _time_bucket("captured_at", SESSION_GAP_S).alias("slot")
        return (
            batch_df.filter(F.isnotnull("prefixo_veiculo"))
            .groupBy(
                _epoch_hour("captured_at").alias("hour"),
                "prefixo_veiculo",
                time_bucket,
                "codigo_linha",
            )
            .agg(
                F.min("captured_at").alias("started_at"),
                F.max("captured_at").alias("ended_at"),
                F.count("*").alias("readings"),
            )
        )

    def summarise(self, state_df: DataFrame) -> DataFrame:
        """Sessionize each vehicle's intervals within each hour."""
        intervals_df = state_df.withColumn(
            "line_codes", F.array_compact(F.array("codigo_linha"))
        )
        return _merge_sessions(intervals_df, "hour", "prefixo_veiculo")

    def read(self) -> DataFrame:
        """Return the sessions as of the last processed batch, merged across hours."""
        sessions_df = _merge_sessions(super().read(), "prefixo_veiculo")
        return sessions_df.withColumn(
            "lines", F.size("line_codes").cast("bigint")
        ).drop("line_codes")


def _count_matching_polls(
    predictions_df: DataFrame, positions_df: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    """For each key and prediction poll, count matching position polls within the time tolerance.

    The result is the running count at the end of the time range minus the running count just
    before its start, which avoids a range join between the two feeds.
    """
    captured_us = F.unix_micros("captured_at")
    tolerance_us = MATCH_TOLERANCE_S * MICROS_PER_SECOND
    polls_df = positions_df.select(*keys, captured_us.alias("at")).distinct()
    bounds_df = (
        predictions_df.select(*keys, "captured_at")
        .distinct()
        .withColumn("sign", F.explode(F.lit([1, -1])))
        .withColumn(
            "at",
            captured_us
            + F.when(F.col("sign") == 1, tolerance_us).otherwise(-tolerance_us - 1),
        )
    )
    running_count = F.count_if(F.isnull("sign")).over(
        Window.partitionBy(keys).orderBy("at")
    )
    return (
        bounds_df.unionByName(polls_df, allowMissingColumns=True)
        .withColumn("signed", F.col("sign") * running_count)
        .filter(F.isnotnull("sign"))
        .groupBy(*keys, "captured_at")
        .agg(F.sum("signed").alias(output_col))
    )


class FeedAgreement(HourlyView):
    """Checks whether each predicted vehicle appears in the position feed, and on the same line."""

    summary_columns = """
        captured_at timestamp, codigo_linha bigint, prefixo_veiculo bigint, partner_polls bigint,
        agreement string"""
    feeds = (PREDICTIONS, POSITIONS)

    def combine(self, *feed_dfs: DataFrame) -> DataFrame:
        """Union the vehicle records from both feeds. Either feed may lag behind the other."""
        predictions_df, positions_df = feed_dfs
        columns = ["captured_at", "codigo_linha", "prefixo_veiculo"]
        predicted_df = predictions_df.select(
            *columns, F.lit(True).alias("predicted")
        ).dropna()
        observed_df = positions_df.filter(F.isnotnull("prefixo_veiculo")).select(
            *columns, F.lit(False)
        )
        return predicted_df.union(observed_df)

    def evidence(self, batch_df: DataFrame) -> DataFrame:
        """Deduplicate vehicle records, assigning positions near an hour boundary to both hours."""
        tolerance_s = F.when(F.col("predicted"), 0).otherwise(MATCH_TOLERANCE_S)
        hours = F.array(
            _epoch_hour("captured_at", -tolerance_s),
            _epoch_hour("captured_at", tolerance_s),
        )
        return batch_df.distinct().withColumn(
            "hour", F.explode(F.array_distinct(hours))
        )

    def summarise(self, state_df: DataFrame) -> DataFrame:
        """Classify each predicted vehicle per poll as `same_line`, `other_line` or `unseen`."""
        vehicle_keys = ["hour", "prefixo_veiculo"]
        vehicle_line_keys = [*vehicle_keys, "codigo_linha"]
        predictions_df = state_df.filter("predicted")
        positions_df = state_df.filter("NOT predicted")
        any_line_counts_df = _count_matching_polls(
            predictions_df, positions_df, vehicle_keys, "partner_polls"
        )
        agreement = (
            F.when(F.col("same_line_polls") > 0, "same_line")
            .when(F.col("partner_polls") > 0, "other_line")
            .otherwise("unseen")
        )
        return (
            _count_matching_polls(
                predictions_df, positions_df, vehicle_line_keys, "same_line_polls"
            )
            .join(any_line_counts_df, [*vehicle_keys, "captured_at"])
            .withColumn("agreement", agreement)
            .drop("same_line_polls")
        )
