"""Data lake layout: raw, trusted and refined layers, plus an audit area for rejects and reports."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from buslake.operators.screening import rejected
from buslake.session import new_scratch_path
from buslake.storage.batches import AppendTable
from buslake.storage.files import read_parquet, overwrite_parquet

_REJECT_COLUMNS = ["source", "reason", "record"]
_REJECTS_SCHEMA = StructType(
    [StructField(name, StringType()) for name in [*_REJECT_COLUMNS, "digest"]]
)


class Quarantine:
    """Append-only table of a stage's rejected records, with their source, reason and text."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = AppendTable(spark, folder, _REJECTS_SCHEMA)

    def read(self) -> DataFrame:
        """Return the `source`, `reason` and `record` of each rejected row."""
        return self._table.read().select(_REJECT_COLUMNS)

    def keep(
        self, validated_df: DataFrame, source_col: Column | str = "nome_arquivo"
    ) -> None:
        """Append the rejected rows, skipping any already quarantined by an earlier run.

        `source_col` identifies where each row came from.
        """
        rejects_df = (
            rejected(validated_df)
            .select(source_col, "reason", "record")
            .toDF(*_REJECT_COLUMNS)
        )
        rejects_df = rejects_df.withColumn(
            "digest", F.md5(F.to_json(F.struct(_REJECT_COLUMNS)))
        )
        if self._table.log.latest():
            # Source names sort chronologically, so a range filter skips most of the stored history.
            min_source, max_source = rejects_df.agg(
                F.min("source"), F.max("source")
            ).first()
            if min_source is None:
                return
            existing_df = self._table.read().filter(
                F.col("source").between(min_source, max_source)
            )
            rejects_df = rejects_df.join(
                existing_df.select("digest").distinct(), "digest", "left_anti"
            )
        self._table.append(rejects_df.hint("rebalance"))


@dataclass(frozen=True)
class Lake:
    """Root locations of the lake layers, as paths or URIs on any file system Spark can write to."""

    spark: SparkSession
    raw: str
    trusted: str
    refined: str
    audit: str

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> "Lake":
        """Create a lake with each layer in a subdirectory of `root`."""
        return cls(
            spark, f"{root}/raw", f"{root}/trusted", f"{root}/refined", f"{root}/audit"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the cluster's shared scratch directory."""
        return cls.under(spark, new_scratch_path(spark, "lake"))

    def quarantine(self, dataset: str, stage: str) -> Quarantine:
        """Return the quarantine table for a dataset's rows rejected on entry to `stage`."""
        return Quarantine(self.spark, f"{self.audit}/rejects/{dataset}/{stage}")

    def publish(self, name: str, report_df: DataFrame) -> DataFrame:
        """Overwrite a report or model table in the audit area and read it back."""
        folder = f"{self.audit}/reports/{name}"
        overwrite_parquet(report_df, folder)
        return read_parquet(self.spark, folder, report_df.schema)
