"""Maintain the table of each vehicle's latest known position, used by a live map."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from buslake.functions import clock
from buslake.operators.fixes import filter_valid_fixes
from buslake.session import new_scratch_path
from buslake.storage import files
from buslake.storage.batches import VersionedTable
from buslake.storage.lake import Lake

_COLUMNS = """
    prefixo_veiculo bigint, codigo_linha bigint, horario_localizacao timestamp,
    captured_at timestamp, latitude_veiculo double, longitude_veiculo double"""

# Order by GPS fix time. The remaining columns are only deterministic tie-breakers.
_PRECEDENCE = (
    "horario_localizacao",
    "captured_at",
    "latitude_veiculo",
    "longitude_veiculo",
    "codigo_linha",
)


def last_positions_table(lake: Lake) -> VersionedTable:
    """Return the versioned table of latest positions, with one row per vehicle."""
    schema = StructType.fromDDL(_COLUMNS)
    return VersionedTable(lake.spark, f"{lake.refined}/ultima-posicao", schema)


def _get_latest_fixes(fixes_df: DataFrame, *keys: str) -> DataFrame:
    latest_fix = F.max(F.struct(*_PRECEDENCE)).alias("fix")
    return fixes_df.groupBy(*keys).agg(latest_fix).select(*keys, "fix.*")


def merge_batch(positions: DataFrame, lake: Lake) -> int:
    """Upsert a batch of positions and return the resulting number of vehicles in the table.

    The merge takes the maximum per vehicle, so it is idempotent and independent of batch order.
    """
    table = last_positions_table(lake)
    updates_df = filter_valid_fixes(positions).select(table.schema.fieldNames())
    return table.replace(
        _get_latest_fixes(table.read().unionByName(updates_df), "prefixo_veiculo")
    )


def upsert_by_day(positions: DataFrame, lake: Lake) -> None:
    """Upsert a backlog one local day at a time, creating one table version per day.

    The backlog is scanned once; each merge reads only that day's latest fix per vehicle.
    """
    dated_df = filter_valid_fixes(positions).withColumn(
        "day", clock.local_date("captured_at")
    )
    daily_df = _get_latest_fixes(dated_df, "day", "prefixo_veiculo")
    staging_path = new_scratch_path(lake.spark, "daily")
    daily_df.hint("rebalance", "day").write.parquet(staging_path, partitionBy="day")
    reader = lake.spark.read.schema(daily_df.drop("day").schema)
    for day_partition in sorted(files.glob_paths(lake.spark, staging_path, "day=*")):
        merge_batch(reader.parquet(f"{staging_path}/{day_partition}"), lake)
