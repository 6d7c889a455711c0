"""Warehouse table definitions, the `Warehouse` protocol and a Parquet-backed implementation."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from buslake.session import new_scratch_path
from buslake.storage.batches import AppendTable, FileLedgerTable, VersionedTable

_SPARK_TYPES = {
    "text": "string",
    "varchar": "string",
    "time": "string",
    "identity": "bigint",
}


@dataclass(frozen=True)
class Table:
    """Warehouse table definition: `name type` column pairs and load mode (full refresh or append).

    A `polled` table is loaded every few minutes, too often to scan it for already loaded files.
    """

    name: str
    definition: str
    full_refresh: bool = False
    polled: bool = False

    @property
    def types(self) -> dict[str, str]:
        """Database type by column name; `identity` is a warehouse-generated surrogate key."""
        return dict(column.split() for column in self.definition.split(","))

    @property
    def loaded_columns(self) -> list[str]:
        """The columns a load must supply, which excludes identity columns."""
        return [name for name, col_type in self.types.items() if col_type != "identity"]

    @property
    def schema(self) -> StructType:
        """The table's Spark schema, with `time` columns as `HH:mm:ss` strings."""
        base_types = {
            name: col_type.partition("(")[0] for name, col_type in self.types.items()
        }
        return StructType.fromDDL(
            ", ".join(
                f"{name} {_SPARK_TYPES.get(col_type, col_type)}"
                for name, col_type in base_types.items()
            )
        )


# Dashboards depend on these table and column names.
LINES = Table(
    "tb_linhas",
    "codigo_linha bigint, circular boolean, sentido int, letreiro text",
    full_refresh=True,
)
STOPS = Table(
    "tb_paradas",
    """codigo_parada bigint, nome_parada text, endereco_parada text, latitude double,
    longitude double""",
    full_refresh=True,
)
LINE_STOPS = Table(
    "tb_paradasporlinhas",
    """codigo_linha bigint, codigo_parada bigint, nome_parada text, latitude double,
    longitude double""",
    full_refresh=True,
)
POSITIONS = Table(
    "tb_buscar_posicao",
    """horario_referencia time, letreiro_completo text, codigo_linha bigint, sentido_operacao int,
    letreiro_destino text, letreiro_origem text, quantidade_veiculos int, prefixo_veiculo bigint,
    acessivel boolean, horario_localizacao timestamp, latitude_veiculo double,
    longitude_veiculo double, nome_arquivo text""",
    polled=True,
)
PREDICTIONS = Table(
    "tb_buscar_previsao_linha",
    """codigo_linha bigint, codigo_parada bigint, nome_parada text, latitude_parada double,
    longitude_parada double, prefixo_veiculo bigint, horario_chegada time, acessivel boolean,
    horario_localizacao timestamp, latitude_veiculo double, longitude_veiculo double,
    nome_arquivo text""",
    polled=True,
)
RIDERSHIP = Table(
    "tb_pass_transportados",
    """data date, grupo varchar(100), lote varchar(50), empresa varchar(100), linha varchar(100),
    passpag int, passgra int, passtot int, letreiro varchar(100), nome_arquivo text""",
)
TODOS = Table("tb_todos", "id identity, title varchar(255)")


class Warehouse(Protocol):
    """Warehouse interface. Tables are created on first load; loads are atomic and raise on failure."""

    def read(self, table: Table) -> DataFrame:
        """Read all rows of the table."""

    def loaded_files(self, table: Table) -> DataFrame:
        """Return the distinct `nome_arquivo` values in the table."""

    def load(self, table: Table, df: DataFrame) -> int:
        """Overwrite or append according to `table.full_refresh`, and return the loaded row count."""


def load_new_files(warehouse: Warehouse, table: Table, df: DataFrame) -> int:
    """Append only the rows whose source file is not yet in the warehouse table."""
    new_rows_df = df.join(warehouse.loaded_files(table), "nome_arquivo", "left_anti")
    return warehouse.load(table, new_rows_df)


class ParquetWarehouse:
    """Parquet warehouse on shared storage, for when a database is too small or unavailable."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root

    @classmethod
    def scratch(cls, spark: SparkSession) -> "ParquetWarehouse":
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def _stored(self, table: Table) -> VersionedTable | AppendTable:
        if table.full_refresh:
            table_cls = VersionedTable
        else:
            table_cls = FileLedgerTable if table.polled else AppendTable
        return table_cls(self._spark, f"{self._root}/{table.name}", table.schema)

    def read(self, table: Table) -> DataFrame:
        """Read all rows of the table."""
        return self._stored(table).read().select(*table.types)

    def loaded_files(self, table: Table) -> DataFrame:
        """Return the distinct `nome_arquivo` values, using the file ledger for polled tables."""
        storage = self._stored(table)
        storage.log.publish_ready()
        return (
            (storage.files() if table.polled else storage.read())
            .select("nome_arquivo")
            .distinct()
        )

    def load(self, table: Table, df: DataFrame) -> int:
        """Overwrite or append according to `table.full_refresh`, and return the loaded row count."""
        storage = self._stored(table)
        storage.log.publish_ready()
        for identity_col in table.types.keys() - table.loaded_columns:
            max_id = storage.read().agg(F.max(identity_col)).first()[0] or 0
            df = df.withColumn(
                identity_col, F.monotonically_increasing_id() + max_id + 1
            )
        return storage.replace(df) if table.full_refresh else storage.append(df)
