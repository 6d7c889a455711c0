"""JDBC-backed warehouse implementation.

Spark commits JDBC writes per task, so a failed job could leave a file or catalogue partially
loaded. To keep loads atomic, rows are written to a staging table in parallel and then inserted
into the target table in a single transaction.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from buslake.functions import clock
from buslake.session import checkpoint
from buslake.storage.warehouse import Table

_ROW_ID_COLUMN = "load_row_id"


@dataclass(frozen=True)
class Dialect:
    """Database-specific settings. Type and cast mappings are keyed by `Table` column type."""

    jdbc_class: str
    types: Mapping[str, str]
    from_staging: Mapping[str, str] = field(default_factory=dict)
    quote: str = '"'
    file_index: str = "{}"


DIALECTS = {
    "postgresql": Dialect(
        "org.postgresql.Driver",
        {
            "double": "DOUBLE PRECISION",
            "identity": "BIGINT GENERATED ALWAYS AS IDENTITY",
        },
        from_staging={"time": "CAST({} AS TIME)"},
    ),
    "mysql": Dialect(
        "com.mysql.cj.jdbc.Driver",
        {"timestamp": "DATETIME(6)", "identity": "BIGINT AUTO_INCREMENT PRIMARY KEY"},
        quote="`",
        file_index="{}(191)",
    ),
    "derby": Dialect(
        "org.apache.derby.jdbc.EmbeddedDriver",
        {"text": "VARCHAR(32672)", "identity": "BIGINT GENERATED ALWAYS AS IDENTITY"},
        from_staging={
            "text": "CAST({} AS VARCHAR(32672))",
            "varchar": "CAST({} AS VARCHAR(32672))",
            "time": "CAST(CAST({} AS VARCHAR(8)) AS TIME)",
        },
    ),
}


class SqlBuilder:
    """Builds dialect-specific SQL for the tables in a database schema."""

    def __init__(self, dialect: Dialect, schema: str):
        self._dialect, self._schema = dialect, schema

    def quoted(self, name: str) -> str:
        """Quote an identifier to preserve its case."""
        quote_char = self._dialect.quote
        return quote_char + name.replace(quote_char, quote_char * 2) + quote_char

    def qualified(self, table_name: str) -> str:
        """Return the schema-qualified table name."""
        return f"{self.quoted(self._schema)}.{self.quoted(table_name)}"

    def create(self, table: Table) -> list[str]:
        """Build the table DDL, indexing any `nome_arquivo` column for fast loaded-file lookups."""
        columns = ", ".join(
            f"{self.quoted(name)} {self._dialect.types.get(col_type, col_type.upper())}"
            for name, col_type in table.types.items()
        )
        target = self.qualified(table.name)
        statements = [f"CREATE TABLE {target} ({columns})"]
        if "nome_arquivo" in table.types:
            index_key = self._dialect.file_index.format(self.quoted("nome_arquivo"))
            statements.append(
                f"CREATE INDEX {table.name}_files ON {target} ({index_key})"
            )
        return statements

    def publish(
        self, table: Table, staging_table: str, has_duplicates: bool
    ) -> list[str]:
        """Build the statements that load staged rows into the table, deduplicated by row ID."""
        columns = ", ".join(map(self.quoted, table.loaded_columns))
        select_exprs = [self.quoted(_ROW_ID_COLUMN)]
        for name in table.loaded_columns:
            cast = self._dialect.from_staging.get(
                table.types[name].partition("(")[0], "{}"
            )
            select_exprs.append(
                f"{cast.format(self.quoted(name))} AS {self.quoted(name)}"
            )
        subquery = f"SELECT {'DISTINCT ' if has_duplicates else ''}{', '.join(select_exprs)} FROM {staging_table}"
        target = self.qualified(table.name)
        insert = f"INSERT INTO {target} ({columns}) SELECT {columns} FROM ({subquery}) staged"
        return [f"DELETE FROM {target}", insert] if table.full_refresh else [insert]

    def select(self, table: Table) -> str:
        """Build a query for all rows, casting `time` columns to strings."""
        columns = ", ".join(
            ("CAST({0} AS CHAR(8)) AS {0}" if col_type == "time" else "{}").format(
                self.quoted(name)
            )
            for name, col_type in table.types.items()
        )
        return f"SELECT {columns} FROM {self.qualified(table.name)}"

    def files(self, table: Table) -> str:
        """Build a query for the distinct source file names in the table."""
        return f"SELECT DISTINCT {self.quoted('nome_arquivo')} FROM {self.qualified(table.name)}"


class JdbcWarehouse:
    """Warehouse backed by a PostgreSQL, MySQL or Derby schema.

    `connections` caps the number of concurrent connections. `properties` holds the credentials,
    such as `user` and `password`. Timestamps are stored in UTC.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        schema: str = "transit",
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        db_type = url.removeprefix("jdbc:").partition(":")[0]
        if db_type not in DIALECTS:
            raise ValueError(
                f"unsupported database {db_type!r}; use one of {', '.join(DIALECTS)}"
            )
        self._spark = spark
        self._url = url
        self._schema = schema
        self._connections = connections
        self._properties = dict(properties or {})
        self._jdbc_class = DIALECTS[db_type].jdbc_class
        self._options = {"url": url, "driver": self._jdbc_class, **self._properties}
        self._sql = SqlBuilder(DIALECTS[db_type], schema)

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        java = self._spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self._properties)
        class_loader = java.lang.Thread.currentThread().getContextClassLoader()
        jdbc_driver = class_loader.loadClass(self._jdbc_class).newInstance()
        with closing(jdbc_driver.connect(self._url, properties)) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
                connection.commit()
            finally:
                connection.rollback()

    def _execute(self, *statements: str) -> None:
        with self._transaction() as cursor:
            for statement in statements:
                cursor.execute(statement)

    def _count(self, source: str) -> int:
        with self._transaction() as cursor:
            result = cursor.executeQuery(f"SELECT COUNT(*) FROM {source}")
            result.next()
            return result.getLong(1)

    def _ensure(self, table: Table) -> None:
        try:
            self._count(f"{self._sql.qualified(table.name)} WHERE 1 = 0")
        except Py4JJavaError:
            # The schema may already exist. Any other failure will surface in CREATE TABLE below.
            with suppress(Py4JJavaError):
                self._execute(f"CREATE SCHEMA {self._sql.quoted(self._schema)}")
            self._execute(*self._sql.create(table))

    def _reader(self, table: Table) -> DataFrameReader:
        self._ensure(table)
        return self._spark.read.options(
            **self._options, preferTimestampNTZ=True, fetchsize=10_000
        )

    def read(self, table: Table) -> DataFrame:
        """Read the table in parallel, partitioned by its first integer column modulo `connections`."""
        partition_col = next(
            col.name for col in table.schema if isinstance(col.dataType, IntegralType)
        )
        bucket_expr = f"ABS(MOD(COALESCE({self._sql.quoted(partition_col)}, 0), {self._connections}))"
        df = self._reader(table).jdbc(
            self._url,
            f"({self._sql.select(table)}) stored_rows",
            predicates=[
                f"{bucket_expr} = {bucket}" for bucket in range(self._connections)
            ],
        )
        timestamp_cols = {
            name: clock.wall_time_to_instant(F.col(name), "UTC")
            for name in _get_timestamp_columns(table)
        }
        return df.withColumns(timestamp_cols).to(table.schema)

    def loaded_files(self, table: Table) -> DataFrame:
        """Return the distinct `nome_arquivo` values, pushing the query down to the database."""
        return checkpoint(
            self._reader(table).load(format="jdbc", query=self._sql.files(table))
        )

    def load(self, table: Table, df: DataFrame) -> int:
        """Overwrite or append according to `table.full_refresh`, and return the loaded row count.

        Rows are assigned IDs and checkpointed first. If an executor is lost after its task has
        committed, the retry stages the same IDs again and the final insert deduplicates them.
        """
        self._ensure(table)
        utc_cols = {
            name: clock.wall_time(name, "UTC") for name in _get_timestamp_columns(table)
        }
        df_with_ids = checkpoint(
            df.select(table.loaded_columns)
            .withColumns(utc_cols)
            .withColumn(_ROW_ID_COLUMN, F.monotonically_increasing_id())
        )
        row_count = df_with_ids.count()
        staging_table = self._sql.qualified(f"staging_{uuid.uuid4().hex}")
        try:
            self._stage(df_with_ids, staging_table)
            self._execute(
                *self._sql.publish(
                    table, staging_table, self._count(staging_table) > row_count
                )
            )
        finally:
            with suppress(Py4JJavaError):
                self._execute(f"DROP TABLE {staging_table}")
        return row_count

    def _stage(self, df_with_ids: DataFrame, staging_table: str) -> None:
        writer = df_with_ids.repartition(
            self._connections, _ROW_ID_COLUMN
        ).write.options(**self._options)
        writer.save(
            format="jdbc", mode="append", dbtable=staging_table, batchsize=10_000
        )


def _get_timestamp_columns(table: Table) -> list[str]:
    return [name for name, col_type in table.types.items() if col_type == "timestamp"]
