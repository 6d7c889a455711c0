"""Contract tests for the Parquet and JDBC warehouses. Derby runs embedded in the test JVM."""

import uuid

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from buslake.storage import warehouse as tables
from buslake.storage.jdbc import DIALECTS, JdbcWarehouse, SqlBuilder
from buslake.storage.warehouse import load_new_files
from tests.support import assert_rows_equal, after_noon, make_df, collect_rows


@pytest.fixture
def database(spark):
    return JdbcWarehouse(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=2
    )


@pytest.fixture(params=["warehouse", "database"])
def either(request):
    return request.getfixturevalue(request.param)


def make_table_df(spark, table, rows):
    return make_df(spark, table.schema.toDDL(), rows)


def reading(file_name: str, line_code: int | None = -7) -> tuple:
    line_fields = (" Praça\n'1' ", line_code, 1, None, "", 2)
    return (
        "23:59:00",
        *line_fields,
        2**40,
        None,
        after_noon(0.25),
        -23.5,
        0.0,
        file_name,
    )


def test_files_load_once_preserving_duplicate_rows_and_exact_values(spark, either):
    table = tables.POSITIONS
    first_batch = [reading("a"), reading("a"), (*[None] * 12, "b")]
    assert collect_rows(either.read(table)) == []
    assert load_new_files(either, table, make_table_df(spark, table, first_batch)) == 3
    second_batch = [reading("a", 1), reading("c")]
    assert load_new_files(either, table, make_table_df(spark, table, second_batch)) == 1
    assert either.read(table).dtypes == make_table_df(spark, table, []).dtypes
    assert_rows_equal(either.read(table), [*first_batch, reading("c")])


def test_full_refresh_is_atomic(spark, either):
    def make_lines_df(*codes):
        return make_table_df(
            spark, tables.LINES, [(code, False, 1, "N1,10") for code in codes]
        )

    either.load(tables.LINES, make_lines_df(1, 2))
    either.load(tables.LINES, make_lines_df(3))
    failing_df = make_lines_df(4).union(
        make_lines_df(5).withColumn("letreiro", F.raise_error("staged failure"))
    )
    with pytest.raises(Exception, match="staged failure"):
        either.load(tables.LINES, failing_df)
    assert collect_rows(either.read(tables.LINES), "codigo_linha") == [(3,)]


def test_reload_cannot_change_table_schema(spark, either):
    narrow_schema = "codigo_linha int, circular boolean, sentido int, letreiro string"
    df = make_df(spark, narrow_schema, [(1, True, 1, "a")])
    either.load(tables.LINES, df)
    with pytest.raises(Exception, match="(?i)boolean"):
        either.load(tables.LINES, df.withColumn("circular", F.lit(0.5)))
    assert either.read(tables.LINES).dtypes[0] == ("codigo_linha", "bigint")
    assert collect_rows(either.read(tables.LINES)) == [(1, True, 1, "a")]


def test_generated_keys_are_positive_and_never_reused(spark, either):
    titles_df = make_df(spark, "title string", [("a",), ("a",), (None,)])
    either.load(tables.TODOS, titles_df)
    either.load(tables.TODOS, titles_df)
    keys = [key for key, _ in collect_rows(either.read(tables.TODOS))]
    assert len(set(keys)) == 6 and min(keys) > 0


def test_task_retry_during_load_does_not_duplicate_rows(spark, either):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("staged loss of an executor")

    rows = [reading(f"poll{n % 3}", n) for n in range(30)]
    input_df = make_table_df(spark, tables.POSITIONS, rows).repartition(2)
    assert (
        either.load(
            tables.POSITIONS, input_df.mapInArrow(fail_first_attempt, input_df.schema)
        )
        == 30
    )
    assert_rows_equal(either.read(tables.POSITIONS), rows)


def test_value_rejected_by_database_rolls_back_entire_load(spark, database):
    table = tables.Table("tb_short", "code int, name varchar(3)", full_refresh=True)
    database.load(table, make_table_df(spark, table, [(1, "old")]))
    with pytest.raises(Exception, match="truncation"):
        database.load(table, make_table_df(spark, table, [(2, "new"), (3, "too long")]))
    assert collect_rows(database.read(table)) == [(1, "old")]


def test_rows_staged_twice_by_a_retried_task_are_published_once(
    spark, database, monkeypatch
):
    original_stage = database._stage
    monkeypatch.setattr(
        database, "_stage", lambda *args: (original_stage(*args), original_stage(*args))
    )
    rows = [reading("a"), reading("a")]
    database.load(tables.POSITIONS, make_table_df(spark, tables.POSITIONS, rows))
    assert_rows_equal(database.read(tables.POSITIONS), rows)


def test_ddl_uses_dialect_specific_key_and_type_syntax():
    table = tables.Table("tb", "id identity, at time, x double, nome_arquivo text")
    assert SqlBuilder(DIALECTS["postgresql"], "s").create(table) == [
        'CREATE TABLE "s"."tb" ("id" BIGINT GENERATED ALWAYS AS IDENTITY, "at" TIME, '
        '"x" DOUBLE PRECISION, "nome_arquivo" TEXT)',
        'CREATE INDEX tb_files ON "s"."tb" ("nome_arquivo")',
    ]
    assert SqlBuilder(DIALECTS["mysql"], "s").create(table) == [
        "CREATE TABLE `s`.`tb` (`id` BIGINT AUTO_INCREMENT PRIMARY KEY, `at` TIME, "
        "`x` DOUBLE, `nome_arquivo` TEXT)",
        "CREATE INDEX tb_files ON `s`.`tb` (`nome_arquivo`(191))",
    ]
