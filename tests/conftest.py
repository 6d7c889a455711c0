"""Shared fixtures: a session-scoped local SparkSession and a fresh lake and warehouse per test."""

import pytest

from buslake.session import build_session
from buslake.storage.lake import Lake
from buslake.storage.warehouse import ParquetWarehouse
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(spark_dir / "shared"),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Dderby.system.home={spark_dir}",
        "spark.log.level": "OFF",
        "spark.sql.shuffle.partitions": "8",
        # Neither UTC nor the bus network's time zone, to expose any reliance on this setting.
        "spark.sql.session.timeZone": "Australia/Adelaide",
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow two attempts per task to mirror a cluster, where tasks are retried after executor loss.
    return build_session("local[*,2]", spark_conf)


@pytest.fixture(scope="session")
def awkward_folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(spark, data_dir)
    return str(data_dir)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake.under(spark, str(tmp_path / "lake"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return ParquetWarehouse(spark, str(tmp_path / "warehouse"))
