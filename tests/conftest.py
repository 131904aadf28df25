import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from orderlake.session import get_session
from tests.builders import make_raw_records
from tests.odd_tables import write_empty_tables, write_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a small session whose time zone has a DST transition in the test data; no result may depend on it."""
    return get_session(
        "local[4]",
        {
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.codegen.cache.maxEntries": "1000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "100",
            "spark.log.level": "ERROR",
        },
    )


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def override_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def checkpoints(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> list[DataFrame]:
    """Record the DataFrames that are checkpointed during one test."""
    df_class = type(spark.range(0))
    checkpointed_dfs = []
    original_checkpoint = df_class.checkpoint

    def spy(df: DataFrame) -> DataFrame:
        checkpointed_dfs.append(df.select("*"))
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", spy)
    return checkpointed_dfs


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(data_dir: Path) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_tables(data_dir: Path) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd-tables"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty-tables"))


@pytest.fixture
def shop(tmp_path: Path) -> Callable[..., str]:
    """Return a function that writes landing tables from row overrides. Order IDs default to O0, O1 and so on."""

    def write_landing_tables(orders, customers=({},), products=({},)):
        orders_with_ids = [
            {"order_id": f"O{i}"} | order for i, order in enumerate(orders)
        ]
        tables = {
            "orders": orders_with_ids,
            "customers": customers,
            "products": products,
        }
        return write_tables(
            tmp_path,
            {
                f"landing_{name}": make_raw_records(name, *rows)
                for name, rows in tables.items()
            },
        )

    return write_landing_tables
