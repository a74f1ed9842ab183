"""Shared fixtures: a Spark session and synthetic city data."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from meterhouse.plans.layers import Layers
from meterhouse.plans.warehouse import Warehouse
from meterhouse.session import start_session
from meterhouse.settings import Settings
from tests import city

# The JVM's optimizing JIT compiler costs more than it saves on hundreds of tiny queries.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a Spark session in a time zone with DST to expose time-zone-dependent results."""
    session = start_session(
        "local[4]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "4",
            "spark.buffer.pageSize": "1m",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def catalogs(spark: SparkSession) -> dict[str, DataFrame]:
    """Return the five synthetic lookup tables, keyed by name."""
    return {
        name: city.make_catalog_df(spark, name, rows)
        for name, rows in city.CATALOGS.items()
    }


@pytest.fixture
def layers_of(
    spark: SparkSession, catalogs: dict[str, DataFrame]
) -> Callable[..., Layers]:
    """Return a factory that builds ``Layers`` from a list of landing rows."""

    def make_layers(rows: list[dict], settings: Settings = Settings()) -> Layers:
        sources = {"raw_trips": city.make_landing_df(spark, rows), **catalogs}
        return Layers(spark, sources.get, settings)

    return make_layers


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    """Return an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def source_dir(tmp_path) -> str:
    """Create a source directory with only the lookup tables. Its name resembles a period."""
    directory = tmp_path / "inbox 2019-07"
    directory.mkdir()
    city.write_catalogs(directory)
    return str(directory)
