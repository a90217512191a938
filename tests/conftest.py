"""Shared pytest fixtures."""

from collections.abc import Iterator

import numpy as np
import pytest
from pyspark.sql import SparkSession

from tests.awkward import make_edge_case_tables
from tests.support import write_biobank


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Workers can't import from the working directory, so tasks must ship all their code.
        .config("spark.executorEnv.PYTHONSAFEPATH", "1")
        # Results must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    # Launching the JVM forks, which stops the OpenBLAS thread pool. A large matrix multiplication
    # restarts it, whereas an LU factorisation would deadlock if it ran first.
    np.ones((512, 512)) @ np.ones((512, 512))
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def scattered(configure):
    """Disable AQE coalescing so that small shuffles span many partitions, as large ones do."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    """Write a small biobank of edge-case rows and return its directory."""
    return write_biobank(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def awkward_reversed(spark, tmp_path_factory) -> str:
    """Write the edge-case biobank in reverse row order and return its directory."""
    tables = {name: rows[::-1] for name, rows in make_edge_case_tables().items()}
    return write_biobank(tmp_path_factory.mktemp("reversed"), **tables)


@pytest.fixture
def biobank(spark, tmp_path):
    """Provide a factory that writes a biobank from rows and returns its directory."""
    return lambda **tables: write_biobank(tmp_path / "biobank", **tables)


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")
