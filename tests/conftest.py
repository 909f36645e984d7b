"""Shared Spark session and test data directory fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from shelfcast.basket.ingest import csv_path
from shelfcast.basket.layout import PRIMARY_KEYS
from shelfcast.session import build_session
from shelfcast.sources.csv_files import write_csv
from shelfcast.sources.delivery import read_source_table
from shelfcast.sources.schemas import SCHEMAS
from shelfcast.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.builders import write_source_tables


@pytest.fixture(scope="session")
def spark():
    """Spark session with task retries and a non-UTC time zone, which must not affect results."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override Spark session configuration for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(settings):
    """Disable AQE coalescing so small shuffles span multiple partitions, as large ones would."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def small() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_source_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_source_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, [])
    )


@pytest.fixture(scope="session")
def awkward_csv(spark, awkward, tmp_path_factory) -> str:
    """Directory with CSV exports of the six basket tables in the edge-case dataset."""
    csv_dir = str(tmp_path_factory.mktemp("csv"))
    for table in PRIMARY_KEYS:
        write_csv(read_source_table(spark, awkward, table), csv_path(csv_dir, table))
    return csv_dir
