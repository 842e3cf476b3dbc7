import os
from dataclasses import replace
from pathlib import Path

import pytest

from riskweave.config import SCREENING
from riskweave.operators import joins, ordered
from riskweave.session import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session with a non-UTC time zone, since results must not depend on the session time zone."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    }
    session = build_session("riskweave-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory with saved models and runs but empty data tables."""
    tables = {
        name: rows if name.startswith("model_") else []
        for name, rows in made_up.make_edge_case_tables().items()
    }
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture
def config(tmp_path):
    """Return the default config with a per-test output directory, so jobs can be rerun against the same output."""
    return replace(SCREENING, output_dir=str(tmp_path / "output"))


@pytest.fixture
def shuffled_joins(spark):
    """Disable automatic broadcast joins and partition coalescing to simulate production-sized tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def as_if_large(monkeypatch):
    lower_size_thresholds(monkeypatch)


def lower_size_thresholds(monkeypatch):
    """Lower the size thresholds so that a few hundred rows trigger slicing and salting."""
    monkeypatch.setattr(ordered, "MIN_SLICE_ROWS", 8)
    monkeypatch.setattr(ordered, "SAMPLES_PER_SLICE", 4)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    monkeypatch.setattr(joins, "SAMPLE_SHARE", 1.0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
