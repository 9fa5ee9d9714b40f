import os
from pathlib import Path

import pytest

from deskfunnel import Warehouse
from deskfunnel.operators import counted, skew
from deskfunnel.session import build_session
from tests.awkward_data import write_edge_case_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Fail on implicit cross joins, and use a time zone with daylight saving to expose any
    # calculation that wrongly depends on the session time zone.
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
        "spark.log.level": "ERROR",
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.session.timeZone": "America/Santiago",
        "spark.sql.shuffle.partitions": "8",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def dense_sample(monkeypatch):
    """Raise the sample rate so that hot keys in small tables are split as they are at scale."""
    monkeypatch.setattr(skew, "SAMPLE_RATE", 0.15)


@pytest.fixture
def small_salts(monkeypatch):
    """Lower the hot key threshold so that joins on counted keys are salted as they are at scale."""
    monkeypatch.setattr(counted, "MIN_ROWS_PER_SALT", 2)


@pytest.fixture
def shuffled_joins(spark):
    """Disable automatic broadcasts and partition coalescing so that joins shuffle as at scale."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
