import os
import shutil

import pytest

from pixloom.runtime import build_session
from pixloom.sources.tables import SCHEMAS
from tests.unusual_tables import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # This time zone has a DST transition in the test month, which must not affect any result.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Retry a failed task once, to mimic task retries on a cluster.
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def unusual_dir(spark, data_dir, tmp_path_factory):
    """Return a directory of edge-case tables (nulls, duplicates, ties, extreme values) and the standard models."""
    return _write_tables_with_models(
        tmp_path_factory.mktemp("unusual"), make_edge_case_tables(), data_dir
    )


@pytest.fixture(scope="session")
def empty_dir(spark, data_dir, tmp_path_factory):
    """Return a directory of empty tables and the standard models."""
    return _write_tables_with_models(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, ()), data_dir
    )


@pytest.fixture
def settings_of(spark):
    """Yield a function that sets a Spark config value for the duration of one test."""
    overridden_keys = []

    def set_conf(key, value):
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_large(settings_of):
    """Disable automatic broadcast joins and partition coalescing so Spark plans as it would for large tables."""
    settings_of("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings_of("spark.sql.adaptive.coalescePartitions.enabled", "false")


def _write_tables_with_models(output_dir, tables, data_dir):
    write_tables(output_dir, tables)
    for name in ("model_params.parquet", "network_params.parquet"):
        shutil.copyfile(f"{data_dir}/{name}", output_dir / name)
    return str(output_dir)
