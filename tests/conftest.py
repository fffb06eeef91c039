"""Shared fixtures. ``TEST_DATA_DIR`` points to the folder that contains the sample datasets."""

import os

import pytest

from tallyloom.schemas import TABLE_SCHEMAS
from tallyloom.session import build_session
from tests.builders import TERMS, make_df, make_beneficiary, write_data_folder
from tests.odd_data import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # Pin the core count and heap size so that memory per task is the same on every machine.
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Tests run many tiny jobs whose runtime is dominated by compiling generated code.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        # By default, Spark retains plans and metrics for the last 1,000 executions, jobs and stages.
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.retainedJobs": "100",
        "spark.ui.retainedStages": "100",
    }
    session = build_session("local[8]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(TABLE_SCHEMAS, ())
    )


@pytest.fixture(params=["sample", "odd"])
def data_dir(request):
    """Parametrize over the non-empty datasets: the sample data and the generated edge cases."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def members(spark):
    return make_df(
        spark,
        [make_beneficiary(state) for state in ("Abia", "Akwa Ibom", "FCT")],
        "beneficiaries",
    )


@pytest.fixture(scope="session")
def terms(spark):
    return make_df(spark, TERMS, "administrations")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
