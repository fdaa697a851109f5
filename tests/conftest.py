import os
from pathlib import Path

import pytest

from ringledger.session import build_session
from ringledger.sinks.warehouse import Warehouse
from tests.odd_tables import write_with_edge_case_rows

# Results must not depend on the time zone, so test with one that has a UTC offset and DST.
TIME_ZONE = "Europe/Paris"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="run the plans on this folder of TEST_DATA_DIR, instead of sf0.001 plus odd rows",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    jvm_options = [
        "-XX:+UseParallelGC",
        "-XX:ReservedCodeCacheSize=512m",
        f"-Duser.timezone={TIME_ZONE}",
        f"-Dderby.system.home={tmp_path_factory.mktemp('derby')}",
    ]
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.session.timeZone": TIME_ZONE,
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(jvm_options),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(request, test_data, tmp_path_factory) -> str:
    """Return the folder of input tables that the plans run on."""
    dataset_name = request.config.getoption("--tables", None)
    if dataset_name:
        return str(test_data / dataset_name)
    folder = tmp_path_factory.mktemp("tables")
    write_with_edge_case_rows(test_data / "sf0.001", folder)
    return str(folder)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
