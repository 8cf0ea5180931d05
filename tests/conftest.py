import os
import uuid

import pytest

from meterhouse.session import build_session
from meterhouse.sinks.catalog import Dataset
from meterhouse.storage import scratch_path
from tests.odd_tables import write_empty_tables, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a time zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data sf0.001", False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def lookup_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("lookups")
    zones_csv = "LocationID,Borough,Zone,service_zone\n1,N,Quay,\n"
    (directory / "taxi_zone_lookup.csv").write_text(zones_csv)
    (directory / "payment_type_lookup.csv").write_text(
        "payment_type,description\n1,Card\n"
    )
    return str(directory)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def dataset(spark):
    return Dataset(spark, f"test_{uuid.uuid4().hex}", scratch_path(spark, "a dataset"))


@pytest.fixture
def settings(spark):
    """Override Spark SQL configs for the duration of one test."""
    original_conf = {}

    def set_conf(**overrides):
        for name, value in overrides.items():
            key = "spark.sql." + name.replace("_", ".")
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
