"""Fixtures for the shared Spark session and the query test datasets."""

import os
import uuid

import pytest

from tallywell.session import get_local_session
from tallywell.sources.warehouse import create_database
from tests.odd_dataset import write_odd_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session whose time zone and overwrite mode expose jobs that rely on those settings.

    Failed tasks are retried, as they are on a cluster.
    """
    session = get_local_session(
        8,
        {
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.sources.partitionOverwriteMode": "dynamic",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


class _Datasets(dict):
    """Resolve the typical dataset lazily, so only tests that use it require `TEST_DATA_DIR`."""

    def __missing__(self, name):
        return os.path.join(os.environ["TEST_DATA_DIR"], {"typical": "sf0.001"}[name])


@pytest.fixture(scope="session")
def datasets(tmp_path_factory):
    """Return dataset folders by name: `typical`, `odd` (edge cases) and `empty`."""
    return _Datasets(
        odd=write_odd_dataset(tmp_path_factory.mktemp("odd")),
        empty=write_odd_dataset(tmp_path_factory.mktemp("empty"), empty=True),
    )


@pytest.fixture(params=["typical", "odd", "empty"])
def data_dir(request, datasets):
    """Parametrize a test over all dataset folders."""
    return datasets[request.param]


@pytest.fixture(params=["typical", "odd"])
def filled_dir(request, datasets):
    """Parametrize a test over the non-empty dataset folders."""
    return datasets[request.param]


@pytest.fixture
def work(tmp_path):
    """Create a folder with special characters in its name to catch URL encoding bugs."""
    folder = tmp_path / "work area+%41"
    folder.mkdir()
    return folder


@pytest.fixture
def database(spark, work):
    """Create an empty database and return its name."""
    name = f"test_{uuid.uuid4().hex}"
    create_database(spark, name, str(work / "database"))
    return name
