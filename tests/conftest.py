import os

import pytest

from adpulse.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session("adpulse-tests", cores="4", shuffle_partitions=4)
    yield s


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets."""
    return os.environ["TEST_DATA_DIR"]
