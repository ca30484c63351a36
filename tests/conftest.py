import os

import pytest

from rentscope import build_session

@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    return folder
