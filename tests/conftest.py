import os
import tempfile

import pyarrow.parquet as pq
import pytest

from fleetmerge.session import local_session


def data_dir(name: str) -> str:
    """Folder of one table set (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def arrow_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="fleetmerge-tests")
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fleetmerge-tests-"))
    yield session
    session.stop()
