import os
import tempfile

import pytest

from ledgerlens.session import build_session


def data_dir(scale: str) -> str:
    """Folder of the sample tables at ``scale`` (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app="ledgerlens-tests", shuffle_partitions=8)
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlens-ckpt-"))
    yield s
    s.stop()
