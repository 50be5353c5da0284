import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from facetflow.session import local_session

    checkpoints = tempfile.mkdtemp(prefix="facetflow-test-")
    session = local_session(8, 8, spark__checkpoint__dir=checkpoints)
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()
