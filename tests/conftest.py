import os
from pathlib import Path

import pytest

from daybook.storage import Stage
from tests.awkward import EdgeCaseGenerator
from tests.support import local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return local_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture
def stage(spark):
    with Stage.temporary(spark) as temp_stage:
        yield temp_stage


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample exports `sf0.001`, `sf0.01` and `sf0.1`."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return str(EdgeCaseGenerator(seed=1).write(tmp_path_factory.mktemp("awkward")))
