import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_dir(name: str) -> str:
    """Folder of one data set under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, name)


@pytest.fixture(scope="session")
def spark():
    from tiffin.session import build_session

    session = build_session("local[8]", "tiffin-tests", conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g",
                                                                       "spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
