import pytest

from strata.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", 8, "strata-tests")
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()
