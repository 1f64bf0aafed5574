import pytest

from candlewick.session import build_session, work_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[*]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    work_dir(session)
    yield session
