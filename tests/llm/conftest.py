import pytest

from candlewick.session import build_session, work_dir

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = ("amber basin cedar delta ember fjord grove harbor island jungle kettle lagoon meadow nectar orchard prairie "
         "quarry river summit tundra urchin valley willow yonder zephyr anchor breeze copper dune echo").split()


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[*]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    work_dir(session)
    yield session


@pytest.fixture
def documents(spark):
    """Build a documents table from (doc_id, text) rows, with nulls in the other columns."""

    def build(rows):
        return spark.createDataFrame([(i, t, None, None, None) for i, t in rows], DOCUMENT)

    return build


@pytest.fixture
def prose():
    """Made-up text of ``n`` words that depends on ``seed``."""
    import random

    return lambda seed, n: " ".join(random.Random(seed).choices(WORDS, k=n))
