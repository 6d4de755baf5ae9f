import pytest

from gistmill.functions.text import Analyzer
from gistmill.session import build_session
from tests import odd_corpus
from tests.brute_force import ReferenceModel
from tests.support import STOP_WORDS, get_sample_folder


def pytest_addoption(parser):
    parser.addoption(
        "--corpus",
        help="compare the queries on this folder of tables instead of the built-in corpus",
    )


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("gistmill-tests", "local[4]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def corpus_dir(request, tmp_path_factory):
    """Directory containing the smallest sample tables plus the handwritten edge-case rows."""
    return _prepare_corpus(request, tmp_path_factory, "sf0.001")


@pytest.fixture(scope="session")
def model(corpus_dir):
    return ReferenceModel(corpus_dir)


@pytest.fixture(scope="session")
def sample(request, tmp_path_factory):
    """Reference model over a corpus large enough to train models and evaluate estimates, including edge-case rows."""
    return ReferenceModel(_prepare_corpus(request, tmp_path_factory, "sf0.01"))


@pytest.fixture(scope="session")
def analyzer():
    return Analyzer(STOP_WORDS)


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of a test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def _prepare_corpus(request, tmp_path_factory, scale):
    if custom_dir := request.config.getoption("--corpus"):
        return custom_dir
    return odd_corpus.write(tmp_path_factory.mktemp("corpus"), get_sample_folder(scale))
