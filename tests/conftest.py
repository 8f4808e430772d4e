import os

import pytest

from tests import awkward
from tests.support import write_tables
from touchline.session import session_builder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("touchline-tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.ui.showConsoleProgress", "false")
        # Results must not depend on the time zone, so use one with DST and a half-hour offset.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Map dataset names to directories for the generated, small dirty and empty datasets."""
    root = os.environ["TEST_DATA_DIR"]
    return {
        **{scale: f"{root}/{scale}" for scale in ("sf0.001", "sf0.01", "sf0.1")},
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=1)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
