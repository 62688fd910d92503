"""Shared fixtures for the Spark session and test extracts."""

import pytest

from bordereau import read_extract
from bordereau.operators.ordered import MIN_BLOCK_ROWS_SETTING
from bordereau.session import build_session
from tests.support.book import (
    CLAIM,
    INSURED_ENTITIES,
    INVOICE,
    POLICY,
    make_segment,
    upper_segments,
)
from tests.support.compare import settings
from tests.support.extracts import EdgeCaseRowGenerator, write_extract


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "bordereau-tests",
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Far from the reporting time zone, to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward_extract(tmp_path_factory) -> str:
    return write_extract(
        tmp_path_factory.mktemp("awkward"), **EdgeCaseRowGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty_extract(tmp_path_factory) -> str:
    return write_extract(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def mart_of(spark, tmp_path_factory):
    """Return a factory that builds a mart from the given extract table rows."""
    return lambda **tables: read_extract(
        spark, write_extract(tmp_path_factory.mktemp("extract"), **tables)
    )


@pytest.fixture
def book(mart_of):
    """Return a mart factory with a default record for each parent entity. Given tables override the defaults."""
    default_tables = {
        "insurance_policy": [POLICY],
        "exposure_peril": INSURED_ENTITIES,
        "policy_exposure_characteristics": upper_segments(),
        "peril_characteristics": [make_segment("A", 1, 0, 10)],
        "policy_modification": [{"locator": "M", "name": "policy.create"}],
        "invoice": [INVOICE],
        "claim": [CLAIM],
    }
    return lambda **tables: mart_of(**default_tables | tables)


@pytest.fixture
def as_on_a_cluster(spark):
    """Force large-scale code paths on small data: shuffle joins and splitting skewed groups into blocks."""
    with settings(
        spark,
        {MIN_BLOCK_ROWS_SETTING: "3", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield
