"""Shared Spark settings and tokenizer fixtures for the corpus tests."""

import pytest

from bordereau.llm.presets import TOKENIZER
from bordereau.llm.tokenizer_files import read_definition
from tests.support.compare import settings


@pytest.fixture
def spark(spark):
    """Yield the shared session with few shuffle partitions and auto-broadcast disabled to mimic large tables."""
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield spark


@pytest.fixture(scope="session")
def definition() -> str:
    return read_definition(TOKENIZER)
