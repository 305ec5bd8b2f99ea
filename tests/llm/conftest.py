"""Use few shuffle partitions in these tests, because the jobs have many small stages."""

import pytest


@pytest.fixture(scope="session")
def spark(narrow_spark):
    return narrow_spark
