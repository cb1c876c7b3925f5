"""The Spark session that all tests share."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from regloom.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    yield build_session("local[4]", shuffle_partitions=8)
