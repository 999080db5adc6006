import pytest


@pytest.fixture()
def rows(spark):
    """Build a frame from tuples and a schema."""
    return lambda data, schema: spark.createDataFrame(data, schema)
