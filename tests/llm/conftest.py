import pytest

from slicewright.session import SEGMENT_ROWS_KEY


@pytest.fixture
def as_if_large(as_if_large, spark):
    """Simulate a large dataset by disabling broadcasts and using tiny batches.

    Segments are large enough for connected components to converge in one or two passes.
    """
    spark.conf.set(SEGMENT_ROWS_KEY, 100)
