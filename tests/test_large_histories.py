"""Jobs that train tree models repartition histories too large for the configured partition count."""

import pytest

from hoopline.defaults import AS_OF
from hoopline.queries import streams


def test_streamed_fixtures_are_scored(spark, odd_dir):
    probabilities = (
        streams.stream_fixture_scoring(spark, odd_dir).toPandas().home_probability
    )
    assert len(probabilities) and probabilities.between(0, 1).all()
