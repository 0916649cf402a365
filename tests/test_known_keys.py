"""Key filters: no stored key is missed, few new ones are looked up, and the history is not shuffled for them."""

import pytest
from pyspark.sql import functions as F

from wattlake.operators.stored import PIPELINE_KEY
from wattlake.sources.known_keys import key_filter, possibly_known


def numbered(spark, first, last):
    """Keys made up for the test; every hundredth has a null part."""
    return spark.range(first, last).select(
        F.when(F.col("id") % 100 != 0, F.col("id").cast("string")).alias("pipeline_id"),
        F.concat(F.lit("site-"), F.col("id")).alias("site"))


@pytest.mark.parametrize("size", [0, 1, 33, 20_000])
def test_filter_holds_every_key_and_few_others(spark, size):
    filters = key_filter(numbered(spark, 0, size), PIPELINE_KEY).unionByName(key_filter(numbered(spark, 0, 5), PIPELINE_KEY))
    asked = numbered(spark, 0, 40_000)
    found = {int(r.site[5:]) for r in possibly_known(asked.union(asked), PIPELINE_KEY, filters).collect()}
    held = set(range(max(size, 5)))
    assert held <= found and len(found - held) < 200
