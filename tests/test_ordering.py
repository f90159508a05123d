import random
from itertools import accumulate

import pytest

from gaugeline.operators import ordering
from tests.support.tables import assert_rows


@pytest.mark.parametrize("count", [0, 1, 500])
def test_row_numbers_are_consecutive_across_partitions(spark, settings, count):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = ordering.with_global_row_number(
        spark.range(count).selectExpr("-id AS n"), ["n"], "serial", first=10
    )
    assert_rows(numbered_df, zip(range(1 - count, 1), range(10, 10 + count)))
