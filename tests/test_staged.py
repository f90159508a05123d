import random
from collections import defaultdict

import pytest

from gaugeline.operators.append import with_conflict_groups
from gaugeline.schemas import SERIES_KEY
from tests.support.deliveries import day
from tests.support.tables import assert_rows, rows_of


def append_staged_reference(keyed_rows, stored_rows):
    table = {row[:5]: row for row in stored_rows}
    rows_by_unit = defaultdict(set)
    statuses = []
    stored_keys = set(table)
    for delivery_id, row_no, *row in keyed_rows:
        rows_by_unit[delivery_id, *row[:4]].add((row_no, *row))
    for unit_key, rows in sorted(rows_by_unit.items()):
        incoming_by_key = {row[1:6]: row[1:] for row in rows}
        if len(incoming_by_key) < len(rows):
            status = "repeats_itself"
        elif stored_keys & incoming_by_key.keys():
            status = "hits_store"
        elif any(key in table for key in incoming_by_key):
            status = "hits_earlier"
        else:
            status = "appended"
            table.update(incoming_by_key)
        statuses.append((*unit_key, len(rows), status))
    return statuses, table.values()


def test_independent_conflicts_in_one_series_form_separate_groups(spark):
    series_key_exprs = [f"1L AS {name}" for name in SERIES_KEY]
    conflicts_df = with_conflict_groups(
        spark.range(90).selectExpr(
            *series_key_exprs, "id AS delivery_id", "id div 3 AS slot"
        )
    )
    assert_rows(conflicts_df.groupBy("group_id").count().select("count"), [(3,)] * 30)
