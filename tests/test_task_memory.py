"""Rows are spread before they are combined, so that no task holds all rows of a large file."""

from __future__ import annotations

import pytest

from daybook.sources import raw
from daybook.sources.landing import once_each
from daybook.streaming.feed_upsert import winning_changes
from daybook.streaming.sales import inserted_rows


@pytest.mark.parametrize("table, combine", [(raw.APP_LOG, once_each), (raw.FEED, winning_changes), (raw.FEED, inserted_rows)])
def test_nothing_is_combined_where_files_are_read(spark, small_tables, table, combine):
    rows = combine(raw.read_table(spark, small_tables, table))
    plan = rows._jdf.queryExecution().sparkPlan().toString() + rows._jdf.queryExecution().executedPlan().toString()
    before_shuffle = plan[plan.rindex("Exchange"):]
    assert "Scan" in before_shuffle and "Aggregate" not in before_shuffle
