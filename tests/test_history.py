"""Jobs without reference SQL against plain versions, over the stored tables with
nulls, repeated rows and repeated keys."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

from compare import sf_dir
from shelfline.operators.deliveries import eligible_lines
from shelfline.plans import jobs
from shelfline.schema import CELL_COLUMNS
from shelfline.sources.tables import read_lines


def eligible(spark, folder):
    return eligible_lines(read_lines(spark, folder), jobs.FEED_AS_OF, jobs.FEED_LOOKBACK_DAYS)


def test_distinct_rows_of_each_span_are_close(spark):
    folder = sf_dir("odd")
    rows = defaultdict(list)
    for r in eligible(spark, folder).collect():
        rows[r.brand, r.day_date].append(tuple(r[c] for c in CELL_COLUMNS))
    days = {day.strftime("%Y%m%d"): day for _, day in rows}
    found = jobs.rolling_unique_rows(spark, folder).collect()
    assert {(r.brand, days[r.day]) for r in found} == set(rows) and len(found) == len(rows)
    for r in found:
        span = [row for k in range(30) for row in rows.get((r.brand, days[r.day] - timedelta(k)), ())]
        assert r.rows == len(span) and abs(r.approx_unique_rows - len(set(span))) <= 0.05 * len(set(span))
