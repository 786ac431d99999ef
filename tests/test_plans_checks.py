"""Jobs whose output is open in part, checked against exact counts from DuckDB."""

from __future__ import annotations

import math
from tablecraft.operators.partitions import SWEEP_SETTINGS
from tablecraft.plans import page_views, profiling, retail


def _exact_stats(duck, table, column):
    q = (f'SELECT count(*), count(*) - count("{column}"), count(DISTINCT "{column}") '
         f"FROM {table}")
    return duck.execute(q).fetchone()


def test_column_stats_all_tables(spark, sf001, duck):
    got = profiling.column_stats_all_tables(spark, sf001).collect()
    assert len({(r.table_name, r.column_name) for r in got}) == len(got)
    for r in got:
        total, nulls, distinct = _exact_stats(duck, r.table_name, r.column_name)
        assert (r.row_count, r.null_count) == (total, nulls), (r.table_name, r.column_name)
        assert abs(r.distinct_count - distinct) <= max(1, 0.1 * distinct)
    covered = {r.table_name for r in got}
    assert "post_messages" in covered and not any(
        r.column_name in ("value", "key", "pathLinkInfo") for r in got)


def test_repartition_spreads_evenly(spark, sf001, duck):
    parts = page_views.page_views_repartitioned(spark, sf001, 8).collect()
    total = duck.execute("SELECT count(*) FROM page_views").fetchone()[0]
    assert sorted(r.partition_id for r in parts) == list(range(8))
    assert sum(r.rows for r in parts) == total
    assert max(r.rows for r in parts) - min(r.rows for r in parts) <= math.ceil(total / 8 * 0.1) + 8


def test_coalesce_merges_without_losing_rows(spark, sf001, duck):
    parts = page_views.page_views_coalesced(spark, sf001, 4).collect()
    total = duck.execute("SELECT count(*) FROM page_views").fetchone()[0]
    assert 1 <= len(parts) <= 4 and sum(r.rows for r in parts) == total


def test_partition_count_sweep_sums_agree(spark, sf001, duck):
    want = dict(duck.execute(page_views.SITE_REQUEST_TOTALS_SQL).fetchall())
    rows = page_views.partition_count_sweep(spark, sf001).collect()
    assert {(r.method, r.n) for r in rows} == set(SWEEP_SETTINGS)
    for r in rows:
        assert r.sum_requests == want[r.site] and r.seconds > 0


def test_layout_report_counts_rows_per_country(spark, sf001, duck):
    rows = retail.layout_report(spark, sf001).collect()
    want = dict(duck.execute(retail.LAYOUT_ROWS_SQL).fetchall())
    assert {r.Country: r.rows for r in rows} == want
    assert all(r.files >= 1 and r.bytes > 0 for r in rows)
