"""Properties that must hold for any input (Hypothesis builds the rows).

The generated rows are made up for the test and include dirty cells.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from promolens.operators import facts as facts_ops
from promolens.operators import kpis as kpi_ops
from promolens.operators import summary as summary_ops
from promolens.operators import trend as trend_ops
from promolens.operators.periods import Period
from promolens.sources.activity import ACTIVITY_SCHEMA, canonical_rows

DATES = ["2024-03-01", "2024/3/2", "20240303", "Mar 4, 2024", "2024-03-05 10:00:00", "2024-03-06", "2024-02-30", "", None]
COUNTS = ["0", "3", "12.0", "-2", "1,234", "abc", "", None, "7.5", "2.5"]
NAMES = [None, "", "NA", " Laser ", '"Lift"', "Peel"]
row = st.tuples(
    st.sampled_from(["f1.csv", "f2.csv"]), st.integers(2, 40),
    st.sampled_from(["001", "002", " 003", "NA", "", None]),
    st.sampled_from(DATES), st.sampled_from(COUNTS), st.sampled_from(COUNTS),
    st.sampled_from(COUNTS), st.sampled_from(COUNTS), st.sampled_from(NAMES), st.sampled_from(NAMES),
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _raw(spark, rows, partitions):
    data = []
    for f, ln, oid, d, v, le, rev, pur, name, prov in rows:
        data.append((f, ln, dt.datetime(2024, 3, 10), None, prov, None, None, oid, name, None, None, None,
                     None, None, d, v, le, pur, rev))
    return spark.createDataFrame(data, ACTIVITY_SCHEMA).repartition(partitions)


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


@SETTINGS
@given(st.lists(row, min_size=1, max_size=40))
def test_facts_do_not_depend_on_partitioning(spark, rows):
    one = facts_ops.daily_facts(facts_ops.daily_rollup(canonical_rows(_raw(spark, rows, 1))))
    many = facts_ops.daily_facts(facts_ops.daily_rollup(canonical_rows(_raw(spark, rows, 5))))
    assert _sorted(one) == _sorted(many)


@SETTINGS
@given(st.lists(row, min_size=1, max_size=40))
def test_summary_totals_equal_kpi_totals_and_trend(spark, rows):
    period = Period("2024-03-04", "2024-03-06")
    rollup = facts_ops.daily_rollup(canonical_rows(_raw(spark, rows, 3)))
    summary = summary_ops.offer_period_summary(rollup, period)
    kpis = {r.metric: r for r in kpi_ops.kpi_summary(facts_ops.daily_metrics(rollup), period).collect()}
    sums = summary.agg(*[F.sum(f"{m}_{w}").alias(f"{m}_{w}") for m in ("views", "leads", "purchases", "revenue")
                         for w in ("cur", "prev")]).first()
    for m in ("views", "leads", "purchases", "revenue"):
        if kpis[m].value_cur is not None:
            assert kpis[m].value_cur == sums[f"{m}_cur"]
        if kpis[m].value_prev is not None:
            assert kpis[m].value_prev == sums[f"{m}_prev"]
    trend = trend_ops.daily_trend(facts_ops.daily_metrics(rollup), period.in_current(), "leads", "x")
    total = trend.agg(F.sum("leads")).first()[0]
    assert (total or 0) == (sums["leads_cur"] or 0)


@given(st.dates(dt.date(2000, 1, 1), dt.date(2030, 1, 1)), st.integers(0, 400))
def test_windows_are_adjacent_disjoint_and_equally_long(start, length):
    p = Period(start, start + dt.timedelta(days=length))
    assert p.prev_end + dt.timedelta(days=1) == p.start
    assert (p.prev_end - p.prev_start).days + 1 == p.days == length + 1
