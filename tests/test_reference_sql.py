"""Jobs with a closed-form answer against their reference SQL run by DuckDB
over the same Parquet tables."""

from __future__ import annotations

import pytest

from tessera.plans import  points
from tests.conftest import assert_same_rows, duck_over


def test_day_and_hour_buckets_ignore_the_session_time_zone(spark, sf001):
    expected = duck_over(sf001).sql(points.DAILY_EXTENTS_SQL).df()
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = points.table_extents(spark, sf001).collect()
        hours = {r["hour"] for r in points.zone_hourly_pickups(spark, sf001).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert_same_rows(spark.createDataFrame(got), expected)
    want = {r[0] for r in duck_over(sf001).sql("select distinct hour(timezone('UTC', pickup_ts)) from pickups").fetchall()}
    assert hours <= want
