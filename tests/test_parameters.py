"""Jobs with non-default parameters against the same DuckDB statements with the parameter changed."""

from __future__ import annotations

from compare import assert_same_rows, duck
from dockflow.plans import duckdb_sql as Q
from dockflow.plans import feed, replay, store


def test_stock_alert_thresholds(spark, root_mid):
    sql = Q.STOCK_ALERTS_SQL.replace("bikes < 3", "bikes < 6").replace("docks < 2", "docks < 4")
    assert_same_rows(store.stock_alerts(spark, root_mid, min_bikes=6, min_docks=4), duck(root_mid, sql))


def test_busiest_k(spark, root_mid):
    sql = Q.BUSIEST_STATIONS_DAILY_SQL.replace("rank <= 10", "rank <= 3")
    assert_same_rows(replay.busiest_stations_daily(spark, root_mid, k=3), duck(root_mid, sql))


def test_poll_gap_threshold(spark, root_odd):
    sql = Q.POLL_GAPS_SQL.replace("gap_start, gap_end) > 10", "gap_start, gap_end) > 4")
    assert_same_rows(replay.poll_gaps(spark, root_odd, min_gap_minutes=4), duck(root_odd, sql))


def test_late_poll_threshold(spark, root_mid):
    sql = Q.LATE_LANDED_POLLS_SQL.replace("> 600 * 1000000", "> 5 * 1000000")
    assert_same_rows(feed.late_landed_polls(spark, root_mid, max_delay_seconds=5), duck(root_mid, sql))


def test_day_part_offset(spark, root_mid):
    sql = Q.FRAME_DAY_PARTS_SQL.replace(
        "h AS (SELECT *, hour(ts) + minute(ts) / 60.0 AS hour_fraction FROM frames)",
        "h AS (SELECT *, hour(ts + INTERVAL 90 MINUTE) + minute(ts + INTERVAL 90 MINUTE) / 60.0 AS hour_fraction "
        "FROM frames)")
    assert_same_rows(replay.frame_day_parts(spark, root_mid, offset_minutes=90), duck(root_mid, sql))


def test_named_zone_fixed_offsets(spark, root_mid):
    from pyspark.sql import functions as F

    utc = store.snapshots_named_zone(spark, root_mid, zone="UTC")
    assert utc.where(F.col("ts_local") != F.col("minute_utc").cast("timestamp_ntz")).count() == 0
    fixed = store.snapshots_named_zone(spark, root_mid, zone="-04:00")
    assert fixed.where(F.col("ts_local") != F.col("ts_fixed")).count() == 0
