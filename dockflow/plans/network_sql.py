"""DuckDB statements of the jobs that compare stations, hours and sources; tests run them next to the jobs."""

from dockflow.plans.duckdb_sql import DEDUP_CTE, DUMP_SNAPSHOTS_SQL, FEED_EVENTS_CTE, SNAPSHOTS_CTE

NEAREST_BIKES_WHEN_EMPTY_SQL = "WITH " + DEDUP_CTE + """,
open AS (SELECT minute_utc, station_id, bikes, lat, lng FROM dedup WHERE status = 'Active'),
pairs AS (
  SELECT e.minute_utc, e.station_id, c.station_id AS other, c.bikes,
         2 * 6378137.0 * asin(least(1.0, sqrt(pow(sin(radians(c.lat - e.lat) / 2), 2)
           + cos(radians(e.lat)) * cos(radians(c.lat)) * pow(sin(radians(c.lng - e.lng) / 2), 2)))) AS distance
  FROM open e JOIN open c ON e.minute_utc = c.minute_utc AND e.bikes = 0 AND c.bikes > 0
  WHERE e.lat IS NOT NULL AND e.lng IS NOT NULL AND c.lat IS NOT NULL AND c.lng IS NOT NULL),
best AS (SELECT *, row_number() OVER (PARTITION BY minute_utc, station_id ORDER BY distance, other) AS place FROM pairs)
SELECT e.minute_utc, e.station_id, b.other AS nearest_id, round(b.distance, 5) AS distance_m, b.bikes AS nearest_bikes
FROM open e LEFT JOIN best b ON e.minute_utc = b.minute_utc AND e.station_id = b.station_id AND b.place = 1
WHERE e.bikes = 0
"""

# The station columns of live readings, from feed events in place of stored documents.
_LIVE = SNAPSHOTS_CTE.replace("snapshots AS", "live AS").replace("FROM station_docs", "FROM feed_docs").replace("    doc_id,", "    doc_id, source_path, feature_pos,")

LIVE_FILL_VS_USUAL_SQL = "WITH " + FEED_EVENTS_CTE + ", " + _LIVE + ", " + DEDUP_CTE + """,
past AS (SELECT station_id, hour(ts) AS hour, pct_full FROM dedup WHERE status = 'Active' AND pct_full IS NOT NULL)
SELECT l.source_path, l.feature_pos, l.station_id, l.ts, l.pct_full, count(p.station_id) AS usual_readings,
       avg(p.pct_full) AS usual_pct, count_if(p.pct_full < l.pct_full) / nullif(count(p.station_id), 0) AS lower_share
FROM live l LEFT JOIN past p ON l.station_id = p.station_id AND hour(l.ts) = p.hour
WHERE l.status = 'Active' AND l.pct_full IS NOT NULL
GROUP BY ALL
"""

STATION_HISTORY_PUBLISH_SQL = "WITH " + FEED_EVENTS_CTE + ", " + _LIVE + ", " + SNAPSHOTS_CTE + ", dump_snaps AS (" + DUMP_SNAPSHOTS_SQL + """),
readings AS (
  SELECT minute_utc, station_id, bikes, docks, total_docks, status, pct_full, observed_at, 1 AS source_rank, 'store' AS source, doc_id AS a, '' AS b, 0 AS c FROM snapshots
  UNION ALL SELECT minute_utc, station_id, bikes, docks, total_docks, status, pct_full, observed_at, 2, 'dump', doc_id, path, line_no FROM dump_snaps
  UNION ALL SELECT minute_utc, station_id, bikes, docks, total_docks, status, pct_full, observed_at, 3, 'feed', source_path, '', feature_pos FROM live),
placed AS (SELECT *, row_number() OVER (PARTITION BY minute_utc, station_id ORDER BY source_rank, observed_at, a, b, c) AS place FROM readings)
SELECT CAST(timezone('UTC', minute_utc) AS DATE) AS day, minute_utc AS ts, station_id AS kioskId, bikes AS bikesAvailable, docks AS docksAvailable,
       total_docks AS totalDocks, status AS kioskPublicStatus, pct_full AS bikesAvailablePercent, source
FROM placed WHERE place = 1
"""

_TOTALS = """count_if(status = 'Active') AS kiosks_active, count(*) AS total_kiosks,
       CAST(sum(CASE WHEN status = 'Active' THEN bikes ELSE 0 END) AS BIGINT) AS bikes_available,
       CAST(sum(CASE WHEN status = 'Active' THEN docks ELSE 0 END) AS BIGINT) AS docks_available,
       CAST(sum(total_docks) AS BIGINT) AS total_docks"""

MAP_TILE_FRAMES_SQL = "WITH " + SNAPSHOTS_CTE + """,
placed AS (
  SELECT *, lat IS NOT NULL AND lng IS NOT NULL AS known, lng / 360.0 + 0.5 AS x,
         0.5 - ln(tan(pi() / 4 + radians(greatest(least(lat, 85.0511287798), -85.0511287798)) / 2)) / (2 * pi()) AS y
  FROM snapshots)
SELECT minute_utc, CAST(zoom AS INTEGER) AS zoom,
       CASE WHEN known THEN CAST(greatest(least(floor(pow(2, zoom) * x), pow(2, zoom) - 1), 0) AS BIGINT) END AS tile_x,
       CASE WHEN known THEN CAST(greatest(least(floor(pow(2, zoom) * y), pow(2, zoom) - 1), 0) AS BIGINT) END AS tile_y,
       """ + _TOTALS + """, avg(CASE WHEN known THEN lat END) AS lat, avg(CASE WHEN known THEN lng END) AS lng
FROM placed, range(15) AS zooms(zoom)
GROUP BY 1, 2, 3, 4
"""

FEED_TOTAL_REVISIONS_SQL = "WITH " + FEED_EVENTS_CTE + ", " + _LIVE + """,
landings AS (SELECT minute_utc, modified_at AS landed_at, """ + _TOTALS + """
             FROM live JOIN feed_polls ON source_path = path GROUP BY 1, 2)
SELECT minute_utc, row_number() OVER sofar AS revision, landed_at,
       CAST(sum(kiosks_active) OVER sofar AS BIGINT) AS kiosks_active, CAST(sum(total_kiosks) OVER sofar AS BIGINT) AS total_kiosks,
       CAST(sum(bikes_available) OVER sofar AS BIGINT) AS bikes_available, CAST(sum(docks_available) OVER sofar AS BIGINT) AS docks_available,
       CAST(sum(total_docks) OVER sofar AS BIGINT) AS total_docks
FROM landings WINDOW sofar AS (PARTITION BY minute_utc ORDER BY landed_at)
"""
