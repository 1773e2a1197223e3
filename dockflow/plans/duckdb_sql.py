"""Independent DuckDB statements of what the store jobs return.

Each constant is a complete DuckDB query over the input tables registered as
views under their own names (``station_docs``, ``dump_lines``, ...).  The test
suite runs them next to the Spark jobs and compares the rows; they are a
second, plain-SQL reading of the same rules, not part of any job.

Instants are produced as ``TIMESTAMPTZ`` and wall-clock values as naive
``TIMESTAMP``; conversions go through ``timezone('UTC', ...)`` so the
results do not depend on DuckDB's session zone.
"""

# Typed snapshots: rejected documents removed, counts null -> 0, float32 percent.
SNAPSHOTS_CTE = """
snapshots AS (
  SELECT
    CAST(timezone('UTC', event_time) AS DATE) AS day,
    timezone('UTC', date_trunc('minute', timezone('UTC', event_time))) AS minute_utc,
    date_trunc('minute', timezone('UTC', event_time)) - INTERVAL 4 HOUR AS ts,
    CAST(coalesce(properties.kioskId, 0) AS BIGINT) AS station_id,
    event_time AS observed_at,
    doc_id,
    CAST(coalesce(properties.bikesAvailable, 0) AS BIGINT) AS bikes,
    CAST(coalesce(properties.docksAvailable, 0) AS BIGINT) AS docks,
    CAST(coalesce(properties.totalDocks, 0) AS BIGINT) AS total_docks,
    properties.kioskPublicStatus AS status,
    CASE
      WHEN coalesce(properties.totalDocks, 0) = 0 THEN
        CASE WHEN coalesce(properties.bikesAvailable, 0) = 0 THEN 0 END
      ELSE CAST(floor(CAST(CAST(CAST(coalesce(properties.bikesAvailable, 0) AS FLOAT)
                                / CAST(properties.totalDocks AS FLOAT) AS FLOAT)
                           * CAST(100 AS FLOAT) AS DOUBLE) + 0.5) AS INTEGER)
    END AS pct_full,
    properties.name AS name,
    properties.addressStreet AS address_street,
    geometry.coordinates[2] AS lat,
    geometry.coordinates[1] AS lng
  FROM station_docs
  WHERE properties IS NOT NULL
    AND event_time IS NOT NULL
    AND properties.kioskPublicStatus IS NOT NULL
    AND properties.name IS NOT NULL
    AND geometry IS NOT NULL
    AND geometry.coordinates IS NOT NULL
    AND len(geometry.coordinates) >= 2
)
"""

# One snapshot per (minute, station): the least (observed_at, doc_id).
DEDUP_CTE = SNAPSHOTS_CTE + """,
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY minute_utc, station_id ORDER BY observed_at, doc_id) AS rn
    FROM snapshots) WHERE rn = 1
)
"""

STATION_SNAPSHOTS_SQL = "WITH " + SNAPSHOTS_CTE + " SELECT * FROM snapshots"

STORE_REJECTS_SQL = """
SELECT doc_id,
       CAST(timezone('UTC', event_time) AS DATE) AS day,
       CASE
         WHEN properties IS NULL THEN 'no_properties'
         WHEN event_time IS NULL THEN 'no_time'
         WHEN properties.kioskPublicStatus IS NULL THEN 'no_status'
         WHEN properties.name IS NULL THEN 'no_name'
         WHEN geometry IS NULL OR geometry.coordinates IS NULL OR len(geometry.coordinates) < 2
           THEN 'bad_coordinates'
       END AS reason
FROM station_docs
WHERE properties IS NULL OR event_time IS NULL OR properties.kioskPublicStatus IS NULL
   OR properties.name IS NULL OR geometry IS NULL OR geometry.coordinates IS NULL
   OR len(geometry.coordinates) < 2
"""

_SUMMARY_SELECT = """
  SELECT CAST(timezone('UTC', minute_utc) AS DATE) AS day, minute_utc,
         timezone('UTC', minute_utc) - INTERVAL 4 HOUR AS ts,
         CAST(count(*) FILTER (WHERE status = 'Active') AS BIGINT) AS kiosks_active,
         CAST(count(*) AS BIGINT) AS total_kiosks,
         CAST(coalesce(sum(bikes) FILTER (WHERE status = 'Active'), 0) AS BIGINT) AS bikes_available,
         CAST(coalesce(sum(docks) FILTER (WHERE status = 'Active'), 0) AS BIGINT) AS docks_available,
         CAST(sum(total_docks) AS BIGINT) AS total_docks
  FROM snapshots GROUP BY minute_utc
"""

SYSTEM_SUMMARY_SQL = "WITH " + SNAPSHOTS_CTE + _SUMMARY_SELECT

ACTIVE_SNAPSHOTS_SQL = "WITH " + SNAPSHOTS_CTE + " SELECT * FROM snapshots WHERE status = 'Active'"

AVAILABILITY_STATES_SQL = "WITH " + SNAPSHOTS_CTE + """
SELECT doc_id, minute_utc, station_id,
       CASE WHEN status IS DISTINCT FROM 'Active' THEN 'closed'
            WHEN bikes = 0 THEN 'empty' WHEN docks = 0 THEN 'full' ELSE 'ok' END AS state
FROM snapshots
"""

STOCK_ALERTS_SQL = "WITH " + SNAPSHOTS_CTE + """
SELECT doc_id, minute_utc, station_id,
       CASE WHEN status IS DISTINCT FROM 'Active' THEN 'closed'
            WHEN bikes < 3 THEN 'low_bikes' WHEN docks < 2 THEN 'low_docks' ELSE 'ok' END AS alert
FROM snapshots
"""

STATION_LABELS_SQL = "WITH " + SNAPSHOTS_CTE + """,
msg AS (
  SELECT *, CASE WHEN pct_full = 0 THEN 'NO BIKES!' WHEN pct_full = 100 THEN 'NO FREE DOCKS!'
                 WHEN pct_full BETWEEN 1 AND 99 THEN CAST(pct_full AS VARCHAR) || '% full'
                 ELSE '' END AS message
  FROM snapshots)
SELECT doc_id, message,
       CASE WHEN status = 'Active'
            THEN name || '<br>' || message || '<br>' || CAST(bikes AS VARCHAR) || ' bikes | '
                 || CAST(docks AS VARCHAR) || ' docks<br>'
            ELSE name || '<br/>' || status END AS label
FROM msg
"""

FRAME_STATE_COUNTS_SQL = "WITH " + SNAPSHOTS_CTE + """
SELECT minute_utc,
       CAST(count(*) FILTER (WHERE status IS DISTINCT FROM 'Active') AS BIGINT) AS closed,
       CAST(count(*) FILTER (WHERE status = 'Active' AND bikes = 0) AS BIGINT) AS empty,
       CAST(count(*) FILTER (WHERE status = 'Active' AND bikes <> 0 AND docks = 0) AS BIGINT) AS full,
       CAST(count(*) FILTER (WHERE status = 'Active' AND bikes <> 0 AND docks <> 0) AS BIGINT) AS ok
FROM snapshots GROUP BY minute_utc
"""

FRAME_ALERT_COUNTS_SQL = "WITH " + SNAPSHOTS_CTE + """
SELECT minute_utc,
       CAST(count(*) FILTER (WHERE status IS DISTINCT FROM 'Active') AS BIGINT) AS closed,
       CAST(count(*) FILTER (WHERE status = 'Active' AND bikes < 3) AS BIGINT) AS low_bikes,
       CAST(count(*) FILTER (WHERE status = 'Active' AND bikes >= 3 AND docks < 2) AS BIGINT) AS low_docks,
       CAST(count(*) FILTER (WHERE status = 'Active' AND bikes >= 3 AND docks >= 2) AS BIGINT) AS ok
FROM snapshots GROUP BY minute_utc
"""

SUMMARY_PANEL_SQL = "WITH " + SNAPSHOTS_CTE + ", summary AS (" + _SUMMARY_SELECT + """)
SELECT *, total_kiosks - kiosks_active AS kiosks_closed,
       'Active stations: ' || CAST(kiosks_active AS VARCHAR) || ' | bikes: ' || CAST(bikes_available AS VARCHAR)
       || ' | docks: ' || CAST(docks_available AS VARCHAR) || ' | total docks: ' || CAST(total_docks AS VARCHAR)
       AS summary_text
FROM summary
"""

HOURLY_AVAILABILITY_PROFILE_SQL = "WITH " + SNAPSHOTS_CTE + ", summary AS (" + _SUMMARY_SELECT + """)
SELECT CAST(ts AS DATE) AS local_date, CAST(hour(ts) AS INTEGER) AS local_hour,
       CAST(count(*) AS BIGINT) AS frames,
       avg(bikes_available) AS avg_bikes, min(bikes_available) AS min_bikes, max(bikes_available) AS max_bikes,
       avg(docks_available) AS avg_docks, avg(kiosks_active) AS avg_active
FROM summary GROUP BY 1, 2
"""

DAILY_SYSTEM_SUMMARY_SQL = "WITH " + SNAPSHOTS_CTE + ", summary AS (" + _SUMMARY_SELECT + """),
per_day AS (
  SELECT day, CAST(count(*) AS BIGINT) AS frames, min(bikes_available) AS min_bikes,
         max(bikes_available) AS max_bikes, avg(bikes_available) AS avg_bikes, avg(kiosks_active) AS avg_active,
         arg_min(minute_utc, (-bikes_available, minute_utc)) AS peak_minute_utc
  FROM summary GROUP BY day),
st AS (SELECT day, CAST(count(DISTINCT station_id) AS BIGINT) AS stations FROM snapshots GROUP BY day)
SELECT per_day.*, st.stations FROM per_day JOIN st USING (day)
"""

SNAPSHOTS_SHORT_KEYS_SQL = "WITH " + SNAPSHOTS_CTE + """
SELECT ts, station_id AS id, bikes, docks, total_docks AS totalDocks, status, pct_full AS percentAva
FROM snapshots
"""

SNAPSHOTS_SPEC_KEYS_SQL = "WITH " + SNAPSHOTS_CTE + """
SELECT ts, station_id AS kioskId, bikes AS bikesAva, docks AS docksAva, total_docks AS totalDocks,
       status AS kioskStatus, pct_full AS bikesPercent
FROM snapshots
"""

SNAPSHOT_PREVIEW_SQL = "WITH " + SNAPSHOTS_CTE + " SELECT * FROM snapshots ORDER BY observed_at, doc_id LIMIT 20"

STATION_MAP_POSITIONS_SQL = "WITH " + SNAPSHOTS_CTE + """,
m AS (SELECT doc_id, station_id, lng,
             radians(greatest(least(lat, 85.0511287798), -85.0511287798)) AS phi FROM snapshots)
SELECT doc_id, station_id,
       CAST(floor(4194304.0 * (lng / 360.0 + 0.5) + 0.5) AS BIGINT) AS px,
       CAST(floor(4194304.0 * (0.5 - ln(tan(pi() / 4 + phi / 2)) / (2 * pi())) + 0.5) AS BIGINT) AS py
FROM m
"""

FRAME_DEDUP_SNAPSHOTS_SQL = "WITH " + DEDUP_CTE + " SELECT * FROM dedup"

FRAME_TIMELINE_SQL = "WITH " + SNAPSHOTS_CTE + """,
frames AS (SELECT DISTINCT day, minute_utc FROM snapshots)
SELECT day, minute_utc, timezone('UTC', minute_utc) - INTERVAL 4 HOUR AS ts,
       CAST(row_number() OVER (PARTITION BY day ORDER BY minute_utc) - 1 AS INTEGER) AS frame_index,
       coalesce(lead(minute_utc) OVER (PARTITION BY day ORDER BY minute_utc),
                min(minute_utc) OVER (PARTITION BY day)) AS next_minute_utc,
       timezone('UTC', coalesce(lead(minute_utc) OVER (PARTITION BY day ORDER BY minute_utc),
                min(minute_utc) OVER (PARTITION BY day))) - INTERVAL 4 HOUR AS next_ts
FROM frames
"""

FIRST_FRAME_ROSTER_SQL = "WITH " + SNAPSHOTS_CTE + """,
first AS (SELECT day, min(minute_utc) AS first_minute_utc FROM snapshots GROUP BY day)
SELECT DISTINCT s.day, s.station_id, f.first_minute_utc,
       timezone('UTC', f.first_minute_utc) - INTERVAL 4 HOUR AS first_ts
FROM snapshots s JOIN first f ON s.day = f.day AND s.minute_utc = f.first_minute_utc
"""

_ROSTER = """,
first AS (SELECT day, min(minute_utc) AS first_minute_utc FROM snapshots GROUP BY day),
roster AS (SELECT DISTINCT s.day, s.station_id FROM snapshots s
           JOIN first f ON s.day = f.day AND s.minute_utc = f.first_minute_utc)
"""

ROSTER_UPDATES_SQL = "WITH " + SNAPSHOTS_CTE + _ROSTER + """
SELECT s.* FROM snapshots s SEMI JOIN roster r ON s.day = r.day AND s.station_id = r.station_id
"""

UNLISTED_STATION_ROWS_SQL = "WITH " + SNAPSHOTS_CTE + _ROSTER + """
SELECT s.* FROM snapshots s ANTI JOIN roster r ON s.day = r.day AND s.station_id = r.station_id
"""

MISSING_ROSTER_STATIONS_SQL = "WITH " + SNAPSHOTS_CTE + _ROSTER + """,
frames AS (SELECT DISTINCT day, minute_utc FROM snapshots),
grid AS (SELECT f.day, f.minute_utc, r.station_id FROM frames f JOIN roster r ON f.day = r.day)
SELECT g.day, g.minute_utc, timezone('UTC', g.minute_utc) - INTERVAL 4 HOUR AS ts, g.station_id
FROM grid g ANTI JOIN snapshots s ON g.minute_utc = s.minute_utc AND g.station_id = s.station_id
"""

REPLAY_STATE_SQL = "WITH " + DEDUP_CTE + _ROSTER + """,
frames AS (SELECT DISTINCT day, minute_utc FROM snapshots),
grid AS (SELECT f.day, f.minute_utc AS frame_minute_utc, r.station_id FROM frames f JOIN roster r ON f.day = r.day),
bound AS (
  SELECT g.day, g.frame_minute_utc, g.station_id, d.*  EXCLUDE (day, station_id),
         row_number() OVER (PARTITION BY g.frame_minute_utc, g.station_id ORDER BY d.minute_utc DESC) AS rn
  FROM grid g JOIN dedup d ON d.day = g.day AND d.station_id = g.station_id AND d.minute_utc <= g.frame_minute_utc)
SELECT day, frame_minute_utc, timezone('UTC', frame_minute_utc) - INTERVAL 4 HOUR AS frame_ts, station_id,
       minute_utc < frame_minute_utc AS is_stale, minute_utc, observed_at, doc_id, bikes, docks, total_docks,
       status, pct_full, name, lat, lng
FROM bound WHERE rn = 1
"""

DAILY_STATION_AVAILABILITY_SQL = "WITH " + DEDUP_CTE + """
SELECT day, station_id, CAST(count(*) AS BIGINT) AS minutes,
       CAST(count(*) FILTER (WHERE status = 'Active' AND bikes = 0) AS BIGINT) AS empty_minutes,
       CAST(count(*) FILTER (WHERE status = 'Active' AND bikes <> 0 AND docks = 0) AS BIGINT) AS full_minutes,
       CAST(count(*) FILTER (WHERE status IS DISTINCT FROM 'Active') AS BIGINT) AS closed_minutes,
       CAST(count(*) FILTER (WHERE status = 'Active' AND bikes <> 0 AND docks <> 0) AS BIGINT) AS ok_minutes
FROM dedup GROUP BY day, station_id
"""

STATION_BIKE_CHANGES_SQL = "WITH " + DEDUP_CTE + """,
ch AS (SELECT day, station_id,
              bikes - lag(bikes) OVER (PARTITION BY day, station_id ORDER BY minute_utc) AS change
       FROM dedup)
SELECT day, station_id, CAST(count(*) AS BIGINT) AS snapshots,
       CAST(coalesce(sum(change) FILTER (WHERE change > 0), 0) AS BIGINT) AS gained,
       CAST(coalesce(-sum(change) FILTER (WHERE change < 0), 0) AS BIGINT) AS lost,
       CAST(coalesce(sum(abs(change)), 0) AS BIGINT) AS turnover
FROM ch GROUP BY day, station_id
"""

BUSIEST_STATIONS_DAILY_SQL = "WITH " + DEDUP_CTE + """,
ch AS (SELECT day, station_id,
              bikes - lag(bikes) OVER (PARTITION BY day, station_id ORDER BY minute_utc) AS change
       FROM dedup),
t AS (SELECT day, station_id, CAST(coalesce(sum(abs(change)), 0) AS BIGINT) AS turnover FROM ch GROUP BY 1, 2),
r AS (SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY turnover DESC, station_id) AS INTEGER) AS rank,
             station_id, turnover FROM t)
SELECT * FROM r WHERE rank <= 10
"""

NET_FLOW_HOURLY_SQL = "WITH " + DEDUP_CTE + """,
ch AS (SELECT station_id, ts,
              bikes - lag(bikes) OVER (PARTITION BY day, station_id ORDER BY minute_utc) AS change
       FROM dedup)
SELECT station_id, CAST(ts AS DATE) AS local_date, CAST(hour(ts) AS INTEGER) AS local_hour,
       CAST(coalesce(sum(change) FILTER (WHERE change > 0), 0) AS BIGINT) AS gained,
       CAST(coalesce(-sum(change) FILTER (WHERE change < 0), 0) AS BIGINT) AS lost,
       CAST(coalesce(sum(change), 0) AS BIGINT) AS net
FROM ch WHERE change IS NOT NULL GROUP BY 1, 2, 3
"""

POLL_GAPS_SQL = "WITH " + SNAPSHOTS_CTE + """,
frames AS (SELECT DISTINCT day, minute_utc FROM snapshots),
g AS (SELECT day, minute_utc AS gap_start,
             lead(minute_utc) OVER (PARTITION BY day ORDER BY minute_utc) AS gap_end FROM frames)
SELECT day, gap_start, gap_end, CAST(date_diff('minute', gap_start, gap_end) AS BIGINT) AS gap_minutes
FROM g WHERE gap_end IS NOT NULL AND date_diff('minute', gap_start, gap_end) > 10
"""

PCT_FULL_HISTOGRAM_SQL = "WITH " + DEDUP_CTE + """
SELECT day,
       CASE WHEN pct_full IS NULL THEN 'null' WHEN pct_full = 0 THEN '0' WHEN pct_full = 100 THEN '100'
            WHEN pct_full > 100 THEN 'over'
            WHEN pct_full < 10 THEN '1-9'
            ELSE CAST(CAST(floor(pct_full / 10) * 10 AS INTEGER) AS VARCHAR) || '-'
                 || CAST(CAST(floor(pct_full / 10) * 10 + 9 AS INTEGER) AS VARCHAR) END AS band,
       CAST(count(*) AS BIGINT) AS n
FROM dedup WHERE status = 'Active' GROUP BY 1, 2
"""

STATION_DETAILS_SQL = "WITH " + SNAPSHOTS_CTE + """
SELECT station_id, arg_max(name, (observed_at, doc_id)) AS name, arg_max(lat, (observed_at, doc_id)) AS lat,
       arg_max(lng, (observed_at, doc_id)) AS lng, max(observed_at) AS last_observed_at
FROM snapshots GROUP BY station_id
"""

NAME_COUNTS_SQL = "SELECT name, CAST(count(*) AS BIGINT) AS n FROM station_docs GROUP BY name"
STREET_COUNTS_SQL = "SELECT address_street, CAST(count(*) AS BIGINT) AS n FROM station_docs GROUP BY address_street"

STORE_DAY_AUDIT_SQL = """
SELECT index_name, CAST(count(*) AS BIGINT) AS docs, CAST(count(DISTINCT properties.kioskId) AS BIGINT) AS stations,
       min(event_time) AS first_event, max(event_time) AS last_event,
       CAST(count(*) FILTER (WHERE index_name IS DISTINCT FROM
            'stations-' || strftime(timezone('UTC', event_time), '%Y.%m.%d')) AS BIGINT) AS misfiled,
       CAST(count(*) FILTER (WHERE name = '%{[properties][name]}') AS BIGINT) AS placeholder_names,
       CAST(count(*) FILTER (WHERE properties IS NULL) AS BIGINT) AS no_properties
FROM station_docs GROUP BY index_name
"""

REPEATED_DOCUMENTS_SQL = """
SELECT properties.kioskId AS kiosk_id, event_time, CAST(count(*) AS BIGINT) AS n, list_sort(list(doc_id)) AS doc_ids
FROM station_docs WHERE properties IS NOT NULL AND properties.kioskId IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1
"""

LATE_LANDED_POLLS_SQL = """
SELECT path, polled_at, modified_at,
       CAST(floor((epoch_us(modified_at) - epoch_us(polled_at)) / 1000000.0) AS BIGINT) AS delay_seconds,
       CAST(len(features) AS INTEGER) AS features_count
FROM feed_polls
WHERE polled_at IS NOT NULL AND epoch_us(modified_at) - epoch_us(polled_at) > 600 * 1000000
"""

DIRECTORY_LATEST_SQL = """
WITH d AS (SELECT DISTINCT * FROM station_directory),
r AS (SELECT *, row_number() OVER (
        PARTITION BY kiosk_id ORDER BY listed_at DESC, name ASC NULLS LAST, address_street NULLS FIRST,
        address_city NULLS FIRST, address_state NULLS FIRST, address_zip_code NULLS FIRST, latitude NULLS FIRST,
        longitude NULLS FIRST, total_docks NULLS FIRST, is_virtual NULLS FIRST, is_event_based NULLS FIRST,
        open_time NULLS FIRST, close_time NULLS FIRST, time_zone NULLS FIRST) AS rn FROM d)
SELECT kiosk_id, listed_at, name, address_street, latitude, longitude, total_docks, is_virtual FROM r WHERE rn = 1
"""

STATION_NAME_HISTORY_SQL = "WITH " + SNAPSHOTS_CTE + """,
o AS (SELECT station_id, name, observed_at, doc_id,
             lag(name) OVER (PARTITION BY station_id ORDER BY observed_at, doc_id) AS prev FROM snapshots),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR prev <> name THEN 1 ELSE 0 END)
                  OVER (PARTITION BY station_id ORDER BY observed_at, doc_id) AS run FROM o),
runs AS (SELECT station_id, run, first(name) AS name, min(observed_at) AS valid_from, CAST(count(*) AS BIGINT) AS n
         FROM s GROUP BY station_id, run)
SELECT station_id, name, valid_from,
       lead(valid_from) OVER (PARTITION BY station_id ORDER BY run) AS valid_to, n
FROM runs
"""

STATION_CAPACITY_HISTORY_SQL = "WITH " + SNAPSHOTS_CTE + """,
o AS (SELECT station_id, total_docks, observed_at, doc_id,
             lag(total_docks) OVER (PARTITION BY station_id ORDER BY observed_at, doc_id) AS prev FROM snapshots),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR prev <> total_docks THEN 1 ELSE 0 END)
                  OVER (PARTITION BY station_id ORDER BY observed_at, doc_id) AS run FROM o),
runs AS (SELECT station_id, run, first(total_docks) AS total_docks, min(observed_at) AS valid_from,
                CAST(count(*) AS BIGINT) AS n
         FROM s GROUP BY station_id, run)
SELECT station_id, total_docks, valid_from,
       lead(valid_from) OVER (PARTITION BY station_id ORDER BY run) AS valid_to, n
FROM runs
"""


def _spells(state_sql: str) -> str:
    return "WITH " + DEDUP_CTE + """,
st AS (SELECT station_id, minute_utc, (""" + state_sql + """) AS hit FROM dedup),
o AS (SELECT *, lag(hit) OVER (PARTITION BY station_id ORDER BY minute_utc) AS prev,
             lead(minute_utc) OVER (PARTITION BY station_id ORDER BY minute_utc) AS nxt FROM st),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR prev <> hit THEN 1 ELSE 0 END)
                  OVER (PARTITION BY station_id ORDER BY minute_utc) AS run FROM o)
SELECT station_id, min(minute_utc) AS start_minute_utc, max(minute_utc) AS last_minute_utc,
       arg_max_null(nxt, minute_utc) AS end_minute_utc, CAST(count(*) AS BIGINT) AS snapshots
FROM s WHERE hit GROUP BY station_id, run
"""


EMPTY_SPELLS_SQL = _spells("status = 'Active' AND bikes = 0")
CLOSED_SPELLS_SQL = _spells("status IS DISTINCT FROM 'Active'")


# Dump lines: framing dropped, one leading comma stripped, JSON checked field by field.
DUMP_HITS_CTE = """
lines AS (
  SELECT path, line_no, value, regexp_replace(value, '^,', '') AS body
  FROM dump_lines WHERE length(value) > 1),
j AS (
  SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS ok FROM lines),
f AS (
  SELECT *,
    CASE WHEN ok THEN CAST(body AS JSON) -> '_source' END AS src
  FROM j),
g AS (
  SELECT *,
    src -> 'properties' AS props,
    src ->> '@timestamp' AS stamp,
    try_cast(src -> 'geometry' -> 'coordinates' AS DOUBLE[]) AS coords
  FROM f),
h AS (
  SELECT *,
    try_strptime(regexp_replace(stamp, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z') AS instant,
    (SELECT bool_or(coalesce(json_type(props, k) NOT IN ('NULL', 'BIGINT', 'UBIGINT'), false))
       FROM (VALUES ('kioskId'), ('bikesAvailable'), ('docksAvailable'), ('totalDocks')) t(k)) AS bad_count
  FROM g),
r AS (
  SELECT *,
    CASE WHEN NOT ok THEN 'malformed'
         WHEN bad_count THEN 'bad_count'
         WHEN stamp IS NULL THEN 'no_time'
         WHEN instant IS NULL THEN 'bad_time'
         WHEN props ->> 'kioskPublicStatus' IS NULL THEN 'no_status'
         WHEN props ->> 'name' IS NULL THEN 'no_name'
         WHEN coords IS NULL OR len(list_filter(coords, lambda x: x IS NOT NULL)) < 2 THEN 'bad_coordinates'
    END AS reason
  FROM h)
"""

DUMP_REJECTS_SQL = "WITH " + DUMP_HITS_CTE + " SELECT path, line_no, reason, value FROM r WHERE reason IS NOT NULL"

DUMP_SNAPSHOTS_SQL = "WITH " + DUMP_HITS_CTE + """,
t AS (
  SELECT path, line_no, instant, CAST(body AS JSON) ->> '_id' AS doc_id,
         CAST(coalesce(CAST(props ->> 'kioskId' AS BIGINT), 0) AS BIGINT) AS station_id,
         CAST(coalesce(CAST(props ->> 'bikesAvailable' AS BIGINT), 0) AS BIGINT) AS bikes,
         CAST(coalesce(CAST(props ->> 'docksAvailable' AS BIGINT), 0) AS BIGINT) AS docks,
         CAST(coalesce(CAST(props ->> 'totalDocks' AS BIGINT), 0) AS BIGINT) AS total_docks,
         props ->> 'kioskPublicStatus' AS status, props ->> 'name' AS name,
         props ->> 'addressStreet' AS address_street, coords[2] AS lat, coords[1] AS lng
  FROM r WHERE reason IS NULL)
SELECT path, line_no,
       CAST(timezone('UTC', instant) AS DATE) AS day,
       timezone('UTC', date_trunc('minute', timezone('UTC', instant))) AS minute_utc,
       date_trunc('minute', timezone('UTC', instant)) - INTERVAL 4 HOUR AS ts,
       station_id, instant AS observed_at, doc_id, bikes, docks, total_docks, status,
       CASE WHEN total_docks = 0 THEN CASE WHEN bikes = 0 THEN 0 END
            ELSE CAST(floor(CAST(CAST(CAST(bikes AS FLOAT) / CAST(total_docks AS FLOAT) AS FLOAT)
                                 * CAST(100 AS FLOAT) AS DOUBLE) + 0.5) AS INTEGER) END AS pct_full,
       name, address_street, lat, lng
FROM t
"""

DUMP_DAY_SCAN_SQL = "SELECT path, line_no, value FROM dump_lines WHERE regexp_matches(path, 'stations-[0-9]{4}\\.[0-9]{2}\\.[0-9]{2}\\.json$')"

INSTANT_GROUPS_SQL = "WITH dump_snaps AS (" + DUMP_SNAPSHOTS_SQL + """)
SELECT observed_at, CAST(count(*) AS BIGINT) AS n_rows, list_sort(list(station_id)) AS station_ids
FROM dump_snaps GROUP BY observed_at
"""

DIRECTORY_VS_OBSERVED_SQL = "WITH " + SNAPSHOTS_CTE + """,
obs AS (SELECT station_id, arg_max(total_docks, (observed_at, doc_id)) AS observed_docks FROM snapshots GROUP BY 1),
d AS (SELECT DISTINCT * FROM station_directory),
lst AS (SELECT kiosk_id AS station_id, total_docks AS listed_docks FROM (
          SELECT *, row_number() OVER (
                   PARTITION BY kiosk_id ORDER BY listed_at DESC, name ASC NULLS LAST, address_street NULLS FIRST,
                   address_city NULLS FIRST, address_state NULLS FIRST, address_zip_code NULLS FIRST,
                   latitude NULLS FIRST, longitude NULLS FIRST, total_docks NULLS FIRST, is_virtual NULLS FIRST,
                   is_event_based NULLS FIRST, open_time NULLS FIRST, close_time NULLS FIRST,
                   time_zone NULLS FIRST) AS rn
          FROM d) WHERE rn = 1),
j AS (SELECT coalesce(l.station_id, o.station_id) AS station_id, l.station_id IS NOT NULL AS listed,
             o.station_id IS NOT NULL AS seen, l.listed_docks, o.observed_docks
      FROM lst l FULL OUTER JOIN obs o ON l.station_id = o.station_id)
SELECT station_id,
       CASE WHEN NOT seen THEN 'never_reported' WHEN NOT listed THEN 'unlisted' ELSE 'capacity_differs' END AS issue,
       listed_docks, observed_docks
FROM j WHERE NOT seen OR NOT listed OR listed_docks IS DISTINCT FROM observed_docks
"""

STATION_HOURS_NORMALIZED_SQL = """
WITH t AS (SELECT DISTINCT properties.kioskId AS station_id, properties.eventStart AS event_start_text,
                  properties.eventEnd AS event_end_text
           FROM station_docs WHERE properties IS NOT NULL)
SELECT station_id, event_start_text, event_end_text,
       CASE WHEN regexp_full_match(event_start_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(event_start_text, '%m/%d/%Y %H:%M:%S') END AS event_start,
       CASE WHEN regexp_full_match(event_end_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(event_end_text, '%m/%d/%Y %H:%M:%S') END AS event_end
FROM t
"""

DUMP_STORE_RECONCILE_SQL = "WITH dump_snaps AS (" + DUMP_SNAPSHOTS_SQL + """),
ids AS (SELECT doc_id, min(observed_at) AS event_time FROM dump_snaps GROUP BY doc_id),
span AS (SELECT min(event_time) AS lo, max(event_time) AS hi FROM ids)
SELECT s.doc_id, 'store_only' AS side, s.event_time
FROM station_docs s, span
WHERE s.event_time BETWEEN span.lo AND span.hi AND s.doc_id NOT IN (SELECT doc_id FROM ids)
UNION ALL
SELECT doc_id, 'dump_only' AS side, event_time FROM ids WHERE doc_id NOT IN (SELECT doc_id FROM station_docs)
"""

DUMP_STORE_SUMMARY_DIFF_SQL = "WITH " + SNAPSHOTS_CTE + ", store_summary AS (" + _SUMMARY_SELECT + """),
dump_snaps AS (""" + DUMP_SNAPSHOTS_SQL + """),
dump_summary AS (""" + _SUMMARY_SELECT.replace("FROM snapshots", "FROM dump_snaps") + """),
span AS (SELECT min(minute_utc) AS lo, max(minute_utc) AS hi FROM dump_summary),
j AS (SELECT coalesce(s.minute_utc, d.minute_utc) AS minute_utc, s.kiosks_active AS sa, d.kiosks_active AS da,
             s.total_kiosks AS sk, d.total_kiosks AS dk, s.bikes_available AS sb, d.bikes_available AS db,
             s.docks_available AS sd, d.docks_available AS dd, s.total_docks AS st, d.total_docks AS dt
      FROM (SELECT * FROM store_summary, span WHERE minute_utc BETWEEN lo AND hi) s
      FULL OUTER JOIN dump_summary d ON s.minute_utc = d.minute_utc)
SELECT minute_utc, sa AS store_active, da AS dump_active, sk AS store_kiosks, dk AS dump_kiosks,
       sb AS store_bikes, db AS dump_bikes
FROM j
WHERE sa IS DISTINCT FROM da OR sk IS DISTINCT FROM dk OR sb IS DISTINCT FROM db
   OR sd IS DISTINCT FROM dd OR st IS DISTINCT FROM dt
"""

FEED_EVENTS_CTE = """
feed_events AS (
  SELECT path AS source_path, CAST(generate_subscripts(features, 1) - 1 AS INTEGER) AS feature_pos,
         coalesce(polled_at, modified_at) AS event_time, unnest(features) AS f
  FROM feed_polls),
feed_docs AS (
  SELECT source_path || '#' || CAST(feature_pos AS VARCHAR) AS doc_id, source_path, feature_pos, event_time,
         f.properties AS properties, f.geometry AS geometry
  FROM feed_events)
"""

FEED_REJECTS_SQL = "WITH " + FEED_EVENTS_CTE + """
SELECT source_path, feature_pos,
       CASE WHEN properties IS NULL THEN 'no_properties'
            WHEN properties.kioskPublicStatus IS NULL THEN 'no_status'
            WHEN properties.name IS NULL THEN 'no_name'
            ELSE 'bad_coordinates' END AS reason
FROM feed_docs
WHERE properties IS NULL OR properties.kioskPublicStatus IS NULL OR properties.name IS NULL
   OR geometry IS NULL OR geometry.coordinates IS NULL OR len(geometry.coordinates) < 2
"""

FEED_SYSTEM_SUMMARY_SQL = ("WITH " + FEED_EVENTS_CTE + ", "
                           + SNAPSHOTS_CTE.replace("FROM station_docs", "FROM feed_docs") + _SUMMARY_SELECT)

REPEATED_FEED_FILES_SQL = """
SELECT min(path) AS first_path, polled_at, CAST(count(*) AS BIGINT) AS n, list_sort(list(path)) AS paths
FROM feed_polls WHERE polled_at IS NOT NULL
GROUP BY polled_at, features HAVING count(*) > 1
"""

SNAPSHOTS_NAMED_ZONE_SQL = "WITH " + SNAPSHOTS_CTE + """
SELECT doc_id, minute_utc, timezone('America/New_York', minute_utc) AS ts_local, ts AS ts_fixed FROM snapshots
"""

FRAME_DAY_PARTS_SQL = "WITH " + SNAPSHOTS_CTE + """,
frames AS (SELECT DISTINCT day, minute_utc, timezone('UTC', minute_utc) - INTERVAL 4 HOUR AS ts FROM snapshots),
h AS (SELECT *, hour(ts) + minute(ts) / 60.0 AS hour_fraction FROM frames)
SELECT day, minute_utc, ts, hour_fraction, CASE WHEN hour_fraction < 12 THEN 'AM' ELSE 'PM' END AS meridiem,
       hour_fraction > 6 AND hour_fraction < 20 AS is_daytime
FROM h
"""

STATION_LOOKUP_BY_NAME_SQL = """
SELECT doc_id, event_time, name, properties.kioskId AS kiosk_id FROM station_docs
WHERE name = (SELECT name FROM station_docs GROUP BY name ORDER BY count(*) DESC, name LIMIT 1)
"""

STATION_LOOKUP_BY_STREET_SQL = """
SELECT doc_id, event_time, address_street, properties.kioskId AS kiosk_id FROM station_docs
WHERE address_street = (SELECT address_street FROM station_docs GROUP BY address_street
                        ORDER BY count(*) DESC, address_street LIMIT 1)
"""

STALE_STATION_REPORT_SQL = "WITH rs AS (" + REPLAY_STATE_SQL + """),
n AS (SELECT *, row_number() OVER (PARTITION BY day, station_id ORDER BY frame_minute_utc) AS pos,
             sum(CAST(is_stale AS INTEGER)) OVER (PARTITION BY day, station_id ORDER BY frame_minute_utc) AS so_far
      FROM rs),
runs AS (SELECT day, station_id, pos - so_far AS grp, count(*) AS len FROM n WHERE is_stale GROUP BY 1, 2, 3),
longest AS (SELECT day, station_id, max(len) AS longest FROM runs GROUP BY 1, 2)
SELECT t.day, t.station_id, CAST(count(*) AS BIGINT) AS frames,
       CAST(count(*) FILTER (WHERE is_stale) AS BIGINT) AS stale_frames,
       CAST(coalesce(any_value(l.longest), 0) AS BIGINT) AS longest_stale_run
FROM rs t LEFT JOIN longest l ON t.day = l.day AND t.station_id = l.station_id
GROUP BY t.day, t.station_id
"""

_MARKER_BASE = """,
mb AS (
  SELECT *, status = 'Active' AS active,
         radians(greatest(least(lat, 85.0511287798), -85.0511287798)) AS phi,
         CASE WHEN pct_full = 0 THEN 'NO BIKES!' WHEN pct_full = 100 THEN 'NO FREE DOCKS!'
              WHEN pct_full BETWEEN 1 AND 99 THEN CAST(pct_full AS VARCHAR) || '% full' ELSE '' END AS message
  FROM rs),
mc AS (
  SELECT *,
         CASE WHEN active THEN name || '<br>' || message || '<br>' || CAST(bikes AS VARCHAR) || ' bikes | '
                   || CAST(docks AS VARCHAR) || ' docks<br>'
              ELSE name || '<br/>' || status END AS label,
         CAST(floor(4194304.0 * (lng / 360.0 + 0.5) + 0.5) AS BIGINT) AS px,
         CAST(floor(4194304.0 * (0.5 - ln(tan(pi() / 4 + phi / 2)) / (2 * pi())) + 0.5) AS BIGINT) AS py
  FROM mb)
"""

CIRCLE_MARKERS_SQL = "WITH rs AS (" + REPLAY_STATE_SQL + ")" + _MARKER_BASE + """,
st AS (SELECT *, CASE WHEN NOT coalesce(active, false) THEN 'closed' WHEN bikes = 0 THEN 'empty'
                      WHEN docks = 0 THEN 'full' ELSE 'ok' END AS state FROM mc)
SELECT day, frame_minute_utc, station_id, state,
       CASE state WHEN 'closed' THEN 'black' WHEN 'empty' THEN 'red' WHEN 'full' THEN 'dodgerblue' ELSE 'green' END
         AS fill,
       CASE state WHEN 'closed' THEN 'black' WHEN 'empty' THEN 'red' WHEN 'full' THEN 'dodgerblue' ELSE 'black' END
         AS stroke,
       CASE WHEN state = 'closed' THEN chr(61526) ELSE CAST(bikes AS VARCHAR) END AS text,
       CASE WHEN active THEN 'white' ELSE 'grey' END AS text_fill,
       CAST(CASE WHEN active THEN 15 ELSE 35 END AS INTEGER) AS font_size,
       CASE WHEN state = 'closed' THEN 23.0 ELSE CAST(pct_full AS DOUBLE) * 23.0 / 100.0 END AS size,
       label, px, py
FROM st
"""

BAR_MARKERS_SQL = "WITH rs AS (" + REPLAY_STATE_SQL + ")" + _MARKER_BASE + """,
st AS (SELECT *, CASE WHEN NOT coalesce(active, false) THEN 'closed' WHEN bikes < 3 THEN 'low_bikes'
                      WHEN docks < 2 THEN 'low_docks' ELSE 'ok' END AS state FROM mc)
SELECT day, frame_minute_utc, station_id, state,
       CASE state WHEN 'closed' THEN 'black' WHEN 'low_bikes' THEN 'red' WHEN 'low_docks' THEN 'DodgerBlue'
                  ELSE 'green' END AS fill,
       'gray' AS stroke,
       CASE WHEN state = 'closed' THEN 'X' ELSE CAST(bikes AS VARCHAR) || '/' || CAST(total_docks AS VARCHAR) END
         AS text,
       'white' AS text_fill,
       CAST(pct_full AS DOUBLE) * 40.0 / 100.0 AS size,
       label, px, py
FROM st
"""

MINUTE_FRAMES_SQL = "WITH " + SNAPSHOTS_CTE + """
SELECT CAST(timezone('UTC', minute_utc) AS DATE) AS day, minute_utc,
       timezone('UTC', minute_utc) - INTERVAL 4 HOUR AS ts,
       CAST(count(*) FILTER (WHERE status = 'Active') AS BIGINT) AS kiosks_active,
       CAST(count(*) AS BIGINT) AS total_kiosks,
       CAST(coalesce(sum(bikes) FILTER (WHERE status = 'Active'), 0) AS BIGINT) AS bikes_available,
       CAST(coalesce(sum(docks) FILTER (WHERE status = 'Active'), 0) AS BIGINT) AS docks_available,
       CAST(sum(total_docks) AS BIGINT) AS total_docks,
       list(struct_pack(station_id := station_id, observed_at := observed_at, doc_id := doc_id, bikes := bikes,
                        docks := docks, total_docks := total_docks, status := status, pct_full := pct_full,
                        name := name, lat := lat, lng := lng)
            ORDER BY station_id, observed_at, doc_id) AS snaps
FROM snapshots GROUP BY minute_utc
"""


def _export_frames(source: str) -> str:
    return """
SELECT CAST(timezone('UTC', minute_utc) AS DATE) AS day, timezone('UTC', minute_utc) - INTERVAL 4 HOUR AS ts,
       CAST(count(*) FILTER (WHERE status = 'Active') AS BIGINT) AS kiosksActive,
       CAST(count(*) AS BIGINT) AS totalKiosks,
       CAST(coalesce(sum(bikes) FILTER (WHERE status = 'Active'), 0) AS BIGINT) AS bikesAva,
       CAST(coalesce(sum(docks) FILTER (WHERE status = 'Active'), 0) AS BIGINT) AS docksAva,
       CAST(sum(total_docks) AS BIGINT) AS totalDocks,
       list(struct_pack(ts := ts, id := station_id, bi := bikes, dock := docks, td := total_docks, s := status,
                        pc := pct_full, name := name, lat := lat, lng := lng)
            ORDER BY station_id, observed_at, doc_id) AS snaps
FROM """ + source + " GROUP BY minute_utc"


STORE_FRAMES_EXPORT_SQL = "WITH " + SNAPSHOTS_CTE + _export_frames("snapshots")

DAILY_FRAMES_EXPORT_SQL = "WITH dump_snaps AS (" + DUMP_SNAPSHOTS_SQL + ")" + _export_frames("dump_snaps")

DUMP_SYSTEM_SUMMARY_SQL = ("WITH dump_snaps AS (" + DUMP_SNAPSHOTS_SQL + ")"
                           + _SUMMARY_SELECT.replace("FROM snapshots", "FROM dump_snaps"))

ALERT_CHANGES_SQL = "WITH " + DEDUP_CTE + """,
a AS (SELECT station_id, minute_utc,
             CASE WHEN status IS DISTINCT FROM 'Active' THEN 'closed' WHEN bikes < 3 THEN 'low_bikes'
                  WHEN docks < 2 THEN 'low_docks' ELSE 'ok' END AS alert FROM dedup),
p AS (SELECT *, lag(alert) OVER (PARTITION BY station_id ORDER BY minute_utc) AS previous_alert,
             row_number() OVER (PARTITION BY station_id ORDER BY minute_utc) AS rn FROM a)
SELECT station_id, minute_utc, alert, previous_alert FROM p WHERE rn = 1 OR alert <> previous_alert
"""

FRAMES_STREAM_SQL = "WITH " + SNAPSHOTS_CTE + ", summary AS (" + _SUMMARY_SELECT + """)
SELECT * FROM summary
WHERE minute_utc + INTERVAL 1 MINUTE <= (SELECT max(observed_at) FROM snapshots) - INTERVAL 10 MINUTE
"""

STATION_STATE_STREAM_SQL = "WITH " + SNAPSHOTS_CTE + """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY minute_utc DESC, observed_at, doc_id) AS rn
  FROM snapshots) WHERE rn = 1
"""

EVENT_ECHO_STREAM_SQL = "WITH " + FEED_EVENTS_CTE + """
SELECT source_path, feature_pos, event_time, f.properties.kioskId AS kiosk_id FROM feed_events
"""
