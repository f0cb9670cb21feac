"""DuckDB statements that state what the queries return.

They are a second, independent implementation used to test the Spark jobs:
each statement runs in DuckDB over the input tables registered as views
under their table names (``trace_lines``, ``feed_messages``,
``served_positions``, ``served_profile``, ``served_idle``). Queries whose
result is approximate, or is a file layout rather than rows, have none.

The statements share common table expressions: the trace archive parsed and
enriched (``TRACE_CTES``) and the feed decoded (``FEED_CTES``).
"""

# Trace lines -> pings -> enriched -> facts -> transitions -> segments -> rollups.
TRACE_CTES = r"""
named AS (
  SELECT path, line, regexp_extract(path, '[^/]*$', 0) AS base FROM trace_lines
),
files AS (
  SELECT path, line,
         CASE WHEN suffix(base, '.txt') THEN base[1:length(base) - 4] ELSE base END AS cab_id
  FROM named WHERE NOT starts_with(base, '_')
),
split_lines AS (
  SELECT path, line, cab_id, string_split(line, ' ') AS f FROM files
),
typed AS (
  SELECT path, line, cab_id,
         CASE WHEN regexp_full_match(f[1], '-?[0-9]+(\.[0-9]+)?') THEN CAST(f[1] AS DOUBLE) END AS lat,
         CASE WHEN regexp_full_match(f[2], '-?[0-9]+(\.[0-9]+)?') THEN CAST(f[2] AS DOUBLE) END AS lng,
         CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS occ,
         CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS ts,
         f[1] || ',' || f[2] || ',' || f[3] || ',' || f[4] AS fields_text
  FROM split_lines
),
classified AS (
  SELECT *, coalesce(lat IS NOT NULL AND lng IS NOT NULL AND occ IS NOT NULL AND ts IS NOT NULL, false) AS good
  FROM typed
),
pings AS (
  SELECT cab_id, lat, lng, occ, ts, fields_text FROM classified WHERE good
),
lagged AS (
  SELECT *, lag(lat) OVER w AS plat, lag(lng) OVER w AS plng, lag(occ) OVER w AS pocc, lag(ts) OVER w AS pts
  FROM pings WINDOW w AS (PARTITION BY cab_id ORDER BY ts, occ, lat, lng)
),
enriched_full AS (
  SELECT cab_id, lat, lng, occ, ts, pts AS prev_ts,
         CASE WHEN pts IS NULL THEN 0.0 ELSE
           2 * 6371.009 * asin(sqrt(least(1.0,
             pow(sin(radians(lat - plat) / 2), 2)
             + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lng - plng) / 2), 2)))) END AS distance_km,
         CASE WHEN pts IS NOT NULL AND occ > pocc THEN 1 ELSE 0 END AS pickup,
         CASE WHEN pts IS NOT NULL AND occ < pocc THEN 1 ELSE 0 END AS dropoff
  FROM lagged
),
enriched AS (
  SELECT cab_id, lat, lng, occ, ts, distance_km, pickup, dropoff FROM enriched_full
),
facts AS (
  SELECT e.* EXCLUDE (t), year(t)::INTEGER AS year, month(t)::INTEGER AS month, day(t)::INTEGER AS day,
         hour(t)::INTEGER AS hour, strftime(t, '%a') AS dow
  FROM (SELECT *, make_timestamp(ts * 1000000) AS t FROM enriched) e
),
transitions AS (
  SELECT *, coalesce(lead(ts) OVER (PARTITION BY cab_id ORDER BY ts, occ, lat, lng), 0) - ts AS duration_s
  FROM enriched WHERE pickup = 1 OR dropoff = 1
),
segments AS (
  SELECT cab_id || '_' || CAST(ts AS VARCHAR) AS segment_id, cab_id,
         year(t)::INTEGER AS year, month(t)::INTEGER AS month, day(t)::INTEGER AS day, strftime(t, '%a') AS dow,
         ts, pickup AS is_trip, dropoff AS is_idle, lat, lng, duration_s
  FROM (SELECT *, make_timestamp(ts * 1000000) AS t FROM transitions WHERE duration_s > 0) s
),
max_idle AS (
  SELECT cab_id, year, month, day, max(duration_s) AS max_idle_s FROM segments WHERE is_idle = 1
  GROUP BY cab_id, year, month, day
),
longest_idle AS (
  SELECT segment_id, day, month, year, duration_s FROM segments s
  WHERE EXISTS (SELECT 1 FROM max_idle m WHERE m.cab_id = s.cab_id AND m.day = s.day AND m.max_idle_s = s.duration_s)
),
hourly AS (
  SELECT year, month, day, dow, hour, avg(occ) AS occupancy, sum(pickup)::BIGINT AS pickups,
         sum(dropoff)::BIGINT AS dropoffs, sum(distance_km) AS distance_km
  FROM facts GROUP BY year, month, day, dow, hour
),
profile AS (
  SELECT year, month, dow, hour, avg(occupancy) AS occupancy, avg(pickups) AS pickups,
         avg(dropoffs) AS dropoffs, sum(distance_km) AS distance_km
  FROM hourly GROUP BY year, month, dow, hour
),
totals AS (
  SELECT year, month, dow, sum(pickups)::DOUBLE AS total_pickups, sum(dropoffs)::DOUBLE AS total_dropoffs,
         avg(occupancy) AS avg_occupancy, avg(distance_km) AS avg_distance_km
  FROM profile GROUP BY year, month, dow
),
weekdays AS (
  SELECT * FROM (VALUES (0, 'Mon'), (1, 'Tue'), (2, 'Wed'), (3, 'Thu'), (4, 'Fri'), (5, 'Sat'), (6, 'Sun'))
    AS w(position, dow)
)
"""

# Feed messages -> decoded pings.
FEED_CTES = r"""
bodies AS (
  SELECT *, coalesce(starts_with(value, '(') AND suffix(value, ')'), false) AS bracketed FROM feed_messages
),
feed_split AS (
  SELECT *, string_split(CASE WHEN bracketed THEN value[2:length(value) - 1] ELSE value END, ',') AS f FROM bodies
),
feed_typed AS (
  SELECT key, value, topic, "partition", "offset", "timestamp", bracketed,
         CASE WHEN f[1] <> '' THEN f[1] END AS cab_id,
         CASE WHEN regexp_full_match(f[2], '-?[0-9]+(\.[0-9]+)?') THEN CAST(f[2] AS DOUBLE) END AS lat,
         CASE WHEN regexp_full_match(f[3], '-?[0-9]+(\.[0-9]+)?') THEN CAST(f[3] AS DOUBLE) END AS lng,
         CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS occ,
         CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS BIGINT) END AS ts
  FROM feed_split
),
feed_classified AS (
  SELECT *, coalesce(cab_id IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL AND occ IS NOT NULL
                     AND ts IS NOT NULL, false) AS decoded
  FROM feed_typed
),
decoded AS (
  SELECT cab_id, lat, lng, occ, ts, topic, "partition", "offset", "timestamp" AS arrival
  FROM feed_classified WHERE decoded
),
stream_positions AS (
  SELECT cab_id, lat, lng, occ, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY cab_id ORDER BY ts DESC NULLS LAST, occ DESC NULLS LAST,
                                 lat DESC, lng DESC) AS rn
    FROM (SELECT cab_id, lat, lng, occ, ts FROM decoded UNION ALL
          SELECT cab_id, lat, lng, occ, ts FROM served_positions) u) r
  WHERE rn = 1
),
arrival_positions AS (
  SELECT cab_id, lat, lng, occ, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY cab_id ORDER BY has_msg DESC, arrival DESC, topic DESC,
                                 "partition" DESC, "offset" DESC) AS rn
    FROM (SELECT cab_id, lat, lng, occ, ts, 1 AS has_msg, arrival, topic, "partition", "offset" FROM decoded
          UNION ALL
          SELECT cab_id, lat, lng, occ, ts, 0, NULL, NULL, NULL, NULL FROM served_positions) u) r
  WHERE rn = 1
)
"""

# Pings numbered by the transitions seen so far, per-trip step sums, and the transitions.
TRIP_CTES = """
, numbered AS (
  SELECT *, sum(CASE WHEN pickup = 1 OR dropoff = 1 THEN 1 ELSE 0 END)
              OVER (PARTITION BY cab_id ORDER BY ts, occ, lat, lng ROWS UNBOUNDED PRECEDING) AS seen,
            CASE WHEN pickup = 1 OR dropoff = 1 THEN 1 ELSE 0 END AS is_tr
  FROM enriched
),
steps AS (
  SELECT cab_id, seen - is_tr AS opening, count(*) AS steps, sum(distance_km) AS distance_km
  FROM numbered WHERE seen - is_tr > 0 GROUP BY ALL
),
opened AS (
  SELECT cab_id, ts, seen AS opening, pickup,
         coalesce(lead(ts) OVER (PARTITION BY cab_id ORDER BY ts, occ, lat, lng), 0) - ts AS duration_s
  FROM numbered WHERE is_tr = 1
)
"""


def _trace(select: str) -> str:
    return "WITH " + TRACE_CTES.strip() + "\n" + select.strip() + "\n"


def _feed(select: str) -> str:
    return "WITH " + FEED_CTES.strip() + "\n" + select.strip() + "\n"


def _r2(x: str) -> str:
    return f"floor({x} * 100 + 0.5 + 1e-9) / 100"


def _pacific_profile() -> str:
    return """
, pacific AS (
  SELECT e.* EXCLUDE (t), year(t)::INTEGER AS year, month(t)::INTEGER AS month, day(t)::INTEGER AS day,
         hour(t)::INTEGER AS hour, strftime(t, '%a') AS dow
  FROM (SELECT *, timezone('America/Los_Angeles', make_timestamp(ts * 1000000) AT TIME ZONE 'UTC') AS t
        FROM enriched) e
),
pacific_hourly AS (
  SELECT year, month, day, dow, hour, avg(occ) AS occupancy, sum(pickup) AS pickups,
         sum(dropoff) AS dropoffs, sum(distance_km) AS distance_km
  FROM pacific GROUP BY ALL
)
"""


READ_TRACE_LINES = _trace("SELECT cab_id, line FROM files")
PARSE_PINGS = _trace("SELECT cab_id, lat, lng, occ, ts FROM pings")
QUARANTINE_TRACE_LINES = _trace("SELECT path, line FROM classified WHERE NOT good")
TRACE_VALIDATION_SUMMARY = _trace("""
SELECT path, any_value(cab_id) AS cab_id, count(*) AS lines, count(*) FILTER (WHERE good) AS good_lines,
       count(*) FILTER (WHERE NOT good) AS bad_lines,
       count(*) FILTER (WHERE good) - count(DISTINCT CASE WHEN good THEN (lat, lng, occ, ts) END) AS repeated_lines,
       min(ts) FILTER (WHERE good) AS first_ts, max(ts) FILTER (WHERE good) AS last_ts
FROM classified GROUP BY path
""")
PREPARE_TRACE_DATA = _trace("SELECT * FROM enriched")
REGISTER_ENRICHED_TABLE = PREPARE_TRACE_DATA
BUILD_MASTER_TABLE = _trace("SELECT * FROM facts")
ORDER_PINGS_BY_TIME = _trace("""
SELECT row_number() OVER (ORDER BY ts, cab_id, occ, lat, lng) AS position, cab_id, lat, lng, occ, ts FROM pings
""")
BUILD_ORDERED_FEED = _trace("""
SELECT row_number() OVER (ORDER BY ts, cab_id, occ, lat, lng) AS position, cab_id, ts,
       cab_id || ',' || fields_text AS line
FROM pings
""")
EXPORT_FEED_MESSAGES = _trace("SELECT cab_id AS key, cab_id || ',' || fields_text AS value FROM pings")
CALENDAR_FACTS_PACIFIC = _trace(_pacific_profile() + """
SELECT cab_id, lat, lng, occ, ts, distance_km, pickup, dropoff, year, month, day, hour, dow FROM pacific
""")
TRANSITION_DURATIONS = _trace("SELECT cab_id, ts, pickup, dropoff, duration_s FROM transitions")
BUILD_SEGMENTS_TABLE = _trace("SELECT * FROM segments")
SEGMENTS_TEXT_ROUNDTRIP = BUILD_SEGMENTS_TABLE
MAX_IDLE_PER_DAY = _trace("SELECT * FROM max_idle")
LONGEST_IDLE = _trace("SELECT * FROM longest_idle")
BUILD_IDLE_TABLES = LONGEST_IDLE
LONGEST_IDLE_STRICT = _trace("""
SELECT segment_id, day, month, year, duration_s FROM segments s
WHERE is_idle = 1 AND EXISTS (SELECT 1 FROM max_idle m WHERE m.cab_id = s.cab_id AND m.year = s.year
      AND m.month = s.month AND m.day = s.day AND m.max_idle_s = s.duration_s)
""")
AVG_TRIP_DURATION = _trace("""
SELECT year, month, dow, avg(duration_s) AS avg_duration_s FROM segments WHERE is_trip = 1 GROUP BY year, month, dow
""")
BUILD_TRIP_DURATION_TABLE = AVG_TRIP_DURATION
TRIP_DISTANCES = _trace(TRIP_CTES + """
SELECT o.cab_id || '_' || CAST(o.ts AS VARCHAR) AS segment_id, o.cab_id, o.duration_s, s.steps, s.distance_km
FROM opened o JOIN steps s ON s.cab_id = o.cab_id AND s.opening = o.opening
WHERE o.pickup = 1 AND o.duration_s > 0
""")
CAB_TRIP_STATS = _trace("""
SELECT cab_id, count(*) FILTER (WHERE is_trip = 1) AS trips,
       coalesce(sum(duration_s) FILTER (WHERE is_trip = 1), 0)::BIGINT AS trip_s,
       max(duration_s) FILTER (WHERE is_trip = 1) AS max_trip_s,
       count(*) FILTER (WHERE is_idle = 1) AS idle_spells,
       coalesce(sum(duration_s) FILTER (WHERE is_idle = 1), 0)::BIGINT AS idle_s,
       max(duration_s) FILTER (WHERE is_idle = 1) AS max_idle_s
FROM segments GROUP BY cab_id
""")
IMPLAUSIBLE_STEPS = _trace("""
SELECT cab_id, ts, prev_ts, distance_km,
       CASE WHEN ts <> prev_ts THEN distance_km / ((ts - prev_ts) / 3600.0) END AS speed_kmh
FROM enriched_full
WHERE prev_ts IS NOT NULL AND distance_km > 0
  AND (ts = prev_ts OR distance_km / ((ts - prev_ts) / 3600.0) > 200)
""")
HOURLY_ACTIVITY = _trace("SELECT * FROM hourly")
BUILD_ROLLUP_TABLES = HOURLY_ACTIVITY
DAILY_ACTIVITY = _trace("""
SELECT year, month, day, avg(occ) AS occupancy, sum(pickup)::BIGINT AS pickups, sum(dropoff)::BIGINT AS dropoffs,
       sum(distance_km) AS distance_km
FROM facts GROUP BY year, month, day
""")
MONTHLY_ACTIVITY = _trace("""
SELECT year, month, avg(occ) AS occupancy, sum(pickup)::BIGINT AS pickups, sum(dropoff)::BIGINT AS dropoffs,
       sum(distance_km) AS distance_km
FROM facts GROUP BY year, month
""")
WEEKDAY_HOUR_PROFILE = _trace("SELECT * FROM profile")
WEEKDAY_HOUR_PROFILE_PACIFIC = _trace(_pacific_profile() + """
SELECT year, month, dow, hour, avg(occupancy) AS occupancy, avg(pickups) AS pickups, avg(dropoffs) AS dropoffs,
       sum(distance_km) AS distance_km
FROM pacific_hourly GROUP BY year, month, dow, hour
""")
WEEKDAY_TOTALS = _trace("SELECT * FROM totals")
_HOUR_CELLS = ",\n".join(
    f"max(CASE WHEN hour = {h} THEN {{'occupancy': occupancy, 'pickups': pickups, 'dropoffs': dropoffs, "
    f"'distance_km': distance_km}} END) AS h{h}" for h in range(24))
PIVOT_HOURS = _trace(f"SELECT year, month, dow,\n{_HOUR_CELLS}\nFROM profile GROUP BY year, month, dow")
BUILD_WEEKDAY_STATS = _trace(f"""
SELECT year, month, dow,
{_HOUR_CELLS},
sum(pickups)::DOUBLE AS total_pickups, sum(dropoffs)::DOUBLE AS total_dropoffs,
avg(occupancy) AS avg_occupancy, avg(distance_km) AS avg_distance_km
FROM profile GROUP BY year, month, dow
""")
ORDERED_PROFILE = _trace("""
SELECT *, row_number() OVER (ORDER BY dow, month, year, hour) AS position FROM profile
""")
WEEKDAY_REPORT = _trace(f"""
SELECT w.position::INTEGER AS position, w.dow,
       {_r2('t.total_pickups / 500')} AS pickups, t.total_dropoffs / 500 AS dropoffs,
       {_r2('t.avg_occupancy * 100')} AS occ, {_r2('t.avg_distance_km / 500')} AS distance
FROM weekdays w LEFT JOIN (SELECT * FROM totals WHERE year = 2008 AND month = 5) t ON t.dow = w.dow
""")
RUN_BATCH_JOBS = WEEKDAY_REPORT
HOURLY_REPORT = _trace(f"""
SELECT w.dow, h.hour::INTEGER AS hour,
       {_r2('p.pickups / 500')} AS pickups, {_r2('p.dropoffs / 500')} AS dropoffs,
       {_r2('p.occupancy * 100')} AS occ, {_r2('p.distance_km / 500')} AS distance
FROM weekdays w CROSS JOIN range(24) h(hour)
LEFT JOIN (SELECT * FROM profile WHERE year = 2008 AND month = 5) p ON p.dow = w.dow AND p.hour = h.hour
""")
CAB_DAILY_ACTIVITY = _trace("""
SELECT cab_id, year, month, day, count(*) AS pings, avg(occ) AS occupancy, sum(pickup)::BIGINT AS pickups,
       sum(dropoff)::BIGINT AS dropoffs, sum(distance_km) AS distance_km
FROM facts GROUP BY cab_id, year, month, day
""")
HOURLY_ACTIVE_CABS = _trace("""
SELECT year, month, day, hour, count(DISTINCT cab_id) AS active_cabs, count(*) AS pings
FROM facts GROUP BY year, month, day, hour
""")
REPEATED_PINGS = _trace("""
SELECT cab_id, ts, occ, lat, lng, count(*) AS copies FROM pings GROUP BY cab_id, ts, occ, lat, lng HAVING count(*) > 1
""")
CONFLICTING_PINGS = _trace("""
SELECT cab_id, ts, count(DISTINCT (lat, lng, occ)) AS variants, count(*) AS pings,
       list_sort(list_distinct(list(occ))) AS occ_values
FROM pings GROUP BY cab_id, ts HAVING count(DISTINCT (lat, lng, occ)) > 1
""")
LATEST_TRACE_POSITIONS = _trace("""
SELECT cab_id, lat, lng, occ, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY cab_id ORDER BY ts DESC, occ DESC, lat DESC, lng DESC) AS rn FROM pings)
WHERE rn = 1
""")
ARCHIVE_INDEX_CHECK = _trace("""
, listed AS (SELECT DISTINCT line AS cab_id FROM named WHERE base = '_cabs.txt' AND trim(line) <> ''),
has_file AS (SELECT DISTINCT cab_id FROM files)
SELECT coalesce(l.cab_id, f.cab_id) AS cab_id, l.cab_id IS NOT NULL AS listed, f.cab_id IS NOT NULL AS has_file
FROM listed l FULL OUTER JOIN has_file f ON l.cab_id = f.cab_id
WHERE l.cab_id IS NULL OR f.cab_id IS NULL
""")
PUBLISH_PROFILE_SERVING = _trace("""
, fresh AS (
  SELECT CAST(year AS VARCHAR) || '_' || CAST(month AS VARCHAR) || '_' || dow || '-' || CAST(hour AS VARCHAR) AS row_key,
         CAST(hour AS VARCHAR) AS hour, occupancy, pickups, dropoffs, distance_km
  FROM profile
)
SELECT * FROM fresh
UNION ALL
SELECT * FROM served_profile WHERE row_key NOT IN (SELECT row_key FROM fresh)
""")
PUBLISH_IDLE_SERVING = _trace("""
SELECT * FROM longest_idle
UNION ALL
SELECT * FROM served_idle WHERE segment_id NOT IN (SELECT segment_id FROM longest_idle)
""")
READ_SERVING_LOOKUP = """
SELECT * FROM served_profile
WHERE row_key IN (SELECT '2008_5_' || d || '-' || CAST(h AS VARCHAR)
                  FROM (VALUES ('Mon'), ('Tue'), ('Wed'), ('Thu'), ('Fri'), ('Sat'), ('Sun')) AS w(d),
                       range(24) AS r(h))
"""
POSITION_PAYLOADS = """
SELECT cab_id, to_json({'lat': lat, 'lng': lng}) AS payload FROM served_positions
"""
POSITION_SNAPSHOT = "SELECT cab_id AS name, lat, lng FROM served_positions\n"
DECODE_FEED_MESSAGES = _feed("SELECT * FROM decoded")
STREAM_DECODE_FEED = DECODE_FEED_MESSAGES
QUARANTINE_FEED_MESSAGES = _feed("""
SELECT topic, "partition", "offset", key, value FROM feed_classified WHERE NOT decoded
""")
FEED_VALIDATION_SUMMARY = _feed("""
SELECT topic, "partition", count(*) AS messages, count(*) FILTER (WHERE decoded) AS decoded,
       count(*) FILTER (WHERE NOT decoded) AS rejected, count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE decoded AND bracketed) AS bracketed,
       min("offset") AS first_offset, max("offset") AS last_offset,
       min("timestamp") AS first_arrival, max("timestamp") AS last_arrival
FROM feed_classified GROUP BY topic, "partition"
""")
LATE_FEED_MESSAGES = _feed("""
SELECT * EXCLUDE (newest_before), newest_before - ts AS lag_s FROM (
  SELECT *, max(ts) OVER (PARTITION BY cab_id ORDER BY arrival, topic, "partition", "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM decoded)
WHERE ts < newest_before
""")
LATEST_POSITIONS = _feed("""
SELECT cab_id, lat, lng, occ, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY cab_id ORDER BY ts DESC, occ DESC, lat DESC, lng DESC) AS rn
  FROM decoded)
WHERE rn = 1
""")
POSITION_HISTORY = _feed("""
, distinct_pings AS (SELECT DISTINCT cab_id, ts, occ, lat, lng FROM decoded),
lagged AS (
  SELECT *, lag(lat) OVER w AS plat, lag(lng) OVER w AS plng, lag(occ) OVER w AS pocc
  FROM distinct_pings WINDOW w AS (PARTITION BY cab_id ORDER BY ts, occ, lat, lng)
)
SELECT cab_id, row_number() OVER (PARTITION BY cab_id ORDER BY ts, occ, lat, lng) AS seq, ts, lat, lng, occ
FROM lagged WHERE pocc IS NULL OR lat <> plat OR lng <> plng OR occ <> pocc
""")
STREAM_LATEST_POSITIONS = _feed("SELECT * FROM stream_positions")
RESUME_POSITION_STREAM = STREAM_LATEST_POSITIONS
AVAILABLE_CABS = _feed("SELECT * FROM stream_positions WHERE occ = 0")
STREAM_LATEST_POSITIONS_ARRIVAL = _feed("SELECT * FROM arrival_positions")
STREAM_POSITION_PAYLOADS = _feed("SELECT cab_id, to_json({'lat': lat, 'lng': lng}) AS payload FROM arrival_positions")
SERVE_POSITION_REPORT = _feed("""
SELECT list({'name': cab_id, 'lat': lat, 'lng': lng} ORDER BY cab_id) AS cabs FROM stream_positions
""")
SERVE_WEEKDAY_REPORT = _trace(f"""
, report AS (
  SELECT w.position, w.dow,
         {_r2('t.total_pickups / 500')} AS pickups, t.total_dropoffs / 500 AS dropoffs,
         {_r2('t.avg_occupancy * 100')} AS occ, {_r2('t.avg_distance_km / 500')} AS distance
  FROM weekdays w LEFT JOIN (SELECT * FROM totals WHERE year = 2008 AND month = 5) t ON t.dow = w.dow
)
SELECT 'Cab Metrics By Day of Week' AS topic, list(dow ORDER BY position) AS keys,
       list(pickups ORDER BY position) AS pickups, list(dropoffs ORDER BY position) AS dropoffs,
       list(occ ORDER BY position) AS occ, list(distance ORDER BY position) AS distances
FROM report
""")
SERVE_HOURLY_REPORT = _trace(f"""
, report AS (
  SELECT w.dow, h.hour::INTEGER AS hour,
         {_r2('p.pickups / 500')} AS pickups, {_r2('p.dropoffs / 500')} AS dropoffs,
         {_r2('p.occupancy * 100')} AS occ, {_r2('p.distance_km / 500')} AS distance
  FROM weekdays w CROSS JOIN range(24) h(hour)
  LEFT JOIN (SELECT * FROM profile WHERE year = 2008 AND month = 5) p ON p.dow = w.dow AND p.hour = h.hour
)
SELECT dow, 'Cab Metrics by Hour of Day for ' || dow AS topic, list(hour ORDER BY hour) AS keys,
       list(pickups ORDER BY hour) AS pickups, list(dropoffs ORDER BY hour) AS dropoffs,
       list(occ ORDER BY hour) AS occ, list(distance ORDER BY hour) AS distances
FROM report GROUP BY dow
""")

PICKUP_HOTSPOTS = _trace("""
SELECT year, month, hour, round(floor(round(lat * 100.0, 6)) / 100.0, 6) AS cell_lat, round(floor(round(lng * 100.0, 6)) / 100.0, 6) AS cell_lng,
       count(*) AS pickups
FROM facts WHERE pickup = 1 GROUP BY ALL
""")
DROPOFF_HOTSPOTS = _trace("""
SELECT year, month, hour, round(floor(round(lat * 100.0, 6)) / 100.0, 6) AS cell_lat, round(floor(round(lng * 100.0, 6)) / 100.0, 6) AS cell_lng,
       count(*) AS dropoffs
FROM facts WHERE dropoff = 1 GROUP BY ALL
""")
TRIP_OD_FLOWS = _trace("""
, closed AS (
  SELECT *, lead(ts) OVER w AS end_ts, lead(lat) OVER w AS end_lat, lead(lng) OVER w AS end_lng
  FROM enriched WHERE pickup = 1 OR dropoff = 1
  WINDOW w AS (PARTITION BY cab_id ORDER BY ts, occ, lat, lng)
)
SELECT year(t)::INTEGER AS year, month(t)::INTEGER AS month, hour(t)::INTEGER AS hour,
       round(floor(round(lat * 100.0, 6)) / 100.0, 6) AS from_lat, round(floor(round(lng * 100.0, 6)) / 100.0, 6) AS from_lng,
       round(floor(round(end_lat * 100.0, 6)) / 100.0, 6) AS to_lat, round(floor(round(end_lng * 100.0, 6)) / 100.0, 6) AS to_lng,
       count(*) AS trips, avg(end_ts - ts) AS avg_duration_s
FROM (SELECT *, make_timestamp(ts * 1000000) AS t FROM closed WHERE pickup = 1 AND end_ts > ts) GROUP BY ALL
""")
IDLE_HOTSPOTS = _trace("""
SELECT year, month, round(floor(round(lat * 100.0, 6)) / 100.0, 6) AS cell_lat, round(floor(round(lng * 100.0, 6)) / 100.0, 6) AS cell_lng,
       count(*) AS idle_spells, sum(duration_s)::BIGINT AS idle_s, avg(duration_s) AS avg_idle_s
FROM segments WHERE is_idle = 1 GROUP BY ALL
""")
TRIP_SPEED_BY_HOUR = _trace(TRIP_CTES + """
, trip_rows AS (
  SELECT o.ts, o.duration_s, s.distance_km FROM opened o JOIN steps s ON s.cab_id = o.cab_id AND s.opening = o.opening
  WHERE o.pickup = 1 AND o.duration_s > 0
)
SELECT year(t)::INTEGER AS year, month(t)::INTEGER AS month, strftime(t, '%a') AS dow, hour(t)::INTEGER AS hour,
       count(*) AS trips, sum(distance_km) AS distance_km, sum(duration_s) / 3600.0 AS hours,
       quantile_disc(distance_km / (duration_s / 3600.0), 0.5) AS speed_kmh
FROM (SELECT *, make_timestamp(ts * 1000000) AS t FROM trip_rows) GROUP BY ALL
""")
CAB_TIME_UTILISATION = _trace("""
, stepped AS (
  SELECT cab_id, ts - pts AS step, pocc, make_timestamp(ts * 1000000) AS t FROM lagged WHERE floor(ts / 86400.0) = floor(pts / 86400.0)
  AND NOT (ts = pts AND occ = pocc AND lat = plat AND lng = plng)  -- a repeated ping is no step
)
SELECT cab_id, year(t)::INTEGER AS year, month(t)::INTEGER AS month, day(t)::INTEGER AS day,
       sum(step)::BIGINT AS observed_s, sum(CASE WHEN pocc > 0 THEN step ELSE 0 END)::BIGINT AS occupied_s,
       CASE WHEN sum(step) > 0 THEN sum(CASE WHEN pocc > 0 THEN step ELSE 0 END) / sum(step) END AS utilisation
FROM stepped GROUP BY ALL
""")

CAB_SHIFT_SUMMARY = _trace("""
, days AS (
  SELECT cab_id, year, month, day, min(ts) AS first_ts, max(ts) AS last_ts FROM facts GROUP BY ALL
),
spells AS (
  SELECT cab_id, year, month, day, sum(is_trip) AS trips, sum(is_idle) AS idle_spells FROM segments GROUP BY ALL
),
breaks AS (
  SELECT cab_id, year, month, day, ts AS break_ts, duration_s AS break_s FROM segments WHERE is_idle = 1
  QUALIFY row_number() OVER (PARTITION BY cab_id, year, month, day ORDER BY duration_s DESC, ts) = 1
),
off_duty AS (
  SELECT d.cab_id, d.year, d.month, d.day,
         sum(greatest(0, least(d.last_ts, b.break_ts + b.break_s) - greatest(d.first_ts, b.break_ts))) AS s
  FROM days d JOIN breaks b ON b.cab_id = d.cab_id GROUP BY ALL
)
SELECT d.cab_id, d.year, d.month, d.day, first_ts, last_ts, (last_ts - first_ts - coalesce(o.s, 0)) / 3600.0 AS on_duty_h,
       coalesce(trips, 0)::BIGINT AS trips, coalesce(idle_spells, 0)::BIGINT AS idle_spells, break_ts, break_s
FROM days d LEFT JOIN spells USING (cab_id, year, month, day) LEFT JOIN breaks USING (cab_id, year, month, day)
LEFT JOIN off_duty o USING (cab_id, year, month, day)
""")


def _km(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    return (f"2 * 6371.009 * asin(sqrt(least(1.0, pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1}))"
            f" * cos(radians({lat2})) * pow(sin(radians({lng2} - {lng1}) / 2), 2))))")


CLEAN_TRACE_DATA = _trace(f"""
, sound AS (
  SELECT DISTINCT cab_id, lat, lng, occ, ts FROM pings
  WHERE ts >= epoch(TIMESTAMP '2008-05-01') AND ts < epoch(TIMESTAMP '2008-07-01') AND NOT (lat = 0 AND lng = 0)
),
stepped AS (
  SELECT *, lag(ts) OVER w AS pt, {_km("lag(lat) OVER w", "lag(lng) OVER w", "lat", "lng")} AS km FROM sound
  WINDOW w AS (PARTITION BY cab_id ORDER BY ts, occ, lat, lng)
),
judged AS (SELECT *, coalesce(pt IS NOT NULL AND km > 200.0 * (ts - pt) / 3600.0, false) AS fast FROM stepped),
kept AS (
  SELECT cab_id, lat, lng, occ, ts FROM judged
  QUALIFY NOT (fast AND coalesce(lead(fast) OVER (PARTITION BY cab_id ORDER BY ts, occ, lat, lng), false))
)
SELECT cab_id, lat, lng, occ, ts, CASE WHEN lag(ts) OVER w IS NULL THEN 0.0 ELSE {_km("lag(lat) OVER w", "lag(lng) OVER w", "lat", "lng")} END AS distance_km,
       coalesce(occ > lag(occ) OVER w, false)::INTEGER AS pickup, coalesce(occ < lag(occ) OVER w, false)::INTEGER AS dropoff
FROM kept WINDOW w AS (PARTITION BY cab_id ORDER BY ts, occ, lat, lng)
""")
FREE_CABS_NEAR_PICKUPS = _trace(f"""
, last_pings AS (
  SELECT * FROM (SELECT DISTINCT cab_id, lat, lng, occ, ts FROM pings)
  QUALIFY row_number() OVER (PARTITION BY cab_id, ts ORDER BY occ DESC, lat DESC, lng DESC) = 1
),
free AS (
  SELECT * FROM (SELECT *, lead(ts) OVER (PARTITION BY cab_id ORDER BY ts) AS until FROM last_pings) WHERE occ = 0
),
pickups AS (SELECT row_number() OVER () AS id, * FROM enriched WHERE pickup = 1),
near AS (
  SELECT id, {_km("f.lat", "f.lng", "p.lat", "p.lng")} AS km FROM pickups p JOIN free f
  ON f.ts BETWEEN p.ts - 600 AND p.ts AND f.cab_id <> p.cab_id AND (f.until IS NULL OR f.until > p.ts)
)
SELECT any_value(cab_id) AS cab_id, any_value(ts) AS ts, any_value(lat) AS lat, any_value(lng) AS lng,
       count(km) AS free_cabs, min(km) AS nearest_km
FROM pickups LEFT JOIN (SELECT * FROM near WHERE km <= 1) USING (id) GROUP BY id
""")
MERGE_FEED_INTO_ARCHIVE = "WITH " + TRACE_CTES.strip() + "," + FEED_CTES + """
SELECT cab_id, lat, lng, occ, ts, bool_or(archive) AS in_archive, bool_or(NOT archive) AS in_feed
FROM (SELECT cab_id, lat, lng, occ, ts, true AS archive FROM pings UNION ALL
      SELECT cab_id, lat, lng, occ, ts, false FROM decoded WHERE NOT starts_with(cab_id, '_') AND NOT contains(cab_id, '/'))
GROUP BY cab_id, lat, lng, occ, ts
"""
STREAM_MAP_TILES = _feed("""
, placed AS (
  SELECT *, radians(greatest(-85.05, least(85.05, lat))) AS a FROM stream_positions
)
SELECT (((floor(4096 * (lng + 180) / 360)::BIGINT % 4096) + 4096) % 4096)::INTEGER AS tile_x,
       floor(2048 * (1 - ln(tan(a) + 1 / cos(a)) / pi()))::INTEGER AS tile_y,
       list({name: cab_id, lat: lat, lng: lng, occ: occ} ORDER BY cab_id) AS cabs
FROM placed GROUP BY tile_x, tile_y
""")
STREAM_TRIP_RECORDS = _feed(f"""
, steps AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL THEN 0.0 ELSE {_km("lag(lat) OVER w", "lag(lng) OVER w", "lat", "lng")} END AS km,
         coalesce(sign(occ - lag(occ) OVER w), 0) AS change
  FROM (SELECT DISTINCT cab_id, lat, lng, occ, ts FROM decoded) WINDOW w AS (PARTITION BY cab_id ORDER BY ts, occ, lat, lng)
),
summed AS (
  SELECT *, row_number() OVER w AS n FROM steps WINDOW w AS (PARTITION BY cab_id ORDER BY ts, occ, lat, lng)
),
changes AS (
  SELECT *, lead(n) OVER w AS end_n, lead(ts) OVER w AS end_ts, lead(lat) OVER w AS end_lat, lead(lng) OVER w AS end_lng
  FROM summed WHERE change <> 0 WINDOW w AS (PARTITION BY cab_id ORDER BY n)
)
SELECT c.cab_id || '_' || c.ts AS trip_id, c.cab_id, c.ts AS start_ts, c.lat AS start_lat, c.lng AS start_lng,
       c.end_ts, c.end_lat, c.end_lng, sum(s.km) AS distance_km
FROM changes c JOIN summed s ON s.cab_id = c.cab_id AND s.n > c.n AND s.n <= c.end_n
WHERE c.change > 0 AND c.end_ts > c.ts GROUP BY ALL
""")

EXPORT_ROLLUP_TABLES = _trace("""
, daily AS (
  SELECT year, month, day, avg(occ) AS occupancy, sum(pickup)::BIGINT AS pickups, sum(dropoff)::BIGINT AS dropoffs,
         sum(distance_km) AS distance_km
  FROM facts GROUP BY year, month, day
),
monthly AS (
  SELECT year, month, avg(occ) AS occupancy, sum(pickup)::BIGINT AS pickups, sum(dropoff)::BIGINT AS dropoffs,
         sum(distance_km) AS distance_km
  FROM facts GROUP BY year, month
)
SELECT 'hourly' AS rollup, row_number() OVER (ORDER BY hour, day, month, year) AS position, year, month, day, dow, hour,
       occupancy, pickups, dropoffs, distance_km FROM hourly
UNION ALL
SELECT 'daily', row_number() OVER (ORDER BY day, month, year), year, month, day, NULL, NULL, occupancy, pickups, dropoffs, distance_km FROM daily
UNION ALL
SELECT 'monthly', row_number() OVER (ORDER BY year, month), year, month, NULL, NULL, NULL, occupancy, pickups, dropoffs, distance_km FROM monthly
""")
# The steps from pings to hourly rows, over the distinct pings of the archive and the feed.
_TO_PINGS, _FROM_PINGS = TRACE_CTES.split("lagged AS (")
STREAM_ROLLUP_TABLES = "WITH " + _TO_PINGS.strip() + FEED_CTES.rstrip() + """,
merged_pings AS (
  SELECT cab_id, lat, lng, occ, ts FROM pings
  UNION
  SELECT cab_id, lat, lng, occ, ts FROM decoded WHERE NOT starts_with(cab_id, '_') AND NOT contains(cab_id, '/')
),
lagged AS (""" + _FROM_PINGS.replace("FROM pings WINDOW", "FROM merged_pings WINDOW") + "SELECT * FROM hourly\n"
SERVE_MAP_CLUSTERS = _feed("""
, placed AS (
  SELECT *, radians(greatest(-85.05, least(85.05, lat))) AS a FROM stream_positions
),
zoomed AS (
  SELECT cab_id, lat, lng, occ, z::INTEGER AS zoom,
         ((floor(pow(2, z) * (lng + 180) / 360)::BIGINT % pow(2, z)::BIGINT) + pow(2, z)::BIGINT) % pow(2, z)::BIGINT AS x,
         floor(pow(2, z) / 2 * (1 - ln(tan(a) + 1 / cos(a)) / pi()))::BIGINT AS y
  FROM placed, range(25) AS r(z)
),
counted AS (
  SELECT zoom, x, y, count(*) AS cab_count, count(*) FILTER (WHERE occ = 0) AS free_cabs,
         list({name: cab_id, lat: lat, lng: lng, occ: occ} ORDER BY cab_id) AS cabs
  FROM zoomed GROUP BY zoom, x, y
)
SELECT zoom, x::INTEGER AS tile_x, y::INTEGER AS tile_y, cab_count, free_cabs,
       CASE WHEN cab_count <= 10 OR zoom = 24 THEN cabs END AS cabs
FROM counted c
WHERE zoom = 0 OR EXISTS (SELECT 1 FROM counted p WHERE p.zoom = c.zoom - 1 AND p.x = c.x // 2 AND p.y = c.y // 2 AND p.cab_count > 10)
""")


def _open_side(side: str) -> str:
    """Trips with the decimals that ``side`` is published with, then its published columns."""
    at = {d: f"{side}_hour, floor({10**d} * {side}_lat), floor({10**d} * {side}_lng)" for d in (2, 1, 0)}
    shown = {c: " ".join(f"WHEN {d} THEN floor({10**d} * {side}_{c}) / {10**d}" for d in (2, 1, 0)) for c in ("lat", "lng")}
    return f"""
{side}_2 AS (SELECT id, {side}_hour, {side}_lat, {side}_lng, count(*) OVER (PARTITION BY {at[2]}) >= 5 AS enough FROM trips),
{side}_1 AS (SELECT * EXCLUDE (enough), count(*) OVER (PARTITION BY {at[1]}) >= 5 AS enough FROM {side}_2 WHERE NOT enough),
{side}_0 AS (SELECT * EXCLUDE (enough), count(*) OVER (PARTITION BY {at[0]}) >= 5 AS enough FROM {side}_1 WHERE NOT enough),
{side}_shown AS (
  SELECT id, {side}_hour, CASE d {shown["lat"]} END AS {side}_lat, CASE d {shown["lng"]} END AS {side}_lng, d AS {side}_decimals
  FROM (SELECT *, 2 AS d FROM {side}_2 UNION ALL SELECT *, 1 FROM {side}_1 UNION ALL SELECT *, 0 FROM {side}_0) WHERE enough
)"""


PUBLISH_OPEN_TRIPS = f"""
WITH clean AS ({CLEAN_TRACE_DATA}),
changes AS (
  SELECT *, lead(ts) OVER w AS end_ts, lead(lat) OVER w AS end_lat, lead(lng) OVER w AS end_lng FROM clean WHERE pickup + dropoff > 0
  WINDOW w AS (PARTITION BY cab_id ORDER BY ts, occ, lat, lng)
),
trips AS (
  SELECT row_number() OVER () AS id, ts - ts % 3600 AS start_hour, lat AS start_lat, lng AS start_lng,
         end_ts - end_ts % 3600 AS end_hour, end_lat, end_lng, (end_ts - ts) // 60 AS minutes
  FROM changes WHERE pickup = 1 AND end_ts > ts
),{_open_side("start")},{_open_side("end")}
SELECT s.start_hour, s.start_lat, s.start_lng, start_decimals, e.end_hour, e.end_lat, e.end_lng, end_decimals, minutes
FROM trips LEFT JOIN start_shown s USING (id) LEFT JOIN end_shown e USING (id)
"""


def oracle_statements() -> dict[str, str]:
    """Query name to DuckDB SQL, for every query that has a statement."""
    return {name.lower(): sql for name, sql in globals().items()
            if name.isupper() and not name.startswith("_") and not name.endswith("_CTES") and isinstance(sql, str)}
