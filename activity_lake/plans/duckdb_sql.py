"""DuckDB SQL stating what the jobs return.

Each constant reads the raw tables registered as views under their names and
computes one job's result independently of the Spark code; the tests compare
the two. `SILVER_ROWS` is the enriched activity table they share.
"""

from activity_lake.schemas import ACTIVITY_FIELDS, ATHLETE_FIELDS, GEAR_FIELDS, activity_tie_fields

_INSTANT = r"'^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$'"


def _leaves(fields) -> list[str]:
    # Scalar leaves of a record: struct members, first two array elements and size.
    out = []
    for name, kind in fields:
        if hasattr(kind, "fields"):
            out += [f'"{name}"."{sub.name}"' for sub in kind.fields]
        elif kind == "doubles":
            out += [f'"{name}"[1]', f'"{name}"[2]', f'len("{name}")']
        else:
            out.append(f'"{name}"')
    return out


def _tie_order(fields) -> str:
    # Among copies tied on landing order: leaf by leaf, larger first, NULL last.
    return ", ".join(f"{x} DESC NULLS LAST" for x in _leaves(fields))


_ACTIVITY_TIES = _tie_order([(f.name, dict(ACTIVITY_FIELDS)[f.name]) for f in activity_tie_fields()])
_ATHLETE_TIES = _tie_order(ATHLETE_FIELDS)
_GEAR_TIES = _tie_order(GEAR_FIELDS)


def _parse(col: str) -> str:
    return (f"CASE WHEN regexp_matches({col}, {_INSTANT}) "
            f"THEN try_strptime({col}, '%Y-%m-%dT%H:%M:%SZ') END")


SILVER_ROWS = f"""
WITH survivors AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC NULLS LAST,
           source_file DESC NULLS LAST, distance DESC NULLS LAST, {_ACTIVITY_TIES}) AS rn
    FROM activity_records WHERE distance > 0) t WHERE rn = 1),
parsed AS (
  SELECT *, {_parse('start_date')} AS start_ts, {_parse('start_date_local')} AS start_local_ts
  FROM survivors),
silver AS (
  SELECT id AS activity_id, athlete.id AS athlete_id, sport_type, gear_id, commute, distance,
         start_ts AS start_date, start_local_ts AS start_date_local,
         total_elevation_gain, map.summary_polyline AS summary_polyline,
         start_latlng[1] AS start_lat, start_latlng[2] AS start_lng,
         distance / 1000e0 AS distance_km,
         CAST(moving_time AS DOUBLE) / 60e0 AS moving_time_min,
         CAST(elapsed_time AS DOUBLE) / 60e0 AS elapsed_time_min,
         average_speed * 3.6e0 AS avg_speed_kmh, max_speed * 3.6e0 AS max_speed_kmh,
         total_elevation_gain / 1000e0 AS elevation_gain_km,
         CASE WHEN distance / 1000e0 > 0 THEN (CAST(moving_time AS DOUBLE) / 60e0) / (distance / 1000e0) END
           AS pace_min_per_km,
         CASE WHEN distance / 1000e0 > 0 THEN total_elevation_gain / (distance / 1000e0) END
           AS elevation_per_km,
         CAST(year(start_ts) AS INTEGER) AS year, CAST(month(start_ts) AS INTEGER) AS month,
         CAST(weekofyear(start_ts) AS INTEGER) AS week, CAST(start_ts AS DATE) AS day,
         gear_id IS NOT NULL AS has_gps, distance / 1000e0 >= 10 AS is_long_activity,
         average_speed * 3.6e0 >= 10 AS is_fast_activity
  FROM parsed)
"""

DAILY_SUMMARY = SILVER_ROWS + """
SELECT day, count(*) AS num_activities, sum(distance_km) AS total_distance_km,
       sum(moving_time_min) AS total_time_min, avg(avg_speed_kmh) AS avg_speed_kmh,
       avg(pace_min_per_km) AS avg_pace
FROM silver GROUP BY day
"""

MONTHLY_SUMMARY = SILVER_ROWS + """
SELECT year, month, sum(distance_km) AS total_distance_km, count(*) AS num_activities,
       avg(pace_min_per_km) AS avg_pace, sum(total_elevation_gain) AS total_elevation
FROM silver GROUP BY year, month
"""

TYPE_SUMMARY = SILVER_ROWS + """
SELECT sport_type, count(*) AS count, sum(distance_km) AS total_distance_km,
       avg(avg_speed_kmh) AS avg_speed
FROM silver GROUP BY sport_type
"""

PERSONAL_RECORDS = SILVER_ROWS + """
SELECT max(distance_km) AS longest_distance, max(avg_speed_kmh) AS max_speed,
       min(pace_min_per_km) AS best_pace, max(total_elevation_gain) AS max_elevation
FROM silver
"""

ENRICH_ACTIVITY_METRICS = SILVER_ROWS + """
SELECT activity_id, distance_km, moving_time_min, elapsed_time_min, avg_speed_kmh, max_speed_kmh,
       elevation_gain_km, pace_min_per_km, elevation_per_km, year, month, week, day, has_gps,
       is_long_activity, is_fast_activity
FROM silver
"""

DISTINCT_GEAR_IDS = """
SELECT DISTINCT gear_id FROM activity_records WHERE gear_id IS NOT NULL AND gear_id <> ''
"""

TOP_LONGEST_ACTIVITIES = SILVER_ROWS + """
SELECT athlete_id, CAST(rank AS INTEGER) AS rank, activity_id, distance_km, day, sport_type FROM (
  SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY distance_km DESC NULLS LAST,
         activity_id) AS rank
  FROM silver WHERE athlete_id IS NOT NULL) t
WHERE rank <= 5
"""

MONTHLY_DISTANCE_LEADERBOARD = SILVER_ROWS + """
SELECT year, month, sport_type, athlete_id, total_distance_km, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY year, month, sport_type ORDER BY total_distance_km DESC NULLS LAST)
         AS rank
  FROM (SELECT year, month, sport_type, athlete_id, sum(distance_km) AS total_distance_km
        FROM silver WHERE athlete_id IS NOT NULL AND sport_type IS NOT NULL
        GROUP BY year, month, sport_type, athlete_id) a) r
WHERE rank <= 10
"""

START_HOUR_PROFILE = SILVER_ROWS + """
SELECT athlete_id, hour, activities,
       activities / sum(activities) OVER (PARTITION BY athlete_id) AS share
FROM (SELECT athlete_id, CAST(hour(start_date_local) AS INTEGER) AS hour, count(*) AS activities
      FROM silver WHERE start_date_local IS NOT NULL GROUP BY athlete_id, hour(start_date_local)) h
"""

LOCATION_GRID_COUNTS = SILVER_ROWS + """
SELECT CAST(floor(start_lat) AS INTEGER) AS lat_cell, CAST(floor(start_lng) AS INTEGER) AS lng_cell,
       count(*) AS activities, count(DISTINCT athlete_id) AS athletes
FROM silver WHERE start_lat IS NOT NULL AND start_lng IS NOT NULL
GROUP BY 1, 2
"""

FREQUENT_ROUTES = SILVER_ROWS + """
SELECT athlete_id, CAST(route_rank AS INTEGER) AS route_rank, summary_polyline, activities,
       total_distance_km FROM (
  SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY activities DESC,
         summary_polyline COLLATE "C") AS route_rank
  FROM (SELECT athlete_id, summary_polyline, count(*) AS activities, sum(distance_km) AS total_distance_km
        FROM silver WHERE athlete_id IS NOT NULL AND summary_polyline IS NOT NULL AND summary_polyline <> ''
        GROUP BY athlete_id, summary_polyline) c) r
WHERE route_rank <= 3
"""

COMMUTE_SUMMARY = SILVER_ROWS + """
SELECT athlete_id, year, count(*) AS commutes, sum(distance_km) AS commute_km
FROM silver WHERE commute GROUP BY athlete_id, year
"""

ATHLETE_DAILY_SUMMARY = SILVER_ROWS + """
SELECT athlete_id, day, count(*) AS num_activities, sum(distance_km) AS total_distance_km,
       sum(moving_time_min) AS total_time_min, avg(avg_speed_kmh) AS avg_speed_kmh,
       avg(pace_min_per_km) AS avg_pace
FROM silver GROUP BY athlete_id, day
"""

ATHLETE_MONTHLY_SUMMARY = SILVER_ROWS + """
SELECT athlete_id, year, month, sum(distance_km) AS total_distance_km, count(*) AS num_activities,
       avg(pace_min_per_km) AS avg_pace, sum(total_elevation_gain) AS total_elevation
FROM silver GROUP BY athlete_id, year, month
"""

ATHLETE_SPORT_SUMMARY = SILVER_ROWS + """
SELECT athlete_id, sport_type, count(*) AS count, sum(distance_km) AS total_distance_km,
       avg(avg_speed_kmh) AS avg_speed
FROM silver GROUP BY athlete_id, sport_type
"""

WEEKLY_SUMMARY = SILVER_ROWS + """
SELECT athlete_id, CAST(isoyear(day) AS INTEGER) AS week_year, week, count(*) AS num_activities,
       sum(distance_km) AS total_distance_km, sum(moving_time_min) AS total_time_min,
       sum(total_elevation_gain) AS total_elevation
FROM silver GROUP BY athlete_id, isoyear(day), week
"""

YEAR_OVER_YEAR_DISTANCE = SILVER_ROWS + """
, m AS (SELECT athlete_id, year, month, sum(distance_km) AS total_distance_km
        FROM silver GROUP BY athlete_id, year, month)
SELECT a.athlete_id, a.year, a.month, a.total_distance_km, p.total_distance_km AS prev_year_distance_km,
       CASE WHEN p.total_distance_km <> 0 THEN a.total_distance_km / p.total_distance_km - 1 END
         AS change_ratio
FROM m a LEFT JOIN m p ON a.athlete_id IS NOT DISTINCT FROM p.athlete_id AND p.year = a.year - 1
                       AND p.month = a.month
"""

GEAR_USAGE = SILVER_ROWS + """
, g AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC,
               distance DESC NULLS LAST, {gear_ties}) AS rn FROM gear_records) t WHERE rn = 1)
SELECT s.gear_id, CASE WHEN g.id IS NULL THEN NULL WHEN g.id LIKE 'b%' THEN 'bike' ELSE 'shoes' END
         AS gear_type,
       count(*) AS activities, sum(distance_km) AS used_km, min(day) AS first_used,
       max(day) AS last_used, any_value(g.distance) / 1000e0 AS recorded_km,
       count(DISTINCT athlete_id) AS athletes
FROM silver s LEFT JOIN g ON s.gear_id = g.id
WHERE s.gear_id IS NOT NULL AND s.gear_id <> ''
GROUP BY s.gear_id, g.id
""".replace("{gear_ties}", _GEAR_TIES)

ROLLING_TRAINING_LOAD = SILVER_ROWS + """
, d AS (SELECT athlete_id, day, sum(distance_km) AS km FROM silver WHERE athlete_id IS NOT NULL
        GROUP BY athlete_id, day)
SELECT athlete_id, day, d7 AS distance_7d, d28 AS distance_28d, d7 / (d28 / 4) AS acute_chronic FROM (
  SELECT athlete_id, day,
         sum(km) OVER (PARTITION BY athlete_id ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING
                       AND CURRENT ROW) AS d7,
         sum(km) OVER (PARTITION BY athlete_id ORDER BY day RANGE BETWEEN INTERVAL 27 DAYS PRECEDING
                       AND CURRENT ROW) AS d28
  FROM d) w
"""

ACTIVITY_STREAKS = SILVER_ROWS + """
, d AS (SELECT DISTINCT athlete_id, day FROM silver WHERE athlete_id IS NOT NULL AND day IS NOT NULL),
g AS (SELECT athlete_id, day, day - CAST(row_number() OVER (PARTITION BY athlete_id ORDER BY day) AS INTEGER)
        AS grp FROM d),
s AS (SELECT athlete_id, count(*) AS len, min(day) AS s, max(day) AS e FROM g GROUP BY athlete_id, grp)
SELECT athlete_id, CAST(len AS INTEGER) AS longest_streak_days, s AS streak_start, e AS streak_end,
       active_days FROM (
  SELECT *, sum(len) OVER (PARTITION BY athlete_id) AS active_days,
         row_number() OVER (PARTITION BY athlete_id ORDER BY len DESC, s) AS r FROM s) t
WHERE r = 1
"""

ATHLETE_TENURE = SILVER_ROWS + """
, p AS (SELECT id, {created} AS created_at FROM (
          SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, updated_at DESC NULLS LAST, {ath_ties})
            AS rn FROM athlete_profiles) t WHERE rn = 1)
SELECT s.athlete_id, min(day) AS first_day, max(day) AS last_day, count(*) AS activities,
       count(DISTINCT day) AS active_days, any_value(p.created_at) AS profile_created_at
FROM silver s LEFT JOIN p ON s.athlete_id = p.id
WHERE s.athlete_id IS NOT NULL GROUP BY s.athlete_id
""".replace("{created}", _parse("created_at")).replace("{ath_ties}", _ATHLETE_TIES)

ANOMALOUS_SPEED_ACTIVITIES = SILVER_ROWS + """
, r AS (SELECT * FROM silver WHERE athlete_id IS NOT NULL AND sport_type IS NOT NULL
        AND avg_speed_kmh IS NOT NULL),
st AS (SELECT athlete_id, sport_type, count(*) AS n, avg(avg_speed_kmh) AS mean,
              stddev_pop(avg_speed_kmh) AS sd FROM r GROUP BY athlete_id, sport_type)
SELECT r.activity_id, r.athlete_id, r.sport_type, r.avg_speed_kmh, (r.avg_speed_kmh - mean) / sd AS z
FROM r JOIN st USING (athlete_id, sport_type)
WHERE n >= 10 AND sd > 0 AND abs(r.avg_speed_kmh - mean) > 4 * sd
"""

VALIDATE_ACTIVITY_RECORDS = f"""
WITH f AS (
  SELECT ({_parse('start_date')}) IS NULL AS invalid_start_date,
         coalesce(NOT (distance > 0), true) AS non_positive_distance,
         athlete IS NULL OR athlete.id IS NULL
           OR athlete.id NOT IN (SELECT id FROM athlete_profiles) AS unknown_athlete,
         coalesce(gear_id = '', false) AS empty_gear_id,
         coalesce(gear_id <> '' AND gear_id NOT IN (SELECT id FROM gear_records), false) AS unknown_gear,
         coalesce(len(start_latlng) NOT IN (0, 2), false) AS bad_coordinates
  FROM activity_records)
SELECT * FROM (
  SELECT 'invalid_start_date' AS rule, count(*) FILTER (WHERE invalid_start_date) AS failing FROM f
  UNION ALL SELECT 'non_positive_distance', count(*) FILTER (WHERE non_positive_distance) FROM f
  UNION ALL SELECT 'unknown_athlete', count(*) FILTER (WHERE unknown_athlete) FROM f
  UNION ALL SELECT 'empty_gear_id', count(*) FILTER (WHERE empty_gear_id) FROM f
  UNION ALL SELECT 'unknown_gear', count(*) FILTER (WHERE unknown_gear) FROM f
  UNION ALL SELECT 'bad_coordinates', count(*) FILTER (WHERE bad_coordinates) FROM f) u
"""

DUPLICATE_ACTIVITY_REPORT = """
SELECT id, count(*) AS copies,
       count(DISTINCT (name, sport_type, type, workout_type, resource_state, athlete, gear_id, map,
             start_latlng, end_latlng, start_date, start_date_local, timezone, utc_offset, distance,
             moving_time, elapsed_time, average_speed, max_speed, total_elevation_gain, elev_high,
             elev_low, average_cadence, average_heartrate, max_heartrate, has_heartrate,
             heartrate_opt_out, display_hide_heartrate_option, achievement_count, athlete_count,
             comment_count, kudos_count, photo_count, total_photo_count, pr_count, commute, flagged,
             from_accepted_tag, has_kudoed, manual, private, trainer, visibility, location_city,
             location_state, location_country, device_name, external_id, upload_id, upload_id_str))
         AS distinct_versions,
       count(*) FILTER (WHERE distance > 0) AS valid_copies,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM activity_records GROUP BY id HAVING count(*) > 1
"""

ORPHAN_ACTIVITIES = SILVER_ROWS + """
SELECT * FROM (
  SELECT activity_id, athlete_id, gear_id,
         athlete_id IS NULL OR athlete_id NOT IN (SELECT id FROM athlete_profiles) AS missing_athlete,
         coalesce(gear_id <> '' AND gear_id NOT IN (SELECT id FROM gear_records), false) AS missing_gear
  FROM silver) o
WHERE missing_athlete OR missing_gear
"""

LATE_ARRIVALS = f"""
WITH c AS (SELECT id, landed_at, source_file, distance, athlete.id AS athlete_id,
                  {_parse('start_date')} AS start FROM activity_records),
firsts AS (SELECT id, min(landed_at) AS first_landed FROM c GROUP BY id),
last_valid AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, source_file DESC NULLS LAST,
         distance DESC NULLS LAST, athlete_id DESC NULLS LAST, start DESC NULLS LAST) AS rn
  FROM c WHERE start IS NOT NULL) t WHERE rn = 1),
late AS (SELECT v.athlete_id, epoch_us(f.first_landed) - epoch_us(CAST(v.start AS TIMESTAMP)) AS us
         FROM last_valid v JOIN firsts f USING (id))
SELECT athlete_id, count(*) AS late_activities, max(CAST(floor(us / 86400000000) AS BIGINT)) AS max_delay_days
FROM late WHERE us > 30 * 86400000000 GROUP BY athlete_id
"""

SPORT_TYPE_VARIANTS = r"""
WITH c AS (SELECT lower(regexp_replace(sport_type, '^\s+|\s+$', '', 'g')) AS normalized,
                  sport_type AS raw_value, count(*) AS rows
           FROM activity_records WHERE sport_type IS NOT NULL GROUP BY 1, 2)
SELECT * FROM c WHERE normalized IN (SELECT normalized FROM c GROUP BY 1 HAVING count(*) > 1)
"""

_CHANGES = """
changes AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY issued_at DESC,
                   access_token DESC NULLS LAST, refresh_token DESC NULLS LAST, expires_at DESC NULLS LAST)
                   AS rn FROM token_updates) t WHERE rn = 1)
"""

UPDATE_TOKENS = "WITH " + _CHANGES + """
SELECT s.athlete_id,
       CASE WHEN c.athlete_id IS NOT NULL THEN c.access_token ELSE s.access_token END AS access_token,
       CASE WHEN c.athlete_id IS NOT NULL THEN c.refresh_token ELSE s.refresh_token END AS refresh_token,
       CASE WHEN c.athlete_id IS NOT NULL THEN c.expires_at ELSE s.expires_at END AS expires_at,
       CASE WHEN c.athlete_id IS NOT NULL THEN TIMESTAMPTZ '2026-04-01 00:00:00+00' ELSE s.updated_at END
         AS updated_at
FROM token_store s LEFT JOIN changes c ON s.athlete_id = c.athlete_id
"""

UPSERT_TOKENS = "WITH " + _CHANGES + """
SELECT coalesce(s.athlete_id, c.athlete_id) AS athlete_id,
       CASE WHEN c.athlete_id IS NOT NULL THEN c.access_token ELSE s.access_token END AS access_token,
       CASE WHEN c.athlete_id IS NOT NULL THEN c.refresh_token ELSE s.refresh_token END AS refresh_token,
       CASE WHEN c.athlete_id IS NOT NULL THEN c.expires_at ELSE s.expires_at END AS expires_at,
       CASE WHEN s.athlete_id IS NULL THEN TIMESTAMPTZ '2026-04-01 00:00:00+00' ELSE s.updated_at END AS updated_at
FROM token_store s FULL OUTER JOIN changes c ON s.athlete_id = c.athlete_id
"""

# Day by day: an athlete's change of a day is compared with that of their last one, or with the store.
MERGE_TOKEN_BATCHES = """
WITH per_day AS (
  SELECT *, CAST(timezone('UTC', issued_at) AS DATE) AS batch_day FROM token_updates
), latest AS (
  SELECT * FROM per_day QUALIFY row_number() OVER (PARTITION BY athlete_id, batch_day ORDER BY issued_at DESC,
    access_token DESC NULLS LAST, refresh_token DESC NULLS LAST, expires_at DESC NULLS LAST) = 1
), steps AS (
  SELECT l.batch_day, lag(l.batch_day) OVER w IS NOT NULL OR s.athlete_id IS NOT NULL AS known,
    CASE WHEN lag(l.batch_day) OVER w IS NOT NULL THEN lag(l.access_token) OVER w ELSE s.access_token END AS a,
    CASE WHEN lag(l.batch_day) OVER w IS NOT NULL THEN lag(l.refresh_token) OVER w ELSE s.refresh_token END AS r,
    CASE WHEN lag(l.batch_day) OVER w IS NOT NULL THEN lag(l.expires_at) OVER w ELSE s.expires_at END AS e,
    l.access_token, l.refresh_token, l.expires_at
  FROM latest l LEFT JOIN token_store s USING (athlete_id) WINDOW w AS (PARTITION BY l.athlete_id ORDER BY l.batch_day)
), days AS (
  SELECT batch_day, count(*) FILTER (NOT known) AS inserted,
    count(*) FILTER (known AND (a IS DISTINCT FROM access_token OR r IS DISTINCT FROM refresh_token
                                OR e IS DISTINCT FROM expires_at)) AS updated
  FROM steps GROUP BY batch_day
)
SELECT batch_day, inserted, updated,
       CAST((SELECT count(*) FROM token_store) + sum(inserted) OVER (ORDER BY batch_day) AS BIGINT) AS athletes
FROM days
"""

LOOKUP_TOKENS = """
SELECT k.athlete_id, s.athlete_id IS NOT NULL AS found, s.access_token, s.refresh_token, s.expires_at
FROM (SELECT DISTINCT athlete_id FROM activity_pages) k LEFT JOIN token_store s USING (athlete_id)
"""

CONFORM_BRONZE_ATHLETES = f"""
SELECT id, username, firstname, lastname, bio, sex, weight, city, state, country, premium, summit,
       badge_type_id, profile, profile_medium, follower, friend, resource_state,
       {_parse('created_at')} AS created_at, {_parse('updated_at')} AS updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, updated_at DESC NULLS LAST,
      {_ATHLETE_TIES}) AS rn FROM athlete_profiles) t WHERE rn = 1
"""

ATHLETE_PERSONAL_RECORDS = SILVER_ROWS + """
SELECT athlete_id,
  max(distance_km) AS longest_distance,
  arg_min(activity_id, (-distance_km, activity_id)) FILTER (WHERE distance_km IS NOT NULL) AS longest_activity_id,
  max(avg_speed_kmh) AS max_speed,
  arg_min(activity_id, (-avg_speed_kmh, activity_id)) FILTER (WHERE avg_speed_kmh IS NOT NULL) AS max_speed_activity_id,
  min(pace_min_per_km) AS best_pace,
  arg_min(activity_id, (pace_min_per_km, activity_id)) FILTER (WHERE pace_min_per_km IS NOT NULL) AS best_pace_activity_id,
  max(total_elevation_gain) AS max_elevation,
  arg_min(activity_id, (-total_elevation_gain, activity_id)) FILTER (WHERE total_elevation_gain IS NOT NULL) AS max_elevation_activity_id
FROM silver GROUP BY athlete_id
"""

BEST_PACE_PROGRESSION = SILVER_ROWS + """
SELECT athlete_id, activity_id, start_date, pace_min_per_km, previous_best FROM (
  SELECT *, min(pace_min_per_km) OVER (PARTITION BY athlete_id ORDER BY start_date NULLS LAST, activity_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_best
  FROM silver WHERE sport_type = 'Run' AND distance_km >= 5 AND pace_min_per_km > 0
       AND athlete_id IS NOT NULL) t
WHERE previous_best IS NULL OR pace_min_per_km < previous_best
"""


_BRONZE_SCALARS = """id, name, sport_type, type, workout_type, resource_state, gear_id,
       {start} AS start_date, {local} AS start_date_local, timezone, utc_offset, distance, moving_time,
       elapsed_time, average_speed, max_speed, total_elevation_gain, elev_high, elev_low, average_cadence,
       average_heartrate, max_heartrate, has_heartrate, heartrate_opt_out, display_hide_heartrate_option,
       achievement_count, athlete_count, comment_count, kudos_count, photo_count, total_photo_count, pr_count,
       commute, flagged, from_accepted_tag, has_kudoed, manual, private, trainer, visibility, location_city,
       location_state, location_country, device_name, external_id, upload_id, upload_id_str,
       athlete.id AS athlete_id, athlete.resource_state AS athlete_resource_state, map.id AS map_id,
       map.resource_state AS map_resource_state, map.summary_polyline AS summary_polyline,
       start_latlng[1] AS start_lat, start_latlng[2] AS start_lng, end_latlng[1] AS end_lat,
       end_latlng[2] AS end_lng""".replace("{start}", _parse("start_date")).replace(
    "{local}", _parse("start_date_local"))

BRONZE_ACTIVITY_ROWS = """
WITH bronze_activities AS (
  SELECT """ + _BRONZE_SCALARS + """
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC NULLS LAST,
               source_file DESC NULLS LAST, distance DESC NULLS LAST, """ + _ACTIVITY_TIES + """) AS rn
        FROM activity_records) t
  WHERE rn = 1)
"""

CONFORM_BRONZE_ACTIVITIES = BRONZE_ACTIVITY_ROWS + "SELECT * FROM bronze_activities"

SCAN_ACTIVITY_CSV = BRONZE_ACTIVITY_ROWS + """
SELECT id, name, sport_type, gear_id, start_date, distance, moving_time, athlete_id, summary_polyline,
       start_lat, start_lng
FROM bronze_activities
"""

LOOKUP_ATHLETE_ACTIVITIES = BRONZE_ACTIVITY_ROWS + """
SELECT id, athlete_id, start_date, sport_type, distance, gear_id FROM bronze_activities
WHERE athlete_id = 9999991
"""

CONFORM_BRONZE_GEAR = """
SELECT id, "primary" AS is_primary, name, nickname, resource_state, retired, distance, converted_distance,
       brand_name, model_name, description, weight, frame_type, notification_distance,
       CASE WHEN id LIKE 'b%' THEN 'bike' ELSE 'shoes' END AS gear_type,
       TIMESTAMPTZ '2026-04-01 00:00:00+00' AS created_at
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, distance DESC NULLS LAST, {gear_ties}) AS rn
      FROM gear_records) t WHERE rn = 1
""".replace("{gear_ties}", _GEAR_TIES)

_KEY_RULES = """
SELECT '{t}' AS table_name, 'primary_key' AS rule,
       CAST(coalesce(sum(CASE WHEN k IS NULL OR n > 1 THEN n END), 0) AS BIGINT) AS violations
FROM (SELECT {k} AS k, count(*) AS n FROM {src} GROUP BY {k}) g
UNION ALL
SELECT '{t}', 'not_null:{k}', CAST(count(*) FILTER (WHERE {k} IS NULL) AS BIGINT) FROM {src}
"""


def _key_rules(table: str, key: str, src: str) -> str:
    return _KEY_RULES.replace("{t}", table).replace("{k}", key).replace("{src}", src)


CHECK_CONSTRAINTS = SILVER_ROWS + """
, bronze_athlete AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC)
                     AS rn FROM athlete_profiles) t WHERE rn = 1),
bronze_gears AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC)
                 AS rn FROM gear_records) t WHERE rn = 1),
bronze_acts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC)
                AS rn FROM activity_records) t WHERE rn = 1)
""" + "UNION ALL".join([
    _key_rules("activity_records", "id", "activity_records"),
    _key_rules("athlete_profiles", "id", "athlete_profiles"),
    _key_rules("gear_records", "id", "gear_records"),
    _key_rules("bronze.activities", "id", "bronze_acts"),
    _key_rules("bronze.athlete", "id", "bronze_athlete"),
    _key_rules("bronze.gears", "id", "bronze_gears"),
    _key_rules("silver.activities_enriched", "activity_id", "silver"),
])

TABLE_PROFILE = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = '{t}') AS columns"
    for t in ("activity_records", "activity_pages", "athlete_profiles", "gear_records", "token_store",
              "token_updates"))

FETCH_RUN_OUTCOMES = """
WITH log AS (SELECT DISTINCT ON (athlete_id, page, requested_at) * FROM activity_pages),
req AS (
  SELECT *, CASE WHEN status <> 200 THEN 'http_error'
                 WHEN NOT coalesce(json_valid(payload), false) OR json_type(payload) <> 'ARRAY' THEN 'bad_body'
                 WHEN json_array_length(payload) = 0 THEN 'empty' ELSE 'data' END AS kind
  FROM (SELECT *, max(CASE WHEN page = 1 THEN requested_at END) OVER (PARTITION BY athlete_id
               ORDER BY requested_at, page ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_started_at
        FROM log) l
  WHERE run_started_at IS NOT NULL),
runs AS (
  SELECT athlete_id, run_started_at,
         min((requested_at, page)) FILTER (WHERE kind = 'empty') AS run_end,
         min((requested_at, page, status, kind)) FILTER (WHERE kind IN ('http_error', 'bad_body')) AS fault
  FROM req GROUP BY athlete_id, run_started_at),
outcomes AS (
  SELECT *, fault IS NOT NULL AND (run_end IS NULL OR (fault[1], fault[2]) < run_end) AS failed
  FROM runs)
"""

FAILED_FETCH_RUNS = FETCH_RUN_OUTCOMES + """
SELECT athlete_id, run_started_at, fault[2] AS failed_page, fault[3] AS status, fault[4] AS reason
FROM outcomes WHERE failed
"""

FETCH_ACTIVITY_PAGES = FETCH_RUN_OUTCOMES + """
, latest AS (SELECT athlete_id, arg_max(run_started_at, run_started_at) AS run_started_at,
                    arg_max(run_end, run_started_at) AS run_end
             FROM outcomes WHERE NOT failed AND run_end IS NOT NULL GROUP BY athlete_id)
SELECT r.athlete_id, r.page, r.requested_at, r.payload
FROM req r JOIN latest l ON r.athlete_id = l.athlete_id AND r.run_started_at = l.run_started_at
WHERE r.kind = 'data' AND (r.requested_at, r.page) < l.run_end
"""

STREAM_LANDING_MONITOR = f"""
SELECT date_trunc('hour', landed_at) AS window_start, count(*) AS rows, count(DISTINCT id) AS activities,
       count(*) FILTER (WHERE coalesce(NOT (distance > 0), true) OR ({_parse('start_date')}) IS NULL)
         AS unusable
FROM activity_records GROUP BY 1
"""

STREAM_ATHLETE_DAILY_TOTALS = SILVER_ROWS + """
SELECT athlete_id, day, count(*) AS num_activities, sum(distance_km) AS total_distance_km,
       sum(moving_time_min) AS total_time_min
FROM silver GROUP BY athlete_id, day
"""

STREAM_TOKEN_UPDATES = "WITH " + _CHANGES + """
SELECT coalesce(s.athlete_id, c.athlete_id) AS athlete_id,
       CASE WHEN c.athlete_id IS NOT NULL THEN c.access_token ELSE s.access_token END AS access_token,
       CASE WHEN c.athlete_id IS NOT NULL THEN c.refresh_token ELSE s.refresh_token END AS refresh_token,
       CASE WHEN c.athlete_id IS NOT NULL THEN c.expires_at ELSE s.expires_at END AS expires_at,
       CASE WHEN c.athlete_id IS NOT NULL THEN c.issued_at ELSE s.updated_at END AS updated_at
FROM token_store s FULL OUTER JOIN changes c ON s.athlete_id = c.athlete_id
"""

TOKENS_DUE_FOR_REFRESH = """
WITH t AS (SELECT CAST(floor(epoch(max(updated_at))) AS BIGINT) AS t FROM token_store)
SELECT athlete_id, expires_at, expires_at - t AS seconds_left FROM token_store, t
WHERE expires_at <= t + 300
"""

SHOE_MILEAGE_ALERTS = SILVER_ROWS + """
, g AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, distance DESC NULLS LAST,
        {gear_ties}) AS rn FROM gear_records) t WHERE rn = 1),
u AS (SELECT gear_id, sum(distance_km) AS used_km FROM silver WHERE gear_id IS NOT NULL GROUP BY gear_id)
SELECT u.gear_id, used_km, CAST(notification_distance AS DOUBLE) AS notification_km
FROM u JOIN g ON u.gear_id = g.id
WHERE notification_distance > 0 AND NOT coalesce(retired, false) AND used_km >= notification_distance
""".replace("{gear_ties}", _GEAR_TIES)

MOVING_TIME_MODEL = SILVER_ROWS + """
, m AS (SELECT sport_type, count(*) AS n, min(distance_km) AS x0, max(distance_km) AS x1,
               avg(distance_km) AS mx, avg(moving_time_min) AS my, var_pop(distance_km) AS vx,
               var_pop(moving_time_min) AS vy, covar_pop(distance_km, moving_time_min) AS cxy
        FROM silver WHERE sport_type IS NOT NULL AND moving_time_min > 0 AND distance_km IS NOT NULL
        GROUP BY sport_type)
SELECT sport_type, n, my - cxy / vx * mx AS intercept, cxy / vx AS slope,
       CASE WHEN vy > 0 THEN cxy * cxy / (vx * vy) END AS r2
FROM m WHERE n >= 2 AND x0 < x1 AND vx > 0
"""

ATHLETE_PROFILE_HISTORY = """
WITH o AS (
  SELECT *, (username, firstname, lastname, bio, sex, weight, city, state, country, premium, summit,
             badge_type_id, profile, profile_medium, follower, friend, resource_state, created_at, updated_at)
            AS v,
         row_number() OVER w AS seq,
         lag((username, firstname, lastname, bio, sex, weight, city, state, country, premium, summit,
              badge_type_id, profile, profile_medium, follower, friend, resource_state, created_at, updated_at))
           OVER w AS pv
  FROM athlete_profiles
  WINDOW w AS (PARTITION BY id ORDER BY landed_at NULLS FIRST, updated_at NULLS FIRST, username NULLS FIRST,
               firstname NULLS FIRST, lastname NULLS FIRST, bio NULLS FIRST, sex NULLS FIRST,
               weight NULLS FIRST, city NULLS FIRST, state NULLS FIRST, country NULLS FIRST,
               premium NULLS FIRST, summit NULLS FIRST, badge_type_id NULLS FIRST, profile NULLS FIRST,
               profile_medium NULLS FIRST, follower NULLS FIRST, friend NULLS FIRST,
               resource_state NULLS FIRST, created_at NULLS FIRST)),
s AS (SELECT * FROM o WHERE pv IS NULL OR v IS DISTINCT FROM pv)
SELECT id, username, firstname, lastname, weight, city, country, premium, updated_at,
       landed_at AS valid_from, lead(landed_at) OVER (PARTITION BY id ORDER BY seq) AS valid_to,
       lead(landed_at) OVER (PARTITION BY id ORDER BY seq) IS NULL AS is_current
FROM s
"""

CREATE_LAYER_TABLES = """
SELECT * FROM (VALUES ('bronze', 'activities'), ('bronze', 'athlete'), ('bronze', 'gears'),
  ('silver', 'activities_enriched'), ('gold', 'daily_summary'), ('gold', 'monthly_summary'),
  ('gold', 'personal_records'), ('gold', 'type_summary')) v(layer, table_name)
"""

DROP_LAYERS = "SELECT CAST(NULL AS VARCHAR) AS layer, CAST(NULL AS VARCHAR) AS table_name WHERE false"

_LAYER_COUNTS = SILVER_ROWS + """
SELECT 'silver.activities_enriched' AS table_name, count(*) AS row_count FROM silver
UNION ALL SELECT 'gold.daily_summary', count(DISTINCT day) + max(CASE WHEN day IS NULL THEN 1 ELSE 0 END) FROM silver
UNION ALL SELECT 'gold.monthly_summary', (SELECT count(*) FROM (SELECT DISTINCT year, month FROM silver) m)
UNION ALL SELECT 'gold.type_summary', (SELECT count(*) FROM (SELECT DISTINCT sport_type FROM silver) m)
UNION ALL SELECT 'gold.personal_records', 1
"""

REFRESH_LAYERS = _LAYER_COUNTS
PUBLISH_WAREHOUSE = _LAYER_COUNTS

ORACLE_SQL = {
    "daily_summary": DAILY_SUMMARY,
    "monthly_summary": MONTHLY_SUMMARY,
    "type_summary": TYPE_SUMMARY,
    "personal_records": PERSONAL_RECORDS,
    "enrich_activity_metrics": ENRICH_ACTIVITY_METRICS,
    "distinct_gear_ids": DISTINCT_GEAR_IDS,
    "top_longest_activities": TOP_LONGEST_ACTIVITIES,
    "monthly_distance_leaderboard": MONTHLY_DISTANCE_LEADERBOARD,
    "start_hour_profile": START_HOUR_PROFILE,
    "location_grid_counts": LOCATION_GRID_COUNTS,
    "frequent_routes": FREQUENT_ROUTES,
    "commute_summary": COMMUTE_SUMMARY,
    "athlete_daily_summary": ATHLETE_DAILY_SUMMARY,
    "athlete_monthly_summary": ATHLETE_MONTHLY_SUMMARY,
    "athlete_sport_summary": ATHLETE_SPORT_SUMMARY,
    "weekly_summary": WEEKLY_SUMMARY,
    "year_over_year_distance": YEAR_OVER_YEAR_DISTANCE,
    "gear_usage": GEAR_USAGE,
    "rolling_training_load": ROLLING_TRAINING_LOAD,
    "activity_streaks": ACTIVITY_STREAKS,
    "athlete_tenure": ATHLETE_TENURE,
    "anomalous_speed_activities": ANOMALOUS_SPEED_ACTIVITIES,
    "validate_activity_records": VALIDATE_ACTIVITY_RECORDS,
    "duplicate_activity_report": DUPLICATE_ACTIVITY_REPORT,
    "orphan_activities": ORPHAN_ACTIVITIES,
    "late_arrivals": LATE_ARRIVALS,
    "sport_type_variants": SPORT_TYPE_VARIANTS,
    "update_tokens": UPDATE_TOKENS,
    "upsert_tokens": UPSERT_TOKENS,
    "merge_token_batches": MERGE_TOKEN_BATCHES,
    "lookup_tokens": LOOKUP_TOKENS,
    "conform_bronze_athletes": CONFORM_BRONZE_ATHLETES,
    "athlete_personal_records": ATHLETE_PERSONAL_RECORDS,
    "best_pace_progression": BEST_PACE_PROGRESSION,
    "conform_bronze_activities": CONFORM_BRONZE_ACTIVITIES,
    "conform_bronze_gear": CONFORM_BRONZE_GEAR,
    "check_constraints": CHECK_CONSTRAINTS,
    "table_profile": TABLE_PROFILE,
    "tokens_due_for_refresh": TOKENS_DUE_FOR_REFRESH,
    "shoe_mileage_alerts": SHOE_MILEAGE_ALERTS,
    "moving_time_model": MOVING_TIME_MODEL,
    "athlete_profile_history": ATHLETE_PROFILE_HISTORY,
    "refresh_layers": REFRESH_LAYERS,
}

# Streaming jobs end in the same rows as these statements.
STREAM_SQL = {
    "stream_athlete_daily_totals": STREAM_ATHLETE_DAILY_TOTALS,
    "stream_token_updates": STREAM_TOKEN_UPDATES,
    "stream_landing_monitor": STREAM_LANDING_MONITOR,
    "stream_page_landing": FETCH_ACTIVITY_PAGES,
}
