"""DuckDB reference SQL for the congestion reports."""

from roadgauge.plans.common_sql import (
    DISTANCES,
    HOURLY_VOLUMES,
    VOLUME_STATISTICS,
    level,
)

CONGESTED_LOCATIONS = f"""
SELECT location_id, l.location_name, {VOLUME_STATISTICS}, {level("mean_volume")} AS traffic_level,
       avg((traffic_volume >= 600)::INT) AS high_share
FROM readings LEFT JOIN locations l USING (location_id)
GROUP BY location_id, l.location_name
"""

WEEKLY_PROFILE = f"""
SELECT location_id, day_of_week, hour_of_day, count(*) AS observed_rows,
       avg(traffic_volume) AS mean_volume, median(traffic_volume) AS median_volume,
       {level("median_volume")} AS traffic_level
FROM readings WHERE traffic_volume IS NOT NULL AND is_major_event = 0
GROUP BY location_id, day_of_week, hour_of_day
"""

PEAK_HOURS = """
SELECT location_id, is_holiday,
       row_number() OVER (
           PARTITION BY location_id, is_holiday ORDER BY avg(traffic_volume) DESC, hour_of_day
       )::INT AS peak_rank,
       hour_of_day, avg(traffic_volume) AS mean_volume,
       hour_of_day BETWEEN 8 AND 10 OR hour_of_day BETWEEN 17 AND 20 AS is_rush_hour
FROM readings WHERE traffic_volume IS NOT NULL AND is_major_event = 0
GROUP BY location_id, is_holiday, hour_of_day
QUALIFY peak_rank <= 3
"""

CONGESTION_EPISODES = f"""
WITH high AS (
    SELECT *, hour_ts - to_hours(row_number() OVER (PARTITION BY location_id ORDER BY hour_ts))
              AS run
    FROM {HOURLY_VOLUMES} WHERE volume >= 600
)
SELECT location_id, min(hour_ts) AS first_ts, max(hour_ts) AS last_ts,
       count(*)::INT AS duration_hours, max(volume) AS peak_volume,
       first(hour_ts ORDER BY volume DESC, hour_ts) AS peak_ts
FROM high GROUP BY location_id, run
"""

QUIETER_ALTERNATIVES = f"""
WITH hourly AS {HOURLY_VOLUMES}, distances AS {DISTANCES}, quiet AS (
    SELECT d.location_id, hour_ts, other_id, volume, distance_m
    FROM distances d JOIN hourly h ON h.location_id = other_id
    WHERE distance_m <= 1000 AND volume < 600
)
SELECT location_id, hour_ts AS reading_ts, hourly.volume, other_id AS alternative_id,
       quiet.volume AS alternative_volume, distance_m
FROM hourly LEFT JOIN quiet USING (location_id, hour_ts)
WHERE hourly.volume >= 600 AND location_id IN (SELECT location_id FROM distances)
QUALIFY row_number() OVER (PARTITION BY location_id, hour_ts ORDER BY distance_m, other_id) = 1
"""

CONGESTION_ZONES = f"""
WITH RECURSIVE high AS (FROM {HOURLY_VOLUMES} WHERE volume >= 600), links AS MATERIALIZED (
    SELECT a.hour_ts, a.location_id, other_id
    FROM {DISTANCES} d JOIN high a USING (location_id)
    JOIN high b ON b.location_id = other_id AND b.hour_ts = a.hour_ts
    WHERE distance_m <= 500
), reach AS (
    FROM links
    UNION
    SELECT r.hour_ts, r.location_id, l.other_id
    FROM reach r JOIN links l ON l.hour_ts = r.hour_ts AND l.location_id = r.other_id
)
SELECT hour_ts AS reading_ts, location_id, min(other_id) AS zone_id, count(*)::INT AS zone_size
FROM reach GROUP BY hour_ts, location_id
"""
