"""DuckDB SQL equivalents of the summary reports."""

from roadgauge.plans.common_sql import VOLUME_STATISTICS

READINGS_SUMMARY_REPORT = f"""
SELECT 'all' AS section, 'all' AS group_value, count(*) AS row_count, {VOLUME_STATISTICS}
FROM readings
UNION ALL
SELECT 'location', location_id, count(*), {VOLUME_STATISTICS} FROM readings GROUP BY location_id
UNION ALL
SELECT 'weather', weather_condition, count(*), {VOLUME_STATISTICS}
FROM readings WHERE weather_condition IS NOT NULL GROUP BY weather_condition
UNION ALL
SELECT 'event', flag::VARCHAR, count(reading_id), {VOLUME_STATISTICS}
FROM (VALUES (0), (1)) flags(flag) LEFT JOIN readings ON is_major_event = flag GROUP BY flag
"""

DATASET_PROFILE = """
SELECT count(*) AS row_count, min(traffic_volume) AS min_volume, max(traffic_volume) AS max_volume
FROM readings
"""

STATS_BY_LOCATION = (
    f"SELECT location_id, {VOLUME_STATISTICS} FROM readings GROUP BY location_id"
)

MEAN_BY_WEATHER = """
SELECT weather_condition, round_even(avg(traffic_volume), 0)::BIGINT AS mean_volume
FROM readings WHERE weather_condition IS NOT NULL GROUP BY weather_condition
"""

EVENT_IMPACT = """
SELECT round_even(avg(traffic_volume) FILTER (is_major_event = 0), 0)::BIGINT AS mean_without_event,
       round_even(avg(traffic_volume) FILTER (is_major_event = 1), 0)::BIGINT AS mean_with_event
FROM readings
"""

EVENT_PERIOD_COUNT = """
SELECT count(*) AS event_hours, count(DISTINCT reading_ts::DATE) AS event_days
FROM (FROM readings QUALIFY reading_id = min(reading_id) OVER (PARTITION BY reading_ts))
WHERE is_major_event = 1
"""

PREVIEW_READINGS = (
    "SELECT * FROM readings ORDER BY reading_ts, location_id, reading_id LIMIT 5"
)
