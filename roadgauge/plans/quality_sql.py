"""DuckDB SQL for the completeness and consistency reports."""

from roadgauge.plans.common_sql import (
    HOURLY_VOLUMES,
    SLOT_VOLUMES,
    hourly_grid,
    with_context,
)

HOURLY_GRID = f"""
SELECT g.location_id, hour_ts AS reading_ts, count(reading_id) AS row_count,
       avg(traffic_volume) AS mean_volume
FROM (FROM locations, {hourly_grid("readings")}) g
LEFT JOIN readings r ON r.location_id = g.location_id AND date_trunc('hour', r.reading_ts) = hour_ts
GROUP BY g.location_id, hour_ts
"""

OUTAGE_RUNS = f"""
WITH hours AS (
    SELECT *, count(mean_volume) OVER (PARTITION BY location_id ORDER BY reading_ts) AS run
    FROM ({HOURLY_GRID})
    WHERE reading_ts BETWEEN (SELECT date_trunc('hour', min(reading_ts)) FROM readings)
                         AND (SELECT max(reading_ts) FROM readings)
)
SELECT location_id, min(reading_ts) AS first_ts, max(reading_ts) AS last_ts,
       count(*)::INT AS lost_hours, (count(*) FILTER (row_count = 0))::INT AS silent_hours
FROM hours WHERE mean_volume IS NULL GROUP BY location_id, run
"""

STUCK_SENSOR_RUNS = f"""
WITH starts AS (
    SELECT *, lag((hour_ts + INTERVAL 1 HOUR, volume)) OVER by_hour
              IS DISTINCT FROM (hour_ts, volume) AS is_start
    FROM {HOURLY_VOLUMES} WINDOW by_hour AS (PARTITION BY location_id ORDER BY hour_ts)
)
SELECT location_id, volume, min(hour_ts) AS first_ts, max(hour_ts) AS last_ts,
       count(*)::INT AS duration_hours
FROM (SELECT *, sum(is_start::INT) OVER (PARTITION BY location_id ORDER BY hour_ts) AS run
      FROM starts)
GROUP BY location_id, volume, run HAVING count(*) >= 4
"""

VOLUME_SPIKES = """
SELECT reading_id, location_id, reading_ts, traffic_volume,
       median(traffic_volume) OVER alike AS typical_volume, traffic_volume / typical_volume AS ratio
FROM readings WHERE traffic_volume IS NOT NULL
WINDOW alike AS (PARTITION BY location_id, hour_of_day, is_holiday, is_major_event)
QUALIFY count(*) OVER alike >= 5 AND typical_volume > 0 AND ratio >= 3
"""

READINGS_CONSISTENCY_AUDIT = f"""
WITH judged AS (
    SELECT r.reading_id, r.location_id, MAP {{
        'calendar': r.hour_of_day <> d.hour_of_day OR r.day_of_week <> d.day_of_week
                    OR r.month_of_year <> d.month_of_year,
        'holiday': r.is_holiday <> d.is_holiday,
        'event': r.is_major_event <> d.is_major_event,
        'weather': r.weather_condition IS DISTINCT FROM d.weather_condition,
        'unregistered': l.location_id IS NULL,
        'name': l.location_id IS NOT NULL AND r.location_name IS DISTINCT FROM l.location_name,
        'negative': r.traffic_volume < 0,
        'repeated': r.reading_id > min(r.reading_id) OVER (PARTITION BY r.location_id, r.reading_ts)
    }} AS fails
    FROM readings r
    JOIN {with_context("(SELECT reading_id, reading_ts FROM readings)")} d USING (reading_id)
    LEFT JOIN locations l ON l.location_id = r.location_id
)
SELECT check_name, count(reading_id) AS failed_rows,
       count(DISTINCT location_id) AS failed_locations, min(reading_id) AS first_reading_id
FROM unnest(['calendar', 'holiday', 'event', 'weather', 'unregistered', 'name', 'negative',
             'repeated']) checks(check_name)
LEFT JOIN judged ON fails[check_name]
GROUP BY check_name
"""

SENSOR_HEALTH = """
WITH placed AS (FROM sensor_feed WHERE location_id IS NOT NULL AND reading_ts IS NOT NULL)
SELECT location_id, count(DISTINCT report_id) AS reports,
       count(report_id) - count(DISTINCT report_id) AS redeliveries,
       count(DISTINCT report_id) FILTER (isfinite(raw_volume) IS NOT TRUE) AS missing_reports,
       count(DISTINCT report_id) FILTER (received_at > reading_ts + INTERVAL 2 HOUR)
           AS late_reports,
       count(DISTINCT date_trunc('hour', reading_ts)) FILTER (isfinite(raw_volume)) AS live_hours,
       coalesce(live_hours / (
           SELECT date_diff('hour', min(reading_ts), max(reading_ts)) + 1 FROM placed
       ), 0) AS availability
FROM locations LEFT JOIN placed USING (location_id)
GROUP BY location_id
"""

FEED_DRIFT = f"""
WITH past AS (
    SELECT location_id, hour_of_day, day_of_week, avg(traffic_volume) AS usual
    FROM readings GROUP BY ALL
)
SELECT location_id, count(*) AS compared_hours, avg(traffic_volume) AS feed_mean,
       avg(usual) AS past_mean,
       CASE WHEN past_mean > 0 THEN feed_mean / past_mean END AS drift_ratio
FROM {with_context(SLOT_VOLUMES)} JOIN past USING (location_id, hour_of_day, day_of_week)
WHERE traffic_volume IS NOT NULL AND usual IS NOT NULL
GROUP BY location_id
"""

STORED_HOURLY_SLOTS = """
SELECT location_id, date_trunc('hour', reading_ts) AS reading_ts, count(*) AS row_count,
       avg(traffic_volume) AS volume
FROM readings GROUP BY 1, 2
"""

DELIVERY_LATENESS = """
WITH requests AS (
    SELECT min(requested_at) AS made, min(delivered_at) AS first, max(delivered_at) AS last
    FROM request_deliveries GROUP BY request_id
)
SELECT horizon_hours, count(*) AS requests,
       count(*) FILTER (first > made + to_hours(horizon_hours)) AS late_requests,
       count(*) FILTER (last > first + to_hours(horizon_hours)) AS late_retries
FROM requests, unnest([1, 24, 168, 720]) horizons(horizon_hours) GROUP BY horizon_hours
"""
