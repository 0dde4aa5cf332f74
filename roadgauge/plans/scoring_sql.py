"""DuckDB SQL for the request reports that do not require a model."""

from roadgauge.plans.common_sql import REQUESTS

RESOLVE_LOCATION_NAMES = f"""
SELECT request_id, location_name, location_id,
       CASE WHEN location_id IS NOT NULL THEN 'resolved'
            WHEN location_name IN (SELECT location_name FROM locations) THEN 'ambiguous'
            ELSE 'unknown' END AS status
FROM {REQUESTS}
"""

SCENARIO_SUMMARY = """
SELECT DISTINCT request_id, strftime(request_date, '%B %d, %Y') AS date_text,
       CASE WHEN hour_of_day BETWEEN 0 AND 23 THEN printf('%02d:00', hour_of_day) END AS time_text,
       location_name, weather_condition, if(is_holiday, 'Yes', 'No') AS holiday_text,
       if(is_major_event, 'Yes', 'No') AS event_text
FROM scenarios
"""

SCENARIO_TRAINING_COVERAGE = f"""
WITH evidence AS (FROM readings WHERE weather_condition IS NOT NULL AND traffic_volume IS NOT NULL)
SELECT request_id, q.location_id,
       month(request_date) IN (SELECT month_of_year FROM evidence) AS month_seen,
       count(reading_id) AS similar_rows,
       count(*) FILTER (
           day_of_week = isodow(request_date) - 1 AND month_of_year = month(request_date)
       ) AS exact_rows,
       avg(traffic_volume) AS similar_mean
FROM {REQUESTS} q
LEFT JOIN evidence e ON e.location_id = q.location_id AND e.hour_of_day = q.hour_of_day
    AND e.weather_condition = q.weather_condition
    AND e.is_holiday = holiday AND e.is_major_event = event
WHERE timed AND q.location_id IS NOT NULL
GROUP BY request_id, q.location_id, request_date
"""
