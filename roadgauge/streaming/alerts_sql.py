"""DuckDB reference queries for the final results of the alert streams."""

from roadgauge.plans.common_sql import REPORTS, with_baseline, with_context

STREAM_BASELINE_ALERTS = f"""
SELECT report_id, location_id, reading_ts, volume AS traffic_volume, lower_bound, upper_bound,
       if(volume < lower_bound, 'below', 'above') AS direction
FROM {with_baseline(with_context(REPORTS))}
WHERE volume < lower_bound OR volume > upper_bound
"""

STREAM_OUTAGE_ALERTS = f"""
WITH live AS (
    SELECT DISTINCT location_id, hour_ts FROM {REPORTS}
    WHERE location_id IS NOT NULL AND hour_ts IS NOT NULL AND volume IS NOT NULL
), gaps AS (
    SELECT location_id, hour_ts + INTERVAL 1 HOUR AS first_ts,
           lead(hour_ts) OVER (PARTITION BY location_id ORDER BY hour_ts) AS next_ts,
           coalesce(next_ts - INTERVAL 1 HOUR, max(hour_ts) OVER ()) AS last_ts
    FROM live
)
SELECT location_id, first_ts, last_ts,
       (date_diff('hour', first_ts, last_ts) + 1)::INT AS lost_hours, next_ts IS NULL AS ongoing
FROM gaps WHERE lost_hours >= 3
"""
