"""DuckDB reference queries for the final results of the live congestion streams."""

from roadgauge.plans.common_sql import REPORTS, level

STREAM_LIVE_CONGESTION = f"""
SELECT location_id, location_name, hour_ts, report_id, volume AS traffic_volume,
       {level("volume")} AS traffic_level
FROM {REPORTS} JOIN locations USING (location_id)
WHERE hour_ts IS NOT NULL AND volume IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY location_id ORDER BY hour_ts DESC, received_at DESC, report_id DESC
) = 1
"""

STREAM_ROLLING_CONGESTION = f"""
SELECT location_id, hour_ts - to_hours(back) AS window_start, count(*) AS reports,
       avg(volume) AS mean_volume, max(volume) AS max_volume,
       {level("mean_volume")} AS traffic_level
FROM {REPORTS}, range(3) steps(back)
WHERE location_id IS NOT NULL AND hour_ts IS NOT NULL AND volume IS NOT NULL
GROUP BY location_id, window_start
"""
