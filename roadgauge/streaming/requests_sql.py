"""DuckDB reference query for the final result of the request outcomes stream."""

from roadgauge.plans.common_sql import REPORTS, REQUESTS, level

STREAM_REQUEST_OUTCOMES = f"""
SELECT request_id, q.location_id, hour_ts AS target_ts, report_id, volume AS actual_volume,
       {level("volume")} AS traffic_level
FROM {REQUESTS} q
JOIN {REPORTS} r ON r.location_id = q.location_id AND hour_ts = request_date + to_hours(hour_of_day)
WHERE timed AND volume IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at DESC, report_id DESC) = 1
"""
