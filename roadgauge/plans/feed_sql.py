"""DuckDB SQL for the sensor feed reports."""

from roadgauge.plans.common_sql import (
    REPORTS,
    SLOT_VOLUMES,
    case_by_level,
    level,
    with_context,
)

CURRENT_SLOT_VOLUMES = f"SELECT * FROM {SLOT_VOLUMES}"

ENRICH_LOCATIONS = f"""
SELECT report_id, r.location_id, l.location_id IS NOT NULL AS registered, location_name, latitude,
       longitude, base_traffic, description
FROM {REPORTS} r LEFT JOIN locations l ON r.location_id = l.location_id
"""

ATTACH_CONTEXT = f"""
SELECT report_id, hour_ts, weather_condition, is_major_event FROM {with_context(REPORTS)}
"""

CALENDAR_FEATURES = f"""
SELECT report_id, hour_of_day, day_of_week, month_of_year, (day_of_week >= 5)::INT AS is_weekend,
       is_holiday
FROM {with_context(REPORTS)}
"""

FLAG_WEEKEND = f"SELECT report_id, is_weekend FROM ({CALENDAR_FEATURES})"

FLAG_HOLIDAY = f"SELECT report_id, is_holiday FROM ({CALENDAR_FEATURES})"

CLAMP_VOLUME = f"SELECT report_id, volume FROM {REPORTS}"

_ADVICE = ("travel now", "expect delays and allow extra time", "change route or time")

CONGESTION_LEVEL = f"""
SELECT report_id, volume, {level("volume")} AS traffic_level,
       {case_by_level("volume", "#10B981", "#F59E0B", "#EF4444")} AS color,
       {case_by_level("volume", "green", "orange", "red")} AS marker,
       {case_by_level("volume", "🟢", "🟡", "🔴")} AS symbol,
       {case_by_level("volume", *_ADVICE)} AS advice
FROM {REPORTS}
"""

MAP_LAYER = f"""
WITH slots AS {SLOT_VOLUMES}
SELECT reading_ts, location_id, latitude, longitude,
       coalesce({case_by_level("traffic_volume", "green", "orange", "red")}, 'gray') AS marker,
       {case_by_level("traffic_volume", "#10B981", "#F59E0B", "#EF4444")} AS color,
       traffic_volume / 2 AS radius,
       location_name || coalesce(': ' || traffic_volume || ' vehicles/hr', '') AS tooltip,
       CASE WHEN traffic_volume IS NOT NULL THEN description END AS description
FROM (FROM locations, (SELECT DISTINCT reading_ts FROM slots))
LEFT JOIN slots USING (location_id, reading_ts)
"""
