"""DuckDB reference SQL for building the hourly dataset and imputing sensor outages."""

from roadgauge.plans.common_sql import (
    SLOT_VOLUMES,
    with_label_codes,
    hourly_grid,
    with_imputed_volume,
    with_context,
)

_GRID = f"""(
    FROM (SELECT l.*, hour_ts AS reading_ts FROM locations l, {hourly_grid(SLOT_VOLUMES)})
    LEFT JOIN {SLOT_VOLUMES} USING (location_id, reading_ts)
)"""

BUILD_READINGS_DATASET = f"""
SELECT reading_ts, location_id, location_name, latitude, longitude, hour_of_day, day_of_week,
       month_of_year, weather_condition, is_holiday, is_major_event, traffic_volume
FROM {with_context(_GRID)}
"""

REPAIR_SENSOR_OUTAGES = f"""
WITH dataset AS MATERIALIZED ({BUILD_READINGS_DATASET})
SELECT location_id, reading_ts, coalesce(d.traffic_volume, i.filled_volume) AS filled_volume,
       CASE WHEN d.traffic_volume IS NOT NULL THEN 'observed'
            WHEN i.filled_volume IS NOT NULL THEN 'imputed' ELSE 'unfilled' END AS origin
FROM dataset d
LEFT JOIN {with_imputed_volume(with_label_codes("dataset"), tie="reading_ts, location_code")} i
    USING (location_id, reading_ts)
"""
