"""DuckDB reference SQL for the clean archive rebuild."""

from roadgauge.plans.common_sql import with_baseline, with_context
from roadgauge.plans.exchange_sql import READ_READINGS_CSV

_COMBINED_SOURCES = f"""(
    SELECT location_id, date_trunc('hour', reading_ts) AS reading_ts, traffic_volume AS volume
    FROM (SELECT * EXCLUDE (reading_id) FROM readings UNION ALL BY NAME ({READ_READINGS_CSV}))
)"""

REBUILD_CLEAN_ARCHIVE = f"""
WITH judged AS (
    SELECT *, coalesce(volume < 0 OR volume < lower_bound / 2 OR volume > 2 * upper_bound, false)
              AS implausible
    FROM {with_baseline(with_context(_COMBINED_SOURCES))}
)
SELECT reading_ts, location_id, l.location_name, l.latitude, l.longitude, hour_of_day, day_of_week,
       month_of_year, weather_condition, is_holiday, is_major_event,
       trunc(median(DISTINCT volume::DOUBLE) FILTER (NOT implausible))::BIGINT AS traffic_volume,
       count(*) AS source_rows, count(*) FILTER (implausible) AS implausible_rows
FROM judged JOIN locations l USING (location_id)
GROUP BY ALL
"""
