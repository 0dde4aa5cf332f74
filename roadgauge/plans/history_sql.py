"""DuckDB SQL for the final state of the incremental jobs."""

from roadgauge.plans.common_sql import SLOT_VOLUMES

UPSERT_FEED_INTO_HISTORY = f"""
WITH archive AS (
    SELECT location_id, date_trunc('hour', reading_ts) AS reading_ts, true AS present,
           first(traffic_volume ORDER BY reading_id DESC) AS volume
    FROM readings GROUP BY 1, 2
)
SELECT location_id, reading_ts, coalesce(feed.traffic_volume, volume) AS traffic_volume,
       CASE WHEN present IS NULL THEN 'inserted'
            WHEN feed.traffic_volume IS NOT NULL AND feed.traffic_volume IS DISTINCT FROM volume
                THEN 'updated'
            ELSE 'kept' END AS outcome
FROM archive FULL JOIN {SLOT_VOLUMES} feed USING (location_id, reading_ts)
"""

INCREMENTAL_DAILY_SUMMARY = f"""
SELECT location_id, reading_ts::DATE AS reading_date, count(*)::INT AS reported_hours,
       count(traffic_volume)::INT AS observed_hours, sum(traffic_volume)::BIGINT AS total_volume,
       max(traffic_volume) AS max_volume
FROM {SLOT_VOLUMES} GROUP BY ALL
"""
