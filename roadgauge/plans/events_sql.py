"""DuckDB SQL for the major event reports."""

EVENT_UPLIFT_BY_LOCATION = """
WITH usual AS (
    SELECT location_id, hour_of_day, is_holiday, weather_condition, avg(traffic_volume) AS volume
    FROM readings WHERE is_major_event = 0 AND traffic_volume IS NOT NULL GROUP BY ALL
)
SELECT location_id, count(*) AS event_rows, avg(traffic_volume) AS event_mean,
       avg(volume) AS usual_mean,
       CASE WHEN usual_mean > 0 THEN event_mean / usual_mean END AS uplift
FROM readings JOIN usual USING (location_id, hour_of_day, is_holiday, weather_condition)
WHERE is_major_event = 1 AND traffic_volume IS NOT NULL
GROUP BY location_id
"""

EVENT_DAY_DETECTION = """
WITH compared AS (
    SELECT reading_ts::DATE AS reading_date, traffic_volume,
           median(traffic_volume) OVER (PARTITION BY location_id, hour_of_day, is_holiday)
               AS typical
    FROM readings WHERE traffic_volume IS NOT NULL
)
SELECT reading_date, count(*) AS observed_rows,
       CASE WHEN sum(typical) > 0 THEN sum(traffic_volume) / sum(typical) END AS spike_ratio,
       coalesce(spike_ratio >= 1.5, false) AS detected,
       EXISTS (FROM event_days WHERE event_date = reading_date) AS listed
FROM compared GROUP BY reading_date
"""
