"""DuckDB reference queries for the final results of the ingest streams."""

from roadgauge.plans.common_sql import (
    ENCODED_READINGS,
    FEATURES,
    REPORTS,
    knn_estimates,
    with_context,
)
from roadgauge.plans.exchange_sql import PARSED_LINES

STREAM_INGEST_FEED = f"""
SELECT report_id, location_id, hour_ts, volume AS traffic_volume, received_at,
       CASE WHEN reading_ts IS NULL THEN 'no_time'
            WHEN location_id IN (SELECT location_id FROM locations) THEN 'stored'
            ELSE 'unknown_location' END AS status
FROM {REPORTS}
"""

STREAM_KNN_IMPUTE = f"""
WITH archive AS MATERIALIZED {ENCODED_READINGS}, missing AS MATERIALIZED (
    FROM {with_context(REPORTS)}
    LEFT JOIN (SELECT DISTINCT location_id, location_code FROM archive) USING (location_id)
    LEFT JOIN (SELECT DISTINCT weather_condition, weather_code FROM archive)
        USING (weather_condition)
    WHERE volume IS NULL
)
SELECT report_id, fill AS filled_volume
FROM missing
LEFT JOIN {knn_estimates("missing", "archive", "traffic_volume", "reading_id")} USING ({FEATURES})
"""

STREAM_CSV_INGEST = f"""
SELECT file_name, header_ok, count(*) FILTER (verdict = 'accepted') AS accepted_rows,
       count(*) FILTER (verdict NOT IN ('accepted', 'header')) AS rejected_lines,
       count(*) FILTER (verdict = 'accepted' AND volume IS NULL) AS missing_volumes,
       coalesce(sum(volume) FILTER (verdict = 'accepted'), 0)::BIGINT AS total_volume
FROM {PARSED_LINES} GROUP BY file_name, header_ok
"""
