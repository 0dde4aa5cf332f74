"""DuckDB reference SQL for the rule-based baseline."""

from roadgauge.plans.common_sql import with_baseline

_BASELINE_ERRORS = f"""(
    SELECT *, expected - traffic_volume AS error FROM {with_baseline("readings")}
    WHERE expected IS NOT NULL AND traffic_volume IS NOT NULL
)"""

_GRADED_METRICS = """
    count(*) AS row_count, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse,
    CASE WHEN min(traffic_volume) = max(traffic_volume) THEN (mae = 0)::INT
         ELSE 1 - avg(error * error) / var_pop(traffic_volume) END AS r2,
    CASE WHEN r2 > 0.85 THEN 'excellent' WHEN r2 > 0.70 THEN 'good' ELSE 'needs tuning' END
        AS grade"""

DAYPART = f"""
SELECT reading_id, band, low::DOUBLE AS low_factor, high::DOUBLE AS high_factor
FROM {with_baseline("readings")}
"""

EXPECTED_VOLUME = f"""
SELECT reading_id, expected, lower_bound, upper_bound,
       traffic_volume BETWEEN lower_bound AND upper_bound AS in_range
FROM {with_baseline("readings")}
"""

REGRESSION_METRICS = f"""
WITH compared AS {_BASELINE_ERRORS}
SELECT 'all' AS section, 'all' AS group_value, {_GRADED_METRICS} FROM compared
UNION ALL
SELECT 'location', location_id, {_GRADED_METRICS} FROM compared GROUP BY location_id
"""

GRADE_MODEL = f"SELECT band, {_GRADED_METRICS} FROM {_BASELINE_ERRORS} GROUP BY band"
