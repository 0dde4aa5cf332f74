"""DuckDB SQL for masking, encoding and train/test splitting."""

from roadgauge.plans.common_sql import (
    ENCODED_READINGS,
    FEATURES,
    REQUESTS,
    with_imputed_volume,
    masked,
)

_SPLIT = """
    if(row_number() OVER (ORDER BY md5('split|42|' || reading_id)) <= (count(*) OVER () + 4) // 5,
       'test', 'train') AS split"""

MASK_EXACT = f"SELECT reading_id, traffic_volume, masked, masked_volume FROM {masked('readings')}"

MASK_BERNOULLI = """
SELECT reading_id, traffic_volume,
       ('0x' || md5('mask|42|' || reading_id)[1:8])::BIGINT / 4294967296 < 0.4 AS masked,
       CASE WHEN NOT masked THEN traffic_volume END AS masked_volume
FROM readings
"""

MISSINGNESS_REPORT = f"""
SELECT count(*) AS total_rows, count(traffic_volume) AS observed_before,
       count(*) - count(masked_volume) AS missing_after,
       round_even(1000 * missing_after / nullif(count(*), 0), 0) / 10 AS missing_percent,
       count(masked_volume) AS remaining
FROM {masked("readings")}
"""

SPLIT_TRAIN_TEST = f"SELECT reading_id, location_id, {_SPLIT} FROM readings"

EXPORT_ENCODERS = f"""
SELECT 'location' AS encoder, location_id AS label, location_code AS code FROM {ENCODED_READINGS}
UNION
SELECT 'weather', weather_condition, weather_code FROM {ENCODED_READINGS}
"""

ENCODE_LABELS = (
    f"SELECT reading_id, location_code, weather_code FROM {ENCODED_READINGS}"
)

ASSEMBLE_FEATURES = f"""
WITH codes AS ({EXPORT_ENCODERS})
SELECT request_id, CASE WHEN timed AND l.code IS NOT NULL AND w.code IS NOT NULL THEN [
    hour_of_day, isodow(request_date) - 1, month(request_date), l.code, w.code, holiday, event
]::INT[] END AS features
FROM {REQUESTS}
LEFT JOIN codes l ON l.encoder = 'location' AND l.label = location_id
LEFT JOIN codes w ON w.encoder = 'weather' AND w.label = weather_condition
"""

PREPARE_TRAINING_SET = f"""
SELECT reading_id, {FEATURES}, masked, filled_volume AS label, {_SPLIT}
FROM {with_imputed_volume(masked(ENCODED_READINGS), "masked_volume")}
"""

TRAINING_CELLS = f"""
SELECT {FEATURES}, count(*) AS weight, avg(traffic_volume) AS label,
       min(traffic_volume)::DOUBLE AS lowest, max(traffic_volume)::DOUBLE AS highest
FROM {ENCODED_READINGS} WHERE traffic_volume IS NOT NULL GROUP BY ALL
"""
