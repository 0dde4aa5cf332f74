"""DuckDB SQL for CSV export and ingestion."""

from roadgauge.sources.csv_exchange import HEADER

_QUOTED_PATTERN = '"((?:[^"]|"")*)"'
_FIELD_PATTERN = f'((?:{_QUOTED_PATTERN})?(?:[^,"][^,]*)?)'
_RECORD_PATTERN = ",".join([_FIELD_PATTERN] * 12)

PARSED_LINES = rf"""(
    WITH split AS (
        SELECT *, bool_or(line_no = 1 AND line_text = '{HEADER}') OVER (PARTITION BY file_name)
                  AS header_ok,
               [nullif(replace(regexp_extract(raw, '^{_QUOTED_PATTERN}', 1), '""', '"')
                       || regexp_replace(raw, '^{_QUOTED_PATTERN}', ''), '')
                FOR raw IN regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1)] AS f
        FROM csv_lines
    )
    SELECT *, try_cast(split_part(f[12], '.', 1) AS BIGINT) AS volume, CASE
        WHEN NOT header_ok THEN 'bad_header'
        WHEN line_no = 1 THEN 'header'
        WHEN NOT regexp_full_match(line_text, '{_RECORD_PATTERN}') THEN 'field_count'
        WHEN (strftime(try_cast(f[1] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = f[1]) IS NOT TRUE
            THEN 'bad_time'
        WHEN f[2] IS NULL THEN 'no_location'
        WHEN len([n FOR n IN [f[6], f[7], f[8], f[10], f[11]]
                  IF regexp_full_match(n, '[+-]?\d+') AND try_cast(n AS INT) IS NOT NULL]) < 5
          OR len([n FOR n IN [f[4], f[5]]
                  IF NOT regexp_full_match(n, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')]) > 0
          OR (f[12] <> 'NaN'
              AND (volume IS NULL OR NOT regexp_full_match(f[12], '[+-]?\d+(\.0+)?')))
            THEN 'bad_number'
        ELSE 'accepted' END AS verdict
    FROM split
)"""

READ_READINGS_CSV = f"""
SELECT f[1]::TIMESTAMP AS reading_ts, f[2] AS location_id, f[3] AS location_name,
       f[4]::DOUBLE AS latitude, f[5]::DOUBLE AS longitude, f[6]::INT AS hour_of_day,
       f[7]::INT AS day_of_week, f[8]::INT AS month_of_year, f[9] AS weather_condition,
       f[10]::INT AS is_holiday, f[11]::INT AS is_major_event, volume AS traffic_volume
FROM {PARSED_LINES} WHERE verdict = 'accepted'
"""

CSV_QUARANTINE = f"""
SELECT line_id, file_name, line_no, line_text, verdict AS reason
FROM {PARSED_LINES} WHERE verdict NOT IN ('accepted', 'header')
"""

WRITE_READINGS_CSV = """
SELECT * EXCLUDE (reading_id) REPLACE (
    date_trunc('second', reading_ts) AS reading_ts, nullif(location_id, '') AS location_id,
    nullif(location_name, '') AS location_name, nullif(weather_condition, '') AS weather_condition
)
FROM readings
"""
