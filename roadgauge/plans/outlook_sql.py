"""DuckDB SQL for the unmonitored location forecast, using leave-one-location-out refitting."""

_SCENARIO_COLUMNS = "hour_of_day, weather_condition, is_holiday, is_major_event"
_RATE_TEMPLATE = (
    "sum(volume) OVER (PARTITION BY {0}) / sum(size) OVER (PARTITION BY {0})"
)
_OVERALL_RATE = _RATE_TEMPLATE.format("location_id")
_EFFECTS = " * ".join(
    f"coalesce(if(overall > 0, {_RATE_TEMPLATE.format(f'location_id, {name}')} / overall, 1), 1)"
    for name in _SCENARIO_COLUMNS.split(", ")
)

UNMONITORED_LOCATION_FORECAST = f"""
WITH sizes AS (
    SELECT location_id, if(base_traffic > 0, base_traffic, NULL) AS base,
           coalesce(base, avg(base) OVER (PARTITION BY split_part(location_id, '_', 1)),
                    avg(base) OVER (), 1) AS planned
    FROM locations
), situations AS (
    SELECT h::INT AS hour_of_day, w AS weather_condition, o::INT AS is_holiday,
           e::INT AS is_major_event
    FROM range(24) a(h), unnest(['Clear', 'Cloudy', 'Rainy', 'Foggy']) b(w), range(2) c(o),
         range(2) d(e)
), grid AS MATERIALIZED (
    SELECT location_id, {_SCENARIO_COLUMNS}, planned, count(traffic_volume) AS observed_rows,
           avg(traffic_volume) AS mean_actual
    FROM (FROM sizes, situations) LEFT JOIN readings USING (location_id, {_SCENARIO_COLUMNS})
    GROUP BY ALL
), others AS (
    SELECT s.location_id, {_SCENARIO_COLUMNS}, sum(round(mean_actual, 6)) AS volume,
           sum(round(g.planned, 6)) AS size, count(*) AS witnesses
    FROM sizes s JOIN grid g ON g.location_id <> s.location_id AND observed_rows > 0
    GROUP BY ALL
), rated AS (
    SELECT *, {_OVERALL_RATE} AS overall FROM grid LEFT JOIN others USING (location_id, {_SCENARIO_COLUMNS})
), blended AS (
    SELECT *, (coalesce(witnesses * volume / size, 0) + overall * {_EFFECTS})
              / (coalesce(witnesses, 0) + 1) AS rate
    FROM rated
)
SELECT location_id, {_SCENARIO_COLUMNS}, observed_rows, mean_actual,
       planned * if(rate < 0, 0, rate) AS predicted_volume
FROM blended
"""
