"""DuckDB SQL for KNN imputation and its reports, using brute-force neighbour search."""

from roadgauge.plans.common_sql import (
    DISTANCES,
    ENCODED_READINGS,
    FEATURES,
    HOURLY_VOLUMES,
    with_imputed_volume,
    level,
    masked,
    knn_estimates,
)

_OBSERVED_READINGS = f"(FROM {ENCODED_READINGS} WHERE traffic_volume IS NOT NULL)"

_HOLDOUT_METRICS = """
    count(traffic_volume) AS hidden_rows, avg(abs(estimate - traffic_volume)) AS mae,
    sqrt(avg(pow(estimate - traffic_volume, 2))) AS rmse"""

KNN_IMPUTE = f"""
SELECT reading_id, traffic_volume IS NULL AS was_missing, filled_volume
FROM {with_imputed_volume(ENCODED_READINGS)}
"""

GEO_KNN_IMPUTE = f"""
WITH missing AS (FROM readings WHERE traffic_volume IS NULL), donors AS (
    SELECT reading_id, volume, distance_m
    FROM missing m JOIN {DISTANCES} d USING (location_id)
    JOIN {HOURLY_VOLUMES} h ON h.location_id = other_id AND hour_ts = date_trunc('hour', reading_ts)
    WHERE other_id <> m.location_id AND distance_m <= 2000
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY distance_m, other_id) <= 5
)
SELECT reading_id, count(volume)::INT AS donor_count,
       coalesce(avg(volume) FILTER (distance_m = 0), sum(volume / distance_m) / sum(1 / distance_m))
           AS filled_volume
FROM missing LEFT JOIN donors USING (reading_id) GROUP BY reading_id
"""

IMPUTATION_REPORT = f"""
SELECT r.location_id, count(*) FILTER (r.traffic_volume IS NULL) AS missing_before,
       missing_before - count(donor_distance) AS missing_after, count(donor_distance) AS recovered,
       count(*) FILTER (donor_distance = 0) AS exact_matches,
       avg(filled_volume) FILTER (r.traffic_volume IS NULL) AS mean_filled,
       max(donor_distance) AS max_distance
FROM readings r LEFT JOIN {with_imputed_volume(ENCODED_READINGS)} USING (reading_id)
GROUP BY r.location_id
"""

CONGESTED_LOCATIONS_SPARSE = f"""
SELECT location_id, avg(traffic_volume) AS mean_observed, avg(filled_volume) AS mean_refilled,
       {level("mean_observed")} AS level_observed, {level("mean_refilled")} AS level_refilled
FROM {with_imputed_volume(masked(ENCODED_READINGS), "masked_volume")}
GROUP BY location_id
"""

IMPUTATION_METHOD_COMPARISON = f"""
WITH estimates AS (
    SELECT traffic_volume, filled_volume AS knn, avg(masked_volume) OVER () AS mean,
           median(masked_volume) OVER () AS median,
           coalesce(avg(masked_volume) OVER (PARTITION BY location_id, hour_of_day), mean)
               AS location_hour_mean
    FROM {with_imputed_volume(masked(_OBSERVED_READINGS), "masked_volume")}
    QUALIFY masked
)
SELECT method, {_HOLDOUT_METRICS}
FROM unnest(['knn', 'mean', 'median', 'location_hour_mean']) methods(method)
LEFT JOIN (UNPIVOT estimates ON knn, mean, median, location_hour_mean
           INTO NAME method VALUE estimate) USING (method)
GROUP BY method
"""

_SWEEP_ESTIMATES = knn_estimates(
    "(FROM sparse WHERE masked)",
    "sparse",
    "masked_volume",
    "reading_id",
    ks="1, 3, 5, 10",
)

IMPUTATION_SWEEP = " UNION ALL ".join(f"""(
    WITH sparse AS MATERIALIZED (FROM {masked(_OBSERVED_READINGS, percent)}), hidden AS (
        SELECT k, traffic_volume, fill AS estimate
        FROM sparse JOIN {_SWEEP_ESTIMATES} USING ({FEATURES}) WHERE masked
    )
    SELECT {percent} AS missing_percent, k AS neighbours, {_HOLDOUT_METRICS}
    FROM unnest([1, 3, 5, 10]) sizes(k) LEFT JOIN hidden USING (k) GROUP BY k
    )""" for percent in (30, 40, 50))


def _mask_by_period(hours: int) -> str:
    return f"""(
        SELECT *, floor(epoch(reading_ts) / 3600 / {hours})::BIGINT AS period,
               ('0x' || md5('mask|42|' || location_id || '|' || period)[1:8])::BIGINT / 4294967296
                   < 0.4 AS masked,
               CASE WHEN NOT masked THEN traffic_volume END AS masked_volume
        FROM {_OBSERVED_READINGS}
    )"""


IMPUTATION_BY_OUTAGE_LENGTH = " UNION ALL ".join(
    f"""
    SELECT {hours} AS outage_hours, {_HOLDOUT_METRICS}
    FROM (SELECT traffic_volume, filled_volume AS estimate
          FROM {with_imputed_volume(_mask_by_period(hours), "masked_volume")} WHERE masked)"""
    for hours in (1, 24, 168)
)

_SPACETIME_FEATURES = (
    "hour_of_day day_of_week month_of_year is_holiday is_major_event weather_code north east"
).split()
_SPACETIME_DISTANCE = " + ".join(
    f"coalesce(pow(g.{n}::DOUBLE - d.{n}, 2), 0)" for n in _SPACETIME_FEATURES
)

SPACETIME_KNN_IMPUTE = f"""
WITH placed AS MATERIALIZED (
    SELECT r.*, weather_code, if(isfinite(latitude), latitude * 100, NULL) AS north,
           if(isfinite(longitude), longitude * 100, NULL) AS east
    FROM readings r
    LEFT JOIN (SELECT reading_id, weather_code FROM {ENCODED_READINGS}) USING (reading_id)
), closest AS (
    SELECT g.reading_id, unnest(min({{
               distance_sq: round({_SPACETIME_DISTANCE}, 9), id: d.reading_id,
               volume: d.traffic_volume
           }}, 5), recursive := true)
    FROM placed g, placed d
    WHERE g.traffic_volume IS NULL
      AND d.traffic_volume + d.weather_code + d.north + d.east IS NOT NULL
    GROUP BY g.reading_id
), fills AS (
    SELECT reading_id, list(id ORDER BY distance_sq, id) AS donor_ids,
           coalesce(avg(volume) FILTER (distance_sq = 0),
                    sum(volume / sqrt(distance_sq)) / sum(1 / sqrt(distance_sq))) AS fill
    FROM closest GROUP BY reading_id
)
SELECT reading_id, coalesce(donor_ids, []) AS donor_ids,
       coalesce(traffic_volume, fill) AS filled_volume
FROM readings LEFT JOIN fills USING (reading_id)
"""
