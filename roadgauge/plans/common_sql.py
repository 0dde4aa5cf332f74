"""Subqueries and expression templates shared by the DuckDB reference queries."""

FEATURES = (
    "hour_of_day, day_of_week, month_of_year, location_code, weather_code, is_holiday, "
    "is_major_event"
)

REPORT_VOLUME = (
    "CASE WHEN isfinite(raw_volume) THEN greatest(trunc(raw_volume), 0)::BIGINT END"
)

REPORTS = f"""(
    SELECT DISTINCT *, date_trunc('hour', reading_ts) AS hour_ts, {REPORT_VOLUME} AS volume
    FROM sensor_feed
)"""

SLOT_VOLUMES = f"""(
    SELECT location_id, hour_ts AS reading_ts, report_id, volume AS traffic_volume,
           count(*) OVER (PARTITION BY location_id, hour_ts) AS report_count
    FROM {REPORTS}
    WHERE location_id IS NOT NULL AND hour_ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY location_id, hour_ts ORDER BY received_at DESC, report_id DESC
    ) = 1
)"""

HOURLY_VOLUMES = """(
    SELECT location_id, date_trunc('hour', reading_ts) AS hour_ts, avg(traffic_volume) AS volume
    FROM readings WHERE traffic_volume IS NOT NULL GROUP BY ALL
)"""

REQUESTS = """(
    SELECT s.*, l.location_id,
           request_date IS NOT NULL AND coalesce(hour_of_day BETWEEN 0 AND 23, false) AS timed,
           coalesce(is_holiday, false)::INT AS holiday,
           coalesce(is_major_event, false)::INT AS event
    FROM (SELECT DISTINCT * FROM scenarios) s
    LEFT JOIN (FROM locations QUALIFY count(*) OVER (PARTITION BY location_name) = 1) l
        USING (location_name)
)"""

DISTANCES = """(
    WITH placed AS (FROM locations WHERE isfinite(latitude) AND isfinite(longitude))
    SELECT a.location_id, b.location_id AS other_id,
           2 * 6371000 * asin(least(1, sqrt(
               pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
           ))) AS distance_m
    FROM placed a, placed b
)"""


def case_by_level(volume: str, low: str, moderate: str, high: str) -> str:
    """Build a CASE expression that maps a volume to one of three labels by congestion level."""
    return (
        f"CASE WHEN {volume} < 300 THEN '{low}' WHEN {volume} < 600 THEN '{moderate}' "
        f"WHEN {volume} >= 600 THEN '{high}' END"
    )


def level(volume: str) -> str:
    """Build an expression for the name of a volume's congestion level."""
    return case_by_level(volume, "Low Traffic", "Moderate Traffic", "High Traffic")


def hourly_grid(relation: str) -> str:
    """Generate every hour (``hour_ts``) of the days from the min to the max ``reading_ts``."""
    return f"""(
        SELECT unnest(generate_series(
            min(reading_ts)::DATE::TIMESTAMP, max(reading_ts)::DATE + INTERVAL 23 HOUR,
            INTERVAL 1 HOUR
        )) AS hour_ts
        FROM {relation}
    )"""


def with_context(relation: str) -> str:
    """Add calendar columns, weather, and holiday and event flags based on ``reading_ts``."""
    return f"""(
        SELECT r.*, hour(reading_ts)::INT AS hour_of_day,
               (isodow(reading_ts) - 1)::INT AS day_of_week,
               month(reading_ts)::INT AS month_of_year, w.weather_condition,
               (isodow(reading_ts) >= 6
                OR EXISTS (FROM holidays WHERE holiday_date = reading_ts::DATE))::INT AS is_holiday,
               EXISTS (FROM event_days WHERE event_date = reading_ts::DATE)::INT AS is_major_event
        FROM {relation} r LEFT JOIN hourly_weather w ON weather_ts = date_trunc('hour', reading_ts)
    )"""


def with_label_codes(relation: str) -> str:
    """Keep rows with non-null weather and label-encode location and weather."""
    return f"""(
        SELECT *, (dense_rank() OVER (ORDER BY location_id) - 1)::INT AS location_code,
               (dense_rank() OVER (ORDER BY weather_condition) - 1)::INT AS weather_code
        FROM {relation} WHERE weather_condition IS NOT NULL
    )"""


def masked(relation: str, percent: int = 40) -> str:
    """Add ``masked`` and ``masked_volume``, masking an exact percentage of rows in hash order."""
    return f"""(
        SELECT *, row_number() OVER (ORDER BY md5('mask|42|' || reading_id))
                  <= count(*) OVER () * {percent} // 100 AS masked,
               CASE WHEN NOT masked THEN traffic_volume END AS masked_volume
        FROM {relation}
    )"""


def knn_estimates(
    queries: str, donors: str, value_column: str, tie: str, ks: str = "5"
) -> str:
    """Compute ``fill`` and ``nearest`` per distinct feature vector and ``k`` by brute-force KNN.

    Each donor's squared distance and tie-break rank are packed into a single integer sort key.
    """
    feature_names = FEATURES.split(", ")
    distance_sq = " + ".join(
        f"(c.{n} - d.{n})::BIGINT * (c.{n} - d.{n})" for n in feature_names
    )
    return f"""(
        WITH donor AS MATERIALIZED (
            SELECT {FEATURES}, {value_column} AS value, row_number() OVER (ORDER BY {tie}) AS place
            FROM {donors} WHERE {value_column} IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY {FEATURES} ORDER BY {tie}) <= greatest({ks})
        ), cell AS MATERIALIZED (
            SELECT *, row_number() OVER () AS cell_id FROM (SELECT DISTINCT {FEATURES} FROM {queries})
        ), closest AS (
            SELECT cell_id, min(({distance_sq}) * 16777216 + place, greatest({ks})) AS packed
            FROM cell c, donor d GROUP BY cell_id
        ), chosen AS (
            SELECT cell_id, k, value, sqrt(one // 16777216) AS distance
            FROM (SELECT cell_id, k, unnest(packed[1:k]) AS one FROM closest, unnest([{ks}]) t(k))
            JOIN donor ON place = one % 16777216
        )
        SELECT {FEATURES}, k, min(distance) AS nearest,
               coalesce(avg(value) FILTER (distance = 0),
                        sum(value / distance) / sum(1 / distance)) AS fill
        FROM chosen JOIN cell USING (cell_id) GROUP BY ALL
    )"""


def with_imputed_volume(
    relation: str, value_column: str = "traffic_volume", tie: str = "reading_id"
) -> str:
    """Add ``filled_volume`` to label-encoded rows, and ``donor_distance`` where it is imputed."""
    estimates = knn_estimates(
        f"(FROM sparse WHERE {value_column} IS NULL)", "sparse", value_column, tie
    )
    return f"""(
        WITH sparse AS MATERIALIZED (FROM {relation})
        SELECT sparse.*, coalesce({value_column}, fill) AS filled_volume,
               CASE WHEN {value_column} IS NULL THEN nearest END AS donor_distance
        FROM sparse LEFT JOIN {estimates} USING ({FEATURES})
    )"""


def with_baseline(relation: str) -> str:
    """Add the time-of-day band, the ``expected`` volume and its lower and upper bounds."""
    return f"""(
        WITH bands(first, last, band, low, mid, high) AS (VALUES
            (0, 5, 'late_night', 0.2, 0.25, 0.3),
            (6, 7, 'early_morning', 0.6, 0.675, 0.75),
            (8, 10, 'morning_rush', 1.4, 1.5, 1.6),
            (12, 14, 'lunch', 1.15, 1.2, 1.25),
            (17, 20, 'evening_rush', 1.5, 1.625, 1.75)
        ), factors AS (
            SELECT r.*, coalesce(band, 'normal') AS band, coalesce(low, 0.9) AS low,
                   coalesce(mid, 1) AS mid, coalesce(high, 1.1) AS high,
                   base_traffic::DECIMAL(20, 0) * if(is_holiday = 1, 0.7, 1.0)
                   * CASE weather_condition WHEN 'Clear' THEN 1.0 WHEN 'Cloudy' THEN 0.95
                          WHEN 'Rainy' THEN 0.75 WHEN 'Foggy' THEN 0.85 END AS fixed
            FROM {relation} r LEFT JOIN locations USING (location_id)
            LEFT JOIN bands ON hour_of_day BETWEEN first AND last
        )
        SELECT *, (fixed * mid * if(is_major_event = 1, 2.0, 1.0))::DOUBLE AS expected,
               trunc(if(fixed < 0, 0, fixed) * low * if(is_major_event = 1, 1.8, 1.0) * 0.9)::BIGINT
                   AS lower_bound,
               trunc(if(fixed < 0, 0, fixed) * high * if(is_major_event = 1, 2.2, 1.0) * 1.1)
                   ::BIGINT AS upper_bound
        FROM factors
    )"""


ENCODED_READINGS = with_label_codes("readings")

VOLUME_STATISTICS = """
    round_even(avg(traffic_volume), 0)::BIGINT AS mean_volume,
    min(traffic_volume) AS min_volume, max(traffic_volume) AS max_volume"""
