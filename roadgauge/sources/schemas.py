"""Declared schemas of the input tables. Timestamps are local wall-clock times with no time zone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadgauge.errors import SchemaError

# The twelve columns that make up a reading, in the order of the CSV exchange format.
READING_FIELDS = (
    "reading_ts timestamp_ntz, location_id string, location_name string, latitude double, "
    "longitude double, hour_of_day int, day_of_week int, month_of_year int, "
    "weather_condition string, is_holiday int, is_major_event int, traffic_volume bigint"
)
READING_TYPES = dict(field.split() for field in READING_FIELDS.split(", "))
READING_COLUMNS = tuple(READING_TYPES)
# Descriptive location columns that are not used for imputation or training.
DISPLAY_COLUMNS = ("location_name", "latitude", "longitude")
REQUEST_FIELDS = (
    "request_id bigint, requested_at timestamp_ntz, request_date date, hour_of_day int, "
    "location_name string, weather_condition string, is_holiday boolean, is_major_event boolean"
)

SCHEMAS = {
    "readings": f"reading_id bigint, {READING_FIELDS}",
    "sensor_feed": (
        "report_id bigint, location_id string, reading_ts timestamp_ntz, raw_volume double, "
        "received_at timestamp_ntz"
    ),
    "csv_lines": "line_id bigint, file_name string, line_no int, line_text string",
    "scenarios": REQUEST_FIELDS,
    "request_deliveries": f"delivery_id bigint, delivered_at timestamp_ntz, {REQUEST_FIELDS}",
    "locations": (
        "location_id string, location_name string, latitude double, longitude double, "
        "base_traffic bigint, description string"
    ),
    "hourly_weather": "weather_ts timestamp_ntz, weather_condition string",
    "holidays": "holiday_date date, holiday_name string",
    "event_days": "event_date date, event_name string",
}

# Primary keys of readings, sensor reports and requests.
READING_KEY = ["reading_id"]
REPORT_KEY = ["report_id"]
REQUEST_KEY = ["request_id"]

# Source types that the Parquet reader converts losslessly to each declared type.
_COMPATIBLE_SOURCE_TYPES = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"float"},
    "timestamp_ntz": {"timestamp"},
}


def check_schema(actual_schema: StructType, table: str) -> None:
    """Raise a :class:`SchemaError` listing any missing or mistyped columns of ``table``."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in StructType.fromDDL(SCHEMAS[table]):
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] not in {
            expected_type,
            *_COMPATIBLE_SOURCE_TYPES.get(expected_type, ()),
        }:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{table} does not match its schema: {'; '.join(errors)}")


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types."""
    return df.select(
        [F.col(f.name).cast(f.dataType) for f in StructType.fromDDL(schema)]
    )
