"""Resolve, validate and format prediction requests."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgauge.functions.clock import calendar_columns, is_valid_hour, add_hours
from roadgauge.functions.columns import as_flag
from roadgauge.operators.context import flag_holiday
from roadgauge.operators.joins import lookup_join
from roadgauge.session import create_small_df
from roadgauge.sources.schemas import REQUEST_KEY, SCHEMAS


def create_single_request(
    spark: SparkSession,
    request_date: date,
    hour: int,
    location_name: str,
    weather: str,
    is_holiday: bool = False,
    is_major_event: bool = False,
) -> DataFrame:
    """Create a one-row request DataFrame with ID 0 that can be scored like any other batch."""
    row = (
        0,
        None,
        request_date,
        hour,
        location_name,
        weather,
        is_holiday,
        is_major_event,
    )
    return create_small_df(spark, [row], SCHEMAS["scenarios"])


def resolve_location_names(requests: DataFrame, locations: DataFrame) -> DataFrame:
    """Add ``name_status``, and ``location_id`` if exactly one location has the requested name."""
    is_unique = F.count("*") == 1
    name_lookup = locations.groupBy("location_name").agg(
        F.when(is_unique, F.min("location_id")).alias("location_id"),
        F.when(is_unique, "resolved").otherwise("ambiguous").alias("name_status"),
    )
    return lookup_join(requests, name_lookup, ["location_name"], REQUEST_KEY).fillna(
        {"name_status": "unknown"}
    )


def requests_to_readings(
    requests: DataFrame, locations: DataFrame, holidays: DataFrame | None = None
) -> DataFrame:
    """Add the reading columns to requests so that both can be encoded and compared the same way.

    ``reading_ts`` is the start of the requested hour. It is null, as are the calendar columns,
    if the date or hour is invalid. The flags are user-supplied, with null treated as false.
    If ``holidays`` is given, it determines ``is_holiday`` and requests may omit that column.
    """
    hour = F.col("hour_of_day")
    requested_ts = F.when(is_valid_hour(hour), add_hours("request_date", hour))
    df = resolve_location_names(requests, locations).withColumn(
        "reading_ts", requested_ts
    )
    df = df.withColumns(
        {**calendar_columns("reading_ts"), "is_major_event": as_flag("is_major_event")}
    )
    if holidays is not None:
        return flag_holiday(df, holidays, REQUEST_KEY)
    return df.withColumn("is_holiday", as_flag("is_holiday"))


def format_requests(requests: DataFrame) -> DataFrame:
    """Format each request's inputs as display text."""

    def format_flag(flag_col: str) -> Column:
        return F.when(F.col(flag_col), "Yes").otherwise("No")

    time_text = F.concat(
        F.lpad(F.col("hour_of_day").cast("string"), 2, "0"), F.lit(":00")
    )
    return requests.select(
        "request_id",
        F.date_format("request_date", "MMMM dd, yyyy").alias("date_text"),
        F.when(is_valid_hour("hour_of_day"), time_text).alias("time_text"),
        "location_name",
        "weather_condition",
        format_flag("is_holiday").alias("holiday_text"),
        format_flag("is_major_event").alias("event_text"),
    )
