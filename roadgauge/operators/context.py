"""Enrich timestamped rows with location, calendar and weather reference data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgauge.functions.baseline import WEATHER_FACTORS, baseline_columns
from roadgauge.functions.clock import calendar_columns, truncate_to_hour, is_weekend
from roadgauge.functions.columns import as_flag, first_match
from roadgauge.operators.joins import lookup_join
from roadgauge.sources.schemas import REPORT_KEY
from roadgauge.sources.tables import load


@dataclass(frozen=True)
class Calendars:
    """Network-wide reference tables: public holidays, event days and hourly weather."""

    holidays: DataFrame
    event_days: DataFrame
    hourly_weather: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Calendars":
        """Load the three reference tables from ``data_dir``."""
        table_names = ("holidays", "event_days", "hourly_weather")
        return cls(*(load(spark, data_dir, name) for name in table_names))

    def attach(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add hour, weekday, month, weather, and holiday and event flags from ``reading_ts``."""
        df = df.withColumns(calendar_columns("reading_ts"))
        df = attach_weather(df, self.hourly_weather, keys)
        return flag_event(flag_holiday(df, self.holidays, keys), self.event_days, keys)


def enrich_locations(
    df: DataFrame, locations: DataFrame, keys: Sequence[str], strict: bool = False
) -> DataFrame:
    """Add location attributes and a ``registered`` flag. If ``strict``, unknown ids raise."""
    lookup_df = locations.withColumn("registered", F.lit(True))
    enriched = lookup_join(df, lookup_df, ["location_id"], keys)
    if strict:
        error = F.raise_error(F.format_string("unknown location id: %s", "location_id"))
        enriched = enriched.filter(F.coalesce("registered", error))
    return enriched.withColumn("registered", F.col("registered").isNotNull())


def validate_reports(reports: DataFrame, locations: DataFrame) -> DataFrame:
    """Add ``problem``: ``no_time``, ``unknown_location``, or null for a valid report."""
    problem = first_match(
        [
            (F.col("reading_ts").isNull(), "no_time"),
            (~F.col("registered"), "unknown_location"),
        ]
    )
    enriched = enrich_locations(reports, locations.select("location_id"), REPORT_KEY)
    return enriched.select(*reports.columns, problem.alias("problem"))


def attach_baseline(
    df: DataFrame,
    locations: DataFrame,
    keys: Sequence[str],
    weather_factors: Mapping[str, str | float] = WEATHER_FACTORS,
) -> DataFrame:
    """Add the rule-based ``expected`` volume, ``lower_bound`` and ``upper_bound``."""
    joined = lookup_join(
        df, locations.select("location_id", "base_traffic"), ["location_id"], keys
    )
    return joined.withColumns(baseline_columns(weather_factors))


def attach_weather(
    df: DataFrame, hourly_weather: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the ``weather_condition`` recorded for the hour of ``reading_ts``, or null."""
    with_hour = df.withColumn("weather_ts", truncate_to_hour("reading_ts"))
    return lookup_join(with_hour, hourly_weather, ["weather_ts"], keys).drop(
        "weather_ts"
    )


def flag_holiday(df: DataFrame, holidays: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``is_holiday``: 1 on weekends and holidays, else 0; null if ``reading_ts`` is null."""
    flagged = _flag_listed_dates(df, holidays.select("holiday_date"), keys)
    is_holiday = is_weekend("reading_ts") | F.col("_listed").isNotNull()
    return flagged.withColumn("is_holiday", is_holiday.cast("int")).drop("_listed")


def flag_event(df: DataFrame, event_days: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``is_major_event``: 1 on event days, else 0."""
    flagged = _flag_listed_dates(df, event_days.select("event_date"), keys)
    return flagged.withColumn("is_major_event", as_flag("_listed")).drop("_listed")


def _flag_listed_dates(
    df: DataFrame, dates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    lookup_df = dates.toDF("_date").distinct().withColumn("_listed", F.lit(True))
    with_date = df.withColumn("_date", F.col("reading_ts").cast("date"))
    return lookup_join(with_date, lookup_df, ["_date"], keys).drop("_date")
