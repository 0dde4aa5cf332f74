"""Build a clean hourly training table from the noisy archive and the legacy CSV exports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadgauge.functions.clock import truncate_to_hour
from roadgauge.functions.columns import first_match
from roadgauge.operators.context import Calendars, attach_baseline, enrich_locations
from roadgauge.operators.ordering import add_row_numbers
from roadgauge.operators.slots import SLOT_KEYS
from roadgauge.session import run_actions_concurrently
from roadgauge.sources import csv_exchange
from roadgauge.sources.schemas import DISPLAY_COLUMNS, READING_COLUMNS
from roadgauge.sources.scratch import materialize, resolve_output_dir, scratch_scope
from roadgauge.sources.tables import load, table_path, write_report, write_table

# A volume is implausible if it falls outside the baseline bounds by more than this factor.
BOUNDS_TOLERANCE_FACTOR = 2

_SOURCE_KEYS = ["source", "source_id"]


def rebuild_clean_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the archive and CSV exports into one row per slot, with recomputed context columns.

    Each slot's volume is the median of its distinct plausible volumes. Writes ``output`` as a data
    directory with a ``readings`` table for training, plus a ``quarantine`` table and a ``summary``.
    """
    output = resolve_output_dir(spark, output, "clean-archive")
    locations = load(spark, data_dir, "locations")
    calendars = Calendars.from_folder(spark, data_dir)
    with scratch_scope(spark):
        validated = materialize(
            _with_rejection_reasons(
                _union_sources(spark, data_dir), locations, calendars
            )
        )
        is_usable = F.isnull("reason") | (F.col("reason") == "implausible_volume")
        # Assign row numbers before enrichment to avoid sorting or shuffling the context columns.
        hourly = add_row_numbers(
            _aggregate_hourly(validated.filter(is_usable)),
            SLOT_KEYS[::-1],
            "reading_id",
        )
        location_lookup = locations.select("location_id", *DISPLAY_COLUMNS)
        enriched = enrich_locations(
            calendars.attach(hourly, SLOT_KEYS), location_lookup, SLOT_KEYS
        )
        clean_readings = enriched.select(
            *READING_COLUMNS, "source_rows", "implausible_rows", "reading_id"
        )
        summary = validated.agg(
            F.count("*").alias("rows_read"),
            F.count_if(~is_usable).alias("rows_set_aside"),
            F.lit(enriched.count()).alias("rows_written"),
        )
        written_df, *_ = run_actions_concurrently(
            spark,
            lambda: write_table(clean_readings, table_path(output, "readings")),
            lambda: write_table(
                validated.filter(F.isnotnull("reason")), f"{output}/quarantine"
            ),
            lambda: write_report(summary, f"{output}/summary"),
        )
    return written_df.drop("reading_id")


def _union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union readings with all CSV lines except valid headers; rejected lines get a ``reason``."""
    archived = load(spark, data_dir, "readings").selectExpr(
        "'readings' as source", "reading_id as source_id", *SLOT_KEYS, "traffic_volume"
    )
    is_rejected = csv_exchange.is_rejected()
    csv_lines = csv_exchange.parse_lines(load(spark, data_dir, "csv_lines"))
    csv_lines = csv_lines.filter(csv_exchange.is_accepted() | is_rejected).select(
        F.lit("csv_lines").alias("source"),
        F.col("line_id").alias("source_id"),
        *SLOT_KEYS,
        "traffic_volume",
        F.when(is_rejected, F.col("verdict")).alias("reason"),
    )
    combined = csv_lines.unionByName(archived, allowMissingColumns=True)
    return combined.withColumn("reading_ts", truncate_to_hour("reading_ts"))


def _with_rejection_reasons(
    df: DataFrame, locations: DataFrame, calendars: Calendars
) -> DataFrame:
    enriched = enrich_locations(df, locations.select("location_id"), _SOURCE_KEYS)
    with_bounds = attach_baseline(
        calendars.attach(enriched, _SOURCE_KEYS), locations, _SOURCE_KEYS
    )
    volume = F.col("traffic_volume").cast("decimal(20)")
    too_low = (volume < 0) | (volume * BOUNDS_TOLERANCE_FACTOR < F.col("lower_bound"))
    too_high = volume / BOUNDS_TOLERANCE_FACTOR > F.col("upper_bound")
    rejection_reason = first_match(
        [
            (~F.col("registered"), "unknown_location"),
            (too_low | too_high, "implausible_volume"),
        ]
    )
    return with_bounds.withColumn(
        "reason", F.coalesce("reason", rejection_reason)
    ).select(df.columns)


def _aggregate_hourly(df: DataFrame) -> DataFrame:
    """Compute per-slot counts and the median of distinct plausible volumes from one histogram."""
    plausible_volume = F.when(F.isnull("reason"), F.col("traffic_volume")).alias(
        "volume"
    )
    histogram = df.groupBy(*SLOT_KEYS, plausible_volume).agg(
        F.count("*").alias("rows"), F.count("reason").alias("implausible")
    )
    volume_window = Window.partitionBy(SLOT_KEYS).orderBy(F.asc_nulls_last("volume"))
    unbounded_window = volume_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = histogram.withColumns(
        {
            "below": F.row_number().over(volume_window) - 1,
            "size": F.count("volume").over(unbounded_window),
        }
    )
    median_low, median_high = (
        F.max(F.when(F.expr(f"below = {index_expr}"), F.col("volume").cast("double")))
        for index_expr in ("(size - 1) div 2", "size div 2")
    )
    hourly = ranked.groupBy(SLOT_KEYS).agg(
        F.sum("rows").alias("source_rows"),
        F.sum("implausible").alias("implausible_rows"),
        ((median_low + median_high) / 2).try_cast("long").alias("traffic_volume"),
    )
    return materialize(hourly)
