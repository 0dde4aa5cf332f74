"""Export historical readings to CSV and ingest unvalidated CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgauge.sources import csv_exchange
from roadgauge.sources.schemas import READING_COLUMNS
from roadgauge.sources.scratch import resolve_output_dir
from roadgauge.sources.tables import load, write_table
from roadgauge.sources.text_files import read_lines


def write_readings_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export readings in the CSV exchange format and return the rows read back from the files."""
    output = resolve_output_dir(spark, output, "export")
    csv_exchange.write_export(load(spark, data_dir, "readings"), f"{output}/readings")
    return csv_exchange.read_export(spark, f"{output}/readings")


def read_readings_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the stored raw CSV lines into a typed table and quarantine invalid lines."""
    return _load_lines(
        load(spark, data_dir, "csv_lines"),
        resolve_output_dir(spark, output, "csv-load"),
    )


def load_csv_folder(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Load a folder of CSV exports into a typed table and quarantine invalid lines."""
    return _load_lines(read_lines(spark, folder), output)


def csv_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each rejected line with its file, line number and reason so it can be corrected."""
    parsed_df = csv_exchange.parse_lines(load(spark, data_dir, "csv_lines"))
    return _write_quarantine(parsed_df, resolve_output_dir(spark, output, "csv-load"))


def _load_lines(lines_df: DataFrame, output: str) -> DataFrame:
    """Parse lines and overwrite the readings and quarantine tables, so reruns are idempotent."""
    parsed_df = csv_exchange.parse_lines(lines_df)
    _write_quarantine(parsed_df, output)
    accepted_df = parsed_df.filter(csv_exchange.is_accepted()).select(*READING_COLUMNS)
    return write_table(accepted_df, f"{output}/readings")


def _write_quarantine(parsed_df: DataFrame, output: str) -> DataFrame:
    rejected_df = parsed_df.filter(csv_exchange.is_rejected()).select(
        "line_id", "file_name", "line_no", "line_text", F.col("verdict").alias("reason")
    )
    return write_table(rejected_df, f"{output}/quarantine")
