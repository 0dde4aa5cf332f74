"""Tests for CSV files, schema validation, journals, revisions and scratch storage."""

import csv
import json
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from roadgauge.errors import SchemaError, StorageError
from roadgauge.plans import exchange
from roadgauge.session import create_small_df
from roadgauge.sources import csv_exchange, filesystem, scratch
from roadgauge.sources.csv_exchange import HEADER
from roadgauge.sources.journal import Journal
from roadgauge.sources.tables import load, read_table, write_table
from tests.awkward import CSV_BODY
from tests.compare import assert_same_rows
from tests.tables import at, make_reading, write_data_dir

VALID_CSV_LINE = "2024-01-01 09:00:00,A,Name,1.5,2.5,9,0,1,Clear,0,0,"


def test_parse_lines_assigns_validation_status_to_each_line(spark, awkward_dir):
    lines_df = load(spark, awkward_dir, "csv_lines").filter("file_name = 'good.csv'")
    parsed = csv_exchange.parse_lines(lines_df).orderBy("line_no").collect()
    assert [row.verdict for row in parsed] == [
        "header",
        *["accepted"] * 8,
        *["field_count", "field_count", "bad_time"],
        *["field_count"] * 3,
        *["bad_time"] * 3,
        "no_location",
        *["bad_number"] * 6,
    ]
    quoted = parsed[3]
    assert quoted.reading_ts == datetime(2024, 2, 29, 23, 59, 59)
    assert (quoted.location_id, quoted.location_name) == (" B ", 'Comma, and "quotes"')
    assert (quoted.latitude, quoted.weather_condition, quoted.traffic_volume) == (
        None,
        None,
        412,
    )


def test_folder_load_matches_line_parsing_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    input_dir = tmp_path / "exports here"
    (input_dir / "north").mkdir(parents=True)
    (input_dir / "north" / "day 1+.csv").write_text(
        "\r\n".join([HEADER, *CSV_BODY]), "utf-8"
    )
    (input_dir / "day 1+.csv").write_text(f"{VALID_CSV_LINE}\n{HEADER}\n")
    small_split_spark = spark.newSession()
    small_split_spark.conf.set("spark.sql.files.maxPartitionBytes", "10k")

    exchange.load_csv_folder(small_split_spark, str(input_dir), f"{tmp_path}/out")
    assert (
        exchange.load_csv_folder(
            small_split_spark, str(input_dir), f"{tmp_path}/out"
        ).count()
        == 8
    )

    rejected = (
        spark.read.parquet(f"{tmp_path}/out/quarantine").drop("line_id").collect()
    )
    expected_rejected = (
        exchange.csv_quarantine(spark, awkward_dir)
        .filter("file_name = 'good.csv'")
        .collect()
    )
    assert_same_rows(
        rejected,
        [
            *[("north/day 1+.csv", *row[2:]) for row in expected_rejected],
            ("day 1+.csv", 1, VALID_CSV_LINE, "bad_header"),
            ("day 1+.csv", 2, HEADER, "bad_header"),
        ],
    )


def test_export_writes_standard_csv_and_overwrites_previous_export(
    spark, awkward_dir, small_dir, tmp_path
):
    exchange.write_readings_csv(spark, small_dir, str(tmp_path))
    exchange.write_readings_csv(spark, awkward_dir, str(tmp_path))
    location_names = []
    for path in tmp_path.glob("readings/*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            header, *records = csv.reader(file)
        assert header == HEADER.split(",")
        location_names += [record[2] for record in records]
    source_rows = load(spark, awkward_dir, "readings").collect()
    assert sorted(location_names) == sorted(
        row.location_name or "" for row in source_rows
    )


def test_read_export_accepts_float_formatted_volumes(spark, tmp_path):
    lines = [
        HEADER,
        *[VALID_CSV_LINE + volume for volume in ("412", "412.0", "NaN", "")],
    ]
    (tmp_path / "a.csv").write_text("\r\n".join(lines))
    rows = csv_exchange.read_export(spark, str(tmp_path)).collect()
    assert [row.traffic_volume for row in rows] == [412, 412, None, None]


@pytest.fixture
def splitting(spark):
    """Return a session that reads even small files as many input splits."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    return session


def test_multiline_names_round_trip_regardless_of_split_size(splitting, tmp_path):
    rows = [
        make_reading(n, "A", at(n), n, location_name=f'Ring\n"{n}",\nNorth')
        for n in range(100)
    ]
    source_df = load(splitting, write_data_dir(tmp_path, readings=rows), "readings")
    csv_exchange.write_export(source_df, f"{tmp_path}/export")
    restored_df = csv_exchange.read_export(splitting, f"{tmp_path}/export")
    assert_same_rows(restored_df.collect(), source_df.drop("reading_id").collect())


def test_file_with_one_record_per_line_is_splittable(splitting, tmp_path):
    (tmp_path / "a.csv").write_text(
        "\n".join([HEADER, *[f"{VALID_CSV_LINE}{n}" for n in range(100)]])
    )
    df = csv_exchange.read_export(splitting, str(tmp_path), one_record_per_line=True)
    volumes, partition_ids = zip(
        *df.select("traffic_volume", F.spark_partition_id()).collect()
    )
    assert sorted(volumes) == list(range(100)) and len(set(partition_ids)) > 4


# These files are intentionally malformed.
@pytest.mark.parametrize(
    ("text", "message"),
    [
        (f"{HEADER.replace('Hour', 'Time')}\n{VALID_CSV_LINE}", "header"),
        (f"{HEADER}\n{VALID_CSV_LINE.replace('2024-01-01', 'Monday')}", "MALFORMED"),
        (f"{HEADER}\n{VALID_CSV_LINE}41.5", "not a whole number"),
    ],
)
def test_read_export_raises_on_malformed_file(spark, tmp_path, text, message):
    (tmp_path / "a.csv").write_text(text)
    with pytest.raises(Exception, match=message):
        csv_exchange.read_export(spark, str(tmp_path)).collect()


def test_reading_ids_are_independent_of_partitioning(spark, small_dir):
    df = load(spark, small_dir, "readings").drop("reading_id")
    df = df.union(df)
    rows_with_ids = csv_exchange.with_reading_ids(df).orderBy("reading_id").collect()
    assert [row.reading_id for row in rows_with_ids] == list(range(df.count()))
    repartitioned_df = csv_exchange.with_reading_ids(df.repartition(7))
    assert repartitioned_df.orderBy("reading_id").collect() == rows_with_ids


def test_schema_error_lists_every_mismatch(spark, tmp_path):
    create_small_df(spark, [["soon"]], "holiday_date string").write.parquet(
        f"{tmp_path}/t"
    )
    with pytest.raises(
        SchemaError, match="holiday_date is string, not date; holiday_name is miss"
    ):
        read_table(spark, f"{tmp_path}/t", "holidays")


def test_write_table_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(StorageError, match="notes.txt"):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_journal_returns_latest_record(spark, tmp_path):
    journal = Journal(spark, f"{tmp_path}/journal")
    assert journal.latest() == {}
    for number in range(10):
        journal.append({"number": number})
        assert journal.latest() == {"number": number}


def test_atomic_write_does_not_overwrite_existing_file(spark, tmp_path):
    filesystem.write_text_atomic(spark, f"{tmp_path}/note", "first")
    with pytest.raises(StorageError):
        filesystem.write_text_atomic(spark, f"{tmp_path}/note", "second")
    assert filesystem.read_text(spark, f"{tmp_path}/note") == "first"


def notes(spark, *rows):
    return create_small_df(spark, rows, "id bigint, note string")


def test_scratch_tables_use_shared_root_and_are_deleted_on_scope_exit(spark):
    def materialize_to_file(df) -> Path:
        return Path(scratch.materialize(df).inputFiles()[0].removeprefix("file:"))

    with scratch.scratch_scope(spark) as retain:
        scoped_file = materialize_to_file(spark.range(1))
        retained_df = retain(spark.range(2))
        assert scoped_file.exists()
    assert retained_df.count() == 2
    unscoped_file = materialize_to_file(spark.range(1))
    assert unscoped_file.exists() and not scoped_file.exists()
    assert unscoped_file.is_relative_to(
        scratch.get_scratch_root(spark).removeprefix("file:")
    )
