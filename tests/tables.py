"""Helpers for building small test tables, and model settings sized for them."""

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadgauge.models.forest import ForestSettings
from roadgauge.models.training import TrainingSettings
from roadgauge.sources.filesystem import generate_unique_name
from roadgauge.sources.schemas import SCHEMAS

MONDAY = datetime(2024, 1, 1)

# For tests that do not depend on model accuracy.
FAST_FOREST_SETTINGS = ForestSettings(trees=3, max_depth=6)
FAST_TRAINING_SETTINGS = TrainingSettings(forest=FAST_FOREST_SETTINGS)


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after 00:00 on Monday, 1 January 2024."""
    return MONDAY + timedelta(hours=hours)


def make_reading(
    number: int, location: str, ts: datetime, volume: int | None, **overrides
) -> dict:
    """Build an internally consistent clear-weather reading, then apply any field overrides."""
    return {
        "reading_id": number,
        "reading_ts": ts,
        "location_id": location,
        "location_name": f"{location} Road",
        "hour_of_day": ts.hour,
        "day_of_week": ts.weekday(),
        "month_of_year": ts.month,
        "weather_condition": "Clear",
        "is_holiday": int(ts.weekday() >= 5),
        "is_major_event": 0,
        "traffic_volume": volume,
        **overrides,
    }


def write_parquet_file(path: Path, table: str, rows: Iterable[dict | Sequence]) -> None:
    """Write rows (dicts or positional sequences) to a Parquet file with the table's schema."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_data_dir(data_dir: Path, **tables: Iterable[dict | Sequence]) -> str:
    """Write every table to a data directory; omitted tables are written empty."""
    for table in SCHEMAS:
        write_parquet_file(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def write_landing_file(
    landing_dir: Path, table: str, rows: Iterable[dict | Sequence]
) -> None:
    """Write rows to a new Parquet file in a stream's landing directory."""
    write_parquet_file(
        landing_dir / table / f"{generate_unique_name()}.parquet", table, rows
    )
