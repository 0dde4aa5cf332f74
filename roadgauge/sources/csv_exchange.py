"""Read and write the twelve-column CSV format used to exchange readings with other systems."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgauge.functions.columns import first_match
from roadgauge.operators.joins import lookup_join
from roadgauge.operators.ordering import add_row_numbers
from roadgauge.sources.schemas import READING_COLUMNS, READING_TYPES
from roadgauge.sources.scratch import materialize
from roadgauge.sources.tables import create_overwrite_writer

# Header row and timestamp format of every export.
HEADER = (
    "Datetime,Location_ID,Location_Name,Latitude,Longitude,Hour,Day_of_Week,Month,"
    "Weather_Condition,Is_Holiday,Is_Major_Event,Traffic_Volume"
)
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# CSV files that may contain multiline fields are not splittable, so exports are written as small
# files.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "timestampNTZFormat": TIME_FORMAT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Possessive quantifiers give linear-time matching and constant stack depth for lines of any length.
# A quote only opens a quoted section at the start of a field. Other quotes outside one are literal.
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_AND_COMMA_PATTERN = rf'((?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+),'
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_INTEGER_PATTERN = r"[+-]?\d++"
_NUMBER_PATTERN = r"[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?"
_WHOLE_NUMBER_PATTERN = r"[+-]?\d++(\.0++)?"


def write_export(readings: DataFrame, path: str) -> None:
    """Write readings as a directory of CSV files with headers, overwriting existing output."""
    export_df = readings.select(*READING_COLUMNS).toDF(*HEADER.split(","))
    writer = create_overwrite_writer(export_df, path).options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.csv(path, emptyValue="")


def read_export(
    spark: SparkSession, path: str, one_record_per_line: bool = False
) -> DataFrame:
    """Read trusted exports with the declared schema, failing on an invalid header or field.

    Quoted fields may contain line breaks, so each file is read by a single task. If there are no
    multiline fields, set ``one_record_per_line`` to make large files splittable. For files of
    unknown quality use :func:`parse_lines`.
    """
    # Read volumes as strings, because other tools write them as 412.0 or NaN.
    types = {**READING_TYPES, "traffic_volume": "string"}
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in zip(HEADER.split(","), types.values())
    )
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    raw_df = reader.csv(
        path, mode="FAILFAST", enforceSchema=False, multiLine=not one_record_per_line
    )

    raw_volume = F.col("traffic_volume")
    parse_error = F.raise_error(
        F.format_string("Traffic_Volume is not a whole number: %s", raw_volume)
    )
    volume = F.when(
        raw_volume != "NaN", F.coalesce(_cast_strict(raw_volume, "bigint"), parse_error)
    )
    return raw_df.toDF(*READING_COLUMNS).withColumn("traffic_volume", volume)


def with_reading_ids(readings: DataFrame) -> DataFrame:
    """Assign sequential reading IDs in sort order, independent of how the input is partitioned."""
    # A materialised unique ID breaks ties, so any number of duplicate rows can span partitions.
    keyed_df = materialize(readings.withColumn("copy", F.monotonically_increasing_id()))
    return add_row_numbers(keyed_df, keyed_df.columns, "reading_id").select(
        "reading_id", *readings.columns
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate raw CSV lines, given as ``file_name``, ``line_no`` and ``line_text``.

    Keeps every input row and adds ``header_ok`` for its file, the typed reading columns, and a
    ``verdict``: ``header``, ``accepted``, or the first rejection reason.
    """
    is_header = F.col("line_no") == 1
    valid_files = lines.filter(is_header & (F.col("line_text") == HEADER)).select(
        "file_name"
    )
    valid_files = materialize(
        valid_files.distinct().withColumn("header_ok", F.lit(True))
    )
    lines = lookup_join(lines, valid_files, ["file_name"], ["line_no"]).fillna(
        {"header_ok": False}
    )

    fields_df = lines.withColumn("fields", _split_fields(F.col("line_text")))
    raw_cols = {
        name: _unquote(F.get("fields", i)) for i, name in enumerate(READING_COLUMNS)
    }
    raw_cols["traffic_volume"] = F.nullif(raw_cols["traffic_volume"], F.lit("NaN"))
    fields_df = fields_df.withColumns(
        {f"_{name}": column for name, column in raw_cols.items()}
    )
    typed_df = fields_df.withColumns(
        {c: _cast_strict(F.col(f"_{c}"), t) for c, t in READING_TYPES.items()}
    )

    invalid_required = [
        F.col(c).isNull() for c, dtype in READING_TYPES.items() if dtype == "int"
    ]
    invalid_optional = [
        F.isnull(c) & F.isnotnull(f"_{c}")
        for c in ("latitude", "longitude", "traffic_volume")
    ]
    verdict = first_match(
        [
            (~F.col("header_ok"), "bad_header"),
            (is_header, "header"),
            (~F.array_size("fields").eqNullSafe(len(READING_COLUMNS)), "field_count"),
            (F.col("reading_ts").isNull(), "bad_time"),
            (F.col("location_id").isNull(), "no_location"),
            (F.greatest(*invalid_required, *invalid_optional), "bad_number"),
        ],
        "accepted",
    )
    return materialize(
        typed_df.select(*lines.columns, *READING_COLUMNS, verdict.alias("verdict"))
    )


def is_accepted() -> Column:
    """Return a predicate for parsed lines that are valid readings."""
    return F.col("verdict") == "accepted"


def is_rejected() -> Column:
    """Return a predicate for parsed lines that are neither a valid reading nor a valid header."""
    return ~F.col("verdict").isin("accepted", "header")


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def _split_fields(line: Column) -> Column:
    """Split a line into fields, keeping their quotes; return null if a quote is unclosed.

    Most lines contain no quotes and take the fast path of a plain split on commas.
    """
    terminated = F.concat(line, F.lit(","))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        _full_match(terminated, f"(?:{_FIELD_AND_COMMA_PATTERN})*+"),
        F.regexp_extract_all(terminated, F.lit(_FIELD_AND_COMMA_PATTERN)),
    )


def _unquote(field: Column) -> Column:
    """Unquote and unescape a CSV field; return null if it is empty."""
    quoted = F.regexp_extract(field, rf'\A"({_QUOTED_CONTENT_PATTERN})', 1)
    suffix = F.substr(field, F.length(quoted) + 3)
    text = F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), suffix)
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), text)
        .otherwise(field)
    )


def _cast_strict(text: Column, dtype: str) -> Column:
    """Cast a string column to ``dtype``; return null unless it fully matches that type's format."""
    patterns = {
        "timestamp_ntz": _TIMESTAMP_PATTERN,
        "int": _INTEGER_PATTERN,
        "double": _NUMBER_PATTERN,
        "bigint": _WHOLE_NUMBER_PATTERN,
    }
    if dtype not in patterns:
        return text
    normalized = F.substring_index(text, ".", 1) if dtype == "bigint" else text
    return F.when(_full_match(text, patterns[dtype]), normalized.try_cast(dtype))
