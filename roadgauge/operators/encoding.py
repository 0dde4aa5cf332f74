"""Label encoding and the model's feature list.

The vocabulary is a table of ``(encoder, label, code)``. It grows with the road network, so it is
built and applied as a DataFrame rather than held in driver memory.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgauge.operators.joins import lookup_join
from roadgauge.operators.ordering import add_row_numbers
from roadgauge.session import run_concurrently, run_actions_concurrently
from roadgauge.sources.scratch import materialize
from roadgauge.sources.tables import write_table

# The model inputs, in training order.
FEATURES = (
    "hour_of_day",
    "day_of_week",
    "month_of_year",
    "location_code",
    "weather_code",
    "is_holiday",
    "is_major_event",
)
# Maps each encoder to its input column. The output column is ``<encoder>_code``.
ENCODERS = {"location": "location_id", "weather": "weather_condition"}


def fit_vocabulary(df: DataFrame) -> DataFrame:
    """Assign zero-based codes to labels in code-point order, skipping rows with any null label."""
    labelled = df.filter(all_not_null(ENCODERS.values()))

    def index_labels(column: str) -> DataFrame:
        return add_row_numbers(
            labelled.select(column).toDF("label").distinct(), ["label"], "code"
        )

    return _union_encoder_tables(
        run_concurrently(df.sparkSession, index_labels, ENCODERS.values())
    )


def write_vocabulary(vocabulary: DataFrame, path: str) -> DataFrame:
    """Overwrite the vocabulary at ``path`` and return the stored copy."""
    return write_table(vocabulary, path, partition_by="encoder")


def read_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """Load a stored vocabulary for encoding."""
    reader = spark.read.schema("label string, code int")
    return _union_encoder_tables(
        [reader.parquet(f"{path}/encoder={encoder}") for encoder in ENCODERS]
    )


def get_encoder_codes(vocabulary: DataFrame, encoder: str) -> DataFrame:
    """Return one encoder's labels and codes, aliased to its input and output column names."""
    return vocabulary.filter(F.col("encoder") == encoder).select(
        F.col("label").alias(ENCODERS[encoder]), F.col("code").alias(f"{encoder}_code")
    )


def encode_labels(
    df: DataFrame, vocabulary: DataFrame, keys: Sequence[str], strict: bool = False
) -> DataFrame:
    """Add ``location_code`` and ``weather_code``. Unseen labels get null, or raise if strict."""
    for encoder, column in ENCODERS.items():
        df = lookup_join(df, get_encoder_codes(vocabulary, encoder), [column], keys)
        if strict:
            error = F.raise_error(
                F.format_string(f"unseen {encoder} label: %s", column)
            )
            df = df.withColumn(f"{encoder}_code", F.coalesce(f"{encoder}_code", error))
    return df


def encode_readings(
    readings: DataFrame,
    extra_cols: Sequence[str] = (),
    draw: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> tuple[DataFrame, DataFrame]:
    """Encode the readings with non-null weather and return them with the fitted vocabulary.

    The output is projected to the id columns, features, volume and ``extra_cols``.

    ``draw`` may sample the readings and add columns, such as a train/test split. It runs
    concurrently with vocabulary fitting, and its output is materialized with the codes. It never
    affects the vocabulary.
    """
    with_weather = readings.filter(F.col("weather_condition").isNotNull())
    vocabulary, sampled = run_actions_concurrently(
        readings.sparkSession,
        lambda: fit_vocabulary(with_weather),
        lambda: draw(with_weather),
    )
    added_cols = sampled.drop(*with_weather.columns).columns
    encoded = encode_labels(sampled, vocabulary, ["reading_id"])
    projected = encoded.select(
        "reading_id",
        "location_id",
        *FEATURES,
        "traffic_volume",
        *extra_cols,
        *added_cols,
    )
    return materialize(projected), vocabulary


def all_not_null(columns: Iterable[str] = FEATURES) -> Column:
    """Return a predicate that is true when all of the columns are non-null."""
    return F.expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def build_feature_array(features: Sequence[str] = FEATURES) -> Column:
    """Assemble the features into an integer array, or null if any feature is null."""
    return F.when(
        all_not_null(features), F.array([F.col(name).cast("int") for name in features])
    )


def _union_encoder_tables(tables: Sequence[DataFrame]) -> DataFrame:
    """Union the per-encoder tables so that filtering on one encoder prunes the other scans.

    This keeps the small weather table broadcastable regardless of the number of locations.
    """
    tagged = [
        table.select(
            F.lit(encoder).alias("encoder"), "label", F.col("code").cast("int")
        )
        for encoder, table in zip(ENCODERS, tables)
    ]
    return reduce(DataFrame.union, tagged)
