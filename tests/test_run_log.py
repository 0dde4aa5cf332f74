"""Check that the run log caches dataset counts across runs until the dataset changes."""

from roadgauge.plans import workflow
from roadgauge.sources.csv_exchange import read_export, write_export
from roadgauge.sources.schemas import READING_TYPES


def test_dataset_is_reparsed_only_after_it_changes(spark, monkeypatch, tmp_path):
    read_calls = []

    def spy_read_export(*args):
        read_calls.append(args)
        return read_export(*args)

    def write_dataset(num_rows: int) -> None:
        null_exprs = {
            name: f"cast(null as {dtype})" for name, dtype in READING_TYPES.items()
        }
        overrides = {
            "traffic_volume": "nullif(id, 0)",
            "weather_condition": "if(id < 3, 'Clear', null)",
        }
        columns = [
            f"{expr} as {name}" for name, expr in (null_exprs | overrides).items()
        ]
        write_export(
            spark.range(num_rows).selectExpr(*columns), f"{tmp_path}/dataset/readings"
        )

    def get_counts() -> list[int]:
        return workflow.Workflow(
            spark, f"{tmp_path}/data", str(tmp_path)
        )._dataset_counts()

    monkeypatch.setattr(workflow, "read_export", spy_read_export)
    write_dataset(5)
    assert get_counts() == get_counts() == [5, 4, 3, 2] and len(read_calls) == 1
    write_dataset(9)
    assert get_counts() == [9, 8, 3, 2] and len(read_calls) == 2
