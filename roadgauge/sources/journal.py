"""An append-only commit log of small, numbered JSON records; the latest holds the current state.

Jobs write their data to a new directory first and commit by appending a record. A failure at any
point therefore leaves either the old state or the new one. Concurrent writers are not supported.
"""

import bisect
import json

from pyspark.sql import SparkSession

from roadgauge.sources import filesystem


class Journal:
    """A commit log stored in one directory."""

    def __init__(self, spark: SparkSession, directory: str) -> None:
        self._spark = spark
        self._folder = directory

    def latest(self) -> dict:
        """Return the latest record, or an empty dict if the journal is empty."""
        count = self._count()
        return (
            json.loads(filesystem.read_text(self._spark, self._path(count - 1)))
            if count
            else {}
        )

    def append(self, record: dict) -> None:
        """Atomically append ``record`` to the journal."""
        filesystem.write_text_atomic(
            self._spark, self._path(self._count()), json.dumps(record)
        )

    def _count(self) -> int:
        """Count the records by binary search, since a streaming job's journal grows unbounded."""
        upper_bound = 1
        while not self._is_free(upper_bound):
            upper_bound *= 2
        return bisect.bisect_left(range(upper_bound), True, key=self._is_free)

    def _is_free(self, sequence_no: int) -> bool:
        return not filesystem.exists(self._spark, self._path(sequence_no))

    def _path(self, sequence_no: int) -> str:
        return f"{self._folder}/{sequence_no:012d}.json"
