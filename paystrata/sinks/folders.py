"""Sequentially numbered folders that are published atomically.

This makes every incremental job idempotent. A batch is written to a hidden staging folder and
renamed to its final path; a batch that already exists is skipped. Like Spark's streaming
checkpoints, this requires a file system with atomic rename and a single writer at a time.
"""

import uuid
from bisect import bisect_left
from collections.abc import Callable

from pyspark.sql import SparkSession

from paystrata.filesystem import exists, split_path, rename


class FolderSeries:
    """Folders named ``<prefix><number><suffix>``, which must be numbered consecutively from 0."""

    def __init__(self, spark: SparkSession, prefix: str, suffix: str = ""):
        self._spark = spark
        self._prefix = prefix
        self._suffix = suffix
        self.pattern = f"{prefix}{'[0-9]' * 10}{suffix}"

    def path(self, number: int) -> str:
        """Return the folder path for this number, whether or not it exists."""
        return f"{self._prefix}{number:010d}{self._suffix}"

    def has(self, number: int) -> bool:
        """Return whether the folder with this number exists."""
        return exists(self._spark, self.path(number))

    def next_number(self) -> int:
        """Return the highest existing number plus one, or 0 for an empty series.

        Uses binary search instead of a directory listing, as a stream adds 17,280 folders a day.
        """
        upper_bound = 1
        while self.has(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1),
            True,
            upper_bound // 2,
            key=lambda n: not self.has(n),
        )

    def publish(self, number: int, write: Callable[[str], object]) -> bool:
        """Stage a folder with ``write`` and commit it. Return False if it already exists."""
        if self.has(number):
            return False
        parent, _ = split_path(self._spark, self.path(number))
        staging_path = f"{parent}/_draft-{uuid.uuid4().hex}"
        write(staging_path)
        if not rename(self._spark, staging_path, self.path(number)):
            raise OSError(
                f"could not publish {self.path(number)}; is another writer running?"
            )
        return True
