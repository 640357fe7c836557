"""A durable progress log, stored as numbered JSON files."""

import json
from bisect import bisect_left

from pyspark.sql import SparkSession

from reelshift.files import Folder


class Journal:
    """An append-only folder of entries numbered from 1. The latest entry is the current state.

    Appends use optimistic concurrency: each writes the number after the last one read. If another
    writer has already committed it, the job fails with `FileExistsError` instead of overwriting it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        upper_bound = 1
        while self._has(upper_bound):
            upper_bound *= 2
        self.length = bisect_left(
            range(1, upper_bound), True, key=lambda number: not self._has(number)
        )
        self.latest = self.entry(self.length) if self.length else {}

    @staticmethod
    def _file(number: int) -> str:
        return f"{number:010d}.json"

    def _has(self, number: int) -> bool:
        return self._folder.has(self._file(number))

    def entry(self, number: int) -> dict:
        return json.loads(self._folder.read_text(self._file(number)))

    def append(self, **changes: object) -> None:
        """Append a copy of the latest entry, updated with `changes`."""
        text = json.dumps({**self.latest, **changes}, indent=1)
        self._folder.create_text(self._file(self.length + 1), text)
        self.length += 1
        self.latest = json.loads(text)
